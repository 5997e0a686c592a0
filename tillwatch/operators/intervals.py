"""Resolve overlapping date ranges without comparing a key's ranges pairwise."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    date_sub,
    explode,
    lead,
    lit,
    sequence,
    unix_date,
)

# Blocks of up to 2^21 days can cover any range within the years 1 to 9999.
_TOP_LEVEL = 21


def max_per_span(
    ranges_df: DataFrame, key_col: str, start_col: str, end_col: str, value_col: str
) -> DataFrame:
    """Split each key's ranges into non-overlapping spans, each with its maximum ``value_col``.

    Ranges and spans are start-inclusive and end-exclusive. The result has ``key_col``,
    ``span_from``, ``span_to`` and ``value_col``. Days not covered by any range have no span.

    As in a segment tree, dates are divided into blocks of 1, 2, 4, ... days. The first and last
    fully contained blocks of each size together cover a range, so it is indexed under those. Each
    span then joins to the one block of each size that contains its start date.
    """
    levels = explode(sequence(lit(0), lit(_TOP_LEVEL)))
    first_block = _block(date_sub(start_col, 1)) + 1
    last_block = _block(end_col) - 1
    block_max_df = (
        ranges_df.withColumn("_level", levels)
        .filter(first_block <= last_block)
        .withColumn("_block", explode(array(first_block, last_block)))
        .groupBy(key_col, "_level", "_block")
        .agg(F.max(value_col).alias(value_col))
    )
    next_boundary = lead("span_from").over(
        Window.partitionBy(key_col).orderBy("span_from")
    )
    return (
        ranges_df.select(key_col, explode(array(start_col, end_col)).alias("span_from"))
        .distinct()
        .withColumn("span_to", next_boundary)
        .withColumn("_level", levels)
        .withColumn("_block", _block("span_from"))
        .join(block_max_df, [key_col, "_level", "_block"])
        .groupBy(key_col, "span_from", "span_to")
        .agg(F.max(value_col).alias(value_col))
    )


def _block(date_col: Column | str) -> Column:
    return call_function("shiftright", unix_date(date_col), col("_level"))
