"""Skew-resistant running aggregates and row numbers that avoid single-task bottlenecks."""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
    zeroifnull,
)

from tillwatch.operators.joins import lookup

# Keys with more rows than this are split into blocks.
ROWS_PER_TASK = 100_000

# Caps the number of block boundaries. Past this limit blocks get larger; no rows are dropped.
MAX_BLOCKS = 20_000

NUMBERING_BUCKETS = 4096


def with_range_blocks(
    df: DataFrame, input_col: str, num_blocks: int, output_col: str
) -> DataFrame:
    """Bucket a numeric column into ordered blocks of similar size, indexed in ``output_col``.

    Boundaries are computed eagerly, so a recomputed task assigns rows to the same blocks.
    """
    num_blocks = min(num_blocks, MAX_BLOCKS)
    if num_blocks <= 1:
        return df.withColumn(output_col, lit(0))
    numeric_df = df.withColumn("_position", col(input_col).cast("double"))
    probabilities = [index / num_blocks for index in range(1, num_blocks)]
    boundaries = sorted(
        set(numeric_df.approxQuantile("_position", probabilities, 0.1 / num_blocks))
    ) or [0.0]
    splits = [-math.inf, *boundaries, math.inf]
    bucketizer = Bucketizer(splits=splits, inputCol="_position", outputCol=output_col)
    return (
        bucketizer.transform(numeric_df)
        .withColumn(output_col, col(output_col).cast("int"))
        .drop("_position")
    )


def with_preceding_aggregates(
    df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    num_blocks: int,
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add sums and maxima over the preceding rows with the same key. Empty sums are 0.

    The first of ``order_cols`` must be numeric and is split into ``num_blocks`` ranges. One window
    aggregates within each block, and a second accumulates the per-key totals of preceding blocks.
    """
    maxima = maxima or {}
    agg_exprs = {name: F.sum(value) for name, value in sums.items()}
    agg_exprs |= {name: F.max(value) for name, value in maxima.items()}
    blocked_df = with_range_blocks(df, order_cols[0], num_blocks, "_block")

    preceding_frame = (Window.unboundedPreceding, -1)
    block_window = (
        Window.partitionBy(key).orderBy("_block").rowsBetween(*preceding_frame)
    )
    block_totals_df = blocked_df.groupBy(key, "_block").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    prior_block_aggs = struct(
        *(F.sum(name).over(block_window).alias(name) for name in sums),
        *(F.max(name).over(block_window).alias(name) for name in maxima),
    )
    joined_df = lookup(
        blocked_df,
        block_totals_df.select(key, "_block", prior_block_aggs.alias("_carry")),
        [key, "_block"],
    )

    row_window = (
        Window.partitionBy(key, "_block")
        .orderBy(*order_cols)
        .rowsBetween(*preceding_frame)
    )
    in_block_aggs = {name: expr.over(row_window) for name, expr in agg_exprs.items()}
    carry = col("_carry")
    combined_aggs = {
        name: zeroifnull(in_block_aggs[name]) + zeroifnull(carry[name]) for name in sums
    }
    combined_aggs |= {
        name: greatest(in_block_aggs[name], carry[name]) for name in maxima
    }
    return joined_df.withColumns(combined_aggs).drop("_block", "_carry")


def with_serial_numbers(
    df: DataFrame, key: str, order_col: str, output_col: str
) -> DataFrame:
    """Add deterministic row numbers from 1 to n, increasing with ``order_col`` within each key."""
    bucketed_df = df.withColumn("_bucket", pmod(xxhash64(key), lit(NUMBERING_BUCKETS)))
    bucket_offset = F.sum("count").over(Window.orderBy("_bucket")) - col("count")
    offsets_df = (
        bucketed_df.groupBy("_bucket")
        .count()
        .select("_bucket", bucket_offset.alias(output_col))
    )
    bucket_row_number = row_number().over(
        Window.partitionBy("_bucket").orderBy(key, order_col)
    )
    numbered_df = lookup(bucketed_df, offsets_df, ["_bucket"]).withColumn(
        output_col, col(output_col) + bucket_row_number
    )
    return numbered_df.drop("_bucket")
