"""Deduplicate rows by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, xxhash64

from tillwatch.operators.sieve import transform_matching_rows
from tillwatch.sources.scratch import cached


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key. Columns given by name sort ascending with nulls last.

    Spark plans ``row_number() = 1`` as a group limit on both sides of the shuffle, so each map
    task emits one row per key, regardless of how many duplicates it has.
    """
    sort_cols = [
        asc_nulls_last(column) if isinstance(column, str) else column
        for column in order_by
    ]
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*sort_cols))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def resolve_duplicates(
    df: DataFrame,
    keys: DataFrame,
    resolve: Callable[[DataFrame], DataFrame],
    partition_cols: Sequence[str],
) -> DataFrame:
    """Deduplicate a DataFrame whose keys are mostly unique. Equivalent to ``resolve(df)``.

    ``resolve`` selects among the rows of each key. ``keys`` must contain the key of every row and
    may contain more. Key hashes are counted eagerly, and only rows with a duplicate hash are
    shuffled, ending up grouped by ``partition_cols``. Hash collisions are safe because ``resolve``
    compares the actual keys.
    """
    key_hash = xxhash64(*keys.columns).alias("_digest")
    duplicate_hashes_df = (
        keys.groupBy(key_hash).count().filter(col("count") > 1).select("_digest")
    )

    def resolve_candidates(candidates_df: DataFrame) -> DataFrame:
        return resolve(candidates_df.drop("_digest"))

    with cached(duplicate_hashes_df):
        return transform_matching_rows(
            df.select("*", key_hash),
            duplicate_hashes_df,
            resolve_candidates,
            partition_cols,
        ).drop("_digest")
