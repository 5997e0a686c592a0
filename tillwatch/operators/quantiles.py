"""Exact quantiles of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx, when

from tillwatch.operators.joins import lookup

# The relative rank error of ``percentile_approx`` is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def clamp_around_quantile(
    df: DataFrame,
    key_cols: Sequence[str],
    value_col: str,
    quantile: float,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with ``value_col`` clamped to tight bounds around its group's quantile.

    Spark's exact percentiles hold every distinct value of a group in one task. A first pass with
    a bounded-size sketch finds bounds guaranteed to contain the quantile. Clamping to them
    preserves the exact quantile while leaving only a few distinct values per ten thousand.
    """
    margin = 2 / SKETCH_ACCURACY
    quantile_range = [max(quantile - margin, 0.0), min(quantile + margin, 1.0)]
    bounds_df = df.groupBy(*key_cols).agg(
        percentile_approx(value_col, quantile_range, SKETCH_ACCURACY).alias("_band")
    )
    value = col(value_col)
    lower = col("_band")[0]
    upper = col("_band")[1]
    clamped = when(value < lower, lower).when(value > upper, upper).otherwise(value)
    return lookup(df, bounds_df, key_cols).withColumn(output_col, clamped).drop("_band")
