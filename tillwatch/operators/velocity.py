"""Per-key row counts over trailing time windows, inclusive of both bounds.

Each count is the difference of two cumulative counts, so its cost does not grow with the number
of rows in a window. Non-skewed keys need one shuffle. Hot keys, which have too many rows for a
single task, are detected first and split into blocks, which costs more but is still exact. Keys
and timestamps must be non-null. The input is scanned more than once, so it should be materialized
or cached.
"""

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    isnull,
    lit,
    pmod,
    struct,
    unix_micros,
    when,
)

from tillwatch.functions.times import HOUR, utc_date
from tillwatch.operators.dominance import with_dominated_weight
from tillwatch.operators.joins import lookup
from tillwatch.operators.running import (
    ROWS_PER_TASK,
    with_range_blocks,
    with_preceding_aggregates,
)

# Maximum number of hot keys to list in an IN filter. Above this, every key is treated as hot.
MAX_LISTED_KEYS = 10_000


class _HotRows(NamedTuple):
    condition: Column
    count: int


def with_trailing_counts(
    df: DataFrame,
    key: str,
    time: str,
    hours: Mapping[str, int],
    rows_per_task: int = ROWS_PER_TASK,
    among: Column | None = None,
    by_period: bool = False,
) -> DataFrame:
    """Add a trailing-window count column for each entry in ``hours``.

    Windows include the current row and rows with the same timestamp. If ``among`` is given, only
    rows matching that condition are counted, but every row still receives counts. ``by_period``
    clusters the output by time so that it can be written by date without another shuffle.
    """
    hot = _find_hot_rows(df, key, rows_per_task)
    weighted_df = _with_time_and_weight(df, time, among)
    lags = _window_lags(hours)

    non_hot_df = weighted_df.filter(~hot.condition)
    partition_cols = [key]
    if by_period:
        non_hot_df = _partition_by_period(non_hot_df, key, max(hours.values()) * HOUR)
        partition_cols = ["_period", key]
    window_spec = Window.partitionBy(*partition_cols).orderBy("_at")
    count_expr = count_if(col("_weight") == 1)
    cumulative_df = non_hot_df.withColumns(
        {
            name: count_expr.over(
                window_spec.rangeBetween(Window.unboundedPreceding, -lag)
            )
            for name, lag in lags.items()
        }
    )
    if by_period:
        cumulative_df = cumulative_df.filter(isnull("_carried")).drop(
            "_period", "_carried"
        )
    if hot.count:
        num_blocks = math.ceil(hot.count * len(lags) / rows_per_task)
        hot_counts_df = _count_in_blocks(
            weighted_df.filter(hot.condition), key, lags, num_blocks
        )
        if by_period:
            dated_df = hot_counts_df.withColumn("_day", utc_date(time))
            hot_counts_df = dated_df.hint("rebalance", "_day").drop("_day")
        cumulative_df = cumulative_df.unionByName(hot_counts_df)
    return _window_counts_from_cumulative(cumulative_df, df.columns, hours)


def with_point_in_time_counts(
    df: DataFrame,
    key: str,
    time: str,
    sequence: str,
    hours: Mapping[str, int],
    rows_per_task: int = ROWS_PER_TASK,
    among: Column | None = None,
) -> DataFrame:
    """Like ``with_trailing_counts``, but count only rows at or before each row's ``sequence``.

    Values in the ``sequence`` column must be unique.
    """
    hot = _find_hot_rows(df, key, rows_per_task)
    weighted_df = _with_time_and_weight(df, time, among)
    lags = _window_lags(hours)

    cumulative_df = with_dominated_weight(
        weighted_df.filter(~hot.condition),
        [key],
        sequence,
        "_at",
        "_weight",
        lags,
        df.count(),
    )
    if hot.count:
        hot_counts_df = _count_in_grid(
            weighted_df, key, sequence, lags, hot, rows_per_task
        )
        cumulative_df = cumulative_df.unionByName(
            hot_counts_df.select(cumulative_df.columns)
        )
    return _window_counts_from_cumulative(cumulative_df, df.columns, hours)


def _with_time_and_weight(df: DataFrame, time: str, among: Column | None) -> DataFrame:
    weight = lit(1) if among is None else when(among, 1).otherwise(0)
    return df.withColumns({"_at": unix_micros(time), "_weight": weight})


def _window_lags(hours: Mapping[str, int]) -> dict[str, int]:
    """Map each cumulative count column to its cutoff, in microseconds before the current row.

    Each count ends either at the row's timestamp or just before the start of a window.
    """
    return {"_so_far": 0} | {
        f"_before_{name}": duration * HOUR + 1 for name, duration in hours.items()
    }


def _partition_by_period(weighted_df: DataFrame, key: str, lookback: int) -> DataFrame:
    """Range-partition rows by ``_period`` and key.

    Rows within ``lookback`` of the next period also have their key, timestamp and weight copied
    into it, flagged as ``_carried``, so that its windows can count them.
    """
    period_length = max(2 * lookback, 24 * HOUR)
    elapsed = pmod("_at", lit(period_length))
    period_df = weighted_df.withColumn("_period", col("_at") - elapsed)
    overlap_df = period_df.filter(elapsed >= period_length - lookback).select(
        key, "_at", "_weight", "_period"
    )
    overlap_df = overlap_df.withColumns(
        {"_period": col("_period") + period_length, "_carried": lit(True)}
    )
    return period_df.unionByName(
        overlap_df, allowMissingColumns=True
    ).repartitionByRange("_period", key)


def _window_counts_from_cumulative(
    cumulative_df: DataFrame, columns: list[str], hours: Mapping[str, int]
) -> DataFrame:
    count_cols = [
        (col("_so_far") - col(f"_before_{name}")).alias(name) for name in hours
    ]
    return cumulative_df.select(*columns, *count_cols)


def _find_hot_rows(df: DataFrame, key: str, rows_per_task: int) -> _HotRows:
    hot_keys_df = df.groupBy(key).count().filter(col("count") > rows_per_task)
    hot_keys = dict(hot_keys_df.take(MAX_LISTED_KEYS + 1))
    if len(hot_keys) > MAX_LISTED_KEYS:
        return _HotRows(lit(True), df.count())
    return _HotRows(
        col(key).isin(*hot_keys) if hot_keys else lit(False), sum(hot_keys.values())
    )


def _with_probes(timestamps_df: DataFrame, lags: Mapping[str, int]) -> DataFrame:
    """Explode each row into one probe per distinct ``_lag``, with its cutoff time in ``_until``."""
    probes_df = timestamps_df.withColumn(
        "_lag", explode(array(*map(lit, set(lags.values()))))
    )
    return probes_df.withColumn("_until", col("_at") - col("_lag"))


def _pivot_by_lag(count_expr: Column, lags: Mapping[str, int]) -> list[Column]:
    return [
        F.max(when(col("_lag") == lag, count_expr)).alias(name)
        for name, lag in lags.items()
    ]


def _count_in_blocks(
    weighted_df: DataFrame, key: str, lags: Mapping[str, int], num_blocks: int
) -> DataFrame:
    """Add cumulative counts for hot keys using one running sum over timestamps and window starts."""
    probes_df = _with_probes(
        weighted_df.groupBy(key, "_at").agg(F.sum("_weight").alias("count")), lags
    )
    weight = when(col("_lag") == 0, col("count")).otherwise(0)
    running_sum_df = with_preceding_aggregates(
        probes_df, key, ["_until", "_lag"], num_blocks, {"_earlier": weight}
    )
    counts_df = running_sum_df.groupBy(key, "_at").agg(
        *_pivot_by_lag(col("_earlier") + weight, lags)
    )
    return lookup(weighted_df, counts_df, [key, "_at"])


def _count_in_grid(
    weighted_df: DataFrame,
    key: str,
    sequence: str,
    lags: Mapping[str, int],
    hot: _HotRows,
    rows_per_task: int,
) -> DataFrame:
    """Compute point-in-time cumulative counts for hot keys using a sequence-by-time grid.

    Rows are split into sequence blocks (runs) and time blocks (spans). Each count is the sum of
    three separately computed parts: rows in the same run, rows in an earlier run and the same
    span, and whole cells in an earlier run and an earlier span. The numbers of runs and spans are
    each capped at the cube root of n, so no task processes much more than n^(2/3) rows.
    """

    def get_num_blocks(row_count: int) -> int:
        return math.ceil(min(row_count / rows_per_task, math.cbrt(row_count)))

    runs_df = with_range_blocks(
        weighted_df.filter(hot.condition), sequence, get_num_blocks(hot.count), "_run"
    )
    same_run_df = with_dominated_weight(
        runs_df, [key, "_run"], sequence, "_at", "_weight", lags, hot.count
    )

    # Data rows contribute only to later runs; probes are zero-weight query points.
    timestamps_df = runs_df.groupBy(key, "_run", "_at").agg(
        F.sum("_weight").alias("count")
    )
    probes_df = _with_probes(timestamps_df, lags).drop("count")
    query_points_df = probes_df.select(key, "_run", "_until", lit(0).alias("_weight"))
    data_points_df = timestamps_df.select(key, col("_run") + 1, "_at", "count")
    total_weight = F.sum("_weight").alias("_weight")
    point_count = hot.count * (len(lags) + 1)
    points_df = (
        query_points_df.union(data_points_df)
        .groupBy(key, "_run", "_until")
        .agg(total_weight)
    )
    points_df = with_range_blocks(
        points_df, "_until", get_num_blocks(point_count), "_span"
    )

    same_span_df = with_dominated_weight(
        points_df,
        [key, "_span"],
        "_run",
        "_until",
        "_weight",
        {"_in_span": 0},
        point_count,
    )
    cells_df = points_df.groupBy(key, "_run", "_span").agg(total_weight)
    whole_cells_df = with_dominated_weight(
        cells_df, [key], "_run", "_span", "_weight", {"_in_cells": 1}, point_count
    )
    point_counts_df = lookup(
        same_span_df.drop("_weight"), whole_cells_df, [key, "_run", "_span"]
    )
    earlier_runs_df = (
        lookup(probes_df, point_counts_df, [key, "_run", "_until"])
        .groupBy(key, "_run", "_at")
        .agg(
            struct(*_pivot_by_lag(col("_in_span") + col("_in_cells"), lags)).alias(
                "_earlier"
            )
        )
    )
    joined_df = lookup(same_run_df, earlier_runs_df, [key, "_run", "_at"])
    return joined_df.withColumns(
        {name: col(name) + col("_earlier")[name] for name in lags}
    )
