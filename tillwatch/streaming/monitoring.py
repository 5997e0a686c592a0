"""Scorer and platform health metrics over five-minute tumbling windows.

Late data is never dropped, so every window stays in the state store.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, percentile_approx, window
from pyspark.sql.streaming import StreamingQuery

from tillwatch import policy
from tillwatch.functions.numbers import finite_or_null, floor_div
from tillwatch.functions.times import MILLISECOND, micros_between
from tillwatch.scoring.rules import Scorer, by_rules, score_and_decide
from tillwatch.streaming.batches import upsert_windows
from tillwatch.streaming.records import decode, is_ok

WINDOW_DURATION = "5 minutes"

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def compute_scorer_metrics(
    records: DataFrame, profiles: DataFrame, scorer: Scorer = by_rules
) -> DataFrame:
    """Compute throughput, errors, decision counts and maximum lag per shard and arrival window."""
    max_lag = F.max(micros_between("transaction_ts", "arrival_ts"))
    decision = col("decision")
    aggregations = [
        count("*").alias("records"),
        count_if(is_ok()).alias("processed"),
        count_if(~is_ok()).alias("errors"),
        *(
            count_if(is_ok() & (decision == name)).alias(name)
            for name in policy.DECISIONS
        ),
        floor_div(max_lag, MILLISECOND).alias("max_lag_ms"),
    ]
    scored = score_and_decide(decode(records), profiles, scorer)
    return _aggregate_by_window(scored, ["shard_id"], "arrival_ts", aggregations)


def aggregate_metric_windows(points: DataFrame) -> DataFrame:
    """Compute count, sum, max and approximate percentiles of finite values per series and window."""
    quantiles = percentile_approx("metric_value", list(QUANTILES.values()))
    aggregations = [
        count("*").alias("sample_count"),
        F.sum("metric_value").alias("value_sum"),
        F.max("metric_value").alias("value_max"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    ]
    finite_points = points.filter(finite_or_null("metric_value").isNotNull())
    return _aggregate_by_window(
        finite_points, ["deployment", "metric_name"], "metric_ts", aggregations
    )


def start_scorer_metrics(
    records: DataFrame,
    profiles: DataFrame,
    output_path: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts the results of ``compute_scorer_metrics`` into a table."""
    windows = compute_scorer_metrics(records, profiles)
    return upsert_windows(windows, ["shard_id"], output_path, checkpoint, every)


def start_metric_windows(
    points: DataFrame,
    output_path: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts the results of ``aggregate_metric_windows`` into a table."""
    windows = aggregate_metric_windows(points)
    return upsert_windows(
        windows, ["deployment", "metric_name"], output_path, checkpoint, every
    )


def _aggregate_by_window(
    df: DataFrame, group_cols: list[str], time_col: str, aggregations: list[Column]
) -> DataFrame:
    return (
        df.groupBy(*group_cols, window(time_col, WINDOW_DURATION))
        .agg(*aggregations)
        .withColumn("window", col("window.start"))
        .withColumnRenamed("window", "window_start")
    )
