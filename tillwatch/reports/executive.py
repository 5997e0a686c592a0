"""The executive dashboard: platform rates against their targets, trends and latency."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    grouping_id,
    lit,
    percentile_approx,
    zeroifnull,
)

from tillwatch import policy
from tillwatch.functions.numbers import (
    to_money,
    sum_money,
    ratio_or_zero,
    total,
    weighted_mean,
)
from tillwatch.operators.calendar import fill_missing_days, trailing_days_window
from tillwatch.reports.slicers import NO_SLICERS, Slicers

TREND_DAYS = 30

LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def headline_measures(kpis: DataFrame, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Aggregate daily KPIs into one row with variances to target (positive is better)."""
    measures = slicers.apply(kpis).agg(
        total("total_transactions").alias("total_transactions"),
        sum_money("total_volume").alias("total_volume"),
        total("fraud_count").alias("fraud_count"),
        *key_measures(),
    )
    return measures.withColumns(
        {
            "detection_vs_target": col("detection_rate") - policy.DETECTION_TARGET,
            "fraud_rate_vs_target": policy.CHARGEBACK_TARGET
            - col("platform_fraud_rate"),
            "latency_vs_target": policy.LATENCY_TARGET_MS - col("avg_latency_ms"),
        }
    )


def key_measures() -> list[Column]:
    """Return the fraud rate, detection rate and latency aggregations for the daily KPI view."""
    fraud_rate = ratio_or_zero(F.sum("fraud_count"), F.sum("total_transactions"))
    return [
        fraud_rate.alias("platform_fraud_rate"),
        weighted_mean("detection_rate", "fraud_count").alias("detection_rate"),
        weighted_mean("avg_latency_ms", "total_transactions").alias("avg_latency_ms"),
    ]


def daily_series(kpis: DataFrame) -> DataFrame:
    """Return daily KPIs with 30-day moving averages, including days with no payments."""
    daily = kpis.withColumnRenamed("transaction_date", "date_key").drop("fraud_count")
    filled_daily = fill_missing_days(daily, "date_key").withColumns(
        {
            "total_transactions": zeroifnull("total_transactions"),
            "total_volume": to_money("total_volume"),
        }
    )
    trends = {
        "transactions_30d": "total_transactions",
        "volume_30d": "total_volume",
        "detection_rate_30d": "detection_rate",
        "latency_30d": "avg_latency_ms",
    }
    window = trailing_days_window("date_key", TREND_DAYS)
    return filled_daily.withColumns(
        {
            name: avg(col(column).cast("double")).over(window)
            for name, column in trends.items()
        }
    )


def latency_percentiles(payments: DataFrame) -> DataFrame:
    """Estimate scoring latency percentiles by day and channel, with all subtotals.

    Percentiles come from fixed-size sketches, which bounds memory use.
    """
    latency = col("processing_latency_ms")
    grain = lit(["day_channel", "day", "channel", "all"])[grouping_id()]
    quantiles = percentile_approx(latency, list(LATENCY_QUANTILES.values()))
    latency_stats = (
        payments.filter(latency.isNotNull())
        .cube("transaction_date", "channel")
        .agg(
            count("*").alias("sample_count"),
            F.max(latency).alias("max_ms"),
            count_if(latency >= policy.LATENCY_TARGET_MS).alias("over_target"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(LATENCY_QUANTILES)
            ),
            grain.alias("grain"),
        )
    )
    return latency_stats.select("grain", *latency_stats.columns[:-1])
