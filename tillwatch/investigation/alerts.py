"""Fraud detection latency and alert review queue metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    lit,
    median,
    when,
)

from tillwatch import policy
from tillwatch.functions.numbers import ratio
from tillwatch.functions.times import MINUTE, SECOND, micros_between, utc_date
from tillwatch.operators.quantiles import clamp_around_quantile


def time_to_detect(payments: DataFrame, alerts: DataFrame) -> DataFrame:
    """Summarize by day the seconds from a fraudulent payment to its first alert, floored at 0."""
    first_alerts = alerts.groupBy("transaction_id").agg(
        F.min("alert_ts").alias("alert_ts")
    )
    latency = micros_between("transaction_ts", "alert_ts") / SECOND
    latencies_df = (
        payments.filter("is_fraudulent")
        .join(first_alerts, "transaction_id", "left")
        .select(
            "transaction_date",
            when(latency < 0, 0.0).otherwise(latency).alias("seconds"),
        )
    )
    return (
        clamp_around_quantile(
            latencies_df, ["transaction_date"], "seconds", 0.5, "near_median"
        )
        .groupBy("transaction_date")
        .agg(
            count("*").alias("fraud_count"),
            count("seconds").alias("alerted_count"),
            count_if(col("seconds") < policy.DETECTION_TARGET_SECONDS).alias(
                "within_target"
            ),
            avg("seconds").alias("mean_seconds"),
            median("near_median").alias("median_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )


def summarize_daily_reviews(alerts: DataFrame) -> DataFrame:
    """Return review metrics and the end-of-day backlog for each day on which alerts were raised."""
    review_minutes = micros_between("alert_ts", "review_ts") / MINUTE
    aggregations = {
        "alerts": count("*"),
        "reviewed": count("review_ts"),
        "confirmed": count_if(col("resolution") == "confirmed_fraud"),
        "false_positives": count_if(col("resolution") == "false_positive"),
        "minutes": F.sum(greatest(review_minutes, lit(0.0))),
    }
    cohorts = alerts.groupBy(
        utc_date("alert_ts").alias("raised_on"),
        utc_date("review_ts").alias("reviewed_on"),
    ).agg(*(expr.alias(name) for name, expr in aggregations.items()))

    # Each cohort is added to the backlog on its alert date and subtracted on its review date.
    is_opening = col("step") == 1
    event_date = when(is_opening, col("raised_on")).otherwise(
        greatest("raised_on", "reviewed_on")
    )
    daily_totals = (
        cohorts.withColumn("step", explode(lit([1, -1])))
        .filter(is_opening | isnotnull("reviewed_on"))
        .groupBy(event_date.alias("alert_date"))
        .agg(
            F.sum(col("step") * col("alerts")).alias("change"),
            *(F.sum(when(is_opening, col(name))).alias(name) for name in aggregations),
        )
    )
    resolved_count = col("confirmed") + col("false_positives")
    return (
        daily_totals.withColumn(
            "open_backlog", F.sum("change").over(Window.orderBy("alert_date"))
        )
        .filter(isnotnull("alerts"))
        .select(
            "alert_date",
            "alerts",
            "reviewed",
            "confirmed",
            "false_positives",
            ratio("confirmed", resolved_count).alias("confirmed_share"),
            ratio("minutes", "reviewed").alias("avg_review_minutes"),
            "open_backlog",
        )
    )
