"""Evaluation and selection of the score threshold above which payments are flagged."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillwatch import policy
from tillwatch.functions.numbers import to_money, ratio_or_zero, total

SWEEP_STEPS = 100


def threshold_sweep(payments: DataFrame) -> DataFrame:
    """Compute detection and cost metrics for thresholds from 0.00 to 1.00 in steps of 0.01.

    Payments are aggregated once, bucketed by the lowest threshold that approves them. Running sums
    over these 102 buckets then give the metrics for every threshold.
    """
    steps = payments.sparkSession.range(0, SWEEP_STEPS + 2, numPartitions=1).toDF(
        "step"
    )
    approved_window = Window.orderBy("step").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    flagged_window = approved_window.rowsBetween(1, Window.unboundedFollowing)
    full_window = approved_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged_counts = {
        name: zeroifnull(F.sum(name).over(flagged_window))
        for name in ("payments", "frauds", "legitimate")
    }
    detection_rate = ratio_or_zero(
        flagged_counts["frauds"], F.sum("frauds").over(full_window)
    )
    false_positive_rate = ratio_or_zero(
        flagged_counts["legitimate"], flagged_counts["payments"]
    )
    approval_rate = ratio_or_zero(
        F.sum("payments").over(approved_window), F.sum("payments").over(full_window)
    )
    sweep = steps.join(_buckets(payments), "step", "left").select(
        _step_to_threshold(col("step")).alias("threshold"),
        flagged_counts["payments"].alias("total_flagged"),
        flagged_counts["frauds"].alias("detected"),
        flagged_counts["legitimate"].alias("false_positives"),
        detection_rate.alias("detection_rate"),
        false_positive_rate.alias("false_positive_rate"),
        approval_rate.alias("approval_rate"),
        to_money(F.sum("fraud_volume").over(approved_window)).alias(
            "missed_fraud_volume"
        ),
        (detection_rate >= policy.DETECTION_TARGET).alias("meets_detection_target"),
        (false_positive_rate < policy.FALSE_POSITIVE_TARGET).alias(
            "meets_false_positive_target"
        ),
    )
    return sweep.filter(col("threshold") <= 1)


def find_best_thresholds(
    payments: DataFrame,
    segment: str = "channel",
    target: float = policy.DETECTION_TARGET,
) -> DataFrame:
    """Find the highest threshold per segment that meets the target detection rate.

    The rates under the current global threshold are included for comparison. The threshold is null
    for a segment that cannot reach the target, such as one without fraud.
    """
    segment_window = Window.partitionBy(segment)
    descending_window = segment_window.orderBy(desc("step"))
    flagged_count = F.sum("payments").over(descending_window)
    payment_count = F.sum("payments").over(segment_window)
    detection_rate = ratio_or_zero(
        F.sum("frauds").over(descending_window), F.sum("frauds").over(segment_window)
    )
    # Metrics at the highest threshold that still flags each bucket.
    candidate = struct(
        _step_to_threshold(col("step") - 1).alias("threshold"),
        detection_rate.alias("detection_rate"),
        ratio_or_zero(F.sum("legitimate").over(descending_window), flagged_count).alias(
            "false_positive_rate"
        ),
        ratio_or_zero(payment_count - flagged_count, payment_count).alias(
            "approval_rate"
        ),
    )
    meets_target = (col("choice.threshold") >= 0) & (
        col("choice.detection_rate") >= target
    )
    is_currently_flagged = col("step") > policy.FLAG_THRESHOLD * SWEEP_STEPS

    def share_of(col_name: str, condition: Column) -> Column:
        return ratio_or_zero(total(when(condition, col(col_name))), F.sum(col_name))

    return (
        _buckets(payments, segment)
        .withColumn("choice", candidate)
        .groupBy(segment)
        .agg(
            F.sum("payments").alias("total_transactions"),
            F.sum("frauds").alias("fraud_count"),
            share_of("frauds", is_currently_flagged).alias("current_detection_rate"),
            share_of("payments", ~is_currently_flagged).alias("current_approval_rate"),
            F.max(when(meets_target, col("choice"))).alias("best"),
        )
        .select("*", "best.*")
        .drop("best")
    )


def _buckets(payments: DataFrame, *keys: str) -> DataFrame:
    """Aggregate payments by ``keys`` and the ``step`` of the lowest threshold that approves them."""
    is_fraud = col("is_fraudulent")
    # ``greatest`` skips nulls, so a payment without a score is approved at every threshold.
    lowest_step = greatest(ceil(col("fraud_score") * SWEEP_STEPS), lit(0))
    step = least(lowest_step, lit(SWEEP_STEPS + 1)).cast("bigint").alias("step")
    return payments.groupBy(*keys, step).agg(
        count("*").alias("payments"),
        count_if(is_fraud).alias("frauds"),
        count_if(~is_fraud).alias("legitimate"),
        F.sum(when(is_fraud, col("amount_usd"))).alias("fraud_volume"),
    )


def _step_to_threshold(step: Column) -> Column:
    return (step / SWEEP_STEPS).cast("decimal(3,2)")
