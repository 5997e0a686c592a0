"""Analyst and compliance reports computed from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.dataset import Dataset
from tillwatch.investigation import alerts, cases, patterns, rings
from tillwatch.sources.scratch import new_workspace


def time_to_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time from a fraudulent payment to its first alert, by day."""
    data = Dataset(spark, data_dir)
    return alerts.time_to_detect(data.payments, data.alerts)


def alert_review_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the alert queue by day: reviews, outcomes, review time and open backlog."""
    return alerts.summarize_daily_reviews(Dataset(spark, data_dir).alerts)


def fraud_ring_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cards into suspected rings, connected by fraud at the same merchant and hour."""
    return rings.detect_fraud_rings(Dataset(spark, data_dir).payments)


def fraud_pattern_mining(
    spark: SparkSession,
    data_dir: str,
    min_frauds: int = patterns.MIN_FRAUDS,
    min_lift: float = patterns.MIN_LIFT,
) -> DataFrame:
    """Find combinations of payment, merchant and card attributes with elevated fraud rates."""
    data = Dataset(spark, data_dir)
    payments = patterns.with_attributes(data.payments, data.merchants, data.card_bins)
    return patterns.mine_patterns(payments, min_frauds, min_lift)


def suspicious_activity_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the case files and return each case's payments joined with the case summary."""
    data = Dataset(spark, data_dir)
    evidence = cases.build_case_evidence(
        data.payments, data.alerts, data.chargebacks, data.merchants
    )
    case_files = cases.write_case_files(evidence, new_workspace(spark, "cases"))
    return case_files.cases.join(case_files.evidence, ["case_id", "card_token"])
