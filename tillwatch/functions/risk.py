"""Column expressions that map scores and fraud rates to decisions, flags and tiers."""

from pyspark.sql import Column
from pyspark.sql.functions import datediff

from tillwatch import policy
from tillwatch.functions.choices import first_match


def decision(score: Column) -> Column:
    """Map a score to a payment decision: declined, held for analyst review or approved."""
    cases = [
        (score >= policy.DECLINE_THRESHOLD, "declined"),
        (score >= policy.HOLD_THRESHOLD, "held"),
    ]
    return first_match(cases, "approved")


def risk_tier(fraud_rate: Column) -> Column:
    """Map a fraud rate to a merchant risk tier."""
    cases = [
        (fraud_rate >= threshold, tier)
        for tier, threshold in policy.TIER_RATE_THRESHOLDS.items()
    ]
    return first_match(cases, "low")


def is_high_risk(score: Column) -> Column:
    """Check whether the score exceeds the high-risk threshold used by the dashboards."""
    return score > policy.HIGH_RISK_THRESHOLD


def days_to_chargeback() -> Column:
    """Return the number of days from ``transaction_date`` to ``chargeback_date``."""
    return datediff("chargeback_date", "transaction_date")


def is_within_dispute_window() -> Column:
    """Check whether a chargeback falls within its payment's dispute window, bounds inclusive."""
    return days_to_chargeback().between(0, policy.CHARGEBACK_WINDOW_DAYS)
