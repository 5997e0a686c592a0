"""Case files that compliance uses to assess and write suspicious activity reports (SARs).

A payment is suspicious if it is labelled as fraud, an analyst confirmed an alert on it, or it was
charged back. Each card's suspicious payments are sessionized into cases: a gap above the maximum
starts a new case. The evidence also includes the card's other payments in the case's date range,
for context. Evidence is stored as rows rather than arrays within a case, so case size is unbounded.
"""

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lag,
    lead,
    lit,
    sequence,
    sha2,
    substring,
    when,
    zeroifnull,
)

from tillwatch.functions.numbers import to_money, sum_money
from tillwatch.functions.times import utc_date
from tillwatch.sources.scratch import materialize
from tillwatch.sources.table import Table
from tillwatch.warehouse.merchants import with_version_as_of

# The default minimum reportable amount and filing deadline follow the US SAR rule for banks.
REPORTING_THRESHOLD = Decimal(5000)
FILING_DEADLINE_DAYS = 30

MAX_GAP_DAYS = 30


class CaseFiles(NamedTuple):
    """Cases (one row per case) and evidence (one row per payment). The join key is ``case_id``."""

    cases: DataFrame
    evidence: DataFrame


def build_case_evidence(
    payments: DataFrame,
    alerts: DataFrame,
    chargebacks: DataFrame,
    merchants: DataFrame,
    max_gap_days: int = MAX_GAP_DAYS,
) -> DataFrame:
    """Return each case's payments with their alerts, chargebacks and point-in-time merchant data."""
    signals = materialize(_aggregate_fraud_signals(alerts, chargebacks))
    is_suspicious = coalesce(
        col("is_fraudulent") | (col("confirmed_alerts") > 0) | (col("chargebacks") > 0),
        lit(False),
    )
    suspicious_payments = payments.join(signals, "transaction_id", "left").filter(
        is_suspicious
    )
    case_days = materialize(_assign_case_ids(suspicious_payments, max_gap_days))
    case_payments = payments.join(case_days, ["card_token", "transaction_date"])
    return with_version_as_of(
        case_payments.join(signals, "transaction_id", "left"), merchants
    ).select(
        "case_id",
        "card_token",
        "transaction_id",
        "transaction_ts",
        "transaction_date",
        "amount_usd",
        "channel",
        "fraud_decision",
        "is_fraudulent",
        is_suspicious.alias("suspicious"),
        *(
            zeroifnull(name).alias(name)
            for name in ("alerts", "confirmed_alerts", "chargebacks")
        ),
        to_money("chargeback_amount").alias("chargeback_amount"),
        "first_reported_on",
        "merchant_id",
        "merchant_name",
        "category_name",
        "risk_tier",
        "current_risk_tier",
    )


def summarize_cases(
    evidence: DataFrame, reporting_threshold: Decimal = REPORTING_THRESHOLD
) -> DataFrame:
    """Summarize each case: date range, totals, detection date and whether it is reportable."""
    is_suspicious = col("suspicious")
    volume = sum_money(when(is_suspicious, col("amount_usd")))
    detected_on = F.min(
        when(is_suspicious, greatest("first_reported_on", "transaction_date"))
    )
    return evidence.groupBy("case_id", "card_token").agg(
        F.min("transaction_date").alias("case_from"),
        F.max("transaction_date").alias("case_to"),
        count("*").alias("case_payments"),
        count_if(is_suspicious).alias("case_suspicious_payments"),
        volume.alias("case_suspicious_volume"),
        count_distinct(when(is_suspicious, col("merchant_id"))).alias("case_merchants"),
        F.sum("alerts").alias("case_alerts"),
        F.sum("chargebacks").alias("case_chargebacks"),
        detected_on.alias("detected_on"),
        (volume >= reporting_threshold).alias("reportable"),
        when(
            volume >= reporting_threshold, date_add(detected_on, FILING_DEADLINE_DAYS)
        ).alias("file_by"),
    )


def write_case_files(evidence: DataFrame, output_path: str) -> CaseFiles:
    """Overwrite the evidence and case summary tables, and return both read back from storage."""
    evidence_table = Table(evidence.sparkSession, f"{output_path}/evidence")
    cases_table = Table(evidence.sparkSession, f"{output_path}/cases")
    evidence_table.overwrite(evidence)
    cases_table.overwrite(summarize_cases(evidence_table.read()))
    return CaseFiles(cases_table.read(), evidence_table.read())


def _aggregate_fraud_signals(alerts: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Aggregate alerts and chargebacks per payment, including the date of the earliest one."""
    events = alerts.unionByName(chargebacks, allowMissingColumns=True)
    return events.groupBy("transaction_id").agg(
        count("alert_id").alias("alerts"),
        count_if(col("resolution") == "confirmed_fraud").alias("confirmed_alerts"),
        count("chargeback_id").alias("chargebacks"),
        F.sum("amount_usd").alias("chargeback_amount"),
        F.min(coalesce(utc_date("alert_ts"), "chargeback_date")).alias(
            "first_reported_on"
        ),
    )


def _assign_case_ids(suspicious_payments: DataFrame, max_gap_days: int) -> DataFrame:
    """Return the ``case_id`` for every card and date within a case's date range.

    The window functions process one row per card and date.
    """
    day = col("transaction_date")
    card_window = Window.partitionBy("card_token").orderBy(day)
    previous_day = lag(day).over(card_window)
    next_day = lead(day).over(card_window)
    is_case_start = previous_day.isNull() | (datediff(day, previous_day) > max_gap_days)
    fill_through = when(datediff(next_day, day) <= max_gap_days, date_sub(next_day, 1))
    # The ID is a hash of the card token and case start date, so it is stable across reruns.
    digest = sha2(concat_ws("|", "card_token", F.max("opened").over(card_window)), 256)
    return (
        suspicious_payments.select("card_token", day)
        .distinct()
        .withColumns(
            {"opened": when(is_case_start, day), "through": coalesce(fill_through, day)}
        )
        .withColumn("case_id", substring(digest, 1, 32))
        .withColumn("transaction_date", explode(sequence(day, "through")))
        .select("card_token", "transaction_date", "case_id")
    )
