"""Silver tables that join payments with merchant profiles, chargebacks and card history."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, lit, when, zeroifnull

from tillwatch import policy
from tillwatch.functions.numbers import to_money
from tillwatch.functions.risk import is_within_dispute_window, days_to_chargeback
from tillwatch.functions.times import timestamp_literal
from tillwatch.operators.calendar import expand_lookback_days
from tillwatch.operators.dedup import first_per_key
from tillwatch.operators.joins import broadcast_if_small, lookup
from tillwatch.operators.sieve import transform_matching_rows, prefilter_by_keys
from tillwatch.operators.velocity import with_trailing_counts
from tillwatch.sources.table import Table

PROFILE_COLUMNS = ("category_name", "risk_tier", "historical_fraud_rate")
TOTAL_COLUMNS = ("chargeback_count", "chargeback_amount", "first_chargeback_date")


def aggregate_chargebacks(payments: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Return the count, amount and first date of in-window chargebacks per disputed payment."""
    daily_totals = chargebacks.groupBy("transaction_id", "chargeback_date").agg(
        count("*").alias("cases"), F.sum("amount_usd").alias("amount")
    )
    return (
        daily_totals.join(
            payments.select("transaction_id", "transaction_date"), "transaction_id"
        )
        .filter(is_within_dispute_window())
        .groupBy("transaction_id")
        .agg(
            F.sum("cases").alias("chargeback_count"),
            F.sum("amount").alias("chargeback_amount"),
            F.min("chargeback_date").alias("first_chargeback_date"),
        )
    )


def enrich(
    silver: DataFrame,
    profiles: DataFrame,
    chargebacks: DataFrame,
    since: date | None = None,
) -> DataFrame:
    """Add merchant profiles, chargeback totals and card velocity to silver rows.

    If ``since`` is given, only rows on or after that date are returned. Only the velocity step
    shuffles all payments, and it leaves each task with a narrow date range.
    """
    if since:
        # Velocity for the earliest dates needs a one-week lookback.
        lookback_start = date_sub(lit(since.isoformat()), policy.VELOCITY_DAYS)
        silver = silver.filter(col("transaction_date") >= lookback_start)
    profiles = broadcast_if_small(profiles.select("merchant_id", *PROFILE_COLUMNS))
    with_profiles = lookup(
        _with_chargeback_totals(silver, chargebacks), profiles, ["merchant_id"]
    )
    window_hours = policy.VELOCITY_HOURS
    payments = with_trailing_counts(
        with_profiles, "card_token", "transaction_ts", window_hours, by_period=True
    )
    if since:
        payments = payments.filter(col("transaction_date") >= since.isoformat())
    return payments.select(
        *silver.columns, *window_hours, *PROFILE_COLUMNS, *TOTAL_COLUMNS
    )


def write_enriched(
    silver: DataFrame,
    profiles: DataFrame,
    chargebacks: DataFrame,
    output_path: str,
    since: date | None = None,
) -> Table:
    """Write the enriched payments, overwriting only the date partitions present in the output."""
    table = Table(silver.sparkSession, output_path, partition_by=["transaction_date"])
    enriched = enrich(silver, profiles, chargebacks, since)
    table.overwrite_partitions(enriched, distribute=lambda df: df)
    return table


def dispute_window_start(as_of: date) -> date:
    """Return the earliest payment date that can still be disputed."""
    return as_of - timedelta(days=policy.CHARGEBACK_WINDOW_DAYS)


def reprocess_late_chargebacks(
    silver: DataFrame,
    profiles: DataFrame,
    chargebacks: DataFrame,
    output_path: str,
    as_of: date,
) -> Table:
    """Reprocess the date partitions within the dispute window, leaving older ones untouched."""
    return write_enriched(
        silver, profiles, chargebacks, output_path, dispute_window_start(as_of)
    )


def apply_new_chargebacks(
    chargebacks: DataFrame, enriched_path: str, ingested_since: datetime
) -> set[str]:
    """Update the enriched partitions affected by newly ingested chargebacks and return their names.

    This is an incremental alternative to ``reprocess_late_chargebacks``. It keeps the stored
    profiles and velocities, skips undisputed dates, and also updates older partitions if a bank's
    file arrived late.
    """
    table = Table(chargebacks.sparkSession, enriched_path)
    new_chargebacks = chargebacks.filter(
        col("ingestion_ts") >= timestamp_literal(ingested_since)
    )
    lookback_dates = expand_lookback_days(
        new_chargebacks,
        "chargeback_date",
        policy.CHARGEBACK_WINDOW_DAYS,
        "transaction_date",
    )
    payments = table.read(table.partitions_of(lookback_dates))
    candidates = prefilter_by_keys(payments, new_chargebacks.select("transaction_id"))
    disputes = new_chargebacks.select("transaction_id", "chargeback_date").distinct()
    partitions = table.partitions_of(
        candidates.join(disputes, "transaction_id").filter(is_within_dispute_window())
    )
    table.rewrite(
        partitions,
        lambda df: _with_chargeback_totals(df.drop(*TOTAL_COLUMNS), chargebacks),
    )
    return partitions


def match_chargebacks(
    chargebacks: DataFrame, facts: DataFrame, silver: DataFrame
) -> DataFrame:
    """Join chargebacks to payments, preferring warehouse facts over silver, and add ``match_status``."""
    detail_columns = ["transaction_date", "merchant_id", "channel"]
    sources = [
        payments.select(
            "transaction_id", *detail_columns, lit(preference).alias("preference")
        )
        for preference, payments in enumerate([facts, silver])
    ]
    disputed_ids = chargebacks.select("transaction_id")
    prefiltered = prefilter_by_keys(DataFrame.union(*sources), disputed_ids)
    candidates = prefiltered.join(disputed_ids.distinct(), "transaction_id")
    payments = first_per_key(candidates, ["transaction_id"], ["preference"])
    status = (
        when(col("preference").isNull(), "no_transaction")
        .when(is_within_dispute_window(), "matched")
        .when(days_to_chargeback() < 0, "early")
        .otherwise("late")
    )
    return lookup(chargebacks, payments, ["transaction_id"]).select(
        "chargeback_id",
        "transaction_id",
        "chargeback_date",
        "reason_code",
        "amount_usd",
        *detail_columns,
        days_to_chargeback().alias("days_to_file"),
        status.alias("match_status"),
    )


def write_matched_chargebacks(
    chargebacks: DataFrame, facts: DataFrame, silver: DataFrame, output_path: str
) -> Table:
    """Overwrite the matched chargebacks table."""
    table = Table(silver.sparkSession, output_path)
    table.overwrite(match_chargebacks(chargebacks, facts, silver))
    return table


def _with_chargeback_totals(payments: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Add the ``TOTAL_COLUMNS`` without shuffling undisputed payments."""

    def join_totals(disputed: DataFrame) -> DataFrame:
        return disputed.join(
            aggregate_chargebacks(disputed, chargebacks), "transaction_id", "left"
        )

    disputed_ids = chargebacks.select("transaction_id")
    return transform_matching_rows(
        payments, disputed_ids, join_totals, ["transaction_date"]
    ).withColumns(
        {
            "chargeback_count": zeroifnull("chargeback_count"),
            "chargeback_amount": to_money("chargeback_amount"),
        }
    )
