"""Audits for raw card numbers, missing decisions and landing delays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, unix_micros

from tillwatch import policy
from tillwatch.functions import times
from tillwatch.functions.cards import extract_card_digits, is_card_number, mask_digits
from tillwatch.functions.numbers import floor_div, share
from tillwatch.lake import cleaning


def find_raw_card_numbers(payments_df: DataFrame, table_name: str) -> DataFrame:
    """Find payments whose token is a raw card number, masking it before the shuffle."""
    token = col("card_token")
    return (
        payments_df.filter(is_card_number(token))
        .groupBy(
            lit(table_name).alias("table_name"),
            "transaction_id",
            "merchant_id",
            mask_digits(extract_card_digits(token)).alias("masked_number"),
        )
        .agg(count("*").alias("row_count"))
    )


def reconcile_decisions(
    decisions_df: DataFrame, facts_df: DataFrame, bronze_df: DataFrame
) -> DataFrame:
    """Count loaded, lake-only, missing and mismatched decisions per scoring date."""
    fact_decisions_df = facts_df.select(
        "transaction_id", struct("fraud_decision", "fraud_score").alias("fact")
    )
    bronze_ids_df = bronze_df.select(
        "transaction_id", lit(True).alias("landed")
    ).distinct()
    in_warehouse = col("fact").isNotNull()
    in_lake = col("landed").isNotNull()
    same_decision = col("decision").eqNullSafe(col("fact.fraud_decision"))
    same_score = col("fraud_score").eqNullSafe(col("fact.fraud_score"))
    return (
        decisions_df.join(fact_decisions_df, "transaction_id", "left")
        .join(bronze_ids_df, "transaction_id", "left")
        .groupBy(times.utc_date("scored_at").alias("scored_date"))
        .agg(
            count("*").alias("decisions"),
            count_if(in_warehouse).alias("in_warehouse"),
            count_if(~in_warehouse & in_lake).alias("lake_only"),
            count_if(~in_warehouse & ~in_lake).alias("missing"),
            count_if(in_warehouse & ~same_decision).alias("decision_mismatches"),
            count_if(in_warehouse & ~same_score).alias("score_mismatches"),
        )
    )


def compute_landing_delays(bronze_df: DataFrame) -> DataFrame:
    """Compute landing delay metrics per payment date for valid, deduplicated payments."""
    deduplicated_df = cleaning.deduplicate_payments(cleaning.get_valid_rows(bronze_df))
    delay_micros = times.micros_between("paid_at", "arrival_ts")
    on_time = delay_micros <= policy.LANDING_TARGET_MINUTES * times.MINUTE
    next_midnight = (times.period_number("paid_at", times.DAY) + 1) * times.DAY
    nightly_cutoff = next_midnight + policy.NIGHTLY_RUN_HOUR * times.HOUR
    missed_cutoff = unix_micros("arrival_ts") > nightly_cutoff
    return deduplicated_df.groupBy(
        times.utc_date("paid_at").alias("transaction_date")
    ).agg(
        count("*").alias("total_transactions"),
        count_if(on_time).alias("on_time"),
        share(on_time).alias("on_time_share"),
        count_if(delay_micros < 0).alias("ahead_of_clock"),
        count_if(missed_cutoff).alias("missed_nightly_run"),
        floor_div(F.max(delay_micros), times.SECOND).alias("max_delay_seconds"),
    )
