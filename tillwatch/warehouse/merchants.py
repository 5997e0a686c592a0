"""The merchant dimension, maintained as a type 2 slowly changing dimension (SCD2)."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    desc,
    explode,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from tillwatch.functions.numbers import total
from tillwatch.operators.dedup import first_per_key
from tillwatch.operators.intervals import max_per_span
from tillwatch.operators.joins import lookup
from tillwatch.operators.running import with_serial_numbers
from tillwatch.sources.scratch import materialize
from tillwatch.warehouse.catalog import Warehouse

# A change in any of these columns creates a new version.
TRACKED_COLUMNS = (
    "merchant_name",
    "category_code",
    "category_name",
    "risk_tier",
    "country_code",
)

# Columns added to payments by the as-of join. The surrogate key comes first and breaks ties.
VERSION_COLUMNS = ("merchant_sk", "merchant_name", "category_name", "risk_tier")

OPEN_END_DATE = date(9999, 12, 31)

AUDIT_DAYS = 30


def current_versions(merchants: DataFrame) -> DataFrame:
    """Return each merchant's current row, taking the highest surrogate key if there are several."""
    return first_per_key(
        merchants.filter("is_current"), ["merchant_id"], [desc("merchant_sk")]
    )


def apply_syncs(merchants: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the dimension with all syncs applied in date order in a single pass.

    A sync that differs from the previous version expires it and inserts one with a higher surrogate
    key. Syncs no newer than the current version are ignored, so the operation is idempotent.
    """
    changes = materialize(_detect_changes(merchants, feed))
    max_surrogate_key = merchants.agg(zeroifnull(F.max("merchant_sk"))).scalar()
    new_versions = with_serial_numbers(
        changes, "merchant_id", "sync_date", "serial"
    ).select(
        (max_surrogate_key + col("serial")).alias("merchant_sk"),
        "merchant_id",
        "sent.*",
        "onboarding_date",
        "city",
        col("next_change").isNull().alias("is_current"),
        col("sync_date").alias("effective_from"),
        coalesce("next_change", lit(OPEN_END_DATE)).alias("effective_to"),
    )
    expiry_dates = changes.groupBy("merchant_sk").agg(
        F.min("sync_date").alias("closed_on")
    )
    existing_versions = merchants.join(expiry_dates, "merchant_sk", "left").withColumns(
        {
            "is_current": col("is_current") & col("closed_on").isNull(),
            "effective_to": coalesce("closed_on", "effective_to"),
        }
    )
    return existing_versions.drop("closed_on").unionByName(new_versions)


def merge_syncs(warehouse: Warehouse, feed: DataFrame) -> int:
    """Atomically merge merchant syncs into the dimension table and return its row count."""
    return warehouse.table("dim_merchants").rewrite(
        None, lambda existing: apply_syncs(existing, feed)
    )


def build_version_timeline(merchants: DataFrame) -> DataFrame:
    """Return each merchant's history as non-overlapping intervals with the effective ``version``.

    Overlapping versions are resolved by latest start date, then by highest surrogate key.
    """
    sortable_version = struct(
        "effective_from", struct(*VERSION_COLUMNS).alias("details")
    )
    versions = merchants.withColumns(
        {
            "effective_to": coalesce("effective_to", date_add(lit(OPEN_END_DATE), 1)),
            "version": sortable_version,
        }
    )
    intervals = max_per_span(
        versions, "merchant_id", "effective_from", "effective_to", "version"
    )
    return intervals.withColumn("version", col("version.details"))


def with_version_as_of(payments: DataFrame, merchants: DataFrame) -> DataFrame:
    """Add the merchant version as of each transaction date, plus the merchant's current risk tier.

    Overlaps are resolved on the dimension first, so payments need no deduplication after the join.
    """
    intervals = materialize(build_version_timeline(merchants)).withColumnRenamed(
        "merchant_id", "span_of"
    )
    transaction_date = col("transaction_date")
    join_conditions = [
        col("merchant_id") == col("span_of"),
        col("span_from") <= transaction_date,
        transaction_date < col("span_to"),
    ]
    enriched = payments.join(intervals, join_conditions, "left").select(
        *payments.columns, "version.*"
    )
    current_tiers = current_versions(merchants).select(
        "merchant_id", col("risk_tier").alias("current_risk_tier")
    )
    return lookup(enriched, current_tiers, ["merchant_id"])


def audit_tier_changes(
    merchants: DataFrame, payments: DataFrame, days: int = AUDIT_DAYS
) -> DataFrame:
    """Return each tier change with payment and fraud counts for the ``days`` before and after it."""
    merchant_window = Window.partitionBy("merchant_id").orderBy(
        "effective_from", "merchant_sk"
    )
    changes = (
        merchants.withColumn("previous", lag(struct("risk_tier")).over(merchant_window))
        .filter(col("previous") != struct("risk_tier"))
        .select(
            "merchant_sk",
            "merchant_id",
            col("effective_from").alias("changed_on"),
            col("previous.risk_tier").alias("old_tier"),
            col("risk_tier").alias("new_tier"),
        )
    )
    daily_counts = payments.groupBy("merchant_id", "transaction_date").agg(
        count("*").alias("transactions"), count_if("is_fraudulent").alias("fraud")
    )
    audit_dates = sequence(
        date_sub("changed_on", days), date_add("changed_on", days - 1)
    )
    is_before_change = col("transaction_date") < col("changed_on")
    aggregations = [
        total(when(in_period, col(metric))).alias(f"{metric}_{period}")
        for period, in_period in [
            ("before", is_before_change),
            ("after", ~is_before_change),
        ]
        for metric in ("transactions", "fraud")
    ]
    return (
        changes.withColumn("transaction_date", explode(audit_dates))
        .join(daily_counts, ["merchant_id", "transaction_date"], "left")
        .groupBy(*changes.columns)
        .agg(*aggregations)
    )


def _detect_changes(merchants: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the syncs that change a tracked column, with the current version's surrogate key."""
    valid_rows = feed.filter(col("merchant_id") != "").withColumnRenamed(
        "country", "country_code"
    )
    syncs = first_per_key(
        valid_rows, ["merchant_id", "sync_date"], [desc("feed_seq")]
    ).select("merchant_id", "sync_date", struct(*TRACKED_COLUMNS).alias("sent"))
    current = current_versions(merchants).withColumn("stored", struct(*TRACKED_COLUMNS))
    merchant_window = Window.partitionBy("merchant_id").orderBy("sync_date")
    return (
        syncs.join(current, "merchant_id", "left")
        .filter(
            col("merchant_sk").isNull() | (col("sync_date") > col("effective_from"))
        )
        .withColumn("previous", coalesce(lag("sent").over(merchant_window), "stored"))
        .filter(~col("sent").eqNullSafe(col("previous")))
        .select(
            *syncs.columns,
            "merchant_sk",
            "onboarding_date",
            "city",
            lead("sync_date").over(merchant_window).alias("next_change"),
        )
    )
