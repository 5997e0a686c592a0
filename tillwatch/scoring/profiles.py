"""The merchant profile lookup table used for scoring."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, count_if, desc, lit, when

from tillwatch.operators.dedup import first_per_key
from tillwatch.operators.joins import lookup, stream_lookup
from tillwatch.operators.merge import upsert
from tillwatch.sources import schemas
from tillwatch.sources.table import Table

log = logging.getLogger(__name__)

PROFILE_SCHEMA = schemas.schema_of(
    merchant_id=schemas.STRING,
    merchant_name=schemas.STRING,
    category_code=schemas.STRING,
    category_name=schemas.STRING,
    country=schemas.STRING,
    historical_fraud_rate=schemas.RATE,
    risk_tier=schemas.STRING,
)

# Store the sync date and sequence so that a late-arriving older sync cannot overwrite a profile.
STORED_PROFILE_SCHEMA = schemas.schema_of(
    PROFILE_SCHEMA, sync_date=schemas.DATE, feed_seq=schemas.BIGINT
)


class SeedCounts(NamedTuple):
    """Counts of distinct merchants in the feed and of feed rows without a merchant id."""

    written: int
    errors: int


def profile_table(spark: SparkSession, path: str) -> Table:
    """Return the profile table, which has one row per ``merchant_id``."""
    return Table(spark, path, STORED_PROFILE_SCHEMA)


def latest_profiles(feed: DataFrame) -> DataFrame:
    """Return the latest profile per merchant. A sync replaces every field, including with nulls."""
    fraud_rate = col("base_fraud_rate").try_cast(schemas.RATE)
    valid_df = feed.filter(_has_merchant_id()).withColumn(
        "historical_fraud_rate", fraud_rate
    )
    return _latest_per_merchant(valid_df.select(STORED_PROFILE_SCHEMA.names))


def seed_profiles(feed: DataFrame, table: Table, dry_run: bool = False) -> SeedCounts:
    """Upsert merchant syncs into the profile table. A dry run returns counts without writing."""
    merchant_id = when(_has_merchant_id(), col("merchant_id"))
    counts_df = feed.agg(count_distinct(merchant_id), count_if(merchant_id.isNull()))
    counts = SeedCounts(*counts_df.first())
    if not dry_run:
        upsert(table, latest_profiles(feed), ["merchant_id"], _latest_per_merchant)
    log.info("%s merchant profiles: %s", "Would seed" if dry_run else "Seeded", counts)
    return counts


def with_profile(payments: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add ``risk_tier``, ``historical_fraud_rate`` and ``profile_found`` to a batch or stream."""
    profile_lookup = profiles.select(
        "merchant_id",
        "risk_tier",
        "historical_fraud_rate",
        lit(True).alias("profile_found"),
    )
    if payments.isStreaming:
        profiled = stream_lookup(
            payments, profile_lookup, ["merchant_id"], spread_by="sequence_number"
        )
    else:
        profiled = lookup(payments, profile_lookup, ["merchant_id"])
    return profiled.fillna(False, ["profile_found"])


def _has_merchant_id() -> Column:
    return col("merchant_id") != ""


def _latest_per_merchant(profiles: DataFrame) -> DataFrame:
    return first_per_key(
        profiles, ["merchant_id"], [desc("sync_date"), desc("feed_seq")]
    )
