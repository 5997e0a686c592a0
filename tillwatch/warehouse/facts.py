"""Loads for the three fact tables. Each load is atomic and idempotent."""

import logging
from collections.abc import Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, desc, lit, struct, trunc, when

from tillwatch.functions.times import utc_date
from tillwatch.operators.dedup import first_per_key
from tillwatch.operators.merge import filter_new_rows, upsert
from tillwatch.operators.sieve import transform_matching_rows, prefilter_by_keys
from tillwatch.session import run_concurrently
from tillwatch.sources import schemas
from tillwatch.sources.scratch import materialize, working_copies
from tillwatch.sources.table import MicroBatchId, Table
from tillwatch.warehouse import staging
from tillwatch.warehouse.catalog import REVIEW_SNAPSHOT_SCHEMA, Warehouse

log = logging.getLogger(__name__)

# In load order: chargebacks load first because they are used to flag payments.
FACT_TABLES = ("fct_chargebacks", "fct_transactions", "fct_fraud_alerts")

_REVIEW_COLUMNS = ("analyst_action", "review_ts", "resolution", "reviewed_as")


class Feeds(NamedTuple):
    """Source feeds for a load. Only the feeds for the selected tables are required."""

    silver: DataFrame | None = None
    chargebacks: DataFrame | None = None
    alerts: DataFrame | None = None

    def of(self, table_name: str) -> DataFrame:
        """Return the feed for a fact table, raising ``ValueError`` if it was not provided."""
        feed = dict(zip(FACT_TABLES, (self.chargebacks, self.silver, self.alerts)))[
            table_name
        ]
        if feed is None:
            raise ValueError(f"no feed was given for {table_name}")
        return feed


def deduplicate_chargebacks(feed: DataFrame) -> DataFrame:
    """Return the earliest ingested record for each chargeback."""
    return first_per_key(
        feed, ["chargeback_id"], ["ingestion_ts", *schemas.CHARGEBACK.names]
    )


def get_alerts_with_latest_review(feed: DataFrame) -> DataFrame:
    """Return each alert's first record with its latest review, regardless of when that arrived."""
    return _merge_alert_rows(_with_review_snapshot(feed)).drop("reviewed_as")


def load(
    warehouse: Warehouse,
    feeds: Feeds,
    dates: Collection[date] | None = None,
    tables: Collection[str] = ("fct_transactions",),
    dry_run: bool = False,
) -> dict[str, int]:
    """Load the selected fact tables and return the number of rows inserted into each.

    ``dates`` limits the payments to those transaction dates. A dry run writes nothing and
    returns the number of rows that would be inserted.
    """
    if unknown_tables := set(tables) - set(FACT_TABLES):
        raise ValueError(f"not fact tables: {sorted(unknown_tables)}")
    if dates is not None and feeds.silver is not None:
        date_filter = col("transaction_date").isin(list(dates))
        feeds = feeds._replace(silver=feeds.silver.filter(date_filter))
    selected_feeds = {name: feeds.of(name) for name in FACT_TABLES if name in tables}
    if dry_run:
        insert_counts = {
            name: _count_new_rows(warehouse, name, feed)
            for name, feed in selected_feeds.items()
        }
    else:
        insert_counts = {
            name: _load_table(warehouse, name, feeds) for name in selected_feeds
        }
    log.info("%s: %s", "Would add" if dry_run else "Added", insert_counts)
    return insert_counts


def load_chargebacks(warehouse: Warehouse, feed: DataFrame) -> None:
    """Append new chargebacks, ignoring redeliveries of those already loaded."""
    table = warehouse.table("fct_chargebacks")
    table.append(
        filter_new_rows(deduplicate_chargebacks(feed), table.read(), ["chargeback_id"])
    )


def load_alerts(warehouse: Warehouse, feed: DataFrame) -> None:
    """Upsert alerts: insert new ones and update the reviews of existing ones."""
    upsert(
        warehouse.table("fct_fraud_alerts"),
        _to_stored_alerts(feed),
        ["alert_id"],
        _merge_alert_rows,
    )


def insert_alerts(table: Table, alerts: DataFrame, batch_id: MicroBatchId) -> int:
    """Insert the new alerts from a deduplicated micro-batch and return the number inserted."""
    existing = prefilter_by_keys(table.read(), alerts.select("alert_id"))
    return table.append(
        _to_stored_alerts(filter_new_rows(alerts, existing, ["alert_id"])), batch_id
    )


def load_payments(
    warehouse: Warehouse,
    silver: DataFrame,
    chargeback_feed: DataFrame | None = None,
    flag_history: bool = True,
) -> None:
    """Stage silver rows, then insert new payments and flag chargebacks in one atomic write.

    Staged rows never replace existing ones. The staging table is cleared even if the load fails.
    New rows are matched against all known chargebacks. Existing rows are matched against
    ``chargeback_feed``, or all loaded chargebacks if no feed is given, and are left unchanged
    when ``flag_history`` is false.
    """
    staging_table = warehouse.table("fct_transactions_staging")
    fact_table = warehouse.table("fct_transactions")
    disputed_ids = backfill_ids = warehouse.read("fct_chargebacks").select(
        "transaction_id"
    )
    if chargeback_feed is not None:
        backfill_ids = chargeback_feed.select("transaction_id")
        disputed_ids = disputed_ids.union(backfill_ids)
    try:
        if not staging_table.read().isEmpty():
            staging_table.clear()
        run_concurrently(
            warehouse.spark,
            lambda: staging_table.append(staging.stage(silver)),
            lambda: record_rejects(warehouse, silver),
        )
        _insert_and_flag(
            fact_table,
            staging_table.read(),
            disputed_ids,
            backfill_ids if flag_history else backfill_ids.limit(0),
        )
    finally:
        staging_table.clear()


def record_rejects(warehouse: Warehouse, silver: DataFrame) -> None:
    """Append silver values that do not fit the fact table to the reject table, without duplicates."""
    table = warehouse.table("fct_transactions_rejects")
    new_rejects = filter_new_rows(
        staging.rejects(silver), table.read(), ["transaction_id", "column_name"]
    )
    if count := table.append(new_rejects.hint("rebalance")):
        log.warning(
            "%d silver values do not fit the warehouse; see %s", count, table.path
        )


def flag_chargebacks(warehouse: Warehouse, chargeback_feed: DataFrame) -> DataFrame:
    """Flag existing disputed payments as charged back and fraudulent, and return the changes."""
    fact_table = warehouse.table("fct_transactions")
    chargeback_counts = chargeback_feed.groupBy("transaction_id").agg(
        count_distinct("chargeback_id").alias("chargeback_count")
    )
    payments_to_flag = materialize(
        fact_table.read()
        .filter(~col("chargeback_flag"))
        .join(chargeback_counts, "transaction_id")
        .withColumnRenamed("is_fraudulent", "was_fraudulent")
        .select(
            "transaction_id", "transaction_date", "was_fraudulent", "chargeback_count"
        )
    )
    affected_partitions = fact_table.partitions_of(payments_to_flag)
    fact_table.rewrite(
        affected_partitions,
        lambda existing: _with_chargeback_flags_low_shuffle(existing, payments_to_flag),
    )
    return (
        fact_table.read(affected_partitions)
        .join(payments_to_flag.drop("transaction_date"), "transaction_id")
        .select(
            "transaction_id",
            "transaction_date",
            "merchant_id",
            "amount_usd",
            "was_fraudulent",
            "chargeback_flag",
            "is_fraudulent",
            "chargeback_count",
        )
    )


def _with_review_snapshot(feed: DataFrame) -> DataFrame:
    return feed.withColumn("reviewed_as", struct(*REVIEW_SNAPSHOT_SCHEMA.names))


def _to_stored_alerts(alerts: DataFrame) -> DataFrame:
    month = trunc(utc_date("alert_ts"), "month")
    return _with_review_snapshot(alerts).withColumn("alert_month", month)


def _merge_alert_rows(rows: DataFrame) -> DataFrame:
    """Merge feed and/or existing rows into one per alert, independent of how the feed was batched."""
    original_alerts = first_per_key(
        rows, ["alert_id"], ["ingestion_ts", *REVIEW_SNAPSHOT_SCHEMA.names]
    )
    tiebreakers = [
        *(f"reviewed_as.{name}" for name in REVIEW_SNAPSHOT_SCHEMA.names),
        "analyst_action",
        "resolution",
    ]
    reviews = rows.filter(col("review_ts").isNotNull())
    latest_reviews = first_per_key(
        reviews, ["alert_id"], [desc("review_ts"), *tiebreakers]
    )
    return (
        original_alerts.drop(*_REVIEW_COLUMNS)
        .join(latest_reviews.select("alert_id", *_REVIEW_COLUMNS), "alert_id", "left")
        .select(rows.columns)
    )


def _insert_and_flag(
    fact_table: Table,
    staged: DataFrame,
    disputed_ids: DataFrame,
    backfill_ids: DataFrame,
) -> None:
    """Insert new rows and rewrite only the partitions where ``backfill_ids`` changes a flag."""
    with working_copies(fact_table.spark) as materialize_temp:
        affected_payments = materialize_temp(
            _get_affected_payments(fact_table.read(), staged, backfill_ids)
        )

        def prepare_inserts(rows: DataFrame) -> DataFrame:
            new_payments = rows.join(
                affected_payments.filter("is_staged"), "transaction_id", "left_anti"
            )
            return _with_chargeback_flags(new_payments, disputed_ids.distinct())

        candidate_ids = affected_payments.select("transaction_id").union(disputed_ids)
        inserts = transform_matching_rows(
            staged, candidate_ids, prepare_inserts, fact_table.partition_by
        )
        payments_to_flag = affected_payments.filter(~col("is_staged"))
        fact_table.rewrite(
            fact_table.partitions_of(payments_to_flag),
            lambda existing: _with_chargeback_flags_low_shuffle(
                existing, payments_to_flag
            ).unionByName(inserts),
        )


def _get_affected_payments(
    history: DataFrame, staged: DataFrame, backfill_ids: DataFrame
) -> DataFrame:
    """Return the existing payments that are staged again or newly disputed.

    All historical IDs are scanned, but both join sides are prefiltered to minimize the shuffle.
    """
    staged_ids = staged.select("transaction_id")
    candidate_ids = staged_ids.withColumn("is_staged", lit(True))
    candidate_ids = candidate_ids.union(
        backfill_ids.distinct().withColumn("is_staged", lit(False))
    )
    existing = prefilter_by_keys(history, staged_ids.union(backfill_ids))
    return (
        existing.join(
            prefilter_by_keys(candidate_ids, existing.select("transaction_id")),
            "transaction_id",
        )
        .filter(col("is_staged") | ~col("chargeback_flag"))
        .select("transaction_id", "transaction_date", "is_staged")
    )


def _with_chargeback_flags_low_shuffle(
    payments: DataFrame, payments_to_flag: DataFrame
) -> DataFrame:
    """Apply ``_with_chargeback_flags`` without shuffling the undisputed payments."""
    disputed_ids = payments_to_flag.select("transaction_id")
    return transform_matching_rows(
        payments,
        disputed_ids,
        lambda rows: _with_chargeback_flags(rows, payments_to_flag),
        ["transaction_date"],
    )


def _with_chargeback_flags(payments: DataFrame, disputed_ids: DataFrame) -> DataFrame:
    """Flag the payments in ``disputed_ids``, which must be unique. A null chargeback flag stays null."""
    dispute_lookup = disputed_ids.select("transaction_id", lit(True).alias("disputed"))
    should_flag = col("disputed") & ~col("chargeback_flag")
    flags = {
        name: when(should_flag, True).otherwise(col(name))
        for name in ("chargeback_flag", "is_fraudulent")
    }
    return (
        payments.join(dispute_lookup, "transaction_id", "left")
        .withColumns(flags)
        .drop("disputed")
    )


def _load_table(warehouse: Warehouse, table_name: str, feeds: Feeds) -> int:
    feed = feeds.of(table_name)
    count_before = warehouse.read(table_name).count()
    if table_name == "fct_transactions":
        load_payments(warehouse, feed, feeds.chargebacks)
    elif table_name == "fct_chargebacks":
        load_chargebacks(warehouse, feed)
    else:
        load_alerts(warehouse, feed)
    return warehouse.read(table_name).count() - count_before


def _count_new_rows(warehouse: Warehouse, table_name: str, feed: DataFrame) -> int:
    existing = warehouse.read(table_name)
    incoming = staging.stage(feed) if table_name == "fct_transactions" else feed
    key_columns = existing.columns[:1]
    return filter_new_rows(
        incoming.select(key_columns).distinct(), existing, key_columns
    ).count()
