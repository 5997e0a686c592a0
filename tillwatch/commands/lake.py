"""Commands that maintain the bronze, silver and gold layers."""

import os
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwatch.lake import (
    bronze,
    compaction,
    enrichment,
    gold,
    schema_drift,
    silver,
    tokenization,
)
from tillwatch.lake.evolution import SchemaRegistry, VersionedPayments
from tillwatch.lake.layout import LakePaths
from tillwatch.quality import suites
from tillwatch.scoring.profiles import PROFILE_SCHEMA
from tillwatch.sources import schemas
from tillwatch.sources.readers import read_files
from tillwatch.sources.table import Table
from tillwatch.streaming import landing
from tillwatch.warehouse.catalog import Warehouse

# Read the secret from the environment, as CLI arguments appear in process lists and scheduler logs.
SECRET_ENV_VAR = "TILLWATCH_TOKEN_SECRET"


def tokenize(spark: SparkSession, source: str, output: str):
    """Replace card numbers and names with tokens, keyed by $TILLWATCH_TOKEN_SECRET."""
    if not (secret := os.environ.get(SECRET_ENV_VAR)):
        raise SystemExit(f"set {SECRET_ENV_VAR}")
    payments_df = read_files(spark, source, schemas.GATEWAY_PAYMENT)
    tokenization.write_tokenized(payments_df, output, secret)


def evolve_schema(spark: SparkSession, lake: str, admit: str | None = None):
    """Register any new fields, then write newly landed payments with the latest schema version.

    Pass new fields to --admit as DDL, e.g. "device_id string, step_up struct<passed: boolean>".
    They are backfilled from bronze for existing payments.
    """
    paths = LakePaths(lake)
    registry = SchemaRegistry(spark, paths.schema_versions)
    payments = VersionedPayments(spark, paths.versioned, registry)
    landed_df = landing.read_landed_records(spark, paths.bronze)
    if admit:
        fields = {
            field.name: field
            for field in [*registry.schema(), *StructType.fromDDL(admit)]
        }
        registry.register(StructType(list(fields.values())))
        payments.backfill(landed_df)
    return payments.add(landed_df)


def discover_schema(spark: SparkSession, stream: str, lake: str) -> DataFrame:
    """Report schema drift in producer payloads and extend the stored bronze schema."""
    records_df = read_files(spark, stream, schemas.STREAM_RECORD)
    return schema_drift.discover_schema(records_df, LakePaths(lake).bronze_schema)


def conform(spark: SparkSession, lake: str):
    """Parse landed JSON payloads into typed columns using the registered schema."""
    paths = LakePaths(lake)
    bronze.conform_landed(
        landing.read_landed_records(spark, paths.bronze), paths.conformed
    )


def bronze_to_silver(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    run_time: datetime | None = None,
    file_format: str = "parquet",
):
    """Clean raw payments from "parquet" or "json" files and overwrite their date partitions."""
    return silver.bronze_to_silver(
        spark, source, output, quarantine, run_time, file_format
    )


def merge_new_files(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    checkpoint: str,
    files_per_batch: int | None = None,
):
    """Incrementally merge unprocessed bronze files into silver."""
    silver.process_new_files(
        spark, source, output, quarantine, checkpoint, files_per_batch
    )


def reprocess_window(
    spark: SparkSession, source: str, table: str, start: datetime, end: datetime
) -> DataFrame:
    """Rebuild the silver date partitions affected by bronze rows that arrived in a time window."""
    return silver.reprocess_window(spark, source, table, start, end)


def enrich(
    spark: SparkSession,
    lake: str,
    warehouse: str,
    profiles: str,
    as_of: date | None = None,
):
    """Enrich silver with merchant profiles, chargebacks and velocity features.

    Processes the whole table by default, or only the 45 days up to --as-of if it is set.
    """
    paths = LakePaths(lake)
    enrichment.write_enriched(
        silver.read_silver(spark, paths.silver),
        read_files(spark, profiles, PROFILE_SCHEMA),
        Warehouse(spark, warehouse).read("fct_chargebacks"),
        paths.enriched,
        since=enrichment.dispute_window_start(as_of) if as_of else None,
    )


def apply_chargebacks(
    spark: SparkSession, lake: str, warehouse: str, landed_from: datetime
):
    """Update only the enriched partitions affected by chargebacks landed since a given time."""
    chargebacks_df = Warehouse(spark, warehouse).read("fct_chargebacks")
    enrichment.apply_new_chargebacks(
        chargebacks_df, LakePaths(lake).enriched, landed_from
    )


def match_chargebacks(spark: SparkSession, lake: str, warehouse: str):
    """Join each loaded chargeback to its disputed payment and write the result."""
    paths = LakePaths(lake)
    catalog = Warehouse(spark, warehouse)
    enrichment.write_matched_chargebacks(
        catalog.read("fct_chargebacks"),
        catalog.read("fct_transactions"),
        silver.read_silver(spark, paths.silver),
        paths.chargebacks_matched,
    )


def silver_to_gold(
    spark: SparkSession,
    source: str,
    output: str,
    tables: Sequence[str] = gold.CORE_TABLES,
):
    """Rebuild gold tables from the stored silver table."""
    return gold.silver_to_gold(spark, source, output, tables)


def check_quality(spark: SparkSession, lake: str, day: date):
    """Run data quality checks on silver and gold.

    Includes a silver freshness check as of --day. The command fails if any critical check fails.
    """
    paths = LakePaths(lake)
    results = {
        "silver": suites.silver_suite(
            silver.read_silver(spark, paths.silver), as_of=day
        ),
        "gold": suites.gold_suite(
            gold.read_gold(spark, paths.gold, "kpi_daily"),
            gold.read_gold(spark, paths.gold, "merchant_risk_profiles"),
        ),
    }
    suites.enforce(suites.store_report(results, paths.quality_reports, day))


def compact(
    spark: SparkSession,
    table: str,
    target_bytes: int = compaction.TARGET_FILE_BYTES,
    quiet_minutes: float = 30,
):
    """Compact a table's small files, skipping partitions with recent writes."""
    compaction.compact(
        Table(spark, table), target_bytes, timedelta(minutes=quiet_minutes)
    )
