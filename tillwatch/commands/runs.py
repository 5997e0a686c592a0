"""Commands that run multi-job pipelines or a named query."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillwatch.discovery import discover_queries
from tillwatch.lake.layout import LakePaths
from tillwatch.plans import intraday, nightly
from tillwatch.plans.backfill import run_backfill
from tillwatch.plans.batch_path import run_with_monitoring
from tillwatch.sources import schemas
from tillwatch.sources.readers import read_files
from tillwatch.streaming.points import MetricPointStore
from tillwatch.warehouse.catalog import Warehouse


def query(spark: SparkSession, name: str, data: str) -> DataFrame:
    """Run a named query on a data directory and show the result or write it to a new directory."""
    queries = discover_queries()
    if name not in queries:
        raise SystemExit(f"unknown query {name}; choose from {', '.join(queries)}")
    return queries[name](spark, data)


def run_nightly(
    spark: SparkSession,
    day: date,
    source: str,
    chargebacks: str,
    alerts: str,
    lake: str,
    warehouse: str,
    checkpoint: str | None = None,
    run_id: str | None = None,
    retry_seconds: float = nightly.FIRST_RETRY_DELAY.total_seconds(),
    merchants: str | None = None,
    card_bins: str | None = None,
    profiles: str | None = None,
    points: str | None = None,
):
    """Run the nightly pipeline from bronze through the view refresh.

    With a checkpoint, only new files are read and changed dates reprocessed. With merchants, card
    BINs and profiles, the run also refreshes the dimensions, enrichment, matched chargebacks, all
    gold tables and the forecast. A task failure is recorded in the metric store (the lake's by
    default) and raises an alarm in the lake. Reuse a run ID to resume that run.
    """
    dimension_feeds = None
    if merchants and card_bins and profiles:
        merchant_syncs_df = read_files(spark, merchants, schemas.MERCHANT_SYNC)
        card_bins_df = read_files(spark, card_bins, schemas.CARD_BIN)
        dimension_feeds = nightly.DimensionFeeds(
            merchant_syncs_df, card_bins_df, profiles
        )
    elif merchants or card_bins or profiles:
        raise SystemExit("give --merchants, --card-bins and --profiles together")
    inputs = (
        day,
        source,
        read_files(spark, chargebacks, schemas.CHARGEBACK),
        read_files(spark, alerts, schemas.ALERT),
        LakePaths(lake),
        Warehouse(spark, warehouse),
        timedelta(seconds=retry_seconds),
        dimension_feeds,
    )
    if checkpoint:
        run = nightly.IncrementalRun(*inputs, checkpoint=checkpoint)
    else:
        run = nightly.NightlyRun(*inputs)
    metric_store = MetricPointStore(spark, points or run.lake.points)
    nightly.require_success(run_with_monitoring(run, metric_store, run_id))


def run_intraday(
    spark: SparkSession, source: str, lake: str, warehouse: str, checkpoint: str
):
    """Process new bronze files through silver, gold and the warehouse into the dashboard views."""
    intraday.catch_up(source, LakePaths(lake), Warehouse(spark, warehouse), checkpoint)


def backfill(
    spark: SparkSession, source: str, lake: str, run_time: datetime | None = None
) -> DataFrame:
    """Build silver and gold from raw payments and show the period's headline KPIs."""
    return run_backfill(spark, source, lake, run_time)
