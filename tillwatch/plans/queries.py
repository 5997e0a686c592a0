"""Entry points that run the end-to-end pipelines against a data directory."""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillwatch.dataset import PROCESSING_DATE, RUN_TIME, Dataset
from tillwatch.lake.layout import LakePaths
from tillwatch.lake.silver import read_silver
from tillwatch.plans import backfill, batch_path, nightly
from tillwatch.session import run_concurrently
from tillwatch.sources.readers import create_literal_df
from tillwatch.sources.scratch import new_workspace
from tillwatch.streaming.points import MetricPointStore
from tillwatch.warehouse.catalog import Warehouse


def bronze_to_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run bronze to gold and return one row with the period's headline KPIs."""
    bronze_path = Dataset(spark, data_dir).path("bronze_transactions")
    return backfill.run_backfill(
        spark, bronze_path, new_workspace(spark, "lake"), RUN_TIME
    )


def stream_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and incrementally clean the stream, and return the silver table."""
    lake_root = new_workspace(spark, "lake")
    stream_df = Dataset(spark, data_dir).stream()
    backfill.silver_from_stream(
        stream_df, lake_root, f"{lake_root}/checkpoint", RUN_TIME
    )
    return read_silver(spark, LakePaths(lake_root).silver)


def daily_run(
    spark: SparkSession, data_dir: str, processing_date: date = PROCESSING_DATE
) -> DataFrame:
    """Run the nightly pipeline on a copy of the warehouse and return the task outcomes."""
    run = _build_nightly_run(Dataset(spark, data_dir), processing_date)
    return create_literal_df(spark, run.execute(), nightly.TASK_OUTCOME_SCHEMA)


def nightly_refresh(
    spark: SparkSession, data_dir: str, processing_date: date = PROCESSING_DATE
) -> DataFrame:
    """Run incrementally with dimensions, enrichment and forecast, and return the task outcomes."""
    run_kwargs = vars(
        _build_run_with_dimensions(Dataset(spark, data_dir), processing_date)
    )
    run = nightly.IncrementalRun(
        **run_kwargs, checkpoint=new_workspace(spark, "checkpoint")
    )
    return create_literal_df(spark, run.execute(), nightly.TASK_OUTCOME_SCHEMA)


def nightly_batch_path(
    spark: SparkSession, data_dir: str, processing_date: date = PROCESSING_DATE
) -> DataFrame:
    """Refresh all lake and warehouse tables and return their row counts and control totals."""
    run = _build_run_with_dimensions(Dataset(spark, data_dir), processing_date)
    outcomes = batch_path.run_with_monitoring(
        run, MetricPointStore(spark, run.lake.points)
    )
    return batch_path.compute_control_totals(run, outcomes)


def _build_run_with_dimensions(
    dataset: Dataset, processing_date: date
) -> nightly.NightlyRun:
    syncs_df = dataset.read("merchant_feed")
    card_bins_df = dataset.read("card_bin_feed")
    feeds = nightly.DimensionFeeds(
        syncs_df, card_bins_df, new_workspace(dataset.spark, "profiles")
    )
    return replace(_build_nightly_run(dataset, processing_date), dimension_feeds=feeds)


def _build_nightly_run(dataset: Dataset, processing_date: date) -> nightly.NightlyRun:
    warehouse = Warehouse(dataset.spark, new_workspace(dataset.spark, "warehouse"))
    run_concurrently(
        dataset.spark,
        lambda: warehouse.import_rows("fct_transactions", dataset.payments),
        lambda: warehouse.import_rows("dim_merchants", dataset.merchants),
    )
    return nightly.NightlyRun(
        processing_date,
        dataset.path("bronze_transactions"),
        dataset.read("chargeback_feed"),
        dataset.read("alert_feed"),
        LakePaths(new_workspace(dataset.spark, "lake")),
        warehouse,
        retry_delay=timedelta(0),
    )
