"""Commands that load the warehouse and refresh its views."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwatch.sources import schemas
from tillwatch.sources.readers import read_files
from tillwatch.warehouse import dimensions, facts, merchants, views
from tillwatch.warehouse.catalog import Warehouse


def import_table(spark: SparkSession, warehouse: str, name: str, source: str):
    """Populate a warehouse table with rows exported from another warehouse."""
    catalog = Warehouse(spark, warehouse)
    return catalog.import_rows(
        name, read_files(spark, source, catalog.table(name).schema())
    )


def load(
    spark: SparkSession,
    warehouse: str,
    payments: str | None = None,
    chargebacks: str | None = None,
    alerts: str | None = None,
    dates: Sequence[date] | None = None,
    tables: Sequence[str] = ("fct_transactions",),
    dry_run: bool = False,
):
    """Load silver payments, chargebacks and alerts into the selected fact tables."""
    feeds = facts.Feeds(
        read_files(spark, payments, schemas.SILVER) if payments else None,
        read_files(spark, chargebacks, schemas.CHARGEBACK) if chargebacks else None,
        read_files(spark, alerts, schemas.ALERT) if alerts else None,
    )
    return facts.load(Warehouse(spark, warehouse), feeds, dates, tables, dry_run)


def flag_chargebacks(
    spark: SparkSession, warehouse: str, chargebacks: str
) -> DataFrame:
    """Flag payments charged back since they were loaded, and show the changes."""
    feed = read_files(spark, chargebacks, schemas.CHARGEBACK)
    return facts.flag_chargebacks(Warehouse(spark, warehouse), feed)


def merge_merchants(spark: SparkSession, warehouse: str, source: str):
    """Merge merchant syncs into the versioned merchant dimension."""
    feed = read_files(spark, source, schemas.MERCHANT_SYNC)
    return merchants.merge_syncs(Warehouse(spark, warehouse), feed)


def reload_card_bins(spark: SparkSession, warehouse: str, source: str):
    """Overwrite the card BIN dimension from the source feed."""
    feed = read_files(spark, source, schemas.CARD_BIN)
    return dimensions.reload_card_bins(Warehouse(spark, warehouse), feed)


def seed_dates(spark: SparkSession, warehouse: str):
    """Build the date dimension."""
    return dimensions.seed_date_dimension(Warehouse(spark, warehouse))


def refresh_views(spark: SparkSession, warehouse: str, as_of: date):
    """Recompute the dashboard views without loading new data."""
    return views.refresh_views(Warehouse(spark, warehouse), as_of)


def sql(spark: SparkSession, warehouse: str, statement: str) -> DataFrame:
    """Run a SQL query against the warehouse's tables and views."""
    Warehouse(spark, warehouse).register()
    return spark.sql(statement)
