"""Entry points that run the warehouse loads and views against a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillwatch.dataset import RUN_TIME, WAREHOUSE_DATE, Dataset
from tillwatch.functions.numbers import sum_money
from tillwatch.lake.compaction import get_partition_file_stats
from tillwatch.session import run_concurrently
from tillwatch.sources import schemas
from tillwatch.sources.scratch import Materializer, new_workspace, working_copies
from tillwatch.warehouse import dimensions, facts, merchants, views
from tillwatch.warehouse.catalog import Warehouse


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all silver dates into the payment fact table, flag chargebacks and return the table."""
    warehouse = _create_warehouse(spark)
    with working_copies(spark) as materialize:
        facts.load(
            warehouse, _prepare_load(Dataset(spark, data_dir), warehouse, materialize)
        )
    return warehouse.read("fct_transactions")


def warehouse_staging_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine silver rows that violate fact table constraints and return the violations."""
    warehouse = _create_warehouse(spark)
    facts.record_rejects(warehouse, Dataset(spark, data_dir).silver)
    rejects = warehouse.read("fct_transactions_rejects")
    return rejects.select("transaction_id", "column_name", "reason", "byte_length")


def chargeback_flag_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stored payments that have new chargebacks and return the changes."""
    dataset = Dataset(spark, data_dir)
    warehouse = _create_warehouse(spark)
    warehouse.import_rows("fct_transactions", dataset.payments)
    return facts.flag_chargebacks(warehouse, dataset.read("chargeback_feed"))


def chargebacks_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the banks' chargeback files into an empty fact table and return the table."""
    warehouse = _create_warehouse(spark)
    facts.load_chargebacks(warehouse, Dataset(spark, data_dir).read("chargeback_feed"))
    return warehouse.read("fct_chargebacks")


def fraud_alerts_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load alerts and their reviews into an empty fact table and return the table."""
    warehouse = _create_warehouse(spark)
    facts.load_alerts(warehouse, Dataset(spark, data_dir).read("alert_feed"))
    return warehouse.read("fct_fraud_alerts").select(schemas.ALERT.names)


def fact_table_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the payment facts by date and merchant and return statistics per date partition."""
    warehouse = _create_warehouse(spark)
    warehouse.import_rows("fct_transactions", Dataset(spark, data_dir).payments)
    table = warehouse.table("fct_transactions")
    merchant_totals = (
        table.read()
        .groupBy("transaction_date", "merchant_id")
        .agg(count("*").alias("payments"), F.sum("amount_usd").alias("volume"))
    )
    partition_stats = merchant_totals.groupBy("transaction_date").agg(
        F.sum("payments").alias("row_count"),
        sum_money("volume").alias("total_volume"),
        count("*").alias("merchants"),
        F.min("merchant_id").alias("first_merchant_id"),
        F.max("merchant_id").alias("last_merchant_id"),
    )
    file_counts = get_partition_file_stats(table).select(
        "transaction_date", col("files").alias("file_count")
    )
    return partition_stats.join(file_counts, "transaction_date")


def merchant_scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the weekly syncs into the SCD Type 2 merchant dimension and return all versions."""
    dataset = Dataset(spark, data_dir)
    warehouse = _create_warehouse(spark)
    warehouse.import_rows("dim_merchants", dataset.merchants)
    merchants.merge_syncs(warehouse, dataset.read("merchant_feed"))
    return warehouse.read("dim_merchants")


def merchant_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each payment to the merchant version effective on its transaction date."""
    dataset = Dataset(spark, data_dir)
    payments = dataset.payments.select(
        "transaction_id", "transaction_date", "merchant_id"
    )
    return merchants.with_version_as_of(payments, dataset.merchants)


def merchant_tier_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant risk tier change with fraud metrics before and after it."""
    dataset = Dataset(spark, data_dir)
    return merchants.audit_tier_changes(dataset.merchants, dataset.payments)


def dim_date_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the date dimension for 2020 to 2030 and return it with daily payment counts."""
    warehouse = _create_warehouse(spark)
    dimensions.seed_date_dimension(warehouse)
    return dimensions.with_fact_row_counts(
        warehouse.read("dim_date"), Dataset(spark, data_dir).payments
    )


def card_bins_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the card BIN dimension from its feed and return the dimension."""
    warehouse = _create_warehouse(spark)
    dimensions.reload_card_bins(
        warehouse, Dataset(spark, data_dir).read("card_bin_feed")
    )
    return warehouse.read("dim_card_bins")


def mv_fraud_overview(
    spark: SparkSession, data_dir: str, as_of: date = WAREHOUSE_DATE
) -> DataFrame:
    """Aggregate the last 90 days of payments by day, merchant category, risk tier and channel."""
    dataset = Dataset(spark, data_dir)
    return views.build_fraud_overview(dataset.payments, dataset.merchants, as_of)


def mv_chargeback_trends(
    spark: SparkSession, data_dir: str, as_of: date = WAREHOUSE_DATE
) -> DataFrame:
    """Aggregate chargebacks on the last 180 days of payments by payment day, country and reason."""
    dataset = Dataset(spark, data_dir)
    return views.build_chargeback_trends(dataset.payments, dataset.chargebacks, as_of)


def mv_daily_kpis(
    spark: SparkSession, data_dir: str, as_of: date = WAREHOUSE_DATE
) -> DataFrame:
    """Return daily volume, fraud rate, detection rate and latency for the last 90 days."""
    return views.build_daily_kpis(Dataset(spark, data_dir).payments, as_of)


def warehouse_refresh_views(
    spark: SparkSession, data_dir: str, as_of: date = WAREHOUSE_DATE
) -> DataFrame:
    """Materialize the three dashboard views and return their summary statistics."""
    dataset = Dataset(spark, data_dir)
    warehouse = _create_warehouse(spark)
    views.store_views(
        warehouse, dataset.payments, dataset.merchants, dataset.chargebacks, as_of
    )
    return views.describe_views(warehouse)


def warehouse_refresh_changed_dates(
    spark: SparkSession, data_dir: str, as_of: date = RUN_TIME.date()
) -> DataFrame:
    """Load silver, refresh the views for changed partitions only and return view statistics."""
    dataset = Dataset(spark, data_dir)
    warehouse = _create_warehouse(spark)
    with working_copies(spark) as materialize:
        feeds, *_ = run_concurrently(
            spark,
            lambda: _prepare_load(dataset, warehouse, materialize),
            lambda: warehouse.import_rows("dim_merchants", dataset.merchants),
            lambda: warehouse.import_rows("fct_chargebacks", dataset.chargebacks),
        )
        views.refresh_views(warehouse, WAREHOUSE_DATE)

        fact_table = warehouse.table("fct_transactions")
        stamps_before_load = fact_table.stamps()
        facts.load_payments(warehouse, feeds.silver, feeds.chargebacks)
    views.refresh_dates(
        warehouse, fact_table.changed_partitions(since=stamps_before_load), as_of
    )
    return views.describe_views(warehouse)


def _prepare_load(
    dataset: Dataset, warehouse: Warehouse, materialize: Materializer
) -> facts.Feeds:
    """Materialize silver and import the payment facts concurrently, then return the feeds."""
    silver, _ = run_concurrently(
        dataset.spark,
        lambda: materialize(dataset.silver),
        lambda: warehouse.import_rows("fct_transactions", dataset.payments),
    )
    return facts.Feeds(silver, dataset.read("chargeback_feed"))


def _create_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_workspace(spark, "warehouse"))
