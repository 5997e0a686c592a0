"""Entry points for running the data lake jobs against a data directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillwatch import policy
from tillwatch.dataset import RUN_TIME, Dataset
from tillwatch.lake import cleaning, enrichment, schema_drift, silver, tokenization
from tillwatch.lake.evolution import SchemaRegistry, VersionedPayments
from tillwatch.lake.layout import LakePaths
from tillwatch.sources.schemas import BOOLEAN, BRONZE, PAYMENT, STRING, schema_of
from tillwatch.sources.scratch import materialized, new_workspace
from tillwatch.streaming import landing

# This secret is public, so use it only with synthetic card numbers. The CLI has no default secret.
SAMPLE_SECRET = "sample-data-only"

# The payment schema with two fields that producers have begun to send.
EXTENDED_PAYMENT_SCHEMA = schema_of(
    PAYMENT, device_id=STRING, step_up=schema_of(channel=STRING, passed=BOOLEAN)
)


def bronze_to_silver(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Clean bronze into the silver and quarantine tables, and return the silver table."""
    lake = _create_lake(spark)
    source_path = Dataset(spark, data_dir).path("bronze_transactions")
    silver.bronze_to_silver(spark, source_path, lake.silver, lake.quarantine, run_time)
    return silver.read_silver(spark, lake.silver)


def quarantine_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid bronze rows with their rejection reasons and return the written rows."""
    lake = _create_lake(spark)
    silver.write_quarantine(Dataset(spark, data_dir).bronze, lake.quarantine)
    return (
        silver.quarantine_table(spark, lake.quarantine)
        .read()
        .select(*BRONZE.names, "reason")
    )


def silver_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bronze rows that a cleaning run quarantines, drops as duplicates and keeps."""
    return cleaning.compute_run_counts(Dataset(spark, data_dir).bronze)


def bronze_window_reprocess(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 9, 2, tzinfo=UTC),
    end: datetime = datetime(2024, 9, 3, tzinfo=UTC),
) -> DataFrame:
    """Build silver, then reprocess and summarize the partitions affected by an arrival window."""
    lake = _create_lake(spark)
    data = Dataset(spark, data_dir)
    silver.silver_table(spark, lake.silver).overwrite(
        cleaning.clean(data.bronze, RUN_TIME)
    )
    source_path = data.path("bronze_transactions")
    return silver.reprocess_window(
        spark, source_path, lake.silver, start, end, RUN_TIME
    )


def bronze_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types that producers send, and their drift from the registered schema."""
    records = Dataset(spark, data_dir).read("stream_records")
    return schema_drift.discover_schema(records, _create_lake(spark).bronze_schema)


def schema_evolution_backfill(
    spark: SparkSession, data_dir: str, new_schema: StructType = EXTENDED_PAYMENT_SCHEMA
) -> DataFrame:
    """Write typed payments, register new fields, backfill them from bronze and return the table."""
    lake = _create_lake(spark)
    landed = _ingest_to_bronze(Dataset(spark, data_dir), lake)
    payments = VersionedPayments(
        spark, lake.versioned, SchemaRegistry(spark, lake.schema_versions)
    )
    payments.add(landed)
    payments.versions.register(new_schema)
    payments.backfill(landed)

    output_columns = [
        "sequence_number",
        "arrival_date",
        "transaction_id",
        "channel",
        "amount_usd",
    ]
    for field in payments.versions.admitted():
        nested_names = (
            field.dataType.names if isinstance(field.dataType, StructType) else []
        )
        flattened = [
            col(field.name)[name].alias(f"{field.name}_{name}") for name in nested_names
        ]
        output_columns += flattened or [field.name]
    return payments.with_backfilled().select(*output_columns, "backfilled")


def tokenize_cards(
    spark: SparkSession, data_dir: str, secret: str = SAMPLE_SECRET
) -> DataFrame:
    """Write gateway payments with tokenized card numbers and names, and return the written rows."""
    payments = Dataset(spark, data_dir).read("gateway_payments")
    table = tokenization.write_tokenized(
        payments, f"{new_workspace(spark, 'lake')}/tokens", secret
    )
    return table.read().drop("received_date")


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write enriched silver and return its merchant profile, chargeback and card velocity columns."""
    data = Dataset(spark, data_dir)
    with materialized(spark, data.silver) as payments:
        enriched = enrichment.write_enriched(
            payments, data.profiles, data.chargebacks, _create_lake(spark).enriched
        )
    return enriched.read().select(
        "transaction_id",
        "transaction_ts",
        "transaction_date",
        "merchant_id",
        "card_token",
        "amount_usd",
        "category_name",
        "risk_tier",
        "historical_fraud_rate",
        "chargeback_count",
        "chargeback_amount",
        "first_chargeback_date",
        *policy.VELOCITY_HOURS,
    )


def chargebacks_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each chargeback with its payment and match status, and return the written rows."""
    data = Dataset(spark, data_dir)
    return enrichment.write_matched_chargebacks(
        data.chargebacks,
        data.payments,
        data.silver,
        _create_lake(spark).chargebacks_matched,
    ).read()


def _create_lake(spark: SparkSession) -> LakePaths:
    return LakePaths(new_workspace(spark, "lake"))


def _ingest_to_bronze(data: Dataset, lake: LakePaths) -> DataFrame:
    checkpoint = new_workspace(data.spark, "checkpoint")
    landing.start_landing(
        data.stream(), lake.bronze, checkpoint, every=None
    ).awaitTermination()
    return landing.read_landed_records(data.spark, lake.bronze)
