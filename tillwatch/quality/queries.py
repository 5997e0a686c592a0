"""Queries that run the data quality checks and audits against a data directory."""

import logging
from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillwatch.dataset import PROCESSING_DATE, RUN_TIME, Dataset
from tillwatch.functions.cards import token_bin
from tillwatch.quality import audits, integrity, profiling
from tillwatch.sources.scratch import new_workspace
from tillwatch.warehouse.dimensions import build_date_dimension

log = logging.getLogger(__name__)

KEY_COLUMNS = {
    "bronze_transactions": "transaction_id",
    "fct_transactions": "transaction_id",
    "chargeback_feed": "chargeback_id",
    "alert_feed": "alert_id",
    "dim_merchants": "merchant_id",
}

DATE_COLUMNS = {
    "bronze_transactions": "arrival_ts",
    "fct_transactions": "transaction_date",
    "chargeback_feed": "chargeback_date",
    "alert_feed": "alert_ts",
    "merchant_feed": "sync_date",
}


def dq_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null rate of each raw payment column per arrival date."""
    return profiling.profile_null_rates(Dataset(spark, data_dir).bronze)


def dq_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that raw amounts, scores and latencies are within bounds, per arrival date."""
    return profiling.profile_value_ranges(Dataset(spark, data_dir).bronze)


def dq_valid_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw channel, decision and transaction type values outside their allowed sets."""
    return profiling.find_invalid_values(Dataset(spark, data_dir).bronze)


def dq_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate and conflicting keys per keyed table (current rows only for merchants)."""
    data = Dataset(spark, data_dir)
    tables = {name: data.read(name) for name in KEY_COLUMNS}
    tables["dim_merchants"] = tables["dim_merchants"].filter("is_current")
    results = (
        profiling.check_key_uniqueness(tables[name], name, key)
        for name, key in KEY_COLUMNS.items()
    )
    return reduce(DataFrame.union, results)


def dq_freshness(
    spark: SparkSession, data_dir: str, as_of: date = RUN_TIME.date()
) -> DataFrame:
    """Check that each table is non-empty and its latest record is at most two days old."""
    data = Dataset(spark, data_dir)
    results = (
        profiling.check_table_freshness(data.read(name), name, column, as_of)
        for name, column in DATE_COLUMNS.items()
    )
    return reduce(DataFrame.union, results)


def dq_referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned rows for each foreign key relationship in the star schema."""
    data = Dataset(spark, data_dir)
    payments = data.payments
    payment_ids = data.payments.select("transaction_id")
    current_merchant_ids = data.merchants.filter("is_current").select("merchant_id")
    relationships = [
        (
            "payment_to_merchant",
            payments,
            "merchant_id",
            data.merchants.select("merchant_id"),
        ),
        ("payment_to_current_merchant", payments, "merchant_id", current_merchant_ids),
        (
            "payment_to_card_bin",
            payments,
            token_bin("card_token"),
            data.card_bins[["bin_prefix"]],
        ),
        (
            "payment_to_date",
            payments,
            "transaction_date",
            build_date_dimension(spark).select("date_key"),
        ),
        ("chargeback_to_payment", data.chargebacks, "transaction_id", payment_ids),
        ("alert_to_payment", data.alerts, "transaction_id", payment_ids),
    ]
    return reduce(
        DataFrame.union, (integrity.count_orphans(*args) for args in relationships)
    )


def dq_merchant_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants whose SCD Type 2 history has overlaps, gaps or no unique current version."""
    data = Dataset(spark, data_dir)
    return integrity.find_merchant_history_violations(data.merchants, data.payments)


def raw_card_number_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments with untokenized card numbers in the data lake and the warehouse."""
    data = Dataset(spark, data_dir)
    return audits.find_raw_card_numbers(data.bronze, "bronze_transactions").union(
        audits.find_raw_card_numbers(data.payments, "fct_transactions")
    )


def decision_warehouse_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile real-time decisions with the warehouse to detect missing or mismatched records."""
    data = Dataset(spark, data_dir)
    return audits.reconcile_decisions(
        data.read("fraud_decisions"), data.payments, data.bronze
    )


def landing_delay_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily payments that met the 15-minute landing SLA and those that missed their run."""
    return audits.compute_landing_delays(Dataset(spark, data_dir).bronze)
