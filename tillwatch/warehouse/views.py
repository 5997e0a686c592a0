"""The three materialized views that dashboards query instead of the fact tables."""

import logging
from collections.abc import Collection, Mapping
from datetime import date, timedelta
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, median, when

from tillwatch.functions.numbers import MONEY_TOTAL_TYPE, sum_money, ratio, total
from tillwatch.functions.risk import is_high_risk
from tillwatch.operators.sieve import prefilter_by_keys
from tillwatch.session import run_concurrently
from tillwatch.warehouse.catalog import Warehouse

log = logging.getLogger(__name__)

PAYMENT_LOOK_BACK_DAYS = 90
DISPUTE_LOOK_BACK_DAYS = 180

DAILY_SUM_COLUMNS = (
    "total_transactions",
    "total_volume",
    "fraud_count",
    "stopped",
    "latency_sum",
    "timed",
)


class ViewSpec(NamedTuple):
    """A view's lookback window and the names of its count and amount columns."""

    look_back_days: int
    count_column: str
    amount_column: str


VIEW_SPECS = {
    "mv_fraud_overview": ViewSpec(
        PAYMENT_LOOK_BACK_DAYS, "total_transactions", "total_volume"
    ),
    "mv_chargeback_trends": ViewSpec(
        DISPUTE_LOOK_BACK_DAYS, "chargeback_count", "chargeback_amount"
    ),
    "mv_daily_kpis": ViewSpec(
        PAYMENT_LOOK_BACK_DAYS, "total_transactions", "total_volume"
    ),
}


def build_fraud_overview(
    payments: DataFrame, merchants: DataFrame, as_of: date, *extra_group_cols: str
) -> DataFrame:
    """Aggregate recent payments by day, merchant category, risk tier and channel.

    ``extra_group_cols`` names additional payment columns to group by.
    A payment is counted once per current row of its merchant and dropped if there is none.
    Payments are pre-aggregated per merchant to avoid join skew from hot merchant keys.
    """
    has_chargeback = col("chargeback_flag")
    merchant_totals = (
        _filter_recent_payments(payments, as_of, PAYMENT_LOOK_BACK_DAYS)
        .groupBy("transaction_date", "merchant_id", "channel", *extra_group_cols)
        .agg(
            count("*").alias("payments"),
            F.sum("amount_usd").alias("volume"),
            count_if(is_high_risk(col("fraud_score"))).alias("high_risk"),
            F.sum("fraud_score").alias("score_sum"),
            count("fraud_score").alias("scored"),
            count_if(has_chargeback).alias("flagged"),
            F.sum(when(has_chargeback, col("amount_usd"))).alias("flagged_volume"),
        )
    )
    return (
        merchant_totals.join(
            merchants.filter("is_current").drop(*extra_group_cols), "merchant_id"
        )
        .groupBy(
            "transaction_date",
            "category_name",
            "risk_tier",
            "channel",
            *extra_group_cols
        )
        .agg(
            F.sum("payments").alias("total_transactions"),
            sum_money("volume").alias("total_volume"),
            F.sum("high_risk").alias("high_risk_count"),
            ratio(F.sum("score_sum"), F.sum("scored")).alias("avg_fraud_score"),
            sum_money("flagged_volume").alias("chargeback_volume"),
            ratio(F.sum("flagged"), F.sum("payments")).alias("chargeback_rate"),
        )
    )


def build_chargeback_trends(
    payments: DataFrame, chargebacks: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate chargebacks on recent payments by payment date, payment country and reason.

    The median is exact; it keeps one counter per distinct ``days_to_file``, merged map-side.
    """
    recent_payments = _filter_recent_payments(payments, as_of, DISPUTE_LOOK_BACK_DAYS)
    payment_details = recent_payments.select(
        "transaction_id", "transaction_date", "country_code"
    )
    return (
        chargebacks.join(payment_details, "transaction_id")
        .groupBy("transaction_date", "country_code", "reason_code")
        .agg(
            count("*").alias("chargeback_count"),
            F.sum("amount_usd").cast(MONEY_TOTAL_TYPE).alias("chargeback_amount"),
            avg("days_to_file").alias("avg_days_to_file"),
            median("days_to_file").alias("median_days_to_file"),
        )
    )


def build_daily_kpis(payments: DataFrame, as_of: date) -> DataFrame:
    """Compute recent daily volume, fraud and latency. Held or declined fraud counts as detected."""
    return compute_kpis_from_sums(compute_daily_sums(payments, as_of))


def compute_daily_sums(
    payments: DataFrame, as_of: date, *extra_group_cols: str
) -> DataFrame:
    """Compute ``DAILY_SUM_COLUMNS`` for each recent day. Unlike the KPIs, these are additive."""
    is_fraud = col("is_fraudulent")
    latency = col("processing_latency_ms")
    is_detected = is_fraud & col("fraud_decision").isin("held", "declined")
    return (
        _filter_recent_payments(payments, as_of, PAYMENT_LOOK_BACK_DAYS)
        .groupBy("transaction_date", *extra_group_cols)
        .agg(
            count("*").alias("total_transactions"),
            sum_money("amount_usd").alias("total_volume"),
            count_if(is_fraud).alias("fraud_count"),
            count_if(is_detected).alias("stopped"),
            F.sum(latency).alias("latency_sum"),
            count(latency).alias("timed"),
        )
    )


def compute_kpis_from_sums(daily_sums: DataFrame) -> DataFrame:
    """Derive the daily KPI view's columns from the output of ``compute_daily_sums``."""
    kpi_columns = {
        "fraud_rate": ratio("fraud_count", "total_transactions"),
        "detection_rate": ratio("stopped", "fraud_count"),
        "avg_latency_ms": ratio("latency_sum", "timed"),
    }
    return daily_sums.withColumns(kpi_columns).drop("stopped", "latency_sum", "timed")


def store_views(
    warehouse: Warehouse,
    payments: DataFrame,
    merchants: DataFrame,
    chargebacks: DataFrame,
    as_of: date,
) -> dict[str, int]:
    """Overwrite all three views, register them by name and return their row counts."""
    return _write_views(
        warehouse, _build_views(payments, merchants, chargebacks, as_of)
    )


def refresh_views(warehouse: Warehouse, as_of: date) -> dict[str, int]:
    """Fully refresh the views from the warehouse tables, leaving the source tables unchanged."""
    sources = map(
        warehouse.read, ["fct_transactions", "dim_merchants", "fct_chargebacks"]
    )
    return store_views(warehouse, *sources, as_of)


def refresh_dates(
    warehouse: Warehouse, partitions: Collection[str], as_of: date
) -> dict[str, int]:
    """Incrementally refresh the views, reading only the given date partitions of the payment facts.

    This is sufficient after a payment load. Merchant changes, new chargebacks or an ``as_of``
    earlier than the previous refresh require ``refresh_views``. Falls back to a full refresh
    if any view has not been materialized yet.
    """
    if not all(warehouse.table(name).is_written() for name in VIEW_SPECS):
        return refresh_views(warehouse, as_of)
    fact_table = warehouse.table("fct_transactions")
    merchants = warehouse.read("dim_merchants")
    chargebacks = warehouse.read("fct_chargebacks")
    view_dfs = _build_views(fact_table.read(partitions), merchants, chargebacks, as_of)
    is_unchanged = ~fact_table.partition_name().isin(list(partitions))
    for name, spec in VIEW_SPECS.items():
        unchanged_rows = _filter_recent_payments(
            warehouse.read(name), as_of, spec.look_back_days
        ).filter(is_unchanged)
        view_dfs[name] = view_dfs[name].unionByName(unchanged_rows).hint("rebalance")
    return _write_views(warehouse, view_dfs)


def describe_views(warehouse: Warehouse) -> DataFrame:
    """Return the row count, date range and totals of each materialized view."""
    summaries = (
        warehouse.read(name).agg(
            lit(name).alias("view_name"),
            count("*").alias("row_count"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
            total(spec.count_column).alias("total_count"),
            sum_money(spec.amount_column).alias("total_amount"),
        )
        for name, spec in VIEW_SPECS.items()
    )
    return reduce(DataFrame.union, summaries)


def _build_views(
    payments: DataFrame, merchants: DataFrame, chargebacks: DataFrame, as_of: date
) -> dict[str, DataFrame]:
    prefiltered_payments = prefilter_by_keys(
        payments, chargebacks.select("transaction_id")
    )
    return {
        "mv_fraud_overview": build_fraud_overview(payments, merchants, as_of),
        "mv_chargeback_trends": build_chargeback_trends(
            prefiltered_payments, chargebacks, as_of
        ),
        "mv_daily_kpis": build_daily_kpis(payments, as_of),
    }


def _write_views(
    warehouse: Warehouse, view_dfs: Mapping[str, DataFrame]
) -> dict[str, int]:
    write_tasks = [
        partial(warehouse.table(name).overwrite, df) for name, df in view_dfs.items()
    ]
    row_counts = dict(zip(view_dfs, run_concurrently(warehouse.spark, *write_tasks)))
    warehouse.register(*view_dfs)
    log.info("Refreshed views: %s", row_counts)
    return row_counts


def _filter_recent_payments(payments: DataFrame, as_of: date, days: int) -> DataFrame:
    return payments.filter(col("transaction_date") >= as_of - timedelta(days=days))
