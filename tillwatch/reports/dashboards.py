"""Build the table for each dashboard visual from the warehouse and export it for a BI tool."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tillwatch.reports import access, executive, finance, operations
from tillwatch.reports.slicers import NO_SLICERS, Slicers
from tillwatch.session import run_concurrently
from tillwatch.warehouse import views
from tillwatch.warehouse.catalog import Warehouse


def build_visuals(
    warehouse: Warehouse, slicers: Slicers = NO_SLICERS
) -> dict[str, DataFrame]:
    """Build each visual's data, keyed by ``dashboard/visual``, using only the materialized views.

    Date slicers apply to all three dashboards, channel and risk tier slicers to operations, and
    country and reason code slicers to finance.
    """
    return build_visuals_from_views(*map(warehouse.read, views.VIEW_SPECS), slicers)


def build_user_views(
    warehouse: Warehouse, grants: DataFrame, user_email: str, as_of: date
) -> list[DataFrame]:
    """Build the three views with row-level security applied for the given user.

    Two of the materialized views have no country column, so they are recomputed from the facts.
    """
    payments = access.visible_payments(
        warehouse.read("fct_transactions"), grants, user_email
    )
    return [
        views.build_fraud_overview(payments, warehouse.read("dim_merchants"), as_of),
        access.visible_disputes(
            warehouse.read("mv_chargeback_trends"), grants, user_email
        ),
        views.build_daily_kpis(payments, as_of),
    ]


def build_visuals_from_views(
    overview: DataFrame,
    trends: DataFrame,
    kpis: DataFrame,
    slicers: Slicers = NO_SLICERS,
) -> dict[str, DataFrame]:
    """Build each visual's data from the three given views. See ``build_visuals``."""
    operations_slicers = replace(slicers, countries=None, reason_codes=None)
    finance_slicers = replace(slicers, channels=None, risk_tiers=None)
    overview = operations_slicers.apply(overview)
    trends = finance_slicers.apply(trends)
    kpis = Slicers(slicers.first_date, slicers.last_date).apply(kpis)
    return {
        "operations/headline": operations.headline_measures(overview),
        "operations/risk_matrix": operations.risk_matrix(overview),
        "operations/weekly_trend": operations.weekly_trend(overview),
        "finance/headline": finance.headline_measures(trends),
        "finance/by_reason_and_month": finance.by_reason_and_month(trends),
        "finance/rolling": finance.rolling_chargebacks(trends),
        "finance/forecast": finance.monthly_forecast(trends),
        "executive/headline": executive.headline_measures(kpis),
        "executive/daily_series": executive.daily_series(kpis),
    }


def build_user_drilldowns(
    warehouse: Warehouse, grants: DataFrame, user_email: str
) -> dict[str, DataFrame]:
    """Return the payment and chargeback rows the user can access for drill-down."""
    payments = warehouse.read("fct_transactions")
    chargebacks = warehouse.read("fct_chargebacks")
    return {
        "payments": access.visible_payments(payments, grants, user_email),
        "chargebacks": access.visible_chargebacks(
            chargebacks, payments, grants, user_email
        ),
    }


def export(tables: Mapping[str, DataFrame], output_path: str) -> None:
    """Write each table as plain Parquet to a new directory named after the table."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(df.write.parquet, f"{output_path}/{name}")
        for name, df in tables.items()
    ]
    run_concurrently(spark, *writes)
