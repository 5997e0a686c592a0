"""Commands that write dashboard, finance and compliance reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from tillwatch.investigation import cases
from tillwatch.lake import gold
from tillwatch.lake.layout import LakePaths
from tillwatch.reports import dashboards, finance
from tillwatch.reports.slicers import Slicers
from tillwatch.sources import schemas
from tillwatch.sources.readers import read_files
from tillwatch.sources.scratch import working_copies
from tillwatch.warehouse.catalog import Warehouse


def export_dashboards(
    spark: SparkSession,
    warehouse: str,
    output: str,
    first_date: date | None = None,
    last_date: date | None = None,
    channels: Sequence[str] | None = None,
    countries: Sequence[str] | None = None,
    reason_codes: Sequence[str] | None = None,
    risk_tiers: Sequence[str] | None = None,
    user: str | None = None,
    grants: str | None = None,
    as_of: date | None = None,
):
    """Export data for the three dashboards to a new directory, optionally restricted to one user.

    A per-user export requires the access grants and the as-of date of the view refresh.
    """
    slicers = Slicers(
        first_date, last_date, channels, countries, reason_codes, risk_tiers
    )
    catalog = Warehouse(spark, warehouse)
    if user is None and grants is None:
        return dashboards.export(dashboards.build_visuals(catalog, slicers), output)
    if not (user and grants and as_of):
        raise SystemExit("give --user, --grants and --as-of together")
    views = dashboards.build_user_views(
        catalog, read_files(spark, grants, schemas.REPORT_GRANT), user, as_of
    )
    with working_copies(spark) as materialize:
        return dashboards.export(
            dashboards.build_visuals_from_views(*map(materialize, views), slicers),
            output,
        )


def export_for_user(
    spark: SparkSession, warehouse: str, grants: str, user: str, output: str
):
    """Export the payments and chargebacks a report user can access to a new directory."""
    grants_df = read_files(spark, grants, schemas.REPORT_GRANT)
    dashboards.export(
        dashboards.build_user_drilldowns(Warehouse(spark, warehouse), grants_df, user),
        output,
    )


def forecast_chargebacks(spark: SparkSession, warehouse: str, lake: str):
    """Build the monthly chargeback forecast from the refreshed views and write it to gold."""
    forecast = finance.monthly_forecast(
        Warehouse(spark, warehouse).read("mv_chargeback_trends")
    )
    return gold.write_gold(forecast, LakePaths(lake).gold, "chargeback_forecasts")


def build_cases(spark: SparkSession, warehouse: str, output: str):
    """Write the case files that support suspicious activity reports."""
    table_names = (
        "fct_transactions",
        "fct_fraud_alerts",
        "fct_chargebacks",
        "dim_merchants",
    )
    evidence = cases.build_case_evidence(
        *map(Warehouse(spark, warehouse).read, table_names)
    )
    cases.write_case_files(evidence, output)
