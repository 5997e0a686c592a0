"""Queries that compute dashboard metrics from a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwatch.dataset import WAREHOUSE_DATE, Dataset
from tillwatch.reports import (
    access,
    disputes,
    executive,
    finance,
    operations,
    periods,
    secured,
)
from tillwatch.reports.slicers import NO_SLICERS, Slicers
from tillwatch.sources.scratch import new_workspace
from tillwatch.warehouse.dimensions import build_date_dimension
from tillwatch.warehouse.queries import (
    mv_chargeback_trends,
    mv_daily_kpis,
    mv_fraud_overview,
)

# Card-not-present payments at high- and critical-risk merchants in June and July.
REMOTE_RISK_SLICERS = Slicers(
    first_date=date(2024, 6, 1),
    last_date=date(2024, 7, 31),
    channels=("online", "phone"),
    risk_tiers=("high", "critical"),
)


def fraud_ops_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the operations headline measures and status color, overall and per channel."""
    return operations.headline_measures(mv_fraud_overview(spark, data_dir))


def risk_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the high-risk rate with merchant tiers as rows and channels as columns."""
    return operations.risk_matrix(mv_fraud_overview(spark, data_dir))


def fraud_trend_wow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily high-risk counts with the week-over-week trend."""
    return operations.weekly_trend(mv_fraud_overview(spark, data_dir))


def sliced_fraud_overview(
    spark: SparkSession, data_dir: str, slicers: Slicers = REMOTE_RISK_SLICERS
) -> DataFrame:
    """Compute operations measures filtered by the date, channel and merchant tier slicers."""
    merchants = Dataset(spark, data_dir).merchants
    return operations.sliced_overview(
        mv_fraud_overview(spark, data_dir), merchants, slicers
    )


def issuer_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fraud, chargeback and approval rates by issuer, brand and card type."""
    data = Dataset(spark, data_dir)
    return operations.issuer_risk(data.payments, data.card_bins)


def unique_cards_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cards per merchant and month, with subtotals."""
    return operations.unique_cards(Dataset(spark, data_dir).payments)


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payment and chargeback totals by month and weekend flag."""
    views = mv_fraud_overview(spark, data_dir), mv_chargeback_trends(spark, data_dir)
    return periods.calendar_rollup(*views, build_date_dimension(spark))


def row_level_security(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country totals each report user can access through their roles."""
    data = Dataset(spark, data_dir)
    return access.totals_per_user(
        data.read("report_users"), data.payments, data.chargebacks
    )


def secured_dashboards(
    spark: SparkSession, data_dir: str, as_of: date = WAREHOUSE_DATE
) -> DataFrame:
    """Compute all three dashboards' headline measures per user, applying row-level security."""
    data = Dataset(spark, data_dir)
    tables = data.payments, data.merchants, data.chargebacks
    return secured.headlines_per_user(data.read("report_users"), *tables, as_of)


def chargeback_measures(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Compute chargeback count, amount and filing delay, overall and per country."""
    return finance.headline_measures(mv_chargeback_trends(spark, data_dir), slicers)


def chargebacks_by_reason_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum chargeback amounts by reason and payment month, with each reason's monthly share."""
    return finance.by_reason_and_month(mv_chargeback_trends(spark, data_dir))


def days_to_file_histogram(
    spark: SparkSession, data_dir: str, bucket_days: int = 5
) -> DataFrame:
    """Build a histogram of days between payment and chargeback filing."""
    return finance.filing_delay_histogram(
        Dataset(spark, data_dir).chargebacks, bucket_days
    )


def rolling_30d_chargebacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 30-day chargeback totals for every calendar day."""
    return finance.rolling_chargebacks(mv_chargeback_trends(spark, data_dir))


def chargeback_rate_45d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the actual daily chargeback rate within 45 days with its proxy and the target."""
    data = Dataset(spark, data_dir)
    return finance.true_chargeback_rate(data.payments, data.chargebacks)


def chargeback_loss_provision(
    spark: SparkSession, data_dir: str, as_of: date = WAREHOUSE_DATE
) -> DataFrame:
    """Estimate remaining chargeback losses on recent payments."""
    data = Dataset(spark, data_dir)
    return finance.loss_provision(data.payments, data.chargebacks, as_of)


def dispute_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize won, lost, accepted and open chargeback cases per filing month and reason code."""
    return disputes.summarize_outcomes(Dataset(spark, data_dir).read("chargeback_feed"))


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headline rates and variances to target for the last 90 days."""
    return executive.headline_measures(mv_daily_kpis(spark, data_dir))


def kpi_series_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily executive KPIs with 30-day moving averages."""
    return executive.daily_series(mv_daily_kpis(spark, data_dir))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate scoring latency percentiles by day and channel, with subtotals."""
    return executive.latency_percentiles(Dataset(spark, data_dir).payments)
