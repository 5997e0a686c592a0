"""Per-user headline measures for the three dashboards, with row-level security applied.

Facts are pre-aggregated by country. Only the aggregates are replicated to users with access,
so the number of fact table scans is independent of the number of users.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.reports import access, executive, finance, operations
from tillwatch.warehouse import views


def headlines_per_user(
    grants: DataFrame,
    payments: DataFrame,
    merchants: DataFrame,
    chargebacks: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return one row of measures per user, consistent with ``dashboards.build_user_views``.

    Access is determined by the payment's country. Measures are null if the user has no grant for
    them, and 0 if the granted countries have no rows.
    """
    overview = views.build_fraud_overview(payments, merchants, as_of, "country_code")
    daily_sums = views.compute_daily_sums(payments, as_of, "country_code")
    trends = views.build_chargeback_trends(payments, chargebacks, as_of)

    # Compute daily mean latency across all of a user's countries before weighting across days.
    by_user_date = access.payment_metrics_per_user(daily_sums, grants).groupBy(
        "user_email", "transaction_date"
    )
    kpis = views.compute_kpis_from_sums(
        by_user_date.agg(*(F.sum(name).alias(name) for name in views.DAILY_SUM_COLUMNS))
    )
    dashboards = [
        (access.payment_metrics_per_user(overview, grants), operations.key_measures()),
        (kpis, executive.key_measures()),
        (access.dispute_metrics_per_user(trends, grants), finance.key_measures()),
    ]
    users = grants.select("user_email").dropna().distinct()
    for view, measures in dashboards:
        users = users.join(
            view.groupBy("user_email").agg(*measures), "user_email", "left"
        )
    return users
