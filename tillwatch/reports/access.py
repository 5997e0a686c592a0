"""Row-level security that restricts report users' access to payments and chargebacks by country.

Analysts have full access, regional managers can access one country, and finance users can access
all chargebacks but no payments. Grants are additive, and access is denied by default.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    bool_or,
    col,
    collect_set,
    concat,
    count,
    explode,
    lit,
    when,
    zeroifnull,
)

from tillwatch.functions.numbers import to_money, sum_money

_GLOBAL_SCOPE = "*"


def visible_payments(
    payments: DataFrame, grants: DataFrame, user_email: str
) -> DataFrame:
    """Return the payments the user can access."""
    user_scopes = _scopes_from_grants(grants).filter(
        (col("user_email") == user_email) & col("sees_payments")
    )
    return payments.filter(_is_in_scope(user_scopes))


def visible_chargebacks(
    chargebacks: DataFrame, payments: DataFrame, grants: DataFrame, user_email: str
) -> DataFrame:
    """Return the chargebacks the user can access, adding only ``country_code`` from payments."""
    return visible_disputes(_with_country(chargebacks, payments), grants, user_email)


def visible_disputes(df: DataFrame, grants: DataFrame, user_email: str) -> DataFrame:
    """Filter chargeback rows or metrics to the ``country_code`` values the user can access."""
    return df.filter(
        _is_in_scope(
            _scopes_from_grants(grants).filter(col("user_email") == user_email)
        )
    )


def totals_per_user(
    grants: DataFrame, payments: DataFrame, chargebacks: DataFrame
) -> DataFrame:
    """Return the country totals each user can access, aggregating the facts once for all users."""
    payment_totals = payments.groupBy("country_code").agg(
        count("*").alias("payments"), sum_money("amount_usd").alias("volume")
    )
    chargeback_totals = (
        _with_country(chargebacks, payments)
        .groupBy("country_code")
        .agg(count("*").alias("cases"), F.sum("amount_usd").alias("amount"))
    )
    metrics = _explode_scopes(
        payment_totals.unionByName(chargeback_totals, allowMissingColumns=True)
    )
    has_payment_access = bool_or("sees_payments")
    # Overlapping grants duplicate a country's metrics, so use max to avoid double counting.
    return (
        _scopes_from_grants(grants)
        .join(metrics, "scope")
        .groupBy("user_email", "country_code")
        .agg(
            when(has_payment_access, F.max("payments")).alias("total_transactions"),
            when(has_payment_access, F.max("volume")).alias("total_volume"),
            zeroifnull(F.max("cases")).alias("chargeback_count"),
            to_money(F.max("amount")).alias("chargeback_amount"),
        )
    )


def payment_metrics_per_user(
    country_metrics: DataFrame, grants: DataFrame
) -> DataFrame:
    """Replicate payment metrics for each ``user_email`` with access to their ``country_code``.

    A grant with no matching metrics produces a row with null metrics.
    """
    return _join_user_scopes(
        country_metrics, _scopes_from_grants(grants).filter("sees_payments")
    )


def dispute_metrics_per_user(
    country_metrics: DataFrame, grants: DataFrame
) -> DataFrame:
    """Replicate chargeback metrics for each user with access, like ``payment_metrics_per_user``."""
    return _join_user_scopes(country_metrics, _scopes_from_grants(grants))


def _join_user_scopes(country_metrics: DataFrame, scopes: DataFrame) -> DataFrame:
    has_global_scope = bool_or(col("scope") == _GLOBAL_SCOPE).over(
        Window.partitionBy("user_email")
    )
    effective_scope = (
        when(has_global_scope, _GLOBAL_SCOPE).otherwise(col("scope")).alias("scope")
    )
    disjoint_scopes = scopes.select("user_email", effective_scope).distinct()
    return disjoint_scopes.join(_explode_scopes(country_metrics), "scope", "left").drop(
        "scope"
    )


def _explode_scopes(country_metrics: DataFrame) -> DataFrame:
    scopes = array_compact(array(lit(_GLOBAL_SCOPE), _country_scope()))
    return country_metrics.withColumn("scope", explode(scopes))


def _country_scope() -> Column:
    return concat(lit("country:"), "country_code")


def _scopes_from_grants(grants: DataFrame) -> DataFrame:
    role = col("user_role")
    scope = when(role.isin("fraud_analyst", "finance"), _GLOBAL_SCOPE).when(
        role == "regional_manager", _country_scope()
    )
    has_payment_access = (role != "finance").alias("sees_payments")
    return (
        grants.select("user_email", scope.alias("scope"), has_payment_access)
        .dropna()
        .distinct()
    )


def _is_in_scope(scopes: DataFrame) -> Column:
    """Check if a row's country is in a user's scopes, which hold at most one entry per country."""
    allowed = scopes.agg(collect_set("scope")).scalar()
    return array_contains(allowed, _GLOBAL_SCOPE) | array_contains(
        allowed, _country_scope()
    )


def _with_country(chargebacks: DataFrame, payments: DataFrame) -> DataFrame:
    return chargebacks.join(
        payments.select("transaction_id", "country_code"), "transaction_id"
    )
