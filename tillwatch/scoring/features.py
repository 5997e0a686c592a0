"""Feature definitions shared by training and scoring to prevent training-serving skew.

Every feature is a finite number for any input. To avoid leakage, none is derived from the
upstream score, the decision, the chargeback flag or any later payment.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    isnull,
    lit,
    log,
    lower,
    trim,
    zeroifnull,
)

from tillwatch import policy
from tillwatch.functions.cards import token_bin
from tillwatch.functions.times import utc_hour
from tillwatch.operators.joins import lookup
from tillwatch.operators.velocity import with_trailing_counts
from tillwatch.scoring import rules
from tillwatch.scoring.profiles import with_profile
from tillwatch.sources.table import Table

# Features that need only a live record and its merchant profile.
LIVE_FEATURES = (
    "log_amount",
    "log_amount_spread",
    "log_merchant_rate",
    "merchant_rate_missing",
    *(f"channel_{name}" for name in policy.CHANNELS),
    *(f"tier_{name}" for name in rules.TIER_WEIGHTS),
)

# These also need the transaction timestamp.
TIME_AWARE_FEATURES = (*LIVE_FEATURES, "at_night")

# These also need ``with_context``. Tree models take ordinal features without one-hot encoding.
CARD_AWARE_FEATURES = (
    "log_amount",
    "log_merchant_rate",
    "tier_weight",
    "rule_score",
    *(f"channel_{name}" for name in policy.CHANNELS),
    "hour",
    "foreign_card",
    *policy.VELOCITY_HOURS,
)

ALL_FEATURES = tuple(dict.fromkeys([*TIME_AWARE_FEATURES, *CARD_AWARE_FEATURES]))

# Amounts are normalised by a typical amount. Fraud is more common at both extremes: stolen
# cards are tested with tiny payments before they are used for large ones.
_TYPICAL_AMOUNT = 40.0
_MIN_FRAUD_RATE = 0.001
_NIGHT_END_HOUR = 6


def with_context(
    payments: DataFrame, profiles: DataFrame, card_bins: DataFrame
) -> DataFrame:
    """Add the card's velocity and ``issuing_country``, the merchant profile and the rule score."""
    velocity_df = with_trailing_counts(
        payments, "card_token", "transaction_ts", policy.VELOCITY_HOURS
    )
    return with_lookups(velocity_df, profiles, card_bins)


def with_lookups(
    velocity_df: DataFrame, profiles: DataFrame, card_bins: DataFrame
) -> DataFrame:
    """Add the remaining ``with_context`` columns to payments that already have card velocity."""
    bin_df = velocity_df.withColumn("bin_prefix", token_bin("card_token"))
    enriched = lookup(
        bin_df, card_bins.select("bin_prefix", "issuing_country"), ["bin_prefix"]
    )
    return rules.with_rule_score(with_profile(enriched, profiles))


def write_feature_table(
    payments: DataFrame,
    profiles: DataFrame,
    card_bins: DataFrame,
    output_path: str,
    since: date | None = None,
) -> Table:
    """Write all features and the label, partitioned by date, optionally only from ``since`` on.

    This lets models built with other tools train on exactly the values that scoring computes.
    """
    transaction_date = col("transaction_date")
    if since:
        payments = payments.filter(
            transaction_date >= since - timedelta(days=policy.VELOCITY_DAYS)
        )
    features_df = with_context(payments, profiles, card_bins).select(
        "transaction_id",
        "transaction_date",
        "is_fraudulent",
        *feature_columns(ALL_FEATURES),
    )
    table = Table(payments.sparkSession, output_path, partition_by=["transaction_date"])
    table.overwrite_partitions(
        features_df.filter(transaction_date >= since) if since else features_df
    )
    return table


def feature_vector(feature_names: Sequence[str]) -> Column:
    """Assemble the named features into an MLlib vector."""
    return array_to_vector(array(*feature_columns(feature_names)))


def feature_columns(feature_names: Sequence[str]) -> list[Column]:
    """Return the named feature columns for payments joined to their profiles. Nulls become 0."""
    log_amount = log(
        (greatest(col("amount_usd").cast("double"), lit(0)) + 1) / _TYPICAL_AMOUNT
    )
    fraud_rate = coalesce("historical_fraud_rate", lit(rules.DEFAULT_FRAUD_RATE)).cast(
        "double"
    )
    channel = lower(trim("channel"))
    feature_exprs = {
        "log_amount": log_amount,
        "log_amount_spread": F.abs(log_amount),
        "log_merchant_rate": log(greatest(fraud_rate, lit(_MIN_FRAUD_RATE))),
        "merchant_rate_missing": isnull("historical_fraud_rate"),
        **{f"channel_{name}": channel == name for name in policy.CHANNELS},
        **{f"tier_{name}": lower("risk_tier") == name for name in rules.TIER_WEIGHTS},
        "hour": utc_hour("transaction_ts"),
        "at_night": utc_hour("transaction_ts") < _NIGHT_END_HOUR,
        "foreign_card": col("issuing_country") != col("country_code"),
        **{
            name: col(name)
            for name in ("tier_weight", "rule_score", *policy.VELOCITY_HOURS)
        },
    }
    return [
        zeroifnull(feature_exprs[name].cast("double")).alias(name)
        for name in feature_names
    ]
