"""Weighted rules for scoring payments. Batch and streaming jobs share the same expressions.

Weights are summed as decimals: in floating point, 0.15 + 0.18 + 0.12 is just below 0.45, which
would approve a payment that must be held.
"""

from collections.abc import Callable, Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from tillwatch.functions.choices import first_match, map_lookup
from tillwatch.functions.risk import decision
from tillwatch.scoring.profiles import with_profile
from tillwatch.sources import schemas

# Manually set weights for merchant tier, channel and amount (keyed by exclusive lower bound).
TIER_WEIGHTS = {"low": 0.05, "medium": 0.15, "high": 0.25, "critical": 0.35}
CHANNEL_WEIGHTS = {
    "pos": 0.05,
    "mobile": 0.08,
    "online": 0.18,
    "phone": 0.25,
    "other": 0.10,
}
AMOUNT_WEIGHTS = {0: 0.00, 200: 0.05, 500: 0.12, 2000: 0.20}

# A merchant's historical fraud rate is tripled and capped; new merchants get a default rate.
HISTORY_FACTOR = 3
MAX_HISTORY_WEIGHT = Decimal("0.20")
DEFAULT_FRAUD_RATE = Decimal("0.03")

COMPONENTS = ("tier_weight", "channel_weight", "amount_weight", "history_weight")

# Takes payments joined to their merchant profiles and sets ``fraud_score``, from 0 to 1.
Scorer = Callable[[DataFrame], DataFrame]


def factor_levels() -> dict[str, Column]:
    """Return the tier, channel and amount band expressions used to look up a payment's weights."""
    tier = col("risk_tier")
    channel = col("channel")
    amount = col("amount_usd")
    bands = sorted(AMOUNT_WEIGHTS, reverse=True)
    return {
        "risk_tier": when(tier.isin(*TIER_WEIGHTS), tier).otherwise("medium"),
        "channel": when(channel.isin(*CHANNEL_WEIGHTS), channel).otherwise("other"),
        "amount_band": first_match([(amount > band, band) for band in bands], 0),
    }


def with_rule_score(profiled: DataFrame) -> DataFrame:
    """Add the four ``COMPONENTS`` and ``rule_score``, their sum clamped to [0, 1]."""
    levels = factor_levels()
    fraud_rate = coalesce("historical_fraud_rate", lit(DEFAULT_FRAUD_RATE))
    weights = [
        _weight(levels["risk_tier"], TIER_WEIGHTS),
        _weight(levels["channel"], CHANNEL_WEIGHTS),
        _weight(levels["amount_band"], AMOUNT_WEIGHTS),
        least(fraud_rate * HISTORY_FACTOR, lit(MAX_HISTORY_WEIGHT)).cast(
            "decimal(10,6)"
        ),
    ]
    clamped_score = least(greatest(sum(map(col, COMPONENTS)), lit(0)), lit(1))
    weighted = profiled.withColumns(dict(zip(COMPONENTS, weights)))
    return weighted.withColumn("rule_score", clamped_score.cast(schemas.SCORE))


def by_rules(profiled: DataFrame) -> DataFrame:
    """Set ``fraud_score`` to the rule score. This is the default ``Scorer``."""
    return with_rule_score(profiled).withColumn("fraud_score", col("rule_score"))


def score_and_decide(
    payments: DataFrame, profiles: DataFrame, scorer: Scorer = by_rules
) -> DataFrame:
    """Set ``fraud_score`` to four decimal places and derive ``decision`` from the rounded score."""
    score = col("fraud_score").cast(schemas.SCORE)
    scored = scorer(with_profile(payments, profiles))
    return scored.withColumns({"fraud_score": score, "decision": decision(score)})


def explain_scores(payments: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each payment's rule score with its components and the decision."""
    return score_and_decide(payments, profiles).select(
        "transaction_id", "profile_found", *COMPONENTS, "rule_score", "decision"
    )


def _weight(level: Column, weights: Mapping) -> Column:
    decimal_weights = {
        name: lit(weight).cast("decimal(3,2)") for name, weight in weights.items()
    }
    return map_lookup(level, decimal_weights)
