"""Mine combinations of payment, merchant and card attributes with elevated fraud rates.

A pattern fixes the values of some attributes and treats the rest as wildcards, represented as
null. The resulting patterns are candidates for new scoring rules.
"""

from fractions import Fraction
from functools import reduce
from operator import and_, mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    bool_and,
    col,
    count_if,
    grouping_id,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tillwatch.functions.cards import token_bin
from tillwatch.functions.numbers import ratio
from tillwatch.operators.joins import lookup
from tillwatch.scoring.rules import factor_levels
from tillwatch.sources.scratch import materialize
from tillwatch.warehouse.merchants import with_version_as_of

ATTRIBUTES = (
    "channel",
    "category_name",
    "risk_tier",
    "amount_band",
    "card_type",
    "foreign_card",
)

MIN_FRAUDS = 10
MIN_LIFT = 2.0

_COUNT_COLUMNS = ("total_transactions", "fraud_count", "missed_frauds")


def with_attributes(
    payments: DataFrame, merchants: DataFrame, card_bins: DataFrame
) -> DataFrame:
    """Add the ``ATTRIBUTES`` columns, using merchant attributes as of the payment date."""
    with_bin = payments.withColumn("bin_prefix", token_bin("card_token"))
    return lookup(
        with_version_as_of(with_bin, merchants), card_bins, ["bin_prefix"]
    ).withColumns(
        {
            "amount_band": factor_levels()["amount_band"],
            "foreign_card": col("issuing_country") != col("country_code"),
        }
    )


def mine_patterns(
    payments: DataFrame, min_frauds: int = MIN_FRAUDS, min_lift: float = MIN_LIFT
) -> DataFrame:
    """Return the patterns in labelled payments that meet ``min_frauds`` and ``min_lift``.

    Lift is a pattern's fraud rate divided by that of all labelled payments. Redundant patterns are
    pruned: replacing any fixed attribute with a wildcard must lower the rate. Rates are compared
    as exact fractions. ``missed_frauds`` counts approved frauds, which a new rule would catch.
    """
    patterns = materialize(_count_patterns(payments.filter(isnotnull("is_fraudulent"))))
    frauds = col("fraud_count")
    total = col("total_transactions")
    counts = struct(frauds.alias("frauds"), total.alias("size"))
    overall = (
        patterns.filter(reduce(and_, map(isnull, ATTRIBUTES))).select(counts).scalar()
    )
    lift_num, lift_den = map(lit, Fraction(str(min_lift)).as_integer_ratio())
    meets_min_lift = _product(frauds, overall["size"], lift_den) >= _product(
        overall["frauds"], total, lift_num
    )

    candidates = patterns.filter((frauds >= min_frauds) & meets_min_lift)
    parents = candidates.select(
        struct("*").alias("pattern"), inline(_parent_patterns())
    )
    parent_counts = lookup(parents, patterns, ATTRIBUTES)
    child = col("pattern")
    exceeds_parent = _product(child["fraud_count"], total) > _product(
        frauds, child["total_transactions"]
    )
    non_redundant = (
        parent_counts.groupBy("pattern")
        .agg(bool_and(exceeds_parent).alias("earned"))
        .filter("earned")
    )
    fraud_rate = ratio(frauds, total)
    lift = ratio(fraud_rate, ratio(overall["frauds"], overall["size"]))
    return non_redundant.select("pattern.*").withColumns(
        {"fraud_rate": fraud_rate, "lift": lift}
    )


def _count_patterns(labelled: DataFrame) -> DataFrame:
    """Compute counts for every observed pattern, pre-aggregating before the cube expands rows."""
    is_fraud = col("is_fraudulent")
    base_counts = labelled.groupBy(*ATTRIBUTES).agg(
        F.count("*").alias("total_transactions"),
        count_if(is_fraud).alias("fraud_count"),
        count_if(is_fraud & (col("fraud_decision") == "approved")).alias(
            "missed_frauds"
        ),
    )
    cube = base_counts.cube(*ATTRIBUTES).agg(
        bit_count(grouping_id()).alias("free"),
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    # Drop groups with nulls from the data rather than the cube: a pattern cannot fix an unknown value.
    null_count = sum(isnull(name).cast("int") for name in ATTRIBUTES)
    return cube.filter(col("free") == null_count).drop("free")


def _parent_patterns() -> Column:
    """Build an array of parent patterns, each replacing one fixed attribute with a wildcard."""
    parents = (
        when(isnotnull(name), struct(*ATTRIBUTES).withField(name, lit(None)))
        for name in ATTRIBUTES
    )
    return array_compact(array(*parents))


def _product(*counts: Column) -> Column:
    return reduce(mul, (count.cast("decimal(38,0)") for count in counts))
