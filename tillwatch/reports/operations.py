"""The fraud operations dashboard: measures over the fraud overview, and payment breakdowns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    trunc,
    when,
    xxhash64,
    zeroifnull,
)

from tillwatch import policy
from tillwatch.functions.cards import token_bin
from tillwatch.functions.choices import first_match
from tillwatch.functions.numbers import (
    growth,
    sum_money,
    ratio,
    ratio_or_zero,
    total,
    weighted_mean,
)
from tillwatch.operators.calendar import fill_missing_days, trailing_days_window
from tillwatch.reports.slicers import NO_SLICERS, Slicers, aggregate_with_grand_total

# Status colors mapped to their inclusive minimum chargeback rates.
WARNING_COLORS = {"#E24B4A": 0.05, "#EF9F27": 0.02}
HEALTHY_COLOR = "#639922"

# 2^14 registers per sketch give a standard error of about 0.8 percent.
SKETCH_BITS = 14


def headline_measures(overview: DataFrame, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Compute the KPI card measures and status color, overall and per channel."""
    rate = _chargeback_rate()
    color_rules = [
        (rate >= threshold, color) for color, threshold in WARNING_COLORS.items()
    ]
    measures = [
        *_volume_measures(),
        weighted_mean("avg_fraud_score", "total_transactions").alias("avg_fraud_score"),
        rate.alias("chargeback_rate"),
        first_match(color_rules, HEALTHY_COLOR).alias("fraud_rate_color"),
    ]
    return aggregate_with_grand_total(
        slicers.apply(overview), "channel", "channel", measures
    )


def key_measures() -> list[Column]:
    """Return count, volume, high-risk rate and chargeback rate aggregations for the overview."""
    payment_count, volume, _, high_risk_rate = _volume_measures()
    return [
        payment_count,
        volume,
        high_risk_rate,
        _chargeback_rate().alias("chargeback_rate"),
    ]


def sliced_overview(
    overview: DataFrame, merchants: DataFrame, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Apply the slicers and aggregate by merchant category, risk tier and channel."""
    return (
        slicers.apply(overview, merchants)
        .groupBy("category_name", "risk_tier", "channel")
        .agg(*_volume_measures(), _chargeback_rate().alias("chargeback_rate"))
    )


def risk_matrix(overview: DataFrame) -> DataFrame:
    """Pivot high-risk rate by tier and channel. Unknown channels count only in ``all_channels``."""
    channel_filters = {name: col("channel") == name for name in policy.CHANNELS}
    return overview.groupBy("risk_tier").agg(
        *(
            _high_risk_rate(condition).alias(name)
            for name, condition in channel_filters.items()
        ),
        _high_risk_rate(lit(True)).alias("all_channels"),
    )


def weekly_trend(overview: DataFrame) -> DataFrame:
    """Compare each day's trailing 7-day high-risk payment count with the previous 7 days."""
    daily = overview.groupBy(col("transaction_date").alias("date_key")).agg(
        F.sum("high_risk_count").alias("high_risk_count")
    )
    weekly_counts = {
        name: zeroifnull(
            F.sum("high_risk_count").over(
                trailing_days_window("date_key", 7, skip=offset)
            )
        )
        for name, offset in [("current_week", 0), ("previous_week", 7)]
    }
    return (
        fill_missing_days(daily, "date_key")
        .fillna(0)
        .withColumns(weekly_counts)
        .withColumn("fraud_trend", growth("current_week", "previous_week"))
    )


def issuer_risk(payments: DataFrame, card_bins: DataFrame) -> DataFrame:
    """Compute fraud, chargeback and approval rates per issuer and card type.

    Unknown BINs are grouped into a single row.
    """
    rate_conditions = {
        "fraud_rate": col("is_fraudulent"),
        "chargeback_rate": col("chargeback_flag"),
        "approval_rate": col("fraud_decision") == "approved",
    }
    bin_totals = payments.groupBy(token_bin("card_token").alias("bin_prefix")).agg(
        count("*").alias("payments"),
        F.sum("amount_usd").alias("volume"),
        *(
            count_if(condition).alias(name)
            for name, condition in rate_conditions.items()
        ),
    )
    return (
        bin_totals.join(
            card_bins.withColumn("bin_known", lit(True)), "bin_prefix", "left"
        )
        .fillna(False, ["bin_known"])
        .groupBy(
            "bin_known", "issuer_name", "card_brand", "card_type", "issuing_country"
        )
        .agg(
            F.sum("payments").alias("total_transactions"),
            sum_money("volume").alias("total_volume"),
            *(
                ratio(F.sum(name), F.sum("payments")).alias(name)
                for name in rate_conditions
            ),
        )
    )


def unique_cards(payments: DataFrame) -> DataFrame:
    """Estimate distinct cards per merchant and month, with all subtotals.

    A single scan builds one HyperLogLog sketch per merchant and month, and subtotals merge those
    sketches. Tokens are hashed first because the sketches ignore empty strings.
    """
    month = trunc("transaction_date", "month").alias("month_start")
    sketches = payments.groupBy("merchant_id", month).agg(
        count("*").alias("payments"),
        hll_sketch_agg(xxhash64("card_token"), SKETCH_BITS).alias("cards"),
    )
    grain = lit(["merchant_month", "merchant", "month", "all"])[grouping_id()]
    estimate = hll_sketch_estimate(hll_union_agg("cards"))
    return (
        sketches.cube("merchant_id", "month_start")
        .agg(
            grain.alias("grain"),
            F.sum("payments").alias("total_transactions"),
            least(estimate, F.sum("payments")).alias("unique_cards"),
        )
        .select(
            "grain", "merchant_id", "month_start", "total_transactions", "unique_cards"
        )
    )


def _volume_measures() -> list[Column]:
    return [
        total("total_transactions").alias("total_transactions"),
        sum_money("total_volume").alias("total_volume"),
        total("high_risk_count").alias("high_risk_count"),
        _high_risk_rate(lit(True)).alias("high_risk_rate"),
    ]


def _high_risk_rate(condition: Column) -> Column:
    return ratio_or_zero(
        F.sum(when(condition, col("high_risk_count"))),
        F.sum(when(condition, col("total_transactions"))),
    )


def _chargeback_rate() -> Column:
    """Return the chargeback rate by amount. The view's ``chargeback_rate`` column is by count."""
    # Whole cents are exact as doubles, so a rate at a color threshold is not rounded below it.
    return ratio_or_zero(F.sum("chargeback_volume") * 100, F.sum("total_volume") * 100)
