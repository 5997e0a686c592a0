"""The finance dashboard: chargeback totals, timing, forecast and loss provision."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_first,
    bool_or,
    col,
    count,
    date_sub,
    datediff,
    explode,
    last_day,
    least,
    lit,
    sequence,
    trunc,
    when,
    zeroifnull,
)

from tillwatch import policy
from tillwatch.functions.numbers import (
    floor_div,
    growth,
    to_money,
    sum_money,
    ratio,
    ratio_or_zero,
    share,
    total,
    weighted_mean,
)
from tillwatch.functions.risk import is_within_dispute_window, days_to_chargeback
from tillwatch.operators.calendar import fill_missing_days, trailing_days_window
from tillwatch.reports.slicers import NO_SLICERS, Slicers, aggregate_with_grand_total

ROLLING_DAYS = 30

# The forecast baseline is the monthly average over a trailing period of this length.
FORECAST_BASE_DAYS = 90
FORECAST_BASE_MONTHS = 3


def headline_measures(trends: DataFrame, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Compute chargeback count, amount and filing delay, overall and per country."""
    return aggregate_with_grand_total(
        slicers.apply(trends), "country", "country_code", key_measures()
    )


def key_measures() -> list[Column]:
    """Return the count, amount and filing delay aggregations for the chargeback trends view."""
    return [
        total("chargeback_count").alias("total_chargebacks"),
        sum_money("chargeback_amount").alias("chargeback_amount"),
        weighted_mean("avg_days_to_file", "chargeback_count").alias("avg_days_to_file"),
    ]


def by_reason_and_month(trends: DataFrame) -> DataFrame:
    """Sum chargebacks by payment month and reason, with each one's share of the monthly amount."""
    month = trunc("transaction_date", "month").alias("month_start")
    month_amount = F.sum("chargeback_amount").over(Window.partitionBy("month_start"))
    return (
        trends.groupBy(month, "reason_code")
        .agg(
            F.sum("chargeback_count").alias("chargeback_count"),
            sum_money("chargeback_amount").alias("chargeback_amount"),
        )
        .withColumn("amount_share", ratio_or_zero("chargeback_amount", month_amount))
    )


def filing_delay_histogram(chargebacks: DataFrame, bucket_days: int = 5) -> DataFrame:
    """Bucket chargebacks by reported ``days_to_file``, with the cumulative share per bucket."""
    bucket = floor_div(col("days_to_file").cast("bigint"), bucket_days) * bucket_days
    buckets = chargebacks.groupBy(bucket.alias("bucket_start")).agg(
        count("*").alias("chargeback_count"),
        sum_money("amount_usd").alias("chargeback_amount"),
    )
    non_null_count = F.sum(
        when(col("bucket_start").isNotNull(), col("chargeback_count"))
    )
    running_window = Window.orderBy(asc_nulls_first("bucket_start"))
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_share = ratio(
        non_null_count.over(running_window), non_null_count.over(full_window)
    )
    return buckets.withColumn("cumulative_share", cumulative_share)


def rolling_chargebacks(trends: DataFrame) -> DataFrame:
    """Compute rolling 30-day chargeback totals for every calendar day, based on payment date."""
    window = trailing_days_window("date_key", ROLLING_DAYS)
    return _daily_chargebacks(trends).select(
        "date_key",
        "chargeback_count",
        F.sum("chargeback_count").over(window).alias("rolling_30d_chargebacks"),
        to_money(F.sum("amount").over(window)).alias("rolling_30d_amount"),
    )


def monthly_forecast(trends: DataFrame) -> DataFrame:
    """For each month, forecast the next month's chargeback amount.

    The forecast applies the month-over-month growth rate to the trailing monthly average.
    """
    # A 90-day window ending at month end overlaps at most the three preceding months.
    month_offsets = explode(sequence(lit(0), lit(FORECAST_BASE_MONTHS)))
    month_offset = col("ahead")
    amount = col("amount")
    in_base_period = datediff(last_day("month_start"), "date_key") < FORECAST_BASE_DAYS
    monthly_avg = col("amount_90d").cast("double") / FORECAST_BASE_MONTHS
    return (
        _daily_chargebacks(trends)
        .withColumn("ahead", month_offsets)
        .withColumn("month_start", add_months(trunc("date_key", "month"), month_offset))
        .groupBy("month_start")
        .agg(
            bool_or(month_offset == 0).alias("covered"),
            sum_money(when(month_offset == 0, amount)).alias("chargeback_amount"),
            sum_money(when(month_offset == 1, amount)).alias("previous_amount"),
            sum_money(when(in_base_period, amount)).alias("amount_90d"),
        )
        .filter("covered")
        .drop("covered")
        .withColumn("mom_growth", growth("chargeback_amount", "previous_amount"))
        .withColumn("forecast_next_month", monthly_avg * (1 + col("mom_growth")))
    )


def true_chargeback_rate(payments: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Compare the actual daily chargeback rate in the dispute window with its fraud label proxy."""
    filings = chargebacks.select("transaction_id", "chargeback_date").distinct()
    join_conditions = [
        payments["transaction_id"] == filings["transaction_id"],
        is_within_dispute_window(),
    ]
    daily_disputes = (
        payments.join(filings, join_conditions, "left_semi")
        .groupBy("transaction_date")
        .agg(count("*").alias("disputed"), F.sum("amount_usd").alias("disputed_volume"))
    )
    daily_totals = payments.groupBy("transaction_date").agg(
        count("*").alias("total_transactions"),
        F.sum("amount_usd").alias("volume"),
        share("is_fraudulent").alias("proxy_rate"),
    )
    rate = ratio_or_zero("disputed", "total_transactions")
    return daily_totals.join(daily_disputes, "transaction_date", "left").select(
        "transaction_date",
        "total_transactions",
        zeroifnull("disputed").alias("charged_back"),
        rate.alias("chargeback_rate"),
        ratio_or_zero("disputed_volume", "volume").alias("volume_rate"),
        "proxy_rate",
        (rate < policy.CHARGEBACK_TARGET).alias("meets_target"),
    )


def loss_provision(
    payments: DataFrame, chargebacks: DataFrame, as_of: date
) -> DataFrame:
    """Estimate remaining chargeback losses for each payment date still in the dispute window.

    Mature payments are those whose dispute window has closed. The expected loss rate for a date of
    a given age is the fraction of mature volume that was charged back after that age.
    """
    maturity_days = policy.CHARGEBACK_WINDOW_DAYS
    payments_with_age = payments.filter(col("transaction_date") <= as_of).select(
        "transaction_id",
        "transaction_date",
        least(datediff(lit(as_of), "transaction_date"), lit(maturity_days)).alias(
            "age_days"
        ),
        col("amount_usd").alias("volume"),
    )
    age_days = col("age_days")
    amount = col("amount_usd")
    is_mature = age_days == maturity_days
    # Bucket losses by age at filing for mature payments, and by current age for all others.
    losses = (
        chargebacks.filter(col("chargeback_date") <= as_of)
        .join(payments_with_age, "transaction_id")
        .filter(is_within_dispute_window())
        .select(
            when(is_mature, days_to_chargeback()).otherwise(age_days).alias("age_days"),
            when(~is_mature, amount).alias("filed"),
            when(is_mature, amount).alias("matured"),
        )
    )
    totals_by_age = (
        payments_with_age.select("age_days", "volume")
        .unionByName(losses, allowMissingColumns=True)
        .groupBy("age_days")
        .agg(*(F.sum(name).alias(name) for name in ("volume", "filed", "matured")))
    )
    # An unpartitioned window is safe here: there is only one row per age from 0 to 45 days.
    older_ages_window = Window.orderBy("age_days").rowsBetween(
        1, Window.unboundedFollowing
    )
    mature_volume = F.sum(when(is_mature, col("volume"))).over(older_ages_window)
    remaining_rate = ratio_or_zero(
        F.sum("matured").over(older_ages_window), mature_volume
    )
    return (
        totals_by_age.withColumn("remaining_rate", remaining_rate)
        .filter(~is_mature & col("volume").isNotNull())
        .select(
            date_sub(lit(as_of), age_days).alias("transaction_date"),
            "age_days",
            to_money("volume").alias("total_volume"),
            to_money("filed").alias("filed_amount"),
            "remaining_rate",
            (col("volume") * col("remaining_rate")).alias("provision"),
        )
    )


def _daily_chargebacks(trends: DataFrame) -> DataFrame:
    daily = trends.groupBy(col("transaction_date").alias("date_key")).agg(
        F.sum("chargeback_count").alias("chargeback_count"),
        sum_money("chargeback_amount").alias("amount"),
    )
    return fill_missing_days(daily, "date_key").fillna(0, ["chargeback_count"])
