"""Data profiling checks on raw records and full tables, used to trace data quality issues."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    inline,
    isnan,
    isnull,
    lit,
    struct,
    when,
)

from tillwatch import policy
from tillwatch.functions.numbers import share, total
from tillwatch.functions.times import utc_date
from tillwatch.quality.checks import CRITICAL, MAX_AGE_DAYS, WARNING, null_severity
from tillwatch.quality.suites import MAX_UNSCORED_SHARE, VALUE_BOUNDS
from tillwatch.sources import schemas

# Maximum allowed null rate for each raw payment column.
MAX_NULL_RATES = (
    dict.fromkeys(schemas.PAYMENT.names, 0.01)
    | dict.fromkeys(schemas.REQUIRED_COLUMNS, 0.0)
    | {"fraud_score": MAX_UNSCORED_SHARE}
)

ALLOWED_VALUES = {
    "channel": policy.CHANNELS,
    "fraud_decision": policy.DECISIONS,
    "transaction_type": policy.TRANSACTION_TYPES,
}

# Ingestion metadata columns. Duplicates that differ only in these are not conflicts.
DELIVERY_COLUMNS = ("arrival_ts", "ingestion_ts", "merchant_sk")


def profile_null_rates(bronze: DataFrame) -> DataFrame:
    """Compute the null rate of each raw column per arrival date."""

    def build_metrics(name: str) -> list[Column]:
        null_rate = share(isnull(name))
        threshold = MAX_NULL_RATES[name]
        return [
            count("*").alias("row_count"),
            count_if(isnull(name)).alias("null_count"),
            null_rate.alias("null_share"),
            lit(threshold).alias("threshold"),
            (null_rate <= threshold).alias("passed"),
            lit(null_severity(threshold)).alias("severity"),
        ]

    return _profile_by_arrival_date(
        bronze, {name: build_metrics(name) for name in MAX_NULL_RATES}
    )


def profile_value_ranges(bronze: DataFrame) -> DataFrame:
    """Compute min, max and out-of-range counts per numeric column and arrival date. Ignores NaN."""

    def build_metrics(name: str) -> list[Column]:
        value = when(~isnan(name), col(name).cast("double"))
        lower_bound, upper_bound = map(lit, VALUE_BOUNDS[name])
        below_count = count_if(value < lower_bound)
        above_count = count_if(value > upper_bound)
        return [
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            below_count.alias("below_count"),
            above_count.alias("above_count"),
            (below_count + above_count == 0).alias("passed"),
            lit(WARNING).alias("severity"),
        ]

    return _profile_by_arrival_date(
        bronze, {name: build_metrics(name) for name in VALUE_BOUNDS}
    )


def find_invalid_values(bronze: DataFrame) -> DataFrame:
    """Return each value outside its allowed set, with its row count and first and last arrival."""
    invalid_value_exprs = [
        when(~col(name).isin(*allowed), col(name)).alias(name)
        for name, allowed in ALLOWED_VALUES.items()
    ]
    return (
        bronze.select("arrival_ts", *invalid_value_exprs)
        .unpivot("arrival_ts", list(ALLOWED_VALUES), "column_name", "invalid_value")
        .filter(col("invalid_value").isNotNull())
        .groupBy("column_name", "invalid_value")
        .agg(
            count("*").alias("row_count"),
            F.min("arrival_ts").alias("first_arrival"),
            F.max("arrival_ts").alias("last_arrival"),
        )
    )


def check_key_uniqueness(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Return a single row counting duplicate rows and keys with conflicting duplicates.

    Conflicts are found by comparing each key's min and max row, which allows partial aggregation.
    """
    payload = struct(
        *(name for name in df.columns if name not in (key, *DELIVERY_COLUMNS))
    )
    key_stats = df.groupBy(key).agg(
        count("*").alias("copies"),
        (F.min(payload) != F.max(payload)).alias("conflicts"),
    )
    duplicate_count = total("copies") - count("*")
    return key_stats.agg(
        lit(table_name).alias("table_name"),
        lit(key).alias("key_column"),
        total("copies").alias("row_count"),
        count("*").alias("distinct_keys"),
        duplicate_count.alias("duplicates"),
        count_if("conflicts").alias("conflicting_keys"),
        (duplicate_count == 0).alias("passed"),
        lit(CRITICAL).alias("severity"),
    )


def check_table_freshness(
    df: DataFrame,
    table_name: str,
    date_column: str,
    as_of: date,
    max_age_days: int = MAX_AGE_DAYS,
) -> DataFrame:
    """Return a single row with the table's date range and whether it meets ``max_age_days``."""
    is_timestamp = df.schema[date_column].dataType == schemas.TIMESTAMP
    first_date, last_date = (
        utc_date(bound) if is_timestamp else bound
        for bound in (F.min(date_column), F.max(date_column))
    )
    age_days = datediff(lit(as_of), last_date)
    return df.agg(
        lit(table_name).alias("table_name"),
        count("*").alias("row_count"),
        first_date.alias("first_date"),
        last_date.alias("last_date"),
        datediff(last_date, first_date).alias("span_days"),
        age_days.alias("age_days"),
        coalesce(age_days <= max_age_days, lit(False)).alias("passed"),
        when(last_date.isNull(), CRITICAL).otherwise(WARNING).alias("severity"),
    )


def _profile_by_arrival_date(
    bronze: DataFrame, metrics: Mapping[str, list[Column]]
) -> DataFrame:
    """Aggregate in one pass, then explode the small result to one row per date and column."""
    profiles = [
        struct(lit(name).alias("column_name"), *aggs) for name, aggs in metrics.items()
    ]
    return (
        bronze.groupBy(utc_date("arrival_ts").alias("arrival_date"))
        .agg(array(*profiles).alias("findings"))
        .select("arrival_date", inline("findings"))
    )
