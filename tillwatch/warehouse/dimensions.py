"""Small dimensions loaded by full refresh: dates and card BINs."""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_format,
    dayofweek,
    isnotnull,
    lit,
    month,
    quarter,
    trim,
    weekofyear,
    year,
)

from tillwatch.operators.dedup import first_per_key
from tillwatch.sources import schemas
from tillwatch.warehouse.catalog import Warehouse

log = logging.getLogger(__name__)

CALENDAR_START_DATE = date(2020, 1, 1)
CALENDAR_END_DATE = date(2030, 12, 31)


class BinCounts(NamedTuple):
    """Counts of BIN prefixes loaded and feed rows rejected for a malformed prefix."""

    loaded: int
    rejected: int


def build_date_dimension(
    spark: SparkSession,
    start_date: date = CALENDAR_START_DATE,
    end_date: date = CALENDAR_END_DATE,
) -> DataFrame:
    """Build one row per day. Weeks are ISO weeks, and weekdays run from 0 (Sunday) to 6."""
    day = date_add(lit(start_date), col("id").cast("int"))
    weekday = dayofweek(day) - 1
    return spark.range(0, (end_date - start_date).days + 1, numPartitions=1).select(
        day.alias("date_key"),
        year(day).cast("smallint").alias("year"),
        quarter(day).cast("smallint").alias("quarter"),
        month(day).cast("smallint").alias("month"),
        date_format(day, "MMMM").alias("month_name"),
        weekofyear(day).cast("smallint").alias("week_of_year"),
        weekday.cast("smallint").alias("day_of_week"),
        date_format(day, "EEEE").alias("day_name"),
        weekday.isin(0, 6).alias("is_weekend"),
        lit(False).alias("is_holiday"),
    )


def seed_date_dimension(
    warehouse: Warehouse,
    start_date: date = CALENDAR_START_DATE,
    end_date: date = CALENDAR_END_DATE,
) -> int:
    """Overwrite the date dimension and return its row count."""
    return warehouse.table("dim_date").overwrite(
        build_date_dimension(warehouse.spark, start_date, end_date)
    )


def with_fact_row_counts(dates: DataFrame, payments: DataFrame) -> DataFrame:
    """Add the payment count for each date to help detect gaps in the loads."""
    daily_counts = payments.groupBy(col("transaction_date").alias("date_key")).agg(
        count("*").alias("fact_rows")
    )
    return dates.join(daily_counts, "date_key", "left").fillna(0, ["fact_rows"])


def card_bins(feed: DataFrame) -> DataFrame:
    """Drop malformed BIN prefixes and deduplicate by prefix, keeping the row that sorts first."""
    valid_bins = feed.filter(_has_valid_bin_prefix()).withColumn(
        "bin_prefix", trim("bin_prefix")
    )
    return first_per_key(valid_bins, ["bin_prefix"], schemas.CARD_BIN.names)


def reload_card_bins(warehouse: Warehouse, feed: DataFrame) -> BinCounts:
    """Overwrite the BIN dimension from a feed."""
    loaded_count = warehouse.table("dim_card_bins").overwrite(card_bins(feed))
    counts = BinCounts(loaded_count, feed.filter(~_has_valid_bin_prefix()).count())
    log.info("Reloaded card BINs: %s", counts)
    return counts


def _has_valid_bin_prefix() -> Column:
    return isnotnull("bin_prefix") & trim("bin_prefix").rlike(r"\A[0-9]{6,8}\z")
