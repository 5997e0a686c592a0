"""Daily time series helpers. Unpartitioned windows are safe, as there is only one row per day."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    lead,
    sequence,
    unix_date,
    when,
)


def fill_missing_days(daily_df: DataFrame, date_col: str) -> DataFrame:
    """Add a row of nulls for each missing date between the first and the last, in one pass."""
    gap_end = date_sub(lead(date_col).over(Window.orderBy(date_col)), 1)
    spans_df = daily_df.withColumn("_through", coalesce(gap_end, col(date_col)))
    dates_df = spans_df.withColumn("_day", explode(sequence(date_col, "_through")))
    is_original_row = col("_day") == col(date_col)
    value_cols = [
        when(is_original_row, col(name)).alias(name)
        for name in daily_df.columns
        if name != date_col
    ]
    return dates_df.select(col("_day").alias(date_col), *value_cols)


def expand_lookback_days(
    df: DataFrame, date_col: Column | str, lookback_days: int, output_col: str
) -> DataFrame:
    """Return each date and the ``lookback_days`` before it as one column. Dates may repeat."""
    dates_df = df.select(date_col).toDF(output_col).distinct()
    return dates_df.select(
        explode(sequence(date_sub(output_col, lookback_days), output_col)).alias(
            output_col
        )
    )


def trailing_days_window(date_col: str, num_days: int, *, skip: int = 0) -> WindowSpec:
    """Return a window of ``num_days`` calendar days ending ``skip`` days before the row's date."""
    return Window.orderBy(unix_date(date_col)).rangeBetween(1 - num_days - skip, -skip)
