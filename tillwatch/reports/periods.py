"""Roll up the payment and chargeback views along the date dimension."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwatch.functions.numbers import sum_money, total


def calendar_rollup(
    overview: DataFrame, trends: DataFrame, date_dim: DataFrame
) -> DataFrame:
    """Compute totals by month and weekend flag. The views are unioned to avoid join fan-out."""
    return (
        overview.unionByName(trends, allowMissingColumns=True)
        .join(date_dim, col("transaction_date") == col("date_key"))
        .groupBy("year", "month", "is_weekend", "quarter", "month_name")
        .agg(
            total("total_transactions").alias("total_transactions"),
            sum_money("total_volume").alias("total_volume"),
            total("high_risk_count").alias("high_risk_count"),
            total("chargeback_count").alias("chargeback_count"),
            sum_money("chargeback_amount").alias("chargeback_amount"),
        )
    )
