"""Checks of the referential integrity and SCD2 history consistency that warehouse joins rely on."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    isnull,
    lit,
    when,
)

from tillwatch.functions.numbers import ratio_or_zero, total
from tillwatch.warehouse.merchants import OPEN_END_DATE


def count_orphans(
    relationship: str, df: DataFrame, foreign_key: Column | str, keys: DataFrame
) -> DataFrame:
    """Return a one-row summary of the rows whose foreign key is not in the single-column ``keys``.

    Null foreign keys count as orphans. Both sides are reduced to one row per key before the join.
    """
    key_counts_df = df.groupBy(foreign_key).count().toDF("key", "rows")
    parent_keys_df = keys.distinct().toDF("key").withColumn("known", lit(True))
    is_orphan = isnull("known")
    orphan_rows = total(when(is_orphan, col("rows")))
    return key_counts_df.join(parent_keys_df, "key", "left").agg(
        lit(relationship).alias("relationship"),
        total("rows").alias("row_count"),
        orphan_rows.alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_keys"),
        ratio_or_zero(orphan_rows, F.sum("rows")).alias("orphan_share"),
        (orphan_rows == 0).alias("passed"),
    )


def find_merchant_history_violations(
    merchants_df: DataFrame, payments_df: DataFrame
) -> DataFrame:
    """Find merchants whose SCD2 history has overlaps, gaps, or zero or multiple current versions.

    Dashboards double-count or omit these merchants' payments, so each merchant's payment count is
    included to show which history to fix first.
    """
    history_window = Window.partitionBy("merchant_id").orderBy(
        "effective_from", "merchant_sk"
    )
    preceding_window = history_window.rowsBetween(Window.unboundedPreceding, -1)
    covered_until = F.max(coalesce("effective_to", lit(OPEN_END_DATE))).over(
        preceding_window
    )
    violations_df = (
        merchants_df.withColumn("pause", datediff("effective_from", covered_until))
        .groupBy("merchant_id")
        .agg(
            count("*").alias("versions"),
            count_if("is_current").alias("current_versions"),
            count_if(col("pause") < 0).alias("overlapping_versions"),
            total(when(col("pause") > 0, col("pause"))).alias("uncovered_days"),
        )
        .filter(
            "current_versions != 1 OR overlapping_versions > 0 OR uncovered_days > 0"
        )
    )
    payment_counts_df = payments_df.groupBy("merchant_id").agg(
        count("*").alias("total_transactions")
    )
    return violations_df.join(payment_counts_df, "merchant_id", "left").fillna(
        0, ["total_transactions"]
    )
