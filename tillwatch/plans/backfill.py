"""Initial loads of the full payment history, from raw files or from the stream."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwatch.lake import bronze, gold, silver
from tillwatch.lake.layout import LakePaths


def run_backfill(
    spark: SparkSession,
    bronze_path: str,
    lake_root: str,
    run_time: datetime | None = None,
) -> DataFrame:
    """Write the silver, quarantine and gold tables and return a summary of the stored daily KPIs."""
    lake = LakePaths(lake_root)
    silver.bronze_to_silver(spark, bronze_path, lake.silver, lake.quarantine, run_time)
    gold.silver_to_gold(spark, lake.silver, lake.gold)
    return gold.kpi_summary(gold.read_gold(spark, lake.gold, "kpi_daily"))


def silver_from_stream(
    stream_df: DataFrame,
    lake_root: str,
    checkpoint: str,
    run_time: datetime | None = None,
) -> None:
    """Parse the records received since the last call and merge them into silver.

    Corrupt records are quarantined with their sequence number, payload and rejection reason.
    """
    spark = stream_df.sparkSession
    lake = LakePaths(lake_root)
    bronze.start_conforming(
        stream_df, lake.streamed, f"{checkpoint}/typed"
    ).awaitTermination()
    paths = lake.streamed, lake.silver, lake.quarantine, f"{checkpoint}/files"
    silver.process_new_files(spark, *paths, run_time=run_time)
