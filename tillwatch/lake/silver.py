"""Bronze-to-silver jobs: full load, incremental load and backfill of an arrival time window."""

import logging
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from tillwatch.functions.times import timestamp_literal, utc_date
from tillwatch.lake import cleaning
from tillwatch.lake.bronze import TRACED, read_bronze, read_json_lines, stream_bronze
from tillwatch.operators.merge import upsert
from tillwatch.operators.sieve import prefilter_by_keys
from tillwatch.session import run_concurrently
from tillwatch.sources import schemas
from tillwatch.sources.scratch import materialize, materialized
from tillwatch.sources.table import MicroBatchId, Table
from tillwatch.streaming.batches import start_foreach_batch

log = logging.getLogger(__name__)


class SilverCounts(NamedTuple):
    """Row counts for a run. ``valid`` is counted before deduplication."""

    bronze: int
    valid: int
    quarantined: int
    silver: int


def silver_table(spark: SparkSession, path: str) -> Table:
    """The silver payments, partitioned by ``transaction_date``."""
    return Table(
        spark, path, cleaning.STORED_SILVER_SCHEMA, partition_by=["transaction_date"]
    )


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Read the silver table, excluding the raw columns that only the cleaning jobs need."""
    return Table(spark, path).read().select(schemas.SILVER.names)


def quarantine_table(spark: SparkSession, path: str) -> Table:
    """The invalid bronze rows with their ``reason``, partitioned by ``arrival_date``."""
    schema = schemas.schema_of(TRACED, reason=schemas.STRING, arrival_date=schemas.DATE)
    return Table(spark, path, schema, partition_by=["arrival_date"])


def write_quarantine(bronze_df: DataFrame, path: str) -> int:
    """Write the invalid rows, overwriting their arrival date partitions, and return the row count."""
    return quarantine_table(bronze_df.sparkSession, path).overwrite_partitions(
        _get_quarantine_rows(bronze_df)
    )


def bronze_to_silver(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    quarantine_path: str,
    run_time: datetime | None = None,
    file_format: str = "parquet",
) -> SilverCounts:
    """Clean the full input and overwrite the silver date partitions it covers.

    The input must contain every row for those dates. To add a batch to existing partitions, use
    ``process_new_files``. A payment whose date changes is removed from its old partition, even if
    nothing else is written to that partition.
    """
    if file_format == "json":
        bronze_df = read_json_lines(
            spark, input_path, f"{quarantine_path.rstrip('/')}_dropped_fields"
        )
    else:
        bronze_df = read_bronze(spark, input_path)
    cleaned_df = cleaning.clean(
        bronze_df, run_time or datetime.now(UTC), few_repeats=True
    )
    silver = silver_table(spark, output_path)
    previous_stamps = silver.stamps()
    silver_count, quarantined_count, bronze_count = run_concurrently(
        spark,
        lambda: silver.overwrite_partitions(cleaned_df, distribute=silver.gather),
        lambda: write_quarantine(bronze_df, quarantine_path),
        bronze_df.count,
    )
    if previous_stamps and (
        unchanged_partitions := previous_stamps.keys()
        - silver.changed_partitions(previous_stamps)
    ):
        _remove_stale_duplicates(silver, unchanged_partitions, bronze_df)
    counts = SilverCounts(
        bronze_count, bronze_count - quarantined_count, quarantined_count, silver_count
    )
    log.info("Bronze to silver: %s", counts)
    return counts


def process_new_files(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    quarantine_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    run_time: datetime | None = None,
) -> None:
    """Upsert the bronze files not yet processed under this checkpoint, then stop.

    The result matches a full load of all files. New payments are appended; only partitions that
    contain a duplicate of an incoming payment are rewritten.
    """
    silver = silver_table(spark, output_path)
    quarantine = quarantine_table(spark, quarantine_path)

    def upsert_batch(batch_df: DataFrame) -> None:
        normalized_df = cleaning.normalize(
            cleaning.get_valid_rows(batch_df), run_time or datetime.now(UTC)
        )
        merge_keys = ["transaction_id"]
        upsert(
            silver,
            normalized_df,
            merge_keys,
            cleaning.first_normalized_copies,
            few_repeats=True,
        )

    def write_batch(batch_df: DataFrame, batch_id: MicroBatchId) -> None:
        run_concurrently(
            spark,
            lambda: upsert_batch(batch_df),
            lambda: quarantine.append(_get_quarantine_rows(batch_df), batch_id),
        )

    silver.create()
    stream_df = stream_bronze(spark, input_path, files_per_batch)
    start_foreach_batch(stream_df, write_batch, checkpoint).awaitTermination()


def reprocess_window(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    start: datetime,
    end: datetime,
    run_time: datetime | None = None,
) -> DataFrame:
    """Rebuild the silver partitions affected by valid rows that arrived in ``[start, end)``.

    Returns, for each date, the window's row count and the rebuilt partition's row count and volume.
    """
    valid_df = _get_valid_rows_with_date(read_bronze(spark, input_path))
    arrival_ts = col("arrival_ts")
    window_counts_df = materialize(
        valid_df.filter(
            (arrival_ts >= timestamp_literal(start))
            & (arrival_ts < timestamp_literal(end))
        )
        .groupBy("transaction_date")
        .agg(count("*").alias("window_rows"))
    )

    silver = silver_table(spark, output_path)
    partitions = silver.partitions_of(window_counts_df)
    deduplicated_df = cleaning.deduplicate_payments(
        valid_df.filter(silver.partition_name().isin(list(partitions)))
    )
    with materialized(spark, deduplicated_df) as candidates_df:
        cleaned_df = cleaning.normalize(
            _drop_superseded_candidates(candidates_df, valid_df),
            run_time or datetime.now(UTC),
        )
        silver.overwrite_partitions(cleaned_df, partitions)

    silver_totals_df = (
        silver.read(partitions)
        .groupBy("transaction_date")
        .agg(count("*").alias("silver_rows"), F.sum("amount_usd").alias("total_volume"))
    )
    return window_counts_df.join(silver_totals_df, "transaction_date", "left").fillna(0)


def _get_valid_rows_with_date(bronze_df: DataFrame) -> DataFrame:
    return cleaning.get_valid_rows(bronze_df).withColumn(
        "transaction_date", utc_date("paid_at")
    )


def _drop_superseded_candidates(
    candidates_df: DataFrame, valid_df: DataFrame
) -> DataFrame:
    """Drop candidates that have an earlier duplicate, without shuffling unrelated payments."""
    matching_df = prefilter_by_keys(valid_df, candidates_df.select("transaction_id"))
    earliest_df = matching_df.groupBy("transaction_id").agg(
        F.min("paid_at").alias("paid_at")
    )
    return candidates_df.join(earliest_df, ["transaction_id", "paid_at"], "left_semi")


def _remove_stale_duplicates(
    silver: Table, unchanged_partitions: set[str], bronze_df: DataFrame
) -> None:
    """Delete superseded duplicates of the input payments from partitions that were not overwritten."""
    superseded_df = _get_valid_rows_with_date(bronze_df).filter(
        silver.partition_name().isin(list(unchanged_partitions))
    )
    join_keys = ["transaction_id", "transaction_date"]
    with materialized(
        silver.spark, superseded_df.select(join_keys).distinct()
    ) as stale_keys_df:
        stale_df = silver.read(silver.partitions_of(stale_keys_df)).join(
            stale_keys_df, join_keys, "left_semi"
        )
        if partitions := silver.partitions_of(stale_df):
            silver.rewrite(
                partitions,
                lambda df: df.join(stale_keys_df, join_keys, "anti").select(df.columns),
            )


def _get_quarantine_rows(bronze_df: DataFrame) -> DataFrame:
    """Return the invalid rows, using the decode error as the reason when there is one."""
    invalid_df = cleaning.get_invalid_rows(bronze_df.to(TRACED))
    reason = coalesce("decode_error", "reason")
    return invalid_df.withColumns(
        {"reason": reason, "arrival_date": utc_date("arrival_ts")}
    )
