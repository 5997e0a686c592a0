"""Compact the small files produced by streaming writes."""

import logging
import math
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, greatest, lit, pmod, xxhash64

from tillwatch.functions.times import timestamp_literal
from tillwatch.operators.joins import lookup
from tillwatch.sources.scratch import materialized
from tillwatch.sources.table import Table

log = logging.getLogger(__name__)

# Compacted files are between one and two times this size.
TARGET_FILE_BYTES = 128 * 1024 * 1024

# Skip partitions whose average file size is at least this fraction of the target, so that one small
# file does not cause many large ones to be rewritten.
MIN_FILE_SIZE_RATIO = 0.75


class CompactionError(RuntimeError):
    """Raised when the compacted and original row counts differ. The table is left unchanged."""


def get_partition_file_stats(table: Table) -> DataFrame:
    """Return the file count, total bytes and latest modification time of each partition."""
    size_aggs = count("*").alias("files"), F.sum("length").alias("bytes")
    last_written = F.max("modificationTime").alias("last_written")
    return table.files().groupBy(*table.partition_by).agg(*size_aggs, last_written)


def compact(
    table: Table,
    target_bytes: int = TARGET_FILE_BYTES,
    quiet_for: timedelta | None = None,
) -> set[str]:
    """Compact small files to the target size and return the names of the rewritten partitions.

    The old files are replaced only after each partition's row count is verified. An unpartitioned
    table is treated as a single partition. If a stream is writing to the table, pass ``quiet_for``
    to skip partitions modified within that interval.
    """
    is_eligible = lit(True)
    if quiet_for:
        is_eligible = col("last_written") < timestamp_literal(
            datetime.now(UTC) - quiet_for
        )
    has_small_files = (col("files") > 1) & (
        col("bytes") < col("files") * MIN_FILE_SIZE_RATIO * target_bytes
    )
    target_file_count = greatest(floor(col("bytes") / target_bytes), lit(1))
    table.finish_pending()
    compacted = set()
    # Tiny files are mostly overhead, so the first pass may produce smaller files than planned.
    while True:
        file_stats = get_partition_file_stats(table).filter(
            is_eligible & has_small_files
        )
        with materialized(
            table.spark, file_stats.withColumn("wanted", target_file_count)
        ) as plan:
            if not (partitions := table.partitions_of(plan)):
                log.info("Compacted %d partitions of %s", len(compacted), table.path)
                return compacted
            _compact_partitions(table, partitions, plan, target_bytes)
        compacted |= partitions
        is_eligible = table.partition_name().isin(list(partitions))


def _compact_partitions(
    table: Table, partitions: set[str], plan: DataFrame, target_bytes: int
) -> None:
    keys = table.partition_by

    def verify_row_counts(rewritten: DataFrame) -> None:
        old_counts, new_counts = (
            df.groupBy(*keys).count() for df in (table.read(partitions), rewritten)
        )
        if not old_counts.subtract(new_counts).isEmpty():
            raise CompactionError(f"row counts differ after compacting {table.path}")

    distribute = partial(
        _repartition_by_file_size, plan=plan, keys=keys, target_bytes=target_bytes
    )
    # Keep the same compression codec, since the plan is based on the current on-disk size.
    table.compressed_like(partitions).rewrite(
        partitions, lambda df: df, verify_row_counts, distribute
    )


def _repartition_by_file_size(
    rows: DataFrame, plan: DataFrame, keys: Sequence[str], target_bytes: int
) -> DataFrame:
    """Distribute each table partition's rows evenly across tasks, one per planned output file."""
    total_bytes, max_files = plan.agg(F.sum("bytes"), F.max("wanted")).first()
    if not keys:
        return rows.repartition(max_files)

    # The plan has one row per partition, so the global window that numbers output files is cheap.
    first_file = F.sum("wanted").over(Window.orderBy(*keys)) - col("wanted")
    file_ranges = plan.select(*keys, "wanted", first_file.alias("first_file"))
    hashed = rows.withColumn(
        "_lot", xxhash64("_metadata.file_path", "_metadata.row_index")
    )

    # A task may write files for several small partitions, but never two files for the same one.
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(max_files, math.ceil(total_bytes / target_bytes), parallelism)
    task_id = pmod(col("first_file") + pmod("_lot", "wanted"), lit(num_tasks)).cast(
        "int"
    )
    return (
        lookup(hashed, file_ranges, keys)
        .repartitionById(num_tasks, task_id)
        .select(rows.columns)
    )
