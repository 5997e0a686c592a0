"""Number each merchant's records in stream order and flag out-of-order events."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from tillwatch.operators.joins import lookup
from tillwatch.operators.running import ROWS_PER_TASK, with_preceding_aggregates
from tillwatch.sources.schemas import BIGINT, BOOLEAN, STRING, TIMESTAMP, schema_of
from tillwatch.sources.scratch import cached
from tillwatch.sources.table import MicroBatchId, Table
from tillwatch.streaming.batches import start_foreach_batch
from tillwatch.streaming.records import decode

_ALTERNATING_STATE_DIRS = ("even-batches", "odd-batches")

_EVENT_SCHEMA = schema_of(
    sequence_number=BIGINT, partition_key=STRING, transaction_ts=TIMESTAMP
)
_PROGRESS_SCHEMA = schema_of(
    partition_key=STRING, records_so_far=BIGINT, latest_so_far=TIMESTAMP
)
NUMBERED_EVENT_SCHEMA = schema_of(
    _EVENT_SCHEMA, key_position=BIGINT, latest_before=TIMESTAMP, out_of_order=BOOLEAN
)


def start_numbering(
    records: DataFrame,
    output_path: str,
    checkpoint: str,
    every: str | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> StreamingQuery:
    """Append each timestamped record with its position and prior max event time per partition key.

    The state is one count and one timestamp per key. It is stored in a table because a per-key
    stateful function would send all of the busiest merchant's records through a single task.
    """
    spark = records.sparkSession
    output = Table(spark, output_path, NUMBERED_EVENT_SCHEMA).create()
    # Each batch reads one table and writes the other, so a replay starts from the same state.
    progress_tables = [
        Table(spark, f"{checkpoint}/{state_dir}/key-progress", _PROGRESS_SCHEMA)
        for state_dir in _ALTERNATING_STATE_DIRS
    ]

    def write_batch(batch: DataFrame, batch_id: MicroBatchId) -> None:
        with cached(batch):
            previous_progress = progress_tables[(batch_id.position - 1) % 2].read()
            num_blocks = math.ceil(batch.count() / rows_per_task)
            output.append(
                _assign_key_positions(batch, previous_progress, num_blocks), batch_id
            )
            progress_tables[batch_id.position % 2].overwrite(
                _update_progress(previous_progress, batch)
            )

    events = (
        decode(records).filter(isnotnull("transaction_ts")).select(_EVENT_SCHEMA.names)
    )
    return start_foreach_batch(events, write_batch, checkpoint, every)


def _assign_key_positions(
    batch: DataFrame, progress: DataFrame, num_blocks: int
) -> DataFrame:
    running_aggregates = with_preceding_aggregates(
        batch,
        "partition_key",
        ["sequence_number"],
        num_blocks,
        sums={"records_in_batch": lit(1)},
        maxima={"latest_in_batch": col("transaction_ts")},
    )
    max_prior_ts = greatest("latest_so_far", "latest_in_batch")
    return lookup(running_aggregates, progress, ["partition_key"]).select(
        *_EVENT_SCHEMA.names,
        (zeroifnull("records_so_far") + col("records_in_batch") + 1).alias(
            "key_position"
        ),
        max_prior_ts.alias("latest_before"),
        coalesce(col("transaction_ts") < max_prior_ts, lit(False)).alias(
            "out_of_order"
        ),
    )


def _update_progress(progress: DataFrame, batch: DataFrame) -> DataFrame:
    return (
        progress.union(batch.select("partition_key", lit(1), "transaction_ts"))
        .groupBy("partition_key")
        .agg(
            F.sum("records_so_far").alias("records_so_far"),
            F.max("latest_so_far").alias("latest_so_far"),
        )
    )
