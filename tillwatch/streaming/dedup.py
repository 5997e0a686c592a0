"""Deduplicate an at-least-once stream, keeping the first delivery of each payment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, min_by, struct
from pyspark.sql.streaming import StreamingQuery

from tillwatch.operators.dedup import first_per_key
from tillwatch.sources.scratch import cached
from tillwatch.sources.table import MicroBatchId, Table
from tillwatch.streaming.batches import start_foreach_batch
from tillwatch.streaming.records import EVENT_SCHEMA, decode, is_identified


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Keep the event with the lowest ``sequence_number`` per ``transaction_id`` (batch or stream).

    On a stream, ``dropDuplicates`` would keep an arbitrary duplicate within a micro-batch and
    shuffle all duplicates of an id to one task, and a watermark would drop late payments. This
    aggregation picks the first event map-side and keeps each id in the state store indefinitely. In
    update mode it emits an id whenever a duplicate arrives, so only the first emission is kept.
    """
    if not events.isStreaming:
        return first_per_key(events, ["transaction_id"], ["sequence_number"])
    value_struct = struct(
        *(name for name in events.columns if name != "transaction_id")
    )
    # current_timestamp() is constant within a micro-batch and unchanged when the batch is replayed.
    return (
        events.withColumn("batch_time", current_timestamp())
        .groupBy("transaction_id")
        .agg(
            min_by(value_struct, "sequence_number").alias("first"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .filter("is_new")
        .select("transaction_id", "first.*")
        .select(events.columns)
    )


def decode_unique_payments(records: DataFrame, *value_cols: str) -> DataFrame:
    """Return each payment's first valid record, decoded. An invalid record never blocks its retry.

    Pass ``value_cols`` to keep all other columns out of the streaming state.
    """
    valid = decode(records).filter(is_identified())
    columns = (
        "transaction_id",
        "sequence_number",
        *(value_cols or ["arrival_ts", *EVENT_SCHEMA.names[1:]]),
    )
    return deduplicate_events(valid.select(*columns))


def start_deduplication(
    records: DataFrame, output_path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append each payment's first delivery to a table.

    The state holds ids but no payloads. It only identifies the sequence numbers of first
    deliveries; the full records are then selected from the same micro-batch with a semi join.
    """
    table = Table(
        records.sparkSession, output_path, decode_unique_payments(records).schema
    ).create()
    ids = (
        decode(records)
        .filter(is_identified())
        .select("transaction_id", "sequence_number")
    )
    first_deliveries = deduplicate_events(ids).select(
        col("sequence_number").alias("first")
    )

    def write_batch(batch: DataFrame, batch_id: MicroBatchId) -> None:
        with cached(batch):
            first_sequence_numbers = (
                batch.select("first").dropna().toDF("sequence_number")
            )
            first_records = batch.join(
                first_sequence_numbers, "sequence_number", "left_semi"
            )
            table.append(decode_unique_payments(first_records), batch_id)

    combined = records.unionByName(first_deliveries, allowMissingColumns=True)
    return start_foreach_batch(combined, write_batch, checkpoint, every)
