"""Streaming table sinks with exactly-once micro-batch semantics."""

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillwatch.functions.times import utc_date
from tillwatch.operators.merge import upsert
from tillwatch.session import scoped_settings
from tillwatch.sources.schemas import schema_of
from tillwatch.sources.table import MicroBatchId, Table

# State grows with payment volume, so keep it on disk in RocksDB rather than on the executor heap.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_stream(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Start a query with trigger interval ``every`` (e.g. "2 seconds"), or ``availableNow`` if unset."""
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # A query copies the session config at startup, so other streams are not affected.
    with scoped_settings(spark, STATE_STORE_CONFIG):
        return writer.option("checkpointLocation", checkpoint).start()


def start_foreach_batch(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, MicroBatchId], object],
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` with each micro-batch and its ``MicroBatchId``.

    Spark replays the unfinished batch on restart, so ``write_batch`` must append with the batch ID
    or otherwise be idempotent. Batch IDs include the query ID, so a stream with a new checkpoint
    is not mistaken for a replay.
    """

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(
            batch_df,
            MicroBatchId(
                query_id or hashlib.sha256(checkpoint.encode()).hexdigest(),
                batch_number,
            ),
        )

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    return start_stream(stream.sparkSession, writer, checkpoint, every)


def append_stream(
    stream: DataFrame, output_path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append a stream's rows to the table at ``output_path``."""
    table = Table(stream.sparkSession, output_path, schema_of(stream.schema)).create()
    return start_foreach_batch(stream, table.append, checkpoint, every)


def upsert_windows(
    windowed_df: DataFrame,
    key_columns: Sequence[str],
    output_path: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Keep a windowed aggregation's latest figures in a table partitioned by ``window_date``."""
    output_df = windowed_df.withColumn("window_date", utc_date("window_start"))
    table = Table(
        windowed_df.sparkSession,
        output_path,
        schema_of(output_df.schema),
        ["window_date"],
    )

    def upsert_batch(updates_df: DataFrame, batch_id: MicroBatchId) -> None:
        upsert(table, updates_df, ["window_date", "window_start", *key_columns])

    table.create()
    return start_foreach_batch(output_df, upsert_batch, checkpoint, every)
