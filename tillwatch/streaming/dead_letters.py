"""Dead-letter queue for unscorable records: enqueue them, drain to the lake and monitor depth."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.times import MINUTE, period_number, utc_date
from tillwatch.operators.joins import lookup
from tillwatch.operators.merge import filter_new_rows
from tillwatch.policy import DRAIN_MINUTES
from tillwatch.sources.readers import stream_files
from tillwatch.sources.schemas import DATE, STREAM_RECORD, STRING, TIMESTAMP, schema_of
from tillwatch.sources.table import MicroBatchId, Table
from tillwatch.streaming.batches import append_stream, start_foreach_batch
from tillwatch.streaming.points import MetricPointStore
from tillwatch.streaming.records import decode, is_ok

QUEUE_DEPTH_ALARM_THRESHOLD = 100

DEAD_LETTER_SCHEMA = schema_of(STREAM_RECORD, reason=STRING)


def get_queue_table(spark: SparkSession, path: str) -> Table:
    """Return the dead-letter queue table that scoring appends to."""
    return Table(spark, path, DEAD_LETTER_SCHEMA)


def get_failed_table(spark: SparkSession, path: str) -> Table:
    """The drained dead letters, partitioned by ``drain_date``."""
    schema = schema_of(DEAD_LETTER_SCHEMA, drain_ts=TIMESTAMP, drain_date=DATE)
    return Table(spark, path, schema, partition_by=["drain_date"])


def get_rejected_records(decoded: DataFrame) -> DataFrame:
    """Return invalid records with a ``reason``, otherwise unchanged so they can be replayed."""
    return (
        decoded.filter(~is_ok())
        .withColumnRenamed("status", "reason")
        .select(DEAD_LETTER_SCHEMA.names)
    )


def start_dead_letter_stream(
    records: DataFrame, queue_path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Populate the queue from a stream with no scorer; scorers write their own dead letters."""
    return append_stream(
        get_rejected_records(decode(records)), queue_path, checkpoint, every
    )


def drain_queue(
    spark: SparkSession,
    queue_path: str,
    failed_path: str,
    points: MetricPointStore | None = None,
) -> int:
    """Move records queued since the last drain to the failed table and return their count.

    Schedule this every 15 minutes. Each record is assigned to the first drain after its arrival and
    is written exactly once, even if the drain is rerun or a replay enqueues the record again. The
    queue depth before the drain is reported to ``points``, if given.
    """
    queue_table = get_queue_table(spark, queue_path).create()
    failed_table = get_failed_table(spark, failed_path).create()
    interval, row_counts = DRAIN_MINUTES * MINUTE, []
    drain_ts = timestamp_micros((period_number("arrival_ts", interval) + 1) * interval)

    def write_batch(batch: DataFrame, batch_id: MicroBatchId) -> None:
        queued = batch.distinct().withColumns(
            {"drain_ts": drain_ts, "drain_date": utc_date(drain_ts)}
        )
        partitions = failed_table.partitions_of(queued)
        undrained = filter_new_rows(
            queued, failed_table.read(partitions), ["sequence_number"]
        )
        row_counts.append(failed_table.append(undrained, batch_id))
        if points:
            drained = failed_table.read(partitions).join(
                queued.select("drain_ts").distinct(), "drain_ts"
            )
            # Attribute the depth to the period ending at the drain, not the one starting there.
            points.report_depth(
                drained, timestamp_micros(unix_micros("drain_ts") - 1), batch_id
            )

    queue_stream = stream_files(spark, queue_table.path, DEAD_LETTER_SCHEMA)
    start_foreach_batch(
        queue_stream, write_batch, f"{failed_table.path}/_checkpoint"
    ).awaitTermination()
    return sum(row_counts)


def with_queue_depth(failed: DataFrame) -> DataFrame:
    """Add the queue depth at each record's drain and whether it exceeds the alarm threshold."""
    depths = failed.groupBy("drain_ts").agg(
        count("*").alias("queue_depth"),
        (count("*") > QUEUE_DEPTH_ALARM_THRESHOLD).alias("depth_alarm"),
    )
    return lookup(failed, depths, ["drain_ts"])
