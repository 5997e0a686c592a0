"""Land the raw stream in the bronze layer without cleaning, partitioned by arrival time."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, day, isnotnull, lit, make_date, month, when, year
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.payloads import text_base64
from tillwatch.functions.times import utc_date, utc_hour
from tillwatch.session import run_concurrently
from tillwatch.sources.schemas import (
    BIGINT,
    INT,
    STREAM_RECORD,
    STRING,
    TIMESTAMP,
    schema_of,
)
from tillwatch.sources.scratch import cached
from tillwatch.sources.table import MicroBatchId, Table
from tillwatch.streaming.batches import start_foreach_batch
from tillwatch.streaming.records import with_payload

FLUSH_INTERVAL = "5 minutes"

DAY_PARTITION_COLUMNS = ("arrival_year", "arrival_month", "arrival_day")
HOUR_PARTITION_COLUMNS = (*DAY_PARTITION_COLUMNS, "arrival_hour")

_RECORD_SCHEMA = schema_of(
    sequence_number=BIGINT,
    shard_id=STRING,
    partition_key=STRING,
    arrival_ts=TIMESTAMP,
    payload=STRING,
)
_PARTITION_COLUMNS_BY_LANE = {
    "errors": DAY_PARTITION_COLUMNS,
    "transactions": HOUR_PARTITION_COLUMNS,
}


def get_landing_table(spark: SparkSession, bronze_path: str, lane: str) -> Table:
    """Return a lane's table: "transactions" (JSON, by hour) or "errors" (undecodable, by day)."""
    schema = schema_of(
        _RECORD_SCHEMA, **dict.fromkeys(_PARTITION_COLUMNS_BY_LANE[lane], INT)
    )
    return Table(
        spark, f"{bronze_path}/{lane}", schema, _PARTITION_COLUMNS_BY_LANE[lane]
    )


def with_arrival_partitions(records: DataFrame) -> DataFrame:
    """Add ``HOUR_PARTITION_COLUMNS``, derived from ``arrival_ts`` in UTC."""
    arrival_date = utc_date("arrival_ts")
    partition_values = [
        year(arrival_date),
        month(arrival_date),
        day(arrival_date),
        utc_hour("arrival_ts"),
    ]
    return records.withColumns(dict(zip(HOUR_PARTITION_COLUMNS, partition_values)))


def start_landing(
    records: DataFrame,
    bronze_path: str,
    checkpoint: str,
    every: str | None = FLUSH_INTERVAL,
) -> StreamingQuery:
    """Write each record to bronze once: JSON objects as decoded text, all others as raw base64."""
    spark = records.sparkSession
    tables = {
        lane: get_landing_table(spark, bronze_path, lane)
        for lane in _PARTITION_COLUMNS_BY_LANE
    }
    is_json_object = isnotnull("document")
    routed = with_arrival_partitions(with_payload(records)).withColumns(
        {
            "lane": when(is_json_object, "transactions").otherwise("errors"),
            "payload": when(is_json_object, col("text")).otherwise(col("payload_b64")),
        }
    )

    def write_lane(lane: str, batch: DataFrame, batch_id: MicroBatchId) -> None:
        lane_records = batch.filter(col("lane") == lane).select(
            *_RECORD_SCHEMA.names, *_PARTITION_COLUMNS_BY_LANE[lane]
        )
        tables[lane].append(lane_records, batch_id)

    def write_batch(batch: DataFrame, batch_id: MicroBatchId) -> None:
        with cached(batch):
            run_concurrently(
                spark,
                *(
                    partial(write_lane, lane, batch, batch_id)
                    for lane in _PARTITION_COLUMNS_BY_LANE
                ),
            )

    bronze_records = routed.select(
        "lane", *_RECORD_SCHEMA.names, *HOUR_PARTITION_COLUMNS
    )
    return start_foreach_batch(bronze_records, write_batch, checkpoint, every)


def read_landed_records(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Read the union of both landing tables, tagging each record with its ``lane``."""
    errors, transactions = (
        get_landing_table(spark, bronze_path, lane).read().withColumn("lane", lit(lane))
        for lane in _PARTITION_COLUMNS_BY_LANE
    )
    return transactions.unionByName(errors, allowMissingColumns=True)


def replay(
    spark: SparkSession,
    bronze_path: str,
    start_date: date = date.min,
    end_date: date = date.max,
) -> DataFrame:
    """Rebuild stream records from bronze, for use after they have expired from the stream.

    Only partitions within the inclusive date range are read.
    """
    payload = col("payload")
    encoded = when(col("lane") == "errors", payload).otherwise(text_base64(payload))
    in_date_range = make_date(*DAY_PARTITION_COLUMNS).between(
        start_date.isoformat(), end_date.isoformat()
    )
    landed = read_landed_records(spark, bronze_path).filter(in_date_range)
    return landed.withColumn("payload_b64", encoded).select(STREAM_RECORD.names)
