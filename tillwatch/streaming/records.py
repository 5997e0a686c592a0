"""Stream record format: publish payments as stream records and decode them."""

import logging
from collections.abc import Callable
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions import payloads
from tillwatch.functions.numbers import finite_or_null
from tillwatch.functions.times import as_utc, timestamp_literal, parse_instant
from tillwatch.operators.projection import with_columns_no_pushdown
from tillwatch.sources import schemas
from tillwatch.sources.files import Folder
from tillwatch.sources.readers import read_files
from tillwatch.streaming.batches import start_stream

log = logging.getLogger(__name__)

# Placeholder for a missing transaction ID or partition key.
UNKNOWN = "unknown"

OK = "ok"

DEFAULT_SHARD_COUNT = 2

# The payment fields of a decoded record.
EVENT_SCHEMA = schemas.schema_of(
    transaction_id=schemas.STRING,
    transaction_ts=schemas.TIMESTAMP,
    merchant_id=schemas.STRING,
    card_token=schemas.STRING,
    amount_usd=schemas.DOUBLE,
    channel=schemas.STRING,
)

# Default values for fields whose key is missing from the payload.
MISSING_FIELD_DEFAULTS = {
    "transaction_id": UNKNOWN,
    "merchant_id": "",
    "amount_usd": 0.0,
    "channel": "",
}

_ENVELOPE_SCHEMA = schemas.schema_of(
    sequence_number=schemas.BIGINT,
    partition_key=schemas.STRING,
    arrival_ts=schemas.TIMESTAMP,
    status=schemas.STRING,
)
DECODED_SCHEMA = schemas.schema_of(_ENVELOPE_SCHEMA, EVENT_SCHEMA)


class PublishCounts(NamedTuple):
    """Counts of records written to the stream and payments that failed to publish."""

    sent: int
    failed: int


def to_records(
    payments: DataFrame, publish_time: datetime, last_sequence_number: int, shards: int
) -> DataFrame:
    """Convert each payment to a record keyed by merchant, with timestamps set to ``publish_time``.

    Sequence numbers are unique and greater than ``last_sequence_number``, but not consecutive.
    """
    publish_ts = lit(as_utc(publish_time).replace(tzinfo=None).isoformat())
    fields = {name: col(name) for name in schemas.PAYMENT.names}
    fields |= {name: finite_or_null(name) for name in ("amount_usd", "fraud_score")}
    fields |= {"transaction_ts": publish_ts, "ingestion_ts": publish_ts}
    payload = struct(*(value.alias(name) for name, value in fields.items()))
    partition_key = when(col("merchant_id") != "", col("merchant_id")).otherwise(
        UNKNOWN
    )
    return payments.select(
        (monotonically_increasing_id() + last_sequence_number + 1).alias(
            "sequence_number"
        ),
        concat(lit("shard-"), pmod(xxhash64(partition_key), lit(shards))).alias(
            "shard_id"
        ),
        partition_key.alias("partition_key"),
        timestamp_literal(publish_time).alias("arrival_ts"),
        payloads.text_base64(to_json(payload, {"ignoreNullFields": "false"})).alias(
            "payload_b64"
        ),
    )


def publish(
    payments: DataFrame,
    stream_path: str,
    publish_time: datetime | None = None,
    shards: int = DEFAULT_SHARD_COUNT,
) -> PublishCounts:
    """Replay stored payments, including invalid ones, into the streaming source directory."""
    spark = payments.sparkSession
    last_sequence_number = 0
    if Folder(spark, stream_path).has():
        published = read_files(spark, stream_path, schemas.STREAM_RECORD)
        last_sequence_number = published.agg(F.max("sequence_number")).first()[0] or 0
    observation = Observation()
    records = to_records(
        payments, publish_time or datetime.now(UTC), last_sequence_number, shards
    )
    records.observe(observation, count("*").alias("sent")).write.mode("append").parquet(
        stream_path
    )
    counts = PublishCounts(
        observation.get["sent"], payments.count() - observation.get["sent"]
    )
    log.info("Published: %s", counts)
    return counts


def with_payload(records: DataFrame) -> DataFrame:
    """Add the payload's decoded ``text`` and parsed ``document``, each null if that step failed."""
    return payloads.with_parsed_json(
        payloads.with_decoded_text(records, "payload_b64"), "text"
    )


def decode(records: DataFrame, *extra_string_fields: str) -> DataFrame:
    """Add ``status`` and the ``EVENT_SCHEMA`` fields, which are null unless the status is "ok".

    The other statuses are "bad_encoding", "bad_json" and "bad_amount". Malformed input never
    raises. Missing fields get their default value, while null or wrongly typed fields are null.
    ``extra_string_fields`` lists additional string fields to decode.
    """
    field_names = [*EVENT_SCHEMA.names, *extra_string_fields]
    status = (
        when(isnull("text"), "bad_encoding")
        .when(isnull("document"), "bad_json")
        .when(isnull("amount"), "bad_amount")
        .otherwise(OK)
    )
    parsed = (
        with_payload(records)
        .withColumn("sent", payloads.extract_json_fields(field_names))
        .withColumn("amount", _extract_field("sent", "amount_usd", payloads.as_double))
    )
    validated = with_columns_no_pushdown(
        parsed,
        status=status,
        amount_usd=col("amount"),
        usable=when(isnotnull("amount"), col("sent")),
    )
    string_fields = {
        name: _extract_field("usable", name)
        for name in field_names
        if name != "amount_usd"
    }
    return (
        validated.withColumns(string_fields)
        .withColumn("transaction_ts", parse_instant(col("transaction_ts")))
        .select(*records.columns, "status", *field_names)
    )


def is_ok() -> Column:
    """Return whether a record decoded successfully and can be scored."""
    return col("status") == OK


def is_identified() -> Column:
    """Return whether a decoded record is valid and has a transaction ID to deduplicate on."""
    return ~col("transaction_id").isin("", UNKNOWN)


def start_decoding(
    records: DataFrame, output_path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Decode every record and write it with its status to Parquet for downstream streaming jobs."""
    events = decode(records).select(DECODED_SCHEMA.names)
    writer = events.writeStream.format("parquet").option("path", output_path)
    return start_stream(records.sparkSession, writer, checkpoint, every)


def _extract_field(
    struct_col: str,
    field_name: str,
    convert: Callable[[Column], Column] = payloads.as_string,
) -> Column:
    """Extract a struct field, using its default if the key is missing. A null struct gives null."""
    value = col(struct_col)[field_name]
    is_missing = isnotnull(struct_col) & value.isNull()
    return when(is_missing, MISSING_FIELD_DEFAULTS.get(field_name)).otherwise(
        convert(value)
    )
