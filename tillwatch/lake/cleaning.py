"""Validate, deduplicate and normalize raw payments into silver rows."""

from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    isnotnull,
    lit,
    lower,
    struct,
    trim,
    when,
    zeroifnull,
)

from tillwatch.functions.choices import first_match
from tillwatch.functions.numbers import finite_or_null
from tillwatch.functions.times import (
    timestamp_literal,
    is_instant,
    parse_instant,
    utc_date,
)
from tillwatch.operators.dedup import first_per_key, resolve_duplicates
from tillwatch.operators.projection import with_columns_no_pushdown
from tillwatch.sources import schemas

DEFAULT_CURRENCY = "USD"

# Raw values that cleaning changes or drops. Silver rows retain them in the ``delivered`` struct,
# so that a late-arriving duplicate can still be ranked against the stored row.
DELIVERED_SCHEMA = schemas.schema_of(
    arrival_ts=schemas.TIMESTAMP,
    transaction_ts=schemas.STRING,
    amount_usd=schemas.DOUBLE,
    currency_code=schemas.STRING,
    channel=schemas.STRING,
    processing_latency_ms=schemas.INT,
)
STORED_SILVER_SCHEMA = schemas.schema_of(schemas.SILVER, delivered=DELIVERED_SCHEMA)

# Deduplication keeps the first row by event time, arrival time and then raw values. This is a total
# order, so the result is deterministic regardless of input ordering or partitioning.
_DEDUP_ORDER_COLUMNS = ("paid_at", "arrival_ts", *schemas.PAYMENT.names[1:])


def rejection_reason() -> Column:
    """Return why a bronze row is invalid, or null if valid. Empty strings do not count as missing."""
    null_checks = [
        (value.isNull(), f"missing_{name}")
        for name, value in _required_values().items()
    ]
    has_bad_timestamp = ~is_instant(col("transaction_ts"))
    return first_match([*null_checks, (has_bad_timestamp, "bad_timestamp")])


def get_invalid_rows(bronze: DataFrame) -> DataFrame:
    """Return the invalid rows with their raw values and a rejection ``reason``."""
    return bronze.withColumn("reason", rejection_reason()).filter(
        col("reason").isNotNull()
    )


def get_valid_rows(bronze: DataFrame) -> DataFrame:
    """Return the valid rows, including duplicates, with the timestamp parsed into ``paid_at``."""
    is_complete = reduce(and_, map(isnotnull, _required_values().values()))
    complete = bronze.filter(is_complete).withColumn(
        "fraud_score", finite_or_null("fraud_score")
    )
    parsed = with_columns_no_pushdown(
        complete, paid_at=parse_instant(col("transaction_ts"))
    )
    return parsed.filter(isnotnull("paid_at"))


def deduplicate_payments(valid_rows: DataFrame) -> DataFrame:
    """Deduplicate valid rows by ``transaction_id``, keeping the earliest."""
    return first_per_key(valid_rows, ["transaction_id"], _DEDUP_ORDER_COLUMNS)


def first_normalized_copies(rows: DataFrame) -> DataFrame:
    """Deduplicate rows in the stored silver schema, ranking them as ``deduplicate_payments`` does."""
    column_map = {"paid_at": "transaction_ts"} | {
        name: f"delivered.{name}" for name in DELIVERED_SCHEMA.names
    }
    return first_per_key(
        rows,
        ["transaction_id"],
        [column_map.get(name, name) for name in _DEDUP_ORDER_COLUMNS],
    )


def normalize(valid_rows: DataFrame, run_time: datetime) -> DataFrame:
    """Convert valid rows to the stored silver schema and fill in defaults."""
    return valid_rows.withColumns(
        {
            "transaction_ts": col("paid_at"),
            "amount_usd": greatest("amount_usd", lit(0.0)),
            "currency_code": coalesce("currency_code", lit(DEFAULT_CURRENCY)),
            "channel": lower(trim("channel")),
            "processing_latency_ms": zeroifnull("processing_latency_ms"),
            "transaction_date": utc_date("paid_at"),
            "ingestion_ts": timestamp_literal(run_time),
            "delivered": struct(*DELIVERED_SCHEMA.names),
        }
    ).select(STORED_SILVER_SCHEMA.names)


def clean(
    bronze: DataFrame, run_time: datetime, few_repeats: bool = False
) -> DataFrame:
    """Return one silver row per payment.

    Validation runs before deduplication, so an invalid duplicate never displaces a valid row.
    With ``few_repeats``, bronze IDs are counted eagerly and only duplicated payments are shuffled.
    """
    if not few_repeats:
        return normalize(deduplicate_payments(get_valid_rows(bronze)), run_time)
    normalized = normalize(get_valid_rows(bronze), run_time)
    ids = bronze.select("transaction_id")
    return resolve_duplicates(
        normalized, ids, first_normalized_copies, ["transaction_date"]
    )


def compute_run_counts(bronze: DataFrame) -> DataFrame:
    """Return one row reconciling the bronze count with quarantined, duplicate and silver counts."""
    valid_id = when(rejection_reason().isNull(), col("transaction_id"))
    valid_count = count("valid_id")
    distinct_count = count_distinct("valid_id")
    return bronze.select(valid_id.alias("valid_id")).agg(
        count("*").alias("bronze_count"),
        (count("*") - valid_count).alias("quarantined_count"),
        valid_count.alias("valid_count"),
        (valid_count - distinct_count).alias("duplicates_removed"),
        distinct_count.alias("silver_count"),
    )


def _required_values() -> dict[str, Column]:
    values = {name: col(name) for name in schemas.REQUIRED_COLUMNS}
    return values | {"amount_usd": finite_or_null("amount_usd")}
