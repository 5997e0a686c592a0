"""Registered schemas for all inputs. Jobs never rely on schema inference."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
AMOUNT = DecimalType(12, 2)
SCORE = DecimalType(5, 4)
RATE = DecimalType(9, 6)


def schema_of(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Merge ``base_schemas`` and ``columns`` in order. A redefined column keeps its position."""
    column_types = {
        field.name: field.dataType for schema in base_schemas for field in schema
    } | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


PAYMENT = schema_of(
    transaction_id=STRING,
    transaction_ts=STRING,
    merchant_id=STRING,
    card_token=STRING,
    amount_usd=DOUBLE,
    currency_code=STRING,
    transaction_type=STRING,
    channel=STRING,
    country_code=STRING,
    fraud_score=DOUBLE,
    fraud_decision=STRING,
    is_fraudulent=BOOLEAN,
    processing_latency_ms=INT,
)

# A payment missing any of these columns cannot be processed.
REQUIRED_COLUMNS = (
    "transaction_id",
    "transaction_ts",
    "merchant_id",
    "card_token",
    "amount_usd",
)

BRONZE = schema_of(PAYMENT, arrival_ts=TIMESTAMP)

SILVER = schema_of(
    PAYMENT, transaction_ts=TIMESTAMP, transaction_date=DATE, ingestion_ts=TIMESTAMP
)

PAYMENT_FACT = schema_of(
    transaction_id=STRING,
    transaction_ts=TIMESTAMP,
    transaction_date=DATE,
    merchant_id=STRING,
    card_token=STRING,
    amount_usd=AMOUNT,
    currency_code=STRING,
    transaction_type=STRING,
    channel=STRING,
    country_code=STRING,
    fraud_score=SCORE,
    fraud_decision=STRING,
    is_fraudulent=BOOLEAN,
    chargeback_flag=BOOLEAN,
    processing_latency_ms=INT,
    ingestion_ts=TIMESTAMP,
)

STREAM_RECORD = schema_of(
    sequence_number=BIGINT,
    shard_id=STRING,
    partition_key=STRING,
    arrival_ts=TIMESTAMP,
    payload_b64=STRING,
)

CHARGEBACK = schema_of(
    chargeback_id=STRING,
    transaction_id=STRING,
    chargeback_date=DATE,
    reason_code=STRING,
    amount_usd=AMOUNT,
    status=STRING,
    resolution_date=DATE,
    days_to_file=INT,
    ingestion_ts=TIMESTAMP,
)

ALERT = schema_of(
    alert_id=STRING,
    transaction_id=STRING,
    alert_ts=TIMESTAMP,
    fraud_score=SCORE,
    alert_threshold=SCORE,
    analyst_action=STRING,
    review_ts=TIMESTAMP,
    resolution=STRING,
    ingestion_ts=TIMESTAMP,
)

DECISION = schema_of(
    transaction_id=STRING,
    fraud_score=SCORE,
    decision=STRING,
    merchant_id=STRING,
    amount_usd=DOUBLE,
    channel=STRING,
    scored_at=TIMESTAMP,
    expires_at=BIGINT,
)

GATEWAY_PAYMENT = schema_of(
    transaction_id=STRING,
    received_ts=TIMESTAMP,
    merchant_id=STRING,
    card_number=STRING,
    cardholder_name=STRING,
    amount_usd=DOUBLE,
)

METRIC_POINT = schema_of(
    deployment=STRING,
    metric_name=STRING,
    metric_ts=TIMESTAMP,
    metric_value=DOUBLE,
    arrival_ts=TIMESTAMP,
)

MERCHANT_VERSION = schema_of(
    merchant_sk=BIGINT,
    merchant_id=STRING,
    merchant_name=STRING,
    category_code=STRING,
    category_name=STRING,
    risk_tier=STRING,
    onboarding_date=DATE,
    country_code=STRING,
    city=STRING,
    is_current=BOOLEAN,
    effective_from=DATE,
    effective_to=DATE,
)

MERCHANT_SYNC = schema_of(
    feed_seq=BIGINT,
    sync_date=DATE,
    merchant_id=STRING,
    merchant_name=STRING,
    category_code=STRING,
    category_name=STRING,
    country=STRING,
    base_fraud_rate=DOUBLE,
    risk_tier=STRING,
)

CARD_BIN = schema_of(
    bin_prefix=STRING,
    issuer_name=STRING,
    card_brand=STRING,
    card_type=STRING,
    issuing_country=STRING,
)

REPORT_GRANT = schema_of(user_email=STRING, user_role=STRING, country_code=STRING)

# Input tables, each stored in the data directory as ``<name>.parquet``.
INPUTS = {
    "bronze_transactions": BRONZE,
    "fct_transactions": PAYMENT_FACT,
    "stream_records": STREAM_RECORD,
    "chargeback_feed": CHARGEBACK,
    "alert_feed": ALERT,
    "fraud_decisions": DECISION,
    "gateway_payments": GATEWAY_PAYMENT,
    "platform_metrics": METRIC_POINT,
    "dim_merchants": MERCHANT_VERSION,
    "merchant_feed": MERCHANT_SYNC,
    "card_bin_feed": CARD_BIN,
    "report_users": REPORT_GRANT,
}
