"""Test schema versioning and the backfill of new fields. All payloads are synthetic."""

from datetime import timedelta

import pytest
from pyspark.sql.types import StructField, StructType

from tests.support import (
    NOON,
    SimulatedFailure,
    collect_by_key,
    get_file_mtimes,
    frame,
    stop_after_first,
    stop_before_publishing,
)
from tillwatch.lake.evolution import (
    IncompatibleSchemaError,
    SchemaRegistry,
    VersionedPayments,
)
from tillwatch.lake.queries import EXTENDED_PAYMENT_SCHEMA
from tillwatch.sources.schemas import (
    BIGINT,
    BOOLEAN,
    INT,
    PAYMENT,
    STRING,
    TIMESTAMP,
    schema_of,
)
from tillwatch.sources.table import Table

LANDED_SCHEMA = schema_of(
    sequence_number=BIGINT, arrival_ts=TIMESTAMP, lane=STRING, payload=STRING
)

PAYLOADS = {
    1: (
        0,
        '{"channel": "pos", "Device_ID": "x", "step_up": {"Channel": "sms", "passed": 1}}',
    ),
    2: (1, '{"channel": "web", "device_id": "a", "device_id": "b", "step_up": "sms"}'),
    3: (
        1,
        '{"device_id": 7, "step_up": {"passed": true, "channel": 5, "passed": false}}',
    ),
    4: (1, '{"channel": "app"}'),
}
EXPECTED_BACKFILLED = {
    1: ("pos", None, None, False),
    2: ("web", "b", None, True),
    3: (None, None, {"channel": None, "passed": False}, True),
    4: ("app", None, None, True),
}


def landed(spark, payloads):
    rows = [
        dict(
            zip(
                LANDED_SCHEMA.names,
                (
                    sequence_number,
                    NOON + timedelta(days=day_offset),
                    "transactions",
                    payload,
                ),
            )
        )
        for sequence_number, (day_offset, payload) in payloads.items()
    ]
    return frame(spark, rows, LANDED_SCHEMA)


def collect_backfilled(payments):
    columns = "channel", "device_id", "step_up", "backfilled"
    return collect_by_key(payments.with_backfilled(), "sequence_number", *columns)


@pytest.fixture
def versions(spark, lake):
    return SchemaRegistry(spark, lake.schema_versions)


@pytest.fixture
def payments(spark, lake, versions):
    versioned_payments = VersionedPayments(spark, lake.versioned, versions)
    versioned_payments.add(landed(spark, PAYLOADS))
    versions.register(EXTENDED_PAYMENT_SCHEMA)
    return versioned_payments


def test_backfill_rewrites_only_affected_partitions_and_is_idempotent(
    spark, lake, payments
):
    unaffected_partition = f"{lake.versioned}/arrival_date=2024-08-15"
    partition_mtimes = get_file_mtimes(unaffected_partition)
    assert payments.backfill(landed(spark, PAYLOADS)) == {"arrival_date=2024-08-16"}
    assert (
        collect_backfilled(payments) == EXPECTED_BACKFILLED
        and get_file_mtimes(unaffected_partition) == partition_mtimes
    )

    table_mtimes = get_file_mtimes(lake.versioned)
    assert payments.backfill(landed(spark, PAYLOADS)) == set()
    assert get_file_mtimes(lake.versioned) == table_mtimes

    assert payments.add(landed(spark, PAYLOADS | {5: (2, '{"device_id": "c"}')})) == 1
    assert collect_backfilled(payments) == EXPECTED_BACKFILLED | {
        5: (None, "c", None, True)
    }


def test_interrupted_backfill_loses_no_rows_and_can_be_rerun(spark, lake, payments):
    for injected_failure in (
        stop_before_publishing(lake.versioned),
        stop_after_first(Table, "_replace"),
    ):
        with injected_failure, pytest.raises(SimulatedFailure):
            payments.backfill(landed(spark, PAYLOADS))
        assert collect_backfilled(payments).keys() == PAYLOADS.keys()
    payments.backfill(landed(spark, PAYLOADS))
    assert collect_backfilled(payments) == EXPECTED_BACKFILLED


def test_register_keeps_earlier_versions_and_is_idempotent(versions):
    assert [versions.register(EXTENDED_PAYMENT_SCHEMA) for _ in range(2)] == [2, 2]
    assert (versions.schema(1), versions.schema()) == (PAYMENT, EXTENDED_PAYMENT_SCHEMA)


@pytest.mark.parametrize(
    "schema",
    [
        PAYMENT,
        schema_of(EXTENDED_PAYMENT_SCHEMA, amount_usd=STRING),
        schema_of(EXTENDED_PAYMENT_SCHEMA, step_up=STRING),
        schema_of(
            EXTENDED_PAYMENT_SCHEMA, step_up=schema_of(channel=INT, passed=BOOLEAN)
        ),
        schema_of(EXTENDED_PAYMENT_SCHEMA, step_up=schema_of(channel=STRING)),
        schema_of(EXTENDED_PAYMENT_SCHEMA, Channel=STRING),
        schema_of(EXTENDED_PAYMENT_SCHEMA, arrival_date=STRING),
        StructType(
            [*EXTENDED_PAYMENT_SCHEMA, StructField("memo", STRING, nullable=False)]
        ),
    ],
)
def test_register_rejects_backward_incompatible_schema(versions, schema):
    versions.register(EXTENDED_PAYMENT_SCHEMA)
    with pytest.raises(IncompatibleSchemaError):
        versions.register(schema)
    assert versions.schema() == EXTENDED_PAYMENT_SCHEMA
