"""Row builders and result comparison helpers. All payment, card and personal data is synthetic."""

import base64
import json
import math
import os
import tempfile
import threading
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from io import StringIO
from operator import itemgetter
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillwatch import result_sql
from tillwatch.session import build_session
from tillwatch.sources.table import Table

NOON = datetime(2024, 8, 15, 12, tzinfo=UTC)
ABSENT = object()


def create_local_session():
    # A time zone with DST and a half-hour offset exposes code that assumes a UTC session.
    spark_conf = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="tillwatch-catalog-"),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("tillwatch-tests", "local[*]", spark_conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def make_bronze_row(transaction_id="t1", **changes):
    return {
        "transaction_id": transaction_id,
        "transaction_ts": "2024-08-15T11:59:00",
        "merchant_id": "MRC00001",
        "card_token": "tok_123456_000000000001",
        "amount_usd": 40.0,
        "currency_code": "EUR",
        "transaction_type": "purchase",
        "channel": "online",
        "country_code": "DE",
        "fraud_score": 0.2,
        "fraud_decision": "approved",
        "is_fraudulent": False,
        "processing_latency_ms": 300,
        "arrival_ts": NOON,
    } | changes


def make_fact_row(transaction_id="t1", day=NOON.date(), **changes):
    return (
        make_bronze_row(transaction_id)
        | {
            "transaction_ts": datetime(day.year, day.month, day.day, 12, tzinfo=UTC),
            "transaction_date": day,
            "amount_usd": Decimal("40.00"),
            "fraud_score": Decimal("0.2"),
            "chargeback_flag": False,
            "ingestion_ts": NOON,
        }
        | changes
    )


def make_chargeback_row(
    chargeback_id, transaction_id, day=date(2024, 8, 20), **changes
):
    return {
        "chargeback_id": chargeback_id,
        "transaction_id": transaction_id,
        "chargeback_date": day,
        "amount_usd": Decimal("10.00"),
        "ingestion_ts": NOON,
    } | changes


def make_sync_row(feed_seq, merchant_id="MRC00001", day=date(2024, 8, 4), **changes):
    return {
        "feed_seq": feed_seq,
        "sync_date": day,
        "merchant_id": merchant_id,
    } | changes


def make_raw_record(number, payload, key="MRC00001", arrival=None):
    payload_bytes = payload if isinstance(payload, bytes) else payload.encode()
    return {
        "sequence_number": number,
        "shard_id": f"shard-{number % 2}",
        "partition_key": key,
        "arrival_ts": arrival or NOON + timedelta(seconds=number),
        "payload_b64": base64.b64encode(payload_bytes).decode(),
    }


def make_stream_record(number, transaction_id="t1", **changes):
    fields = make_bronze_row(transaction_id, arrival_ts=ABSENT) | changes
    return make_raw_record(
        number, json.dumps({k: v for k, v in fields.items() if v is not ABSENT})
    )


def frame(spark, rows, schema):
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_parquet(path, rows, schema):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)
    return str(path)


def deliver(folder, rows, schema):
    """Atomically add a Parquet file to a landing folder, with an mtime after earlier deliveries."""
    file_count = len(list(Path(folder).glob("*.parquet")))
    temp_path = write_parquet(Path(folder) / "_landing", rows, schema)
    os.utime(temp_path, (1e9 + file_count, 1e9 + file_count))
    os.rename(temp_path, Path(folder) / f"{file_count:04}.parquet")


def get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def collect_dicts(rows):
    return rows.toArrow().to_pylist()


def values(rows, column):
    return sorted(row[column] for row in collect_dicts(rows.select(column)))


def collect_by_key(rows, key, *columns):
    """Map each key to one column's value, or a tuple for multiple columns. Keys must be unique."""
    records = collect_dicts(rows)
    values_by_key = {row[key]: itemgetter(*columns)(row) for row in records}
    assert len(values_by_key) == len(records), f"{key} repeats"
    return values_by_key


def get_physical_plan(rows):
    """Return the physical plan as text. After an action on ``rows``, this is the final plan."""
    with redirect_stdout(StringIO()) as output:
        rows.explain("formatted")
    return output.getvalue()


@contextmanager
def settings(spark, **changes):
    """Temporarily override ``spark.sql`` settings. Underscores in keyword names become dots."""
    changes = {
        f"spark.sql.{name.replace('_', '.')}": value for name, value in changes.items()
    }
    original_conf = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def run_sql(folder, sql):
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(pattern)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def query_expected_rows(folder, query_name):
    return run_sql(folder, result_sql.statement(query_name))


def read_input_rows(folder, table_name):
    return pq.read_table(Path(folder) / f"{table_name}.parquet").to_pylist()


def assert_same_rows(actual, expected):
    """Assert two Arrow tables have the same rows in ``expected``'s columns, within float tolerance."""
    columns = sorted(
        expected.column_names, key=lambda c: pa.types.is_floating(expected[c].type)
    )
    assert [_normalize_type(actual[c].type) for c in columns] == [
        _normalize_type(expected[c].type) for c in columns
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual, columns), _to_sorted_rows(expected, columns)
    ):
        assert all(
            _values_equal(actual_row[column], expected_row[column])
            for column in columns
        ), f"{actual_row} != {expected_row}"


class SimulatedFailure(RuntimeError):
    pass


@contextmanager
def stop_before_publishing(table_suffix):
    """Simulate a failure before the target table is modified, after writing any staging draft."""
    original_write = Table._write

    def failing_write(table, rows, path, *args, **kwargs):
        if not table.path.endswith(table_suffix):
            return original_write(table, rows, path, *args, **kwargs)
        if ".drafts/" in path:
            original_write(table, rows, path, *args, **kwargs)
        raise SimulatedFailure(table.path)

    with mock.patch.object(Table, "_write", failing_write):
        yield


@contextmanager
def stop_after_first(owner, method):
    """Raise ``SimulatedFailure`` as soon as the first call to ``method`` completes."""
    original_method = getattr(owner, method)

    def call_then_fail(*args, **kwargs):
        original_method(*args, **kwargs)
        raise SimulatedFailure(method)

    with mock.patch.object(owner, method, call_then_fail):
        yield


def measure_max_shuffle_rows(rows):
    """Execute ``rows`` without auto broadcast joins and return the largest shuffle's row count."""
    return max(measure_shuffle_rows(rows))


def measure_shuffle_rows(rows):
    """Execute ``rows`` without auto broadcast joins and return each shuffle's row count."""
    with settings(
        rows.sparkSession, autoBroadcastJoinThreshold="-1", adaptive_enabled="false"
    ):
        rows.collect()
    row_counts = [0]
    plan_nodes = [rows._jdf.queryExecution().executedPlan()]
    for node in plan_nodes:
        plan_nodes.extend(map(node.children().apply, range(node.children().size())))
        if node.nodeName() == "Exchange":
            row_counts.append(node.metrics().apply("shuffleRecordsWritten").value())
    return row_counts


@contextmanager
def shuffles_into(table_suffix):
    """Yield the shuffle row counts of a table's writes, forcing the write path for large inputs."""
    original_write = Table._write
    row_counts = []
    lock = threading.Lock()

    def instrumented_write(table, rows, *args, **kwargs):
        if table.path.endswith(table_suffix):
            with lock:
                row_counts.extend(measure_shuffle_rows(rows.select("*")))
        return original_write(table, rows, *args, **kwargs)

    with (
        mock.patch.object(Table, "_write", instrumented_write),
        mock.patch("tillwatch.sources.table.MIN_UNSHUFFLED_ROWS", 1, create=True),
    ):
        yield row_counts


def make_bronze_series(num_rows, days=3, cards=50):
    """Build bronze payments at even intervals starting at ``NOON``, with IDs t0, t1 and so on."""
    return [
        make_bronze_row(
            f"t{i}",
            transaction_ts=(NOON + timedelta(days=days) * i / num_rows).isoformat(),
            card_token=f"tok_123456_{i % cards:012}",
        )
        for i in range(num_rows)
    ]


def _normalize_type(arrow_type):
    return "timestamp" if pa.types.is_timestamp(arrow_type) else str(arrow_type)


def _to_sorted_rows(table, columns):
    return (
        table.select(columns)
        .sort_by([(column, "ascending") for column in columns])
        .to_pylist()
    )


def _values_equal(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
