"""Tests for bronze-to-silver cleaning rules and the full, incremental and windowed jobs."""

import json
import math
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    NOON,
    assert_same_rows,
    make_bronze_row,
    collect_by_key,
    deliver,
    collect_dicts,
    query_expected_rows,
    get_file_mtimes,
    frame,
    read_input_rows,
    stop_before_publishing,
    values,
    write_parquet,
)
from tillwatch.dataset import RUN_TIME
from tillwatch.lake import cleaning, silver
from tillwatch.sources import schemas
from tillwatch.sources.schemas import BIGINT, BRONZE, STRING, schema_of

DAY_BEFORE = "2024-08-14T09:00:00"


def clean_rows(spark, *rows):
    return cleaning.clean(frame(spark, list(rows), BRONZE), RUN_TIME).drop("delivered")


def run_job(spark, lake, name, *rows):
    source = write_parquet(f"{lake.bronze}/{name}.parquet", list(rows), BRONZE)
    return silver.bronze_to_silver(
        spark, source, lake.silver, lake.quarantine, RUN_TIME
    )


def read_silver_dates(spark, lake):
    return collect_by_key(
        spark.read.parquet(lake.silver), "transaction_id", "transaction_date"
    )


def test_values_are_normalised_and_defaults_filled(spark):
    raw = make_bronze_row(
        transaction_ts="2024-08-15T23:30:00-01:00",
        amount_usd=-50.0,
        currency_code=None,
        channel="  ONLINÉ ",
        fraud_score=math.nan,
        processing_latency_ms=None,
    )
    expected = {name: raw[name] for name in schemas.PAYMENT.names} | {
        "transaction_ts": datetime(2024, 8, 16, 0, 30, tzinfo=UTC),
        "amount_usd": 0.0,
        "currency_code": "USD",
        "channel": "onliné",
        "fraud_score": None,
        "processing_latency_ms": 0,
        "transaction_date": date(2024, 8, 16),
        "ingestion_ts": RUN_TIME,
    }
    assert collect_dicts(clean_rows(spark, raw)) == [expected]


def test_deduplication_keeps_earliest_valid_row_regardless_of_input_order(spark):
    later = NOON + timedelta(days=1)
    rows = [
        make_bronze_row("by_time", amount_usd=1.0),
        make_bronze_row(
            "by_time", transaction_ts="2024-08-15T13:00:00+02:00", arrival_ts=later
        ),
        make_bronze_row("by_arrival", amount_usd=1.0, arrival_ts=later),
        make_bronze_row("by_arrival"),
        make_bronze_row("by_value", amount_usd=41.0),
        *[make_bronze_row("by_value")] * 2,
        make_bronze_row(
            "by_validity", amount_usd=1.0, transaction_ts=DAY_BEFORE, card_token=None
        ),
        make_bronze_row("by_validity"),
    ]
    expected = {row["transaction_id"]: 40.0 for row in rows}
    for input_rows in (rows, rows[::-1]):
        assert (
            collect_by_key(
                clean_rows(spark, *input_rows), "transaction_id", "amount_usd"
            )
            == expected
        )


def test_invalid_rows_get_first_matching_rejection_reason(spark):
    rows = [
        make_bronze_row(None, amount_usd=None),
        make_bronze_row("no_time", transaction_ts=None, merchant_id=None),
        make_bronze_row("no_merchant", merchant_id=None),
        make_bronze_row("no_card", card_token=None),
        make_bronze_row("endless", amount_usd=math.inf, transaction_ts=""),
        make_bronze_row("blank_time", transaction_ts=""),
        make_bronze_row("", merchant_id="", card_token="", channel=None),
    ]
    invalid_df = cleaning.get_invalid_rows(frame(spark, rows, BRONZE))
    assert collect_by_key(invalid_df, "transaction_id", "reason") == {
        None: "missing_transaction_id",
        "no_time": "missing_transaction_ts",
        "no_merchant": "missing_merchant_id",
        "no_card": "missing_card_token",
        "endless": "missing_amount_usd",
        "blank_time": "bad_timestamp",
    }


def test_json_lines_are_cleaned_like_parquet(spark, lake, tmp_path, caplog):
    # The second line is intentionally truncated.
    lines = [
        json.dumps(make_bronze_row(arrival_ts=None, amount_usd="12.5", memo="m")),
        '{"transac',
    ]
    (source := tmp_path / "landed.json").write_text("\n".join(lines))
    paths = str(source), lake.silver, lake.quarantine
    assert silver.bronze_to_silver(spark, *paths, file_format="json") == (2, 1, 1, 1)
    assert values(silver.read_silver(spark, lake.silver), "amount_usd") == [12.5]
    assert "memo" in caplog.text
    assert values(
        spark.read.parquet(f"{lake.quarantine}_dropped_fields"), "field_name"
    ) == [
        "arrival_ts",
        "memo",
    ]
    assert values(spark.read.parquet(lake.quarantine), "reason") == ["bad_json"]


def test_full_and_incremental_jobs_match_under_schema_drift(
    spark, lake, tmp_path, caplog
):
    narrow_schema = schema_of(BRONZE, device_id=BIGINT)
    wide_schema = schema_of(
        BRONZE, processing_latency_ms=BIGINT, device_id=STRING, memo=STRING
    )
    deliver(lake.bronze, [make_bronze_row("narrow", device_id=7)], narrow_schema)
    overflow_row = make_bronze_row("huge", processing_latency_ms=2**40)
    deliver(lake.bronze, [make_bronze_row("wide"), overflow_row], wide_schema)
    silver.bronze_to_silver(spark, lake.bronze, f"{tmp_path}/full", lake.quarantine)
    silver.process_new_files(
        spark, lake.bronze, lake.silver, lake.quarantine, f"{tmp_path}/seen"
    )
    for path in (f"{tmp_path}/full", lake.silver):
        actual = collect_by_key(
            spark.read.parquet(path), "transaction_id", "processing_latency_ms"
        )
        assert actual == {"narrow": 300, "wide": 300, "huge": 0}
    assert "device_id, memo" in caplog.text


def test_date_partition_is_cleared_when_its_only_payment_moves(spark, lake):
    for row in (
        make_bronze_row("moves"),
        make_bronze_row("moves", transaction_ts=DAY_BEFORE),
    ):
        deliver(lake.bronze, [row], BRONZE)
        silver.bronze_to_silver(spark, lake.bronze, lake.silver, lake.quarantine)
    assert read_silver_dates(spark, lake) == {"moves": date(2024, 8, 14)}


def test_rerun_overwrites_only_affected_partitions(spark, lake):
    today_rows = [
        make_bronze_row("a"),
        make_bronze_row("a"),
        make_bronze_row(None),
        make_bronze_row(None),
    ]
    counts = run_job(
        spark,
        lake,
        "first",
        make_bronze_row("old", transaction_ts=DAY_BEFORE),
        *today_rows,
    )
    assert counts == silver.SilverCounts(bronze=5, valid=3, quarantined=2, silver=2)

    before = silver.silver_table(spark, lake.silver).stamps()
    run_job(spark, lake, "second", make_bronze_row("b"), *today_rows)
    assert set(read_silver_dates(spark, lake)) == {"old", "a", "b"}
    assert silver.quarantine_table(spark, lake.quarantine).read().count() == 2
    changed = silver.silver_table(spark, lake.silver).changed_partitions(since=before)
    assert changed == {"transaction_date=2024-08-15"}


def test_boundary_date_partitions_are_written_and_overwritten(spark, lake):
    days = ["0001-01-02", "1582-10-10", "1969-12-31", "9999-12-31"]
    for run in ("first", "second"):
        run_job(
            spark,
            lake,
            run,
            *(make_bronze_row(d, transaction_ts=f"{d} 23:59:59") for d in days),
        )
    assert read_silver_dates(spark, lake) == {
        day: date.fromisoformat(day) for day in days
    }
    table = silver.silver_table(spark, lake.silver)
    assert table.partitions_of(table.read()) == table.partitions()


def test_incremental_runs_match_full_load_after_failure(spark, lake, tmp_path, awkward):
    paths = lake.bronze, lake.silver, lake.quarantine, f"{tmp_path}/checkpoint"
    rows = read_input_rows(awkward.folder, "bronze_transactions")
    deliver(lake.bronze, rows[::2], BRONZE)
    silver.process_new_files(spark, *paths)
    deliver(lake.bronze, rows[1::2], BRONZE)
    with stop_before_publishing(lake.silver), pytest.raises(StreamingQueryException):
        silver.process_new_files(spark, *paths)
    silver.process_new_files(spark, *paths)

    expected = query_expected_rows(awkward.folder, "bronze_to_silver").drop_columns(
        "ingestion_ts"
    )
    assert_same_rows(silver.read_silver(spark, lake.silver).toArrow(), expected)
    quarantined = silver.quarantine_table(spark, lake.quarantine).read().toArrow()
    assert_same_rows(
        quarantined, query_expected_rows(awkward.folder, "quarantine_transactions")
    )

    mtimes = get_file_mtimes(tmp_path / "lake")
    silver.process_new_files(spark, *paths)
    assert get_file_mtimes(tmp_path / "lake") == mtimes


def test_reprocess_window_rebuilds_only_affected_partitions(spark, lake):
    untouched_row = make_bronze_row("untouched", transaction_ts="2024-08-01T00:00:00")
    run_job(
        spark,
        lake,
        "first",
        untouched_row,
        make_bronze_row("early", transaction_ts=DAY_BEFORE),
    )
    start = NOON + timedelta(days=1)
    before = silver.silver_table(spark, lake.silver).stamps()
    window_rows = [
        make_bronze_row("late", transaction_ts=DAY_BEFORE, arrival_ts=start),
        make_bronze_row("untouched", arrival_ts=start),
    ]
    write_parquet(f"{lake.bronze}/second.parquet", window_rows, BRONZE)

    report_df = silver.reprocess_window(
        spark, lake.bronze, lake.silver, start, start + timedelta(1)
    )
    metrics = collect_by_key(
        report_df, "transaction_date", "window_rows", "silver_rows", "total_volume"
    )
    assert metrics == {date(2024, 8, 14): (1, 2, 80.0), date(2024, 8, 15): (1, 0, 0.0)}
    assert read_silver_dates(spark, lake)["untouched"] == date(2024, 8, 1)
    changed = silver.silver_table(spark, lake.silver).changed_partitions(since=before)
    assert changed == {"transaction_date=2024-08-14"}
