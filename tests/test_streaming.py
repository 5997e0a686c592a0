"""Tests that streaming output is consistent across micro-batches, restarts and write failures."""

import base64
import json
import math
from datetime import date, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    ABSENT,
    NOON,
    assert_same_rows,
    make_bronze_row,
    collect_by_key,
    deliver,
    collect_dicts,
    query_expected_rows,
    frame,
    read_input_rows,
    make_raw_record,
    make_stream_record,
    stop_before_publishing,
    make_sync_row,
    values,
)
from tillwatch.lake.compaction import compact
from tillwatch.scoring.decisions import DecisionStore
from tillwatch.scoring.models import FraudModel, ModelStore
from tillwatch.scoring.profiles import profile_table, seed_profiles
from tillwatch.scoring.rules import by_rules
from tillwatch.sources import schemas
from tillwatch.sources.readers import read_files, stream_files
from tillwatch.sources.schemas import STREAM_RECORD
from tillwatch.sources.table import Table
from tillwatch.streaming import (
    alarms,
    capacity,
    chargebacks,
    dead_letters,
    dedup,
    landing,
    monitoring,
    ordering,
    records,
    scorer,
    velocity,
)
from tillwatch.streaming.points import MetricPointStore


class FileStreamSource:
    """A file-based streaming source with its pending input rows split into three batches."""

    def __init__(self, spark, folder, schema, rows=()):
        folder.mkdir()
        self.stream = stream_files(spark, str(folder), schema, files_per_batch=1)
        self.send = partial(deliver, folder, schema=schema)
        batch_size = len(rows) // 3
        self.thirds = [
            rows[:batch_size],
            rows[batch_size : 2 * batch_size],
            rows[2 * batch_size :],
        ]


def run_with_failure_and_restart(start_query, failing_table, *sources):
    """Process the first batch, fail while writing the second, then restart and finish."""
    for batch_index in range(3):
        for source in sources:
            source.send(source.thirds[batch_index])
        if batch_index == 1:
            with stop_before_publishing(failing_table), pytest.raises(
                StreamingQueryException
            ):
                start_query().awaitTermination()
        else:
            start_query().awaitTermination()


@pytest.fixture
def feed_of(spark, awkward, tmp_path):
    def make_source(name, sort_column):
        rows = sorted(
            read_input_rows(awkward.folder, name), key=lambda row: row[sort_column]
        )
        return FileStreamSource(spark, tmp_path / name, schemas.INPUTS[name], rows)

    return make_source


@pytest.fixture
def live(feed_of):
    return feed_of("stream_records", "sequence_number")


@pytest.fixture
def output(tmp_path):
    return f"{tmp_path}/output"


@pytest.fixture
def checkpoint(tmp_path):
    return f"{tmp_path}/checkpoint"


@pytest.fixture
def profiles(spark, tmp_path):
    return profile_table(spark, f"{tmp_path}/profiles")


@pytest.fixture
def store(spark, tmp_path):
    return DecisionStore(spark, f"{tmp_path}/decisions")


@pytest.fixture
def assert_output_is(spark, awkward, output):
    def assert_matches_expected(name, df=None):
        df = Table(spark, output).read() if df is None else df
        assert_same_rows(df.toArrow(), query_expected_rows(awkward.folder, name))

    return assert_matches_expected


def test_decode_classifies_records_and_defaults_missing_fields(spark):
    # The first three records are intentionally malformed.
    rows = [
        make_raw_record(1, b"{\xff}"),
        make_raw_record(2, '{"transaction_id": "t'),
        make_stream_record(3, amount_usd=None),
        make_raw_record(4, "{}"),
        make_stream_record(
            5, transaction_id=None, channel=7, amount_usd="-1.5", merchant_id=ABSENT
        ),
    ]
    decoded_df = records.decode(frame(spark, rows, STREAM_RECORD))
    columns = "status", "transaction_id", "merchant_id", "channel", "amount_usd"
    assert collect_by_key(decoded_df, "sequence_number", *columns) == {
        1: ("bad_encoding", None, None, None, None),
        2: ("bad_json", None, None, None, None),
        3: ("bad_amount", None, None, None, None),
        4: ("ok", "unknown", "", "", 0.0),
        5: ("ok", None, "", None, -1.5),
    }


def test_published_payments_round_trip(spark, output):
    payments = [
        make_bronze_row('"quoted"\n\\ é 💳' * 40, merchant_id=""),
        make_bronze_row(
            None, amount_usd=math.nan, fraud_score=1e-7, is_fraudulent=None
        ),
    ]
    for payment in payments:
        assert records.publish(
            frame(spark, [payment], schemas.BRONZE), output, NOON
        ) == (1, 0)
    published = collect_dicts(
        read_files(spark, output, STREAM_RECORD).orderBy("sequence_number")
    )

    timestamps = dict.fromkeys(
        ["transaction_ts", "ingestion_ts"], "2024-08-15T12:00:00"
    )
    expected = [
        {name: row[name] for name in schemas.PAYMENT.names} | timestamps
        for row in payments
    ]
    expected[1]["amount_usd"] = None
    payloads = [
        base64.b64decode(row["payload_b64"], validate=True) for row in published
    ]
    assert list(map(json.loads, payloads)) == expected
    assert [row["partition_key"] for row in published] == ["unknown", "MRC00001"]


def test_decoding_resumes_from_checkpoint(
    spark, live, output, checkpoint, assert_output_is
):
    for rows in live.thirds:
        live.send(rows)
        records.start_decoding(live.stream, output, checkpoint).awaitTermination()
    assert_output_is("stream_decode_records", spark.read.parquet(output))


def test_landing_and_replay(spark, live, output, checkpoint, assert_output_is):
    start_query = partial(
        landing.start_landing, live.stream, output, checkpoint, every=None
    )
    run_with_failure_and_restart(start_query, "transactions", live)
    compact(landing.get_landing_table(spark, output, "transactions"))
    assert_output_is("stream_land_bronze", landing.read_landed_records(spark, output))

    day = date(2024, 10, 2)
    expected = [
        row for rows in live.thirds for row in rows if row["arrival_ts"].date() == day
    ]
    assert (
        collect_dicts(
            landing.replay(spark, output, day, day).orderBy("sequence_number")
        )
        == expected
    )


@pytest.mark.parametrize("failing_table", ["decisions", "queue"])
def test_scoring_writes_decisions_and_dead_letters(
    spark,
    awkward,
    live,
    profiles,
    store,
    tmp_path,
    checkpoint,
    assert_output_is,
    failing_table,
):
    profiles.overwrite(awkward.profiles)
    store.import_items(awkward.read("fraud_decisions"))
    queue_path = f"{tmp_path}/queue"
    failed_path = f"{tmp_path}/failed"
    reports = []
    start_query = partial(
        scorer.start_scoring, live.stream, profiles, store, queue_path, checkpoint
    )
    run_with_failure_and_restart(
        partial(start_query, report=reports.append), failing_table, live
    )
    assert_output_is("stream_score_decisions", store.read())
    assert [batch.processed + batch.errors for batch in reports] == list(
        map(len, live.thirds)
    )

    assert dead_letters.drain_queue(spark, queue_path, failed_path) == sum(
        batch.errors for batch in reports
    )
    drained_df = dead_letters.with_queue_depth(
        dead_letters.get_failed_table(spark, failed_path).read()
    )
    assert_output_is("dead_letter_drain", drained_df)


def test_running_scorer_picks_up_new_profiles(
    spark, live, profiles, store, tmp_path, checkpoint
):
    queue_path = f"{tmp_path}/queue"
    query = scorer.start_scoring(
        live.stream, profiles, store, queue_path, checkpoint, "0 seconds"
    )
    try:
        live.send([make_stream_record(1, "before")])
        query.processAllAvailable()
        sync_df = frame(
            spark, [make_sync_row(1, risk_tier="high")], schemas.MERCHANT_SYNC
        )
        seed_profiles(sync_df, profiles)
        live.send([make_stream_record(2, "after")])
        query.processAllAvailable()
    finally:
        query.stop()
    expected = {"before": "approved", "after": "held"}
    assert collect_by_key(store.read(), "transaction_id", "decision") == expected


def test_micro_batch_tolerates_concurrent_profile_sync(
    spark, live, profiles, store, tmp_path
):
    low_risk_df, high_risk_df = (
        frame(spark, [make_sync_row(index, risk_tier=tier)], schemas.MERCHANT_SYNC)
        for index, tier in enumerate(["low", "high"])
    )
    seed_profiles(low_risk_df, profiles)
    pending_syncs = [high_risk_df]

    def sync_then_score(profiled_df):
        if pending_syncs:
            seed_profiles(pending_syncs.pop(), profiles)
        return by_rules(profiled_df)

    live.send([make_stream_record(1)])
    args = live.stream, profiles, store, f"{tmp_path}/queue", f"{tmp_path}/checkpoint"
    scorer.start_scoring(*args, scorer=sync_then_score).awaitTermination()
    assert values(store.read(), "decision") == ["held"]


def test_dead_letters_are_drained_exactly_once_despite_replay(
    spark, live, tmp_path, output
):
    queue_path = f"{tmp_path}/queue"
    drained_counts = []
    for index, checkpoint in enumerate(["first", "first", "replay"]):
        live.send([make_raw_record(index, "not JSON")])
        query = dead_letters.start_dead_letter_stream(
            live.stream, queue_path, f"{tmp_path}/{checkpoint}"
        )
        query.awaitTermination()
        drained_counts.append(dead_letters.drain_queue(spark, queue_path, output))
    compact(dead_letters.get_queue_table(spark, queue_path))
    assert [*drained_counts, dead_letters.drain_queue(spark, queue_path, output)] == [
        1,
        1,
        1,
        0,
    ]


def test_deduplication(live, output, checkpoint, assert_output_is):
    start_query = partial(dedup.start_deduplication, live.stream, output, checkpoint)
    run_with_failure_and_restart(start_query, output, live)
    assert_output_is("stream_dedup")


def test_scorer_errors_and_dead_letters_raise_alarms(
    spark, live, profiles, store, tmp_path
):
    metric_store = MetricPointStore(spark, f"{tmp_path}/points")
    queue_path = f"{tmp_path}/queue"
    live.send(
        [
            make_stream_record(0),
            *(make_raw_record(second, "not JSON") for second in range(5, 600, 5)),
        ]
    )
    args = live.stream, profiles, store, queue_path, f"{tmp_path}/checkpoint"
    scorer.start_scoring(*args, points=metric_store).awaitTermination()
    dead_letters.drain_queue(spark, queue_path, f"{tmp_path}/failed", metric_store)
    alarm_peaks = collect_by_key(
        alarms.alarms(metric_store.table.read()), "metric_name", "peak_value"
    )
    assert alarm_peaks == {"errors": 60, "dead_letter_depth": 119}
    assert "duration_ms" in values(metric_store.table.read(), "metric_name")


def test_shard_load_counts_key_and_payload_bytes_excluding_padding(spark):
    rows = [make_raw_record(2 * size, "x" * size, key="key") for size in (1, 2, 3)]
    (load,) = collect_dicts(
        capacity.compute_shard_load(frame(spark, rows, STREAM_RECORD))
    )
    assert (load["bytes"], load["peak_bytes_per_second"]) == (15, 6)


def test_streaming_alerts_have_deterministic_ids(
    spark, awkward, live, output, checkpoint, assert_output_is
):
    start_query = partial(
        scorer.start_alerting, live.stream, awkward.profiles, output, checkpoint
    )
    run_with_failure_and_restart(start_query, output, live)
    assert_output_is("stream_fraud_alerts")
    ids = collect_by_key(Table(spark, output).read(), "alert_id", "transaction_id")
    batch_alerts_df = scorer.generate_fraud_alerts(
        awkward.read("stream_records"), awkward.profiles
    )
    assert ids == collect_by_key(batch_alerts_df, "alert_id", "transaction_id")
    assert 0 < max(map(len, ids)) <= 36


def test_model_scoring_pins_model_across_restarts(
    spark, awkward, live, tmp_path, output
):
    model_store = ModelStore(spark, f"{tmp_path}/models")
    checkpoint = f"{tmp_path}/checkpoint"
    base_rates = iter([0.5, 0.8, 0.9])

    def promote_and_start():
        model_store.promote(FraudModel([], base_rate=next(base_rates)))
        return scorer.start_model_scoring(
            live.stream, awkward.profiles, model_store, output, checkpoint
        )

    run_with_failure_and_restart(promote_and_start, output, live)
    decoded_rows = query_expected_rows(
        awkward.folder, "stream_decode_records"
    ).to_pylist()
    valid_keys = [
        row["sequence_number"] for row in decoded_rows if row["status"] == "ok"
    ]
    scored = collect_by_key(
        Table(spark, output).read(), "sequence_number", "fraud_probability", "decision"
    )
    assert scored == dict.fromkeys(valid_keys, (0.5, "held"))


def test_scorer_metrics(awkward, live, output, checkpoint, assert_output_is):
    args = live.stream, awkward.profiles, output, checkpoint
    run_with_failure_and_restart(
        partial(monitoring.start_scorer_metrics, *args), output, live
    )
    assert_output_is("stream_scorer_metrics")


def test_metric_windows(feed_of, output, checkpoint, assert_output_is):
    metric_source = feed_of("platform_metrics", "arrival_ts")
    start_query = partial(
        monitoring.start_metric_windows, metric_source.stream, output, checkpoint
    )
    run_with_failure_and_restart(start_query, output, metric_source)
    assert_output_is("stream_metric_windows")


def test_card_velocity_with_skewed_key(live, output, checkpoint, assert_output_is):
    start_query = partial(
        velocity.start_velocity, live.stream, output, checkpoint, rows_per_task=50
    )
    run_with_failure_and_restart(start_query, output, live)
    assert_output_is("stream_card_velocity")


def test_merchant_ordering_with_skewed_key(live, output, checkpoint, assert_output_is):
    start_query = partial(
        ordering.start_numbering, live.stream, output, checkpoint, rows_per_task=50
    )
    run_with_failure_and_restart(start_query, "key-progress", live)
    assert_output_is("stream_merchant_order")


@pytest.mark.parametrize("failing_table", ["output", "history/chargebacks"])
def test_chargebacks_match_payments_regardless_of_arrival_order(
    feed_of, output, checkpoint, assert_output_is, failing_table
):
    payment_source = feed_of("fct_transactions", "transaction_id")
    chargeback_source = feed_of("chargeback_feed", "ingestion_ts")
    start_query = partial(
        chargebacks.start_matching,
        payment_source.stream,
        chargeback_source.stream,
        output,
        checkpoint,
    )
    run_with_failure_and_restart(
        start_query, failing_table, payment_source, chargeback_source
    )
    assert_output_is("stream_chargeback_match")


def test_alarm_requires_consecutive_periods_strictly_above_threshold(spark):
    def period_start(period):
        return NOON + timedelta(minutes=5 * period)

    errors = [
        (0, 11),
        (2, 6),
        (2, 6),
        (3, 11),
        (4, 30),
        (5, 10),
        (6, 11),
        (7, math.inf),
        (8, 11),
    ]
    points = [
        {
            "deployment": "blue",
            "metric_name": "errors",
            "metric_ts": period_start(n),
            "metric_value": value,
        }
        for n, value in errors
    ]
    alarms_df = alarms.alarms(frame(spark, points, schemas.METRIC_POINT))
    actual = collect_by_key(
        alarms_df, "raised_at", "cleared_at", "breaching_periods", "peak_value"
    )
    assert actual == {period_start(4): (period_start(6), 3, 30)}
