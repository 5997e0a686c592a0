"""Test streaming scoring, card history, alert facts and alarms across restarts and replays."""

from datetime import timedelta
from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    NOON,
    collect_by_key,
    deliver,
    collect_dicts,
    frame,
    make_raw_record,
    make_stream_record,
    stop_before_publishing,
    values,
)
from tillwatch.policy import VELOCITY_HOURS
from tillwatch.scoring.models import FraudModel, ModelStore
from tillwatch.scoring.profiles import PROFILE_SCHEMA
from tillwatch.sources.readers import stream_files
from tillwatch.sources.schemas import ALERT, CARD_BIN, STREAM_RECORD
from tillwatch.sources.table import MicroBatchId, Table
from tillwatch.streaming import alarms, alert_facts, card_history
from tillwatch.streaming.points import MetricPointStore
from tillwatch.streaming.records import decode
from tillwatch.warehouse.facts import load_alerts


@pytest.fixture
def send(tmp_path):
    return partial(deliver, tmp_path / "stream", schema=STREAM_RECORD)


@pytest.fixture
def stream(spark, tmp_path):
    (tmp_path / "stream").mkdir()
    return stream_files(spark, f"{tmp_path}/stream", STREAM_RECORD, files_per_batch=1)


def make_payment_record(
    sequence_number, transaction_id, offset_hours, card_token="card"
):
    ts = NOON + timedelta(hours=offset_hours)
    return make_stream_record(
        sequence_number,
        transaction_id,
        card_token=card_token,
        transaction_ts=ts.isoformat(),
    )


def in_lake(transaction_id, offset_hours):
    ts = NOON + timedelta(hours=offset_hours)
    return dict(
        zip(
            card_history.CARD_HISTORY_SCHEMA.names,
            (transaction_id, "card", ts, ts.date()),
        )
    )


def test_scoring_resumes_with_same_model_and_card_history(
    spark, tmp_path, stream, send
):
    model_store = ModelStore(spark, f"{tmp_path}/m")
    output_path = f"{tmp_path}/out"
    dlq_path = f"{tmp_path}/q"
    reference_inputs = (
        frame(spark, [], PROFILE_SCHEMA),
        frame(spark, [], CARD_BIN),
        model_store,
    )

    def run_scoring(*history_rows):
        inputs = (
            stream,
            frame(spark, list(history_rows), card_history.CARD_HISTORY_SCHEMA),
            *reference_inputs,
            dlq_path,
        )
        card_history.start_history_scoring(
            *inputs, output_path, f"{tmp_path}/c"
        ).awaitTermination()

    model_store.promote(FraudModel([], base_rate=0.45))
    send(
        [
            make_payment_record(1, "again", 0),
            make_payment_record(2, "moved", 0),
            make_payment_record(3, "new", 0),
            make_raw_record(4, "{"),
        ]
    )
    run_scoring(in_lake("week ago", -168), in_lake("again", -1), in_lake("moved", 5))

    model_store.promote(FraudModel([], base_rate=0.9))
    send(
        [
            make_payment_record(5, "new", 1),
            make_payment_record(6, "later", 5),
            make_payment_record(7, "late", -1),
            make_payment_record(8, "bare", 0, None),
        ]
    )
    with stop_before_publishing(output_path), pytest.raises(StreamingQueryException):
        run_scoring()
    run_scoring()

    scored_df = Table(spark, output_path).read()
    assert collect_by_key(scored_df, "transaction_id", *VELOCITY_HOURS) == {
        "again": (1, 1, 2),
        "moved": (2, 2, 3),
        "new": (2, 2, 3),
        "later": (2, 4, 4),
        "late": (2, 2, 3),
        "bare": (None, None, None),
    }
    assert set(values(scored_df, "decision")) == {"held"}
    assert values(Table(spark, dlq_path).read(), "sequence_number") == [4]


def test_streaming_alert_load_is_idempotent_and_preserves_reviews(
    spark, warehouse, stream, send
):
    def run_alert_load(checkpoint_name):
        inputs = (
            stream,
            frame(spark, [], PROFILE_SCHEMA),
            warehouse,
            f"{warehouse.root}-{checkpoint_name}",
        )
        alert_facts.start_alert_loading(
            *inputs, threshold=Decimal(0)
        ).awaitTermination()

    max_length_id = "é" * 18
    oversized_id = "é" * 18 + "x"
    send(
        [
            make_stream_record(1, "t1"),
            make_stream_record(2, max_length_id),
            make_stream_record(3, oversized_id),
            make_stream_record(4, "t1"),
        ]
    )
    with stop_before_publishing("_rejects"), pytest.raises(StreamingQueryException):
        run_alert_load("first")
    run_alert_load("first")

    (alert,) = collect_dicts(
        warehouse.read("fct_fraud_alerts").filter("transaction_id = 't1'")
    )
    review = alert | {"review_ts": NOON, "resolution": "confirmed_fraud"}
    load_alerts(warehouse, frame(spark, [review], ALERT))
    run_alert_load("replay")

    resolutions = collect_by_key(
        warehouse.read("fct_fraud_alerts"), "transaction_id", "resolution"
    )
    assert resolutions == {"t1": "confirmed_fraud", max_length_id: None}
    assert values(warehouse.read("fct_fraud_alerts_rejects"), "transaction_id") == [
        oversized_id
    ]


def test_dead_letter_depth_accumulates_across_out_of_order_batches_until_drained(
    spark, tmp_path
):
    metric_store = MetricPointStore(spark, f"{tmp_path}/points")

    def report_errors(batch_id, errors_by_minute):
        minutes = [
            minute for minute, count in errors_by_minute.items() for _ in range(count)
        ]
        # Synthetic records with truncated JSON payloads.
        malformed_records = [
            make_raw_record(1, "{", arrival=NOON + timedelta(minutes=m))
            for m in minutes
        ]
        metric_store.report_batch(
            decode(frame(spark, malformed_records, STREAM_RECORD)),
            5,
            MicroBatchId("scorer", batch_id),
        )

    report_errors(0, {5: 50, 14: 10, 15: 11})
    report_errors(1, {4: 41})
    report_errors(1, {4: 41})

    states = collect_dicts(
        alarms.compute_alarm_states(metric_store.table.read()).orderBy("window_start")
    )

    def get_metric_series(metric_name):
        return [
            (s["metric_value"], s["in_alarm"])
            for s in states
            if s["metric_name"] == metric_name
        ]

    assert get_metric_series("errors") == [
        (41, False),
        (50, True),
        (10, False),
        (11, False),
    ]
    assert get_metric_series("dead_letter_depth") == [
        (41, False),
        (91, False),
        (101, True),
        (11, False),
    ]
    assert get_metric_series("iterator_age_ms") == [(None, False)] * 4
    alarms_df = alarms.store_alarms(
        metric_store.table.read(), f"{tmp_path}/alarms"
    ).read()
    assert collect_by_key(alarms_df, "metric_name", "raised_at", "cleared_at") == {
        "errors": (NOON + timedelta(minutes=10), NOON + timedelta(minutes=15)),
        "dead_letter_depth": (
            NOON + timedelta(minutes=15),
            NOON + timedelta(minutes=20),
        ),
    }
