"""Test point-in-time merchant fraud rates and fraud pattern mining."""

import random
from datetime import timedelta

import pytest

from tests.support import (
    NOON,
    collect_by_key,
    make_chargeback_row,
    collect_dicts,
    make_fact_row,
    frame,
)
from tillwatch.investigation import patterns
from tillwatch.scoring.merchant_history import (
    earliest_fraud_evidence,
    write_point_in_time_fraud_rates,
)
from tillwatch.sources import schemas
from tillwatch.sources.schemas import BOOLEAN, INT, STRING, schema_of

ONE_MICROSECOND = timedelta(microseconds=1)
LOOKBACK = timedelta(hours=720)

ATTRIBUTES_SCHEMA = schema_of(
    **dict.fromkeys(["channel", "category_name", "risk_tier", "card_type"], STRING),
    amount_band=INT,
    foreign_card=BOOLEAN,
    is_fraudulent=BOOLEAN,
    fraud_decision=STRING,
)


def compute_point_in_time_rates(
    spark, tmp_path, payment_times, chargeback_events, alerts=(), **options
):
    payments = [
        make_fact_row(txn_id, ts.date(), transaction_ts=ts)
        for txn_id, ts in payment_times.items()
    ]
    chargebacks = [
        make_chargeback_row("c", txn_id, ingestion_ts=ts)
        for txn_id, ts in chargeback_events
    ]
    feeds = frame(spark, chargebacks, schemas.CHARGEBACK), frame(
        spark, list(alerts), schemas.ALERT
    )
    facts_df = frame(spark, payments, schemas.PAYMENT_FACT)
    table = write_point_in_time_fraud_rates(
        facts_df, earliest_fraud_evidence(*feeds), f"{tmp_path}/rates", **options
    )
    metric_columns = "prior_transactions", "known_frauds", "known_fraud_rate"
    return collect_by_key(table.read(), "transaction_id", *metric_columns)


def test_fraud_counts_only_after_evidence_arrives_and_within_lookback(spark, tmp_path):
    evidence_ts = NOON + timedelta(days=3)
    payment_times = {
        "fraud": NOON,
        "same instant": NOON,
        "as it lands": evidence_ts,
        "just after": evidence_ts + ONE_MICROSECOND,
        "last to see it": NOON + LOOKBACK,
        "too late": NOON + LOOKBACK + ONE_MICROSECOND,
    }
    reviews = [
        {
            "transaction_id": "fraud",
            "resolution": "confirmed_fraud",
            "ingestion_ts": evidence_ts,
        },
        {
            "transaction_id": "fraud",
            "resolution": "false_positive",
            "ingestion_ts": evidence_ts + ONE_MICROSECOND,
        },
        {
            "transaction_id": "same instant",
            "resolution": "inconclusive",
            "ingestion_ts": NOON,
        },
    ]
    chargeback_events = [("fraud", evidence_ts + timedelta(days=9))] * 2
    assert compute_point_in_time_rates(
        spark, tmp_path, payment_times, chargeback_events, reviews
    ) == {
        "fraud": (0, 0, 0.03),
        "same instant": (0, 0, 0.03),
        "as it lands": (2, 0, 0),
        "just after": (3, 1, 1 / 3),
        "last to see it": (4, 1, 1 / 4),
        "too late": (3, 0, 0),
    }


def test_counts_are_exact_when_skewed_merchant_is_split_into_blocks(spark, tmp_path):
    rng = random.Random(3)
    payment_times = {
        f"t{n}": NOON + timedelta(days=rng.randrange(0, 90, 5)) for n in range(150)
    }
    evidence_times = {
        txn_id: payment_times[txn_id] + timedelta(days=rng.randrange(-5, 45, 5))
        for txn_id in [*payment_times][::3]
    }
    rates = compute_point_in_time_rates(
        spark, tmp_path, payment_times, evidence_times.items(), rows_per_task=5
    )
    for txn_id, ts in payment_times.items():
        prior_ids = [
            other_id
            for other_id, other_ts in payment_times.items()
            if ts - LOOKBACK <= other_ts < ts
        ]
        assert rates[txn_id][:2] == (
            len(prior_ids),
            sum(evidence_times.get(prior_id, ts) < ts for prior_id in prior_ids),
        )


def make_labelled_payments(payment_count, fraud_count, **attributes):
    labels = [True] * fraud_count + [False] * (payment_count - fraud_count)
    return [
        attributes | {"is_fraudulent": label, "fraud_decision": "approved"}
        for label in labels
    ]


def mine_pattern_lifts(spark, rows, **thresholds):
    pattern_rows = collect_dicts(
        patterns.mine_patterns(frame(spark, rows, ATTRIBUTES_SCHEMA), **thresholds)
    )
    return {(row["channel"], row["card_type"]): row["lift"] for row in pattern_rows}


def test_pattern_must_meet_thresholds_and_each_attribute_must_raise_fraud_rate(spark):
    rows = [
        *make_labelled_payments(10, 3, channel="online", card_type="credit"),
        *make_labelled_payments(10, 3, channel="online", card_type="debit"),
        *make_labelled_payments(20, 0, channel="pos", card_type="credit"),
        *make_labelled_payments(20, 0, channel="pos", card_type="debit"),
        {"channel": "online", "card_type": "debit", "is_fraudulent": None},
    ]
    # In double precision, 0.3 / 0.1 is slightly less than 3.
    assert mine_pattern_lifts(spark, rows, min_frauds=3, min_lift=3) == {
        ("online", None): pytest.approx(3)
    }
    assert mine_pattern_lifts(spark, rows, min_frauds=7, min_lift=3) == {}


def test_null_attribute_forms_no_pattern_but_counts_toward_broader_patterns(spark):
    rows = make_labelled_payments(10, 10, card_type="prepaid") + make_labelled_payments(
        30, 0, channel="pos"
    )
    assert mine_pattern_lifts(spark, rows) == {(None, "prepaid"): 4}
