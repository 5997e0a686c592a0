"""Test trained models on holdout accuracy, and fitted tables against their definitions."""

import base64
import json
import math
import random
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql.functions import col, count_distinct, lit

from tests.support import (
    NOON,
    assert_same_rows,
    collect_by_key,
    make_chargeback_row,
    collect_dicts,
    make_fact_row,
    frame,
    read_input_rows,
    run_sql,
    values,
)
from tillwatch.scoring import features, feedback, models, queries, tuning
from tillwatch.scoring.profiles import PROFILE_SCHEMA
from tillwatch.scoring.rules import score_and_decide
from tillwatch.sources import schemas
from tillwatch.sources.table import Table
from tillwatch.streaming.queries import stream_card_aware_scoring, stream_model_scoring
from tillwatch.streaming.records import decode, is_ok

MAY = date(2024, 5, 31)
JUNE = queries.HOLDOUT_START_DATE


def brute_force_auc(rows, score_col):
    positive_scores, negative_scores = (
        np.array(
            [float(row[score_col]) for row in rows if row["is_fraudulent"] is label]
        )
        for label in (True, False)
    )
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


@pytest.fixture
def store(spark, tmp_path):
    return models.ModelStore(spark, f"{tmp_path}/models")


@pytest.fixture
def no_profiles(spark):
    return frame(spark, [], PROFILE_SCHEMA)


def test_logistic_model_meets_holdout_auc_and_calibration_bounds(spark, data_folder):
    scored = collect_dicts(queries.fraud_model_logistic(spark, data_folder("sf0.1")))
    holdout_sql = (
        "SELECT * FROM fct_transactions WHERE transaction_date >= DATE '2024-06-01'"
    )
    assert len(scored) == run_sql(data_folder("sf0.1"), holdout_sql).num_rows
    assert brute_force_auc(scored, "fraud_probability") >= 0.72
    labelled = [row for row in scored if row["is_fraudulent"] is not None]
    expected_frauds = sum(row["fraud_probability"] for row in labelled)
    assert 0.5 <= expected_frauds / sum(row["is_fraudulent"] for row in labelled) <= 2


def test_boosted_trees_outperform_rules_on_holdout(spark, data_folder):
    scored = collect_dicts(queries.fraud_model_boosted(spark, data_folder("sf0.1")))
    assert brute_force_auc(scored, "fraud_probability") > max(
        brute_force_auc(scored, "rule_score"), 0.65
    )


@pytest.mark.parametrize("query", [stream_model_scoring, stream_card_aware_scoring])
def test_streaming_models_meet_minimum_auc(spark, data_folder, query):
    records = read_input_rows(data_folder("sf0.1"), "stream_records")
    payloads = {row["sequence_number"]: row["payload_b64"] for row in records}
    scored = collect_dicts(query(spark, data_folder("sf0.1")))
    for row in scored:
        payload = json.loads(base64.b64decode(payloads[row["sequence_number"]]))
        row["is_fraudulent"] = payload.get("is_fraudulent")
    assert brute_force_auc(scored, "fraud_probability") >= 0.70


@pytest.mark.parametrize(
    "query",
    [queries.fraud_model_logistic, queries.fraud_model_boosted, stream_model_scoring],
)
def test_edge_case_payments_get_valid_probabilities(spark, awkward, query):
    probabilities = values(query(spark, awkward.folder), "fraud_probability")
    assert 0 <= probabilities[0] < probabilities[-1] <= 1


def test_features_do_not_leak_outcomes_or_future_payments(awkward, tmp_path):
    def build_features(payments, table_name):
        inputs = (
            payments,
            awkward.profiles,
            awkward.card_bins,
            f"{tmp_path}/{table_name}",
        )
        return features.write_feature_table(*inputs).read().drop("is_fraudulent")

    is_before_holdout = col("transaction_date") < JUNE
    outcomes = {"is_fraudulent": lit(True), "chargeback_flag": lit(True)}
    masked_df = awkward.payments.filter(is_before_holdout).withColumns(outcomes)
    assert_same_rows(
        build_features(
            masked_df.drop("fraud_score", "fraud_decision"), "blind"
        ).toArrow(),
        build_features(awkward.payments, "all").filter(is_before_holdout).toArrow(),
    )


def test_incremental_features_include_seven_day_lookback(
    spark, no_profiles, awkward, tmp_path
):
    rows = [make_fact_row(str(age), JUNE - timedelta(days=age)) for age in (0, 7, 8)]
    inputs = frame(spark, rows, schemas.PAYMENT_FACT), no_profiles, awkward.card_bins
    table = features.write_feature_table(*inputs, str(tmp_path), since=JUNE)
    assert collect_by_key(table.read(), "transaction_id", "txn_count_7d") == {"0": 2}


@pytest.mark.parametrize(
    ("labels", "chance"), [([], 0), ([False, None], 0), ([True, True], 1)]
)
def test_model_falls_back_to_base_rate_without_both_classes(
    spark, store, no_profiles, labels, chance
):
    rows = [
        make_fact_row("later", JUNE),
        *(make_fact_row(day=MAY, is_fraudulent=label) for label in labels),
    ]
    payments = frame(spark, rows, schemas.PAYMENT_FACT)
    scored = models.retrain_logistic(payments, no_profiles, store, JUNE)
    assert collect_by_key(scored, "transaction_id", "fraud_probability") == {
        "later": chance
    }
    assert store.load().base_rate == chance


def test_stored_model_replaces_rules_only_if_stream_provides_its_features(
    store, awkward
):
    models.train_live_model(awkward.payments, awkward.profiles, store)
    events = decode(awkward.read("stream_records")).filter(is_ok())
    decisions = score_and_decide(events, awkward.profiles, store.load().score)
    score_counts = decisions.groupBy("merchant_id", "channel", "amount_usd").agg(
        count_distinct("fraud_score").alias("different")
    )
    assert set(values(score_counts, "different")) == {1}
    with pytest.raises(ValueError, match="txn_count_1h"):
        score_and_decide(
            events,
            awkward.profiles,
            models.FraudModel(features.CARD_AWARE_FEATURES, 0.5).score,
        )


def test_area_under_roc_distinguishes_close_scores_and_counts_ties_as_half(
    spark, monkeypatch
):
    monkeypatch.setattr(models, "ROWS_PER_TASK", 5)
    choice = random.Random(5).choice
    rows = [
        {"is_fraudulent": choice([True, False, None]), "score": choice(range(21)) / 1e9}
        for _ in range(400)
    ]
    schema = schemas.schema_of(is_fraudulent=schemas.BOOLEAN, score=schemas.DOUBLE)
    scored = frame(spark, rows, schema)
    expected = pytest.approx(brute_force_auc(rows, "score"))
    assert models.area_under_roc(scored, "score") == {"score": expected}
    assert models.area_under_roc(scored.filter("is_fraudulent"), "score") == {
        "score": None
    }


@pytest.mark.parametrize("data_set", ["awkward", "sf0.001", "empty"])
def test_calibration_matches_isotonic_regression(spark, data_folder, data_set):
    fitted = collect_dicts(
        queries.score_calibration(spark, data_folder(data_set)).orderBy("fraud_score")
    )
    counts_sql = """
        SELECT fraud_score, count(*) AS payments, count(*) FILTER (is_fraudulent) AS frauds
        FROM fct_transactions WHERE is_fraudulent IS NOT NULL AND fraud_score BETWEEN 0 AND 1
        GROUP BY 1 ORDER BY 1
    """
    score_counts = run_sql(data_folder(data_set), counts_sql).to_pylist()
    assert [list(row.values())[:3] for row in fitted] == [
        list(row.values()) for row in score_counts
    ]

    # Pool adjacent violators (PAVA): merge while the lower-scoring pool has the higher fraud rate.
    pools = []
    for row in score_counts:
        pool = np.array([row["frauds"], row["payments"], 1])
        while pools and pools[-1][0] / pools[-1][1] > pool[0] / pool[1]:
            pool += pools.pop()
        pools.append(pool)
    expected = [
        frauds / payments
        for frauds, payments, pool_size in pools
        for _ in range(pool_size)
    ]
    assert [row["fraud_probability"] for row in fitted] == pytest.approx(expected)


def test_refitted_weights_are_stored_and_minimise_regularised_loss(
    spark, awkward, tmp_path
):
    segments = collect_dicts(
        tuning.refit_weights(awkward.payments, awkward.profiles, str(tmp_path))
    )
    stored = collect_dicts(Table(spark, str(tmp_path)).read())
    weights = {(row["factor"], row["level"]): row["weight"] for row in stored}
    labels = [
        row["is_fraudulent"]
        for row in read_input_rows(awkward.folder, "fct_transactions")
    ]
    assert len(weights) == 14
    assert sum(segment["fraud_count"] for segment in segments) == labels.count(True)
    assert sum(segment["total_transactions"] for segment in segments) == len(
        labels
    ) - labels.count(None)

    # The loss is convex, so a zero gradient implies a global minimum.
    intercept = ("intercept", "")
    gradient = defaultdict(float, weights | {intercept: 0})
    for segment in segments:
        factors = ("risk_tier", "channel", "amount_band")
        terms = [intercept, *((factor, str(segment[factor])) for factor in factors)]
        probability = 1 / (1 + math.exp(-sum(weights[term] for term in terms)))
        assert segment["fraud_probability"] == pytest.approx(probability)
        for term in terms:
            gradient[term] += (
                probability * segment["total_transactions"] - segment["fraud_count"]
            )
    assert max(map(abs, gradient.values())) < 1e-8


@pytest.mark.parametrize(
    ("labels", "chances"), [([], []), ([False], [0]), ([True, None], [1])]
)
def test_refitting_on_single_class_predicts_that_class(
    spark, no_profiles, tmp_path, labels, chances
):
    payments = frame(
        spark,
        [make_fact_row(is_fraudulent=label) for label in labels],
        schemas.PAYMENT_FACT,
    )
    segments = tuning.refit_weights(payments, no_profiles, str(tmp_path))
    assert values(segments, "fraud_probability") == chances


def make_review_row(transaction_id, resolution, offset_hours=0):
    return {
        "alert_id": f"{transaction_id}-{offset_hours}",
        "transaction_id": transaction_id,
        "review_ts": NOON + timedelta(hours=offset_hours),
        "resolution": resolution,
    }


def test_label_precedence_is_chargeback_then_review_then_stored(spark):
    stored_labels = {
        "disputed": False,
        "cleared": True,
        "reopened": None,
        "unclear": True,
    }
    payments = [
        make_fact_row(txn_id, is_fraudulent=label)
        for txn_id, label in stored_labels.items()
    ]
    reviews = [
        make_review_row(txn_id, "false_positive")
        for txn_id in ("disputed", "cleared", "reopened")
    ]
    reviews += [
        make_review_row("reopened", "confirmed_fraud", 1),
        make_review_row("unclear", "inconclusive"),
    ]
    chargebacks = [
        make_chargeback_row(chargeback_id, "disputed") for chargeback_id in ("c1", "c2")
    ]
    corrected = feedback.with_corrected_labels(
        frame(spark, payments, schemas.PAYMENT_FACT),
        frame(spark, reviews, schemas.ALERT),
        frame(spark, chargebacks, schemas.CHARGEBACK),
    )
    assert collect_by_key(
        corrected, "transaction_id", "is_fraudulent", "label_source"
    ) == {
        "disputed": (True, "chargeback"),
        "cleared": (False, "analyst"),
        "reopened": (True, "analyst"),
        "unclear": (True, "stored"),
    }


def test_challenger_is_promoted_only_if_it_outperforms_champion(
    spark, store, no_profiles
):
    # Stored labels mark online payments as fraud; reviews and chargebacks show it was phone payments.
    rows = [
        make_fact_row(
            f"{channel}-{day}-{n}",
            day,
            channel=channel,
            is_fraudulent=channel == "online",
        )
        for channel in ("online", "phone", "pos")
        for day in (MAY, JUNE)
        for n in range(5)
    ]
    txn_ids = [row["transaction_id"] for row in rows]
    reviews = [
        make_review_row(txn_id, "false_positive")
        for txn_id in txn_ids
        if txn_id.startswith("online")
    ]
    chargebacks = [
        make_chargeback_row(txn_id, txn_id)
        for txn_id in txn_ids
        if txn_id.startswith("phone")
    ]
    inputs = (
        frame(spark, rows, schemas.PAYMENT_FACT),
        frame(spark, reviews, schemas.ALERT),
        frame(spark, chargebacks, schemas.CHARGEBACK),
        no_profiles,
    )
    first_run, second_run = (
        feedback.retrain_with_feedback(*inputs, store, JUNE).first() for _ in range(2)
    )
    assert (first_run.corrected_by_chargebacks, first_run.corrected_by_analysts) == (
        10,
        10,
    )
    assert first_run.champion_auc <= 0.5 and first_run.challenger_auc == 1
    assert (first_run.promoted, first_run.version_in_service) == (True, 2)
    assert (second_run.promoted, second_run.version_in_service) == (False, 2)


def test_boosted_champion_is_compared_with_boosted_challenger_on_unseen_dates(
    spark, store, no_profiles, monkeypatch
):
    monkeypatch.setattr(
        models, "boosted_trees", lambda: GBTClassifier(maxIter=1, maxDepth=1)
    )
    rows = [
        make_fact_row(
            f"{channel}-{day}", day, channel=channel, is_fraudulent=channel == "online"
        )
        for channel in ("online", "phone", "pos")
        for day in (MAY, JUNE, JUNE + timedelta(1))
    ]
    payments = frame(spark, rows, schemas.PAYMENT_FACT)
    train_df = payments.filter(col("transaction_date") <= JUNE)
    models.train_card_aware_model(
        train_df, no_profiles, frame(spark, [], schemas.CARD_BIN), store
    )

    txn_ids = [row["transaction_id"] for row in rows]
    reviews = frame(
        spark,
        [make_review_row(txn_id, "false_positive") for txn_id in txn_ids[:3]],
        schemas.ALERT,
    )
    chargebacks = frame(
        spark,
        [make_chargeback_row(txn_id, txn_id) for txn_id in txn_ids[3:6]],
        schemas.CHARGEBACK,
    )
    result = feedback.retrain_with_feedback(
        payments, reviews, chargebacks, no_profiles, store, JUNE
    )
    assert collect_by_key(result, "promoted", "training_rows", "holdout_rows") == {
        True: (6, 3)
    }
    assert isinstance(store.load().classifier, GBTClassificationModel)
