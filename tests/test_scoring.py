"""Test the scoring rules, the merchant profiles they look up, and the decision store."""

import itertools
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from tests.support import (
    NOON,
    SimulatedFailure,
    collect_by_key,
    make_fact_row,
    frame,
    stop_before_publishing,
    make_sync_row,
    values,
)
from tillwatch.scoring import profiles, rules, thresholds
from tillwatch.scoring.decisions import DecisionStore
from tillwatch.sources import schemas

NOW = int(NOON.timestamp())
DAY_SECONDS = 86_400
SEQUENCED_DECISION_SCHEMA = schemas.schema_of(
    schemas.DECISION, sequence_number=schemas.BIGINT
)


def make_syncs_df(spark, *rows):
    return frame(spark, list(rows), schemas.MERCHANT_SYNC)


@pytest.fixture(scope="module")
def known(spark):
    """Return one merchant profile per risk tier, named after it, plus two edge-case profiles."""
    fraud_rates = {
        "low": 0.01,
        "medium": 0.0,
        "high": 0.05,
        "critical": 0.9,
        "High": None,
    }
    rows = [
        make_sync_row(i, tier, risk_tier=tier, base_fraud_rate=rate)
        for i, (tier, rate) in enumerate(fraud_rates.items())
    ]
    return profiles.latest_profiles(
        make_syncs_df(spark, *rows, make_sync_row(9, "odd", base_fraud_rate=-2.0))
    )


def score_cases(spark, profiles_df, cases, scorer=rules.by_rules):
    rows = [
        make_fact_row(
            str(i), merchant_id=merchant, channel=channel, amount_usd=Decimal(amount)
        )
        for i, (merchant, channel, amount) in enumerate(cases)
    ]
    decisions = rules.score_and_decide(
        frame(spark, rows, schemas.PAYMENT_FACT), profiles_df, scorer
    )
    results_by_id = collect_by_key(
        decisions, "transaction_id", "fraud_score", "decision"
    )
    return {case: results_by_id[str(i)] for i, case in enumerate(cases)}


def test_rule_scores_match_hand_calculated_values(spark, known):
    expected = {
        ("low", "pos", "25"): (Decimal("0.13"), "approved"),
        ("medium", "online", "500"): (Decimal("0.38"), "approved"),
        ("medium", "online", "500.01"): (Decimal("0.45"), "held"),
        ("high", "mobile", "2000.01"): (Decimal("0.68"), "held"),
        ("critical", "phone", "999999"): (Decimal("1"), "declined"),
        ("High", "ONLINE", "0"): (Decimal("0.34"), "approved"),
        ("unknown", None, "200.01"): (Decimal("0.39"), "approved"),
        ("odd", "phone", "-5"): (Decimal("0"), "approved"),
    }
    assert score_cases(spark, known, list(expected)) == expected


def test_score_strictly_increases_with_tier_channel_and_amount_risk(spark, known):
    factor_levels = [
        ["low", "medium", "high", "critical"],
        ["pos", "mobile", "unheard of", "online", "phone"],
        ["200", "500", "2000", "5000"],
    ]
    scores = score_cases(spark, known, list(itertools.product(*factor_levels)))
    for case, (index, levels) in itertools.product(scores, enumerate(factor_levels)):
        level_scores = [
            scores[(*case[:index], level, *case[index + 1 :])][0] for level in levels
        ]
        assert all(
            0 <= low < high <= 1 for low, high in itertools.pairwise(level_scores)
        )


def test_custom_scorer_decision_uses_rounded_score(spark, known):
    def with_constant_score(df):
        return df.withColumn("fraud_score", lit(0.74995))

    actual = score_cases(spark, known, [("low", "pos", "1")], with_constant_score)
    assert list(actual.values()) == [(Decimal("0.75"), "declined")]


def test_selects_highest_threshold_meeting_target_per_channel(spark):
    cases = [
        ("online", "0.9", True),
        ("online", "0.305", True),
        ("online", "0.3", False),
    ]
    cases += [("pos", "0.9", False), ("phone", None, True)]
    rows = [
        make_fact_row(
            channel=channel, fraud_score=score and Decimal(score), is_fraudulent=label
        )
        for channel, score, label in cases
    ]
    best_thresholds = thresholds.find_best_thresholds(
        frame(spark, rows, schemas.PAYMENT_FACT)
    )
    assert collect_by_key(
        best_thresholds,
        "channel",
        "current_detection_rate",
        "threshold",
        "approval_rate",
    ) == {
        "online": (0.5, Decimal("0.30"), 1 / 3),
        "pos": (0, None, None),
        "phone": (0, None, None),
    }


def test_seeding_upserts_whole_profiles_and_ignores_older_syncs(spark, tmp_path):
    table = profiles.profile_table(spark, str(tmp_path))
    later_date = date(2024, 8, 11)
    first_batch = make_syncs_df(
        spark,
        make_sync_row(1, "a", base_fraud_rate=0.5, risk_tier="high"),
        make_sync_row(2, "b", later_date, base_fraud_rate=0.0333335),
        make_sync_row(3, ""),
        make_sync_row(4, None),
    )
    assert profiles.seed_profiles(first_batch, table, dry_run=True) == (2, 2)
    assert not table.exists()

    second_batch = make_syncs_df(
        spark, make_sync_row(5, "a", later_date), make_sync_row(6, "b", risk_tier="low")
    )
    for batch in (first_batch, second_batch, first_batch):
        profiles.seed_profiles(batch, table)
    stored = collect_by_key(
        table.read(), "merchant_id", "historical_fraud_rate", "risk_tier"
    )
    assert stored == {"a": (None, None), "b": (Decimal("0.033334"), None)}


def items(spark, sequence_number, **expiries):
    rows = [
        {
            "transaction_id": txn_id,
            "expires_at": expires_at,
            "sequence_number": sequence_number,
        }
        for txn_id, expires_at in expiries.items()
    ]
    return frame(spark, rows, SEQUENCED_DECISION_SCHEMA)


def test_store_keeps_highest_sequence_number_regardless_of_arrival_order(
    spark, tmp_path
):
    store = DecisionStore(spark, str(tmp_path))
    store.upsert(items(spark, 2, a=NOW + 2))
    store.upsert(items(spark, -7, a=NOW + 1, b=NOW + 1))
    store.import_items(
        items(spark, 99, a=NOW, b=NOW, c=NOW).select(schemas.DECISION.names)
    )
    expected = {"a": NOW + 2, "b": NOW + 1, "c": NOW}
    assert collect_by_key(store.read(), "transaction_id", "expires_at") == expected


def test_expire_permanently_deletes_items_and_loses_none_on_failure(spark, tmp_path):
    store = DecisionStore(spark, str(tmp_path))
    future_expiry = NOW + 60 * DAY_SECONDS
    store.upsert(
        items(spark, 1, due=NOW, live=NOW + 1, renewed=NOW - 1, shortened=future_expiry)
    )
    store.upsert(items(spark, 2, renewed=future_expiry, shortened=NOW))
    with stop_before_publishing(store.table.path), pytest.raises(SimulatedFailure):
        store.expire(NOON)
    assert store.read().count() == 4

    for _ in range(2):
        store.expire(NOON)
        assert values(store.read(), "transaction_id") == ["live", "renewed"]
    store.expire(NOON + timedelta(seconds=1))
    assert values(store.read(), "transaction_id") == ["renewed"]
