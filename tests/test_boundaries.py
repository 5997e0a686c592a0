"""Boundary tests for named queries, using small synthetic inputs and hand-calculated results."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest
from pytest import approx

from tests.support import (
    NOON,
    make_bronze_row,
    collect_by_key,
    make_chargeback_row,
    make_fact_row,
    make_stream_record,
    write_parquet,
)
from tillwatch.discovery import discover_queries
from tillwatch.sources import schemas

MONDAY = date(2024, 7, 1)
ONE_MICROSECOND = timedelta(microseconds=1)
AT_RISK_LIMIT = Decimal("0.7")
HIGH_RISK = Decimal("0.7001")


def day(offset):
    return MONDAY + timedelta(days=offset)


def version(surrogate_key, tier="high", start_date=day(-300), **changes):
    row = {
        "merchant_sk": surrogate_key,
        "merchant_id": "MRC00001",
        "risk_tier": tier,
        "is_current": True,
    }
    return row | {"category_name": "Travel", "effective_from": start_date} | changes


def make_alert_row(alert_id, transaction_id="t1", raised=NOON, **review_fields):
    timestamps = {"alert_ts": raised, "ingestion_ts": raised}
    return (
        {"alert_id": alert_id, "transaction_id": transaction_id}
        | timestamps
        | review_fields
    )


@pytest.fixture
def given(spark, tmp_path):
    """Provide a function that writes the input tables and returns a query runner.

    Omitted tables are written empty. The runner collects results with ``collect_by_key``.
    """

    def run_query(query_name, *columns):
        return collect_by_key(
            discover_queries()[query_name](spark, str(tmp_path)), *columns
        )

    def write_tables(**tables):
        for name, schema in schemas.INPUTS.items():
            write_parquet(tmp_path / f"{name}.parquet", tables.get(name, []), schema)
        return run_query

    return write_tables


def test_operations_queries_count_payment_once_per_current_merchant_version(given):
    run_query = given(
        dim_merchants=[version(1), version(2), version(3, "low", is_current=False)],
        fct_transactions=[
            make_fact_row("too_old", date(2024, 5, 2)),
            make_fact_row("oldest", date(2024, 5, 3), fraud_score=AT_RISK_LIMIT),
            make_fact_row("risky", day(0), fraud_score=HIGH_RISK, chargeback_flag=True),
            make_fact_row("sunday", day(13), fraud_score=HIGH_RISK, channel="ONLINE"),
            make_fact_row("stranger", day(1), merchant_id="unknown"),
        ],
    )
    overview = run_query(
        "mv_fraud_overview", "transaction_date", "total_transactions", "high_risk_count"
    )
    assert overview == {date(2024, 5, 3): (2, 0), day(0): (2, 2), day(13): (2, 2)}
    risk_matrix = run_query("risk_matrix", "risk_tier", "online", "pos", "all_channels")
    assert risk_matrix == {"high": (0.5, 0, approx(2 / 3))}
    weekly_trend = run_query(
        "fraud_trend_wow", "date_key", "current_week", "previous_week", "fraud_trend"
    )
    assert [weekly_trend[day(n)] for n in (6, 7, 13)] == [
        (2, 0, 0),
        (0, 2, -1),
        (2, 2, 0),
    ]
    sliced_overview = run_query(
        "sliced_fraud_overview", "channel", "total_transactions", "chargeback_rate"
    )
    assert sliced_overview == {"online": (2, 1)}


def test_calendar_rollup_starts_weekend_on_saturday(given):
    run_query = given(
        dim_merchants=[version(1)],
        fct_transactions=[
            make_fact_row(str(offset), day(offset)) for offset in (4, 5, 6)
        ],
        chargeback_feed=[
            make_chargeback_row(chargeback_id, "4") for chargeback_id in ("c1", "c2")
        ],
    )
    actual = run_query(
        "calendar_rollup", "is_weekend", "total_transactions", "chargeback_count"
    )
    assert actual == {False: (1, 2), True: (2, 0)}


def test_loss_provision_only_includes_lags_greater_than_transaction_age(given):
    run_query = given(
        fct_transactions=[
            make_fact_row(str(age), day(31 - age)) for age in (45, 10, 9)
        ],
        chargeback_feed=[make_chargeback_row("c1", "45", day(31 - 45 + 10))],
    )
    assert run_query("chargeback_loss_provision", "age_days", "provision") == {
        10: 0,
        9: 10,
    }


def test_dispute_outcome_uses_latest_ingested_status(given):
    later_ingestion = {"ingestion_ts": NOON + ONE_MICROSECOND}
    feed = [make_chargeback_row("c1", "t1", status="lost")]
    feed.append(make_chargeback_row("c2", "t1", status="accepted"))
    run_query = given(
        chargeback_feed=[
            *feed,
            make_chargeback_row("c1", "t1", status=" WON", **later_ingestion),
        ]
    )
    actual = run_query(
        "dispute_outcomes", "cases", "win_rate", "recovered_amount", "lost_amount"
    )
    assert actual == {2: (1, 10, 10)}


def test_executive_rates_are_weighted_and_kpi_series_includes_empty_days(given):
    run_query = given(
        fct_transactions=[
            make_fact_row("caught", day(0), is_fraudulent=True, fraud_decision="held"),
            *(
                make_fact_row(
                    txn_id, day(2), is_fraudulent=True, processing_latency_ms=None
                )
                for txn_id in "abc"
            ),
        ]
    )
    kpis = run_query(
        "executive_kpis", "fraud_count", "detection_rate", "avg_latency_ms"
    )
    assert kpis == {4: (0.25, 75)}
    series = run_query(
        "kpi_series_30d", "date_key", "transactions_30d", "detection_rate_30d"
    )
    assert series == {day(0): (1, 1), day(1): (0.5, 1), day(2): (approx(4 / 3), 0.5)}


def test_merchant_version_includes_effective_from_and_excludes_effective_to(given):
    run_query = given(
        dim_merchants=[
            version(1, "low", effective_to=day(0), is_current=False),
            version(2, "high", day(0), effective_to=day(30), is_current=False),
        ],
        fct_transactions=[
            make_fact_row(str(offset), day(offset)) for offset in (-31, -30, 0, 29, 30)
        ],
    )
    tiers = run_query("merchant_as_of", "transaction_id", "risk_tier")
    assert tiers == {"-31": "low", "-30": "low", "0": "high", "29": "high", "30": None}
    audit = run_query(
        "merchant_tier_audit", "changed_on", "transactions_before", "transactions_after"
    )
    assert audit == {day(0): (1, 2)}
    orphan_counts = run_query("dq_referential_integrity", "relationship", "orphan_rows")
    assert (
        orphan_counts["payment_to_merchant"],
        orphan_counts["payment_to_current_merchant"],
    ) == (0, 5)
    assert run_query(
        "dq_merchant_history", "current_versions", "total_transactions"
    ) == {0: 5}


def test_raw_card_number_scan_matches_13_to_19_digits(given):
    rows = [
        make_fact_row(str(num_digits), card_token="9-" * num_digits)
        for num_digits in (12, 13, 19, 20)
    ]
    actual = given(fct_transactions=rows)(
        "raw_card_number_scan", "transaction_id", "masked_number"
    )
    assert actual == {"13": "999999***9999", "19": "999999*********9999"}


def test_duplicate_conflict_check_ignores_arrival_timestamp(given):
    duplicates = [
        make_bronze_row("again"),
        make_bronze_row("again", arrival_ts=NOON + ONE_MICROSECOND),
    ]
    run_query = given(
        bronze_transactions=[
            *duplicates,
            make_bronze_row(None),
            make_bronze_row(None, channel=None),
        ]
    )
    actual = run_query(
        "dq_unique_keys",
        "table_name",
        "distinct_keys",
        "duplicates",
        "conflicting_keys",
    )
    assert actual["bronze_transactions"] == (2, 2, 1)


def test_decision_reconciliation_checks_warehouse_before_lake(given):
    decision = {
        "scored_at": NOON,
        "decision": "approved",
        "fraud_score": Decimal("0.2"),
    }
    run_query = given(
        fraud_decisions=[
            decision | {"transaction_id": txn_id} for txn_id in ("both", "lake", "none")
        ],
        fct_transactions=[make_fact_row("both", fraud_score=None)],
        bronze_transactions=[
            make_bronze_row("both"),
            *[make_bronze_row("lake", amount_usd=None)] * 2,
        ],
    )
    columns = (
        "in_warehouse",
        "lake_only",
        "missing",
        "decision_mismatches",
        "score_mismatches",
    )
    assert run_query("decision_warehouse_reconcile", "decisions", *columns) == {
        3: (1, 1, 1, 0, 1)
    }


def test_15_minute_landing_sla_and_2am_nightly_cutoff_are_inclusive(given):
    sla_deadline = NOON + timedelta(minutes=14)
    nightly_cutoff = datetime(2024, 8, 16, 2, tzinfo=UTC)
    arrivals = [
        NOON - timedelta(hours=1),
        sla_deadline,
        sla_deadline + ONE_MICROSECOND,
        nightly_cutoff,
        nightly_cutoff + ONE_MICROSECOND,
    ]
    run_query = given(
        bronze_transactions=[make_bronze_row(str(ts), arrival_ts=ts) for ts in arrivals]
    )
    columns = "on_time", "ahead_of_clock", "missed_nightly_run"
    assert run_query("landing_delay_sla", "total_transactions", *columns) == {
        5: (2, 1, 1)
    }


def test_sweep_threshold_is_exclusive_and_rule_hold_threshold_is_inclusive(given):
    fraud_row = make_fact_row("fraud", is_fraudulent=True, amount_usd=Decimal("200.01"))
    run_query = given(
        fct_transactions=[
            fraud_row,
            make_fact_row(fraud_score=None, amount_usd=Decimal("200")),
        ]
    )
    sweep = run_query("threshold_sweep", "threshold", "detected", "approval_rate")
    assert (sweep[Decimal("0.19")], sweep[Decimal("0.20")]) == ((1, 0.5), (0, 1))
    backtest = run_query(
        "rule_score_backtest", "rule_decision", "fraud_count", "avg_rule_score"
    )
    assert backtest == {"held": (1, approx(0.47)), "approved": (0, approx(0.42))}


def test_velocity_features_drift_when_payments_arrive_out_of_order(given):
    records = [
        make_stream_record(1, "first"),
        make_stream_record(2, "late", transaction_ts="2024-08-15T09:00:00"),
    ]
    actual = given(stream_records=records)(
        "velocity_feature_drift", "feature", "differing"
    )
    assert actual == {"txn_count_1h": 0, "txn_count_24h": 1, "txn_count_7d": 1}


def test_time_to_detect_uses_first_alert_and_backlog_cuts_off_at_midnight(given):
    midnight = NOON + timedelta(hours=12)
    target_ts = NOON + timedelta(seconds=10)
    run_query = given(
        fct_transactions=[
            make_fact_row(txn_id, is_fraudulent=True)
            for txn_id in ("t1", "t2", "missed")
        ],
        alert_feed=[
            make_alert_row(
                "a1",
                "t1",
                NOON - ONE_MICROSECOND,
                review_ts=midnight - ONE_MICROSECOND,
                resolution="false_positive",
            ),
            make_alert_row(
                "a2", "t1", target_ts, review_ts=midnight, resolution="confirmed_fraud"
            ),
            make_alert_row("a3", "t2", target_ts),
        ],
    )
    detection_stats = run_query(
        "time_to_detect",
        "fraud_count",
        "alerted_count",
        "within_target",
        "median_seconds",
    )
    assert detection_stats == {3: (2, 1, 5)}
    review_outcomes = run_query(
        "alert_review_outcomes", "alerts", "reviewed", "confirmed_share", "open_backlog"
    )
    assert review_outcomes == {3: (2, 0.5, 2)}


def test_daily_profiles_use_inclusive_bounds_and_distinguish_nan_and_empty_string_from_null(
    given,
):
    edge_case_rows = [
        make_bronze_row(fraud_score=None, amount_usd=99999.99, channel=""),
        make_bronze_row(fraud_score=float("nan"), amount_usd=0.0, channel=None),
        make_bronze_row(
            fraud_score=float("inf"), processing_latency_ms=-1, channel="POS"
        ),
        make_bronze_row(
            fraud_score=1.0, channel="POS", arrival_ts=NOON + ONE_MICROSECOND
        ),
    ]
    run_query = given(bronze_transactions=edge_case_rows + [make_bronze_row()] * 16)
    null_checks = run_query(
        "dq_null_rates", "column_name", "null_count", "passed", "severity"
    )
    assert null_checks["fraud_score"] == (1, True, "warning")
    assert null_checks["channel"] == (1, False, "critical")
    assert run_query(
        "dq_value_ranges", "column_name", "below_count", "above_count", "passed"
    ) == {
        "amount_usd": (0, 0, True),
        "fraud_score": (0, 1, False),
        "processing_latency_ms": (1, 0, False),
    }
    invalid_values = run_query(
        "dq_valid_values", "invalid_value", "row_count", "last_arrival"
    )
    assert invalid_values == {"": (1, NOON), "POS": (2, NOON + ONE_MICROSECOND)}


def test_freshness_passes_for_two_utc_days_and_empty_table_is_critical(given):
    freshness_cutoff = datetime(2024, 9, 29, tzinfo=UTC)
    run_query = given(
        bronze_transactions=[make_bronze_row(arrival_ts=freshness_cutoff)],
        alert_feed=[make_alert_row("a1", raised=freshness_cutoff - ONE_MICROSECOND)],
    )
    actual = run_query("dq_freshness", "table_name", "age_days", "passed", "severity")
    assert actual["bronze_transactions"] == (2, True, "warning")
    assert actual["alert_feed"] == (3, False, "warning")
    assert actual["merchant_feed"] == (None, False, "critical")


def test_secured_kpis_filter_by_payment_country_without_double_counting_overlapping_grants(
    given,
):
    grants = {
        "both": [("regional_manager", "DE"), ("regional_manager", "FR")] * 2,
        "analyst": [("fraud_analyst", None), ("regional_manager", "DE")],
        "mixed": [("finance", None), ("regional_manager", "DE")],
        "finance": [("finance", "DE")],
        "quiet": [("regional_manager", "IT")],
        "nobody": [("regional_manager", None)],
        None: [("fraud_analyst", None)],
    }
    run_query = given(
        report_users=[
            {"user_email": user, "user_role": role, "country_code": country}
            for user, user_grants in grants.items()
            for role, country in user_grants
        ],
        dim_merchants=[version(1, country_code="IT")],
        fct_transactions=[
            make_fact_row("t1", MONDAY, processing_latency_ms=100),
            make_fact_row("t2", MONDAY, processing_latency_ms=None),
            make_fact_row("t3", MONDAY, processing_latency_ms=400, country_code="FR"),
        ],
        chargeback_feed=[make_chargeback_row("c1", "t3")],
    )
    metric_columns = "total_transactions", "avg_latency_ms", "total_chargebacks"
    assert run_query("secured_dashboards", "user_email", *metric_columns) == {
        "both": (3, 250, 1),
        "analyst": (3, 250, 1),
        "mixed": (2, 100, 1),
        "finance": (None, None, 1),
        "quiet": (0, 0, 0),
        "nobody": (None, None, None),
    }
