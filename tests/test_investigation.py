"""Test case files against a brute-force reference and fraud rings against hand-computed results."""

from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

from tests.support import (
    NOON,
    collect_by_key,
    collect_dicts,
    query_expected_rows,
    make_fact_row,
    frame,
    read_input_rows,
)
from tillwatch.investigation import queries, rings
from tillwatch.sources import schemas


def grouped(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


def sessionize_payments(payments):
    """Split one card's payments into sessions at gaps longer than 30 days."""
    sessions, previous_date = [], date.min
    for row in sorted(payments, key=lambda row: row["transaction_date"]):
        if (row["transaction_date"] - previous_date).days > 30:
            sessions.append([])
        sessions[-1].append(row)
        previous_date = row["transaction_date"]
    return sessions


def compute_expected_cases(data_dir):
    alerts, chargebacks = (
        grouped(query_expected_rows(data_dir, query_name).to_pylist(), "transaction_id")
        for query_name in ("fraud_alerts_load", "chargebacks_load")
    )

    def is_suspicious(row):
        resolutions = [alert["resolution"] for alert in alerts[row["transaction_id"]]]
        disputes = chargebacks[row["transaction_id"]]
        return row["is_fraudulent"] or disputes or "confirmed_fraud" in resolutions

    def get_detection_date(row):
        evidence_dates = [
            alert["alert_ts"].date() for alert in alerts[row["transaction_id"]]
        ]
        evidence_dates += [
            chargeback["chargeback_date"]
            for chargeback in chargebacks[row["transaction_id"]]
        ]
        return max(min(evidence_dates, default=date.min), row["transaction_date"])

    for card_token, payments in grouped(
        read_input_rows(data_dir, "fct_transactions"), "card_token"
    ).items():
        for session in sessionize_payments(filter(is_suspicious, payments)):
            start_date, end_date = (
                session[0]["transaction_date"],
                session[-1]["transaction_date"],
            )
            case_payments = [
                row
                for row in payments
                if start_date <= row["transaction_date"] <= end_date
            ]
            txn_ids = frozenset(row["transaction_id"] for row in case_payments)
            volume = sum(row["amount_usd"] for row in session)
            detected_on = min(map(get_detection_date, session))
            case_summary = {
                "card_token": card_token,
                "case_from": start_date,
                "case_to": end_date,
                "case_payments": len(txn_ids),
                "case_suspicious_payments": len(session),
                "case_suspicious_volume": volume,
                "case_merchants": len({row["merchant_id"] for row in session}),
                "case_alerts": sum(len(alerts[txn_id]) for txn_id in txn_ids),
                "case_chargebacks": sum(len(chargebacks[txn_id]) for txn_id in txn_ids),
                "detected_on": detected_on,
                "reportable": volume >= 5000,
                "file_by": detected_on + timedelta(days=30) if volume >= 5000 else None,
            }
            yield txn_ids, case_summary


def test_suspicious_activity_cases_match_brute_force_reference(spark, awkward):
    evidence_rows = collect_dicts(
        queries.suspicious_activity_cases(spark, awkward.folder)
    )
    expected = dict(compute_expected_cases(awkward.folder))
    assert {case_summary["reportable"] for case_summary in expected.values()} == {
        True,
        False,
    }
    assert len(evidence_rows) == sum(map(len, expected))
    for case_rows in grouped(evidence_rows, "case_id").values():
        case_summary = expected[frozenset(row["transaction_id"] for row in case_rows)]
        assert all(case_summary.items() <= row.items() for row in case_rows)

    merchant_as_of_rows = query_expected_rows(
        awkward.folder, "merchant_as_of"
    ).to_pylist()
    tiers = {row["transaction_id"]: row["risk_tier"] for row in merchant_as_of_rows}
    assert all(
        row["risk_tier"] == tiers[row["transaction_id"]] for row in evidence_rows
    )


def test_fraud_ring_links_cards_transitively_by_merchant_and_clock_hour(spark):
    def make_payment(card_token, merchant_id, offset_minutes, is_fraudulent=True):
        return make_fact_row(
            card_token=card_token,
            merchant_id=merchant_id,
            transaction_ts=NOON + timedelta(minutes=offset_minutes),
            is_fraudulent=is_fraudulent,
        )

    rows = [
        make_payment("a", "m1", 0),
        make_payment("b", "m1", 59),
        make_payment("b", "m2", 300),
        make_payment("c", "m2", 300),
    ]
    rows += [
        make_payment("c", "m3", 0),
        make_payment("next_hour", "m1", 60),
        make_payment("honest", "m1", 0, False),
    ]
    rings_df = rings.detect_fraud_rings(frame(spark, rows, schemas.PAYMENT_FACT))
    ring_stats = collect_by_key(
        rings_df, "card_token", "ring_id", "ring_cards", "ring_fraud_volume"
    )
    assert ring_stats == dict.fromkeys("abc", ("a", 3, Decimal(200)))
