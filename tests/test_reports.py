"""Test error bounds of the approximate reports, slicers and row-level security.

The report users are synthetic.
"""

import math
from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_same_rows,
    collect_by_key,
    make_chargeback_row,
    collect_dicts,
    query_expected_rows,
    make_fact_row,
    frame,
    read_input_rows,
    values,
)
from tillwatch.reports import access, finance, operations, queries
from tillwatch.reports.executive import LATENCY_QUANTILES
from tillwatch.reports.slicers import Slicers
from tillwatch.sources import schemas
from tillwatch.warehouse.queries import mv_chargeback_trends, mv_fraud_overview

ALL_COUNTRIES = ["DE", "US", "nowhere"]


@pytest.mark.parametrize("data_set", ["sf0.1", "awkward", "empty"])
def test_latency_percentiles_are_within_rank_error_bound(spark, data_folder, data_set):
    folder = data_folder(data_set)
    actual = queries.latency_percentiles(spark, folder).toArrow()
    exact = query_expected_rows(folder, "latency_percentiles")
    assert_same_rows(actual, exact.drop_columns(list(LATENCY_QUANTILES)))

    latencies_by_group = defaultdict(list)
    for row in read_input_rows(folder, "fct_transactions"):
        day = row["transaction_date"]
        channel = row["channel"]
        if row["processing_latency_ms"] is not None:
            keys = [
                ("day_channel", day, channel),
                ("day", day, None),
                ("channel", None, channel),
            ]
            for key in [*keys, ("all", None, None)]:
                latencies_by_group[key].append(row["processing_latency_ms"])
    for row in actual.to_pylist():
        latencies = sorted(
            latencies_by_group[row["grain"], row["transaction_date"], row["channel"]]
        )
        for column, quantile in LATENCY_QUANTILES.items():
            min_rank, max_rank = (
                math.ceil((quantile + error) * len(latencies))
                for error in (-0.001, 0.001)
            )
            assert row[column] in latencies[min_rank - 1 : max_rank]


@pytest.mark.parametrize("data_set", ["sf0.1", "awkward", "empty"])
def test_unique_card_estimates_are_within_five_percent(spark, data_folder, data_set):
    def get_card_counts(table):
        key_cols = ("grain", "merchant_id", "month_start")
        return {
            tuple(map(row.get, key_cols)): row["unique_cards"]
            for row in table.to_pylist()
        }

    actual = queries.unique_cards_estimate(spark, data_folder(data_set)).toArrow()
    exact = query_expected_rows(data_folder(data_set), "unique_cards_estimate")
    assert_same_rows(actual, exact.drop_columns("unique_cards"))
    assert get_card_counts(actual) == pytest.approx(
        get_card_counts(exact), rel=0.05, abs=2
    )


def test_fraud_rate_colour_thresholds_are_inclusive(spark, awkward):
    # In double precision, 0.35 / 7 is slightly less than 0.05.
    volumes = {"red": ("0.35", "7"), "amber": ("0.03", "1.5"), "green": ("1.99", "100")}
    rows = [
        {
            "channel": channel,
            "chargeback_volume": Decimal(chargeback),
            "total_volume": Decimal(total),
        }
        for channel, (chargeback, total) in volumes.items()
    ]
    view = mv_fraud_overview(spark, awkward.folder)
    overview = frame(spark, rows, schemas.schema_of(view.schema))
    measures = operations.headline_measures(overview).filter(col("grain") == "channel")
    colours = collect_by_key(measures, "channel", "fraud_rate_color")
    assert colours == {"red": "#E24B4A", "amber": "#EF9F27", "green": "#639922"}


@pytest.mark.parametrize(
    ("slicers", "is_selected"),
    [
        (Slicers(), lambda row: True),
        (Slicers(countries=[]), lambda row: False),
        (
            Slicers(countries=["US", "NA"], reason_codes=["10.4"]),
            lambda row: row["country_code"] in ("US", "NA")
            and row["reason_code"] == "10.4",
        ),
        (
            Slicers(first_date=date(2024, 6, 1), last_date=date(2024, 7, 31)),
            lambda row: row["transaction_date"].month in (6, 7),
        ),
    ],
)
def test_slicers_filter_headline_measures(spark, awkward, slicers, is_selected):
    view_rows = query_expected_rows(awkward.folder, "mv_chargeback_trends").to_pylist()
    expected = sum(row["chargeback_count"] for row in view_rows if is_selected(row))
    measures = finance.headline_measures(
        mv_chargeback_trends(spark, awkward.folder), slicers
    )
    total_row, *country_rows = collect_dicts(measures.orderBy("grain"))
    assert total_row["total_chargebacks"] == expected
    assert sum(row["total_chargebacks"] for row in country_rows) == expected


@pytest.mark.parametrize(
    ("grants", "payments_seen", "chargebacks_seen"),
    [
        (
            [("fraud_analyst", None), ("regional_manager", "DE")],
            ALL_COUNTRIES,
            ALL_COUNTRIES,
        ),
        ([("regional_manager", "DE")] * 2, ["DE"], ["DE"]),
        ([("finance", "DE")], [], ALL_COUNTRIES),
        ([("finance", None), ("regional_manager", "US")], ["US"], ALL_COUNTRIES),
        (
            [("regional_manager", None), ("regional_manager", "*"), ("Finance", None)],
            [],
            [],
        ),
        ([], [], []),
    ],
)
def test_row_level_security_enforces_user_grants(
    spark, grants, payments_seen, chargebacks_seen
):
    countries = {"DE": "DE", "US": "US", "nowhere": None}
    fact_rows = [
        make_fact_row(txn_id, country_code=country)
        for txn_id, country in countries.items()
    ]
    payments = frame(spark, fact_rows, schemas.PAYMENT_FACT)
    chargebacks = frame(
        spark,
        [make_chargeback_row(txn_id, txn_id) for txn_id in countries],
        schemas.CHARGEBACK,
    )
    grant_rows = [
        ("other@example.com", "fraud_analyst"),
        *(("me@example.com", *g) for g in grants),
    ]
    columns = schemas.REPORT_GRANT.names
    grants_df = frame(
        spark, [dict(zip(columns, row)) for row in grant_rows], schemas.REPORT_GRANT
    )

    visible_payments = access.visible_payments(payments, grants_df, "me@example.com")
    visible_chargebacks = access.visible_chargebacks(
        chargebacks, payments, grants_df, "me@example.com"
    )
    assert values(visible_payments, "transaction_id") == payments_seen
    assert values(visible_chargebacks, "transaction_id") == chargebacks_seen
    assert set(visible_chargebacks.columns) == {*chargebacks.columns, "country_code"}
