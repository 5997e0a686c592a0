"""Tests for atomic, idempotent warehouse loads and for dimension and view refreshes."""

from datetime import date, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.support import (
    NOON,
    SimulatedFailure,
    assert_same_rows,
    make_bronze_row,
    collect_by_key,
    make_chargeback_row,
    collect_dicts,
    query_expected_rows,
    make_fact_row,
    get_file_mtimes,
    frame,
    read_input_rows,
    stop_before_publishing,
    values,
)
from tillwatch.dataset import RUN_TIME
from tillwatch.lake.cleaning import clean
from tillwatch.sources import schemas
from tillwatch.sources.scratch import materialize
from tillwatch.warehouse import dimensions, facts, merchants, views

JULY, AUGUST = date(2024, 7, 1), NOON.date()
FLAG_COLUMNS = ("chargeback_flag", "is_fraudulent")


def make_silver_df(spark, *rows):
    return materialize(
        clean(frame(spark, list(rows), schemas.BRONZE), RUN_TIME).drop("delivered")
    )


def payments(warehouse, *columns):
    return collect_by_key(
        warehouse.read("fct_transactions"), "transaction_id", *columns
    )


@pytest.fixture
def stocked(spark, warehouse):
    rows = [
        make_fact_row("calm", date(2024, 6, 1)),
        make_fact_row("disputed", JULY),
        make_fact_row("unknown_flag", JULY, chargeback_flag=None),
        make_fact_row("resent", JULY),
    ]
    warehouse.import_rows("fct_transactions", frame(spark, rows, schemas.PAYMENT_FACT))
    return warehouse


@pytest.fixture(scope="module")
def feeds(spark):
    silver_df = make_silver_df(
        spark,
        make_bronze_row("resent", amount_usd=99.0),
        make_bronze_row("new", amount_usd=2.675),
        make_bronze_row("new_disputed", transaction_ts="2024-08-14T10:00:00"),
        make_bronze_row("too_wide", currency_code="€€"),
    )
    disputed_ids = ["disputed", "disputed", "unknown_flag", "new_disputed", "nowhere"]
    chargeback_rows = [
        make_chargeback_row(f"c{index}", txn_id)
        for index, txn_id in enumerate(disputed_ids)
    ]
    return facts.Feeds(silver_df, frame(spark, chargeback_rows, schemas.CHARGEBACK))


EXPECTED_FACTS = {
    "calm": (Decimal("40.00"), False, False),
    "disputed": (Decimal("40.00"), True, True),
    "unknown_flag": (Decimal("40.00"), None, False),
    "resent": (Decimal("40.00"), False, False),
    "new": (Decimal("2.68"), False, False),
    "new_disputed": (Decimal("40.00"), True, True),
}


def test_load_inserts_new_ids_and_flags_chargebacks_idempotently(spark, stocked, feeds):
    table = stocked.table("fct_transactions")
    before = table.stamps()
    assert facts.load(stocked, feeds) == {"fct_transactions": 2}
    assert "transaction_date=2024-06-01" not in table.changed_partitions(since=before)

    before = table.stamps()
    assert facts.load(stocked, feeds) == {"fct_transactions": 0}
    assert table.changed_partitions(since=before) == set()
    assert payments(stocked, "amount_usd", *FLAG_COLUMNS) == EXPECTED_FACTS
    rejects_df = stocked.read("fct_transactions_rejects")
    assert collect_by_key(rejects_df, "transaction_id", "currency_code") == {
        "too_wide": "€€"
    }
    assert spark.read.parquet(stocked.table("fct_transactions_staging").path).isEmpty()


def test_per_date_loads_match_full_load(stocked, feeds):
    for day in (AUGUST, date(2024, 8, 14)):
        assert facts.load(stocked, feeds, dates=[day]) == {"fct_transactions": 1}
    assert payments(stocked, "amount_usd", *FLAG_COLUMNS) == EXPECTED_FACTS


def test_failed_load_leaves_facts_unchanged_and_can_be_retried(stocked, feeds):
    before = payments(stocked, *FLAG_COLUMNS)
    with stop_before_publishing("fct_transactions"), pytest.raises(SimulatedFailure):
        facts.load(stocked, feeds)
    assert payments(stocked, *FLAG_COLUMNS) == before
    assert stocked.read("fct_transactions_staging").isEmpty()
    facts.load(stocked, feeds)
    assert payments(stocked, "amount_usd", *FLAG_COLUMNS) == EXPECTED_FACTS


def test_dry_run_returns_insert_counts_without_writing(stocked, feeds):
    mtimes = get_file_mtimes(stocked.root)
    insert_counts = facts.load(
        stocked, feeds, tables=["fct_transactions", "fct_chargebacks"], dry_run=True
    )
    assert insert_counts == {"fct_transactions": 2, "fct_chargebacks": 5}
    assert get_file_mtimes(stocked.root) == mtimes


@pytest.mark.parametrize("table", ["dim_date", "fct_fraud_alerts"])
def test_load_rejects_non_fact_table_or_missing_feed(warehouse, feeds, table):
    with pytest.raises(ValueError, match=table):
        facts.load(warehouse, feeds, tables=["fct_chargebacks", table])
    assert not get_file_mtimes(warehouse.root)


def test_flag_chargebacks_is_idempotent(stocked, feeds):
    changes_df = facts.flag_chargebacks(stocked, feeds.chargebacks)
    actual = collect_by_key(
        changes_df,
        "transaction_id",
        "was_fraudulent",
        *FLAG_COLUMNS,
        "chargeback_count",
    )
    assert actual == {"disputed": (False, True, True, 2)}
    assert facts.flag_chargebacks(stocked, feeds.chargebacks).isEmpty()
    assert len(payments(stocked, *FLAG_COLUMNS)) == 4


@pytest.mark.parametrize(
    ("load", "feed", "table", "statement"),
    [
        (
            facts.load_chargebacks,
            "chargeback_feed",
            "fct_chargebacks",
            "chargebacks_load",
        ),
        (facts.load_alerts, "alert_feed", "fct_fraud_alerts", "fraud_alerts_load"),
    ],
)
def test_load_handles_incremental_and_replayed_batches(
    warehouse, awkward, load, feed, table, statement
):
    rows = read_input_rows(awkward.folder, feed)
    schema = schemas.INPUTS[feed]
    first_ingestion_ts = min(row["ingestion_ts"] for row in rows)
    first_batch = [row for row in rows if row["ingestion_ts"] == first_ingestion_ts]
    second_batch = [row for row in rows if row["ingestion_ts"] > first_ingestion_ts]
    for batch in (first_batch, second_batch, first_batch):
        load(warehouse, frame(warehouse.spark, batch, schema))
    assert_same_rows(
        warehouse.read(table).toArrow(), query_expected_rows(awkward.folder, statement)
    )


def test_fact_files_are_partitioned_by_date_and_sorted_by_merchant(warehouse, awkward):
    warehouse.import_rows("fct_transactions", awkward.payments)
    facts_df = warehouse.read("fct_transactions")
    assert_same_rows(facts_df.toArrow(), awkward.payments.toArrow())
    for uri in facts_df.inputFiles():
        assert "/transaction_date=" in uri
        merchant_ids = (
            pq.ParquetFile(uri.removeprefix("file://"))
            .read()["merchant_id"]
            .to_pylist()
        )
        assert merchant_ids == sorted(merchant_ids)


def test_incremental_scd2_merges_match_single_merge(warehouse, awkward):
    warehouse.import_rows("dim_merchants", awkward.merchants)
    feed_df = awkward.read("merchant_feed")
    old_keys = values(awkward.merchants, "merchant_sk")
    with stop_before_publishing("dim_merchants"), pytest.raises(SimulatedFailure):
        merchants.merge_syncs(warehouse, feed_df)
    assert_same_rows(
        warehouse.read("dim_merchants").toArrow(), awkward.merchants.toArrow()
    )

    for syncs_df in (feed_df.filter("sync_date <= '2024-08-11'"), feed_df, feed_df):
        merchants.merge_syncs(warehouse, syncs_df)
    merged_df = warehouse.read("dim_merchants")
    assert_same_rows(
        merged_df.toArrow(), query_expected_rows(awkward.folder, "merchant_scd2_merge")
    )
    keys = values(merged_df, "merchant_sk")
    assert keys[: len(old_keys)] == old_keys and len(set(keys)) == len(keys) > len(
        old_keys
    )


def test_reload_card_bins_replaces_all_existing_rows(spark, warehouse):
    def reload(*prefixes):
        feed_df = frame(
            spark, [{"bin_prefix": prefix} for prefix in prefixes], schemas.CARD_BIN
        )
        return dimensions.reload_card_bins(warehouse, feed_df)

    reload("999999")
    assert reload("012345", " 012345 ", "01234567", "12345", "12345x") == (2, 2)
    assert values(warehouse.read("dim_card_bins"), "bin_prefix") == [
        "012345",
        "01234567",
    ]


def test_date_dimension_uses_iso_weeks_and_sunday_based_day_of_week(spark):
    columns = "week_of_year", "day_of_week", "day_name", "is_weekend"
    days = collect_by_key(dimensions.build_date_dimension(spark), "date_key", *columns)
    assert len(days) == 4018
    assert days[date(2021, 1, 3)] == (53, 0, "Sunday", True)
    assert days[date(2024, 12, 30)] == (1, 1, "Monday", False)


def test_views_are_queryable_by_name_and_drop_dates_outside_lookback(spark, stocked):
    mtimes = get_file_mtimes(stocked.table("fct_transactions").path)
    views.refresh_views(stocked, JULY)
    assert values(spark.table("mv_daily_kpis"), "transaction_date") == [
        date(2024, 6, 1),
        JULY,
    ]
    views.refresh_views(stocked, JULY + timedelta(days=90))
    assert values(spark.newSession().table("mv_daily_kpis"), "transaction_date") == [
        JULY
    ]
    assert get_file_mtimes(stocked.table("fct_transactions").path) == mtimes


def test_refresh_dates_leaves_other_partitions_unchanged(spark, stocked):
    views.refresh_views(stocked, JULY)
    new_rows = [make_fact_row("june", date(2024, 6, 1)), make_fact_row("july", JULY)]
    stocked.table("fct_transactions").append(
        frame(spark, new_rows, schemas.PAYMENT_FACT)
    )
    views.refresh_dates(stocked, {f"transaction_date={JULY}"}, JULY)
    kpis = collect_dicts(stocked.read("mv_daily_kpis").orderBy("transaction_date"))
    assert [row["total_transactions"] for row in kpis] == [1, 4]
