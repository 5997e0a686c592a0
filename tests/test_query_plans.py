"""Test the physical plan properties that the jobs rely on at scale."""

import re
from datetime import date

import pytest

from tests.support import get_physical_plan, settings, measure_max_shuffle_rows
from tillwatch.discovery import discover_queries
from tillwatch.lake import silver
from tillwatch.operators import merge
from tillwatch.sources.table import Table
from tillwatch.streaming.scorer import generate_fraud_alerts
from tillwatch.warehouse import facts, views

QUERIES = discover_queries()


def count_plan_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name",
    [
        "calendar_rollup",
        "chargeback_loss_provision",
        "chargeback_rate_45d",
        "decision_warehouse_reconcile",
        "dq_referential_integrity",
        "issuer_risk",
        "merchant_as_of",
        "merchant_tier_audit",
        "metric_alarms",
        "row_level_security",
        "score_transactions",
        "sliced_fraud_overview",
        "threshold_sweep",
        "time_to_detect",
    ],
)
def test_queries_use_equi_joins_without_broadcasts_or_python_udfs(spark, awkward, name):
    with settings(spark, autoBroadcastJoinThreshold="-1"):
        plan = get_physical_plan(QUERIES[name](spark, awkward.folder))
    assert count_plan_nodes(plan, "SortMergeJoin")
    assert not re.search("Cartesian|NestedLoop|Broadcast|Python|Arrow", plan)


def test_view_pushes_down_date_filter_and_prunes_columns_and_partitions(
    spark, awkward, warehouse
):
    plan = get_physical_plan(QUERIES["mv_daily_kpis"](spark, awkward.folder))
    assert "GreaterThanOrEqual(transaction_date,2024-05-03)" in plan
    assert "card_token" not in plan

    warehouse.import_rows("fct_transactions", awkward.payments)
    daily_kpis = views.build_daily_kpis(
        warehouse.read("fct_transactions"), date(2024, 8, 1)
    )
    assert re.search(
        r"PartitionFilters: .*transaction_date#\d+ >= 2024-05-03",
        get_physical_plan(daily_kpis),
    )


def test_payload_is_decoded_once_despite_downstream_filters(awkward):
    plan = get_physical_plan(
        generate_fraud_alerts(awkward.read("stream_records"), awkward.profiles)
    )
    assert (plan.count("unbase64("), plan.count("parseJson(")) == (1, 1)


def test_incremental_batch_joins_do_not_shuffle_full_history(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/history", partition_by=["transaction_date"])
    columns = (
        "string(id) transaction_id",
        "current_date() transaction_date",
        "id paid_at",
    )
    table.append(spark.range(100_000).selectExpr(*columns, "false chargeback_flag"))
    history = table.read()
    batch = history.filter("paid_at % 1000 = 0")
    batch_ids = batch.select("transaction_id")
    for result in (
        merge._find_existing_keys(table, batch, ["transaction_id"]),
        facts._get_affected_payments(history, batch_ids, batch_ids.limit(0)),
        silver._drop_superseded_candidates(batch, history),
    ):
        assert 100 <= measure_max_shuffle_rows(result) < 1000 and result.count() == 100
