"""The nightly batch pipeline as a single job, with failure alarms and control totals."""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tillwatch.functions.numbers import total
from tillwatch.plans.nightly import NightlyRun, Outcome
from tillwatch.sources.readers import create_literal_df
from tillwatch.sources.schemas import BIGINT, BOOLEAN, DOUBLE, STRING, schema_of
from tillwatch.sources.table import Table
from tillwatch.streaming.alarms import store_alarms
from tillwatch.streaming.points import MetricPointStore

CONTROL_TOTAL_SCHEMA = schema_of(
    table_name=STRING, written=BOOLEAN, row_count=BIGINT, control_total=DOUBLE
)


class _OutputTable(NamedTuple):
    """An output table's producing task, reader and control total column."""

    task: str
    read: Callable[[], DataFrame]
    control_column: str | None = None


def run_with_monitoring(
    run: NightlyRun, metric_store: MetricPointStore, run_id: str | None = None
) -> list[Outcome]:
    """Execute a run, report the failed task count and store an alarm if retries are exhausted."""
    outcomes = run.execute(run_id)
    failed_count = sum(outcome.status == "failed" for outcome in outcomes)
    metric_store.report("failed_tasks", failed_count)
    if failed_count:
        store_alarms(metric_store.table.read(), run.lake.alarms)
    return outcomes


def compute_control_totals(run: NightlyRun, outcomes: Sequence[Outcome]) -> DataFrame:
    """Return whether this run wrote each output table and, if so, its row count and control total.

    Each table is identified by the name of the query that defines it.
    """
    succeeded_tasks = {
        outcome.task for outcome in outcomes if outcome.status == "success"
    }

    def build_table_summary(name: str, table: _OutputTable) -> DataFrame:
        if table.task not in succeeded_tasks:
            return create_literal_df(
                run.warehouse.spark, [(name, False, None, None)], CONTROL_TOTAL_SCHEMA
            )
        control_total = total(table.control_column) if table.control_column else lit(0)
        summary_df = table.read().agg(
            lit(name), lit(True), count("*"), control_total.cast(DOUBLE)
        )
        return summary_df.toDF(*CONTROL_TOTAL_SCHEMA.names)

    return reduce(
        DataFrame.union,
        (build_table_summary(*item) for item in _output_tables(run).items()),
    )


def _output_tables(run: NightlyRun) -> dict[str, _OutputTable]:
    def lake_table(task: str, path: str, control_col: str) -> _OutputTable:
        return _OutputTable(task, Table(run.warehouse.spark, path).read, control_col)

    def gold_table(
        task: str, name: str, control_col: str = "total_volume"
    ) -> _OutputTable:
        return lake_table(task, f"{run.lake.gold}/{name}", control_col)

    def warehouse_table(
        task: str, name: str, control_col: str | None = None
    ) -> _OutputTable:
        return _OutputTable(task, partial(run.warehouse.read, name), control_col)

    warehouse_view = partial(warehouse_table, "warehouse_refresh_views")
    matched_path = run.lake.chargebacks_matched
    return {
        "bronze_to_silver": lake_table(
            "bronze_to_silver", run.lake.silver, "amount_usd"
        ),
        "enrich_transactions": lake_table(
            "enrich_transactions", run.lake.enriched, "txn_count_7d"
        ),
        "chargebacks_matched": lake_table(
            "chargebacks_matched", matched_path, "days_to_file"
        ),
        "fraud_summary_daily": gold_table("silver_to_gold", "fraud_summary_daily"),
        "fraud_scores_daily": gold_table("fraud_scores_daily", "fraud_scores_daily"),
        "merchant_risk_profiles": gold_table(
            "silver_to_gold", "merchant_risk_profiles"
        ),
        "merchant_risk_30d": gold_table("merchant_risk_30d", "merchant_risk_30d"),
        "kpi_daily": gold_table("silver_to_gold", "kpi_daily"),
        "chargeback_forecast": gold_table(
            "chargeback_forecast", "chargeback_forecasts", "forecast_next_month"
        ),
        "dim_date_seed": warehouse_table("dimensions_load", "dim_date"),
        "card_bins_reload": warehouse_table("dimensions_load", "dim_card_bins"),
        "merchant_scd2_merge": warehouse_table("dimensions_load", "dim_merchants"),
        "warehouse_load": warehouse_table(
            "warehouse_load", "fct_transactions", "amount_usd"
        ),
        "chargebacks_load": warehouse_table(
            "warehouse_load", "fct_chargebacks", "amount_usd"
        ),
        "fraud_alerts_load": warehouse_table(
            "fraud_alerts_load", "fct_fraud_alerts", "fraud_score"
        ),
        "mv_fraud_overview": warehouse_view("mv_fraud_overview", "chargeback_volume"),
        "mv_chargeback_trends": warehouse_view(
            "mv_chargeback_trends", "chargeback_amount"
        ),
        "mv_daily_kpis": warehouse_view("mv_daily_kpis", "fraud_count"),
    }
