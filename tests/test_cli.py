"""Test CLI commands as a scheduler would invoke them. The secret and user are fictitious."""

import re
import shlex
from pathlib import Path

import pytest

from tests.support import (
    assert_same_rows,
    make_bronze_row,
    make_chargeback_row,
    deliver,
    query_expected_rows,
    make_fact_row,
    make_raw_record,
    values,
)
from tillwatch import cli
from tillwatch.commands.lake import SECRET_ENV_VAR
from tillwatch.sources import schemas
from tillwatch.sources.table import Table

JOBS_DOC_PATH = Path(__file__).parents[1] / "docs" / "jobs.md"


@pytest.fixture
def run(spark, awkward, tmp_path):
    """Return a CLI runner that expands ``{t}`` to tmp_path and ``{name}`` to an input table path."""
    input_paths = {name: awkward.path(name) for name in schemas.INPUTS}

    def run_command(command, expected_status=0):
        arguments = shlex.split(
            command.format(t=tmp_path, data=awkward.folder, **input_paths)
        )
        assert cli.main(arguments) == expected_status

    return run_command


@pytest.fixture
def stored(spark, tmp_path):
    return lambda path: Table(spark, f"{tmp_path}/{path}").read()


def test_help_lists_commands(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert "run-nightly" in capsys.readouterr().out


def test_named_query_prints_or_writes_results(spark, run, awkward, tmp_path, capsys):
    run("query --name silver_run_counts --data {data}")
    assert "duplicates_removed" in capsys.readouterr().out
    run("query --name mv_daily_kpis --data {data} --output {t}/kpis")
    written = spark.read.parquet(f"{tmp_path}/kpis").toArrow()
    assert_same_rows(written, query_expected_rows(awkward.folder, "mv_daily_kpis"))
    with pytest.raises(SystemExit, match="unknown query"):
        run("query --name nothing --data {data}")


def test_failed_run_exits_with_status_1_and_raises_alarm(spark, run, tmp_path):
    run(
        "run-nightly --day 2020-01-01 --source {bronze_transactions} --alerts {alert_feed} "
        "--chargebacks {chargeback_feed} --lake {t}/lake --warehouse {t}/w --retry-seconds 0 "
        "--points {t}/points",
        expected_status=1,
    )
    run("check-alarms --points {t}/points --output {t}/alarms")
    assert values(spark.read.parquet(f"{tmp_path}/alarms"), "metric_name") == [
        "failed_tasks"
    ]
    run("check-alarms --points {t}/points --lake {t}/other")
    for lake in ("lake", "other"):
        alarms_df = spark.read.parquet(f"{tmp_path}/{lake}/metadata/alarms")
        assert values(alarms_df, "metric_name") == ["failed_tasks"]


def test_tokenize_reads_secret_from_environment(run, stored, monkeypatch):
    command = "tokenize --source {gateway_payments} --output {t}/tokens"
    monkeypatch.delenv(SECRET_ENV_VAR, raising=False)
    with pytest.raises(SystemExit, match=SECRET_ENV_VAR):
        run(command)
    monkeypatch.setenv(SECRET_ENV_VAR, "made-up")
    run(command)
    assert "card_number" not in stored("tokens").columns


def test_model_training_and_scoring_commands(spark, run, tmp_path, capsys):
    run(
        "import-table --warehouse {t}/w --name fct_transactions --source {fct_transactions}"
    )
    run("seed-merchant-profiles --source {merchant_feed} --table {t}/profiles")
    for command in [
        "train-model --models {t}/live",
        "retrain-model --models {t}/live --holdout-from 2024-06-01",
        "train-batch-model --models {t}/trees --holdout-from 2024-06-01 --boosted",
        "score --output {t}/by-trees --models {t}/trees",
        "score --output {t}/by-rules",
    ]:
        run(command + " --warehouse {t}/w --profiles {t}/profiles")
    assert "challenger_auc" in capsys.readouterr().out
    tree_scores_df, rule_scores_df = (
        spark.read.parquet(f"{tmp_path}/by-{scorer}") for scorer in ("trees", "rules")
    )
    assert_same_rows(
        rule_scores_df.toArrow(), tree_scores_df.drop("fraud_probability").toArrow()
    )
    assert len(set(values(tree_scores_df, "fraud_probability"))) > 1


def test_streaming_pipeline_end_to_end(spark, run, stored, tmp_path):
    risky_payment = make_bronze_row(
        "risky", merchant_id="new", channel="phone", amount_usd=9000.0
    )
    deliver(
        tmp_path / "payments",
        [make_bronze_row(), make_bronze_row(), risky_payment],
        schemas.BRONZE,
    )
    deliver(tmp_path / "facts", [make_fact_row()], schemas.PAYMENT_FACT)
    deliver(tmp_path / "cases", [make_chargeback_row("c1", "t1")], schemas.CHARGEBACK)
    run("publish --source {t}/payments --stream {t}/stream")
    deliver(
        tmp_path / "stream", [make_raw_record(0, "not JSON")], schemas.STREAM_RECORD
    )
    run("seed-merchant-profiles --source {merchant_feed} --table {t}/profiles")

    expected_row_counts = {
        "stream-dedup --stream {t}/stream": 2,
        "stream-velocity --stream {t}/stream": 2,
        "stream-order --stream {t}/stream": 3,
        "stream-alerts --stream {t}/stream --profiles {t}/profiles --threshold 0.1": 2,
        "stream-match-chargebacks --payments {t}/facts --chargebacks {t}/cases": 1,
    }
    for job_index, (command, expected_count) in enumerate(expected_row_counts.items()):
        run(
            f"{command} --output {tmp_path}/output-{job_index} --checkpoint {tmp_path}/checkpoint-{job_index}"
        )
        assert stored(f"output-{job_index}").count() == expected_count

    run(
        "stream-score --stream {t}/stream --profiles {t}/profiles --decisions {t}/decisions "
        "--queue {t}/queue --checkpoint {t}/scoring"
    )
    run(
        "stream-load-alerts --stream {t}/stream --profiles {t}/profiles --warehouse {t}/warehouse "
        "--checkpoint {t}/alerting --threshold 0.1"
    )
    assert values(stored("warehouse/fct_fraud_alerts"), "transaction_id") == [
        "risky",
        "t1",
    ]
    run("expire-decisions --decisions {t}/decisions")
    run("drain-dead-letters --queue {t}/queue --lake {t}/lake")
    assert values(stored("lake/bronze/transactions_failed"), "reason") == ["bad_json"]
    assert values(stored("decisions"), "transaction_id") == ["risky", "t1"]

    run(
        "stream-land --stream {t}/stream --lake {t}/lake --checkpoint {t}/landing --catch-up"
    )
    run("compact --table {t}/lake/bronze/transactions --quiet-minutes 0")
    run("evolve-schema --lake {t}/lake")
    run("evolve-schema --lake {t}/lake --admit ingestion_ts:string")
    assert all(values(stored("lake/bronze/transactions_versioned"), "ingestion_ts"))
    run("conform --lake {t}/lake")
    run(
        "bronze-to-silver --source {t}/lake/bronze/transactions_conformed --output {t}/silver "
        "--quarantine {t}/quarantine"
    )
    assert values(stored("silver"), "transaction_id") == ["risky", "t1"]

    run(
        "replay --lake {t}/lake --output {t}/again --first-day 2024-01-01 --last-day 9999-12-31"
    )
    replayed_df, published_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("again", "stream")
    )
    assert_same_rows(replayed_df.toArrow(), published_df.toArrow())
