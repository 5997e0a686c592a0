"""Tests for plain Parquet tables, write failure recovery and the shared scratch directory."""

from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import col, raise_error, upper, when

from tests.support import (
    SimulatedFailure,
    collect_by_key,
    get_file_mtimes,
    frame,
    stop_after_first,
    stop_before_publishing,
    values,
)
from tillwatch.operators.merge import upsert
from tillwatch.sources import scratch
from tillwatch.sources.files import Folder, Journal
from tillwatch.sources.schemas import DATE, STRING, schema_of
from tillwatch.sources.table import ConcurrentWriteError, MicroBatchId, Table

ROW = schema_of(key=STRING, day=DATE)
MONDAY = date(2024, 8, 12)
TUESDAY = date(2024, 8, 13)


def rows(spark, **day_by_key):
    return frame(
        spark, [{"key": key, "day": day} for key, day in day_by_key.items()], ROW
    )


def content(table):
    """Return the table as a key-to-day dict; if non-empty, assert a plain Parquet read matches."""
    actual = collect_by_key(table.read(), "key", "day")
    assert (
        not actual
        or collect_by_key(table.spark.read.parquet(table.path), "key", "day") == actual
    )
    return actual


@pytest.fixture
def table(spark, tmp_path):
    seeded_table = Table(spark, f"{tmp_path}/table", ROW, partition_by=["day"])
    seeded_table.overwrite(rows(spark, a=MONDAY, b=TUESDAY))
    return seeded_table


def test_existing_table_opens_by_path(spark, table):
    assert content(Table(spark, table.path)) == {"a": MONDAY, "b": TUESDAY}
    with pytest.raises(ValueError, match="partitioned by"):
        Table(spark, table.path, partition_by=["key"])


def test_reading_missing_table_requires_explicit_schema(spark, tmp_path):
    assert content(Table(spark, f"{tmp_path}/new", ROW)) == {}
    with pytest.raises(FileNotFoundError):
        Table(spark, f"{tmp_path}/new").read()


def test_overwrite_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        Table(spark, str(tmp_path), ROW).overwrite(rows(spark, a=MONDAY))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_overwrite_partitions_leaves_other_partitions_unchanged(spark, table):
    before = table.stamps()
    replacement_df = rows(spark, c=TUESDAY, d=None)
    assert table.overwrite_partitions(replacement_df) == 2
    assert content(table) == {"a": MONDAY, "c": TUESDAY, "d": None}
    assert table.changed_partitions(since=before) == table.partitions_of(replacement_df)
    table.overwrite_partitions(rows(spark), including={f"day={TUESDAY}"})
    assert content(table) == {"a": MONDAY, "d": None}


def test_overwrite_removes_old_and_staged_files(spark, table, tmp_path):
    table.overwrite(rows(spark, c=MONDAY))
    assert content(table) == {"c": MONDAY}
    assert len(list(tmp_path.rglob("*.parquet"))) == 1


def test_failed_write_leaves_table_unchanged(spark, table):
    with stop_before_publishing("table"), pytest.raises(SimulatedFailure):
        table.overwrite(rows(spark, c=MONDAY))
    failing_expr = when(col("key") == "d", raise_error("lost")).otherwise(col("key"))
    with pytest.raises(Exception, match="lost"):
        table.overwrite_partitions(
            rows(spark, c=MONDAY, d=TUESDAY).withColumn("key", failing_expr)
        )
    assert content(table) == {"a": MONDAY, "b": TUESDAY}


@pytest.mark.parametrize(
    "step", [(Folder, "create_json"), (Table, "_replace"), (Folder, "move")]
)
def test_rewrite_interrupted_after_commit_is_fully_visible_and_recovered(
    spark, table, step
):
    with stop_after_first(*step), pytest.raises(SimulatedFailure):
        table.rewrite(
            {f"day={MONDAY}"},
            lambda existing_df: rows(spark, c=MONDAY, d=TUESDAY, e=None),
        )
    reopened = Table(spark, table.path)
    assert values(reopened.read(), "key") == ["b", "c", "d", "e"]
    for day in (TUESDAY, MONDAY):
        reopened.append(reopened.read({f"day={day}"}).withColumn("key", upper("key")))
    assert sorted(content(reopened)) == ["B", "C", "D", "b", "c", "d", "e"]


def test_micro_batch_append_is_idempotent_per_source(spark, table):
    batch_df = rows(spark, c=MONDAY, d=TUESDAY)
    with stop_after_first(Folder, "move"), pytest.raises(SimulatedFailure):
        table.append(batch_df, MicroBatchId("one", 0))
    for batch_id in (
        MicroBatchId("one", 0),
        MicroBatchId("one", 0),
        MicroBatchId("other", 0),
    ):
        table.append(batch_df, batch_id)
    assert values(spark.read.parquet(table.path), "key") == [
        "a",
        "b",
        "c",
        "c",
        "d",
        "d",
    ]


def test_streaming_appends_do_not_accumulate_metadata_files(spark, table, tmp_path):
    metadata_file_counts = []
    for batch_number in range(3):
        table.append(rows(spark, c=MONDAY), MicroBatchId("stream", batch_number))
        metadata_file_counts.append(
            len(get_file_mtimes(tmp_path)) - len(get_file_mtimes(table.path))
        )
    assert len(set(metadata_file_counts)) == 1


def test_rewrite_fails_on_concurrent_append_to_same_partition(spark, table):
    def append_then_transform(existing_df):
        Table(spark, table.path).append(rows(spark, late=MONDAY))
        return existing_df.withColumn("key", upper("key"))

    with pytest.raises(ConcurrentWriteError):
        table.rewrite(None, append_then_transform)
    table.rewrite({f"day={TUESDAY}"}, append_then_transform)
    assert values(table.read(), "key") == ["B", "a", "late", "late"]


def test_upsert_moves_row_and_rewrites_only_its_old_partition(spark, table):
    tuesday_mtimes = get_file_mtimes(f"{table.path}/day={TUESDAY}")
    upsert(table, rows(spark, a=TUESDAY, c=TUESDAY), ["key"])
    assert content(table) == dict.fromkeys("abc", TUESDAY)
    assert tuesday_mtimes.items() < get_file_mtimes(table.path).items()


def test_journal_finds_latest_entry_and_rejects_duplicate_numbers(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    for number in range(20):
        assert (
            journal.last_number()
            == Journal(spark, str(tmp_path)).last_number()
            == number
        )
        journal.write(number + 1, {"entry": number})
    with pytest.raises(FileExistsError):
        journal.write(20, {})
    assert journal.read(20) == {"entry": 19}


def test_materialized_writes_to_shared_directory_and_cleans_up_on_exit(spark):
    with scratch.materialized(spark, rows(spark, a=MONDAY)) as materialized_df:
        files = [
            Path(uri.removeprefix("file://")) for uri in materialized_df.inputFiles()
        ]
        root = Path(scratch.shared_root(spark).removeprefix("file:"))
        assert files and all(
            path.exists() and path.is_relative_to(root) for path in files
        )
    assert not any(path.exists() for path in files)


def test_cluster_requires_shared_checkpoint_directory():
    cluster_session = mock.Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    cluster_session.conf = {"spark.checkpoint.dir": "hdfs:///shared/"}
    assert scratch.new_workspace(cluster_session, "rows").startswith(
        "hdfs:///shared/tillwatch/"
    )
    cluster_session.conf = {}
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_root(cluster_session)
