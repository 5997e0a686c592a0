"""Test gold tables, enrichment, compaction, schema drift and tokenization.

All card numbers, names and secrets are synthetic.
"""

import hmac
import json
import random
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from unittest import mock

import pytest
from pyspark.sql.functions import lit

from tests.support import (
    NOON,
    SimulatedFailure,
    assert_same_rows,
    make_bronze_row,
    collect_by_key,
    make_chargeback_row,
    collect_dicts,
    get_file_mtimes,
    frame,
    get_physical_plan,
    make_raw_record,
    make_stream_record,
    stop_before_publishing,
    make_sync_row,
    values,
)
from tillwatch.dataset import RUN_TIME
from tillwatch.lake import cleaning, compaction, enrichment, schema_drift, tokenization
from tillwatch.lake.silver import silver_table
from tillwatch.scoring.profiles import latest_profiles
from tillwatch.sources import schemas
from tillwatch.sources.table import Table

TOTAL_COLUMNS = ("chargeback_count", "chargeback_amount")


def make_silver_df(spark, *rows):
    return cleaning.clean(frame(spark, list(rows), schemas.BRONZE), RUN_TIME)


def make_bronze_row_on(transaction_id, month_day, **overrides):
    return make_bronze_row(
        transaction_id, transaction_ts=f"2024-{month_day}T12:00:00", **overrides
    )


class TestLateChargebacks:
    """Use three payments on one card; on 10 October, the first is one day past the dispute window."""

    @pytest.fixture(autouse=True)
    def enrich_before_any_chargeback(self, spark, lake):
        rows = (
            make_bronze_row_on("old", "08-25"),
            make_bronze_row_on("edge", "08-26"),
            make_bronze_row_on("calm", "09-20"),
        )
        self.silver = make_silver_df(spark, *rows).drop("delivered")
        merchant_sync_df = frame(
            spark, [make_sync_row(1, risk_tier="high")], schemas.MERCHANT_SYNC
        )
        self.profiles = latest_profiles(merchant_sync_df)
        chargebacks = [
            make_chargeback_row("c1", "old", date(2024, 9, 1)),
            make_chargeback_row("c2", "edge", date(2024, 10, 10)),
            make_chargeback_row("c3", "edge", date(2024, 8, 26), amount_usd=None),
            make_chargeback_row("too_late", "edge", date(2024, 10, 11)),
            make_chargeback_row("too_early", "calm", date(2024, 9, 19)),
        ]
        self.cases = frame(spark, chargebacks, schemas.CHARGEBACK)
        inputs = self.silver, self.profiles, self.cases.limit(0)
        self.table = enrichment.write_enriched(*inputs, lake.enriched)
        self.before = self.table.stamps()

    def test_reprocessing_skips_older_partitions_but_uses_them_for_card_velocity(self):
        inputs = self.silver, self.profiles, self.cases
        enrichment.reprocess_late_chargebacks(
            *inputs, self.table.path, date(2024, 10, 10)
        )
        actual = collect_by_key(
            self.table.read(),
            "transaction_id",
            *TOTAL_COLUMNS,
            "txn_count_24h",
            "risk_tier",
        )
        assert actual == {
            "old": (0, 0, 1, "high"),
            "edge": (2, Decimal("10.00"), 2, "high"),
            "calm": (0, 0, 1, "high"),
        }
        assert "transaction_date=2024-08-25" not in self.table.changed_partitions(
            since=self.before
        )

    def test_incremental_update_rewrites_only_affected_partitions_and_matches_full_run(
        self,
    ):
        rewritten_partitions = enrichment.apply_new_chargebacks(
            self.cases, self.table.path, NOON
        )
        assert rewritten_partitions == {
            "transaction_date=2024-08-25",
            "transaction_date=2024-08-26",
        }
        assert self.table.changed_partitions(since=self.before) == rewritten_partitions
        expected_df = enrichment.enrich(self.silver, self.profiles, self.cases)
        assert_same_rows(self.table.read().toArrow(), expected_df.toArrow())


class TestCompaction:
    ROW = schemas.schema_of(text=schemas.STRING, hour=schemas.INT)

    def scatter(self, spark, path, partition_by=("hour",)):
        """Create a table of many small files: about 100 KB in hour 0, much less in hours 1 and 2."""
        random_bytes = random.Random(4).randbytes
        rows = [
            {"text": random_bytes(100).hex(), "hour": max(n % 30 - 27, 0)}
            for n in range(540)
        ]
        table = Table(spark, f"{path}/table", self.ROW, partition_by).create()
        repartitioned_df = frame(spark, rows, self.ROW).repartition(8)
        repartitioned_df.write.parquet(table.path, "append", table.partition_by)
        return table

    def test_respects_target_file_size_and_is_idempotent(self, spark, tmp_path):
        table = self.scatter(spark, tmp_path)
        rows_before = table.read().toArrow()
        compaction.compact(table, target_bytes=35_000)
        assert_same_rows(table.read().toArrow(), rows_before)
        file_counts = Counter(path.parent.name for path in tmp_path.rglob("*.parquet"))
        assert file_counts == {"hour=0": 3, "hour=1": 1, "hour=2": 1}

        mtimes_before = get_file_mtimes(tmp_path)
        assert compaction.compact(table, target_bytes=35_000) == set()
        assert get_file_mtimes(tmp_path) == mtimes_before

    def test_skips_partitions_with_large_files_or_recent_writes(self, spark, tmp_path):
        table = self.scatter(spark, tmp_path)
        assert compaction.compact(table, quiet_for=timedelta(minutes=5)) == set()
        assert compaction.compact(table, target_bytes=10_000) == {"hour=1", "hour=2"}
        assert collect_by_key(
            compaction.get_partition_file_stats(table), "hour", "files"
        ) == {0: 8, 1: 1, 2: 1}

    def test_compacts_unpartitioned_table(self, spark, tmp_path):
        table = self.scatter(spark, tmp_path, partition_by=())
        rows_before = table.read().toArrow()
        compaction.compact(table)
        assert_same_rows(table.read().toArrow(), rows_before)
        assert len(table.read().inputFiles()) == 1

    def test_keeps_original_files_after_interruption_or_row_loss(self, spark, tmp_path):
        table = self.scatter(spark, tmp_path)
        stamps_before = table.stamps()
        read_staged_rows = table._draft_rows
        with stop_before_publishing(table.path), pytest.raises(SimulatedFailure):
            compaction.compact(table)
        row_loss_patch = mock.patch.object(
            table, "_draft_rows", lambda draft: read_staged_rows(draft).limit(539)
        )
        with row_loss_patch, pytest.raises(compaction.CompactionError):
            compaction.compact(table)
        assert table.stamps() == stamps_before


def test_every_removed_field_is_reported(spark, lake, caplog):
    fields = {f"field_{index}": 1 for index in range(31)}
    for record in (make_stream_record(1, **fields), make_stream_record(2)):
        records_df = frame(spark, [record], schemas.STREAM_RECORD)
        schema_drift.discover_schema(records_df, lake.bronze_schema)
    removed_fields_df = spark.read.parquet(f"{lake.bronze_schema}_removed_fields")
    assert values(removed_fields_df, "field_name") == sorted(fields)
    assert all(f"{name} is no longer sent" in caplog.text for name in fields)


def test_stored_schema_adds_new_fields_and_retains_removed_fields(spark, lake, caplog):
    def detect_drift(*records):
        records_df = frame(spark, list(records), schemas.STREAM_RECORD)
        return collect_by_key(
            schema_drift.discover_schema(records_df, lake.bronze_schema),
            "field_name",
            "drift",
        )

    first_report = detect_drift(make_stream_record(1, device_id="d1", amount_usd="5"))
    changed_fields = {
        name: drift for name, drift in first_report.items() if drift != "unchanged"
    }
    assert changed_fields == {"device_id": "added", "amount_usd": "retyped"}

    second_report = detect_drift(
        make_raw_record(2, json.dumps({"transaction_id": "t2", "basket": []}))
    )
    assert (second_report["basket"], second_report["channel"]) == ("added", "removed")
    stored_schema = collect_by_key(
        Table(spark, lake.bronze_schema).read(), "field_name", "json_type"
    )
    assert stored_schema == schema_drift.REGISTERED_TYPES | {
        "device_id": "string",
        "basket": "array",
    }
    assert "device_id is no longer sent" in caplog.text


class TestTokens:
    NUMBER, NAME = "9000111122223334", "Zoë Example"

    @pytest.fixture
    def payments(self, spark):
        card_numbers = {
            "plain": self.NUMBER,
            "grouped": "9000-1111 2222 3334",
            "masked": "9000****3334",
        }
        rows = [
            {
                "transaction_id": txn_id,
                "card_number": card_number,
                "cardholder_name": self.NAME,
            }
            for txn_id, card_number in card_numbers.items()
        ]
        return frame(
            spark, [*rows, {"transaction_id": "blank"}], schemas.GATEWAY_PAYMENT
        )

    @pytest.mark.parametrize(
        "secret", ["made-up", "made-up-and-longer-than-one-hash-block-" * 2]
    )
    def test_tokens_use_hmac_of_normalized_card_number(self, payments, secret):
        digest = hmac.new(
            secret.encode(), f"card:{self.NUMBER}".encode(), "sha256"
        ).hexdigest()
        token = f"tok_900011_{digest[:12]}"
        actual = collect_by_key(
            tokenization.tokenize(payments, secret), "transaction_id", "card_token"
        )
        assert actual == {
            "plain": token,
            "grouped": token,
            "masked": None,
            "blank": None,
        }

    def test_output_and_plan_do_not_leak_pii_or_secret(self, payments, tmp_path):
        tokenized_df = tokenization.write_tokenized(
            payments, str(tmp_path), "made-up"
        ).read()
        output_and_plan = str(collect_dicts(tokenized_df)) + get_physical_plan(
            tokenization.tokenize(payments, "made-up")
        )
        assert not any(
            text in output_and_plan for text in (self.NUMBER, self.NAME, "made-up")
        )
        assert (
            len(set(values(tokenized_df.dropna(subset="name_token"), "name_token")))
            == 1
        )

    def test_output_with_raw_card_number_is_not_published(
        self, spark, payments, tmp_path
    ):
        raw_card_df = tokenization.tokenize(payments, "made-up").withColumn(
            "card_token", lit(self.NUMBER)
        )
        tokenize_patch = mock.patch.object(
            tokenization, "tokenize", return_value=raw_card_df
        )
        with tokenize_patch, pytest.raises(tokenization.RawCardNumberError):
            tokenization.write_tokenized(payments, str(tmp_path), "made-up")
        assert not Table(spark, str(tmp_path)).exists()

    def test_raw_card_number_in_any_string_column_blocks_write(
        self, payments, tmp_path
    ):
        raw_card_df = payments.withColumn("merchant_id", lit(self.NUMBER))
        with pytest.raises(tokenization.RawCardNumberError):
            tokenization.write_tokenized(raw_card_df, f"{tmp_path}/tokens", "made-up")
        assert not get_file_mtimes(tmp_path)

    def test_batch_replay_is_idempotent_and_preserves_other_batches(
        self, spark, tmp_path
    ):
        first_batch = [{"transaction_id": "twice", "received_ts": NOON}] * 2
        second_batch = [
            {"transaction_id": "next", "received_ts": NOON + timedelta(days=1)}
        ]
        second_batch.append({"transaction_id": "straggler", "received_ts": NOON})
        for batch in (first_batch, second_batch, first_batch):
            batch_df = frame(spark, batch, schemas.GATEWAY_PAYMENT)
            tokenization.write_tokenized(batch_df, f"{tmp_path}/tokens", "made-up")
        stored_ids = values(spark.read.parquet(f"{tmp_path}/tokens"), "transaction_id")
        assert stored_ids == ["next", "straggler", "twice", "twice"]

    def test_rejects_empty_secret(self, payments):
        with pytest.raises(ValueError, match="secret"):
            tokenization.tokenize(payments, "")
