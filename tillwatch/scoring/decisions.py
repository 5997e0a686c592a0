"""Storage for the latest scoring decision of each payment, with time-based expiry."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    timestamp_seconds,
    trunc,
    unix_seconds,
)

from tillwatch.functions.times import timestamp_literal, utc_date
from tillwatch.operators.dedup import first_per_key
from tillwatch.operators.joins import lookup
from tillwatch.sources.schemas import BIGINT, DATE, DECISION, schema_of
from tillwatch.sources.table import MicroBatchId, Table

_STORED_DECISION_SCHEMA = schema_of(DECISION, sequence_number=BIGINT, expiry_week=DATE)

# Imported records get the lowest sequence number, so any stream record supersedes them.
_MIN_SEQUENCE_NUMBER = -(2**63)

# The last second of the year 9999. Later expiry times are clamped to it for partitioning.
_MAX_EPOCH_SECOND = 253_402_300_799


class DecisionStore:
    """Decisions keyed by ``transaction_id``, where the highest sequence number takes precedence.

    Upserts are append-only, so their cost scales with the batch size rather than the store size.
    Reads deduplicate to the latest record per key, and expiry drops superseded records from the
    partitions it rewrites.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(
            spark, path, _STORED_DECISION_SCHEMA, partition_by=["expiry_week"]
        )

    def read(self) -> DataFrame:
        """Return the latest row per ``transaction_id``. Filters on the id are pushed down."""
        return _latest_per_transaction(self.table.read()).select(DECISION.names)

    def import_items(self, decisions: DataFrame) -> None:
        """Import decisions from a previous store."""
        self._append(decisions.withColumn("sequence_number", lit(_MIN_SEQUENCE_NUMBER)))

    def upsert(
        self, decisions: DataFrame, batch_id: MicroBatchId | None = None
    ) -> None:
        """Upsert decisions. Each row must carry the ``sequence_number`` of its source record."""
        self._append(_latest_per_transaction(decisions), batch_id)

    def expire(self, now: datetime) -> None:
        """Delete decisions that expire by ``now``, rewriting only the affected partitions."""
        decisions = self.table.read()
        expired = (
            decisions.filter(col("expires_at") <= unix_seconds(timestamp_literal(now)))
            .groupBy("transaction_id")
            .agg(F.max("sequence_number").alias("expired_through"))
        )
        # Also delete older versions of an expired record, or they would reappear on read.
        should_delete = coalesce(
            col("sequence_number") <= col("expired_through"), lit(False)
        )

        def drop_expired(stored: DataFrame) -> DataFrame:
            retained = lookup(stored, expired, ["transaction_id"]).filter(
                ~should_delete
            )
            return _latest_per_transaction(retained).select(
                _STORED_DECISION_SCHEMA.names
            )

        partitions = self.table.partitions_of(
            lookup(decisions, expired, ["transaction_id"]).filter(should_delete)
        )
        self.table.rewrite(partitions, drop_expired)

    def _append(
        self, decisions: DataFrame, batch_id: MicroBatchId | None = None
    ) -> None:
        expiry = least(greatest("expires_at", lit(0)), lit(_MAX_EPOCH_SECOND))
        week = trunc(utc_date(timestamp_seconds(expiry)), "week")
        self.table.append(
            decisions.withColumn("expiry_week", week).select(
                _STORED_DECISION_SCHEMA.names
            ),
            batch_id,
        )


def _latest_per_transaction(decisions: DataFrame) -> DataFrame:
    return first_per_key(decisions, ["transaction_id"], [desc("sequence_number")])
