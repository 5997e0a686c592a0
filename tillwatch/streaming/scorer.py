"""Streaming scoring jobs that produce decisions, alerts and model predictions."""

import logging
import time
from collections.abc import Callable
from datetime import timedelta
from decimal import Decimal
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    lit,
    sha2,
    substring,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillwatch import policy
from tillwatch.functions.risk import decision
from tillwatch.operators.joins import lookup
from tillwatch.operators.projection import with_columns_no_pushdown
from tillwatch.scoring.decisions import DecisionStore
from tillwatch.scoring.features import with_lookups
from tillwatch.scoring.models import FraudModel, ModelStore
from tillwatch.scoring.profiles import with_profile
from tillwatch.scoring.rules import Scorer, by_rules, score_and_decide
from tillwatch.session import run_concurrently
from tillwatch.sources import schemas
from tillwatch.sources.files import Folder
from tillwatch.sources.scratch import cached
from tillwatch.sources.table import MicroBatchId, Table
from tillwatch.streaming import dead_letters
from tillwatch.streaming.batches import append_stream, start_foreach_batch
from tillwatch.streaming.dedup import deduplicate_events, decode_unique_payments
from tillwatch.streaming.points import MetricPointStore
from tillwatch.streaming.records import decode, is_identified, is_ok
from tillwatch.streaming.velocity import start_velocity_stream

log = logging.getLogger(__name__)

# Retry because a merchant sync may replace the profile files while a batch is reading them.
_MAX_ATTEMPTS = 3

_MODEL_VERSION_FILE = "model-version.json"


class BatchCounts(NamedTuple):
    """Counts of processed and failed records in one micro-batch."""

    batch: int
    processed: int
    errors: int


def start_scoring(
    records: DataFrame,
    profiles: Table,
    decisions: DecisionStore,
    dead_letter_path: str,
    checkpoint: str,
    every: str | None = None,
    scorer: Scorer = by_rules,
    report: Callable[[BatchCounts], object] = log.info,
    points: MetricPointStore | None = None,
) -> StreamingQuery:
    """Upsert one decision per payment and send invalid records to the dead-letter queue.

    Profiles are reloaded for each batch, so a merchant sync takes effect without a restart.
    Batch metrics (records, errors, lag, dead letters and duration) are written to ``points``.
    """
    spark = records.sparkSession
    dead_letter_queue = dead_letters.get_queue_table(spark, dead_letter_path)
    ttl_seconds = int(timedelta(days=policy.DECISION_TTL_DAYS).total_seconds())
    timestamp_columns = {
        "scored_at": col("arrival_ts"),
        "expires_at": unix_seconds("arrival_ts") + ttl_seconds,
    }

    def upsert_decisions(batch: DataFrame, batch_id: MicroBatchId) -> None:
        events_with_id = batch.filter(col("transaction_id") != "")
        for attempts_left in reversed(range(_MAX_ATTEMPTS)):
            try:
                decisions.upsert(
                    score_and_decide(
                        events_with_id, profiles.read(), scorer
                    ).withColumns(timestamp_columns),
                    batch_id,
                )
                return
            except (Py4JJavaError, PySparkException):
                if not attempts_left:
                    raise
                log.exception("Batch %d failed and is tried again", batch_id.position)

    def write_dead_letters(batch: DataFrame, batch_id: MicroBatchId) -> BatchCounts:
        processed_count, error_count = batch.agg(
            count_if(is_ok()), count_if(~is_ok())
        ).first()
        if error_count:
            dead_letter_queue.append(
                dead_letters.get_rejected_records(batch).hint("rebalance"), batch_id
            )
        return BatchCounts(batch_id.position, processed_count, error_count)

    def write_batch(batch: DataFrame, batch_id: MicroBatchId) -> None:
        start_time = time.monotonic()
        with cached(batch):
            _, counts = run_concurrently(
                spark,
                partial(upsert_decisions, batch, batch_id),
                partial(write_dead_letters, batch, batch_id),
            )
            if points:
                points.report_batch(
                    batch, 1000 * (time.monotonic() - start_time), batch_id
                )
        report(counts)

    # Only dead letters need the raw payload, so null it for valid records to avoid caching it.
    events = decode(records).withColumn(
        "payload_b64", when(~is_ok(), col("payload_b64"))
    )
    return start_foreach_batch(events, write_batch, checkpoint, every)


def generate_fraud_alerts(
    records: DataFrame,
    profiles: DataFrame,
    threshold: Decimal = policy.ALERT_THRESHOLD,
    scorer: Scorer = by_rules,
) -> DataFrame:
    """Return one unreviewed alert per payment, from its first record scored above the threshold."""
    threshold_col = lit(threshold).cast(schemas.SCORE)
    scored = score_and_decide(decode(records).filter(is_identified()), profiles, scorer)
    above_threshold = (
        with_columns_no_pushdown(scored, score=col("fraud_score"))
        .filter(col("score") > threshold_col)
        .select(
            "transaction_id", "sequence_number", "merchant_id", "arrival_ts", "score"
        )
    )
    # Derive the alert ID from the transaction ID and threshold so that alert loads are idempotent.
    digest = sha2(concat_ws("|", threshold_col.cast("string"), "transaction_id"), 256)
    review_columns = ("analyst_action", "review_ts", "resolution")
    return deduplicate_events(above_threshold).select(
        substring(digest, 1, 32).alias("alert_id"),
        "transaction_id",
        "merchant_id",
        col("arrival_ts").alias("alert_ts"),
        col("score").alias("fraud_score"),
        threshold_col.alias("alert_threshold"),
        *(
            lit(None).cast(schemas.ALERT[name].dataType).alias(name)
            for name in review_columns
        ),
        col("arrival_ts").alias("ingestion_ts"),
    )


def start_alerting(
    records: DataFrame,
    profiles: DataFrame,
    output_path: str,
    checkpoint: str,
    every: str | None = None,
    threshold: Decimal = policy.ALERT_THRESHOLD,
    scorer: Scorer = by_rules,
) -> StreamingQuery:
    """Append alerts to a table as they are raised. The warehouse can load it as an alert feed."""
    alerts = generate_fraud_alerts(records, profiles, threshold, scorer)
    return append_stream(alerts, output_path, checkpoint, every)


def start_model_scoring(
    records: DataFrame,
    profiles: DataFrame,
    models: ModelStore,
    output_path: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append the stored model's prediction and decision for each valid record.

    The checkpoint pins the model version, so a restart after a promotion does not mix models.
    """
    model = load_pinned_model(models, Folder(records.sparkSession, checkpoint))
    scored = model.predict(
        with_profile(decode(records).filter(is_ok()), profiles)
    ).select(
        "sequence_number",
        "transaction_id",
        "fraud_probability",
        decision(col("fraud_probability")).alias("decision"),
    )
    return append_stream(scored, output_path, checkpoint, every)


def start_card_aware_scoring(
    records: DataFrame,
    profiles: DataFrame,
    card_bins: DataFrame,
    models: ModelStore,
    output_path: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Score each payment once with a model that can use card issuer and velocity features.

    Velocity counts are computed as of arrival. Payments missing a card token or timestamp are
    scored without them. The checkpoint pins the model version.
    """
    model = load_pinned_model(models, Folder(records.sparkSession, checkpoint))
    merchant_countries = profiles.select(
        "merchant_id", col("country").alias("country_code")
    )

    def score_batch(batch: DataFrame) -> DataFrame:
        enriched = with_lookups(
            lookup(batch, merchant_countries, ["merchant_id"]), profiles, card_bins
        )
        decision_col = decision(col("fraud_probability")).alias("decision")
        return model.predict(enriched).select(
            *batch.columns, "fraud_probability", decision_col
        )

    payments = decode_unique_payments(records)
    return start_velocity_stream(
        payments, output_path, checkpoint, every, annotate=score_batch
    )


def load_pinned_model(models: ModelStore, checkpoint_dir: Folder) -> FraudModel:
    """Load the stream's pinned model version, pinning the current version on the first run."""
    is_pinned = checkpoint_dir.has(_MODEL_VERSION_FILE)
    version = (
        checkpoint_dir.read_json(_MODEL_VERSION_FILE)
        if is_pinned
        else models.current_version()
    )
    model = models.load(version)
    if not is_pinned:
        checkpoint_dir.create_json(_MODEL_VERSION_FILE, version)
    return model
