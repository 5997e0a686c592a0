"""Commands for the streaming pipeline.

A ``stream_`` command uses ``every`` as its trigger interval, such as "2 seconds"; without one it
processes the available data and stops. Only ``stream_score`` picks up profile updates; the others
use a snapshot.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillwatch import policy
from tillwatch.lake import bronze
from tillwatch.lake.layout import LakePaths
from tillwatch.lake.silver import read_silver
from tillwatch.scoring.decisions import DecisionStore
from tillwatch.scoring.models import ModelStore
from tillwatch.scoring.profiles import PROFILE_SCHEMA, profile_table
from tillwatch.scoring.rules import by_rules
from tillwatch.sources import schemas
from tillwatch.sources.readers import read_files, stream_files
from tillwatch.sources.scratch import materialize
from tillwatch.streaming import (
    alarms,
    alert_facts,
    card_history,
    dead_letters,
    dedup,
    landing,
    monitoring,
    ordering,
    records,
    scorer,
    velocity,
)
from tillwatch.streaming.chargebacks import start_matching
from tillwatch.streaming.points import MetricPointStore
from tillwatch.warehouse.catalog import Warehouse


def publish(
    spark: SparkSession,
    source: str,
    stream: str,
    shards: int = records.DEFAULT_SHARD_COUNT,
):
    """Replay stored payments into a stream directory as if they were current events."""
    return records.publish(bronze.read_bronze(spark, source), stream, shards=shards)


def replay(
    spark: SparkSession, lake: str, output: str, first_day: date, last_day: date
):
    """Replay records landed in a date range to a new stream directory, in their original form."""
    landing.replay(spark, LakePaths(lake).bronze, first_day, last_day).write.parquet(
        output
    )


def stream_land(
    spark: SparkSession, stream: str, lake: str, checkpoint: str, catch_up: bool = False
):
    """Land the raw stream in bronze every five minutes, or process the available data and stop."""
    trigger_interval = None if catch_up else landing.FLUSH_INTERVAL
    return landing.start_landing(
        _read_record_stream(spark, stream),
        LakePaths(lake).bronze,
        checkpoint,
        trigger_interval,
    )


def stream_conform(
    spark: SparkSession,
    stream: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
):
    """Write the stream as typed bronze files, the source for the intraday and nightly runs."""
    return bronze.start_conforming(
        _read_record_stream(spark, stream), output, checkpoint, every
    )


def stream_score(
    spark: SparkSession,
    stream: str,
    profiles: str,
    decisions: str,
    queue: str,
    checkpoint: str,
    every: str | None = None,
    models: str | None = None,
    points: str | None = None,
):
    """Score live payments with the rules or a stored model, and dead-letter invalid records."""
    stores = profile_table(spark, profiles), DecisionStore(spark, decisions)
    score_fn = ModelStore(spark, models).load().score if models else by_rules
    inputs = (
        _read_record_stream(spark, stream),
        *stores,
        queue,
        checkpoint,
        every,
        score_fn,
    )
    return scorer.start_scoring(
        *inputs, points=MetricPointStore(spark, points) if points else None
    )


def stream_score_with_history(
    spark: SparkSession,
    stream: str,
    profiles: str,
    warehouse: str,
    models: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
    lake: str | None = None,
    queue: str | None = None,
):
    """Score each live payment with a stored model that uses the card's recent payment history.

    With a lake and a queue, card history is seeded from silver and invalid records are sent to the
    dead-letter queue.
    """
    if bool(lake) != bool(queue):
        raise SystemExit("give --lake and --queue together")
    lookups = read_files(spark, profiles, PROFILE_SCHEMA), Warehouse(
        spark, warehouse
    ).read("dim_card_bins")
    stream_df = _read_record_stream(spark, stream)
    inputs = (*map(materialize, lookups), ModelStore(spark, models))
    if not lake:
        return scorer.start_card_aware_scoring(
            stream_df, *inputs, output, checkpoint, every
        )
    inputs = read_silver(spark, LakePaths(lake).silver), *inputs, queue
    return card_history.start_history_scoring(
        stream_df, *inputs, output, checkpoint, every
    )


def drain_dead_letters(
    spark: SparkSession, queue: str, lake: str, points: str | None = None
):
    """Move new records from the dead-letter queue to the lake's failed transactions."""
    metric_store = MetricPointStore(spark, points) if points else None
    return dead_letters.drain_queue(
        spark, queue, LakePaths(lake).failed_transactions, metric_store
    )


def stream_alerts(
    spark: SparkSession,
    stream: str,
    profiles: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
    threshold: Decimal = policy.ALERT_THRESHOLD,
):
    """Raise one alert for each live payment that scores above the threshold."""
    inputs = _read_record_stream(spark, stream), materialize(
        read_files(spark, profiles, PROFILE_SCHEMA)
    )
    return scorer.start_alerting(*inputs, output, checkpoint, every, threshold)


def stream_load_alerts(
    spark: SparkSession,
    stream: str,
    profiles: str,
    warehouse: str,
    checkpoint: str,
    every: str | None = None,
    threshold: Decimal = policy.ALERT_THRESHOLD,
):
    """Load live alerts into the warehouse's alert fact table as they are raised."""
    profiles_df = materialize(read_files(spark, profiles, PROFILE_SCHEMA))
    inputs = (
        _read_record_stream(spark, stream),
        profiles_df,
        Warehouse(spark, warehouse),
    )
    return alert_facts.start_alert_loading(*inputs, checkpoint, every, threshold)


def stream_dedup(
    spark: SparkSession,
    stream: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
):
    """Deduplicate live payments, regardless of how late a duplicate arrives."""
    return dedup.start_deduplication(
        _read_record_stream(spark, stream), output, checkpoint, every
    )


def stream_velocity(
    spark: SparkSession,
    stream: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
):
    """Enrich each live payment with its card's recent payment counts."""
    return velocity.start_velocity(
        _read_record_stream(spark, stream), output, checkpoint, every
    )


def stream_order(
    spark: SparkSession,
    stream: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
):
    """Assign per-merchant sequence numbers and flag out-of-order records."""
    return ordering.start_numbering(
        _read_record_stream(spark, stream), output, checkpoint, every
    )


def stream_match_chargebacks(
    spark: SparkSession,
    payments: str,
    chargebacks: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
):
    """Match chargebacks to payments as new files arrive in either source."""
    payments_df = stream_files(spark, payments, schemas.PAYMENT_FACT)
    chargebacks_df = stream_files(spark, chargebacks, schemas.CHARGEBACK)
    return start_matching(payments_df, chargebacks_df, output, checkpoint, every)


def stream_scorer_metrics(
    spark: SparkSession,
    stream: str,
    profiles: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
):
    """Aggregate the scorer's throughput, errors, decisions and lag over five-minute windows."""
    inputs = _read_record_stream(spark, stream), materialize(
        read_files(spark, profiles, PROFILE_SCHEMA)
    )
    return monitoring.start_scorer_metrics(*inputs, output, checkpoint, every)


def stream_metrics(
    spark: SparkSession,
    points: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
):
    """Aggregate metric points into five-minute sums, maxima and percentiles."""
    points_df = stream_files(spark, points, schemas.METRIC_POINT)
    return monitoring.start_metric_windows(points_df, output, checkpoint, every)


def check_alarms(
    spark: SparkSession, points: str, lake: str | None = None
) -> DataFrame:
    """Show the alarms triggered by the metric points, most recent first.

    If a lake is given, the alarms are also written to it.
    """
    points_df = read_files(spark, points, schemas.METRIC_POINT)
    if lake:
        alarms_df = alarms.store_alarms(points_df, LakePaths(lake).alarms).read()
    else:
        alarms_df = alarms.alarms(points_df)
    return alarms_df.orderBy("raised_at", ascending=False)


def _read_record_stream(spark: SparkSession, stream_path: str) -> DataFrame:
    return stream_files(spark, stream_path, schemas.STREAM_RECORD)
