"""Entry points that run the streaming jobs on a data directory until all input is processed."""

from collections.abc import Callable
from datetime import UTC, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit
from pyspark.sql.streaming import StreamingQuery

from tillwatch import policy
from tillwatch.dataset import Dataset
from tillwatch.functions.payloads import with_decoded_text
from tillwatch.lake.layout import LakePaths
from tillwatch.operators.joins import lookup
from tillwatch.scoring.decisions import DecisionStore
from tillwatch.scoring.models import (
    ModelStore,
    train_card_aware_model,
    train_live_model,
)
from tillwatch.scoring.profiles import profile_table
from tillwatch.session import run_concurrently
from tillwatch.sources import schemas
from tillwatch.sources.readers import read_files
from tillwatch.sources.scratch import new_workspace, working_copies
from tillwatch.sources.table import Table
from tillwatch.streaming import (
    alarms,
    alert_facts,
    capacity,
    card_history,
    chargebacks,
    dead_letters,
    dedup,
    landing,
    monitoring,
    ordering,
    records,
    scorer,
    velocity,
)
from tillwatch.streaming.points import MetricPointStore
from tillwatch.warehouse.catalog import Warehouse
from tillwatch.warehouse.facts import load_alerts


def publish_transactions(
    spark: SparkSession,
    data_dir: str,
    publish_time: datetime = datetime(2024, 10, 11, tzinfo=UTC),
) -> DataFrame:
    """Replay bronze into a stream directory and return the records as a consumer reads them."""
    stream_path = new_workspace(spark, "stream")
    records.publish(Dataset(spark, data_dir).bronze, stream_path, publish_time)
    payload_schema = "transaction_id string, transaction_ts string, amount_usd double, channel string"
    return (
        with_decoded_text(
            read_files(spark, stream_path, schemas.STREAM_RECORD), "payload_b64"
        )
        .withColumn("sent", from_json("text", payload_schema))
        .select("partition_key", "sent.*", col("text").alias("payload"))
    )


def stream_decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each record into a typed event, or return it with the reason it cannot be scored."""
    root = new_workspace(spark, "stream")
    stream = Dataset(spark, data_dir).stream()
    records.start_decoding(
        stream, f"{root}/output", f"{root}/checkpoint"
    ).awaitTermination()
    return read_files(spark, f"{root}/output", records.DECODED_SCHEMA)


def stream_land_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the stream in bronze and return each record with its lane and partition columns."""
    landed = landing.read_landed_records(
        spark, _land_stream(Dataset(spark, data_dir).stream())
    )
    return landed.select(
        "sequence_number", "lane", *landing.HOUR_PARTITION_COLUMNS, "payload"
    )


def bronze_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the stream in bronze, then rebuild the stream records from the landed data."""
    return landing.replay(spark, _land_stream(Dataset(spark, data_dir).stream()))


def stream_score_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stream into the decision store and return the store's contents."""
    root = new_workspace(spark, "stream")
    dataset = Dataset(spark, data_dir)
    profiles = profile_table(spark, f"{root}/profiles")
    store = DecisionStore(spark, f"{root}/decisions")
    run_concurrently(
        spark,
        lambda: profiles.overwrite(dataset.profiles),
        lambda: store.import_items(dataset.read("fraud_decisions")),
    )
    paths = f"{root}/dead-letters", f"{root}/checkpoint"
    scorer.start_scoring(dataset.stream(), profiles, store, *paths).awaitTermination()
    return store.read()


def dead_letter_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue and drain invalid records, and return them with the queue depth at drain time."""
    root = new_workspace(spark, "lake")
    stream = Dataset(spark, data_dir).stream()
    queue_path = f"{root}/dead-letters"
    failed_path = LakePaths(root).failed_transactions
    dead_letters.start_dead_letter_stream(
        stream, queue_path, f"{root}/checkpoint"
    ).awaitTermination()
    dead_letters.drain_queue(spark, queue_path, failed_path)
    failed = dead_letters.get_failed_table(spark, failed_path).read()
    return dead_letters.with_queue_depth(failed.drop("shard_id", "drain_date"))


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream and return the first delivery of each payment."""
    return _run_to_completion(
        dedup.start_deduplication, Dataset(spark, data_dir).stream()
    )


def stream_fraud_alerts(
    spark: SparkSession, data_dir: str, threshold: Decimal = policy.ALERT_THRESHOLD
) -> DataFrame:
    """Return one alert for each live payment that scores above the threshold."""
    dataset = Dataset(spark, data_dir)
    alerts = _run_to_completion(
        scorer.start_alerting, dataset.stream(), dataset.profiles, threshold=threshold
    )
    return alerts.drop("ingestion_ts")


def live_alerts_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the alert feed, then the alerts raised by the stream, and return the fact table."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, new_workspace(spark, "warehouse"))
    stream_alerts, _ = run_concurrently(
        spark,
        lambda: _run_to_completion(
            scorer.start_alerting, dataset.stream(), dataset.profiles
        ),
        lambda: load_alerts(warehouse, dataset.read("alert_feed")),
    )
    load_alerts(warehouse, stream_alerts.select(schemas.ALERT.names))
    return warehouse.read("fct_fraud_alerts").select(schemas.ALERT.names)


def stream_alerts_to_warehouse(
    spark: SparkSession,
    data_dir: str,
    load_time: datetime = datetime(2024, 10, 11, tzinfo=UTC),
) -> DataFrame:
    """Stream live alerts into the alert fact table and return all alerts with their source."""
    root = new_workspace(spark, "stream")
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, f"{root}/warehouse")
    feed = dataset.read("alert_feed")
    load_alerts(warehouse, feed)
    alert_facts.start_alert_loading(
        dataset.stream(),
        dataset.profiles,
        warehouse,
        f"{root}/checkpoint",
        load_time=load_time,
    ).awaitTermination()
    feed_ids = feed.select("alert_id").distinct().withColumn("source", lit("feed"))
    stored_alerts = warehouse.read("fct_fraud_alerts").select(schemas.ALERT.names)
    return lookup(stored_alerts, feed_ids, ["alert_id"]).fillna("stream", ["source"])


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and store a model on the warehouse's history, then score the stream with it."""
    dataset = Dataset(spark, data_dir)
    models = ModelStore(spark, new_workspace(spark, "models"))
    train_live_model(dataset.payments, dataset.profiles, models)
    return _run_to_completion(
        scorer.start_model_scoring, dataset.stream(), dataset.profiles, models
    )


def stream_card_aware_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees with card features, then score the stream using live card velocity."""
    dataset = Dataset(spark, data_dir)
    models = ModelStore(spark, new_workspace(spark, "models"))
    with working_copies(spark) as materialize:
        shared_args = (
            materialize(dataset.profiles),
            materialize(dataset.card_bins),
            models,
        )
        train_card_aware_model(dataset.payments, *shared_args)
        scored = _run_to_completion(
            scorer.start_card_aware_scoring, dataset.stream(), *shared_args
        )
    return scored.drop("transaction_date")


def stream_score_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees, then score the stream using card history from the lake and stream."""
    root = new_workspace(spark, "scoring")
    dataset = Dataset(spark, data_dir)
    with working_copies(spark) as materialize:
        shared_args = (
            materialize(dataset.profiles),
            materialize(dataset.card_bins),
            ModelStore(spark, f"{root}/models"),
        )
        train_card_aware_model(dataset.payments, *shared_args)
        inputs = (
            dataset.stream(),
            dataset.sifted_silver(),
            *shared_args,
            f"{root}/dead-letters",
        )
        scored = _run_to_completion(card_history.start_history_scoring, *inputs)
    return scored.select(
        "transaction_id",
        "sequence_number",
        *policy.VELOCITY_HOURS,
        "fraud_probability",
        "decision",
    )


def scorer_health_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stream, store its alarms and return error, queue depth and lag states per window."""
    points = _collect_scorer_points(Dataset(spark, data_dir))
    alarms.store_alarms(points, new_workspace(spark, "alarms"))
    is_health_metric = col("metric_name").isin(
        "errors", "dead_letter_depth", "iterator_age_ms"
    )
    return alarms.compute_alarm_states(points.filter(is_health_metric)).drop(
        "deployment"
    )


def scorer_alarms(
    spark: SparkSession, data_dir: str, tolerated_errors: int = 0
) -> DataFrame:
    """Score the stream and raise alarms for periods with more than ``tolerated_errors`` errors."""
    points = _collect_scorer_points(Dataset(spark, data_dir))
    return alarms.alarms(
        points, {"errors": alarms.AlarmRule("sum", tolerated_errors, 1)}
    )


def stream_scorer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scorer throughput, errors, decisions and lag per shard and five-minute window."""
    dataset = Dataset(spark, data_dir)
    windows = _run_to_completion(
        monitoring.start_scorer_metrics, dataset.stream(), dataset.profiles
    )
    return windows.drop("window_date")


def stream_metric_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate metric points into five-minute sums, maxima and percentiles."""
    points = Dataset(spark, data_dir).stream("platform_metrics")
    return _run_to_completion(monitoring.start_metric_windows, points).drop(
        "window_date"
    )


def stream_shard_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shard's hourly traffic, write limit utilization and busiest merchant."""
    return capacity.compute_shard_load(Dataset(spark, data_dir).read("stream_records"))


def metric_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alarms from the seven monitoring rules, with the times they were raised and cleared."""
    return alarms.alarms(Dataset(spark, data_dir).read("platform_metrics"))


def stream_chargeback_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streamed chargebacks to streamed payments within the 45-day dispute window."""
    dataset = Dataset(spark, data_dir)
    streams = dataset.stream("fct_transactions"), dataset.stream("chargeback_feed")
    return _run_to_completion(chargebacks.start_matching, *streams).drop("month")


def stream_card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live payment with its card velocity counts as of scoring time."""
    with_counts = _run_to_completion(
        velocity.start_velocity, Dataset(spark, data_dir).stream()
    )
    return with_counts.drop("transaction_date")


def velocity_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between card velocity at scoring time and the same feature computed later."""
    return velocity.compute_feature_drift(
        Dataset(spark, data_dir).read("stream_records")
    )


def stream_merchant_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each merchant's records in stream order and flag out-of-order events."""
    return _run_to_completion(
        ordering.start_numbering, Dataset(spark, data_dir).stream()
    )


def _collect_scorer_points(dataset: Dataset) -> DataFrame:
    """Score all available stream records and return the metric points the scorer reported."""
    spark = dataset.spark
    root = new_workspace(dataset.spark, "stream")
    profiles = profile_table(spark, f"{root}/profiles")
    profiles.overwrite(dataset.profiles)
    store = DecisionStore(spark, f"{root}/decisions")
    points = MetricPointStore(spark, f"{root}/points")
    paths = f"{root}/dead-letters", f"{root}/checkpoint"
    scorer.start_scoring(
        dataset.stream(), profiles, store, *paths, points=points
    ).awaitTermination()
    return points.table.read()


def _land_stream(stream: DataFrame) -> str:
    """Land all available stream records in a new lake and return the bronze path."""
    root = new_workspace(stream.sparkSession, "lake")
    bronze_path = LakePaths(root).bronze
    landing.start_landing(
        stream, bronze_path, f"{root}/checkpoint", every=None
    ).awaitTermination()
    return bronze_path


def _run_to_completion(
    start_query: Callable[..., StreamingQuery], stream: DataFrame, *inputs, **options
) -> DataFrame:
    """Run a streaming job over all available input into a new table and return its contents."""
    root = new_workspace(stream.sparkSession, "stream")
    start_query(
        stream, *inputs, f"{root}/output", f"{root}/checkpoint", **options
    ).awaitTermination()
    return Table(stream.sparkSession, f"{root}/output").read()
