"""Point-in-time card velocity features and the drift between their online and offline values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.numbers import share
from tillwatch.functions.times import utc_date
from tillwatch.operators.calendar import expand_lookback_days
from tillwatch.operators.joins import lookup
from tillwatch.operators.running import ROWS_PER_TASK
from tillwatch.operators.sieve import prefilter_by_keys
from tillwatch.operators.velocity import with_point_in_time_counts, with_trailing_counts
from tillwatch.policy import VELOCITY_DAYS, VELOCITY_HOURS
from tillwatch.sources.readers import create_literal_df
from tillwatch.sources.schemas import BIGINT, DATE, schema_of
from tillwatch.sources.scratch import materialize, working_copies
from tillwatch.sources.table import MicroBatchId, Table, Transform
from tillwatch.streaming.batches import start_foreach_batch
from tillwatch.streaming.dedup import decode_unique_payments


def start_velocity(
    records: DataFrame,
    output_path: str,
    checkpoint: str,
    every: str | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> StreamingQuery:
    """Append deduplicated payments that have a card token and timestamp, with velocity counts."""
    return start_velocity_stream(
        _decode_card_payments(records), output_path, checkpoint, every, rows_per_task
    )


def start_velocity_stream(
    payments: DataFrame,
    output_path: str,
    checkpoint: str,
    every: str | None = None,
    rows_per_task: int = ROWS_PER_TASK,
    annotate: Transform = lambda df: df,
) -> StreamingQuery:
    """Add point-in-time velocity counts to unique payments, apply ``annotate`` and append them.

    The output is partitioned by transaction date and also serves as the card history. Each batch
    reads a one-week lookback for each of its dates, so payments can arrive arbitrarily late and
    no per-card state accumulates. Payments missing a card token or timestamp get null counts.
    """
    spark = payments.sparkSession
    count_fields = dict.fromkeys(VELOCITY_HOURS, BIGINT)
    empty_df = create_literal_df(
        spark, [], schema_of(payments.schema, **count_fields, transaction_date=DATE)
    )
    output_table = Table(
        spark, output_path, annotate(empty_df).schema, ["transaction_date"]
    ).create()
    has_card_and_ts = isnotnull("card_token") & isnotnull("transaction_ts")

    def write_batch(batch: DataFrame, batch_id: MicroBatchId) -> None:
        with working_copies(spark) as materialize_temp:
            # Adaptive query execution is disabled in a stateful stream's session, so run outside it.
            new_payments = materialize_temp(batch)
            card_payments = new_payments.filter(has_card_and_ts).withColumn(
                "is_fresh", lit(True)
            )
            if output_table.is_written():
                history = read_card_history(output_table, card_payments)
                history = materialize_temp(
                    history.select("sequence_number", "card_token", "transaction_ts")
                )
                card_payments = card_payments.unionByName(
                    history, allowMissingColumns=True
                )
            new_with_counts = _with_point_in_time_counts(
                card_payments, rows_per_task
            ).filter("is_fresh")
            batch_rows = new_with_counts.unionByName(
                new_payments.filter(~has_card_and_ts), allowMissingColumns=True
            )
            output_rows = batch_rows.withColumn(
                "transaction_date", utc_date("transaction_ts")
            )
            output_table.append(
                annotate(output_rows.select(empty_df.columns)), batch_id
            )

    return start_foreach_batch(payments, write_batch, checkpoint, every)


def read_card_history(history_table: Table, new_payments: DataFrame) -> DataFrame:
    """Read stored payments for a batch's cards from the partitions in its lookback window."""
    lookback_dates = expand_lookback_days(
        new_payments, utc_date("transaction_ts"), VELOCITY_DAYS, "transaction_date"
    )
    card_tokens = new_payments.select("card_token")
    candidates = prefilter_by_keys(
        history_table.read(history_table.partitions_of(lookback_dates)), card_tokens
    )
    return lookup(candidates, card_tokens.distinct(), ["card_token"], "left_semi")


def compute_feature_drift(records: DataFrame) -> DataFrame:
    """Compare online (scoring-time) and offline (final) velocity counts per day and feature."""
    payments = materialize(_decode_card_payments(records).drop("transaction_id"))
    trailing_counts = with_trailing_counts(
        payments, "card_token", "transaction_ts", VELOCITY_HOURS
    )
    offline_counts = trailing_counts.select(
        "sequence_number", struct(*VELOCITY_HOURS).alias("final")
    )

    def build_drift_metrics(feature: str) -> Column:
        online = col(feature)
        offline = col("final")[feature]
        return struct(
            lit(feature).alias("feature"),
            count("*").alias("total_transactions"),
            count_if(offline != online).alias("differing"),
            share(offline != online).alias("drift_share"),
            avg(online).alias("online_mean"),
            avg(offline).alias("offline_mean"),
            F.max(offline - online).alias("max_gap"),
        )

    return (
        _with_point_in_time_counts(payments, ROWS_PER_TASK)
        .join(offline_counts, "sequence_number")
        .groupBy(utc_date("transaction_ts").alias("transaction_date"))
        .agg(array(*map(build_drift_metrics, VELOCITY_HOURS)).alias("features"))
        .select("transaction_date", inline("features"))
    )


def _decode_card_payments(records: DataFrame) -> DataFrame:
    return decode_unique_payments(records, "card_token", "transaction_ts").dropna()


def _with_point_in_time_counts(payments: DataFrame, rows_per_task: int) -> DataFrame:
    return with_point_in_time_counts(
        payments,
        "card_token",
        "transaction_ts",
        "sequence_number",
        VELOCITY_HOURS,
        rows_per_task,
    )
