"""Point-in-time merchant fraud rates, as known at the time of each payment.

Fraud is reported days or weeks after the payment. A rate built from current labels would leak
information unavailable to live scoring, so a fraud counts only once its evidence is ingested.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from tillwatch.functions.numbers import ratio
from tillwatch.functions.times import HOUR
from tillwatch.operators.joins import lookup
from tillwatch.operators.running import ROWS_PER_TASK, with_preceding_aggregates
from tillwatch.scoring.rules import DEFAULT_FRAUD_RATE
from tillwatch.sources.scratch import Materializer, working_copies
from tillwatch.sources.table import Table

LOOK_BACK_HOURS = 720


def earliest_fraud_evidence(
    chargeback_feed: DataFrame, alert_feed: DataFrame
) -> DataFrame:
    """Return the ingestion time of each payment's first chargeback or confirmed alert.

    Later records never retract this evidence.
    """
    confirmed = alert_feed.filter(col("resolution") == "confirmed_fraud")
    columns = ["transaction_id", "ingestion_ts"]
    evidence = chargeback_feed.select(columns).union(confirmed.select(columns))
    return evidence.groupBy("transaction_id").agg(
        F.min("ingestion_ts").alias("fraud_known_ts")
    )


def write_point_in_time_fraud_rates(
    payments: DataFrame,
    evidence: DataFrame,
    output_path: str,
    hours: int = LOOK_BACK_HOURS,
    rows_per_task: int = ROWS_PER_TASK,
) -> Table:
    """Write each payment with its merchant's trailing counts and fraud rate, partitioned by date.

    The lookback window spans ``hours`` and includes its start but not its end, so it excludes
    payments and evidence with the same timestamp. An empty window gets the default fraud rate.
    """
    table = Table(payments.sparkSession, output_path, partition_by=["transaction_date"])
    payment_keys = payments.select(
        "transaction_id", "merchant_id", "transaction_ts", "transaction_date"
    )
    fraud_rate = coalesce(
        ratio("known_frauds", "prior_transactions"), lit(float(DEFAULT_FRAUD_RATE))
    )
    with working_copies(table.spark) as materialize:
        payments_with_evidence = materialize(
            payment_keys.join(evidence, "transaction_id", "left")
        )
        counts = _counts_per_instant(
            payments_with_evidence, hours, rows_per_task, materialize
        )
        payments_with_counts = lookup(
            payments_with_evidence, counts, ["merchant_id", "transaction_ts"]
        )
        table.overwrite_partitions(
            payments_with_counts.withColumn("known_fraud_rate", fraud_rate)
        )
    return table


def _counts_per_instant(
    df: DataFrame, hours: int, rows_per_task: int, materialize: Materializer
) -> DataFrame:
    """Compute trailing payment and known-fraud counts per merchant and transaction timestamp.

    A payment increments a count when it is made or reported as fraud, and decrements it on leaving
    the window. The counts are running sums of these deltas, computed in time blocks, so per-task
    memory depends on neither the window length nor the merchant's volume.
    """

    def make_delta(event_time: Column, payments: int, frauds: Column) -> Column:
        return struct(
            event_time.alias("at"),
            lit(payments).alias("payments"),
            frauds.alias("frauds"),
        )

    paid_at = unix_micros("transaction_ts")
    reported_at = unix_micros("fraud_known_ts")
    expires_at = paid_at + hours * HOUR
    fraud_flag = when(reported_at < expires_at, 1).otherwise(0)
    fraud_delta = when(
        fraud_flag == 1, make_delta(greatest(paid_at, reported_at), 0, fraud_flag)
    )
    deltas = array_compact(
        array(
            make_delta(paid_at, 1, lit(0)),
            fraud_delta,
            make_delta(expires_at, -1, -fraud_flag),
        )
    )
    net_deltas = materialize(
        df.select("merchant_id", inline(deltas))
        .groupBy("merchant_id", "at")
        .agg(
            bool_or(col("payments") == 1).alias("traded"),
            F.sum("payments").alias("payment_change"),
            F.sum("frauds").alias("fraud_change"),
        )
    )
    (max_merchant_rows,) = (
        net_deltas.groupBy("merchant_id")
        .count()
        .agg(zeroifnull(F.max("count")))
        .first()
    )
    sums = {
        "prior_transactions": col("payment_change"),
        "known_frauds": col("fraud_change"),
    }
    num_blocks = math.ceil(max_merchant_rows / rows_per_task)
    running_totals = with_preceding_aggregates(
        net_deltas, "merchant_id", ["at"], num_blocks, sums
    ).filter("traded")
    return running_totals.select(
        "merchant_id", timestamp_micros("at").alias("transaction_ts"), *sums
    )
