"""Match a stream of chargebacks to the stream of payments they dispute.

Either side can arrive arbitrarily late, so a stream-stream join could never evict state and would
retain every payment. Instead, both histories are stored as Parquet partitioned by month. Each
micro-batch reads only the partitions that can contain a match and prefilters them by join key, so
few non-matching rows are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    explode,
    isnotnull,
    lit,
    make_ym_interval,
    sequence,
    trunc,
)
from pyspark.sql.streaming import StreamingQuery

from tillwatch import policy
from tillwatch.functions.risk import is_within_dispute_window, days_to_chargeback
from tillwatch.operators.dedup import first_per_key
from tillwatch.operators.merge import filter_new_rows
from tillwatch.operators.sieve import prefilter_by_keys
from tillwatch.session import run_concurrently
from tillwatch.sources.schemas import AMOUNT, DATE, INT, STRING, schema_of
from tillwatch.sources.scratch import cached
from tillwatch.sources.table import MicroBatchId, Table
from tillwatch.streaming.batches import start_foreach_batch

_DISPUTE_SCHEMA = schema_of(
    chargeback_id=STRING, transaction_id=STRING, chargeback_date=DATE
)
_PAYMENT_SCHEMA = schema_of(
    transaction_id=STRING,
    transaction_date=DATE,
    merchant_id=STRING,
    payment_amount=AMOUNT,
)
MATCH_SCHEMA = schema_of(_DISPUTE_SCHEMA, _PAYMENT_SCHEMA, days_to_file=INT)


def start_matching(
    payments: DataFrame,
    chargebacks: DataFrame,
    output_path: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append each chargeback filed within the dispute window once, as soon as both sides arrive."""
    spark = payments.sparkSession
    window_days = policy.CHARGEBACK_WINDOW_DAYS
    output, payment_history, dispute_history = (
        Table(spark, path, schema_of(schema, month=DATE), partition_by=["month"])
        for path, schema in [
            (output_path, MATCH_SCHEMA),
            (f"{checkpoint}/history/payments", _PAYMENT_SCHEMA),
            (f"{checkpoint}/history/chargebacks", _DISPUTE_SCHEMA),
        ]
    )

    def write_batch(batch: DataFrame, batch_id: MicroBatchId) -> None:
        with cached(batch):
            is_dispute = isnotnull("chargeback_id")
            new_payments = batch.filter(~is_dispute).select(_PAYMENT_SCHEMA.names)
            new_disputes = (
                batch.filter(is_dispute).select(_DISPUTE_SCHEMA.names).distinct()
            )
            old_payments = _read_join_candidates(
                payment_history, new_disputes, col("chargeback_date"), -window_days, 0
            )
            old_disputes = _read_join_candidates(
                dispute_history, new_payments, col("transaction_date"), 0, window_days
            )
            joined = _join_disputes_to_payments(
                new_disputes, new_payments.union(old_payments)
            ).union(_join_disputes_to_payments(old_disputes, new_payments))
            matches = first_per_key(joined, _DISPUTE_SCHEMA.names, MATCH_SCHEMA.names)
            event_date = coalesce("transaction_date", "chargeback_date")
            new_matches = filter_new_rows(
                matches,
                _read_join_candidates(output, batch, event_date, -window_days, 0),
                _DISPUTE_SCHEMA.names,
            )
            run_concurrently(
                spark,
                lambda: output.append(
                    _with_month(new_matches, "transaction_date"), batch_id
                ),
                lambda: payment_history.append(
                    _with_month(new_payments, "transaction_date"), batch_id
                ),
                lambda: dispute_history.append(
                    _with_month(new_disputes, "chargeback_date"), batch_id
                ),
            )

    output.create()
    combined = payments.withColumnRenamed("amount_usd", "payment_amount").select(
        _PAYMENT_SCHEMA.names
    )
    combined = combined.unionByName(
        chargebacks.select(_DISPUTE_SCHEMA.names), allowMissingColumns=True
    )
    return start_foreach_batch(combined, write_batch, checkpoint, every)


def _join_disputes_to_payments(disputes: DataFrame, payments: DataFrame) -> DataFrame:
    joined = disputes.join(payments, "transaction_id").filter(
        is_within_dispute_window()
    )
    return joined.withColumn("days_to_file", days_to_chargeback()).select(
        MATCH_SCHEMA.names
    )


def _with_month(df: DataFrame, date_col: str) -> DataFrame:
    return df.withColumn("month", trunc(date_col, "month"))


def _read_join_candidates(
    table: Table, df: DataFrame, date_col: Column, start_offset: int, end_offset: int
) -> DataFrame:
    """Read join candidates for ``df`` from the months within the day offsets of ``date_col``."""
    if not table.is_written():
        return table.read(()).drop("month")
    start_month = trunc(date_add("day", start_offset), "month")
    month_range = sequence(
        start_month, date_add("day", end_offset), make_ym_interval(months=lit(1))
    )
    days = df.select(date_col.alias("day")).distinct()
    partitions = table.partitions_of(days.select(explode(month_range).alias("month")))
    return prefilter_by_keys(
        table.read(partitions).drop("month"), df.select("transaction_id")
    )
