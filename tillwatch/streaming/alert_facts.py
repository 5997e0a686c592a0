"""Stream fraud alerts from the live scorer into the warehouse."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, octet_length
from pyspark.sql.streaming import StreamingQuery

from tillwatch import policy
from tillwatch.functions.times import timestamp_literal
from tillwatch.operators.merge import filter_new_rows
from tillwatch.sources.schemas import ALERT
from tillwatch.sources.scratch import materialized
from tillwatch.sources.table import MicroBatchId
from tillwatch.streaming.batches import start_foreach_batch
from tillwatch.streaming.scorer import generate_fraud_alerts
from tillwatch.warehouse.catalog import Warehouse
from tillwatch.warehouse.facts import insert_alerts
from tillwatch.warehouse.staging import TEXT_LIMITS


def start_alert_loading(
    records: DataFrame,
    profiles: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    every: str | None = None,
    threshold: Decimal = policy.ALERT_THRESHOLD,
    load_time: datetime | None = None,
) -> StreamingQuery:
    """Stream alerts into the alert fact table, timestamped with ``load_time`` or the batch time.

    Existing alerts are never updated, so their reviews survive a replay, even from a new checkpoint.
    Alerts with an oversized transaction ID are written unchanged to ``fct_fraud_alerts_rejects``.
    """
    fact_table = warehouse.table("fct_fraud_alerts").create()
    rejects_table = warehouse.table("fct_fraud_alerts_rejects").create()
    loaded_at = timestamp_literal(load_time) if load_time else current_timestamp()
    is_valid = octet_length("transaction_id") <= TEXT_LIMITS["transaction_id"]

    def write_batch(batch_df: DataFrame, batch_id: MicroBatchId) -> None:
        with materialized(warehouse.spark, batch_df) as alerts_df:
            insert_alerts(fact_table, alerts_df.filter(is_valid), batch_id)
            if not alerts_df.filter(~is_valid).isEmpty():
                rejects_table.append(
                    filter_new_rows(
                        alerts_df.filter(~is_valid), rejects_table.read(), ["alert_id"]
                    ),
                    batch_id,
                )

    alert_stream = generate_fraud_alerts(records, profiles, threshold).withColumn(
        "ingestion_ts", loaded_at
    )
    return start_foreach_batch(
        alert_stream.select(ALERT.names), write_batch, checkpoint, every
    )
