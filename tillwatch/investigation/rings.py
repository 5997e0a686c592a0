"""Detect suspected fraud rings: cards used fraudulently at the same merchant in the same hour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillwatch.functions.numbers import sum_money
from tillwatch.functions.times import HOUR, period_number
from tillwatch.operators.components import connected_components
from tillwatch.operators.joins import lookup
from tillwatch.sources.scratch import materialize


def detect_fraud_rings(payments: DataFrame) -> DataFrame:
    """Return each card that shares a connected component with another, with its ring's totals.

    Cards in each merchant-hour are linked to the lowest card token rather than pairwise, which
    yields the same components with only one edge per card in the group.
    """
    group_keys = ["merchant_id", "hour"]
    hourly_fraud = materialize(
        payments.filter("is_fraudulent")
        .groupBy(
            "card_token",
            "merchant_id",
            period_number("transaction_ts", HOUR).alias("hour"),
        )
        .agg(count("*").alias("frauds"), F.sum("amount_usd").alias("volume"))
    )
    hubs = hourly_fraud.groupBy(*group_keys).agg(F.min("card_token").alias("hub"))
    components = connected_components(
        lookup(hourly_fraud, hubs, group_keys).select("card_token", "hub")
    )

    card_totals = hourly_fraud.groupBy("card_token").agg(
        F.sum("frauds").alias("frauds"), F.sum("volume").alias("volume")
    )
    members = materialize(
        card_totals.join(components.toDF("card_token", "component"), "card_token")
    )
    rings = members.groupBy("component").agg(
        F.min("card_token").alias("ring_id"),
        count("*").alias("ring_cards"),
        F.sum("frauds").alias("ring_fraud_count"),
        sum_money("volume").alias("ring_fraud_volume"),
    )
    return lookup(members.select("card_token", "component"), rings, ["component"]).drop(
        "component"
    )
