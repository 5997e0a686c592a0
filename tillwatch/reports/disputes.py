"""Chargeback case outcomes: recovered, lost and open amounts.

The fact table stores only the first version of each case. Outcomes arrive in later updates, so
this report reads the banks' chargeback feed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    datediff,
    desc,
    lower,
    trim,
    trunc,
    when,
)

from tillwatch.functions.numbers import sum_money, ratio
from tillwatch.operators.dedup import first_per_key
from tillwatch.sources import schemas

# Terminal statuses: accepted without contest, or contested and then won or lost.
CLOSED_STATUSES = ("accepted", "won", "lost")


def latest_cases(feed: DataFrame) -> DataFrame:
    """Return the latest record per case with a normalized status, which is "open" unless closed."""
    order_by = [
        desc("ingestion_ts"),
        desc("resolution_date"),
        *schemas.CHARGEBACK.names,
    ]
    status = lower(trim("status"))
    return first_per_key(feed, ["chargeback_id"], order_by).withColumn(
        "status", when(status.isin(*CLOSED_STATUSES), status).otherwise("open")
    )


def summarize_outcomes(feed: DataFrame) -> DataFrame:
    """Aggregate case counts and amounts by outcome, per filing month and reason code."""
    status = col("status")
    amount = col("amount_usd")
    counts = {name: count_if(status == name) for name in ("open", *CLOSED_STATUSES)}
    days_to_resolve = when(
        status != "open", datediff("resolution_date", "chargeback_date")
    )
    return (
        latest_cases(feed)
        .groupBy(trunc("chargeback_date", "month").alias("month_start"), "reason_code")
        .agg(
            F.count("*").alias("cases"),
            *(count.alias(f"{name}_cases") for name, count in counts.items()),
            ratio(counts["won"], counts["won"] + counts["lost"]).alias("win_rate"),
            sum_money(when(status == "open", amount)).alias("open_amount"),
            sum_money(when(status == "won", amount)).alias("recovered_amount"),
            sum_money(when(status.isin("accepted", "lost"), amount)).alias(
                "lost_amount"
            ),
            avg(days_to_resolve).alias("avg_days_to_resolve"),
        )
    )
