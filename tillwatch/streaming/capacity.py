"""Shard utilization against write limits, and the merchant contributing most to each shard's load.

Records are sharded by merchant, so adding shards does not relieve a shard with a single hot key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, greatest, lit, octet_length, rtrim

from tillwatch.functions.numbers import floor_div, ratio
from tillwatch.functions.times import HOUR, SECOND, period_number, period_start
from tillwatch.operators.dedup import first_per_key

# Per-shard write throughput limits.
SHARD_MAX_RECORDS_PER_SECOND = 1000
SHARD_MAX_BYTES_PER_SECOND = 1024 * 1024

_SHARD_HOUR_KEY = ["shard_id", "hour_start"]


def compute_shard_load(records: DataFrame) -> DataFrame:
    """Compute total traffic, peak throughput and the hottest partition key per shard and hour."""
    unpadded_length = octet_length(rtrim("payload_b64", lit("=")))
    record_bytes = floor_div(unpadded_length * 3, 4) + octet_length("partition_key")
    hourly = records.withColumn("hour_start", period_start("arrival_ts", HOUR))
    peak_records = F.max("records")
    peak_bytes = F.max("bytes")
    utilization = greatest(
        peak_records / SHARD_MAX_RECORDS_PER_SECOND,
        peak_bytes / SHARD_MAX_BYTES_PER_SECOND,
    )
    traffic = (
        hourly.groupBy(*_SHARD_HOUR_KEY, period_number("arrival_ts", SECOND))
        .agg(count("*").alias("records"), F.sum(record_bytes).alias("bytes"))
        .groupBy(*_SHARD_HOUR_KEY)
        .agg(
            F.sum("records").alias("records"),
            F.sum("bytes").alias("bytes"),
            peak_records.alias("peak_records_per_second"),
            peak_bytes.alias("peak_bytes_per_second"),
            utilization.alias("peak_utilization"),
        )
    )
    key_counts = hourly.groupBy(
        *_SHARD_HOUR_KEY, col("partition_key").alias("busiest_key")
    ).count()
    busiest_keys = first_per_key(
        key_counts, _SHARD_HOUR_KEY, [desc("count"), "busiest_key"]
    )
    shard_load = traffic.join(busiest_keys, _SHARD_HOUR_KEY)
    return shard_load.withColumn("busiest_key_share", ratio("count", "records")).drop(
        "count"
    )
