"""Test that incremental loads shuffle only payments with duplicate transaction IDs."""

from pyspark.sql.functions import col, spark_partition_id

from tests.support import (
    make_bronze_row,
    make_bronze_series,
    collect_by_key,
    deliver,
    frame,
    shuffles_into,
    values,
)
from tillwatch.lake import silver
from tillwatch.sources import schemas
from tillwatch.sources.table import Table


def test_incremental_load_shuffles_only_duplicate_payments(spark, lake, tmp_path):
    payments = make_bronze_series(1000)
    duplicates = [
        make_bronze_row(txn_id, amount_usd=1.0) for txn_id in ("t1", "t499", "t900")
    ]
    with shuffles_into(lake.silver) as shuffle_sizes:
        for batch in (payments[:500] + duplicates[:1], payments[500:] + duplicates[1:]):
            deliver(lake.bronze, batch, schemas.BRONZE)
            paths = lake.bronze, lake.silver, lake.quarantine, f"{tmp_path}/checkpoint"
            silver.process_new_files(spark, *paths)
    amounts = collect_by_key(
        silver.read_silver(spark, lake.silver), "transaction_id", "amount_usd"
    )
    assert amounts == {
        row["transaction_id"]: row["amount_usd"] for row in payments + duplicates
    }
    assert 0 < max(shuffle_sizes) < 50


def test_gather_repartitions_only_when_partitions_span_many_tasks(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/table", partition_by=["day"])
    range_df = spark.range(0, 300_000, numPartitions=20)
    clustered_df, interleaved_df = (
        range_df.selectExpr(f"{day_expr} day")
        for day_expr in ("id div 30000", "id % 10")
    )
    assert table.gather(clustered_df) is clustered_df
    assert (
        table.gather(interleaved_df)
        .select("day", spark_partition_id())
        .distinct()
        .count()
        == 10
    )


def _transaction_id_in(*transaction_ids):
    return col("transaction_id").isin(*transaction_ids)
