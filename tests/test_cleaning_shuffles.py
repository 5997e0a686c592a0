"""Check that a full bronze-to-silver run shuffles only duplicated payments."""

from tests.support import (
    NOON,
    make_bronze_row,
    make_bronze_series,
    collect_by_key,
    deliver,
    shuffles_into,
)
from tillwatch.lake import silver
from tillwatch.sources import schemas


def test_unique_payments_are_written_to_date_partitions_without_shuffle(spark, lake):
    payments = [*make_bronze_series(1000), make_bronze_row("t900", amount_usd=1.0)]
    deliver(
        lake.bronze, [*payments, make_bronze_row("t5", amount_usd=None)], schemas.BRONZE
    )
    with shuffles_into(lake.silver) as shuffle_row_counts:
        counts = silver.bronze_to_silver(
            spark, lake.bronze, lake.silver, lake.quarantine, NOON
        )
    amounts = collect_by_key(
        silver.read_silver(spark, lake.silver), "transaction_id", "amount_usd"
    )
    assert amounts == {row["transaction_id"]: row["amount_usd"] for row in payments}
    assert counts == (1002, 1001, 1, 1000)
    assert 0 < max(shuffle_row_counts) < 50
