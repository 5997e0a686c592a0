"""Test that enrichment shuffles the full payment set only once, to compute card velocity."""

from tests.support import (
    collect_by_key,
    make_chargeback_row,
    frame,
    shuffles_into,
    make_sync_row,
)
from tillwatch.lake import enrichment
from tillwatch.scoring.profiles import latest_profiles
from tillwatch.sources import schemas


def test_write_enriched_shuffles_payments_once(spark, lake, hourly_silver):
    profiles_df = latest_profiles(
        frame(spark, [make_sync_row(1)], schemas.INPUTS["merchant_feed"])
    )
    chargebacks_df = frame(spark, [make_chargeback_row("c1", "t1")], schemas.CHARGEBACK)
    with shuffles_into(lake.enriched) as shuffle_sizes:
        table = enrichment.write_enriched(
            hourly_silver, profiles_df, chargebacks_df, lake.enriched
        )
    actual = collect_by_key(
        table.read(), "transaction_id", "txn_count_7d", "chargeback_count"
    )
    assert actual == {
        f"t{hour}": (min(hour // 24, 7) + 1, int(hour == 1)) for hour in range(720)
    }
    assert sum(size > 100 for size in shuffle_sizes) == 1
