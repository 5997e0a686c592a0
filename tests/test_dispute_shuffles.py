"""Test that new chargebacks update the enriched table without shuffling undisputed payments."""

from tests.support import (
    NOON,
    collect_by_key,
    make_chargeback_row,
    frame,
    shuffles_into,
)
from tillwatch.lake import enrichment
from tillwatch.scoring.profiles import latest_profiles
from tillwatch.sources import schemas


def test_new_chargebacks_shuffle_only_disputed_payments(spark, lake, hourly_silver):
    profiles_df = latest_profiles(frame(spark, [], schemas.INPUTS["merchant_feed"]))
    chargebacks = [
        make_chargeback_row("c1", "t1"),
        make_chargeback_row("c2", "t30"),
        make_chargeback_row("c3", "t30"),
    ]
    empty_df, chargebacks_df = (
        frame(spark, rows, schemas.CHARGEBACK) for rows in ([], chargebacks)
    )
    table = enrichment.write_enriched(
        hourly_silver, profiles_df, empty_df, lake.enriched
    )
    with shuffles_into(lake.enriched) as shuffle_sizes:
        assert (
            len(enrichment.apply_new_chargebacks(chargebacks_df, lake.enriched, NOON))
            == 2
        )
    chargeback_counts = collect_by_key(
        table.read(), "transaction_id", "chargeback_count"
    )
    assert chargeback_counts == {f"t{hour}": 0 for hour in range(720)} | {
        "t1": 1,
        "t30": 2,
    }
    assert 0 < max(shuffle_sizes) < 10
