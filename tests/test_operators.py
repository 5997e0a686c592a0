"""Test the generic operators against brute-force implementations on skewed data."""

import math
import random
import statistics
from datetime import date, timedelta
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, lit, sin, when

from tests.support import (
    NOON,
    collect_by_key,
    collect_dicts,
    frame,
    get_physical_plan,
    settings,
    values,
)
from tillwatch.operators import velocity
from tillwatch.operators.calendar import (
    expand_lookback_days,
    fill_missing_days,
    trailing_days_window,
)
from tillwatch.operators.components import connected_components
from tillwatch.operators.dedup import first_per_key
from tillwatch.operators.intervals import max_per_span
from tillwatch.operators.joins import lookup, stream_lookup
from tillwatch.operators.quantiles import clamp_around_quantile
from tillwatch.operators.running import with_preceding_aggregates, with_serial_numbers
from tillwatch.sources.schemas import BIGINT, DATE, STRING, TIMESTAMP, schema_of

KEY_VALUE_SCHEMA = schema_of(key=STRING, value=BIGINT)
EVENT_SCHEMA = schema_of(number=BIGINT, key=STRING, time=TIMESTAMP)
WINDOW_HOURS = {"last_hour": 1, "last_day": 24}


@pytest.fixture(scope="module")
def events():
    """Return out-of-order events, many with tied timestamps or on window boundaries."""
    choice = random.Random(1).choice
    return [
        {
            "number": i * 3 - 50,
            "key": choice(["hot", "hot", "hot", "warm", "warm", "", f"rare-{i % 40}"]),
            "time": NOON
            + timedelta(hours=choice(range(50)), microseconds=choice([-1, 0, 0, 1])),
        }
        for i in range(600)
    ]


def brute_force_window_counts(events, as_known, among=None):
    def count_in_window(row, hours):
        return sum(
            other["key"] == row["key"]
            and row["time"] - timedelta(hours=hours) <= other["time"] <= row["time"]
            and (other["number"] <= row["number"] or not as_known)
            for other in among or events
        )

    return {
        row["number"]: tuple(
            count_in_window(row, hours) for hours in WINDOW_HOURS.values()
        )
        for row in events
    }


def make_key_value_df(spark, *rows):
    return frame(
        spark, [{"key": key, "value": value} for key, value in rows], KEY_VALUE_SCHEMA
    )


def test_first_per_key_sorts_nulls_last_and_keeps_null_key(spark):
    df = make_key_value_df(
        spark, ("a", None), ("a", 2), ("a", 1), ("a", 1), ("b", None), (None, 5)
    )
    deduplicated = first_per_key(df, ["key"], ["value"])
    assert collect_by_key(deduplicated, "key", "value") == {"a": 1, "b": None, None: 5}


def test_lookup_supports_adaptive_skew_join(spark):
    df = spark.range(0, 200_000, numPartitions=8).withColumn(
        "key", when(col("id") % 2 == 0, 0).otherwise(col("id"))
    )
    with settings(
        spark,
        autoBroadcastJoinThreshold="-1",
        adaptive_advisoryPartitionSizeInBytes="64k",
        adaptive_skewJoin_skewedPartitionThresholdInBytes="64k",
        adaptive_skewJoin_skewedPartitionFactor="2",
    ):
        joined = lookup(df, df.groupBy("key").count(), ["key"])
        assert joined.toArrow().num_rows == 200_000
        assert "skew=true" in get_physical_plan(joined)


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10_000, True), (10, False)])
def test_stream_lookup_broadcasts_only_small_tables(spark, events, limit, is_broadcast):
    lookup_values = {"hot": 1, "": 2, "unused": 3}
    with settings(spark, autoBroadcastJoinThreshold="-1"):
        df = frame(spark, events, EVENT_SCHEMA)
        lookup_df = make_key_value_df(spark, *lookup_values.items())
        joined = stream_lookup(
            df, lookup_df, ["key"], "number", max_broadcast_bytes=limit
        )
        assert ("BroadcastHashJoin" in get_physical_plan(joined)) == is_broadcast
        actual = collect_by_key(joined, "number", "value")
    assert actual == {row["number"]: lookup_values.get(row["key"]) for row in events}


@pytest.mark.parametrize("rows_per_task", [10_000, 100])
def test_trailing_counts(spark, events, rows_per_task):
    df = frame(spark, events, EVENT_SCHEMA)
    counts_df = velocity.with_trailing_counts(
        df, "key", "time", WINDOW_HOURS, rows_per_task
    )
    assert collect_by_key(
        counts_df, "number", *WINDOW_HOURS
    ) == brute_force_window_counts(events, as_known=False)


def test_trailing_counts_when_hot_keys_exceed_max_listed_keys(spark, events):
    df = frame(spark, events, EVENT_SCHEMA)
    with mock.patch.object(velocity, "MAX_LISTED_KEYS", 1):
        counts_df = velocity.with_trailing_counts(
            df, "key", "time", WINDOW_HOURS, rows_per_task=50
        )
    assert collect_by_key(
        counts_df, "number", *WINDOW_HOURS
    ) == brute_force_window_counts(events, as_known=False)


@pytest.mark.parametrize("rows_per_task", [10_000, 100])
def test_point_in_time_counts(spark, events, rows_per_task):
    df = frame(spark, events, EVENT_SCHEMA)
    counts_df = velocity.with_point_in_time_counts(
        df, "key", "time", "number", WINDOW_HOURS, rows_per_task
    )
    assert collect_by_key(
        counts_df, "number", *WINDOW_HOURS
    ) == brute_force_window_counts(events, as_known=True)


@pytest.mark.parametrize("blocks", [1, 7])
def test_aggregates_over_preceding_rows(spark, events, blocks):
    sums = {"before": lit(1)}
    maxima = {"latest": col("time")}
    aggregated = with_preceding_aggregates(
        frame(spark, events, EVENT_SCHEMA), "key", ["number"], blocks, sums, maxima
    )
    expected = {}
    for index, row in enumerate(events):
        preceding_times = [
            other["time"] for other in events[:index] if other["key"] == row["key"]
        ]
        expected[row["number"]] = (
            len(preceding_times),
            max(preceding_times, default=None),
        )
    assert collect_by_key(aggregated, "number", "before", "latest") == expected


def test_serial_numbers_are_contiguous_and_increase_within_key(spark, events):
    numbered = with_serial_numbers(
        frame(spark, events, EVENT_SCHEMA), "key", "number", "serial"
    )
    serials = collect_by_key(numbered, "number", "serial")
    assert sorted(serials.values()) == list(range(1, len(events) + 1))
    hot_key_serials = [serials[row["number"]] for row in events if row["key"] == "hot"]
    assert hot_key_serials == sorted(hot_key_serials)


@pytest.mark.parametrize("edges_per_task", [10, 1000])
def test_connected_components_on_chain_star_and_random_graphs(spark, edges_per_task):
    randrange = random.Random(2).randrange
    edges = [(node, node + 1) for node in range(150)] + [
        (200, node) for node in range(201, 400)
    ]
    edges += [(randrange(500, 700), randrange(500, 700)) for _ in range(120)] + [
        (900, 900),
        (1, 0),
    ]
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)

    edges_df = frame(
        spark, [{"a": a, "b": b} for a, b in edges], schema_of(a=BIGINT, b=BIGINT)
    )
    labels = collect_by_key(
        connected_components(edges_df, edges_per_task), "node", "component"
    )
    members = {
        node: {other for other in labels if labels[other] == labels[node]}
        for node in labels
    }
    assert members == {
        node: component for node, component in components.items() if len(component) > 1
    }


def test_max_per_span_matches_daily_max_of_overlapping_ranges(spark):
    choice = random.Random(3).choice
    days = [date(1969, 12, 1) + timedelta(offset) for offset in range(70)]
    ranges = [
        {
            "key": choice(["hot", f"k{n % 25}"]),
            "start": choice(days),
            "end": choice(days),
            "value": n,
        }
        for n in range(120)
    ]
    ranges.append({"key": "k1", "start": date.min, "end": date.max, "value": -1})
    schema = schema_of(key=STRING, start=DATE, end=DATE, value=BIGINT)
    spans = collect_dicts(
        max_per_span(frame(spark, ranges, schema), "key", "start", "end", "value")
    )

    def get_active_values(rows, start_col, end_col, key, day):
        return [
            row["value"]
            for row in rows
            if row["key"] == key and row[start_col] <= day < row[end_col]
        ]

    for key in {row["key"] for row in ranges}:
        for day in [date.min, *days, date(9999, 12, 30)]:
            expected_max = sorted(get_active_values(ranges, "start", "end", key, day))[
                -1:
            ]
            assert (
                get_active_values(spans, "span_from", "span_to", key, day)
                == expected_max
            )


def test_clamping_preserves_exact_quantiles_and_reduces_cardinality(spark):
    row_count = 60_000
    df = spark.range(row_count).select(
        lit("hot").alias("key"), sin("id").alias("value")
    )
    sorted_values = sorted(math.sin(i) for i in range(row_count))
    clamped = clamp_around_quantile(df, ["key"], "value", 0.5, "middle")
    clamped = clamp_around_quantile(clamped, ["key"], "value", 0.95, "high")
    median, p95, distinct_count = clamped.agg(
        F.median("middle"),
        expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY high)"),
        count_distinct("middle"),
    ).first()
    assert median == pytest.approx(statistics.median(sorted_values), abs=1e-12)
    assert p95 == pytest.approx(
        sorted_values[math.ceil(0.95 * row_count) - 1], abs=1e-12
    )
    assert distinct_count < 50


def test_calendar_fills_gaps_and_counts_them_in_windows(spark):
    first_day = date(2024, 2, 28)
    missing_day = date(2024, 2, 29)
    last_day = date(2024, 3, 1)
    rows = [{"day": first_day, "value": 1}, {"day": last_day, "value": 10}]
    daily = frame(spark, rows, schema_of(day=DATE, value=BIGINT))
    filled = fill_missing_days(daily, "day").withColumn(
        "sum", F.sum("value").over(trailing_days_window("day", 2))
    )
    expected = {first_day: (1, 1), missing_day: (None, 1), last_day: (10, 10)}
    assert collect_by_key(filled, "day", "value", "sum") == expected
    lookback_df = expand_lookback_days(daily, "day", 1, "reach")
    assert values(lookback_df, "reach") == [
        date(2024, 2, 27),
        first_day,
        missing_day,
        last_day,
    ]


@pytest.mark.parametrize("as_known", [False, True])
def test_conditional_counts_keep_all_rows_but_count_only_matches(
    spark, events, as_known
):
    df = frame(spark, events, EVENT_SCHEMA)
    is_even = col("number") % 2 == 0
    if as_known:
        counts_df = velocity.with_point_in_time_counts(
            df, "key", "time", "number", WINDOW_HOURS, 100, is_even
        )
    else:
        counts_df = velocity.with_trailing_counts(
            df, "key", "time", WINDOW_HOURS, 100, is_even
        )
    even_events = [event for event in events if event["number"] % 2 == 0]
    assert collect_by_key(
        counts_df, "number", *WINDOW_HOURS
    ) == brute_force_window_counts(events, as_known, among=even_events)
