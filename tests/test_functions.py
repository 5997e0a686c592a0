"""Test column expressions on boundary values. Card numbers and malformed strings are synthetic."""

import base64
import math
from datetime import UTC, date, datetime
from decimal import Decimal
from functools import partial

from pyspark.sql.functions import col, format_string, isnotnull, lit

from tests.support import collect_by_key, collect_dicts, frame
from tillwatch.functions import cards, numbers, payloads, risk, times
from tillwatch.sources.schemas import (
    BIGINT,
    DOUBLE,
    SCORE,
    STRING,
    TIMESTAMP,
    schema_of,
)


def make_single_column_df(spark, inputs, data_type=STRING):
    return frame(spark, [{"x": value} for value in inputs], schema_of(x=data_type))


def assert_maps(spark, column_fn, expected, data_type=STRING):
    result_df = make_single_column_df(spark, expected, data_type).withColumn(
        "y", column_fn(col("x"))
    )
    assert collect_by_key(result_df, "x", "y") == expected


def utc(*parts):
    return datetime(*parts, tzinfo=UTC)


def test_parses_only_valid_iso_timestamps(spark):
    expected = {
        "2024-03-10T02:30:00": utc(2024, 3, 10, 2, 30),
        "2024-02-29 23:59:59Z": utc(2024, 2, 29, 23, 59, 59),
        "2024-08-15T12:00:00.1234569": utc(2024, 8, 15, 12, 0, 0, 123456),
        "2024-08-15T00:30:00+01:00": utc(2024, 8, 14, 23, 30),
        "2024-08-15T12:00:00.5-23:30": utc(2024, 8, 16, 11, 30, 0, 500000),
    }
    invalid_inputs = [
        None,
        "",
        "now",
        "2024-08-15",
        "2023-02-29T00:00:00",
        "2024-08-15T24:00:00",
    ]
    invalid_inputs += [
        "2024-8-15T12:00:00",
        "2024-08-15T12:00:00 UTC",
        "2024-08-15T12:00:00\n",
    ]
    expected |= dict.fromkeys(invalid_inputs)
    assert_maps(spark, times.parse_instant, expected)
    expected_validity = {
        text: ts is not None for text, ts in expected.items() if text is not None
    }
    assert_maps(spark, times.is_instant, expected_validity)


def test_extracts_date_and_hour_in_utc(spark):
    end_of_day = utc(1969, 12, 31, 23, 59, 59, 999999)
    midnight = utc(2024, 11, 3)
    assert_maps(
        spark,
        times.utc_date,
        {end_of_day: end_of_day.date(), midnight: date(2024, 11, 3)},
        TIMESTAMP,
    )
    assert_maps(spark, times.utc_hour, {end_of_day: 23, midnight: 0}, TIMESTAMP)


def test_floor_div_rounds_down_without_precision_loss(spark):
    expected = {value: value // 5 for value in (-6, -5, -1, 0, 4, 2**62 + 3)}
    assert_maps(spark, lambda x: numbers.floor_div(x, 5), expected, BIGINT)


def test_ratios_handle_zero_or_null_denominator(spark):
    numerator = lit(6)
    assert_maps(
        spark, partial(numbers.ratio, numerator), {4: 1.5, 0: None, None: None}, BIGINT
    )
    assert_maps(
        spark,
        partial(numbers.ratio_or_zero, numerator),
        {4: 1.5, 0: 0, None: 0},
        BIGINT,
    )
    assert_maps(spark, partial(numbers.growth, numerator), {4: 0.5, 0: 0}, BIGINT)


def test_non_finite_values_become_null(spark):
    df = make_single_column_df(
        spark, [math.nan, math.inf, -math.inf, None, -1e308], DOUBLE
    )
    assert collect_dicts(
        df.select(numbers.finite_or_null("x").alias("x")).dropna()
    ) == [{"x": -1e308}]


def test_decision_lower_bounds_are_inclusive(spark):
    bounds = {"0": "approved", "0.4499": "approved", "0.45": "held", "0.7499": "held"}
    bounds |= {"0.75": "declined", "1": "declined"}
    assert_maps(spark, risk.decision, {Decimal(k): v for k, v in bounds.items()}, SCORE)
    assert_maps(spark, risk.decision, {float(k): v for k, v in bounds.items()}, DOUBLE)


def test_risk_tier_lower_bounds_are_inclusive(spark):
    expected = {
        None: "low",
        0.0199: "low",
        0.02: "medium",
        0.04: "high",
        0.06: "critical",
    }
    assert_maps(spark, risk.risk_tier, expected, DOUBLE)


def test_extracts_bin_only_from_well_formed_tokens(spark):
    malformed = [
        None,
        "",
        "TOK_012345_a",
        "tok_01234_a",
        "tok_0123456_a",
        " tok_012345_a",
    ]
    assert_maps(
        spark, cards.token_bin, {"tok_012345_": "012345"} | dict.fromkeys(malformed)
    )


def test_extracts_and_masks_card_numbers_ignoring_separators(spark):
    expected = {
        "9000 1111-2222 3334": "900011******3334",
        "9" * 13: "999999***9999",
        "9" * 19: "999999*********9999",
    }
    expected |= dict.fromkeys(
        [None, "9" * 12, "9" * 20, "٩" * 16, "9" * 16 + "x", "9" * 16 + "\n"]
    )
    assert_maps(
        spark, lambda x: cards.mask_digits(cards.extract_card_digits(x)), expected
    )


def test_decoding_requires_strict_base64_and_valid_utf8(spark):
    expected = {"e30=": "{}", "w6k=": "é", "YQ==": "a", "": ""}
    expected |= dict.fromkeys(
        ["e30", "e30==", "e3 0=", "e30=\n", "e30=e30=", "_-8=", "/w=="]
    )
    assert (
        collect_by_key(
            payloads.with_decoded_text(make_single_column_df(spark, expected), "x"),
            "x",
            "text",
        )
        == expected
    )


def test_base64_encodes_long_text_without_line_breaks(spark):
    text = "é" * 500
    assert_maps(
        spark, payloads.text_base64, {text: base64.b64encode(text.encode()).decode()}
    )


def test_json_parsing_accepts_only_a_single_valid_object(spark):
    valid_inputs = [
        "{}",
        ' \r\n{"a": [1, {"b": null}]}\t',
        '{"a": 1, "a": 2}',
        '{"a": 1e999}',
    ]
    invalid_inputs = [
        "",
        " ",
        "null",
        "[{}]",
        '"{}"',
        "{",
        "{}{}",
        "{} x",
        "{},{}",
        "{}]",
        "{},1]",
    ]
    invalid_inputs += [
        "{'a': 1}",
        "{a: 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": "\n"}',
    ]
    parsed_df = payloads.with_parsed_json(
        make_single_column_df(spark, valid_inputs + invalid_inputs), "x"
    )
    actual = collect_by_key(
        parsed_df.select("x", isnotnull("document").alias("y")), "x", "y"
    )
    assert actual == dict.fromkeys(valid_inputs, True) | dict.fromkeys(
        invalid_inputs, False
    )


def test_json_accessors_return_null_for_incompatible_types(spark):
    # Expected JSON type, followed by the value read as a string, boolean, int and double.
    expected = {
        '"é\\n"': ("string", "é\n", None, None, None),
        '""': ("string", "", None, None, None),
        '"-12.50"': ("string", "-12.50", None, None, -12.5),
        '"1e3"': ("string", "1e3", None, None, None),
        '"true"': ("string", "true", None, None, None),
        "true": ("boolean", None, True, None, None),
        "false": ("boolean", None, False, None, None),
        "7": ("number", None, None, 7, 7.0),
        "7.0": ("number", None, None, None, 7.0),
        "1e3": ("number", None, None, None, 1000.0),
        "2147483648": ("number", None, None, None, 2147483648.0),
        "1e999": ("number", None, None, None, None),
        "null": ("null", None, None, None, None),
        '["a"]': ("array", None, None, None, None),
        '{"v": 1}': ("object", None, None, None, None),
    }
    duplicate_key_json = format_string('{"v": 0, "v": %s}', "x")
    json_df = make_single_column_df(spark, expected).withColumn(
        "text", duplicate_key_json
    )
    value = payloads.extract_json_fields(["v"])["v"]
    accessors = ["json_type", "as_string", "as_boolean", "as_int", "as_double"]
    result_df = payloads.with_parsed_json(json_df, "text").select(
        "x", *(getattr(payloads, name)(value).alias(name) for name in accessors)
    )
    assert collect_by_key(result_df, "x", *accessors) == expected
