"""Strict decoding of base64 JSON payloads, inside the JVM.

Values are read as variants. Parsing directly into typed columns would not distinguish a missing
key from a null, or the number 5 from the string "5".
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    base64,
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    replace,
    schema_of_variant,
    substring_index,
    try_parse_json,
    try_to_binary,
    try_validate_utf8,
    try_variant_get,
    when,
    xxhash64,
)

from tillwatch.functions.choices import map_lookup
from tillwatch.functions.numbers import finite_or_null

_PLAIN_NUMBER = r"\A-?[0-9]+(?:\.[0-9]+)?\z"

# Maps Spark variant types to JSON type names; all unlisted types are numbers.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "OBJECT": "object",
    "ARRAY": "array",
    "VOID": "null",
}


def with_decoded_text(df: DataFrame, base64_column: str) -> DataFrame:
    """Add decoded ``text``, null unless the input is padded standard base64 of valid UTF-8."""
    encoded = col(base64_column)
    # The decoder tolerates whitespace and missing padding. Check the decoded length to reject both.
    padding = (
        when(encoded.endswith("=="), 2).when(encoded.endswith("="), 1).otherwise(0)
    )
    has_expected_length = (octet_length("text") + padding) * 4 == octet_length(
        encoded
    ) * 3
    decoded_df = df.withColumn(
        "text", try_to_binary(encoded, lit("base64")).cast("string")
    )
    return decoded_df.withColumn(
        "text", when(has_expected_length, try_validate_utf8("text"))
    )


def text_base64(text: Column) -> Column:
    """Encode text as padded standard base64 without line breaks."""
    return replace(base64(text.cast("binary")), lit("\r\n"))


def with_parsed_json(df: DataFrame, text_column: str) -> DataFrame:
    """Add ``document``: the parsed text if it is exactly one JSON object, otherwise null.

    For duplicate keys, the last value is kept. Spark only supports this through a session setting,
    which this function enables.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser ignores trailing content after the first value, so parse [text, checksum of text]:
    # the checksum is the second element only if the text was exactly one value.
    checksum = xxhash64(text_column)
    wrapped_json = concat(
        lit("["), text_column, lit(","), checksum.cast("string"), lit("]")
    )
    parsed_df = df.withColumn("document", try_parse_json(wrapped_json))
    is_single_value = try_variant_get("document", "$[1]", "bigint") == checksum
    is_object = col(text_column).rlike(r"\A\s*\{")
    return parsed_df.withColumn(
        "document", when(is_single_value & is_object, col("document"))
    )


def extract_json_fields(field_names: Sequence[str]) -> Column:
    """Extract the given top-level fields of ``document`` as a struct, with null for missing keys."""
    fields_ddl = ", ".join(f"{name}: variant" for name in field_names)
    return try_variant_get("document", "$[0]", f"struct<{fields_ddl}>")


def json_to_map() -> Column:
    """Return all top-level keys and values of ``document`` as a map."""
    return try_variant_get("document", "$[0]", "map<string, variant>")


def json_type(value: Column) -> Column:
    """Return the JSON type name: string, number, boolean, object, array or null."""
    spark_type = substring_index(schema_of_variant(value), "<", 1)
    return when(
        value.isNotNull(), coalesce(map_lookup(spark_type, _JSON_TYPES), lit("number"))
    )


def as_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    # Any variant can be cast to string, but only a string variant can be cast to binary.
    return value.try_cast("binary").cast("string")


def as_boolean(value: Column) -> Column:
    """Return the value of a JSON boolean, or null for any other type."""
    return when(schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def as_int(value: Column) -> Column:
    """Return the value of a JSON integer literal that fits in 32 bits, otherwise null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("int"))


def as_double(value: Column) -> Column:
    """Cast a finite number or numeric string to double, returning null for anything else.

    A numeric string consists of digits with an optional minus sign and fractional part.
    """
    is_numeric = coalesce(
        as_string(value).rlike(_PLAIN_NUMBER), as_boolean(value).isNull()
    )
    return when(is_numeric, finite_or_null(value.try_cast("double")))
