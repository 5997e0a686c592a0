"""Replace card numbers and cardholder names with HMAC tokens before any data is stored."""

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    exists,
    lit,
    sha2,
    substring,
    translate,
    unhex,
)

from tillwatch.functions.cards import BIN_DIGITS, extract_card_digits, is_card_number
from tillwatch.functions.times import utc_date
from tillwatch.operators.merge import upsert
from tillwatch.sources.readers import create_literal_df
from tillwatch.sources.schemas import BINARY, schema_of
from tillwatch.sources.table import Table

CARD_TOKEN_HEX_DIGITS = 12
NAME_TOKEN_LETTERS = 32

_TOKEN_COLUMNS = ("bin_prefix", "card_token", "name_token")

# Block size and inner and outer pad bytes of HMAC-SHA-256 (RFC 2104).
_BLOCK_BYTES = 64
_PADS = (0x36, 0x5C)


class RawCardNumberError(RuntimeError):
    """Raised when tokenized output still contains a card number. The output is not written."""


def tokenize(payments: DataFrame, secret: str) -> DataFrame:
    """Tokenize card numbers and names in gateway payments. Invalid numbers get a null card token."""
    if not secret:
        raise ValueError("tokens need a secret")
    sign = _make_hmac_signer(payments.sparkSession, secret)
    digits = col("digits")
    bin_prefix = substring(digits, 1, BIN_DIGITS)
    card_digest = sign(concat(lit("card:"), digits)).substr(1, CARD_TOKEN_HEX_DIGITS)
    name_digest = sign(concat(lit("name:"), "cardholder_name")).substr(
        1, NAME_TOKEN_LETTERS
    )
    # Map digits to letters to avoid false positives in card number scanners.
    name_letters = translate(name_digest, "0123456789", "ghijklmnop")
    return payments.withColumn(
        "digits", extract_card_digits(col("card_number"))
    ).select(
        "transaction_id",
        "received_ts",
        "merchant_id",
        "amount_usd",
        digits.isNotNull().alias("card_ok"),
        bin_prefix.alias("bin_prefix"),
        concat(lit("tok_"), bin_prefix, lit("_"), card_digest).alias("card_token"),
        concat(lit("name_"), name_letters).alias("name_token"),
    )


def assert_no_card_numbers(tokenized_df: DataFrame) -> None:
    """Raise if any string value is a card number or a token contains 13 consecutive digits."""
    string_values = array(
        *(name for name, dtype in tokenized_df.dtypes if dtype == "string")
    )
    tokens = translate(concat_ws("|", *_TOKEN_COLUMNS), " -", "")
    has_card_number = exists(string_values, is_card_number) | tokens.rlike("[0-9]{13}")
    if leak_count := tokenized_df.filter(has_card_number).count():
        raise RawCardNumberError(f"{leak_count} tokenised rows show a card number")


def write_tokenized(payments: DataFrame, output_path: str, secret: str) -> Table:
    """Tokenize a batch of payments and upsert it into a table partitioned by ``received_date``.

    Incoming payments replace rows with the same id and timestamp; all other rows are kept. The
    batch is validated before writing so that a raw card number never reaches storage.
    """
    tokenized_df = tokenize(payments, secret).withColumn(
        "received_date", utc_date("received_ts")
    )
    assert_no_card_numbers(tokenized_df)
    table = Table(payments.sparkSession, output_path, partition_by=["received_date"])
    upsert(table, tokenized_df, ["received_date", "received_ts", "transaction_id"])
    return table


def _make_hmac_signer(spark: SparkSession, secret: str) -> Callable[[Column], Column]:
    """Return a function that computes the hex-encoded HMAC-SHA-256 of a column.

    The key is passed as data because a literal would appear in query plans and event logs.
    """
    key = secret.encode()
    if len(key) > _BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    padded_keys = [
        bytes(byte ^ pad for byte in key.ljust(_BLOCK_BYTES, b"\0")) for pad in _PADS
    ]
    keys_df = create_literal_df(
        spark, [padded_keys], schema_of(inner=BINARY, outer=BINARY)
    )
    inner_key = keys_df.select("inner").scalar()
    outer_key = keys_df.select("outer").scalar()

    def sign(message: Column) -> Column:
        inner_digest = unhex(sha2(concat(inner_key, message.cast("binary")), 256))
        return sha2(concat(outer_key, inner_digest), 256)

    return sign
