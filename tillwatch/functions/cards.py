"""Column expressions for card numbers and their ``tok_<BIN>_<twelve hex digits>`` tokens."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    nullif,
    regexp_extract,
    repeat,
    substring,
    translate,
    when,
)

BIN_DIGITS = 6


def token_bin(card_token: Column | str) -> Column:
    """Extract the BIN from a card token, or return null if the token is malformed."""
    return nullif(regexp_extract(card_token, r"\Atok_([0-9]{6})_", 1), lit(""))


def is_card_number(text: Column) -> Column:
    """Check whether the text is 13 to 19 digits, ignoring spaces and hyphens."""
    return text.rlike(r"\A[ -]*+(?:[0-9][ -]*+){13,19}\z")


def extract_card_digits(text: Column) -> Column:
    """Strip separators from a card number, or return null if the text is not a card number."""
    return when(is_card_number(text), translate(text, " -", ""))


def mask_digits(digits: Column) -> Column:
    """Mask all but the first six and last four digits of a card number with asterisks."""
    mask = repeat(lit("*"), length(digits) - BIN_DIGITS - 4)
    return concat(substring(digits, 1, BIN_DIGITS), mask, substring(digits, -4, 4))
