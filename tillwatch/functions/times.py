"""UTC timestamp arithmetic that is independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    left,
    length,
    lit,
    pmod,
    replace,
    substring,
    timestamp_micros,
    unix_micros,
    when,
)

from tillwatch.functions.numbers import floor_div

# Durations in microseconds, the unit of Spark's timestamps.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Accepted format: date, "T" or space, time, optional fractional seconds, optional "Z" or offset.
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_TIMESTAMP_PATTERN = rf"\A(?!0000)\d{{4}}-\d\d-\d\d[T ]{_HOUR_MINUTE}:[0-5]\d(?:\.\d+)?(?:Z|[+-]{_HOUR_MINUTE})?\z"


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC, treating naive datetimes as UTC."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def timestamp_literal(moment: datetime) -> Column:
    """Build a timestamp literal, treating naive datetimes as UTC."""
    return timestamp_micros(lit((as_utc(moment) - _EPOCH) // timedelta(microseconds=1)))


def is_instant(text: Column) -> Column:
    """Check whether the text is a valid ISO timestamp. A plain cast would be too permissive."""
    return (
        text.rlike(_ISO_TIMESTAMP_PATTERN)
        & substring(text, 1, 10).try_cast("date").isNotNull()
    )


def parse_instant(text: Column) -> Column:
    """Parse an ISO timestamp, assuming UTC if it has no offset. Return null for invalid input.

    The cast input always ends in "Z" and the offset is applied separately, because the cast
    defaults to the session time zone and rejects offsets of more than 18 hours.
    """

    def parse_utc_micros(naive_text: Column) -> Column:
        return unix_micros(concat(naive_text, lit("Z")).try_cast("timestamp"))

    sign = substring(text, -6, 1)
    hours, minutes = (
        substring(text, start, 2).try_cast("bigint") for start in (-5, -2)
    )
    offset = (hours * HOUR + minutes * MINUTE) * when(sign == "+", 1).otherwise(-1)
    adjusted = parse_utc_micros(left(text, length(text) - 6)) - offset
    micros = when(sign.isin("+", "-"), adjusted).otherwise(
        parse_utc_micros(replace(text, lit("Z")))
    )
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), timestamp_micros(micros))


def period_number(moment: Column | str, period_micros: int) -> Column:
    """Return the number of whole periods of ``period_micros`` from the epoch to the timestamp."""
    return floor_div(unix_micros(moment), period_micros)


def period_start(moment: Column | str, period_micros: int) -> Column:
    """Round a timestamp down to a multiple of ``period_micros``."""
    return timestamp_micros(period_number(moment, period_micros) * period_micros)


def utc_date(moment: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(period_number(moment, DAY).cast("int"))


def utc_hour(moment: Column | str) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return pmod(period_number(moment, HOUR), lit(24)).cast("int")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in microseconds."""
    return unix_micros(end) - unix_micros(start)
