"""Sums, means and ratios with the platform's rules for nulls, zeros and money."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    lit,
    pmod,
    try_divide,
    when,
)

MONEY_TOTAL_TYPE = "decimal(22,2)"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return when(F.abs(value) < float("inf"), _to_column(value))


def floor_div(value: Column, divisor: int) -> Column:
    """Perform integer floor division, exact for any bigint."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def total(value: Column | str) -> Column:
    """Return the sum, or 0 for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def to_money(amount: Column | str) -> Column:
    """Cast an amount to ``MONEY_TOTAL_TYPE``, treating null as 0."""
    return coalesce(_to_column(amount), lit(0)).cast(MONEY_TOTAL_TYPE)


def sum_money(amount: Column | str) -> Column:
    """Return the exact sum of decimal amounts, or 0 for empty or all-null input."""
    return to_money(F.sum(amount))


def ratio(part: Column | str, whole: Column | str) -> Column:
    """Return ``part / whole`` as a double, or null if ``whole`` is 0 or either is null."""
    return try_divide(_to_column(part).cast("double"), _to_column(whole).cast("double"))


def ratio_or_zero(part: Column | str, whole: Column | str) -> Column:
    """Return ``part / whole`` as a double, or 0 if ``whole`` is 0 or either is null."""
    return coalesce(ratio(part, whole), lit(0.0))


def growth(current: Column | str, previous: Column | str) -> Column:
    """Return the relative change from ``previous``, or 0 if ``previous`` is 0."""
    return ratio_or_zero(_to_column(current) - _to_column(previous), previous)


def share(condition: Column | str) -> Column:
    """Return the fraction of a group's rows for which the condition is true."""
    return ratio(count_if(condition), count("*"))


def decimal_mean(value: Column | str) -> Column:
    """Return the mean of decimals as a double; ``avg`` would round to the input scale plus four."""
    return ratio(F.sum(value), count(value))


def weighted_mean(mean_column: str, weight_column: str) -> Column:
    """Return the weighted average of stored means. A null mean counts as 0 and keeps its weight."""
    return ratio_or_zero(
        F.sum(col(mean_column) * col(weight_column)), F.sum(weight_column)
    )
