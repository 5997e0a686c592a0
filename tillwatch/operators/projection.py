"""Prevent expensive column expressions from being evaluated more than once per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns behind a predicate pushdown barrier, so later filters do not recompute them.

    Spark pushes a filter below a projection by inlining the projected expressions, so a filter on
    a parsed field would parse each row again. Filters on a generator's output are not pushed down.

    Use this only for the expensive step. The columns are computed even if unused, and all in one
    generated method, which the JVM will not JIT-compile if it grows too large.
    """
    columns_struct = struct(*(expr.alias(name) for name, expr in columns.items()))
    return df.select("*", inline(array(columns_struct)))
