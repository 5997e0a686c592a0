"""CASE WHEN expressions and lookups in small literal maps."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import create_map, lit, when


def first_match(cases: Iterable[tuple[Column, Any]], otherwise: Any = None) -> Column:
    """Return the value of the first case whose condition is true."""
    first_case, *remaining_cases = cases
    case_expr = when(*first_case)
    for condition, value in remaining_cases:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(otherwise)


def map_lookup(key: Column, mapping: Mapping) -> Column:
    """Look up the key in the mapping, returning null if absent. The key is evaluated once."""
    return create_map(*(lit(part) for item in mapping.items() for part in item))[key]
