"""Dominance sums over the rows that precede a row in two orderings, e.g. arrival and event time.

A window frame cannot express this, and a self-join would be quadratic in the rows per key.
"""

import math
import sys
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from tillwatch.sources.schemas import BIGINT, schema_of

# Small groups are bucketed so that each UDF call processes about this many rows.
ROWS_PER_CALL = 50_000

# Pickle this module by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def with_dominated_weight(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    value_col: str,
    weight_col: str,
    lags: Mapping[str, int],
    estimated_rows: int,
) -> DataFrame:
    """Add one column per lag, summing ``weight_col`` over the dominated rows in each row's group.

    A row dominates those whose ``order_col`` is at most its own and whose ``value_col`` is at most
    its own minus the lag. Both columns must be integers, unique as a pair within a group, and lags
    must be non-negative. The caller must ensure that each group fits in one task.
    ``estimated_rows`` only determines the number of UDF calls.
    """
    group_cols, output_cols, lag_values = (
        list(group_cols),
        list(lags),
        list(lags.values()),
    )
    schema = schema_of(df.schema, **dict.fromkeys(output_cols, BIGINT))
    # Input timestamps are tagged with the session time zone, but output must be tagged as UTC.
    arrow_schema = to_arrow_schema(schema)

    def add_sums(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [(name, "ascending") for name in [*group_cols, order_col, value_col]]
        )
        group_starts = _group_starts(table.select(group_cols))
        sums = _dominance_sums(
            group_starts,
            table[value_col].to_numpy(),
            table[weight_col].to_numpy(),
            lag_values,
        )
        for name, column in zip(output_cols, sums):
            table = table.append_column(name, pa.array(column))
        return table.drop_columns("_call").cast(arrow_schema)

    num_buckets = math.ceil(max(estimated_rows, 1) / ROWS_PER_CALL)
    bucketed_df = df.withColumn("_call", pmod(xxhash64(*group_cols), lit(num_buckets)))
    return bucketed_df.groupBy("_call").applyInArrow(add_sums, schema)


def _group_starts(keys: pa.Table) -> np.ndarray:
    """Return the start index of each row's group. ``keys`` must be sorted."""
    is_group_start = np.zeros(len(keys), dtype=bool)
    for column in keys.columns:
        is_group_start[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy()
    return np.maximum.accumulate(np.where(is_group_start, np.arange(len(keys)), 0))


def _dominance_sums(
    group_starts: np.ndarray,
    values: np.ndarray,
    weights: np.ndarray,
    lags: Sequence[int],
) -> np.ndarray:
    """Compute one row of dominance sums per lag, in O(n log² n).

    Each prefix of a group is split into power-of-two blocks, one per set bit of its length. For
    each block size, all blocks are sorted by value together and then binary searched.
    """
    num_rows = len(values)
    distinct_values, ranks = np.unique(values, return_inverse=True)
    rank_limits = np.searchsorted(
        distinct_values, values - np.array(lags)[:, None], side="right"
    )
    group_positions = np.arange(num_rows) - group_starts
    prefix_lengths = group_positions + 1
    sums = np.zeros(rank_limits.shape, dtype=np.int64)
    for bit in range(int(prefix_lengths.max()).bit_length()):
        block_size = 1 << bit
        sort_keys = (
            group_starts + group_positions // block_size * block_size
        ) * num_rows + ranks
        sort_order = np.argsort(sort_keys)
        prefix_sums = np.concatenate([[0], np.cumsum(weights[sort_order])])
        query_rows = np.flatnonzero(prefix_lengths & block_size)
        block_starts = (
            group_starts[query_rows]
            + (prefix_lengths[query_rows] // block_size - 1) * block_size
        )
        range_ends = np.searchsorted(
            sort_keys[sort_order], block_starts * num_rows + rank_limits[:, query_rows]
        )
        sums[:, query_rows] += prefix_sums[range_ends] - prefix_sums[block_starts]
    return sums
