"""Lookup joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
)

# A lookup table is broadcast up to this size, measured as JSON text.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# Streaming joins replicate larger lookup tables once per salt and spread each key across them.
SALTS = 64


def lookup(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Add the non-key columns of ``lookup_df``, which has one row per key, with a null-safe join.

    No broadcast hint is set: Spark broadcasts ``lookup_df`` if it is small enough, and otherwise
    shuffles and lets adaptive query execution (AQE) split skewed partitions. AQE can only do so
    when the join reads directly from two shuffles, which is not true of a plain join to a freshly
    aggregated side. Null-safe join keys force a separate shuffle on each side.
    """
    aliases = {name: f"_lookup_{name}" for name in key}
    join_conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Measure a materialized DataFrame and add a broadcast hint if it fits; larger ones shuffle.

    This helps when the other side of the join is large, since AQE would only learn the size
    after it had started shuffling both sides.
    """
    return (
        broadcast(materialized_df)
        if _measure_size_bytes(materialized_df) <= MAX_BROADCAST_BYTES
        else materialized_df
    )


def stream_lookup(
    stream: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    spread_by: str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Apply ``lookup`` to a streaming DataFrame, where stateful operators disable AQE.

    ``lookup_df`` is measured first and broadcast if it is small. Otherwise the join is salted by
    ``spread_by``, which should be a high-cardinality column.
    """
    if _measure_size_bytes(lookup_df) <= max_broadcast_bytes:
        return lookup(stream, broadcast(lookup_df), key)
    salted_df = stream.withColumn("_salt", pmod(F.hash(spread_by), lit(SALTS)))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(SALTS - 1)))
    )
    return lookup(salted_df, replicated_df, [*key, "_salt"]).drop("_salt")


def _measure_size_bytes(df: DataFrame) -> int:
    (size_bytes,) = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()
    return size_bytes or 0
