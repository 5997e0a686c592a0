"""Shared vector search helpers: input validation, bounded-size tiling and top-k ranking."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from tillwatch.operators.joins import broadcast_if_small, lookup
from tillwatch.sources.scratch import materialize

# A tile pairs one shard with a batch of queries. Both size limits are approximate.
ROWS_PER_SHARD = 65_536
QUERIES_PER_TILE = 4096


def filter_valid_vectors(rows: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` (``embedding`` cast to doubles) for the valid rows.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. The rest
    are deduplicated by id, keeping the greatest vector.
    """
    vector = col("embedding").cast("array<double>").alias("vector")
    vectors = rows.select(col("vec_id").cast("long"), vector)
    is_finite = forall("vector", lambda component: F.abs(component) < math.inf)
    valid_vectors = vectors.filter(isnotnull("vec_id") & is_finite)
    return valid_vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def choose_shard_count(spark: SparkSession, rows: int) -> int:
    """Choose enough shards to bound shard size and saturate the cluster. Results are unaffected."""
    return max(math.ceil(rows / ROWS_PER_SHARD), spark.sparkContext.defaultParallelism)


def as_matrix(vectors: pa.Array | pa.ChunkedArray, min_width: int = 1) -> np.ndarray:
    """Stack vectors as the rows of a zero-padded matrix with at least ``min_width`` columns."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    components = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)), components.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = components
    return matrix


def build_tile_matrices(
    rows: pa.Table, queries: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return a tile's row and query matrices, padded to the same width."""
    combined = as_matrix(
        pa.chunked_array([*rows["vector"].chunks, *queries["vector"].chunks])
    )
    return combined[: len(rows)], combined[len(rows) :]


def search_tiles(
    rows: DataFrame,
    probes: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``search_fn`` to the rows of each ``shard`` and the queries that probe it.

    A shard with many queries is replicated, and its queries are split across the replicas. A shard
    with no queries is skipped; one with no rows is passed to ``search_fn`` as an empty table.
    """
    replica_counts = probes.groupBy("shard").agg(
        ceil(count("*") / QUERIES_PER_TILE).alias("copies")
    )
    replica_counts = broadcast_if_small(materialize(replica_counts))
    all_replicas = explode(sequence(lit(0), col("copies") - 1))
    query_replica = pmod(xxhash64("query_id"), col("copies"))
    rows = lookup(rows, replica_counts, ["shard"], "inner").withColumn(
        "copy", all_replicas
    )
    probes = lookup(probes, replica_counts, ["shard"], "inner").withColumn(
        "copy", query_replica
    )
    grouped = [df.drop("copies").groupBy("shard", "copy") for df in (rows, probes)]
    return grouped[0].cogroup(grouped[1]).applyInArrow(search_fn, schema)


def top_k_hits(hits: DataFrame, k: int, order_by: Column) -> DataFrame:
    """Return each query's top ``k`` hits across tiles with their ``rank``; lower ids win ties.

    Spark limits each task to ``k`` hits per query before the shuffle.
    """
    rank = row_number().over(Window.partitionBy("query_id").orderBy(order_by, "vec_id"))
    other_columns = [name for name in hits.columns if name != "query_id"]
    return hits.select("query_id", rank.alias("rank"), *other_columns).filter(
        col("rank") <= k
    )
