"""Approximate nearest neighbour search by Euclidean distance, using a k-means tree.

The tree is fitted on a bounded sample, and every row is then assigned to a leaf. Leaves are
concatenated and split into equal-sized shards, so a skewed leaf spans multiple shards.
Each query traverses the tree best-bin-first and is routed to the shards of the leaves it visits.
The number of leaf visits is increased until a sample of queries reaches the target recall,
measured against brute-force search.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    asc,
    broadcast,
    exists,
    expr,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from tillwatch.llm.arrays import lengths_to_offsets, concat_ranges
from tillwatch.llm.kmeans_tree import KMeansTree
from tillwatch.llm.search import (
    as_matrix,
    top_k_hits,
    search_tiles,
    choose_shard_count,
    build_tile_matrices,
    filter_valid_vectors,
)
from tillwatch.sources.scratch import materialize

# Each calibration step multiplies the number of leaf visits by this factor.
PROBE_GROWTH_FACTOR = 1.1

# Floating-point error bound for distances from inner products, relative to the squared norms.
_ROUNDING_MARGIN = 1e-12


@dataclass(frozen=True)
class TreeSettings:
    """K-means tree parameters. ``sample_size`` caps the training rows, and so the tree size."""

    sample_size: int = 32_768
    branching: int = 16
    leaf_size: int = 24


class Calibration(NamedTuple):
    """The number of leaves to visit per query and the recall measured at that setting."""

    leaf_visits: int
    recall: float


@dataclass(frozen=True)
class IndexLayout:
    """Maps leaves to equal-sized shards. Leaf ``n`` spans ``[offsets[n], offsets[n + 1])``."""

    tree: KMeansTree
    offsets: list[int]
    shard_size: int

    def filled_leaves(self, query: np.ndarray) -> Iterator[int]:
        """Yield the non-empty leaves in best-bin-first order."""
        offsets = self.offsets
        return (
            n for n in self.tree.best_bins_first(query) if offsets[n + 1] > offsets[n]
        )

    def route(
        self, query: np.ndarray, leaf_visits: int, least_rows: int
    ) -> dict[int, list[int]]:
        """Group a query's leaves by shard, visiting more if needed to cover ``least_rows`` rows."""
        leaves_by_shard, num_rows = defaultdict(list), 0
        for num_visited, leaf in enumerate(self.filled_leaves(query)):
            if num_visited >= leaf_visits and num_rows >= least_rows:
                break
            start, end = self.offsets[leaf : leaf + 2]
            num_rows += end - start
            for shard in range(
                start // self.shard_size, (end - 1) // self.shard_size + 1
            ):
                leaves_by_shard[shard].append(leaf)
        return leaves_by_shard


class NeighbourIndex:
    """Vector index over a table with ``vec_id`` and ``embedding``, organized by leaf and shard.

    Only non-zero vectors that pass ``filter_valid_vectors`` are indexed or used as queries.
    Shorter vectors are zero-padded, and other columns are ignored.
    """

    def __init__(self, df: DataFrame, settings: TreeSettings = TreeSettings()):
        spark = df.sparkSession
        vectors_df = materialize(_filter_searchable_vectors(df))
        num_rows = vectors_df.count()
        sample = _sample(vectors_df, num_rows, settings.sample_size).toArrow()["vector"]
        tree = KMeansTree.fit(as_matrix(sample), settings.branching, settings.leaf_size)

        @arrow_udf("int")
        def assign_leaf(vectors: pa.Array) -> pa.Array:
            return pa.array(tree.leaves_of(as_matrix(vectors, tree.width)))

        assigned_df = materialize(vectors_df.withColumn("leaf", assign_leaf("vector")))
        # Safe to collect: one row per leaf, and the sample size bounds the number of leaves.
        leaf_counts = assigned_df.groupBy("leaf").count().toArrow()
        sizes = np.zeros(len(tree.centres), np.int64)
        sizes[leaf_counts["leaf"].to_numpy()] = leaf_counts["count"].to_numpy()
        offsets = lengths_to_offsets(sizes)
        shard_size = max(1, math.ceil(num_rows / choose_shard_count(spark, num_rows)))
        self._layout = IndexLayout(tree, offsets.tolist(), shard_size)

        leaf_counts = leaf_counts.append_column(
            "start", pa.array(offsets[leaf_counts["leaf"].to_numpy()])
        )
        leaves_df = broadcast(spark.createDataFrame(leaf_counts))
        shard = expr(
            f"int((start + pmod(xxhash64(vec_id), count)) DIV {shard_size}) AS shard"
        )
        self.rows = assigned_df.join(leaves_df, "leaf").select(
            "vec_id", "vector", "leaf", shard
        )

    def calibrate(
        self, queries: DataFrame, k: int, recall: float, sample_size: int = 256
    ) -> Calibration:
        """Increase leaf visits until up to ``sample_size`` queries reach ``recall`` at ``k``."""
        if not 0 < recall <= 1:
            raise ValueError("recall lies above 0 and is at most 1")
        vectors_df = materialize(_filter_searchable_vectors(queries))
        sample = materialize(_sample(vectors_df, vectors_df.count(), sample_size))
        true_leaves = defaultdict(list)
        for hit in self._nearest(
            sample, k, leaf_visits=len(self._layout.offsets)
        ).collect():
            true_leaves[hit.query_id].append(hit.leaf)

        # A true neighbour is found if and only if its leaf is visited.
        required_visits, sample = [], sample.toArrow()
        matrix = as_matrix(sample["vector"], self._layout.tree.width)
        for query_id, query in zip(sample["vec_id"].to_pylist(), matrix):
            leaf_ranks = {
                leaf: rank
                for rank, leaf in enumerate(self._layout.filled_leaves(query), 1)
            }
            required_visits.extend(leaf_ranks[leaf] for leaf in true_leaves[query_id])
        leaf_visits = 1
        required_visits = np.array(required_visits or [1])
        while (
            measured_recall := float(np.mean(required_visits <= leaf_visits))
        ) < recall:
            leaf_visits = math.ceil(leaf_visits * PROBE_GROWTH_FACTOR)
        return Calibration(leaf_visits, measured_recall)

    def search(self, queries: DataFrame, k: int, leaf_visits: int) -> DataFrame:
        """Return the approximate ``k`` nearest neighbours of each query.

        The columns are ``query_id``, ``rank``, ``vec_id`` and ``score``, the exact distance. A
        query never matches its own id and returns all rows if there are fewer than ``k``. Ties are
        broken by the smaller id. The result is empty if the index or the query set is empty.
        """
        return self._nearest(_filter_searchable_vectors(queries), k, leaf_visits).drop(
            "leaf"
        )

    def _nearest(self, queries: DataFrame, k: int, leaf_visits: int) -> DataFrame:
        layout = self._layout

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), 64):
                    yield _route_queries_to_shards(
                        batch.slice(start, 64), layout, leaf_visits, least_rows=k + 1
                    )

        def scan_shard(rows: pa.Table, shard_queries: pa.Table) -> pa.Table:
            return _scan_leaves(rows, shard_queries, k)

        schema = "query_id long, vector array<double>, shard int, leaves array<int>"
        routed_df = materialize(queries.mapInArrow(route_batches, schema))
        schema = "query_id long, vec_id long, score double, leaf int"
        hits_df = search_tiles(self.rows, routed_df, scan_shard, schema)
        return top_k_hits(hits_df, k, asc("score"))


def nearest_neighbours(
    df: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Build, calibrate and search an index, adding the calibration results to every row."""
    index = NeighbourIndex(df, settings)
    leaf_visits, measured_recall = index.calibrate(queries, k, recall)
    calibration_cols = {
        "leaf_visits": lit(leaf_visits),
        "calibrated_recall": lit(measured_recall),
    }
    return index.search(queries, k, leaf_visits).withColumns(calibration_cols)


def _filter_searchable_vectors(df: DataFrame) -> DataFrame:
    return filter_valid_vectors(df).filter(
        exists("vector", lambda component: component != 0)
    )


def _sample(df: DataFrame, num_rows: int, sample_size: int) -> DataFrame:
    """Deterministically sample up to ``sample_size`` rows, regardless of partitioning."""
    uniform = shiftrightunsigned(xxhash64("vec_id", lit("sample")), 11) / 2**53
    return (
        df.filter(uniform * num_rows < 2 * sample_size)
        .orderBy(uniform, "vec_id")
        .limit(sample_size)
    )


def _route_queries_to_shards(
    queries: pa.RecordBatch, layout: IndexLayout, leaf_visits: int, least_rows: int
) -> pa.RecordBatch:
    """Return one row per (query, shard) pair, listing the leaves to visit in that shard."""
    matrix = as_matrix(queries["vector"], layout.tree.width)
    routes = [layout.route(query, leaf_visits, least_rows) for query in matrix]
    shard_leaves = [entry for route in routes for entry in route.items()]
    query_indices = np.repeat(np.arange(len(queries)), [len(route) for route in routes])
    return pa.record_batch(
        {
            "query_id": queries["vec_id"].take(query_indices),
            "vector": queries["vector"].take(query_indices),
            "shard": pa.array([shard for shard, _ in shard_leaves], pa.int32()),
            "leaves": pa.array(
                [leaves for _, leaves in shard_leaves], pa.list_(pa.int32())
            ),
        }
    )


def _scan_leaves(rows: pa.Table, shard_queries: pa.Table, k: int) -> pa.Table:
    """Return each query's ``k`` nearest rows among the leaves it visits in one shard."""
    rows = rows.sort_by("leaf")
    ids = rows["vec_id"].to_numpy()
    leaves = rows["leaf"].to_numpy()
    query_ids = shard_queries["query_id"].to_numpy()
    vectors, queries = build_tile_matrices(rows, shard_queries)
    squared_norms = np.square(vectors).sum(axis=1)

    neighbours, scores = [], []
    for query_id, query, query_leaves in zip(
        query_ids, queries, shard_queries["leaves"].to_numpy()
    ):
        starts = leaves.searchsorted(query_leaves)
        candidates = concat_ranges(
            starts, leaves.searchsorted(query_leaves, "right") - starts
        )
        candidates = candidates[ids[candidates] != query_id]
        if len(candidates) > k:
            # Prune most candidates with cheap inner products before computing exact distances.
            estimates = squared_norms[candidates] - 2 * (
                vectors.take(candidates, axis=0) @ query
            )
            margin = _ROUNDING_MARGIN * (squared_norms[candidates] + query @ query)
            candidates = candidates[
                ~(estimates - margin > np.partition(estimates + margin, k - 1)[k - 1])
            ]
        distances = np.sqrt(np.square(vectors[candidates] - query).sum(axis=1))
        top_k = np.lexsort((ids[candidates], distances))[:k]
        neighbours.append(candidates[top_k])
        scores.append(distances[top_k])

    hits = np.concatenate(neighbours)
    return pa.table(
        {
            "query_id": np.repeat(query_ids, [len(top_k) for top_k in neighbours]),
            "vec_id": ids[hits],
            "score": np.concatenate(scores),
            "leaf": leaves[hits],
        }
    )
