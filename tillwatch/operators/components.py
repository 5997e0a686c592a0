"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node merges into the node with the lowest hash among itself and its
neighbours. Reseeding the hash each time removes a constant fraction of the nodes in expectation,
so a chain of n nodes takes about log n iterations, each smaller than the last. Neighbours are
aggregated map-side and never collected, so nodes may have any degree. Once the edge count fits in
a single task, that task runs union-find in place of the remaining iterations.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tillwatch.operators.joins import lookup
from tillwatch.sources.scratch import materialize, working_copies

EDGES_PER_TASK = 200_000


def connected_components(
    links_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``component`` for every node in a two-column edge list.

    Each component is identified by one of its nodes. Nodes with only self-loops are excluded.
    """
    with working_copies(links_df.sparkSession) as materialize_temp:
        edges_df = materialize_temp(_simplify_edges(links_df.toDF("node", "other")))
        mappings = []
        while edges_df.count() > edges_per_task:
            mappings.append(
                mapping_df := materialize_temp(
                    _choose_merges(edges_df, seed=len(mappings))
                )
            )
            edges_df = materialize_temp(
                _simplify_edges(
                    _relabel_and_reverse_edges(
                        _relabel_and_reverse_edges(edges_df, mapping_df), mapping_df
                    )
                )
            )

        # Propagate component labels from the last (smallest) iteration back to the first.
        components_df = _merge_with_union_find(edges_df)
        for mapping_df in reversed(mappings):
            joined_df = lookup(
                mapping_df, components_df.withColumnRenamed("node", "into"), ["into"]
            )
            components_df = joined_df.select(
                "node", coalesce("component", "into").alias("component")
            )
        return materialize(components_df)


def _simplify_edges(edges_df: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    endpoints = [
        least("node", "other").alias("node"),
        greatest("node", "other").alias("other"),
    ]
    return edges_df.filter(col("node") != col("other")).select(*endpoints).distinct()


def _choose_merges(edges_df: DataFrame, seed: int) -> DataFrame:
    ranked_endpoints = [
        struct(xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("name"))
        for endpoint in ("node", "other")
    ]
    candidates_df = edges_df.select(
        explode(array("node", "other")).alias("node"),
        least(*ranked_endpoints).alias("offer"),
    )
    return candidates_df.groupBy("node").agg(F.min("offer")["name"].alias("into"))


def _relabel_and_reverse_edges(edges_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Relabel one endpoint of each edge and swap the two, so a second call relabels the other."""
    return (
        lookup(edges_df, mapping_df, ["node"])
        .select("other", "into")
        .toDF("node", "other")
    )


def _merge_with_union_find(edges_df: DataFrame) -> DataFrame:
    """Run union-find on edges that fit in one task. A component's id is its smallest node."""

    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent = {}

        def find_root(node):
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for batch in batches:
            for endpoints in zip(*batch.to_pydict().values()):
                min_root, max_root = sorted(map(find_root, endpoints))
                parent[max_root] = min_root
        if parent:
            yield pa.record_batch(
                [list(parent), list(map(find_root, parent))], batch.schema
            )

    return (
        edges_df.coalesce(1)
        .mapInArrow(union_find, edges_df.schema)
        .toDF("node", "component")
    )
