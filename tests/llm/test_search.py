import math

import numpy as np
import pytest

from tests.llm.corpus import EMBEDDING_SCHEMA, table
from tillwatch.llm import search
from tillwatch.llm.block_max import BLOCK_SIZE, BlockIndex, top_inner_products
from tillwatch.llm.kmeans_tree import KMeansTree
from tillwatch.llm.neighbours import NeighbourIndex, TreeSettings, nearest_neighbours

EDGE_CASE_ROWS = [
    *[
        (0, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (3, [1.0, 1.0, 2.0]),
    ],
    *[(4, [0.0, 0.0]), (5, []), (6, None), (7, [1.0, None]), (8, [math.nan, 1.0])],
    *[(9, [-math.inf, 1.0]), (None, [1.0, 2.0]), (10, [1e30, 0.0]), (11, [-0.5, -0.1])],
]


def make_embeddings_df(spark, matrix):
    return table(spark, enumerate(matrix.tolist()), EMBEDDING_SCHEMA)


def make_clustered_vectors(num_clusters, cluster_size, seed=0):
    rng = np.random.default_rng(seed)
    centroids = np.repeat(rng.normal(size=(num_clusters, 16)), cluster_size, axis=0)
    return centroids + rng.normal(scale=0.2, size=centroids.shape)


def brute_force_top_k(costs, query_id, k=10):
    return [
        vec_id
        for vec_id in np.argsort(costs, kind="stable").tolist()
        if vec_id != query_id
    ][:k]


@pytest.mark.parametrize("spread", [1, 3, 2**29])
def test_block_index_matches_brute_force_with_ties_and_large_weights(spread):
    matrix = np.random.default_rng(spread).integers(-spread, spread + 1, (203, 5))
    index = BlockIndex(np.arange(len(matrix))[::-1], matrix[::-1])
    for query_id, query in enumerate(matrix):
        ids, scores = index.top(query, 10, query_id)
        assert ids.tolist() == brute_force_top_k(-(matrix @ query), query_id)
        assert scores.tolist() == (matrix[ids] @ query).tolist()


def test_block_index_prunes_most_blocks_for_clustered_vectors():
    matrix = np.floor(1024 * make_clustered_vectors(100, 40)).astype(np.int64)
    index = BlockIndex(np.arange(len(matrix)), matrix)
    assert index.top(matrix[0], 10, 0)[0].tolist() == brute_force_top_k(
        -(matrix @ matrix[0]), 0
    )
    assert index.blocks_scored < 0.1 * len(matrix) / BLOCK_SIZE


def test_top_inner_products_matches_brute_force_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(search, "QUERIES_PER_TILE", 8)
    matrix = np.round(make_clustered_vectors(30, 50), 1)
    matrix[::3] = matrix[0]
    embeddings_df = make_embeddings_df(spark, matrix)
    quantized = np.floor(4 * matrix).astype(np.int64)
    actual = top_inner_products(
        embeddings_df, embeddings_df.filter("vec_id % 50 = 0"), 10, scale=4
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (query_id, rank, vec_id, quantized[query_id] @ quantized[vec_id])
        for query_id in range(0, len(matrix), 50)
        for rank, vec_id in enumerate(
            brute_force_top_k(-(quantized @ quantized[query_id]), query_id), 1
        )
    ]


def test_top_inner_products_handles_edge_cases(spark):
    embeddings_df = table(
        spark,
        EDGE_CASE_ROWS,
        EMBEDDING_SCHEMA,
        clashing=["vector", "shard", "score", "rank"],
    )
    actual = top_inner_products(
        embeddings_df, embeddings_df.filter("vec_id IN (0, 6, 7, 8, 10)"), 10, 1
    ).collect()
    expected_hits = [(1, 5), (2, 3), (3, 3), (4, 0), (5, 0), (11, -3)]
    assert sorted(map(tuple, actual)) == [
        (0, rank, *hit) for rank, hit in enumerate(expected_hits, 1)
    ]


def test_traversal_starts_at_query_leaf_and_visits_each_leaf_once():
    matrix = make_clustered_vectors(20, 50)
    tree = KMeansTree.fit(matrix, branching=4, leaf_size=10)
    leaves = [node for node, children in enumerate(tree.children) if not children]
    for query, query_leaf in zip(matrix[::97], tree.leaves_of(matrix[::97])):
        visit_order = list(tree.best_bins_first(query))
        assert visit_order[0] == query_leaf and sorted(visit_order) == leaves


def test_calibrated_recall_holds_for_unseen_queries_and_oversized_leaf_is_split(spark):
    matrix = make_clustered_vectors(60, 50)
    matrix[1::3] = matrix[1]
    embeddings_df = make_embeddings_df(spark, matrix)
    index = NeighbourIndex(
        embeddings_df, TreeSettings(sample_size=1500, branching=4, leaf_size=6)
    )
    shard_sizes = [
        row["count"] for row in index.rows.groupBy("shard").count().collect()
    ]
    assert sum(shard_sizes) == len(matrix) and max(shard_sizes) < 1.3 * len(
        matrix
    ) / len(shard_sizes)

    leaf_visits, recall = index.calibrate(
        embeddings_df.filter("vec_id % 10 = 1"), 10, recall=0.95
    )
    assert (
        recall >= 0.95
        and leaf_visits < 0.2 * index.rows.select("leaf").distinct().count()
    )
    hits = sorted(
        index.search(embeddings_df.filter("vec_id % 10 = 0"), 10, leaf_visits).collect()
    )
    assert [row[:2] for row in hits] == [
        (q, r) for q in range(0, 3000, 10) for r in range(1, 11)
    ]
    distances = {
        query_id: np.linalg.norm(matrix - matrix[query_id], axis=1)
        for query_id in range(0, 3000, 10)
    }
    ground_truth = {
        query_id: brute_force_top_k(costs, query_id)
        for query_id, costs in distances.items()
    }
    assert np.mean([row.vec_id in ground_truth[row.query_id] for row in hits]) >= 0.9
    assert all(
        row.score == pytest.approx(distances[row.query_id][row.vec_id]) for row in hits
    )
    assert hits == sorted(hits, key=lambda row: (row.query_id, row.score, row.vec_id))


def test_nearest_neighbours_handles_edge_cases(spark):
    embeddings_df = table(
        spark,
        EDGE_CASE_ROWS,
        EMBEDDING_SCHEMA,
        clashing=["vector", "leaf", "shard", "count"],
    )
    queries_df = embeddings_df.filter("vec_id IN (0, 4, 5, 6, 7, 8, 9)")
    actual = nearest_neighbours(
        embeddings_df, queries_df, 10, settings=TreeSettings(3, 2, 1)
    ).collect()
    assert [row[:3] for row in sorted(actual)] == [
        (0, rank, vec_id) for rank, vec_id in enumerate([1, 3, 11, 2, 10], 1)
    ]


def test_empty_table_returns_no_hits(spark):
    empty_df = table(spark, [], EMBEDDING_SCHEMA)
    queries_df = table(spark, EDGE_CASE_ROWS, EMBEDDING_SCHEMA)
    assert top_inner_products(empty_df, queries_df, 10, 1).collect() == []
    assert nearest_neighbours(empty_df, empty_df, 10).collect() == []


def test_score_lower_bound_from_another_shard_prunes_blocks_but_keeps_ties():
    ids, query = np.arange(800), np.array([1, 1])
    index = BlockIndex(ids, np.stack([ids // 2, np.zeros_like(ids)], axis=1))
    assert len(index.top(query, 10, -1, floor=400)[0]) == index.blocks_scored == 0
    assert index.top(query, 10, -1, floor=399)[0].tolist() == [798, 799]
    assert index.blocks_scored == 1
