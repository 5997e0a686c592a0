"""Exact top-k search by inner product with block-max pruning (Mallia, Suel and Tonellotto, 2024).

Documents with adjacent ids form a block, which stores their vectors as a forward index along with
the maximum of each term. Each dimension maps to two terms, itself and its negation, so weights may
have either sign. The inner product of the query weights and a block's maxima is an upper bound on
the block's scores. Blocks are scored in descending order of upper bound until a bound falls below
the k-th best score.

Each query first searches the shard its own id maps to. The k-th best score from that shard is the
pruning threshold for all other shards, so a shard whose bounds are all lower scores no blocks.

Similarity between adjacent documents affects how much is pruned, but not the result.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    transform,
    when,
)

from tillwatch.llm.search import (
    top_k_hits,
    search_tiles,
    choose_shard_count,
    build_tile_matrices,
    filter_valid_vectors,
)
from tillwatch.sources.scratch import materialize

BLOCK_SIZE = 8

# Number of consecutive ids assigned to the same shard, so that blocks preserve id locality.
IDS_PER_RUN = 128

# Bounds are summed as doubles, so each term gets this relative margin to cover rounding error.
_ROUNDING_MARGIN = 1e-12

_NO_THRESHOLD = -(2**63)

_HIT_COLUMNS = ("query_id", "vec_id", "score")


class BlockIndex:
    """Block-max index for one shard. ``blocks_scored`` counts unpruned blocks across searches."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, block_size: int = BLOCK_SIZE
    ):
        # Pad the last block by repeating its last document, which does not change its maxima.
        slots = np.arange(len(ids) + -len(ids) % block_size).reshape(-1, block_size)
        doc_indices = np.argsort(ids).take(slots, mode="clip")
        self._filled = slots < len(ids)
        self._ids = ids[doc_indices]
        self._forward = vectors[doc_indices]
        maxima = np.hstack([self._forward.max(axis=1), -self._forward.min(axis=1)])
        self._maxima = maxima + _ROUNDING_MARGIN * np.abs(maxima)
        self.blocks_scored = 0

    def top(
        self, query: np.ndarray, k: int, excluded_id: int, floor: int = _NO_THRESHOLD
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids and scores at or above ``floor``; ties go to the smaller id."""
        upper_bounds = self._maxima @ np.concatenate([query, -query]).clip(min=0)
        block_order = np.argsort(-upper_bounds)
        ids = scores = np.empty(0, np.int64)
        threshold, offset = floor, 0
        # Score blocks in growing batches to amortize the fixed overhead of each iteration.
        while (
            offset < len(block_order) and upper_bounds[block_order[offset]] >= threshold
        ):
            batch = block_order[offset : offset + min(offset + 1, 256)]
            blocks = batch[upper_bounds[batch] >= threshold]
            offset = offset + len(batch)
            self.blocks_scored += len(blocks)
            batch_scores = np.einsum("bdt,t->bd", self._forward[blocks], query)
            batch_ids = self._ids[blocks]
            is_candidate = (
                (batch_scores >= threshold)
                & self._filled[blocks]
                & (batch_ids != excluded_id)
            )
            if is_candidate.any():
                ids = np.append(ids, batch_ids[is_candidate])
                scores = np.append(scores, batch_scores[is_candidate])
                top_indices = np.lexsort((ids, -scores))[:k]
                ids = ids[top_indices]
                scores = scores[top_indices]
                threshold = scores[-1] if len(top_indices) == k else threshold
        return ids, scores


def top_inner_products(
    corpus_df: DataFrame, queries_df: DataFrame, k: int, scale: int
) -> DataFrame:
    """Return each query's top ``k`` hits as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Each component ``x``
    is quantized to ``floor(scale * x)``, and the score is the inner product of the integer vectors.
    A query never matches its own id, returns all rows if there are fewer than ``k``, and breaks
    ties by the smaller id. Vectors are excluded if ``filter_valid_vectors`` rejects them or their
    squared norm would overflow a long. Shorter vectors are zero-padded. If either input is empty,
    the result is empty.
    """

    def search_tile(tile_docs: pa.Table, tile_queries: pa.Table) -> pa.Table:
        hits = [np.empty((len(_HIT_COLUMNS), 0), np.int64)]
        if len(tile_docs):
            doc_vectors, query_vectors = build_tile_matrices(tile_docs, tile_queries)
            index = BlockIndex(tile_docs["vec_id"].to_numpy(), doc_vectors)
            query_ids, thresholds = (
                tile_queries[name].to_pylist() for name in ("query_id", "floor")
            )
            for query_id, threshold, query in zip(query_ids, thresholds, query_vectors):
                ids, scores = index.top(query, k, query_id, threshold)
                hits.append(np.stack([np.full_like(ids, query_id), ids, scores]))
        return pa.table(dict(zip(_HIT_COLUMNS, np.hstack(hits))))

    docs_df = materialize(_quantize_vectors(corpus_df, scale))
    num_shards = choose_shard_count(corpus_df.sparkSession, docs_df.count())
    shard_col = pmod(F.hash(expr(f"vec_id DIV {IDS_PER_RUN}")), lit(num_shards)).alias(
        "shard"
    )

    def search_shards(probes_df: DataFrame) -> DataFrame:
        schema = ", ".join(f"{name} long" for name in _HIT_COLUMNS)
        return search_tiles(
            docs_df.select("*", shard_col), probes_df, search_tile, schema
        )

    sharded_queries_df = _quantize_vectors(queries_df, scale).select("*", shard_col)
    sharded_queries_df = materialize(
        sharded_queries_df.withColumnRenamed("vec_id", "query_id")
    )
    local_hits_df = materialize(
        search_shards(sharded_queries_df.withColumn("floor", lit(_NO_THRESHOLD)))
    )

    kth_score = when(count("*") == k, F.min("score")).alias("floor")
    with_threshold_df = sharded_queries_df.join(
        local_hits_df.groupBy("query_id").agg(kth_score), "query_id", "left"
    )
    with_threshold_df = with_threshold_df.withColumn(
        "floor", coalesce("floor", lit(_NO_THRESHOLD))
    )
    other_shards = array_remove(sequence(lit(0), lit(num_shards - 1)), col("shard"))
    cross_shard_hits_df = search_shards(
        with_threshold_df.withColumn("shard", explode(other_shards))
    )
    return top_k_hits(local_hits_df.union(cross_shard_hits_df), k, desc("score"))


def _quantize_vectors(df: DataFrame, scale: int) -> DataFrame:
    """Quantize vectors to integers, dropping those whose squared norm would overflow a long.

    By the Cauchy-Schwarz inequality, no inner product of the remaining vectors can overflow.
    """
    quantized = transform("vector", lambda x: F.floor(x * scale))
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    vectors_df = filter_valid_vectors(df).select("vec_id", quantized.alias("vector"))
    return vectors_df.filter(squared_norm < 2.0**63 * (1 - _ROUNDING_MARGIN))
