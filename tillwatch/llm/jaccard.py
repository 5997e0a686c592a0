"""Exact Jaccard similarity self-join on word shingles, using parity sketches (see ``parity``).

The number of sketch cells in which two similar sets differ is at most their *allowance*. By the
pigeonhole principle, any allowance + 1 cells of a set include one shared with each similar set.

1. Prefilter. Group all cells by value within each size band. A text with more unique cells than
   its allowance has no match. This eliminates most texts. Exact duplicates count as one text.
2. Join. Sketch the remaining texts more finely and join on their allowance + 1 rarest cells
   (prefix filtering). This excludes cells from common passages unless a text has little else.
3. Group. Merge overlapping buckets of equal cells into neighbourhoods, so that a set is shuffled
   once for all its candidates instead of once per cell.
4. Verify. Within tiles of bounded size, filter by Hamming distance, then compare the full sets.

Shingles are compared by 64-bit hashes and whole texts by 128 bits of SHA-256.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from tillwatch.llm import parity
from tillwatch.llm.arrays import apply_text_udf
from tillwatch.llm.parity import SimilarityConfig
from tillwatch.llm.steps import stored_steps
from tillwatch.operators.components import connected_components
from tillwatch.operators.joins import broadcast_if_small, lookup
from tillwatch.sources.scratch import Materializer, materialize

# Cells per allowed difference. The prefilter covers all texts and must be cheap; the join covers
# few and must be selective. Neither value affects the result.
SCREEN_FINENESS = 1.25
JOIN_FINENESS = 3.0

# Bands are independent, so their cells are shuffled in this many passes to limit the amount of
# shuffle data on disk at any time.
TURNS = 2

# Approximate limits on the sets and shingles per block. Each tile compares two blocks.
SETS_PER_BLOCK = 256
SHINGLES_PER_BLOCK = 1 << 21

_SCREEN_CELL_BITS = 48
_NEIGHBOURHOOD = ["band", "centre"]
_LINK = pa.schema(dict.fromkeys(["node", "other", "n_shared", "n_union"], pa.int64()))


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row to a near-duplicate cluster, a connected component of the similarity graph.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, ``component_size`` and ``text_id``.
    ``component_id`` is the smallest ``doc_id`` in the cluster. ``text_id`` is the smallest among
    exact duplicates, and is the id that ``find_similar_pairs`` uses.

    Only ``doc_id`` and ``text`` are read, and texts are not truncated. A text that is null or has
    no words has no shingles and matches nothing, not even an identical text. Each row is clustered
    by its own text, so duplicate rows and ids are preserved. ``component_id`` is null only if every
    id in the cluster is null. Empty input produces an empty result.
    """
    stats_df = materialize(_compute_shingle_stats(docs, similarity))
    return lookup(
        stats_df, _find_duplicate_clusters(docs, stats_df, similarity), ["text_key"]
    ).select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("component_size", lit(1)).alias("component_size"),
        coalesce("text_id", "doc_id").alias("text_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each cluster (see ``cluster_near_duplicates``).

    All columns are preserved, and duplicate rows are reduced to one. Texts with no words match
    nothing, so all of them are kept.
    """
    with stored_steps(docs.sparkSession) as materialize_step:
        clusters_df = _find_duplicate_clusters(
            docs, materialize_step(_compute_shingle_stats(docs, similarity)), similarity
        )
    clusters_df = broadcast_if_small(clusters_df)
    keyed_df = docs.select("doc_id", _text_key(), struct("*").alias("row"))
    singletons_df = keyed_df.join(clusters_df, "text_key", "anti").select("row")
    min_id_df = keyed_df.join(clusters_df, "text_key").filter(
        expr("doc_id <=> component_id")
    )
    canonical_df = (
        min_id_df.groupBy("class")
        .agg(min_by("row", "text_key").alias("row"))
        .select("row")
    )
    return singletons_df.union(canonical_df).select("row.*")


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return all similar pairs of distinct texts: ``doc_id``, ``other_id``, ``n_shared``, ``n_union``.

    Each text is identified by the smallest id among its exact duplicates, and ``doc_id`` is the
    smaller id of the pair. Edge cases are handled as in ``cluster_near_duplicates``. Prefer that
    function for large groups of near duplicates, where the number of pairs grows quadratically.
    """
    with stored_steps(docs.sparkSession) as materialize_step:
        stats_df = materialize_step(_compute_shingle_stats(docs, similarity))
        sets, members_df = _generate_candidates(
            docs, stats_df, similarity, materialize_step
        )
        unclustered_df = members_df.withColumns(
            {"label": col("node"), "main": lit(None).cast("long")}
        )
        tiles_df = _build_all_pairs_tiles(
            unclustered_df.withColumn("main_size", lit(0))
        )
        edges_df = _verify_candidates(
            tiles_df, sets, similarity, every_link=True
        ).distinct()
        ids_df = stats_df.groupBy("text_key").agg(F.min("doc_id").alias("id"))
        ids_df = sets.join(ids_df, "text_key").select("node", "id")
        pairs_df = lookup(
            lookup(edges_df, ids_df, ["node"]),
            ids_df.toDF("other", "other_id"),
            ["other"],
        )
        pair_ids = sort_array(array("id", "other_id"))
        pair_ids = pair_ids[0].alias("doc_id"), pair_ids[1].alias("other_id")
        return materialize(pairs_df.select(*pair_ids, "n_shared", "n_union"))


def _find_duplicate_clusters(
    docs: DataFrame, rows: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``text_id`` and the cluster key (``class``), id and size of each text with duplicates."""
    with stored_steps(docs.sparkSession) as materialize_step:
        sets, members_df = _generate_candidates(
            docs, rows, similarity, materialize_step
        )
        components_df = sets.join(
            _find_connected_components(sets, members_df, similarity, materialize_step),
            "node",
        )
        grouped_by_text = rows.filter("n_shingles > 0").groupBy("text_key")
        texts_df = grouped_by_text.agg(
            F.min("doc_id").alias("text_id"), count("*").alias("rows")
        )
        texts_df = texts_df.join(
            components_df.select("text_key", "component"), "text_key", "left"
        )
        cluster_key = coalesce(col("component").cast("string"), F.hex("text_key"))
        texts_df = texts_df.filter("rows > 1 OR component IS NOT NULL").withColumn(
            "class", cluster_key
        )
        clusters_df = texts_df.groupBy("class").agg(
            F.min("text_id").alias("component_id"),
            F.sum("rows").alias("component_size"),
        )
        return materialize(
            lookup(
                texts_df.select("text_key", "text_id", "class"), clusters_df, ["class"]
            )
        )


def _text_key() -> Column:
    return substring(unhex(sha2("text", 256)), 1, 16).alias("text_key")


def _compute_shingle_stats(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``text_key``, ``n_shingles`` and ``bands``, without cells."""
    sketches_df = docs.select("doc_id", _text_key(), _sketch(similarity, fineness=0))
    return sketches_df.select("doc_id", "text_key", "set.n_shingles", "set.bands")


def _sketch(
    similarity: SimilarityConfig,
    fineness: float,
    turn: int | None = None,
    with_shingles: bool = False,
) -> Column:
    """Build the ``set`` struct column: shingle count, cells per band and, optionally, shingles.

    If ``turn`` is given, cells are computed only for the bands in that pass.
    """

    def compute_cells(
        shingles: np.ndarray, band: int, allowance: int
    ) -> np.ndarray | None:
        if not fineness or turn not in (None, band % TURNS):
            return None
        num_cells = math.ceil(fineness * (similarity.allowance(2**band - 1) + 1))
        return parity.compute_join_keys(shingles, band, allowance, num_cells)

    def compute_sketches(texts: pa.Array) -> pa.Array:
        sets = list(parity.compute_shingle_sets(texts, similarity.shingle_words))
        bands = [
            [
                (*band, compute_cells(shingles, *band))
                for band in similarity.bands(len(shingles))
            ]
            for shingles in sets
        ]
        fields = {
            "band": pa.int32(),
            "allowance": pa.int64(),
            "cells": pa.list_(pa.int64()),
        }
        columns = {
            "n_shingles": pa.array(map(len, sets), pa.int64()),
            "bands": pa.array(bands, pa.list_(pa.struct(fields))),
            "shingles": pa.array(
                (s.tobytes() if with_shingles else None for s in sets), "binary"
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    bands_type = "array<struct<band: int, allowance: long, cells: array<long>>>"
    return apply_text_udf(
        compute_sketches,
        f"n_shingles long, bands {bands_type}, shingles binary",
        "text",
    ).alias("set")


def _generate_candidates(
    docs: DataFrame,
    rows: DataFrame,
    similarity: SimilarityConfig,
    materialize_step: Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate texts' shingle sets, keyed by node id, and their neighbourhoods."""
    candidate_keys_df = broadcast_if_small(
        _run_in_passes(
            partial(_prefilter_texts, docs, rows, similarity), materialize_step
        )
    )
    texts_df = docs.select(_text_key(), "text")
    candidates_df = texts_df.join(candidate_keys_df, "text_key", "semi").dropDuplicates(
        ["text_key"]
    )
    sketches_df = candidates_df.select(
        "text_key", _sketch(similarity, JOIN_FINENESS, with_shingles=True)
    )
    # Materialize the generated node ids before use, so that a task retry cannot change them.
    sets = materialize_step(
        sketches_df.select(
            monotonically_increasing_id().alias("node"), "text_key", "set.*"
        )
    )
    return sets, materialize_step(
        _build_neighbourhoods(
            _run_in_passes(partial(_select_prefix_cells, sets), materialize_step)
        )
    )


def _run_in_passes(
    step: Callable[[int], DataFrame], materialize_step: Materializer
) -> DataFrame:
    return reduce(
        DataFrame.union,
        (materialize_step(step(pass_index)) for pass_index in range(TURNS)),
    )


def _prefilter_texts(
    docs: DataFrame, rows: DataFrame, similarity: SimilarityConfig, turn: int
) -> DataFrame:
    """Return the keys of texts that have too few unique cells in some band to rule out a match.

    This is the only large shuffle, so it carries just ids and truncated cells. A cell is unique to
    a text if their minimum ids match and it occurs no more often than the text does. Hash
    collisions, and texts that share a minimum id, only add candidates to the join.
    """
    key_cols = ["doc_id", "band"]
    occurrence_aggs = F.min("doc_id").alias("doc_id"), count("*").alias("holders")
    sketches_df = docs.select(
        "doc_id", inline(_sketch(similarity, SCREEN_FINENESS, turn)["bands"])
    )
    cells_df = sketches_df.select(*key_cols, explode("cells").alias("cell"))
    cell_freq_df = cells_df.groupBy(
        col("cell").bitwiseAND(2**_SCREEN_CELL_BITS - 1), "band"
    ).agg(*occurrence_aggs)
    cells_per_doc_df = cell_freq_df.groupBy(*key_cols, "holders").agg(
        count("*").alias("own_cells")
    )

    doc_bands_df = rows.select("doc_id", "text_key", inline("bands")).filter(
        f"band % {TURNS} = {turn}"
    )
    texts_df = doc_bands_df.groupBy("text_key", "band", "allowance").agg(
        *occurrence_aggs
    )
    max_aggs = (F.max(name).alias(name) for name in ("allowance", "holders"))
    unique_ids_df = (
        texts_df.groupBy(key_cols)
        .agg(count("*").alias("texts"), *max_aggs)
        .filter("texts = 1")
    )
    unmatched_df = (
        unique_ids_df.join(cells_per_doc_df, [*key_cols, "holders"])
        .filter("own_cells > allowance")
        .select(key_cols)
    )
    return lookup(texts_df, unmatched_df, key_cols, "left_anti").select("text_key")


def _select_prefix_cells(sets: DataFrame, turn: int) -> DataFrame:
    """Return the cells in each set's prefix (its allowance + 1 rarest) that another set shares.

    All sets use the same cell ordering, so both prefixes of a similar pair contain the pair's first
    common cell. ``nearby`` is the smallest node that has any of the set's prefix cells.
    """
    sketches_df = sets.select("node", inline("bands")).filter(
        f"band % {TURNS} = {turn}"
    )
    cells_df = sketches_df.select(
        "node", "band", "allowance", explode("cells").alias("cell")
    )
    cell_freq_df = cells_df.groupBy("cell").agg(
        count("*").alias("holders"), F.min("node").alias("low")
    )
    node_window = Window.partitionBy("node", "band")
    rank = row_number().over(node_window.orderBy(asc_nulls_first("holders"), "cell"))
    ranked_df = lookup(
        cells_df, cell_freq_df.filter("holders > 1"), ["cell"]
    ).withColumn("rank", rank)
    prefix_df = ranked_df.filter("rank <= allowance + 1 AND holders > 1")
    return prefix_df.select(
        "node", "band", "cell", F.min("low").over(node_window).alias("nearby")
    )


def _build_neighbourhoods(prefix_df: DataFrame) -> DataFrame:
    """Return one row per ``node`` and neighbourhood, with the neighbourhood's ``size``.

    A bucket is never split across neighbourhoods.
    """
    centre = F.min("nearby").alias("centre")
    buckets_df = prefix_df.groupBy("cell").agg(count("*").alias("sets"), centre)
    assigned_df = lookup(prefix_df, buckets_df.filter("sets > 1"), ["cell"], "inner")
    members_df = assigned_df.select(*_NEIGHBOURHOOD, "node").distinct()
    sizes_df = members_df.groupBy(_NEIGHBOURHOOD).agg(count("node").alias("size"))
    return lookup(members_df, sizes_df, _NEIGHBOURHOOD)


def _find_connected_components(
    sets: DataFrame,
    members_df: DataFrame,
    similarity: SimilarityConfig,
    materialize_step: Materializer,
) -> DataFrame:
    """Find connected components, skipping comparisons between sets already known to be connected.

    The first pass resolves single-block neighbourhoods and connects most nodes in larger ones. The
    second compares the nodes outside each neighbourhood's largest component with all other members.
    """
    edges_df = materialize_step(
        _verify_candidates(
            _build_intra_block_tiles(members_df), sets, similarity
        ).select("node", "other")
    )
    components_df = connected_components(edges_df)
    multi_block_df = members_df.filter(_num_blocks(col("size")) > 1)
    if multi_block_df.isEmpty():
        return components_df

    label = coalesce("component", "node")
    labelled_df = materialize_step(
        lookup(multi_block_df, components_df, ["node"]).withColumn("label", label)
    )
    largest = F.max(struct("count", "label"))
    main_components = (
        labelled_df.groupBy(*_NEIGHBOURHOOD, "label").count().groupBy(_NEIGHBOURHOOD)
    )
    main_components = main_components.agg(
        largest["label"].alias("main"), largest["count"].alias("main_size")
    )
    unresolved_df = lookup(labelled_df, main_components, _NEIGHBOURHOOD).filter(
        "main_size < size"
    )
    new_edges_df = materialize_step(
        _verify_candidates(
            _build_all_pairs_tiles(unresolved_df), sets, similarity
        ).select("node", "other")
    )
    return (
        components_df
        if new_edges_df.isEmpty()
        else connected_components(edges_df.union(new_edges_df))
    )


def _num_blocks(sets: Column) -> Column:
    """Return the number of blocks needed for the given number of sets in the row's band."""
    capacity = greatest(lit(1), SHINGLES_PER_BLOCK / F.pow(2, col("band")))
    return ceil(sets / least(capacity, lit(SETS_PER_BLOCK)))


def _hash_to_block(num_blocks: Column, seed: int) -> Column:
    return pmod(xxhash64("node", lit(seed)), num_blocks)


def _build_intra_block_tiles(members_df: DataFrame) -> DataFrame:
    """Build tiles that compare each block with itself.

    Multi-block neighbourhoods are hashed again with a second seed to connect nodes across blocks.
    """
    num_blocks = _num_blocks(col("size"))
    block_ids = array(
        _hash_to_block(num_blocks, 0),
        when(num_blocks > 1, num_blocks + _hash_to_block(num_blocks, 1)),
    )
    assigned_df = members_df.withColumn("block", explode(array_compact(block_ids)))
    return assigned_df.withColumns({"facing": col("block"), "label": col("node")})


def _build_all_pairs_tiles(members_df: DataFrame) -> DataFrame:
    """Build tiles covering every pair of members, except pairs within the ``main`` component."""
    num_other_blocks = _num_blocks(col("size") - col("main_size"))
    num_main_blocks = _num_blocks(col("main_size"))
    is_main = col("label") == col("main")
    block = when(
        is_main, num_other_blocks + _hash_to_block(num_main_blocks, 2)
    ).otherwise(_hash_to_block(num_other_blocks, 2))
    num_paired_blocks = when(is_main, num_other_blocks).otherwise(
        num_other_blocks + num_main_blocks
    )
    paired_block = explode(sequence(lit(0), num_paired_blocks - 1))
    return members_df.withColumn("block", block).withColumn("facing", paired_block)


def _verify_candidates(
    tiles_df: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    every_link: bool = False,
) -> DataFrame:
    """Return each tile's similar pairs: all of them if ``every_link``, else a spanning forest."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        edges = np.array(list(_find_tile_pairs(tile, similarity, every_link)), np.int64)
        return pa.table(list(edges.reshape(-1, len(_LINK)).T), _LINK)

    block_pair = least("block", "facing").alias("low"), greatest(
        "block", "facing"
    ).alias("high")
    tile_nodes_df = tiles_df.select(
        *_NEIGHBOURHOOD, *block_pair, "block", "node", "label"
    )
    tile_shingles_df = tile_nodes_df.join(sets.select("node", "shingles"), "node")
    schema = ", ".join(f"{name} long" for name in _LINK.names)
    return tile_shingles_df.groupBy(*_NEIGHBOURHOOD, "low", "high").applyInArrow(
        verify_tile, schema
    )


def _find_tile_pairs(
    tile: pa.Table, similarity: SimilarityConfig, every_link: bool
) -> Iterator[tuple]:
    band, low_block, high_block = (
        tile[name][0].as_py() for name in ("band", "low", "high")
    )
    nodes, blocks, labels = (
        tile[name].to_numpy().copy() for name in ("node", "block", "label")
    )
    sets = [
        np.frombuffer(shingles, np.uint64) for shingles in tile["shingles"].to_pylist()
    ]
    sizes = np.array([len(shingles) for shingles in sets])
    sketches = np.stack(
        [parity.compute_parity_sketch(shingles, band) for shingles in sets]
    )
    high_indices = np.flatnonzero(blocks == high_block)

    for i in np.flatnonzero(blocks == low_block):
        candidates = (
            high_indices[high_indices > i] if low_block == high_block else high_indices
        )
        candidates = candidates[labels[candidates] != labels[i]]
        distances = parity.hamming_distances(sketches[candidates], sketches[i])
        for j in candidates[
            similarity.reached(sizes[i] + sizes[candidates], distances)
        ]:
            if labels[j] == labels[i]:
                continue
            total_size = sizes[i] + sizes[j]
            num_shared = parity.intersection_size(sets[i], sets[j])
            if similarity.reached(total_size, total_size - 2 * num_shared):
                yield *sorted(nodes[[i, j]]), num_shared, total_size - num_shared
                if not every_link:
                    labels[labels == labels[j]] = labels[i]
