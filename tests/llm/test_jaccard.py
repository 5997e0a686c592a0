from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import replace_random_words, prose, table, split_words
from tillwatch.llm import jaccard, parity
from tillwatch.llm.arrays import splitmix64_hash
from tillwatch.llm.parity import SimilarityConfig
from tillwatch.operators import joins


def get_shingles(text, width):
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[i : i + width])
        for i in range(max(1, len(words) - width + 1))
        if words
    }


def brute_force_similar_pairs(texts, config):
    sets = [get_shingles(text, config.shingle_words) for text in texts]
    pairs = (
        (i, j, len(sets[i] & sets[j]), len(sets[i] | sets[j]))
        for i, j in combinations(range(len(texts)), 2)
    )
    return {
        pair for pair in pairs if pair[2] and 100 * pair[2] >= config.percent * pair[3]
    }


def make_near_duplicate_corpus():
    """Build near duplicates straddling the threshold, cross-band chains and shared boilerplate."""
    base = prose(1, 120)
    chain = prose(2, 300)
    boilerplate = prose(3, 60)
    texts = [replace_random_words(base, seed, 1 + seed % 4) for seed in range(90)]
    texts += [
        " ".join(chain[:length]) for length in (*range(1, 20), *range(20, 300, 7))
    ]
    texts += [
        " ".join(boilerplate + prose(100 + seed, 1 + seed % 12)) for seed in range(60)
    ]
    texts += [" ".join(prose(seed, 3 + seed % 9, vocabulary=2)) for seed in range(80)]
    return list(dict.fromkeys(texts))


@given(
    st.integers(1, 600), st.integers(0, 90), st.integers(0, 90), st.integers(30, 100)
)
@settings(deadline=None, database=None, max_examples=300)
def test_sketch_distance_is_lower_bound_and_similar_sets_share_join_key(
    overlap, left_only, right_only, percent
):
    config = SimilarityConfig(percent=percent)
    hashes = splitmix64_hash(
        np.arange(1, left_only + overlap + right_only + 1, dtype=np.uint64)
    )
    sets = hashes[: left_only + overlap], hashes[left_only:]
    band = min(map(len, sets)).bit_length()
    sketches = np.stack(
        [parity.compute_parity_sketch(shingles, band) for shingles in sets]
    )
    assert parity.hamming_distances(sketches[:1], sketches[1]) <= left_only + right_only
    if 100 * overlap >= percent * len(hashes):
        prefix_keys = []
        for shingles in sets:
            max_distance = dict(config.bands(len(shingles)))[band]
            keys = parity.compute_join_keys(
                shingles, band, max_distance, cells=1 + overlap // 3
            )
            prefix_keys.append(set(sorted(keys)[: max_distance + 1]))
        assert prefix_keys[0] & prefix_keys[1]


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(3, 90), SimilarityConfig(5, 80)]
)
def test_clusters_match_brute_force_when_hot_keys_are_split(
    spark, monkeypatch, similarity
):
    monkeypatch.setattr(jaccard, "SETS_PER_BLOCK", 6)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    texts = make_near_duplicate_corpus()
    texts += texts[::10]
    component_ids = list(range(len(texts)))
    for i, j, *_ in brute_force_similar_pairs(texts, similarity):
        low, high = sorted((component_ids[i], component_ids[j]))
        component_ids = [low if label == high else label for label in component_ids]

    actual = jaccard.cluster_near_duplicates(
        table(spark, enumerate(texts)), similarity
    ).collect()
    shingle_counts = [
        len(get_shingles(text, similarity.shingle_words)) for text in texts
    ]
    cluster_sizes = [component_ids.count(label) for label in component_ids]
    expected = zip(
        range(len(texts)),
        shingle_counts,
        component_ids,
        cluster_sizes,
        map(texts.index, texts),
    )
    assert sorted(map(tuple, actual)) == list(expected)


def test_similar_pairs_match_brute_force_on_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "SETS_PER_BLOCK", 20)
    texts = make_near_duplicate_corpus()
    actual = jaccard.find_similar_pairs(
        table(spark, enumerate(texts + texts[:5]))
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        brute_force_similar_pairs(texts, SimilarityConfig())
    )


def make_edge_case_rows():
    words = prose(4, 150_000)
    return [
        *[(1, None), (2, ""), (3, " \t\n"), (4, "")],
        *[
            (5, "Two WORDS"),
            (6, "two\r\nwords"),
            (6, "two\r\nwords"),
            (None, "two words"),
        ],
        *[(7, "É"), (8, "é"), (8, "same id, other text"), (None, "no id at all")],
        *[
            (9, replace_random_words(words, 0, 0)),
            (10, replace_random_words(words, 1, 500)),
        ],
        (11, " ".join(words[:100_000] + prose(5, 50_000))),
    ]


def test_edge_case_rows_get_expected_clusters(spark):
    docs = table(
        spark,
        make_edge_case_rows(),
        clashing=["text_key", "set", "component_id", "n_shingles"],
    )
    actual = jaccard.cluster_near_duplicates(docs).collect()
    assert Counter((row.doc_id, row.component_id) for row in actual) == Counter(
        [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (6, 5), (6, 5), (None, 5)]
        + [(7, 7), (8, 8), (8, 8), (None, None), (9, 9), (10, 9), (11, 11)]
    )
    assert {row.doc_id for row in actual if row.n_shingles == 0} == {1, 2, 3, 4}


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs = table(spark, make_edge_case_rows(), clashing=["text_key", "row", "class"])
    deduplicated_df = jaccard.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    actual = deduplicated_df.collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        [1, 2, 3, 4, 5, 7, 8, 8, None, 9, 11]
    )
    assert {row.text_key for row in actual} == {"mine"}


def test_empty_input_returns_no_rows(spark):
    assert jaccard.cluster_near_duplicates(table(spark, [])).collect() == []
