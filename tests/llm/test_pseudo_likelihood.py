import math
import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import prose, table
from tests.support import collect_by_key
from tillwatch.llm import pseudo_likelihood
from tillwatch.llm.pseudo_likelihood import ModelSettings, Vocabulary, score_documents
from tillwatch.llm.window_network import WindowNetwork

SETTINGS = ModelSettings(
    unseen_per_group=512, own_embeddings=64, batch_size=64, learning_rate=0.02
)


def make_word_pairs(seed, pairs=40):
    """Generate random word pairs where each word is predictable only from its adjacent partner."""
    pair_ids = random.Random(seed).choices(range(12), k=pairs)
    return [
        word for pair_id in pair_ids for word in (f"open{pair_id}", f"shut{pair_id}")
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(seed, " ".join(make_word_pairs(seed))) for seed in range(600)] + [
        (600, None)
    ]
    return pseudo_likelihood.train(
        table(spark, rows, clashing=["at", "value"]), SETTINGS
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    template = WindowNetwork.untrained(5, 4, 2, 3, np.full(4, 0.25), seed=0)
    network = WindowNetwork(*(rng.normal(size=weights.shape) for weights in template))
    batch = rng.integers(0, 5, (9, 4)), rng.integers(0, 4, 9)
    loss = -network.log_probabilities(*batch).mean()
    for weights, gradient in zip(network, network.gradients(*batch)):
        for index in np.ndindex(weights.shape):
            weights[index] += 1e-6
            numerical_gradient = (
                -network.log_probabilities(*batch).mean() - loss
            ) / 1e-6
            weights[index] -= 1e-6
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-4)


def test_held_out_words_are_predicted_from_bidirectional_context(spark, model):
    ordered = make_word_pairs(1000)
    shuffled = random.Random(0).sample(ordered, len(ordered))
    docs = table(spark, enumerate(map(" ".join, (ordered, shuffled, ["unseen"] * 80))))
    perplexity = collect_by_key(
        score_documents(docs, model), "doc_id", "pseudo_perplexity"
    )
    # A unidirectional model has 12 choices for every other word, so its best perplexity is sqrt(12).
    assert perplexity[0] < 1.5
    assert 24 < perplexity[1] < math.inf and 24 < perplexity[2] < math.inf


def test_score_sums_normalized_log_probabilities_of_masked_words(spark, model):
    vocabulary = Vocabulary(*model.vocabulary.value)
    text = " ".join(make_word_pairs(7, pairs=3) + ["unseen"])
    words, groups, _ = pseudo_likelihood._words(pa.array([text]), SETTINGS)
    tokens = pseudo_likelihood._lookup_token_ids(words, groups, vocabulary, SETTINGS)
    padded_ids = np.pad(vocabulary.embedding[tokens], SETTINGS.window)
    expected = 0
    for i, token in enumerate(tokens):
        context = np.delete(
            padded_ids[i : i + 2 * SETTINGS.window + 1], SETTINGS.window
        )
        contexts = np.tile(context, (len(vocabulary.token_class), 1))
        class_log_probs = model.network.log_probabilities(
            contexts, vocabulary.token_class
        )
        assert np.exp(class_log_probs + vocabulary.log_share).sum() == pytest.approx(
            1, abs=1e-4
        )
        expected += class_log_probs[token] + vocabulary.log_share[token]
    docs = table(spark, [(0, "open1"), (1, text), (2, "shut1")]).coalesce(1)
    actual = collect_by_key(score_documents(docs, model), "doc_id", "log_likelihood")
    assert actual[1] == pytest.approx(expected, rel=1e-4)


def test_word_counts_do_not_collide(spark):
    # The synthetic words share a suffix, and so one group, and outnumber the head vocabulary.
    words = [f"w{i}ing" for i in range(300_000)]
    rows = [(i, " ".join(words[i::100] + words[:40])) for i in range(100)]
    model = pseudo_likelihood.train(
        table(spark, [*rows, (100, " ".join(words[100:200] * 2))])
    )

    probes = words[1000::1000] + words[100:200] + [f"unseen{i}ing" for i in range(100)]
    scored = (
        score_documents(table(spark, enumerate(probes)), model)
        .orderBy("doc_id")
        .collect()
    )
    seen_once, seen_thrice, unseen = np.split(
        np.array([row.log_likelihood for row in scored]), [-200, -100]
    )
    assert seen_once == pytest.approx(seen_once[0], abs=1e-4)
    assert seen_thrice == pytest.approx(seen_once[0] + math.log(3), abs=1e-4)
    assert unseen.max() < seen_once.min()


def test_scores_are_independent_of_head_vocabulary_size(spark):
    rows = [
        (i % 50 or None, " ".join(prose(i % 70, 200, vocabulary=900)))
        for i in range(80)
    ]
    corpus = table(spark, rows)
    docs = table(spark, [*rows, (1, "w1 unseen unseen w2"), (2, None)])
    results = []
    for head_words in (64, 1000):
        model = pseudo_likelihood.train(
            corpus, replace(SETTINGS, head_words=head_words)
        )
        scored = (
            score_documents(docs, model).orderBy("doc_id", "log_likelihood").collect()
        )
        results.append([row.log_likelihood for row in scored])
    assert len(results[0]) == 82 and results[0] == pytest.approx(results[1], rel=1e-6)


def test_edge_case_rows_are_scored_without_truncation(spark, model):
    long_text = " ".join(make_word_pairs(0, pairs=100_000))
    rows = [
        (1, None),
        (2, " \n"),
        (3, long_text),
        (None, "open1"),
        (4, "open1"),
        (4, "open1"),
    ]
    actual = score_documents(
        table(spark, rows, clashing=["scores", "n_tokens"]), model
    ).collect()
    scores = {row.doc_id: row[1:] for row in actual}
    assert len(actual) == len(rows) and scores[1] == scores[2] == (0, 0.0, None)
    assert scores[3][0] == 200_000 and scores[None] == pytest.approx(
        scores[4], rel=1e-4
    )


def test_empty_corpus_yields_uniform_model(spark):
    model = pseudo_likelihood.train(table(spark, []), SETTINGS)
    assert score_documents(table(spark, []), model).collect() == []
    (row,) = score_documents(table(spark, [(1, "any words")]), model).collect()
    assert row.pseudo_perplexity == pytest.approx(
        SETTINGS.groups * SETTINGS.unseen_per_group, 1e-4
    )
