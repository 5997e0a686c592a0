"""Tests for toxicity scoring. Nonsense words are used in place of real insults."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import LABEL_SCHEMA, prose, table
from tests.support import collect_by_key
from tillwatch.llm import text_cnn, toxicity
from tillwatch.llm.text_cnn import CnnSettings, TextCnn, hash_words

INSULTS = ["grobnik", "snarfle", "zudwump", "blorgue"]


def text(seed, *extra_words):
    words = prose(seed, 20 + seed % 60, vocabulary=300)
    for i, word in enumerate(extra_words):
        words.insert((seed + 7 * i) % len(words), word)
    return " ".join(words)


def make_comment(seed):
    return text(seed, *(INSULTS[(seed + i) % 4] for i in range(2 * (seed % 5 == 0))))


@pytest.fixture(scope="module")
def model(spark):
    docs_df = table(
        spark, [(seed, make_comment(seed), "en") for seed in range(900)] + [(900, None)]
    )
    labels = [(seed, int(seed % 5 == 0)) for seed in range(900)]
    labels += [(0, 0), (1, None), (None, 1), (900, 0), (5000, 1)]
    return toxicity.train(
        docs_df, table(spark, labels, LABEL_SCHEMA, clashing=["text", "lang"])
    )


def test_classifies_unseen_documents(spark, model):
    docs_df = table(
        spark, [(seed, make_comment(seed), "en") for seed in range(1000, 1300)]
    )
    actual = collect_by_key(toxicity.score_documents(docs_df, model), "doc_id", "toxic")
    assert actual == {seed: seed % 5 == 0 for seed in range(1000, 1300)}
    assert model.thresholds.keys() == {"en"}


def test_scores_edge_case_rows_by_text_only_without_truncation(spark, model):
    long_text = " ".join(prose(0, 200_000, vocabulary=300))
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"{long_text} GROBNIK, snarfle!", "xx"),
    ]
    rows += [
        (None, make_comment(1), "fr"),
        (5, make_comment(1), "en"),
        (5, make_comment(1), "en"),
    ]
    docs_df = table(spark, rows, clashing=["score", "toxic", "threshold"])
    scored_rows = toxicity.score_documents(docs_df, model).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == len(rows) and 0 < scores[1] == scores[2] < 0.5
    assert scores[None] == pytest.approx(scores[5], rel=1e-5)

    non_toxic_df = toxicity.drop_toxic(docs_df, model)
    assert non_toxic_df.columns == docs_df.columns
    assert sorted(row.doc_id or 0 for row in non_toxic_df.collect()) == [
        0,
        1,
        2,
        3,
        5,
        5,
    ]


def test_scores_are_independent_of_chunk_size(model, monkeypatch):
    texts = hash_words(pa.array([make_comment(seed) for seed in range(20)] + [""]))
    expected = model.classifier.scores(texts)
    monkeypatch.setattr(text_cnn, "_WORDS_AT_ONCE", 4)
    assert model.classifier.scores(texts) == pytest.approx(expected, rel=1e-4)


def test_wide_filters_learn_toxic_phrase_made_of_non_toxic_words():
    phrases = ["away go", "go away"]
    texts = hash_words(
        pa.array([text(seed, phrases[seed % 2]) for seed in range(1200)])
    )
    labels = np.arange(1200) % 2
    classifier = TextCnn(texts[:1000], labels[:1000], CnnSettings(min_steps=800))
    classifier.fit(texts[:1000], labels[:1000])
    assert np.mean((classifier.scores(texts[1000:]) >= 0.7) == labels[1000:]) > 0.9


def test_calibrates_threshold_for_each_language_with_enough_labels():
    labels = np.tile([0, 1], 65)
    languages = np.array(["shy"] * 40 + ["loud"] * 40 + [None] * 40 + ["rare"] * 10)
    scores = np.where(languages == "shy", 0.1, 0.77) + 0.22 * labels
    assert toxicity.calibrate(scores, labels, languages) == {"shy": 0.3, "loud": 0.8}


def test_calibration_includes_labelled_documents_outside_training_sample(spark):
    rows = [
        (seed, make_comment(seed), "rare" if seed < 100 else "en")
        for seed in range(900)
    ]
    labels_df = table(
        spark, [(seed, int(seed % 5 == 0)) for seed in range(900)], LABEL_SCHEMA
    )
    model = toxicity.train(
        table(spark, rows), labels_df, toxicity.SampleBounds(documents=150)
    )
    # The rare language has exactly the minimum number of toxic documents, so all must be counted.
    assert model.thresholds.keys() == {"en", "rare"}


def test_counts_all_labelled_rows_and_scores_sampled_texts_out_of_fold(spark):
    class StubClassifier:
        def __init__(self, score):
            self.score = score

        def scores(self, texts, labels=None):
            return np.full(len(texts), 0.99 if labels is None else self.score)

    docs_df = table(
        spark, [(doc_id, f"text {doc_id % 30}", "en") for doc_id in range(70)]
    )
    labels_df = table(spark, [(doc_id, 0) for doc_id in range(60)], LABEL_SCHEMA)
    sample = toxicity._sample_training_texts(
        docs_df, labels_df.filter("doc_id < 10"), toxicity.SampleBounds()
    )
    classifiers = [StubClassifier(score) for score in (0.04, 0.15, 0.34, 0.35, 0.7)]
    counts = toxicity._count_by_threshold_step(
        docs_df, labels_df, classifiers, sample.sort_by("content")
    )
    actual = {row["step"]: row["count"] for row in counts.to_pylist()}
    assert actual == {0: 4, 0.15: 4, 0.3: 4, 0.35: 4, 0.7: 4, 0.95: 40}


def test_count_weighted_calibration_matches_per_row_calibration():
    columns = (
        np.array([0.1, 0.3, 0.4, 0.9]),
        np.array([0, 1, 0, 1]),
        np.array(["en"] * 4),
    )
    for counts, threshold in (([50, 30, 2, 20], 0.3), ([50, 2, 30, 20], 0.7)):
        per_row_thresholds = toxicity.calibrate(
            *(np.repeat(column, counts) for column in columns)
        )
        assert (
            toxicity.calibrate(*columns, np.array(counts))
            == per_row_thresholds
            == {"en": threshold}
        )


def test_training_sample_respects_document_and_size_limits(spark):
    docs_df = table(spark, [(doc_id, f"text {doc_id:05}") for doc_id in range(200)])
    labels_df = table(
        spark, [(doc_id, doc_id % 2) for doc_id in range(400)], LABEL_SCHEMA
    )
    assert (
        len(
            toxicity._sample_training_texts(
                docs_df, labels_df, toxicity.SampleBounds(50, 10_000)
            )
        )
        == 50
    )
    assert (
        len(
            toxicity._sample_training_texts(
                docs_df, labels_df, toxicity.SampleBounds(50, 205)
            )
        )
        == 20
    )


def test_model_without_labels_flags_nothing_and_handles_empty_input(spark):
    model = toxicity.train(table(spark, []), table(spark, [], LABEL_SCHEMA))
    scored_df = toxicity.score_documents(table(spark, [(1, make_comment(0))]), model)
    assert collect_by_key(scored_df, "doc_id", "score", "toxic") == {1: (0.5, False)}
    assert toxicity.score_documents(table(spark, []), model).collect() == []
