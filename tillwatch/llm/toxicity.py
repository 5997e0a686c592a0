"""Toxicity detection with a convolutional classifier and per-language thresholds.

The classifier (see ``text_cnn``) is trained on a bounded sample of labelled documents. Thresholds
are calibrated on all labelled documents, which Spark scores and aggregates. Inference is then a
single pass over all texts with no shuffle. A score depends only on the text; the language only
determines which threshold applies.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    when,
    xxhash64,
)

from tillwatch.llm.arrays import (
    byte_lengths,
    apply_text_udf,
    release_memory,
    slice_by_size,
    rebatch_by_text_size,
)
from tillwatch.llm.steps import stored_steps
from tillwatch.llm.text_cnn import CnnSettings, TextCnn, hash_words
from tillwatch.operators.joins import broadcast_if_small

DEFAULT_THRESHOLD = 0.7

# Number of cross-validation folds. Each is scored by a network fitted on the other folds.
NUM_FOLDS = 5

# A language uses the default threshold unless it has at least this many documents per class.
MIN_CALIBRATION_TEXTS = 20

_THRESHOLD_PERCENTS = range(5, 100, 5)


@dataclass(frozen=True)
class SampleBounds:
    """Limits on the document count and total text size of the in-memory training sample."""

    documents: int = 20_000
    text_bytes: int = 64 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier, and the thresholds of the languages that could be calibrated."""

    classifier: TextCnn
    thresholds: dict[str, float]

    def score(self, text_col: Column | str = "text") -> Column:
        """Return the toxicity score from 0 to 1. Null is scored as empty text."""
        score_fn = self.classifier.scores
        return apply_text_udf(
            lambda texts: pa.array(score_fn(hash_words(texts))), "double", text_col
        )

    def threshold(self, lang_col: str = "lang") -> Column:
        """Return the language's threshold, or the default for null and unknown languages."""
        cases = (
            when(col(lang_col) == lang, value)
            for lang, value in self.thresholds.items()
        )
        return coalesce(*cases, lit(DEFAULT_THRESHOLD))


def train(
    docs: DataFrame,
    labels: DataFrame,
    bounds: SampleBounds = SampleBounds(),
    settings: CnnSettings = CnnSettings(),
) -> ToxicityModel:
    """Fit on a random sample of the labelled documents and calibrate on all of them.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Rows with a null in either column or an
    unknown id are ignored, and conflicting labels resolve to 1. Texts are deduplicated for fitting,
    but every labelled row counts towards its language's threshold. With no labels, every text
    scores 0.5. Training is deterministic: reruns produce the same sample and weights.
    """
    sample = _sample_training_texts(docs, labels, bounds)
    classifiers = _fit_folds(docs.sparkSession, sample, settings)
    sample_labels = sample.select(["content", "toxic"]).sort_by("content")
    del sample
    release_memory()
    counts = _count_by_threshold_step(docs, labels, classifiers, sample_labels)
    columns = (counts[name].to_numpy() for name in ("step", "toxic", "lang", "count"))
    return ToxicityModel(classifiers[-1], calibrate(*columns))


def calibrate(
    scores: np.ndarray,
    labels: np.ndarray,
    languages: np.ndarray,
    counts: np.ndarray | None = None,
) -> dict[str, float]:
    """Return the threshold that maximizes F1 per language; ties go to the one nearest the default.

    ``counts`` is the number of documents each entry represents, and defaults to one each.
    """
    candidates = np.array(
        sorted(
            _THRESHOLD_PERCENTS,
            key=lambda percent: abs(percent - 100 * DEFAULT_THRESHOLD),
        )
    )
    counts = np.ones(len(scores), int) if counts is None else counts
    thresholds = {}
    for language in sorted(set(languages) - {None}):
        mask = languages == language
        totals = counts[mask]
        positives = counts[mask] * (labels[mask] == 1)
        if min(positives.sum(), (totals - positives).sum()) >= MIN_CALIBRATION_TEXTS:
            flagged = scores[mask] >= candidates[:, None] / 100
            f1 = 2 * (flagged @ positives) / (flagged @ totals + positives.sum())
            thresholds[language] = int(candidates[f1.argmax()]) / 100
    return thresholds


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score``, the language's ``threshold`` and ``toxic`` for each row.

    Texts are never truncated, and null or empty texts are scored as having no words. Duplicate
    rows and null ids pass through, columns other than ``text`` and ``lang`` are ignored, and empty
    input yields empty output.
    """
    threshold = model.threshold().alias("threshold")
    scored = docs.select("doc_id", model.score().alias("score"), threshold)
    return scored.withColumn("toxic", col("score") >= col("threshold"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows that ``score_documents`` flags as toxic, preserving all columns."""
    return docs.filter(model.score() < model.threshold())


def _iter_word_hashes(
    texts: pa.ChunkedArray, indices: np.ndarray
) -> Iterator[np.ndarray]:
    """Run ``hash_words`` on the selected rows in chunks, as hashes use more memory than text."""
    for chunk in slice_by_size(byte_lengths(texts)[indices]):
        yield from hash_words(pa.array([texts[i] for i in indices[chunk]], texts.type))


def _fit_folds(
    spark: SparkSession, sample: pa.Table, settings: CnnSettings
) -> list[TextCnn]:
    """Fit one classifier per held-out fold. Folds are assigned round-robin in ``content`` order."""
    broadcast_sample = spark.sparkContext.broadcast(sample)

    def fit_fold(holdout_fold: int) -> TextCnn:
        texts = broadcast_sample.value["text"]
        labels = broadcast_sample.value["toxic"].to_numpy()
        order = np.argsort(broadcast_sample.value["content"].to_numpy())
        train_indices = order[np.arange(len(order)) % NUM_FOLDS != holdout_fold]
        classifier = TextCnn(_iter_word_hashes(texts, order), labels[order], settings)
        classifier.fit(_iter_word_hashes(texts, train_indices), labels[train_indices])
        return classifier

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            serialized = [fit_fold(fold).to_bytes() for fold in batch["id"].to_pylist()]
            release_memory()
            yield batch.append_column("classifier", pa.array(serialized, pa.binary()))

    try:
        folds = spark.range(NUM_FOLDS, numPartitions=NUM_FOLDS)
        rows = folds.mapInArrow(fit_partition, "id long, classifier binary").collect()
    finally:
        broadcast_sample.destroy()
    return [TextCnn.from_bytes(row.classifier, settings) for row in sorted(rows)]


def _count_by_threshold_step(
    docs: DataFrame,
    labels: DataFrame,
    classifiers: list[TextCnn],
    sample_labels: pa.Table,
) -> pa.Table:
    """Count labelled rows by ``lang``, ``toxic`` and the highest threshold ``step`` reached.

    A text in the training sample, regardless of its id, is scored out-of-fold with leave-one-out
    log-odds. All other texts are scored by the last classifier, which the final model uses.
    """
    content_hashes = sample_labels["content"].to_pylist()
    train_labels = sample_labels["toxic"].to_numpy()
    index_by_hash = {content_hash: i for i, content_hash in enumerate(content_hashes)}
    steps = np.array([0, *_THRESHOLD_PERCENTS]) / 100

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            texts, scores = hash_words(batch["text"]), np.zeros(len(batch))
            sample_idx = np.array(
                [index_by_hash.get(key, -1) for key in batch["content"].to_pylist()],
                int,
            )
            unseen_rows = np.flatnonzero(sample_idx < 0)
            scores[unseen_rows] = classifiers[-1].scores(
                [texts[row] for row in unseen_rows]
            )
            for fold, classifier in enumerate(classifiers):
                fold_rows = np.flatnonzero(
                    (sample_idx >= 0) & (sample_idx % NUM_FOLDS == fold)
                )
                scores[fold_rows] = classifier.scores(
                    [texts[row] for row in fold_rows],
                    train_labels[sample_idx[fold_rows]],
                )
            binned_scores = steps[steps.searchsorted(scores, "right") - 1]
            yield batch.select(["lang", "toxic"]).append_column(
                "step", pa.array(binned_scores)
            )

    with stored_steps(docs.sparkSession) as checkpoint:
        unique_labels = broadcast_if_small(checkpoint(_deduplicate_labels(labels)))
        labelled = (
            _select_texts_with_hash(docs)
            .filter(col("lang").isNotNull())
            .join(unique_labels, "doc_id")
        )
        scored = labelled.mapInArrow(
            score_partition, "lang string, toxic int, step double"
        )
        return scored.groupBy("lang", "toxic", "step").count().toArrow()


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Return one binary label per labelled ``doc_id``, resolving conflicts to 1."""
    binary_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).cast("int").alias("toxic")
    )
    return binary_labels.dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))


def _select_texts_with_hash(docs: DataFrame) -> DataFrame:
    text = coalesce("text", lit(""))
    return docs.select(
        "doc_id", "lang", text.alias("text"), xxhash64(text).alias("content")
    )


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, bounds: SampleBounds
) -> pa.Table:
    """Sample distinct texts within both bounds, with their ``toxic`` label and ``content`` hash."""
    matched_labels = _deduplicate_labels(labels).join(
        docs.select("doc_id").distinct(), "doc_id", "semi"
    )
    sample_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        bounds.documents
    )

    unique_texts = (
        _select_texts_with_hash(docs)
        .join(broadcast(sample_labels), "doc_id")
        .groupBy("content")
    )
    unique_texts = unique_texts.agg(
        *(F.max(name).alias(name) for name in ("text", "toxic"))
    )

    with stored_steps(docs.sparkSession) as checkpoint:
        texts = checkpoint(unique_texts.withColumn("size", octet_length("text")))
        eligible = texts.select("content", "size").filter(
            col("size") <= bounds.text_bytes
        )
        candidates = eligible.orderBy("content").limit(bounds.documents)
        candidates = candidates.select(
            "content", F.sum("size").over(Window.orderBy("content")).alias("sum")
        )
        within_budget = broadcast(candidates.filter(col("sum") <= bounds.text_bytes))
        return texts.join(within_budget, "content", "semi").toArrow()
