"""Score documents by masked pseudo-likelihood (Salazar et al., ACL 2020).

Each token is masked in turn and predicted from its left and right context. A document's score is
the sum of those conditional log-probabilities. A token is a word, identified by its 64-bit hash.
The most frequent words each get their own class and the rest are grouped by suffix, so that

    P(token | context) = P(class | context) * P(token | class).

A window network estimates the first factor, and word counts give the second. Both use the whole
corpus: Spark counts every token, and in each training pass every task updates the current weights
on its own partition, after which Spark averages them (McDonald, Hall and Mann, 2010).

The count table has one row per distinct word. The most frequent words (the head) are broadcast,
and each document's remaining words (the tail) are joined to the table, so the size of the head
does not affect any score.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    exp,
    inline,
    lit,
    log,
    pmod,
    try_divide,
    xxhash64,
)

from tillwatch.llm.adam import Adam
from tillwatch.llm.arrays import (
    SLICE_BYTES,
    lengths_to_offsets,
    apply_text_udf,
    rebatch_by_text_size,
)
from tillwatch.llm.steps import stored_steps
from tillwatch.llm.window_network import WindowNetwork
from tillwatch.llm.words import split_on_whitespace
from tillwatch.sources.scratch import materialize

SUFFIX_BYTES = 2

# Each epoch hashes the documents into 16 buckets and averages the weights at these boundaries.
# The first pass is short because tasks that start from untrained weights diverge quickly.
_PASS_BOUNDARIES = (0, 1, 6, 16)

_SPARSE_SCHEMA = "at int, value double"
_HEAD_SCORES_SCHEMA = (
    "n_tokens long, log_likelihood double, tail array<struct<word: long, times: long>>"
)


@dataclass(frozen=True)
class ModelSettings:
    """Model hyperparameters. ``head_words`` limits how many words are collected and broadcast.

    Each suffix group is assumed to have ``unseen_per_group`` more unseen words than seen words.
    """

    groups: int = 32
    head_words: int = 1 << 18
    unseen_per_group: int = 1 << 16
    own_classes: int = 32
    own_embeddings: int = 2048
    window: int = 2
    channels: int = 8
    units: int = 32
    epochs: int = 1
    batch_size: int = 1024
    learning_rate: float = 0.005
    seed: int = 0


class Vocabulary(NamedTuple):
    """Each token's ``embedding`` index (0 is padding), class and within-class log-probability.

    The first tokens represent unseen words, one per suffix group. The ``head`` words follow.
    """

    head: pd.Index
    embedding: np.ndarray
    token_class: np.ndarray
    log_share: np.ndarray


@dataclass(frozen=True)
class MaskedModel:
    """A trained model. ``vocabulary`` is a broadcast of the ``Vocabulary`` arrays.

    ``gains`` has one row per observed ``word``, with the ``gain`` in within-class log-probability
    relative to an unseen word.
    """

    settings: ModelSettings
    vocabulary: Broadcast
    network: WindowNetwork
    gains: DataFrame


class _MaskedBatch:
    """A batch of tokenized texts that provides each token's context with that token masked."""

    def __init__(
        self, texts: pa.Array, broadcast_vocab: Broadcast, settings: ModelSettings
    ):
        vocabulary = Vocabulary(*broadcast_vocab.value)
        window = settings.window
        self._words, groups, self.counts = _words(texts, settings)
        token_ids = _lookup_token_ids(self._words, groups, vocabulary, settings)
        self._in_tail = token_ids < settings.groups
        self.text = np.repeat(np.arange(len(texts)), self.counts)
        self.log_shares = vocabulary.log_share.take(token_ids)
        self._classes = vocabulary.token_class.take(token_ids)
        self._places = np.arange(len(token_ids)) + (self.text + 1) * window
        self._line = np.zeros(len(token_ids) + (len(texts) + 1) * window, np.int32)
        self._line[self._places] = vocabulary.embedding.take(token_ids)
        self._around = np.r_[-window:0, 1 : window + 1]

    def batches(
        self, order: np.ndarray, batch_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield mini-batches of contexts and target classes for the tokens in ``order``."""
        for start in range(0, len(order), batch_size):
            indices = order[start : start + batch_size]
            yield self._line.take(
                self._places[indices, None] + self._around
            ), self._classes[indices]

    def tails(self) -> pa.Array:
        """Return each text's distinct words outside the head, with their counts in ``times``."""
        codes, words = pd.factorize(self._words[self._in_tail])
        pairs, counts = np.unique(
            self.text[self._in_tail] * len(words) + codes, return_counts=True
        )
        text_indices, word_indices = np.divmod(pairs, len(words))
        entries = pa.StructArray.from_arrays(
            [words[word_indices], counts], ["word", "times"]
        )
        offsets = lengths_to_offsets(
            np.bincount(text_indices, minlength=len(self.counts))
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), entries)


def train(docs: DataFrame, settings: ModelSettings = ModelSettings()) -> MaskedModel:
    """Train a model on every token in ``text``. With no tokens, the model is uniform.

    Results are reproducible up to rounding for the same partitioning. A different partitioning
    gives slightly different weights.
    """
    texts_df = docs.select("text")
    vocabulary, prior, gains_df = _build_vocabulary(
        _count_words(texts_df, settings), settings
    )
    num_embeddings = 1 + settings.groups + settings.own_embeddings
    network = WindowNetwork.untrained(
        num_embeddings,
        2 * settings.window,
        settings.channels,
        settings.units,
        prior,
        settings.seed,
    )
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))
    for epoch in range(settings.epochs):
        bucket = pmod(xxhash64("text", lit(epoch)), lit(_PASS_BOUNDARIES[-1]))
        for start, end in pairwise(_PASS_BOUNDARIES):
            model = MaskedModel(settings, broadcast_vocab, network, gains_df)
            network = _train_and_average(
                texts_df.where(bucket.between(start, end - 1)), model
            )
    return MaskedModel(settings, broadcast_vocab, network, gains_df)


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``log_likelihood`` and ``pseudo_perplexity`` for each row.

    The log-likelihood is in nats and summed over the whole text; the perplexity is the exponential
    of its negated mean. Garbled text has high perplexity and repetitive text very low perplexity,
    so filters should drop both extremes. Null or blank text has no tokens, a log-likelihood of 0
    and a null perplexity. Unseen words get a small non-zero probability. Duplicate rows and null
    ids pass through, other columns are ignored, and empty input returns an empty result.
    """
    settings = model.settings
    broadcast_vocab = model.vocabulary
    network = model.network

    def score_batch(texts: pa.Array) -> pa.Array:
        """Score texts, treating tail words as unseen. The later join adds their gains."""
        masked = _MaskedBatch(texts, broadcast_vocab, settings)
        batches = masked.batches(np.arange(len(masked.text)), settings.batch_size)
        class_log_probs = [network.log_probabilities(*batch) for batch in batches]
        token_log_probs = np.concatenate([[], *class_log_probs]) + masked.log_shares
        log_likelihoods = np.bincount(masked.text, token_log_probs, len(texts)).astype(
            np.float64
        )
        names = ["n_tokens", "log_likelihood", "tail"]
        return pa.StructArray.from_arrays(
            [masked.counts, log_likelihoods, masked.tails()], names
        )

    head_scores_df = docs.select(
        "doc_id",
        apply_text_udf(score_batch, _HEAD_SCORES_SCHEMA, "text").alias("scores"),
    )
    with stored_steps(docs.sparkSession) as materializer:
        # Ids may be duplicated or null, so add a surrogate key and materialize to keep it stable.
        keyed_df = materializer(
            head_scores_df.selectExpr(
                "monotonically_increasing_id() AS row", "doc_id", "scores.*"
            )
        )
        matched_df = keyed_df.select("row", inline("tail")).join(model.gains, "word")
        gains_df = matched_df.groupBy("row").agg(
            F.sum(col("times") * col("gain")).alias("gain")
        )
        total_score = (col("log_likelihood") + coalesce("gain", lit(0.0))).alias(
            "log_likelihood"
        )
        scored_df = materialize(
            keyed_df.join(gains_df, "row", "left").select(
                "doc_id", "n_tokens", total_score
            )
        )
    mean_log_likelihood = try_divide("log_likelihood", "n_tokens")
    return scored_df.withColumn("pseudo_perplexity", exp(-mean_log_likelihood))


def _words(
    texts: pa.Array, settings: ModelSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return flat arrays of word hashes and suffix groups, and the word count of each text."""
    words = split_on_whitespace(texts)
    groups = words.endings(SUFFIX_BYTES) % settings.groups
    return words.hashes().view(np.int64), groups.view(np.int64), words.counts


def _lookup_token_ids(
    words: np.ndarray,
    groups: np.ndarray,
    vocabulary: Vocabulary,
    settings: ModelSettings,
) -> np.ndarray:
    """Return each word's vocabulary index, falling back to its suffix group outside the head."""
    ranks = vocabulary.head.get_indexer(words)
    return np.where(ranks < 0, groups, settings.groups + ranks)


def _count_words(texts_df: DataFrame, settings: ModelSettings) -> DataFrame:
    """Materialize one row per distinct ``word``, with its ``group`` and its count in ``times``."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, 4 * SLICE_BYTES):
            words, groups, _ = _words(batch["text"], settings)
            codes, unique_words = pd.factorize(words)
            word_groups = np.zeros(len(unique_words), np.int32)
            word_groups[codes] = groups
            yield pa.record_batch(
                {
                    "word": unique_words,
                    "group": word_groups,
                    "times": np.bincount(codes),
                }
            )

    grouped = texts_df.mapInArrow(
        count_batches, "word long, group int, times long"
    ).groupBy("word")
    return materialize(
        grouped.agg(F.min("group").alias("group"), F.sum("times").alias("times"))
    )


def _build_vocabulary(
    counts_df: DataFrame, settings: ModelSettings
) -> tuple[Vocabulary, np.ndarray, DataFrame]:
    """Build the vocabulary, class priors and per-word gains from the word counts."""
    group_stats = np.zeros((settings.groups, 3))
    agg_exprs = F.sum("times"), count("*"), count_if(col("times") == 1)
    for group_id, *values in counts_df.groupBy("group").agg(*agg_exprs).collect():
        group_stats[group_id] = values
    token_counts, distinct_counts, singleton_counts = group_stats.T
    # Good-Turing smoothing: a group's unseen words get the same total mass as its singletons.
    reserved_mass = np.maximum(singleton_counts, 1 / settings.groups)
    pseudocounts = reserved_mass / (distinct_counts + settings.unseen_per_group)

    head_size = max(settings.head_words, settings.own_classes, settings.own_embeddings)
    head = counts_df.orderBy(desc("times"), "word").limit(head_size).toArrow()
    words, groups, counts = (
        head[name].to_numpy() for name in ("word", "group", "times")
    )

    def assign_ids(num_dedicated: int) -> np.ndarray:
        dedicated_ids = np.arange(
            settings.groups + min(num_dedicated, len(words)), dtype=np.int32
        )
        return np.concatenate([dedicated_ids, groups[num_dedicated:]])

    classes = assign_ids(settings.own_classes)
    top_slice = slice(settings.own_classes)
    group_totals = (
        token_counts
        + reserved_mass
        - np.bincount(groups[top_slice], counts[top_slice], settings.groups)
    )
    class_totals = np.concatenate([group_totals, counts[top_slice]])
    log_shares = np.log(np.concatenate([pseudocounts, counts]) / class_totals[classes])
    embedding_ids = assign_ids(settings.own_embeddings) + 1
    vocabulary = Vocabulary(pd.Index(words), embedding_ids, classes, log_shares)

    gain = log(col("times") / lit(pseudocounts.tolist())[col("group")])
    return (
        vocabulary,
        class_totals / class_totals.sum(),
        counts_df.select("word", gain.alias("gain")),
    )


def _train_and_average(texts_df: DataFrame, model: MaskedModel) -> WindowNetwork:
    """Train on each partition independently and average the parameters, weighted by token count."""
    settings = model.settings
    broadcast_vocab = model.vocabulary
    initial_network = model.network

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = initial_network.with_weights(initial_network.flatten())
        optimiser = Adam(network)
        rng = np.random.default_rng(settings.seed)
        num_tokens = 0
        for batch in rebatch_by_text_size(batches):
            masked = _MaskedBatch(batch["text"], broadcast_vocab, settings)
            num_tokens += len(masked.text)
            for minibatch in masked.batches(
                rng.permutation(len(masked.text)), settings.batch_size
            ):
                optimiser.step(network.gradients(*minibatch), settings.learning_rate)
        yield _to_sparse_batch(
            np.append(network.flatten().astype(np.float64), 1) * num_tokens
        )

    sums = _sum_vectors(
        texts_df.mapInArrow(train_partition, _SPARSE_SCHEMA),
        len(model.network.flatten()) + 1,
    )
    return (
        model.network.with_weights(sums[:-1] / sums[-1]) if sums[-1] else model.network
    )


def _to_sparse_batch(vector: np.ndarray) -> pa.RecordBatch:
    indices = np.flatnonzero(vector)
    return pa.record_batch({"at": indices.astype(np.int32), "value": vector[indices]})


def _sum_vectors(entries_df: DataFrame, size: int) -> np.ndarray:
    """Sum the tasks' sparse vectors in a shuffle so that only the total reaches the driver."""
    sums = entries_df.groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    vector = np.zeros(size)
    vector[sums["at"].to_numpy()] = sums["value"].to_numpy()
    return vector
