"""Pack documents into training sequences using best-fit decreasing (Ding et al., ICML 2024).

Only documents longer than a sequence are split. Chunks are distributed round-robin across shards,
and each shard assigns its chunks, longest first, to the fullest sequence with enough free space.
All shards have the same length distribution, so sharding adds about one sequence per shard.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    count,
    desc,
    lit,
    octet_length,
    sort_array,
    struct,
    zeroifnull,
)

from tillwatch.llm.arrays import lengths_to_offsets, concat_ranges, rebatch_by_text_size
from tillwatch.llm.vocabularies import IdEncoder, broadcast_encoder

# Approximate per-shard limits on document count and text size.
DOCUMENTS_PER_SHARD = 100_000
TEXT_BYTES_PER_SHARD = 32 << 20

_ENCODED_AT_ONCE = 4 << 20
_PLACE = ["sequence_id", "offset"]
_PIECES = "doc_id long, piece int, start long, length long, ids binary"


class OpenSequences:
    """Partially filled sequences, indexed by free space in a segment tree.

    Leaf ``r`` holds ``r`` if some sequence has that much free space and 0 otherwise. Each internal
    node holds the maximum of its subtree. Searches and updates take O(log(capacity)) time.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._first_leaf = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._first_leaf)
        self._with_room: list[list[int]] = [[] for _ in range(capacity)]
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the best-fitting sequence and return the sequence id and offset."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens fits no sequence of {self._capacity}"
            )
        if self._tree[1] >= length:
            free_space = self._tightest(length)
            sequence_id = self._with_room[free_space].pop()
            self._refresh(free_space)
        else:
            free_space = self._capacity
            sequence_id = self._opened
            self._opened += 1
        if free_space > length:
            self._with_room[free_space - length].append(sequence_id)
            self._refresh(free_space - length)
        return sequence_id, self._capacity - free_space

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._tree[2 * node] < length)
        return self._tree[node]

    def _refresh(self, free_space: int) -> None:
        tree = self._tree
        node = self._first_leaf + free_space
        value = free_space if self._with_room[free_space] else 0
        while node and tree[node] != value:
            tree[node] = value
            node, value = node // 2, max(value, tree[node ^ 1])


def chunk_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int, eos_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and split it into chunks of up to ``capacity`` tokens.

    Each chunk has a ``doc_id``, an index ``piece``, a ``start`` token offset in the document, a
    ``length``, and token ``ids`` encoded as little-endian uint32. Only a document's last chunk can
    be shorter than ``capacity``. Null or empty text yields just ``eos_id``. Null and duplicate
    document ids pass through, and duplicate rows are chunked independently. Other columns are
    ignored, and empty input returns an empty result.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file, IdEncoder)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _ENCODED_AT_ONCE):
            ids, offsets = get_encoder().encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
            token_counts = np.diff(offsets) + 1
            chunks_per_doc = -(-token_counts // capacity)
            doc_indices = np.repeat(np.arange(len(batch)), chunks_per_doc)
            chunk_indices = concat_ranges(0, chunks_per_doc)
            lengths = np.minimum(
                capacity, token_counts[doc_indices] - chunk_indices * capacity
            )
            buffers = map(
                pa.py_buffer,
                (lengths_to_offsets(lengths * ids.itemsize).astype(np.int32), ids),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * capacity,
                    "length": lengths,
                    "ids": pa.Array.from_buffers(
                        pa.binary(), len(chunk_indices), [None, *buffers]
                    ),
                }
            )

    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        chunk_batches, _PIECES
    )


def estimate_num_shards(docs: DataFrame) -> int:
    """Estimate the number of shards needed to pack the documents, without tokenizing them."""
    num_docs, num_bytes = docs.agg(
        count("*"), zeroifnull(F.sum(octet_length("text")))
    ).first()
    return math.ceil(
        max(1, num_docs / DOCUMENTS_PER_SHARD, num_bytes / TEXT_BYTES_PER_SHARD)
    )


def pack_chunks(chunks_df: DataFrame, capacity: int, shards: int) -> DataFrame:
    """Assign each chunk from ``chunk_documents`` a ``sequence_id`` and an ``offset`` within it.

    Chunks are contiguous within a sequence. Existing columns with those two names are replaced,
    and all others are preserved. Partitioning is round-robin rather than by key, so duplicate rows
    cannot skew a shard. Chunks of equal length are packed in ``doc_id`` order. Only the lengths
    are sent to the Python worker, which keeps one integer per partially filled sequence.
    """

    @arrow_udf("sequence_id long, offset long")
    def assign_sequences(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shard = TaskContext.get().partitionId()
        sequences = OpenSequences(capacity)
        for lengths in batches:
            assignments = [sequences.place(length) for length in lengths.to_pylist()]
            local_ids, offsets = np.array(assignments, np.int64).reshape(-1, 2).T
            yield pa.StructArray.from_arrays(
                [local_ids * shards + shard, offsets], _PLACE
            )

    sharded_df = chunks_df.drop(*_PLACE).repartition(shards)
    # The hash breaks ties between chunks with duplicate ids. It also prevents column pruning before
    # the repartition, so the partitioning does not depend on which columns are read downstream.
    sorted_df = sharded_df.sortWithinPartitions(
        desc("length"), "doc_id", F.hash(*sharded_df.columns)
    )
    # Assignments depend on earlier rows, so mark the UDF nondeterministic to block filter pushdown.
    packed_df = sorted_df.withColumn(
        "_place", assign_sequences.asNondeterministic()("length")
    )
    return packed_df.select("*", "_place.*").drop("_place")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int) -> DataFrame:
    """Chunk and pack documents, returning each chunk with its token ids, sequence id and offset."""
    return pack_chunks(
        chunk_documents(docs, tokenizer_file, capacity),
        capacity,
        estimate_num_shards(docs),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and chunk ``starts`` for attention masks."""
    sorted_chunks = sort_array(collect_list(struct("offset", "ids")))
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return sequences_df.select(
        "sequence_id", ids.alias("ids"), col("pieces.offset").alias("starts")
    )
