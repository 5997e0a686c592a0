"""Public tokenizers, loaded from their vocabulary files and broadcast to executors."""

import base64
import os
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillwatch.llm.arrays import byte_lengths, lengths_to_offsets, slice_by_size

Encoder = TypeVar("Encoder")

# Equivalent to the standard byte-level BPE pre-tokenization regex, but faster. ``\s+(?!\S)`` is
# matched in chunks of 256 so that a million spaces do not overflow the regex engine's stack.
BYTE_BPE_SPLIT = (
    r"(?>'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)"
    r"|(?:\s{256})*\s{1,256}(?!\S)|\s+"
)

# A worker clears its word-to-token-ids cache once it exceeds this size.
REMEMBERED_BYTES = 64 << 20

# Synthetic text used to detect whether a tokenizer is sensitive to whitespace.
_SPACING_PROBE = " One two,  three\nfour.\n\n\t(5) 67\r\nit's \x0b\x0cnaïve "


def vocabulary_path(name: str) -> str:
    """Return the path of a vocabulary file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(
    spark: SparkSession, path: str, build: Callable[[bytes], Encoder]
) -> Callable[[], Encoder]:
    """Return a getter that lazily builds the encoder once per worker.

    The vocabulary file is broadcast, so executors need no local copy. It is only a few megabytes,
    regardless of corpus size.
    """
    broadcast_state = spark.sparkContext.broadcast({"file": Path(path).read_bytes()})

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = build(broadcast_state.value["file"])
        return broadcast_state.value["encoder"]

    return get_encoder


class SpanEncoder:
    """Computes token character offsets using a byte-level BPE loaded from a rank file."""

    def __init__(self, rank_file: bytes, split_pattern: str = BYTE_BPE_SPLIT):
        lines = map(bytes.split, rank_file.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._bpe = tiktoken.Encoding(
            "", pat_str=split_pattern, mergeable_ranks=ranks, special_tokens={}
        )
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def spans(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and exclusive end character offsets in the concatenated texts.

        Each text is encoded separately and in full. If a character is split across tokens, all of
        their spans include it.
        """
        ids = [
            self._bpe.encode_to_numpy(text.decode(), disallowed_special=())
            for text in texts
        ]
        byte_offsets = lengths_to_offsets(self._token_bytes.take(np.concatenate(ids)))
        is_char_start = np.frombuffer(b"".join(texts), np.uint8) >> 6 != 0b10
        char_counts = np.cumsum(is_char_start, dtype=np.int32)
        return char_counts.take(byte_offsets[:-1]) - 1, char_counts.take(
            byte_offsets[1:] - 1
        )


class IdEncoder:
    """Encodes texts as token ids using a tokenizer JSON file, without adding special tokens.

    If the tokenizer ignores whitespace, a text's ids are the concatenated ids of its words. Each
    distinct word is then encoded once and cached, which gives the same ids several times faster.
    """

    def __init__(self, tokenizer_file: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        full_text_ids = self._encode_each(pa.array([_SPACING_PROBE])).flatten()
        self._by_word = (
            full_text_ids
            == self._encode_each(pa.array(_SPACING_PROBE.split())).flatten()
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each text's offset into them. Nulls yield no ids."""
        texts = texts.cast(pa.string()).fill_null("")
        if self._by_word:
            words = pc.ascii_split_whitespace(texts)
            ids = self._recall(words.flatten())
            segment_offsets = lengths_to_offsets(words.value_lengths())
        else:
            ids = self._encode_each(texts)
            segment_offsets = np.arange(len(texts) + 1)
        return (
            ids.flatten().to_numpy(),
            lengths_to_offsets(ids.value_lengths())[segment_offsets],
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        if self._memory.nbytes > REMEMBERED_BYTES:
            self._forget()
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary
        cache_hits = self._memory.filter(pc.is_in(self._memory["word"], distinct_words))
        uncached_words = distinct_words.filter(
            pc.invert(pc.is_in(distinct_words, cache_hits["word"]))
        )
        new_entries = pa.table(
            {"word": uncached_words, "ids": self._encode_each(uncached_words)}
        )
        # Concatenation appends a chunk without copying the cache.
        self._memory = pa.concat_tables([self._memory, new_entries])
        batch_entries = pa.concat_tables([cache_hits, new_entries])
        entry_indices = pc.index_in(distinct_words, batch_entries["word"])
        return (
            batch_entries["ids"]
            .combine_chunks()
            .take(entry_indices.take(dict_encoded.indices))
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        id_chunks = []
        for batch_slice in slice_by_size(byte_lengths(texts), 1 << 15):
            batch = texts[batch_slice].tolist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_chunks.append(
                pa.array(
                    [encoding.ids for encoding in encodings], pa.list_(pa.uint32())
                )
            )
        return pa.concat_arrays(id_chunks)

    def _forget(self) -> None:
        self._memory = pa.schema(
            {"word": pa.string(), "ids": pa.list_(pa.uint32())}
        ).empty_table()
