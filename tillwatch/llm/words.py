"""Vectorized word splitting and hashing that avoids creating a Python object per word."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwatch.llm.arrays import (
    byte_lengths,
    join_utf8,
    lengths_to_offsets,
    concat_ranges,
    splitmix64_hash,
)

_SPACE_BYTE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)

# UTF-8 lead byte and sequence length for U+0080 to U+00BF and U+2000 to U+2FFF, the ranges
# that contain typographic spaces, quotes, dashes and symbols.
_WIDE_PUNCTUATION = ((0xC2, 2), (0xE2, 3))


@dataclass(frozen=True)
class WordSpans:
    """Words as byte spans of ``data``. Text ``i`` contains words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in eight-byte chunks."""
        hashes = splitmix64_hash(
            self._read(self.starts, self.lengths)
        ) + self.lengths.view(np.uint64)
        long_word_indices = np.flatnonzero(self.lengths > 8)
        extra_chunk_counts = (self.lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, extra_chunk_counts)
        chunk_offsets = concat_ranges(1, extra_chunk_counts) * 8
        chunks = self._read(
            self.starts[word_indices] + chunk_offsets,
            self.lengths[word_indices] - chunk_offsets,
        )
        np.add.at(
            hashes,
            word_indices,
            splitmix64_hash(
                splitmix64_hash(chunks)
                + chunk_offsets.view(np.uint64) * _HASH_MULTIPLIER
            ),
        )
        return splitmix64_hash(hashes)

    def beginnings(self, size: int) -> np.ndarray:
        """Hash the first ``size`` bytes of each word. ``size`` must be at most 8."""
        return splitmix64_hash(
            self._read(self.starts, np.minimum(self.lengths, size)) * _HASH_MULTIPLIER
            + size
        )

    def endings(self, size: int) -> np.ndarray:
        """Hash the last ``size`` bytes of each word. ``size`` must be at most 8."""
        suffix_lengths = np.minimum(self.lengths, size)
        return splitmix64_hash(
            self._read(self.starts + self.lengths - suffix_lengths, suffix_lengths)
        )

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each start offset as a little-endian uint64."""
        uint64_windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return uint64_windows[starts] & _PREFIX_BYTE_MASKS.take(lengths, mode="clip")


def split_on_whitespace(texts: pa.Array) -> WordSpans:
    """Split texts on ASCII whitespace, lowercasing only A to Z. Nulls yield no words."""
    return _find_word_spans(*_replace_separators(texts, string.whitespace))


def split_on_whitespace_and_punctuation(texts: pa.Array) -> WordSpans:
    """Lowercase texts and split them on whitespace and punctuation. Nulls yield no words."""
    data, text_starts = _replace_separators(
        pc.utf8_lower(texts), string.whitespace + string.punctuation
    )
    for lead_byte, length in _WIDE_PUNCTUATION:
        data[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = (
            _SPACE_BYTE
        )
    return _find_word_spans(data, text_starts)


def _replace_separators(
    texts: pa.Array, separators: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as one space-padded byte buffer, along with each text's start offset.

    Separators are replaced with spaces and ASCII letters are lowercased.
    """
    translation_table = bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )
    data = bytearray(b" %b        " % join_utf8(texts, " ")).translate(
        translation_table
    )
    return np.frombuffer(data, np.uint8), lengths_to_offsets(byte_lengths(texts) + 1)


def _find_word_spans(data: np.ndarray, text_starts: np.ndarray) -> WordSpans:
    boundaries = np.flatnonzero(np.diff(data != _SPACE_BYTE)) + 1
    starts = boundaries[::2].copy()
    return WordSpans(
        data, starts, boundaries[1::2] - starts, np.searchsorted(starts, text_starts)
    )
