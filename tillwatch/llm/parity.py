"""Shingle sets and their parity sketches.

A sketch is an array of cells. Each shingle is hashed to one cell and XORed into it, so shingles
shared by two sets cancel out, and the number of cells in which their sketches differ (the
Hamming distance) is at most the size of their symmetric difference. The join uses 64-bit cells,
for which collisions are negligible; the filter before verification uses 1-bit cells.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillwatch.llm.arrays import splitmix64_hash
from tillwatch.llm.words import split_on_whitespace


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their shingle sets is at least ``percent``."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError("shingles need a word, and percent lies between 1 and 100")

    def reached(self, total_size: np.ndarray, diff_size: np.ndarray) -> np.ndarray:
        """Return whether two sets match, given their total size and symmetric difference size."""
        return diff_size * (100 + self.percent) <= total_size * (100 - self.percent)

    def allowance(self, size: int) -> int:
        """Return the maximum symmetric difference between a set of this size and any match."""
        return size * (100 - self.percent) // self.percent

    def bands(self, size: int) -> Iterator[tuple[int, int]]:
        """Yield each size band in which a set could match, with its maximum symmetric difference.

        Band ``b`` covers sizes of bit length ``b``. A pair is compared in the smaller set's band.
        """
        min_match_size = max(1, -(-size * self.percent // 100))
        for band in range(min_match_size.bit_length(), size.bit_length() + 1):
            yield band, self.allowance(min(size, 2**band - 1))


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes.

    A text shorter than ``shingle_words`` is treated as a single shingle.
    """
    words = split_on_whitespace(texts)
    hashes_by_width = [words.hashes()]
    for width in range(1, shingle_words):
        hashes_by_width.append(
            splitmix64_hash(hashes_by_width[-1][:-1]) + hashes_by_width[0][width:]
        )
    for start, end in pairwise(words.offsets.tolist()):
        width = max(1, min(shingle_words, end - start))
        shingles = np.sort(hashes_by_width[width - 1][start : end - width + 1])
        is_first = np.ones(len(shingles), bool)
        np.not_equal(shingles[1:], shingles[:-1], out=is_first[1:])
        yield shingles[is_first]


def compute_join_keys(
    shingles: np.ndarray, band: int, max_diff: int, cells: int
) -> np.ndarray:
    """Return the non-zero cells of a set's sketch as join keys for one band.

    A matching set lacks at most ``max_diff`` of these keys. If there are no more keys than that, a
    match may share none of them, but then it has at most ``max_diff`` keys itself. All such sets
    get an extra shared fallback key.
    """
    sketch = np.zeros(cells, np.uint64)
    np.bitwise_xor.at(sketch, ((shingles >> 32) * cells >> 32).view(np.int64), shingles)
    keys = sketch[sketch != 0].view(np.int64)
    return (keys if len(keys) > max_diff else np.append(keys, 0)) ^ band


def compute_parity_sketch(shingles: np.ndarray, band: int) -> np.ndarray:
    """Build a sketch of 1-bit cells, with four cells per shingle of the band's largest set."""
    num_bits = max(64, 4 << band)
    counts = np.bincount((shingles & (num_bits - 1)).view(np.int64), minlength=num_bits)
    return np.packbits(counts.astype(np.uint8) & 1).view(np.uint64)


def hamming_distances(sketches: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """Return the bitwise Hamming distance from ``sketch`` to each row of ``sketches``."""
    return np.bitwise_count(sketches ^ sketch).sum(axis=1, dtype=np.int64)


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the intersection size of two sorted sets. ``left`` must not be empty."""
    return np.count_nonzero(left.take(left.searchsorted(right), mode="clip") == right)
