"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Texts are processed in slices of about this size to limit memory use per task.
SLICE_BYTES = 1 << 19


def splitmix64_hash(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finalizer, which is bijective."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each text, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def join_utf8(texts: pa.Array, separator: str = "") -> bytes:
    """Join texts with ``separator`` into UTF-8 bytes, treating nulls as empty strings."""
    list_array = pa.ListArray.from_arrays(
        [0, len(texts)], texts.cast(pa.string()).fill_null("")
    )
    return pc.binary_join(list_array, separator)[0].as_buffer().to_pybytes()


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Group whole rows into slices whose size, excluding the last row, is at most ``limit``."""
    split_points = np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // limit)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(sizes)])
    )


def release_memory() -> None:
    """Release unused Arrow memory, which the pool would otherwise hold until the process exits."""
    pa.default_memory_pool().release_unused()


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into batches of about ``limit`` bytes of ``text``."""
    for batch in batches:
        for row_slice in slice_by_size(byte_lengths(batch["text"]), limit):
            release_memory()
            yield batch[row_slice]


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text_col: Column | str
) -> Column:
    """Apply ``func`` to slices of a text column as an Arrow UDF, producing one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in slice_by_size(byte_lengths(texts))]
        )

    return arrow_udf(apply, return_type)(text_col)
