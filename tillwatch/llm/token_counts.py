"""Per-field or per-section token counts that sum to the token count of the whole document.

A token can cross a section boundary, so encoding sections separately would produce different
tokens than a model sees. Instead, each document is encoded once in full, token character spans are
joined to section spans, and a rule assigns each boundary-crossing token to one section.
Both sides of that join come from the same row, so no shuffle is needed.
"""

from collections.abc import Iterator
from enum import Enum
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    struct,
    substr,
    transform,
    when,
)

from tillwatch.llm.arrays import (
    byte_lengths,
    join_utf8,
    lengths_to_offsets,
    concat_ranges,
    slice_by_size,
)
from tillwatch.llm.vocabularies import SpanEncoder, broadcast_encoder

_TOKEN_COUNTS_SCHEMA = (
    "doc_id long, section int, name string, start long, end long, "
    "tokens long, crossing_tokens long, doc_tokens long"
)


class BoundaryTokenRule(Enum):
    """Rule for assigning a token that spans multiple sections to one of them."""

    FIRST = "the one with its first character"
    LAST = "the one with its last character"
    MAJORITY = "the one with most of its characters, and of those the earliest"


def field_sections(*columns: str, separator: str = "\n") -> Column:
    """Build a sections array with one section per column. Null fields count as empty sections."""
    suffixes = [separator] * (len(columns) - 1) + [""]
    texts = [
        concat(col(name).cast("string"), lit(suffix))
        for name, suffix in zip(columns, suffixes)
    ]
    return array(*map(_section, columns, texts))


def prose_sections(column: str = "text") -> Column:
    """Split a text into its first sentence (``lead``) and one ``paragraph`` per remaining line.

    Each section includes its trailing whitespace.
    """
    text = coalesce(column, lit(""))
    lead = regexp_extract(text, r"^[^\n.!?]*+[.!?]*+\s*+", 0)
    lines = regexp_extract_all(substr(text, length(lead) + 1), lit(r"[^\n]++\s*+"), 0)
    paragraphs = transform(lines, lambda line: _section("paragraph", line))
    return concat(array(_section("lead", lead)), paragraphs)


def count_tokens(
    docs: DataFrame,
    sections: Column,
    rank_file: str,
    rule: BoundaryTokenRule = BoundaryTokenRule.MAJORITY,
) -> DataFrame:
    """Return one row per section, counting its ``tokens`` with the byte-level BPE in ``rank_file``.

    ``sections`` is an array of (``name``, ``text``) structs whose concatenated texts form the
    document. ``start`` and ``end`` are code point offsets. ``crossing_tokens`` is the number of
    boundary-crossing tokens assigned by ``rule``, and ``doc_tokens`` is the document's token total.

    A null or empty section has no tokens, and a document without sections gets one empty, unnamed
    section. Texts are never truncated. Null and duplicate ids pass through, each row is counted
    independently, columns not used by ``sections`` are ignored, and empty input yields empty output.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, rank_file, SpanEncoder)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_size(np.diff(_document_offsets(batch["sections"]))):
                yield _count_batch(batch[chunk], get_encoder(), rule)

    typed_sections = sections.cast("array<struct<name: string, text: string>>")
    doc_sections = docs.select(
        col("doc_id").cast("long"), typed_sections.alias("sections")
    )
    placeholder = array(_section(None, lit("")))
    non_empty_sections = when(size("sections") > 0, col("sections")).otherwise(
        placeholder
    )
    return doc_sections.withColumn("sections", non_empty_sections).mapInArrow(
        count_partition, _TOKEN_COUNTS_SCHEMA
    )


def _section(name: str | None, text: Column) -> Column:
    return struct(lit(name).cast("string").alias("name"), text.alias("text"))


def _document_offsets(sections: pa.ListArray) -> np.ndarray:
    """Return each document's byte offset in the concatenated sections, plus the end offset."""
    section_offsets = lengths_to_offsets(byte_lengths(sections.flatten().field("text")))
    return section_offsets[lengths_to_offsets(sections.value_lengths())]


def _count_batch(
    batch: pa.RecordBatch, encoder: SpanEncoder, rule: BoundaryTokenRule
) -> pa.RecordBatch:
    names, texts = batch["sections"].flatten().flatten()
    data = join_utf8(texts)
    documents = [
        data[start:end] for start, end in pairwise(_document_offsets(batch["sections"]))
    ]
    boundaries = lengths_to_offsets(pc.utf8_length(texts).fill_null(0))
    contained, crossing = _assign_tokens_to_sections(
        *encoder.spans(documents), boundaries, rule
    )

    sections_per_doc = batch["sections"].value_lengths().to_numpy()
    doc_indices = np.repeat(np.arange(len(batch)), sections_per_doc)
    first_sections = lengths_to_offsets(sections_per_doc)[:-1]
    doc_starts = boundaries[first_sections][doc_indices]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "section": concat_ranges(0, sections_per_doc).astype(np.int32),
            "name": names,
            "start": boundaries[:-1] - doc_starts,
            "end": boundaries[1:] - doc_starts,
            "tokens": contained + crossing,
            "crossing_tokens": crossing,
            "doc_tokens": np.add.reduceat(contained + crossing, first_sections)[
                doc_indices
            ],
        }
    )


def _assign_tokens_to_sections(
    starts: np.ndarray,
    ends: np.ndarray,
    boundaries: np.ndarray,
    rule: BoundaryTokenRule,
) -> tuple[np.ndarray, np.ndarray]:
    """Count each section's fully contained tokens and the crossing tokens assigned to it."""
    first = np.searchsorted(boundaries, starts, "right") - 1
    last = np.searchsorted(boundaries, ends, "left") - 1
    is_crossing = first != last

    # Expand each crossing token into one (token, section) pair per section it spans.
    pair_counts = (last - first)[is_crossing] + 1
    token = np.repeat(np.flatnonzero(is_crossing), pair_counts)
    section = concat_ranges(first[is_crossing], pair_counts)
    section_starts = boundaries[section]
    section_ends = boundaries[section + 1]
    overlap = np.minimum(ends[token], section_ends) - np.maximum(
        starts[token], section_starts
    )
    priority = {
        BoundaryTokenRule.FIRST: -section,
        BoundaryTokenRule.LAST: section,
        BoundaryTokenRule.MAJORITY: overlap,
    }[rule]
    assigned = section[
        np.lexsort((-priority, token))[lengths_to_offsets(pair_counts)[:-1]]
    ]

    num_sections = len(boundaries) - 1
    return np.bincount(first[~is_crossing], minlength=num_sections), np.bincount(
        assigned, minlength=num_sections
    )
