"""Helpers for building small corpora. All texts, pages and vectors in these tests are synthetic."""

import random
import re

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
)
LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})


def to_arrow_table(rows, schema=DOCUMENT_SCHEMA):
    """Convert tuples to an Arrow table, filling missing trailing fields with nulls."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark, rows, schema=DOCUMENT_SCHEMA, clashing=()):
    """Create a DataFrame from tuples. ``clashing`` adds string columns to test name collisions."""
    arrow_table = to_arrow_table(rows, schema)
    for name in clashing:
        arrow_table = arrow_table.append_column(
            name, pa.array(["mine"] * len(arrow_table), pa.string())
        )
    return spark.createDataFrame(arrow_table).repartition(3)


def prose(seed, length, vocabulary=5000):
    """Generate a seeded list of random words."""
    return [
        f"w{word_id}"
        for word_id in random.Random(seed).choices(range(vocabulary), k=length)
    ]


def replace_random_words(words, seed, num_edits):
    """Replace ``num_edits`` random words with new ones and return the joined text."""
    positions = set(random.Random(seed).sample(range(len(words)), num_edits))
    return " ".join(
        f"new{seed}x{i}" if i in positions else word for i, word in enumerate(words)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
