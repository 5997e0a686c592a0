import random
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from tests.llm.corpus import table
from tests.support import get_physical_plan
from tillwatch.llm.token_counts import (
    BoundaryTokenRule,
    count_tokens,
    field_sections,
    prose_sections,
)
from tillwatch.llm.vocabularies import vocabulary_path


@pytest.fixture(scope="module")
def ranks():
    return vocabulary_path("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def tokenizer():
    """Load the same vocabulary into a reference tokenizer that computes offsets independently."""
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return tokenizer


def brute_force_token_counts(tokenizer, sections, rule):
    spans = list(pairwise([0, *accumulate(map(len, sections))]))
    counts = [0] * len(sections)
    for start, end in tokenizer.encode(
        "".join(sections), add_special_tokens=False
    ).offsets:
        overlaps = [
            min(end, span_end) - max(start, span_start)
            for span_start, span_end in spans
        ]
        overlapping = [i for i, overlap in enumerate(overlaps) if overlap > 0]
        majority = overlaps.index(max(overlaps))
        counts[
            {
                BoundaryTokenRule.FIRST: overlapping[0],
                BoundaryTokenRule.LAST: overlapping[-1],
            }.get(rule, majority)
        ] += 1
    return counts


@pytest.mark.parametrize("rule", BoundaryTokenRule)
def test_assigns_tokens_to_sections_by_boundary_rule(spark, ranks, tokenizer, rule):
    fragments = [
        " inter",
        "nation",
        "al",
        " ",
        "  ",
        "\n",
        "é",
        "漢字",
        "🙂",
        "'s",
        "12",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    rows = [
        (
            doc_id,
            *("".join(rng.choices(fragments, k=rng.randrange(4))) for _ in range(3)),
        )
        for doc_id in range(300)
    ]
    sections = field_sections("text", "lang", "source", separator="")
    actual = sorted(count_tokens(table(spark, rows), sections, ranks, rule).collect())
    expected = [brute_force_token_counts(tokenizer, row[1:], rule) for row in rows]
    assert [row.tokens for row in actual] == [
        count for counts in expected for count in counts
    ]
    assert all(row.doc_tokens == sum(expected[row.doc_id]) for row in actual)
    assert sum(row.crossing_tokens for row in actual) > 20


def test_counts_prose_tokens_without_shuffle(spark, ranks):
    docs_df = spark.range(1).select(
        col("id").alias("doc_id"), lit("Go. Now\nrest").alias("text")
    )
    counts_df = count_tokens(docs_df, prose_sections(), ranks)
    # The token " Now" begins in the lead, but most of it lies in the first paragraph.
    assert [row[1:] for row in counts_df.collect()] == [
        (0, "lead", 0, 4, 2, 0, 5),
        (1, "paragraph", 4, 8, 2, 1, 5),
        (2, "paragraph", 8, 12, 1, 0, 5),
    ]
    assert "Exchange" not in get_physical_plan(counts_df)


def test_counts_tokens_in_edge_case_rows_without_truncation(spark, ranks, tokenizer):
    long_text = "One more line 🙂.\n" * 20_000
    rows = [
        (1, None),
        (2, ""),
        (3, "\n\nhi"),
        (3, "\n\nhi"),
        (None, "hi"),
        (4, long_text),
    ]
    rows.append((5, " " * 1_200_000 + "x"))
    docs_df = table(spark, rows, clashing=["sections", "tokens", "name"])
    actual = (
        count_tokens(docs_df, prose_sections(), ranks).filter("section = 0").collect()
    )
    assert len(actual) == len(rows)
    expected_totals = {
        1: 0,
        2: 0,
        3: 3,
        None: 1,
        4: len(tokenizer.encode(long_text)),
        5: 1_200_000,
    }
    assert {row.doc_id: row.doc_tokens for row in actual} == expected_totals


def test_handles_null_sections_and_empty_input(spark, ranks):
    actual = count_tokens(table(spark, [(1, "ignored")]), lit(None), ranks).collect()
    assert list(map(tuple, actual)) == [(1, 0, None, 0, 0, 0, 0, 0)]
    assert count_tokens(table(spark, []), prose_sections(), ranks).collect() == []
