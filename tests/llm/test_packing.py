import math
from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import prose, table
from tillwatch.llm import packing, vocabularies
from tillwatch.llm.vocabularies import IdEncoder, vocabulary_path

WORD_BPE_FILE = "word_bpe_49k.json"


@given(
    st.integers(1, 70).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
@settings(deadline=None, database=None)
def test_best_fit_tree_matches_linear_search(case):
    capacity, lengths = case
    sequences = packing.OpenSequences(capacity)
    free_space = defaultdict(lambda: capacity)
    for length in lengths:
        best_fit = min(
            (free for free in free_space.values() if free >= length), default=capacity
        )
        sequence_id, offset = sequences.place(length)
        assert free_space[sequence_id] == best_fit == capacity - offset
        free_space[sequence_id] -= length


@pytest.mark.parametrize("name", [WORD_BPE_FILE, "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(monkeypatch, name):
    monkeypatch.setattr(vocabularies, "REMEMBERED_BYTES", 2000)
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    encoder = IdEncoder(Path(vocabulary_path(name)).read_bytes())
    fragments = st.sampled_from(
        [*"aΣİJ'1.\0 \n\x0b\x1c\x85\xa0́̌漢", "'s", "<|endoftext|>"]
    )

    @given(
        st.lists(st.none() | st.text() | st.lists(fragments).map("".join), max_size=6)
    )
    @settings(deadline=None, database=None, max_examples=200)
    def check_encoding(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected

    check_encoding()


def test_every_token_is_packed_once_into_nearly_full_sequences(spark, monkeypatch):
    monkeypatch.setattr(packing, "DOCUMENTS_PER_SHARD", 250)
    capacity = 64
    path = vocabulary_path(WORD_BPE_FILE)
    rows = [(seed, " ".join(prose(seed, seed % 23))) for seed in range(600)]
    rows += [
        (600, None),
        (601, "a " * 63),
        (602, "a " * 64),
        (603, "very long " * 20_000),
    ]
    rows += [(None, "no id"), (604, "twice"), (604, "twice")]
    docs = table(spark, rows, clashing=["length", "offset", "ids", "sequence_id"])
    packed_df = packing.pack_documents(docs, path, capacity)
    actual = packed_df.collect()

    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            expected[doc_id, chunk_index, start, len(chunk), chunk.tobytes()] += 1
    assert Counter((*row[:4], bytes(row.ids)) for row in actual) == expected

    sequences = defaultdict(list)
    for row in sorted(actual, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for chunks in sequences.values():
        *starts, end = accumulate((row.length for row in chunks), initial=0)
        assert [row.offset for row in chunks] == starts and end <= capacity
    assert len(sequences) <= 1.02 * math.ceil(
        sum(row.length for row in actual) / capacity
    )

    for sequence_id, ids, starts in packing.assemble_sequences(packed_df).collect():
        chunks = sequences.pop(sequence_id)
        assert ids == b"".join(row.ids for row in chunks)
        assert starts == [row.offset for row in chunks]
    assert not sequences


def test_empty_input_returns_no_rows(spark):
    assert (
        packing.pack_documents(
            table(spark, []), vocabulary_path(WORD_BPE_FILE), 8
        ).collect()
        == []
    )
