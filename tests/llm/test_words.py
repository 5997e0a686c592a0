import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import split_words
from tillwatch.llm.arrays import slice_by_size
from tillwatch.llm.words import split_on_whitespace_and_punctuation, split_on_whitespace

TEXTS = st.lists(
    st.none() | st.text("aAbéÉ\0 \t\n\x0b\x1c\xa0", max_size=60), max_size=8
)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_word_hashes_match_iff_words_are_equal_ignoring_ascii_case(texts):
    actual = split_on_whitespace(pa.array(["skipped", *texts], pa.string())[1:])
    words = [word.encode().lower() for text in texts for word in split_words(text)]
    hashes = actual.hashes().tolist()
    assert actual.counts.tolist() == [len(split_words(text)) for text in texts]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_long_word_hashes_depend_on_every_byte_and_chunk_order():
    a, b = "a" * 8, "b" * 8
    texts = [a + a + b, a + b + a, b + a + a, a * 100_000 + "x", a * 100_000 + "y"]
    assert len(set(split_on_whitespace(pa.array(texts)).hashes())) == 5


def test_normalized_words_ignore_case_and_punctuation():
    punctuated, normalized = (
        split_on_whitespace_and_punctuation(pa.array([text]))
        for text in ("«ÉTÉ»…l’an, 2!", "été l an 2")
    )
    assert punctuated.hashes().tolist() == normalized.hashes().tolist()


def test_slices_cover_every_row_once_and_stay_near_size_limit():
    sizes = np.array([3, 3, 50, 0, 4, 4, 4, 1])
    batches = [sizes[batch_slice] for batch_slice in slice_by_size(sizes, 10)]
    assert np.concatenate(batches).tolist() == sizes.tolist()
    assert all(batch[:-1].sum() <= 10 for batch in batches)
