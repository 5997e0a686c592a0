"""Bloom filter pruning of a large history table before it is joined with an incoming batch."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, call_function, lit, pmod, shiftright, xxhash64

BITS_PER_KEY = 32

# Caps the filter at 32 MB. More keys raise the false positive rate but never cause false negatives.
MAX_WORDS = 1 << 22


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all rows matching ``keys``, plus a few false positives, without shuffling ``df``.

    All columns of ``keys`` form the key and must have the same types in ``df``. A subsequent join
    then shuffles about as many rows as the batch contains, even if the batch is too large to
    broadcast. ``keys`` is read twice, so it should be materialized or cheap to compute.
    """
    return split_by_key_filter(df, keys)[0]


def transform_matching_rows(
    df: DataFrame,
    keys: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    rebalance_cols: Sequence[str],
) -> DataFrame:
    """Apply ``transform`` to the rows matching ``keys`` while shuffling few other rows.

    ``transform`` must leave non-matching rows unchanged, with null in any columns it adds. Its
    output is then rebalanced by ``rebalance_cols``. ``df`` is read twice.
    """
    candidate_df, unmatched_df = split_by_key_filter(df, keys)
    transformed_df = transform(candidate_df).hint("rebalance", *rebalance_cols)
    return unmatched_df.unionByName(transformed_df, allowMissingColumns=True)


def split_by_key_filter(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into the rows ``prefilter_by_keys`` returns and the rest. Equal keys stay together."""
    num_words = min(1 + keys.count() * BITS_PER_KEY // 64, MAX_WORDS)
    key_hash = xxhash64(*keys.columns)
    word_index = pmod(shiftright(key_hash, 18), lit(num_words)).cast("int")
    first_bit, second_bit, third_bit = (
        call_function(
            "shiftleft", lit(1).cast("long"), shifted_hash.bitwiseAND(63).cast("int")
        )
        for shifted_hash in (
            key_hash,
            shiftright(key_hash, 6),
            shiftright(key_hash, 12),
        )
    )
    bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)

    nonzero_words = (
        keys.groupBy(word_index.alias("word"))
        .agg(bit_or(bitmask).alias("bits"))
        .toArrow()
    )
    words = np.zeros(num_words, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    filter_table = pa.table({"words": pa.ListArray.from_arrays([0, num_words], words)})
    filter_word = df.sparkSession.createDataFrame(filter_table).scalar()[word_index]
    might_contain = filter_word.bitwiseAND(bitmask) == bitmask
    return df.filter(might_contain), df.filter(~might_contain)
