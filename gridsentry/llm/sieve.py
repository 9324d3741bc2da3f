"""Bloom filter pre-filtering that keeps large rows out of the shuffle of a selective join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The filter is capped at 2^20 words, which still rejects 94% of non-matches at ten million keys.
_WORD_INDEX_BITS = 20


def split_by_bloom_filter(
    df: DataFrame, key: Column, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in the first column of ``keys_df``, and the rest.

    ``df`` is not shuffled. A bounded-size Bloom filter is broadcast instead, in which each key sets
    three bits of one word. A very large key set only adds false positives to the first result.
    """
    word_index, mask = _bloom_word_and_mask(F.col(keys_df.columns[0]))
    bloom_df = keys_df.groupBy(word_index.alias("word")).agg(
        F.bit_or(mask).alias("bits")
    )
    word_index, mask = _bloom_word_and_mask(key)
    might_contain = (bloom_df["word"] == word_index) & (
        bloom_df["bits"].bitwiseAND(mask) == mask
    )
    return tuple(
        df.join(F.broadcast(bloom_df), might_contain, how) for how in ("semi", "anti")
    )


def _bloom_word_and_mask(key: Column) -> tuple[Column, Column]:
    key_hash = F.xxhash64(key)
    # shiftleft uses only the lowest six bits of the shift amount.
    first_bit, second_bit, third_bit = (
        F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.shiftright(F.hash(key_hash), shift)
        )
        for shift in (0, 6, 12)
    )
    word_index = F.shiftrightunsigned(key_hash, 64 - _WORD_INDEX_BITS)
    return word_index, first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
