"""Tests for the Bloom filter split: no lost rows, no false negatives and few false positives."""

from __future__ import annotations

from gridsentry.llm.sieve import split_by_bloom_filter
from tests.compare import assert_rows_equal


def test_split_preserves_rows_without_false_negatives(spark):
    df = spark.range(200_000).selectExpr(
        "nullif(id, 1) AS id", "0 AS word", "0 AS bits"
    )
    keys_df = spark.range(0, 5_000_000, 10)
    candidates_df, unmatched_df = split_by_bloom_filter(df, df["id"], keys_df)
    assert_rows_equal(candidates_df.union(unmatched_df), df)
    assert unmatched_df.join(keys_df, "id").isEmpty()
    assert candidates_df.count() < 20_500


def test_empty_key_set_yields_no_candidates(spark):
    df = spark.range(10)
    assert [
        split_df.count()
        for split_df in split_by_bloom_filter(df, df["id"], spark.range(0))
    ] == [0, 10]
