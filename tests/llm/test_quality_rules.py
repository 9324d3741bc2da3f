"""Tests for quality rules: counts vs. pure Python, sketches vs. exact quartiles, and filtering."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridsentry.llm.quality_rules import (
    apply_rules,
    drop_failing,
    add_text_counts,
    merge_sketches,
    quartiles,
    sketch,
)
from gridsentry.llm.queries import quality_rule_verdicts
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    get_physical_plan,
    generate_text,
    read_sample_table,
    split_words,
)


def base_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def make_documents_df(spark, rows):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return spark.createDataFrame(
        rows_with_ids, "doc_id long, lang string, source string, text string"
    )


def counted(row) -> tuple:
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    return tuple(row[column] for column in columns)


def generate_text_with_symbols(seed: object) -> str:
    return generate_text(seed, 80).replace(" ", "* ")


def test_sample_corpus_matches_reference_counts_and_labels(spark, medium_export):
    results = index_by_id(quality_rule_verdicts(spark, medium_export))
    for row in read_sample_table(medium_export, "documents"):
        assert counted(results[row["doc_id"]]) == base_counts(row["text"])
    assert not any(row.kept and row.base_failed for row in results.values())
    labels = read_sample_table(medium_export, "labels")
    passed_base_rules = [r for r in labels if not results[r["doc_id"]].base_failed]
    for quality, min_recall in ((0, 0.9), (1, 0.98)):
        is_correct = [
            results[r["doc_id"]].kept == quality
            for r in passed_base_rules
            if r["quality"] == quality
        ]
        assert np.mean(is_correct) >= min_recall


def test_handles_edge_case_rows_and_texts_at_base_thresholds(spark):
    repeated_text = generate_text("twice", 15)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        generate_text(0, 49),
        generate_text(0, 50),
        f"{repeated_text} {generate_text(1, 30)} {repeated_text}",
        f"{repeated_text} {generate_text(1, 29)} {repeated_text}",
        f"{repeated_text} {generate_text(2, 200_000)} {repeated_text}",
    ]
    docs_df = make_documents_df(spark, [(None, None, text) for text in texts])
    docs_df = docs_df.withColumns(
        dict.fromkeys(["kept", "n_words", "limits", "signal"], F.lit("mine"))
    )
    rows = apply_rules(
        docs_df.union(docs_df.withColumn("doc_id", F.lit(None)))
    ).collect()
    assert Counter(map(counted, rows)) == Counter(map(base_counts, texts * 2))


def test_thresholds_are_per_source_with_language_fallback(spark):
    rows = [
        ("en", source, generate_text_with_symbols(source))
        for source in ("news", "code", "tiny", None)
    ]
    rows += [("en", "news", generate_text(i, 80)) for i in range(300)]
    rows += [
        ("en", source, generate_text_with_symbols(i))
        for i in range(40)
        for source in ("code", None)
    ]
    results = index_by_id(apply_rules(make_documents_df(spark, rows)))
    assert [doc_id for doc_id, row in sorted(results.items()) if not row.kept] == [0, 2]
    assert results[0].out_of_range == ["symbols"]


def test_filtering_preserves_columns_and_recomputes_counts_once(spark):
    texts = [
        None,
        generate_text_with_symbols(0),
        *(generate_text(i, 80) for i in range(40)),
    ]
    docs_df = make_documents_df(spark, [("en", None, text) for text in texts])
    docs_df = docs_df.withColumns(
        dict.fromkeys(["kept", "n_words", "row"], F.lit("mine"))
    )
    filtered_df = drop_failing(docs_df)
    assert get_physical_plan(filtered_df).count("_text_counts") == 1
    assert_rows_equal(filtered_df, docs_df.where("doc_id >= 2"))


def test_sketches_merge_exactly_and_approximate_quartiles(spark):
    counts_df = add_text_counts(
        make_documents_df(
            spark, [("en", "a", generate_text(i, 60)) for i in range(400)]
        )
    )
    merged_df = merge_sketches(
        *(sketch(counts_df.where(f"doc_id {op} 90")) for op in ("<", ">="))
    )
    assert_rows_equal(merged_df, sketch(counts_df))
    (row,) = quartiles(merged_df, []).where("signal = 'word_length'").collect()
    mean_word_lengths = [row.word_chars / row.n_words for row in counts_df.collect()]
    exact_quartiles = np.quantile(
        mean_word_lengths, [0.25, 0.75], method="inverted_cdf"
    )
    assert [row.lower, row.upper] == pytest.approx(exact_quartiles, rel=0.01)


def test_empty_input(spark):
    assert apply_rules(make_documents_df(spark, [])).collect() == []
