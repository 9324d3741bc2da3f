"""Tests for benchmark decontamination, checked against a brute-force document/item comparison."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridsentry.llm.decontamination import (
    ContainmentSearch,
    find_benchmark_matches,
    drop_contaminated,
)
from gridsentry.llm.queries import benchmark_leaks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
    get_shingles,
    read_sample_table,
)


def brute_force_overlaps(docs: dict, items: dict) -> list[tuple]:
    shingles_by_item = {item_id: get_shingles(text) for item_id, text in items.items()}
    return sorted(
        (
            doc_id,
            item_id,
            len(item_set),
            len(item_set & doc_set),
            len(item_set & doc_set) / len(item_set),
        )
        for doc_id, doc_set in (
            (doc_id, get_shingles(text)) for doc_id, text in docs.items()
        )
        for item_id, item_set in shingles_by_item.items()
        if item_set and 100 * len(item_set & doc_set) >= 75 * len(item_set)
    )


def make_benchmark_df(spark, texts):
    return documents(spark, texts).withColumnRenamed("doc_id", "item_id")


def test_sample_corpus_matches_brute_force(spark, medium_export):
    docs = {
        row["doc_id"]: row["text"]
        for row in read_sample_table(medium_export, "documents")
    }
    items = {
        row["item_id"]: row["text"]
        for row in read_sample_table(medium_export, "benchmark")
    }
    leaks_df = benchmark_leaks(spark, medium_export)
    assert "Exchange" not in get_physical_plan(leaks_df)
    assert (
        sorted(map(tuple, leaks_df.collect()))
        == brute_force_overlaps(docs, items)
        != []
    )


@pytest.mark.parametrize("index_bytes", [1 << 20, 2000])
def test_finds_items_of_any_length_at_any_position(spark, index_bytes):
    items = [
        generate_text(size, size) for size in (5, 6, 12, 13, 24, 44, 70, 700)
    ] + EDGE_CASE_TEXTS
    words = items[5].split()
    scattered_shingles = (
        f"{' '.join(words[i : i + 5])} {generate_text(-i, 300)}" for i in range(40)
    )
    texts = [
        *(
            f"{generate_text('a', 3000)}\n{item.upper()}\t{generate_text('b', 50)}"
            for item in items[:8]
        ),
        f"{generate_text('c', 150_000)} {items[0]}",
        f"{generate_text('d', 99)} {' '.join(words[:34])} {generate_text('e', 99)}",
        f"{generate_text('d', 99)} {' '.join(words[:33])} {generate_text('e', 99)}",
        " ".join(scattered_shingles),
        "one two three four and more",
        *EDGE_CASE_TEXTS,
    ]
    docs_df = documents(spark, texts)
    search = ContainmentSearch(index_bytes=index_bytes)
    matches = sorted(
        map(
            tuple,
            find_benchmark_matches(
                docs_df, make_benchmark_df(spark, items), search
            ).collect(),
        )
    )
    assert matches == brute_force_overlaps(
        dict(enumerate(texts)), dict(enumerate(items))
    )
    contaminated_ids = {row[0] for row in matches}
    assert contaminated_ids & set(range(13)) == {*range(10), 11}
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark, items), search)
    assert {row.doc_id for row in clean_df.collect()} == set(
        range(len(texts))
    ) - contaminated_ids


def test_handles_null_and_duplicate_ids_and_column_collisions(spark):
    item = generate_text(1, 20)
    docs_df = spark.createDataFrame(
        [(None, item), (1, item), (1, item), (1, "clean")], "doc_id long, text string"
    ).withColumn("item_id", F.lit("mine"))
    items_df = spark.createDataFrame(
        [(None, item), (7, item), (7, item)], "item_id long, text string"
    )
    matches = [
        (r.doc_id or 0, r.item_id or 0)
        for r in find_benchmark_matches(docs_df, items_df).collect()
    ]
    assert sorted(matches) == [(0, 0), (0, 7), (1, 0), (1, 0), (1, 7), (1, 7)]
    assert drop_contaminated(docs_df, items_df).collect() == [(1, "clean", "mine")]


def test_empty_tables(spark):
    assert (
        find_benchmark_matches(
            documents(spark, []), make_benchmark_df(spark, ["a b"])
        ).collect()
        == []
    )
    assert (
        find_benchmark_matches(
            documents(spark, EDGE_CASE_TEXTS), make_benchmark_df(spark, [])
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            documents(spark, [None]), make_benchmark_df(spark, ["a b"])
        ).count()
        == 1
    )
