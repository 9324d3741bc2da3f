"""Tests for near-duplicate detection, checked against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

from pyspark.sql import functions as F

from gridsentry.llm.near_duplicates import (
    TensoredMinHash,
    drop_near_duplicates,
    find_near_duplicates,
)
from gridsentry.llm.queries import near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    get_shingles,
    read_sample_table,
)


def brute_force_duplicate_groups(texts: dict[int, str | None]) -> list[tuple]:
    shingles = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for left_id, right_id in combinations(shingles, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if overlap and 100 * overlap >= 75 * len(
            shingles[left_id] | shingles[right_id]
        ):
            merged = groups[left_id] | groups[right_id]
            groups |= dict.fromkeys(merged, merged)
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            min(groups[doc_id]),
            doc_id == min(groups[doc_id]),
        )
        for doc_id in sorted(shingles)
    ]


def assert_matches_brute_force(spark, texts):
    actual = sorted(map(tuple, find_near_duplicates(documents(spark, texts)).collect()))
    assert actual == brute_force_duplicate_groups(dict(enumerate(texts)))
    return [row[2] for row in actual]


def perturb_text(text: str, n_changes: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_changes):
        words[i] = generate_text(rng.random(), 1)
    return " ".join(words)


def test_sample_corpus_matches_brute_force(spark, medium_export):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_sample_table(medium_export, "documents")
    }
    groups_df = near_duplicate_groups(spark, medium_export)
    assert groups_df.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert sorted(map(tuple, groups_df.collect())) == brute_force_duplicate_groups(
        texts
    )


def test_handles_edge_case_texts_and_pairs_at_similarity_threshold(spark):
    long_text = generate_text("long", 120_000)
    texts = [
        *(generate_text("on", 34), generate_text("on", 44)),
        *(generate_text("below", 33), generate_text("below", 44)),
        *(long_text, f"{generate_text('head', 3000)} {long_text}"),
        f"{generate_text('long', 60_000)} {generate_text('tail', 60_000)}",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE TWO THREE four",
    ]
    assert assert_matches_brute_force(spark, texts)[:7] == [0, 0, 2, 3, 4, 4, 6]


def test_finds_all_duplicates_in_large_clusters_chains_and_boilerplate(
    spark, monkeypatch
):
    monkeypatch.setattr("gridsentry.llm.block_links.BLOCK_VALUES", 8000)
    rng = random.Random(5)
    chain_words = generate_text("chain", 400).split()
    template = generate_text("template", 100)
    texts = [
        *[generate_text("flood", 60)] * 200,
        *(
            perturb_text(generate_text("original", 120), rng.randint(1, 5), rng)
            for _ in range(200)
        ),
        *(" ".join(chain_words[i : i + 84]) for i in range(0, 300, 10)),
    ]
    for i in range(160):
        texts.append(
            f"{template} {generate_text(i // 2, 19)} {generate_text(-i, rng.randint(17, 21))}"
        )
    rng.shuffle(texts)
    assert_matches_brute_force(spark, texts)


def test_finds_pairs_in_skewed_bucket_that_do_not_match_its_representative(spark):
    template = generate_text("template", 1004)
    # The duplicate pair shares only the template. The decoy is favoured as the bucket's
    # representative but matches neither document.
    decoy = " ".join(template.split()[:830])
    duplicate_pair = [f"{template} {generate_text(i, 160)}" for i in range(2)]
    filler_texts = [f"{decoy} {generate_text(i, 300)}" for i in range(2, 40)]
    assert assert_matches_brute_force(spark, [*duplicate_pair, decoy, *filler_texts])[
        :3
    ] == [0, 0, 2]


def test_handles_null_and_duplicate_ids_and_column_collisions(spark):
    text_a, text_b, text_c = (generate_text(seed, 40) for seed in range(3))
    rows = [(doc_id, text_a) for doc_id in (None, 1, 1, 2)] + [
        (2, text_b),
        (3, text_b),
        (4, text_c),
        (5, None),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        dict.fromkeys(["kept", "root", "chosen", "count", "content"], F.lit("mine"))
    )
    groups = {
        (row.doc_id, row.component_id, row.kept)
        for row in find_near_duplicates(docs_df).collect()
    }
    assert groups == {
        (None, None, True),
        *((doc_id, 1, doc_id == 1) for doc_id in (1, 2, 3)),
        (4, 4, True),
        (5, 5, True),
    }
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted((row.doc_id or 0, row.kept) for row in deduplicated_df.collect()) == [
        (doc_id, "mine") for doc_id in (0, 1, 4, 5)
    ]


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_false_negative_rate_at_threshold_is_negligible():
    assert TensoredMinHash().miss_probability(0.75) < 4e-5
