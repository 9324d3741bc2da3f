"""Tests for subword sampling: distribution, reproducibility and round-trip decoding."""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridsentry.llm.batches import Ragged
from gridsentry.llm.pieces import PieceModel
from gridsentry.llm.queries import PIECE_MODEL_FILE, encode_documents, sampled_pieces
from gridsentry.llm.words import mix64
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    get_physical_plan,
    generate_text,
    read_sample_table,
)


@pytest.fixture(scope="module")
def model_file() -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{PIECE_MODEL_FILE}"


@pytest.fixture(scope="module")
def model(model_file) -> PieceModel:
    return PieceModel.load(model_file)


def test_sample_corpus_decodes_with_sentencepiece(spark, small_export, model_file):
    encoded_df = sampled_pieces(spark, small_export)
    assert get_physical_plan(encoded_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(encoded_df)
    rows = index_by_id(encoded_df)
    reference_decoder = sentencepiece.SentencePieceProcessor(model_file=model_file)
    for doc in read_sample_table(small_export, "documents"):
        row = rows[doc["doc_id"]]
        assert row.lossless and row.n_pieces == len(row.piece_ids)
        assert reference_decoder.decode(row.piece_ids) == doc["text"]


def test_samples_segmentations_in_proportion_to_weight():
    weights = {b" ": 0.2, b"a": 0.3, b"b": 0.1}
    weights |= {b"ab": 0.15, b"ba": 0.05, b" a": 0.1, b"bab": 0.02, b" abab": 0.001}
    pieces = [bytes([byte]) for byte in range(256)] + list(weights)
    toy_model = PieceModel(
        pieces, [0] * 256 + list(map(math.log, weights.values())), range(256), 0.7
    )

    def iter_segmentations(text: bytes) -> Iterator[tuple[bytes, ...]]:
        if not text:
            yield ()
        for piece in filter(text.startswith, weights):
            yield from (
                (piece, *rest) for rest in iter_segmentations(text[len(piece) :])
            )

    exact_weights = {
        seg: math.prod(map(weights.get, seg)) ** 0.7
        for seg in iter_segmentations(b" abab ab")
    }
    n_samples = 200_000
    texts = Ragged.of_texts(pa.array(["abab ab"] * n_samples))
    seeds = np.arange(n_samples, dtype=np.uint64)
    observed_counts = Counter(
        tuple(pieces[i] for i in ids)
        for ids in toy_model.sample_ids(texts, mix64(seeds))
    )
    assert observed_counts.keys() == exact_weights.keys()
    for segmentation, weight in exact_weights.items():
        expected = n_samples * weight / sum(exact_weights.values())
        assert abs(observed_counts[segmentation] - expected) < 5 * math.sqrt(expected)


@settings(deadline=None)
@given(st.lists(st.text() | st.text(" ▁<s>/0xA\n"), max_size=5))
def test_arbitrary_text_round_trips(model, texts):
    batch = Ragged.of_texts(pa.array(texts, pa.string()))
    ids = model.sample_ids(batch, np.arange(len(texts), dtype=np.uint64))
    assert [bytes(text_bytes).decode() for text_bytes in model.spell(ids)] == texts
    assert not set(ids.values) & {0, 1, 2}


def test_edge_case_texts_round_trip_through_spark(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "  leading and trailing  ",
        generate_text(0, 400_000),
        " " * 3000,
    ]
    encoded_df = documents(spark, texts).select(
        "doc_id", model.sample("text", "doc_id").alias("as")
    )
    rows = index_by_id(
        encoded_df.select("doc_id", "as.*", model.decode("as.piece_ids").alias("text"))
    )
    assert [rows[doc_id].text for doc_id in range(len(texts))] == texts
    assert all(row.lossless for row in rows.values())
    assert (rows[0].piece_ids, rows[1].piece_ids) == (None, [])


def test_sampling_depends_only_on_key_and_seed(spark, model):
    docs_df = documents(spark, [generate_text(i // 2, 60) for i in range(40)])

    def sample_piece_ids(df, seed):
        sampled_df = df.select(
            "doc_id", model.sample("text", "doc_id", seed)["piece_ids"]
        )
        return [row[1] for row in sorted(sampled_df.collect())]

    baseline = sample_piece_ids(docs_df.coalesce(1), 0)
    assert baseline == sample_piece_ids(docs_df.repartition(7), 0)
    assert baseline[0] != baseline[1] and baseline[0] != sample_piece_ids(docs_df, 1)[0]


def test_handles_null_and_duplicate_keys_column_collisions_and_empty_input(spark):
    docs_df = spark.createDataFrame(
        [(None, generate_text(0, 30))] * 2, "doc_id long, text string"
    )
    docs_df = docs_df.withColumns(
        dict.fromkeys(["encoded", "piece_ids"], F.lit("mine"))
    )
    first_row, second_row = encode_documents(docs_df).collect()
    assert first_row == second_row and first_row.lossless
    assert encode_documents(docs_df.limit(0)).collect() == []
