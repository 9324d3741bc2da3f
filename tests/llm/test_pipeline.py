"""End-to-end pipeline tests on a synthetic corpus with known cases for each stage."""

from __future__ import annotations

import os

import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from gridsentry.llm.queries import PIECE_MODEL_FILE
from gridsentry.llm.tables import read_table
from gridsentry.sources.files import materialize_to_scratch
from tests.llm.corpus import index_by_id, generate_text

BENCHMARK_TEXT = generate_text("item", 30)
# Fake credential, used only for testing.
SECRET = "password = made-up-password"


def write_corpus(spark, corpus_dir, docs, labels, items) -> str:
    tables = {
        "documents": (
            docs,
            "doc_id long, text string, lang string, source string, n_chars long",
        ),
        "labels": (labels, "doc_id long, quality int"),
        "benchmark": (items, "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(2).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> str:
    texts = {doc_id: generate_text(doc_id, 60 + doc_id) for doc_id in range(100)}
    texts |= {
        doc_id: generate_text(doc_id, 80).replace(" ", "### ")
        for doc_id in range(100, 130)
    }
    texts |= {
        200: texts[5],
        201: f"{texts[90]} with a new end",
        202: f"{generate_text(202, 50_000)} {BENCHMARK_TEXT}",
        203: f"{generate_text(203, 99)} {SECRET} end",
        204: None,
        205: "",
        None: generate_text("nameless", 80),
    }
    docs = [
        (doc_id, text, None, None, len(text) if text else None)
        for doc_id, text in texts.items()
    ]
    labels = [
        (doc_id, int(not 100 <= doc_id < 130)) for doc_id in [*range(125), 204, 205]
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    return write_corpus(
        spark, corpus_dir, docs + docs[:1], labels, [(0, BENCHMARK_TEXT)]
    )


def test_each_stage_drops_only_expected_documents(spark, planted):
    docs_df = read_table(spark, planted, "documents").withColumns(
        dict.fromkeys(
            ["score", "kept", "label", "item_id", "blob", "found"], F.lit("mine")
        )
    )
    expected_ids = sorted(row.doc_id or 0 for row in docs_df.collect())
    dropped_ids_by_stage = [range(100, 130), [0, 200, 201], [202], []]
    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        output_df = materialize_to_scratch(stage(spark, docs_df, planted))
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert output_df.dtypes == docs_df.dtypes
        assert sorted(row.doc_id or 0 for row in output_df.collect()) == expected_ids
        docs_df = output_df
    rows = index_by_id(docs_df)
    redacted_text = f"{generate_text(203, 99)} [SECRET] end"
    assert (rows[203].text, rows[203].n_chars) == (redacted_text, len(redacted_text))

    encoded_rows = index_by_id(corpus_pipeline.STAGES[-1][1](spark, docs_df, planted))
    model_file = f"{os.environ['TOKENIZER_DIR']}/{PIECE_MODEL_FILE}"
    decode = sentencepiece.SentencePieceProcessor(model_file=model_file).decode
    assert {
        doc_id: decode(row.piece_ids or []) for doc_id, row in encoded_rows.items()
    } == {doc_id: row.text or "" for doc_id, row in rows.items()}


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).collect()
        == []
    )
