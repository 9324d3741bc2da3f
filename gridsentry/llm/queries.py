"""Queries that run each operator with its default settings on the tables in a corpus folder.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsentry.llm.decontamination import find_benchmark_matches
from gridsentry.llm.language_model import fit_language_model
from gridsentry.llm.main_text import fit_content_model
from gridsentry.llm.near_duplicates import find_near_duplicates
from gridsentry.llm.page_labels import self_labelled_pages
from gridsentry.llm.pieces import PieceModel
from gridsentry.llm.quality_classifier import QualityModel, fit_quality_model
from gridsentry.llm.quality_rules import apply_rules
from gridsentry.llm.secret_scan import BASE_RULES, BlobLedger
from gridsentry.llm.tables import read_table
from gridsentry.llm.training import in_fold
from gridsentry.llm.warc import read_archive, write_archive
from gridsentry.sources.files import create_scratch_folder

QUALITY_THRESHOLD = 0.3
PIECE_MODEL_FILE = "piece_bpe_32k.model"

# The number of folds and the index of the held-out fold.
_QUALITY_FOLD = 5, 0
_LANGUAGE_MODEL_FOLD = 7, 2


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    return find_near_duplicates(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and prediction, with one of five folds ``held_out``."""
    docs = read_table(spark, folder, "documents")
    return docs.select(
        "doc_id",
        in_fold("doc_id", *_QUALITY_FOLD).alias("held_out"),
        quality_model(docs, folder).score("text").alias("score"),
    ).withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a temporary WARC archive and read back each record's metadata."""
    archive_path = create_scratch_folder(spark).path("archive")
    write_archive(read_table(spark, folder, "pages"), archive_path)
    records = read_archive(spark, archive_path)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a model trained without ``held_out`` rows."""
    held_out = in_fold("doc_id", *_LANGUAGE_MODEL_FOLD).alias("held_out")
    docs = read_table(spark, folder, "documents").select("doc_id", held_out, "text")
    model = fit_language_model(docs.where("NOT held_out"))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of base kinds."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    scanned = BlobLedger.temporary(spark).scan(docs)
    return scanned.select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings(F.col("findings")).alias("spans"),
    )


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts and whether it meets the limits for its language and source."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    results = apply_rules(read_table(spark, folder, "documents"))
    return results.select("doc_id", *count_cols, "base_failed", "kept", "out_of_range")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return every (document, benchmark item) pair in which the document contains the item."""
    docs, items = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_matches(docs, items)


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text with a model trained on labels derived from the pages."""
    pages = read_table(spark, folder, "pages")
    text = fit_content_model(self_labelled_pages(pages)).main_text("html")
    return pages.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Sample a segmentation for each document; see :func:`encode_documents`."""
    return encode_documents(read_table(spark, folder, "documents"))


def quality_model(docs: DataFrame, folder: str) -> QualityModel:
    """Fit a quality classifier on ``docs`` and the folder's labels, excluding the held-out fold."""
    labels = read_table(docs.sparkSession, folder, "labels")
    labels = labels.where(~in_fold("doc_id", *_QUALITY_FOLD))
    return fit_quality_model(
        docs, labels.select("doc_id", F.col("quality").alias("label"))
    )


def encode_documents(
    docs: DataFrame, model_file: str | None = None, seed: int = 0
) -> DataFrame:
    """Return each ``doc_id`` with its sampled ``piece_ids``, ``lossless`` flag and ``n_pieces``.

    The model defaults to ``PIECE_MODEL_FILE`` in the ``$TOKENIZER_DIR`` directory.
    """
    model = PieceModel.load(
        model_file or f"{os.environ['TOKENIZER_DIR']}/{PIECE_MODEL_FILE}"
    )
    encoded = docs.select(
        "doc_id", model.sample("text", "doc_id", seed).alias("encoded")
    )
    n_pieces = F.coalesce(F.array_size("encoded.piece_ids"), F.lit(0)).cast("long")
    return encoded.select("doc_id", "encoded.*", n_pieces.alias("n_pieces"))
