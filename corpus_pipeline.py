"""From raw documents to training tokens: filter, deduplicate, decontaminate, redact and encode.

Each stage takes a session, the previous stage's output, and the corpus directory. All but the last
preserve their input columns, regardless of column names. Texts are never truncated, and an empty
input produces an empty output.

    python corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from gridsentry.llm.decontamination import drop_contaminated
from gridsentry.llm.near_duplicates import drop_near_duplicates
from gridsentry.llm.queries import QUALITY_THRESHOLD, encode_documents, quality_model
from gridsentry.llm.secret_scan import BlobLedger
from gridsentry.llm.tables import read_table
from gridsentry.session import build_session
from gridsentry.sources.files import materialize_to_scratch


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on ``labels``.

    Null text is scored as empty text, and duplicate rows get the same score. If there are no
    labels, all rows are kept.
    """
    return docs.where(quality_model(docs, sf_dir).score("text") >= QUALITY_THRESHOLD)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id per near-duplicate cluster and one row per id.

    Rows with no id or no words are never treated as duplicates and are kept.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a ``benchmark`` item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` for the modified texts.

    No rows are dropped. Rows without secrets, including null and empty texts, are unchanged.
    """
    return BlobLedger.temporary(spark).redact(docs, length_column="n_chars")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row with subword sampling, seeded by its id.

    Empty text yields no pieces, and null text yields null.
    """
    return encode_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_scratch(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
