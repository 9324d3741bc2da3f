"""Synthetic texts, and pure-Python reference tokenization and shingling for testing operators."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One two\tthree  FOUR",
    "Ä ä É\xa0é \u2003 😀 \x00 \x1c \ufeff ▁ end",
    "x" * 5000,
    "same line\nsame line\n\n \n \nsame line\r\nsame line",
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: object, count: int) -> str:
    """Generate ``count`` random words. Texts from different seeds almost never share a phrase."""
    rng = random.Random(str(seed))
    letters = "ghijklmnopqrstuvwxyz"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(count)
    )


def split_words(text: str | None, fold: bool = False) -> list[str]:
    """Split the text on ASCII whitespace, lowercasing ASCII letters if ``fold`` is set."""
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER if fold else {})
    )


def get_shingles(text: str | None) -> frozenset[tuple[str, ...]]:
    """Return the distinct lowercased five-word shingles."""
    words = split_words(text, fold=True)
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of the texts with sequential ids starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def read_sample_table(export_dir: str, table_name: str) -> list[dict]:
    """Read all rows of a sample table."""
    return pq.read_table(f"{export_dir}/{table_name}.parquet").to_pylist()


def index_by_id(df: DataFrame) -> dict:
    """Collect the rows into a dict keyed by the first column."""
    return {row[0]: row for row in df.collect()}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
