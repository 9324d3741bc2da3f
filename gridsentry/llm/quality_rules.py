"""Quality rules whose limits adapt to each language and source.

An outlier in one source can be typical of another, so signals have no fixed thresholds. Each is
summarised per group in a quantile sketch with logarithmic buckets (DDSketch; Masson et al., 2019),
and its limits are interquartile range (IQR) fences. Unlike trimming a fixed percentage, this drops
nothing from a clean group. The limits are then joined back to the documents.

A sketch is a small table of bucket counts. Sketches merge losslessly and in any order by summing
counts, so sketches from multiple crawls can be stored and combined.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridsentry.llm.batches import (
    Ragged,
    batched_udf,
    sizes_to_offsets,
    make_struct_array,
)
from gridsentry.llm.words import Words, distinct, hash_spans, in_repeated_runs
from gridsentry.sources.files import materialize_to_scratch

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)
RELATIVE_ERROR = 0.01

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_GROWTH = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_MIN_VALUE = 1e-6
_GROUP_KEYS = ("lang", "source")


@dataclass(frozen=True)
class Signal:
    """A quality signal, defined as the ratio of two ``COUNTS`` columns.

    ``least_spread`` is a lower bound on the IQR. It applies when the quartiles are nearly equal,
    as they are for a signal that is zero in most documents.
    """

    name: str
    count: str
    per: str
    least_spread: float
    can_be_too_low: bool = False

    def value(self) -> Column:
        """Return the ratio, or null if the denominator is zero."""
        return F.try_divide(self.count, self.per)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.25, can_be_too_low=True),
    Signal("symbols", "n_symbols", "n_words", 0.02),
    Signal("capitals", "n_capitals", "word_chars", 0.03),
    Signal("repeated_lines", "n_dup_lines", "n_lines", 0.07),
    Signal("repeated_words", "n_repeat_words", "n_words", 0.07),
)


@dataclass(frozen=True)
class Rules:
    """Quality rule configuration. Limits lie ``spreads`` IQRs beyond the quartiles.

    A source with fewer than ``least_documents`` documents falls back to its language's limits, and
    a language with too few falls back to corpus-wide limits. Two base rules apply to all groups:
    at least ``least_words`` words, with at most ``most_repeated_percent`` in repeated trigrams.
    """

    signals: Sequence[Signal] = SIGNALS
    spreads: float = 4.0
    least_documents: int = 30
    least_words: int = 50
    most_repeated_percent: int = 50

    def base_failed(self) -> Column:
        """Return whether a document's counts violate a base rule."""
        n_words = F.col("n_words")
        is_repetitive = (
            100 * F.col("n_repeat_words") > self.most_repeated_percent * n_words
        )
        return (n_words < self.least_words) | is_repetitive


def apply_rules(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, the ``COUNTS`` and the rule results for each row.

    Texts are read once, without truncation; a null text has no words and fails. A null language or
    source forms its own group. Duplicate rows are each counted and get the same result. Limits are
    inclusive. Other columns are ignored, and empty input gives empty output.
    """
    doc_counts = materialize_to_scratch(
        add_text_counts(docs.select("doc_id", *_GROUP_KEYS, "text")).drop("text")
    )
    return check_limits(
        doc_counts,
        compute_limits(materialize_to_scratch(sketch(doc_counts, rules)), rules),
        rules,
    )


def drop_failing(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Return the rows that pass :func:`apply_rules`, with all their original columns.

    Text counts are computed a second time instead of joining the results back by id.
    """
    rows = add_text_counts(
        docs.select(F.struct("*").alias("row"), *_GROUP_KEYS, "text")
    ).drop("text")
    sketches = materialize_to_scratch(
        sketch(materialize_to_scratch(rows.drop("row")), rules)
    )
    return (
        check_limits(rows, compute_limits(sketches, rules), rules)
        .where("kept")
        .select("row.*")
    )


def add_text_counts(docs: DataFrame) -> DataFrame:
    """Add the ``COUNTS`` columns computed from ``text``, replacing any with the same names."""
    counts = batched_udf(_text_counts, ", ".join(f"{name} long" for name in COUNTS))(
        "text"
    )
    # Spark does not inline generator output into downstream filters, so the UDF runs once per text.
    return docs.drop(*COUNTS).select("*", F.inline_outer(F.array(counts)))


def sketch(doc_counts: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Count the ``documents`` that pass the base rules per group, ``signal`` and ``bucket``."""

    def bucketize(signal: Signal) -> Column:
        log_value = F.log(F.greatest(signal.value(), F.lit(_MIN_VALUE)))
        bucket = F.ceil(log_value / math.log(_GROWTH))
        return F.struct(F.lit(signal.name).alias("signal"), bucket.alias("bucket"))

    return (
        doc_counts.where(~rules.base_failed())
        .select(*_GROUP_KEYS, F.inline(F.array(*map(bucketize, rules.signals))))
        .groupBy(*_GROUP_KEYS, "signal", "bucket")
        .agg(F.count("*").alias("documents"))
    )


def merge_sketches(*sketches: DataFrame) -> DataFrame:
    """Merge sketches by summing their bucket counts."""
    unioned = reduce(DataFrame.unionByName, sketches)
    return unioned.groupBy(*_GROUP_KEYS, "signal", "bucket").agg(
        F.sum("documents").alias("documents")
    )


def quartiles(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the ``documents`` count and ``lower`` and ``upper`` quartiles per group and signal."""
    keys = [*group_cols, "signal"]
    window = Window.partitionBy(*keys)
    bucket_value = 2 * F.pow(_GROWTH, "bucket") / (_GROWTH + 1)

    def estimate_quantile(probability: float) -> Column:
        return F.min(
            F.when(F.col("so_far") >= probability * F.col("documents"), bucket_value)
        )

    return (
        sketches.groupBy(*keys, "bucket")
        .agg(F.sum("documents").alias("in_bucket"))
        .withColumn("so_far", F.sum("in_bucket").over(window.orderBy("bucket")))
        .withColumn("documents", F.sum("in_bucket").over(window))
        .groupBy(*keys, "documents")
        .agg(
            estimate_quantile(0.25).alias("lower"),
            estimate_quantile(0.75).alias("upper"),
        )
    )


def compute_limits(sketches: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Compute ``limits`` per language and source: a map from signal to ``low`` and ``high``."""

    def summarise_level(name: str, *group_cols: str) -> DataFrame:
        has_enough_docs = F.col("documents") >= (
            rules.least_documents if group_cols else 0
        )
        summary = F.when(has_enough_docs, F.struct("lower", "upper")).alias(name)
        return quartiles(sketches, group_cols).select(*group_cols, "signal", summary)

    levels = _null_safe_left_join(
        summarise_level("own", *_GROUP_KEYS),
        summarise_level("of_lang", "lang"),
        ["lang", "signal"],
    )
    levels = _null_safe_left_join(levels, summarise_level("of_all"), ["signal"])
    stats = F.coalesce("own", "of_lang", "of_all")
    min_iqr = F.map_from_arrays(
        F.lit([signal.name for signal in rules.signals]),
        F.lit([signal.least_spread for signal in rules.signals]),
    )[F.col("signal")]
    margin = rules.spreads * F.greatest(stats["upper"] - stats["lower"], min_iqr)
    bounds = F.struct(
        (stats["lower"] - margin).alias("low"), (stats["upper"] + margin).alias("high")
    )
    bounds_by_signal = F.map_from_entries(F.collect_list(F.struct("signal", bounds)))
    return levels.groupBy(*_GROUP_KEYS).agg(bounds_by_signal.alias("limits"))


def check_limits(
    doc_counts: DataFrame, group_limits: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Add the ``base_failed`` and ``kept`` flags and the list of ``out_of_range`` signals.

    Existing columns with these names are replaced. Groups without limits use only the base rules.
    """

    def flag_violation(signal: Signal) -> Column:
        bounds = limits_df["limits"][signal.name]
        too_low = F.lit(signal.can_be_too_low) & (signal.value() < bounds["low"])
        return F.when(too_low | (signal.value() > bounds["high"]), signal.name)

    limits_df = materialize_to_scratch(group_limits)
    violations = F.array_compact(F.array(*map(flag_violation, rules.signals)))
    result_cols = {
        "base_failed": rules.base_failed(),
        "kept": ~rules.base_failed() & (F.size(violations) == 0),
        "out_of_range": violations,
    }
    return (
        _null_safe_left_join(doc_counts, limits_df, _GROUP_KEYS)
        .withColumns(result_cols)
        .drop(limits_df["limits"])
    )


def _null_safe_left_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join on ``join_keys``, treating null keys as equal."""
    conditions = [
        F.col(f"rows.{key}").eqNullSafe(F.col(f"facts.{key}")) for key in join_keys
    ]
    joined = left.alias("rows").join(right.alias("facts"), conditions, "left")
    return joined.drop(*(F.col(f"facts.{key}") for key in join_keys))


def _text_counts(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    text, data = words.text, words.text.values
    word_bytes = np.diff(
        sizes_to_offsets(words.ends - words.starts)[words.hashes.offsets]
    )
    line_hashes = _nonblank_line_hashes(words)
    return make_struct_array(
        n_words=words.hashes.sizes,
        word_chars=word_bytes - text.count(data & 0xC0 == 0x80),
        n_symbols=text.count(_IS_SYMBOL.take(data)),
        n_dup_lines=line_hashes.sizes - distinct(line_hashes).sizes,
        n_repeat_words=words.hashes.count(in_repeated_runs(words.hashes, 3)),
        n_lines=line_hashes.sizes,
        n_capitals=text.count((data >= ord("A")) & (data <= ord("Z"))),
    )


def _nonblank_line_hashes(words: Words) -> Ragged:
    """Return, for each text, the hashes of the lines that contain at least one word."""
    text = words.text
    newlines = np.flatnonzero(text.values == ord("\n"))
    starts = np.sort(np.concatenate([text.offsets[:-1], newlines + 1]))
    ends = np.sort(np.concatenate([text.offsets[1:], newlines]))
    has_word = np.searchsorted(words.starts, ends) > np.searchsorted(
        words.starts, starts
    )
    starts, ends = starts[has_word], ends[has_word]
    return Ragged(
        hash_spans(text.values, starts, ends), np.searchsorted(starts, text.offsets)
    )
