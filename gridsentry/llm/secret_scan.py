"""Incremental secret scanning over all file versions, deduplicated by content hash.

A version's content is a *blob*, identified by its SHA-256. A ledger records the rule versions each
blob has been scanned with, and their findings. A run scans only the (blob, rule version) pairs
missing from the ledger, and joins the findings back to all rows with that content. A new rule
therefore costs one regex scan per distinct text, and an unchanged file costs none.

Only built-in Spark functions are used. The ledger stores offsets, never the secrets themselves.
"""

from __future__ import annotations

import hashlib
import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsentry.llm.sieve import split_by_bloom_filter
from gridsentry.llm.spans import extract_spans, let, prefix_scan
from gridsentry.sources.files import (
    Folder,
    UniqueFolder,
    create_scratch_folder,
    materialize_to_scratch,
)

_SPANS_SCHEMA = "array<struct<start: long, end: long>>"
_LEDGER_SCHEMA = (
    f"blob binary, scans array<struct<rule: string, spans: {_SPANS_SCHEMA}>>"
)
_FINDINGS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of secret: leftmost non-overlapping matches of a Java regex.

    Matches not containing ``must_hold`` are dropped. The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    must_hold: str = ""

    @property
    def version(self) -> str:
        """An identifier that changes with the rule definition, invalidating stale findings."""
        definition = repr((self.pattern, self.must_hold)).encode()
        return f"{self.kind}@{hashlib.sha256(definition).hexdigest()[:12]}"


# Values of 12+ characters assigned to a sensitive name, cloud access key ids, and long hex strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        must_hold=r"""^[^:=]*[:=][\x20"']*+.{12}""",
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)

# Documented formats of PEM private keys, JWTs, HTTP credentials and service API tokens.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s\\]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s/:@]{1,64}:[^\s/@]{3,128}@"),
    Rule("bearer", r"Bearer [A-Za-z0-9._~+/-]{20,}=*"),
    Rule("service_token", r"(?:gh[oprsu]_|xox[abprs]-|sk_live_|AIza)[\w-]{20,}"),
)


class BlobLedger:
    """An append-only Parquet store of scan results.

    Entries are self-contained and duplicates are ignored, so partially failed and concurrent runs
    are safe. Input DataFrames need a ``text`` column. Any other columns, such as a path and a
    revision, may contain nulls or duplicates. A null text is treated as the empty blob.
    """

    def __init__(
        self, spark: SparkSession, location: str, rules: Sequence[Rule] = RULES
    ) -> None:
        self._folder = Folder(spark, location)
        self._rules = rules

    @classmethod
    def temporary(
        cls, spark: SparkSession, rules: Sequence[Rule] = RULES
    ) -> BlobLedger:
        """Create an empty ledger scoped to the lifetime of the application."""
        return cls(spark, create_scratch_folder(spark).path("ledger"), rules)

    def entries(self) -> DataFrame:
        """Return a row per ``blob`` and run with its ``scans`` (``rule`` version and ``spans``)."""
        spark = self._folder.spark
        if not self._folder.exists():
            return spark.createDataFrame([], _LEDGER_SCHEMA).limit(0)
        return spark.read.schema(_LEDGER_SCHEMA).parquet(
            self._folder.location, recursiveFileLookup=True
        )

    def record(self, df: DataFrame) -> None:
        """Scan the (blob, rule version) pairs missing from the ledger and append the results."""

        def scan_if_unseen(rule: Rule) -> Column:
            scan = F.struct(
                F.lit(rule.version).alias("rule"), _match_spans(rule).alias("spans")
            )
            return F.when(F.array_contains("unseen", rule.version), scan)

        scans = F.array_compact(F.array(*map(scan_if_unseen, self._rules)))
        entries_df = self._due(df).select("blob", scans.alias("scans"))
        entries_df.write.parquet(
            UniqueFolder(self._folder.spark, self._folder.location).location
        )

    def scan(self, df: DataFrame) -> DataFrame:
        """Add a ``findings`` column to ``df``, replacing any existing column of that name.

        Each finding has a ``kind``, a ``start`` and an ``end``. Findings are sorted by start, then
        by rule order. Texts of any length are scanned in full. Empty input gives an empty result.
        """
        findings_df = self._findings(df)
        findings = F.coalesce(findings_df["found"], F.array().cast(_FINDINGS_SCHEMA))
        return _join_findings(
            _with_content_hash(df), findings_df, {"findings": findings}
        )

    def redact(
        self, df: DataFrame, marker: str = "[SECRET]", length_column: str | None = None
    ) -> DataFrame:
        """Replace each merged span of findings in ``text`` with ``marker``.

        ``length_column`` is set to the new length. Rows without findings are unchanged.
        """
        findings_df = self._findings(df)
        candidates_df, clean_df = split_by_bloom_filter(
            _with_content_hash(df), F.col(_hash_column_name(df)), findings_df
        )
        # Re-alias the columns so Spark can disambiguate them from those used by the Bloom filter.
        findings_df = findings_df.selectExpr("blob AS blob", "found AS found")
        text = candidates_df["text"]
        redacted = F.when(
            findings_df["found"].isNotNull(),
            _redact_text(text, findings_df["found"], marker),
        )
        updates = {"text": F.coalesce(redacted, text)}
        if length_column:
            updates[length_column] = F.coalesce(F.length(redacted), length_column)
        return clean_df.drop(_hash_column_name(df)).union(
            _join_findings(candidates_df, findings_df, updates)
        )

    def _due(self, df: DataFrame) -> DataFrame:
        """Return each distinct ``blob`` that has ``unseen`` rule versions, with its ``text``."""
        rule_versions = F.lit([rule.version for rule in self._rules])
        blobs_df = df.select(_content_hash().alias("blob"), _content().alias("text"))
        if not self._folder.exists():
            return blobs_df.dropDuplicates(["blob"]).withColumn("unseen", rule_versions)
        # Join only the hashes to the ledger to avoid shuffling texts that were already scanned.
        scanned_df = (
            self.entries()
            .groupBy("blob")
            .agg(F.collect_set("scans.rule").alias("runs"))
        )
        unseen = F.coalesce(
            F.array_except(rule_versions, F.flatten("runs")), rule_versions
        ).alias("unseen")
        history_df = blobs_df.select("blob").distinct().join(scanned_df, "blob", "left")
        pending_df = materialize_to_scratch(
            history_df.select("blob", unseen).where(F.size("unseen") > 0)
        )
        candidates_df, _ = split_by_bloom_filter(blobs_df, blobs_df["blob"], pending_df)
        return candidates_df.dropDuplicates(["blob"]).join(pending_df, "blob")

    def _findings(self, df: DataFrame) -> DataFrame:
        """Update the ledger and return the current rules' findings per blob as ``found``."""
        self.record(df)
        rank = F.array_position(
            F.lit([rule.version for rule in self._rules]), F.col("rule")
        )
        kinds = F.lit([rule.kind for rule in self._rules])

        def to_finding(span: Column) -> Column:
            return F.struct(
                F.element_at(kinds, span["rank"]), span["start"], span["end"]
            )

        sorted_spans = F.sort_array(F.collect_set(F.struct("start", "rank", "end")))
        return materialize_to_scratch(
            self.entries()
            .select("blob", F.inline("scans"))
            .select("blob", rank.cast("int").alias("rank"), F.inline("spans"))
            .where("rank > 0")
            .groupBy("blob")
            .agg(
                F.transform(sorted_spans, to_finding)
                .cast(_FINDINGS_SCHEMA)
                .alias("found")
            )
        )


def _content() -> Column:
    return F.coalesce("text", F.lit(""))


def _content_hash() -> Column:
    return F.unhex(F.sha2(_content(), 256))


def _hash_column_name(df: DataFrame) -> str:
    """Return a name for the hash column that cannot collide with an existing column."""
    return "_" * max(map(len, df.columns)) + "blob"


def _with_content_hash(df: DataFrame) -> DataFrame:
    """Append the content hash as the last column, so the text is shuffled only when needed."""
    return df.withColumn(_hash_column_name(df), _content_hash())


def _join_findings(
    hashed_df: DataFrame, findings_df: DataFrame, columns: dict[str, Column]
) -> DataFrame:
    """Left-join the findings on the content hash and set the ``columns`` derived from them."""
    join_key = hashed_df[hashed_df.columns[-1]]
    joined_df = hashed_df.join(findings_df, join_key == findings_df["blob"], "left")
    return joined_df.withColumns(columns).drop(
        join_key, findings_df["blob"], findings_df["found"]
    )


def _match_spans(rule: Rule) -> Column:
    """Return a rule's match spans in ``text``, using a prefix sum of gap and match lengths."""

    def to_spans(matches: Column) -> Column:
        gaps = F.slice(F.split("text", rule.pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.array_compact(
            F.zip_with(matches, prefix_scan(lengths, operator.add), span_if_valid)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(
            F.array().cast(_SPANS_SCHEMA)
        )

    def span_if_valid(match: Column, end: Column) -> Column:
        span = F.struct((end - F.length(match)).alias("start"), end.alias("end"))
        return F.when(match.rlike(rule.must_hold), span)

    return let(F.regexp_extract_all("text", F.lit(rule.pattern), 0), to_spans)


def _redact_text(text: Column, findings: Column, marker: str) -> Column:
    """Replace each group of overlapping or adjacent findings in ``text`` with one marker."""
    gap_starts = F.array_prepend(
        prefix_scan(findings["end"], F.greatest), F.lit(0).cast("long")
    )
    gap_ends = F.array_append(findings["start"], F.length(text).cast("long"))
    gaps = F.zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    clean_spans = F.filter(
        gaps,
        lambda gap, i: (gap["start"] < gap["end"]) | (i == 0) | (i == F.size(findings)),
    )
    return F.array_join(extract_spans(text, clean_spans), marker)
