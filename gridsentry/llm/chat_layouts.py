"""Normalization of JSON records in various chat layouts to canonical turns.

A record's *fingerprint* is a hash of its nested field paths, such as ``messages[].role``.
It ignores values, field order and list lengths, so a corpus has few distinct fingerprints.
Each maps to a declarative :class:`Layout`, which is applied using Spark's JSON functions. To
support another dataset, add a layout to the list.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsentry.llm.batches import batched_udf
from gridsentry.llm.spans import let

_RECORD_STRUCTURE_TYPE = pa.struct(
    {"fingerprint": pa.string(), "paths": pa.list_(pa.string()), "layout": pa.string()}
)


@dataclass(frozen=True)
class Turn:
    """A single ``role`` turn built from the non-empty values at ``paths``, joined by blank lines.

    Unless ``optional`` is set, the first path is required for a record to match, and the turn is
    emitted even if it is empty.
    """

    role: str
    paths: Sequence[str]
    optional: bool = False

    def required_paths(self) -> set[str]:
        """Return the paths a record must have to match."""
        return set() if self.optional else {self.paths[0]}

    def turns(self, record: Column) -> Column:
        """Return an array containing this turn, or an empty array if it is optional and empty."""
        values = F.array(*(_text_at(record, path) for path in self.paths))
        text = F.array_join(F.array_remove(values, ""), "\n\n")
        turns = F.array(_make_turn(F.lit(self.role), text))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class Messages:
    """One turn per element of the list at ``path``, read from its ``role`` and ``text`` fields.

    If ``part`` is set, the text field is a list and that field of its elements is concatenated.
    ``speakers`` maps source roles to canonical roles; unmapped roles are unchanged.
    """

    path: str
    role: str
    text: str
    part: str | None = None
    speakers: Mapping[str, str] = field(default_factory=dict)

    def required_paths(self) -> set[str]:
        """Return the paths a record must have to match."""
        text_path = f"{self.text}[].{self.part}" if self.part else self.text
        return {f"{self.path}[].{self.role}", f"{self.path}[].{text_path}"}

    def turns(self, record: Column) -> Column:
        """Return an array with one turn per message."""

        def parse_message(message: Column) -> Column:
            raw_role = _text_at(message, self.role)
            role_cases = (
                F.when(raw_role == name, role) for name, role in self.speakers.items()
            )
            text = _text_at(message, self.text)
            if self.part:
                parts = F.transform(
                    _list_at(message, self.text), lambda p: _text_at(p, self.part)
                )
                text = F.coalesce(F.array_join(parts, ""), text)
            return _make_turn(F.coalesce(*role_cases, raw_role), text)

        return F.transform(_list_at(record, self.path), parse_message)


@dataclass(frozen=True)
class Layout:
    """A named conversation format, defined by the ordered parts that produce its turns."""

    name: str
    parts: Sequence[Turn | Messages]

    def fits(self, paths: set[str]) -> bool:
        """Return whether ``paths`` contains every path this layout requires."""
        return all(part.required_paths() <= paths for part in self.parts)


_SYSTEM = Turn("system", ["system", "system_prompt"], optional=True)

# Common layouts of public chat and instruction datasets. The first match is used.
LAYOUTS = (
    Layout(
        "message_parts", [_SYSTEM, Messages("messages", "role", "content", part="text")]
    ),
    Layout("messages", [_SYSTEM, Messages("messages", "role", "content")]),
    Layout(
        "speakers",
        [
            _SYSTEM,
            Messages(
                "conversations",
                "from",
                "value",
                None,
                {"human": "user", "gpt": "assistant"},
            ),
        ],
    ),
    Layout("dialog", [Messages("dialog.turns", "author.role", "text")]),
    Layout(
        "instruction_output",
        [
            _SYSTEM,
            Turn("user", ["instruction", "input"]),
            Turn("assistant", ["output"]),
        ],
    ),
    Layout(
        "instruction_response",
        [
            _SYSTEM,
            Turn("user", ["instruction", "context"]),
            Turn("assistant", ["response"]),
        ],
    ),
    Layout(
        "prompt_completion",
        [_SYSTEM, Turn("user", ["prompt"]), Turn("assistant", ["completion"])],
    ),
    Layout(
        "prompt_response",
        [_SYSTEM, Turn("user", ["prompt"]), Turn("assistant", ["response"])],
    ),
    Layout(
        "question_answer",
        [_SYSTEM, Turn("user", ["question"]), Turn("assistant", ["answer"])],
    ),
)


def normalize_turns(
    records: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    layout_overrides: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add ``fingerprint``, ``layout`` and ``turns`` columns derived from the JSON in ``record``.

    Each turn has a ``role`` and a ``text``; null or missing values become empty strings.
    ``layout_overrides`` maps fingerprints to layout names and takes precedence over the first
    match. Records that are null, are invalid JSON or match no layout are kept with a null layout
    and null turns. Turns are also null, never partial, when Spark's JSON parser rejects a record
    for a duplicate key or a string of over 20 million characters. Existing columns with the same
    names are overwritten.
    """

    def extract_turns(record: Column) -> Column:
        layout_cases = (
            F.when(
                F.col("layout") == layout.name,
                F.concat(*(p.turns(record) for p in layout.parts)),
            )
            for layout in layouts
        )
        return F.when(record.isNotNull(), F.coalesce(*layout_cases))

    structure = _infer_structure("record", layouts, layout_overrides or {})
    classified_df = records.withColumns(
        {"fingerprint": structure["fingerprint"], "layout": structure["layout"]}
    )
    return classified_df.withColumn(
        "turns", let(F.try_parse_json("record"), extract_turns)
    )


def layout_catalog(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Count records by ``fingerprint``, ``paths`` and ``layout`` to show which still need a layout."""
    structures = records.select(_infer_structure("record", layouts, {}).alias("shape"))
    return structures.groupBy(
        "shape.fingerprint", "shape.paths", "shape.layout"
    ).count()


def field_paths(record: str | None) -> list[str]:
    """Return the sorted paths of a JSON string's scalar values, or an empty list if not valid JSON."""

    def iter_leaf_paths(value: object, path: str) -> Iterator[str]:
        if isinstance(value, dict):
            for name, child in value.items():
                yield from iter_leaf_paths(child, f"{path}.{name}" if path else name)
        elif isinstance(value, list):
            for child in value:
                yield from iter_leaf_paths(child, f"{path}[]")
        else:
            yield path

    try:
        return sorted(set(iter_leaf_paths(json.loads(record or ""), "")))
    except (ValueError, RecursionError):
        return []


def _infer_structure(
    record: str, layouts: Sequence[Layout], layout_overrides: Mapping[str, str]
) -> Column:
    def fingerprints(records: pa.Array) -> pa.Array:
        layout_by_fingerprint = dict(layout_overrides)
        structures = []
        for paths in map(field_paths, records.to_pylist()):
            fingerprint = hashlib.sha256(json.dumps(paths).encode()).hexdigest()[:16]
            if fingerprint not in layout_by_fingerprint:
                matches = (layout.name for layout in layouts if layout.fits(set(paths)))
                layout_by_fingerprint[fingerprint] = next(matches, None)
            encoded_paths = [path.encode(errors="replace") for path in paths]
            structures.append(
                (fingerprint, encoded_paths, layout_by_fingerprint[fingerprint])
            )
        return pa.array(structures, _RECORD_STRUCTURE_TYPE)

    return batched_udf(
        fingerprints, "fingerprint string, paths array<string>, layout string"
    )(record)


def _make_turn(role: Column, text: Column) -> Column:
    return F.struct(
        F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
    )


def _text_at(value: Column, path: str) -> Column:
    return F.try_variant_get(value, f"$.{path}", "string")


def _list_at(value: Column, path: str) -> Column:
    return F.try_variant_get(value, f"$.{path}", "array<variant>")
