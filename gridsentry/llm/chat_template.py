"""Chat templates: render canonical turns as training text with a loss mask, and parse it back.

Within a turn, backslashes are doubled and a backslash is inserted after the first character of each
special token. This prevents text from injecting a turn, and unescaping restores it exactly.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsentry.llm.chat_layouts import LAYOUTS, Layout, normalize_turns
from gridsentry.llm.spans import extract_spans, let, prefix_scan

# Opening and closing turn markers for each role.
_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format's special tokens. Roles not in ``markers`` are named between ``other`` tokens.

    Tokens must be distinct, be at least two characters long, contain no backslash, and start with a
    character that appears at no later position in any token. The loss mask covers the text of the
    ``trained`` role.
    """

    begin: str = "<s>"
    markers: Mapping[str, tuple[str, str]] = field(default_factory=_MARKERS.copy)
    other: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")
    trained: str = "assistant"

    def escape(self, text: Column) -> Column:
        """Escape backslashes and special tokens in ``text``."""
        role_markers = [marker for pair in self.markers.values() for marker in pair]
        escape_pattern = _regex_alternation(
            ["\\", self.begin, *role_markers, *self.other]
        )
        return F.regexp_replace(text, f"(?={escape_pattern}).", r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def render(self, turns: Column) -> Column:
        """Return a struct of the ``formatted`` text and its ``loss_spans``, one per trained turn."""

        def format_turn(turn: Column) -> Column:
            role = turn["role"]
            opening = F.concat(
                F.lit(self.other[0]), self.escape(role), F.lit(self.other[1])
            )
            closing = F.lit(self.other[2])
            for name, (prefix, suffix) in self.markers.items():
                opening = F.when(role == name, prefix).otherwise(opening)
                closing = F.when(role == name, suffix).otherwise(closing)
            parts = {
                "opening": opening,
                "body": self.escape(turn["text"]),
                "closing": closing,
            }
            return F.struct(
                role.alias("role"), *(part.alias(name) for name, part in parts.items())
            )

        def concat_turn(turn: Column) -> Column:
            return F.concat(turn["opening"], turn["body"], turn["closing"])

        def get_loss_span(turn: Column, end_offset: Column) -> Column:
            end = len(self.begin) + end_offset - F.length(turn["closing"])
            span = F.struct(
                (end - F.length(turn["body"])).alias("start"), end.alias("end")
            )
            return F.when(turn["role"] == self.trained, span)

        def assemble(formatted_turns: Column) -> Column:
            turn_texts = F.transform(formatted_turns, concat_turn)
            end_offsets = prefix_scan(F.transform(turn_texts, F.length), operator.add)
            formatted = F.concat(F.lit(self.begin), F.array_join(turn_texts, ""))
            spans = F.array_compact(
                F.zip_with(formatted_turns, end_offsets, get_loss_span)
            )
            return F.struct(formatted.alias("formatted"), spans.alias("loss_spans"))

        return let(F.transform(turns, format_turn), assemble)

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text back into turns."""
        prefix_pattern = _regex_alternation(
            [prefix for prefix, _ in self.markers.values()]
        )
        closing_pattern = _regex_alternation(
            [*(suffix for _, suffix in self.markers.values()), self.other[2]]
        )
        role_prefix, role_suffix = map(re.escape, self.other[:2])
        opening_pattern = f"(?s)^(?:{prefix_pattern}|{role_prefix}(.*?){role_suffix})"

        def parse_turn(segment: Column) -> Column:
            role_cases = (
                F.when(segment.startswith(pair[0]), name)
                for name, pair in self.markers.items()
            )
            role = F.coalesce(
                *role_cases,
                self.unescape(F.regexp_extract(segment, opening_pattern, 1)),
            )
            text = self.unescape(F.split(segment, opening_pattern, 2)[1])
            return F.struct(role.alias("role"), text.alias("text"))

        segments = F.split(
            F.substr(formatted, F.lit(len(self.begin) + 1)), closing_pattern
        )
        return F.transform(F.array_remove(segments, ""), parse_turn)

    def loss_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the text covered by the loss mask, unescaped and joined without a separator."""
        return self.unescape(F.array_join(extract_spans(formatted, loss_spans), ""))


def format_chats(
    records: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    layouts: Sequence[Layout] = LAYOUTS,
    layout_overrides: Mapping[str, str] | None = None,
) -> DataFrame:
    """Apply :func:`normalize_turns` to ``records`` and add ``formatted`` and ``loss_spans`` columns.

    Both are null when ``turns`` is null, and overwrite existing columns with the same names. An
    empty trained turn gets an empty span. Long texts are not truncated, duplicate rows are kept,
    empty input produces empty output, and no shuffle is required.
    """
    rendered = template.render(F.col("turns"))
    return normalize_turns(records, layouts, layout_overrides).withColumns(
        {"formatted": rendered["formatted"], "loss_spans": rendered["loss_spans"]}
    )


def collect_turns(df: DataFrame) -> DataFrame:
    """Aggregate ``turn``, ``role`` and ``text`` rows into an ordered ``turns`` array per ``conv_id``.

    A null role or text becomes an empty string. Null turn numbers sort last, ties are broken by role
    and then text, and duplicate rows are kept. Rows with a null id form one conversation. Each
    conversation is one training text, so it must fit in a single row. Other columns are ignored.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    message = F.struct(role, text).alias("said")
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn"), "turn", message))
    )
    return df.groupBy("conv_id").agg(sorted_turns["said"].alias("turns"))


def _regex_alternation(strings: Sequence[str]) -> str:
    return "|".join(map(re.escape, strings))
