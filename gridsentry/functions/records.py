"""Strict parsing of JSON Lines records.

``from_json`` alone is too permissive for a feed that must be validated: it parses ``"12,5"`` as a
number, rounds long numbers through floating point and ignores trailing content. So a regular
expression first tags each token with its type, rewriting the number ``1.5`` as ``"1.5|"`` and the
string ``"a"`` as ``"|a"``. A single ``from_json`` then yields every field's exact text and type.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_NUMBER = r"(?<!\\)(-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*+:)"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

_LOCAL_TIME = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_OFFSET = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"


def parse_json_object(line: Column, fields: Sequence[str]) -> Column:
    """Parse a line into a struct of tagged ``fields``; null unless it is exactly one JSON object.

    A sentinel is appended after the line. The input cannot spoof it, since its own keys are tagged.
    """
    tagged_line = F.regexp_replace(line, f"{_STRING}|{_NUMBER}", '"$2|$1"')
    document = F.concat(F.lit('{"items":['), tagged_line, F.lit(',{"end":true}]}'))
    fields_ddl = ", ".join(f"`|{name}` string" for name in fields)
    schema = f"items array<struct<{fields_ddl}, end boolean>>, corrupt string"

    def extract_record(parsed: Column) -> Column:
        record = F.get(parsed["items"], 0)
        sentinel = F.get(parsed["items"], 1)
        is_valid = parsed["corrupt"].isNull() & record.isNotNull() & sentinel["end"]
        return F.when(
            is_valid, F.struct(*(record[f"|{name}"].alias(name) for name in fields))
        )

    # Wrap the document in a one-element array so it is parsed once rather than once per reference.
    return F.transform(
        F.array(F.from_json(document, schema, _STRICT_JSON_OPTIONS)), extract_record
    )[0]


def as_string(field: str) -> Column:
    """Return the text of a tagged field, or null if it is not a JSON string."""
    return F.expr(f"if(startswith({field}, '|'), substring({field}, 2), NULL)")


def is_number(field: str) -> Column:
    """Return whether a tagged field is a JSON number, or null if it is null or missing."""
    return F.expr(f"endswith({field}, '|') AND NOT startswith({field}, '|')")


def as_decimal(field: str, decimal_type: str) -> Column:
    """Cast a tagged number to ``decimal_type``, rounding half away from zero; null on overflow."""
    number_text = f"substring_index({field}, '|', 1)"
    # Short-circuit underflow to zero: rounding 1e-999999999 as a decimal would stall a task for hours.
    is_zero_as_double = f"try_cast({number_text} AS double) = 0"
    return F.expr(
        f"try_cast(if({is_zero_as_double}, '0', {number_text}) AS {decimal_type})"
    )


def as_timestamp(field: str) -> Column:
    """Parse a tagged field as an ISO-8601 timestamp (UTC if it has no offset); null if invalid."""
    text = as_string(field)
    local_time = F.regexp_extract(text, rf"^({_LOCAL_TIME})(?:Z|{_OFFSET})?\z", 1)
    offset = F.regexp_substr(text, F.lit(rf"{_OFFSET}\z")).cast(
        "interval hour to minute"
    )
    offset_micros = F.coalesce(offset.cast("long"), F.lit(0)) * 60_000_000
    local_as_utc = F.concat(local_time, F.lit("Z")).try_cast("timestamp")
    return F.timestamp_micros(F.unix_micros(local_as_utc) - offset_micros)
