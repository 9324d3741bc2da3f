"""Column expressions for text spans. Offsets are in code points, zero-based and end-exclusive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if an array lambda references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array by recursive doubling, in O(n log n)."""

    def scan_step(acc: Column, level: Column) -> Column:
        offset = F.pow(2, level).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(
                i >= offset, combine(x, F.get(acc, i - offset))
            ).otherwise(x),
        )

    def scan(array: Column) -> Column:
        levels = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        )
        return F.aggregate(levels, array, scan_step)

    return let(values.cast("array<long>"), scan)


def extract_spans(text: Column, spans: Column) -> Column:
    """Extract the substring for each (``start``, ``end``) struct in the ``spans`` array.

    The text is sliced in fixed-width UTF-32, so seeking to an offset needs no scan.
    """

    def extract_span(encoded: Column, span: Column) -> Column:
        span_bytes = encoded.substr(
            4 * span["start"] + 1, 4 * (span["end"] - span["start"])
        )
        # Prepend a dot so the decoder does not treat a leading U+FEFF as a byte order mark.
        prefixed = F.decode(
            F.concat(F.encode(F.lit("."), "UTF-32"), span_bytes), "UTF-32"
        )
        return F.substr(prefixed, F.lit(2))

    return let(
        F.encode(text, "UTF-32"),
        lambda encoded: F.transform(spans, lambda span: extract_span(encoded, span)),
    )
