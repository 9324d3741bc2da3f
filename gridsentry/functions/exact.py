"""Lossless fixed-point conversions and means that avoid double rounding."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# The precision fits 10^14 full-scale readings, yet is low enough that Spark keeps 19 decimal
# places on division, so a quotient is never rounded to a tie before the final rounding.
TOTAL_TYPE = "decimal(22,3)"


def exact_ratio(total: Column, count: Column, result_type: str) -> Column:
    """Return ``total / count`` rounded half away from zero to ``result_type``; null if count is 0."""
    return F.try_divide(total.cast(TOTAL_TYPE), count).cast(result_type)


def exact_mean(value: Column | str, result_type: str) -> Column:
    """Aggregate non-null values to their mean. Unlike ``round(avg(x))``, this rounds only once."""
    return exact_ratio(F.sum(value), F.count(value), result_type)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def to_thousandths(value: str) -> Column:
    """Convert a measurement with up to three decimal places to integer thousandths."""
    return F.expr(f"bigint(rint(double({value}) * 1000))")


def from_thousandths(value: Column) -> Column:
    """Convert integer thousandths back to a decimal."""
    return value.cast("decimal(19,0)") * F.lit(Decimal("0.001"))
