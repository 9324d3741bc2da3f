"""Exact means and standard deviations from moment sums that can be added and subtracted.

Values are integer thousandths. A sample is summarized by its count ``n``, its sum ``S`` and its
sum of squares ``Q``. ``Q`` can overflow 64 bits, and wide decimals are slow to sum, so it is stored
as two integers: millions and remainder. This supports about 10^13 mains readings per sample.

Every function takes the name of a value column and reads the sums of :func:`moment_terms`.
Floating point is used where its error cannot affect the result, with wide decimals as a fallback.
"""

from __future__ import annotations

from collections.abc import Iterable
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNT = "window_count"

# A conservative bound on the relative error of a few floating-point operations.
_RELATIVE_TOLERANCE = 1e-12


def moment_column_names(value: str) -> list[str]:
    """Return the column names for the sum of ``value`` and both parts of its sum of squares."""
    return [f"{value}_sum", *_product_column_names(value, value)]


def moment_terms(values: Iterable[str]) -> dict[str, Column]:
    """Return the per-row terms for the count and for each value's sum and sum of squares."""
    terms = {COUNT: F.expr("1L")}
    for value in values:
        terms |= {f"{value}_sum": F.col(value), **product_terms(value, value)}
    return terms


def product_terms(left: str, right: str) -> dict[str, Column]:
    """Return the per-row millions and remainder terms for the sum of ``left * right``."""
    millions_col, remainder_col = _product_column_names(left, right)
    return {
        millions_col: F.expr(f"({left} * {right}) div 1000000"),
        remainder_col: F.expr(f"({left} * {right}) % 1000000"),
    }


def scaled_covariance(left: str, right: str) -> Column:
    """Return ``n(n - 1)`` times the sample covariance, exactly: ``n * sum(xy) - sum(x) * sum(y)``."""
    return F.expr(_scaled_covariance_sql(left, right))


def mean(value: str) -> Column:
    """Return the unrounded mean in the measurement's original unit, or null for an empty sample."""
    return F.expr(f"try_divide({value}_sum, {COUNT}) / 1000")


def stddev(value: str) -> Column:
    """Return the unrounded sample standard deviation: null if ``n < 2``, exactly 0 if constant."""
    is_well_conditioned = f"{_approx_scaled_variance_sql(value, -1e-6)} > 0"
    scaled_variance = f"if({is_well_conditioned}, {_approx_scaled_variance_sql(value)}, double({_scaled_covariance_sql(value, value)}))"
    return F.expr(
        f"sqrt(try_divide({scaled_variance}, double({COUNT}) * ({COUNT} - 1))) / 1000"
    )


def rounded_mean(value: str) -> Column:
    """Return the mean, rounded half away from zero to integer thousandths."""
    return F.expr(
        f"({value}_sum + bigint(sign({value}_sum)) * ({COUNT} div 2)) div {COUNT}"
    )


def rounded_stddev(value: str) -> Column:
    """Return the sample standard deviation for ``n >= 2``, rounded half up to integer thousandths.

    In integer arithmetic, ``round(s)`` is ``(isqrt(floor(4 s^2)) + 1) div 2``.
    """
    lower_bound, upper_bound = (
        f"floor(sqrt({_approx_scaled_variance_sql(value, relative_error)} / {COUNT} / ({COUNT} - 1)) + 0.5)"
        for relative_error in (-_RELATIVE_TOLERANCE, _RELATIVE_TOLERANCE)
    )
    variance_times_four = f"({_scaled_covariance_sql(value, value)} * 4) div ({_wide_decimal_sql(COUNT)} * ({COUNT} - 1))"
    rounded_sqrt = "bigint(rint(sqrt(x)))"
    exact_stddev = f"transform(array({variance_times_four}), x -> ({rounded_sqrt} + int({rounded_sqrt} * {rounded_sqrt} <= x)) div 2)"
    return F.expr(
        f"if({lower_bound} = {upper_bound}, {lower_bound}, {exact_stddev}[0])"
    )


def has_variance(value: str) -> Column:
    """Return whether the variance is nonzero, i.e. the values are not all equal."""
    return F.expr(
        f"{_approx_scaled_variance_sql(value, -_RELATIVE_TOLERANCE)} > 0 OR {_scaled_covariance_sql(value, value)} > 0"
    )


def may_exceed_sigmas(value: str, sigmas: float) -> Column:
    """Return a cheap prefilter for :func:`exceeds_sigmas`: no false negatives, few false positives."""
    return F.expr(
        f"{_approx_squared_distance_sql(value)} > {sigmas**2}D * {_approx_scaled_variance_sql(value, -_RELATIVE_TOLERANCE)}"
    )


def exceeds_sigmas(value: str, sigmas: float) -> Column:
    """Return whether ``value`` is strictly more than ``sigmas`` standard deviations from the mean.

    Evaluates ``(n - 1)(nx - S)^2 > k^2 n (nQ - S^2)``, rearranged to keep the exact terms small.
    """
    sigmas_squared = Fraction(str(sigmas)) ** 2
    fast_check = f"{_approx_squared_distance_sql(value)} > {sigmas**2}D * {_approx_scaled_variance_sql(value, _RELATIVE_TOLERANCE)}"
    scaled_deviation = f"({_wide_decimal_sql(COUNT)} * {value} - {value}_sum)"
    squared_deviation = (
        f"({scaled_deviation} * {scaled_deviation} * {sigmas_squared.denominator})"
    )
    exact_check = f"({squared_deviation} - {_scaled_covariance_sql(value, value)} * {sigmas_squared.numerator}) * {COUNT} > {squared_deviation}"
    return F.when(
        may_exceed_sigmas(value, sigmas), F.expr(f"{fast_check} OR {exact_check}")
    ).otherwise(False)


def _product_column_names(left: str, right: str) -> tuple[str, str]:
    return f"{left}_{right}_millions", f"{left}_{right}_remainder"


def _wide_decimal_sql(column: str) -> str:
    return f"CAST({column} AS decimal(38,0))"


def _scaled_covariance_sql(left: str, right: str) -> str:
    millions_col, remainder_col = _product_column_names(left, right)
    sum_of_products = f"({_wide_decimal_sql(millions_col)} * 1000000 + {remainder_col})"
    return f"({sum_of_products} * {COUNT} - {_wide_decimal_sql(f'{left}_sum')} * {right}_sum)"


def _approx_scaled_variance_sql(value: str, relative_error: float = 0) -> str:
    """Build floating-point SQL for ``nQ - S^2``, with ``Q`` perturbed by ``relative_error``."""
    millions_col, remainder_col = _product_column_names(value, value)
    scaled_sum_of_squares = (
        f"({millions_col} * 1e6 + {remainder_col}) * {COUNT} * {1 + relative_error}D"
    )
    return f"greatest({scaled_sum_of_squares} - double({value}_sum) * {value}_sum, 0)"


def _approx_squared_distance_sql(value: str) -> str:
    """Build floating-point SQL for ``(nx - S)^2 (n - 1) / n``."""
    return f"pow(double({COUNT}) * {value} - {value}_sum, 2) * (1 - 1 / {COUNT})"
