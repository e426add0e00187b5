"""Numeric SQL expressions that treat both null and NaN as missing and guard against division by zero."""

from collections.abc import Iterable

from riskframe.functions.literals import double_literal, quoted

# Round derived thresholds and ranking keys so floating-point summation order cannot change a comparison.
COMPARISON_DECIMALS = 9


def as_double(column: str) -> str:
    """Cast a column to DOUBLE. Missing values may be null or NaN."""
    return f"try_cast({quoted(column)} AS DOUBLE)"


def present(column: str) -> str:
    """Cast a column to DOUBLE and replace NaN with null, since Spark sorts NaN above every number."""
    return f"nanvl({as_double(column)}, NULL)"


def as_double_array(columns: Iterable[str]) -> str:
    """Combine columns into an ARRAY<DOUBLE>. NaN is preserved: one check after unpacking takes far less code."""
    return f"array({', '.join(map(as_double, columns))})"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Return the ratio, or 0 if the denominator is 0."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def clipped(value: str, low: float | None = None, high: float | None = None) -> str:
    """Clip a value to a range, preserving nulls, which ``least`` and ``greatest`` alone would skip."""
    return f"IF({value} IS NULL, NULL, least(greatest({value}, {double_literal(low)}), {double_literal(high)}))"


def pearson(x: str, y: str) -> str:
    """Build a Pearson correlation aggregate that returns null if either column is constant.

    Both columns must be null on the same rows. The built-in ``corr`` raises on a constant column in ANSI mode, and can
    fail to detect one because of rounding error.
    """
    both_vary = f"min({x}) < max({x}) AND min({y}) < max({y})"
    return f"IF({both_vary}, try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y})), NULL)"


def round_for_ranking(value: str) -> str:
    """Round a value to ``COMPARISON_DECIMALS`` places for stable ranking."""
    return f"round({value}, {COMPARISON_DECIMALS})"
