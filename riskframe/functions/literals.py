"""Helpers for rendering Python names and values as Spark SQL identifiers and literals."""

import math
from collections.abc import Iterable
from datetime import datetime, timezone


def quoted(name: str) -> str:
    """Quote a column name with backticks, escaping any it contains."""
    return "`" + name.replace("`", "``") + "`"


def names(columns: Iterable[str]) -> str:
    """Return a comma-separated list of quoted column names."""
    return ", ".join(map(quoted, columns))


def double_literal(value: float | None) -> str:
    """Format a DOUBLE literal. A bare ``0.02`` would be parsed as a DECIMAL, which compares differently."""
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"DOUBLE('{value}')"


def double_array_literal(values: Iterable[float]) -> str:
    """Format a non-empty ARRAY<DOUBLE> constant that is cheap to parse at any length."""
    return f"CAST(split('{','.join(repr(float(value)) for value in values)}', ',') AS ARRAY<DOUBLE>)"


def text(value: str | None) -> str:
    """Format a STRING literal. The brace in ``${`` is also escaped to prevent Spark's variable substitution."""
    if value is None:
        return "CAST(NULL AS STRING)"
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )


def texts(values: Iterable[str]) -> str:
    """Format an ARRAY<STRING> constant."""
    return f"CAST(array({', '.join(map(text, values))}) AS ARRAY<STRING>)"


def timestamp_literal(value: datetime) -> str:
    """Format a TIMESTAMP literal that is independent of the session time zone."""
    return f"TIMESTAMP '{value.astimezone(timezone.utc).isoformat()}'"
