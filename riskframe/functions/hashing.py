"""Hashing helpers for deterministic sampling and row keys."""

import hashlib
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from riskframe.functions.literals import quoted
from riskframe.functions.numeric import as_double

SEED = 42


def digest(*inputs: object) -> str:
    """Return the SHA-256 digest of the inputs, truncated to 15 hex digits so it fits in a BIGINT."""
    return hashlib.sha256(repr(inputs).encode()).hexdigest()[:15]


def seeded_hash(key: str, seed: int, salt: str) -> str:
    """Hash a key to a pseudo-random BIGINT that is stable across reruns and task retries.

    The hash is a bijection on 64-bit integers, so distinct integer keys never collide. Different salts give
    independent values.
    """
    return f"xxhash64('{salt}', {int(seed)}L, {quoted(key)})"


def is_sampled(key: str, pct: int, salt: str, seed: int = SEED) -> str:
    """Check whether a key falls in a deterministic, hash-based ``pct`` percent sample."""
    return (
        "true"
        if pct >= 100
        else f"pmod({seeded_hash(key, seed, salt)}, 100) < {int(pct)}"
    )


def hashable_row(columns: Iterable[str]) -> str:
    """Combine numeric columns into an array for hashing. Nulls become NaN because ``xxhash64`` skips nulls."""
    elements = ", ".join(
        f"coalesce({as_double(column)}, DOUBLE('NaN'))" for column in columns
    )
    return f"array({elements})"


def hashable_cells(df: DataFrame) -> str:
    """Build a struct for hashing: ``hashable_row`` of the numeric columns, then each other column with a null flag."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    other_cols = (quoted(column) for column in df.columns if column not in numeric_cols)
    return f"struct({', '.join([hashable_row(numeric_cols), *(f'{column} IS NULL, {column}' for column in other_cols)])})"


def row_hash_key(df: DataFrame) -> str:
    """Build a surrogate key by hashing all columns. The key is independent of row order and partitioning."""
    return f"xxhash64({hashable_cells(df)})"
