"""Strict, typed JSON parsing using the VARIANT type.

Each string is parsed once, regardless of how many fields are read. Keys are case-sensitive, a field of the wrong type
is null without affecting other fields, and invalid JSON yields a null document. For duplicate keys, the last value is
used.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from riskframe.functions.literals import quoted

_ALLOW_DUPLICATE_KEYS = "spark.sql.variant.allowDuplicateKeys"

# Accept only standard JSON, but lift the size and nesting limits.
_PARTIAL_PARSE_OPTIONS = f"""map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'broken',
    'maxStringLen', '{2**31 - 1}', 'maxNumLen', '{2**31 - 1}', 'maxNestingDepth', '{2**31 - 1}')"""


def _schema_for_paths(paths: Iterable[str]) -> str:
    """Build a DDL struct schema containing only the given dotted paths."""
    children = {}
    for key, _, rest in (path.partition(".") for path in paths):
        children.setdefault(key, []).append(rest)
    fields = (
        f"{quoted(key)}: {_schema_for_paths(rest) if all(rest) else 'VARIANT'}"
        for key, rest in children.items()
    )
    return f"STRUCT<{', '.join(fields)}>"


def with_parsed_json(
    df: DataFrame, json_text: str, output_col: str, paths: Iterable[str]
) -> DataFrame:
    """Parse the SQL string expression ``json_text`` into the VARIANT column ``output_col``.

    ``paths`` lists the fields the caller will read. Documents too large or too deeply nested for a VARIANT fall back to
    a partial parse that materializes only those paths. As a side effect, this allows duplicate keys for the whole
    session, because Spark has no per-call option for it.
    """
    df.sparkSession.conf.set(_ALLOW_DUPLICATE_KEYS, "true")
    # The parsers ignore trailing content after the first value. Appending a checksum and finding it as the second array
    # element verifies that the input was exactly one JSON value.
    checksum = f"xxhash64({json_text})"
    wrapped = f"try_parse_json(concat('[', {json_text}, ',', {checksum}, ']'))"
    full_doc = f"IF(try_variant_get(_wrapped, '$[1]', 'bigint') = {checksum}, try_variant_get(_wrapped, '$[0]'), NULL)"
    guard = f"""'{{"_checksum":', {checksum}, '}}'"""
    guarded = f"""IF(_wrapped IS NULL, concat('{{"parts":[', {guard}, ',', {json_text}, ',', {guard}, ']}}'), NULL)"""
    schema = f"parts ARRAY<{_schema_for_paths([*paths, '_checksum'])}>, broken STRING"
    partial_parse = f"from_json({guarded}, '{schema}', {_PARTIAL_PARSE_OPTIONS})"
    checksums_match = " AND ".join(
        f"try_cast(get(_skimmed.parts, {index})._checksum AS BIGINT) = {checksum}"
        for index in (0, 2)
    )
    partial_doc = f"IF(_skimmed.broken IS NULL AND {checksums_match}, to_variant_object(get(_skimmed.parts, 1)), NULL)"
    return (
        df.selectExpr("*", f"{pushdown_barrier(wrapped)} AS _wrapped")
        .selectExpr("*", f"{pushdown_barrier(partial_parse)} AS _skimmed")
        .selectExpr("*", f"coalesce({full_doc}, {partial_doc}) AS {output_col}")
        .drop("_wrapped", "_skimmed")
    )


def pushdown_barrier(expression: str) -> str:
    """Wrap an expression in a single-row generator so the optimizer cannot inline it into downstream filters."""
    return f"explode(array({expression}))"


def has_type(value: str, *types: str) -> str:
    """Check whether a VARIANT has one of the given types: OBJECT, ARRAY, STRING, BIGINT, DECIMAL or DOUBLE."""
    return f"schema_of_variant({value}) RLIKE '^({'|'.join(types)})'"


def field(document: str, path: str) -> str:
    """Extract the VARIANT at a dotted path."""
    return f"try_variant_get({document}, '$.{path}')"


def as_number(value: str) -> str:
    """Cast a JSON number to DOUBLE. Strings and booleans are not coerced and yield null."""
    return f"IF({has_type(value, 'BIGINT', 'DECIMAL', 'DOUBLE')}, try_cast({value} AS DOUBLE), NULL)"


def as_integer(value: str, data_type: str = "BIGINT") -> str:
    """Cast a JSON number written without a fraction or exponent to ``data_type``. Other values yield null."""
    return f"IF({has_type(value, 'BIGINT')}, try_cast({value} AS {data_type}), NULL)"


def as_string_map(value: str) -> str:
    """Cast a JSON object to a map with stringified values. Non-objects yield null."""
    return f"try_cast({value} AS MAP<STRING, STRING>)"
