"""SQL expressions for parsing the CSV dialect of uploads and requests, including numeric fields."""

# Restricted to these characters, a cast accepts only a sign, digits with one decimal point, and an exponent. Without
# the restriction it would also accept ``1d``, ``0x1p3``, ``nan`` and ``inf``.
NUMBER_CHARACTERS = "0-9eE.+-"

IS_CSV_NAME = r"file_name RLIKE r'(?i)\.csv\z'"


def is_non_blank(line: str) -> str:
    """Check whether a line contains any character other than spaces and tabs."""
    return rf"{line} RLIKE r'[^ \t]'"


def non_blank_lines(content: str) -> str:
    """Split content on LF or CRLF and drop blank lines."""
    return rf"filter(split(replace({content}, '\r\n', '\n'), '\n'), line -> {is_non_blank('line')})"


def split_fields(line: str) -> str:
    """Split a line on every comma, stripping surrounding spaces and tabs, then one pair of quotes, from each field."""
    trimmed = rf"regexp_replace(btrim({line}, ' \t'), r'[ \t]*+,[ \t]*+', ',')"
    unquoted = rf"""regexp_replace({trimmed}, r'(?<![^,])"([^,]*)"(?![^,])', '$1')"""
    needs_cleaning = (
        rf"""contains({line}, ' ') OR contains({line}, '\t') OR contains({line}, '"')"""
    )
    return f"split(IF({needs_cleaning}, {unquoted}, {line}), ',')"


def is_finite(value: str) -> str:
    """Check that a double is not null, NaN or infinite."""
    return f"(abs({value}) < DOUBLE('inf')) IS TRUE"


def numbers(fields: str) -> str:
    """Parse an array of strings into an array of doubles. Anything that is not a finite number becomes null."""
    is_number = f"{is_finite('value')} AND cell NOT RLIKE '[^{NUMBER_CHARACTERS}]'"
    return f"zip_with({fields}, try_cast({fields} AS ARRAY<DOUBLE>), (cell, value) -> IF({is_number}, value, NULL))"


def is_unparseable(raw_value: str, parsed_value: str) -> str:
    """Check whether ``numbers`` failed to parse a field. Empty strings and ``NaN`` do not count as failures."""
    return f"({parsed_value} IS NULL AND {raw_value} NOT IN ('', 'NaN'))"
