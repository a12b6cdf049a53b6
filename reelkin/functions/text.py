"""Strict parsers for text fields. Malformed input returns null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, length, lit, replace, struct, when

INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?"
WHITESPACE_PATTERN = r"[ \t\r\n]*"
# Matches a field without commas or quotes, or a quoted field with inner quotes doubled. Possessive quantifiers
# keep the regex engine's stack depth constant regardless of field length.
CSV_TEXT_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def quotable(pattern: str) -> str:
    """Build a regex that matches ``pattern`` with or without surrounding double quotes."""
    return f'(?:{pattern}|"{pattern}")'


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches the pattern."""
    return text.rlike(rf"\A{pattern}\z")


def parse_padded_integer(field: Column) -> Column:
    """Parse an optional sign and ASCII digits as a 64-bit integer, ignoring surrounding spaces, tabs and newlines."""
    return when(
        matches(field, WHITESPACE_PATTERN + INTEGER_PATTERN + WHITESPACE_PATTERN),
        field.try_cast("bigint"),
    )


def parse_padded_decimal(field: Column) -> Column:
    """Parse a double. Like :func:`parse_padded_integer`, but allows any magnitude and an optional fractional part."""
    return when(
        matches(field, WHITESPACE_PATTERN + DECIMAL_PATTERN + WHITESPACE_PATTERN),
        field.try_cast("double"),
    )


def parse_csv_integer(field: Column) -> Column:
    """Parse a 64-bit integer that may be enclosed in double quotes."""
    return when(
        matches(field, quotable(INTEGER_PATTERN)),
        remove_quotes(field).try_cast("bigint"),
    )


def parse_csv_text(field: Column) -> Column:
    """Unquote and unescape a well-formed CSV field, returning null if it is empty."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def remove_quotes(text: Column) -> Column:
    """Remove all double quotes from the text."""
    return replace(text, lit('"'), lit(""))


def strip_carriage_return(line: Column) -> Column:
    """Strip one trailing carriage return, if present."""
    return when(line.endswith("\r"), line.substr(lit(1), length(line) - 1)).otherwise(
        line
    )


def pushdown_barrier(*columns: Column | str) -> Column:
    """Project ``columns`` while blocking predicate pushdown, so that downstream filters don't parse them again."""
    return inline(array(struct(*columns)))
