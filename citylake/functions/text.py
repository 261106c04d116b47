"""String expressions for codes, comma-separated fields and CSV lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a simple quoted field (the fast path) or any mix of quoted and unquoted parts. Possessive
# quantifiers keep the regex engine from recursing, regardless of field length.
_CSV_FIELD_PATTERN = r'("[^"]*+"|(?:[^,"]++|"[^"]*+")*+),'


def zero_pad(column: str, width: int) -> Column:
    """Left-pad ``column`` with zeros to ``width`` without truncating longer values."""
    return F.lpad(column, F.greatest(F.length(column), F.lit(width)), "0")


def capitalized(text: Column | str) -> Column:
    """Return ``text`` with the first character in upper case and the rest in lower case."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substr(text, F.lit(2))))


def extract_integer(field: str, index: int) -> Column:
    """Extract the integer at ``index`` of a comma-separated field, or null if missing or invalid."""
    pattern = "^" + "[^,]*+," * index + r" *([+-]?\d{1,9}) *(?:,|\z)"
    return F.nullif(F.regexp_extract(field, pattern, 1), F.lit("")).cast("int")


def split_lines(content: Column) -> Column:
    """Split text into non-empty lines, stripping line endings and any leading byte order mark."""
    text = F.when(content.startswith("﻿"), F.substr(content, F.lit(2))).otherwise(
        content
    )
    terminated = F.concat(text, F.lit("\n"))
    # Splitting on a single character bypasses the regex engine.
    return F.array_remove(
        F.split(F.replace(terminated, F.lit("\r\n"), F.lit("\n")), "\n"), ""
    )


def has_open_quote(line: Column) -> Column:
    """Return whether a CSV line ends inside a quoted field."""
    return (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2 == 1


def split_csv_fields(line: Column) -> Column:
    """Split a CSV line into any number of fields, preserving their quotes."""
    return F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CSV_FIELD_PATTERN), 1
    )


def csv_value(field: Column) -> Column:
    """Unquote and unescape a CSV field. Return null if it is empty."""
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.nullif(F.when(is_quoted, unquoted).otherwise(field), F.lit(""))
