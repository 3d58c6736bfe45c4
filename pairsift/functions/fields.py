"""Column expressions for parsing the fields of unquoted CSV lines.

Every comma is a delimiter and quotes are ordinary characters. Spaces around a field are ignored, and
an empty field or a question mark is a missing value. Spark's numeric casts are too lenient (they
accept ``NaN``, ``1d`` and ``0x1p3``), so fields are validated with a regex first.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    isnotnull,
    lit,
    octet_length,
    replace,
    split,
    substring_index,
    trim,
    when,
)

SEPARATOR = ","
MISSING_VALUE_MARKERS = ("", "?")
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

_ANY_DECIMAL = rf"\A *{DECIMAL_PATTERN} *\z"
# Fast path for nearly all numbers. Matches cannot overflow, which avoids parsing them twice.
_PLAIN_DECIMAL = r"\A-?+[0-9]{1,18}+\.?+[0-9]{0,18}+\z"
_DIGITS = r"\A *[+-]?[0-9]+ *\z"


def split_fields(line: Column | str) -> Column:
    """Split a line into raw fields, preserving trailing empty fields."""
    return split(line, SEPARATOR)


def count_fields(line: Column | str) -> Column:
    """Count the fields in a line without splitting it. Returns 0 for a null line."""
    n_separators = octet_length(line) - octet_length(
        replace(line, lit(SEPARATOR), lit(""))
    )
    return coalesce(n_separators + 1, lit(0))


def has_field_count(line: Column | str, n_fields: int) -> Column:
    """Check whether a line has exactly ``n_fields`` fields, at a third of the cost of counting them. Never null.

    The count matches if the first ``n_fields - 1`` fields, one comma and the last field add up to the line length.
    """
    if n_fields < 2:
        return isnotnull(line) & (count_fields(line) == n_fields)
    prefix_len, last_len = (
        octet_length(substring_index(line, SEPARATOR, count))
        for count in (n_fields - 1, -1)
    )
    return coalesce(prefix_len + 1 + last_len == octet_length(line), lit(False))


def field_at(line: Column | str, pos: int, n_fields: int) -> Column:
    """Extract field ``pos`` (1-based) of ``n_fields``, scanning from the nearer end without splitting the line."""
    if 2 * pos <= n_fields:
        return substring_index(substring_index(line, SEPARATOR, pos), SEPARATOR, -1)
    return substring_index(
        substring_index(line, SEPARATOR, pos - n_fields - 1), SEPARATOR, 1
    )


def as_text(field: Column) -> Column:
    """Trim the field and convert missing-value markers to null."""
    trimmed = trim(field)
    return when(~trimmed.isin(*MISSING_VALUE_MARKERS), trimmed)


def as_decimal(field: Column) -> Column:
    """Parse a finite decimal with optional sign and exponent as a double. Returns null for anything else."""
    number = field.try_cast("double")
    return when(
        field.rlike(_PLAIN_DECIMAL)
        | (field.rlike(_ANY_DECIMAL) & (F.abs(number) < math.inf)),
        number,
    )


def is_integer(field: Column) -> Column:
    """Check whether the field is an optionally signed integer of any size."""
    return field.rlike(_DIGITS)


def as_whole(field: Column, data_type: str = "int") -> Column:
    """Parse the field as an integer. Returns null if it is malformed or overflows ``data_type``."""
    return when(is_integer(field), field.try_cast(data_type))


def as_binary_label(field: Column) -> Column:
    """Parse the trimmed field as exactly 0 or 1. Returns null for anything else, including ``+1`` and ``1.0``."""
    trimmed = trim(field)
    return when(trimmed == "0", 0).when(trimmed == "1", 1)
