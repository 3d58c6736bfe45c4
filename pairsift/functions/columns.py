"""Helpers for quoting, comparing and reusing columns, and for building SQL expressions."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, expr, from_json, lit


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier. Handles dashes, dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float) -> str:
    """Format ``value`` as a SQL double literal without losing precision."""
    return f"double('{value!r}')"


def finite(column: str) -> str:
    """Return a SQL predicate that excludes null, infinity and NaN. Relies on Spark ordering NaN above infinity."""
    return f"abs(double({quoted(column)})) < {double(math.inf)}"


def sum_of(terms: Sequence[str]) -> str:
    """Sum SQL ``terms`` as a balanced tree, so that hundreds of terms do not nest too deeply for the analyzer."""
    mid = len(terms) // 2
    return f"({sum_of(terms[:mid])} + {sum_of(terms[mid:])})" if mid else terms[0]


def all_of(conditions: Iterable[str]) -> Column:
    """Combine SQL ``conditions`` with AND. Evaluates to true if there are none."""
    return expr(" AND ".join(f"({condition})" for condition in conditions) or "true")


def null_safe_join_condition(
    left_alias: str, right_alias: str, join_keys: Iterable[str]
) -> Column:
    """Build a null-safe equi-join condition between two aliased DataFrames."""
    return all_of(
        f"{left_alias}.{quoted(key)} <=> {right_alias}.{quoted(key)}"
        for key in join_keys
    )


def array_literal(values: list, data_type: str) -> Column:
    """Build an array literal from a single JSON string, avoiding the JVM call per element that ``lit`` makes."""
    return from_json(lit(json.dumps(values)), data_type)


def with_pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so that ``value`` is evaluated once, however many downstream filters use it.

    Spark pushes a filter below a projection by inlining the projected expression at every reference.
    It does not push past a generator, so the expensive expression is wrapped in one that yields
    exactly one row. A ``select`` can contain only one such column.
    """
    return explode(array(value))
