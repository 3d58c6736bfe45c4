"""Tests for mutual-information feature selection against a pure Python reference implementation."""

import math
import re
from bisect import bisect_left
from collections import Counter

import pytest

from pairsift.functions.fields import DECIMAL_PATTERN
from pairsift.queries.raw_data import choose_complementary_attributes
from pairsift.sources.tables import read_header, read_table
from tests.support import assert_rows_equal


def discretize_fields(fields, is_nominal):
    if is_nominal:
        return [None if field in ("", "?") else field for field in fields]
    values = [
        float(field) if re.fullmatch(DECIMAL_PATTERN, field) else math.nan
        for field in fields
    ]
    finite_values = sorted(filter(math.isfinite, values))
    return [
        (
            10 * bisect_left(finite_values, value) // len(finite_values)
            if math.isfinite(value)
            else None
        )
        for value in values
    ]


def mutual_information(xs, ys):
    n = len(xs)
    x_counts = Counter(xs)
    y_counts = Counter(ys)
    return sum(
        joint_count / n * math.log(joint_count * n / x_counts[x] / y_counts[y])
        for (x, y), joint_count in Counter(zip(xs, ys)).items()
    )


@pytest.mark.parametrize(("tables", "count"), [("small_tables", 6), ("odd_tables", 20)])
def test_selects_attributes_by_relevance_minus_redundancy(
    spark, request, tables, count
):
    folder = request.getfixturevalue(tables)
    header = read_header(spark, folder)
    lines = read_table(spark, folder, "raw_lines").collect()
    rows = [
        [field.strip(" ") for field in (row.line or "").split(",")] for row in lines
    ]
    columns = list(
        zip(*(row for row in rows if len(row) == len(header) and row[-1] in ("0", "1")))
    )
    candidates = {
        attr: discretize_fields(columns[attr.slot], attr.nominal)
        for attr in header.features
    }
    relevance = {
        attr: mutual_information(values, columns[-1])
        for attr, values in candidates.items()
    }
    selected, expected = [], []
    while candidates and len(selected) < count:
        redundancy = {
            attr: sum(
                mutual_information(candidates[attr], other) / len(selected)
                for other in selected
            )
            for attr in candidates
        }
        best_score = max(relevance[attr] - redundancy[attr] for attr in candidates)
        best_attr = next(
            attr
            for attr in candidates
            if relevance[attr] - redundancy[attr] >= best_score - 1e-9
        )
        selected.append(candidates.pop(best_attr))
        expected.append(
            (
                len(selected),
                best_attr.pos,
                best_attr.name,
                relevance[best_attr],
                float(redundancy[best_attr]),
            )
        )
    assert_rows_equal(choose_complementary_attributes(spark, folder, count), expected)


def test_empty_input_selects_no_attributes(spark, empty_tables):
    assert choose_complementary_attributes(spark, empty_tables).isEmpty()
