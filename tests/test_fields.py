"""Column expressions and Arrow batches must parse fields the same way as the Python reference implementations."""

import math
import re

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, when

from pairsift.functions import fields
from pairsift.operators.cells import NO_LABEL, ParsedBatch
from tests.odd_data import EDGE_CASE_CLASSES, EDGE_CASE_NUMBERS, EDGE_CASE_TEXTS
from tests.support import assert_rows_equal, frame

EDGE_CASE_FIELDS = [
    *EDGE_CASE_NUMBERS,
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_CLASSES,
    "5.",
    ".",
    "1e",
    "1e-999",
    "9" * 400,
    "0" * 30 + "7",
    "1\n",
    "٣",
]
FIELDS_STRATEGY = st.lists(
    st.text("0159+-.eEd? \t", max_size=6), min_size=1, max_size=80
)


def plain_text(field):
    return None if field.strip(" ") in ("", "?") else field.strip(" ")


def plain_decimal(field):
    is_decimal = re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", field
    )
    return float(field) if is_decimal and math.isfinite(float(field)) else None


def reference_parse_int(field):
    return (
        int(field)
        if re.fullmatch(r" *[+-]?[0-9]+ *", field) and -(2**31) <= int(field) < 2**31
        else None
    )


def plain_label(field):
    return {"0": 0, "1": 1}.get(field.strip(" "))


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(texts=FIELDS_STRATEGY)
@example(texts=EDGE_CASE_FIELDS)
def test_column_expression_parsing_matches_reference(spark, texts):
    parsers = fields.as_text, fields.as_decimal, fields.as_whole, fields.as_binary_label
    parsed_df = frame(spark, zip(texts), "field string").select(
        "field", *(parser(col("field")) for parser in parsers)
    )
    assert_rows_equal(
        parsed_df,
        [
            (t, plain_text(t), plain_decimal(t), reference_parse_int(t), plain_label(t))
            for t in texts
        ],
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(texts=FIELDS_STRATEGY)
@example(texts=EDGE_CASE_FIELDS)
def test_arrow_batch_parsing_matches_reference(texts):
    batch = ParsedBatch.of(
        pa.record_batch(
            {"line": [None, "too,many,fields", *(f"x,{text}" for text in texts)]}
        ),
        2,
    )
    codes = batch.codes[:, 1]
    assert batch.texts.take(codes).to_pylist() == list(map(plain_text, texts))
    assert [None if math.isnan(n) else n for n in batch.numbers()[codes]] == list(
        map(plain_decimal, texts)
    )
    assert [None if label == NO_LABEL else label for label in batch.labels(1)] == list(
        map(plain_label, texts)
    )


@pytest.mark.parametrize("n_fields", [1, 2, 3, 5])
def test_field_count_and_extraction_match_str_split(spark, n_fields):
    lines = [
        None,
        "",
        ",",
        ",,",
        "a",
        "a,",
        ",a",
        "a,é,",
        '"a,b",c',
        "a,b,c,d",
        "a,,ccc,,é",
        ",,,,",
        "1,2,3,4,5,6",
    ]
    extracted_fields = array(
        *(fields.field_at("line", pos, n_fields) for pos in range(1, n_fields + 1))
    )
    has_expected_count = fields.has_field_count("line", n_fields)
    actual_df = frame(spark, zip(lines), "line string").select(
        fields.count_fields("line"),
        has_expected_count,
        when(has_expected_count, extracted_fields),
    )
    splits = [[] if line is None else line.split(",") for line in lines]
    assert_rows_equal(
        actual_df,
        [
            (len(s), len(s) == n_fields, s if len(s) == n_fields else None)
            for s in splits
        ],
    )
