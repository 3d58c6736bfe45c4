"""Parse CSV lines into named, typed columns using a header.

Every operator takes a batch or streaming DataFrame with a ``line`` column. A line is *accepted* if it
has exactly one field per attribute. None of these operators triggers a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_size, col, trim, when

from pairsift.functions.columns import all_of, with_pushdown_barrier, quoted
from pairsift.functions.fields import (
    as_binary_label,
    as_decimal,
    as_text,
    as_whole,
    count_fields,
    field_at,
    has_field_count,
    split_fields,
)
from pairsift.sources.header import Header
from pairsift.spec import CLASS_ATTRIBUTE, LABEL, FeatureSpec

FIELDS = "_fields"
ACCEPTED = "_accepted"
HAS_CLASS = "_has_class"


def split_accepted_lines(
    lines: DataFrame, header: Header, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``passthrough_cols`` and the untrimmed ``FIELDS`` array for each accepted line."""
    split_df = lines.select(
        *passthrough_cols, with_pushdown_barrier(split_fields("line")).alias(FIELDS)
    )
    return split_df.filter(array_size(FIELDS) == len(header))


def parse_features(
    lines: DataFrame, header: Header, spec: FeatureSpec, keep_text: bool = False
) -> DataFrame:
    """Add the feature columns in ``spec``, the label, and the ``ACCEPTED`` and ``HAS_CLASS`` flags to every line.

    Categorical features are strings, other features are doubles and the label is an int. A value is null if its
    field is missing or cannot be parsed, or if the line is not accepted. ``HAS_CLASS`` is true when the label is
    exactly 0 or 1. If ``keep_text`` is set, valid numbers keep their original string representation.

    Only the required fields are extracted; the hundreds of others are skipped without being parsed.
    """
    required_fields = array(
        *(field_at("line", header[name].pos, len(header)) for name in spec.file_header)
    )
    extracted = lines.select(
        "*",
        with_pushdown_barrier(
            when(has_field_count("line", len(header)), required_fields)
        ).alias(FIELDS),
    )
    fields = {
        column: col(FIELDS)[slot] for slot, column in enumerate(spec.schema.names)
    }

    def parse_column(column: str) -> Column:
        parser = (
            as_whole
            if column == LABEL
            else as_text if column in spec.categorical_columns else as_decimal
        )
        parsed = parser(fields[column])
        return (
            when(parsed.isNotNull(), trim(fields[column])) if keep_text else parsed
        ).alias(column)

    return extracted.select(
        *lines.columns,
        col(FIELDS).isNotNull().alias(ACCEPTED),
        as_binary_label(fields[LABEL]).isNotNull().alias(HAS_CLASS),
        *map(parse_column, fields),
    )


def parse_curated(lines: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Apply ``parse_features`` to curated lines, which contain only the features and the label."""
    return parse_features(lines, Header.of_names(spec.file_header), spec)


def is_trainable(spec: FeatureSpec) -> Column:
    """Return a predicate matching parsed lines with a 0 or 1 label and no null features. Never evaluates to null."""
    return all_of(
        [HAS_CLASS, *(f"{quoted(column)} IS NOT NULL" for column in spec.columns)]
    )


def find_invalid_lines(lines: DataFrame, header: Header) -> DataFrame:
    """Return lines with the wrong field count or an invalid label, adding ``n_fields`` and ``reason``.

    The reason is the first of blank, too_few_fields, too_many_fields and bad_class that applies.
    """
    label = as_binary_label(field_at("line", header[CLASS_ATTRIBUTE].pos, len(header)))
    invalid_lines = lines.filter(~has_field_count("line", len(header)) | label.isNull())
    reason = (
        when(col("line").isNull() | (trim("line") == ""), "blank")
        .when(col("n_fields") < len(header), "too_few_fields")
        .when(col("n_fields") > len(header), "too_many_fields")
        .otherwise("bad_class")
    )
    return invalid_lines.withColumn("n_fields", count_fields("line")).withColumn(
        "reason", reason
    )
