"""Operators that convert wide lines to columns, SQL views, value counts or feature vectors."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, trim
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from pairsift.functions.columns import quoted
from pairsift.functions.fields import MISSING_VALUE_MARKERS, field_at
from pairsift.operators.category_index import CategoryIndex
from pairsift.operators.cells import NO_LABEL, ParsedBatch, map_cells
from pairsift.operators.features import FEATURES, FeatureLayout
from pairsift.operators.lines import FIELDS, split_accepted_lines
from pairsift.sources.header import Attribute, Header, HeaderError
from pairsift.spec import CLASS_ATTRIBUTE, LABEL

REJECTED_LINE = "_rejected_line"


def _validate_column_names(
    spark: SparkSession, header: Header, keep: Sequence[str]
) -> None:
    unnamed_positions = [
        attribute.pos for attribute in header if attribute.name is None
    ]
    if unnamed_positions:
        raise HeaderError(
            f"The header gives no name to the attributes at {unnamed_positions}"
        )
    ignore_case = spark.conf.get("spark.sql.caseSensitive").lower() != "true"
    Header.of_names(
        [*keep, *(attribute.name for attribute in header)]
    ).require_unique_names(ignore_case)


def parse_text_columns(
    lines: DataFrame, header: Header, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse accepted lines into one string column per attribute, preserving its name. Missing values become null."""
    _validate_column_names(lines.sparkSession, header, keep)
    missing_markers = ", ".join(f"'{marker}'" for marker in MISSING_VALUE_MARKERS)
    trimmed = {
        attribute.name: f"trim({FIELDS}[{attribute.slot}])" for attribute in header
    }
    select_exprs = (
        f"if({field} IN ({missing_markers}), NULL, {field}) AS {quoted(name)}"
        for name, field in trimmed.items()
    )
    return split_accepted_lines(lines, header, keep).selectExpr(
        *map(quoted, keep), *select_exprs
    )


def parse_typed_columns(lines: DataFrame, header: Header) -> DataFrame:
    """Parse lines like ``parse_text_columns``, converting non-nominal attributes to doubles (null unless finite decimals).

    Rejected lines have null attributes and keep their original row in the last column, ``REJECTED_LINE``.
    """
    _validate_column_names(lines.sparkSession, header, keep=[REJECTED_LINE])
    is_nominal = [attribute.nominal for attribute in header]

    def build_typed_columns(batch: ParsedBatch) -> list[pa.Array]:
        numbers = pa.array(batch.numbers(), from_pandas=True)
        codes_by_field = np.ascontiguousarray(batch.codes.T)
        typed_columns = (
            (batch.texts if nominal else numbers).take(codes)
            for nominal, codes in zip(is_nominal, codes_by_field)
        )
        return [
            *typed_columns,
            pa.nulls(batch.rows.num_rows, pa.struct(batch.rows.schema)),
        ]

    def build_rejected_columns(rows: pa.RecordBatch) -> list[pa.Array]:
        null_strings, null_doubles = (
            pa.nulls(rows.num_rows, dtype) for dtype in (pa.string(), pa.float64())
        )
        return [
            *(null_strings if nominal else null_doubles for nominal in is_nominal),
            rows.to_struct_array(),
        ]

    fields = [
        StructField(attribute.name, StringType() if attribute.nominal else DoubleType())
        for attribute in header
    ]
    return map_cells(
        lines,
        len(header),
        build_typed_columns,
        StructType(fields).add(REJECTED_LINE, lines.schema),
        build_rejected_columns,
    )


def parse_with_schema(
    lines: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse accepted lines using the names and types of a stored schema. Values that cannot be cast raise an error."""
    text_df = parse_text_columns(lines, Header.of_names(schema.names), keep)
    types = {quoted(field.name): field.dataType.simpleString() for field in schema}
    return text_df.selectExpr(
        *map(quoted, keep),
        *(f"CAST({name} AS {types[name]}) AS {name}" for name in types),
    )


def create_view(
    lines: DataFrame, header: Header, view: str, keep: Sequence[str] = ()
) -> None:
    """Register the output of ``parse_text_columns`` as a temporary view. Spark prunes columns a query does not use."""
    parse_text_columns(lines, header, keep).createOrReplaceTempView(view)


def select_from_view(spark: SparkSession, view: str, names: Sequence[str]) -> DataFrame:
    """Select columns from a view. Names must match exactly and may contain any character."""
    available_columns = set(spark.table(quoted(view)).columns)
    missing_columns = [name for name in names if name not in available_columns]
    if missing_columns:
        raise HeaderError(f"The view {view} has no attributes named {missing_columns}")
    return spark.sql(f"SELECT {', '.join(map(quoted, names))} FROM {quoted(view)}")


def count_field_values(
    lines: DataFrame,
    header: Header,
    attributes: Iterable[Attribute] | None = None,
    by_class: bool = False,
) -> DataFrame:
    """Count the values of ``attributes`` (default: all), returning ``pos``, ``text``, ``number``, label and ``n_rows``.

    Counts are pre-aggregated per batch, so a constant column produces one row per batch; callers must sum
    the partial counts. ``text`` is null for missing values, and ``number`` is null for any value
    that is not a finite decimal. The label is null unless ``by_class`` is set and the class is 0 or 1.
    """
    slots = np.array(
        [
            attribute.slot
            for attribute in (header if attributes is None else attributes)
        ],
        np.int64,
    )
    class_slot = header[CLASS_ATTRIBUTE].slot if by_class else None
    n_labels = NO_LABEL + 1

    def count_batch_values(batch: ParsedBatch) -> list[pa.Array]:
        n_lines, n_fields = batch.codes.shape
        labels = batch.labels(class_slot) if by_class else np.full(n_lines, NO_LABEL)
        # Pack the text code, label and slot into one integer key so a single hash aggregation covers all fields.
        keys = batch.codes.take(slots, axis=1) * np.int64(n_labels * n_fields)
        keys += slots
        keys += labels[:, None] * n_fields
        distinct_keys, n_rows = pc.value_counts(keys.ravel()).flatten()
        code, label_and_slot = np.divmod(distinct_keys.to_numpy(), n_labels * n_fields)
        label, slot = np.divmod(label_and_slot, n_fields)
        numbers = pa.array(batch.numbers()[code], from_pandas=True)
        return [
            pa.array(slot + 1),
            batch.texts.take(code),
            numbers,
            pa.array(label, mask=label == NO_LABEL),
            n_rows,
        ]

    schema = f"pos int, text string, number double, {LABEL} int, n_rows bigint"
    return map_cells(lines.select("line"), len(header), count_batch_values, schema)


def fit_nominal_index(lines: DataFrame, header: Header) -> CategoryIndex:
    """Index all nominal attributes except the class in one pass, keyed by each attribute's ``pos`` as a string."""
    non_null_counts = count_field_values(lines, header, header.features.nominal).where(
        "text IS NOT NULL"
    )
    by_category = non_null_counts.groupBy(
        expr("string(pos) AS attribute"), expr("text AS category")
    )
    return CategoryIndex.from_counts(by_category.agg(expr("sum(n_rows) AS n_rows")))


def wide_vectors(
    lines: DataFrame, header: Header, index: CategoryIndex, keep: Sequence[str]
) -> DataFrame:
    """Return ``keep``, ``FEATURES`` (all attributes except the class) and the label for each complete line.

    A line is complete if it is accepted, its class is 0 or 1, every numeric field is a number, and
    every nominal value is present in ``index``.
    """
    attributes = header.features
    class_slot = header[CLASS_ATTRIBUTE].slot
    slots = [attribute.slot for attribute in attributes]
    rows = lines.select(*keep, "line")
    cardinalities = {}
    inline_categories = {}
    joined_columns = {}
    for feature_idx, attribute in enumerate(attributes):
        if attribute.nominal:
            name = str(attribute.pos)
            cardinalities[feature_idx] = index.size(name)
            if (categories := index.listed(name)) is not None:
                inline_categories[feature_idx] = categories
            else:
                joined_columns[feature_idx] = f"_number_{feature_idx}"
                rows = index.attach(
                    rows,
                    name,
                    trim(field_at("line", attribute.pos, len(header))),
                    joined_columns[feature_idx],
                )

    def assemble_vectors(batch: ParsedBatch) -> list[pa.Array]:
        feature_matrix = batch.numbers()[batch.codes.take(slots, axis=1)]
        labels = batch.labels(class_slot)
        for feature_idx, categories in inline_categories.items():
            feature_matrix[:, feature_idx] = batch.places(
                slots[feature_idx], categories
            )
        for feature_idx, column in joined_columns.items():
            feature_matrix[:, feature_idx] = batch.rows[column].to_numpy(
                zero_copy_only=False
            )
        is_complete = (labels != NO_LABEL) & ~np.isnan(feature_matrix).any(axis=1)
        features = pa.ListArray.from_arrays(
            np.arange(is_complete.sum() + 1) * len(slots),
            feature_matrix[is_complete].ravel(),
        )
        return [
            *(batch.rows[column].filter(is_complete) for column in keep),
            features,
            pa.array(labels[is_complete]),
        ]

    schema = StructType(
        [
            *lines.select(*keep).schema,
            *StructType.fromDDL(f"{FEATURES} array<double>, {LABEL} int"),
        ]
    )
    layout = FeatureLayout(
        tuple(attribute.name or "" for attribute in attributes), cardinalities
    )
    return map_cells(rows, len(header), assemble_vectors, schema).select(
        *keep, layout.describe(col(FEATURES)), LABEL
    )
