"""Ingest externally produced curated CSV files, accounting for every input line."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, posexplode, when

from pairsift.functions.fields import SEPARATOR, as_decimal, as_text
from pairsift.operators.copies import (
    COPIES,
    deduplicate_with_counts,
    expand_with_content_key,
)
from pairsift.operators.lines import (
    ACCEPTED,
    FIELDS,
    split_accepted_lines,
    is_trainable,
    parse_curated,
)
from pairsift.sources.files import prepare_output_paths, require_disjoint_paths
from pairsift.sources.header import Header
from pairsift.sources.store import write_scratch_table, write_partitioned, write_table
from pairsift.sources.text_files import (
    IS_FIRST,
    select_file_lines_with_first_flag,
    read_text,
)
from pairsift.spec import CONTACT_FEATURES, FeatureSpec

log = logging.getLogger(__name__)


@dataclass(frozen=True, eq=False)
class CuratedImport:
    """Tables written by an import: typed ``rows``, ``rejected`` lines and mismatched header lines (``odd_headers``)."""

    rows: DataFrame
    rejected: DataFrame
    odd_headers: DataFrame


@dataclass(frozen=True, eq=False)
class TrainableRows:
    """Typed ``rows`` whose columns form a composite key, and the number of unusable data lines."""

    rows: DataFrame
    unusable_lines: int


@dataclass(frozen=True)
class InferredColumnType:
    """The type inferred from a curated column's values. ``n_categories`` is None for numeric columns."""

    attr_name: str
    n_filled: int = 0
    n_categories: int | None = None

    @property
    def kind(self) -> str:
        return "number" if self.n_categories is None else "category"


def infer_column_types(
    spark: SparkSession,
    input_path: str,
    names: Sequence[str],
    line_end: str | None = None,
) -> list[InferredColumnType]:
    """Infer feature column types with a full scan. A column is numeric if all non-null values are finite decimals."""
    header = FeatureSpec(tuple(names)).file_header
    lines = (
        read_text(spark, input_path, line_end)
        .toDF("line")
        .filter(col("line") != SEPARATOR.join(header))
    )
    fields = split_accepted_lines(lines, Header.of_names(header)).select(
        posexplode(FIELDS).alias("slot", "field")
    )
    value_counts = (
        fields.groupBy("slot", as_text(col("field")).alias("text"))
        .count()
        .filter("text IS NOT NULL")
    )
    n_categories = when(bool_or(as_decimal(col("text")).isNull()), count("*"))
    stats_by_slot = {
        slot: counts
        for slot, *counts in value_counts.groupBy("slot")
        .agg(F.sum("count"), n_categories)
        .collect()
    }
    return [
        InferredColumnType(name, *stats_by_slot.get(slot, ()))
        for slot, name in enumerate(names)
    ]


def _clear_source_columns(lines: DataFrame, condition: str) -> DataFrame:
    """Set ``file_name`` and ``line`` to null where ``condition`` is true; only quarantined lines need them."""
    return lines.withColumns(
        {name: expr(f"if({condition}, NULL, {name})") for name in ("file_name", "line")}
    )


def import_curated_files(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    spec: FeatureSpec = CONTACT_FEATURES,
    overwrite: bool = False,
    line_end: str | None = None,
) -> CuratedImport:
    """Convert CSV files to the Parquet partitions ``kind=row``, ``rejected`` and ``odd_header`` in one pass.

    The first line of each file is treated as a header, as is any later line that starts like one (e.g. in concatenated
    files). A file with an unexpected header is reported, but its columns are still read by position.
    """
    lines = parse_curated(
        select_file_lines_with_first_flag(read_text(spark, input_path, line_end)), spec
    )
    line = col("line")
    kind = (
        when(col(IS_FIRST) & (line != SEPARATOR.join(spec.file_header)), "odd_header")
        .when(col(IS_FIRST) | line.startswith(spec.attributes[0] + SEPARATOR), "header")
        .when(col(ACCEPTED), "row")
        .otherwise("rejected")
    )
    classified_lines = _clear_source_columns(
        lines.withColumn("kind", kind).filter("kind != 'header'"), "kind = 'row'"
    )
    require_disjoint_paths(spark, [input_path], [output_path])
    prepare_output_paths(spark, output_path, overwrite=overwrite)
    stored = write_partitioned(
        classified_lines.select("kind", "file_name", "line", *spec.schema.names),
        output_path,
        "kind",
    )

    imported = CuratedImport(
        rows=stored.filter("kind = 'row'").select(*spec.schema.names),
        rejected=stored.filter("kind = 'rejected'").select("file_name", "line"),
        odd_headers=stored.filter("kind = 'odd_header'").select("file_name", "line"),
    )
    if n_files := imported.odd_headers.count():
        log.warning(
            "%d files do not start with the expected header; see %s/kind=odd_header",
            n_files,
            output_path,
        )
    return imported


def read_trainable_rows(
    spark: SparkSession,
    input_path: str,
    quarantine_path: str,
    spec: FeatureSpec = CONTACT_FEATURES,
    line_end: str | None = None,
) -> TrainableRows:
    """Read the rows that are valid for training from CSV files with headers, in one pass.

    Other data lines are quarantined at ``quarantine_path``, deduplicated per file with their count in ``COPIES``.
    """
    data_lines = parse_curated(
        select_file_lines_with_first_flag(
            read_text(spark, input_path, line_end)
        ).filter(~col(IS_FIRST)),
        spec,
    )
    flagged = _clear_source_columns(
        data_lines.withColumn("usable", is_trainable(spec)), "usable"
    )
    deduplicated = write_scratch_table(
        deduplicate_with_counts(
            flagged.select("usable", "file_name", "line", *spec.schema.names)
        ),
        "lines",
    )

    unusable = write_table(
        deduplicated.filter("NOT usable").select("file_name", "line", COPIES),
        quarantine_path,
    )
    rows = expand_with_content_key(
        deduplicated.filter("usable").select(*spec.schema.names, COPIES)
    )
    return TrainableRows(rows, unusable.agg(F.sum(COPIES)).first()[0] or 0)
