"""Preprocessing job that converts wide headerless files to narrow CSV files with headers."""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when
from pyspark.sql.types import StructField, StructType

from pairsift.operators.lines import ACCEPTED, parse_features
from pairsift.runtime import cached
from pairsift.sources.files import prepare_output_paths, require_disjoint_paths
from pairsift.sources.header import Header
from pairsift.sources.text_files import (
    QUOTED,
    UNQUOTED,
    select_file_lines,
    read_csv_folder,
    read_text,
    write_csv_folder,
)
from pairsift.spec import CONTACT_FEATURES, LABEL, Features, FeatureSpec

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CurationReport:
    accepted_lines: int
    rejected_lines: int
    elapsed_seconds: float


def curate_files(
    spark: SparkSession,
    header_path: str,
    data_path: str,
    output_path: str,
    spec: Features = CONTACT_FEATURES,
    quarantine_path: str | None = None,
    overwrite: bool = False,
    line_end: str | None = None,
) -> CurationReport:
    """Write the ``spec`` attributes and the class for every line whose field count matches the header.

    ``spec`` may be just attribute names; the header determines which are nominal and stay as text. Valid values
    are copied verbatim and invalid ones are left empty. Lines with the wrong field count are quarantined intact in a
    Parquet table at ``quarantine_path`` (default: ``<output_path>.rejected``). The wide files are scanned once:
    the much smaller projection is cached for both writes.
    """
    start_time = time.perf_counter()
    quarantine_path = quarantine_path or f"{output_path.rstrip('/')}.rejected"
    require_disjoint_paths(
        spark, [header_path, data_path], [output_path, quarantine_path]
    )
    header = Header.from_file(spark, header_path)
    header.require_unique_names()
    spec = header.spec_for(spec)
    parsed = parse_features(
        select_file_lines(read_text(spark, data_path, line_end)),
        header,
        spec,
        keep_text=True,
    )
    prepare_output_paths(spark, output_path, quarantine_path, overwrite=overwrite)

    is_accepted = col(ACCEPTED)
    quarantine_columns = {
        column: when(~is_accepted, col(column)) for column in ("file_name", "line")
    }
    with cached(parsed.withColumns(quarantine_columns)) as projected:
        counts = projected.agg(count_if(is_accepted), count_if(~is_accepted)).first()
        # Avoid small files by reducing the partition count in proportion to the fields dropped.
        n_files = (
            projected.rdd.getNumPartitions() * len(spec.file_header) // len(header)
        )
        coalesced = projected.coalesce(
            max(n_files, spark.sparkContext.defaultParallelism)
        )
        coalesced.filter(~is_accepted).select(*quarantine_columns).write.parquet(
            quarantine_path
        )
        rows = coalesced.filter(is_accepted).select(*spec.columns, LABEL)
        write_csv_folder(rows.toDF(*spec.file_header), output_path, UNQUOTED)

    report = CurationReport(*counts, elapsed_seconds=time.perf_counter() - start_time)
    log.info("Curated %s into %s: %s", data_path, output_path, report)
    return report


def read_curated_output(
    spark: SparkSession, path: str, spec: FeatureSpec = CONTACT_FEATURES
) -> DataFrame:
    """Read the output of ``curate_files`` as typed rows."""
    return _read_csv_with_table_columns(spark, path, spec.schema, spec, UNQUOTED)


def export_csv(
    rows: DataFrame,
    path: str,
    spec: FeatureSpec = CONTACT_FEATURES,
    overwrite: bool = False,
) -> DataFrame:
    """Write typed rows to a CSV folder with attribute names as the header, then read them back.

    Values are quoted where needed and round-trip unchanged, except that empty strings become null.
    """
    prepare_output_paths(rows.sparkSession, path, overwrite=overwrite)
    write_csv_folder(
        rows.withColumnsRenamed(_get_csv_column_mapping(spec)), path, QUOTED
    )
    return _read_csv_with_table_columns(
        rows.sparkSession, path, rows.schema, spec, QUOTED
    )


def _get_csv_column_mapping(spec: FeatureSpec) -> dict[str, str]:
    return dict(zip(spec.schema.names, spec.file_header))


def _read_csv_with_table_columns(
    spark: SparkSession,
    path: str,
    schema: StructType,
    spec: FeatureSpec,
    dialect: dict[str, str],
) -> DataFrame:
    column_mapping = _get_csv_column_mapping(spec)
    file_schema = StructType(
        [
            StructField(column_mapping.get(field.name, field.name), field.dataType)
            for field in schema
        ]
    )
    return read_csv_folder(spark, path, file_schema, dialect).toDF(*schema.names)
