"""Jobs that validate and store the wide raw data with all its attributes."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from pairsift.functions.columns import quoted
from pairsift.functions.fields import count_fields
from pairsift.operators import profile, wide
from pairsift.operators.features import FeatureLayout
from pairsift.operators.information import select_mrmr_attributes
from pairsift.operators.lines import find_invalid_lines
from pairsift.runtime import create_report_df, ensure_min_partitions
from pairsift.sources.files import prepare_output_paths, write_json
from pairsift.sources.header import MAX_ATTRIBUTES, Header
from pairsift.sources.store import read_partitioned, write_partitioned, write_table

log = logging.getLogger(__name__)

_KIND = "_kind"


@dataclass(frozen=True, eq=False)
class InvalidLines:
    """The quarantined ``lines`` with their text and rejection reason, and their stored ``counts`` by file and reason."""

    lines: DataFrame
    counts: DataFrame


@dataclass(frozen=True, eq=False)
class WideTable:
    """The stored ``table`` with one column per attribute, and the ``rejected`` lines with their ``n_fields``."""

    table: DataFrame
    rejected: DataFrame


@dataclass(frozen=True, eq=False)
class WideVectors:
    """The stored labelled feature ``vectors``, and the number of input lines that were skipped."""

    vectors: DataFrame
    lines_left_out: int


def quarantine_invalid_lines(
    lines: DataFrame, header: Header, folder: str
) -> InvalidLines:
    """Quarantine the lines that do not match the header or have no valid class."""
    invalid_lines = write_table(
        find_invalid_lines(lines, header), f"{folder}/quarantine"
    )
    counts = invalid_lines.groupBy("file_name", "reason").agg(
        F.count("*").alias("n_lines")
    )
    return InvalidLines(invalid_lines, write_table(counts, f"{folder}/counts"))


def store_inferred_schema(lines: DataFrame, header: Header, path: str) -> DataFrame:
    """Infer the schema with a full scan and store it so that later reads can skip schema inference."""
    return write_table(
        profile.infer_types(ensure_min_partitions(lines), header).coalesce(1), path
    )


def load_inferred_schema(spark: SparkSession, path: str) -> StructType:
    columns = spark.read.parquet(path).orderBy("pos").take(MAX_ATTRIBUTES)
    return StructType.fromDDL(
        ", ".join(
            f"{quoted(column.attr_name)} {column.inferred_type}" for column in columns
        )
    )


def store_wide_table(lines: DataFrame, header: Header, folder: str) -> WideTable:
    """Write accepted lines as typed rows and quarantine the rest, in one pass, as two partitions of ``folder``."""
    typed_df = wide.parse_typed_columns(ensure_min_partitions(lines), header)
    kind = when(col(wide.REJECTED_LINE).isNull(), "table").otherwise("rejected")
    write_partitioned(typed_df.withColumn(_KIND, kind), folder, _KIND)
    return read_wide_table(lines.sparkSession, folder)


def read_wide_table(spark: SparkSession, folder: str) -> WideTable:
    stored = read_partitioned(spark, folder)
    rejected = stored.filter(col(_KIND) == "rejected").select(f"{wide.REJECTED_LINE}.*")
    table = stored.filter(col(_KIND) == "table").drop(_KIND, wide.REJECTED_LINE)
    return WideTable(table, rejected.withColumn("n_fields", count_fields("line")))


def store_wide_vectors(
    lines: DataFrame, header: Header, folder: str, key_columns: Sequence[str]
) -> WideVectors:
    """Store a vector of all features per complete line, plus the attribute names, the category index and a report."""
    index = wide.fit_nominal_index(ensure_min_partitions(lines), header)
    index.save(f"{folder}/category_index")
    vectors = write_table(
        wide.wide_vectors(ensure_min_partitions(lines), header, index, key_columns),
        f"{folder}/vectors",
    )
    write_json(
        lines.sparkSession, f"{folder}/attributes.json", FeatureLayout.of(vectors).names
    )
    result = WideVectors(vectors, lines.count() - vectors.count())
    write_json(
        lines.sparkSession,
        f"{folder}/report.json",
        {"lines_left_out": result.lines_left_out},
    )
    log.info(
        "Stored the labelled set in %s; %d lines were left out",
        folder,
        result.lines_left_out,
    )
    return result


def store_selected_attributes(
    lines: DataFrame, header: Header, path: str, count: int
) -> DataFrame:
    """Select ``count`` attributes using mRMR and store their names as a JSON list for the curation job."""
    prepare_output_paths(lines.sparkSession, path)
    selected_features = select_mrmr_attributes(
        ensure_min_partitions(lines), header, count
    )
    write_json(
        lines.sparkSession,
        path,
        [feature.attribute.name for feature in selected_features],
    )
    rows = (
        {
            "pick_no": rank,
            "pos": feature.attribute.pos,
            "attr_name": feature.attribute.name,
        }
        | asdict(feature)
        for rank, feature in enumerate(selected_features, start=1)
    )
    schema = (
        "pick_no int, pos int, attr_name string, relevance double, redundancy double"
    )
    return create_report_df(lines.sparkSession, rows, schema)
