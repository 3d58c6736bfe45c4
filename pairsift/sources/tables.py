"""Schemas and readers for the Parquet tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairsift.sources.header import Header

_FEATURES = (
    "predcn_central_2 int, predss_r1_4 string, pssm_r1_3_t int, "
    "aa_freq_central_m double, pssm_r2_m1_l int, pssm_r1_m2_r int"
)

# Timestamps are UTC and stored as timestamp_ntz, so results do not depend on the session time zone.
SCHEMAS = {
    "header_lines": "line_no bigint, line string",
    "raw_lines": (
        "line_id bigint, protein_id bigint, file_name string, line_no bigint, written_at timestamp_ntz, line string"
    ),
    "curated_lines": "line_id bigint, file_name string, line_no bigint, line string",
    "residue_pairs": f"pair_id bigint, protein_id bigint, {_FEATURES}, label int",
    "candidate_pairs": f"pair_id bigint, protein_id bigint, computed_at timestamp_ntz, {_FEATURES}",
    "scored_pairs": (
        "pair_id bigint, model_name string, protein_id bigint, scored_at timestamp_ntz, "
        "raw_score double, probability double, prediction double, label int"
    ),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``<folder>/<name>.parquet``, which may be a single file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_header(spark: SparkSession, folder: str) -> Header:
    """Read the header that defines the fields of the folder's raw lines."""
    return Header.from_lines(read_table(spark, folder, "header_lines"))
