"""Helpers for reading text tables from a data directory and locating tokenizer vocabulary files."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from pairsift.sources.files import size_in_bytes
from pairsift.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# On-disk bytes per partition. Below the minimum, task overhead dominates; above the maximum, Spark splits files itself.
PARTITION_BYTES_RANGE = (1 << 20, 32 << 20)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table, repartitioning it if it is small and has too few files to use the available cores."""
    df = read_table(spark, data_dir, table_name)
    n_cores = spark.sparkContext.defaultParallelism
    n_files = len(df.inputFiles())
    if n_files >= n_cores:
        return df
    min_bytes, max_bytes = PARTITION_BYTES_RANGE
    table_bytes = size_in_bytes(spark, table_path(data_dir, table_name))
    n_partitions = min(n_cores, table_bytes // min_bytes)
    return (
        df.repartition(n_partitions)
        if n_files < n_partitions and table_bytes <= n_cores * max_bytes
        else df
    )


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of vocabulary file ``name`` in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return Path(tokenizer_dir, name)
