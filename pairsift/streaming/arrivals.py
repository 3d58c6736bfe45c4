"""File stream sources for landing folders and stored tables, plus basic stream preprocessing."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from pairsift.runtime import choose_num_partitions, new_scratch_path
from pairsift.sources.files import size_in_bytes
from pairsift.sources.tables import read_table, table_path

MAX_FILES_PER_BATCH = 4096


def _build_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Build a reader with a high ``maxFileAge``; by default Spark skips files a week older than the newest."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream existing and new Parquet files from a folder."""
    return _build_stream_reader(spark, files_per_batch).schema(schema).parquet(path)


def read_text_stream(
    spark: SparkSession, path: str, files_per_batch: int = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Stream existing and new text files from a folder and its subfolders."""
    return _build_stream_reader(spark, files_per_batch).text(
        path, recursiveFileLookup=True
    )


def replay_table(
    spark: SparkSession, folder: str, name: str, n_batches: int = 3
) -> DataFrame:
    """Replay a stored table as a stream of about ``n_batches`` micro-batches, or more if it is very large.

    A table with enough files is streamed in place. Otherwise it is first split into more files in a scratch folder.
    """
    df = read_table(spark, folder, name)
    path = table_path(folder, name)
    n_files = len(df.inputFiles())
    if n_files < max(n_batches, 2):
        path = new_scratch_path(spark, f"{name}-replay")
        batch_rows = math.ceil(df.count() / n_batches)
        batch_bytes = size_in_bytes(spark, table_path(folder, name)) // n_batches
        files_per_batch = choose_num_partitions(
            spark, batch_bytes, at_least=1 << 19, at_most=1 << 27
        )
        df.write.option(
            "maxRecordsPerFile", math.ceil(batch_rows / files_per_batch)
        ).parquet(path)
        n_files = len(spark.read.schema(df.schema).parquet(path).inputFiles())
    return read_parquet_stream(
        spark, path, df.schema, min(math.ceil(n_files / n_batches), MAX_FILES_PER_BATCH)
    )


def without_headers(lines: DataFrame) -> DataFrame:
    """Filter out the header row (``line_no`` 1) of each file."""
    return lines.filter("line_no != 1")


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream in update mode, emitting each distinct row in the batch where it first appears.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task; an aggregation combines them map-side.
    Duplicates can arrive arbitrarily late, so state is retained indefinitely.
    """
    timestamped_df = stream_df.withColumn("_batch_time", current_timestamp())
    agg_df = timestamped_df.groupBy(*stream_df.columns).agg(
        expr("min(_batch_time) = max(_batch_time) AS _is_new")
    )
    return agg_df.filter("_is_new").drop("_is_new")
