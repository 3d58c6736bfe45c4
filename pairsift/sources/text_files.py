"""Readers and writers for text and CSV files.

External data is read line by line and split afterwards. Spark's CSV reader drops blank lines and pads or
truncates lines with the wrong field count, whereas the jobs must account for every input line.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

IS_FIRST = "is_first"

# Quoted files may contain line breaks and are not splittable across tasks, so cap their size.
MAX_ROWS_PER_CSV_FILE = 4_000_000

_BASE_CSV_OPTIONS = {
    "header": "true",
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Curated files are unquoted like the raw files, so values must not contain commas or line breaks.
UNQUOTED = {**_BASE_CSV_OPTIONS, "quote": "", "escape": "", "escapeQuotes": "false"}
# RFC 4180 quoting, which supports arbitrary text.
QUOTED = {**_BASE_CSV_OPTIONS, "quote": '"', "escape": '"', "multiLine": "true"}


def _file_and_line() -> list[Column]:
    return [col("_metadata.file_path").alias("file_name"), col("value").alias("line")]


def select_file_lines(text_df: DataFrame) -> DataFrame:
    """Select ``file_name`` and ``line`` from a batch or streaming text source."""
    return text_df.select(*_file_and_line())


def select_file_lines_with_first_flag(text_df: DataFrame) -> DataFrame:
    """Return the ``select_file_lines`` columns plus ``IS_FIRST``, which flags the first line of each file.

    A text source has no line numbers, and adding them with a window would need a full shuffle. Tasks read
    their blocks in order, so a first line is detected where the file name changes and the block offset is 0.
    """

    def flag_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_files = set()
        for batch in batches:
            runs = pc.run_end_encode(
                pc.if_else(batch["in_first_block"], batch["file_name"], None)
            )
            is_first = np.zeros(batch.num_rows, bool)
            for file_name, start in zip(
                runs.values.to_pylist(), [0, *runs.run_ends.to_pylist()]
            ):
                is_first[start] = file_name is not None and file_name not in seen_files
                seen_files.add(file_name)
            yield batch.select(["file_name", "line"]).append_column(
                IS_FIRST, pa.array(is_first)
            )

    lines_df = text_df.select(
        *_file_and_line(), expr("_metadata.file_block_start = 0 AS in_first_block")
    )
    return lines_df.mapInArrow(
        flag_first_lines, f"file_name string, line string, {IS_FIRST} boolean"
    )


def read_text(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """Read a text file, or a folder of them recursively. Large files are read in parallel.

    Lines are split on LF, CRLF or CR unless ``line_sep`` specifies a single separator.
    """
    return spark.read.text(path, lineSep=line_sep, recursiveFileLookup=True)


def write_csv_folder(df: DataFrame, path: str, dialect: Mapping[str, str]) -> None:
    """Write a new CSV folder with a header row in every file."""
    df.write.options(**dialect, maxRecordsPerFile=MAX_ROWS_PER_CSV_FILE).csv(path)


def read_csv_folder(
    spark: SparkSession, path: str, schema: StructType, dialect: Mapping[str, str]
) -> DataFrame:
    """Read the output of ``write_csv_folder``, failing on any value that does not match ``schema``."""
    return spark.read.options(**dialect, mode="FAILFAST").schema(schema).csv(path)
