"""Test data and helpers. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pairsift.llm.tables import SCHEMAS

SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu tion ing ment é ñ".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two words",
    "two  WORDS\n",
    "it's they're I'LL we'd 12 345,678.9 x2",
    "naïve Ünïcödé ΟΔΟΣ İstanbul 漢字かな 🙂🙂 é ́",
    "no break em\u0085next\x1cfile\x00nul�",
    "<|endoftext|> a<|startoftext|>b",
    "line\nline\n\nline\r\n \nline",
    "a b c a b c a b c # * $ % & | < >",
    "x" * 3000,
]


def prose(seed: int, n_words: int) -> str:
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(
        word + rng.choices(["", ",", ".", ".\n"], [20, 2, 2, 1])[0] for word in words
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in ``text`` with new ones."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def junk(seed: int, n_words: int) -> str:
    """Generate one of three kinds of low-quality text, selected by ``seed``."""
    words = prose(seed, n_words).split()
    return [
        " ".join(f"{word}###" for word in words),
        "!! ".join(words).upper(),
        " | ".join(words),
    ][seed % 3]


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def frame(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return frame(spark, enumerate(texts))


def write_tables(folder: Path, **rows: Iterable[Sequence]) -> str:
    """Write all tables to ``folder`` and return its path. Omitted tables are empty and omitted columns are null."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def stored_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def by_id(df: DataFrame, column: str) -> list:
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.doc_id)]


def assert_matches_sql(actual_df: DataFrame, sql: str, folder: str) -> None:
    """Assert that ``actual_df`` matches the DuckDB result of ``sql`` on the query's columns, ignoring row order."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        expected = conn.sql(sql)
        assert Counter(
            map(tuple, actual_df.select(expected.columns).collect())
        ) == Counter(expected.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
