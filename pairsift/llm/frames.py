"""DataFrame helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, pmod, struct, xxhash64

from pairsift.functions.columns import with_pushdown_barrier
from pairsift.runtime import new_scratch_path

MAX_BROADCAST_ROWS = 500_000
MAX_UNSALTED_ROWS = 1_000_000
N_SALTS = 4096
AQE_COALESCE_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)


def coalesce_small_partitions(df: DataFrame) -> DataFrame:
    """Avoid writing a narrow table as hundreds of small files.

    AQE partition coalescing normally handles this. If it is disabled, repartition to one partition per core.
    """
    spark = df.sparkSession
    coalescing_enabled = all(
        spark.conf.get(setting).lower() == "true" for setting in AQE_COALESCE_SETTINGS
    )
    return (
        df
        if coalescing_enabled
        else df.repartition(spark.sparkContext.defaultParallelism)
    )


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialise ``df`` as Parquet in shared scratch storage, so it survives executor loss and Spark knows its size."""
    spark = df.sparkSession
    path = new_scratch_path(spark, purpose)
    coalesce_small_partitions(df).write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is small. Expects a materialised table of a few fixed-width columns."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def salted_lookup(
    rows: DataFrame, table: DataFrame, key: str, salt_by: str, how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``table``, which has few rows per ``key``, using a salt to spread skewed keys across tasks.

    Each row of ``table`` is replicated only for the salts that occur with its key, so rare keys cost nothing extra.
    """
    salt_col = unique_column_name(rows, "salt")
    salted = rows.withColumn(salt_col, pmod(xxhash64(salt_by), lit(N_SALTS)))
    replicated = salted.select(key, salt_col).distinct().join(table, key)
    return salted.join(replicated, [key, salt_col], how).drop(salt_col)


def broadcast_or_salted(
    rows: DataFrame, table: DataFrame, key: str, salt_by: str, how: str = "left"
) -> DataFrame:
    """Broadcast-join a materialised table of a few fixed-width columns if it is small, else use ``salted_lookup``."""
    if table.count() <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(table), key, how)
    return salted_lookup(rows, table, key, salt_by, how)


def salted_if_many(
    rows: DataFrame, table: DataFrame, key: str, salt_by: str, how: str = "left"
) -> DataFrame:
    """Count the materialised, narrow ``rows`` and use a plain join if they fit in one task, else ``salted_lookup``."""
    if rows.count() <= MAX_UNSALTED_ROWS:
        return rows.join(table, key, how)
    return salted_lookup(rows, table, key, salt_by, how)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate ``struct_col`` once per row and add its fields as columns, overwriting any with the same names."""
    name = unique_column_name(df, "result")
    df = df.withColumn(name, with_pushdown_barrier(struct_col))
    return df.withColumns(
        {field: col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def filter_by_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, that satisfy ``condition`` on the columns added by ``operator``.

    Only ``doc_id`` and ``text`` are exposed to the operator, so its output cannot overwrite an input column.
    """
    packed = docs.select(struct("*").alias("original"), "doc_id", "text")
    return operator(packed).filter(condition).select("original.*")


def to_utf8_bytes(text_col: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(text_col).cast("string").cast("binary"), lit(b""))
