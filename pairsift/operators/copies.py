"""Deduplicate rows into distinct rows with counts, and expand them again.

A few low-cardinality features have far fewer combinations than a large table has rows, and one combination can
make up a third of it. Counts are aggregated before the shuffle, so such a row costs one record per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, xxhash64

from pairsift.runtime import checkpoint_reliably, choose_num_partitions

COPIES = "copies"
COPY_NO = "copy_no"

# A row's runs are generated in a single array, so their number is capped.
MAX_RUNS = 1 << 20
# A row with up to this many copies is expanded by the task that reads it.
MAX_COPIES_WITHOUT_SHUFFLE = 64

_FIRST_NO = "_first_copy_no"


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence counts in ``COPIES``."""
    return df.groupBy(*df.columns).agg(count("*").alias(COPIES))


def get_balanced_run_length(n_rows: int, n_partitions: int) -> int:
    """Return a run length short enough to distribute ``n_rows`` roughly evenly across the partitions."""
    return n_rows // (64 * n_partitions) + 1


def repartition_into_runs(
    counts_df: DataFrame,
    run_length: int,
    n_partitions: int,
    order: Sequence[Column] = (),
) -> DataFrame:
    """Split each row's copies into runs of about ``run_length``, one row per run, then repartition and checkpoint.

    A run's partition and position within it depend only on its content. They are the same for every input
    layout and task attempt, which a seeded fit needs to be reproducible. Within a partition,
    runs are sorted by ``order``, then pseudo-randomly by hash.
    """
    length_sql = f"greatest({run_length}L, {COPIES} DIV {MAX_RUNS} + 1)"
    run_starts_df = counts_df.withColumn(
        _FIRST_NO, expr(f"explode(sequence(1L, {COPIES}, {length_sql}))")
    )
    runs_df = run_starts_df.withColumn(
        COPIES, expr(f"least({length_sql}, {COPIES} - {_FIRST_NO} + 1)")
    )
    hashed_df = runs_df.withColumn("_place", xxhash64(*runs_df.columns))
    return checkpoint_reliably(
        hashed_df.repartition(n_partitions, "_place")
        .sortWithinPartitions(*order, "_place")
        .drop("_place")
    )


def explode_runs(runs_df: DataFrame) -> DataFrame:
    """Explode the output of ``repartition_into_runs``, numbering each row's copies from 1 in ``COPY_NO``."""
    copy_numbers = expr(f"explode(sequence({_FIRST_NO}, {_FIRST_NO} + {COPIES} - 1))")
    return runs_df.withColumn(COPY_NO, copy_numbers).drop(_FIRST_NO, COPIES)


def expand_with_content_key(counts_df: DataFrame) -> DataFrame:
    """Expand the materialized ``counts_df``, adding ``COPY_NO`` so that all columns together form a unique key.

    Intended for rows without an id. The key depends only on the data, not on files or
    partitions, and existing rows keep their keys when more arrive.
    """
    rare_df = counts_df.filter(col(COPIES) <= MAX_COPIES_WITHOUT_SHUFFLE).withColumn(
        _FIRST_NO, expr("1L")
    )
    frequent_df = counts_df.filter(col(COPIES) > MAX_COPIES_WITHOUT_SHUFFLE)
    [n_rows] = frequent_df.agg(F.sum(COPIES)).first()
    if n_rows is None:
        return explode_runs(rare_df)
    n_partitions = choose_num_partitions(
        counts_df.sparkSession, n_rows, at_least=100_000, at_most=16_000_000
    )
    return explode_runs(
        rare_df.unionByName(
            repartition_into_runs(
                frequent_df, get_balanced_run_length(n_rows, n_partitions), n_partitions
            )
        )
    )
