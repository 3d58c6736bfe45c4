"""Distributed running totals and row numbers that split large groups across tasks.

A window over ``PARTITION BY group`` sorts each group in a single task. With a low-cardinality key, such as two
classes or a dozen models, that task would process a large fraction of the table.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    spark_partition_id,
)

from pairsift.functions.columns import null_safe_join_condition
from pairsift.runtime import checkpoint_reliably

SLICE = "_slice"


def _assign_slice_ids(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    return df.repartitionByRange(*group_cols, *order).withColumn(
        SLICE, spark_partition_id()
    )


def range_partition(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Range-partition rows by group and ``order`` into similar-sized slices, identified by ``SLICE``.

    A large group spans many slices. A downstream window or aggregate over ``SLICE`` runs one task per slice,
    whereas hash partitioning would assign several slices to some tasks. Range boundaries are resampled on
    every execution, so a query plan must not reference the result more than once.
    """
    n_slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _assign_slice_ids(df, group_cols, order).repartitionById(n_slices, SLICE)


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group running total ``<name>`` and group total ``<name>_total`` for each measure.

    ``order`` must be unique within a group. Running totals are computed within each slice and then offset by
    the totals of the preceding slices.
    """
    partitioned = checkpoint_reliably(
        _assign_slice_ids(df.withColumns(dict(measures)), group_cols, order)
    )
    n_slices = max(partitioned.rdd.getNumPartitions(), 1)
    slice_window = Window.partitionBy(*group_cols, SLICE).orderBy(*order)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    local_totals = partitioned.repartitionById(n_slices, SLICE).withColumns(
        {name: F.sum(name).over(running_window) for name in measures}
        | {f"{name}_total": F.sum(name).over(full_window) for name in measures}
    )
    if n_slices == 1:
        return local_totals.drop(SLICE)

    # Safe to broadcast: each boundary splits at most one group, so there are fewer than two offset rows per partition.
    offsets = broadcast(
        _compute_slice_offsets(partitioned, group_cols, measures)
    ).alias("carry")
    joined = local_totals.alias("local").join(
        offsets,
        null_safe_join_condition("local", "carry", [*group_cols, SLICE]),
        "left",
    )
    return joined.select(
        *(f"local.{name}" for name in df.columns if name not in measures),
        *(
            expr(f"local.{name} + coalesce(carry.{name}_before, 0)").alias(name)
            for name in measures
        ),
        *(
            coalesce(f"carry.{name}_total", f"local.{name}_total").alias(
                f"{name}_total"
            )
            for name in measures
        ),
    )


def _compute_slice_offsets(
    partitioned: DataFrame, group_cols: Sequence[str], measure_cols: Iterable[str]
) -> DataFrame:
    """Return the sum over preceding slices and the group total for each slice of a multi-slice group."""
    slice_totals = partitioned.groupBy(*group_cols, SLICE).agg(
        *(F.sum(name).alias(name) for name in measure_cols)
    )
    group_window = Window.partitionBy(*group_cols).orderBy(SLICE)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = slice_totals.select(
        *group_cols,
        SLICE,
        count("*").over(full_window).alias("n_slices"),
        *(
            F.sum(name).over(preceding_window).alias(f"{name}_before")
            for name in measure_cols
        ),
        *(
            F.sum(name).over(full_window).alias(f"{name}_total")
            for name in measure_cols
        ),
    )
    return offsets.filter("n_slices > 1")


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group as the bigint column ``output_col``."""
    return with_running_totals(df, group_cols, order, {output_col: lit(1)}).drop(
        f"{output_col}_total"
    )


def compute_quantile_edges(
    counts: DataFrame, group_cols: Sequence[str], bins: int, with_ends: bool = False
) -> DataFrame:
    """Compute exact quantile bin edges from the ``n_rows`` counts per group and ``value``.

    Returns ``n_values`` and ``edge`` for each group and ``edge_no`` from 1 to ``bins - 1``. An edge is the smallest
    value with at least ``edge_no / bins`` of the values at or below it. If ``with_ends`` is set, the minimum is
    included as edge 0 and the maximum as edge ``bins``.
    """
    first_edge_expr = f"int((reached - n_rows) * {bins} DIV reached_total) + 1"
    edge_ranges = with_running_totals(
        counts, group_cols, [col("value")], {"reached": col("n_rows")}
    ).selectExpr(
        "*",
        f"if({with_ends} AND reached = n_rows, 0, {first_edge_expr}) AS first_no",
        f"least(int(reached * {bins} DIV reached_total), {bins if with_ends else bins - 1}) AS last_no",
    )
    edge_no_expr = "explode(sequence(first_no, last_no)) AS edge_no"
    return edge_ranges.filter("first_no <= last_no").selectExpr(
        *group_cols, edge_no_expr, "reached_total AS n_values", "value AS edge"
    )
