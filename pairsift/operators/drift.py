"""Measure feature drift between new data and a baseline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    log,
    try_divide,
    zeroifnull,
)

from pairsift.functions.columns import (
    double,
    finite,
    quoted,
    null_safe_join_condition,
    sum_of,
)
from pairsift.functions.metrics import count_where
from pairsift.operators.category_index import CategoryIndex
from pairsift.operators.ordering import compute_quantile_edges
from pairsift.sources.store import write_scratch_table
from pairsift.spec import FeatureSpec

# Shares are clipped to this minimum so that a bin that is empty on one side has a finite PSI term.
MIN_SHARE = 0.0001

_MISSING, _UNSEEN = -1, -2


def compute_feature_drift(
    baseline_df: DataFrame,
    current_df: DataFrame,
    group_col: str,
    spec: FeatureSpec,
    n_bins: int = 10,
) -> DataFrame:
    """Compute ``n_rows``, ``n_missing``, ``n_unseen`` and ``psi`` for each group and feature of ``current_df``.

    ``psi`` is the population stability index over the baseline's ``n_bins`` quantile bins or its categories,
    plus one bin each for missing values and unseen categories. A number outside the baseline's range also counts
    as unseen. Null is treated as a regular group, and an empty baseline produces no rows.
    """
    index = CategoryIndex.fit(baseline_df, spec.categorical_columns)
    edges = _compute_bin_edges(baseline_df, spec.numeric_columns, n_bins)

    def count_by_bin(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        bin_structs = []
        for slot, column in enumerate(spec.columns):
            if column in spec.categorical_columns:
                df = index.attach(df, column, col(quoted(column)), f"_number_{slot}")
                bin_sql = f"nvl2({quoted(column)}, coalesce(_number_{slot}, {_UNSEEN}), {_MISSING})"
                unseen_sql = f"{bin_sql} = {_UNSEEN}"
            else:
                bin_sql, unseen_sql = _build_numeric_bin_sql(
                    column, edges.get(column, [])
                )
            bin_structs.append(
                f"('{column}' AS feature_name, {bin_sql} AS cell, {unseen_sql} AS unseen)"
            )
        binned_df = df.selectExpr(
            *group_cols, f"inline(array({', '.join(bin_structs)}))"
        )
        by_bin = binned_df.groupBy(*group_cols, "feature_name", "cell")
        return write_scratch_table(
            by_bin.agg(F.count("*").alias("n"), count_where("unseen", "n_unseen")),
            "cells",
        )

    expected_df = count_by_bin(baseline_df, [])
    observed_df = count_by_bin(current_df, [group_col])
    keys = [group_col, "feature_name"]
    [n_baseline] = (
        expected_df.filter(col("feature_name") == spec.columns[0])
        .agg(zeroifnull(F.sum("n")))
        .first()
    )
    shares_df = expected_df.select(
        "feature_name", "cell", _clipped_share(col("n"), lit(n_baseline)).alias("q")
    )
    totals_df = observed_df.groupBy(*keys).agg(F.sum("n").alias("n_rows"))

    # Start from the PSI of an empty group, then correct it for each bin in which the group has rows.
    empty_psi_df = shares_df.groupBy("feature_name").agg(
        F.sum(_psi_term(lit(MIN_SHARE), col("q"))).alias("psi_if_empty")
    )
    q = coalesce("q", lit(MIN_SHARE))
    correction = _psi_term(_clipped_share(col("n"), col("n_rows")), q) - _psi_term(
        lit(MIN_SHARE), q
    )
    return (
        observed_df.alias("cells")
        .join(
            totals_df.alias("totals"), null_safe_join_condition("cells", "totals", keys)
        )
        .select("cells.*", "n_rows")
        .join(shares_df, ["feature_name", "cell"], "left")
        .join(broadcast(empty_psi_df), "feature_name")
        .groupBy(*keys, "n_rows")
        .agg(
            count_where(f"cell = {_MISSING}", "n_missing", "n"),
            F.sum("n_unseen").alias("n_unseen"),
            greatest(F.max("psi_if_empty") + F.sum(correction), lit(0.0)).alias("psi"),
        )
    )


def _compute_bin_edges(
    baseline_df: DataFrame, columns: Sequence[str], n_bins: int
) -> dict[str, list[float]]:
    """Return the minimum, inner bin edges and maximum of each column's finite values, omitting columns with none."""
    if not columns:
        return {}
    numeric_df = baseline_df.select(
        *(col(quoted(column)).cast("double") for column in columns)
    )
    values_df = numeric_df.unpivot([], list(columns), "feature_name", "value").filter(
        finite("value")
    )
    counts_df = values_df.groupBy("feature_name", "value").agg(
        F.count("*").alias("n_rows")
    )
    edges: dict[str, list[float]] = {}
    for row in sorted(
        compute_quantile_edges(
            counts_df, ["feature_name"], n_bins, with_ends=True
        ).collect()
    ):
        edges.setdefault(row.feature_name, []).append(row.edge)
    return edges


def _build_numeric_bin_sql(column: str, edges: Sequence[float]) -> tuple[str, str]:
    """Return SQL expressions for a numeric value's bin and for whether it is outside the baseline's range."""
    if not edges:
        return f"if({finite(column)}, 0, {_MISSING})", finite(column)
    value, (low, *inner_edges, high) = quoted(column), map(double, edges)
    bin_sql = sum_of(["0", *(f"int({value} > {edge})" for edge in inner_edges)])
    return (
        f"if({finite(column)}, {bin_sql}, {_MISSING})",
        f"{finite(column)} AND {value} NOT BETWEEN {low} AND {high}",
    )


def _clipped_share(count: Column, total: Column) -> Column:
    return greatest(try_divide(count, total), lit(MIN_SHARE))


def _psi_term(p: Column, q: Column) -> Column:
    return (p - q) * log(p / q)
