"""Evaluate predictions against labels per group, using only aggregations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, struct

from pairsift.functions import metrics
from pairsift.functions.columns import finite
from pairsift.operators import roc
from pairsift.operators.balance import IS_LABELLED, count_classes
from pairsift.spec import LABEL, PREDICTION, PROBABILITY


def filter_evaluable_rows(scored_df: DataFrame, *numeric_cols: str) -> DataFrame:
    """Keep rows whose label is 0 or 1 and whose ``numeric_cols`` are all finite."""
    return scored_df.filter(" AND ".join([IS_LABELLED, *map(finite, numeric_cols)]))


def round_predictions_and_labels(scored_df: DataFrame) -> DataFrame:
    """Convert the prediction and label to whole-number floats, preserving nulls, NaN and non-binary classes."""
    expressions = {PREDICTION: metrics.PREDICTED_CLASS, LABEL: LABEL}
    return scored_df.withColumns(
        {name: F.expr(f"float({expr})") for name, expr in expressions.items()}
    )


def compute_confusion_matrix(
    scored_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return ``n_rows`` per group, label and predicted class. Values other than 0 and 1 count as separate classes."""
    valid_df = scored_df.filter(f"{LABEL} IS NOT NULL AND {finite(PREDICTION)}")
    grouped = valid_df.withColumn(PREDICTION, F.expr(metrics.PREDICTED_CLASS)).groupBy(
        *group_cols, LABEL, PREDICTION
    )
    return grouped.agg(F.expr("count(*) AS n_rows"))


def compute_classification_metrics(
    scored_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the confusion counts, ``n_rows``, ``accuracy_pct``, ``f1`` and ``recall`` per group."""
    return _with_ratios(scored_df.groupBy(*group_cols).agg(*metrics.outcome_counts()))


def compute_metrics_with_auc(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    weight_col: str | None = None,
    max_scores: int | None = None,
) -> DataFrame:
    """Compute the classification metrics and the exact ``auc`` of ``score_col`` in a single pass over the rows.

    If ``weight_col`` is given, each row counts that many times. For ``max_scores`` see ``roc.compute_auc_from_counts``.
    """
    counts_df = roc.count_by_score(
        scored_df, group_cols, score_col, metrics.outcome_counts(weight_col), weight_col
    )
    return _with_ratios(
        roc.compute_auc_from_counts(counts_df, group_cols, max_scores).drop(
            "negatives", "positives"
        )
    )


def _with_ratios(counts_df: DataFrame) -> DataFrame:
    return counts_df.selectExpr(
        "* EXCEPT (correct)",
        metrics.N_ROWS,
        metrics.ACCURACY_PCT,
        metrics.F1,
        metrics.RECALL,
    )


def get_max_per_key(df: DataFrame, keys: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Return the lexicographic maximum of the ``by`` columns for each key."""
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*by)).alias("_greatest"))
        .select(*keys, "_greatest.*")
    )


def sweep_thresholds(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute confusion counts, ``accuracy``, ``f1`` and ``recall`` per group and ``threshold_pct`` from 0 to 100.

    A row is predicted 1 if its probability exceeds the threshold. Each row is counted once, at the highest
    threshold that it exceeds, and the 101 results are running sums of those counts.
    """
    # Floating-point error from multiplying by 100 can cross a threshold, so compare directly with the nearest one.
    nearest_pct = f"int(least(greatest({PROBABILITY}, 0D), 1D) * 100 + 0.5D)"
    highest_exceeded = F.expr(
        f"{nearest_pct} - if({PROBABILITY} > {nearest_pct} / 100D, 0, 1) AS pct"
    )
    counts_df = scored_df.groupBy(*group_cols, highest_exceeded).agg(*count_classes())
    totals_df = counts_df.groupBy(*group_cols).agg(
        F.expr(
            "map_from_entries(collect_list((pct, (negatives, positives)))) AS by_pct"
        ),
        F.expr("sum(negatives) AS negatives"),
        F.expr("sum(positives) AS positives"),
    )
    thresholds_df = totals_df.selectExpr(
        "*", "explode(sequence(0, 100)) AS threshold_pct"
    )
    descending_window = Window.partitionBy(*group_cols).orderBy(desc("threshold_pct"))
    cumulative_df = thresholds_df.selectExpr(
        "* EXCEPT (by_pct)", "try_element_at(by_pct, threshold_pct) AS here"
    ).withColumns(
        {
            "tp": F.expr("sum(coalesce(here.positives, 0))").over(descending_window),
            "fp": F.expr("sum(coalesce(here.negatives, 0))").over(descending_window),
        }
    )
    confusion_df = cumulative_df.selectExpr(
        *group_cols,
        "threshold_pct",
        "tp",
        "fp",
        "negatives - fp AS tn",
        "positives - tp AS fn",
    )
    return confusion_df.selectExpr(
        "*", "(tp + tn) / (tp + fp + tn + fn) AS accuracy", metrics.F1, metrics.RECALL
    )
