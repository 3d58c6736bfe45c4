"""Per-group ROC curves and AUC for groups of any size.

The AUC is the fraction of (positive, negative) row pairs in which the positive has the higher score, with ties
counting as half. It is computed from class counts per distinct score, so the pairs are never materialised. It is
null for a group that is missing either class.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    percentile_approx,
    spark_partition_id,
)

from pairsift.functions.columns import quoted
from pairsift.operators.balance import count_classes
from pairsift.operators.ordering import SLICE, range_partition, with_running_totals
from pairsift.spec import LABEL

SCORE = "score"

MAX_SCORES_PER_TASK = 500_000
# Maximum number of input partitions whose quantile sketches are merged in one task.
SKETCHES_PER_MERGE = 256
SKETCH_ACCURACY = 4000


def count_by_score(
    df: DataFrame,
    group_cols: Sequence[str],
    score: str,
    extra_aggs: Sequence[Column] = (),
    copies: str | None = None,
) -> DataFrame:
    """Compute ``negatives``, ``positives`` and ``extra_aggs`` per group and distinct ``SCORE``.

    Rows with a null score cannot be ranked, so they are excluded from both class counts.
    """
    by_score = df.groupBy(*group_cols, expr(f"{quoted(score)} AS {SCORE}"))
    return by_score.agg(
        *count_classes(f"{quoted(score)} IS NOT NULL", copies=copies), *extra_aggs
    )


def compute_auc_from_counts(
    counts: DataFrame, group_cols: Sequence[str], max_scores: int | None = None
) -> DataFrame:
    """Aggregate ``count_by_score`` output into the exact ``auc`` and the sum of each count column per group.

    Aggregates in two stages: within each range partition, then across a group's partitions. Range partitioning is
    skipped if ``max_scores``, an upper bound on distinct scores per group, is at most ``MAX_SCORES_PER_TASK``.
    """
    if max_scores is not None and max_scores <= MAX_SCORES_PER_TASK:
        return _with_auc(
            _merge_score_ranges(_with_tie_credit(counts), group_cols, SCORE)
        )
    partitioned = range_partition(counts, group_cols, [col(SCORE)])
    return _with_auc(
        _merge_score_ranges(
            _merge_score_ranges(
                _with_tie_credit(partitioned), [*group_cols, SLICE], SCORE
            ),
            group_cols,
            SLICE,
        )
    )


def _with_tie_credit(counts: DataFrame) -> DataFrame:
    # Count pairs as doubles: a few billion rows of each class would overflow a bigint.
    return counts.withColumn("_wins", expr("0.5D * negatives * positives"))


def _merge_score_ranges(
    ranges: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    """Merge consecutive score ranges. Each positive forms a concordant pair with every negative in a lower range."""
    partition_clause = f"PARTITION BY {', '.join(map(quoted, keys))}" if keys else ""
    negatives_below = f"sum(negatives) OVER ({partition_clause} ORDER BY {order} ROWS UNBOUNDED PRECEDING) - negatives"
    pair_counts = ranges.withColumn(
        "_wins", expr(f"_wins + positives * double({negatives_below})")
    )
    measure_cols = [column for column in ranges.columns if column not in (*keys, order)]
    return pair_counts.groupBy(*keys).agg(
        *(expr(f"sum({column}) AS {column}") for column in measure_cols)
    )


def _with_auc(totals: DataFrame) -> DataFrame:
    return totals.withColumn(
        "auc", expr("try_divide(_wins, double(negatives) * positives)")
    ).drop("_wins")


def compute_exact_auc(
    df: DataFrame, group_cols: Sequence[str], score: str
) -> DataFrame:
    """Return ``negatives``, ``positives`` and the exact ``auc`` per group."""
    return compute_auc_from_counts(count_by_score(df, group_cols, score), group_cols)


def estimate_auc(
    df: DataFrame, group_cols: Sequence[str], score: str, bins: int = 1000
) -> DataFrame:
    """Return exact ``negatives`` and ``positives`` and an ``auc_estimate`` per group, shuffling only sketches.

    Each class's scores are summarised as ``bins`` equal-frequency bins, each represented by its median.
    The error in a class's CDF is at most ``0.5 / bins + 1 / SKETCH_ACCURACY``, and the AUC error is at
    most twice that (0.0015 by default), regardless of the score distribution.
    """
    percentiles = expr(
        f"array({', '.join(f'{(i + 0.5) / bins}D' for i in range(bins))})"
    )
    blocks = df.withColumn("_block", floor(spark_partition_id() / SKETCHES_PER_MERGE))
    sketches = blocks.groupBy(*group_cols, LABEL, "_block").agg(
        count("*").alias("n_rows"),
        percentile_approx(score, percentiles, SKETCH_ACCURACY).alias("medians"),
    )
    # Each median represents n_rows / bins rows. Weight it by n_rows and divide later to keep integer counts.
    weighted = sketches.select(
        *group_cols, LABEL, "n_rows", explode("medians").alias(SCORE)
    )
    counts = weighted.groupBy(*group_cols, SCORE).agg(
        expr(f"sum(if({LABEL} = 0, n_rows, 0)) AS negatives"),
        expr(f"sum(if({LABEL} = 1, n_rows, 0)) AS positives"),
    )
    return compute_auc_from_counts(counts, group_cols).select(
        *group_cols,
        expr(f"negatives DIV {bins} AS negatives"),
        expr(f"positives DIV {bins} AS positives"),
        col("auc").alias("auc_estimate"),
    )


def _compute_threshold_counts(
    df: DataFrame, group_cols: Sequence[str], score: str
) -> DataFrame:
    """Extend ``count_by_score`` with ``tp`` and ``fp`` at or above each score, plus ``tp_total`` and ``fp_total``."""
    measures = {"tp": col("positives"), "fp": col("negatives")}
    return with_running_totals(
        count_by_score(df, group_cols, score), group_cols, [desc(SCORE)], measures
    )


def compute_roc_curve(
    df: DataFrame, group_cols: Sequence[str], score: str
) -> DataFrame:
    """Return ``tp``, ``fp``, ``tpr`` and ``fpr`` per group, using each distinct score as an inclusive ``threshold``."""
    rates = "try_divide(tp, tp_total) AS tpr", "try_divide(fp, fp_total) AS fpr"
    return _compute_threshold_counts(df, group_cols, score).selectExpr(
        *group_cols, f"{SCORE} AS threshold", "tp", "fp", *rates
    )


def find_best_threshold(
    df: DataFrame, group_cols: Sequence[str], score: str
) -> DataFrame:
    """Find the ``threshold`` that maximises ``tpr * tnr`` for each group containing both classes.

    Unlike accuracy, this metric cannot be inflated by favouring the majority class. Ties go to the higher threshold.
    """
    points = _compute_threshold_counts(df, group_cols, score).filter(
        "tp_total > 0 AND fp_total > 0"
    )
    point_fields = (
        f"{SCORE} AS threshold, tp / tp_total AS tpr, (fp_total - fp) / fp_total AS tnr"
    )
    best = points.groupBy(*group_cols).agg(
        expr(f"max((double(tp) * (fp_total - fp), {point_fields})) AS best")
    )
    return best.select(*group_cols, "best.threshold", "best.tpr", "best.tnr")


def average_precision(
    df: DataFrame, group_cols: Sequence[str], score: str
) -> DataFrame:
    """Return the area under the precision-recall curve and its random baseline, ``positive_share``, per group.

    The area is the precision at each positive row's score, averaged over the positives. It is null if there are none.
    """
    return (
        _compute_threshold_counts(df, group_cols, score)
        .groupBy(*group_cols)
        .agg(
            expr(
                "try_divide(sum(positives), sum(positives + negatives)) AS positive_share"
            ),
            expr(
                "try_divide(sum(positives * try_divide(tp, tp + fp)), sum(positives)) AS average_precision"
            ),
        )
    )
