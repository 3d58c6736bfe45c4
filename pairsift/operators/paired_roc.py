"""Paired ROC AUC comparison using DeLong's method on the rows scored by both models.

A row's *placement value* is the fraction of the opposite class that a model ranks it correctly against. The AUC is
the mean placement value, and the variance of the differences between two models' placement values gives the standard
error of their AUC difference (DeLong, DeLong and Clarke-Pearson, 1988).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, sqrt, when, zeroifnull

from pairsift.operators.copies import COPIES, deduplicate_with_counts
from pairsift.operators.ordering import with_running_totals
from pairsift.spec import LABEL

MODEL_PAIR_COLUMNS = ("model_a", "model_b")


def compute_paired_aucs(
    predictions: DataFrame, model: str, key: str, score: str
) -> DataFrame:
    """Return ``negatives``, ``positives``, ``auc_a``, ``auc_b`` and ``std_error`` per model pair with common rows.

    ``predictions`` must have one row per ``model`` and ``key``; rows are joined on the key and label. The AUCs are
    null if either class is absent, and the standard error is null if either class has fewer than two rows.
    """
    df_a, df_b = (
        predictions.select(
            key,
            LABEL,
            col(model).alias(f"model_{side}"),
            col(score).alias(f"score_{side}"),
        )
        for side in "ab"
    )
    paired_scores = deduplicate_with_counts(
        df_a.join(df_b, [key, LABEL]).filter("model_a < model_b").drop(key)
    )
    ranked = _with_doubled_ranks(paired_scores)

    # Sum integer ranks exactly, so identical rankings give a standard error of 0 with no floating-point error.
    rank_diff = "decimal_rank_a - decimal_rank_b"
    decimal_ranks = ranked.withColumns(
        {f"decimal_rank_{s}": col(f"rank_{s}").cast("decimal(18, 0)") for s in "ab"}
    )
    by_label = decimal_ranks.groupBy(*MODEL_PAIR_COLUMNS, LABEL).agg(
        F.sum(COPIES).alias("n"),
        *(
            expr(f"double(sum({COPIES} * decimal_rank_{side})) AS total_{side}")
            for side in "ab"
        ),
        expr(f"sum({COPIES} * ({rank_diff})) AS total"),
        expr(f"sum({COPIES} * ({rank_diff}) * ({rank_diff})) AS squares"),
    )
    sum_squared_deviations = (
        "double(squares - (total DIV n) * (total + total % n)) - pow(total % n, 2) / n"
    )
    class_stats = by_label.withColumn(
        "variance", expr(f"try_divide({sum_squared_deviations}, n - 1)")
    )

    def get_class_stat(label: int, column: str) -> Column:
        return F.max(when(col(LABEL) == label, col(column)))

    negatives, positives = (
        get_class_stat(label, "n").cast("double") for label in (0, 1)
    )
    variance_term_0 = get_class_stat(0, "variance") / (2 * positives) ** 2 / negatives
    variance_term_1 = get_class_stat(1, "variance") / (2 * negatives) ** 2 / positives
    return class_stats.groupBy(*MODEL_PAIR_COLUMNS).agg(
        zeroifnull(get_class_stat(0, "n")).alias("negatives"),
        zeroifnull(get_class_stat(1, "n")).alias("positives"),
        *(
            (get_class_stat(1, f"total_{side}") / (2 * negatives * positives)).alias(
                f"auc_{side}"
            )
            for side in "ab"
        ),
        sqrt(variance_term_0 + variance_term_1).alias("std_error"),
    )


def _with_doubled_ranks(paired_scores: DataFrame) -> DataFrame:
    """Add ``rank_a`` and ``rank_b``: twice the count of lower-scored opposite-class rows, plus the count of tied ones.

    Each rank is the sum of two running totals that break ties by label in opposite directions. This avoids using the
    score as a join key, so a model that predicts a constant score does not cause data skew.
    """
    sort_variants = (
        f"('{side}' AS side, {sign} AS tie_sign, score_{side} AS own, score_{other} AS other)"
        for side, other in ("ab", "ba")
        for sign in (1, -1)
    )
    exploded = paired_scores.selectExpr(
        *MODEL_PAIR_COLUMNS, LABEL, COPIES, f"inline(array({', '.join(sort_variants)}))"
    )
    order = [col("own"), col("tie_sign") * col(LABEL), col("other")]
    measures = {
        f"below_{label}": expr(f"if({LABEL} = {label}, {COPIES}, 0)")
        for label in (0, 1)
    }
    totals = with_running_totals(
        exploded, [*MODEL_PAIR_COLUMNS, "side", "tie_sign"], order, measures
    )
    scores = (expr(f"if(side = '{side}', own, other) AS score_{side}") for side in "ab")
    ranks = (
        expr(
            f"sum(if(side = '{side}', if({LABEL} = 1, below_0, below_1), 0)) AS rank_{side}"
        )
        for side in "ab"
    )
    return totals.groupBy(*MODEL_PAIR_COLUMNS, LABEL, COPIES, *scores).agg(*ranks)
