"""Binary classification metrics, with 1 as the positive class."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import exp, expr

from pairsift.spec import LABEL, PREDICTION

CONFUSION_COLUMNS = ("tp", "fp", "tn", "fn")

# Convert a fractional prediction to a class by rounding to the nearest integer, with ties away from zero.
# Spark's round goes through a decimal string, so it is only used for ties, which rint would round to even.
PREDICTED_CLASS = f"if(abs({PREDICTION} - rint({PREDICTION})) = 0.5D, round({PREDICTION}), rint({PREDICTION}) + 0D)"

# Metrics derived from ``outcome_counts``. A ratio is null when its denominator is 0.
N_ROWS = "tp + fp + tn + fn AS n_rows"
ACCURACY_PCT = (
    "bround(try_divide(correct * 100D, tp + fp + tn + fn), 3) AS accuracy_pct"
)
F1 = "try_divide(2 * tp, 2 * tp + fp + fn) AS f1"
RECALL = "try_divide(tp, tp + fn) AS recall"


def count_where(condition: str, alias: str, weight_col: str | None = None) -> Column:
    """Count the rows matching a SQL ``condition`` as ``alias``, optionally weighted by ``weight_col``."""
    return expr(f"coalesce(sum(if({condition}, {weight_col or 1}, 0L)), 0L) AS {alias}")


def outcome_counts(weight_col: str | None = None) -> list[Column]:
    """Return aggregate expressions for ``CONFUSION_COLUMNS`` and ``correct``.

    An out-of-range prediction such as -1 counts as negative in the confusion matrix, but never as ``correct``.
    """
    conditions = {
        "tp": f"{LABEL} = 1 AND {PREDICTED_CLASS} = 1",
        "fp": f"{LABEL} = 0 AND {PREDICTED_CLASS} = 1",
        "tn": f"{LABEL} = 0 AND {PREDICTED_CLASS} != 1",
        "fn": f"{LABEL} = 1 AND {PREDICTED_CLASS} != 1",
        "correct": f"{LABEL} = {PREDICTED_CLASS}",
    }
    return [
        count_where(condition, name, weight_col)
        for name, condition in conditions.items()
    ]


def sigmoid(log_odds: Column) -> Column:
    return 1.0 / (1.0 + exp(-log_odds))
