"""Model evaluation queries over the logged test-set predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairsift.functions.metrics import CONFUSION_COLUMNS
from pairsift.operators import evaluation, roc
from pairsift.operators.evaluation import filter_evaluable_rows
from pairsift.operators.paired_roc import compute_paired_aucs
from pairsift.plans.leaderboard import Leaderboard
from pairsift.queries import shared_sql as sql
from pairsift.runtime import new_scratch_path
from pairsift.sources.tables import read_table
from pairsift.spec import LABEL, PREDICTION, PROBABILITY, RAW_SCORE

MODEL = "model_name"

_WITH_SCORE = (
    "(SELECT * FROM scored_pairs WHERE label IN (0, 1) AND isfinite(raw_score))"
)
_WITH_SCORE_AND_PREDICTION = f"(SELECT * FROM {_WITH_SCORE} WHERE isfinite(prediction))"
_ACCURACY_PCT = "round_even(100000 * count(*) FILTER (round(prediction) = label) / count(*), 0) / 1000"


def _read_scored_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "scored_pairs")


def round_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Round predictions and labels to whole numbers and return them as floats."""
    return evaluation.round_predictions_and_labels(
        _read_scored_pairs(spark, folder)
    ).select("pair_id", MODEL, PREDICTION, LABEL)


ROUND_PREDICTIONS_SQL = """
SELECT pair_id, model_name, CAST(round(prediction) AS FLOAT) AS prediction, CAST(label AS FLOAT) AS label
FROM scored_pairs"""


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows by model, true class and predicted class."""
    return evaluation.compute_confusion_matrix(
        _read_scored_pairs(spark, folder), [MODEL]
    )


CONFUSION_MATRIX_SQL = """
SELECT model_name, label, round(prediction) + 0.0 AS prediction, count(*) AS n_rows
FROM scored_pairs WHERE label IS NOT NULL AND isfinite(prediction) GROUP BY 1, 2, 3"""


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute confusion counts, accuracy, and positive-class (contact) F1 and recall for each model."""
    report = evaluation.compute_classification_metrics(
        filter_evaluable_rows(_read_scored_pairs(spark, folder), PREDICTION), [MODEL]
    )
    return report.select(
        MODEL, "n_rows", *CONFUSION_COLUMNS, "accuracy_pct", "f1", "recall"
    )


CLASSIFICATION_REPORT_SQL = f"""
SELECT model_name, count(*) AS n_rows, {sql.CONFUSION_COUNTS}, {_ACCURACY_PCT} AS accuracy_pct, {sql.F1_AND_RECALL}
FROM scored_pairs WHERE label IN (0, 1) AND isfinite(prediction) GROUP BY model_name"""


def roc_area_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's exact ROC AUC, regardless of score cardinality."""
    return roc.compute_exact_auc(
        filter_evaluable_rows(_read_scored_pairs(spark, folder), RAW_SCORE),
        [MODEL],
        RAW_SCORE,
    )


ROC_AREA_EXACT_SQL = f"""
SELECT model_name, {sql.CLASS_COUNTS}, {sql.RANK_SUM_AUC} AS auc
FROM {sql.with_mid_rank(_WITH_SCORE, "model_name", "raw_score")} GROUP BY model_name"""


def roc_area_binned(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each model's ROC AUC to within 0.0015 using 1,000 bins per class, without shuffling the scores."""
    return roc.estimate_auc(
        filter_evaluable_rows(_read_scored_pairs(spark, folder), RAW_SCORE),
        [MODEL],
        RAW_SCORE,
    )


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's ROC curve, with one point per distinct score."""
    return roc.compute_roc_curve(
        filter_evaluable_rows(_read_scored_pairs(spark, folder), RAW_SCORE),
        [MODEL],
        RAW_SCORE,
    )


ROC_CURVE_SQL = f"""
SELECT model_name, threshold,
       CAST(sum(positives) OVER at_or_above AS BIGINT) AS tp, CAST(sum(negatives) OVER at_or_above AS BIGINT) AS fp,
       tp / nullif(sum(positives) OVER model, 0) AS tpr, fp / nullif(sum(negatives) OVER model, 0) AS fpr
FROM (SELECT model_name, raw_score + 0.0 AS threshold, {sql.CLASS_COUNTS} FROM {_WITH_SCORE} GROUP BY 1, 2)
WINDOW model AS (PARTITION BY model_name), at_or_above AS (PARTITION BY model_name ORDER BY threshold DESC)"""


def best_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Find the threshold that maximises TPR * TNR for each model. Scores at or above it predict a contact."""
    return roc.find_best_threshold(
        filter_evaluable_rows(_read_scored_pairs(spark, folder), RAW_SCORE),
        [MODEL],
        RAW_SCORE,
    )


BEST_THRESHOLDS_SQL = f"""
SELECT model_name, threshold, tpr, tn / (tn + fp) AS tnr
FROM (SELECT *, max(fp) OVER (PARTITION BY model_name) - fp AS tn FROM ({ROC_CURVE_SQL}))
WHERE tpr IS NOT NULL AND fpr IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY tp * tn DESC, threshold DESC) = 1"""


def precision_recall_area(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's average precision, which exposes false positives ROC AUC hides when contacts are rare."""
    return roc.average_precision(
        filter_evaluable_rows(_read_scored_pairs(spark, folder), RAW_SCORE),
        [MODEL],
        RAW_SCORE,
    )


PRECISION_RECALL_AREA_SQL = f"""
SELECT model_name, avg(label) AS positive_share, avg(hit_rate) FILTER (label = 1) AS average_precision
FROM (SELECT *, avg(label) OVER (PARTITION BY model_name ORDER BY raw_score DESC) AS hit_rate FROM {_WITH_SCORE})
GROUP BY model_name"""


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's accuracy, F1 and recall at decision thresholds from 0% to 100%."""
    return evaluation.sweep_thresholds(
        filter_evaluable_rows(_read_scored_pairs(spark, folder), PROBABILITY), [MODEL]
    )


THRESHOLD_SWEEP_SQL = f"""
SELECT model_name, threshold_pct, {sql.CONFUSION_COUNTS}, (tp + tn) / count(*) AS accuracy, {sql.F1_AND_RECALL}
FROM (
    SELECT model_name, label, threshold_pct, CAST(probability > threshold_pct / 100 AS INTEGER) AS prediction
    FROM (SELECT *, CAST(unnest(range(101)) AS INTEGER) AS threshold_pct FROM scored_pairs)
    WHERE label IN (0, 1) AND isfinite(probability)
) GROUP BY model_name, threshold_pct"""


def protein_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute confusion counts, F1, recall and ROC AUC per model and protein for error analysis."""
    scored_df = filter_evaluable_rows(
        _read_scored_pairs(spark, folder), PREDICTION, RAW_SCORE
    )
    metrics_df = evaluation.compute_metrics_with_auc(
        scored_df, [MODEL, "protein_id"], RAW_SCORE
    )
    return metrics_df.select(
        MODEL, "protein_id", *CONFUSION_COLUMNS, "f1", "recall", "auc"
    )


PROTEIN_EVALUATION_SQL = f"""
SELECT model_name, protein_id, {sql.CONFUSION_COUNTS}, {sql.F1_AND_RECALL}, {sql.RANK_SUM_AUC} AS auc
FROM {sql.with_mid_rank(_WITH_SCORE_AND_PREDICTION, "model_name, protein_id", "raw_score")}
GROUP BY model_name, protein_id"""


def model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return a leaderboard ranked by ROC AUC, using only the latest score per model and pair."""
    leaderboard = Leaderboard(spark, new_scratch_path(spark, "leaderboard"))
    leaderboard.update(_read_scored_pairs(spark, folder))
    return leaderboard.read()


MODEL_LEADERBOARD_SQL = f"""
WITH latest AS (
    SELECT * FROM {_WITH_SCORE_AND_PREDICTION}
    QUALIFY row_number() OVER (
        PARTITION BY model_name, pair_id ORDER BY scored_at DESC, raw_score DESC, prediction DESC, label DESC) = 1
), cards AS (
    SELECT model_name, count(*) AS n_pairs, {_ACCURACY_PCT} AS accuracy_pct, {sql.CONFUSION_COUNTS},
           {sql.RANK_SUM_AUC} AS auc
    FROM {sql.with_mid_rank("latest", "model_name", "raw_score")} GROUP BY model_name
)
SELECT model_name, n_pairs, accuracy_pct, {sql.F1_AND_RECALL}, auc,
       CAST(row_number() OVER (ORDER BY auc DESC NULLS LAST, encode(model_name)) AS INTEGER) AS place
FROM cards"""


def paired_model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare models pairwise by ROC AUC on the rows both scored, with the standard error of the difference."""
    valid_df = filter_evaluable_rows(_read_scored_pairs(spark, folder), RAW_SCORE)
    latest_df = evaluation.get_max_per_key(
        valid_df, [MODEL, "pair_id"], ["scored_at", RAW_SCORE, LABEL]
    )
    return compute_paired_aucs(latest_df, MODEL, "pair_id", RAW_SCORE)


def _placement_value_sql(score: str) -> str:
    """Return SQL for the DeLong placement value, computed from the overall and within-class mid-ranks.

    The placement value is the fraction of the opposite class with a lower score, counting ties as half.
    """
    mid_rank = "rank() OVER (PARTITION BY {0} ORDER BY {1}) + count(*) OVER (PARTITION BY {0}, {1}) / 2"
    overall_keys = "model_a, model_b"
    class_keys = "model_a, model_b, label"
    opposite_class_count = f"count(*) OVER (PARTITION BY {overall_keys}) - count(*) OVER (PARTITION BY {class_keys})"
    return f"({mid_rank.format(overall_keys, score)} - ({mid_rank.format(class_keys, score)})) / nullif({opposite_class_count}, 0)"


PAIRED_MODEL_COMPARISON_SQL = f"""
WITH latest AS (
    SELECT * FROM {_WITH_SCORE}
    QUALIFY row_number() OVER (PARTITION BY model_name, pair_id ORDER BY scored_at DESC, raw_score DESC, label DESC) = 1
), shared AS (
    SELECT a.model_name AS model_a, b.model_name AS model_b, label, a.raw_score AS score_a, b.raw_score AS score_b
    FROM latest a JOIN latest b USING (pair_id, label) WHERE encode(a.model_name) < encode(b.model_name)
), placed AS (SELECT *, {_placement_value_sql("score_a")} AS by_a, {_placement_value_sql("score_b")} AS by_b FROM shared)
SELECT model_a, model_b, {sql.CLASS_COUNTS},
       avg(by_a) FILTER (label = 1) AS auc_a, avg(by_b) FILTER (label = 1) AS auc_b,
       sqrt(var_samp(by_a - by_b) FILTER (label = 1) / positives + var_samp(by_a - by_b) FILTER (label = 0) / negatives)
           AS std_error
FROM placed GROUP BY model_a, model_b"""
