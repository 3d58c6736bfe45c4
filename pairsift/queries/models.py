"""Model scoring and diagnostic queries."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from pairsift.models.logistic import Logistic
from pairsift.models.naive_bayes import NaiveBayes, NaiveBayesModel
from pairsift.models.perceptron import PerceptronClassifier
from pairsift.models.searches import SEARCHES
from pairsift.models.trees import BoostedClassifier, ForestClassifier
from pairsift.operators import wide
from pairsift.operators.balance import IS_LABELLED, undersample
from pairsift.operators.drift import compute_feature_drift
from pairsift.operators.selection import RowOrder
from pairsift.operators.split import TEST, TRAIN, assign_hash_split
from pairsift.plans import scoring, studies
from pairsift.plans.leaderboard import Leaderboard
from pairsift.plans.top_contacts import store_top_contacts
from pairsift.queries import shared_sql as sql
from pairsift.queries.features import assemble_features
from pairsift.runtime import new_scratch_path, create_report_df, ensure_min_partitions
from pairsift.sources.header import Header
from pairsift.sources.store import write_scratch_table
from pairsift.sources.tables import read_header, read_table
from pairsift.spec import CONTACT_FEATURES, LABEL, PREDICTION, PROBABILITY, RAW_SCORE

# One mid-range hyperparameter configuration per model type.
DEFAULT_CLASSIFIERS = {
    "forest": ForestClassifier(num_trees=20, max_depth=6, seed=12345),
    "boosted": BoostedClassifier(num_rounds=15, max_depth=3, seed=2021),
    "logistic": Logistic(reg_param=0.01, elastic_net=0.6),
    "perceptron": PerceptronClassifier(hidden=(5,)),
}
DEFAULT_LOGISTIC = DEFAULT_CLASSIFIERS["logistic"]


def score_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the logistic model, then score every unlabelled pair with the saved model."""
    run_path = new_scratch_path(spark, "candidate-scores")
    scoring.fit_predictor(read_table(spark, folder, "residue_pairs"), "pair_id").save(
        f"{run_path}/model"
    )
    candidates = read_table(spark, folder, "candidate_pairs").drop("computed_at")
    return scoring.store_candidate_scores(
        candidates, f"{run_path}/model", f"{run_path}/predictions"
    )


def score_test_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return test predictions for the random forest, boosted tree, logistic and perceptron models."""
    path = new_scratch_path(spark, "test-scores")
    return scoring.store_test_scores(
        assemble_features(spark, folder), "pair_id", DEFAULT_CLASSIFIERS, path
    )


def models_to_leaderboard(
    spark: SparkSession, folder: str, leaderboard_path: str | None = None
) -> DataFrame:
    """Log test predictions for all five model types and join them to the updated leaderboard's AUC and rank."""
    classifiers = DEFAULT_CLASSIFIERS | {"naive_bayes": NaiveBayes()}
    labelled_df = assemble_features(spark, folder, keep=["pair_id", "protein_id"])
    predictions_df = scoring.store_score_log(
        labelled_df, classifiers, new_scratch_path(spark, "score-log")
    )
    leaderboard = Leaderboard(
        spark, leaderboard_path or new_scratch_path(spark, "leaderboard")
    )
    leaderboard.update(predictions_df)
    model_ranks_df = leaderboard.read().filter(col("model_name").isin(*classifiers))
    ranked_df = predictions_df.join(broadcast(model_ranks_df), "model_name", "left")
    return ranked_df.select(
        "model_name",
        "pair_id",
        LABEL,
        RAW_SCORE,
        PROBABILITY,
        PREDICTION,
        "auc",
        "place",
    )


def top_contact_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Compute contact precision among the top-scoring raw lines, per protein and sequence separation range."""
    predictor = scoring.fit_predictor(
        read_table(spark, folder, "residue_pairs"), "pair_id"
    )
    lines = ensure_min_partitions(read_table(spark, folder, "raw_lines"))
    header = read_header(spark, folder)
    return store_top_contacts(
        lines, header, predictor, new_scratch_path(spark, "top-contacts")
    )


def candidate_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute drift (PSI) of the deduplicated candidates against the labelled pairs, per day and feature."""
    baseline = read_table(spark, folder, "residue_pairs").filter(IS_LABELLED)
    date_col = col("computed_at").cast("date").alias("computed_on")
    candidates = read_table(spark, folder, "candidate_pairs").select(
        "pair_id", date_col, *CONTACT_FEATURES.columns
    )
    drift = compute_feature_drift(
        baseline, candidates.distinct(), "computed_on", CONTACT_FEATURES
    )
    return drift.withColumnRenamed("n_rows", "n_pairs")


_FINITE_FEATURE_EXPRS = (
    f"CASE WHEN isfinite({name}) THEN {name} END"
    for name in CONTACT_FEATURES.numeric_columns
)
_FEATURE_VALUES = f"""
    unnest({[*CONTACT_FEATURES.numeric_columns, "predss_r1_4"]}) AS feature_name,
    unnest([{", ".join(_FINITE_FEATURE_EXPRS)}]) AS x,
    unnest([NULL, NULL, NULL, NULL, NULL, predss_r1_4]) AS category"""

CANDIDATE_FEATURE_DRIFT_SQL = f"""
WITH entries AS (
    SELECT true AS is_base, CAST(NULL AS DATE) AS computed_on, {_FEATURE_VALUES}
    FROM residue_pairs WHERE label IN (0, 1)
    UNION ALL SELECT false, CAST(computed_at AS DATE), {_FEATURE_VALUES} FROM (SELECT DISTINCT * FROM candidate_pairs)
), ranked AS (
    SELECT *, count(x) FILTER (is_base) OVER feature AS m,
           count(x) FILTER (is_base) OVER (feature ORDER BY x) - count(x) FILTER (is_base) OVER same AS b,
           CASE WHEN x IS NULL THEN category IS NOT NULL AND NOT bool_or(is_base) OVER same
                ELSE b = m OR b = 0 AND NOT bool_or(is_base) OVER same END AS unseen
    FROM entries WINDOW feature AS (PARTITION BY feature_name), same AS (PARTITION BY feature_name, x, category)
), cells AS (
    SELECT is_base, computed_on, feature_name, count(*) AS n, count(*) FILTER (unseen) AS n_unseen,
           CASE WHEN x IS NOT NULL THEN 'bin ' || least(9, 10 * b // greatest(m, 1))
                WHEN unseen THEN 'unseen' ELSE coalesce('=' || category, 'missing') END AS cell
    FROM ranked GROUP BY ALL
), shares AS (
    SELECT *, greatest(n / sum(n) OVER (PARTITION BY is_base, computed_on, feature_name), 0.0001) AS share FROM cells
), both_sides AS (
    SELECT computed_on, feature_name, cell, n, n_unseen, share AS p, NULL AS q FROM shares WHERE NOT is_base
    UNION ALL SELECT days.computed_on, feature_name, cell, 0, 0, NULL, share
    FROM shares, (SELECT DISTINCT computed_on FROM cells WHERE NOT is_base) days WHERE is_base
), terms AS (
    SELECT computed_on, feature_name, cell, sum(n) AS n, sum(n_unseen) AS n_unseen,
           coalesce(max(p), 0.0001) AS p, coalesce(max(q), 0.0001) AS q
    FROM both_sides GROUP BY ALL
)
SELECT computed_on, feature_name, CAST(sum(n) AS BIGINT) AS n_pairs,
       CAST(sum(if(cell = 'missing', n, 0)) AS BIGINT) AS n_missing, CAST(sum(n_unseen) AS BIGINT) AS n_unseen,
       sum((p - q) * ln(p / q)) AS psi
FROM terms WHERE EXISTS (FROM cells WHERE is_base) GROUP BY ALL"""


def logistic_grid_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Return the converged coefficients at every point of both logistic grids to show the regularisation path."""
    param_grid = list(
        dict.fromkeys(
            [*SEARCHES["logistic_a"].settings, *SEARCHES["logistic_b"].settings]
        )
    )
    return studies.penalty_path(assemble_features(spark, folder), "pair_id", param_grid)


def naive_bayes_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Fit naive Bayes on all valid pairs and return log priors and feature weights per smoothing value in the grid."""
    base_model = NaiveBayesModel.fit(assemble_features(spark, folder))
    models = [
        config.taken_from(base_model) for config in SEARCHES["naive_bayes"].settings
    ]
    rows = (
        {
            "smoothing": model.smoothing,
            "label": label,
            "feature_pos": pos,
            "log_prior": model.log_prior(label),
            "log_weight": weight if math.isfinite(weight) else None,
        }
        for model in models
        for label in model.labels
        for pos, weight in enumerate(model.log_weights(label), start=1)
    )
    schema = "smoothing double, label int, feature_pos int, log_prior double, log_weight double"
    return create_report_df(spark, rows, schema)


NAIVE_BAYES_PARAMETERS_SQL = f"""
WITH {sql.LABELLED_VECTORS}, scaled AS (
    SELECT label, feature_pos,
           coalesce((x - min(x) OVER feature) / nullif(max(x) OVER feature - min(x) OVER feature, 0), 0.5) AS x
    FROM (SELECT label, unnest([1, 2, 3, 4, 5, 6]) AS feature_pos, unnest(features) AS x FROM vectors)
    WINDOW feature AS (PARTITION BY feature_pos)
), sums AS (
    SELECT label, feature_pos, count(*) AS n_rows, sum(x) AS part, sum(sum(x)) OVER (PARTITION BY label) AS total
    FROM scaled GROUP BY label, feature_pos
)
SELECT smoothing, label, feature_pos,
       ln((n_rows + smoothing) / (SELECT count(*) + count(DISTINCT label) * smoothing FROM vectors)) AS log_prior,
       ln(nullif(part + smoothing, 0) / (total + 6 * smoothing)) AS log_weight
FROM (SELECT *, unnest(CAST([0, 0.2, 0.4, 0.6, 0.8, 1] AS DOUBLE[])) AS smoothing FROM sums)"""


def naive_bayes_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return naive Bayes contact probabilities for the test set, after undersampling in ID order and hash-splitting."""
    balanced_df = undersample(
        assemble_features(spark, folder), RowOrder.by_id("pair_id")
    )
    model = NaiveBayesModel.fit(
        balanced_df.filter(assign_hash_split("pair_id") == TRAIN)
    )
    test_df = balanced_df.filter(
        (assign_hash_split("pair_id") == TEST) & lit(bool(model.labels))
    )
    return model.score(test_df).select("pair_id", LABEL, PROBABILITY)


NAIVE_BAYES_PREDICTIONS_SQL = f"""
WITH {sql.LABELLED_VECTORS}, {sql.ranked_in_class("vectors", sql.BY_ID)}, entries AS (
    SELECT pair_id, label, {sql.HASH_SPLIT} AS side, unnest([1, 2, 3, 4, 5, 6]) AS feature_pos, unnest(features) AS x
    FROM ranked WHERE kept
), ranges AS (
    SELECT feature_pos, min(x) AS low, max(x) AS high FROM entries WHERE side = 'train' GROUP BY feature_pos
), scaled AS (
    SELECT * REPLACE (CASE WHEN low = high THEN 0.5 ELSE least(greatest((x - low) / (high - low), 0), 1) END AS x)
    FROM entries JOIN ranges USING (feature_pos)
), odds AS (
    SELECT feature_pos, (sum(label) + 1) / (sum(1 - label) + 1) AS prior,
           (sum(x * label) + 1) / (sum(sum(x * label)) OVER () + 6)
           / ((sum(x * (1 - label)) + 1) / (sum(sum(x * (1 - label))) OVER () + 6)) AS weight
    FROM scaled WHERE side = 'train' GROUP BY feature_pos
)
SELECT pair_id, label, 1 / (1 + 1 / (any_value(prior) * product(pow(weight, x)))) AS probability
FROM scaled JOIN odds USING (feature_pos) WHERE side = 'test' GROUP BY pair_id, label"""


def boosting_round_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute loss and ROC AUC after each of 20 boosting rounds to help tune the number of trees."""
    classifier = BoostedClassifier(num_rounds=20, max_depth=3, seed=2021)
    return studies.boosting_curve(
        assemble_features(spark, folder), ["pair_id"], classifier
    )


def undersampling_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the recall/accuracy trade-off of undersampling on a test set with the original class distribution."""
    return studies.compare_with_unbalanced(
        assemble_features(spark, folder), "pair_id", DEFAULT_LOGISTIC
    )


def undersampling_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much undersampling inflates contact probabilities and how well odds correction recalibrates them."""
    return studies.calibration(
        assemble_features(spark, folder), "pair_id", DEFAULT_LOGISTIC
    )


def repeated_run_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Measure ROC AUC variability across five runs that differ only in their seed."""
    return studies.repeat_with_seeds(
        assemble_features(spark, folder), ["pair_id"], DEFAULT_LOGISTIC, range(1, 6)
    )


def unseen_protein_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Return out-of-fold scores for all valid pairs, with folds grouped by protein."""
    labelled_df = assemble_features(spark, folder, keep=["pair_id", "protein_id"])
    output_path = new_scratch_path(spark, "by-fold")
    return studies.score_out_of_group(
        labelled_df, ["pair_id"], "protein_id", DEFAULT_LOGISTIC, output_path
    ).scores


def _build_wide_vectors(spark: SparkSession, folder: str, header: Header) -> DataFrame:
    lines = ensure_min_partitions(read_table(spark, folder, "raw_lines"))
    index = wide.fit_nominal_index(lines, header)
    return write_scratch_table(
        wide.wide_vectors(lines, header, index, ["line_id"]), "wide-vectors"
    )


def forest_attribute_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute random forest importances over all raw attributes to find better features than the default six."""
    header = read_header(spark, folder)
    forest = ForestClassifier(num_trees=60, max_depth=6, seed=2021)
    importances = studies.forest_importances(
        _build_wide_vectors(spark, folder, header), ["line_id"], forest
    )
    rows = (
        {
            "pos": attribute.pos,
            "attr_name": attribute.name,
            "balanced_rows": importances.balanced_rows,
            "importance": importance,
        }
        for attribute, importance in zip(header.features, importances.by_slot)
    )
    return create_report_df(
        spark,
        rows,
        "pos int, attr_name string, balanced_rows bigint, importance double",
    )


def all_attributes_versus_six(spark: SparkSession, folder: str) -> DataFrame:
    """Compare performance on the six default features and on all raw attributes, using the same model and split."""
    feature_sets = {"six": CONTACT_FEATURES.attributes, "all": None}
    vectors = _build_wide_vectors(spark, folder, read_header(spark, folder))
    return studies.compare_feature_sets(
        vectors, ["line_id"], feature_sets, DEFAULT_LOGISTIC
    )
