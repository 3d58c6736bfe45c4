"""Tests for the model queries, using held-out metrics, row count invariants and NumPy reference implementations."""

import json
import math
import statistics
from pathlib import Path

import numpy as np
import pytest
from pairsift.plans.leaderboard import Leaderboard
from pairsift.queries import features, models, streams
from pairsift.queries import shared_sql as sql
from pairsift.queries.raw_data import (
    ASSEMBLE_WIDE_FEATURES_SQL,
    ATTRIBUTE_ROC_AREAS_SQL,
)
from pairsift.runtime import get_shared_folder
from pairsift.spec import CONTACT_FEATURES
from tests import odd_data
from tests.support import (
    assert_rows_equal,
    compute_pairwise_auc,
    fit_reference_logistic,
    run_sql,
    sigmoid,
)


def load_usable_pairs(tables_dir):
    return (
        run_sql(tables_dir, features.ASSEMBLE_FEATURES_SQL)
        .to_pandas()
        .sort_values("pair_id")
    )


def minority_size(pdf):
    return pdf.label.value_counts().min()


def read_latest_report(spark, pattern):
    report_paths = Path(get_shared_folder(spark).removeprefix("file:")).glob(pattern)
    return json.loads(
        max(report_paths, key=lambda path: path.stat().st_mtime_ns).read_text()
    )


def load_first_rows_sample(tables_dir):
    usable_pairs = load_usable_pairs(tables_dir)
    sample = usable_pairs.groupby("label").head(minority_size(usable_pairs))
    return np.stack(sample.features), sample.label.to_numpy()


def test_grid_coefficients_minimise_objective(spark, odd_tables):
    feature_matrix, labels = load_first_rows_sample(odd_tables)
    grid_rows = models.logistic_grid_coefficients(spark, odd_tables).collect()
    assert len(grid_rows) == 15
    for row in grid_rows:
        intercept, weights = fit_reference_logistic(
            feature_matrix, labels, row.reg_param, row.elastic_net
        )
        probabilities = sigmoid(intercept + feature_matrix @ weights)
        abs_scaled_weights = abs(weights * feature_matrix.std(axis=0, ddof=1))
        penalty = row.reg_param * np.sum(
            row.elastic_net * abs_scaled_weights
            + (1 - row.elastic_net) * abs_scaled_weights**2 / 4
        )
        assert row.n_rows == len(labels)
        assert row.objective == pytest.approx(
            penalty - np.log(np.where(labels, probabilities, 1 - probabilities)).mean(),
            abs=1e-9,
        )
        assert [row.intercept, *row.weights] == pytest.approx(
            [intercept, *weights], abs=1e-5
        )


def test_candidate_probabilities_match_reference_model(spark, small_tables):
    intercept, weights = fit_reference_logistic(
        *load_first_rows_sample(small_tables), 0.01, 0.6
    )
    category_index = (
        run_sql(small_tables, features.CATEGORY_INDEX_SQL)
        .to_pandas()
        .set_index("category")
        .category_index
    )
    expected = run_sql(
        small_tables, "SELECT DISTINCT * FROM candidate_pairs ORDER BY pair_id"
    ).to_pandas()
    feature_matrix = expected.assign(
        predss_r1_4=expected.predss_r1_4.map(category_index)
    )[CONTACT_FEATURES.columns].to_numpy(float)
    probabilities = sigmoid(intercept + feature_matrix @ weights)

    actual = (
        models.score_candidates(spark, small_tables).toPandas().sort_values("pair_id")
    )
    assert list(actual.pair_id) == list(expected.pair_id)
    assert list(actual.probability) == pytest.approx(
        probabilities, abs=1e-6, nan_ok=True
    )
    assert list(actual.prediction == 1) == list(actual.probability > 0.5)

    totals = streams.stream_score_candidates(spark, small_tables).toPandas().sum()
    assert (totals.n_pairs, totals.n_scored) == (
        len(expected),
        np.isfinite(probabilities).sum(),
    )
    assert totals.expected_contacts == pytest.approx(np.nansum(probabilities))


def test_all_models_score_same_held_out_pairs(spark, medium_tables):
    test_ids = sorted(
        run_sql(medium_tables, models.NAIVE_BAYES_PREDICTIONS_SQL)[
            "pair_id"
        ].to_pylist()
    )
    by_model = (
        models.score_test_rows(spark, medium_tables).toPandas().groupby("model_name")
    )
    assert set(by_model.groups) == {"forest", "boosted", "logistic", "perceptron"}
    for _, scores in by_model:
        assert sorted(scores.pair_id) == test_ids
        assert list(scores.prediction) == list(scores.probability > 0.5)
        assert 0.70 < compute_pairwise_auc(scores.probability, scores.label) < 0.88


def test_leaderboard_ranks_models_by_raw_score_auc(spark, medium_tables, tmp_path):
    for _ in range(2):
        by_model = (
            models.models_to_leaderboard(spark, medium_tables, str(tmp_path))
            .toPandas()
            .groupby("model_name")
        )
    for name, scores in by_model:
        expected = (
            (scores.raw_score / 20 + 1) / 2
            if name == "forest"
            else sigmoid(scores.raw_score)
        )
        assert list(scores.probability) == pytest.approx(list(expected))
        assert list(scores.prediction) == list(scores.raw_score > 0)
        [auc] = set(scores.auc)
        assert auc == pytest.approx(
            compute_pairwise_auc(scores.raw_score, scores.label)
        )
        assert auc > (0.63 if name == "naive_bayes" else 0.70)
    assert list(by_model.first().sort_values("auc").place) == [5, 4, 3, 2, 1]
    assert Leaderboard(spark, str(tmp_path)).read().count() == 5


def test_top_contact_precision_matches_reference_ranking(
    spark, large_tables, many_slices
):
    gap, length, label = map(sql.field_named, ["pair_gap", "chain_length", "class"])
    columns = f"line_id, protein_id, {sql.CURATED_COLUMNS}, {sql.parse_decimal(gap)} AS gap, {sql.parse_decimal(length)} AS chain"
    statement = f"WITH {sql.ACCEPTED_LINES} SELECT {columns} FROM accepted WHERE trim({label}) IN ('0', '1')"
    category_index = (
        run_sql(large_tables, features.CATEGORY_INDEX_SQL)
        .to_pandas()
        .set_index("category")
        .category_index
    )
    pairs = run_sql(large_tables, statement).to_pandas()
    pairs = pairs.assign(predss_r1_4=pairs.predss_r1_4.map(category_index)).dropna()
    _, weights = fit_reference_logistic(
        *load_first_rows_sample(large_tables), 0.01, 0.6
    )
    pairs["score"] = (pairs[CONTACT_FEATURES.columns].to_numpy(float) @ weights).round(
        9
    )
    pairs["band"] = np.select(
        [pairs.gap < 12, pairs.gap < 24], ["short", "medium"], "long"
    )
    chain_lengths = pairs.groupby("protein_id").chain.max()
    expected = []
    for (protein_id, band), group in pairs.groupby(["protein_id", "band"]):
        top_k = group.sort_values(["score", "line_id"], ascending=[False, True])[
            : max(1, math.ceil(chain_lengths[protein_id] / 10))
        ]
        expected.append(
            (
                protein_id,
                band,
                len(group),
                group.label.sum(),
                len(top_k),
                top_k.label.sum(),
                top_k.label.mean(),
            )
        )

    actual_df = models.top_contact_precision(spark, large_tables)
    assert_rows_equal(actual_df, expected)
    truncated = actual_df.where("n_top < n_pairs").toPandas()
    assert (
        truncated.top_contacts.sum()
        > 1.25 * (truncated.n_top * truncated.n_contacts / truncated.n_pairs).sum()
    )
    n_excluded = read_latest_report(spark, "top-contacts-*/report.json")[
        "lines_left_out"
    ]
    assert (
        n_excluded + len(pairs)
        == run_sql(large_tables, "SELECT line_id FROM raw_lines").num_rows
    )


def test_boosting_train_loss_decreases_monotonically(spark, medium_tables):
    rounds = (
        models.boosting_round_curve(spark, medium_tables)
        .toPandas()
        .set_index("round_no")
    )
    assert (
        list(rounds.index) == list(range(1, 21))
        and rounds.train_loss.is_monotonic_decreasing
    )
    assert max(rounds.train_loss[20], rounds.test_loss[20]) < 0.66 and rounds.auc[
        20
    ] > max(0.73, rounds.auc[1])


def test_undersampling_improves_recall(spark, medium_tables):
    baseline, balanced = (
        models.undersampling_effect(spark, medium_tables)
        .orderBy("training_set")
        .collect()
    )
    assert baseline.train_rows + baseline.test_rows == len(
        load_usable_pairs(medium_tables)
    )
    assert balanced.tp + balanced.fp + balanced.tn + balanced.fn == baseline.test_rows
    assert (
        balanced.recall > baseline.recall + 0.1
        and min(baseline.auc, balanced.auc) > 0.72
    )


def test_calibrated_probabilities_match_contact_base_rate(spark, medium_tables):
    bins = models.undersampling_calibration(spark, medium_tables).toPandas()
    raw, corrected, observed = np.average(
        bins[["mean_probability", "mean_corrected", "positive_share"]], 0, bins.n_rows
    )
    assert raw > observed + 0.08 and corrected == pytest.approx(observed, abs=0.02)


def test_seeded_runs_have_low_variance_and_are_reproducible(spark, medium_tables):
    runs = models.repeated_run_spread(spark, medium_tables).collect()
    assert all(run.auc > 0.72 for run in runs)
    assert all(
        run.train_rows + run.tp + run.fp + run.tn + run.fn == run.balanced_rows
        for run in runs
    )
    assert 0 < runs[0].auc_stddev == statistics.stdev(run.auc for run in runs) < 0.04
    assert_rows_equal(models.repeated_run_spread(spark, medium_tables), runs)


def test_each_protein_is_scored_in_one_fold(spark, medium_tables):
    scores = models.unseen_protein_evaluation(spark, medium_tables).toPandas()
    pairs_with_protein = run_sql(
        medium_tables, "SELECT pair_id FROM residue_pairs WHERE protein_id IS NOT NULL"
    ).to_pandas()
    assert sorted(scores.pair_id) == list(
        load_usable_pairs(medium_tables).merge(pairs_with_protein).pair_id
    )
    assert (
        set(scores.fold) == {1, 2, 3, 4, 5}
        and scores.groupby("protein_id").fold.nunique().max() == 1
    )
    assert 0.72 < compute_pairwise_auc(scores.probability, scores.label) < 0.85
    auc_by_fold = {
        str(fold): compute_pairwise_auc(group.probability, group.label)
        for fold, group in scores.groupby("fold")
    }
    assert read_latest_report(spark, "by-fold-*/area_by_fold.json") == pytest.approx(
        auc_by_fold
    )


def test_most_important_attributes_are_individually_predictive(spark, large_tables):
    importances = models.forest_attribute_importance(spark, large_tables).toPandas()
    assert (
        importances.importance.min() >= 0
        and importances.importance.sum() == pytest.approx(1)
    )
    numeric_attributes = importances.merge(
        run_sql(large_tables, ATTRIBUTE_ROC_AREAS_SQL).to_pandas()
    )
    assert (numeric_attributes.nlargest(5, "importance").auc - 0.5).abs().min() > 0.08


def test_full_and_six_feature_models_use_same_test_set(spark, large_tables):
    full, subset = (
        models.all_attributes_versus_six(spark, large_tables)
        .orderBy("feature_set")
        .collect()
    )
    n = minority_size(
        run_sql(
            large_tables, f"SELECT label FROM ({ASSEMBLE_WIDE_FEATURES_SQL})"
        ).to_pandas()
    )
    assert (
        full.n_features,
        subset.n_features,
        full.balanced_rows,
        subset.balanced_rows,
    ) == (601, 6, 2 * n, 2 * n)
    assert (full.tp + full.fn, full.tn + full.fp) == (
        subset.tp + subset.fn,
        subset.tn + subset.fp,
    )
    assert full.auc > 0.84 and full.auc > subset.auc > 0.70


@pytest.fixture(scope="module")
def one_class_tables(spark, tmp_path_factory):
    rows_by_table = odd_data.make_edge_case_rows()
    rows_by_table["residue_pairs"] = [
        row for row in rows_by_table["residue_pairs"] if row[-1] != 0
    ]
    for name in ("raw_lines", "curated_lines"):
        rows_by_table[name] = [
            row for row in rows_by_table[name] if not (row[-1] or "").endswith("0")
        ]
    return odd_data.write_tables(tmp_path_factory.mktemp("one-class"), rows_by_table)


@pytest.mark.parametrize(
    ("query", "undefined"),
    [
        (models.boosting_round_curve, "train_loss"),
        (models.undersampling_effect, "auc"),
        (models.repeated_run_spread, "auc_stddev"),
        (models.unseen_protein_evaluation, "probability"),
        (models.score_candidates, "prediction"),
        (models.all_attributes_versus_six, "auc"),
        (streams.stream_refresh_model, "serving_batch_no"),
    ],
)
def test_results_are_null_when_a_class_is_absent(
    spark, one_class_tables, query, undefined
):
    assert {row[undefined] for row in query(spark, one_class_tables).collect()} == {
        None
    }
