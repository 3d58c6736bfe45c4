"""Tests for each classifier against NumPy reference implementations or standard MLlib usage."""

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml import classification
from pyspark.ml.feature import MinMaxScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import lit

from pairsift.functions.draws import DEFAULT_SEED, random_fraction
from pairsift.models import logistic, trees
from pairsift.models.base import Untrained
from pairsift.models.examples import SplitSpec, Examples, Split
from pairsift.models.logistic import Logistic, LogisticModel
from pairsift.models.naive_bayes import NaiveBayes
from pairsift.models.perceptron import PerceptronClassifier
from pairsift.models.predictor import Predictor
from pairsift.models.searches import SEARCHES, Search
from pairsift.models.trees import BoostedClassifier, ForestClassifier
from pairsift.models.tuning import (
    EvaluationMetrics,
    evaluate,
    evaluate_all,
    fit_grid,
    compute_log_losses,
    run_search,
)
from pairsift.operators import selection
from pairsift.operators.split import TEST, TRAIN, assign_random_split
from pairsift.plans.scoring import fit_predictor
from pairsift.sources.tables import read_table
from tests.support import (
    assert_rows_equal,
    make_labelled_df,
    compute_pairwise_auc,
    fit_reference_logistic,
    sigmoid,
)


@pytest.fixture(scope="module")
def arrays():
    """Return features and labels in which a third of the rows are duplicates of one row.

    The features are numeric, categorical (odd values indicate a contact), noise and constant.
    """
    rng = np.random.default_rng(1)
    features = np.column_stack(
        [*(rng.integers(0, size, 900) for size in (9, 4, 3)), np.full(900, 0.1)]
    )
    labels = (
        rng.random(900) < sigmoid(0.5 * features[:, 0] + 2 * (features[:, 1] % 2) - 3)
    ).astype(int)
    features[:300], labels[:300] = features[0], labels[0]
    return features, labels


@pytest.fixture(scope="module")
def rows(spark, arrays):
    return make_labelled_df(spark, *arrays, x1=4)


@pytest.fixture(scope="module")
def examples(rows):
    return Examples.of(rows)


def probabilities(model, df):
    return np.array(
        [
            row.probability
            for row in sorted(model.score(df).select("id", "probability").collect())
        ]
    )


def test_duplicate_rows_are_stored_once(arrays, examples):
    assert examples.counts.total == 900 == examples.one_by_one().count()
    assert examples.stored_rows == len(np.unique(np.column_stack(arrays), axis=0))


@pytest.mark.parametrize(
    ("penalty", "l1_share"), [(0.1, 0.9), (0.01, 0.6), (0.05, 0.0)]
)
def test_logistic_weights_match_reference_fit_on_expanded_rows(
    arrays, examples, penalty, l1_share
):
    intercept, weights = fit_reference_logistic(*arrays, penalty, l1_share)
    model = Logistic(penalty, l1_share).converged().fit(examples)
    assert [model.intercept, *model.weights] == pytest.approx(
        [intercept, *weights], abs=1e-5
    )
    assert model.weights[3] == 0


def test_logistic_weights_match_reference_on_large_balanced_data_with_duplicates(spark):
    rng = np.random.default_rng(4)
    labels = np.arange(150_000) % 2
    features = rng.normal(size=(len(labels), 8)) + 0.3 * labels[:, None]
    features[:50_000] = np.tile(features[:10], (5000, 1))
    intercept, weights = fit_reference_logistic(features, labels, 0.01, 0.6)
    model = (
        Logistic()
        .converged()
        .fit(Examples.of(make_labelled_df(spark, features, labels)))
    )
    assert [model.intercept, *model.weights] == pytest.approx(
        [intercept, *weights], abs=1e-5
    )


def test_long_and_short_vector_scoring_paths_match(arrays, rows, monkeypatch):
    model = LogisticModel(-1.0, [0.25, -0.5, 0.0, 2.0])
    for limit in (48, 1):
        monkeypatch.setattr(logistic, "MAX_WRITTEN_TERMS", limit)
        assert probabilities(model, rows) == pytest.approx(
            sigmoid(arrays[0] @ model.weights - 1)
        )


def test_metrics_count_duplicate_rows(arrays, rows, examples):
    (features, labels), model = arrays, LogisticModel(-2.1, [0.5, 0.25, 0.0, 0.0])
    scores = sigmoid(features @ model.weights + model.intercept)
    metrics = evaluate(model, examples)
    assert [metrics.tn, metrics.fp, metrics.fn, metrics.tp] == np.bincount(
        2 * labels + (scores > 0.5)
    ).tolist()
    assert metrics.auc == pytest.approx(
        compute_pairwise_auc(probabilities(model, rows), labels)
    )
    assert compute_log_losses([model], examples) == pytest.approx(
        [-np.log(np.where(labels, scores, 1 - scores)).mean()]
    )


def test_naive_bayes_matches_mllib(rows, examples):
    vectors_df = rows.select("id", array_to_vector(rows.features).alias("raw"), "label")
    scaled_df = (
        MinMaxScaler(inputCol="raw", outputCol="features")
        .fit(vectors_df)
        .transform(vectors_df)
    )
    mllib_rows = (
        classification.NaiveBayes(smoothing=0.4)
        .fit(scaled_df)
        .transform(scaled_df)
        .orderBy("id")
        .collect()
    )
    assert probabilities(NaiveBayes(0.4).fit(examples), rows) == pytest.approx(
        [row.probability[1] for row in mllib_rows]
    )


def test_naive_bayes_validation_scales_on_full_training_set(spark):
    rng = np.random.default_rng(2)
    features = rng.integers(0, 10, (300, 3)).astype(float)
    labels = (rng.random(300) < sigmoid(features[:, 0] - features[:, 1])).astype(int)
    random_values = (
        spark.range(300)
        .select(random_fraction(["id"], "validate", DEFAULT_SEED))
        .collect()
    )
    fit_mask = np.ravel(random_values) < 0.8
    features[np.argmin(fit_mask), 0] = -40

    scaled = (features - features.min(axis=0)) / np.ptp(features, axis=0)
    class_sums = [
        scaled[fit_mask & (labels == label)].sum(axis=0) + 1 for label in (0, 1)
    ]
    margins = scaled @ np.log(
        class_sums[1] / class_sums[1].sum() / (class_sums[0] / class_sums[0].sum())
    )
    split = Split.of(make_labelled_df(spark, features, labels), ["id"], lit(TRAIN))
    assert NaiveBayes().fit(split.fitting).lows[0] == -40
    auc = run_search(SEARCHES["naive_bayes"], split).validation_areas[NaiveBayes(1.0)]
    assert auc == pytest.approx(
        compute_pairwise_auc(margins[~fit_mask], labels[~fit_mask])
    )


def test_grid_search_forests_match_mllib_with_same_seed(rows):
    def to_vectors(df):
        return df.select(
            array_to_vector(df.features).alias("features", metadata=metadata), "label"
        )

    split = Split.balanced(rows, ["id"])
    metadata = rows.schema["features"].metadata
    fit_df = to_vectors(split.fitting.one_by_one())
    validation_df = to_vectors(split.validation.one_by_one())
    for classifier, auc in run_search(
        SEARCHES["forest_small"], split
    ).validation_areas.items():
        params = {"numTrees": classifier.num_trees, "maxDepth": classifier.max_depth}
        scored_rows = (
            classification.RandomForestClassifier(**params, seed=12345)
            .fit(fit_df)
            .transform(validation_df)
            .collect()
        )
        assert auc == pytest.approx(
            compute_pairwise_auc(
                *zip(*((row.probability[1], row.label) for row in scored_rows))
            )
        )


@pytest.mark.parametrize("n_features", [3, 40], ids=["short vectors", "long vectors"])
def test_forest_is_independent_of_parallelism_and_partitioning(
    spark, monkeypatch, n_features
):
    rng = np.random.default_rng(3)
    features = rng.integers(0, 20, (21_000, n_features))
    df = make_labelled_df(
        spark, features, rng.random(len(features)) < features[:, 0] / 20
    )
    scores = []
    for parallelism, input_df in ((2, df), (64, df.repartition(7))):
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        scores.append(
            probabilities(
                ForestClassifier(10, 3).fit(Examples.of(input_df)),
                df.filter("id < 200"),
            )
        )
    assert list(scores[0]) == list(scores[1])


def test_deep_trees_recover_positive_rates_of_heavily_duplicated_rows(spark):
    """The positive rates alternate, so a tree may need one level for each of the 20 values."""
    values, copy_index = np.divmod(np.arange(20_000), 1000)
    positive_rates = 0.4 + 0.2 * (values % 2)
    df = make_labelled_df(
        spark, values[:, None], copy_index < np.round(1000 * positive_rates)
    )
    assert probabilities(
        ForestClassifier(5, 20).fit(Examples.of(df)), df
    ) == pytest.approx(positive_rates, abs=0.03)


def test_truncated_boosted_model_matches_fit_with_fewer_iterations(rows, examples):
    classifiers = [
        classifier
        for classifier in SEARCHES["boosted_small"].settings
        if classifier.max_depth == 3
    ]
    for classifier, model in zip(classifiers, fit_grid(classifiers, examples)):
        assert classifier.covered_by(classifiers) == classifiers[-1]
        assert probabilities(model, rows) == pytest.approx(
            probabilities(classifier.fit(examples), rows)
        )
        assert (
            "Python"
            not in model.score(examples.rows)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )


@pytest.mark.parametrize(
    "classifier",
    [ForestClassifier(20, 1), BoostedClassifier(20, 1, step=0.5)],
    ids=repr,
)
def test_trees_weight_rows_by_duplicate_count(spark, classifier):
    """Each feature vector appears nine times with its first feature as the label, and once with the opposite label."""
    group_ids = np.repeat(np.arange(400), 10)
    features = np.column_stack([group_ids % 2, group_ids % 2 + group_ids / 1000])
    labels = (group_ids + (np.arange(4000) % 10 == 0)) % 2
    df = make_labelled_df(spark, features, labels)
    assert probabilities(classifier.fit(Examples.of(df)), df) == pytest.approx(
        0.1 + 0.8 * (group_ids % 2), abs=0.03
    )


@pytest.mark.parametrize(
    "n_categories", [4, 600], ids=["few categories", "more categories than merged rows"]
)
def test_boosting_on_weighted_rows_matches_expanded_rows(
    spark, arrays, monkeypatch, n_categories
):
    df = make_labelled_df(spark, *arrays, x1=n_categories)
    classifier = BoostedClassifier(3, 3)
    expected = probabilities(classifier.fit(Examples.of(df)), df)

    fit_inputs, fit_mllib = [], trees.fit_mllib
    monkeypatch.setattr(
        trees,
        "fit_mllib",
        lambda estimator, train_df: fit_inputs.append(train_df)
        or fit_mllib(estimator, train_df),
    )
    monkeypatch.setattr("pairsift.models.examples.MIN_WEIGHTED_ROWS", 30)
    assert probabilities(classifier.fit(Examples.of(df)), df) == pytest.approx(
        expected, abs=1e-12
    )
    row_weights = [row.copies for row in fit_inputs[0].collect() if row.copies]
    assert sum(row_weights) == 900 and max(row_weights) == 30 and len(row_weights) < 200


@pytest.mark.parametrize("n_categories", [6, 1000])
def test_single_split_separates_unordered_categories(spark, n_categories):
    categories = np.arange(60) % 6
    features = np.column_stack([np.append(categories, n_categories - 1), np.arange(61)])
    examples = Examples.of(
        make_labelled_df(spark, features, np.append(categories % 2, 1), x0=n_categories)
    )
    assert evaluate(BoostedClassifier(1, 1).fit(examples), examples).auc == 1


@pytest.mark.parametrize(
    "classifier", [ForestClassifier(5, 1), BoostedClassifier(1, 1)], ids=repr
)
def test_trees_handle_high_cardinality_features(spark, classifier):
    categories = np.arange(12_000) % 600
    examples = Examples.of(
        make_labelled_df(spark, categories[:, None], categories % 2, x0=600)
    )
    assert evaluate(classifier.fit(examples), examples).auc == 1


def test_trees_reject_too_many_categories(spark):
    df = make_labelled_df(
        spark, np.arange(2)[:, None], np.arange(2), x0=trees.MAX_CATEGORIES + 1
    )
    with pytest.raises(
        ValueError, match=f"x0 has {trees.MAX_CATEGORIES + 1} categories"
    ):
        ForestClassifier(1, 1).fit(Examples.of(df))


def test_importances_are_normalized_with_fewer_rows_than_categories(spark):
    df = make_labelled_df(
        spark, np.array([[0, 5], [1, 5], [2, 5], [3, 5]]), np.arange(4) % 2, x0=50
    )
    assert ForestClassifier(60, 2).fit(Examples.of(df)).importances == [1, 0]


def test_batched_splits_match_individual_splits(rows, monkeypatch):
    monkeypatch.setattr(selection, "BUCKET_BITS", 3)
    monkeypatch.setattr(selection, "MAX_SORTED_ROWS", 20)
    specs = [
        SplitSpec.random(["id"], 1),
        SplitSpec.random(["id"], 2),
        SplitSpec.without_test(rows.label == 1, 3),
    ]
    *random_splits, single_class_split = Split.for_each(rows, ["id"], specs)
    for seed, split in enumerate(random_splits, start=1):
        assert_rows_equal(split.rows, Split.balanced(rows, ["id"], seed).rows.collect())
    assert single_class_split.n_rows == 0


@pytest.mark.parametrize("n_features", [2, 40], ids=["short vectors", "long vectors"])
@pytest.mark.parametrize(
    "values", [[0, 1], [1, 1, 1, 1]], ids=["a row per class", "constant features"]
)
def test_all_classifiers_handle_degenerate_training_data(spark, n_features, values):
    features = np.repeat(np.array(values)[:, None], n_features, axis=1)
    labels = np.arange(len(values)) % 2
    examples = Examples.of(make_labelled_df(spark, features, labels, x1=14))
    classifiers = [
        ForestClassifier(2, 1),
        ForestClassifier(10, 2),
        BoostedClassifier(1, 2),
        BoostedClassifier(2, 2),
        PerceptronClassifier((3,)),
        Logistic(),
        NaiveBayes(),
    ]
    for metrics in evaluate_all(fit_grid(classifiers, examples), examples):
        assert metrics.tp + metrics.fn == metrics.tn + metrics.fp == len(values) // 2
        assert metrics.auc == 0.5 if len(set(values)) == 1 else metrics.auc >= 0.5


def test_single_class_returns_untrained_model(spark):
    examples = Examples.of(
        make_labelled_df(spark, np.arange(4).reshape(4, 1), np.ones(4))
    )
    assert Logistic().fit(examples) == Untrained()
    assert evaluate(Untrained(), examples) == EvaluationMetrics(
        fn=4, accuracy_pct=0, f1=0, recall=0
    )


def test_holdout_labels_do_not_leak_into_tuning_or_training(rows):
    split_col = assign_random_split(["id"])
    search = Search("two", Logistic, {"reg_param": (10.0, 0.01)})
    flipped_df = rows.withColumn(
        "label", ((split_col == TEST) != (rows.label == 1)).cast("int")
    )
    baseline, flipped = (
        run_search(search, Split.of(df, ["id"], split_col)) for df in (rows, flipped_df)
    )
    assert baseline.best == flipped.best == Logistic(0.01)
    assert baseline.validation_areas == pytest.approx(flipped.validation_areas)
    assert baseline.model.weights == pytest.approx(flipped.model.weights)
    assert baseline.test.auc == pytest.approx(1 - flipped.test.auc)


def test_grid_search_selects_first_candidate_on_tie(rows):
    result = run_search(
        Search("flat", Logistic, {"reg_param": (20.0, 10.0, 30.0)}),
        Split.balanced(rows, ["id"]),
    )
    assert set(result.validation_areas.values()) == {0.5} and result.best == Logistic(
        20.0
    )


def test_only_boosting_and_naive_bayes_reuse_fits_within_grid():
    fit_counts = {
        name: (
            len(search.settings),
            len(
                {
                    classifier.covered_by(search.settings)
                    for classifier in search.settings
                }
            ),
        )
        for name, search in SEARCHES.items()
    }
    assert fit_counts == {
        "forest_small": (9, 9),
        "forest_large": (9, 9),
        "boosted_small": (9, 3),
        "boosted_large": (9, 3),
        "perceptron": (3, 3),
        "logistic_a": (9, 9),
        "logistic_b": (9, 9),
        "naive_bayes": (6, 1),
    }


@pytest.mark.parametrize(
    "classifier",
    [
        Logistic(),
        NaiveBayes(),
        ForestClassifier(10, 2),
        BoostedClassifier(2, 2),
        PerceptronClassifier((3,), max_iterations=3),
    ],
    ids=repr,
)
def test_predictor_save_and_load_preserves_scores(
    spark, odd_tables, tmp_path, classifier
):
    predictor = fit_predictor(
        read_table(spark, odd_tables, "residue_pairs"), "pair_id", classifier
    )
    predictor.save(f"{tmp_path}/model")
    candidates_df = read_table(spark, odd_tables, "candidate_pairs")
    scored_rows = predictor.predict(candidates_df, with_margin=True).collect()
    assert {
        (row.probability is None, row.raw_score is None) for row in scored_rows
    } == {(True, True), (False, False)}
    assert_rows_equal(
        Predictor.load(spark, f"{tmp_path}/model").predict(
            candidates_df, with_margin=True
        ),
        scored_rows,
    )
