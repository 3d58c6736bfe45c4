"""Compare perceptrons fitted on deduplicated, weighted rows with MLlib fits on the same examples expanded."""

import numpy as np
import pytest
from pyspark import SparkContext

from pairsift.models import perceptron
from pairsift.models.examples import Examples
from pairsift.models.lbfgs import minimise
from pairsift.models.perceptron import PerceptronClassifier
from tests.support import make_labelled_df, sigmoid


@pytest.fixture(scope="module")
def rows(spark):
    """Return full blocks of examples so MLlib weights them equally. A third are duplicates of a single row."""
    rng = np.random.default_rng(5)
    n_rows = 3 * perceptron.BLOCK_ROWS
    features = rng.integers(-2, 3, (n_rows, 3))
    labels = rng.random(n_rows) < sigmoid(
        features[:, 0] * features[:, 1] + features[:, 2]
    )
    features[: n_rows // 3], labels[: n_rows // 3] = features[0], labels[0]
    return make_labelled_df(spark, features, labels)


@pytest.mark.parametrize("hidden", [(3,), (9, 3)], ids=str)
def test_deduplicated_fit_matches_mllib_weights_without_expanding_rows(
    rows, monkeypatch, hidden
):
    classifier = PerceptronClassifier(hidden, max_iterations=15)
    examples = Examples.of(rows)
    mllib_weights = classifier.fit(examples).fitted.weights.toArray()

    monkeypatch.setattr(perceptron, "MAX_UNMERGED_EXAMPLES", 100)
    monkeypatch.delattr(Examples, "one_by_one")
    assert classifier.fit(examples).fitted.weights.toArray() == pytest.approx(
        mllib_weights, abs=1e-7
    )


def test_deduplicated_fit_is_independent_of_parallelism_and_input_partitioning(
    rows, monkeypatch
):
    monkeypatch.setattr(perceptron, "MAX_UNMERGED_EXAMPLES", 100)
    monkeypatch.setattr("pairsift.models.examples.MERGED_PARTITION_VALUES", 200)
    weights = []
    for parallelism, df in ((2, rows), (64, rows.repartition(7))):
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        weights.append(
            PerceptronClassifier((3,), max_iterations=2)
            .fit(Examples.of(df))
            .fitted.weights
        )
    assert weights[0] == weights[1]


def test_lbfgs_converges_to_rosenbrock_minimum():
    def rosenbrock(point):
        x, y = point
        return (1 - x) ** 2 + 100 * (y - x**2) ** 2, np.array(
            [2 * (x - 1) - 400 * x * (y - x**2), 200 * (y - x**2)]
        )

    assert minimise(rosenbrock, np.array([-1.2, 1.0]), 100) == pytest.approx([1, 1])
    assert list(minimise(rosenbrock, np.ones(2), 100)) == [1, 1]
