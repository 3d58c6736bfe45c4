"""Large training sets are partitioned and sorted to speed up tree training, without dropping any examples."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col

from pairsift.models import trees
from pairsift.models.examples import Examples
from pairsift.models.trees import ForestClassifier
from pairsift.operators.balance import ClassCounts
from tests.support import assert_rows_equal, make_labelled_df


@pytest.fixture(scope="module")
def rows(spark):
    """Return labelled rows with feature cardinalities 20, 2 and 5. A third are duplicates of a single row."""
    rng = np.random.default_rng(6)
    features = np.column_stack(
        [rng.integers(0, cardinality, 900) for cardinality in (20, 2, 5)]
    )
    labels = rng.random(900) < features[:, 0] / 20
    features[:300], labels[:300] = features[0], labels[0]
    return make_labelled_df(spark, features, labels)


@pytest.fixture
def as_if_large(monkeypatch):
    monkeypatch.setattr("pairsift.models.examples.MAX_UNSORTED_EXAMPLES", 100)
    monkeypatch.setattr("pairsift.models.examples.MIN_WEIGHTED_ROWS", 30)
    monkeypatch.setattr("pairsift.models.examples.PARTITION_ROWS_STEP", 50)


def get_tree_splits(model):
    return [tree.toDebugString.splitlines()[1:] for tree in model.trees]


@pytest.mark.parametrize("laid_out", [Examples.one_by_one, Examples.weighted])
def test_partitions_are_sorted_and_independent_of_input_partitioning(
    rows, as_if_large, laid_out
):
    partitions, partitions_after_shuffle = (
        laid_out(Examples.of(df)).rdd.glom().collect()
        for df in (rows, rows.repartition(7))
    )
    assert partitions == partitions_after_shuffle and len(partitions) > 1
    for partition in partitions:
        keys_by_cardinality = [
            (row.features[1], row.features[2], row.features[0]) for row in partition
        ]
        assert keys_by_cardinality == sorted(keys_by_cardinality)
    expanded_rows = [
        (row.features, row.label)
        for partition in partitions
        for row in partition
        for _ in range(row.asDict().get("copies", 1))
    ]
    assert_rows_equal(rows.select("features", "label"), expanded_rows)


def test_forest_on_sorted_examples_matches_mllib(rows, as_if_large):
    examples = Examples.of(rows)
    vectors_df = examples.one_by_one().select(
        array_to_vector(col("features")).alias("features"), "label"
    )
    mllib_model = RandomForestClassifier(numTrees=3, maxDepth=4, seed=1).fit(vectors_df)
    assert get_tree_splits(
        ForestClassifier(3, 4, seed=1).fit(examples).fitted
    ) == get_tree_splits(mllib_model)


@pytest.mark.parametrize(
    ("n_rows", "expected"),
    [(100_000, 4), (2_000_000, 12), (10_000_000, 24), (10**10, 5000)],
)
def test_partitions_are_filled_before_more_are_added(rows, n_rows, expected):
    assert (
        replace(
            Examples.of(rows), counts=ClassCounts(n_rows // 2, n_rows // 2)
        ).n_partitions
        == expected
    )


def test_low_cache_capacity_disables_node_id_cache_without_changing_deep_forest(
    rows, monkeypatch
):
    examples = Examples.of(rows)
    forest = ForestClassifier(3, trees.DEEP_TREE_DEPTH)
    model_with_cache = forest.fit(examples).fitted
    required_bytes = forest.extra_cache_bytes(examples)

    monkeypatch.setattr(trees, "cache_capacity", lambda session: required_bytes - 1)
    model_without_cache = forest.fit(examples).fitted
    assert forest.extra_cache_bytes(examples) < required_bytes
    assert (
        model_with_cache.getCacheNodeIds() and not model_without_cache.getCacheNodeIds()
    )
    assert get_tree_splits(model_without_cache) == get_tree_splits(model_with_cache)
