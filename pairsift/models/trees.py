"""MLlib random forests and gradient-boosted trees. Both train on all examples and use one bin per category."""

from __future__ import annotations

import threading
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.ml.classification import (
    GBTClassifier,
    ProbabilisticClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, explode, expr, lit

from pairsift.functions.columns import double, sum_of
from pairsift.functions.draws import DEFAULT_SEED
from pairsift.models.base import Classifier, Model, Scorer, Scores
from pairsift.models.examples import Examples
from pairsift.models.mllib import VECTOR_COLUMN, MllibModel, fit_mllib, with_vector
from pairsift.operators.copies import COPIES
from pairsift.operators.features import FEATURES
from pairsift.runtime import cache_capacity
from pairsift.spec import LABEL

TREE_BINS = 32
# MLlib allows 256 MB of statistics per group of nodes being split, and a node needs 32 bytes per category.
MAX_CATEGORIES = (256 << 20) // 32
# At this depth and above, sending the current trees to every task costs more than caching or checkpointing.
DEEP_TREE_DEPTH = 9
# In a deep forest, MLlib caches each row's node IDs for this many levels.
CACHED_LEVELS = 3
ROW_OBJECT_BYTES = 100


def _fit_trees(
    estimator: RandomForestClassifier | GBTClassifier,
    examples: Examples,
    rows: DataFrame,
) -> ProbabilisticClassificationModel:
    """Fit with one bin per category. ``rows`` holds the ``examples``, either exploded or weighted by ``COPIES``."""
    layout = examples.layout
    for index, arity in layout.arities.items():
        if arity > MAX_CATEGORIES:
            raise ValueError(
                f"{layout.names[index]} has {arity} categories; tree models take {MAX_CATEGORIES} at most"
            )
    max_arity = max(layout.arities.values(), default=0)

    if max_arity > examples.stored_rows and (n_missing := max_arity - rows.count()) > 0:
        # MLlib requires at least as many rows as categories. Pad with zero-weight rows, which cannot form a node.
        padding_df = rows.orderBy(FEATURES, LABEL).limit(1).drop(COPIES)
        padding_df = padding_df.withColumn(
            COPIES, explode(array_repeat(lit(0), n_missing))
        )
        rows = (
            rows if COPIES in rows.columns else rows.withColumn(COPIES, lit(1))
        ).unionByName(padding_df)
        estimator.setMinWeightFractionPerNode(
            0.5 / max(max_arity, examples.counts.total)
        )
    if COPIES in rows.columns:
        estimator.setWeightCol(COPIES)
    return fit_mllib(estimator.setMaxBins(max(TREE_BINS, max_arity)), rows)


class ForestModel(MllibModel):
    """A fitted random forest. The margin is the votes for label 1 minus the votes for label 0."""

    @property
    def importances(self) -> list[float]:
        """Normalised impurity-based feature importances; all 0 if no tree has a split."""
        return self.fitted.featureImportances.toArray().tolist()


@dataclass(frozen=True)
class ForestClassifier(Classifier):
    """A random forest. A row's predicted probability is the mean fraction of label 1 in the leaves it reaches."""

    num_trees: int
    max_depth: int
    seed: int = DEFAULT_SEED

    def _fit(self, examples: Examples) -> Model:
        estimator = RandomForestClassifier(
            numTrees=self.num_trees,
            maxDepth=self.max_depth,
            seed=self.seed,
            cacheNodeIds=self._keeps_nodes(examples),
        )
        return ForestModel(
            _fit_trees(estimator, examples, examples.one_by_one(with_vector))
        )

    def extra_cache_bytes(self, examples: Examples) -> int:
        return self._cache_bytes(examples, self._keeps_nodes(examples))

    def _keeps_nodes(self, examples: Examples) -> bool:
        """Return whether to cache node IDs. Caching yields the same trees but spills rows to disk if memory is low."""
        capacity = cache_capacity(examples.rows.sparkSession)
        return (
            self.max_depth >= DEEP_TREE_DEPTH
            and self._cache_bytes(examples, with_nodes=True) <= capacity
        )

    def _cache_bytes(self, examples: Examples, with_nodes: bool) -> int:
        """Estimate the cache size in bytes.

        Each row holds an integer per feature and, for each tree, a bootstrap count and any cached node IDs.
        """
        per_tree = 1 + (CACHED_LEVELS if with_nodes else 0)
        return examples.counts.total * (
            ROW_OBJECT_BYTES
            + 4 * (len(examples.layout.names) + per_tree * self.num_trees)
        )


@dataclass(frozen=True, eq=False)
class BoostedModel(MllibModel):
    """Fitted gradient-boosted trees that support staged prediction with fewer boosting rounds."""

    # Calling transform() on a tree writes its parameters to the JVM, which is not thread-safe.
    _applying: threading.Lock = field(default_factory=threading.Lock, repr=False)

    @cached_property
    def _weighted_trees(self) -> list[tuple[DecisionTreeRegressionModel, float]]:
        prefix = self.fitted.getRawPredictionCol()
        trees = (
            tree.setPredictionCol(f"{prefix}_{i}")
            for i, tree in enumerate(self.fitted.trees)
        )
        return [
            (tree.setFeaturesCol(VECTOR_COLUMN), weight)
            for tree, weight in zip(trees, self.fitted.treeWeights)
        ]

    def scores_after(self, n_steps: int, df: DataFrame) -> Scores:
        """Score with the first ``n_steps`` trees, reusing any per-tree prediction columns already in ``df``."""
        weighted_trees = self._weighted_trees[:n_steps]
        existing_cols = set(df.columns)
        df = with_vector(df)
        with self._applying:
            for tree, _ in weighted_trees:
                if tree.getPredictionCol() not in existing_cols:
                    df = tree.transform(df)
        # The weighted sum of the tree predictions is half the log-odds.
        weighted_sum = sum_of(
            [
                f"{tree.getPredictionCol()} * {double(weight)}"
                for tree, weight in weighted_trees
            ]
        )
        return Scores.from_log_odds(df, 2 * expr(weighted_sum))


@dataclass(frozen=True, eq=False)
class _TruncatedBoostedScorer(Scorer):
    model: BoostedModel
    n_steps: int

    def scores(self, df: DataFrame) -> Scores:
        return self.model.scores_after(self.n_steps, df)


@dataclass(frozen=True)
class BoostedClassifier(Classifier):
    """Gradient boosting with ``num_rounds`` trees, each fitted to the current residuals, and learning rate ``step``."""

    num_rounds: int
    max_depth: int
    seed: int = DEFAULT_SEED
    step: float = 0.1

    def _fit(self, examples: Examples) -> Model:
        estimator = GBTClassifier(
            maxIter=self.num_rounds,
            maxDepth=self.max_depth,
            seed=self.seed,
            stepSize=self.step,
            checkpointInterval=2 if self.max_depth >= DEEP_TREE_DEPTH else 10,
        )
        return BoostedModel(_fit_trees(estimator, examples, examples.weighted()))

    def covered_by(self, candidates: Sequence[Classifier]) -> Classifier:
        """Return the otherwise identical classifier with the most rounds.

        Boosting only appends trees, so the longest fit contains all shorter ones.
        """
        boosted = (
            other for other in candidates if isinstance(other, BoostedClassifier)
        )
        compatible = (
            other
            for other in boosted
            if replace(other, num_rounds=self.num_rounds) == self
        )
        return max([self, *compatible], key=lambda classifier: classifier.num_rounds)

    def taken_from(self, model: Model) -> Scorer:
        return (
            _TruncatedBoostedScorer(model, self.num_rounds)
            if isinstance(model, BoostedModel)
            else model
        )
