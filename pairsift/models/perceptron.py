"""Multilayer perceptrons."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark import StorageLevel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.linalg import Vectors

from pairsift.functions.draws import DEFAULT_SEED
from pairsift.models.base import Classifier, Model
from pairsift.models.examples import Examples
from pairsift.models.lbfgs import minimise
from pairsift.models.mllib import MllibModel, fit_mllib
from pairsift.models.network_loss import mean_loss, pack_blocks

# Rows stacked into each matrix. MLlib gives a partition's final partial block the same weight as a full one.
BLOCK_ROWS = 256
# MLlib's perceptron does not support sample weights, but its tasks start faster than Python tasks. Up to this many
# examples, that outweighs the benefit of deduplication.
MAX_UNMERGED_EXAMPLES = 1 << 19


@dataclass(frozen=True)
class PerceptronClassifier(Classifier):
    """A network with one input per feature, ``hidden`` sigmoid layers and two outputs."""

    hidden: tuple[int, ...]
    seed: int = DEFAULT_SEED
    max_iterations: int = 100

    def layers(self, n_features: int) -> list[int]:
        return [n_features, *self.hidden, 2]

    def _fit(self, examples: Examples) -> Model:
        layers = self.layers(len(examples.layout.names))
        estimator = MultilayerPerceptronClassifier(
            layers=layers,
            maxIter=self.max_iterations,
            seed=self.seed,
            blockSize=BLOCK_ROWS,
        )
        if examples.counts.total <= MAX_UNMERGED_EXAMPLES:
            return MllibModel(fit_mllib(estimator, examples.one_by_one()))

        # With maxIter=0, MLlib only initialises weights from the seed or wraps the supplied ones, so any row works.
        estimator = estimator.setMaxIter(0)
        dummy_df = examples.rows.limit(1)
        initial_weights = fit_mllib(estimator, dummy_df).weights.toArray()
        blocks = pack_blocks(examples.merged()).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            weights = minimise(
                partial(mean_loss, blocks, layers), initial_weights, self.max_iterations
            )
        finally:
            blocks.unpersist()
        return MllibModel(
            fit_mllib(estimator.setInitialWeights(Vectors.dense(weights)), dummy_df)
        )
