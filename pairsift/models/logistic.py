"""Elastic-net logistic regression."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, expr, lit, zip_with

from pairsift.functions.columns import array_literal, double, sum_of
from pairsift.models.base import Classifier, Model, Scores
from pairsift.models.examples import Examples
from pairsift.models.mllib import fit_mllib
from pairsift.operators.copies import COPIES
from pairsift.operators.features import FEATURES

# Longer sums use a loop, because the unrolled expression would be too large for the JVM to compile.
MAX_WRITTEN_TERMS = 48


@dataclass(frozen=True)
class LogisticModel(Model):
    """A model whose log-odds of label 1 are ``intercept`` plus the dot product of the features and ``weights``."""

    intercept: float
    weights: Sequence[float]

    def log_odds(self) -> Column:
        products = [
            f"{FEATURES}[{i}] * {double(weight)}"
            for i, weight in enumerate(self.weights)
            if weight
        ]
        if len(products) <= MAX_WRITTEN_TERMS:
            return expr(sum_of([double(self.intercept), *products]))
        terms = zip_with(
            FEATURES,
            array_literal(list(self.weights), "array<double>"),
            lambda x, weight: x * weight,
        )
        return aggregate(terms, lit(self.intercept), lambda acc, term: acc + term)

    def scores(self, df: DataFrame) -> Scores:
        return Scores.from_log_odds(df, self.log_odds())


@dataclass(frozen=True)
class Logistic(Classifier):
    """Two-class multinomial logistic regression on standardised features; ``elastic_net`` is the L1 ratio."""

    reg_param: float = 0.01
    elastic_net: float = 0.6
    max_iterations: int = 100
    tolerance: float = 1e-6

    def converged(self) -> Logistic:
        """Return a copy with stricter stopping criteria, so the weights converge as well as the ranking."""
        return replace(self, max_iterations=1000, tolerance=1e-12)

    def penalty(self, model: LogisticModel, stddevs: Sequence[float]) -> float:
        """Return the regularisation term added to the mean log loss, given each feature's sample standard deviation.

        Each of the two classes gets half of each weight, so the squared term is divided by 4.
        """
        scaled = [
            abs(weight * stddev) for weight, stddev in zip(model.weights, stddevs)
        ]
        return self.reg_param * sum(
            self.elastic_net * coef + (1 - self.elastic_net) * coef**2 / 4
            for coef in scaled
        )

    def _fit(self, examples: Examples) -> Model:
        """Fit a binomial model with half the L2 penalty, which has the same optimum as the multinomial model.

        This is cheaper and avoids a silent failure in MLlib's multinomial solver: with exactly balanced classes
        and some heavily weighted rows, it can start from an infinite loss and return all-zero coefficients.
        """
        inflation = _stddev_inflation_factor(examples)
        l1 = self.reg_param * self.elastic_net / inflation
        l2 = self.reg_param * (1 - self.elastic_net) / 2 / inflation**2
        estimator = LogisticRegression(
            family="binomial",
            weightCol=COPIES,
            regParam=l1 + l2,
            elasticNetParam=l1 / (l1 + l2) if l1 else 0.0,
            maxIter=self.max_iterations,
            tol=self.tolerance,
        )
        model = fit_mllib(estimator, examples.rows)
        return LogisticModel(model.intercept, model.coefficients.toArray().tolist())


def _stddev_inflation_factor(examples: Examples) -> float:
    """Return the factor by which MLlib overestimates standard deviations by not treating weights as row counts.

    Dividing it out of the penalty gives exactly the same model as fitting on one row per example.
    """
    n_rows = examples.counts.total
    return math.sqrt((n_rows - 1) / (n_rows - examples.squared_copies / n_rows))
