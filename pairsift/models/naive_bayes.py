"""Multinomial naive Bayes on features scaled to [0, 1].

Scaling is needed because the model requires non-negative features and profile scores can be negative.
Per-class sums are sufficient statistics, so two aggregations fit the model for all smoothing values,
and scoring is a plain column expression.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsift.functions.columns import double, sum_of
from pairsift.models.base import Classifier, Model, Scores, Untrained
from pairsift.models.examples import Examples
from pairsift.operators.copies import COPIES
from pairsift.operators.features import FEATURES, FeatureRanges
from pairsift.spec import LABEL


def _min_max_scale(
    lows: Sequence[float | None], highs: Sequence[float | None]
) -> list[str]:
    """Return SQL expressions that scale and clip each feature to [0, 1]. Constant features map to 0.5."""
    scaled_exprs = (
        (
            "0.5D"
            if low == high
            else f"({FEATURES}[{i}] - {double(low)}) / {double(high - low)}"
        )
        for i, (low, high) in enumerate(zip(lows, highs))
    )
    return [f"least(greatest({expr}, 0D), 1D)" for expr in scaled_exprs]


@dataclass(frozen=True)
class NaiveBayesModel(Model):
    """A fitted model holding the feature ranges, plus the row count and scaled feature sums for labels 0 and 1."""

    lows: Sequence[float | None]
    highs: Sequence[float | None]
    class_rows: Sequence[int]
    class_sums: Sequence[Sequence[float]]
    smoothing: float = 1.0

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        smoothing: float = 1.0,
        weight_col: str | None = None,
        ranges: FeatureRanges | None = None,
    ) -> NaiveBayesModel:
        """Fit on labelled vectors, optionally weighted by the occurrence counts in ``weight_col``.

        Features are scaled by ``ranges``, which defaults to the ranges in ``df``. A missing class has counts of 0.
        """
        lows, highs = ranges or FeatureRanges.of(df)
        class_rows = [0, 0]
        class_sums = [[0.0] * len(lows), [0.0] * len(lows)]
        aggs = (
            F.expr(f"sum({expr} * {weight_col or 1})")
            for expr in ["1L", *_min_max_scale(lows, highs)]
        )
        for label, n_rows, *sums in df.groupBy(LABEL).agg(*aggs).collect():
            class_rows[label], class_sums[label] = n_rows, sums
        return cls(lows, highs, class_rows, class_sums, smoothing)

    def with_smoothing(self, smoothing: float) -> NaiveBayesModel:
        return replace(self, smoothing=smoothing)

    @property
    def labels(self) -> list[int]:
        """The labels present in the training data."""
        return [label for label, n_rows in enumerate(self.class_rows) if n_rows]

    def log_prior(self, label: int) -> float:
        return _smoothed_log_probability(
            self.class_rows[label],
            sum(self.class_rows),
            len(self.labels),
            self.smoothing,
        )

    def log_weights(self, label: int) -> list[float]:
        """Return each feature's smoothed log probability given ``label``, or -inf where the probability is 0."""
        sums = self.class_sums[label]
        return [
            _smoothed_log_probability(feature_sum, sum(sums), len(sums), self.smoothing)
            for feature_sum in sums
        ]

    def scores(self, df: DataFrame) -> Scores:
        if not self.labels:
            return Untrained().scores(df)
        terms = [double(self.log_prior(1) - self.log_prior(0))]
        for expr, logp0, logp1 in zip(
            _min_max_scale(self.lows, self.highs),
            self.log_weights(0),
            self.log_weights(1),
        ):
            if logp0 != logp1:
                # Without smoothing a probability can be 0. Treat 0 * log(0) as 0, since 0 ** 0 is 1.
                terms.append(f"nanvl({expr} * {double(logp1 - logp0)}, 0D)")
        return Scores.from_log_odds(df, F.expr(f"nanvl({sum_of(terms)}, 0D)"))


def _smoothed_log_probability(
    count: float, total: float, n_outcomes: int, smoothing: float
) -> float:
    return (
        math.log((count + smoothing) / (total + n_outcomes * smoothing))
        if count + smoothing
        else -math.inf
    )


@dataclass(frozen=True)
class NaiveBayes(Classifier):
    """Multinomial naive Bayes with additive ``smoothing``. Features are scaled by the full training set's ranges."""

    smoothing: float = 1.0

    def _fit(self, examples: Examples) -> Model:
        return NaiveBayesModel.fit(
            examples.rows, self.smoothing, COPIES, examples.split.train_ranges
        )

    def covered_by(self, candidates: Sequence[Classifier]) -> Classifier:
        """Return the default classifier. The sums do not depend on smoothing, so all candidates can share one fit."""
        return NaiveBayes()

    def taken_from(self, model: Model) -> Model:
        return (
            model.with_smoothing(self.smoothing)
            if isinstance(model, NaiveBayesModel)
            else model
        )
