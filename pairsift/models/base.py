"""Base interfaces for classifiers and fitted models."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from pairsift.functions.metrics import sigmoid
from pairsift.models.examples import Examples
from pairsift.spec import PREDICTION, PROBABILITY

DECISION_THRESHOLD = 0.5


def predicted_class() -> Column:
    """Return the ``PREDICTION`` column: 1 if the probability exceeds 0.5, 0 if not, and null if it is null."""
    return (col(PROBABILITY) > DECISION_THRESHOLD).cast("int").alias(PREDICTION)


class Scores(NamedTuple):
    """The positive-class ``probability`` and raw ``margin``, plus a ``frame`` with the intermediate columns they use."""

    frame: DataFrame
    probability: Column
    margin: Column

    @classmethod
    def from_log_odds(cls, df: DataFrame, log_odds: Column) -> Scores:
        return cls(df, sigmoid(log_odds), log_odds)


class Scorer(ABC):
    """Interface for predicting probabilities, implemented by fitted models and their submodels."""

    @abstractmethod
    def scores(self, df: DataFrame) -> Scores:
        """Compute scores for rows with complete feature vectors. The margin is the log-odds, except for forests."""

    def score(
        self,
        df: DataFrame,
        output_col: str = PROBABILITY,
        margin_col: str | None = None,
    ) -> DataFrame:
        """Add the positive-class probability as ``output_col``, and the raw margin as ``margin_col`` if given."""
        result = self.scores(df)
        new_columns = {output_col: result.probability} | (
            {margin_col: result.margin} if margin_col else {}
        )
        return result.frame.withColumns(new_columns).drop(
            *set(result.frame.columns) - set(df.columns)
        )


class Model(Scorer):
    """A fitted classifier that can be saved. Subclasses are dataclasses, by default with JSON-serializable fields."""

    def store(self, model_dir: str) -> dict[str, Any]:
        """Write any file artifacts to ``model_dir`` and return the remaining state as JSON-serializable values."""
        return asdict(self)

    @classmethod
    def restore(cls, model_dir: str, state: dict[str, Any]) -> Model:
        """Load a model saved by ``store``."""
        return cls(**state)


@dataclass(frozen=True)
class Untrained(Model):
    """Placeholder model returned when the training data is missing a class. All probabilities are null."""

    def scores(self, df: DataFrame) -> Scores:
        return Scores.from_log_odds(df, lit(None).cast("double"))


class Classifier(ABC):
    """A model type with one hyperparameter configuration. Subclasses are frozen dataclasses of their hyperparameters."""

    def fit(self, examples: Examples) -> Model:
        return self._fit(examples) if examples.counts.minority_size else Untrained()

    @abstractmethod
    def _fit(self, examples: Examples) -> Model:
        """Fit a model on examples that include both classes."""

    def extra_cache_bytes(self, examples: Examples) -> int:
        """Estimate the bytes cached on executors during fitting, when that far exceeds the training data size."""
        return 0

    def covered_by(self, param_grid: Sequence[Classifier]) -> Classifier:
        """Return the classifier in ``param_grid`` whose model contains this one's, so grid search need not fit both."""
        return self

    def taken_from(self, model: Model) -> Scorer:
        """Extract this classifier's submodel from the ``model`` fitted by its ``covered_by`` classifier."""
        return model
