"""Named hyperparameter grids available to the model job."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pairsift.models.base import Classifier
from pairsift.models.logistic import Logistic
from pairsift.models.naive_bayes import NaiveBayes
from pairsift.models.perceptron import PerceptronClassifier
from pairsift.models.trees import BoostedClassifier, ForestClassifier


@dataclass(frozen=True, eq=False)
class Search:
    """A hyperparameter ``grid`` for the classifier type ``kind``. ``fixed`` parameters apply to every combination."""

    name: str
    kind: type[Classifier]
    grid: Mapping[str, Sequence[Any]]
    fixed: Mapping[str, Any] = field(default_factory=dict)

    @property
    def settings(self) -> list[Classifier]:
        """One classifier per combination, in grid order with the last hyperparameter varying fastest."""
        combinations = itertools.product(*self.grid.values())
        return [
            self.kind(**dict(zip(self.grid, values)), **self.fixed)
            for values in combinations
        ]

    def describe(self, classifier: Classifier) -> str:
        return ", ".join(f"{name}={getattr(classifier, name)}" for name in self.grid)


# Built-in grids, with fixed seeds for the tree ensembles.
SEARCHES = {
    search.name: search
    for search in (
        Search(
            "forest_small",
            ForestClassifier,
            {"num_trees": (5, 10, 20), "max_depth": (2, 3, 6)},
            {"seed": 12345},
        ),
        Search(
            "forest_large",
            ForestClassifier,
            {"num_trees": (10, 30, 60), "max_depth": (3, 6, 12)},
            {"seed": 2021},
        ),
        Search(
            "boosted_small",
            BoostedClassifier,
            {"num_rounds": (5, 10, 15), "max_depth": (2, 3, 9)},
            {"seed": 2021},
        ),
        Search(
            "boosted_large",
            BoostedClassifier,
            {"num_rounds": (10, 15, 20), "max_depth": (3, 6, 12)},
            {"seed": 2021},
        ),
        Search("perceptron", PerceptronClassifier, {"hidden": ((3,), (9, 3), (5,))}),
        Search(
            "logistic_a",
            Logistic,
            {"reg_param": (0.1, 0.01, 0.001), "elastic_net": (0.5, 0.6, 0.8)},
        ),
        Search(
            "logistic_b",
            Logistic,
            {"reg_param": (0.1, 0.01, 0.001), "elastic_net": (0.6, 0.7, 0.9)},
        ),
        Search(
            "naive_bayes", NaiveBayes, {"smoothing": (0.0, 0.2, 0.4, 0.6, 0.8, 1.0)}
        ),
    )
}

DEFAULT_SEARCH = SEARCHES["logistic_b"]
