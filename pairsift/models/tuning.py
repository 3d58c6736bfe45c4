"""Hyperparameter tuning: fit a grid, select the best setting on the validation set, and evaluate it on the test set."""

from __future__ import annotations

import itertools
import logging
import math
import time
from collections import ChainMap
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, lit, posexplode, when

from pairsift.models.base import Classifier, Model, Scorer, predicted_class
from pairsift.models.examples import Examples, Split
from pairsift.models.searches import Search
from pairsift.operators.copies import COPIES
from pairsift.operators.evaluation import compute_metrics_with_auc
from pairsift.runtime import cache_capacity, concurrently, checkpoint_reliably
from pairsift.spec import LABEL, PREDICTION, PROBABILITY, RAW_SCORE

log = logging.getLogger(__name__)

MODEL_INDEX = "model_no"
SCORES = "scores"
CONFUSION_SCHEMA = "tp bigint, fp bigint, tn bigint, fn bigint"
METRICS_SCHEMA = (
    f"{CONFUSION_SCHEMA}, accuracy_pct double, f1 double, recall double, auc double"
)


@dataclass(frozen=True)
class EvaluationMetrics:
    """Classification metrics for a model on one dataset. Undefined ratios are None."""

    tp: int = 0
    fp: int = 0
    tn: int = 0
    fn: int = 0
    accuracy_pct: float | None = None
    f1: float | None = None
    recall: float | None = None
    auc: float | None = None


@dataclass(frozen=True, eq=False)
class SearchResult:
    """Grid search result. ``model`` is ``best`` refitted on the full training set; ``test`` holds its test metrics."""

    search: Search
    validation_areas: dict[Classifier, float | None]
    best: Classifier
    model: Model
    test: EvaluationMetrics
    elapsed_seconds: float

    def summary(self) -> dict[str, Any]:
        """Return a report row summarizing the search."""
        return {
            "search_name": self.search.name,
            "best_setting": self.search.describe(self.best),
            **asdict(self.best),
            **asdict(self.test),
            "elapsed_seconds": self.elapsed_seconds,
        }

    def by_setting(self) -> list[dict[str, Any]]:
        """Return one report row per setting. Only the best setting includes test metrics."""
        return [
            {**asdict(setting), "validation_auc": auc, "chosen": setting == self.best}
            | (asdict(self.test) if setting == self.best else {})
            for setting, auc in self.validation_areas.items()
        ]


def _get_fit_parallelism(
    settings: Sequence[Classifier], datasets: Sequence[Examples]
) -> int:
    """Return how many fits to run concurrently. Fits that together exceed the cache capacity spill to disk."""
    cache_sizes = sorted(
        (
            setting.extra_cache_bytes(examples)
            for setting in settings
            for examples in datasets
        ),
        reverse=True,
    )
    capacity = cache_capacity(datasets[0].rows.sparkSession)
    max_cached_fits = sum(
        total <= capacity for total in itertools.accumulate(cache_sizes)
    )
    return max(
        1, min(max_cached_fits, *(examples.concurrent_fits() for examples in datasets))
    )


def fit_grid(settings: Sequence[Classifier], examples: Examples) -> list[Scorer]:
    """Return a scorer per setting. A setting covered by another is derived from that model instead of being fitted."""
    settings_by_parent: dict[Classifier, list[Classifier]] = {}
    # Grids list their most expensive settings last; start those first to reduce the wait for stragglers.
    for setting in reversed(settings):
        settings_by_parent.setdefault(setting.covered_by(settings), []).append(setting)

    def fit_group(parent: Classifier) -> dict[Classifier, Scorer]:
        model = parent.fit(examples)
        members = settings_by_parent[parent]
        return (
            {parent: model}
            if members == [parent]
            else {member: member.taken_from(model) for member in members}
        )

    parallelism = _get_fit_parallelism(list(settings_by_parent), [examples])
    scorers = ChainMap(
        *concurrently(
            examples.rows.sparkSession, fit_group, settings_by_parent, parallelism
        )
    )
    return [scorers[setting] for setting in settings]


def fit_per_dataset(
    classifier: Classifier, datasets: Sequence[Examples]
) -> list[Model]:
    """Fit the classifier on each dataset."""
    parallelism = _get_fit_parallelism([classifier], datasets)
    return concurrently(
        datasets[0].rows.sparkSession, classifier.fit, datasets, parallelism
    )


def fit_and_evaluate(
    classifier: Classifier, splits: Sequence[Split]
) -> list[EvaluationMetrics]:
    """Fit the classifier on each split's training set and return its test metrics."""
    models = fit_per_dataset(classifier, [split.train for split in splits])
    model_test_pairs = zip(models, (split.test for split in splits))
    return concurrently(
        splits[0].rows.sparkSession, lambda pair: evaluate(*pair), model_test_pairs
    )


def score_as_arrays(
    scorers: Sequence[Scorer],
    rows: DataFrame,
    keep: Sequence[str],
    with_margin: bool = False,
) -> DataFrame:
    """Return the ``keep`` columns and ``SCORES``, an array of each scorer's probability, in a single pass.

    If ``with_margin`` is set, also return the margins as an array in ``RAW_SCORE``.
    """
    probabilities, margins = [], []
    for scorer in scorers:
        rows, probability, margin = scorer.scores(rows)
        probabilities.append(probability)
        margins.append(margin)
    arrays = {SCORES: probabilities} | ({RAW_SCORE: margins} if with_margin else {})
    return rows.select(
        *keep, *(array(*values).alias(name) for name, values in arrays.items())
    )


def _explode_scores(scores_df: DataFrame) -> DataFrame:
    return scores_df.select(
        "*", posexplode(SCORES).alias(MODEL_INDEX, PROBABILITY)
    ).drop(SCORES)


def score_all(
    scorers: Sequence[Scorer],
    rows: DataFrame,
    keep: Sequence[str],
    with_margin: bool = False,
) -> DataFrame:
    """Return ``keep``, ``MODEL_INDEX`` (the index in ``scorers``) and the scores per row and scorer, in a single pass.

    The scores are checkpointed eagerly. Otherwise every downstream stage would ship the models to its tasks again.
    """
    scores_df = _explode_scores(
        checkpoint_reliably(score_as_arrays(scorers, rows, keep, with_margin))
    )
    return (
        scores_df.withColumn(RAW_SCORE, col(RAW_SCORE)[col(MODEL_INDEX)])
        if with_margin
        else scores_df
    )


def evaluate_all(
    scorers: Sequence[Scorer], examples: Examples
) -> list[EvaluationMetrics]:
    """Evaluate every scorer on the same examples. An untrained model predicts 0 and has no AUC."""
    scores_df = score_all(scorers, examples.rows, [LABEL, COPIES])
    predictions_df = scores_df.withColumn(
        PREDICTION, coalesce(predicted_class(), lit(0))
    )
    metrics_df = compute_metrics_with_auc(
        predictions_df,
        [MODEL_INDEX],
        PROBABILITY,
        COPIES,
        max_scores=examples.stored_rows,
    )
    metrics_by_model = {
        model_index: EvaluationMetrics(*values)
        for model_index, *values in metrics_df.select(
            MODEL_INDEX, *asdict(EvaluationMetrics())
        ).collect()
    }
    return [
        metrics_by_model.get(model_index, EvaluationMetrics())
        for model_index in range(len(scorers))
    ]


def evaluate(scorer: Scorer, examples: Examples) -> EvaluationMetrics:
    return evaluate_all([scorer], examples)[0]


def compute_log_losses(
    scorers: Sequence[Scorer], examples: Examples
) -> list[float | None]:
    """Return each scorer's mean log loss (natural log) on the same examples, or None if there are no examples."""
    likelihood = expr(f"if({LABEL} = 1, {PROBABILITY}, 1 - {PROBABILITY})")
    loss = when(likelihood == 0, math.inf).otherwise(-F.log(likelihood))
    scores_df = _explode_scores(
        score_as_arrays(scorers, examples.rows, [LABEL, COPIES])
    )
    loss_by_model = dict(
        scores_df.groupBy(MODEL_INDEX)
        .agg(F.sum(loss * col(COPIES)) / F.sum(COPIES))
        .collect()
    )
    return [loss_by_model.get(model_index) for model_index in range(len(scorers))]


def run_search(search: Search, split: Split) -> SearchResult:
    """Select the setting with the highest validation AUC (the first on a tie), then refit and test it."""
    start_time = time.perf_counter()
    settings = search.settings
    validation_metrics = evaluate_all(
        fit_grid(settings, split.fitting), split.validation
    )
    aucs = {
        setting: metrics.auc for setting, metrics in zip(settings, validation_metrics)
    }
    best = max(
        settings,
        key=lambda setting: -math.inf if aucs[setting] is None else aucs[setting],
    )
    model = best.fit(split.train)
    result = SearchResult(
        search,
        aucs,
        best,
        model,
        evaluate(model, split.test),
        time.perf_counter() - start_time,
    )
    log.info(
        "%s chose %s in %.1f s: %s",
        search.name,
        search.describe(best),
        result.elapsed_seconds,
        result.test,
    )
    return result
