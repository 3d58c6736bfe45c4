"""Fit the serving model and write prediction tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from pairsift.models.base import Classifier, predicted_class
from pairsift.models.examples import Examples
from pairsift.models.logistic import Logistic
from pairsift.models.predictor import Predictor
from pairsift.models.tuning import MODEL_INDEX, fit_grid, score_all
from pairsift.operators.balance import undersample
from pairsift.operators.category_index import CategoryIndex
from pairsift.operators.features import build_labelled_vectors
from pairsift.operators.selection import RowOrder
from pairsift.operators.split import TEST, TRAIN, assign_hash_split
from pairsift.sources.store import write_table
from pairsift.sources.tables import SCHEMAS
from pairsift.spec import (
    CONTACT_FEATURES,
    LABEL,
    PREDICTION,
    PROBABILITY,
    RAW_SCORE,
    FeatureSpec,
)

SERVING_CLASSIFIER = Logistic().converged()


def fit_predictor(
    pairs: DataFrame,
    key: str,
    classifier: Classifier = SERVING_CLASSIFIER,
    spec: FeatureSpec = CONTACT_FEATURES,
) -> Predictor:
    """Fit a predictor on the usable pairs, undersampled in ``key`` order, with no holdout set."""
    index = CategoryIndex.fit(pairs, spec.categorical_columns)
    balanced = undersample(
        build_labelled_vectors(pairs, spec, index, [key]), RowOrder.by_id(key)
    )
    return Predictor(spec, index, classifier.fit(Examples.of(balanced)))


def store_candidate_scores(
    candidates: DataFrame, model_folder: str, path: str, with_margin: bool = False
) -> DataFrame:
    """Drop exact duplicates, score the candidates with a saved model, and store them without the feature columns."""
    predictor = Predictor.load(candidates.sparkSession, model_folder)
    return write_table(
        predictor.predict(candidates.distinct(), with_margin).drop(
            *predictor.spec.columns
        ),
        path,
    )


def store_test_scores(
    labelled: DataFrame, key: str, classifiers: Mapping[str, Classifier], path: str
) -> DataFrame:
    """Store each classifier's test set predictions, after undersampling in ``key`` order and splitting by key hash."""
    scores = _compute_test_scores(
        labelled, key, classifiers, keep=[], with_margin=False
    )
    return write_table(
        scores.select("model_name", key, LABEL, PROBABILITY, predicted_class()), path
    )


def store_score_log(
    labelled: DataFrame, classifiers: Mapping[str, Classifier], path: str
) -> DataFrame:
    """Store test set predictions with their raw margins, using the ``scored_pairs`` schema the leaderboard expects."""
    scores = _compute_test_scores(
        labelled, "pair_id", classifiers, keep=["protein_id"], with_margin=True
    )
    now = lit(datetime.now(UTC).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    prediction = when(col(RAW_SCORE) > 0, 1.0).otherwise(0.0)
    score_log = scores.withColumns({"scored_at": now, PREDICTION: prediction})
    return write_table(
        score_log.select(*StructType.fromDDL(SCHEMAS["scored_pairs"]).names), path
    )


def _compute_test_scores(
    labelled: DataFrame,
    key: str,
    classifiers: Mapping[str, Classifier],
    keep: Sequence[str],
    with_margin: bool,
) -> DataFrame:
    balanced = undersample(labelled, RowOrder.by_id(key))
    split_col = assign_hash_split(key)
    models = fit_grid(
        list(classifiers.values()), Examples.of(balanced.filter(split_col == TRAIN))
    )
    scores = score_all(
        models, balanced.filter(split_col == TEST), [key, *keep, LABEL], with_margin
    )
    return scores.withColumn("model_name", lit(list(classifiers))[col(MODEL_INDEX)])
