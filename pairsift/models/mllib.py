"""Helpers for fitting and applying MLlib classifiers on labelled feature vectors."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.ml import classification
from pyspark.ml.classification import (
    ProbabilisticClassificationModel,
    ProbabilisticClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pairsift.models.base import Model, Scores
from pairsift.operators.features import FEATURES, FeatureLayout
from pairsift.runtime import get_shared_folder
from pairsift.spec import LABEL

VECTOR_COLUMN = "_vector"
# Declaring the two classes saves MLlib a pass over the labels.
_BINARY_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def fit_mllib(
    estimator: ProbabilisticClassifier, rows: DataFrame
) -> ProbabilisticClassificationModel:
    """Fit on labelled vectors. Output columns get unique names so multiple models can score the same DataFrame."""
    train_df = with_vector(rows).select(
        col(VECTOR_COLUMN).alias(
            VECTOR_COLUMN, metadata=FeatureLayout.of(rows).metadata()
        ),
        col(LABEL).cast("double").alias(LABEL, metadata=_BINARY_METADATA),
        *rows.drop(FEATURES, VECTOR_COLUMN, LABEL).columns,
    )
    # MLlib truncates the lineage of long fits only if the session has a checkpoint directory.
    get_shared_folder(rows.sparkSession)
    model = estimator.setFeaturesCol(VECTOR_COLUMN).setLabelCol(LABEL).fit(train_df)
    suffix = uuid.uuid4().hex[:12]
    return (
        model.setProbabilityCol(f"_probabilities_{suffix}")
        .setRawPredictionCol(f"_raw_{suffix}")
        .setPredictionCol("")
    )


def with_vector(df: DataFrame) -> DataFrame:
    """Add the features as an MLlib vector in ``VECTOR_COLUMN``, unless the column already exists."""
    return (
        df
        if VECTOR_COLUMN in df.columns
        else df.withColumn(VECTOR_COLUMN, array_to_vector(col(FEATURES)))
    )


@dataclass(frozen=True, eq=False)
class MllibModel(Model):
    """A wrapper around a model returned by ``fit_mllib``."""

    fitted: ProbabilisticClassificationModel

    def scores(self, df: DataFrame) -> Scores:
        output_cols = self.fitted.getProbabilityCol(), self.fitted.getRawPredictionCol()
        scored_df = (
            df
            if output_cols[0] in df.columns
            else self.fitted.transform(with_vector(df))
        )
        probabilities, raw = (vector_to_array(col(name)) for name in output_cols)
        return Scores(scored_df, probabilities[1], raw[1] - raw[0])

    def store(self, path: str) -> dict[str, Any]:
        self.fitted.save(f"{path}/mllib")
        return {"type": type(self.fitted).__name__}

    @classmethod
    def restore(cls, path: str, metadata: dict[str, Any]) -> MllibModel:
        return cls(getattr(classification, metadata["type"]).load(f"{path}/mllib"))
