"""A fitted model bundled with the preprocessing needed to score new rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, col, lit, when

from pairsift.models.base import Model, Untrained, predicted_class
from pairsift.models.logistic import LogisticModel
from pairsift.models.mllib import MllibModel
from pairsift.models.naive_bayes import NaiveBayesModel
from pairsift.models.trees import BoostedModel, ForestModel
from pairsift.operators.category_index import CategoryIndex
from pairsift.operators.features import (
    FEATURES,
    has_all_features,
    has_known_categories,
    with_features,
)
from pairsift.sources.files import read_json, write_json
from pairsift.spec import PROBABILITY, RAW_SCORE, FeatureSpec

_MODEL_CLASSES = {
    model_cls.__name__: model_cls
    for model_cls in (
        BoostedModel,
        ForestModel,
        LogisticModel,
        MllibModel,
        NaiveBayesModel,
        Untrained,
    )
}


@dataclass(frozen=True, eq=False)
class Predictor:
    """A fitted ``model`` with the feature ``spec`` and category ``index`` used to train it."""

    spec: FeatureSpec
    index: CategoryIndex
    model: Model

    def predict(self, df: DataFrame, with_margin: bool = False) -> DataFrame:
        """Add ``probability`` and ``prediction`` columns, plus ``raw_score`` if ``with_margin`` is set.

        All are null for rows with a null, NaN or infinite feature, or a category missing from the index.
        """
        features_df = with_features(df, self.spec, self.index)
        flagged_df = features_df.withColumn(
            "_complete", has_all_features(self.spec) & has_known_categories(features_df)
        )
        is_complete = col("_complete")
        # Score incomplete rows as zero vectors, since handling them separately would require a second scan.
        zeros = array_repeat(lit(0.0), len(self.spec.attributes))
        scores = self.model.scores(
            flagged_df.withColumn(
                FEATURES, when(is_complete, col(FEATURES)).otherwise(zeros)
            )
        )
        score_cols = ({RAW_SCORE: scores.margin} if with_margin else {}) | {
            PROBABILITY: scores.probability
        }
        masked_cols = (
            when(is_complete, score).alias(name) for name, score in score_cols.items()
        )
        return scores.frame.select(*df.columns, *masked_cols).select(
            "*", predicted_class()
        )

    def save(self, path: str) -> None:
        """Save to a new directory. Metadata is written last so a partially saved model cannot be loaded."""
        self.index.save(f"{path}/category_index")
        metadata = {
            "attributes": self.spec.attributes,
            "categorical": self.spec.categorical,
            "kind": type(self.model).__name__,
            "details": self.model.store(path),
        }
        write_json(self.index.table.sparkSession, f"{path}/model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Predictor:
        metadata = read_json(spark, f"{path}/model.json")
        return cls(
            FeatureSpec(tuple(metadata["attributes"]), tuple(metadata["categorical"])),
            CategoryIndex.load(spark, f"{path}/category_index"),
            _MODEL_CLASSES[metadata["kind"]].restore(path, metadata["details"]),
        )
