"""Persistent leaderboard that ranks models by the ROC AUC of their latest scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, desc_nulls_last, lit

from pairsift.operators.evaluation import (
    filter_evaluable_rows,
    get_max_per_key,
    compute_metrics_with_auc,
)
from pairsift.operators.ordering import with_row_number
from pairsift.sources.store import KeyedTable
from pairsift.spec import LABEL, PREDICTION, RAW_SCORE

_SCHEMA = "model_name string, n_pairs bigint, accuracy_pct double, f1 double, recall double, auc double, place int"


class Leaderboard:
    """A stored table with one row per model. ``place`` ranks by descending ROC AUC, with ties broken by name."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(spark, path, _SCHEMA, ["model_name"])

    def read(self) -> DataFrame:
        return self._table.read()

    def update(self, score_log: DataFrame) -> None:
        """Upsert a row for every model in the score log, using only the latest score for each pair.

        Existing models that are absent from the log keep their metrics, but are re-ranked with the others.
        """
        latest_scores = get_max_per_key(
            filter_evaluable_rows(score_log, PREDICTION, RAW_SCORE),
            keys=["model_name", "pair_id"],
            by=["scored_at", RAW_SCORE, PREDICTION, LABEL],
        )
        new_metrics = compute_metrics_with_auc(
            latest_scores, ["model_name"], RAW_SCORE
        ).withColumnRenamed("n_rows", "n_pairs")
        all_metrics = new_metrics.withColumn("is_fresh", lit(True)).unionByName(
            self.read(), allowMissingColumns=True
        )
        latest_metrics = get_max_per_key(
            all_metrics,
            ["model_name"],
            ["is_fresh", "n_pairs", "accuracy_pct", "f1", "recall", "auc"],
        )
        self._table.upsert(
            with_row_number(
                latest_metrics, [], [desc_nulls_last("auc"), asc("model_name")], "place"
            )
        )
