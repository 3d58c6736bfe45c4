"""Retrain the model as curated lines accumulate and serve the best-performing one."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from pairsift.functions.draws import DEFAULT_SEED
from pairsift.models.base import DECISION_THRESHOLD
from pairsift.models.predictor import Predictor
from pairsift.models.searches import DEFAULT_SEARCH, Search
from pairsift.operators import roc
from pairsift.operators.copies import (
    COPIES,
    deduplicate_with_counts,
    expand_with_content_key,
)
from pairsift.operators.lines import is_trainable, parse_curated
from pairsift.operators.split import TEST, assign_random_split
from pairsift.plans.training import train_on_rows
from pairsift.runtime import cached
from pairsift.sources.files import StepStore, read_json, write_json
from pairsift.sources.store import AppendTable, read_folders, write_scratch_table
from pairsift.spec import CONTACT_FEATURES, PROBABILITY, FeatureSpec
from pairsift.streaming.job import StreamJob, batch_name

log = logging.getLogger(__name__)

# Step name suffix for a second decision on the last batch, so that it sorts after the first.
_CLOSING = "_closing"
_HISTORY = (
    "batch_no bigint, usable_rows bigint, unusable_lines bigint, outcome string, best_setting string, "
    "candidate_auc double, incumbent_auc double, serving_batch_no bigint"
)


@dataclass(frozen=True)
class RefreshDecision:
    """The refresh result for one batch. ``outcome`` is "waited" (too few new rows to train), "kept" or "replaced"."""

    batch_no: int | None = None
    usable_rows: int = 0
    unusable_lines: int = 0
    rows_at_last_training: int = 0
    serving_batch_no: int | None = None
    serving_model: str | None = None
    outcome: str = "waited"
    best_setting: str | None = None
    candidate_auc: float | None = None
    incumbent_auc: float | None = None


class ModelRefresh(StreamJob):
    """Trains a candidate model on all valid lines so far and promotes it if its ROC AUC exceeds the incumbent's.

    Both models are evaluated on the same test set. Split assignments are stable as more rows arrive, so neither
    model has trained on any test row. Lines that cannot be trained on are counted and available via ``quarantined``.

    By default, every batch with valid rows triggers retraining. With ``min_growth`` above 0, a running stream defers
    retraining until the row count has grown by that fraction, and ``catch_up`` retrains at the end if rows are pending.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        search: Search = DEFAULT_SEARCH,
        min_growth: float = 0.0,
        seed: int = DEFAULT_SEED,
        spec: FeatureSpec = CONTACT_FEATURES,
    ) -> None:
        super().__init__(spark, folder)
        self.search = search
        self.min_growth = min_growth
        self.seed = seed
        self.spec = spec
        self._rows = AppendTable(
            spark, f"{self.folder}/rows", spec.schema.add(COPIES, "long")
        )
        self._decisions = StepStore(spark, f"{self.folder}/decisions")

    def history(self) -> DataFrame:
        """Return the latest decision for each batch. Counts are cumulative."""
        by_batch = {
            step.removesuffix(_CLOSING): folder
            for step, folder in self._decisions.finished().items()
        }
        paths = [f"{folder}/decision.json" for folder in by_batch.values()]
        return (
            self.spark.read.json(paths, _HISTORY)
            if paths
            else read_folders(self.spark, [], _HISTORY)
        )

    def quarantined(self) -> DataFrame:
        """Return the original input lines that could not be used for training."""
        return self._quarantine().read()

    def serving_folder(self) -> str | None:
        """Return the path of the best model so far, or None if no model has been trained and evaluated yet."""
        relative_path = self._last_decision().serving_model
        return relative_path and f"{self._decisions.folder}/{relative_path}"

    def catch_up(self, stream_df: DataFrame) -> None:
        super().catch_up(stream_df)
        latest = self._last_decision()
        if latest.usable_rows > latest.rows_at_last_training:
            self._decisions.once(
                batch_name(latest.batch_no) + _CLOSING,
                lambda folder: self._decide(latest, folder, 0),
            )

    def _quarantine(self) -> AppendTable:
        return AppendTable(
            self.spark, f"{self.folder}/quarantine", self._stored_schema()
        )

    def _last_decision(self) -> RefreshDecision:
        latest = self._decisions.latest()
        return (
            RefreshDecision(**read_json(self.spark, f"{latest}/decision.json"))
            if latest
            else RefreshDecision()
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        def write_batch_once(batch_df: DataFrame, batch_no: int) -> None:
            self._decisions.once(
                batch_name(batch_no),
                lambda folder: self._store(batch_df, batch_no, folder),
            )

        # Changing the seed would leak the incumbent's training rows into the test set.
        StepStore(self.spark, self.folder).require_settings(
            seed=self.seed, spec=asdict(self.spec)
        )
        self._store_schema(stream_df.schema)
        return parse_curated(stream_df, self.spec).writeStream.foreachBatch(
            write_batch_once
        )

    def _store(self, batch_df: DataFrame, batch_no: int, folder: str) -> None:
        with cached(batch_df) as parsed_df:
            valid_df = parsed_df.filter(is_trainable(self.spec)).select(
                *self.spec.schema.names
            )
            counts_df = self._rows.append(deduplicate_with_counts(valid_df), batch_no)
            invalid_df = self._quarantine().append(
                parsed_df.filter(~is_trainable(self.spec)), batch_no
            )
        previous = self._last_decision()
        decision = RefreshDecision(
            batch_no,
            previous.usable_rows + counts_df.agg(zeroifnull(F.sum(COPIES))).first()[0],
            previous.unusable_lines + invalid_df.count(),
            previous.rows_at_last_training,
            previous.serving_batch_no,
            previous.serving_model,
        )
        self._decide(decision, folder, self.min_growth)

    def _decide(
        self, decision: RefreshDecision, folder: str, min_growth: float
    ) -> None:
        if decision.usable_rows > decision.rows_at_last_training * (1 + min_growth):
            decision = self._challenge(decision, f"{folder}/model")
        log.info("%s", decision)
        write_json(self.spark, f"{folder}/decision.json", asdict(decision))

    def _challenge(
        self, decision: RefreshDecision, model_folder: str
    ) -> RefreshDecision:
        counts_df = (
            self._rows.read()
            .groupBy(*self.spec.schema.names)
            .agg(F.sum(COPIES).alias(COPIES))
        )
        df = expand_with_content_key(write_scratch_table(counts_df, "counted-rows"))
        training = train_on_rows(df, df.columns, [self.search], self.seed, self.spec)
        [result] = training.results
        predictors = (
            {"candidate": training.predictor(result)}
            if training.train.minority_size
            else {}
        )
        if serving_path := self.serving_folder():
            predictors["incumbent"] = Predictor.load(self.spark, serving_path)
        aucs = _compute_test_aucs(
            predictors, df.filter(assign_random_split(df.columns, self.seed) == TEST)
        )

        candidate_auc = aucs.get("candidate")
        incumbent_auc = aucs.get("incumbent")
        should_promote = candidate_auc is not None and (
            incumbent_auc is None or candidate_auc > incumbent_auc
        )
        if should_promote:
            predictors["candidate"].save(model_folder)
            relative_path = model_folder.removeprefix(f"{self._decisions.folder}/")
            decision = replace(
                decision,
                serving_batch_no=decision.batch_no,
                serving_model=relative_path,
            )
        return replace(
            decision,
            rows_at_last_training=decision.usable_rows,
            outcome="replaced" if should_promote else "kept",
            best_setting=self.search.describe(result.best),
            candidate_auc=candidate_auc,
            incumbent_auc=incumbent_auc,
        )


def _compute_test_aucs(
    predictors: dict[str, Predictor], test_df: DataFrame
) -> dict[str, float | None]:
    """Return each model's ROC AUC on the full test set. Rows with unseen categories score at the decision threshold."""
    if not predictors:
        return {}
    scored_dfs = (
        model.predict(test_df).withColumn("rival", lit(name))
        for name, model in predictors.items()
    )
    all_scores_df = reduce(DataFrame.unionByName, scored_dfs).fillna(
        DECISION_THRESHOLD, [PROBABILITY]
    )
    return {
        row.rival: row.auc
        for row in roc.compute_exact_auc(
            all_scores_df, ["rival"], PROBABILITY
        ).collect()
    }
