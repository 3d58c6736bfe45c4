"""Score a stream of pairs with a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from pairsift.models.predictor import Predictor
from pairsift.sources.store import AppendTable, KeyedTable
from pairsift.spec import PROBABILITY
from pairsift.streaming.arrivals import deduplicate_stream
from pairsift.streaming.job import StreamJob, drain

_PREDICTIONS_SCHEMA = (
    "pair_id bigint, protein_id bigint, probability double, prediction int"
)
_TOTALS_SCHEMA = (
    "protein_id bigint, n_pairs bigint, n_scored bigint, expected_contacts double"
)


class CandidateScoring(StreamJob):
    """Appends deduplicated, scored pairs to ``predictions`` and upserts expected contacts per protein to ``totals``."""

    state_on_disk = True

    def __init__(self, spark: SparkSession, folder: str, model_folder: str) -> None:
        super().__init__(spark, folder)
        self.predictor = Predictor.load(spark, model_folder)
        self.predictions = AppendTable(
            spark, f"{self.folder}/predictions", _PREDICTIONS_SCHEMA
        )
        self.totals = KeyedTable(
            spark, f"{self.folder}/totals", _TOTALS_SCHEMA, ["protein_id"]
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        pairs_df = deduplicate_stream(
            stream_df.select("pair_id", "protein_id", *self.predictor.spec.columns)
        )
        return pairs_df.writeStream.outputMode("update").foreachBatch(self._store)

    def _store(self, batch_df: DataFrame, batch_no: int) -> None:
        scored_df = self.predictions.append(
            self.predictor.predict(batch_df),
            batch_no,
            if_present=lambda: drain(batch_df),
        )
        batch_totals_df = scored_df.groupBy("protein_id").agg(
            count("*").alias("n_pairs"),
            count(PROBABILITY).alias("n_scored"),
            zeroifnull(F.sum(PROBABILITY)).alias("expected_contacts"),
        )
        self.totals.upsert(self.totals.plus(batch_totals_df), batch_no)
