"""Streaming jobs that maintain report tables: class balance, daily model metrics and ROC AUC.

None of them uses a watermark, because rows must be counted no matter how late they arrive.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, floor, substring_index, to_date, when
from pyspark.sql.streaming import DataStreamWriter

from pairsift.functions import metrics
from pairsift.functions.fields import SEPARATOR, as_binary_label, has_field_count
from pairsift.operators import roc
from pairsift.operators.balance import IS_LABELLED, count_classes, with_balance_stats
from pairsift.operators.evaluation import filter_evaluable_rows
from pairsift.sources.store import KeyedTable
from pairsift.spec import CONTACT_FEATURES, LABEL, PREDICTION, PROBABILITY, FeatureSpec
from pairsift.streaming.arrivals import deduplicate_stream
from pairsift.streaming.job import StreamJob, drain

# A power of two, so that multiplying a probability by it is exact in floating point.
PROBABILITY_BINS = 4096


class _ReportJob(StreamJob):
    def __init__(
        self, spark: SparkSession, folder: str, schema: str, keys: Sequence[str]
    ) -> None:
        super().__init__(spark, folder)
        self._table = KeyedTable(spark, f"{self.folder}/report", schema, keys)

    @abstractmethod
    def _store(self, batch_df: DataFrame, batch_no: int) -> None:
        """Update the report table with the output of one micro-batch."""

    def _to_report(
        self, aggregated_df: DataFrame, output_mode: str
    ) -> DataStreamWriter:
        def write_batch_once(batch_df: DataFrame, batch_no: int) -> None:
            if self._table.has(batch_no):
                drain(batch_df)
            else:
                self._store(batch_df, batch_no)

        return aggregated_df.writeStream.outputMode(output_mode).foreachBatch(
            write_batch_once
        )

    def report(self) -> DataFrame:
        """Return the report as of the last committed batch."""
        return self._table.read()


class ClassBalanceReport(_ReportJob):
    """Counts rows per class in a stream of curated data lines. The streaming state is just three counters."""

    def __init__(
        self, spark: SparkSession, folder: str, spec: FeatureSpec = CONTACT_FEATURES
    ) -> None:
        schema = "negatives bigint, positives bigint, other_lines bigint, minority_size bigint, imbalance double"
        super().__init__(spark, folder, schema, keys=[])
        self.spec = spec

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        last_field = substring_index("line", SEPARATOR, -1)
        label = when(
            has_field_count("line", len(self.spec.file_header)),
            as_binary_label(last_field),
        )
        unlabelled_count = count_if(col(LABEL).isNull()).alias("other_lines")
        return self._to_report(
            stream_df.select(label.alias(LABEL)).agg(
                *count_classes(), unlabelled_count
            ),
            "complete",
        )

    def _store(self, batch_df: DataFrame, batch_no: int) -> None:
        self._table.replace(with_balance_stats(batch_df), batch_no)


class DailyModelReport(_ReportJob):
    """Computes confusion counts, F1 and recall per model and day from a stream of scored pairs.

    Exact duplicates are counted once. Each batch upserts only the days it affects.
    """

    state_on_disk = True

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = "model_name string, scored_on date, tp bigint, fp bigint, tn bigint, fn bigint, f1 double, recall double"
        super().__init__(spark, folder, schema, keys=["model_name", "scored_on"])

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return self._to_report(
            deduplicate_stream(filter_evaluable_rows(stream_df, PREDICTION)), "update"
        )

    def _store(self, batch_df: DataFrame, batch_no: int) -> None:
        counts_df = batch_df.groupBy(
            "model_name", to_date("scored_at").alias("scored_on")
        ).agg(*metrics.outcome_counts())
        totals_df = self._table.plus(counts_df.drop("correct"))
        self._table.upsert(
            totals_df.selectExpr("*", metrics.F1, metrics.RECALL), batch_no
        )


class RunningAucReport(_ReportJob):
    """Estimates each model's ROC AUC from a stream of scored pairs, keeping two counts per probability bin as state.

    The only source of error is that a positive and a negative in the same bin are treated as a tie.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = (
            "model_name string, negatives bigint, positives bigint, auc_estimate double"
        )
        super().__init__(spark, folder, schema, keys=["model_name"])

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        valid_df = stream_df.filter(f"{IS_LABELLED} AND {PROBABILITY} BETWEEN 0 AND 1")
        binned_df = valid_df.withColumn(
            "bin", floor(col(PROBABILITY) * PROBABILITY_BINS)
        )
        return self._to_report(
            roc.count_by_score(binned_df, ["model_name"], "bin"), "complete"
        )

    def _store(self, batch_df: DataFrame, batch_no: int) -> None:
        auc_df = roc.compute_auc_from_counts(
            batch_df, ["model_name"], max_scores=PROBABILITY_BINS + 1
        )
        self._table.replace(auc_df.withColumnRenamed("auc", "auc_estimate"), batch_no)
