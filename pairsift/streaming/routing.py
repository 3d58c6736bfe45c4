"""Streaming jobs that route each incoming row to one of a few output partitions.

The jobs are stateless and do not shuffle. All destinations of a job are partitions of a single file sink, so the
input is read once and each batch is committed to all of them atomically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, when
from pyspark.sql.streaming import DataStreamWriter

from pairsift.operators.balance import count_classes
from pairsift.operators.features import is_usable
from pairsift.operators.lines import ACCEPTED, HAS_CLASS, parse_features
from pairsift.operators.split import TEST, TRAIN, assign_hash_split
from pairsift.runtime import create_report_df
from pairsift.sources.header import Header
from pairsift.sources.store import read_folders
from pairsift.spec import CONTACT_FEATURES, Features, FeatureSpec
from pairsift.streaming.job import StreamJob

DESTINATION = "destination"
CURATED, QUARANTINE = "curated", "quarantine"


class _RoutingJob(StreamJob):
    def _to_folders(self, routed_df: DataFrame) -> DataStreamWriter:
        self._store_schema(routed_df.schema)
        return (
            routed_df.writeStream.format("parquet")
            .partitionBy(DESTINATION)
            .option("path", f"{self.folder}/rows")
        )

    def rows(self) -> DataFrame:
        """Return all rows from committed batches, including the ``DESTINATION`` column."""
        return read_folders(self.spark, [f"{self.folder}/rows"], self._stored_schema())

    def read(self, destination: str) -> DataFrame:
        """Return the rows for one destination. The other partitions are pruned."""
        return self.rows().filter(col(DESTINATION) == destination).drop(DESTINATION)


class RawLineCuration(_RoutingJob):
    """Routes accepted raw lines to ``CURATED`` as typed columns and rejected ones unchanged to ``QUARANTINE``.

    Other input columns, such as the line ID and source file, are passed through.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        header: Header,
        spec: Features = CONTACT_FEATURES,
    ) -> None:
        super().__init__(spark, folder)
        self.header = header
        self.spec = header.spec_for(spec)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        is_valid = col(ACCEPTED)
        routed_df = parse_features(stream_df, self.header, self.spec).withColumns(
            {
                DESTINATION: when(is_valid, CURATED).otherwise(QUARANTINE),
                "line": when(~is_valid, col("line")),
            }
        )
        return self._to_folders(routed_df.drop(ACCEPTED, HAS_CLASS))

    def curated(self) -> DataFrame:
        return self.read(CURATED).drop("line")

    def quarantined(self) -> DataFrame:
        return self.read(QUARANTINE).drop(*self.spec.schema.names)


class SplitRouting(_RoutingJob):
    """Routes labelled pairs to the train or test partition by key hash, and invalid ones to ``QUARANTINE``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str,
        spec: FeatureSpec = CONTACT_FEATURES,
    ) -> None:
        super().__init__(spark, folder)
        self.key = key
        self.spec = spec

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        destination = when(is_usable(self.spec), assign_hash_split(self.key)).otherwise(
            QUARANTINE
        )
        return self._to_folders(stream_df.withColumn(DESTINATION, destination))

    def report(self) -> DataFrame:
        """Compute the row count, class counts and key range of each of the three partitions from the output files."""
        key_range = F.min(self.key).alias(f"min_{self.key}"), F.max(self.key).alias(
            f"max_{self.key}"
        )
        stats_df = (
            self.rows()
            .groupBy(DESTINATION)
            .agg(count("*").alias("n_rows"), *count_classes(), *key_range)
        )
        destination_rows = ({DESTINATION: name} for name in (TRAIN, TEST, QUARANTINE))
        destinations_df = create_report_df(
            self.spark, destination_rows, f"{DESTINATION} string"
        )
        return destinations_df.join(broadcast(stats_df), DESTINATION, "left").fillna(
            0, ["n_rows", "negatives", "positives"]
        )
