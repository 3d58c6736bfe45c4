"""Base class and helpers for streaming jobs: state directory layout and query startup."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from pairsift.runtime import default_settings, is_local
from pairsift.sources.files import StepStore
from pairsift.sources.store import CONCURRENT_WRITER_CONF, read_schema, write_schema

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count for progress metrics adds an extra lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and outputs in ``folder``.

    A job restarted on the same folder resumes from its checkpoint without losing or duplicating rows.
    """

    # Enables the RocksDB state store, for jobs whose state grows with the data and must stay off the executor heap.
    state_on_disk = False

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Trigger a micro-batch every ``interval`` (e.g. "1 minute"). If omitted, process available input and stop."""
        writer = self._writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        # A query copies the session configuration when it starts.
        with default_settings(self.spark, self._settings()):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available input, blocking until the query terminates."""
        self.start(stream_df).awaitTermination()

    def _settings(self) -> dict[str, str]:
        conf = CONCURRENT_WRITER_CONF | (
            _ROCKSDB_STATE_CONF if self.state_on_disk else {}
        )
        if is_local(self.spark):
            # Streams do not coalesce shuffle partitions, so one machine would commit 200 state stores per batch.
            conf["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        return conf

    def _store_schema(self, schema: StructType) -> None:
        """Save the output schema so that the output can be read even when it is empty."""
        StepStore(self.spark, self.folder).once(
            "schema", lambda folder: write_schema(self.spark, folder, schema)
        )

    def _stored_schema(self) -> StructType:
        return read_schema(
            self.spark, StepStore(self.spark, self.folder).finished()["schema"]
        )


def batch_name(batch_no: int) -> str:
    """Return a zero-padded step name that sorts in batch order."""
    return f"{batch_no:010d}"


def drain(batch_df: DataFrame) -> None:
    """Replay an already written batch into the noop sink. A stateful query commits state only if the batch runs."""
    batch_df.write.format("noop").mode("append").save()
