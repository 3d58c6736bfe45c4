"""Incrementally build a class-balanced sample from a stream of labelled pairs."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lit, pmod, row_number
from pyspark.sql.streaming import DataStreamWriter

from pairsift.functions.draws import DEFAULT_SEED, random_bits
from pairsift.operators.balance import IS_LABELLED, ClassCounts, build_exact_sample
from pairsift.operators.selection import RowOrder
from pairsift.sources.files import StepStore, read_json, write_json
from pairsift.sources.store import read_folders
from pairsift.streaming.job import StreamJob, batch_name

HELD_BUCKET_ROWS = 1 << 20

_RELEASE_ORDER = "_turn"


@dataclass(frozen=True)
class SurplusBuffer:
    """Metadata for the surplus rows of one ``label`` that a batch wrote to ``folder``, bucketed and randomly ordered.

    ``sizes`` is the row count of each bucket. The first ``released`` rows have already been added to the sample.
    """

    folder: str
    label: int
    sizes: list[int]
    released: int = 0

    @property
    def remaining(self) -> int:
        return sum(self.sizes) - self.released


class StreamingUndersampler(StreamJob):
    """Maintains a sample in which, after every batch, each class's size equals the cumulative minority class count.

    Each batch is randomly undersampled, and its surplus is written once and pushed onto a stack of buffers. A later
    batch with too few rows of that class takes them from the top of the stack. It reads only the buckets it needs and
    advances an offset, so its cost scales with the batch size rather than the backlog.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        seed: int = DEFAULT_SEED,
    ) -> None:
        super().__init__(spark, folder)
        self._order = RowOrder.shuffled(key, seed)
        self._bucket_draw = random_bits(key, "hold", seed)
        self._batches = StepStore(spark, f"{self.folder}/batches")

    def sample(self) -> DataFrame:
        """Return the balanced sample, which is append-only."""
        folders = [f"{folder}/sample" for folder in self._batches.finished().values()]
        return read_folders(self.spark, folders, self._stored_schema())

    def held_back(self) -> DataFrame:
        """Return the buffered majority class rows that have not been added to the sample yet."""
        allocations, _ = self._take(self._top(), math.inf)
        return self._rows_of(allocations)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        def write_batch_once(batch_df: DataFrame, batch_no: int) -> None:
            self._batches.once(
                batch_name(batch_no), lambda folder: self._store(batch_df, folder)
            )

        self._store_schema(stream_df.schema)
        return stream_df.filter(IS_LABELLED).writeStream.foreachBatch(write_batch_once)

    def _store(self, batch_df: DataFrame, folder: str) -> None:
        class_counts = ClassCounts.of(batch_df)
        top = self._top()
        candidates_df = batch_df
        surplus = abs(class_counts.positives - class_counts.negatives)
        if surplus and top and top.label == class_counts.minority_label:
            allocations, top = self._take(top, surplus)
            surplus -= sum(count for _, count in allocations)
            candidates_df = batch_df.unionByName(self._rows_of(allocations))

        is_sampled = (
            build_exact_sample(candidates_df, self._order).kept
            if surplus
            else lit(True)
        )
        candidates_df.filter(is_sampled).write.parquet(f"{folder}/sample")
        if surplus:
            self._write_holding(f"{folder}/below.json", top)
            top = self._hold(
                batch_df.filter(~is_sampled),
                surplus,
                1 - class_counts.minority_label,
                folder,
            )
        self._write_holding(f"{folder}/top.json", top)

    def _hold(
        self, rows: DataFrame, n_rows: int, label: int, folder: str
    ) -> SurplusBuffer:
        n_buckets = math.ceil(n_rows / HELD_BUCKET_ROWS)
        bucketed_df = rows.withColumn(
            "_bucket", pmod(self._bucket_draw, lit(n_buckets))
        )
        release_order = row_number().over(
            Window.partitionBy("_bucket").orderBy(self._order.place)
        )
        bucketed_df.withColumn(_RELEASE_ORDER, release_order).write.partitionBy(
            "_bucket"
        ).parquet(f"{folder}/held")
        sizes = dict(
            self.spark.read.parquet(f"{folder}/held")
            .groupBy("_bucket")
            .count()
            .collect()
        )
        return SurplusBuffer(
            folder.rpartition("/")[2],
            label,
            [sizes.get(bucket, 0) for bucket in range(n_buckets)],
        )

    def _take(
        self, top: SurplusBuffer | None, n_rows: float
    ) -> tuple[list[tuple[SurplusBuffer, int]], SurplusBuffer | None]:
        """Allocate up to ``n_rows`` rows from the stack. Return the (buffer, row count) pairs and the new top."""
        allocations = []
        while top and n_rows:
            count = min(n_rows, top.remaining)
            allocations.append((top, count))
            n_rows -= count
            if count < top.remaining:
                top = replace(top, released=top.released + count)
            else:
                top = self._read_holding(
                    f"{self._batches.folder}/{top.folder}/below.json"
                )
        return allocations, top

    def _rows_of(self, allocations: Iterable[tuple[SurplusBuffer, int]]) -> DataFrame:
        """Read the allocated number of rows from each buffer, starting at its first unreleased row."""
        schema = self._stored_schema().add(_RELEASE_ORDER, "integer")
        full_bucket_paths, partial_dfs = [], []
        for buffer, count in allocations:
            first = buffer.released + 1
            last = buffer.released + count
            for bucket, size in enumerate(buffer.sizes):
                path = f"{self._batches.folder}/{buffer.folder}/held/_bucket={bucket}"
                if first <= 1 <= size <= last:
                    full_bucket_paths.append(path)
                elif max(first, 1) <= min(last, size):
                    bucket_df = read_folders(self.spark, [path], schema)
                    partial_dfs.append(
                        bucket_df.filter(col(_RELEASE_ORDER).between(first, last))
                    )
                first, last = first - size, last - size
        return reduce(
            DataFrame.union,
            partial_dfs,
            read_folders(self.spark, full_bucket_paths, schema),
        ).drop(_RELEASE_ORDER)

    def _top(self) -> SurplusBuffer | None:
        latest = self._batches.latest()
        return self._read_holding(f"{latest}/top.json") if latest else None

    def _read_holding(self, path: str) -> SurplusBuffer | None:
        metadata = read_json(self.spark, path)
        return SurplusBuffer(**metadata) if metadata else None

    def _write_holding(self, path: str, buffer: SurplusBuffer | None) -> None:
        write_json(self.spark, path, asdict(buffer) if buffer else None)
