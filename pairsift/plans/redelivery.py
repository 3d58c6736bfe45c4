"""Incrementally update the curated table when raw files are redelivered.

A file can be redelivered as a retry, as a corrected or shorter newer version, or as a late-arriving
stale version. The table keeps the lines of each file's latest version and deduplicates retries by keeping
the last line received. The result depends only on which lines have been seen, so loads are idempotent
and can be split at any point and applied in any order.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    concat_ws,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from pairsift.operators.lines import ACCEPTED, parse_features
from pairsift.runtime import cached, checkpoint_reliably
from pairsift.sources.files import StepStore
from pairsift.sources.header import Header
from pairsift.sources.store import PartitionedKeyedTable
from pairsift.spec import CONTACT_FEATURES, FeatureSpec

KEY = ("file_name", "line_no")

# Lines per block. Splitting files into blocks spreads a very large file across many tasks to avoid skew.
BLOCK_LINES = 1 << 18
# Maximum number of file name hashes (one bigint each) to broadcast for a load.
MAX_BROADCAST_FILES = 1_000_000
# Maximum number of file names to push down as a scan filter, which skips the stored rows of other files.
MAX_NAMED_FILES = 10
DEFAULT_BUCKETS = 256


class CuratedTable:
    """A stored table with one row per file and line number.

    The table is partitioned by file name hash into ``n_buckets`` buckets, then by block of lines. A load reads only
    the buckets of its own files, and writes and compacts only the partitions it changes. The number of buckets is
    fixed by the first load; aim for about 1 GB of curated rows per bucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: FeatureSpec = CONTACT_FEATURES,
        n_buckets: int = DEFAULT_BUCKETS,
        compact_every: int = 16,
    ) -> None:
        lineage_schema = StructType.fromDDL(
            "file_name string, line_no bigint, line_id bigint, written_at timestamp_ntz"
        )
        self.spec = spec
        self.n_buckets = n_buckets
        self._steps = StepStore(spark, path)
        self._bucket = pmod(xxhash64("file_name"), lit(n_buckets)).cast("string")
        self._block = expr(f"line_no DIV {BLOCK_LINES}")
        partition_key = concat_ws("_", self._bucket, self._block)
        self._table = PartitionedKeyedTable(
            spark,
            f"{path}/rows",
            StructType([*lineage_schema, *spec.schema]),
            KEY,
            partition_key,
            compact_every,
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def apply(self, lines: DataFrame, header: Header) -> None:
        """Merge a load of raw lines. Only changed rows are written, and they are committed atomically."""
        self._steps.require_settings(n_buckets=self.n_buckets, block_lines=BLOCK_LINES)
        accepted = parse_features(lines, header, self.spec).filter(ACCEPTED)
        with cached(accepted.select(*self._table.schema.names)) as incoming:
            existing = self._rows_of_files_in(incoming).withColumn("stored", lit(True))
            candidates = existing.unionByName(incoming.withColumn("stored", lit(False)))
            self._table.upsert(self._changes(candidates), delete_where="superseded")

    def _rows_of_files_in(self, incoming: DataFrame) -> DataFrame:
        """Return the existing rows the load can affect. Any extra rows returned cost time but do not change the result."""
        files = incoming.select("file_name").distinct()
        buckets = {
            bucket for [bucket] in incoming.select(self._bucket).distinct().collect()
        }
        existing = self._table.read(
            lambda partition_key: partition_key.partition("_")[0] in buckets
        )
        if (
            not existing.inputFiles()
            or (n_files := files.count()) > MAX_BROADCAST_FILES
        ):
            return existing
        if n_files <= MAX_NAMED_FILES:
            return existing.filter(
                col("file_name").isin([name for [name] in files.collect()])
            )
        file_hashes = broadcast(files.select(xxhash64("file_name").alias("file_hash")))
        return existing.join(
            file_hashes, xxhash64("file_name") == col("file_hash"), "semi"
        )

    def _changes(self, candidates: DataFrame) -> DataFrame:
        """Return the incoming rows to upsert and the existing rows to delete, the latter flagged as ``superseded``."""
        # Prefer the existing row on a tie, so replaying a load writes nothing.
        latest_record = F.max(
            struct("written_at", "line_id", "stored", *self.spec.schema.names)
        )
        per_line = candidates.groupBy(*KEY).agg(
            latest_record.alias("best"), bool_or("stored").alias("key_is_stored")
        )
        deduplicated = checkpoint_reliably(
            per_line.select(*KEY, self._block.alias("block"), "key_is_stored", "best.*")
        )

        block_versions = deduplicated.groupBy("file_name", "block").agg(
            F.max("written_at").alias("newest")
        )
        file_versions = block_versions.withColumn(
            "newest", F.max("newest").over(Window.partitionBy("file_name"))
        )
        flagged = deduplicated.join(file_versions, ["file_name", "block"]).withColumn(
            "superseded", expr("written_at < newest")
        )
        return flagged.filter("if(superseded, key_is_stored, NOT stored)")


def split_into_ordered_loads(lines: DataFrame, n_loads: int) -> Iterator[DataFrame]:
    """Split a backlog of raw lines into loads by contiguous ``line_id`` range, to be committed separately."""
    min_id, max_id = lines.agg(F.min("line_id"), F.max("line_id")).first()
    if min_id is not None:
        range_size = (max_id - min_id) // n_loads + 1
        for start in range(min_id, max_id + 1, range_size):
            yield lines.filter(
                col("line_id").between(start, min(start + range_size - 1, max_id))
            )
