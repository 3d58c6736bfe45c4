"""Write-once Parquet tables, and versioned tables with exactly-once appends or upserts.

Each version is a step in a ``StepStore``. Readers never see a partial write, and writing a version that
already exists is skipped, which makes micro-batch replays idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Container, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import array_contains, col, desc, lit, row_number
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from pairsift.functions.columns import array_literal, quoted, null_safe_join_condition
from pairsift.runtime import default_settings, new_scratch_path, create_report_df
from pairsift.sources.files import StepStore, list_names, read_json, write_json

# Lets a task keep a file open for each of a few partition values, instead of sorting its rows by them.
CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}

_SCHEMA_FILE = "_schema.json"
_PARTS_FILE = "_parts.json"
_WHOLE, _CHANGES = "whole", "changes"


def write_schema(spark: SparkSession, folder: str, schema: StructType) -> None:
    write_json(spark, f"{folder}/{_SCHEMA_FILE}", schema.jsonValue())


def read_schema(spark: SparkSession, folder: str) -> StructType:
    return StructType.fromJson(read_json(spark, f"{folder}/{_SCHEMA_FILE}"))


def read_folders(
    spark: SparkSession, folders: Sequence[str], schema: str | StructType
) -> DataFrame:
    """Read zero or more Parquet folders into a single DataFrame."""
    return (
        spark.read.schema(schema).parquet(*folders)
        if folders
        else create_report_df(spark, [], schema)
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back."""
    df.write.parquet(path)
    return read_folders(df.sparkSession, [path], df.schema)


def write_scratch_table(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` as a table in the shared folder, for steps that read it repeatedly."""
    return write_table(df, new_scratch_path(df.sparkSession, prefix))


def write_partitioned(df: DataFrame, path: str, partition_col: str) -> DataFrame:
    """Write ``df`` to ``<path>/<partition_col>=<value>`` partitions in a single pass and read it back."""
    with default_settings(df.sparkSession, CONCURRENT_WRITER_CONF):
        df.write.partitionBy(partition_col).parquet(path)
    write_schema(df.sparkSession, path, df.schema)
    return read_partitioned(df.sparkSession, path)


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_partitioned``, preserving column order and metadata even if it is empty."""
    schema = read_schema(spark, path)
    return read_folders(spark, [path], schema).selectExpr(*map(quoted, schema.names))


class _VersionedTable:
    def __init__(
        self, spark: SparkSession, path: str, schema: str | StructType
    ) -> None:
        self.spark = spark
        self.schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()
        self._steps = StepStore(spark, path)

    def _write(self, df: DataFrame, version: int, kind: str) -> str:
        return self._steps.attempt(_step_name(version, kind), df.write.parquet)


def _step_name(version: int, kind: str) -> str:
    return f"{version:010d}-{kind}"


def _parse_step_number(step: str) -> int:
    return int(step.partition("-")[0])


class AppendTable(_VersionedTable):
    """An append-only table."""

    def append(
        self,
        rows: DataFrame,
        version: int,
        if_present: Callable[[], object] = lambda: None,
    ) -> DataFrame:
        """Append ``rows``, or call ``if_present`` if ``version`` already exists. Return that version's rows."""
        folders = list(self._steps.finished(_step_name(version, "rows")).values())
        if folders:
            if_present()
        return read_folders(
            self.spark,
            folders or [self._write(rows.to(self.schema), version, "rows")],
            self.schema,
        )

    def read(self, versions: Container[int] | None = None) -> DataFrame:
        """Read all rows, or only those appended in the given ``versions``."""
        appends = self._steps.finished().items()
        folders = [
            folder
            for step, folder in appends
            if versions is None or _parse_step_number(step) in versions
        ]
        return read_folders(self.spark, folders, self.schema)


class _UpsertTable(_VersionedTable):
    """A merge-on-read table with one row per key, stored as a base plus changes. Key matching is null-safe."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        keys: Sequence[str],
        compact_every: int = 32,
    ) -> None:
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.compact_every = compact_every
        self._change_schema = StructType(
            [
                *self.schema,
                StructField("_number", LongType()),
                StructField("_deleted", BooleanType()),
            ]
        )

    def _as_change(
        self, rows: DataFrame, version: int, delete_where: str | None
    ) -> DataFrame:
        is_deleted = col(delete_where) if delete_where else lit(False)
        return rows.withColumns({"_number": lit(version), "_deleted": is_deleted}).to(
            self._change_schema
        )

    def _current(
        self,
        bases: Sequence[str],
        changes: Sequence[str],
        pending_df: DataFrame | None = None,
    ) -> DataFrame:
        """Read the ``bases`` folders and apply the ``changes`` folders plus any unwritten changes in ``pending_df``."""
        base_df = read_folders(self.spark, bases, self.schema)
        if not changes and pending_df is None:
            return base_df
        changes_df = read_folders(self.spark, changes, self._change_schema)
        changes_df = (
            changes_df if pending_df is None else changes_df.unionByName(pending_df)
        )
        unchanged_df = base_df.alias("base").join(
            changes_df.alias("change"),
            null_safe_join_condition("base", "change", self.keys),
            "anti",
        )
        row_num = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc("_number"))
        )
        latest_df = changes_df.withColumn("_age", row_num).filter(
            "_age = 1 AND NOT _deleted"
        )
        return unchanged_df.unionByName(latest_df.select(*self.schema.names))


class KeyedTable(_UpsertTable):
    """A table with one row per key, for reports and totals.

    An upsert writes only the changed rows, so its cost scales with the change rather than the table size.
    Every ``compact_every``-th write compacts the table into a full snapshot, which bounds the read cost.
    """

    def read(self) -> DataFrame:
        _, snapshot, changes = self._state()
        return self._current(snapshot, changes)

    def has(self, version: int) -> bool:
        """Return whether ``version`` has been committed."""
        return bool(self._steps.finished(_step_name(version, "*")))

    def plus(self, increments_df: DataFrame) -> DataFrame:
        """Return ``increments_df`` with each key's stored totals added to its non-key columns."""
        joined_df = increments_df.alias("added").join(
            self.read().alias("stored"),
            null_safe_join_condition("added", "stored", self.keys),
            "left",
        )
        value_cols = (name for name in increments_df.columns if name not in self.keys)
        sum_exprs = (
            f"added.{name} + zeroifnull(stored.{name}) AS {name}" for name in value_cols
        )
        return joined_df.selectExpr(*(f"added.{key}" for key in self.keys), *sum_exprs)

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Replace the table's contents with ``rows``."""
        next_version, _, _ = self._state()
        if not self._is_stored(version, next_version):
            self._write(
                rows.to(self.schema),
                next_version if version is None else version,
                _WHOLE,
            )

    def upsert(
        self,
        rows: DataFrame,
        version: int | None = None,
        delete_where: str | None = None,
    ) -> None:
        """Upsert ``rows``, which must have unique keys.

        Where the boolean column ``delete_where`` is true, the row's key is deleted instead.
        """
        next_version, snapshot, changes = self._state()
        if self._is_stored(version, next_version):
            return
        version = next_version if version is None else version
        changes_df = self._as_change(rows, version, delete_where)
        if not snapshot:
            self._write(
                changes_df.filter(~col("_deleted")).to(self.schema), version, _WHOLE
            )
        elif len(changes) + 1 >= self.compact_every:
            self._write(self._current(snapshot, changes, changes_df), version, _WHOLE)
        else:
            self._write(changes_df, version, _CHANGES)

    def _state(self) -> tuple[int, list[str], list[str]]:
        """Return the next version, the latest snapshot if any, and the changes since. Older versions are not read."""
        next_version, changes = 0, []
        for step, folder in self._steps.newest_first():
            next_version = max(next_version, _parse_step_number(step) + 1)
            if step.endswith(_WHOLE):
                return next_version, [folder], changes
            changes.append(folder)
        return next_version, [], changes

    def _is_stored(self, version: int | None, next_version: int) -> bool:
        if version is None or version >= next_version:
            return False
        if not self.has(version):
            raise ValueError(
                f"Write {version} comes after write {next_version - 1}; numbers must rise"
            )
        return True


class PartitionedKeyedTable(_UpsertTable):
    """A partitioned table with one row per key, for data too large to read or rewrite on every change.

    ``part`` is an expression over the key that gives the partition name (letters, digits, dashes and underscores).
    Reads support partition pruning. An upsert adds a folder to each affected partition and compacts those that
    reach ``compact_every`` folders. Each write ends with a manifest listing the folders of every partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        keys: Sequence[str],
        part: Column,
        compact_every: int = 16,
    ) -> None:
        super().__init__(spark, path, schema, keys, compact_every)
        self._part = part

    def read(
        self, partition_filter: Callable[[str], bool] = lambda part: True
    ) -> DataFrame:
        """Read the partitions whose names pass ``partition_filter``, without listing or opening any others."""
        _, manifest = self._state()
        return self._merged(
            folders for part, folders in manifest.items() if partition_filter(part)
        )

    def upsert(self, rows: DataFrame, delete_where: str | None = None) -> None:
        """Upsert ``rows``, which must have unique keys. Keys are deleted instead where ``delete_where`` is true."""
        version, manifest = self._state()

        def write_version(folder: str) -> None:
            # A partition's first folder becomes its base, so drop tombstones for new partitions.
            has_base = array_contains(
                array_literal(list(manifest), "array<string>"), self._part
            )
            changes_df = self._as_change(rows, version, delete_where).filter(
                ~col("_deleted") | has_base
            )
            change_folders = self._write_parts(changes_df, f"{folder}/changes")
            updated = {
                part: [*manifest.get(part, []), new_folder]
                for part, new_folder in change_folders.items()
            }
            if to_compact := {
                part: folders
                for part, folders in updated.items()
                if len(folders) >= self.compact_every
            }:
                compacted = self._write_parts(
                    self._merged(to_compact.values()), f"{folder}/merged"
                )
                updated |= {
                    part: [compacted[part]] if part in compacted else []
                    for part in to_compact
                }
            new_manifest = {
                part: folders
                for part, folders in (manifest | updated).items()
                if folders
            }
            write_json(self.spark, f"{folder}/{_PARTS_FILE}", new_manifest)

        self._steps.attempt(_step_name(version, _CHANGES), write_version)

    def _state(self) -> tuple[int, dict[str, list[str]]]:
        """Return the next version and each partition's folders, base first and relative to the table root."""
        for step, folder in self._steps.newest_first():
            return _parse_step_number(step) + 1, read_json(
                self.spark, f"{folder}/{_PARTS_FILE}"
            )
        return 0, {}

    def _merged(self, partitions: Iterable[Sequence[str]]) -> DataFrame:
        """Merge each partition's base with its changes. Partitions without changes skip the join."""
        unchanged_bases, bases, changes = [], [], []
        for folders in partitions:
            base, *change_folders = (
                f"{self._steps.folder}/{folder}" for folder in folders
            )
            (bases if change_folders else unchanged_bases).append(base)
            changes += change_folders
        return self._current(unchanged_bases, []).unionByName(
            self._current(bases, changes)
        )

    def _write_parts(self, rows: DataFrame, path: str) -> dict[str, str]:
        """Write one sorted file per partition and return the folder of each non-empty partition."""
        sorted_df = (
            rows.withColumn("part", self._part)
            .repartition("part")
            .sortWithinPartitions("part", *self.keys)
        )
        sorted_df.write.partitionBy("part").parquet(path)
        rel_path = path.removeprefix(f"{self._steps.folder}/")
        return {
            name.removeprefix("part="): f"{rel_path}/{name}"
            for name in list_names(self.spark, path, "part=*")
        }
