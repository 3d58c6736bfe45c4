"""Helpers for running Python in Spark tasks: shipping code, bounding memory and caching resources across tasks."""

from __future__ import annotations

import gc
import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence, Sized
from pathlib import Path
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from pairsift.batches import bound_batches, release_memory, release_memory_after_batches
from pairsift.llm.frames import with_struct_fields
from pairsift.runtime import new_scratch_path
from pairsift.sources.files import write_bytes

Tool = TypeVar("Tool")

PACKAGE_DIR = Path(__file__).resolve().parents[1]
SLICE_SIZE = 1 << 20

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_resource_cache: dict[str, Any] = {}


def prepare_session(spark: SparkSession) -> None:
    """Ship this package to the executors, and limit the Arrow batch size unless the user has configured it."""
    bound_batches(spark)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors via a zip archive on shared storage."""
    sc = spark.sparkContext
    if sc in _shipped_contexts or not PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    path = f"{new_scratch_path(spark, PACKAGE_DIR.name)}.zip"
    write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)
    _shipped_contexts.add(sc)


class WorkerResource(Generic[Tool]):
    """Lazy initializer for an expensive object. Each Python worker caches only the most recently built one."""

    def __init__(self, factory: Callable[..., Tool], *args: Any) -> None:
        self.key = uuid.uuid4().hex
        self.build = factory
        self.arguments = args

    def get(self) -> Tool:
        if self.key not in _resource_cache:
            _resource_cache.clear()
            # A memoization cache and its owner form a reference cycle, which only the garbage collector frees.
            gc.collect()
            release_memory()
            _resource_cache[self.key] = self.build(*self.arguments)
        return _resource_cache[self.key]


class BoundedCache(dict):
    """A size-limited cache that memoizes ``compute``.

    When full, it evicts the newer half, since frequent words tend to appear early. Long keys are never cached.
    """

    LONGEST_KEY = 64

    def __init__(self, compute: Callable[[Any], Any], capacity: int = 170_000) -> None:
        self.compute, self.capacity = compute, capacity

    def __missing__(self, key: Sized) -> Any:
        value = self.compute(key)
        if len(key) <= self.LONGEST_KEY:
            if len(self) >= self.capacity:
                for _ in range(self.capacity - self.capacity // 2):
                    self.popitem()
            self[key] = value
        return value


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(np.fromiter(lengths, np.int64))])


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices with a total size of at most ``limit``. An oversized row gets its own slice."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    end_offsets, end_offsets[start] - sizes[start] + limit, "right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def iter_value_slices(values: pa.Array, limit: int = SLICE_SIZE) -> Iterator[slice]:
    """Split a binary or list array into slices of at most ``limit`` bytes or items, or one oversized value."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return slice_by_size(length_func(values).fill_null(0).to_numpy(), limit)


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], Sequence[Any]],
    schema: str,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF, replacing existing columns with the same names.

    ``func`` receives about ``slice_size`` bytes or items of ``input_col`` per call and returns one sequence per column.
    No other column is serialized to Python.
    """
    prepare_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(spark_schema))

    @arrow_udf(spark_schema)
    def compute_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in release_memory_after_batches(batches):
            for row_slice in iter_value_slices(batch, slice_size):
                columns = zip(func(batch[row_slice]), fields, strict=True)
                yield pa.StructArray.from_arrays(
                    [pa.array(data, field.type) for data, field in columns],
                    fields=fields,
                )

    return with_struct_fields(df, compute_in_slices(input_col))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence[Any]]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``. Each result it yields must have one sequence per column of ``schema``."""
    prepare_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = pa.schema(to_arrow_type(spark_schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in func(release_memory_after_batches(batches)):
            columns = zip(result, arrow_schema, strict=True)
            yield pa.record_batch(
                [pa.array(data, field.type) for data, field in columns],
                schema=arrow_schema,
            )

    return df.mapInArrow(process_batches, spark_schema)
