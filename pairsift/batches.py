"""Helpers for limiting the memory used by Arrow batches in Python workers."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batch = TypeVar("Batch")

# By default Spark sends Python batches of up to 64 MB, and the JVM and the worker each hold several copies.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20


def bound_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batch size, unless the user has already configured it."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def release_memory() -> None:
    """Release unused memory to the OS. The Arrow and C allocators each retain freed memory and do not share it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def release_memory_after_batches(batches: Iterable[Batch]) -> Iterator[Batch]:
    """Yield ``batches``, releasing memory after each so that reused workers do not stay at peak memory usage."""
    for batch in batches:
        yield batch
        release_memory()
