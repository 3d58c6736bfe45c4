"""Path utilities for any Hadoop-compatible file system, and resumable job outputs.

This module never deletes data: replaced or partially written folders remain until the user removes them.
"""

from __future__ import annotations

import itertools
import json
import logging
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from typing import Any

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

FINISHED_MARKER = "_FINISHED"


def _resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def _expand_glob(spark: SparkSession, pattern: str) -> str:
    """Return the paths matching a glob as ``{first,second}``, fetched in one JVM call as there can be thousands."""
    fs, hadoop_path = _resolve(spark, pattern)
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.globStatus(hadoop_path)
    )
    return spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names in ``folder`` that match a glob. Names must not contain commas or braces."""
    return sorted(
        re.findall(
            r"/([^/,]+)(?:,\w[\w+.-]*:|}$)", _expand_glob(spark, f"{folder}/{pattern}")
        )
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a folder's contents."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path with a scheme, so that it resolves identically on every node."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a new file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small metadata value, such as a schema, to a new JSON file."""
    write_bytes(spark, path, json.dumps(value).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def require_disjoint_paths(
    spark: SparkSession, inputs: Iterable[str], outputs: Iterable[str]
) -> None:
    """Raise if an output overlaps an input: an overwrite would move the input, or a later run would read the output."""

    def to_prefix(path: str) -> str:
        return qualify_path(spark, path) + "/"

    for source, target in itertools.product(
        map(to_prefix, inputs), map(to_prefix, outputs)
    ):
        if source.startswith(target) or target.startswith(source):
            raise ValueError(f"The output {target} overlaps the input {source}")


def prepare_output_paths(
    spark: SparkSession, *paths: str, overwrite: bool = False
) -> None:
    """Ensure that the output ``paths`` are available before a job reads any data.

    An existing output raises an error unless ``overwrite`` is set, in which case it is renamed to
    ``<path>.replaced-<id>`` so that no data is lost if the job fails partway through.
    """
    existing_paths = [path.rstrip("/") for path in paths if exists(spark, path)]
    if existing_paths and not overwrite:
        raise FileExistsError(
            f"Output already exists: {', '.join(existing_paths)}. Choose another path or overwrite."
        )
    for path in existing_paths:
        backup_path = f"{path}.replaced-{uuid.uuid4().hex[:8]}"
        fs, hadoop_path = _resolve(spark, path)
        if not fs.rename(hadoop_path, _resolve(spark, backup_path)[1]):
            raise OSError(f"Could not move the earlier output {path} to {backup_path}")
        log.info("The earlier output %s is kept as %s", path, backup_path)


class StepStore:
    """A folder of named step outputs, each committed at most once and visible only when complete.

    Each attempt writes to its own folder, ``<step>.<attempt>``, and commits by writing a marker file last.
    No atomic rename is needed, so this also works on object stores. Assumes a single writer at a time.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")

    def finished(self, pattern: str = "*") -> dict[str, str]:
        """Map each finished step matching the glob ``pattern`` to its folder, in ascending name order."""
        markers = _expand_glob(
            self.spark, f"{self.folder}/{pattern}.*/{FINISHED_MARKER}"
        )
        attempts = re.findall(rf"([^/]+)/{FINISHED_MARKER}\b", markers)
        return {
            attempt.rpartition(".")[0]: f"{self.folder}/{attempt}"
            for attempt in sorted(attempts)
        }

    def newest_first(self) -> Iterator[tuple[str, str]]:
        """Yield the name and folder of each finished step in descending name order, checking markers lazily."""
        for attempt in reversed(list_names(self.spark, self.folder, "*.*")):
            if exists(self.spark, f"{self.folder}/{attempt}/{FINISHED_MARKER}"):
                yield attempt.rpartition(".")[0], f"{self.folder}/{attempt}"

    def latest(self) -> str | None:
        """Return the folder of the finished step whose name sorts last, if any."""
        return next((folder for _, folder in self.newest_first()), None)

    def require_settings(self, **settings: Any) -> None:
        """Record what the outputs are made from, and refuse to resume a run that was started with other settings."""
        folder = self.once(
            "settings",
            lambda path: write_json(self.spark, f"{path}/settings.json", settings),
        )
        saved_settings = read_json(self.spark, f"{folder}/settings.json")
        if saved_settings != json.loads(json.dumps(settings)):
            raise ValueError(
                f"{self.folder} holds a run with other settings: {saved_settings}"
            )

    def once(self, step: str, write: Callable[[str], object]) -> str:
        """Return the output folder of ``step``, calling ``write`` with a new folder if no attempt has finished."""
        return self.finished(step).get(step) or self.attempt(step, write)

    def attempt(self, step: str, write: Callable[[str], object]) -> str:
        """Call ``write`` with a new folder, then commit that folder as the output of ``step``."""
        folder = f"{self.folder}/{step}.{uuid.uuid4().hex[:8]}"
        write(folder)
        write_json(self.spark, f"{folder}/{FINISHED_MARKER}", {"step": step})
        return folder
