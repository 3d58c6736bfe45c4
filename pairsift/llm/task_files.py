"""Streaming I/O for custom-format files that Spark tasks read and write on shared storage.

Each task attempt writes to a unique path and reports that path in its output rows. Spark commits the rows of one
attempt per task to the directory's manifest, and readers only open files listed there. Orphaned files from failed
or speculative attempts are therefore never read, and no rename is needed on commit.
"""

from __future__ import annotations

import posixpath
import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext

MANIFEST = "manifest.parquet"

# Maps Hadoop URI schemes to their Arrow equivalents where the names differ.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, location = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, safe='/:@')}"
    )


def task_attempt_path(suffix: str) -> str:
    """Return a unique path for this task attempt, relative to the output directory. Paths sort by partition id."""
    return f"data/part-{TaskContext.get().partitionId():07d}-{uuid.uuid4().hex[:12]}{suffix}"


def create(uri: str) -> pa.NativeFile:
    file_system, path = _resolve_filesystem(uri)
    file_system.create_dir(posixpath.dirname(path))
    return file_system.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_file(uri: str) -> pa.NativeFile:
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)
