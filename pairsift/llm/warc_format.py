"""Streaming WARC reader and writer. Both hold at most one chunk of a payload in memory."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import itertools
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

VERSION_LINE = "WARC/1.1"
LINE_END = "\r\n"
GZIP_MAGIC = b"\x1f\x8b"
MAX_HEADER_BYTES = 16 << 20


class Chunk(NamedTuple):
    """A chunk of a record's payload, with the cumulative size and SHA-1 up to and including this chunk.

    Headers are set only on the last chunk, whose size and digest cover the whole payload. Header names are
    lowercased.
    """

    record_id: str | None
    chunk_no: int
    is_last: bool
    data: bytes
    bytes_so_far: int
    digest_so_far: str
    headers: dict[str, str] | None
    http_headers: dict[str, str] | None


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def build_header_block(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize the start line and all fields that are not ``None``, followed by a blank line."""
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
        "",
        "",
    ]
    return LINE_END.join(lines).encode()


class RecordWriter:
    """Writes each record as a separate gzip member, so readers can seek to any record."""

    def __init__(self, file: BinaryIO, compression_level: int) -> None:
        self.file, self.level = file, compression_level

    def begin(
        self, headers: Mapping[str, object], http_block: bytes, payload_bytes: int
    ) -> None:
        self.member = zlib.compressobj(self.level, wbits=zlib.MAX_WBITS | 16)
        self.write(
            build_header_block(
                VERSION_LINE,
                {**headers, "Content-Length": len(http_block) + payload_bytes},
            )
        )
        self.write(http_block)

    def write(self, data: bytes) -> None:
        self.file.write(self.member.compress(data))

    def end(self) -> None:
        self.write(2 * LINE_END.encode())
        self.file.write(self.member.flush())


def read_chunks(file: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield the chunks of each record in a plain or gzipped archive. A record with no payload yields one empty chunk."""
    buffered = io.BufferedReader(file, 1 << 20)
    stream = (
        gzip.GzipFile(fileobj=buffered)
        if buffered.peek(2).startswith(GZIP_MAGIC)
        else buffered
    )
    while first_line := stream.readline(MAX_HEADER_BYTES):
        if first_line.startswith(b"WARC/"):
            yield from _read_record_chunks(stream, chunk_bytes)
        elif first_line.strip():
            raise ValueError(f"a record starts with {first_line[:40]!r}")


def _read_record_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    headers, _ = _read_fields(stream, MAX_HEADER_BYTES)
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("a record does not state its length")
    remaining = int(headers["content-length"])
    http_headers = {}
    if headers.get("content-type", "").lower().startswith("application/http"):
        start_line = stream.readline(min(remaining, MAX_HEADER_BYTES))
        http_headers, n_bytes = _read_fields(
            stream, min(remaining - len(start_line), MAX_HEADER_BYTES)
        )
        http_headers[":start-line"] = start_line.decode(errors="replace").strip()
        remaining -= len(start_line) + n_bytes

    record_id = headers.get("warc-record-id")
    digest = hashlib.sha1(usedforsecurity=False)
    bytes_read = 0
    for chunk_no in itertools.count():
        data = stream.read(min(chunk_bytes, remaining))
        if remaining and not data:
            raise ValueError("the last record is cut short")
        digest.update(data)
        bytes_read = bytes_read + len(data)
        remaining = remaining - len(data)
        chunk_headers = (None, None) if remaining else (headers, http_headers)
        yield Chunk(
            record_id,
            chunk_no,
            not remaining,
            data,
            bytes_read,
            base32(digest.digest()),
            *chunk_headers,
        )
        if not remaining:
            return


def _read_fields(stream: BinaryIO, max_bytes: int) -> tuple[dict[str, str], int]:
    """Return the header fields up to a blank line and the byte count, merging folded lines and repeated fields."""
    fields: dict[str, str] = {}
    name, n_bytes = None, 0
    while line := stream.readline(max_bytes - n_bytes):
        n_bytes += len(line)
        text = line.decode(errors="replace").rstrip(LINE_END)
        if not text:
            break
        if name is not None and text[0] in " \t":
            fields[name] += f" {text.strip()}"
            continue
        name, _, value = text.partition(":")
        name = name.strip().lower()
        fields[name] = (
            f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
        )
    if n_bytes >= MAX_HEADER_BYTES:
        raise ValueError("a header does not end")
    return fields, n_bytes
