"""Read and write WARC archives as DataFrames of payload chunks.

Each record is split into rows keyed by ``record_id`` and ``chunk_no``, each with a size-limited chunk and a running
digest. Even a multi-gigabyte video can then pass through tasks, shuffles and Parquet and be verified incrementally.
"""

from __future__ import annotations

import itertools
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from gzip import BadGzipFile
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    count,
    explode,
    length,
    lit,
    regexp_substr,
    sequence,
    sha1,
    sha2,
    struct,
    substring,
    unhex,
    upper,
    when,
)

from pairsift.llm import task_files, warc_format
from pairsift.llm.frames import (
    salted_lookup,
    stored,
    to_utf8_bytes,
    coalesce_small_partitions,
)
from pairsift.llm.tasks import map_batches, iter_value_slices
from pairsift.llm.warc_format import RecordWriter, base32, build_header_block
from pairsift.sources.files import prepare_output_paths, exists, qualify_path

CHUNK_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
BYTES_PER_CHUNK_ROW = 1 << 10
GZIP_LEVEL = 4

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_FIELD = "WARC-Page-ID"
ORIGINAL_PAGE_FIELD = "WARC-Refers-To-Page-ID"

CHUNK_SCHEMA = (
    "file string, record_id string, chunk_no bigint, is_last boolean, data binary, bytes_so_far bigint, "
    "digest_so_far string, headers map<string, string>, http_headers map<string, string>"
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    *,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to gzipped archives in a new ``output_dir``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id becomes a response record
    and the rest become revisit records that refer to it. Payloads of any size are streamed to the writer in chunks.

    Null html is treated as an empty payload. A null or empty url becomes a URN of the page id, and characters not
    allowed in a URI are percent-encoded. A page with a null id is always a response. Duplicate rows are all written,
    with the same record id; rows tied for the lowest id are all responses. Empty input produces an empty manifest.
    Other columns are ignored.
    """
    spark = pages.sparkSession
    prepare_output_paths(spark, output_dir)
    root = qualify_path(spark, output_dir)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list[list]]:
        chunks = (
            row
            for batch in batches
            for rows in iter_value_slices(batch["data"])
            for row in batch[rows].to_pylist()
        )
        first_chunk = next(chunks, None)
        if first_chunk is None:
            return
        filename = task_files.task_attempt_path(".warc.gz")
        n_records = 0
        with task_files.create(f"{root}/{filename}") as file:
            writer = RecordWriter(file, GZIP_LEVEL)
            for chunk in itertools.chain([first_chunk], chunks):
                if chunk["page"]:
                    _begin_record(writer, chunk["page"], warc_date)
                    n_records += 1
                writer.write(chunk["data"])
                if chunk["is_last"]:
                    writer.end()
        yield [[filename], [n_records]]

    chunks_df = _split_into_chunks(
        _with_original_pages(pages, min_revisit_bytes), chunk_bytes
    )
    manifest = map_batches(chunks_df, write_partition, "file string, n_records bigint")
    coalesce_small_partitions(manifest).write.parquet(f"{root}/{task_files.MANIFEST}")


def read_chunks(
    spark: SparkSession, input_dir: str, *, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the archives in ``input_dir`` as one row per chunk, with ``file`` and the fields of ``warc_format.Chunk``.

    Output of ``write_archives`` is read using its manifest; otherwise every ``.warc`` and ``.warc.gz`` file is read.
    Each file is streamed by a single task. A corrupt file fails the job with an error giving its URI.
    """
    if chunk_bytes < 1:
        raise ValueError("A chunk must hold a byte")

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for uri in itertools.chain.from_iterable(
            batch["uri"].to_pylist() for batch in batches
        ):
            with task_files.open_file(uri) as file:
                try:
                    for chunks in _batch_chunks(
                        warc_format.read_chunks(file, chunk_bytes)
                    ):
                        yield [[uri] * len(chunks), *zip(*chunks)]
                except (ValueError, EOFError, BadGzipFile, zlib.error) as error:
                    raise ValueError(
                        f"The archive {uri} is damaged: {error}"
                    ) from error

    files = _list_archive_files(spark, qualify_path(spark, input_dir))
    return map_batches(
        files.repartitionByRange(max(1, files.count()), "uri"), read_files, CHUNK_SCHEMA
    )


def describe_records(chunks: DataFrame) -> DataFrame:
    """Return one summary row per record. The last chunk carries all the metadata, so no shuffle is needed.

    ``payload_bytes`` and ``payload_digest`` are computed from the chunks, and ``digest_matches`` compares that digest
    with the declared one, if present. Revisit records have no payload and report the values declared for the original.
    """
    headers = col("headers")
    is_revisit = headers["warc-type"] == "revisit"
    declared_digest = regexp_substr(
        upper(headers["warc-payload-digest"]), lit("(?<=^SHA1:)[A-Z2-7]{32}$")
    )
    declared_bytes = col("http_headers")["content-length"].try_cast("bigint")
    return chunks.filter("is_last").select(
        headers[PAGE_FIELD.lower()].try_cast("bigint").alias("page_id"),
        when(is_revisit, declared_bytes)
        .otherwise(col("bytes_so_far"))
        .alias("payload_bytes"),
        when(is_revisit, declared_digest)
        .otherwise(col("digest_so_far"))
        .alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        headers[ORIGINAL_PAGE_FIELD.lower()].try_cast("bigint").alias("refers_to"),
        when(~is_revisit, declared_digest == col("digest_so_far")).alias(
            "digest_matches"
        ),
        (col("chunk_no") + 1).alias("n_chunks"),
        headers["warc-target-uri"].alias("target_uri"),
        "record_id",
        headers["warc-refers-to"].alias("refers_to_record_id"),
        "file",
    )


def _with_original_pages(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return pages with their ``payload`` and, for revisits, the ``original`` page. Duplicates are found by digest only."""
    # SHA-1 is vulnerable to collision attacks, so payloads are compared by SHA-256.
    payload = to_utf8_bytes("html")
    captures = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("key"),
    )
    eligible = captures.filter(
        col("page_id").isNotNull() & (length("payload") >= min_revisit_bytes)
    )
    digests = stored(eligible.drop("payload"), "payload-digests")
    groups = digests.groupBy("key").agg(
        F.min(struct("page_id", "url")).alias("original"), count("*").alias("n")
    )
    duplicates = salted_lookup(
        digests.drop("url"), groups.filter("n > 1").drop("n"), "key", "page_id", "inner"
    )
    revisits = stored(
        duplicates.filter("page_id != original.page_id").distinct(), "revisits"
    )
    return captures.join(revisits, ["page_id", "key"], "left").drop("key")


def _split_into_chunks(captures: DataFrame, chunk_bytes: int) -> DataFrame:
    """Explode each page into consecutive chunk rows. The first has the ``page`` metadata; revisits have only that row."""
    size = length("payload")
    page = struct(
        "page_id",
        "url",
        "original",
        size.alias("size"),
        unhex(sha1("payload")).alias("sha1"),
    )
    n_chunks = (
        when(col("original").isNull() & (size > 0), ceil(size / chunk_bytes))
        .otherwise(1)
        .cast("int")
    )
    exploded = captures.withColumn("chunk_no", explode(sequence(lit(0), n_chunks - 1)))
    data = substring("payload", col("chunk_no") * chunk_bytes + 1, chunk_bytes)
    return exploded.select(
        when(col("chunk_no") == 0, page).alias("page"),
        when(col("original").isNull(), data).otherwise(lit(b"")).alias("data"),
        (col("chunk_no") == n_chunks - 1).alias("is_last"),
    )


def _begin_record(writer: RecordWriter, page: dict[str, Any], warc_date: str) -> None:
    digest = base32(page["sha1"])
    original = page["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest, warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        PAGE_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, warc_date),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": warc_date,
            ORIGINAL_PAGE_FIELD: original["page_id"],
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["size"],
    }
    writer.begin(
        headers,
        build_header_block("HTTP/1.1 200 OK", http_headers),
        0 if original else page["size"],
    )


def _target_uri(page: dict[str, Any]) -> str:
    return (
        quote(page["url"], safe=string.punctuation)
        if page["url"]
        else f"urn:page:{page['page_id']}"
    )


def _record_id(page: dict[str, Any], digest: str, warc_date: str) -> str:
    """Build a deterministic record id, so a revisit can refer to an original that has not been written yet."""
    capture_key = f"{_target_uri(page)} {page['page_id']} {digest} {warc_date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, capture_key).urn}>"


def _list_archive_files(spark: SparkSession, root: str) -> DataFrame:
    manifest_path = f"{root}/{task_files.MANIFEST}"
    if exists(spark, manifest_path):
        return spark.read.parquet(manifest_path).select(
            concat(lit(f"{root}/"), "file").alias("uri")
        )
    listing = spark.read.load(
        root, "binaryFile", pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return listing.select(col("path").alias("uri"))


def _batch_chunks(
    chunks: Iterable[warc_format.Chunk],
) -> Iterator[list[warc_format.Chunk]]:
    batch, batch_bytes = [], 0
    for chunk in chunks:
        batch.append(chunk)
        batch_bytes += len(chunk.data) + BYTES_PER_CHUNK_ROW
        if batch_bytes >= BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
