import base64
import gzip
import hashlib
import io
import tracemalloc
from collections import Counter

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from pairsift.llm import queries, warc, warc_format
from tests.llm.support import assert_matches_sql, frame, prose

PAGES_SCHEMA = "page_id bigint, url string, html string"


def compute_payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_warc_record(record_type: str, block: bytes, *extra_headers: str) -> bytes:
    headers = [
        "WARC/1.0",
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: <urn:{record_type}>",
        f"Content-Length: {len(block)}",
        *extra_headers,
    ]
    return "\r\n".join([*headers, "", ""]).encode() + block + b"\r\n\r\n"


def test_warc_round_trip_matches_sql(spark, corpus):
    assert_matches_sql(
        queries.warc_round_trip(spark, corpus), queries.ARCHIVED_PAGES_SQL, corpus
    )


def test_large_payload_is_chunked_with_running_digest(spark, tmp_path):
    html = f"{prose(1, 3000)}\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n🙂"
    warc.write_archives(
        frame(spark, [(1, "http://example.org/", html)], PAGES_SCHEMA),
        f"{tmp_path}/a",
        chunk_bytes=777,
    )
    chunks = (
        warc.read_chunks(spark, f"{tmp_path}/a", chunk_bytes=1000)
        .orderBy("chunk_no")
        .collect()
    )

    payload = html.encode()
    assert [chunk.data for chunk in chunks] == [
        payload[offset : offset + 1000] for offset in range(0, len(payload), 1000)
    ]
    assert all(
        chunk.digest_so_far == compute_payload_digest(payload[: chunk.bytes_so_far])
        for chunk in chunks
    )
    assert [chunk.is_last for chunk in chunks] == [False] * (len(chunks) - 1) + [True]
    assert {chunk.record_id for chunk in chunks} == {
        chunks[-1].headers["warc-record-id"]
    }

    [archive] = (tmp_path / "a" / "data").iterdir()
    header, _, block = gzip.decompress(archive.read_bytes()).partition(b"\r\n\r\n")
    assert header.startswith(b"WARC/1.1\r\n") and header.endswith(
        b"Content-Length: %d" % (len(block) - 4)
    )
    assert block.startswith(b"HTTP/1.1 200 OK\r\n") and block.endswith(
        b"\r\n\r\n" + payload + b"\r\n\r\n"
    )


def test_read_memory_is_bounded_by_chunk_size():
    size = 64 << 20
    archive = io.BytesIO(gzip.compress(make_warc_record("resource", bytes(size)), 1))
    tracemalloc.start()
    total = sum(len(chunk.data) for chunk in warc_format.read_chunks(archive, 1 << 18))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert total == size and peak < 4 << 20


def test_handles_revisits_null_ids_duplicates_and_column_name_collisions(
    spark, tmp_path, many_slices
):
    # Synthetic URL that attempts header injection.
    injection_url = "http://example.org/a b\r\nWARC-Type: metadata"
    rows = [(1, injection_url, "same page")] * 2 + [
        (None, "", "same page"),
        (2, None, "tiny"),
        (3, None, "tiny"),
    ]
    rows += [(page_id, None, "same page") for page_id in range(10, 300)]
    pages_df = frame(spark, rows, PAGES_SCHEMA).withColumns(
        {name: lit(0) for name in ("payload", "key", "original")}
    )
    warc.write_archives(pages_df, f"{tmp_path}/a", min_revisit_bytes=5)
    records = warc.describe_records(warc.read_chunks(spark, f"{tmp_path}/a")).collect()

    responses = [record for record in records if record.record_type == "response"]
    assert Counter(record.page_id for record in responses) == {
        1: 2,
        None: 1,
        2: 1,
        3: 1,
    }
    assert all(record.digest_matches for record in responses)
    first_response = next(record for record in responses if record.page_id == 1)
    assert (
        first_response.target_uri
        == "http://example.org/a%20b%0D%0AWARC-Type:%20metadata"
    )
    revisits = [record for record in records if record.record_type == "revisit"]
    revisit_counts = Counter(
        (record.refers_to, record.refers_to_record_id, record.payload_bytes)
        for record in revisits
    )
    assert revisit_counts == {(1, first_response.record_id, 9): 290}


def test_reads_and_validates_third_party_archives(spark, tmp_path):
    http_response = b"HTTP/1.0 404 Not Found\r\nX-Folded: one\r\n two\r\n\r\nbody"
    headers = (
        "content-type: application/http",
        f"WARC-Payload-Digest: sha1:{compute_payload_digest(b'another body')}",
    )
    (tmp_path / "in a folder").mkdir()
    (tmp_path / "in a folder" / "plain.warc").write_bytes(
        make_warc_record("warcinfo", b"software: made up")
    )
    (tmp_path / "zipped.warc.gz").write_bytes(
        gzip.compress(make_warc_record("response", http_response, *headers))
    )
    chunks_df = warc.read_chunks(spark, str(tmp_path))
    records = warc.describe_records(chunks_df).collect()
    actual = {
        record.record_type: (record.payload_bytes, record.digest_matches)
        for record in records
    }
    assert actual == {"warcinfo": (17, None), "response": (4, False)}
    assert (
        chunks_df.filter("record_id = '<urn:response>'")
        .first()
        .http_headers["x-folded"]
        == "one two"
    )


def test_truncated_archive_error_includes_file_name(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        make_warc_record("resource", b"0123456789")[:-8]
    )
    with pytest.raises(PythonException, match="cut.warc is damaged"):
        warc.read_chunks(spark, str(tmp_path)).collect()
