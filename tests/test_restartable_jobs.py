"""Tests for rerunning batch jobs against existing output."""

from datetime import timedelta

import pytest
from pairsift.plans import redelivery
from pairsift.plans.redelivery import CuratedTable
from pairsift.queries.raw_data import MERGE_REDELIVERED_FILES_SQL
from pairsift.sources import files
from pairsift.sources.tables import SCHEMAS, read_header, read_table
from tests import odd_data
from tests.support import Stopped, assert_matches_sql, assert_rows_equal, frame, stop


@pytest.mark.parametrize(
    "loads",
    [
        ["day(written_at) = 1", "day(written_at) = 2"],
        ["day(written_at) = 2", "day(written_at) = 1"],
        [
            "line_id % 3 = 2",
            "line_id % 3 = 0",
            "line_id % 3 = 2",
            "false",
            "line_id % 3 = 1",
        ],
    ],
    ids=[
        "corrections follow",
        "stale versions follow",
        "versions cut apart and repeated",
    ],
)
def test_merge_is_independent_of_load_order(
    spark, odd_tables, tmp_path, monkeypatch, loads
):
    monkeypatch.setattr(redelivery, "BLOCK_LINES", 7)
    monkeypatch.setattr(redelivery, "MAX_NAMED_FILES", 1)
    lines_df = read_table(spark, odd_tables, "raw_lines")
    header = read_header(spark, odd_tables)
    for predicate in loads:
        CuratedTable(spark, str(tmp_path), compact_every=3).apply(
            lines_df.filter(predicate), header
        )
    merged_df = CuratedTable(spark, str(tmp_path)).read().drop("written_at")
    assert_matches_sql(merged_df, odd_tables, MERGE_REDELIVERED_FILES_SQL)


def test_interrupted_load_leaves_table_unchanged_and_can_be_retried(
    spark, odd_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(redelivery, "MAX_BROADCAST_FILES", 1)
    lines_df = read_table(spark, odd_tables, "raw_lines")
    header = read_header(spark, odd_tables)
    table = CuratedTable(spark, str(tmp_path))
    table.apply(lines_df.filter("line_id < 500"), header)
    rows_before = set(table.read().collect())
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(files, "write_json", stop)
        table.apply(lines_df, header)
    assert set(table.read().collect()) == rows_before
    table.apply(lines_df, header)
    assert_matches_sql(
        table.read().drop("written_at"), odd_tables, MERGE_REDELIVERED_FILES_SQL
    )


def test_single_file_load_reads_and_compacts_only_affected_bucket(
    spark, odd_tables, tmp_path
):
    def load_files(file_names, n_lines, version):
        written_at = odd_data.START + timedelta(days=version)
        line = ",".join("1" * len(header))
        rows = [
            (version, 1, name, line_no, written_at, line)
            for name in file_names
            for line_no in range(1, n_lines + 1)
        ]
        table.apply(frame(spark, rows, SCHEMAS["raw_lines"]), header)

    header = read_header(spark, odd_tables)
    file_names = [f"{i}.csv" for i in range(40)]
    table = CuratedTable(spark, str(tmp_path), n_buckets=8, compact_every=3)
    load_files(file_names, 4, version=0)
    load_files(file_names[:1], 3, version=1)
    [affected_bucket] = (
        path.name for path in tmp_path.glob("rows/0000000001-*/*/part=*")
    )

    # Temporarily corrupt the files in all other buckets so the load fails if it reads them.
    backups = {
        path: path.read_bytes()
        for path in tmp_path.rglob("*.parquet")
        if path.parent.name != affected_bucket
    }
    assert len(backups) == 7
    for path in backups:
        path.write_bytes(b"not Parquet")
    load_files(file_names[:1], 2, version=2)
    for path, content in backups.items():
        path.write_bytes(content)

    written_dirs = tmp_path.glob("rows/0000000002-*/*/part=*")
    assert sorted((path.parent.name, path.name) for path in written_dirs) == [
        ("changes", affected_bucket),
        ("merged", affected_bucket),
    ]
    expected = [
        (file_names[0], 1, 2),
        (file_names[0], 2, 2),
        *((name, n, 0) for name in file_names[1:] for n in range(1, 5)),
    ]
    assert_rows_equal(table.read().select("file_name", "line_no", "line_id"), expected)
