"""Tests that wide lines are parsed in bounded-size slices without affecting the results."""

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from pairsift import batches
from pairsift.operators import cells, wide
from pairsift.queries import raw_data
from pairsift.sources.header import Header
from tests.support import assert_rows_equal


@pytest.mark.parametrize(
    ("n_fields", "width"), [(600, 1), (2, 2000)], ids=["many fields", "long fields"]
)
def test_map_cells_limits_fields_and_bytes_per_slice(spark, n_fields, width):
    lines_df = spark.range(3000, numPartitions=1).select(
        lit(",".join(["7" * width] * n_fields)).alias("line")
    )

    def measure_slice(cell_slice):
        return [
            pa.array([cell_slice.codes.size]),
            pa.array([pc.sum(pc.binary_length(cell_slice.rows["line"])).as_py()]),
        ]

    field_counts, byte_counts = zip(
        *cells.map_cells(
            lines_df, n_fields, measure_slice, "fields bigint, n_bytes bigint"
        ).collect()
    )
    assert sum(field_counts) == 3000 * n_fields
    assert max(field_counts) <= 1 << 20 and max(byte_counts) <= 4 << 20


@pytest.mark.parametrize(
    "query",
    [
        raw_data.attribute_bin_edges,
        raw_data.assemble_wide_features,
        raw_data.load_wide_table,
    ],
)
def test_results_do_not_depend_on_slice_size(spark, odd_tables, monkeypatch, query):
    expected = query(spark, odd_tables).collect()
    monkeypatch.setattr(cells, "SLICE_BYTES", 1)
    assert_rows_equal(query(spark, odd_tables), expected)


@pytest.fixture
def limited_workers(monkeypatch):
    """Tasks fail if they get more than 20,000 fields at once."""

    def map_cells_with_limit(lines_df, n_fields, func, *args):
        def apply_with_size_check(cell_slice):
            if cell_slice.codes.size > 20_000:
                raise MemoryError(f"{cell_slice.codes.size} fields at once")
            return func(cell_slice)

        return cells.map_cells(
            lines_df.coalesce(1), n_fields, apply_with_size_check, *args
        )

    monkeypatch.setattr(cells, "SLICE_FIELDS", 20_000)
    monkeypatch.setattr(wide, "map_cells", map_cells_with_limit)


def test_assemble_wide_features_respects_slice_limit(
    spark, small_tables, limited_workers
):
    assert (
        raw_data.assemble_wide_features(spark, small_tables)
        .agg(F.sum(size("features")))
        .first()[0]
        > 20_000
    )


def test_load_wide_table_respects_slice_limit(spark, small_tables, limited_workers):
    assert (
        raw_data.load_wide_table(spark, small_tables).agg(F.sum("n_filled")).first()[0]
        > 20_000
    )


def test_arrow_batch_size_is_bounded_for_long_lines(spark):
    spark.conf.unset(batches.BATCH_SETTING)
    lines_df = spark.range(1000, numPartitions=1).selectExpr(
        "rpad(string(id), 50000, '7') AS line"
    )
    cells.map_cells(lines_df, 1, lambda cell_slice: [cell_slice.texts], "text string")

    def measure_batches(record_batches):
        return (
            pa.record_batch({"n_bytes": [batch.nbytes]}) for batch in record_batches
        )

    byte_counts = [
        row.n_bytes
        for row in lines_df.mapInArrow(measure_batches, "n_bytes bigint").collect()
    ]
    assert sum(byte_counts) >= 50_000_000 and max(byte_counts) < 9 << 20


def test_wide_vectors_releases_memory(spark, tmp_path, monkeypatch):
    lines_df = spark.range(3).selectExpr("id", "concat(id, ',1') AS line")
    header = Header.of_names(["x", "class"])
    index = wide.fit_nominal_index(lines_df, header)
    monkeypatch.setattr(batches, "release_memory", (tmp_path / "released").touch)
    vectors = wide.wide_vectors(lines_df, header, index, ["id"]).collect()
    assert sorted(vectors) == [(0, [0.0], 1), (1, [1.0], 1), (2, [2.0], 1)]
    assert (tmp_path / "released").exists()
