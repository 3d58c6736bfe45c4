"""Tests for category indexes and feature vectors built from typed rows and wide raw lines."""

from collections import Counter

import pytest
from pyspark.ml.feature import StringIndexer

from pairsift.operators import category_index, profile, wide
from pairsift.operators.category_index import CategoryIndex, flag_categories
from pairsift.operators.features import FeatureLayout, select_features
from pairsift.plans import raw_data
from pairsift.queries import features as feature_queries
from pairsift.queries import raw_data as raw_queries
from pairsift.runtime import default_settings
from pairsift.sources.header import Header, HeaderError
from pairsift.sources.tables import read_header, read_table
from tests.support import assert_matches_sql, assert_rows_equal, frame

CATEGORIES = [
    *"bbbaaacc",
    "",
    " ",
    "Ａ",
    "\U0001f9ec",
    "x" * 100,
    "x" * 99 + "y",
    None,
    None,
]


@pytest.fixture(params=["listed", "broadcast", "shuffled"])
def any_index_size(request, monkeypatch):
    """Lower the limits until a few categories take the paths of thousands and of millions."""
    if request.param != "listed":
        monkeypatch.setattr(category_index, "MAX_LISTED", 2)
    if request.param == "shuffled":
        monkeypatch.setattr(category_index, "MAX_FETCHED", 2)
        monkeypatch.setattr(category_index, "MAX_BROADCAST", 3)


def test_saved_index_orders_categories_by_frequency_then_bytes(
    spark, tmp_path, any_index_size
):
    counts = Counter(category for category in CATEGORIES if category is not None)
    expected_order = sorted(
        counts, key=lambda category: (-counts[category], category.encode())
    )
    CategoryIndex.fit(frame(spark, zip(CATEGORIES), "shape string"), ["shape"]).save(
        f"{tmp_path}/index"
    )

    new_df = frame(spark, zip([*expected_order, None, "B"]), "shape string")
    flagged_df = flag_categories(
        new_df, CategoryIndex.load(spark, f"{tmp_path}/index"), "shape"
    )
    known_rows = [
        (category, index, "known") for index, category in enumerate(expected_order)
    ]
    assert_rows_equal(
        flagged_df,
        [
            *known_rows,
            (None, len(expected_order), "missing"),
            ("B", len(expected_order), "unseen"),
        ],
    )


def test_category_index_matches_string_indexer(spark, small_tables):
    pairs_df = read_table(spark, small_tables, "residue_pairs")
    labels = (
        StringIndexer(inputCol="predss_r1_4", outputCol="number").fit(pairs_df).labels
    )
    assert CategoryIndex.fit(pairs_df, ["predss_r1_4"]).listed("predss_r1_4") == labels


def test_stored_train_test_sets_preserve_categorical_metadata(spark, odd_tables):
    stored_df = feature_queries.prepare_train_test_sets(spark, odd_tables)
    n_categories = feature_queries.category_index(spark, odd_tables).count()
    assert FeatureLayout.of(stored_df).arities == {1: n_categories}
    selected_layout = FeatureLayout.of(
        select_features(stored_df, ["PredSS_r1_4", "PSSM_r2_-1_L"])
    )
    assert selected_layout == FeatureLayout(
        ("PredSS_r1_4", "PSSM_r2_-1_L"), {0: n_categories}
    )


def test_wide_vectors_across_many_arrow_batches(spark, odd_tables, any_index_size):
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        vectors_df = raw_queries.assemble_wide_features(spark, odd_tables)
    assert_matches_sql(vectors_df, odd_tables, raw_queries.ASSEMBLE_WIDE_FEATURES_SQL)


def test_wide_table_preserves_column_names_and_reconciles_row_counts(
    spark, odd_tables, tmp_path
):
    lines_df = read_table(spark, odd_tables, "raw_lines")
    header = read_header(spark, odd_tables)
    result = raw_data.store_wide_table(lines_df, header, f"{tmp_path}/wide")
    assert result.table.dtypes == [
        (attr.name, "string" if attr.nominal else "double") for attr in header
    ]
    rejected_rows = [
        row
        for row in lines_df.collect()
        if (row.line or "").count(",") != len(header) - 1
    ]
    assert_rows_equal(result.rejected.drop("n_fields"), rejected_rows)
    assert result.table.count() + len(rejected_rows) == lines_df.count()


def test_stored_schema_applies_to_later_reads(spark, tmp_path):
    lines_df = frame(
        spark, zip(["1, 3000000000,2,x", "+2,?,.5,7", "short"]), "line string"
    )
    raw_data.store_inferred_schema(
        lines_df, Header.of_names(["a-1", "b.c", "d`", "e"]), f"{tmp_path}/schema"
    )
    typed_df = wide.parse_with_schema(
        lines_df, raw_data.load_inferred_schema(spark, f"{tmp_path}/schema")
    )
    assert typed_df.dtypes == [
        ("a-1", "int"),
        ("b.c", "bigint"),
        ("d`", "double"),
        ("e", "string"),
    ]
    assert_rows_equal(typed_df, [(1, 3_000_000_000, 2.0, "x"), (2, None, 0.5, "7")])


def test_view_resolves_columns_by_exact_name(spark):
    wide.create_view(
        frame(spark, zip(["1, x", "?,y"]), "line string"),
        Header.of_names(["a-1", "b.c"]),
        "named",
    )
    assert_rows_equal(
        spark.sql("SELECT `b.c` FROM named WHERE `a-1` IS NOT NULL"), [("x",)]
    )
    with pytest.raises(HeaderError, match="A-1"):
        wide.select_from_view(spark, "named", ["A-1"])


def test_rejects_duplicate_attribute_names(spark):
    with pytest.raises(HeaderError, match="repeats attribute names: a"):
        wide.parse_typed_columns(
            frame(spark, [], "line string"), Header.of_names(["a", "b", "a"])
        )


def test_approx_distinct_counts_are_accurate_across_cardinalities(spark):
    cardinalities = [1, 2, 17, 300, 5000, 60_000]
    field_exprs = ", ".join(
        f"concat(if(id < 9, ' ', ''), id % {cardinality})"
        for cardinality in cardinalities
    )
    lines_df = spark.range(60_000).selectExpr(
        f"concat_ws(',', '?', {field_exprs}) AS line"
    )
    estimates = profile.estimate_distinct(
        lines_df, Header.of_names(map(str, [0, *cardinalities]))
    ).collect()
    assert len(estimates) == len(cardinalities) + 1
    for row in estimates:
        cardinality = int(row.attr_name)
        assert row.n_filled == (60_000 if cardinality else 0)
        assert abs(row.distinct_estimate - cardinality) <= 0.03 * cardinality
