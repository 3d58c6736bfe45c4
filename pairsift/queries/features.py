"""Validation, category indexing, feature assembly and export queries for the labelled pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from pairsift.operators.category_index import CategoryIndex, flag_categories
from pairsift.operators.features import build_labelled_vectors
from pairsift.operators.selection import RowOrder
from pairsift.operators.split import assign_hash_split
from pairsift.plans import labelled_sets
from pairsift.plans.curate import export_csv
from pairsift.plans.training import PREVIEW_ROWS
from pairsift.queries import shared_sql as sql
from pairsift.runtime import new_scratch_path
from pairsift.sources.tables import read_table
from pairsift.spec import CONTACT_FEATURES

[CATEGORY] = CONTACT_FEATURES.categorical_columns


def _read_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "residue_pairs")


def _load_category_index(spark: SparkSession, folder: str) -> CategoryIndex:
    path = new_scratch_path(spark, "category-index")
    CategoryIndex.fit(_read_pairs(spark, folder), [CATEGORY]).save(path)
    return CategoryIndex.load(spark, path)


def validate_model_input(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the pairs for training and return one row per invalid column of each quarantined pair."""
    validation_result = labelled_sets.store_checked_rows(
        _read_pairs(spark, folder), new_scratch_path(spark, "checked-pairs")
    )
    return validation_result.quarantined.select("pair_id", inline("faults"))


VALIDATE_MODEL_INPUT_SQL = f"""
SELECT pair_id, column_name, 'missing' AS problem
FROM (
    UNPIVOT (SELECT pair_id, COLUMNS(* EXCLUDE (pair_id, protein_id)) IS NULL FROM residue_pairs)
    ON {sql.SIX_FEATURES}, label INTO NAME column_name VALUE is_missing
) WHERE is_missing
UNION ALL SELECT pair_id, 'aa_freq_central_m', 'not_finite' FROM residue_pairs WHERE NOT isfinite(aa_freq_central_m)
UNION ALL SELECT pair_id, 'label', 'not_binary' FROM residue_pairs WHERE label NOT IN (0, 1)"""


def category_index(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save and return the category index, with indices assigned by descending frequency."""
    return _load_category_index(spark, folder).table.drop("attribute")


CATEGORY_INDEX_SQL = f"WITH {sql.CATEGORIES} SELECT * FROM categories"


def replace_category_with_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return all pairs with the category replaced by its index."""
    pairs = _read_pairs(spark, folder).drop("protein_id")
    return CategoryIndex.fit(pairs, [CATEGORY]).replace(pairs, [CATEGORY])


REPLACE_CATEGORY_WITH_INDEX_SQL = f"""
WITH {sql.CATEGORIES}
SELECT residue_pairs.* EXCLUDE (protein_id, predss_r1_4), CAST(category_index AS DOUBLE) AS predss_r1_4
FROM residue_pairs LEFT JOIN categories ON category = predss_r1_4"""


def preview_indexed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 20 pairs by ID, encoded with a category index fitted on the full table."""
    pairs = _read_pairs(spark, folder).drop("protein_id")
    return CategoryIndex.fit(pairs, [CATEGORY]).replace(
        pairs.orderBy("pair_id").limit(PREVIEW_ROWS), [CATEGORY]
    )


PREVIEW_INDEXED_ROWS_SQL = (
    f"{REPLACE_CATEGORY_WITH_INDEX_SQL} ORDER BY pair_id LIMIT 20"
)


def index_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Encode candidate categories with the labelled pairs' saved index, flagging each as known, unseen or missing."""
    candidates = (
        read_table(spark, folder, "candidate_pairs")
        .select("pair_id", CATEGORY)
        .distinct()
    )
    return flag_categories(
        candidates, _load_category_index(spark, folder), CATEGORY
    ).drop(CATEGORY)


INDEX_CANDIDATES_SQL = f"""
WITH {sql.CATEGORIES}
SELECT DISTINCT pair_id,
       CAST(coalesce(category_index, (SELECT count(*) FROM categories)) AS INTEGER) AS category_index,
       CASE WHEN category IS NOT NULL THEN 'known' WHEN predss_r1_4 IS NULL THEN 'missing' ELSE 'unseen' END AS status
FROM candidate_pairs LEFT JOIN categories ON category = predss_r1_4"""


def assemble_features(
    spark: SparkSession, folder: str, keep: Sequence[str] = ("pair_id",)
) -> DataFrame:
    """Build a labelled six-feature vector for each valid pair. The vector metadata marks the categorical feature."""
    pairs = _read_pairs(spark, folder)
    return build_labelled_vectors(
        pairs, CONTACT_FEATURES, CategoryIndex.fit(pairs, [CATEGORY]), keep
    )


ASSEMBLE_FEATURES_SQL = (
    f"WITH {sql.LABELLED_VECTORS} SELECT pair_id, features, label FROM vectors"
)


def prepare_train_test_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Undersample and hash-split the valid pairs, then write and return the train and test sets as labelled vectors."""
    output_path = new_scratch_path(spark, "train-test-sets")
    row_order = RowOrder.by_digest("pair_id")
    split_col = assign_hash_split("pair_id")
    labelled_sets.store_train_test_sets(
        _read_pairs(spark, folder), output_path, ["pair_id"], row_order, split_col
    )
    return labelled_sets.read_train_test_sets(spark, output_path)


PREPARE_TRAIN_TEST_SETS_SQL = f"""
WITH {sql.LABELLED_VECTORS}, {sql.ranked_in_class("vectors", sql.BY_DIGEST)}
SELECT pair_id, {sql.HASH_SPLIT} AS side, features, label FROM ranked WHERE kept"""


def export_curated_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the pairs to CSV with a header row and read them back."""
    return export_csv(
        _read_pairs(spark, folder).drop("protein_id"),
        new_scratch_path(spark, "exported-pairs"),
    )


EXPORT_CURATED_CSV_SQL = """
SELECT * EXCLUDE (protein_id) REPLACE (nullif(predss_r1_4, '') AS predss_r1_4) FROM residue_pairs"""
