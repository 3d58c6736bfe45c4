"""Class balance, undersampling and splitting of the labelled pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairsift.functions.draws import DEFAULT_SEED
from pairsift.operators import balance, split
from pairsift.operators.selection import RowOrder
from pairsift.plans.labelled_sets import store_by_class
from pairsift.queries import shared_sql as sql
from pairsift.runtime import new_scratch_path
from pairsift.sources.tables import read_table
from pairsift.spec import CONTACT_FEATURES, LABEL


def _read_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "residue_pairs")


def class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and fraction of rows for each label, including invalid and null labels."""
    return balance.compute_label_distribution(_read_pairs(spark, folder))


CLASS_COUNTS_SQL = """
SELECT label, count(*) AS n_rows, count(*) / (SELECT count(*) FROM residue_pairs) AS row_share
FROM residue_pairs GROUP BY label"""


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return a one-row summary of class imbalance and how many rows undersampling would keep and drop."""
    return balance.with_balance_stats(
        _read_pairs(spark, folder).agg(*balance.count_classes())
    )


CLASS_BALANCE_SQL = f"""
SELECT negatives, positives, negatives / nullif(positives, 0) AS imbalance,
       CASE WHEN positives > negatives THEN 0 ELSE 1 END AS minority_label,
       least(negatives, positives) AS minority_size, abs(negatives - positives) AS surplus_rows
FROM (SELECT {sql.CLASS_COUNTS} FROM residue_pairs)"""


def protein_class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return class counts per protein before and after undersampling in id order, which underrepresents later proteins."""
    pairs = _read_pairs(spark, folder).filter(balance.IS_LABELLED)
    flagged = pairs.withColumn(
        "kept", balance.build_exact_sample(pairs, RowOrder.by_id("pair_id")).kept
    )
    return flagged.groupBy("protein_id").agg(
        *balance.count_classes(), *balance.count_classes("kept", prefix="kept_")
    )


PROTEIN_CLASS_BALANCE_SQL = f"""
WITH {sql.ranked_in_class("residue_pairs", sql.BY_ID)}
SELECT protein_id, {sql.CLASS_COUNTS},
       count(*) FILTER (kept AND label = 0) AS kept_negatives, count(*) FILTER (kept AND label = 1) AS kept_positives
FROM ranked GROUP BY protein_id"""


def filter_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Write contacts and non-contacts to separate folders and read them back."""
    stored = store_by_class(
        _read_pairs(spark, folder), new_scratch_path(spark, "class-sets")
    )
    return stored.select("pair_id", "class_set", *CONTACT_FEATURES.columns, LABEL)


FILTER_BY_CLASS_SQL = f"""
SELECT pair_id, CASE label WHEN 1 THEN 'positive' ELSE 'negative' END AS class_set, {sql.SIX_FEATURES}, label
FROM residue_pairs WHERE label IN (0, 1)"""


def undersample_first_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Undersample to equal class sizes, keeping the pairs with the lowest ids."""
    return balance.undersample(
        _read_pairs(spark, folder), RowOrder.by_id("pair_id")
    ).drop("protein_id")


UNDERSAMPLE_FIRST_ROWS_SQL = f"""
WITH {sql.ranked_in_class("residue_pairs", sql.BY_ID)}
SELECT pair_id, {sql.SIX_FEATURES}, label FROM ranked WHERE kept"""


def undersample_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Undersample to equal class sizes, selecting pairs by id hash to avoid bias towards early rows."""
    sample = balance.undersample(
        _read_pairs(spark, folder), RowOrder.by_digest("pair_id")
    )
    return sample.select("pair_id", "protein_id", LABEL)


UNDERSAMPLE_BY_KEY_SQL = f"""
WITH {sql.ranked_in_class("residue_pairs", sql.BY_DIGEST)}
SELECT pair_id, protein_id, label FROM ranked WHERE kept"""


def undersample_by_rate(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Flag whether each labelled pair is ``kept`` by random undersampling of the majority class."""
    pairs = _read_pairs(spark, folder).filter(balance.IS_LABELLED)
    return pairs.select(
        "pair_id",
        LABEL,
        balance.build_approx_sample(pairs, ["pair_id"], seed).kept.alias("kept"),
    )


def split_random(
    spark: SparkSession,
    folder: str,
    train_share: float = split.TRAIN_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign every pair to either train or test using a seeded random split."""
    split_col = split.assign_random_split(["pair_id"], seed, train_share)
    return _read_pairs(spark, folder).select(
        "pair_id", LABEL, split_col.alias(split.SPLIT)
    )


def split_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Assign every pair to train or test using a deterministic 80/20 split on the hash of its id."""
    return _read_pairs(spark, folder).select(
        "pair_id", LABEL, split.assign_hash_split("pair_id").alias(split.SPLIT)
    )


SPLIT_BY_KEY_SQL = f"SELECT pair_id, label, {sql.HASH_SPLIT} AS side FROM residue_pairs"


def reloaded_test_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Measure leakage per class: test pairs duplicated in train under another id, which inflate an overfit model's metrics."""
    pairs = _read_pairs(spark, folder).filter(balance.IS_LABELLED)
    return split.measure_train_test_leakage(
        pairs,
        ["protein_id", *CONTACT_FEATURES.columns],
        split.assign_hash_split("pair_id"),
    )


RELOADED_TEST_PAIRS_SQL = f"""
SELECT label, count(*) FILTER (side = 'test') AS test_rows, count(*) FILTER (side = 'test' AND seen) AS seen_in_train,
       seen_in_train / nullif(test_rows, 0) AS seen_share
FROM (
    SELECT *, bool_or(side = 'train') OVER (PARTITION BY label, protein_id, {sql.SIX_FEATURES}) AS seen
    FROM (SELECT *, {sql.HASH_SPLIT} AS side FROM residue_pairs WHERE label IN (0, 1))
) GROUP BY label"""


def balanced_split_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return class counts before and after undersampling by key, and for the train and test sets split by key."""
    pairs = _read_pairs(spark, folder)
    sample = balance.build_exact_sample(pairs, RowOrder.by_digest("pair_id"))
    return split.count_classes_by_stage(
        pairs, sample.kept, split.assign_hash_split("pair_id")
    )


BALANCED_SPLIT_REPORT_SQL = f"""
WITH {sql.ranked_in_class("residue_pairs", sql.BY_DIGEST)}
SELECT *, negatives + positives AS n_rows FROM (
    SELECT 'input' AS stage, {sql.CLASS_COUNTS} FROM ranked
    UNION ALL SELECT 'balanced', {sql.CLASS_COUNTS} FROM ranked WHERE kept
    UNION ALL SELECT 'train', {sql.CLASS_COUNTS} FROM ranked WHERE kept AND {sql.HASH_SPLIT} = 'train'
    UNION ALL SELECT 'test', {sql.CLASS_COUNTS} FROM ranked WHERE kept AND {sql.HASH_SPLIT} = 'test'
)"""
