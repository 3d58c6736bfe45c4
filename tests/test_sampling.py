"""Tests for undersampling, dataset splits and sampling keys."""

import hashlib
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, spark_partition_id

from pairsift.operators import selection
from pairsift.operators.balance import ClassCounts, build_exact_sample, undersample
from pairsift.operators.copies import expand_with_content_key
from pairsift.operators.selection import RowOrder
from pairsift.operators.split import TEST, assign_group_fold, assign_random_split
from pairsift.queries import classes
from tests.support import assert_rows_equal, frame

SCHEMA = "id bigint, label int"
IDS = [-(2**63), *range(-300, 300), *range(10**12, 10**12 + 300), 2**63 - 1]


def digest(number):
    return hashlib.md5(str(number).encode()).hexdigest()


@pytest.mark.parametrize(
    ("order", "key"), [(RowOrder.by_id, int), (RowOrder.by_digest, digest)]
)
@pytest.mark.parametrize("labels", [(0, 0, 0, 1, None), (1, 1, 1, 0, 0, 2), (0, 1)])
def test_exact_sample_selects_first_rows_of_each_class(
    spark, monkeypatch, order, key, labels
):
    monkeypatch.setattr(selection, "BUCKET_BITS", 3)
    monkeypatch.setattr(selection, "MAX_SORTED_ROWS", 10)
    rows = [(row_id, labels[i % len(labels)]) for i, row_id in enumerate(IDS)]
    by_class = [
        sorted((row for row in rows if row[1] == label), key=lambda row: key(row[0]))
        for label in (0, 1)
    ]
    n = min(map(len, by_class))
    assert_rows_equal(
        undersample(frame(spark, rows, SCHEMA), order("id")),
        by_class[0][:n] + by_class[1][:n],
    )


def test_undersample_is_empty_when_a_class_is_absent(spark):
    assert undersample(
        frame(spark, [(1, 0), (2, 0), (3, 2), (4, None)], SCHEMA), RowOrder.by_id("id")
    ).isEmpty()


def test_exact_sample_rejects_duplicate_keys(spark, monkeypatch):
    monkeypatch.setattr(selection, "MAX_SORTED_ROWS", 10)
    with pytest.raises(ValueError, match="must be unique"):
        build_exact_sample(
            frame(spark, [(1, 0)] * 20 + [(2, 1)], SCHEMA), RowOrder.by_id("id")
        )


def test_random_sample_depends_on_seed_not_partitioning(spark):
    df = spark.range(3000).selectExpr("id", "int(id % 5 = 0) AS label")

    def collect_sample(source_df, seed):
        return set(undersample(source_df, RowOrder.shuffled(["id"], seed)).collect())

    sample = collect_sample(df, 1)
    assert Counter(row.label for row in sample) == {0: 600, 1: 600}
    assert abs(sum(row.id < 1500 for row in sample) - 600) < 60
    assert sample == collect_sample(df.repartition(7), 1) != collect_sample(df, 2)


def test_split_is_independent_of_sampling(spark):
    df = spark.range(20_000).selectExpr("id", "int(id % 10 = 0) AS label")
    test_counts = ClassCounts.of(
        undersample(df, RowOrder.shuffled(["id"], 1)).where(
            assign_random_split(["id"], 1) == TEST
        )
    )
    assert (
        abs(test_counts.negatives - 400) < 70 and abs(test_counts.positives - 400) < 70
    )


def test_undersample_by_rate_keeps_minority_and_approximately_balances_classes(
    spark, medium_tables
):
    pdf = (
        classes.undersample_by_rate(spark, medium_tables)
        .toPandas()
        .sort_values("pair_id")
    )
    minority = pdf[pdf.label == 1]
    majority = pdf[pdf.label == 0]
    n = len(minority)
    assert minority.kept.all()
    assert abs(majority.kept.sum() - n) < 5 * math.sqrt(n)
    assert abs(majority.head(len(majority) // 2).kept.sum() - n / 2) < 4 * math.sqrt(n)


@pytest.mark.parametrize("train_share", [0.8, 0.5])
def test_random_split_approximates_train_fraction_in_each_subset(
    spark, medium_tables, train_share
):
    pdf = (
        classes.split_random(spark, medium_tables, train_share)
        .toPandas()
        .sort_values("pair_id")
    )
    assert set(pdf.side) == {"train", "test"}
    for subset in (
        pdf,
        pdf[pdf.label == 0],
        pdf[pdf.label == 1],
        pdf.head(len(pdf) // 2),
    ):
        assert abs(
            (subset.side == "train").sum() - train_share * len(subset)
        ) < 2 * math.sqrt(len(subset))


@pytest.mark.parametrize("train_share", [0, 1, 80])
def test_rejects_out_of_range_train_fraction(spark, train_share):
    with pytest.raises(ValueError, match="between 0 and 1"):
        assign_random_split(["id"], train_share=train_share)


def test_five_groups_are_assigned_to_five_distinct_folds(spark):
    df = spark.range(100).selectExpr("least(id, 4) AS protein")
    folds_df = df.select(
        "protein", assign_group_fold(df, "protein", 5).alias("fold")
    ).distinct()
    assert sorted(row.fold for row in folds_df.collect()) == [1, 2, 3, 4, 5]


def test_hot_key_duplicates_are_numbered_across_multiple_partitions(spark):
    counts_df = frame(
        spark, [("hot", 500_000), ("twice", 2), (None, 1)], "text string, copies bigint"
    )
    expanded_df = expand_with_content_key(counts_df).withColumn(
        "task", spark_partition_id()
    )
    summary_df = expanded_df.groupBy("text").agg(
        count("*"), count_distinct("copy_no"), F.max("copy_no")
    )
    assert_rows_equal(
        summary_df,
        [("hot", 500_000, 500_000, 500_000), ("twice", 2, 2, 2), (None, 1, 1, 1)],
    )
    assert (
        max(size for _, size in expanded_df.groupBy("task").count().collect()) < 200_000
    )
