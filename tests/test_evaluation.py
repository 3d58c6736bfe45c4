"""Tests for ROC AUC, evaluation metrics and the running totals used to compute them."""

import itertools
import random
from datetime import datetime

import pytest
from pyspark import TaskContext
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.sql.functions import col, desc, spark_partition_id

from pairsift.operators import roc
from pairsift.operators.evaluation import compute_metrics_with_auc
from pairsift.operators.ordering import (
    with_row_number,
    range_partition,
    with_running_totals,
)
from pairsift.plans.leaderboard import Leaderboard
from pairsift.queries import evaluation as queries
from pairsift.sources.tables import SCHEMAS
from tests.support import assert_rows_equal, frame, compute_pairwise_auc


def test_running_totals_cross_partition_boundaries(spark, many_slices):
    rng = random.Random(3)
    rows = [
        (rng.choice(["giant"] * 8 + ["a", "z", None]), position, rng.randint(-3, 9))
        for position in range(900)
    ]
    expected = []
    for group in ("giant", "a", "z", None):
        group_rows = [row for row in rows if row[0] == group]
        running_totals = list(
            itertools.accumulate(amount for _, _, amount in group_rows)
        )
        expected += [
            (*row, running_total, running_totals[-1])
            for row, running_total in zip(group_rows, running_totals)
        ]
    df = frame(spark, rows, "name string, place int, amount int")
    assert_rows_equal(
        with_running_totals(df, ["name"], [col("place")], {"so_far": col("amount")}),
        expected,
    )


def test_skewed_group_is_evenly_partitioned(spark, many_slices):
    df = spark.range(40_000).selectExpr("least(id, 100) AS name", "id")
    partition_sizes = (
        range_partition(df, ["name"], [col("id")])
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert (
        len(partition_sizes) == 4 and max(size for _, size in partition_sizes) < 14_000
    )


def test_row_numbers_are_stable_across_task_retries(spark, many_slices):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("lost")

    def inject_failure(df):
        return df.mapInArrow(fail_first_attempt, df.schema)

    numbered_df = inject_failure(
        with_row_number(
            inject_failure(spark.range(500, numPartitions=2)), [], [desc("id")], "place"
        )
    )
    assert_rows_equal(numbered_df, [(i, 500 - i) for i in range(500)])


@pytest.mark.parametrize("max_scores", [None, 41], ids=["in slices", "whole"])
def test_metrics_match_mllib_and_pairwise_auc(spark, many_slices, max_scores):
    rng = random.Random(5)
    rows = [
        (score, float(score > 0.5), int(rng.random() < score))
        for score in (n % 41 / 40 for n in range(700))
    ]
    scored_df = frame(spark, rows, "rawPrediction double, prediction double, label int")
    metrics = compute_metrics_with_auc(
        scored_df.groupBy(*scored_df.columns).count(),
        [],
        "rawPrediction",
        "count",
        max_scores,
    ).first()

    def compute_mllib_metric(metric):
        return MulticlassClassificationEvaluator(
            metricName=metric, metricLabel=1
        ).evaluate(scored_df)

    assert metrics.auc == pytest.approx(
        compute_pairwise_auc((row[0] for row in rows), (row[2] for row in rows))
    )
    assert metrics.auc == pytest.approx(
        BinaryClassificationEvaluator(numBins=0).evaluate(scored_df)
    )
    assert metrics.accuracy_pct == round(100 * compute_mllib_metric("accuracy"), 3)
    assert (metrics.f1, metrics.recall) == pytest.approx(
        (compute_mllib_metric("fMeasureByLabel"), compute_mllib_metric("recallByLabel"))
    )


def test_auc_does_not_overflow_with_trillions_of_rows(spark):
    counts = [(0.0, 3 * 10**12, 10**12), (1.0, 10**12, 3 * 10**12)]
    auc_df = roc.compute_auc_from_counts(
        frame(spark, counts, "score double, negatives bigint, positives bigint"), []
    )
    assert_rows_equal(auc_df, [(4 * 10**12, 4 * 10**12, 0.75)])


def assert_auc_close(estimated_df, exact_df):
    exact_aucs = {row[:-1]: row.auc for row in exact_df.collect()}
    assert {
        row[:-1]: row.auc_estimate for row in estimated_df.collect()
    } == pytest.approx(exact_aucs, abs=0.0015)


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables", "empty_tables"])
def test_binned_auc_is_close_to_exact_auc(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_auc_close(
        queries.roc_area_binned(spark, folder), queries.roc_area_exact(spark, folder)
    )


def test_binned_auc_is_accurate_for_clustered_and_sorted_scores(spark, monkeypatch):
    monkeypatch.setattr(roc, "SKETCHES_PER_MERGE", 2)
    score_expr = "CASE id % 3 WHEN 0 THEN 1 + id * 1e-15 WHEN 1 THEN exp(id / 100) ELSE floor(id / 20000) END AS score"
    label_expr = "int(pmod(hash(id), 60000) < id) AS label"
    scored_df = spark.range(60_000, numPartitions=7).selectExpr(
        "id % 3 AS model", score_expr, label_expr
    )
    assert_auc_close(
        roc.estimate_auc(scored_df, ["model"], "score"),
        roc.compute_exact_auc(scored_df, ["model"], "score"),
    )


def test_leaderboard_upserts_and_reranks_models(spark, tmp_path):
    def make_scored_df(**positive_scores):
        rows = [
            (label, model, 1, datetime(2025, 3, 1), score * label, 0.5, 1.0, label)
            for model, score in positive_scores.items()
            for label in (0, 1)
        ]
        return frame(spark, rows, SCHEMAS["scored_pairs"])

    leaderboard = Leaderboard(spark, str(tmp_path))
    leaderboard.update(make_scored_df(steady=0.0, improving=-1.0))
    leaderboard.update(make_scored_df(improving=1.0, newcomer=-1.0))
    ranking_df = leaderboard.read().select("place", "model_name", "auc")
    assert_rows_equal(
        ranking_df, [(1, "improving", 1.0), (2, "steady", 0.5), (3, "newcomer", 0.0)]
    )
