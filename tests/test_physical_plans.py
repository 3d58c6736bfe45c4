"""Check physical plans for performance problems that would go unnoticed on small test tables."""

import pytest

from pairsift.queries import classes, evaluation, features, raw_data


@pytest.fixture
def plan_of(spark, small_tables, many_slices, capsys):
    def explain_query(query):
        query(spark, small_tables).explain("formatted")
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize(
    "query",
    [
        classes.undersample_first_rows,
        classes.undersample_by_key,
        classes.undersample_by_rate,
        classes.split_random,
        classes.split_by_key,
        features.replace_category_with_index,
        features.assemble_features,
    ],
)
def test_sampling_splitting_and_indexing_avoid_shuffles(plan_of, query):
    plan = plan_of(query)
    assert not [
        node for node in ("Exchange", "Sort", "Limit", "Python") if node in plan
    ]


@pytest.mark.parametrize(
    "query",
    [
        evaluation.roc_area_exact,
        evaluation.roc_area_binned,
        evaluation.roc_curve,
        evaluation.threshold_sweep,
        evaluation.protein_evaluation,
        raw_data.attribute_roc_areas,
        raw_data.attribute_bin_edges,
    ],
)
def test_ranking_avoids_cross_joins_and_single_partition_stages(plan_of, query):
    plan = plan_of(query)
    assert not [
        node
        for node in ("SinglePartition", "CartesianProduct", "NestedLoop")
        if node in plan
    ]


def test_first_rows_sample_uses_predicate_pushdown(plan_of):
    assert "LessThanOrEqual(pair_id," in plan_of(classes.undersample_first_rows)


def test_class_balance_reads_only_label_column(plan_of):
    assert "ReadSchema: struct<label:int>" in plan_of(classes.class_balance)
