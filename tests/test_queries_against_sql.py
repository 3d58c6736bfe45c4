"""Compare every query that has a SQL equivalent against DuckDB on typical, edge-case and empty tables."""

import pytest

from pairsift.queries import classes, evaluation, features, models, raw_data, streams
from tests.support import assert_matches_sql

CASES = [
    (raw_data.validate_raw_lines, raw_data.VALIDATE_RAW_LINES_SQL),
    (raw_data.infer_raw_column_types, raw_data.INFER_RAW_COLUMN_TYPES_SQL),
    (raw_data.attribute_domain_check, raw_data.ATTRIBUTE_DOMAIN_CHECK_SQL),
    (raw_data.load_wide_table, raw_data.LOAD_WIDE_TABLE_SQL),
    (raw_data.select_attributes_by_name, raw_data.SELECT_ATTRIBUTES_BY_NAME_SQL),
    (raw_data.index_nominal_attributes, raw_data.INDEX_NOMINAL_ATTRIBUTES_SQL),
    (raw_data.assemble_wide_features, raw_data.ASSEMBLE_WIDE_FEATURES_SQL),
    (raw_data.attribute_roc_areas, raw_data.ATTRIBUTE_ROC_AREAS_SQL),
    (raw_data.attribute_bin_edges, raw_data.ATTRIBUTE_BIN_EDGES_SQL),
    (raw_data.merge_redelivered_files, raw_data.MERGE_REDELIVERED_FILES_SQL),
    (features.validate_model_input, features.VALIDATE_MODEL_INPUT_SQL),
    (features.category_index, features.CATEGORY_INDEX_SQL),
    (features.replace_category_with_index, features.REPLACE_CATEGORY_WITH_INDEX_SQL),
    (features.preview_indexed_rows, features.PREVIEW_INDEXED_ROWS_SQL),
    (features.index_candidates, features.INDEX_CANDIDATES_SQL),
    (features.assemble_features, features.ASSEMBLE_FEATURES_SQL),
    (features.prepare_train_test_sets, features.PREPARE_TRAIN_TEST_SETS_SQL),
    (features.export_curated_csv, features.EXPORT_CURATED_CSV_SQL),
    (classes.class_counts, classes.CLASS_COUNTS_SQL),
    (classes.class_balance, classes.CLASS_BALANCE_SQL),
    (classes.protein_class_balance, classes.PROTEIN_CLASS_BALANCE_SQL),
    (classes.filter_by_class, classes.FILTER_BY_CLASS_SQL),
    (classes.undersample_first_rows, classes.UNDERSAMPLE_FIRST_ROWS_SQL),
    (classes.undersample_by_key, classes.UNDERSAMPLE_BY_KEY_SQL),
    (classes.split_by_key, classes.SPLIT_BY_KEY_SQL),
    (classes.balanced_split_report, classes.BALANCED_SPLIT_REPORT_SQL),
    (classes.reloaded_test_pairs, classes.RELOADED_TEST_PAIRS_SQL),
    (models.naive_bayes_parameters, models.NAIVE_BAYES_PARAMETERS_SQL),
    (models.naive_bayes_predictions, models.NAIVE_BAYES_PREDICTIONS_SQL),
    (models.candidate_feature_drift, models.CANDIDATE_FEATURE_DRIFT_SQL),
    (evaluation.round_predictions, evaluation.ROUND_PREDICTIONS_SQL),
    (evaluation.confusion_matrix, evaluation.CONFUSION_MATRIX_SQL),
    (evaluation.classification_report, evaluation.CLASSIFICATION_REPORT_SQL),
    (evaluation.roc_area_exact, evaluation.ROC_AREA_EXACT_SQL),
    (evaluation.roc_curve, evaluation.ROC_CURVE_SQL),
    (evaluation.best_thresholds, evaluation.BEST_THRESHOLDS_SQL),
    (evaluation.precision_recall_area, evaluation.PRECISION_RECALL_AREA_SQL),
    (evaluation.threshold_sweep, evaluation.THRESHOLD_SWEEP_SQL),
    (evaluation.protein_evaluation, evaluation.PROTEIN_EVALUATION_SQL),
    (evaluation.model_leaderboard, evaluation.MODEL_LEADERBOARD_SQL),
    (evaluation.paired_model_comparison, evaluation.PAIRED_MODEL_COMPARISON_SQL),
    (streams.stream_curate_raw_files, streams.CURATED_RAW_LINES_SQL),
    (streams.stream_class_balance, streams.CURATED_CLASS_BALANCE_SQL),
    (streams.stream_split_routing, streams.SPLIT_DESTINATIONS_SQL),
    (streams.stream_daily_model_report, streams.DAILY_MODEL_REPORT_SQL),
]

parametrize_queries = pytest.mark.parametrize(
    ("query", "sql"), CASES, ids=[query.__name__ for query, _ in CASES]
)


@parametrize_queries
def test_matches_sql_on_typical_tables(spark, small_tables, query, sql):
    assert_matches_sql(query(spark, small_tables), small_tables, sql)


@parametrize_queries
def test_matches_sql_on_edge_case_tables(spark, odd_tables, many_slices, query, sql):
    assert_matches_sql(query(spark, odd_tables), odd_tables, sql)


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, empty_tables, query, sql):
    assert_matches_sql(query(spark, empty_tables), empty_tables, sql)
