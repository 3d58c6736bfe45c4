"""Test helpers: DataFrame builders, result assertions and reference implementations."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from pairsift.operators.features import FeatureLayout
from pairsift.runtime import create_report_df
from pairsift.sources.tables import SCHEMAS, table_path


def frame(spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str) -> DataFrame:
    struct = StructType.fromDDL(schema)
    return create_report_df(
        spark, (dict(zip(struct.names, row)) for row in rows), struct
    )


def make_labelled_df(
    spark: SparkSession, features: np.ndarray, labels: np.ndarray, **arities: int
) -> DataFrame:
    """Build labelled vectors with an ``id`` and features x0, x1, etc. ``x1=4`` makes x1 categorical with arity 4."""
    names = tuple(f"x{index}" for index in range(features.shape[1]))
    layout = FeatureLayout(
        names, {names.index(name): arity for name, arity in arities.items()}
    )
    rows = zip(
        range(len(labels)), features.astype(float).tolist(), labels.astype(int).tolist()
    )
    df = frame(spark, rows, "id bigint, features array<double>, label int")
    return df.select("id", layout.describe(col("features")), "label")


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(folder, name)).create(name)
        return connection.sql(sql).to_arrow_table()


def _sort_key(value: Any) -> tuple:
    if isinstance(value, (list, tuple)):
        return 1, tuple(map(_sort_key, value))
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.6g}"))
    return (0,) if value is None else (1, value)


def _values_match(left: Any, right: Any) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows_equal(actual: DataFrame, expected: Iterable[Sequence[Any]]) -> None:
    """Assert that the rows match in any order, including duplicates. Doubles are compared with a tolerance."""
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual.collect(), expected)
    )
    mismatches = [
        pair for pair in zip(actual_rows, expected_rows) if not _values_match(*pair)
    ]
    assert not mismatches, f"found, then wanted: {mismatches[0]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, folder: str, sql: str) -> None:
    expected = run_sql(folder, sql)
    assert (
        actual.columns == expected.column_names
    ), f"found {actual.columns}, wanted {expected.column_names}"
    assert_rows_equal(actual, zip(*expected.to_pydict().values()))


def compute_pairwise_auc(
    scores: Iterable[float], labels: Iterable[int]
) -> float | None:
    """Compute ROC AUC by comparing every positive example with every negative example."""
    y_score = np.array(list(scores), float)
    y_true = np.array(list(labels))
    margins = np.subtract.outer(y_score[y_true == 1], y_score[y_true == 0])
    return float(np.mean((np.sign(margins) + 1) / 2)) if margins.size else None


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def fit_reference_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float, l1_ratio: float
) -> tuple[float, np.ndarray]:
    """Fit elastic-net logistic regression by proximal gradient descent and return the intercept and weights."""
    means = features.mean(axis=0)
    stddevs = features.std(axis=0, ddof=1)
    scales = np.divide(
        1, stddevs, out=np.zeros_like(stddevs), where=np.ptp(features, axis=0) > 0
    )
    scaled = (features - means) * scales
    intercept = 0.0
    weights = np.zeros(features.shape[1])
    for _ in range(600):
        errors = sigmoid(intercept + scaled @ weights) - labels
        intercept -= errors.mean()
        updated_weights = (
            weights
            - errors @ scaled / len(labels)
            - penalty * (1 - l1_ratio) * weights / 2
        )
        weights = np.sign(updated_weights) * np.maximum(
            np.abs(updated_weights) - penalty * l1_ratio, 0
        )
    return intercept - means @ (weights * scales), weights * scales


class Stopped(Exception):
    """Raised to simulate a killed job."""


def stop(*args: Any, **kwargs: Any) -> None:
    raise Stopped
