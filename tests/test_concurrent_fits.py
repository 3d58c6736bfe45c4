"""Tests that concurrent model fitting is limited by executor cache capacity."""

import numpy as np
import pytest

from pairsift import runtime
from pairsift.models import tuning
from pairsift.models.base import Untrained
from pairsift.models.examples import Examples
from pairsift.models.searches import SEARCHES
from pairsift.models.trees import ForestClassifier
from tests.support import make_labelled_df


def test_cache_capacity_is_fraction_of_heap(spark):
    heap_bytes = spark.sparkContext._jvm.Runtime.getRuntime().maxMemory()
    assert heap_bytes / 4 < runtime.cache_capacity(spark) < heap_bytes


@pytest.mark.parametrize(
    ("capacity", "expected"), [(1000, [1, 1]), (200_000, [3, 1]), (1 << 30, [9, 3])]
)
def test_cache_capacity_limits_concurrent_forest_fits(
    spark, monkeypatch, capacity, expected
):
    examples = Examples.of(
        make_labelled_df(spark, np.arange(100)[:, None], np.arange(100) % 2)
    )
    thread_counts = []

    def spy_concurrently(session, work, items, threads):
        thread_counts.append(threads)
        return runtime.concurrently(session, work, items, threads)

    monkeypatch.setattr(tuning, "concurrently", spy_concurrently)
    monkeypatch.setattr(tuning, "cache_capacity", lambda session: capacity)
    monkeypatch.setattr(ForestClassifier, "_fit", lambda self, examples: Untrained())
    assert len(tuning.fit_grid(SEARCHES["forest_large"].settings, examples)) == 9
    assert len(tuning.fit_per_dataset(ForestClassifier(60, 12), [examples] * 3)) == 3
    assert thread_counts == expected
