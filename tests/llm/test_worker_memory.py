"""Tests that a Python worker uses little memory beyond its lookup tables and the current batch."""

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import col, count_distinct

from pairsift import batches
from pairsift.llm.tasks import map_batches, with_computed_columns
from pairsift.llm.word_table import WordCache


def test_word_cache_grows_without_copying_existing_results():
    cache = WordCache(lambda words: pc.binary_repeat(words, 200), pa.binary())
    for start in range(0, 20_000, 1000):
        cache.lookup(pa.array([b"%05d" % i for i in range(start, start + 1000)]))
    results_before = cache.results
    allocated_before = pa.total_allocated_bytes()

    words = [b"19999", b"new", b"00007", b"new", b"10000"]
    assert cache.lookup(pa.array(words)).to_pylist() == [word * 200 for word in words]
    assert pa.total_allocated_bytes() - allocated_before < results_before.nbytes / 10


@pytest.mark.parametrize(
    "step",
    [
        lambda df: with_computed_columns(
            df, col("text"), lambda batch: [batch], "same string"
        ),
        lambda df: map_batches(
            df,
            lambda batch_iter: (batch.columns for batch in batch_iter),
            "same string",
        ),
    ],
    ids=["columns", "batches"],
)
def test_task_releases_memory_after_each_batch(spark, tmp_path, monkeypatch, step):
    def record_release():
        with open(tmp_path / "releases", "a") as log_file:
            log_file.write("x")

    monkeypatch.setattr(batches, "release_memory", record_release)
    texts_df = spark.range(25_000, numPartitions=1).selectExpr("string(id) AS text")
    assert step(texts_df).agg(count_distinct("same")).first()[0] == 25_000
    assert (tmp_path / "releases").read_text() == "xxx"
