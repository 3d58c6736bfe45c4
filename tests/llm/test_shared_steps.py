from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit, spark_partition_id

from pairsift.llm import bpe, frames, queries, task_files
from pairsift.llm.byte_network import ByteNetwork
from pairsift.llm.decontamination import find_contamination
from pairsift.llm.licenses import scan_licenses
from pairsift.llm.quality_classifier import score_quality
from pairsift.llm.quality_rules import evaluate_rules
from pairsift.llm.tables import tokenizer_file
from pairsift.llm.tasks import BoundedCache, map_batches, slice_by_size
from pairsift.llm.token_counts import WordPieceVocabulary, count_tokens
from pairsift.llm.word_table import WordCache
from tests.llm.support import frame, get_executed_plan

ROW_WISE_TRANSFORMS = {
    "ids": lambda docs: bpe.encode_texts(docs, tokenizer_file(queries.BYTE_RANKS)),
    "n_tokens": lambda docs: count_tokens(
        docs, WordPieceVocabulary.from_marked(["same"])
    ),
    "matches": scan_licenses,
    "score": lambda docs: score_quality(
        docs, ByteNetwork.initial(np.random.default_rng(0))
    ),
    "failure_bits": evaluate_rules,
    "contaminated": lambda docs: find_contamination(
        docs, docs.select(col("doc_id").alias("item_id"), "text")
    ),
}


@pytest.mark.parametrize("column", ROW_WISE_TRANSFORMS)
def test_transform_overwrites_output_column_and_preserves_rows_and_other_columns(
    spark, column
):
    other_columns = ["_result", "_words", "_found", "odd.name"]
    rows = [(1, "same"), (1, "same"), (None, None)]
    docs = frame(spark, rows).withColumns(
        {name: lit("own") for name in (column.upper(), *other_columns)}
    )
    result_df = ROW_WISE_TRANSFORMS[column](docs)
    assert [name.lower() for name in result_df.columns].count(column) == 1
    actual = result_df.collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert all(
        row[column] not in ("own", None)
        and all(row[name] == "own" for name in other_columns)
        for row in actual
    )


def test_bounded_cache_respects_capacity_and_retains_earliest_entries():
    cache = BoundedCache(str.upper, capacity=10)
    assert [cache[f"w{i}"] for i in range(100)] == [f"W{i}" for i in range(100)]
    assert cache["x" * 100] == "X" * 100
    assert len(cache) <= 10 and "w0" in cache and "x" * 100 not in cache


def test_word_cache_stays_bounded_and_computes_frequent_word_once():
    compute_counts = Counter()

    def compute_lengths(words):
        compute_counts.update(words.to_pylist())
        return pc.binary_length(words)

    cache = WordCache(compute_lengths, pa.int32(), max_bytes=300)
    for length in range(60):
        assert cache.lookup(pa.array([b"the", b"x" * length, b"the"])).to_pylist() == [
            3,
            length,
            3,
        ]
    assert compute_counts[b"the"] == 1 and cache.words.nbytes < 400


def test_slice_by_size_covers_all_rows_and_isolates_oversized_row():
    slices = slice_by_size(np.array([4, 4, 4, 30, 0, 0, 10]), 10)
    assert [(row_slice.start, row_slice.stop) for row_slice in slices] == [
        (0, 2),
        (2, 3),
        (3, 4),
        (4, 7),
    ]


@pytest.mark.parametrize(
    "lookup", [frames.salted_lookup, frames.broadcast_or_salted, frames.salted_if_many]
)
def test_salted_lookup_spreads_skewed_key_across_partitions(
    spark, many_slices, large_joins, lookup
):
    skewed_df = spark.range(4000).withColumn("key", lit(1))
    lookup_df = frame(spark, [(1, "found")], "key int, value string")
    joined_df = lookup(
        frames.stored(skewed_df, "test").hint("merge"), lookup_df, "key", "id"
    )
    partition_sizes = joined_df.groupBy(spark_partition_id(), "value").count().collect()
    assert sum(row["count"] for row in partition_sizes if row.value == "found") == 4000
    assert max(row["count"] for row in partition_sizes) < 1500


def test_only_small_dataframes_get_broadcast_hint(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 5)
    small_df = spark.range(5)
    large_df = spark.range(6)
    assert frames.broadcast_if_small(large_df) is large_df
    assert "BroadcastHashJoin" in get_executed_plan(
        spark.range(10**9).join(frames.broadcast_if_small(small_df), "id")
    )


def test_file_from_failed_task_attempt_is_not_reported(spark, tmp_path):
    root = f"file:{tmp_path}"

    def write(batches):
        name = task_files.task_attempt_path(".bin")
        with task_files.create(f"{root}/{name}") as file:
            file.write(b"half")
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("a failure made up for the test")
            file.write(b" and the rest of %d rows" % sum(map(len, batches)))
        yield [[name]]

    [row] = map_batches(spark.range(3, numPartitions=1), write, "file string").collect()
    assert (tmp_path / row.file).read_bytes() == b"half and the rest of 3 rows"
    assert len(list((tmp_path / "data").iterdir())) == 2
