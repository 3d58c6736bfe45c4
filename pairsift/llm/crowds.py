"""Split the skewed neighbourhoods of a Hamming join with prefix filtering, without losing any matching pair.

Texts that share boilerplate, or are loose copies of one text, share signature keys even though few of them match.
Comparing all their blocks would take quadratic time. Prefix filtering instead sorts shingles in one global order,
rarest first. Two sets have no overlap before their first common shingle, so they can only match if it lies in the
prefix of both (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). Only texts that share a
prefix shingle need to be compared, and boilerplate sorts last.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, expr, row_number

from pairsift.llm.frames import broadcast_or_salted, salted_lookup, stored
from pairsift.llm.hamming_join import in_sample
from pairsift.llm.minhash import SimilarityConfig, words_of
from pairsift.llm.tasks import with_computed_columns


def split_by_rare_shingles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Given ``node`` and ``text``, return distinct ``pivot`` and ``node`` rows where matching nodes share a pivot."""
    prefixes = stored(_prefix_shingles(texts, similarity), "early-shingles")
    percent = similarity.percent

    def can_reach_threshold(size_col: str) -> str:
        return f"{100 + percent}L * remaining >= {percent}L * (size + {size_col})"

    # The smaller set of a matching pair could also reach the threshold against a set of its own size.
    min_size = expr(f"min(if({can_reach_threshold('size')}, size, NULL)) AS smallest")
    buckets = prefixes.groupBy("shingle").agg(
        min_size, F.min("node").alias("pivot"), F.max("node").alias("last")
    )
    candidate_buckets = buckets.filter("pivot < last AND smallest IS NOT NULL").drop(
        "last"
    )
    members = salted_lookup(
        prefixes, candidate_buckets, "shingle", "node", "inner"
    ).filter(can_reach_threshold("smallest"))
    return members.select("pivot", "node").distinct()


def _prefix_shingles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each ``shingle`` with enough ``remaining`` (itself included) to reach the threshold for its set ``size``."""

    def hash_shingles(batch: pa.Array) -> list[list[np.ndarray]]:
        return [
            [
                similarity.shingles(words_of(text)).view(np.int64)
                for text in batch.to_pylist()
            ]
        ]

    shingle_sets = stored(
        with_computed_columns(
            texts, col("text"), hash_shingles, "shingles array<bigint>"
        ).drop("text"),
        "shingles",
    )
    exploded = shingle_sets.repartition("node").selectExpr(
        "node", "size(shingles) AS size", "explode(shingles) AS shingle"
    )

    # Any global order gives the same matches, so shingle frequencies can be estimated from a sample.
    common_shingles = stored(
        exploded.filter(in_sample()).groupBy("shingle").count().filter("count > 1"),
        "common-shingles",
    )
    frequency_window = Window.partitionBy("node").orderBy(
        desc_nulls_last("count"), "shingle"
    )
    ranked = broadcast_or_salted(exploded, common_shingles, "shingle", "node")
    ranked = ranked.withColumn("remaining", row_number().over(frequency_window)).drop(
        "count"
    )
    return ranked.filter(f"100L * remaining >= {similarity.percent}L * size")
