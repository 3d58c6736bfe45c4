"""Self-join signatures by Hamming distance, using multi-index hashing.

Each signature is split into ``m`` chunks, where ``m * (chunk_errors + 1) > max_distance``. By the pigeonhole principle,
two signatures within ``max_distance`` have a chunk in which at most ``chunk_errors`` symbols differ. Each way of
omitting that many symbols from a chunk defines one index, so the two share a key in at least one index
(Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing", 2012).

The join never materialises the pairs in a bucket:

1. Each bucket selects one of its nodes as its *pivot*. Buckets with the same pivot are merged into a *neighbourhood*,
   so near-duplicates, which share most of their keys, are compared a few times instead of once per key.
2. Neighbourhoods are split into blocks of bounded weight. A *tile* is one or two blocks, compared in a single task.
3. A tile returns *clusters*: its nodes, grouped by the pairs within ``max_distance``.

Each node has a ``label``. Pairs with the same label are already known to be connected and are skipped. Intra-block
tiles run first and fully resolve every neighbourhood that fits in one block. For the remaining, *skewed*
neighbourhoods, the resulting labels prune most of the cross-block tiles.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from pairsift.functions.columns import array_literal
from pairsift.llm.frames import N_SALTS, broadcast_or_salted, salted_if_many
from pairsift.llm.tasks import prepare_session

# Frequent keys are detected from a sample of the nodes. This affects partitioning, never which pairs are found.
SAMPLE_ONE_IN = 32
FREQUENT_KEY_SAMPLE_THRESHOLD = 4
MAX_FREQUENT_KEYS = 200_000

# Two neighbourhoods assign nodes to blocks differently, so labels propagate through a whole group of near-duplicates.
MAX_SKEWED_PIVOTS_PER_NODE = 2

MEMBER_COLUMNS = ("node", "label", "signature")


@dataclass(frozen=True)
class MultiIndex:
    """Multi-index hashing scheme for signatures of ``n_symbols`` symbols."""

    n_symbols: int
    symbol_type: np.dtype
    max_distance: int
    chunk_errors: int = 1

    def __post_init__(self) -> None:
        if (
            self.chunk_errors < 0
            or self.n_symbols // self.n_chunks <= self.chunk_errors
        ):
            raise ValueError(
                f"{self.n_symbols} symbols are too few to index a distance of {self.max_distance}"
            )

    @property
    def n_chunks(self) -> int:
        return self.max_distance // (self.chunk_errors + 1) + 1

    def layouts(self) -> list[list[int]]:
        """Return each index's exclusive key boundaries: the position before its chunk, those omitted, and the one after."""
        chunks = [
            chunk.tolist()
            for chunk in np.array_split(np.arange(self.n_symbols), self.n_chunks)
        ]
        return [
            [chunk[0] - 1, *omitted, chunk[-1] + 1]
            for chunk in chunks
            for omitted in itertools.combinations(chunk, self.chunk_errors)
        ]

    def keys(self, nodes: DataFrame) -> DataFrame:
        """Explode each ``node`` and ``signature`` row into one ``key`` and ``node`` row per index."""
        size = self.symbol_type.itemsize
        layout = col("layout")
        key_parts = [
            substring(
                "signature",
                (layout[i] + 1) * size + 1,
                (layout[i + 1] - layout[i] - 1) * size,
            )
            for i in range(self.chunk_errors + 1)
        ]
        layouts = posexplode(array_literal(self.layouts(), "array<array<int>>")).alias(
            "index", "layout"
        )
        return nodes.select("node", "signature", layouts).select(
            xxhash64("index", *key_parts).alias("key"), "node"
        )

    def close_among(
        self, signatures: pa.ChunkedArray
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a function that keeps the candidate rows of ``signatures`` within ``max_distance`` of a given row."""
        symbols = np.frombuffer(
            b"".join(signatures.to_pylist()), self.symbol_type
        ).reshape(-1, self.n_symbols)

        def filter_by_distance(row: int, candidates: np.ndarray) -> np.ndarray:
            return candidates[
                (symbols[candidates] != symbols[row]).sum(axis=1, dtype=np.uint16)
                <= self.max_distance
            ]

        return filter_by_distance


def in_sample() -> Column:
    return pmod(xxhash64("node"), lit(SAMPLE_ONE_IN)) == 0


def build_neighbourhoods(nodes: DataFrame, index: MultiIndex) -> DataFrame:
    """Return distinct ``pivot`` and ``node`` rows where any two nodes within the maximum distance share a pivot.

    A frequent key takes its pivot from the sample, so its bucket can be salted instead of shuffled to one partition.
    """
    sample_by_key = index.keys(nodes.filter(in_sample())).groupBy("key")
    key_counts = sample_by_key.agg(
        F.count("*").alias("n"), F.min("node").alias("given_pivot")
    )
    frequent_keys = (
        key_counts.filter(col("n") >= FREQUENT_KEY_SAMPLE_THRESHOLD)
        .orderBy(desc("n"), "key")
        .limit(MAX_FREQUENT_KEYS)
    )
    is_frequent = col("given_pivot").isNotNull()
    salted = (
        index.keys(nodes)
        .join(broadcast(frequent_keys.drop("n")), "key", "left")
        .withColumn(
            "key",
            when(is_frequent, xxhash64("key", xxhash64("node") % N_SALTS)).otherwise(
                col("key")
            ),
        )
    )
    bucket_window = Window.partitionBy("key")
    with_bounds = salted.withColumns(
        {
            "least": F.min("node").over(bucket_window),
            "greatest": F.max("node").over(bucket_window),
        }
    )
    candidates = with_bounds.filter(is_frequent | (col("least") < col("greatest")))
    return candidates.select(
        coalesce("given_pivot", "least").alias("pivot"), "node"
    ).distinct()


def find_skewed_pivots(members: DataFrame, block_weight: int) -> DataFrame:
    """Return ``pivot`` and ``n_blocks`` for the neighbourhoods whose total ``weight`` exceeds one block."""
    block_counts = members.groupBy("pivot").agg(
        ceil(F.sum("weight") / block_weight).alias("n_blocks")
    )
    return block_counts.filter("n_blocks > 1")


def build_intra_block_tiles(members: DataFrame, skewed_pivots: DataFrame) -> DataFrame:
    """Build one ``tile`` per block. Each pivot is replicated to all its blocks, which connects its near-duplicates.

    For skewed neighbourhoods this pass only seeds labels, so each node's largest neighbourhoods are sufficient.
    """
    is_pivot = col("node") == col("pivot")
    n_blocks = col("n_blocks")
    size_rank = row_number().over(
        Window.partitionBy("node").orderBy(n_blocks.desc(), "pivot")
    )
    skewed_members = (
        broadcast_or_salted(members, skewed_pivots, "pivot", "node", "inner")
        .withColumn("place", size_rank)
        .filter(is_pivot | (col("place") <= MAX_SKEWED_PIVOTS_PER_NODE))
        .withColumn(
            "block",
            explode(
                when(is_pivot, _index_range(n_blocks)).otherwise(
                    array(_assign_block(n_blocks))
                )
            ),
        )
    )
    unskewed_members = broadcast_or_salted(
        members, skewed_pivots, "pivot", "node", "left_anti"
    )
    assignments = skewed_members.unionByName(unskewed_members, allowMissingColumns=True)
    return assignments.select(xxhash64("pivot", "block").alias("tile"), *MEMBER_COLUMNS)


def build_cross_block_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Build tiles that cover every pair of neighbourhood members with different labels.

    Members of the label with the highest total weight are *settled*, and the rest are *open*. Settled blocks are
    compared only with open blocks.
    """
    label_weights = members.groupBy("pivot", "label").agg(
        F.sum("weight").alias("weight")
    )
    totals = label_weights.groupBy("pivot").agg(
        F.max(struct("weight", "label")).alias("top"), F.sum("weight").alias("all")
    )
    block_plan = totals.filter(col("all") > col("top.weight")).select(
        "pivot",
        col("top.label").alias("settled_label"),
        ceil(col("top.weight") / block_weight).alias("n_settled"),
        ceil((col("all") - col("top.weight")) / block_weight).alias("n_open"),
    )
    is_settled = col("label") == col("settled_label")
    n_open = col("n_open")
    n_settled = col("n_settled")
    block_pairs = (
        salted_if_many(members, block_plan, "pivot", "node", "inner")
        .withColumn(
            "block",
            when(is_settled, n_open + _assign_block(n_settled)).otherwise(
                _assign_block(n_open)
            ),
        )
        .repartition("pivot", "node")
        .withColumn(
            "other",
            explode(
                _index_range(when(is_settled, n_open).otherwise(n_open + n_settled))
            ),
        )
        .filter("other != block")
    )
    tile_id = xxhash64("pivot", least("block", "other"), greatest("block", "other"))
    return block_pairs.select(tile_id.alias("tile"), *MEMBER_COLUMNS)


def cluster_tiles(tiles: DataFrame, index: MultiIndex) -> DataFrame:
    """Assign the same ``cluster`` to tile members within the maximum distance. Single-label clusters are dropped."""
    prepare_session(tiles.sparkSession)

    def cluster_tile(tile: pa.Table) -> pa.Table:
        labels = tile["label"].to_numpy()
        merged = merge_labels(labels, index.close_among(tile["signature"]))
        return tile.append_column("cluster", [merged]).filter(
            np.isin(merged, merged[merged != labels])
        )

    schema = "tile bigint, node bigint, label bigint, signature binary, cluster bigint"
    return tiles.groupBy("tile").applyInArrow(cluster_tile, schema)


def merge_labels(
    labels: np.ndarray, find_matches: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Relabel each group of connected rows with its smallest label.

    ``find_matches(row, candidates)`` returns the candidates that match ``row``. Rows that already share a label are
    skipped, so a group of near-duplicates costs about one comparison per row.
    """
    labels = labels.copy()
    for row in range(len(labels) - 1):
        candidates = row + 1 + (labels[row + 1 :] != labels[row]).nonzero()[0]
        if len(candidates) and len(matches := find_matches(row, candidates)):
            connected_labels = np.append(labels[matches], labels[row])
            labels[np.isin(labels, connected_labels)] = connected_labels.min()
    return labels


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("pivot", "node"), n_blocks)


def _index_range(count: Column) -> Column:
    return sequence(lit(0).cast("bigint"), count - 1)
