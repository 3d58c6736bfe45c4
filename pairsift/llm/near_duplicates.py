"""Cluster near duplicates: find candidates with a Hamming join on MinHash signatures, then verify by exact Jaccard."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit

from pairsift.functions.columns import quoted
from pairsift.llm import hamming_join
from pairsift.llm.components import find_component_roots
from pairsift.llm.crowds import split_by_rare_shingles
from pairsift.llm.frames import (
    broadcast_if_small,
    broadcast_or_salted,
    salted_lookup,
    stored,
    to_utf8_bytes,
)
from pairsift.llm.hamming_join import MultiIndex
from pairsift.llm.minhash import SKETCH_SCHEMA, ShingleSets, SimilarityConfig
from pairsift.llm.tasks import with_computed_columns

# A task compares at most two blocks at a time. A block holds about BLOCK_TEXTS texts, fewer if they exceed WORDS_PER_TEXT.
BLOCK_TEXTS = 1024
WORDS_PER_TEXT = 384


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    chunk_errors: int = 1,
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the minimum ``doc_id`` in the connected component, and that document is marked ``kept``.
    No pair within ``similarity.max_distance`` is missed, regardless of bucket size, and every edge is verified on
    the full shingle sets, regardless of text length. ``chunk_errors`` and ``block_texts`` only affect performance.

    Texts that are null or have no words have no shingles and match nothing. Rows with a null ``doc_id`` also match
    nothing; they are kept with a null component. Rows that share a ``doc_id`` count as one document and get the same
    component. Empty input produces empty output. Other columns are ignored.
    """
    texts = docs.select(
        col("doc_id").cast("bigint"), to_utf8_bytes("text").alias("text")
    )

    def sketch_batch(batch: pa.Array) -> list[tuple]:
        return list(zip(*map(similarity.sketch, batch.to_pylist())))

    sketches = stored(
        with_computed_columns(texts, col("text"), sketch_batch, SKETCH_SCHEMA).drop(
            "text"
        ),
        "sketches",
    )

    # Collapse exact duplicates into a single node before any pairwise comparison.
    is_linkable = col("fingerprint").isNotNull() & col("doc_id").isNotNull()
    by_fingerprint = sketches.filter(is_linkable).groupBy(
        "fingerprint", "signature", "n_words"
    )
    nodes = stored(
        by_fingerprint.agg(F.min("doc_id").alias("node"), count("*").alias("n_copies")),
        "nodes",
    )

    index = MultiIndex(
        similarity.n_hashes,
        similarity.symbol_type,
        similarity.max_distance,
        chunk_errors,
    )
    roots = _find_root_labels(
        nodes,
        texts.withColumnRenamed("doc_id", "node"),
        similarity,
        index,
        block_texts * WORDS_PER_TEXT,
    )
    duplicate_nodes = nodes.join(roots, "node", "left").filter(
        "label is not null or n_copies > 1"
    )
    root_lookup = duplicate_nodes.select(
        "fingerprint", coalesce("label", "node").alias("root")
    )
    with_roots = salted_lookup(
        sketches.filter(is_linkable), root_lookup, "fingerprint", "doc_id"
    )
    all_rows = with_roots.unionByName(
        sketches.filter(~is_linkable), allowMissingColumns=True
    )
    component_id = coalesce("root", "doc_id")
    is_kept = component_id.eqNullSafe(col("doc_id"))
    return all_rows.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_near_duplicates`` marks as kept, with all their columns.

    Rows with the same ``doc_id`` and ``text`` are deduplicated.
    """
    by_id = (
        find_near_duplicates(docs, similarity)
        .filter("doc_id is not null")
        .groupBy("doc_id")
    )
    id_stats = by_id.agg(F.min("kept").alias("kept"), count("*").alias("n_rows"))
    duplicates = stored(id_stats.filter("not kept or n_rows > 1"), "duplicates")
    deduped = docs.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_ids = duplicates.filter("kept").select("doc_id")
    if repeated_ids.count():
        deduped = deduped.union(
            docs.join(repeated_ids, "doc_id", "left_semi").dropDuplicates(
                ["doc_id", "text"]
            )
        )
    return deduped.select(*map(quoted, docs.columns))


def _find_root_labels(
    nodes: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    index: MultiIndex,
    block_weight: int,
) -> DataFrame:
    """Map each non-root ``node`` to the minimum ``label`` in its connected component of verified edges."""
    weighted = nodes.select(
        "node", "signature", greatest("n_words", lit(WORDS_PER_TEXT)).alias("weight")
    )
    members = stored(
        hamming_join.build_neighbourhoods(nodes, index).join(weighted, "node"),
        "neighbourhoods",
    )
    skewed_pivots = stored(
        hamming_join.find_skewed_pivots(members, block_weight), "crowded"
    )

    tiles = hamming_join.build_intra_block_tiles(
        members.withColumn("label", col("node")), skewed_pivots
    )
    roots = find_component_roots(
        _verify_candidate_links(tiles, texts, similarity, index)
    )
    if not skewed_pivots.count():
        return roots

    skewed_members = broadcast_or_salted(
        members, skewed_pivots, "pivot", "node", "left_semi"
    )
    skewed_nodes = stored(skewed_members.select("node").distinct(), "crowds")
    subgroups = split_by_rare_shingles(_get_node_texts(skewed_nodes, texts), similarity)
    labelled = (
        subgroups.join(weighted, "node")
        .join(roots, "node", "left")
        .withColumn("label", coalesce("label", "node"))
    )
    tiles = hamming_join.build_cross_block_tiles(
        stored(labelled, "neighbourhoods"), block_weight
    )
    extra_edges = _verify_candidate_links(tiles, texts, similarity, index)
    return (
        find_component_roots(roots.unionByName(extra_edges))
        if extra_edges.count()
        else roots
    )


def _verify_candidate_links(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig, index: MultiIndex
) -> DataFrame:
    """Return label edges spanning each tile's verified components. Only texts in a candidate pair are shuffled."""
    clusters = stored(hamming_join.cluster_tiles(tiles, index), "clusters")

    def verify_cluster(cluster: pa.Table) -> pa.Table:
        filter_by_distance = index.close_among(cluster["signature"])
        shingle_sets = ShingleSets(cluster["text"].to_pylist(), similarity)
        labels = cluster["label"].to_numpy()
        merged = hamming_join.merge_labels(
            labels,
            lambda row, candidates: shingle_sets.linked(
                row, filter_by_distance(row, candidates)
            ),
        )
        changed = merged != labels
        nodes, first_indices = np.unique(labels[changed], return_index=True)
        return pa.table({"node": nodes, "label": merged[changed][first_indices]})

    by_cluster = clusters.join(_get_node_texts(clusters, texts), "node").groupBy(
        "tile", "cluster"
    )
    return stored(
        by_cluster.applyInArrow(verify_cluster, "node bigint, label bigint"), "links"
    )


def _get_node_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    return texts.join(
        broadcast_if_small(nodes.select("node")), "node", "left_semi"
    ).distinct()
