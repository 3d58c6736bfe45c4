import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from pairsift.llm import hamming_join, queries
from pairsift.llm.components import find_component_roots
from pairsift.llm.crowds import split_by_rare_shingles
from pairsift.llm.minhash import SimilarityConfig
from pairsift.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.support import (
    assert_matches_sql,
    by_id,
    make_documents_df,
    replace_random_words,
    frame,
    prose,
)


def shingles(text: str, width: int) -> set[tuple]:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    return (
        {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}
        if words
        else set()
    )


def reference_connected_components(nodes, edges) -> list[int]:
    labels = {node: node for node in nodes}
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return [labels[node] for node in nodes]


def brute_force_similar_pairs(
    texts: list[str], similarity: SimilarityConfig
) -> list[tuple[int, int]]:
    pairs = itertools.combinations(
        enumerate(shingles(text, similarity.shingle_words) for text in texts), 2
    )
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= similarity.percent * len(a | b)
    ]


def test_query_matches_sql(spark, corpus):
    assert_matches_sql(
        queries.near_duplicate_components(spark, corpus),
        queries.NEAR_DUPLICATE_COMPONENTS_SQL,
        corpus,
    )


@pytest.mark.parametrize(
    ("similarity", "chunk_errors"),
    [(SimilarityConfig(), 1), (SimilarityConfig(3, 85, bits=8), 2)],
)
def test_dense_clusters_chains_and_shared_passages_match_brute_force(
    spark, similarity, chunk_errors
):
    base = prose(1, 150)
    passage = prose(2, 120)
    chain_words = prose(3, 600).split()
    texts = [replace_random_words(base, seed, 1 + seed % 8) for seed in range(260)]
    texts += [
        replace_random_words(text, 1000 + seed, 1)
        for seed, text in enumerate(texts[:64])
    ]
    texts += [f"{passage} {prose(100 + seed, 5 + seed)}" for seed in range(80)]
    texts += [" ".join(chain_words[start : start + 150]) for start in range(0, 400, 10)]
    texts += [base] * 50
    random.Random(0).shuffle(texts)
    result_df = find_near_duplicates(
        make_documents_df(spark, texts),
        similarity,
        chunk_errors=chunk_errors,
        block_texts=16,
    )
    assert by_id(result_df, "component_id") == reference_connected_components(
        range(len(texts)), brute_force_similar_pairs(texts, similarity)
    )


def test_salted_joins_match_brute_force(spark, large_joins):
    texts = [
        replace_random_words(prose(1, 150), seed, 1 + seed % 4) for seed in range(120)
    ]
    texts += [
        replace_random_words(prose(2 + seed // 2, 150), seed, 1) for seed in range(10)
    ]
    result_df = find_near_duplicates(make_documents_df(spark, texts), block_texts=16)
    assert by_id(result_df, "component_id") == reference_connected_components(
        range(len(texts)), brute_force_similar_pairs(texts, SimilarityConfig())
    )


def test_links_pairs_at_similarity_threshold_but_not_below(spark):
    def make_pair(prefix: str, n_shared: int) -> list[str]:
        words = [f"{prefix}{i}" for i in range(102)]
        return [" ".join(words), " ".join(words[: n_shared + 2])]

    texts = [text for i in range(100) for text in make_pair(f"w{i}x", 85 - i % 2)]
    actual = by_id(
        find_near_duplicates(make_documents_df(spark, texts), SimilarityConfig(3, 85)),
        "kept",
    )
    assert actual == [True, False, True, True] * 50


def test_signature_distances_follow_binomial_distribution_assumed_by_max_distance():
    similarity = SimilarityConfig(shingle_words=1)

    def sample_distance(trial: int) -> int:
        words = [b"%d-%d" % (trial, i) for i in range(100)]
        signatures = (
            similarity.sketch(b" ".join(subset))[-1]
            for subset in (words[:90], words[10:])
        )
        return np.count_nonzero(
            np.not_equal(
                *(np.frombuffer(sig, similarity.symbol_type) for sig in signatures)
            )
        )

    distances = np.array([sample_distance(trial) for trial in range(3000)])
    assert distances.mean() == pytest.approx(128 * 0.2, rel=0.02)
    assert distances.var() == pytest.approx(128 * 0.2 * 0.8, rel=0.1)
    assert distances.max() <= similarity.max_distance


@pytest.mark.parametrize("chunk_errors", [0, 1, 2])
def test_signatures_at_max_distance_share_pivot_regardless_of_mismatch_positions(
    spark, chunk_errors
):
    index = hamming_join.MultiIndex(64, np.dtype("<u2"), 17, chunk_errors)
    rng = np.random.default_rng(0)
    signatures = (
        rng.integers(1 << 16, size=(200, 1, 64)).astype("<u2").repeat(2, axis=1)
    )
    for pair in signatures:
        chunks = [
            rng.permutation(chunk)
            for chunk in np.array_split(np.arange(64), index.n_chunks)
        ]
        positions = [
            chunks[i][depth]
            for depth in range(chunk_errors + 1)
            for i in rng.permutation(len(chunks))
        ]
        pair[1, positions[:17]] += 1
    rows = enumerate(signature.tobytes() for signature in signatures.reshape(-1, 64))
    members = hamming_join.build_neighbourhoods(
        frame(spark, rows, "node bigint, signature binary"), index
    )
    assert {row.node: row.pivot for row in members.collect()} == {
        node: node - node % 2 for node in range(400)
    }


def test_tiles_are_bounded_and_cover_all_pairs_of_different_labels(spark):
    labels = [0] * 300 + list(range(300, 340))
    rows = [(0, node, label, b"", 1) for node, label in enumerate(labels)]
    members = frame(
        spark,
        rows,
        "pivot bigint, node bigint, label bigint, signature binary, weight bigint",
    )
    tiles = defaultdict(list)
    for row in hamming_join.build_cross_block_tiles(members, 20).collect():
        tiles[row.tile].append(row.node)
    covered_pairs = {
        pair
        for nodes in tiles.values()
        for pair in itertools.combinations(sorted(nodes), 2)
    }
    assert covered_pairs >= {
        (a, b)
        for a, b in itertools.combinations(range(340), 2)
        if labels[a] != labels[b]
    }
    assert len(tiles) == 2 * 15 + 1 and max(map(len, tiles.values())) < 70


def test_rare_shingle_split_groups_similar_texts_with_few_false_positives(spark):
    similarity = SimilarityConfig(3, 85)
    base = prose(1, 150).split()
    passage = prose(2, 120)
    texts = [
        replace_random_words(" ".join(base[: 150 - seed % 25]), seed % 100, seed % 7)
        for seed in range(300)
    ]
    texts += [f"{passage} {prose(100 + seed, 40)}" for seed in range(300)]
    nodes = frame(
        spark, enumerate(text.encode() for text in texts), "node bigint, text binary"
    )
    pivots = defaultdict(set)
    for row in split_by_rare_shingles(nodes, similarity).collect():
        pivots[row.node].add(row.pivot)
    # Texts containing the passage share a pivot only if the same word happens to follow it.
    assert (
        max(
            Counter(
                pivot for node in range(300, 600) for pivot in pivots[node]
            ).values(),
            default=0,
        )
        < 10
    )
    assert all(
        pivots[left] & pivots[right]
        for left, right in brute_force_similar_pairs(texts, similarity)
    )


def test_connected_components_of_chain_star_and_random_graph(spark):
    rng = random.Random(0)
    edges = list(itertools.pairwise(rng.sample(range(200), 200))) + [
        (leaf, 399) for leaf in range(200, 399)
    ]
    edges += [tuple(rng.sample(range(400, 700), 2)) for _ in range(200)]
    roots = find_component_roots(
        frame(
            spark,
            [(max(edge), min(edge)) for edge in edges],
            "node bigint, label bigint",
        )
    )
    expected = enumerate(reference_connected_components(range(700), edges))
    assert sorted(map(tuple, roots.collect())) == [
        (node, root) for node, root in expected if node != root
    ]


def test_handles_null_ids_duplicate_rows_and_column_name_collisions(spark):
    text_a = prose(1, 200)
    text_b = prose(2, 200)
    text_c = prose(3, 200)
    rows = [
        (1, text_a),
        (1, text_a),
        (2, replace_random_words(text_a, 0, 1)),
        (None, text_a),
        (3, text_b),
        (3, text_c),
        (4, text_c),
        (5, None),
    ]
    extra_columns = {
        name: lit("own") for name in ("kept", "node", "label", "signature", "n_rows")
    }
    docs = frame(
        spark, [row[::-1] for row in rows], "text string, doc_id bigint"
    ).withColumns(extra_columns)
    actual = Counter(
        (row.doc_id, row.component_id, row.kept)
        for row in find_near_duplicates(docs).collect()
    )
    expected = [(1, 1, True), (3, 3, True)] * 2 + [
        (2, 1, False),
        (None, None, True),
        (4, 3, False),
        (5, 5, True),
    ]
    assert actual == Counter(expected)

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter((row.doc_id, row.kept) for row in deduplicated_df.collect()) == {
        (1, "own"): 1,
        (None, "own"): 1,
        (3, "own"): 2,
        (5, "own"): 1,
    }
