"""Skew-aware hash join of document windows (*hits*) with benchmark item windows (*postings*).

Many items can share a passage, such as an instruction or the wording of templated questions. If many documents also
contain it, a naive join produces their cross product. This join returns the same result with far fewer pairs:

1. Only *rare* keys are joined directly.
2. The items a document matches on its *shared* (high-frequency) windows alone depend only on their *profile*: their
   keys, relative positions, and which words are equal. Each profile is scored against the items once for all its
   documents.
3. Each document is then joined only with its *candidates*: the items it has a rare window in common with, and the
   best item for its profile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from pairsift.llm.alignments import MatchConfig, item_rank, scored_items
from pairsift.llm.frames import broadcast_or_salted, salted_lookup, stored

PLACES_PER_BLOCK = 256


def join_windows(
    hits: DataFrame, postings: DataFrame, config: MatchConfig, max_rare_places: int
) -> DataFrame:
    """For each ``row`` that contains an item, return ``n_items`` and the ``best`` item with its rank and scores.

    Both inputs are read several times and should be materialized. A key is shared if it has more than
    ``max_rare_places`` postings.
    """
    n_postings = count("*")
    template = F.min("template")
    key_stats = postings.groupBy("key").agg(
        when(n_postings > max_rare_places, ceil(n_postings / PLACES_PER_BLOCK)).alias(
            "n_blocks"
        ),
        when(
            (count("template") == n_postings) & (F.max("template") == template),
            template,
        ).alias("only_template"),
    )
    is_shared = col("n_blocks").isNotNull()
    shared_keys = stored(key_stats.filter(is_shared), "shared-keys")
    postings = postings.drop("template")
    if not shared_keys.count():
        return _aggregate_by_row(scored_items(_lookup(hits, postings, "key"), config))

    hits = broadcast_or_salted(hits, shared_keys, "key", "row")
    postings = broadcast_or_salted(postings, shared_keys, "key", "item")
    rare_matches = _lookup(
        hits.filter(~is_shared), postings.filter(~is_shared), "key"
    ).drop("n_blocks", "only_template")
    return _join_shared_keys(
        hits.filter(is_shared),
        postings.filter(is_shared),
        stored(rare_matches, "rare-matches"),
        config,
    )


def _join_shared_keys(
    hits: DataFrame, postings: DataFrame, rare_matches: DataFrame, config: MatchConfig
) -> DataFrame:
    """Compute the ``join_windows`` result from ``rare_matches`` and the hits and postings of shared keys."""
    profiles, profile_hits = _build_profiles(hits)
    expected = stored(
        _expand_profile_results(
            profiles, _join_profiles(profile_hits, postings, config)
        ),
        "expected-items",
    )

    def score_candidates(pairs: DataFrame) -> DataFrame:
        matches = rare_matches.union(
            _join_candidate_matches(pairs, hits, postings).select(rare_matches.columns)
        )
        return stored(_aggregate_by_row(scored_items(matches, config)), "judged-rows")

    candidates = stored(
        rare_matches.select("row", "item")
        .union(expected.select("row", "best.rank.item"))
        .distinct(),
        "pairs",
    )
    results = score_candidates(candidates)

    # A rare window can make the alignment with a profile's best item inconsistent, so any other item may rank first.
    rank_comparison = expected.join(
        results.select("row", col("best.rank").alias("reached")), "row", "left"
    )
    unresolved = rank_comparison.filter("reached is null or reached > best.rank")
    if unresolved.count():
        fallback_pairs = _join_all_matches(
            hits.join(unresolved, "row", "left_semi"), postings
        ).select("row", "item")
        candidates = stored(candidates.union(fallback_pairs).distinct(), "pairs")
        results = score_candidates(candidates)

    # Candidates are scored on all their windows, so subtract their share of the profile count to avoid double counting.
    double_counted = _aggregate_by_row(
        scored_items(_join_candidate_matches(candidates, hits, postings), config)
    )
    non_candidate_counts = expected.select("row", "n_items").union(
        double_counted.select("row", -col("n_items"))
    )
    return _merge_row_results(results, non_candidate_counts)


def _join_profiles(
    hits: DataFrame, postings: DataFrame, config: MatchConfig
) -> DataFrame:
    """Compute the ``join_windows`` result for profiles, grouping those that differ only in template parameters.

    A verbatim window whose template matches the same postings adds nothing to a consistent alignment, so such windows
    are evaluated only for items with an inconsistent alignment.
    """
    is_redundant = (col("template") == col("only_template")) & (
        col("template") != col("key")
    )
    profile_groups, group_hits = _build_profiles(
        hits.filter(~is_redundant.eqNullSafe(True))
    )
    scored = stored(
        scored_items(_join_all_matches(group_hits, postings), config), "outline-items"
    )
    inconsistent_pairs = _expand_profile_results(
        profile_groups, scored.filter("not consistent").select("row", "item")
    )
    rescored = scored_items(
        _join_candidate_matches(stored(inconsistent_pairs, "pairs"), hits, postings),
        config,
    )
    return _merge_row_results(
        _aggregate_by_row(rescored),
        _expand_profile_results(
            profile_groups, _aggregate_by_row(scored.filter("consistent"))
        ),
    )


def _build_profiles(hits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each row's 128-bit ``profile`` hash, and the hits of one row per profile with ``row`` set to that hash."""
    words = hits.repartition("row").select(
        "row", "key", "doc_position", posexplode("doc_values").alias("at", "word")
    )
    min_position = F.min("doc_position").over(Window.partitionBy("row"))
    first_occurrence = F.min(col("doc_position") + col("at")).over(
        Window.partitionBy("row", "word")
    )
    feature = struct(
        "key",
        "at",
        (col("doc_position") - min_position).alias("start"),
        (first_occurrence - min_position).alias("first"),
    )
    features = words.select("row", feature.alias("feature")).distinct()
    hash_halves = (
        bit_xor(xxhash64(lit(half), "feature")).alias(half) for half in ("high", "low")
    )
    profiles = stored(
        features.groupBy("row").agg(struct(*hash_halves).alias("profile")), "profiles"
    )
    representative_hits = hits.join(
        profiles.groupBy("profile").agg(F.min("row").alias("row")), "row"
    )
    return profiles, stored(
        representative_hits.drop("row").withColumnRenamed("profile", "row"),
        "profile-hits",
    )


def _expand_profile_results(profiles: DataFrame, results: DataFrame) -> DataFrame:
    """Join each profile's ``results`` back to every row with that profile."""
    return _lookup(
        profiles, results.withColumnRenamed("row", "profile"), "profile"
    ).drop("profile")


def _join_all_matches(hits: DataFrame, postings: DataFrame) -> DataFrame:
    """Join each hit to all postings with the same key. Keys are salted by block to spread their postings across tasks."""
    replicated_hits = hits.withColumn(
        "block", explode(sequence(lit(0), col("n_blocks") - 1))
    )
    salted_postings = postings.withColumn(
        "block", pmod(xxhash64("item", "position"), col("n_blocks"))
    )
    join_key = struct("key", "block")
    return _lookup(
        replicated_hits.withColumn("key", join_key),
        salted_postings.withColumn("key", join_key),
        "key",
    )


def _join_candidate_matches(
    pairs: DataFrame, hits: DataFrame, postings: DataFrame
) -> DataFrame:
    """Return the window matches for each (``row``, ``item``) in ``pairs``."""
    return _lookup(pairs, postings, "item").join(hits, ["row", "key"])


def _aggregate_by_row(scored: DataFrame) -> DataFrame:
    ranked_match = struct(
        item_rank().alias("rank"), "matched_words", "coverage", "changed_slots"
    )
    return (
        scored.filter("held")
        .groupBy("row")
        .agg(count("*").alias("n_items"), F.min(ranked_match).alias("best"))
    )


def _merge_row_results(left: DataFrame, right: DataFrame) -> DataFrame:
    grouped = left.unionByName(right, allowMissingColumns=True).groupBy("row")
    return grouped.agg(
        F.sum("n_items").alias("n_items"), F.min("best").alias("best")
    ).filter("n_items > 0")


def _lookup(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    return salted_lookup(rows, lookup_df, key, "row", "inner")
