"""Score n-gram matches to determine which benchmark items a document contains.

Matches for the same item at the same relative offset form an *alignment*, which maps the item's template slots to the
document's. A question with substituted parameters aligns *consistently*: values repeated in the item are repeated in
the document, and distinct names stay distinct. A sentence that only shares the same structure usually does not, so
only its verbatim n-grams count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    collect_list,
    collect_set,
    count_if,
    inline,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from pairsift.llm.canonical_words import NAME, WORDING


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    Matching n-grams must cover ``enough_words`` words of the item, or the fraction ``enough_share`` of a shorter item.
    An item shorter than ``window_words`` is a single n-gram. Items shorter than ``min_wording`` words are
    indistinguishable from ordinary text and never match; nor do template n-grams with fewer non-slot words than that.
    An alignment is consistent if the fraction of its slots that agree with the others is at least ``min_consistency``.
    """

    window_words: int = 8
    min_wording: int = 4
    enough_words: int = 13
    enough_share: float = 0.5
    min_consistency: float = 0.8

    def __post_init__(self) -> None:
        if not 1 <= self.min_wording <= self.window_words:
            raise ValueError("A window must have room for its wording")


def scored_items(matches: DataFrame, config: MatchConfig) -> DataFrame:
    """Compute ``matched_words``, ``coverage`` and ``changed_slots`` for each (``row``, ``item``) pair.

    ``held`` is true if the document contains the item, and ``consistent`` is true if all of the pair's alignments are
    consistent. Pairs with no matched words are included.

    ``matches`` pairs a document n-gram (``doc_position``, ``doc_values``) with an item n-gram (``position``,
    ``verbatim``, ``kinds``, ``values``). Requires a single shuffle, and no group spans more than one pair.
    """

    def count_distinct_if(condition: Column, value: Column) -> Column:
        return size(collect_set(when(condition, value)))

    words_df = _matched_words(matches.repartition("row", "item"))
    is_slot = col("kind") != WORDING
    is_name = col("kind") == NAME
    pair_hash = xxhash64("item_value", "doc_value")
    is_changed = col("item_value") != col("doc_value")
    n_value_conflicts = count_distinct_if(is_slot, pair_hash) - count_distinct_if(
        is_slot, col("item_value")
    )
    n_name_collisions = count_distinct_if(is_name, pair_hash) - count_distinct_if(
        is_name, col("doc_value")
    )
    n_slots = count_if(is_slot)
    alignments_df = words_df.groupBy("row", "item", "shift").agg(
        (
            n_slots - n_value_conflicts - n_name_collisions
            >= config.min_consistency * n_slots
        ).alias("consistent"),
        collect_list(struct("word", "verbatim", is_changed.alias("changed"))).alias(
            "words"
        ),
    )

    aligned_words_df = alignments_df.select(
        "row", "item", "consistent", inline("words")
    )
    is_match = col("consistent") | col("verbatim")
    word_coverage_df = aligned_words_df.groupBy("row", "item", "word").agg(
        bool_or(is_match).alias("matched"),
        bool_and(when(is_match, col("changed"))).alias("changed"),
        bool_and("consistent").alias("consistent"),
    )
    n_matched = count_if("matched")
    coverage = n_matched / col("item.n_words")
    return word_coverage_df.groupBy("row", "item").agg(
        n_matched.alias("matched_words"),
        coverage.alias("coverage"),
        count_if("changed").alias("changed_slots"),
        (
            (n_matched >= config.enough_words)
            | (n_matched > 0) & (coverage >= config.enough_share)
        ).alias("held"),
        bool_and("consistent").alias("consistent"),
    )


def item_rank() -> Column:
    """Return a sort key for ``scored_items`` rows: matched words descending, then item ascending."""
    return struct((-col("matched_words")).alias("lacking"), "item")


def _matched_words(matches: DataFrame) -> DataFrame:
    """Explode matches into one row per alignment and covered item word, with the corresponding document word."""
    words_df = matches.select("*", posexplode("kinds").alias("offset", "kind"))
    offset = col("offset")
    return words_df.groupBy(
        "row",
        "item",
        (col("doc_position") - col("position")).alias("shift"),
        (col("position") + offset).alias("word"),
        "kind",
        col("values")[offset].alias("item_value"),
        col("doc_values")[offset].alias("doc_value"),
    ).agg(F.max("verbatim").alias("verbatim"))
