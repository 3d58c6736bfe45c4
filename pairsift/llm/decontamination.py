"""Detect benchmark items in documents, even when their numbers, names and units have been changed.

Items and documents are split into sliding word windows. Each window has two join keys: one for its verbatim words and
one for its template, in which slots are typed placeholders. ``window_join`` joins on these keys without enumerating
every pair that shares a passage, and ``alignments`` checks that the slots of a match are consistent.

Document texts are never shuffled: a Bloom filter of the benchmark keys keeps only the windows likely to match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, size, struct, xxhash64

from pairsift.llm.alignments import MatchConfig
from pairsift.llm.canonical_words import WORDING, Canonicaliser
from pairsift.llm.frames import (
    broadcast_if_small,
    unique_column_name,
    filter_by_operator,
    stored,
    to_utf8_bytes,
)
from pairsift.llm.key_filter import KeyBloomFilter
from pairsift.llm.tasks import WorkerResource, map_batches, iter_value_slices
from pairsift.llm.window_join import join_windows
from pairsift.llm.word_table import LOOKUP_BYTES

MAX_RARE_OCCURRENCES = 16

WINDOW_SCHEMA = (
    "id bigint, text_hash bigint, n_words int, position int, key bigint, template bigint, verbatim boolean, "
    "kinds array<tinyint>, values array<bigint>"
)

# Result columns and their default values for an uncontaminated document.
UNCONTAMINATED_DEFAULTS = {
    "contaminated": False,
    "n_items": 0,
    "item_id": None,
    "matched_words": 0,
    "coverage": 0.0,
    "changed_slots": 0,
}


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    *,
    max_rare_places: int = MAX_RARE_OCCURRENCES,
) -> DataFrame:
    """Add contamination columns to ``docs`` by matching each full ``text`` to ``benchmark`` (``item_id``, ``text``).

    ``contaminated`` flags documents that contain an item, and ``n_items`` counts those items. The other columns
    describe the best match, with ties going to the smallest id: ``item_id``, ``matched_words``, their ``coverage`` of
    the item, and the ``changed_slots`` among them. ``max_rare_places`` affects only performance.

    Null or empty texts and items match nothing, and both may be of any length. Items are deduplicated by text, keeping
    the smallest id. Each row is evaluated on its own text, even if its id is null or duplicated. An empty benchmark
    leaves all rows uncontaminated, and empty input gives an empty result. Other columns of ``docs`` pass through,
    including nulls, unless a result column of the same name overwrites them.
    """
    items = benchmark.groupBy(to_utf8_bytes("text").alias("text")).agg(
        F.min("item_id").alias("item_id")
    )
    all_widths = range(config.min_wording, config.window_words + 1)
    all_windows = _windows(
        items,
        "item_id",
        all_widths,
        lambda keys: np.arange(len(keys)),
        config,
        is_item=True,
    )
    item_windows = stored(all_windows, "benchmark-windows")

    counts_by_width = dict(item_windows.groupBy(size("kinds")).count().collect())
    bloom_filter = KeyBloomFilter.of(item_windows, sum(counts_by_width.values()))
    doc_windows = _windows(
        docs,
        "doc_id",
        sorted(counts_by_width),
        bloom_filter.passing,
        config,
        is_item=False,
    )
    results = stored(
        _compute_contamination_results(
            doc_windows, item_windows, config, max_rare_places
        ),
        "contamination",
    )

    join_key = unique_column_name(docs, "row")
    result_col = unique_column_name(docs, "found")
    keyed_docs = docs.withColumn(join_key, struct(*_row_key_columns("doc_id")))
    keyed_results = results.select(
        col("row").alias(join_key), struct(*UNCONTAMINATED_DEFAULTS).alias(result_col)
    )
    output_cols = {
        name: coalesce(col(result_col)[name], lit(value))
        for name, value in UNCONTAMINATED_DEFAULTS.items()
    }
    return (
        keyed_docs.join(broadcast_if_small(keyed_results), join_key, "left")
        .withColumns(output_cols)
        .drop(join_key, result_col)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, in which ``find_contamination`` finds no benchmark item."""
    return filter_by_operator(
        docs, lambda df: find_contamination(df, benchmark, config), ~col("contaminated")
    )


def _row_key_columns(id_col: str) -> list[Column]:
    """Return a composite key of id and text hash, which distinguishes rows even when ids are not unique."""
    return [
        col(id_col).cast("bigint").alias("id"),
        xxhash64(to_utf8_bytes("text")).alias("text_hash"),
    ]


def _windows(
    df: DataFrame,
    id_col: str,
    widths: Sequence[int],
    key_filter: Callable[[np.ndarray], np.ndarray],
    config: MatchConfig,
    is_item: bool,
) -> DataFrame:
    """Return ``WINDOW_SCHEMA`` rows for the windows that ``key_filter`` selects. Items emit only their widest windows.

    ``template`` is the window's template key, or null if its words do not form a template.
    """
    canonicaliser = WorkerResource(Canonicaliser)

    def extract_windows(texts: pa.RecordBatch) -> Iterator[list]:
        words = canonicaliser.get().words(texts["text"])
        lengths = np.diff(words.offsets)
        for width in widths:
            is_eligible = (
                np.minimum(lengths, config.window_words) == width
                if is_item
                else lengths >= width
            )
            keys_by_verbatim = dict(words.window_keys(width))
            for is_verbatim, keys in keys_by_verbatim.items():
                starts = key_filter(keys)
                text_indices = np.searchsorted(words.offsets, starts, "right") - 1
                spans = starts[:, None] + np.arange(width)
                n_plain_words = np.count_nonzero(words.kinds[spans] == WORDING, axis=1)
                is_template = (n_plain_words >= config.min_wording) & (
                    n_plain_words < width
                )
                is_valid = (
                    is_eligible[text_indices]
                    & (starts + width <= words.offsets[text_indices + 1])
                    & (is_verbatim | is_template)
                )
                starts = starts[is_valid]
                text_indices = text_indices[is_valid]
                spans = spans[is_valid].ravel()
                list_offsets = np.arange(len(starts) + 1) * width
                yield [
                    texts["id"].take(text_indices),
                    texts["text_hash"].take(text_indices),
                    lengths[text_indices],
                    starts - words.offsets[text_indices],
                    keys[starts].view(np.int64),
                    pa.array(
                        keys_by_verbatim[False][starts].view(np.int64),
                        mask=~is_template[is_valid],
                    ),
                    np.full(len(starts), is_verbatim),
                    pa.ListArray.from_arrays(
                        list_offsets, words.kinds[spans].view(np.int8)
                    ),
                    pa.ListArray.from_arrays(
                        list_offsets, words.values[spans].view(np.int64)
                    ),
                ]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for row_slice in iter_value_slices(batch["text"], LOOKUP_BYTES):
                yield from extract_windows(batch[row_slice])

    return map_batches(
        df.select(*_row_key_columns(id_col), to_utf8_bytes("text").alias("text")),
        process_batches,
        WINDOW_SCHEMA,
    )


def _compute_contamination_results(
    doc_windows: DataFrame,
    item_windows: DataFrame,
    config: MatchConfig,
    max_rare_places: int,
) -> DataFrame:
    """Return the result columns for each contaminated ``row``."""
    hits = doc_windows.select(
        struct("id", "text_hash").alias("row"),
        "key",
        "template",
        col("position").alias("doc_position"),
        col("values").alias("doc_values"),
    )
    item = struct("id", "text_hash", "n_words").alias("item")
    occurrences = item_windows.select(
        item, "key", "template", "position", "verbatim", "kinds", "values"
    )
    matches = join_windows(
        stored(hits, "hits"), occurrences, config, max_rare_places
    ).select("row", "n_items", "best.*")
    return matches.withColumns(
        {"contaminated": lit(True), "item_id": col("rank.item.id")}
    ).select("row", *UNCONTAMINATED_DEFAULTS)
