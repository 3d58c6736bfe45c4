"""Detect licenses in text by matching templates with optional and replaceable regions."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, array_join, sort_array

from pairsift.llm.frames import to_utf8_bytes
from pairsift.llm.license_markup import Automaton, Template, split_words
from pairsift.llm.license_templates import STANDARD_TEMPLATES
from pairsift.llm.tasks import with_computed_columns

MATCH_TYPE = (
    "struct<start: bigint, end: bigint, label: string, kind: string, score: double>"
)


class LicenseScanner:
    """Matches a set of templates, running each automaton only on texts that contain all its mandatory phrases."""

    def __init__(self, templates: Sequence[Template]) -> None:
        self.by_anchor: dict[bytes, list[tuple[Template, Automaton]]] = defaultdict(
            list
        )
        for template in templates:
            automaton = Automaton(template.markup)
            self.by_anchor[automaton.anchor].append((template, automaton))

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the word count of ``text`` and its matches as ``MATCH_TYPE`` tuples."""
        words = split_words(text)
        joined = b" ".join(words)
        candidates = (
            entry
            for anchor, entries in self.by_anchor.items()
            if anchor in joined
            for entry in entries
        )
        return len(words), sorted(
            (start, end, template.label, template.kind, n_literals / (end - start))
            for template, automaton in candidates
            if automaton.may_match(joined)
            for start, end, n_literals in automaton.matches(words)
        )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = STANDARD_TEMPLATES,
    *,
    text: str = "text",
) -> DataFrame:
    """Add ``n_words`` and ``matches``, an array of all template matches in the full text, ordered by position.

    Each match has its template's ``label`` and ``kind``, a zero-based word span ``[start, end)``, and a ``score``:
    the fraction of words in the span that match template literals rather than wildcards.
    If several templates match the same span, all are reported.

    Null or empty texts have no words or matches, and there is no length limit. Rows are scanned independently
    without a shuffle: duplicate rows produce duplicate results, and empty input produces empty output. Other
    columns pass through unchanged, including nulls, unless an output column has the same name.
    """
    scanner = LicenseScanner(templates)

    def scan_batch(batch: pa.Array) -> list[tuple]:
        return list(zip(*map(scanner.scan, batch.to_pylist())))

    return with_computed_columns(
        docs,
        to_utf8_bytes(text),
        scan_batch,
        f"n_words bigint, matches array<{MATCH_TYPE}>",
    )


def join_distinct_labels(matches: Column) -> Column:
    """Return the distinct labels of ``matches`` as a sorted, comma-separated string."""
    return array_join(sort_array(array_distinct(matches["label"])), ",")
