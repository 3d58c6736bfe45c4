"""Jaccard similarity for near-duplicate detection, and the b-bit MinHash signatures that estimate it."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

from pairsift.llm.hashing import ODD_MULTIPLIER, window_hashes, word_hashes
from pairsift.llm.tasks import lengths_to_offsets

SKETCH_SCHEMA = (
    "n_words bigint, n_shingles bigint, fingerprint binary, signature binary"
)
SHINGLES_PER_BATCH = 2048


def words_of(text: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return text.lower().split()


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are near duplicates if the Jaccard similarity of their shingle sets is at least ``percent`` percent.

    A shingle has ``shingle_words`` words; a shorter text forms a single shingle. A signature stores ``bits`` bits
    (a *symbol*) of each of ``n_hashes`` MinHash values. ``miss_rate`` bounds the probability that a pair exactly at
    the threshold differs in more than ``max_distance`` symbols and is missed; this drops sharply as similarity rises.
    """

    shingle_words: int = 5
    percent: int = 80
    n_hashes: int = 128
    bits: int = 16
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or self.bits not in (8, 16, 32)
        ):
            raise ValueError(
                "Shingles need a word, the threshold 1 to 100 percent, and symbols 8, 16 or 32 bits"
            )

    @property
    def symbol_type(self) -> np.dtype:
        return np.dtype(f"<u{self.bits // 8}")

    @cached_property
    def max_distance(self) -> int:
        n = self.n_hashes
        p_mismatch = (1 - self.percent / 100) * (1 - 2**-self.bits)
        tail_probability = 0.0
        for distance in range(n, 0, -1):
            tail_probability += (
                math.comb(n, distance)
                * p_mismatch**distance
                * (1 - p_mismatch) ** (n - distance)
            )
            if tail_probability > self.miss_rate:
                return distance
        return 0

    @cached_property
    def _permutations(self) -> np.ndarray:
        """Odd multipliers, each defining a permutation of the 32-bit integers."""
        return (
            word_hashes(
                [b"permutation %d" % index for index in range(self.n_hashes)]
            ).astype(np.uint32)
            | 1
        )

    def shingles(self, words: Sequence[bytes]) -> np.ndarray:
        """Return the distinct 64-bit shingle hashes of ``words``."""
        hashes = np.sort(
            window_hashes(
                word_hashes(words), min(self.shingle_words, max(len(words), 1))
            )
        )
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def sketch(self, text: bytes) -> tuple[int, int, bytes | None, bytes | None]:
        """Compute the ``SKETCH_SCHEMA`` fields. Texts with identical word sequences share a fingerprint."""
        words = words_of(text)
        if not words:
            return 0, 0, None, None
        shingles = self.shingles(words)
        hashes32 = ((shingles ^ shingles >> 32) * ODD_MULTIPLIER >> 32).astype(
            np.uint32
        )
        min_hashes = np.full(self.n_hashes, np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(hashes32), SHINGLES_PER_BATCH):
            permuted = (
                hashes32[start : start + SHINGLES_PER_BATCH, None] * self._permutations
            )
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        # Minimum hashes are biased toward small values, so rehash them before taking the top bits.
        symbols = (min_hashes * ODD_MULTIPLIER >> (64 - self.bits)).astype(
            self.symbol_type
        )
        return (
            len(words),
            len(shingles),
            xxhash.xxh3_128_digest(b" ".join(words)),
            symbols.tobytes(),
        )


class ShingleSets:
    """Exact shingle sets for a bounded group of texts. Shingles are compared by their words rather than by hash."""

    def __init__(self, texts: Sequence[bytes], similarity: SimilarityConfig) -> None:
        self.percent = similarity.percent
        text_ids, shingle_ids = self._numbered_shingles(texts, similarity.shingle_words)
        self.sizes = np.bincount(text_ids, minlength=len(texts))

        # Assign bits only to shingles found in two or more texts, since no others can be in an intersection.
        is_shared = np.bincount(shingle_ids) > 1
        text_ids = text_ids[is_shared[shingle_ids]]
        bits = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
        self.bitmaps = np.zeros(
            (len(texts), np.count_nonzero(is_shared) // 64 + 1), np.uint64
        )
        np.bitwise_or.at(
            self.bitmaps,
            (text_ids, bits // 64),
            np.uint64(1) << (bits % 64).astype(np.uint64),
        )

    def linked(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` whose Jaccard similarity to text ``row`` meets the threshold."""
        columns = self.bitmaps[row].nonzero()[0]
        popcounts = np.bitwise_count(
            self.bitmaps[candidates[:, None], columns] & self.bitmaps[row, columns]
        )
        intersection = popcounts.sum(axis=1, dtype=np.int64)
        return candidates[
            100 * intersection
            >= self.percent * (self.sizes[row] + self.sizes[candidates] - intersection)
        ]

    @staticmethod
    def _numbered_shingles(
        texts: Sequence[bytes], width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (text ID, shingle ID) pairs as two arrays. Short texts are padded with empty words."""
        padded = [
            pa.array(words + [b""] * (width - len(words)), pa.binary())
            for words in map(words_of, texts)
        ]
        word_ids = (
            pa.concat_arrays(padded)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
        shingle_ids = word_ids
        for offset in range(1, width):
            shingle_ids, _ = pd.factorize(
                shingle_ids[:-1] * len(word_ids) + word_ids[offset:]
            )
        offsets = lengths_to_offsets(map(len, padded))
        text_ids = np.repeat(np.arange(len(texts)), np.diff(offsets))[
            : len(shingle_ids)
        ]
        within_one_text = np.arange(len(shingle_ids)) + width <= offsets[text_ids + 1]
        return np.divmod(
            pd.unique((text_ids * len(word_ids) + shingle_ids)[within_one_text]),
            len(word_ids),
        )
