"""64-bit hashes of words and word windows, deterministic across processes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the hash of each sliding window of ``width`` words, indexed by start position."""
    n_windows = max(0, len(hashes) - width + 1)
    combined = np.full(n_windows, width, np.uint64)
    for offset in range(width):
        combined *= ODD_MULTIPLIER
        combined += hashes[offset : offset + n_windows]
    return combined
