"""Cache computed results per distinct word and map them to occurrences with vectorized Arrow operations."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Each lookup scans the whole cache, so callers should batch about this much text per lookup.
LOOKUP_BYTES = 4 << 20
WORDS_PER_CALL = 512
# The cache grows in chunks of at least this size, so appending words never requires a full copy.
CHUNK_BYTES = 1 << 20


class WordCache:
    """Per-word cache of ``compute`` results, with only a few bytes of overhead per entry.

    ``compute`` maps an array of byte strings to an array of ``result_type``. When the cache exceeds ``max_bytes``,
    the newer half is evicted, since frequent words tend to appear early.
    """

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.Array],
        result_type: pa.DataType,
        max_bytes: int = 40 << 20,
    ) -> None:
        self.compute, self.max_bytes = compute, max_bytes
        self.words = pa.chunked_array([], pa.binary())
        self.results = pa.chunked_array([], result_type)

    def lookup(self, words: pa.Array) -> pa.Array:
        """Return the result for each word in ``words``."""
        while (
            len(self.words) and self.words.nbytes + self.results.nbytes > self.max_bytes
        ):
            self.words, self.results = _keep_older_half(self.words), _keep_older_half(
                self.results
            )
        encoded = words.dictionary_encode()
        results, result_indices = self._results_of(encoded.dictionary)
        return results.take(pa.array(result_indices).take(encoded.indices))

    def _results_of(self, distinct_words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the results and each word's index into them. Cache misses are computed and added to the cache."""
        query_indices = pc.index_in(self.words, distinct_words)
        cached_results = self.results.filter(query_indices.is_valid())
        result_indices = np.full(len(distinct_words), -1, np.int32)
        result_indices[query_indices.drop_null().to_numpy()] = np.arange(
            len(cached_results)
        )
        miss_indices = np.flatnonzero(result_indices < 0)
        if not len(miss_indices):
            return cached_results.combine_chunks(), result_indices
        result_indices[miss_indices] = len(cached_results) + np.arange(
            len(miss_indices)
        )
        new_words = distinct_words.take(miss_indices)
        batches = (
            new_words[start : start + WORDS_PER_CALL]
            for start in range(0, len(miss_indices), WORDS_PER_CALL)
        )
        new_results = pa.concat_arrays([*map(self.compute, batches)])
        self.words, self.results = _append_chunk(self.words, new_words), _append_chunk(
            self.results, new_results
        )
        return pa.concat_arrays([*cached_results.chunks, new_results]), result_indices


def _keep_older_half(column: pa.ChunkedArray) -> pa.ChunkedArray:
    """Return the first half of ``column``. Its last chunk is copied because a slice would retain the whole buffer."""
    *full_chunks, last_chunk = column[: len(column) // 2].chunks
    return pa.chunked_array([*full_chunks, pa.concat_arrays([last_chunk])])


def _append_chunk(column: pa.ChunkedArray, new_chunk: pa.Array) -> pa.ChunkedArray:
    chunks = column.chunks
    if chunks and chunks[-1].nbytes < CHUNK_BYTES:
        new_chunk = pa.concat_arrays([chunks.pop(), new_chunk])
    return pa.chunked_array([*chunks, new_chunk], column.type)


class WordRecordReader:
    """Converts texts to NumPy records. ``pack`` serializes a whitespace-delimited word into zero or more records."""

    def __init__(self, pack: Callable[[bytes], bytes], record_type: np.dtype) -> None:
        def pack_words(words: pa.Array) -> pa.Array:
            return pa.array(
                [*map(pack, words.to_numpy(zero_copy_only=False))], pa.binary()
            )

        self.table = WordCache(pack_words, pa.binary())
        self.record_type = record_type

    def of_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated records of ``texts`` and the per-text offsets, including the final end offset."""
        words, word_offsets = split_on_whitespace(texts)
        packed, byte_offsets = get_bytes_and_offsets(self.table.lookup(words))
        return (
            np.frombuffer(packed, self.record_type),
            byte_offsets[word_offsets] // self.record_type.itemsize,
        )


def split_on_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words (some may be empty) and the per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
    return word_lists.flatten().view(pa.binary()), word_lists.offsets.to_numpy()


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of ``values`` and the per-value offsets, including the final end offset."""
    values = values.cast(pa.binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
