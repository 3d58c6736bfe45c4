"""Linear-time byte-level BPE using greedy longest match with backtracking.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is *compatible*: running BPE on
just the pair's bytes gives the same two tokens. Instead of merging, the encoder therefore takes the longest token that
is compatible with the previous one, and backtracks when there is none. Only one such sequence can end at any byte, so
each position is entered at most once, and its candidate count is bounded by the maximum token length in bytes.
"""

from __future__ import annotations

import base64
import math
from functools import cache
from os import PathLike
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Regex, normalizers

from pairsift.llm.frames import to_utf8_bytes
from pairsift.llm.tasks import (
    BoundedCache,
    WorkerResource,
    lengths_to_offsets,
    with_computed_columns,
)
from pairsift.llm.word_table import LOOKUP_BYTES, WordCache, get_bytes_and_offsets

# Pre-tokenization regex: splits text into pieces that are encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# UTF-8 lead bytes of all whitespace characters, plus the C0 control characters.
WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)
FIRST_UNASSIGNED = "\u0378"
ID_LIST_TYPE = pa.list_(pa.int32())


def read_ranks(path: str | PathLike) -> dict[str, int]:
    """Read token ranks from a ``.tiktoken`` file.

    Tokens are Latin-1 strings (one character per byte), as required by the Aho-Corasick automaton.
    """
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    ranks = {
        base64.b64decode(token).decode("latin-1"): int(rank) for token, rank in lines
    }
    if any(chr(byte) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} is not a byte-level vocabulary: some bytes have no token"
        )
    return ranks


def cut_before_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split ``texts`` into segments that can be pre-tokenized independently.

    This is safe because ``SPLIT_PATTERN`` always starts a new piece at a space followed by non-whitespace.
    Returns the segments and the index of each text's first segment.
    """
    data, offsets = get_bytes_and_offsets(texts)
    space_indices = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_indices] = ~np.isin(
        data[space_indices + 1], WHITESPACE_LEAD_BYTES
    )
    # Do not split at a text's last byte, because the lookahead byte belongs to the next text.
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary).astype(np.int32)
    segments = pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    )
    return segments, np.searchsorted(bounds, offsets)


def _as_unsplit_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return texts.cast(pa.binary()), np.arange(len(texts) + 1)


class Decoder:
    """Decodes lists of token ids to bytes."""

    def __init__(self, ranks: dict[str, int]) -> None:
        by_rank = {rank: token.encode("latin-1") for token, rank in ranks.items()}
        self.token_bytes = pa.array(
            [by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.binary()
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten()
        in_range = pc.and_(
            pc.greater_equal(ids, 0), pc.less(ids, len(self.token_bytes))
        )
        tokens = self.token_bytes.take(pc.if_else(in_range, ids, None))
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), pa.scalar(b""))


class Codec(Decoder):
    """Extends ``Decoder`` to encode texts as lists of token ids."""

    def __init__(self, ranks: dict[str, int], pattern: str = SPLIT_PATTERN) -> None:
        super().__init__(ranks)
        self.ranks = ranks
        self.pattern = regex.compile(pattern)
        self.cut = cut_before_words if pattern == SPLIT_PATTERN else _as_unsplit_pieces
        self.mask_unassigned = normalizers.Replace(
            Regex(r"\p{Cn}"), FIRST_UNASSIGNED
        ).normalize_str
        self.automaton = ahocorasick.Automaton()
        for token in ranks:
            self.automaton.add_word(token, token)
        self.automaton.make_automaton()
        self.shorter = {token: self._longest_proper_prefix(token) for token in ranks}
        self.history = cache(self._merge_history)
        self.compatible = BoundedCache(self._compatible)
        self.piece_ids = BoundedCache(self._piece_ids, capacity=50_000)
        self.run_ids = WordCache(self._run_ids, ID_LIST_TYPE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        segments, text_offsets = self.cut(texts)
        id_lists = self.run_ids.lookup(segments)
        return pa.ListArray.from_arrays(
            id_lists.offsets.take(text_offsets), id_lists.values
        )

    def split(self, text: str) -> list[str]:
        """Pre-tokenize ``text`` with the split pattern.

        The regex package may recognize letters and digits from a newer Unicode version than the tokenizer libraries.
        To reproduce their splits, code points they consider unassigned are masked with an unassigned character.
        """
        if text.isascii() or max(text) < FIRST_UNASSIGNED:
            return self.pattern.findall(text)
        return [
            text[match.start() : match.end()]
            for match in self.pattern.finditer(self.mask_unassigned(text))
        ]

    def tokens(self, piece: str) -> list[str]:
        """Tokenize one piece, given as a Latin-1 string. A piece that is already in the vocabulary is not split."""
        if piece in self.ranks:
            return [piece]
        # Matches are ordered by end position, so the longest match at each start position is written last.
        candidates = [""] * len(piece)
        for last_idx, token in self.automaton.iter(piece):
            candidates[last_idx + 1 - len(token)] = token

        longest_prefix = self.shorter
        compatible = self.compatible
        tokens: list[str] = []
        position, end = 0, len(piece)
        while position < end:
            token = candidates[position]
            if not token:
                position -= len(tokens.pop())
                continue
            candidates[position] = longest_prefix[token]
            is_valid = (
                compatible[tokens[-1], token] if tokens else bool(self.history(token))
            )
            if is_valid:
                tokens.append(token)
                position += len(token)
        return tokens

    def _run_ids(self, segments: pa.Array) -> pa.ListArray:
        piece_lists = (
            self.split(seg.decode(errors="replace"))
            for seg in segments.to_numpy(zero_copy_only=False)
        )
        id_cache = self.piece_ids
        return pa.array(
            [
                [rank for piece in pieces for rank in id_cache[piece]]
                for pieces in piece_lists
            ],
            ID_LIST_TYPE,
        )

    def _piece_ids(self, piece: str) -> tuple[int, ...]:
        return tuple(
            map(self.ranks.__getitem__, self.tokens(piece.encode().decode("latin-1")))
        )

    def _longest_proper_prefix(self, token: str) -> str:
        prefix = token[:-1]
        while prefix and prefix not in self.ranks:
            prefix = prefix[:-1]
        return prefix

    def _merge_history(self, token: str) -> list[tuple[str, str, float]]:
        """Return the BPE merge steps that build ``token``, as (first part, last part, next merge rank) tuples.

        Returns an empty list if the token is unreachable by merging.
        """
        parts, steps = list(token), []
        while len(parts) > 1:
            rank, idx = min(
                (self.ranks.get(parts[idx] + parts[idx + 1], math.inf), idx)
                for idx in range(len(parts) - 1)
            )
            if rank == math.inf:
                return []
            steps.append((parts[0], parts[-1], rank))
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
        return [*steps, (token, token, math.inf)]

    def _compatible(self, pair: tuple[str, str]) -> bool:
        """Replay both tokens' merges in rank order and check that no merge across their boundary takes priority."""
        left_history = self.history(pair[0])
        right_history = self.history(pair[1])
        if not left_history or not right_history:
            return False
        left_idx = right_idx = 0
        while True:
            _, left_suffix, left_rank = left_history[left_idx]
            right_prefix, _, right_rank = right_history[right_idx]
            boundary_rank = self.ranks.get(left_suffix + right_prefix, math.inf)
            # Break rank ties in favor of the leftmost merge.
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if right_rank < left_rank:
                right_idx += 1
            elif left_rank < math.inf:
                left_idx += 1
            else:
                return True


def encode_texts(
    docs: DataFrame,
    ranks_path: str | PathLike,
    *,
    text_col: str = "text",
    pattern: str = SPLIT_PATTERN,
    decode_again: bool = False,
) -> DataFrame:
    """Add an ``ids`` column with the token ids of each text, matching tiktoken without special tokens.

    If ``decode_again`` is set, also add ``decoded`` (see ``decode_ids``) in the same Python pass.

    Rows are encoded independently, without a shuffle: duplicate rows give duplicate results and empty input gives
    empty output. Null and empty texts produce no ids, and texts are never truncated. Other columns are preserved,
    including nulls, unless an output column of the same name replaces them.
    """
    codec = WorkerResource(Codec, read_ranks(ranks_path), pattern)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = codec.get().encode(texts)
        return [ids, codec.get().decode(ids)] if decode_again else [ids]

    schema = "ids array<int>" + (", decoded binary" if decode_again else "")
    return with_computed_columns(
        docs, to_utf8_bytes(text_col), encode_batch, schema, LOOKUP_BYTES
    )


def decode_ids(
    df: DataFrame, ranks_path: str | PathLike, *, ids_col: str = "ids"
) -> DataFrame:
    """Decode each list of token ids to bytes, adding or replacing the ``decoded`` column.

    A null or empty list decodes to empty bytes. A list containing a null or out-of-vocabulary id decodes to null.
    """
    decoder = WorkerResource(Decoder, read_ranks(ranks_path))
    return with_computed_columns(
        df, col(ids_col), lambda batch: [decoder.get().decode(batch)], "decoded binary"
    )
