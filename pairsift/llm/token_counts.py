"""Greedy WordPiece token counts, computed in one pass over each word without materializing the tokens.

WordPiece tokenizers split a word by repeatedly taking the longest matching piece, which rescans some characters
many times. Here the vocabulary is a trie in which each node stores how to handle a mismatch on the next character:
the number of pieces that greedy matching pops from the prefix, and a failure link to the node for the remainder.
This is LinMaxMatch (Song et al., "Fast WordPiece Tokenization", 2021) with counts instead of lists of pieces.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass
from os import PathLike
from pathlib import Path
from struct import Struct

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide

from pairsift.llm.frames import to_utf8_bytes
from pairsift.llm.tasks import WorkerResource, with_computed_columns
from pairsift.llm.word_table import LOOKUP_BYTES, WordRecordReader

COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")

# Split on whitespace and treat each punctuation mark or ASCII symbol as a separate word.
PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
WORD_PATTERN = regex.compile(rf"[^\s{PUNCTUATION}]+|[{PUNCTUATION}]")

CONTINUATION_MARK = "##"
SENTENCEPIECE_WORD_MARK = "▁"


@dataclass(frozen=True)
class WordPieceVocabulary:
    """A WordPiece vocabulary, split into word-initial and continuation pieces."""

    starting: tuple[str, ...]
    continuing: tuple[str, ...]

    @classmethod
    def from_marked(
        cls, pieces: Sequence[str], prefix: str = CONTINUATION_MARK
    ) -> WordPieceVocabulary:
        """Build a vocabulary from pieces in WordPiece notation, such as ``play`` and ``##ing``."""
        return cls(
            tuple(piece for piece in pieces if not piece.startswith(prefix)),
            tuple(
                piece.removeprefix(prefix)
                for piece in pieces
                if piece.startswith(prefix)
            ),
        )

    @classmethod
    def from_file(cls, path: str | PathLike) -> WordPieceVocabulary:
        """Load a SentencePiece ``.model``, a WordPiece tokenizer ``.json``, or a file with one piece per line."""
        path = Path(path)
        if path.suffix == ".model":
            return cls._from_sentencepiece(path)
        content = path.read_text(encoding="utf-8")
        if path.suffix != ".json":
            return cls.from_marked(content.split("\n"))
        model = json.loads(content)["model"]
        if model["type"] != "WordPiece":
            raise ValueError(
                f"{path} holds a {model['type']} tokenizer, not a WordPiece one"
            )
        return cls.from_marked(list(model["vocab"]), model["continuing_subword_prefix"])

    @classmethod
    def _from_sentencepiece(cls, path: Path) -> WordPieceVocabulary:
        """Load a SentencePiece model. Prefixed pieces start a word, others continue one; single characters do both."""
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        special_checks = model.is_control, model.is_unknown, model.is_byte
        regular_ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        parsed = cls.from_marked(
            model.id_to_piece(regular_ids), SENTENCEPIECE_WORD_MARK
        )
        prefixed = parsed.continuing
        unprefixed = parsed.starting
        return cls(
            prefixed + tuple(piece for piece in unprefixed if len(piece) == 1),
            unprefixed,
        )


class PieceCounter:
    """Token counter backed by a vocabulary trie, with a failure link and a failure pop count at each node."""

    START, CONTINUE, DEAD = 0, 1, -1
    PACKED = Struct(f"{len(COUNT_COLUMNS)}i")
    RECORD = np.dtype([(name, np.int32) for name in COUNT_COLUMNS])

    def __init__(self, vocabulary: WordPieceVocabulary) -> None:
        self.children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {
            self._insert(self.START, piece) for piece in vocabulary.starting
        }
        terminal_nodes |= {
            self._insert(self.CONTINUE, piece) for piece in vocabulary.continuing
        }
        self.failure = [self.DEAD] * len(self.children)
        self.popped = [0] * len(self.children)
        self._link(terminal_nodes)
        self.records = WordRecordReader(self._packed_counts, self.RECORD)

    def pieces_in(self, word: str) -> int | None:
        """Return the greedy longest-match token count of a non-empty word, or None if it cannot be tokenized."""
        children = self.children
        failure_links = self.failure
        pop_counts = self.popped
        node, count = self.START, 0
        for character in word:
            while character not in children[node]:
                count = count + pop_counts[node]
                node = failure_links[node]
                if node == self.DEAD:
                    return None
            node = children[node][character]
        while node > self.CONTINUE:
            count = count + pop_counts[node]
            node = failure_links[node]
        return count if node == self.CONTINUE else None

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return a count matrix with one row per entry in ``COUNT_COLUMNS`` and one column per text."""
        records, offsets = self.records.of_texts(texts)
        return np.diff(
            [
                np.append(0, np.cumsum(records[name], dtype=np.int64))[offsets]
                for name in COUNT_COLUMNS
            ]
        )

    def _packed_counts(self, segment: bytes) -> bytes:
        counts = [
            self.pieces_in(word)
            for word in WORD_PATTERN.findall(segment.decode(errors="replace"))
        ]
        n_unknown = counts.count(None)
        return self.PACKED.pack(
            len(counts), sum(filter(None, counts)) + n_unknown, n_unknown
        )

    def _insert(self, node: int, piece: str) -> int:
        for character in piece:
            node = self.children[node].setdefault(character, len(self.children))
            if node == len(self.children):
                self.children.append({})
        return node

    def _link(self, terminal_nodes: set[int]) -> None:
        queue = deque([self.START, self.CONTINUE])
        while queue:
            parent = queue.popleft()
            for character, node in self.children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self.failure[node], self.popped[node] = self.CONTINUE, 1
                    continue
                fallback = self.failure[parent]
                count = self.popped[parent]
                while (
                    fallback != self.DEAD and character not in self.children[fallback]
                ):
                    fallback, count = (
                        self.failure[fallback],
                        count + self.popped[fallback],
                    )
                if fallback != self.DEAD:
                    self.failure[node], self.popped[node] = (
                        self.children[fallback][character],
                        count,
                    )


def count_tokens(
    docs_df: DataFrame, vocabulary: WordPieceVocabulary, *, text: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` columns, computed over each document's full text.

    A word that cannot be tokenized is unknown and counts as one token. There is no limit on text or word length;
    null or empty text yields zero counts. Rows are processed independently without a shuffle, so duplicate rows are
    preserved and empty input gives empty output. Other columns pass through unchanged, including nulls, unless an
    output column with the same name replaces them.
    """
    counter = WorkerResource(PieceCounter, vocabulary)
    schema = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    return with_computed_columns(
        docs_df,
        to_utf8_bytes(text),
        lambda texts: counter.get().count(texts),
        schema,
        LOOKUP_BYTES,
    )


def aggregate_token_counts(counts_df: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate ``count_tokens`` output into document, word and token totals per group, including null keys."""
    totals_df = counts_df.groupBy(*group_cols).agg(
        F.count("*").alias("n_docs"),
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
    )
    return totals_df.withColumn("tokens_per_word", try_divide("n_tokens", "n_words"))
