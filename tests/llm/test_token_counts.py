import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from pairsift.llm import queries
from pairsift.llm.tables import tokenizer_file
from pairsift.llm.token_counts import (
    PieceCounter,
    WordPieceVocabulary,
    count_tokens,
    aggregate_token_counts,
)
from tests.llm.support import frame, stored_rows

WORD_PIECES_STRATEGY = st.lists(st.text("abc", max_size=4), max_size=14).map(tuple)


def reference_wordpiece_count(
    word: str, initial_pieces: set[str], continuation_pieces: set[str]
) -> int | None:
    count = 0
    while word:
        pieces = continuation_pieces if count else initial_pieces
        length = next(
            (n for n in range(min(len(word), 32), 0, -1) if word[:n] in pieces), None
        )
        if length is None:
            return None
        word, count = word[length:], count + 1
    return count


@settings(max_examples=500, deadline=None)
@given(
    WORD_PIECES_STRATEGY, WORD_PIECES_STRATEGY, st.text("abc", min_size=1, max_size=12)
)
def test_piece_counter_agrees_with_greedy_longest_match(
    initial_pieces, continuation_pieces, word
):
    counter = PieceCounter(WordPieceVocabulary(initial_pieces, continuation_pieces))
    assert counter.pieces_in(word) == reference_wordpiece_count(
        word, set(initial_pieces), set(continuation_pieces)
    )


def test_query_agrees_with_greedy_longest_match(spark, corpus):
    vocabulary = WordPieceVocabulary.from_file(tokenizer_file(queries.PIECE_VOCABULARY))
    piece_sets = set(vocabulary.starting), set(vocabulary.continuing)

    def compute_expected(text: str) -> tuple:
        words = pre_tokenizers.BertPreTokenizer().pre_tokenize_str(text)
        counts = [reference_wordpiece_count(word, *piece_sets) for word, _ in words]
        return len(counts), sum(count or 1 for count in counts), counts.count(None)

    actual = {
        row[0]: row[1:] for row in queries.word_piece_counts(spark, corpus).collect()
    }
    assert actual == {
        row["doc_id"]: compute_expected(row["text"] or "")
        for row in stored_rows(corpus, "documents")
    }


def test_totals_match_wordpiece_tokenizer(spark, tmp_path):
    pieces = ["[UNK]", "un", "play", "##play", "##able", "##ing", "##a", ","]
    tokenizer = Tokenizer(
        models.WordPiece({piece: token_id for token_id, piece in enumerate(pieces)})
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "vocab.txt").write_text("\n".join(pieces))
    vocabulary = WordPieceVocabulary.from_file(tmp_path / "tokenizer.json")
    assert vocabulary == WordPieceVocabulary.from_file(tmp_path / "vocab.txt")

    text = "unplayable, playing playab zebra"
    docs = frame(
        spark, [("a", text), ("a", text), (None, None)], "source string, text string"
    )
    totals = {
        row[0]: row[1:]
        for row in aggregate_token_counts(
            count_tokens(docs, vocabulary), "source"
        ).collect()
    }
    assert totals == {
        "a": (2, 10, 2 * len(tokenizer.encode(text).ids), 4, 1.6),
        None: (1, 0, 0, 0, None),
    }


def test_rejects_bpe_tokenizer():
    with pytest.raises(ValueError, match="not a WordPiece"):
        WordPieceVocabulary.from_file(tokenizer_file(queries.WORD_TOKENIZER))
