import hashlib
import random
import sys

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from pairsift.llm import bpe, queries
from pairsift.llm.tables import tokenizer_file
from tests.llm.support import by_id, make_documents_df, frame, stored_rows


def make_tiktoken_encoding(
    ranks: dict[str, int], pattern: str = bpe.SPLIT_PATTERN
) -> tiktoken.Encoding:
    byte_ranks = {token.encode("latin-1"): rank for token, rank in ranks.items()}
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )


def encode(codec: bpe.Codec, text: str) -> list[int]:
    return codec.encode(pa.array([text.encode()]))[0].as_py()


@pytest.fixture(scope="module")
def codec():
    return bpe.Codec(bpe.read_ranks(tokenizer_file(queries.BYTE_RANKS)))


@pytest.fixture(scope="module")
def merging(codec):
    return make_tiktoken_encoding(codec.ranks)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.text() | st.text(" \t\n\x1c\x85 'stlé1=-"))
def test_encode_matches_tiktoken_for_arbitrary_text(codec, merging, text):
    assert encode(codec, text) == merging.encode_ordinary(text)


@settings(max_examples=500, deadline=None, derandomize=True)
@given(st.lists(st.text("   \n\x1f\xa0\u1680\u2003\u3000'sя1."), min_size=2))
def test_batched_texts_are_encoded_independently(codec, merging, texts):
    batch = pa.array([text.encode() for text in texts])[1:]
    assert codec.encode(batch).to_pylist() == [
        merging.encode_ordinary(text) for text in texts[1:]
    ]


def test_unicode_character_classes_match_tiktoken():
    """With these ranks, each of the three prefixes merges with the next byte whenever both are in one pre-token."""
    alphabet = [chr(byte) for byte in range(256)]
    ranks = {
        token: rank
        for rank, token in enumerate(
            alphabet + [prefix + byte for prefix in "a1!" for byte in alphabet]
        )
    }
    codec = bpe.Codec(ranks)
    reference = make_tiktoken_encoding(ranks)
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x34000),
        *range(0xE0000, 0xE0200),
        sys.maxunicode,
    ]
    text = "".join(f" a{char}1{char}!{char}" for char in map(chr, code_points))
    assert pa.array(encode(codec, text)).equals(
        pa.array(reference.encode_ordinary(text))
    )


def test_supports_split_pattern_that_spans_spaces(codec):
    pattern = r"[^.]+|\."
    text = "one  two \n three. four  "
    assert encode(bpe.Codec(codec.ranks, pattern), text) == make_tiktoken_encoding(
        codec.ranks, pattern
    ).encode_ordinary(text)


@pytest.mark.parametrize("seed", range(20))
def test_handles_shuffled_ranks_and_unreachable_tokens(seed):
    rng = random.Random(seed)
    tokens = sorted(
        {"".join(rng.choices("abc", k=rng.randint(2, 5))) for _ in range(60)}
    )
    rng.shuffle(tokens)
    ranks = {token: rank for rank, token in enumerate([*map(chr, range(256)), *tokens])}
    codec = bpe.Codec(ranks)
    reference = make_tiktoken_encoding(ranks)
    for _ in range(200):
        text = "".join(rng.choices("aabc", k=rng.randint(1, 30)))
        assert encode(codec, text) == reference.encode_ordinary(text)


def test_encode_matches_tiktoken_for_very_long_pretoken(codec, merging):
    for text in (
        "a" * 30_001,
        "".join(random.Random(0).choices("etaoinshré", k=30_000)),
    ):
        assert encode(codec, text) == merging.encode_ordinary(text)


def test_round_trip_query_returns_token_count_and_digests(spark, corpus, merging):
    def compute_expected(text: str) -> tuple:
        ids = merging.encode_ordinary(text)
        return len(ids), *(
            hashlib.sha256(content.encode()).hexdigest()
            for content in (",".join(map(str, ids)), text)
        )

    actual = {
        row[0]: row[1:] for row in queries.bpe_round_trip(spark, corpus).collect()
    }
    assert actual == {
        row["doc_id"]: compute_expected(row["text"] or "")
        for row in stored_rows(corpus, "documents")
    }


def test_token_ids_decode_to_original_text(spark, odd_texts):
    ranks_path = tokenizer_file("byte_bpe_50k.tiktoken")
    decoded_df = bpe.decode_ids(
        bpe.encode_texts(make_documents_df(spark, odd_texts), ranks_path), ranks_path
    )
    assert by_id(decoded_df, "decoded") == [(text or "").encode() for text in odd_texts]


def test_out_of_vocabulary_ids_decode_to_null(spark):
    ids_df = frame(
        spark,
        enumerate([None, [], [64], [64, 10**6], [-1], [None]]),
        "doc_id bigint, ids array<int>",
    )
    decoded_df = bpe.decode_ids(ids_df, tokenizer_file(queries.BYTE_RANKS))
    assert by_id(decoded_df, "decoded") == [b"", b"", b"a", None, None, None]
