import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from pairsift.llm import queries, range_coder, token_files
from pairsift.llm.tables import tokenizer_file
from tests.llm.support import by_id, make_documents_df, frame, prose, stored_rows


@pytest.mark.parametrize("vocabulary_size", [1, 2, 50_000, range_coder.MAX_VOCABULARY])
@pytest.mark.parametrize("n_ids", [0, 1, range_coder.LANE_LENGTH + 1, 200_000])
def test_range_coder_round_trips_ids(vocabulary_size, n_ids):
    rng = np.random.default_rng(n_ids)
    for ids in (
        rng.integers(vocabulary_size, size=n_ids),
        rng.zipf(1.5, n_ids) % vocabulary_size,
    ):
        encoded = range_coder.encode(ids, vocabulary_size)
        assert np.array_equal(range_coder.decode(encoded, n_ids, vocabulary_size), ids)


def test_each_context_order_improves_compression():
    def bits_per_id(ids: np.ndarray) -> float:
        return 8 * len(range_coder.encode(ids, 50_000)) / len(ids)

    rng = np.random.default_rng(0)
    first_order_ids = np.tile(rng.permutation(64), 4000)
    second_order_ids = [0, 1]
    while len(second_order_ids) < 256_000:
        second_order_ids.append((second_order_ids[-1] + 7 * second_order_ids[-2]) % 61)
    assert 6 < bits_per_id(rng.integers(64, size=256_000)) < 6.4
    assert bits_per_id(first_order_ids) < 0.5
    assert bits_per_id(np.array(second_order_ids)) < 1


def test_round_trip_query_matches_tokenizer_output(spark, corpus):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(queries.WORD_TOKENIZER)))
    expected, start = {}, 0
    for row in sorted(stored_rows(corpus, "documents"), key=lambda row: row["doc_id"]):
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 2]
        expected[row["doc_id"]] = (start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        start += len(ids)
    assert {
        row[0]: row[1:]
        for row in queries.token_file_round_trip(spark, corpus).collect()
    } == expected


def test_cache_eviction_and_marker_in_text_do_not_change_ids():
    tokenizer_json = tokenizer_file(queries.WORD_TOKENIZER).read_text(encoding="utf-8")
    text_encoder = token_files.TextEncoder(tokenizer_json, 2)
    word_encoder = token_files.WordEncoder(tokenizer_json, 2)
    word_encoder.known.max_bytes = 500
    for seed in range(5):
        texts = pa.array(
            ["skipped", prose(seed, 200), "a~b ~ " * (seed % 2), prose(seed + 1, 100)],
            pa.binary(),
        )[1:]
        assert (
            word_encoder.encode(texts).to_pylist()
            == text_encoder.encode(texts).to_pylist()
        )


def test_word_is_tokenized_once_regardless_of_case_and_trailing_punctuation():
    tokenizer_json = tokenizer_file(queries.WORD_TOKENIZER).read_text(encoding="utf-8")
    assert token_files.LetterRunEncoder.suits(tokenizer_json)
    assert not token_files.LetterRunEncoder.suits(
        tokenizer_json.replace("<|endoftext|>", "Stop!")
    )
    assert not token_files.LetterRunEncoder.suits(
        tokenizer_file("byte_bpe_50k.json").read_text(encoding="utf-8")
    )
    encoder = token_files.LetterRunEncoder(tokenizer_json, 2)
    encoder.encode(pa.array(["Word, word WORD. Été, été."], pa.binary()))
    assert sorted(encoder.known.words.cast(pa.string()).to_pylist()) == [
        "",
        ",",
        ".",
        "word",
        "été",
    ]


def test_letter_run_encoder_matches_text_encoder():
    tokenizer_json = tokenizer_file(queries.WORD_TOKENIZER).read_text(encoding="utf-8")
    text_encoder = token_files.TextEncoder(tokenizer_json, 2)
    run_encoder = token_files.LetterRunEncoder(tokenizer_json, 2)
    run_encoder.known.max_bytes = 500
    per_char_texts = [
        f"{char} A{char} {char}b, Ab{char}c?! It'{char} J{char}'"
        for char in map(chr, range(0x530))
    ]
    # The special-token strings and invalid UTF-8 are synthetic test inputs.
    edge_cases = [
        "It's IT'S dogs' a~ End<|endoftext|> <|ENDOFTEXT|> a</w> a\u00a0b",
        b"A\xff, \xc3 ok.",
        "",
    ]
    for texts in (per_char_texts, edge_cases, [""], ["letters only"], ["1 2"]):
        text_array = pa.array(["skipped", *texts], pa.binary())[1:]
        assert (
            run_encoder.encode(text_array).to_pylist()
            == text_encoder.encode(text_array).to_pylist()
        )


def test_multiple_files_and_blocks_form_contiguous_stream(spark, tmp_path, many_slices):
    tokenizer_path = tokenizer_file("byte_bpe_50k.json")
    output_dir = str(tmp_path / "with space")
    texts = [prose(seed, 600 if seed == 7 else 20) for seed in range(40)]
    token_files.write_texts(
        make_documents_df(spark, texts).repartition(3),
        output_dir,
        tokenizer_path,
        end_id=50256,
        block_tokens=300,
    )
    expected = [
        [*encoding.ids, 50256]
        for encoding in map(Tokenizer.from_file(str(tokenizer_path)).encode, texts)
    ]

    blocks = token_files.read_manifest(spark, output_dir).collect()
    assert 1 < len({block.file for block in blocks}) < len(blocks)
    actual = sorted(token_files.read_ids(spark, output_dir).collect())
    assert [row.ids for row in actual] == expected
    assert [row.start for row in actual] == [
        sum(map(len, expected[:n])) for n in range(40)
    ]
    assert (
        by_id(token_files.read_ids(spark, output_dir, between=(5, 8)), "ids")
        == expected[5:9]
    )
    with pytest.raises(FileExistsError):
        token_files.write_texts(
            make_documents_df(spark, texts), output_dir, tokenizer_path, end_id=50256
        )


def test_write_preserves_null_and_duplicate_rows(spark, tmp_path):
    rows = [
        (5, [1, 2], "a"),
        (None, [3], "b"),
        (5, [1, 2], None),
        (-1, None, "c"),
        (9, [None, 4], "d"),
    ]
    token_files.write_ids(
        frame(spark, rows, "doc_id bigint, ids array<int>, content string"),
        f"{tmp_path}/ids",
        5,
    )
    actual = token_files.read_ids(spark, f"{tmp_path}/ids").collect()
    expected = [
        (None, 0, (3,)),
        (-1, 1, ()),
        (5, 1, (1, 2)),
        (5, 3, (1, 2)),
        (9, 5, (4,)),
    ]
    assert Counter(
        (row.doc_id, row.start, tuple(row.ids)) for row in actual
    ) == Counter(expected)


def test_corruption_is_detected_and_isolated_to_its_block(spark, tmp_path):
    output_dir = tmp_path / "ids"
    ids_df = frame(
        spark,
        [(n, list(range(100))) for n in range(4)],
        "doc_id bigint, ids array<int>",
    )
    token_files.write_ids(ids_df, str(output_dir), 100, block_tokens=101)
    last_block = (
        token_files.read_manifest(spark, str(output_dir))
        .filter("last_doc_id = 3")
        .first()
    )
    # Simulate a corrupted block and an orphan file from a lost task attempt.
    content = bytearray((output_dir / last_block.file).read_bytes())
    content[last_block.offset + 60] ^= 1
    (output_dir / last_block.file).write_bytes(content)
    (output_dir / "data" / "part-0000000-lost.tok").write_bytes(b"half a block")

    assert token_files.read_ids(spark, str(output_dir), between=(0, 2)).count() == 3
    with pytest.raises(
        PythonException, match=f"byte {last_block.offset} .* is damaged"
    ):
        token_files.read_ids(spark, str(output_dir)).collect()


def test_rejects_out_of_vocabulary_ids():
    with pytest.raises(ValueError, match="between 0 and 9"):
        range_coder.encode(np.array([10]), 10)
