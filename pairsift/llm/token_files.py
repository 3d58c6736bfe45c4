"""Read and write compressed binary files of token ids, sorted by ascending ``doc_id``.

A file is a sequence of blocks. Each block contains whole documents and can be validated and decoded independently:

    magic bytes, body length, CRC-32 of the body
    vocabulary size, document count, null ``doc_id`` count, CRC-32 of the token ids
    document ids (int64), followed by per-document token counts (uint32)
    range-coded token ids

Numbers are little-endian. The manifest has one row per block, with its byte offset in the file and its global token
offset, so readers can process blocks in parallel and skip those outside the requested document range.
"""

from __future__ import annotations

import itertools
import json
import os
import string
import zlib
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from struct import Struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, coalesce, col, xxhash64
from tokenizers import Tokenizer, pre_tokenizers

from pairsift.llm import range_coder, task_files
from pairsift.llm.frames import stored, to_utf8_bytes, coalesce_small_partitions
from pairsift.llm.tasks import (
    WorkerResource,
    map_batches,
    lengths_to_offsets,
    slice_by_size,
)
from pairsift.llm.word_table import (
    WordCache,
    get_bytes_and_offsets,
    split_on_whitespace,
)
from pairsift.operators.ordering import with_running_totals
from pairsift.sources.files import prepare_output_paths, qualify_path

BLOCK_TOKENS = 3 << 20
BLOCKS_PER_TASK = 4
# Each slice of texts requires a full scan of the word cache, so a task's batches are combined up to this size.
INPUT_SLICE_SIZE = 16 << 20

ID_LIST_TYPE = pa.list_(pa.int32())
MAGIC = b"TOK1"
FRAME = Struct("<4sQI")
HEADER = Struct("<IIII")
BLOCK_SCHEMA = (
    "file string, offset bigint, n_bytes bigint, first_doc_id bigint, last_doc_id bigint, "
    "n_docs bigint, n_tokens bigint"
)

# Normalizers and pre-tokenizers of CLIP-style tokenizers, which lowercase text and split letters from punctuation.
LOWER_CASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
LETTER_RUN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
LETTER_RUN_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": LETTER_RUN_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
WORD_END = "</w>"
# Latin and Cyrillic letters that are unchanged by NFC and lowercase to a single character, then ASCII punctuation.
PLAIN_LETTERS = (
    r"[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{12F}\x{131}-\x{17F}\x{400}-\x{45F}]+"
)
PLAIN_WORD = f"{PLAIN_LETTERS}[[:punct:]]*"


class TextEncoder:
    """Wrapper around a Hugging Face tokenizer that appends ``end_id`` to every encoded text."""

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        # Each task has one core, so the library's own threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.end_id = end_id
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        end_id = np.int32(self.end_id)
        return pa.array(
            [
                np.append(_encode_to_ids(self.tokenizer, text), end_id)
                for text in texts.to_pylist()
            ],
            ID_LIST_TYPE,
        )


class WordEncoder(TextEncoder):
    """Encoder for tokenizers that drop whitespace. Caches token ids per word and tokenizes only cache misses."""

    MARKER = b" ~ "

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        super().__init__(tokenizer_json, end_id)
        self.known = WordCache(self._tokenize, ID_LIST_TYPE)
        self.marker_ids = _encode_to_ids(self.tokenizer, self.MARKER)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words, word_offsets = split_on_whitespace(texts)
        id_lists = self._lookup(words)
        token_offsets = id_lists.offsets.to_numpy()[word_offsets]
        ids = np.insert(id_lists.flatten().to_numpy(), token_offsets[1:], self.end_id)
        return pa.ListArray.from_arrays(
            token_offsets + np.arange(len(token_offsets)), ids
        )

    def _lookup(self, words: pa.Array) -> pa.ListArray:
        return self.known.lookup(words)

    def _tokenize(self, words: pa.Array) -> pa.ListArray:
        """Tokenize the words as a single marker-delimited text to amortize the high per-call overhead."""
        raw_words = words.to_numpy(zero_copy_only=False)
        delimited_ids = _encode_to_ids(
            self.tokenizer, self.MARKER.join([*raw_words, b""])
        )
        marker_indices = np.flatnonzero(np.isin(delimited_ids, self.marker_ids))
        if len(self.marker_ids) != 1 or len(marker_indices) != len(raw_words):
            return pa.array(
                [_encode_to_ids(self.tokenizer, word) for word in raw_words],
                ID_LIST_TYPE,
            )
        offsets = np.append(0, marker_indices - np.arange(len(marker_indices)))
        return pa.ListArray.from_arrays(
            offsets, np.delete(delimited_ids, marker_indices)
        )


class LetterRunEncoder(WordEncoder):
    """Word encoder for tokenizers that also lowercase and split off punctuation, so "Word," reuses the cached "word".

    Runs of plain lowercase letters bypass the normalizer and split pattern, which would leave them unchanged.
    """

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        super().__init__(tokenizer_json, end_id)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        [(space, _)] = byte_level.pre_tokenize_str(" ")
        self.for_letters = Tokenizer(self.tokenizer.model)
        self.for_letters.pre_tokenizer = pre_tokenizers.Sequence(
            [byte_level, pre_tokenizers.CharDelimiterSplit(space)]
        )
        vocabulary = self.for_letters.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(WORD_END)
            ]
        ] = True

    @staticmethod
    def suits(tokenizer_json: str) -> bool:
        """Return whether the tokenizer has exactly the CLIP-style steps and no added token can occur in a plain word."""
        config = json.loads(tokenizer_json)
        added_tokens = (token["content"] for token in config.get("added_tokens", []))
        return (
            config.get("normalizer")
            == {"type": "Sequence", "normalizers": LOWER_CASE_NORMALIZERS}
            and config.get("pre_tokenizer")
            == {"type": "Sequence", "pretokenizers": LETTER_RUN_SPLITTERS}
            and config["model"].get("end_of_word_suffix") == WORD_END
            and all(
                token.lstrip(string.punctuation) not in ("", token)
                for token in added_tokens
            )
        )

    def _lookup(self, words: pa.Array) -> pa.ListArray:
        encoded = words.dictionary_encode()
        part_ids = self.known.lookup(_split_trailing_punctuation(encoded.dictionary))
        return pa.ListArray.from_arrays(
            part_ids.offsets.to_numpy()[::2], part_ids.values
        ).take(encoded.indices)

    def _tokenize(self, words: pa.Array) -> pa.ListArray:
        is_plain = _full_match(words, PLAIN_LETTERS).to_numpy(zero_copy_only=False)
        plain_indices = np.flatnonzero(is_plain)
        other_indices = np.flatnonzero(~is_plain)
        ids = _encode_to_ids(
            self.for_letters,
            b" ".join(words.take(plain_indices).to_numpy(zero_copy_only=False)),
        )
        end_offsets = np.flatnonzero(self.ends_word[ids]) + 1
        if len(end_offsets) != len(plain_indices):
            return super()._tokenize(words)
        id_lists = pa.ListArray.from_arrays(np.append(0, end_offsets), ids)
        if not len(other_indices):
            return id_lists
        id_lists = pa.concat_arrays(
            [id_lists, super()._tokenize(words.take(other_indices))]
        )
        return id_lists.take(np.argsort(np.append(plain_indices, other_indices)))


def _encode_to_ids(tokenizer: Tokenizer, text: bytes) -> np.ndarray:
    [encoding] = tokenizer.encode_batch_fast(
        [text.decode(errors="replace")], add_special_tokens=False
    )
    return np.array(encoding.ids, np.int32)


def _full_match(words: pa.Array, pattern: str) -> pa.BooleanArray:
    return pc.match_substring_regex(words.view(pa.string()), rf"\A{pattern}\z")


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word in two: (lowercased letters, trailing punctuation) for plain words, otherwise (word, "")."""
    texts = words.view(pa.string())
    plain_words = pc.utf8_lower(pc.if_else(_full_match(words, PLAIN_WORD), texts, None))
    data, offsets = get_bytes_and_offsets(pc.coalesce(plain_words, texts))
    part_offsets = offsets.repeat(2)[:-1]
    part_offsets[1::2] += pc.binary_length(
        pc.coalesce(pc.ascii_rtrim(plain_words, string.punctuation), texts)
    ).to_numpy()
    return pa.Array.from_buffers(
        pa.binary(),
        2 * len(words),
        [None, pa.py_buffer(part_offsets), pa.py_buffer(data)],
    )


def pack_block(docs: pa.Table, vocabulary_size: int) -> bytes:
    """Serialize rows of ``doc_id`` and ``ids`` into one block. Rows with a null ``doc_id`` must come first."""
    doc_ids = docs["doc_id"]
    id_lists = docs["ids"].combine_chunks()
    ids = id_lists.flatten().to_numpy()
    compressed_ids = range_coder.encode(ids, vocabulary_size)
    header = HEADER.pack(
        vocabulary_size, len(docs), doc_ids.null_count, zlib.crc32(ids.astype("<u4"))
    )
    doc_index = doc_ids.fill_null(0).to_numpy().astype(
        "<i8"
    ), id_lists.value_lengths().to_numpy().astype("<u4")
    body = b"".join(
        [header, *(column.tobytes() for column in doc_index), compressed_ids]
    )
    return FRAME.pack(MAGIC, len(body), zlib.crc32(body)) + body


def unpack_block(block: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Deserialize a block into document ids, token offsets and token ids. Raise ``ValueError`` if it is corrupt."""
    body = block[FRAME.size :]
    if block[: FRAME.size] != FRAME.pack(MAGIC, len(body), zlib.crc32(body)):
        raise ValueError("its bytes do not match their checksum")
    vocabulary_size, n_docs, n_null_doc_ids, checksum = HEADER.unpack_from(body)
    doc_ids = np.frombuffer(body, "<i8", n_docs, HEADER.size)
    lengths = np.frombuffer(body, "<u4", n_docs, HEADER.size + doc_ids.nbytes)
    offsets = lengths_to_offsets(lengths)
    ids = range_coder.decode(
        body[HEADER.size + doc_ids.nbytes + lengths.nbytes :],
        int(offsets[-1]),
        vocabulary_size,
    )
    if zlib.crc32(ids.astype("<u4")) != checksum:
        raise ValueError("its ids do not match their checksum")
    return pa.array(doc_ids, mask=np.arange(n_docs) < n_null_doc_ids), offsets, ids


def write_texts(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str | os.PathLike,
    *,
    end_id: int,
    drops_white_space: bool = False,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize each row's full ``text``, append ``end_id``, and write the token ids to a new ``output_dir``.

    Set ``drops_white_space`` if the tokenizer splits on whitespace and emits no tokens for it. Token ids are then
    cached per word instead of recomputed for every occurrence, with identical output.

    A null or empty text yields only the end id. A text longer than ``block_tokens`` gets its own oversized block.
    Rows with a null ``doc_id`` sort first. Rows with the same ``doc_id``, including exact duplicates, are all written,
    ordered by content hash. Empty input produces an empty manifest. Other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    vocabulary_size = (
        max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
    )
    word_encoder_cls = (
        LetterRunEncoder
        if drops_white_space and LetterRunEncoder.suits(tokenizer_json)
        else WordEncoder
    )
    encoder = WorkerResource(
        word_encoder_cls if drops_white_space else TextEncoder, tokenizer_json, end_id
    )
    content_df = docs.select("doc_id", to_utf8_bytes("text").alias("content"))
    _write(
        content_df,
        output_dir,
        lambda texts: encoder.get().encode(texts),
        vocabulary_size,
        block_tokens,
    )


def write_ids(
    docs: DataFrame,
    output_dir: str,
    vocabulary_size: int,
    *,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Like ``write_texts``, but for pre-tokenized ``ids``. Null arrays become empty and null elements are dropped."""
    ids = coalesce(array_compact("ids"), array()).cast("array<int>")
    _write(
        docs.select("doc_id", ids.alias("content")),
        output_dir,
        lambda x: x,
        vocabulary_size,
        block_tokens,
    )


def read_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the manifest, with one row per block. ``start`` is the total token count of all preceding blocks."""
    return spark.read.schema(f"{BLOCK_SCHEMA}, start bigint").parquet(
        f"{input_dir}/{task_files.MANIFEST}"
    )


def read_ids(
    spark: SparkSession,
    input_dir: str,
    *,
    between: tuple[int, int] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read documents as rows of ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``between`` is an inclusive ``doc_id`` range; blocks outside it are not read. With ``packed``, ``ids`` is a binary
    column of little-endian unsigned 32-bit integers. A corrupt block fails the job with an error giving its location.
    """
    root = qualify_path(spark, input_dir)
    blocks = read_manifest(spark, root)
    if between:
        blocks = blocks.filter(
            (col("last_doc_id") >= between[0]) & (col("first_doc_id") <= between[1])
        )

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for block in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            with task_files.open_file(f"{root}/{block['file']}") as file:
                content = file.read_at(block["n_bytes"], block["offset"])
            try:
                doc_ids, offsets, ids = unpack_block(content)
            except ValueError as error:
                location = f"byte {block['offset']} of {block['file']}"
                raise ValueError(
                    f"The block at {location} is damaged: {error}"
                ) from error
            if packed:
                values = [
                    doc_tokens.tobytes()
                    for doc_tokens in np.split(ids.astype("<u4"), offsets[1:-1])
                ]
            else:
                values = pa.ListArray.from_arrays(offsets, ids)
            yield doc_ids, block["start"] + offsets[:-1], np.diff(offsets), values

    n_tasks = max(
        spark.sparkContext.defaultParallelism, blocks.count() // BLOCKS_PER_TASK
    )
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
    docs = map_batches(blocks.repartitionByRange(n_tasks, "start"), read_blocks, schema)
    return docs.filter(col("doc_id").between(*between)) if between else docs


def _write(
    df: DataFrame,
    output_dir: str,
    to_ids: Callable[[pa.Array], pa.Array],
    vocabulary_size: int,
    block_tokens: int,
) -> None:
    spark = df.sparkSession
    prepare_output_paths(spark, output_dir)
    root = qualify_path(spark, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list[list]]:
        tables = _rebatch_tables(
            (pa.table(batch) for batch in batches if batch.num_rows),
            "content",
            INPUT_SLICE_SIZE,
        )
        columns = (
            {
                "doc_id": table["doc_id"],
                "ids": to_ids(table["content"].combine_chunks()),
            }
            for table in tables
        )
        blocks = _rebatch_tables(map(pa.table, columns), "ids", block_tokens)
        first_block = next(blocks, None)
        if first_block is None:
            return
        filename = task_files.task_attempt_path(".tok")
        with task_files.create(f"{root}/{filename}") as file:
            for docs in itertools.chain([first_block], blocks):
                offset, n_bytes = file.tell(), file.write(
                    pack_block(docs, vocabulary_size)
                )
                id_range, n_tokens = pc.min_max(docs["doc_id"]).as_py(), len(
                    pc.list_flatten(docs["ids"])
                )
                yield [
                    [value]
                    for value in (
                        filename,
                        offset,
                        n_bytes,
                        id_range["min"],
                        id_range["max"],
                        len(docs),
                        n_tokens,
                    )
                ]

    sort_keys = ["doc_id", xxhash64("content")]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    blocks = stored(
        map_batches(sorted_df, write_partition, BLOCK_SCHEMA), "token-blocks"
    )
    totals = with_running_totals(
        blocks, [], [col("file"), col("offset")], {"through": col("n_tokens")}
    )
    manifest = totals.select(
        *blocks.columns, (col("through") - col("n_tokens")).alias("start")
    )
    coalesce_small_partitions(manifest).write.parquet(f"{root}/{task_files.MANIFEST}")


def _rebatch_tables(
    tables: Iterable[pa.Table], column: str, max_size: int
) -> Iterator[pa.Table]:
    """Rebatch documents into tables filled up to ``max_size`` bytes or token ids in ``column``."""
    pending: list[pa.Table] = []
    for table in tables:
        docs = pa.concat_tables([*pending, table])
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(docs[column].type)
            else pc.binary_length
        )
        # Add 1 to each length so that empty documents also count toward the limit.
        *full_slices, last_slice = slice_by_size(
            length_fn(docs[column]).to_numpy() + 1, max_size
        )
        yield from (docs[row_slice] for row_slice in full_slices)
        pending = [docs[last_slice]]
    yield from pending
