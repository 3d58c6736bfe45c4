"""Full-table queries for each text operator, taking ``(spark, data_dir)``, with DuckDB reference SQL for tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
)

from pairsift.llm import bpe, quality_rules, token_files, warc
from pairsift.llm.byte_network import ByteNetwork
from pairsift.llm.decontamination import UNCONTAMINATED_DEFAULTS, find_contamination
from pairsift.llm.license_templates import MENTION
from pairsift.llm.licenses import join_distinct_labels, scan_licenses
from pairsift.llm.minhash import SimilarityConfig
from pairsift.llm.near_duplicates import find_near_duplicates
from pairsift.llm.quality_classifier import fit_quality_network, score_quality
from pairsift.llm.tables import read_repartitioned, read_table, tokenizer_file
from pairsift.llm.token_counts import COUNT_COLUMNS, WordPieceVocabulary, count_tokens
from pairsift.runtime import new_scratch_path

BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2

# SQL that explodes documents into one row per word, with its zero-based position and the next three words.
_LOWER_CASE_TEXT = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_WORDS_SQL = """
    SELECT *, lead(w0, 1) OVER reading AS w1, lead(w0, 2) OVER reading AS w2, lead(w0, 3) OVER reading AS w3
    FROM (SELECT doc_id, unnest(range(len(found))) AS place, unnest(found) AS w0 FROM word_lists)
    WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
"""


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with byte-level BPE; return the token count and digests of both results."""
    encoded_df = bpe.encode_texts(
        read_repartitioned(spark, data_dir, "documents"),
        tokenizer_file(BYTE_RANKS),
        decode_again=True,
    )
    return encoded_df.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at Jaccard similarity >= 85% on 3-word shingles, marking the first per cluster as kept."""
    return find_near_duplicates(
        read_repartitioned(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=3, percent=85),
    )


NEAR_DUPLICATE_COMPONENTS_SQL = rf"""
WITH RECURSIVE
word_lists AS (SELECT doc_id, regexp_extract_all({_LOWER_CASE_TEXT}, '[^\x20\x09-\x0D]+') AS found FROM documents),
words AS ({_WORDS_SQL}),
shingles AS (SELECT DISTINCT doc_id, concat_ws(' ', w0, w1, w2) AS words FROM words WHERE w2 IS NOT NULL OR place = 0),
sizes AS (SELECT doc_id, count(words) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n FROM shingles a JOIN shingles b USING (words) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common.n >= 85 * (a.n + b.n - common.n)
),
reach (doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to range-coded token files, then read back each document's offset, length and checksum."""
    output_dir = new_scratch_path(spark, "token-files")
    docs_df = read_table(spark, data_dir, "documents")
    token_files.write_texts(
        docs_df,
        output_dir,
        tokenizer_file(WORD_TOKENIZER),
        end_id=END_OF_DOCUMENT,
        drops_white_space=True,
    )
    tokens_df = token_files.read_ids(spark, output_dir, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def is_held_out() -> Column:
    """Return a predicate for the third of documents held out as the quality classifier's test set."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def quality_network(spark: SparkSession, data_dir: str) -> ByteNetwork:
    """Train the quality classifier on the labelled documents, excluding the held-out set."""
    train_labels_df = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_quality_network(
        read_table(spark, data_dir, "documents"), train_labels_df
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with the byte-level network and flag the held-out documents."""
    scored_df = score_quality(
        read_repartitioned(spark, data_dir, "documents"),
        quality_network(spark, data_dir),
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC, storing duplicate payloads as revisits, and read record metadata from the chunk table."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(read_repartitioned(spark, data_dir, "pages"), archive_dir)
    records_df = warc.describe_records(warc.read_chunks(spark, archive_dir))
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(
        ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[i:i + 4])::INTEGER + 1] FOR i IN range(1, 160, 5)], ''
    ) AS payload_digest,
    CASE WHEN page_id = original THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(original, page_id) AS refers_to
FROM payloads
"""


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words, greedy WordPiece tokens and out-of-vocabulary words in each document."""
    vocabulary = WordPieceVocabulary.from_file(tokenizer_file(PIECE_VOCABULARY))
    return count_tokens(
        read_repartitioned(spark, data_dir, "documents"), vocabulary
    ).select("doc_id", *COUNT_COLUMNS)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses and best match score. Base columns cover plain mentions only."""
    mentions = F.filter("matches", lambda match: match["kind"] == MENTION)
    return scan_licenses(read_repartitioned(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(mentions).cast("bigint").alias("n_base"),
        array_min(mentions["start"]).alias("first_word"),
        array_max(mentions["start"]).alias("last_word"),
        join_distinct_labels(mentions).alias("base_labels"),
        join_distinct_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


LICENSE_MENTIONS_SQL = rf"""
WITH
word_lists AS (
    SELECT doc_id, regexp_extract_all({_LOWER_CASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS found FROM documents
),
words AS ({_WORDS_SQL}),
labelled AS (
    SELECT doc_id, place, CASE
        WHEN [w0, w1, w2, w3] = ['under', 'the', 'mit', 'license'] THEN 'mit'
        WHEN [w0, w1, w2, w3] = ['apache', 'license', 'version', '2'] THEN 'apache-2'
        WHEN [w0, w1, w2] = ['cc', 'by', 'nc'] THEN 'cc-by-nc'
    END AS label
    FROM words
)
SELECT doc_id, count(place) AS n_words, count(label) AS n_base,
    min(place) FILTER (label IS NOT NULL) AS first_word, max(place) FILTER (label IS NOT NULL) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM documents LEFT JOIN labelled USING (doc_id) GROUP BY doc_id
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different numbers, names and units."""
    docs_df = read_repartitioned(spark, data_dir, "documents")
    benchmark_df = read_table(spark, data_dir, "benchmark")
    return find_contamination(docs_df, benchmark_df).select(
        "doc_id", *UNCONTAMINATED_DEFAULTS
    )


def _write_rule_ledger(spark: SparkSession, data_dir: str) -> quality_rules.Ledger:
    return quality_rules.Ledger.write(
        read_repartitioned(spark, data_dir, "documents"),
        new_scratch_path(spark, "rule-ledger"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rule ledger for all documents and evaluate the base and standard policies against it."""
    ledger = _write_rule_ledger(spark, data_dir)
    base_failed = ~ledger.rules.keeps(
        quality_rules.BASE_POLICY, col(quality_rules.FAILURE_BITS_COLUMN)
    )
    verdicts_df = ledger.verdicts(quality_rules.STANDARD_POLICY).withColumn(
        "base_failed", base_failed
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return verdicts_df.select(
        *leading_cols,
        *(name for name in verdicts_df.columns if name not in leading_cols),
    )


BASE_MEASURES_SQL = rf"""
WITH
word_lists AS (
    SELECT doc_id, coalesce(text, '') AS t, regexp_extract_all(t, '[^\x20\x09-\x0D]+') AS found,
        [line FOR line IN string_split(t, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
words AS ({_WORDS_SQL}),
repeated AS (
    SELECT doc_id, place FROM words WHERE w2 IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, w0, w1, w2) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT word) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS word FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(found) AS n_words, length(regexp_replace(t, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(t, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM word_lists LEFT JOIN covered USING (doc_id)
"""


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per policy and rule, the documents that fail the rule and what removing the rule would recover."""
    return _write_rule_ledger(spark, data_dir).ablations()
