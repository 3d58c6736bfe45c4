"""Corpus pipeline: quality rules, quality classifier, near-deduplication, decontamination and byte-level BPE.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the
directory of the standard tables. The four filters return rows of ``docs`` unchanged and preserve extra columns,
regardless of their names. Every stage processes texts of any length without truncation, preserves nulls in other
columns, and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size

from pairsift.llm.bpe import encode_texts
from pairsift.llm.decontamination import drop_contaminated
from pairsift.llm.minhash import SimilarityConfig
from pairsift.llm.near_duplicates import drop_near_duplicates
from pairsift.llm.quality_classifier import drop_low_quality
from pairsift.llm.quality_rules import drop_rejected
from pairsift.llm.queries import BYTE_RANKS, quality_network
from pairsift.llm.tables import read_repartitioned, read_table, tokenizer_file
from pairsift.runtime import new_scratch_path
from pairsift.sources.files import StepStore, qualify_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the default quality rules.

    Null and empty texts are rejected as too short. Duplicate rows are all kept or all dropped.
    """
    return drop_rejected(docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents with a quality score of at least 0.5.

    Null and empty texts score 0. Duplicate rows are all kept or all dropped.

    The network is trained on the documents in ``sf_dir``, since the rules leave few negative examples in ``docs``.
    Without labels, all non-empty texts are kept.
    """
    return drop_low_quality(docs, quality_network(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near duplicates.

    Documents are clustered transitively when their five-word shingles are at least 80% similar. Duplicate rows
    collapse to one. Rows with no id or no words are never treated as duplicates and are always kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def remove_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Null and empty texts are kept. Duplicate rows are all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``ids``, ``n_tokens`` and the round-trip check ``restores_text``.

    Null text produces no token ids.
    """
    encoded_df = encode_texts(
        docs.select("doc_id", "text"), tokenizer_file(BYTE_RANKS), decode_again=True
    )
    restores_text = (col("decoded").cast("string") == coalesce("text", lit(""))).alias(
        "restores_text"
    )
    return encoded_df.select(
        "doc_id", "ids", size("ids").cast("bigint").alias("n_tokens"), restores_text
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_items),
    ("byte_bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir`` and return the final stage's output.

    Each stage writes Parquet under ``output`` (by default a new shared scratch directory), which the next stage
    reads. Rerunning with the same ``output`` resumes an interrupted pipeline after its last completed stage.
    """
    step_store = StepStore(spark, output or new_scratch_path(spark, "corpus"))
    step_store.require_settings(
        tables=qualify_path(spark, sf_dir), stages=[name for name, _ in STAGES]
    )
    docs = read_repartitioned(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = spark.read.parquet(
            step_store.once(
                name, lambda path: stage(spark, docs, sf_dir).write.parquet(path)
            )
        )
    return docs
