"""Classify document quality with a byte-level CNN, trained on a bounded sample and applied to each full text."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, lit, xxhash64

from pairsift.llm.byte_network import (
    CHUNK_BYTES,
    ByteNetwork,
    TrainingConfig,
    split_into_chunks,
)
from pairsift.llm.frames import filter_by_operator, stored, to_utf8_bytes
from pairsift.llm.tasks import with_computed_columns
from pairsift.sources.files import read_json, write_json

SAMPLE_DOCS_PER_LABEL = 2000
SAMPLE_CHUNKS_PER_DOC = 16
DECISION_THRESHOLD = 0.5


def fit_quality_network(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    docs_per_label: int = SAMPLE_DOCS_PER_LABEL,
    chunks_per_doc: int = SAMPLE_CHUNKS_PER_DOC,
    training: TrainingConfig = TrainingConfig(),
) -> ByteNetwork:
    """Train the network on the texts in ``docs`` that have a 0 or 1 label in ``labels``, joined on ``doc_id``.

    Training uses up to ``docs_per_label`` documents per class, sampled by a hash of their IDs, and up to
    ``chunks_per_doc`` evenly spaced chunks from each text. With the defaults, that is at most 16 MB of text.
    The output bias is then adjusted to the class prior of all labelled documents.

    Rows with a null ID, any other label, or null or empty text are not trained on. Duplicate rows count once, and a
    document with both labels counts toward both classes. If either class has no examples, the network always predicts
    the smoothed positive class prior, which is 0.5 when nothing is labelled. Other columns are ignored.
    """
    texts = docs.select("doc_id", to_utf8_bytes("text").alias("text"))
    valid_labels = labels.select("doc_id", col(label).alias("label")).filter(
        col("label").isin(0, 1)
    )
    labelled = stored(
        valid_labels.join(texts, "doc_id", "left_semi").distinct(), "labelled"
    )
    class_counts = dict(labelled.groupBy("label").count().collect())

    sort_keys = [xxhash64(lit(training.seed), "doc_id"), col("doc_id")]
    negative, positive = (
        labelled.filter(f"label = {value}").orderBy(*sort_keys).limit(docs_per_label)
        for value in (0, 1)
    )
    sampled_docs = texts.join(broadcast(negative.union(positive)), "doc_id").filter(
        length("text") > 0
    )

    def sample_chunks(batch: pa.Array) -> list[list[bytes]]:
        return [
            [
                _sample_evenly(split_into_chunks(text), chunks_per_doc).tobytes()
                for text in batch.to_pylist()
            ]
        ]

    chunked = with_computed_columns(
        sampled_docs, col("text"), sample_chunks, "chunks binary"
    )
    sample = (
        chunked.groupBy("label", "doc_id")
        .agg(F.min("chunks").alias("chunks"))
        .toArrow()
        .sort_by("doc_id")
    )
    examples: dict[int, list[np.ndarray]] = {0: [], 1: []}
    for row in sample.to_pylist():
        examples[row["label"]].append(
            np.frombuffer(row["chunks"], np.int16).reshape(-1, CHUNK_BYTES)
        )

    network = training.fit(examples[0], examples[1])
    network.output_bias += math.log(
        (class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 1)
    )
    return network


def score_quality(
    docs: DataFrame, network: ByteNetwork, *, text: str = "text"
) -> DataFrame:
    """Add ``score``, the probability of label 1 given the full text, and ``predicted``, which is 1 if score >= 0.5.

    Null or empty texts score 0, and there is no length limit. Rows are scored independently without a shuffle:
    duplicate rows produce duplicate results, and empty input produces empty output. Other columns pass through
    unchanged, including nulls, unless an output column has the same name.
    """

    def score_batch(batch: pa.Array) -> list[np.ndarray]:
        contents = batch.to_pylist()
        probabilities = network.probabilities(
            [split_into_chunks(content) for content in contents]
        )
        # Round to keep scores deterministic: floating-point error in a matrix product depends on the batch.
        return [
            np.where(
                [bool(content) for content in contents], probabilities.round(9), 0.0
            )
        ]

    scored = with_computed_columns(
        docs, to_utf8_bytes(text), score_batch, "score double"
    )
    return scored.withColumn(
        "predicted", (col("score") >= DECISION_THRESHOLD).cast("int")
    )


def drop_low_quality(
    docs: DataFrame, network: ByteNetwork, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` whose ``score_quality`` score is at least ``threshold``, unchanged."""
    return filter_by_operator(
        docs, lambda df: score_quality(df, network), col("score") >= threshold
    )


def save_network(spark: SparkSession, network: ByteNetwork, path: str) -> None:
    write_json(
        spark,
        path,
        {name: weights.tolist() for name, weights in network.arrays().items()},
    )


def load_network(spark: SparkSession, path: str) -> ByteNetwork:
    return ByteNetwork(
        **{
            name: np.array(weights, np.float32)
            for name, weights in read_json(spark, path).items()
        }
    )


def _sample_evenly(chunks: np.ndarray, count: int) -> np.ndarray:
    return (
        chunks
        if len(chunks) <= count
        else chunks[np.linspace(0, len(chunks) - 1, count).astype(int)]
    )
