import zlib

import numpy as np
import pytest

from pairsift.llm import queries
from pairsift.llm.byte_network import (
    FILTER_BYTES,
    ByteNetwork,
    TrainingConfig,
    split_into_chunks,
)
from pairsift.llm.quality_classifier import (
    fit_quality_network,
    load_network,
    save_network,
    score_quality,
)
from tests.llm.support import (
    by_id,
    make_documents_df,
    frame,
    junk,
    prose,
    stored_rows,
    write_tables,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def network(spark):
    texts = [(prose if doc_id % 2 else junk)(doc_id, 80) for doc_id in range(120)]
    docs = frame(
        spark,
        [
            *enumerate(texts),
            (0, texts[0]),
            (None, "no id"),
            (200, None),
            (201, "unsure"),
        ],
    )
    labels = [
        *((doc_id, doc_id % 2) for doc_id in range(120)),
        (1, 1),
        (None, 0),
        (200, 1),
        (201, None),
        (999, 0),
    ]
    return fit_quality_network(
        docs,
        frame(spark, labels, LABELS_SCHEMA),
        docs_per_label=40,
        training=TrainingConfig(steps=120),
    )


@pytest.mark.parametrize("length", [5, 255, 256, 257, 496, 497, 2000])
def test_chunks_cover_every_byte_window(length):
    text = np.random.default_rng(length).bytes(length)
    chunks = [chunk.astype(np.uint8).tobytes() for chunk in split_into_chunks(text)]
    assert all(
        any(text[offset : offset + FILTER_BYTES] in chunk for chunk in chunks)
        for offset in range(length)
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    shapes = {
        name: weights.shape
        for name, weights in ByteNetwork.initial(rng).arrays().items()
    }
    weights = {name: rng.normal(0, 0.2, shape) for name, shape in shapes.items()}
    docs = [split_into_chunks(rng.bytes(length)) for length in (40, 300, 700)]
    labels = np.array([0, 1, 1])

    def loss(name: str, delta: np.ndarray) -> float:
        probabilities = ByteNetwork(
            **weights | {name: weights[name] + delta}
        ).probabilities(docs)
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for name, gradient in (
        ByteNetwork(**weights).gradient(docs, labels).arrays().items()
    ):
        step = rng.normal(0, 1e-7, shapes[name])
        assert (loss(name, step) - loss(name, -step)) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_classifies_held_out_documents_accurately_without_label_leakage(
    spark, medium_tables, tmp_path
):
    def is_held_out(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % 3 == 1

    predictions = {
        row.doc_id: row
        for row in queries.quality_scores(spark, medium_tables).collect()
    }
    labels = {
        row["doc_id"]: row["quality"] for row in stored_rows(medium_tables, "labels")
    }
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.5)
        for row in predictions.values()
    )
    for target in (0, 1):
        held_out_rows = [
            predictions[doc_id]
            for doc_id, label in labels.items()
            if label == target and is_held_out(doc_id)
        ]
        assert np.mean([row.predicted == target for row in held_out_rows]) >= 0.9

    docs = [
        (row["doc_id"], row["text"])
        for row in reversed(stored_rows(medium_tables, "documents"))
    ]
    flipped_labels = [
        (doc_id, label ^ is_held_out(doc_id)) for doc_id, label in labels.items()
    ]
    rescored_df = queries.quality_scores(
        spark, write_tables(tmp_path, documents=docs, labels=flipped_labels)
    )
    assert by_id(rescored_df, "score") == pytest.approx(
        [predictions[doc_id].score for doc_id in sorted(predictions)], abs=1e-6
    )


def test_prediction_uses_full_text_not_just_prefix(spark, network):
    texts = [
        f"{prose(500, 300)} {junk(501, 30_000)}",
        f"{junk(502, 300)} {prose(503, 30_000)}",
    ]
    assert by_id(
        score_quality(make_documents_df(spark, texts), network), "predicted"
    ) == [0, 1]


def test_reloaded_network_gives_same_scores_on_edge_case_texts(
    spark, network, odd_texts, tmp_path
):
    save_network(spark, network, f"{tmp_path}/network.json")
    docs = make_documents_df(spark, odd_texts)
    scores = by_id(score_quality(docs, network), "score")
    assert scores[:2] == [0, 0] and all(0 <= score <= 1 for score in scores)
    assert (
        by_id(
            score_quality(docs, load_network(spark, f"{tmp_path}/network.json")),
            "score",
        )
        == scores
    )


@pytest.mark.parametrize(("labels", "share"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, share):
    docs = make_documents_df(spark, ["some text", "other text"])
    network = fit_quality_network(docs, frame(spark, labels, LABELS_SCHEMA))
    assert by_id(score_quality(docs, network), "score") == pytest.approx([share, share])


def test_empty_corpus_returns_no_scores(spark, empty_corpus):
    assert queries.quality_scores(spark, empty_corpus).collect() == []
