"""A small byte-level convolutional network that predicts one probability per document.

Each document is split into overlapping chunks. Every chunk passes through a byte embedding, a 1D convolution, global
max pooling and a hidden layer. A logistic output unit scores the mean of the chunk features, so that neither document
length nor a single outlier passage dominates the prediction.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, fields

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

CHUNK_BYTES = 256
CHUNK_OVERLAP = 16
FILTER_BYTES = 5
EMBEDDING_SIZE = 8
N_FILTERS = 48
N_HIDDEN = 24

PADDING_ID = 256
CHUNKS_PER_BATCH = 16


def split_into_chunks(text: bytes) -> np.ndarray:
    """Split ``text`` into overlapping chunks of byte values, one per row.

    The last chunk is aligned to the end of the text. Only texts shorter than one chunk are padded.
    """
    byte_ids = np.frombuffer(text, np.uint8).astype(np.int16)
    if len(byte_ids) <= CHUNK_BYTES:
        return np.concatenate(
            [byte_ids, np.full(CHUNK_BYTES - len(byte_ids), PADDING_ID, np.int16)]
        )[None]
    last_start = len(byte_ids) - CHUNK_BYTES
    return sliding_window_view(byte_ids, CHUNK_BYTES)[
        [*range(0, last_start, CHUNK_BYTES - CHUNK_OVERLAP), last_start]
    ]


@dataclass
class ByteNetwork:
    """Weights of the byte-level CNN. Also used to hold their gradients."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def initial(cls, rng: np.random.Generator) -> ByteNetwork:
        """Initialize a network with random weights and a zero output layer, so it predicts 0.5 for every text."""

        def init_weights(n_rows: int, n_cols: int, fan_in: int) -> np.ndarray:
            return rng.normal(0, fan_in**-0.5, (n_rows, n_cols)).astype(np.float32)

        window_size = FILTER_BYTES * EMBEDDING_SIZE
        return cls(
            embedding=init_weights(PADDING_ID + 1, EMBEDDING_SIZE, 1),
            filters=init_weights(N_FILTERS, window_size, window_size),
            # Center the pooled activations: the maximum of a few hundred standard normal values is about 2.5.
            filter_bias=np.full(N_FILTERS, -2.5, np.float32),
            hidden=init_weights(N_FILTERS, N_HIDDEN, N_FILTERS),
            hidden_bias=np.zeros(N_HIDDEN, np.float32),
            output=np.zeros(N_HIDDEN, np.float32),
            output_bias=np.zeros(1, np.float32),
        )

    def arrays(self) -> dict[str, np.ndarray]:
        return {field.name: getattr(self, field.name) for field in fields(self)}

    def probabilities(self, documents: Sequence[np.ndarray]) -> np.ndarray:
        """Predict the probability of label 1 for each document, given as an array of chunks."""
        chunks = np.concatenate(documents)
        starts = range(0, len(chunks), CHUNKS_PER_BATCH)
        maxima = [
            self._responses(self._windows(chunks[i : i + CHUNKS_PER_BATCH])).max(axis=2)
            for i in starts
        ]
        return self._judge(np.concatenate(maxima).astype(np.float64), documents)[-1]

    def gradient(
        self, documents: Sequence[np.ndarray], labels: np.ndarray
    ) -> ByteNetwork:
        """Compute the gradient of the mean cross-entropy loss. It flows only through each filter's argmax window."""
        chunks = np.concatenate(documents)
        chunk_counts = np.array([len(document) for document in documents])
        windows = self._windows(chunks)
        activations = self._responses(windows)
        max_indices = activations.argmax(axis=2)
        maxima = np.take_along_axis(activations, max_indices[:, :, None], axis=2)[
            :, :, 0
        ]
        pooled, features, doc_features, probabilities = self._judge(maxima, documents)

        grad_logits = (probabilities - labels) / len(labels)
        grad_hidden = (
            np.repeat(grad_logits / chunk_counts, chunk_counts)[:, None]
            * self.output
            * (1 - features**2)
        )
        grad_pooled = (grad_hidden @ self.hidden.T).astype(self.filters.dtype)
        chunk_indices = np.arange(len(chunks))[:, None]
        argmax_bytes = sliding_window_view(chunks, FILTER_BYTES, axis=1)[
            chunk_indices, max_indices
        ].astype(np.intp)
        taps = np.arange(N_FILTERS * FILTER_BYTES).reshape(N_FILTERS, FILTER_BYTES)
        grad_by_byte_and_tap = np.bincount(
            (argmax_bytes * taps.size + taps).ravel(),
            grad_pooled.repeat(FILTER_BYTES),
            len(self.embedding) * taps.size,
        )
        return ByteNetwork(
            embedding=grad_by_byte_and_tap.reshape(-1, taps.size)
            @ self.filters.reshape(taps.size, EMBEDDING_SIZE),
            filters=np.einsum(
                "cf,cfw->fw", grad_pooled, windows[chunk_indices, max_indices]
            ),
            filter_bias=grad_pooled.sum(axis=0),
            hidden=pooled.T @ grad_hidden,
            hidden_bias=grad_hidden.sum(axis=0),
            output=grad_logits @ doc_features,
            output_bias=grad_logits.sum(keepdims=True),
        )

    def _windows(self, chunks: np.ndarray) -> np.ndarray:
        """Return flattened sliding windows of byte embeddings, indexed by (chunk, position)."""
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        windows = sliding_window_view(embedded, FILTER_BYTES * EMBEDDING_SIZE, axis=1)[
            :, ::EMBEDDING_SIZE
        ]
        return np.ascontiguousarray(windows)

    def _responses(self, windows: np.ndarray) -> np.ndarray:
        """Apply the convolution filters and return activations indexed by (chunk, filter, position)."""
        return self.filters @ windows.transpose(0, 2, 1)

    def _judge(
        self, maxima: np.ndarray, documents: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, ...]:
        """Run the forward pass after max pooling and return each layer's output, ending with the probabilities."""
        chunk_counts = np.array([len(document) for document in documents])
        pooled = maxima + self.filter_bias
        features = np.tanh(pooled @ self.hidden + self.hidden_bias)
        doc_features = (
            np.add.reduceat(features, np.cumsum(chunk_counts) - chunk_counts)
            / chunk_counts[:, None]
        )
        return (
            pooled,
            features,
            doc_features,
            (1 + np.tanh((doc_features @ self.output + self.output_bias) / 2)) / 2,
        )


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training with Adam and linear learning rate decay.

    Each step samples a class-balanced batch of documents and a random subset of each document's chunks.
    """

    steps: int = 500
    docs_per_label: int = 16
    chunks_per_doc: int = 3
    learning_rate: float = 0.02
    weight_decay: float = 0.05
    seed: int = 0

    def fit(
        self, negatives: Sequence[np.ndarray], positives: Sequence[np.ndarray]
    ) -> ByteNetwork:
        """Train a network assuming equal class priors. If either class is empty, it predicts 0.5 for every text."""
        rng = np.random.default_rng(self.seed)
        network = ByteNetwork.initial(rng)
        if not negatives or not positives:
            return network
        labels = np.repeat([0, 1], self.docs_per_label)
        moments = {
            name: np.zeros((2, *weights.shape))
            for name, weights in network.arrays().items()
        }
        for step in range(1, self.steps + 1):
            gradients = network.gradient(
                self._draw(negatives, rng) + self._draw(positives, rng), labels
            ).arrays()
            lr = self.learning_rate * (1 - (step - 1) / self.steps)
            for name, weights in network.arrays().items():
                first_moment, second_moment = moments[name]
                first_moment += 0.1 * (gradients[name] - first_moment)
                second_moment += 0.01 * (gradients[name] ** 2 - second_moment)
                update = (
                    first_moment
                    / (1 - 0.9**step)
                    / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
                )
                weights -= lr * (
                    update + self.weight_decay * weights * (weights.ndim > 1)
                )
        return network

    def _draw(
        self, documents: Sequence[np.ndarray], rng: np.random.Generator
    ) -> list[np.ndarray]:
        sampled_docs = (
            documents[i] for i in rng.integers(len(documents), size=self.docs_per_label)
        )
        return [
            chunks[rng.permutation(len(chunks))[: self.chunks_per_doc]]
            for chunks in sampled_docs
        ]
