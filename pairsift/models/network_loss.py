"""Multilayer perceptron loss and gradient over weighted rows, aggregated block by block in Spark."""

from __future__ import annotations

import itertools
import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.sql import DataFrame

from pairsift.batches import bound_batches
from pairsift.operators.copies import COPIES
from pairsift.operators.features import FEATURES
from pairsift.spec import LABEL

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sized so that a block's activations fit in the CPU cache.
BLOCK_ROWS = 2500


def pack_blocks(df: DataFrame) -> RDD[bytes]:
    """Serialise rows into float64 matrices. Each matrix column holds one row's features, label and ``COPIES``."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[i : i + BLOCK_ROWS]
            for batch in batches
            for i in range(0, len(batch), BLOCK_ROWS)
        ):
            features = (
                chunk[FEATURES]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(chunk), -1)
            )
            if not np.isfinite(features).all():
                raise ValueError("Features must not be null, NaN or infinite")
            block = np.vstack(
                [features.T, chunk[LABEL].to_numpy(), chunk[COPIES].to_numpy()],
                dtype=np.float64,
            )
            yield pa.record_batch({"block": [block.tobytes()]})

    bound_batches(df.sparkSession)
    return (
        df.select(FEATURES, LABEL, COPIES)
        .mapInArrow(pack_batches, "block binary")
        .rdd.map(lambda row: bytes(row.block))
    )


def mean_loss(
    blocks: RDD[bytes], layers: Sequence[int], weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the mean cross-entropy and its gradient. Partitions are summed in order for reproducibility."""

    def sum_partition(partition: Iterable[bytes]) -> Iterator[np.ndarray]:
        yield sum(
            _block_loss_and_gradient(
                np.frombuffer(block).reshape(layers[0] + 2, -1), layers, weights
            )
            for block in partition
        )

    sums = sum(blocks.mapPartitions(sum_partition).collect())
    return sums[1] / sums[0], sums[2:] / sums[0]


def _unpack_weights(layers: Sequence[int], weights: np.ndarray) -> Iterator[np.ndarray]:
    """Yield one matrix per layer in MLlib's order: a row of weights per input, followed by a row of biases."""
    for n_in, n_out in itertools.pairwise(layers):
        size = (n_in + 1) * n_out
        yield weights[:size].reshape(n_in + 1, n_out)
        weights = weights[size:]


def _block_loss_and_gradient(
    block: np.ndarray, layers: Sequence[int], weights: np.ndarray
) -> np.ndarray:
    """Return the block's example count, total loss and gradient, concatenated into one array."""
    *hidden_layers, output_layer = _unpack_weights(layers, weights)
    activations = [block[:-2]]
    signs = 1 - 2 * block[-2]
    counts = block[-1]
    with np.errstate(over="ignore"):
        for layer in hidden_layers:
            activations.append(
                1 / (1 + np.exp(-layer[:-1].T @ activations[-1] - layer[-1][:, None]))
            )
    # A softmax over two outputs depends only on their difference.
    weight_diff = output_layer[:, 1] - output_layer[:, 0]
    neg_margins = signs * (weight_diff[:-1] @ activations[-1] + weight_diff[-1])
    losses = np.maximum(neg_margins, 0) + np.log1p(np.exp(-np.abs(neg_margins)))
    deltas = np.outer([-1.0, 1.0], signs * counts * np.exp(neg_margins - losses))
    gradients = []
    for layer in (output_layer, *reversed(hidden_layers)):
        inputs = activations.pop()
        gradients[:0] = (inputs @ deltas.T).ravel(), deltas.sum(axis=1)
        if activations:
            deltas = layer[:-1] @ deltas * inputs * (1 - inputs)
    return np.concatenate([[counts.sum(), counts @ losses], *gradients])
