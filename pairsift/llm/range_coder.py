"""An adaptive range coder for one block of token ids, driven by a mixture of order-0, -1 and -2 predictions.

The probability of the next id is a weighted sum of three predictions:

- order 0: the frequency of each id in the block so far;
- order 1: the id predicted from the previous id;
- order 2: the id predicted from the previous two ids.

The weights are conditioned on the confidence of the order-1 and order-2 predictions, and are learned online. The
decoder replays every update, so blocks store no model and can be decoded independently.

Range coding is sequential, which is slow in NumPy. To vectorize it, the block is split into lanes of consecutive
ids. Each lane has its own coder state; all lanes advance in lockstep, one id per step, and share one model.
"""

from __future__ import annotations

import numpy as np

LANE_LENGTH = 768
TRANSPOSE_BATCH_ROWS = 32
FREQUENCY_BITS = 20
WEIGHT_BITS = 8
TOTAL_BITS = FREQUENCY_BITS + WEIGHT_BITS
MAX_VOCABULARY = 1 << (FREQUENCY_BITS - 1)

WORD_BITS = 32
WORD_MASK = (1 << WORD_BITS) - 1
FULL_RANGE = (1 << 2 * WORD_BITS) - 1

PAIR_SLOT_BITS = 18
PAIR_MULTIPLIERS = np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B)
CONFIDENCE_BITS = 4
MAX_CONFIDENCE = (1 << CONFIDENCE_BITS) - 1
CONFIDENCE_PER_HIT = 4
N_CONTEXTS = 2 << 2 * CONFIDENCE_BITS

# Steps after which the frequencies and weights are recomputed from the accumulated counts.
REFRESH_STEPS = frozenset({1, 4, 16, 64, 192, 448})


class MixtureModel:
    """Context-mixing model. Each step calls ``predict``, ``interval`` or ``locate`` for all lanes, then ``update``.

    Ids partition the range ``[0, 2 ** TOTAL_BITS)`` in ascending order. An id's interval width is its order-0
    frequency times the order-0 weight, plus the full probability mass of any order that predicted it.
    """

    def __init__(self, vocabulary_size: int, n_lanes: int) -> None:
        self.size = vocabulary_size
        # Each entry packs a predicted id and its confidence: order-1 contexts first, then hashed order-2 contexts.
        self.contexts = np.zeros(vocabulary_size + (1 << PAIR_SLOT_BITS), np.int32)
        self.slots = np.array([[0], [vocabulary_size]], np.intp).repeat(n_lanes, axis=1)
        self.previous = np.zeros(n_lanes, np.uint32)
        self.id_counts = np.zeros(vocabulary_size, np.int64)
        self.outcome_counts = np.zeros(4 * N_CONTEXTS, np.int64)
        self.uncounted: list[tuple[np.ndarray, np.ndarray]] = []
        self.steps = 0
        self._refresh()

    def predict(self) -> None:
        entries = self.contexts.take(self.slots)
        self.guesses, self.trust = entries >> CONFIDENCE_BITS, entries & MAX_CONFIDENCE
        self.situation = (self.trust[0] << CONFIDENCE_BITS | self.trust[1]) << 1 | (
            self.guesses[0] == self.guesses[1]
        )
        weights = self.guess_weights.take(self.situation, axis=1)
        self.base_weight = (1 << WEIGHT_BITS) - weights[0] - weights[1]
        self.masses = weights << FREQUENCY_BITS

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of each id's coding interval."""
        mass_below = self.masses * (self.guesses < ids)
        own_mass = self.masses * (self.guesses == ids)
        starts, frequencies = self.intervals.take(ids, axis=0).T
        start = self.base_weight * starts + mass_below[0] + mass_below[1]
        width = self.base_weight * frequencies + own_mass[0] + own_mass[1]
        return start.astype(np.uint64), width.astype(np.uint64)

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain ``points``, subtracting predicted masses for an order-0 lookup."""
        if self.id_at is None:
            self.id_at = np.repeat(
                np.arange(self.size, dtype=np.min_scalar_type(self.size)),
                self.frequencies,
            )
        mass_starts = self.base_weight * self.starts.take(self.guesses)
        order2_is_lower = self.guesses[1] < self.guesses[0]
        mass_starts[0] += self.masses[1] * order2_is_lower
        mass_starts[1] += self.masses[0] * ~order2_is_lower
        mass_below = np.minimum(
            np.maximum(points, mass_starts) - mass_starts, self.masses
        )
        indices = ((points - mass_below[0] - mass_below[1]) / self.base_weight).astype(
            np.intp
        )
        return self.id_at.take(indices, mode="clip").astype(np.int32)

    def update(self, ids: np.ndarray) -> None:
        """Raise confidence on a hit and lower it on a miss. A miss at zero confidence replaces the predicted id."""
        hit = self.guesses == ids
        confidence = self.trust + hit * np.int32(CONFIDENCE_PER_HIT + 1) - 1
        predictions = self.guesses + (confidence < 0) * (ids - self.guesses)
        self.contexts[self.slots] = predictions << CONFIDENCE_BITS | confidence.clip(
            np.int32(0), np.int32(MAX_CONFIDENCE)
        )

        current = ids.view(np.uint32)
        pair_hash = (self.previous * PAIR_MULTIPLIERS[0] + current) * PAIR_MULTIPLIERS[
            1
        ]
        self.slots[0], self.slots[1] = (
            ids,
            (pair_hash >> (32 - PAIR_SLOT_BITS)) + self.size,
        )
        self.previous = current

        self.uncounted.append((ids, (self.situation << 1 | hit[1]) << 1 | hit[0]))
        self.steps += 1
        if self.steps in REFRESH_STEPS:
            self._refresh()

    def _refresh(self) -> None:
        for counts, observations in zip(
            (self.id_counts, self.outcome_counts), zip(*self.uncounted)
        ):
            counts += np.bincount(np.concatenate(observations), minlength=len(counts))
        self.uncounted = []

        # Good-Turing-style smoothing: the number of ids seen once sets the total weight for unseen ids.
        smoothed = (
            self.id_counts * self.size + np.count_nonzero(self.id_counts == 1) + 1
        )
        smoothed >>= max(0, int(smoothed.sum()).bit_length() - 40)
        self.frequencies = (
            1 + smoothed * ((1 << FREQUENCY_BITS) - self.size) // smoothed.sum()
        ).astype(np.int32)
        self.starts = np.cumsum(self.frequencies, dtype=np.int32) - self.frequencies
        self.intervals = np.column_stack([self.starts, self.frequencies])
        self.id_at = None

        neither_hit, order1_only, order2_only, both_hit = self.outcome_counts.reshape(
            -1, 4
        ).T
        hit_scores = np.array(
            [2 * order1_only + both_hit, 2 * order2_only + both_hit]
        ) * ((1 << WEIGHT_BITS) - 1)
        self.guess_weights = (
            hit_scores // (2 * (neither_hit + order1_only + order2_only + both_hit + 1))
        ).astype(np.int32)


def _block_shape(n_ids: int) -> tuple[int, int]:
    """Return ``(n_lanes, n_steps)`` for a block of ``n_ids`` token ids."""
    n_lanes = max(1, -(-n_ids // LANE_LENGTH))
    return n_lanes, -(-n_ids // n_lanes)


def _blocked_transpose(ids: np.ndarray) -> np.ndarray:
    """Return a transposed copy, built in small batches of rows for CPU cache locality."""
    transposed = np.empty(ids.shape[::-1], ids.dtype)
    for start in range(0, len(ids), TRANSPOSE_BATCH_ROWS):
        transposed[:, start : start + TRANSPOSE_BATCH_ROWS] = ids[
            start : start + TRANSPOSE_BATCH_ROWS
        ].T
    return transposed


def encode(ids: np.ndarray, vocabulary_size: int) -> bytes:
    """Encode a block of token ids as a header of per-lane word counts followed by the lanes' 32-bit words."""
    if not 0 < vocabulary_size <= MAX_VOCABULARY:
        raise ValueError(f"The coder takes vocabularies of 1 to {MAX_VOCABULARY} ids")
    if len(ids) and not 0 <= ids.min() <= ids.max() < vocabulary_size:
        raise ValueError(f"Token ids must lie between 0 and {vocabulary_size - 1}")
    n_lanes, n_steps = _block_shape(len(ids))
    padded = np.zeros(n_lanes * n_steps, np.int32)
    padded[: len(ids)] = ids

    model = MixtureModel(vocabulary_size, n_lanes)
    low = np.zeros(n_lanes, np.uint64)
    span = np.full(n_lanes, FULL_RANGE, np.uint64)
    lane_capacity = n_steps + 2
    words = np.zeros(n_lanes * lane_capacity, np.uint32)
    lane_offsets = np.arange(n_lanes) * lane_capacity
    cursor = lane_offsets.copy()
    for step_ids in _blocked_transpose(padded.reshape(n_lanes, n_steps)):
        model.predict()
        start, width = model.interval(step_ids)
        model.update(step_ids)
        scale = span >> TOTAL_BITS
        increment, span = scale * start, scale * width
        low += increment
        carry_pos = cursor[(low < increment).nonzero()[0]] - 1
        while len(carry_pos):
            words[carry_pos] += 1
            carry_pos = carry_pos[words[carry_pos] == 0] - 1
        renorm_lanes = (span <= WORD_MASK).nonzero()[0]
        pos = cursor[renorm_lanes]
        old_low = low[renorm_lanes]
        words[pos], cursor[renorm_lanes], low[renorm_lanes] = (
            old_low >> WORD_BITS,
            pos + 1,
            old_low << WORD_BITS,
        )
        span[renorm_lanes] <<= WORD_BITS

    words[cursor], words[cursor + 1] = low >> WORD_BITS, low & WORD_MASK
    n_words = cursor + 2 - lane_offsets
    payload = words.reshape(n_lanes, lane_capacity)[
        np.arange(lane_capacity) < n_words[:, None]
    ]
    return n_words.astype("<u2").tobytes() + payload.astype("<u4").tobytes()


def decode(encoded: bytes, n_ids: int, vocabulary_size: int) -> np.ndarray:
    """Decode a block produced by ``encode`` back into token ids."""
    n_lanes, n_steps = _block_shape(n_ids)
    n_words = np.frombuffer(encoded, "<u2", n_lanes).astype(np.intp)
    words = np.frombuffer(encoded, "<u4", offset=2 * n_lanes).astype(np.uint64)
    lane_offsets = np.cumsum(n_words) - n_words

    model = MixtureModel(vocabulary_size, n_lanes)
    code_value = words[lane_offsets] << WORD_BITS | words[lane_offsets + 1]
    span = np.full(n_lanes, FULL_RANGE, np.uint64)
    cursor = lane_offsets + 2
    ids = np.empty((n_steps, n_lanes), np.int32)
    for step_ids in ids:
        model.predict()
        scale = span >> TOTAL_BITS
        step_ids[:] = model.locate((code_value // scale).astype(np.int32))
        start, width = model.interval(step_ids)
        model.update(step_ids)
        code_value -= scale * start
        span = scale * width
        renorm_lanes = (span <= WORD_MASK).nonzero()[0]
        pos = cursor[renorm_lanes]
        code_value[renorm_lanes], cursor[renorm_lanes] = (
            code_value[renorm_lanes] << WORD_BITS | words[pos],
            pos + 1,
        )
        span[renorm_lanes] <<= WORD_BITS
    return _blocked_transpose(ids).ravel()[:n_ids]
