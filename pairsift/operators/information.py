"""Feature selection on wide CSV lines using mutual information.

Implements minimum-redundancy, maximum-relevance (mRMR) selection (Peng, Long and Ding, 2005). The lines are parsed
twice: to compute bin edges and to persist the discretised values. Each selection step then scans those values once.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, lit, log, posexplode

from pairsift.functions.fields import as_binary_label, field_at
from pairsift.operators.cells import ParsedBatch, map_cells
from pairsift.operators.profile import compute_bin_edges
from pairsift.runtime import concurrently
from pairsift.sources.header import Attribute, Header
from pairsift.sources.store import write_scratch_table
from pairsift.spec import CLASS_ATTRIBUTE, LABEL

# mRMR scores within this tolerance of the maximum are treated as ties.
TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SelectedAttribute:
    """An attribute, its mutual information with the label, and its mean mutual information with prior selections."""

    attribute: Attribute
    relevance: float
    redundancy: float


def select_mrmr_attributes(
    lines: DataFrame, header: Header, max_attributes: int, bins: int = 10
) -> list[SelectedAttribute]:
    """Greedily select up to ``max_attributes`` attributes by relevance minus redundancy, breaking ties by header order.

    Only accepted lines labelled 0 or 1 are used. Returns an empty list if there are none.
    """
    labelled = lines.where(
        as_binary_label(
            field_at("line", header[CLASS_ATTRIBUTE].pos, len(header))
        ).isNotNull()
    )
    discretised = write_scratch_table(
        discretise_attributes(labelled, header, bins), "levels"
    )
    n_lines = discretised.count()
    attributes = header.features.attributes
    if not n_lines:
        return []

    def compute_joint_entropies(other: Column) -> np.ndarray:
        """Return the joint entropy of ``other`` with each attribute and, as the last element, with the label."""
        exploded_levels = posexplode(
            array_append("levels", col(LABEL).cast("bigint"))
        ).alias("slot", "level")
        joint_counts = (
            discretised.select(other.alias("other"), exploded_levels)
            .groupBy("slot", "level", "other")
            .count()
        )
        sums = dict(
            joint_counts.groupBy("slot")
            .agg(F.sum(col("count") * log("count")))
            .collect()
        )
        return (
            math.log(n_lines)
            - np.array([sums[slot] for slot in range(len(attributes) + 1)]) / n_lines
        )

    entropies, label_joint_entropies = concurrently(
        lines.sparkSession, compute_joint_entropies, [lit(0), col(LABEL)]
    )
    relevance = np.maximum(entropies + entropies[-1] - label_joint_entropies, 0)[:-1]
    redundancy_sum = np.zeros(len(attributes))
    selected = {}
    while len(selected) < min(max_attributes, len(attributes)):
        if selected:
            latest = next(reversed(selected))
            redundancy_sum += np.maximum(
                entropies
                + entropies[latest]
                - compute_joint_entropies(col("levels")[latest]),
                0,
            )[:-1]
        redundancy = redundancy_sum / max(len(selected), 1)
        scores = relevance - redundancy
        scores[list(selected)] = -math.inf
        slot = int(np.argmax(scores >= scores.max() - TIE_TOLERANCE))
        selected[slot] = SelectedAttribute(
            attributes[slot], float(relevance[slot]), float(redundancy[slot])
        )
    return list(selected.values())


def discretise_attributes(lines: DataFrame, header: Header, bins: int) -> DataFrame:
    """Return the label and a ``levels`` array of discretised feature values for each accepted line.

    Numeric values map to one of ``bins`` equal-frequency bins, and nominal values map to a 64-bit hash of their
    text. Missing values get a separate level.
    """
    attributes = header.features.attributes
    class_slot = header[CLASS_ATTRIBUTE].slot
    edges_by_pos: dict[int, list[float]] = {}
    for row in compute_bin_edges(lines, header, bins).collect():
        edges_by_pos.setdefault(row.pos, []).append(row.edge)
    bin_specs = [
        (attr.slot, None if attr.nominal else np.sort(edges_by_pos.get(attr.pos, [])))
        for attr in attributes
    ]

    def discretise_batch(batch: ParsedBatch) -> list[pa.Array]:
        numbers = batch.numbers()
        texts = batch.texts.fill_null("").to_numpy(zero_copy_only=False)
        hashes = pd.util.hash_array(texts, categorize=False).view(np.int64)
        field_codes = np.ascontiguousarray(batch.codes.T)
        levels = np.empty((len(bin_specs), len(batch.codes)), np.int64)
        for index, (slot, bin_edges) in enumerate(bin_specs):
            if bin_edges is None:
                levels[index] = hashes[field_codes[slot]]
            else:
                values = numbers[field_codes[slot]]
                levels[index] = np.where(
                    np.isnan(values), -1, np.searchsorted(bin_edges, values)
                )
        offsets = np.arange(len(batch.codes) + 1) * len(bin_specs)
        return [
            pa.array(batch.labels(class_slot)),
            pa.ListArray.from_arrays(offsets, levels.T.ravel()),
        ]

    return map_cells(
        lines.select("line"),
        len(header),
        discretise_batch,
        f"{LABEL} int, levels array<bigint>",
    )
