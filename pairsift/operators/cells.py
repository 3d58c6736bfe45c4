"""Parse all fields of wide delimited lines, one Arrow batch at a time.

The millions of fields in a batch hold only a few thousand distinct strings. Each batch is therefore
dictionary-encoded, and each string is trimmed, validated and cast once. Column expressions would do this
field by field, at several times the cost. The parsing rules match ``pairsift.functions.fields``.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pairsift.batches import bound_batches, release_memory_after_batches
from pairsift.functions.fields import DECIMAL_PATTERN, SEPARATOR, MISSING_VALUE_MARKERS

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NO_LABEL = 2
# Spark sizes batches by row count, but parsing takes tens of bytes per field, so it runs on bounded slices.
SLICE_FIELDS = 1 << 20
SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class ParsedBatch:
    """Dictionary-encoded lines. Field ``slot`` of the valid ``rows[i]`` is ``texts[codes[i, slot]]``, null if missing."""

    rows: pa.RecordBatch
    codes: np.ndarray
    texts: pa.Array
    rejected: pa.RecordBatch

    @classmethod
    def of(cls, batch: pa.RecordBatch, n_fields: int) -> ParsedBatch:
        is_valid = pc.equal(
            pc.count_substring(batch["line"], SEPARATOR), n_fields - 1
        ).fill_null(False)
        rows = batch.filter(is_valid)
        rejected = batch.filter(pc.invert(is_valid))
        fields = pc.split_pattern(rows["line"], SEPARATOR).flatten().dictionary_encode()
        trimmed = pc.ascii_trim(fields.dictionary, " ")
        texts = pc.if_else(
            pc.is_in(trimmed, pa.array(MISSING_VALUE_MARKERS)), None, trimmed
        )
        return cls(
            rows,
            fields.indices.to_numpy().reshape(rows.num_rows, n_fields),
            texts,
            rejected,
        )

    def numbers(self) -> np.ndarray:
        """Parse ``texts`` as doubles, returning NaN for anything other than a finite decimal."""
        decimals = pc.if_else(
            pc.match_substring_regex(self.texts, rf"\A{DECIMAL_PATTERN}\z"),
            self.texts,
            None,
        )
        numbers = decimals.cast(pa.float64()).to_numpy(zero_copy_only=False)
        return np.where(np.isfinite(numbers), numbers, np.nan)

    def places(self, slot: int, choices: Sequence[str]) -> np.ndarray:
        """Return the zero-based index in ``choices`` of each line's field ``slot``, or NaN if there is no match."""
        choice_indices = pc.index_in(
            self.texts, pa.array(choices, self.texts.type)
        ).cast(pa.float64())
        return choice_indices.to_numpy(zero_copy_only=False)[self.codes[:, slot]]

    def labels(self, slot: int) -> np.ndarray:
        """Return each line's label: 0 or 1 if field ``slot`` is exactly that digit, otherwise ``NO_LABEL``."""
        return np.nan_to_num(self.places(slot, ["0", "1"]), nan=NO_LABEL).astype(
            np.int32
        )


def _split_batch(batch: pa.RecordBatch, n_fields: int) -> Iterator[pa.RecordBatch]:
    """Yield slices bounded by ``SLICE_FIELDS`` and ``SLICE_BYTES``. An oversized line gets its own slice."""
    offsets = np.append(
        0,
        np.cumsum(
            pc.binary_length(batch["line"]).fill_null(0).to_numpy(), dtype=np.int64
        ),
    )
    start = 0
    while start < batch.num_rows:
        stop_by_bytes = (
            int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1
        )
        stop = max(
            start + 1, min(stop_by_bytes, start + SLICE_FIELDS // max(1, n_fields))
        )
        yield batch[start:stop]
        start = stop


def map_cells(
    lines_df: DataFrame,
    n_fields: int,
    transform: Callable[[ParsedBatch], Sequence[pa.Array]],
    schema: str | StructType,
    on_rejected: Callable[[pa.RecordBatch], Sequence[pa.Array]] | None = None,
) -> DataFrame:
    """Parse the lines that have ``n_fields`` fields and apply ``transform`` to each batch, without a shuffle.

    Other lines are dropped unless ``on_rejected`` is given to map them to the same schema.
    """
    bound_batches(lines_df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk
            for batch in release_memory_after_batches(batches)
            for chunk in _split_batch(batch, n_fields)
        ):
            parsed = ParsedBatch.of(chunk, n_fields)
            yield pa.RecordBatch.from_arrays(transform(parsed), schema=arrow_schema)
            if on_rejected:
                yield pa.RecordBatch.from_arrays(
                    on_rejected(parsed.rejected), schema=arrow_schema
                )

    return lines_df.mapInArrow(process_batches, spark_schema)
