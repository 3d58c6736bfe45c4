"""Find the n-th row of a large table without a global sort.

``orderBy().limit(n)`` moves n rows to a single task. Once the n-th sort key is known, a filter selects the same rows.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import (
    col,
    conv,
    expr,
    lit,
    row_number,
    shiftleft,
    shiftright,
    struct,
    substring,
)
from pyspark.sql.types import DataType

from pairsift.functions.draws import key_digest, random_bits

# Each pass builds a histogram of at most 2**12 + 1 buckets, until the target bucket is small enough to sort.
BUCKET_BITS = 12
MAX_SORTED_ROWS = 1 << 16


@dataclass(frozen=True, eq=False)
class RowOrder:
    """A total ordering of rows by the unique, non-null sort key ``place``.

    ``coarse`` is a bigint bucketing key that is non-decreasing in sort order and has few duplicates. A histogram
    of its leading bits narrows the search for any given rank.
    """

    place: Column
    coarse: Column

    @classmethod
    def by_id(cls, key: str) -> RowOrder:
        """Order by the unique integer column ``key``, ascending."""
        id_col = col(key).cast("bigint")
        return cls(id_col, id_col)

    @classmethod
    def by_digest(cls, key: str) -> RowOrder:
        """Order by the MD5 digest of the unique ``key``, ascending."""
        digest = key_digest(key)
        first_60_bits = conv(substring(digest, 1, 15), 16, 10).cast("bigint")
        return cls(struct(digest, key), shiftleft(first_60_bits, 3))

    @classmethod
    def shuffled(cls, key: Sequence[str], seed: int) -> RowOrder:
        """Return a pseudorandom order determined by ``seed``. The ``key`` columns must uniquely identify each row."""
        bits = random_bits(key, "sample", seed)
        return cls(struct(bits, *key), bits)


@dataclass(frozen=True, order=True)
class Bucket:
    """A histogram bucket of ``n_rows`` rows with coarse keys between ``low`` and ``high``, inclusive."""

    low: int
    high: int
    n_rows: int

    @property
    def span_bits(self) -> int:
        return (self.high - self.low).bit_length()

    def holds(self, coarse_key: Column) -> Column:
        """Return a predicate that checks whether ``coarse_key`` falls in this bucket.

        The range check allows predicate pushdown. The prefix check before it avoids hashing most rows a second time.
        """
        varying_bits = min((self.low ^ self.high).bit_length(), 63)
        prefix_matches = (
            shiftright(coarse_key, varying_bits) == self.low >> varying_bits
        )
        return prefix_matches & coarse_key.between(self.low, self.high)


def count_by_bucket(
    df: DataFrame, order: RowOrder, group_cols: Sequence[str] = (), span_bits: int = 64
) -> DataFrame:
    """Return ``low``, ``high`` and ``n_rows`` per group and bucket, for coarse keys less than ``2**span_bits`` apart."""
    coarse_keys = df.select(*group_cols, order.coarse.alias("coarse"))
    buckets = coarse_keys.groupBy(
        *group_cols,
        expr(f"shiftright(coarse, {max(span_bits - BUCKET_BITS, 0)}) AS bucket"),
    )
    return buckets.agg(
        *map(expr, ["min(coarse) low", "max(coarse) high", "count(*) n_rows"])
    ).drop("bucket")


def find_nth_sort_key(
    df: DataFrame, order: RowOrder, n: int, buckets: Iterable[Bucket]
) -> Column:
    """Return the sort key of the n-th row (1-based) as a literal, given the ``count_by_bucket`` results for ``df``.

    The bucket containing the row is subdivided until it is small enough to sort. Only counts are shuffled, and a
    trillion rows take two or three counting passes.
    """
    while True:
        bucket, n = _find_nth_row_bucket(n, buckets)
        candidates = df.filter(bucket.holds(order.coarse))
        if bucket.n_rows <= MAX_SORTED_ROWS:
            sort_keys = candidates.select(order.place.alias("place"))
            return _literal(
                sort_keys.orderBy("place").offset(n - 1).first().place,
                sort_keys.schema["place"].dataType,
            )
        sub_buckets = count_by_bucket(candidates, order, span_bits=bucket.span_bits)
        buckets = [Bucket(*row) for row in sub_buckets.collect()]


def find_nth_sort_key_by_group(
    df: DataFrame,
    order: RowOrder,
    group_col: str,
    targets: Mapping[Any, tuple[int, Iterable[Bucket]]],
) -> dict[Any, Column]:
    """Like ``find_nth_sort_key``, but for a small number of groups, processed together in each pass.

    ``targets`` maps each ``group_col`` value to its ``(n, buckets)``.
    """

    def build_group_filter(conditions: Mapping[Any, Column]) -> Column:
        return reduce(
            operator.or_,
            (
                (col(group_col) == value) & condition
                for value, condition in conditions.items()
            ),
        )

    while targets:
        matches = {
            value: _find_nth_row_bucket(n, buckets)
            for value, (n, buckets) in targets.items()
        }
        candidates = df.filter(
            build_group_filter(
                {
                    value: bucket.holds(order.coarse)
                    for value, (bucket, _) in matches.items()
                }
            )
        )
        if all(bucket.n_rows <= MAX_SORTED_ROWS for bucket, _ in matches.values()):
            sort_keys = candidates.select(group_col, order.place.alias("place"))
            ranked = sort_keys.withColumn(
                "n", row_number().over(Window.partitionBy(group_col).orderBy("place"))
            )
            rows = ranked.filter(
                build_group_filter(
                    {value: col("n") == n for value, (_, n) in matches.items()}
                )
            ).collect()
            return {
                row[group_col]: _literal(row.place, sort_keys.schema["place"].dataType)
                for row in rows
            }
        sub_buckets = count_by_bucket(
            candidates,
            order,
            [group_col],
            max(bucket.span_bits for bucket, _ in matches.values()),
        )
        targets = {value: (n, []) for value, (_, n) in matches.items()}
        for value, *bucket in sub_buckets.collect():
            targets[value][1].append(Bucket(*bucket))
    return {}


def _find_nth_row_bucket(n: int, buckets: Iterable[Bucket]) -> tuple[Bucket, int]:
    """Return the bucket containing the n-th row and the row's 1-based rank within it."""
    for bucket in sorted(buckets):
        if n <= bucket.n_rows:
            if bucket.low == bucket.high and bucket.n_rows > MAX_SORTED_ROWS:
                raise ValueError(
                    f"{bucket.n_rows} rows share one place in the order; the key must be unique"
                )
            return bucket, n
        n -= bucket.n_rows
    raise ValueError("There are fewer rows than the place asked for")


def _literal(sort_key: Any, data_type: DataType) -> Column:
    return (
        struct(*map(lit, sort_key)) if isinstance(sort_key, Row) else lit(sort_key)
    ).cast(data_type)
