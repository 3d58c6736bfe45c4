"""Measure binary class imbalance and correct it by undersampling.

Each sample is a row-level predicate. Building it takes a few counting passes over the key and the
label; applying it is a filter, so the rows themselves are never shuffled or sorted.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, try_divide

from pairsift.functions.draws import DEFAULT_SEED, random_fraction
from pairsift.functions.metrics import count_where
from pairsift.operators.selection import (
    Bucket,
    RowOrder,
    count_by_bucket,
    find_nth_sort_key,
    find_nth_sort_key_by_group,
)
from pairsift.spec import LABEL

IS_LABELLED = f"{LABEL} IN (0, 1)"


@dataclass(frozen=True)
class ClassCounts:
    """Row counts for label 0 and label 1."""

    negatives: int = 0
    positives: int = 0

    @classmethod
    def of(cls, df: DataFrame) -> ClassCounts:
        return cls(*df.agg(*count_classes()).first())

    @property
    def total(self) -> int:
        return self.negatives + self.positives

    @property
    def minority_size(self) -> int:
        return min(self.negatives, self.positives)

    @property
    def minority_label(self) -> int:
        return 0 if self.positives > self.negatives else 1


@dataclass(frozen=True, eq=False)
class BalancedSample:
    """The class ``counts`` before undersampling and the ``kept`` predicate that selects the sampled rows."""

    counts: ClassCounts
    kept: Column

    def natural_probability(self, probability: Column) -> Column:
        """Calibrate ``probability`` from a model fitted on the sample to the class priors before sampling."""
        positive = probability * self.counts.positives
        negative = (1 - probability) * self.counts.negatives
        return try_divide(positive, positive + negative)


def count_classes(
    condition: str = "true", prefix: str = "", copies: str | None = None
) -> list[Column]:
    """Build the ``<prefix>negatives`` and ``<prefix>positives`` aggregates over rows matching ``condition``."""
    return [
        count_where(f"{LABEL} = 0 AND ({condition})", f"{prefix}negatives", copies),
        count_where(f"{LABEL} = 1 AND ({condition})", f"{prefix}positives", copies),
    ]


def compute_label_distribution(df: DataFrame) -> DataFrame:
    """Return ``n_rows`` and ``row_share`` for each distinct label, including invalid and null labels."""
    counts_df = df.groupBy(LABEL).agg(count("*").alias("n_rows"))
    return counts_df.withColumn(
        "row_share", col("n_rows") / counts_df.agg(F.sum("n_rows")).scalar()
    )


def with_balance_stats(counts_df: DataFrame) -> DataFrame:
    """Add the imbalance ratio, the minority label and size, and the number of rows undersampling would drop."""
    return counts_df.selectExpr(
        "*",
        "try_divide(negatives, positives) AS imbalance",
        "if(positives > negatives, 0, 1) AS minority_label",
        "least(negatives, positives) AS minority_size",
        "abs(negatives - positives) AS surplus_rows",
    )


def build_exact_sample(df: DataFrame, order: RowOrder) -> BalancedSample:
    """Keep all minority rows and exactly as many majority rows, taking the first in ``order``."""
    buckets: dict[int, list[Bucket]] = {0: [], 1: []}
    for label, *bucket in count_by_bucket(
        df.filter(IS_LABELLED), order, [LABEL]
    ).collect():
        buckets[label].append(Bucket(*bucket))
    counts = ClassCounts(
        *(sum(bucket.n_rows for bucket in buckets[label]) for label in (0, 1))
    )
    if counts.minority_size == 0:
        return BalancedSample(counts, lit(False))
    if counts.negatives == counts.positives:
        return BalancedSample(counts, expr(IS_LABELLED))

    majority_label = 1 - counts.minority_label
    is_majority = col(LABEL) == majority_label
    cutoff_key = find_nth_sort_key(
        df.filter(is_majority), order, counts.minority_size, buckets[majority_label]
    )
    return BalancedSample(
        counts,
        (col(LABEL) == counts.minority_label)
        | (is_majority & (order.place <= cutoff_key)),
    )


def build_approx_sample(
    df: DataFrame, key_cols: Sequence[str], seed: int = DEFAULT_SEED
) -> BalancedSample:
    """Keep all minority rows and sample majority rows with the probability that balances the classes.

    The class sizes are only approximately equal, but this needs just one pass over the label column.
    """
    counts = ClassCounts.of(df)
    if counts.minority_size == 0:
        return BalancedSample(counts, lit(False))
    is_sampled = random_fraction(key_cols, "thin", seed) < counts.minority_size / (
        counts.total - counts.minority_size
    )
    return BalancedSample(
        counts, (col(LABEL) == counts.minority_label) | (expr(IS_LABELLED) & is_sampled)
    )


def undersample(df: DataFrame, order: RowOrder) -> DataFrame:
    """Undersample to equal class sizes using ``build_exact_sample``. The result is empty if a class is absent."""
    return df.filter(build_exact_sample(df, order).kept)


def undersample_by_group(df: DataFrame, order: RowOrder, group_col: str) -> DataFrame:
    """Undersample each group without extra passes per group. ``group_col`` must be non-null and low-cardinality."""
    buckets: dict[object, tuple[list[Bucket], list[Bucket]]] = defaultdict(
        lambda: ([], [])
    )
    for value, label, *bucket in count_by_bucket(
        df.filter(IS_LABELLED), order, [group_col, LABEL]
    ).collect():
        buckets[value][label].append(Bucket(*bucket))

    targets, is_majority = {}, lit(False)
    for value, buckets_by_label in buckets.items():
        counts = ClassCounts(
            *(
                sum(bucket.n_rows for bucket in label_buckets)
                for label_buckets in buckets_by_label
            )
        )
        if counts.minority_size:
            majority_label = 1 - counts.minority_label
            targets[value] = counts.minority_size, buckets_by_label[majority_label]
            is_majority |= (col(group_col) == value) & (col(LABEL) == majority_label)

    is_sampled = lit(False)
    for value, cutoff_key in find_nth_sort_key_by_group(
        df.filter(is_majority), order, group_col, targets
    ).items():
        is_sampled |= (col(group_col) == value) & (
            ~is_majority | (order.place <= cutoff_key)
        )
    return df.filter(expr(IS_LABELLED) & is_sampled)
