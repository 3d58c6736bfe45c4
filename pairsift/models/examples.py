"""Labelled feature vectors, materialised for iterative model training.

Rows are deduplicated in a single scan of the source, with occurrence counts stored in ``COPIES``. Logistic regression,
naive Bayes, boosting, large perceptron fits and all metrics use those counts as weights, which is exact. Other fits
get one row per example, with partitioning and ordering that depend only on the data.
"""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    count,
    expr,
    inline,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from pairsift.functions.draws import DEFAULT_SEED, random_fraction
from pairsift.operators.balance import (
    ClassCounts,
    count_classes,
    undersample,
    undersample_by_group,
)
from pairsift.operators.copies import (
    COPIES,
    COPY_NO,
    deduplicate_with_counts,
    get_balanced_run_length,
    explode_runs,
    repartition_into_runs,
)
from pairsift.operators.features import (
    FEATURES,
    FeatureLayout,
    FeatureRanges,
    select_features,
)
from pairsift.operators.selection import RowOrder
from pairsift.operators.split import TEST, TRAIN, TRAIN_SHARE, assign_random_split
from pairsift.sources.store import write_scratch_table
from pairsift.spec import LABEL

# A fit runs hundreds of short jobs, where task startup costs as much as processing thousands of rows. Partition count
# and size therefore both grow with the row count: n partitions hold n times this many rows each.
PARTITION_ROWS_STEP = 5_000
# Every partition sends statistics for all nodes of a tree level, regardless of its size. Beyond 12 partitions (which
# divide evenly across most core counts), add another 12 only when each would otherwise exceed this many rows.
PARTITIONS_STEP, FULL_PARTITION_ROWS = 12, 500_000
# Similar rows reach the same tree nodes, so sorting keeps node statistics in the CPU cache. Above this many examples,
# the speedup justifies an extra pass to choose the sort keys.
MAX_UNSORTED_EXAMPLES = 1 << 19
# Rows rarely tie on more than this many features, so additional sort keys would not change the order.
MAX_SORTING_FEATURES = 16
# A fit caches its input as objects of a few hundred bytes per row, so cap the feature values per partition.
MAX_PARTITION_VALUES = 6_000_000
# MLlib computes tree bin boundaries from a row sample that ignores weights. To keep that sample representative,
# a weighted row accounts for at most about one in this many examples.
MIN_WEIGHTED_ROWS = 1 << 17
# A NumPy pass over this many feature values takes about as long as task startup.
MERGED_PARTITION_VALUES = 1_500_000
# Spark generates code for a groupBy on up to this many separate columns, but not on an array of doubles.
MAX_GROUPING_COLUMNS = 32
# A fit leaves cores idle between its many short jobs, so concurrent fits improve utilisation.
MAX_CONCURRENT_FITS = 9
QUEUED_TASKS_PER_CORE = 5

_DRAW, _ROLE = "_draw", "_role"
_FITTING, _VALIDATION = "fitting", "validation"


@dataclass(frozen=True, eq=False)
class Examples:
    """Deduplicated ``rows`` with ``FEATURES``, label and ``COPIES`` columns.

    ``counts`` holds the class counts before deduplication, and ``stored_rows`` the row count after it.
    """

    rows: DataFrame
    counts: ClassCounts
    stored_rows: int
    squared_copies: float
    split: Split
    _laying_out: threading.Lock = field(default_factory=threading.Lock, repr=False)

    @classmethod
    def of(cls, labelled_df: DataFrame) -> Examples:
        """Build examples from all of ``labelled_df``, with no holdout set."""
        [split] = _build_splits(labelled_df, lit(_FITTING))
        return split.train

    @cached_property
    def layout(self) -> FeatureLayout:
        return FeatureLayout.of(self.rows)

    @property
    def n_partitions(self) -> int:
        """The partition count of ``one_by_one``. It affects MLlib's sampling, so it must not depend on cluster size."""
        return self._partitions_for(self.counts.total)

    def _partitions_for(self, n_rows: int) -> int:
        min_partitions = math.ceil(
            n_rows * len(self.layout.names) / MAX_PARTITION_VALUES
        )
        partition_cap = PARTITIONS_STEP * math.ceil(
            n_rows / (PARTITIONS_STEP * FULL_PARTITION_ROWS)
        )
        return max(
            1,
            min(math.isqrt(n_rows // PARTITION_ROWS_STEP), partition_cap),
            min_partitions,
        )

    @cached_property
    def _similar_together(self) -> list[Column]:
        """Sort keys within a partition, lowest-cardinality features first. Empty for small datasets."""
        if self.counts.total <= MAX_UNSORTED_EXAMPLES:
            return []
        values_df = self.rows.select(posexplode(FEATURES).alias("slot", "value"))
        counts_df = values_df.groupBy("slot").agg(
            approx_count_distinct("value").alias("n_values")
        )
        return [
            col(FEATURES)[row.slot]
            for row in counts_df.orderBy("n_values", "slot").take(MAX_SORTING_FEATURES)
        ]

    def one_by_one(
        self, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return one row of ``FEATURES`` and label per example. The partitioned data is materialised once for all fits.

        Columns added by ``transform`` are computed once per run of duplicate examples.
        """
        with self._laying_out:
            return explode_runs(transform(self._runs)).drop(COPY_NO)

    @cached_property
    def _runs(self) -> DataFrame:
        run_length = get_balanced_run_length(self.counts.total, self.n_partitions)
        return repartition_into_runs(
            self.rows, run_length, self.n_partitions, self._similar_together
        )

    def weighted(self) -> DataFrame:
        """Return ``FEATURES``, label and ``COPIES``, with frequent examples split across rows. Materialised once."""
        with self._laying_out:
            return self._weighted

    @cached_property
    def _weighted(self) -> DataFrame:
        run_length = math.ceil(self.counts.total / MIN_WEIGHTED_ROWS)
        if run_length <= 1:
            return explode_runs(self._runs).drop(COPY_NO).withColumn(COPIES, expr("1L"))
        n_partitions = self._partitions_for(
            max(self.stored_rows, self.counts.total // run_length)
        )
        return repartition_into_runs(
            self.rows, run_length, n_partitions, self._similar_together
        ).select(*self.rows.columns)

    def merged(self) -> DataFrame:
        """Return ``rows`` with deterministic partitioning and ordering for NumPy passes. Materialised once."""
        with self._laying_out:
            return self._merged

    @cached_property
    def _merged(self) -> DataFrame:
        n_partitions = math.ceil(
            self.stored_rows * len(self.layout.names) / MERGED_PARTITION_VALUES
        )
        return repartition_into_runs(
            self.rows, self.counts.total, max(1, n_partitions)
        ).select(*self.rows.columns)

    def concurrent_fits(self) -> int:
        """Return the number of concurrent fits needed to keep all cores busy. Larger fits need less concurrency."""
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        return min(
            MAX_CONCURRENT_FITS,
            math.ceil(
                QUEUED_TASKS_PER_CORE * cores / min(self.n_partitions, 2 * cores)
            ),
        )


@dataclass(frozen=True, eq=False)
class SplitSpec:
    """Settings for a balanced split: filter by ``among``, undersample with ``seed``, then split by ``side``."""

    seed: int
    among: Column
    side: Column

    @classmethod
    def random(cls, key: Sequence[str], seed: int) -> SplitSpec:
        """Return the spec equivalent to ``Split.balanced``."""
        return cls(seed, lit(True), assign_random_split(key, seed))

    @classmethod
    def without_test(cls, condition: Column, seed: int) -> SplitSpec:
        return cls(seed, condition, lit(TRAIN))


@dataclass(frozen=True, eq=False)
class Split:
    """Examples split into ``train`` and ``test``, with ``train`` subdivided into ``fitting`` and ``validation``."""

    rows: DataFrame
    tallies: Sequence[Row]

    @classmethod
    def of(
        cls,
        labelled_df: DataFrame,
        key: Sequence[str],
        split_col: Column,
        seed: int = DEFAULT_SEED,
    ) -> Split:
        """Split by ``split_col`` and hold out a random 20% of the training set for validation."""
        [split] = _build_splits(labelled_df, _assign_split_role(key, split_col, seed))
        return split

    @classmethod
    def balanced(
        cls, labelled_df: DataFrame, key: Sequence[str], seed: int = DEFAULT_SEED
    ) -> Split:
        """Randomly undersample and split 80/20. Both steps are deterministic for a given ``seed``."""
        return cls.of(
            undersample(labelled_df, RowOrder.shuffled(key, seed)),
            key,
            assign_random_split(key, seed),
            seed,
        )

    @classmethod
    def for_each(
        cls, labelled_df: DataFrame, key: Sequence[str], specs: Sequence[SplitSpec]
    ) -> list[Split]:
        """Build one balanced split per spec, using no more passes over ``labelled_df`` than a single split needs."""

        def build_spec_struct(index: int, spec: SplitSpec) -> Column:
            order = RowOrder.shuffled(key, spec.seed)
            values = (
                lit(index),
                spec.among,
                order.place,
                order.coarse,
                _assign_split_role(key, spec.side, spec.seed),
            )
            return struct(
                *map(
                    Column.alias, values, (_DRAW, "_among", "_place", "_coarse", _ROLE)
                )
            )

        exploded_specs = inline(
            array(*(build_spec_struct(index, spec) for index, spec in enumerate(specs)))
        )
        candidates_df = labelled_df.select(LABEL, FEATURES, exploded_specs).filter(
            "_among"
        )
        sampled_df = undersample_by_group(
            candidates_df, RowOrder(col("_place"), col("_coarse")), _DRAW
        )
        return _build_splits(sampled_df, col(_ROLE), len(specs))

    @cached_property
    def train(self) -> Examples:
        return self._part(_FITTING, _VALIDATION)

    @cached_property
    def fitting(self) -> Examples:
        return self._part(_FITTING)

    @cached_property
    def validation(self) -> Examples:
        return self._part(_VALIDATION)

    @cached_property
    def test(self) -> Examples:
        return self._part(TEST)

    @cached_property
    def train_ranges(self) -> FeatureRanges:
        """The feature ranges of the training set, used to scale every subset."""
        return FeatureRanges.of(self.train.rows)

    @property
    def n_rows(self) -> int:
        return sum(stats.negatives + stats.positives for stats in self.tallies)

    def narrowed(self, feature_names: Sequence[str]) -> Split:
        """Return the same split with only the given features."""
        return replace(self, rows=select_features(self.rows, feature_names))

    def _part(self, *roles: str) -> Examples:
        def sum_stat(name: str) -> int:
            return sum(stats[name] for stats in self.tallies if stats[_ROLE] in roles)

        subset_df = self.rows.filter(
            f"{_ROLE} IN ({', '.join(map(repr, roles))})"
        ).drop(_ROLE)
        counts = ClassCounts(sum_stat("negatives"), sum_stat("positives"))
        return Examples(
            subset_df, counts, sum_stat("stored_rows"), sum_stat("squared_copies"), self
        )


def _assign_split_role(key: Sequence[str], split_col: Column, seed: int) -> Column:
    is_fitting = random_fraction(key, "validate", seed) < TRAIN_SHARE
    return (
        when(split_col == TEST, TEST).when(is_fitting, _FITTING).otherwise(_VALIDATION)
    )


def _build_splits(
    labelled_df: DataFrame, role: Column, n_splits: int = 1
) -> list[Split]:
    """Materialise the deduplicated rows of all splits in one table and return a ``Split`` for each."""
    split_id = col(_DRAW) if n_splits > 1 else lit(0)
    df = _store_merged(
        labelled_df.select(split_id.alias(_DRAW), role.alias(_ROLE), LABEL, FEATURES)
    )
    size_aggs = count("*").alias("stored_rows"), F.sum(F.pow(COPIES, 2)).alias(
        "squared_copies"
    )
    role_stats = (
        df.groupBy(_DRAW, _ROLE)
        .agg(*count_classes(copies=COPIES), *size_aggs)
        .collect()
    )
    return [
        Split(
            df.filter(col(_DRAW) == index).drop(_DRAW),
            [stats for stats in role_stats if stats[_DRAW] == index],
        )
        for index in range(n_splits)
    ]


def _store_merged(df: DataFrame) -> DataFrame:
    layout = FeatureLayout.of(df)
    vector = col(FEATURES)
    if len(layout.names) <= MAX_GROUPING_COLUMNS:
        feature_cols = {
            f"_entry_{i}": expr(f"{FEATURES}[{i}]") for i in range(len(layout.names))
        }
        df = df.withColumns(feature_cols).drop(FEATURES)
        vector = array(*feature_cols)
    deduped_df = deduplicate_with_counts(df).select(
        _DRAW, _ROLE, LABEL, COPIES, layout.describe(vector)
    )
    return write_scratch_table(
        deduped_df.sortWithinPartitions(_DRAW, xxhash64(*deduped_df.columns)),
        "examples",
    )
