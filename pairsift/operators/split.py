"""Assign rows to train/test splits or cross-validation folds.

The split is a column derived deterministically from the row's key, so splits remain disjoint and exhaustive
when recomputed, and no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    desc,
    inline,
    lit,
    pmod,
    struct,
    try_divide,
    when,
)

from pairsift.functions.draws import (
    DEFAULT_SEED,
    key_digest,
    random_bits,
    random_fraction,
)
from pairsift.functions.metrics import count_where
from pairsift.operators.balance import count_classes
from pairsift.spec import LABEL

SPLIT = "side"
TRAIN, TEST = "train", "test"
IS_TRAIN = f"{SPLIT} = '{TRAIN}'"
IS_TEST = f"{SPLIT} = '{TEST}'"
TRAIN_SHARE = 0.8


def _to_split_name(is_train: Column) -> Column:
    return when(is_train, TRAIN).otherwise(TEST)


def _validate_train_share(train_share: float) -> float:
    if not 0 < train_share < 1:
        raise ValueError(f"The train share must lie between 0 and 1, not {train_share}")
    return train_share


def assign_random_split(
    key: Sequence[str], seed: int = DEFAULT_SEED, train_share: float = TRAIN_SHARE
) -> Column:
    """Assign ``TRAIN`` with probability ``train_share``, otherwise ``TEST``. Deterministic for a given key and seed."""
    return _to_split_name(
        random_fraction(key, "split", seed) < _validate_train_share(train_share)
    )


def assign_hash_split(key: str, train_share: float = TRAIN_SHARE) -> Column:
    """Assign ``TRAIN`` if the MD5 digest of ``split|<key>`` is below the ``train_share`` threshold, otherwise ``TEST``.

    Any system with MD5 can reproduce the split. The salt keeps it independent of hash sampling on the unsalted key.
    """
    threshold = f"{int(_validate_train_share(train_share) * 16**8):08x}"
    return _to_split_name(key_digest(key, "split|") < threshold)


def assign_group_fold(
    df: DataFrame, group_col: str, n_folds: int, seed: int = DEFAULT_SEED
) -> Column:
    """Assign a fold from 1 to ``n_folds``, keeping rows with the same non-null ``group_col`` value together.

    Groups are hashed to folds, except for the ``n_folds`` largest, which are each assigned to a different fold.
    This keeps the largest groups apart and ensures no fold is empty unless there are fewer groups than folds.
    """
    group_sizes = df.filter(col(group_col).isNotNull()).groupBy(group_col).count()
    fold = (pmod(random_bits([group_col], "fold", seed), n_folds) + 1).cast("int")
    for fold_no, large_group in enumerate(
        group_sizes.orderBy(desc("count"), group_col).take(n_folds), start=1
    ):
        fold = when(col(group_col) == large_group[group_col], fold_no).otherwise(fold)
    return fold


def measure_train_test_leakage(
    df: DataFrame, match_cols: Sequence[str], split: Column
) -> DataFrame:
    """Return ``test_rows`` per label, with the count and fraction that match a training row on all ``match_cols``."""
    split_df = df.select(LABEL, *match_cols, split.alias(SPLIT))
    split_counts = split_df.groupBy(LABEL, *match_cols).agg(
        count_where(IS_TRAIN, "in_train"), count_where(IS_TEST, "in_test")
    )
    aggregates = count_where("true", "test_rows", "in_test"), count_where(
        "in_train > 0", "seen_in_train", "in_test"
    )
    return (
        split_counts.groupBy(LABEL)
        .agg(*aggregates)
        .withColumn("seen_share", try_divide("seen_in_train", "test_rows"))
    )


def count_classes_by_stage(
    df: DataFrame, sample_filter: Column, split: Column
) -> DataFrame:
    """Compute class counts in one pass for the input, the rows matching ``sample_filter``, and their two splits."""
    split_df = df.select(LABEL, when(sample_filter, split).alias(SPLIT))
    stages = {
        "input": "true",
        "balanced": f"{SPLIT} IS NOT NULL",
        TRAIN: IS_TRAIN,
        TEST: IS_TEST,
    }
    stage_structs = (
        struct(lit(stage).alias("stage"), *count_classes(condition))
        for stage, condition in stages.items()
    )
    stage_counts = split_df.agg(array(*stage_structs).alias("stages")).select(
        inline("stages")
    )
    return stage_counts.selectExpr("*", "negatives + positives AS n_rows")
