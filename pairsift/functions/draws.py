"""Random draws that depend on a row's key and on nothing else.

``rand()`` and ``randomSplit`` follow the position of a row in its partition, so a recomputed partition
can send a row to both the train and the test set. A hash of the key gives the same draw in every task
attempt, on every cluster and for every file layout. The purpose goes into the hash so that the draws
for sampling, splitting and validating are independent of each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit, md5, shiftrightunsigned

from pairsift.functions.columns import quoted

DEFAULT_SEED = 7

_MANTISSA_BITS = 53


def random_bits(key: Sequence[str], purpose: str, seed: int) -> Column:
    """A bigint that is uniform over the whole range of its type."""
    return expr(f"xxhash64('{purpose}|{seed}', {', '.join(map(quoted, key))})")


def random_fraction(key: Sequence[str], purpose: str, seed: int) -> Column:
    """A double that is uniform from 0 up to, but not including, 1."""
    top_bits = shiftrightunsigned(random_bits(key, purpose, seed), 64 - _MANTISSA_BITS)
    return top_bits / float(1 << _MANTISSA_BITS)


def key_digest(key: str, prefix: str = "") -> Column:
    """The hex MD5 of ``prefix`` and the key's text: a draw that any other system can reproduce."""
    return md5(concat(lit(prefix), expr(f"string({quoted(key)})")))
