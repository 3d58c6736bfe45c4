"""Heuristic quality rules in pure Spark SQL, with failures stored as bitmasks in a ledger.

Scanning the texts is expensive, so it happens once: every rule is evaluated for every document, and the ledger
stores one bit per rule alongside the text metrics. A policy is a pair of masks over those bits, so applying another
policy version or running a rule ablation only reads the ledger.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    col,
    concat_ws,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from pairsift.llm.frames import filter_by_operator
from pairsift.llm.text_measures import MEASURES, with_measures
from pairsift.sources.files import prepare_output_paths, read_json, write_json

FAILURE_BITS_COLUMN = "failure_bits"
MAX_RULES = 63


@dataclass(frozen=True)
class Rule:
    """A document fails the rule if the SQL condition ``fails_if`` holds for its ``MEASURES``."""

    name: str
    fails_if: str


@dataclass(frozen=True)
class Policy:
    """Rejects a document that fails any ``fatal`` rule, or more than ``tolerated`` of the ``minor`` rules."""

    version: str
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerated: int = 0


@dataclass(frozen=True)
class RuleSet:
    """Rules ordered by bit position. Append new rules at the end so that stored bitmasks stay valid."""

    rules: tuple[Rule, ...]

    def __post_init__(self) -> None:
        if (
            not 0
            < len({rule.name for rule in self.rules})
            == len(self.rules)
            <= MAX_RULES
        ):
            raise ValueError(
                f"A ledger takes 1 to {MAX_RULES} rules with different names"
            )

    @property
    def bits(self) -> dict[str, int]:
        return {rule.name: 1 << position for position, rule in enumerate(self.rules)}

    def mask(self, names: Iterable[str]) -> int:
        return sum(self.bits[name] for name in set(names))

    def failures(self) -> Column:
        """Return the bitmask of failed rules, computed from each row's metrics."""
        flags = (
            when(expr(rule.fails_if), self.bits[rule.name]).otherwise(0).cast("bigint")
            for rule in self.rules
        )
        return functools.reduce(Column.bitwiseOR, flags)

    def keeps(self, policy: Policy, failure_bits: Column) -> Column:
        if unknown := {*policy.fatal, *policy.minor} - set(self.bits):
            raise ValueError(
                f"The ledger was made without these rules: {', '.join(sorted(unknown))}"
            )
        n_minor = bit_count(failure_bits.bitwiseAND(self.mask(policy.minor)))
        return (failure_bits.bitwiseAND(self.mask(policy.fatal)) == 0) & (
            n_minor <= policy.tolerated
        )

    def names(self, failure_bits: Column) -> Column:
        """Decode a failure bitmask into comma-separated rule names."""
        return concat_ws(
            ",",
            *(
                when(failure_bits.bitwiseAND(bit) != 0, name)
                for name, bit in self.bits.items()
            ),
        )


STANDARD_RULES = RuleSet(
    (
        Rule("too_short", "n_words < 50"),
        Rule("repetitive", "100 * n_repeat_words > 50 * n_words"),
        Rule("symbol_heavy", "100 * n_symbols > 20 * n_words"),
        Rule("shouting", "100 * n_capitals > 40 * word_chars"),
        Rule("garbled", "100 * n_garbled > word_chars"),
        Rule("repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
        Rule(
            "odd_word_length", "word_chars < 3 * n_words or word_chars > 12 * n_words"
        ),
        Rule("digit_heavy", "100 * n_digits > 30 * word_chars"),
        Rule("exclamatory", "100 * n_exclamations > 20 * n_words"),
    )
)

_FATAL_RULES = ("too_short", "repetitive", "symbol_heavy", "shouting", "garbled")
_MINOR_RULES = ("repeated_lines", "odd_word_length", "digit_heavy", "exclamatory")
BASE_POLICY = Policy("1-base", ("too_short", "repetitive"))
STANDARD_POLICY = Policy("2-standard", _FATAL_RULES, _MINOR_RULES, tolerated=1)
STRICT_POLICY = Policy("2-strict", _FATAL_RULES + _MINOR_RULES)
POLICIES = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)


def evaluate_rules(
    docs: DataFrame, rules: RuleSet = STANDARD_RULES, *, text: str = "text"
) -> DataFrame:
    """Add the ``MEASURES`` columns and ``failure_bits``, computed over each full text.

    All metrics are 0 for null or empty texts, and there is no length limit. A value exactly at a rule's threshold
    passes. Rows are evaluated independently without a shuffle: duplicate rows produce duplicate results, and empty
    input produces empty output. Other columns pass through unchanged, including nulls, unless an output column has
    the same name.
    """
    return with_measures(docs, text).withColumn(FAILURE_BITS_COLUMN, rules.failures())


def drop_rejected(
    docs: DataFrame, policy: Policy = STANDARD_POLICY, rules: RuleSet = STANDARD_RULES
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``policy``, unchanged."""
    return filter_by_operator(
        docs,
        lambda df: evaluate_rules(df, rules),
        rules.keeps(policy, col(FAILURE_BITS_COLUMN)),
    )


@dataclass(frozen=True)
class Ledger:
    """Stored results of ``evaluate_rules`` and the rule set that produced them."""

    entries: DataFrame
    rules: RuleSet

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        rules: RuleSet = STANDARD_RULES,
        *,
        keep: Sequence[str] = ("doc_id",),
    ) -> Ledger:
        """Evaluate ``docs`` and write the results, along with the ``keep`` columns, to a new directory at ``path``."""
        spark = docs.sparkSession
        prepare_output_paths(spark, path)
        evaluate_rules(docs, rules).select(
            *keep, *MEASURES, FAILURE_BITS_COLUMN
        ).write.parquet(f"{path}/entries")
        write_json(spark, f"{path}/rules.json", [asdict(rule) for rule in rules.rules])
        return cls.read(spark, path)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Ledger:
        rules = RuleSet(
            tuple(Rule(**rule) for rule in read_json(spark, f"{path}/rules.json"))
        )
        return cls(spark.read.parquet(f"{path}/entries"), rules)

    def verdicts(self, policy: Policy) -> DataFrame:
        """Return the entries with the ``policy`` version, a ``kept`` flag and the names of all ``failed_rules``."""
        failure_bits = col(FAILURE_BITS_COLUMN)
        return self.entries.withColumns(
            {
                "policy": lit(policy.version),
                "kept": self.rules.keeps(policy, failure_bits),
                "failed_rules": self.rules.names(failure_bits),
            }
        )

    def ablations(self, policies: Sequence[Policy] = POLICIES) -> DataFrame:
        """Compute the effect of removing each rule from each policy, using document counts per failure bitmask.

        ``n_failing`` counts documents that fail the rule, and ``n_kept`` those that pass the policy. ``n_regained``
        and ``words_regained`` count the additional documents and words kept without the rule. ``always_with`` lists
        the other rules failed by every document that fails this one. An empty ledger produces no rows.
        """
        failure_bits = col(FAILURE_BITS_COLUMN)
        histogram = self.entries.groupBy(FAILURE_BITS_COLUMN).agg(
            count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
        )
        cases = [
            struct(
                lit(policy.version).alias("policy"),
                lit(name).alias("rule"),
                when(
                    failure_bits.bitwiseAND(bit) != 0, failure_bits.bitwiseAND(~bit)
                ).alias("other_failures"),
                self.rules.keeps(policy, failure_bits).alias("kept"),
                self.rules.keeps(policy, failure_bits.bitwiseAND(~bit)).alias(
                    "kept_without"
                ),
            )
            for policy in policies
            for name, bit in self.rules.bits.items()
        ]

        def sum_if(column: str, condition: Column) -> Column:
            return F.sum(when(condition, col(column)).otherwise(0))

        is_regained = col("kept_without") & ~col("kept")
        by_case = histogram.select("n_docs", "n_words", inline(array(*cases))).groupBy(
            "policy", "rule"
        )
        return by_case.agg(
            sum_if("n_docs", col("other_failures").isNotNull()).alias("n_failing"),
            sum_if("n_docs", col("kept")).alias("n_kept"),
            sum_if("n_docs", is_regained).alias("n_regained"),
            sum_if("n_words", is_regained).alias("words_regained"),
            self.rules.names(bit_and("other_failures")).alias("always_with"),
        )
