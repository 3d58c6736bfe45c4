import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from pairsift.llm import queries, text_measures
from pairsift.llm.quality_rules import (
    POLICIES,
    STANDARD_POLICY,
    Ledger,
    Policy,
    Rule,
    RuleSet,
    drop_rejected,
)
from tests.llm.support import (
    assert_matches_sql,
    by_id,
    make_documents_df,
    junk,
    get_executed_plan,
    prose,
    stored_rows,
    write_tables,
)

LINES = [prose(seed, 40).replace("\n", "") for seed in range(4)]
FAILED_RULES_BY_TEXT = {
    prose(1, 50): "",
    prose(1, 49): "too_short",
    f"{LINES[0]} {LINES[0]} {LINES[1]} {LINES[2]}": "",
    f"{LINES[0]} {LINES[0]} {LINES[1]}": "repetitive",
    junk(3, 80): "symbol_heavy",
    junk(4, 80): "shouting,exclamatory",
    prose(1, 80).replace("é", "�"): "garbled",
    "\nmenu\n".join([*LINES, ""]): "repeated_lines",
    "\nmenu\n".join([*LINES, ""]).replace(" ", "! "): "repeated_lines,exclamatory",
    " ".join(map(str, range(99))): "odd_word_length,digit_heavy",
    None: "too_short",
}


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    return Ledger.write(
        make_documents_df(spark, FAILED_RULES_BY_TEXT),
        f"{tmp_path_factory.mktemp('rules')}/ledger",
    )


def keeps(policy: Policy, failed_rules: str) -> bool:
    names = set(failed_rules.split(","))
    return (
        not names & set(policy.fatal)
        and len(names & set(policy.minor)) <= policy.tolerated
    )


def test_base_columns_match_sql(spark, corpus):
    assert_matches_sql(
        queries.quality_rule_verdicts(spark, corpus), queries.BASE_MEASURES_SQL, corpus
    )


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_small_vocabulary_texts_match_sql(spark, tmp_path, monkeypatch, hashes_collide):
    if hashes_collide:
        monkeypatch.setattr(
            text_measures, "_window_hash", lambda words: F.hash(*words) % 2
        )
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("ab#🙂  \n\r", k=rng.randint(0, 150))) for _ in range(400)
    ]
    data_dir = write_tables(tmp_path, documents=enumerate(texts))
    assert_matches_sql(
        queries.quality_rule_verdicts(spark, data_dir),
        queries.BASE_MEASURES_SQL,
        data_dir,
    )


def test_policy_matches_labels_for_documents_passing_base_rules(spark, medium_tables):
    verdicts = {
        row.doc_id: row
        for row in queries.quality_rule_verdicts(spark, medium_tables).collect()
    }
    assert not any(row.kept and row.base_failed for row in verdicts.values())
    labelled = [
        (verdicts[row["doc_id"]], row["quality"])
        for row in stored_rows(medium_tables, "labels")
    ]
    assert all(row.kept == quality for row, quality in labelled if not row.base_failed)


def test_each_rule_has_distinct_failure_bit(ledger):
    assert by_id(ledger.verdicts(STANDARD_POLICY), "failed_rules") == list(
        FAILED_RULES_BY_TEXT.values()
    )


@pytest.mark.parametrize("policy", POLICIES, ids=lambda policy: policy.version)
def test_policies_apply_to_stored_failure_bits(ledger, policy):
    assert by_id(ledger.verdicts(policy), "kept") == [
        keeps(policy, failed) for failed in FAILED_RULES_BY_TEXT.values()
    ]


def test_ablations_match_policy_with_rule_removed(ledger):
    rows = ledger.ablations().collect()
    policies = {policy.version: policy for policy in POLICIES}
    assert len(rows) == len(POLICIES) * len(ledger.rules.rules)
    for row in rows:
        policy = policies[row.policy]
        ablated_policy = replace(
            policy,
            fatal=set(policy.fatal) - {row.rule},
            minor=set(policy.minor) - {row.rule},
        )
        n_kept, n_kept_ablated = (
            sum(keeps(p, failed) for failed in FAILED_RULES_BY_TEXT.values())
            for p in (policy, ablated_policy)
        )
        n_failing = sum(
            row.rule in failed.split(",") for failed in FAILED_RULES_BY_TEXT.values()
        )
        assert (row.n_failing, row.n_kept, row.n_regained) == (
            n_failing,
            n_kept,
            n_kept_ablated - n_kept,
        )
    assert {row.always_with for row in rows if row.rule == "shouting"} == {
        "exclamatory"
    }


def test_empty_corpus_returns_no_ablations(spark, empty_corpus):
    assert queries.quality_rule_ablations(spark, empty_corpus).collect() == []


def test_ledger_rejects_policy_with_unknown_rules(spark, tmp_path):
    Ledger.write(
        make_documents_df(spark, ["text"]),
        f"{tmp_path}/old",
        RuleSet((Rule("too_short", "n_words < 50"),)),
    )
    with pytest.raises(ValueError, match="repetitive"):
        Ledger.read(spark, f"{tmp_path}/old").verdicts(STANDARD_POLICY)


def test_filter_computes_metrics_once_without_python_udf_or_shuffle(spark):
    extra_columns = {
        name: lit("own") for name in ("n_words", "failure_bits", "original")
    }
    docs = make_documents_df(spark, FAILED_RULES_BY_TEXT).withColumns(extra_columns)
    filtered_df = drop_rejected(docs)
    assert sorted(filtered_df.collect()) == [
        row
        for row in docs.collect()
        if keeps(STANDARD_POLICY, FAILED_RULES_BY_TEXT[row.text])
    ]
    plan = get_executed_plan(drop_rejected(docs))
    assert (
        "Python" not in plan
        and "Exchange" not in plan
        and plan.count("[#*$%&|<>]") <= 1
    )
