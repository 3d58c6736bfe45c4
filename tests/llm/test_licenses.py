"""All copyright holders in these tests are fictional."""

import random
import re

import pytest

from pairsift.llm import queries
from pairsift.llm.license_markup import Automaton, Template, split_words
from pairsift.llm.license_templates import (
    FULL_TEXT,
    FULL_TEXTS,
    STANDARD_TEMPLATES,
    optional,
    replaceable,
)
from pairsift.llm.licenses import LicenseScanner
from tests.llm.support import assert_matches_sql, prose


@pytest.fixture(scope="module")
def scanner():
    return LicenseScanner(STANDARD_TEMPLATES)


def labels(
    scanner: LicenseScanner, text: str, kind_filter: str | None = None
) -> set[str]:
    return {
        label
        for _, _, label, kind, _ in scanner.scan(text.encode())[1]
        if kind_filter in (None, kind)
    }


def make_random_template(rng: random.Random, depth: int = 0) -> tuple[str, str]:
    """Return random markup over the words a, b and c, and an equivalent regex with one character per word."""
    parts = []
    for _ in range(rng.randint(1, 3)):
        word = rng.choice("abc")
        min_length = rng.randint(0, 1)
        gap = f".{{{min_length},{min_length + 1}}}"
        choices = [
            (word, word),
            (replaceable("gap", gap), gap),
            (replaceable("choice", "a b|a|c"), "(?:ab|a|c)"),
        ]
        if depth < 2:
            markup, pattern = make_random_template(rng, depth + 1)
            choices.append((optional(markup), f"(?:{pattern})?"))
        parts.append(rng.choice(choices))
    return " ".join(markup for markup, _ in parts), "".join(
        pattern for _, pattern in parts
    )


def test_base_columns_match_sql(spark, corpus):
    findings = queries.license_findings(spark, corpus)
    assert_matches_sql(findings, queries.LICENSE_MENTIONS_SQL, corpus)
    for row in findings.collect():
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


@pytest.mark.parametrize("seed", range(10))
def test_automaton_agrees_with_equivalent_regex(seed):
    rng = random.Random(seed)
    for _ in range(50):
        (prefix, prefix_regex), (suffix, suffix_regex) = make_random_template(
            rng
        ), make_random_template(rng)
        automaton, pattern = Automaton(f"{prefix} b {suffix}"), re.compile(
            f"{prefix_regex}b{suffix_regex}"
        )
        for _ in range(20):
            letters = "".join(rng.choices("abcd", k=rng.randint(0, 12)))
            words = split_words(" ".join(letters).encode())
            matches = (
                automaton.matches(words)
                if automaton.may_match(b" ".join(words))
                else []
            )
            assert bool(matches) == bool(pattern.search(letters))
            assert all(
                pattern.fullmatch(letters[start:end]) for start, end, _ in matches
            )


def test_reports_all_overlapping_matches():
    _, matches = LicenseScanner([Template("echo", "mention", "la la")]).scan(
        b"La, la-la\nLA lala"
    )
    assert [match[:2] for match in matches] == [(0, 2), (1, 3), (2, 4)]


@pytest.mark.parametrize("template", FULL_TEXTS, ids=lambda template: template.label)
def test_full_text_matches_any_copyright_holder_but_not_modified_terms(
    scanner, template
):
    filled = re.sub("<<var.*?>>", "Example Holder Ltd", template.markup)
    complete = re.sub("<<.*?>>", " ", filled)
    minimal = re.sub("<<beginOptional>>.*?<<endOptional>>", " ", filled)
    for text in (
        complete,
        minimal,
        f"{prose(1, 50)} {minimal.upper().replace(' ', ' * ')} {prose(2, 50)}",
    ):
        assert labels(scanner, text, FULL_TEXT) == {template.label}
    for modified in (
        complete.replace("IN NO EVENT", "IN ANY EVENT"),
        complete.replace("AS IS", "AS IT IS"),
    ):
        assert labels(scanner, modified, FULL_TEXT) == set()


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "This work is licensed under the GNU General Public License, version 3.",
            {"gpl-3"},
        ),
        (
            "Distributed under the terms of the GNU Lesser General Public Licence v3.0",
            {"lgpl-3"},
        ),
        (
            "Copyright 2020 Example Holder. All rights reserved.",
            {"all-rights-reserved"},
        ),
        ("Available under CC BY-SA 4.0", {"cc-by-sa"}),
        (
            "Licensed under a Creative Commons Attribution 4.0 International License",
            {"cc-by"},
        ),
        ("Released under Apache 2.0", {"apache-2"}),
        (
            "She was licensed under the general rules, and all her rights were reserved.",
            set(),
        ),
    ],
)
def test_detects_license_notices(scanner, text, expected):
    assert labels(scanner, text) == expected


@pytest.mark.parametrize(
    "markup",
    [
        "<<beginOptional>> a",
        "a <<endOptional>>",
        optional("a"),
        "a <<other>>",
        replaceable("x", "[a-z]+"),
    ],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        Automaton(markup)
