"""All questions in these tests are synthetic and do not come from a real benchmark."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from pairsift.llm import key_filter, queries, window_join
from pairsift.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import by_id, make_documents_df, frame, prose, stored_rows

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION_TEMPLATE = (
    "{0} buys {3} {5} of flour from {1} and then sells {4} {5} to {2}. "
    "If {0} pays {1} for the {3} {5}, how much does {2} owe to {0}?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Alice", "Bob", "Carol", "12", "5", "kilograms"
)
PASSAGE = prose(1, 60)
SHORT = "which planet has the longest winters"


@pytest.fixture(scope="module")
def benchmark(spark):
    return frame(
        spark,
        [
            (7, ORIGINAL_QUESTION),
            (8, PASSAGE),
            (9, PASSAGE),
            (None, SHORT),
            (11, None),
            (12, "the end"),
        ],
        ITEMS_SCHEMA,
    )


@pytest.fixture(scope="module")
def findings(spark, benchmark):
    names = iter("Ann Ben Cy Dee Ed Flo Gus".split())
    passages = {
        "verbatim": ORIGINAL_QUESTION,
        "upper case": ORIGINAL_QUESTION.upper(),
        "reformatted": re.sub(r"\W+", "\n* ", ORIGINAL_QUESTION.lower()),
        "new parameters": QUESTION_TEMPLATE.format(
            "Zoë", "Yusuf", "Xavier", "1,250.5", "seven", "pounds"
        ),
        "inconsistent": re.sub(
            "Alice|Bob|Carol", lambda _: next(names), ORIGINAL_QUESTION
        ),
        "other wording": "Alice rents 12 kilograms of sand to Bob or else lends 5 kilograms to Carol.",
        "thirteen words": " ".join(PASSAGE.split()[20:33]),
        "twelve words": " ".join(PASSAGE.split()[20:32]),
        "interrupted": " ".join(
            [
                *PASSAGE.split()[:10],
                "quite",
                "another",
                "aside",
                *PASSAGE.split()[10:20],
            ]
        ),
        "short item": SHORT,
        "two items": f"{ORIGINAL_QUESTION} {PASSAGE}",
        "too common": "the end",
        "at the far end": f"{prose(5, 50_000)} {ORIGINAL_QUESTION}",
    }
    docs = make_documents_df(
        spark, [f"{prose(2, 30)} start {passage} stop" for passage in passages.values()]
    )
    return dict(zip(passages, sorted(find_contamination(docs, benchmark).collect())))


@pytest.mark.parametrize(
    "case", ["verbatim", "upper case", "reformatted", "at the far end"]
)
def test_detects_copies_regardless_of_case_and_punctuation(findings, case):
    assert (
        findings[case].item_id,
        findings[case].coverage,
        findings[case].changed_slots,
    ) == (7, 1, 0)


def test_detects_question_with_substituted_parameters(findings):
    row = findings["new parameters"]
    assert (
        (row.contaminated, row.item_id) == (True, 7)
        and row.coverage > 0.9
        and row.changed_slots >= 12
    )


@pytest.mark.parametrize(
    "case", ["inconsistent", "other wording", "twelve words", "too common"]
)
def test_does_not_flag_superficially_similar_text(findings, case):
    assert findings[case][2:] == (False, 0, None, 0, 0, 0)


def test_detects_partial_short_and_multiple_items(findings):
    cases = ("thirteen words", "interrupted", "short item", "two items")
    actual = [
        (findings[case].n_items, findings[case].item_id, findings[case].matched_words)
        for case in cases
    ]
    assert actual == [(1, 8, 13), (1, 8, 20), (1, None, 6), (2, 8, 60)]


def test_query_matches_full_item_substring_search(spark, corpus):
    def normalize(text: str | None) -> str:
        return " ".join(re.findall(r"\w+", (text or "").casefold()))

    items = [normalize(row["text"]) for row in stored_rows(corpus, "benchmark")]
    texts = {
        row["doc_id"]: normalize(row["text"])
        for row in stored_rows(corpus, "documents")
    }
    actual = {
        row.doc_id: row.contaminated
        for row in queries.benchmark_contamination(spark, corpus).collect()
    }
    assert actual == {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }


def test_drop_contaminated_evaluates_each_row_independently(
    spark, benchmark, odd_texts
):
    clean_rows = [
        (1, "harmless"),
        (None, "harmless"),
        *[(2, "twice")] * 2,
        *((3, text) for text in odd_texts[:-1]),
    ]
    rows = [
        *clean_rows,
        (1, ORIGINAL_QUESTION),
        (None, ORIGINAL_QUESTION),
        (4, PASSAGE),
        (4, PASSAGE),
    ]
    docs = frame(spark, rows).withColumns(
        {name: lit("own") for name in ("contaminated", "item_id", "_row", "key")}
    )
    assert Counter(map(tuple, drop_contaminated(docs, benchmark).collect())) == Counter(
        r + ("own",) * 4 for r in clean_rows
    )


def make_question_variant(rng: random.Random) -> str:
    names = rng.sample("Ann Ben Cy Dee Ed Flo Gus Hal Ivy Jo".split(), 3)
    return QUESTION_TEMPLATE.format(
        *names, *rng.sample(range(1000), 2), rng.choice(["pounds", "cups", "grams"])
    )


def test_frequent_window_handling_matches_plain_join(spark, monkeypatch):
    monkeypatch.setattr(window_join, "PLACES_PER_BLOCK", 2)
    rng = random.Random(0)
    instruction = prose(10, 16)
    prefix = prose(11, 14)
    suffix = "then {} met with {} and went to {} or came by {} but not near {} at all"
    items = [f"{instruction} {prose(20 + n, 20)}" for n in range(5)] + [
        make_question_variant(rng) for _ in range(5)
    ]
    items += [
        f"{prefix} {suffix.format(*['Ann'] * 5)}",
        *(f"{prefix} {prose(30 + n, 20)}" for n in range(3)),
    ]
    inconsistent_text = f"{prefix} {suffix.format('Ben', 'Cy', 'Dee', 'Ed', 'Flo')}"
    items += [
        f"{make_question_variant(rng)} {suffix.format(*['Ann'] * 5)} {suffix.format(*['Ann'] * 5)}"
    ]
    names = iter(f"Name{letter}" for letter in "abcdefghij")
    texts = [
        *items,
        instruction,
        instruction,
        inconsistent_text,
        make_question_variant(rng),
        f"{instruction} gap {instruction}",
        None,
    ]
    texts.append(
        re.sub(
            "{}",
            lambda _: next(names),
            f"{make_question_variant(rng)} {suffix} {suffix}",
        )
    )
    for _ in range(40):
        fragments = [
            rng.choice(items).split()[rng.randrange(12) :][: rng.randrange(8, 30)]
            for _ in range(2)
        ]
        texts.append(" ".join(word for fragment in fragments for word in fragment))
    docs, benchmark_df = make_documents_df(spark, texts), frame(
        spark, [(-n, item) for n, item in enumerate(items)], ITEMS_SCHEMA
    )
    docs = docs.union(docs.filter("doc_id = 0"))
    actual, expected = (
        sorted(find_contamination(docs, benchmark_df, max_rare_places=n).collect())
        for n in (2, 1000)
    )
    assert actual == expected and {row.n_items for row in expected} >= {0, 1, 4, 5, 6}


def test_falls_back_to_next_item_when_rare_windows_disqualify_best_in_profile(spark):
    rng = random.Random(2)
    suffix = " ".join(f"{prose(40 + n, 2)} {{}}" for n in range(12))
    items = [
        f"{make_question_variant(rng)} {suffix.format(*['Kim'] * 12)}",
        make_question_variant(rng),
        make_question_variant(rng),
    ]
    question = QUESTION_TEMPLATE.format(
        "Zoë", "Yusuf", "Xavier", "1250", "seven", "ounces"
    )
    names = [f"Name{letter}" for letter in "abcdefghijkl"]
    docs = make_documents_df(spark, [f"{question} {suffix.format(*names)}"])
    [row] = find_contamination(
        docs, frame(spark, enumerate(items), ITEMS_SCHEMA), max_rare_places=2
    ).collect()
    assert (row.contaminated, row.n_items, row.item_id) == (True, 2, 1)


def test_salted_joins_detect_shared_passages(spark, large_joins):
    instruction = prose(10, 16)
    items = [
        f"{instruction} item{letter} {prose(20 + n, 20)}"
        for n, letter in enumerate("abcde")
    ]
    docs = make_documents_df(spark, [instruction, items[3], prose(3, 50), None])
    actual = sorted(
        find_contamination(
            docs, frame(spark, enumerate(items), ITEMS_SCHEMA), max_rare_places=2
        ).collect()
    )
    expected = [(5, 0, 16), (5, 3, 37), (0, None, 0), (0, None, 0)]
    assert [(row.n_items, row.item_id, row.matched_words) for row in actual] == expected


def test_shared_template_does_not_cause_join_explosion(spark, monkeypatch):
    pair_counts = []
    original_scored_items = window_join.scored_items
    rng = random.Random(1)

    def scored_items_spy(matches, match_config):
        pair_counts.append(matches.select("row", "item").distinct().count())
        return original_scored_items(matches, match_config)

    monkeypatch.setattr(window_join, "scored_items", scored_items_spy)
    benchmark_df = frame(
        spark, [(n, make_question_variant(rng)) for n in range(200)], ITEMS_SCHEMA
    )
    docs = make_documents_df(
        spark, [f"{prose(n, n % 7)} {make_question_variant(rng)}" for n in range(200)]
    )
    assert (
        by_id(find_contamination(docs, benchmark_df, max_rare_places=4), "n_items")
        == [200] * 200
    )
    assert sum(pair_counts) < 200 * 200 / 20


def test_saturated_bloom_filter_does_not_change_results(spark, benchmark, monkeypatch):
    monkeypatch.setattr(key_filter, "MAX_CELLS", 1)
    docs = make_documents_df(
        spark, [prose(3, 200), f"{prose(4, 200)} {ORIGINAL_QUESTION}"]
    )
    assert by_id(find_contamination(docs, benchmark), "contaminated") == [False, True]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = np.random.default_rng(0).integers(1 << 64, size=105_000, dtype=np.uint64)
    inserted_keys_df = frame(
        spark, [(key,) for key in keys[:5000].view(np.int64).tolist()], "key bigint"
    )
    hit_indices = key_filter.KeyBloomFilter.of(inserted_keys_df, 5000).passing(keys)
    assert hit_indices[:5000].tolist() == list(range(5000)) and len(hit_indices) < 5020
