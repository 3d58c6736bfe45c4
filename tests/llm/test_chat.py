"""Tests for chat template rendering and validation. All conversations are synthetic."""

import hashlib
import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from pairsift.llm import chat
from pairsift.llm.chat import ChatTemplate
from pairsift.llm.tables import SCHEMAS, read_table
from tests.llm.support import frame, get_executed_plan, prose

TURNS_SCHEMA = SCHEMAS["conversations"]
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": None}
BRACKET_TEMPLATE = ChatTemplate(
    turn_start="[turn]",
    role_end=": ",
    turn_end="[/turn]",
    separator="",
    reserved=(),
    escape="\\",
)


def collect_digests(turns_df, template, turns_per_part=chat.TURNS_PER_PART) -> dict:
    parts_df = chat.render(chat.split_into_segments(turns_df, template, turns_per_part))
    return {
        row[0]: row[1:5]
        for row in chat.compute_round_trip_digests(parts_df, template).collect()
    }


def compute_expected_digests(rows) -> dict:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))

    def compute_digests(turns: list) -> tuple:
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        transcript_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        return len(turns), transcript_digest, len(loss_text), loss_digest

    return {conv_id: compute_digests(turns) for conv_id, turns in conversations.items()}


def test_round_trip_preserves_stored_conversations(spark, corpus):
    turns_df = read_table(spark, corpus, "conversations")
    assert collect_digests(turns_df, ChatTemplate()) == compute_expected_digests(
        turns_df.collect()
    )


@pytest.mark.parametrize(
    ("template", "turns_per_part"),
    [(ChatTemplate(), 256), (ChatTemplate(), 3), (BRACKET_TEMPLATE, 2)],
)
def test_round_trip_preserves_adversarial_text_and_edge_case_rows(
    spark, template, turns_per_part
):
    rng = random.Random(0)
    markers = [
        template.turn_start,
        template.turn_end,
        template.role_end,
        template.escape,
    ]
    fragments = [
        *markers,
        *(marker[:3] for marker in markers),
        *(marker[3:] for marker in markers),
        "0",
        "1",
        "02",
        "🙂",
        "assistant",
    ]

    def make_fuzz_text() -> str | None:
        return rng.choice(
            [None, *("".join(rng.choices(fragments, k=count)) for count in range(7))]
        )

    rows = [
        (
            conv_id,
            rng.choice([None, *range(-3, 30)]),
            rng.choice(["user", "assistant", make_fuzz_text()]),
            make_fuzz_text(),
        )
        for conv_id in rng.choices([None, *range(40)], k=600)
    ]
    rows += [
        *rows[:30],
        (50, 0, "assistant", prose(1, 40_000)),
        *[(51, 7, "user", "tie")] * 20,
    ]
    turns_df = frame(spark, rows, TURNS_SCHEMA).withColumns(
        {name: lit("own") for name in ("block", "loss", "position")}
    )
    assert collect_digests(
        turns_df, template, turns_per_part
    ) == compute_expected_digests(rows)


def test_render_returns_formatted_text_and_loss_spans(spark):
    turns_df = frame(
        spark, [(1, 1, "assistant", "é<|im_end|>"), (1, 0, "user", "hi")], TURNS_SCHEMA
    )
    part = chat.render(
        chat.split_into_segments(turns_df, ChatTemplate(loss_on_turn_end=True))
    ).first()
    assert (
        part.formatted
        == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\né␛02<|im_end|>\n"
    )
    assert [
        part.formatted[start : start + length] for start, length in part.loss_spans
    ] == ["é␛02", "<|im_end|>"]


def test_validates_transitions_for_all_short_role_sequences(spark):
    sequences = [
        "".join(roles)
        for length in range(1, 5)
        for roles in itertools.product(ROLES, repeat=length)
    ]
    # Space out the turn numbers so that each block contains only one or two turns.
    rows = [
        (conv_id, 150 * i, ROLES[role], "")
        for conv_id, roles in enumerate(sequences)
        for i, role in enumerate(roles)
    ]
    valid_transitions = {"^s", "^u", "su", "ua", "au", "at", "ta", "tt"}

    def compute_expected(roles: str) -> tuple:
        violation_index = next(
            (
                i
                for i in range(len(roles))
                if f"^{roles}"[i : i + 2] not in valid_transitions
            ),
            None,
        )
        return len(roles), violation_index, violation_index is None, roles.endswith("a")

    actual = sorted(
        chat.validate(frame(spark, rows, TURNS_SCHEMA), ChatTemplate()).collect()
    )
    assert [row[1:] for row in actual] == [
        compute_expected(roles) for roles in sequences
    ]


@pytest.mark.parametrize(
    "settings",
    [{"turn_end": "###"}, {"escape": "|"}, {"reserved": ("1x",)}, {"role_end": ""}],
)
def test_rejects_templates_that_cannot_round_trip(settings):
    with pytest.raises(ValueError):
        ChatTemplate(**settings)


def test_render_avoids_python_udfs_and_shuffles_text_once(spark, small_tables):
    plan = get_executed_plan(
        chat.render(
            chat.split_into_segments(
                read_table(spark, small_tables, "conversations"), ChatTemplate()
            )
        )
    )
    assert "Python" not in plan and "Arrow" not in plan
    assert plan.partition("Union")[0].count("Exchange") == 1
