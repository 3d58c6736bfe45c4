"""Format conversations as training text with a loss mask, using a declarative template and only Spark SQL.

The template defines a finite-state machine whose states are the roles: a turn is legal if its role may follow the
previous role. Turns are split into segments, each with a loss flag, which are rendered as strings with loss spans.

Formatting never needs a whole conversation in one task. Turns are sorted within blocks of adjacent turn numbers, and
each block is given its initial state and position offset.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    first,
    floor,
    inline,
    instr,
    lag,
    lit,
    max_by,
    replace,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

TURNS_PER_PART = 256
CODE_DIGITS = 2


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format that renders a turn as ``turn_start``, role, ``role_end``, text, ``turn_end``, ``separator``.

    A conversation starts with one of ``first_roles``, follows ``next_roles``, and is complete if it ends with one of
    ``last_roles``. The loss mask covers the text of ``loss_roles``, plus its end marker if ``loss_on_turn_end`` is set.

    Within a text or role, both turn markers, all ``reserved`` strings and ``escape`` itself are replaced by ``escape``
    and a numeric code. This prevents content from injecting a turn, and ``unescaped`` reverses it exactly.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    separator: str = "\n"
    reserved: tuple[str, ...] = ("<|endoftext|>",)
    escape: str = "␛"
    first_roles: tuple[str, ...] = ("system", "user")
    next_roles: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant", "tool"),
        }
    )
    last_roles: tuple[str, ...] = ("assistant",)
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_turn_end: bool = False

    def __post_init__(self) -> None:
        controls = self._controls(in_role=True)
        if (
            len(self.escape) != 1
            or len(controls) > 10**CODE_DIGITS
            or any(c == "" or c[0].isdigit() for c in controls)
        ):
            raise ValueError(
                "The escape is one character, and no control string is empty or starts with a digit"
            )
        for (i, left), (j, right) in itertools.product(enumerate(controls), repeat=2):
            if (i != j and left in right) or any(
                left.endswith(right[:n]) for n in range(1, len(right))
            ):
                raise ValueError(
                    f"{left!r} and {right!r} can overlap, so a text could complete one of them"
                )

    def allows(self, state: Column, role: Column) -> Column:
        """Return whether ``role`` is a valid transition from ``state``, which is null before the first turn."""
        is_legal = when(state.isNull(), role.isin(*self.first_roles))
        for previous_role, allowed_roles in self.next_roles.items():
            is_legal = is_legal.when(state == previous_role, role.isin(*allowed_roles))
        return is_legal.otherwise(False)

    def escaped(self, value: Column, *, in_role: bool = False) -> Column:
        for control, code in self._codes(in_role):
            value = replace(value, lit(control), lit(code))
        return value

    def unescaped(self, value: Column) -> Column:
        for control, code in reversed(self._codes(in_role=True)):
            value = replace(value, lit(code), lit(control))
        return value

    def _controls(self, in_role: bool) -> list[str]:
        return [
            self.escape,
            self.turn_start,
            self.turn_end,
            *self.reserved,
            *([self.role_end] if in_role else []),
        ]

    def _codes(self, in_role: bool) -> Sequence[tuple[str, str]]:
        return [
            (control, f"{self.escape}{i:0{CODE_DIGITS}}")
            for i, control in enumerate(self._controls(in_role))
        ]


def validate_turns(
    turns: DataFrame, template: ChatTemplate, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Validate role transitions in rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each turn gets a zero-based ``position``, ``legal`` and ``conversation_turns``. ``block`` and ``part`` (the part's
    start position) split a conversation into runs of at most ``turns_per_part`` turns. An illegal turn is flagged but
    kept, and the state machine continues from its role.

    Null roles and texts are treated as empty, and texts may be of any length. Null turn numbers sort last. Turns with
    the same number, including exact duplicates, are all kept and ordered by role and text. Rows with a null
    ``conv_id`` form one conversation. Empty input gives an empty result. Other columns are ignored.
    """
    max_bigint = lit((1 << 63) - 1)
    normalised = turns.select(
        "conv_id",
        coalesce(floor(col("turn") / turns_per_part), max_bigint).alias("block"),
        coalesce(col("turn").cast("bigint"), max_bigint).alias("turn"),
        *(
            coalesce(col(name).cast("string"), lit("")).alias(name)
            for name in ("role", "text")
        ),
    )
    blocks = normalised.groupBy("conv_id", "block").agg(
        count("*").alias("n_turns"),
        F.max(struct("turn", "role"))["role"].alias("exit_state"),
    )
    block_window = Window.partitionBy("conv_id").orderBy("block")
    running_total = F.sum("n_turns").over(
        block_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = F.sum("n_turns").over(
        block_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    entry_rows = blocks.select(
        "conv_id",
        "block",
        lag("exit_state").over(block_window).alias("role"),
        struct(
            (running_total - col("n_turns")).alias("offset"), total.alias("total")
        ).alias("entry"),
    )

    # An entry row has a null turn number, so it sorts first in its block and acts as the preceding turn.
    turn_window = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
    with_state = normalised.unionByName(
        entry_rows, allowMissingColumns=True
    ).withColumns(
        {
            "state": lag("role").over(turn_window),
            "index": row_number().over(turn_window) - 2,
            "entry": first("entry").over(
                turn_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
        }
    )
    position = col("entry.offset") + col("index")
    return with_state.filter("index >= 0").select(
        "conv_id",
        "block",
        (position - col("index") % turns_per_part).alias("part"),
        position.alias("position"),
        col("entry.total").alias("conversation_turns"),
        "role",
        template.allows(col("state"), col("role")).alias("legal"),
        "text",
    )


def validate(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return ``n_turns``, the ``first_violation`` position (if any), ``valid`` and ``complete`` per conversation."""
    validated = validate_turns(
        turns.select("conv_id", "turn", "role", lit("").alias("text")), template
    )
    return validated.groupBy("conv_id").agg(
        count("*").alias("n_turns"),
        _first_violation(),
        bool_and("legal").alias("valid"),
        max_by("role", "position").isin(*template.last_roles).alias("complete"),
    )


def split_into_segments(
    turns: DataFrame, template: ChatTemplate, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Explode each row from ``validate_turns`` into rows of ``segment_no``, ``kind``, ``text`` and ``loss``."""
    is_loss_role = col("role").isin(*template.loss_roles)
    no_loss = lit(False)
    role = template.escaped(col("role"), in_role=True)
    layout = [
        (
            "header",
            concat(lit(template.turn_start), role, lit(template.role_end)),
            no_loss,
        ),
        ("content", template.escaped(col("text")), is_loss_role),
        (
            "end",
            lit(template.turn_end),
            is_loss_role if template.loss_on_turn_end else no_loss,
        ),
        ("separator", lit(template.separator), no_loss),
    ]
    segments = [
        struct(
            lit(number).alias("segment_no"),
            lit(kind).alias("kind"),
            text.alias("text"),
            loss.alias("loss"),
        )
        for number, (kind, text, loss) in enumerate(layout)
    ]
    validated = validate_turns(turns, template, turns_per_part)
    return validated.select(
        *(name for name in validated.columns if name != "text"),
        inline(array(*segments)),
    )


def render(segments: DataFrame) -> DataFrame:
    """Concatenate the output of ``split_into_segments`` into one row per conversation part, with no extra shuffle.

    ``formatted`` is the part's text, and ``loss_spans`` lists the zero-based ``start`` and ``length`` of each span in
    the loss mask, in code points. Concatenating a conversation's parts in ``part`` order gives its full text.
    """
    parts = segments.groupBy("conv_id", "block", "part", "conversation_turns").agg(
        count_if(col("segment_no") == 0).alias("n_turns"),
        _first_violation(),
        sort_array(
            collect_list(struct("position", "segment_no", "text", "loss"))
        ).alias("segments"),
    )

    def accumulate_spans(acc: Column, segment: Column) -> Column:
        length = F.length(segment["text"])
        span = struct(acc["end"].alias("start"), length.alias("length"))
        spans = when(segment["loss"], array_append(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return struct((acc["end"] + length).alias("end"), spans.alias("spans"))

    initial = struct(lit(0), array()).cast(
        "struct<end: int, spans: array<struct<start: int, length: int>>>"
    )
    return parts.withColumns(
        {
            "formatted": array_join(col("segments.text"), ""),
            "loss_spans": aggregate("segments", initial, accumulate_spans)["spans"],
        }
    ).drop("block", "segments")


def parse_turns(formatted: Column, template: ChatTemplate) -> Column:
    """Parse a formatted string into the unescaped ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        body = substring_index(turn, template.turn_end, 1)
        text = substr(body, instr(turn, template.role_end) + len(template.role_end))
        role = substring_index(turn, template.role_end, 1)
        return struct(
            template.unescaped(role).alias("role"),
            template.unescaped(text).alias("text"),
        )

    start_pattern = "".join(
        f"\\x{{{ord(character):x}}}" for character in template.turn_start
    )
    return transform(
        F.filter(split(formatted, start_pattern), lambda _, index: index > 0),
        parse_turn,
    )


def extract_loss_text(
    formatted: Column, loss_spans: Column, template: ChatTemplate
) -> Column:
    """Return the text of all loss spans, concatenated in order and unescaped."""
    span_texts = transform(
        loss_spans, lambda span: substr(formatted, span["start"] + 1, span["length"])
    )
    return template.unescaped(array_join(span_texts, ""))


def compute_round_trip_digests(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    """Audit the output of ``render`` by re-parsing its strings and loss spans into per-conversation counts and digests.

    ``turns_sha256`` hashes role, newline, text, newline for each turn, and ``loss_sha256`` hashes the loss text.
    Partial digests cannot be merged, so this is the only step that concatenates a multi-part conversation.
    """
    newline = lit("\n")
    parsed = parts.withColumns(
        {
            "turns": parse_turns(col("formatted"), template),
            "loss": extract_loss_text(col("formatted"), col("loss_spans"), template),
        }
    )
    serialised_turns = transform(
        "turns", lambda turn: concat(turn["role"], newline, turn["text"], newline)
    )
    hash_inputs = {
        "turns_sha256": array_join(serialised_turns, ""),
        "loss_sha256": col("loss"),
    }
    is_single_part = col("n_turns") == col("conversation_turns")
    payloads = (
        when(is_single_part, sha2(text, 256)).otherwise(text).alias(name)
        for name, text in hash_inputs.items()
    )
    conversations = parsed.groupBy("conv_id").agg(
        F.sum(size("turns")).alias("n_turns"),
        F.sum(F.length("loss")).alias("loss_chars"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
        F.min("first_violation").alias("first_violation"),
        sort_array(collect_list(struct("part", *payloads))).alias("pieces"),
    )

    def finalise_digest(name: str) -> Column:
        concatenated = array_join(col("pieces")[name], "")
        return (
            when(size("pieces") == 1, concatenated)
            .otherwise(sha2(concatenated, 256))
            .alias(name)
        )

    return conversations.select(
        "conv_id",
        "n_turns",
        finalise_digest("turns_sha256"),
        "loss_chars",
        finalise_digest("loss_sha256"),
        "formatted_chars",
        col("first_violation").isNull().alias("valid"),
        "first_violation",
    )


def _first_violation() -> Column:
    return F.min(when(~col("legal"), col("position"))).alias("first_violation")
