"""Compile license templates into word-level finite automata.

A template is license text written in the SPDX License List markup:

- ``<<beginOptional>> ... <<endOptional>>`` marks a region that may be omitted as a whole, and may be nested;
- ``<<var;name="holder";match=".{0,8}">>`` matches 0 to 8 arbitrary words, and ``.*`` or ``.+`` matches up to
  ``OPEN_REGION_WORDS`` words;
- ``<<var;name="verb";match="is|are|may be">>`` matches one of the listed alternatives.

All other words are mandatory and must match exactly. Case, punctuation and line breaks are ignored.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

OPEN_REGION_WORDS = 30

TAG_PATTERN = re.compile(r"<<(.*?)>>", re.DOTALL)
MATCH_ATTRIBUTE_PATTERN = re.compile(r'var;(?:.*;)?match="(.*)"', re.DOTALL)
WILDCARD_PATTERN = re.compile(r"\.\{(\d+),(\d+)\}")
ALTERNATIVES_PATTERN = re.compile(r"[\w\s,'/|-]*")

# A word is a run of digits, letters and non-ASCII characters. Only ASCII letters are lowercased.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_WORD_BYTES = bytes.maketrans(
    _SEPARATORS + string.ascii_uppercase.encode(),
    b" " * len(_SEPARATORS) + string.ascii_lowercase.encode(),
)


def split_words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


@dataclass(frozen=True)
class Template:
    """The ``markup`` for one form of the license ``label``. ``kind`` names the form, e.g. notice or full text."""

    label: str
    kind: str
    markup: str


class Match(NamedTuple):
    """A matched word span ``[start, end)``, in which ``n_worded`` words match template literals."""

    start: int
    end: int
    n_worded: int


class Automaton:
    """A nondeterministic finite automaton for one template. It starts in state 0 and only moves to later states."""

    def __init__(self, markup: str) -> None:
        self.on_word: list[dict[bytes, int]] = []
        self.on_any: list[int | None] = []
        self.skips: list[list[int]] = []
        # Each entry lists alternative phrases, one of which must appear in every match.
        self.mandatory: list[tuple[bytes, ...]] = []
        self.accepting = self._compile(markup)
        if not self.mandatory:
            raise ValueError("A template needs mandatory wording")
        # Check the longest phrases first: they are the rarest, so the prefilter short-circuits sooner.
        self.mandatory.sort(key=lambda phrases: -min(map(len, phrases)))
        self.reachable = [{state} for state in range(len(self.skips))]
        for state in reversed(range(len(self.skips))):
            self.reachable[state].update(
                *(self.reachable[target] for target in self.skips[state])
            )

    @property
    def anchor(self) -> bytes:
        """The longest phrase required in every match, or empty if all mandatory phrases have alternatives."""
        return next(
            (phrases[0] for phrases in self.mandatory if len(phrases) == 1), b""
        )

    def may_match(self, joined_words: bytes) -> bool:
        """Return whether a text, given as words joined by single spaces, contains all mandatory phrases."""
        return all(
            any(phrase in joined_words for phrase in phrases)
            for phrases in self.mandatory
        )

    def matches(self, words: Sequence[bytes]) -> list[Match]:
        """Find all matches of the template in a single pass over ``words``.

        Among candidates with the same start or end, prefer the one with the most literal words, then the
        shortest. Matches contained in another match are dropped.
        """
        best_by_start: dict[int, Match] = {}
        for match in self._best_by_end(words):
            if (
                match.start not in best_by_start
                or match.n_worded > best_by_start[match.start].n_worded
            ):
                best_by_start[match.start] = match
        results: list[Match] = []
        for match in sorted(best_by_start.values()):
            if not results or match.end > results[-1].end:
                results.append(match)
        return results

    def _best_by_end(self, words: Sequence[bytes]) -> Iterator[Match]:
        start_states = self.reachable[0]
        starts_with_wildcard = any(self.on_any[state] for state in start_states)
        start_words = {word for state in start_states for word in self.on_word[state]}
        # Map each active state to its best partial match: (literal word count, start position).
        active: dict[int, tuple[int, int]] = {}
        for position, word in enumerate(words):
            if starts_with_wildcard or word in start_words:
                for state in start_states:
                    active[state] = max(active.get(state, (0, position)), (0, position))
            if active:
                active = self._step(active, word)
                if self.accepting in active:
                    n_literals, start = active[self.accepting]
                    yield Match(start, position + 1, n_literals)

    def _step(
        self, active: dict[int, tuple[int, int]], word: bytes
    ) -> dict[int, tuple[int, int]]:
        next_active: dict[int, tuple[int, int]] = {}
        for state, (n_literals, start) in active.items():
            for target, increment in (
                (self.on_word[state].get(word), 1),
                (self.on_any[state], 0),
            ):
                if target is not None:
                    candidate = (n_literals + increment, start)
                    for next_state in self.reachable[target]:
                        next_active[next_state] = max(
                            next_active.get(next_state, candidate), candidate
                        )
        return next_active

    def _compile(self, markup: str) -> int:
        state, optional_stack = self._new_state(), []
        for index, segment in enumerate(TAG_PATTERN.split(markup)):
            if index % 2 == 0:
                state = self._after_choice(
                    state, [segment], required=not optional_stack
                )
            elif segment.startswith("beginOptional"):
                optional_stack.append(state)
                state = self._new_state(state)
            elif segment == "endOptional" and optional_stack:
                state = self._new_state(state, optional_stack.pop())
            elif attribute := MATCH_ATTRIBUTE_PATTERN.fullmatch(segment):
                state = self._after_replaceable(
                    state, attribute[1], required=not optional_stack
                )
            else:
                raise ValueError(f"Unexpected markup <<{segment}>>")
        if optional_stack:
            raise ValueError("An optional region is not closed")
        return state

    def _after_replaceable(self, state: int, pattern: str, required: bool) -> int:
        pattern = {
            ".*": f".{{0,{OPEN_REGION_WORDS}}}",
            ".+": f".{{1,{OPEN_REGION_WORDS}}}",
        }.get(pattern, pattern)
        if bounds := WILDCARD_PATTERN.fullmatch(pattern):
            chain = [state]
            for _ in range(int(bounds[2])):
                chain.append(self._new_state())
                self.on_any[chain[-2]] = chain[-1]
            return self._new_state(*chain[int(bounds[1]) :])
        if not ALTERNATIVES_PATTERN.fullmatch(pattern):
            raise ValueError(
                f"A replaceable region is a number of words or a choice of wordings, not {pattern!r}"
            )
        return self._after_choice(state, pattern.split("|"), required)

    def _after_choice(
        self, state: int, alternatives: Sequence[str], required: bool
    ) -> int:
        choices = [split_words(alternative.encode()) for alternative in alternatives]
        if required and all(choices):
            self.mandatory.append(tuple(map(b" ".join, choices)))
        return self._new_state(
            *[self._after_words(self._new_state(state), words) for words in choices]
        )

    def _after_words(self, state: int, words: Sequence[bytes]) -> int:
        for word in words:
            self.on_word[state][word] = next_state = self._new_state()
            state = next_state
        return state

    def _new_state(self, *predecessors: int) -> int:
        """Add a state with an epsilon transition from each of ``predecessors``."""
        state = len(self.skips)
        self.on_word.append({})
        self.on_any.append(None)
        self.skips.append([])
        for predecessor in predecessors:
            self.skips[predecessor].append(state)
        return state
