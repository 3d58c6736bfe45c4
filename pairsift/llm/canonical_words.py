"""Normalise texts into templates: words with numbers, names and units replaced by typed placeholders (*slots*)."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from struct import Struct

import numpy as np
import pyarrow as pa
import regex
from xxhash import xxh3_64_intdigest

from pairsift.llm.hashing import window_hashes, word_hashes
from pairsift.llm.word_table import WordRecordReader

WORDING, NUMBER, NAME, UNIT = range(4)

# A token is a number with its separators, a run of letters, a unit symbol, or one character of an unspaced script.
_UNSPACED_SCRIPTS = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}"
TOKEN_PATTERN = regex.compile(
    rf"\p{{N}}+(?:[.,:/]\p{{N}}+)*|[[\p{{L}}\p{{M}}]--[{_UNSPACED_SCRIPTS}]]+|[\p{{Sc}}%°{_UNSPACED_SCRIPTS}]",
    regex.VERSION1,
)

# English number words.
NUMBER_WORDS = frozenset(
    """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
    """.split()
)

# Units of length, mass, volume, time, money and physics. Names also match with a plural "s"; other forms match as is.
_UNIT_NAMES = """meter metre kilometer kilometre centimeter centimetre millimeter millimetre mile yard acre gram
    kilogram milligram ton tonne pound ounce liter litre milliliter millilitre gallon quart pint cup second minute hour
    day week month year dollar cent euro rupee peso degree watt volt joule newton calorie byte""".split()
_UNIT_FORMS = "inch inches foot feet percent yen km cm mm mi ft kg mg lb lbs oz ml sec min hr hrs mph kph kw kwh % °"
UNITS = frozenset(
    [*_UNIT_NAMES, *(f"{name}s" for name in _UNIT_NAMES), *_UNIT_FORMS.split()]
)

# English words that are usually capitalised because they start a sentence, not because they are names.
SENTENCE_OPENERS = frozenset(
    """a an the this that these those there here i you he she it we they my your his her its our their each every all
    some any both no not how what when where which who whom whose why if then so and but or because since while after
    before in on at by for from of to with as is are was were do does did can could will would should has have had
    now last next later finally however also suppose assume given let find calculate compute determine solve explain
    """.split()
)


def classify_token(token: str) -> int:
    """Classify a token as a number, unit, name or plain word. Names are title-cased and not common sentence openers."""
    casefolded = token.casefold()
    if not token[0].isalpha() and token[0].isnumeric() or casefolded in NUMBER_WORDS:
        return NUMBER
    if casefolded in UNITS or unicodedata.category(token[0]) == "Sc":
        return UNIT
    return NAME if token.istitle() and casefolded not in SENTENCE_OPENERS else WORDING


@dataclass(frozen=True)
class CanonicalWords:
    """Flattened words of a batch of texts: case-insensitive hashes, token kinds, and each text's start offset."""

    values: np.ndarray
    kinds: np.ndarray
    offsets: np.ndarray

    PLACEHOLDERS = word_hashes([b"", b"<number>", b"<name>", b"<unit>"])

    def window_keys(self, width: int) -> Iterator[tuple[bool, np.ndarray]]:
        """Yield ``(is_verbatim, keys)`` for all windows: first as written, then with placeholders for slots."""
        yield True, window_hashes(self.values, width)
        yield False, window_hashes(
            np.where(self.kinds, self.PLACEHOLDERS.take(self.kinds), self.values), width
        )


class Canonicaliser:
    """Tokenises texts into ``CanonicalWords``, ignoring punctuation and differences in Unicode composition."""

    PACKED = Struct("<QB")
    RECORD = np.dtype([("value", "<u8"), ("kind", "u1")])

    def __init__(self) -> None:
        self.records = WordRecordReader(self._packed, self.RECORD)

    def words(self, texts: pa.Array) -> CanonicalWords:
        records, offsets = self.records.of_texts(texts)
        return CanonicalWords(records["value"].copy(), records["kind"].copy(), offsets)

    def _packed(self, raw_word: bytes) -> bytes:
        tokens = TOKEN_PATTERN.findall(
            unicodedata.normalize("NFKC", raw_word.decode(errors="replace"))
        )
        return b"".join(
            [
                self.PACKED.pack(
                    xxh3_64_intdigest(token.casefold()), classify_token(token)
                )
                for token in tokens
            ]
        )
