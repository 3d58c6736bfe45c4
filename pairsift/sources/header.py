"""Parsing of header files, which define the fields of headerless CSV data.

A header has one ``@attribute NAME DOMAIN`` line per field, in field order, and may contain other lines.
It only describes a schema, so it is small enough to collect to the driver; both limits below are enforced.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    split,
    struct,
    transform,
)

from pairsift.functions.fields import DECIMAL_PATTERN
from pairsift.runtime import create_report_df
from pairsift.sources.files import size_in_bytes
from pairsift.spec import CLASS_ATTRIBUTE, Features, FeatureSpec

ATTRIBUTE_KEYWORD = "@attribute"
MAX_ATTRIBUTES = 100_000
MAX_HEADER_BYTES = 64 << 20

# All whitespace: ASCII, Unicode spaces, the four separator control characters and next-line (NEL).
_SPACE = r"\s\p{Z}\x1c-\x1f\x85"
_NAME_AND_REST = rf"(?s)\A[{_SPACE}]*+[^{_SPACE}]*+[{_SPACE}]*+([^{_SPACE}]*+)(.*)"
_MEMBERS = re.compile(r"\{(.*)\}")
_RANGE = re.compile(
    rf"(real|integer)\s*\[\s*({DECIMAL_PATTERN})\s*,\s*({DECIMAL_PATTERN})\s*\]"
)


class HeaderError(ValueError):
    """Raised when a header is invalid or lacks an attribute that a job requires."""


def _declares_attribute(line: Column) -> Column:
    return line.contains(ATTRIBUTE_KEYWORD)


def _parse_attribute_line() -> list[Column]:
    name, declaration = (
        regexp_extract("line", _NAME_AND_REST, group) for group in (1, 2)
    )
    return [
        nullif(name, lit("")).alias("attr_name"),
        col("line").contains("{").alias("nominal"),
        declaration.alias("declaration"),
    ]


def read_attributes(spark: SparkSession, path: str) -> DataFrame:
    """Read ``pos``, ``line_no``, ``attr_name``, ``nominal`` and ``declaration`` for each attribute in a header file.

    Any line containing the lowercase keyword declares an attribute. Its name is the line's second token, or
    null if there is none. The file is read as a single record because line order matters.
    """
    text_df = spark.read.text(path, wholetext=True)
    if len(text_df.inputFiles()) > 1 or size_in_bytes(spark, path) > MAX_HEADER_BYTES:
        raise HeaderError(
            f"{path} is not a header: expected one file of at most {MAX_HEADER_BYTES} bytes"
        )
    numbered_lines = transform(
        split("value", r"\r?\n"),
        lambda line, index: struct((index + 1).alias("line_no"), line.alias("line")),
    )
    attr_lines = F.filter(
        numbered_lines, lambda entry: _declares_attribute(entry["line"])
    )
    lines_df = text_df.select(posexplode(attr_lines).alias("slot", "entry")).selectExpr(
        "slot + 1 AS pos", "entry.*"
    )
    return lines_df.select(
        "pos", col("line_no").cast("bigint"), *_parse_attribute_line()
    )


@dataclass(frozen=True)
class Domain:
    """The values that a header allows for an attribute. ``kind`` is members, real, integer or any."""

    kind: str
    members: tuple[str, ...] = ()
    low: float | None = None
    high: float | None = None

    @classmethod
    def declared_as(cls, text: str) -> Domain:
        if members_match := _MEMBERS.fullmatch(text.strip()):
            return cls(
                "members",
                members=tuple(member.strip() for member in members_match[1].split(",")),
            )
        if range_match := _RANGE.fullmatch(text.strip()):
            return cls(
                range_match[1], low=float(range_match[2]), high=float(range_match[3])
            )
        return cls("any")

    @property
    def is_text(self) -> bool:
        return self.kind == "members" and not any(
            re.fullmatch(DECIMAL_PATTERN, member) for member in self.members
        )


@dataclass(frozen=True)
class Attribute:
    """A single data field. ``pos`` is 1-based; ``name`` is None if the header line omits it."""

    pos: int
    name: str | None
    nominal: bool = False
    domain: Domain = Domain("any")

    @property
    def slot(self) -> int:
        """The field's 0-based array index."""
        return self.pos - 1


@dataclass(frozen=True)
class Header:
    """The attributes of a CSV layout, or a subset of them, in field order."""

    attributes: tuple[Attribute, ...]

    @classmethod
    def of_names(cls, names: Iterable[str]) -> Header:
        return cls(
            tuple(Attribute(pos, name) for pos, name in enumerate(names, start=1))
        )

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> Header:
        return cls._from_declarations(read_attributes(spark, path))

    @classmethod
    def from_lines(cls, lines_df: DataFrame) -> Header:
        """Parse a header from a DataFrame of ``line_no`` and ``line``, regardless of row order."""
        attr_lines_df = lines_df.filter(_declares_attribute(col("line")))
        return cls._from_declarations(
            attr_lines_df.select("line_no", *_parse_attribute_line())
        )

    @classmethod
    def _from_declarations(cls, declarations_df: DataFrame) -> Header:
        rows = declarations_df.orderBy("line_no").take(MAX_ATTRIBUTES + 1)
        if len(rows) > MAX_ATTRIBUTES:
            raise HeaderError(
                f"The header declares more than {MAX_ATTRIBUTES} attributes"
            )
        return cls(
            tuple(
                Attribute(
                    pos, row.attr_name, row.nominal, Domain.declared_as(row.declaration)
                )
                for pos, row in enumerate(rows, start=1)
            )
        )

    def __len__(self) -> int:
        return len(self.attributes)

    def __iter__(self) -> Iterator[Attribute]:
        return iter(self.attributes)

    def __getitem__(self, name: str) -> Attribute:
        """Return the first attribute with exactly this name."""
        for attribute in self.attributes:
            if attribute.name == name:
                return attribute
        raise HeaderError(f"The header has no attribute named {name!r}")

    @property
    def features(self) -> Header:
        """All attributes except the class attribute."""
        return Header(
            tuple(attribute for attribute in self if attribute.name != CLASS_ATTRIBUTE)
        )

    @property
    def nominal(self) -> tuple[Attribute, ...]:
        return tuple(attribute for attribute in self if attribute.nominal)

    @property
    def numeric(self) -> tuple[Attribute, ...]:
        return tuple(attribute for attribute in self if not attribute.nominal)

    def spec_for(self, features: Features) -> FeatureSpec:
        """Resolve ``features`` to a ``FeatureSpec``. Given only names, treat nominal attributes as categorical.

        Declared types are preserved, except that an attribute with only non-numeric members is always categorical.
        """
        if not isinstance(features, FeatureSpec):
            return FeatureSpec(
                tuple(features), tuple(name for name in features if self[name].nominal)
            )
        categorical = (
            name
            for name in features.attributes
            if name in features.categorical or self[name].domain.is_text
        )
        return FeatureSpec(features.attributes, tuple(categorical))

    def names_starting_with(self, prefix: str) -> list[str]:
        return [
            attribute.name
            for attribute in self
            if attribute.name and attribute.name.startswith(prefix)
        ]

    def require_unique_names(self, ignore_case: bool = False) -> None:
        names = [attribute.name for attribute in self if attribute.name is not None]
        counts = Counter(name.lower() if ignore_case else name for name in names)
        duplicates = sorted(name for name, count in counts.items() if count > 1)
        if duplicates:
            hint = (
                " (set spark.sql.caseSensitive if they differ in case)"
                if ignore_case
                else ""
            )
            raise HeaderError(
                f"The header repeats attribute names: {', '.join(duplicates)}{hint}"
            )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return each attribute's position, name and domain. At most ``MAX_ATTRIBUTES`` rows, so safe to broadcast."""
        rows = (
            {
                "pos": a.pos,
                "attr_name": a.name,
                "nominal": a.nominal,
                **asdict(a.domain),
            }
            for a in self
        )
        domain_ddl = "kind string, members array<string>, low double, high double"
        return create_report_df(
            spark, rows, f"pos int, attr_name string, nominal boolean, {domain_ddl}"
        )
