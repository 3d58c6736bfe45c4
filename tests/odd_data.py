"""Small edge-case tables in the standard layout. All values, including the corrupted ones, are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pairsift.sources.tables import SCHEMAS
from pairsift.spec import CONTACT_FEATURES

HEADER = [
    "% a comment",
    "@relation pairs",
    "@attribute chain_length integer [1, 5]",
    "\t@attribute  PredCN_central_2 integer[ 0,4 ] ",
    "@ATTRIBUTE retired real [0, 1]",
    "@attribute PredSS_r1_4 { C, H ,E}",
    "@attribute PredSS_r2_-1 {C,H}",
    "",
    "@attribute PSSM_r1_3_T integer [-3, 3]",
    "@attribute AA_freq_central_M real [0.0, 1.0]",
    "@attribute PSSM_r2_-1_A real [-1e1, 2.5]",
    "@attribute odd.`name` numeric",
    "@attribute never_known real [0, 1]",
    "@attribute serial integer [0, 9999999999]",
    "@attribute PSSM_r2_-1_L integer [-3, 3]",
    "@attribute PSSM_r1_-2_R integer [-3, 3]",
    "@attribute class {0,1}",
    "@data",
]
CURATED_HEADER = ",".join(CONTACT_FEATURES.file_header)

INVALID_NUMBERS = [
    "",
    "?",
    " ? ",
    "n/a",
    "NaN",
    "Infinity",
    "1e999",
    "1d",
    "0x10",
    "\t1",
]
EDGE_CASE_NUMBERS = [*INVALID_NUMBERS, " 2 ", "+3", "5.0E-4", ".5", "-0"]
EDGE_CASE_TEXTS = [
    "",
    "?",
    "c",
    " H",
    '"C',
    'E"',
    "\\",
    "#",
    "Ε",
    "Ａ",
    "\U0001f9ec",
    "\tC",
    "C\rH",
    "H" * 1100,
]
EDGE_CASE_CLASSES = ["", "?", "-1", "+1", "1.0", " 1 ", "pos", "2147483648"]
EDGE_CASE_DOUBLES = [None, math.nan, math.inf, -math.inf, -0.0]
START = datetime(2025, 3, 1, 22)


def make_header_rows() -> list[tuple]:
    """Return the header rows in reverse order, with non-consecutive line numbers."""
    return [(3 * index + 2, line) for index, line in enumerate(HEADER)][::-1]


def make_edge_case_rows() -> dict[str, list[tuple]]:
    """Generate rows for every table. Contacts are the majority class, and one protein has a third of the rows."""
    rng = random.Random(11)

    def maybe_edge_case(value: Any, edge_cases: Sequence[Any]) -> Any:
        return rng.choice(edge_cases) if rng.random() < 0.08 else value

    def make_number(low: int = -4, high: int = 4) -> str:
        return maybe_edge_case(str(rng.randint(low, high)), EDGE_CASE_NUMBERS)

    def make_text() -> str:
        return rng.choice(EDGE_CASE_TEXTS if rng.random() < 0.2 else "CCCHHE")

    def make_line(*fields: str) -> str | None:
        line = ",".join(
            [*fields, maybe_edge_case(rng.choice("011"), EDGE_CASE_CLASSES)]
        )
        return maybe_edge_case(
            line,
            [None, "", "  ", "% note", line + ",", line[:5], line * 2, CURATED_HEADER],
        )

    def make_raw_line() -> str | None:
        middle_fields = (
            make_number(),
            make_number(0, 1),
            make_number(),
            make_number(),
            "?",
            str(rng.getrandbits(33)),
        )
        return make_line(
            str(rng.randint(1, 6)),
            make_number(0),
            make_text(),
            make_text(),
            *middle_fields,
            make_number(),
            make_number(),
        )

    def make_protein_id() -> int | None:
        return maybe_edge_case(rng.choice([1, 1, 1, 2, 3, 4, 5, 6, 7]), [None])

    def make_features() -> tuple:
        contacts, *scores = (
            maybe_edge_case(rng.randint(-4, 4), [None, -20]) for _ in range(4)
        )
        category = maybe_edge_case(
            make_text(), [None, "H,E", "two\nlines", "end\r\n", " ", '""']
        )
        return (
            contacts,
            category,
            scores[0],
            maybe_edge_case(rng.randint(0, 4) / 7, EDGE_CASE_DOUBLES),
            *scores[1:],
        )

    def make_label() -> int | None:
        return maybe_edge_case(rng.choice([0, 1, 1]), [None, -1, 2])

    def make_timestamp() -> datetime:
        return START + timedelta(hours=rng.randint(0, 3))

    def make_scored_row(model: str) -> tuple:
        raw_score = maybe_edge_case(
            1.0 if model == "flat" else rng.randint(-8, 8) / 4, EDGE_CASE_DOUBLES
        )
        probability = maybe_edge_case(
            rng.randint(-2, 102) / 100,
            [*EDGE_CASE_DOUBLES, 1e300, math.nextafter(0.29, 1)],
        )
        prediction = maybe_edge_case(
            rng.choice([0.0, 1.0, 1.0, 0.5, 0.4, -0.4, -0.5, 1.5, 2.5]),
            EDGE_CASE_DOUBLES,
        )
        label = 1 if model == "one class" else make_label()
        return (
            rng.randint(1, 90),
            model,
            make_protein_id(),
            make_timestamp(),
            raw_score,
            probability,
            prediction,
            label,
        )

    def make_curated_line(line_no: int) -> str | None:
        data_line = make_line(
            make_number(0),
            make_text(),
            make_number(),
            make_number(0, 1),
            make_number(),
            make_number(),
        )
        return (
            rng.choice([CURATED_HEADER, CURATED_HEADER, data_line, None])
            if line_no == 1
            else data_line
        )

    files = ["a.csv", "A.csv", "deep/er/b c.csv", "x=1%.csv"]
    pair_ids = [-(2**63), 2**63 - 1, *rng.sample(range(-400, 4000), 500)]
    duplicate_values = make_protein_id(), 1, "C", 0, 0.0, 0, 0, 1
    candidates = [
        (
            pair_id,
            make_protein_id(),
            maybe_edge_case(make_timestamp(), [None]),
            *make_features(),
        )
        for pair_id in range(150)
    ]
    scored_rows = [
        make_scored_row(rng.choice(["m", "m", "M", "flat", "one class"]))
        for _ in range(600)
    ]
    return {
        "header_lines": make_header_rows(),
        "raw_lines": [
            (
                7 * n,
                1,
                rng.choice(files),
                rng.randint(1, 40),
                make_timestamp(),
                make_raw_line(),
            )
            for n in range(500)
        ],
        "curated_lines": [
            (n, f"part {n // 40}.csv", n % 40 + 1, make_curated_line(n % 40 + 1))
            for n in range(481)
        ],
        "residue_pairs": [
            (
                pair_id,
                *maybe_edge_case(
                    (make_protein_id(), *make_features(), make_label()),
                    [duplicate_values],
                ),
            )
            for pair_id in pair_ids
        ],
        "candidate_pairs": candidates + candidates[:20] + candidates[:1] * 80,
        "scored_pairs": scored_rows + scored_rows[:100],
    }


def write_rows(path: Path, table_name: str, rows: Sequence[tuple]) -> None:
    """Write ``rows`` to a single Parquet file using the schema of ``table_name``."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(folder: Path, rows: Mapping[str, Sequence[tuple]]) -> str:
    """Write all standard tables. Tables missing from ``rows`` are written empty."""
    for table_name in SCHEMAS:
        write_rows(
            folder / f"{table_name}.parquet", table_name, rows.get(table_name, [])
        )
    return str(folder)
