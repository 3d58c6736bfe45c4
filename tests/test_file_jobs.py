"""Tests for jobs that read text files, via the Python API and the CLI. The malformed lines are synthetic."""

import json
import random
from pathlib import Path

import pytest

from pairsift import cli
from pairsift.models.searches import SEARCHES
from pairsift.plans import curate, end_to_end
from pairsift.plans.curate import curate_files, read_curated_output
from pairsift.plans.curated_input import import_curated_files
from pairsift.queries.streams import CURATED_RAW_LINES_SQL
from pairsift.sources.header import HeaderError
from pairsift.spec import FeatureSpec
from tests import odd_data
from tests.odd_data import CURATED_HEADER
from tests.support import Stopped, assert_matches_sql, assert_rows_equal, run_sql, stop

RAW_LINES = [row[-1] or "" for row in odd_data.make_edge_case_rows()["raw_lines"]]
REJECTED_LINES = [line for line in RAW_LINES if line.count(",") != 12]
QUICK_SEARCHES = [SEARCHES["naive_bayes"]]


def write_lines(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), newline="")
    return str(path)


@pytest.fixture
def raw(tmp_path):
    """Write a header file and a nested directory of raw files, and return both paths."""
    write_lines(tmp_path / "data/first.csv", RAW_LINES[:200])
    write_lines(tmp_path / "data/later/second.csv", RAW_LINES[200:])
    return write_lines(tmp_path / "pairs.header", odd_data.HEADER), f"{tmp_path}/data"


def curated_lines(count):
    """Generate curated CSV lines with many duplicates, where the first feature is higher for contacts."""
    rng = random.Random(2)
    labels = (int(line_no % 3 == 0) for line_no in range(count))
    return [
        f"{rng.randint(0, 2) + 2 * label},{rng.choice('CH')},1,.5,0,0,{label}"
        for label in labels
    ]


def run_command(capsys, *args):
    cli.main([str(arg) for arg in args])
    return [json.loads(line) for line in capsys.readouterr().out.splitlines()]


def test_curation_accounts_for_every_line(spark, raw, odd_tables, tmp_path):
    report = curate_files(spark, *raw, f"{tmp_path}/out", line_end="\n")
    assert (report.accepted_lines, report.rejected_lines) == (
        500 - len(REJECTED_LINES),
        len(REJECTED_LINES),
    )
    expected_sql = f"SELECT * EXCLUDE (line_id) FROM ({CURATED_RAW_LINES_SQL})"
    assert_matches_sql(
        read_curated_output(spark, f"{tmp_path}/out"), odd_tables, expected_sql
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out.rejected").select("line"),
        zip(REJECTED_LINES),
    )
    assert {
        part_file.read_text().split("\n")[0]
        for part_file in (tmp_path / "out").glob("*.csv")
    } == {CURATED_HEADER}


@pytest.mark.parametrize(
    ("header", "message"),
    [
        (
            [*odd_data.HEADER, "@attribute serial real"],
            "repeats attribute names: serial",
        ),
        (odd_data.HEADER[:-3], "no attribute named 'PSSM_r1_-2_R'"),
    ],
)
def test_invalid_header_fails_curation_before_writing(
    spark, raw, tmp_path, header, message
):
    with pytest.raises(HeaderError, match=message):
        curate_files(
            spark,
            write_lines(tmp_path / "bad.header", header),
            raw[1],
            f"{tmp_path}/out",
        )
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("output", ["", "data", "data/later/../out"])
def test_rejects_output_path_overlapping_input(spark, raw, tmp_path, output):
    with pytest.raises(ValueError, match="overlaps the input"):
        curate_files(spark, *raw, f"{tmp_path}/{output}", overwrite=True)
    assert (tmp_path / "data/first.csv").exists()


def test_curate_command_selects_columns_and_requires_flag_to_overwrite(
    spark, raw, tmp_path, capsys
):
    command = (
        "curate",
        *raw,
        tmp_path / "out",
        "--features",
        "serial",
        "PredSS_r2_-1",
        "--categorical",
        "PredSS_r2_-1",
    )
    [report] = run_command(capsys, *command)
    assert spark.read.csv(f"{tmp_path}/out", header=True).columns == [
        "serial",
        "PredSS_r2_-1",
        "class",
    ]
    with pytest.raises(SystemExit):
        run_command(capsys, *command)
    assert "Output already exists" in capsys.readouterr().err
    assert (
        run_command(capsys, *command, "--overwrite")[0]["accepted_lines"]
        == report["accepted_lines"]
    )


def test_curation_preserves_nominal_attributes_as_strings_by_default(
    spark, raw, tmp_path, capsys
):
    run_command(
        capsys, "curate", *raw, tmp_path / "by-name", "--features", "PredSS_r2_-1"
    )
    curate_files(spark, *raw, f"{tmp_path}/by-spec", FeatureSpec(("PredSS_r2_-1",)))
    for output in ("by-name", "by-spec"):
        assert {"C", "H"} <= {
            row[0]
            for row in spark.read.csv(f"{tmp_path}/{output}", header=True).collect()
        }
    with pytest.raises(HeaderError, match="no attribute named 'absent'"):
        curate_files(spark, *raw, f"{tmp_path}/none", ["absent"])


def test_run_command_uses_features_selected_by_choose_command(spark, tmp_path, capsys):
    header = [
        "@attribute noise real",
        "@attribute shape {C,H}",
        "@attribute class {0,1}",
    ]
    lines = [f"{i % 7},{'CH'[i % 2]},{i % 2}" for i in range(200)]
    paths = write_lines(tmp_path / "own.header", header), write_lines(
        tmp_path / "own.csv", lines
    )
    [selected_feature] = run_command(
        capsys, "choose", *paths, tmp_path / "names.json", "--count", 1
    )
    options = "--features-from", tmp_path / "names.json", "--searches", "logistic_a"
    [report] = run_command(capsys, "run", *paths, tmp_path / "run", *options)
    assert (selected_feature["attr_name"], report["balanced_rows"], report["auc"]) == (
        "shape",
        200,
        1,
    )


def test_watch_command_ingests_each_file_once(spark, raw, tmp_path, capsys):
    lines = [line for line in RAW_LINES if "\r" not in line]
    for file_name, file_lines in (
        ("first", lines[:100]),
        ("deeper/second", lines[100:]),
    ):
        write_lines(tmp_path / "inbox" / file_name, file_lines)
        run_command(capsys, "watch", raw[0], tmp_path / "inbox", tmp_path / "out")
    assert spark.read.parquet(f"{tmp_path}/out/rows").count() == len(lines)


def test_import_reports_unexpected_headers_and_rejected_lines(spark, tmp_path):
    write_lines(
        tmp_path / "in/usual.csv",
        [CURATED_HEADER, '1, "C ,?,x,+2,1e1,-1', "", CURATED_HEADER, "1,C"],
    )
    write_lines(tmp_path / "in/header-only.csv", [CURATED_HEADER])
    write_lines(tmp_path / "in/headless.csv", ["9,H,9,9,9,9,1", "2,H,2,2,2,2,0"])
    result = import_curated_files(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert_rows_equal(
        result.rows,
        [(1.0, '"C', None, None, 2.0, 10.0, -1), (2.0, "H", 2.0, 2.0, 2.0, 2.0, 0)],
    )
    assert_rows_equal(result.rejected.select("line"), [("",), ("1,C",)])
    assert [Path(row.file_name).name for row in result.odd_headers.collect()] == [
        "headless.csv"
    ]


def test_model_saved_by_train_command_scores_new_rows(
    spark, small_tables, tmp_path, capsys
):
    curated_path = write_lines(
        tmp_path / "curated.csv", [CURATED_HEADER, *curated_lines(600)]
    )
    [report] = run_command(
        capsys, "train", curated_path, "--seed", 3, "--save-models", tmp_path / "models"
    )
    assert report["search_name"] == "logistic_b" and report["auc"] > 0.85
    assert (
        report["train_rows"] + report["tp"] + report["fp"] + report["tn"] + report["fn"]
        == report["balanced_rows"]
        == 400
    )

    candidates_path = f"{small_tables}/candidate_pairs.parquet"
    run_command(
        capsys,
        "score",
        tmp_path / "models/logistic_b",
        candidates_path,
        tmp_path / "scores",
    )
    scores_df = spark.read.parquet(f"{tmp_path}/scores")
    assert_rows_equal(
        scores_df.select("pair_id"),
        spark.read.parquet(candidates_path).select("pair_id").distinct().collect(),
    )
    assert {row.prediction for row in scores_df.collect()} == {0, 1, None}


def test_interrupted_run_reuses_only_completed_stages(
    spark, raw, odd_tables, tmp_path, monkeypatch
):
    def run_pipeline(seed=1):
        return end_to_end.run_from_raw_files(
            spark, *raw, f"{tmp_path}/run", QUICK_SEARCHES, seed, line_end="\n"
        )

    for module, step in (
        (curate, "write_csv_folder"),
        (end_to_end, "train_from_files"),
    ):
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            patch.setattr(module, step, stop)
            run_pipeline()
    monkeypatch.setattr(end_to_end, "curate_files", stop)
    [report] = run_pipeline()
    assert report["curated_rows"] == run_sql(odd_tables, CURATED_RAW_LINES_SQL).num_rows
    assert report["curate_seconds"] > 0 and report["train_seconds"] > 0

    monkeypatch.setattr(end_to_end, "train_from_files", stop)
    assert run_pipeline() == [report]
    with pytest.raises(ValueError, match="other settings"):
        run_pipeline(seed=2)


def test_query_command_writes_result(spark, small_tables, tmp_path, capsys):
    run_command(
        capsys, "query", "class_balance", small_tables, "--output", tmp_path / "out"
    )
    assert spark.read.parquet(f"{tmp_path}/out").first().minority_label == 1
