from pathlib import Path

import pytest

from pairsift.runtime import default_settings, new_scratch_path
from pairsift.sources import files
from pairsift.sources.files import (
    StepStore,
    prepare_output_paths,
    read_json,
    write_json,
)
from pairsift.sources.store import AppendTable, KeyedTable
from pairsift.sources.text_files import (
    IS_FIRST,
    select_file_lines_with_first_flag,
    read_text,
)
from tests.support import Stopped, assert_rows_equal, frame, stop

SCHEMA = "name string, amount bigint"


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "anything")


def test_default_settings_do_not_override_user_config(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxPartitionBytes"
    original_value = spark.conf.get(configured_key)
    with default_settings(spark, {configured_key: "77", unset_key: "77"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            original_value,
            "77",
        )
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        original_value,
        None,
    )


def test_overwrite_backs_up_existing_output(spark, tmp_path):
    write_json(spark, f"{tmp_path}/out/old.json", 1)
    with pytest.raises(FileExistsError):
        prepare_output_paths(spark, f"{tmp_path}/out")
    prepare_output_paths(spark, f"{tmp_path}/out/", overwrite=True)
    [backup_dir] = tmp_path.iterdir()
    assert (
        backup_dir.name.startswith("out.replaced-")
        and (backup_dir / "old.json").exists()
    )


def test_partially_written_step_is_ignored(spark, tmp_path):
    def write_then_fail(output_dir):
        write_json(spark, f"{output_dir}/value.json", "half")
        stop()

    store = StepStore(spark, str(tmp_path))
    with pytest.raises(Stopped):
        store.once("step", write_then_fail)
    assert store.finished() == {}
    step_dir = store.once(
        "step",
        lambda output_dir: write_json(spark, f"{output_dir}/value.json", "whole"),
    )
    assert store.once("step", stop) == store.latest() == step_dir
    assert read_json(spark, f"{step_dir}/value.json") == "whole"


def test_append_skips_duplicate_batch_id(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    for batch_id, name in ((0, "a"), (1, "b"), (1, "again")):
        table.append(frame(spark, [(name, 1)], SCHEMA), batch_id)
    assert_rows_equal(table.read(), [("a", 1), ("b", 1)])
    assert_rows_equal(table.read([1]), [("b", 1)])


def test_upserts_match_dict_semantics_across_compactions(spark, tmp_path):
    table, expected = (
        KeyedTable(spark, str(tmp_path), SCHEMA, ["name"], compact_every=3),
        {},
    )
    for updates in (
        {"a": 1, None: 1},
        {None: 2, "b": 2},
        {"a": None},
        {"b": None, "c": 4},
        {"a": 5, None: None},
    ):
        updates_df = frame(spark, updates.items(), SCHEMA).selectExpr(
            "*", "amount IS NULL AS gone"
        )
        table.upsert(updates_df, delete_where="gone")
        expected = {
            name: amount
            for name, amount in (expected | updates).items()
            if amount is not None
        }
        assert_rows_equal(table.read(), expected.items())
    assert len(list(tmp_path.glob("*-whole.*"))) == 2
    assert_rows_equal(
        table.plus(frame(spark, [("a", 10), ("new", 10)], SCHEMA)),
        [("a", 15), ("new", 10)],
    )


def test_interrupted_upsert_leaves_table_unchanged(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"])
    table.upsert(frame(spark, [("a", 1)], SCHEMA), 0)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(files, "write_json", stop)
        table.upsert(frame(spark, [("a", 2)], SCHEMA), 1)
    assert_rows_equal(table.read(), [("a", 1)])
    for amount in (3, 4):
        table.upsert(frame(spark, [("a", amount)], SCHEMA), 1)
    assert_rows_equal(table.read(), [("a", 3)])


@pytest.mark.parametrize(
    "block_bytes", [700, 1 << 20], ids=["files cut into blocks", "files sharing a task"]
)
def test_flags_first_line_of_each_file(spark, tmp_path, block_bytes):
    line_counts = [0, 1, 2, 3, 5, 8, 13, 21, 400]
    for n_lines in line_counts:
        Path(tmp_path, f"{n_lines}.txt").write_text(
            "".join(f"{n_lines} {line_no}\n" for line_no in range(n_lines))
        )
    settings = {
        "spark.sql.files.maxPartitionBytes": str(block_bytes),
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "4",
    }
    with default_settings(spark, settings):
        flagged_df = select_file_lines_with_first_flag(
            read_text(spark, str(tmp_path))
        ).select("line", IS_FIRST)
        assert_rows_equal(
            flagged_df,
            [
                (f"{n_lines} {line_no}", line_no == 0)
                for n_lines in line_counts
                for line_no in range(n_lines)
            ],
        )
