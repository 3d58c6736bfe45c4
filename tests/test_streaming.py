"""Tests for streaming jobs, each run over several micro-batches with restarts in between."""

import random
from collections import Counter

import pytest

from pairsift.models.logistic import Logistic
from pairsift.models.predictor import Predictor
from pairsift.models.searches import Search
from pairsift.plans.scoring import fit_predictor
from pairsift.queries import streams
from pairsift.sources import files
from pairsift.sources.tables import SCHEMAS, read_header, read_table
from pairsift.spec import CONTACT_FEATURES
from pairsift.streaming import undersample
from pairsift.streaming.arrivals import (
    read_parquet_stream,
    replay_table,
    without_headers,
)
from pairsift.streaming.refresh import ModelRefresh
from pairsift.streaming.reports import (
    ClassBalanceReport,
    DailyModelReport,
    RunningAucReport,
)
from pairsift.streaming.routing import RawLineCuration, SplitRouting
from pairsift.streaming.scoring import CandidateScoring
from pairsift.streaming.undersample import StreamingUndersampler
from tests import odd_data
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    compute_pairwise_auc,
    stop,
)

EDGE_CASE_ROWS = odd_data.make_edge_case_rows()


class StreamingTestDirs:
    """An input directory for one table's files and a sibling directory for the job that reads them."""

    def __init__(self, spark, tmp_path, table):
        self.table = table
        self.path = tmp_path / "inbox"
        self.job_path = tmp_path / "job"
        self.path.mkdir()
        self.job_folder = str(self.job_path)
        self.stream = read_parquet_stream(spark, str(self.path), SCHEMAS[table])

    def deliver(self, rows):
        odd_data.write_rows(
            self.path / f"{len(list(self.path.iterdir()))}.parquet", self.table, rows
        )

    def lose_commit(self, batch_no):
        """Delete a batch's commit log entry to simulate a crash between writing its output and committing."""
        for name in (f"{batch_no}", f".{batch_no}.crc"):
            (self.job_path / "checkpoint/commits" / name).unlink()

    def feed_with_a_crash(self, job, transform=lambda stream: stream):
        """Run the job on the edge-case rows in three micro-batches, forcing a replay of the second."""
        rows = EDGE_CASE_ROWS[self.table]
        for batch_no in range(3):
            self.deliver(rows[batch_no::3])
            job.catch_up(transform(self.stream))
            if batch_no == 1:
                self.lose_commit(batch_no)
        return job


def test_replay_table_streams_all_rows_in_multiple_batches(
    spark, small_tables, tmp_path
):
    job = SplitRouting(spark, str(tmp_path), "pair_id")
    query = job.start(replay_table(spark, small_tables, "residue_pairs"))
    query.awaitTermination()
    assert len(query.recentProgress) == 3
    assert_rows_equal(
        job.rows().drop("destination"),
        read_table(spark, small_tables, "residue_pairs").collect(),
    )


def test_curation_processes_each_line_exactly_once(spark, odd_tables, tmp_path):
    dirs = StreamingTestDirs(spark, tmp_path, "raw_lines")
    job = dirs.feed_with_a_crash(
        RawLineCuration(spark, dirs.job_folder, read_header(spark, odd_tables))
    )
    curated_df = job.curated().select("line_id", *CONTACT_FEATURES.schema.names)
    assert_matches_sql(curated_df, odd_tables, streams.CURATED_RAW_LINES_SQL)
    rejected = [
        (row[0], row[-1])
        for row in EDGE_CASE_ROWS["raw_lines"]
        if (row[-1] or "").count(",") != 12
    ]
    assert_rows_equal(job.quarantined().select("line_id", "line"), rejected)


def test_routing_processes_each_pair_exactly_once(spark, odd_tables, tmp_path):
    dirs = StreamingTestDirs(spark, tmp_path, "residue_pairs")
    job = dirs.feed_with_a_crash(SplitRouting(spark, dirs.job_folder, "pair_id"))
    assert_matches_sql(job.report(), odd_tables, streams.SPLIT_DESTINATIONS_SQL)


def test_class_balance_counts_each_line_exactly_once(spark, odd_tables, tmp_path):
    dirs = StreamingTestDirs(spark, tmp_path, "curated_lines")
    job = dirs.feed_with_a_crash(
        ClassBalanceReport(spark, dirs.job_folder), without_headers
    )
    assert_matches_sql(job.report(), odd_tables, streams.CURATED_CLASS_BALANCE_SQL)


def test_daily_report_removes_late_duplicates(spark, odd_tables, tmp_path):
    dirs = StreamingTestDirs(spark, tmp_path, "scored_pairs")
    job = dirs.feed_with_a_crash(DailyModelReport(spark, dirs.job_folder))
    assert_matches_sql(job.report(), odd_tables, streams.DAILY_MODEL_REPORT_SQL)


def test_running_auc_counts_each_row_exactly_once(spark, tmp_path):
    dirs = StreamingTestDirs(spark, tmp_path, "scored_pairs")
    report = (
        dirs.feed_with_a_crash(RunningAucReport(spark, dirs.job_folder))
        .report()
        .collect()
    )
    valid_rows = [
        row
        for row in EDGE_CASE_ROWS["scored_pairs"]
        if row[7] in (0, 1) and row[5] is not None and 0 <= row[5] <= 1
    ]
    assert {metrics.model_name for metrics in report} == {row[1] for row in valid_rows}
    for metrics in report:
        scores, labels = zip(
            *((row[5], row[7]) for row in valid_rows if row[1] == metrics.model_name)
        )
        assert (metrics.negatives, metrics.positives) == (
            labels.count(0),
            labels.count(1),
        )
        # Probabilities are multiples of 0.01, except for one that is 1 ULP from 0.29 and falls in the same bin.
        assert metrics.auc_estimate == pytest.approx(
            compute_pairwise_auc((round(score, 2) for score in scores), labels)
        )


def test_each_candidate_is_scored_exactly_once(spark, odd_tables, tmp_path):
    predictor = fit_predictor(read_table(spark, odd_tables, "residue_pairs"), "pair_id")
    predictor.save(f"{tmp_path}/model")
    dirs = StreamingTestDirs(spark, tmp_path, "candidate_pairs")
    job = dirs.feed_with_a_crash(
        CandidateScoring(spark, dirs.job_folder, f"{tmp_path}/model")
    )

    batch_predictions = predictor.predict(
        read_table(spark, odd_tables, "candidate_pairs").distinct()
    ).collect()
    assert_rows_equal(
        job.predictions.read(),
        [
            (r.pair_id, r.protein_id, r.probability, r.prediction)
            for r in batch_predictions
        ],
    )
    probs_by_protein = {}
    for row in batch_predictions:
        probs_by_protein.setdefault(row.protein_id, []).append(row.probability)
    totals = [
        (key, len(probs), len(probs) - probs.count(None), sum(p or 0.0 for p in probs))
        for key, probs in probs_by_protein.items()
    ]
    assert_rows_equal(job.totals.read(), totals)


def test_sample_stays_balanced_when_minority_class_changes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(undersample, "HELD_BUCKET_ROWS", 2)
    dirs, labels, previous_sample_ids = (
        StreamingTestDirs(spark, tmp_path, "residue_pairs"),
        [],
        set(),
    )
    job = StreamingUndersampler(spark, dirs.job_folder, ["pair_id"])
    for batch_no, (negatives, positives) in enumerate(
        [(9, 0), (8, 3), (6, 2), (1, 8), (2, 30), (17, 0)]
    ):
        batch_labels = [0] * negatives + [1] * positives + [None, 2]
        dirs.deliver(
            [
                (pair_id, *[None] * 7, label)
                for pair_id, label in enumerate(batch_labels, len(labels))
            ]
        )
        labels += batch_labels
        if batch_no == 3:
            with monkeypatch.context() as patch, pytest.raises(
                Exception, match="Stopped"
            ):
                patch.setattr(files, "write_json", stop)
                job.catch_up(dirs.stream)
        job.catch_up(dirs.stream)
        dirs.lose_commit(batch_no)

        sample_ids, backlog_ids = (
            [row.pair_id for row in df.collect()]
            for df in (job.sample(), job.held_back())
        )
        minority_count = min(labels.count(0), labels.count(1))
        assert Counter(labels[pair_id] for pair_id in sample_ids) == Counter(
            {0: minority_count, 1: minority_count}
        )
        assert sorted(sample_ids + backlog_ids) == [
            pair_id for pair_id, label in enumerate(labels) if label in (0, 1)
        ]
        assert previous_sample_ids <= set(sample_ids)
        previous_sample_ids = set(sample_ids)


def test_backlog_rows_are_not_rewritten_by_later_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(undersample, "HELD_BUCKET_ROWS", 1000)
    dirs = StreamingTestDirs(spark, tmp_path, "residue_pairs")
    read_paths = []
    original_read_folders = undersample.read_folders

    def spy_read_folders(spark, folders, schema):
        read_paths.extend(folders)
        return original_read_folders(spark, folders, schema)

    monkeypatch.setattr(undersample, "read_folders", spy_read_folders)
    job = StreamingUndersampler(spark, dirs.job_folder, ["pair_id"])
    for pair_ids in [range(20_000), *([-i] for i in range(1, 7))]:
        dirs.deliver([(pair_id, *[None] * 7, int(pair_id < 0)) for pair_id in pair_ids])
        job.catch_up(dirs.stream)
    assert len(read_paths) == 6 and all(
        path.endswith("/held/_bucket=0") for path in read_paths
    )
    assert spark.read.parquet(f"{dirs.job_folder}/batches/*/held/*").count() == 20_000
    assert (job.sample().count(), job.held_back().count()) == (12, 20_000 - 6)


SINGLE_LOGISTIC_SEARCH = Search("one", Logistic, {"reg_param": (0.01,)})


def make_predictive_lines(count, signal_index):
    """Yield curated lines with two binary features: one equals the label and the other is noise."""
    rng = random.Random(count)
    for line_id in range(count):
        features = [rng.randint(0, 1), rng.randint(0, 1)]
        yield line_id, "f.csv", 2, f"{features[0]},C,{features[1]},0,0,0,{features[signal_index]}"


def test_refresh_replaces_model_only_if_candidate_is_better(spark, tmp_path):
    dirs = StreamingTestDirs(spark, tmp_path, "curated_lines")
    job = ModelRefresh(spark, dirs.job_folder, SINGLE_LOGISTIC_SEARCH)
    invalid_rows = [(-1, "f.csv", 3, None), (-2, "f.csv", 4, "1,C,?,0,0,0,1")]
    for batch_no, (count, signal_index) in enumerate(
        [(100, 0), (5, 0), (0, 0), (2000, 1)]
    ):
        dirs.deliver([*make_predictive_lines(count, signal_index), *invalid_rows])
        job.catch_up(dirs.stream)
        dirs.lose_commit(batch_no)

    history_df = job.history().select(
        "batch_no", "usable_rows", "unusable_lines", "outcome", "serving_batch_no"
    )
    expected = [
        (100, 2, "replaced", 0),
        (105, 4, "kept", 0),
        (105, 6, "waited", 0),
        (2105, 8, "replaced", 3),
    ]
    assert_rows_equal(
        history_df, [(batch_no, *row) for batch_no, row in enumerate(expected)]
    )
    assert_rows_equal(job.quarantined(), invalid_rows * 4)
    weights = Predictor.load(spark, job.serving_folder()).model.weights
    assert weights[2] > weights[0]


def test_backfill_retrains_on_pending_rows_below_min_growth(spark, tmp_path):
    dirs = StreamingTestDirs(spark, tmp_path, "curated_lines")
    job = ModelRefresh(spark, dirs.job_folder, SINGLE_LOGISTIC_SEARCH, min_growth=50)
    for count, signal_index in [(100, 0), (2000, 1)]:
        dirs.deliver(list(make_predictive_lines(count, signal_index)))
        job.start(dirs.stream).awaitTermination()
    assert_rows_equal(
        job.history().select("batch_no", "outcome"), [(0, "replaced"), (1, "waited")]
    )
    job.catch_up(dirs.stream)
    assert_rows_equal(
        job.history().select("batch_no", "outcome"), [(0, "replaced"), (1, "replaced")]
    )
    assert Predictor.load(spark, job.serving_folder()).model.weights[2] > 1


def test_backfill_undersamples_majority_class_to_minority_count(spark, odd_tables):
    label_counts = Counter(row[-1] for row in EDGE_CASE_ROWS["residue_pairs"])
    counts_df = (
        streams.stream_undersample(spark, odd_tables).groupBy("label", "kept").count()
    )
    assert_rows_equal(
        counts_df,
        [
            (0, True, label_counts[0]),
            (1, True, label_counts[0]),
            (1, False, label_counts[1] - label_counts[0]),
        ],
    )
