"""Backfills that replay a stored table through a streaming job in micro-batches and return the job's output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pairsift.plans.scoring import fit_predictor
from pairsift.queries import shared_sql as sql
from pairsift.runtime import new_scratch_path
from pairsift.sources.tables import read_header, read_table
from pairsift.spec import CONTACT_FEATURES, LABEL
from pairsift.streaming.arrivals import replay_table, without_headers
from pairsift.streaming.refresh import ModelRefresh
from pairsift.streaming.reports import (
    ClassBalanceReport,
    DailyModelReport,
    RunningAucReport,
)
from pairsift.streaming.routing import RawLineCuration, SplitRouting
from pairsift.streaming.scoring import CandidateScoring
from pairsift.streaming.undersample import StreamingUndersampler


def stream_curate_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the six features and the label of each accepted raw line, exactly once per line."""
    job = RawLineCuration(
        spark, new_scratch_path(spark, "curation"), read_header(spark, folder)
    )
    job.catch_up(replay_table(spark, folder, "raw_lines"))
    return job.curated().select("line_id", *CONTACT_FEATURES.schema.names)


CURATED_RAW_LINES_SQL = (
    f"WITH {sql.ACCEPTED_LINES} SELECT line_id, {sql.CURATED_COLUMNS} FROM accepted"
)


def stream_class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the class balance of the curated lines."""
    job = ClassBalanceReport(spark, new_scratch_path(spark, "class-balance"))
    job.catch_up(without_headers(replay_table(spark, folder, "curated_lines")))
    return job.report()


CURATED_CLASS_BALANCE_SQL = f"""
SELECT {sql.CLASS_COUNTS}, count(*) - count(label) AS other_lines,
       least(negatives, positives) AS minority_size, negatives / nullif(positives, 0) AS imbalance
FROM (
    SELECT TRY_CAST(regexp_extract(line, '^(?:[^,]*,){{6}} *([01]) *$', 1) AS INTEGER) AS label
    FROM curated_lines WHERE line_no <> 1
)"""


def stream_undersample(spark: SparkSession, folder: str) -> DataFrame:
    """Return every labelled pair with a ``kept`` flag: true if in the balanced sample, false if still held back."""
    job = StreamingUndersampler(
        spark, new_scratch_path(spark, "growing-sample"), ["pair_id"]
    )
    job.catch_up(replay_table(spark, folder, "residue_pairs"))
    df = (
        job.sample()
        .withColumn("kept", lit(True))
        .unionByName(job.held_back().withColumn("kept", lit(False)))
    )
    return df.select("pair_id", LABEL, "kept")


def stream_split_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Route all labelled pairs to the train, test and quarantine folders and return a summary of each."""
    job = SplitRouting(spark, new_scratch_path(spark, "split-routing"), "pair_id")
    job.catch_up(replay_table(spark, folder, "residue_pairs"))
    return job.report()


SPLIT_DESTINATIONS_SQL = f"""
SELECT destination, count(pair_id) AS n_rows, {sql.CLASS_COUNTS},
       min(pair_id) AS min_pair_id, max(pair_id) AS max_pair_id
FROM (VALUES ('train'), ('test'), ('quarantine')) folders(destination)
LEFT JOIN residue_pairs ON destination = CASE WHEN {sql.IS_USABLE} THEN {sql.HASH_SPLIT} ELSE 'quarantine' END
GROUP BY destination"""


def stream_score_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Score candidate pairs with the saved logistic model and return the expected contact count per protein."""
    run_folder = new_scratch_path(spark, "candidate-scoring")
    fit_predictor(read_table(spark, folder, "residue_pairs"), "pair_id").save(
        f"{run_folder}/model"
    )
    job = CandidateScoring(spark, run_folder, f"{run_folder}/model")
    job.catch_up(replay_table(spark, folder, "candidate_pairs"))
    return job.totals.read()


def stream_daily_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return confusion counts, F1 and recall per model and day."""
    job = DailyModelReport(spark, new_scratch_path(spark, "daily-report"))
    job.catch_up(replay_table(spark, folder, "scored_pairs"))
    return job.report()


DAILY_MODEL_REPORT_SQL = f"""
SELECT model_name, CAST(scored_at AS DATE) AS scored_on, {sql.CONFUSION_COUNTS}, {sql.F1_AND_RECALL}
FROM (SELECT DISTINCT * FROM scored_pairs WHERE label IN (0, 1) AND isfinite(prediction))
GROUP BY model_name, scored_on"""


def stream_roc_area(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model's ROC AUC, estimated from counts per probability bin."""
    job = RunningAucReport(spark, new_scratch_path(spark, "roc-areas"))
    job.catch_up(replay_table(spark, folder, "scored_pairs"))
    return job.report()


def stream_refresh_model(spark: SparkSession, folder: str) -> DataFrame:
    """For each batch of curated lines, report whether a model was trained, its test metrics and the serving model."""
    job = ModelRefresh(spark, new_scratch_path(spark, "model-refresh"))
    job.catch_up(without_headers(replay_table(spark, folder, "curated_lines")))
    return job.history()
