"""Command-line interface: run ``python -m pairsift <job> ...``, or pass the same arguments via ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from pairsift.functions.draws import DEFAULT_SEED
from pairsift.models.searches import DEFAULT_SEARCH, SEARCHES, Search
from pairsift.plans.comparison import compare_searches
from pairsift.plans.curate import curate_files
from pairsift.plans.end_to_end import run_from_raw_files
from pairsift.plans.raw_data import store_selected_attributes
from pairsift.plans.scoring import store_candidate_scores
from pairsift.plans.training import train_from_files
from pairsift.queries import (
    classes,
    evaluation,
    features,
    models,
    raw_data,
    searches,
    streams,
)
from pairsift.runtime import build_session
from pairsift.sources.files import (
    prepare_output_paths,
    read_json,
    require_disjoint_paths,
)
from pairsift.sources.header import Header, HeaderError
from pairsift.sources.text_files import select_file_lines, read_text
from pairsift.spec import CONTACT_FEATURES, Features, FeatureSpec, column_name
from pairsift.streaming.arrivals import read_text_stream
from pairsift.streaming.routing import RawLineCuration

Job = Callable[[SparkSession, argparse.Namespace], None]

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (raw_data, features, classes, searches, models, evaluation, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def _resolve_feature_spec(spark: SparkSession, args: argparse.Namespace) -> Features:
    """Return a ``FeatureSpec`` if feature types are given or the default features are used, else just the names."""
    names = tuple(
        read_json(spark, args.features_from) if args.features_from else args.features
    )
    if args.categorical is not None:
        return FeatureSpec(names, tuple(args.categorical))
    return CONTACT_FEATURES if names == CONTACT_FEATURES.attributes else names


def _get_searches(args: argparse.Namespace) -> list[Search]:
    return [SEARCHES[name] for name in dict.fromkeys(args.searches)]


def _print_json_lines(*records: dict[str, Any]) -> None:
    for record in records:
        print(json.dumps(record))


def _choose(spark: SparkSession, args: argparse.Namespace) -> None:
    """Pick the attributes that tell most about the class and repeat each other least, for --features-from."""
    lines = select_file_lines(read_text(spark, args.data))
    header = Header.from_file(spark, args.header)
    _print_json_lines(
        *(
            row.asDict()
            for row in store_selected_attributes(
                lines, header, args.output, args.count
            ).collect()
        )
    )


def _curate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply column names to wide headerless CSV files, select the features and label, and write CSV with a header."""
    spec = _resolve_feature_spec(spark, args)
    _print_json_lines(
        asdict(
            curate_files(
                spark,
                args.header,
                args.data,
                args.output,
                spec,
                args.quarantine,
                args.overwrite,
            )
        )
    )


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream raw files from a directory into a curated Parquet table, processing each line exactly once."""
    require_disjoint_paths(spark, [args.data], [args.output])
    job = RawLineCuration(
        spark,
        args.output,
        Header.from_file(spark, args.header),
        _resolve_feature_spec(spark, args),
    )
    job.start(
        select_file_lines(read_text_stream(spark, args.data)), args.interval
    ).awaitTermination()


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Index, balance and split curated CSV files, then tune and test models."""
    if args.save_models:
        prepare_output_paths(spark, args.save_models)
    report = train_from_files(
        spark,
        args.input,
        _get_searches(args),
        args.seed,
        _resolve_feature_spec(spark, args),
        args.quarantine,
    )
    if args.save_models:
        report.save_models(args.save_models)
    _print_json_lines(*report.lines())


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Curate and train in one run. A rerun resumes after the last completed stage."""
    spec = _resolve_feature_spec(spark, args)
    _print_json_lines(
        *run_from_raw_files(
            spark,
            args.header,
            args.data,
            args.run_folder,
            _get_searches(args),
            args.seed,
            spec,
        )
    )


def _compare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run grid searches on the same saved split of a Parquet table. A rerun skips completed searches."""
    pairs, spec = spark.read.parquet(args.pairs), _resolve_feature_spec(spark, args)
    if not isinstance(spec, FeatureSpec):
        spec = FeatureSpec(
            spec,
            tuple(
                name for name in spec if (column_name(name), "string") in pairs.dtypes
            ),
        )
    report = compare_searches(
        pairs,
        args.run_folder,
        args.key,
        _get_searches(args),
        args.seed,
        spec,
        args.at_once,
    )
    _print_json_lines(
        *(row.asDict() for row in report.orderBy("search_name").collect())
    )


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score a Parquet table of unlabelled rows with a saved model."""
    store_candidate_scores(
        spark.read.parquet(args.candidates), args.model, args.output, args.with_margin
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a directory containing the standard tables."""
    result = QUERIES[args.name](spark, args.folder)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _add_feature_args(parser: argparse.ArgumentParser) -> None:
    defaults = CONTACT_FEATURES.attributes
    parser.add_argument(
        "--features",
        nargs="+",
        default=defaults,
        metavar="NAME",
        help="default: %(default)s",
    )
    parser.add_argument(
        "--features-from",
        metavar="FILE",
        help="a JSON list of names, as the choose job stores it",
    )
    parser.add_argument(
        "--categorical",
        nargs="*",
        metavar="NAME",
        help="default: as the header or the values say",
    )


def _add_search_args(parser: argparse.ArgumentParser, default: Sequence[str]) -> None:
    help_text = f"any of {', '.join(SEARCHES)}; default: %(default)s"
    parser.add_argument(
        "--searches",
        nargs="*",
        choices=SEARCHES,
        default=default,
        metavar="NAME",
        help=help_text,
    )
    parser.add_argument(
        "--seed", type=int, default=DEFAULT_SEED, help="fixes the sample and the split"
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pairsift", description="Imbalanced binary classification on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(name: str, job: Job, *path_args: str) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job, app_name=f"pairsift {name}")
        for path_arg in path_args:
            command.add_argument(path_arg)
        return command

    choose = add_job("choose", _choose, "header", "data", "output")
    choose.add_argument(
        "--count",
        type=int,
        default=len(CONTACT_FEATURES.attributes),
        help="default: %(default)s",
    )

    curate = add_job("curate", _curate, "header", "data", "output")
    curate.add_argument(
        "--quarantine",
        help="where lines of a wrong width go; default: <output>.rejected",
    )
    curate.add_argument(
        "--overwrite",
        action="store_true",
        help="move an existing output aside instead of refusing",
    )

    watch = add_job("watch", _watch, "header", "data", "output")
    watch.add_argument(
        "--interval",
        help='such as "1 minute"; without it, stop when all present files are done',
    )

    train = add_job("train", _train, "input")
    _add_search_args(train, [DEFAULT_SEARCH.name])
    train.add_argument(
        "--quarantine", help="where unusable lines go; default: the scratch folder"
    )
    train.add_argument(
        "--save-models",
        metavar="FOLDER",
        help="save each search's winner as <FOLDER>/<search>",
    )

    run = add_job("run", _run, "header", "data", "run_folder")
    _add_search_args(run, [DEFAULT_SEARCH.name])

    compare = add_job("compare", _compare, "pairs", "run_folder")
    _add_search_args(compare, list(SEARCHES))
    compare.add_argument(
        "--key", nargs="+", default=["pair_id"], help="the columns that tell rows apart"
    )
    compare.add_argument(
        "--at-once", type=int, default=1, help="how many searches run side by side"
    )

    for command in (curate, watch, train, run, compare):
        _add_feature_args(command)

    score = add_job("score", _score, "model", "candidates", "output")
    score.add_argument(
        "--with-margin",
        action="store_true",
        help="also write the model's raw margin as raw_score",
    )

    query = add_job("query", _query)
    query.add_argument("name", choices=QUERIES, metavar="name", help=", ".join(QUERIES))
    query.add_argument("folder")
    query.add_argument(
        "--output", help="write the result as Parquet instead of showing its first rows"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job, writing reports to stdout as JSON lines and logging progress to stderr."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("pairsift").setLevel(logging.INFO)
    try:
        args.job(build_session(args.app_name), args)
    except (FileExistsError, HeaderError) as error:
        parser.exit(1, f"pairsift: {error}\n")
