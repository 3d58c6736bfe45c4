"""Resumable pipeline that runs preprocessing and model training."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from typing import Any

from pyspark.sql import SparkSession

from pairsift.functions.draws import DEFAULT_SEED
from pairsift.models.searches import DEFAULT_SEARCH, Search
from pairsift.plans.curate import curate_files
from pairsift.plans.training import train_from_files
from pairsift.sources.files import StepStore, read_json, write_json
from pairsift.sources.header import Header
from pairsift.spec import CONTACT_FEATURES, Features, FeatureSpec


def run_from_raw_files(
    spark: SparkSession,
    header_path: str,
    data_path: str,
    run_folder: str,
    searches: Sequence[Search] = (DEFAULT_SEARCH,),
    seed: int = DEFAULT_SEED,
    spec: Features = CONTACT_FEATURES,
    line_end: str | None = None,
) -> list[dict[str, Any]]:
    """Curate the raw files, train on the curated output, and return the stored report with one entry per grid search.

    Rerunning with the same ``run_folder`` reuses completed stages and restarts the others from scratch.
    """
    steps = StepStore(spark, run_folder)
    if isinstance(spec, FeatureSpec):
        spec = Header.from_file(spark, header_path).spec_for(spec)
    features = asdict(spec) if isinstance(spec, FeatureSpec) else list(spec)
    param_grids = {search.name: list(map(repr, search.settings)) for search in searches}
    steps.require_settings(
        header=header_path,
        data=data_path,
        spec=features,
        searches=param_grids,
        seed=seed,
    )

    def curate(folder: str) -> None:
        curation = curate_files(
            spark, header_path, data_path, f"{folder}/csv", spec, line_end=line_end
        )
        write_json(spark, f"{folder}/report.json", asdict(curation))

    def train(folder: str) -> None:
        curation = read_json(spark, f"{curated_folder}/report.json")
        training = train_from_files(
            spark,
            f"{curated_folder}/csv",
            searches,
            seed,
            spec,
            f"{folder}/unusable",
            line_end="\n",
        )
        training.save_models(f"{folder}/models")
        run_summary = {
            "models_folder": f"{folder}/models",
            "curated_rows": curation["accepted_lines"],
            "rejected_lines": curation["rejected_lines"],
            "curate_seconds": curation["elapsed_seconds"],
            "train_seconds": training.elapsed_seconds,
        }
        write_json(
            spark,
            f"{folder}/report.json",
            [run_summary | search_result for search_result in training.lines()],
        )

    curated_folder = steps.once("curated", curate)
    return read_json(spark, f"{steps.once('trained', train)}/report.json")
