import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from pairsift.llm.tables import SCHEMAS
from tests.llm.support import replace_random_words, frame, junk, prose, write_tables

BENCHMARK_ITEM = prose(999, 30)
CLEAN_TEXTS = [prose(seed, 150) for seed in range(60)]


def make_text_without_vowels(seed: int) -> str:
    """Return deliberately corrupted text that only the classifier rejects."""
    return prose(seed, 150).translate(str.maketrans("aeiou", "qxzjy"))


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    texts_to_drop = [make_text_without_vowels(seed) for seed in range(100, 130)]
    texts_to_drop += [
        junk(200, 150),
        None,
        "",
        CLEAN_TEXTS[0],
        replace_random_words(CLEAN_TEXTS[1], 0, 1),
        f"{prose(300, 150)} {BENCHMARK_ITEM}",
    ]
    labels = [(doc_id, int(doc_id < len(CLEAN_TEXTS))) for doc_id in range(90)]
    tables = {
        "documents": enumerate(CLEAN_TEXTS + texts_to_drop),
        "labels": labels,
        "benchmark": [(0, BENCHMARK_ITEM)],
    }
    return write_tables(tmp_path_factory.mktemp("planted"), **tables)


def test_each_stage_drops_expected_rows_and_rerun_reuses_outputs(
    spark, planted, tmp_path
):
    result = corpus_pipeline.run(spark, planted, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in result) == list(range(len(CLEAN_TEXTS)))
    assert all(row.restores_text and row.n_tokens == len(row.ids) > 0 for row in result)

    outputs = [
        spark.read.parquet(f"{tmp_path}/{name}.*") for name, _ in corpus_pipeline.STAGES
    ]
    assert [output.count() for output in outputs] == [93, 63, 61, 60, 60]
    assert all(
        output.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        for output in outputs[:-1]
    )

    first_run_paths = sorted(tmp_path.rglob("*"))
    assert corpus_pipeline.run(spark, planted, str(tmp_path)).count() == len(
        CLEAN_TEXTS
    )
    assert sorted(tmp_path.rglob("*")) == first_run_paths


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(("position", "n_rows"), list(enumerate([4, 4, 5, 6, 6])))
def test_each_stage_handles_edge_case_rows_and_column_name_collisions(
    spark, planted, position, n_rows
):
    rows = [
        (1, CLEAN_TEXTS[0]),
        (1, CLEAN_TEXTS[0]),
        (None, CLEAN_TEXTS[1]),
        (2, None),
        (3, ""),
        (4, prose(400, 40_000)),
    ]
    colliding_names = (
        "score",
        "kept",
        "n_words",
        "ids",
        "contaminated",
        "component_id",
        "original",
    )
    docs = frame(spark, rows, SCHEMAS["documents"]).withColumns(
        {name: lit("own") for name in colliding_names}
    )
    _, stage = corpus_pipeline.STAGES[position]
    result = stage(spark, docs, planted).collect()
    assert len(result) == n_rows
    assert stage is corpus_pipeline.encode_documents or set(result) <= set(
        docs.collect()
    )
