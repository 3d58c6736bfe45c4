import pytest

from pairsift.llm import frames
from tests.llm.support import EDGE_CASE_TEXTS, replace_random_words, prose, write_tables


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Return edge-case texts: null, empty, unusual, duplicate, near-duplicate and very long."""
    long_text = prose(1, 60_000)
    notices = "Released UNDER the\nMIT-License; cc by nc, CC BY-NC. Apache License, Version 2.0. cc by ncé"
    return [
        *EDGE_CASE_TEXTS,
        None,
        "",
        "one",
        prose(2, 300),
        prose(2, 300),
        replace_random_words(prose(2, 300), 3, 2),
        notices,
        long_text,
    ]


@pytest.fixture(scope="session")
def odd_corpus(spark, odd_texts, tmp_path_factory) -> str:
    pages = [(100 - index, None, text) for index, text in enumerate(odd_texts)]
    return write_tables(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=list(enumerate(odd_texts))[::-1],
        pages=pages,
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(params=["small_tables", "odd_corpus", "empty_corpus"])
def corpus(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def large_joins(monkeypatch) -> None:
    """Force large-table join strategies on small tables: disable broadcast hints and salt every lookup."""
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(frames, "MAX_UNSALTED_ROWS", 0)
