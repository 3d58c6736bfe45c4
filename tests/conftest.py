from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from pairsift.runtime import default_settings
from tests import odd_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a local SparkSession that retries failed tasks once and uses a time zone far from UTC."""
    session = (
        SparkSession.builder.master("local[4, 2]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_test_data_path(scale_factor: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return _get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return _get_test_data_path("sf0.1")


@pytest.fixture(scope="session")
def odd_tables(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_data.write_tables(
        tmp_path_factory.mktemp("odd"), odd_data.make_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_tables(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_data.write_tables(
        tmp_path_factory.mktemp("empty"), {"header_lines": odd_data.make_header_rows()}
    )


@pytest.fixture
def many_slices(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so that small inputs exercise the same code paths as large ones."""
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield
