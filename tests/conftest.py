"""Shared fixtures. The environment variable TEST_DATA_DIR names the folder that holds the standard tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from chequered.session import build_session
from chequered.workspace import create_small_dataframe
from tests.comparison import force_large_table_paths
from tests.odd_rows import write_tables_with_edge_cases

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "ERROR",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return build_session("local[*]", TEST_SETTINGS)


def get_test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def dirty_dir(tiny_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory containing the smallest dataset with edge-case rows and hot keys added."""
    return write_tables_with_edge_cases(
        Path(tiny_dir), tmp_path_factory.mktemp("dirty")
    )


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_small_dataframe(spark, rows, schema)


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    with force_large_table_paths(spark):
        yield


@pytest.fixture(params=["plain", "as_if_huge"])
def either_size(request: pytest.FixtureRequest) -> None:
    """Run a test against both the small-table and large-table code paths."""
    if request.param != "plain":
        request.getfixturevalue(request.param)
