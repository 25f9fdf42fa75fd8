"""Shared Spark session and dataset fixtures."""

import os

import pytest

from fleetgauge import create_session
from tests.awkward import write_edge_case_dataset
from tests.builders import write_dataset

_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages "
    "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
)


def _dataset_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # The tests run many short queries. These settings nearly halve the per-query overhead.
            "spark.driver.extraJavaOptions": _JVM_OPTIONS,
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_fleet() -> str:
    """Path to a dataset with 3 hosts."""
    return _dataset_path("sf0.001")


@pytest.fixture(scope="session")
def fleet() -> str:
    """Path to a dataset with 30 hosts."""
    return _dataset_path("sf0.01")


@pytest.fixture(scope="session")
def large_fleet() -> str:
    """Path to a dataset with 300 hosts, large enough for model evaluation."""
    return _dataset_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_fleet(tmp_path_factory) -> str:
    """Path to a small edge-case dataset dense in ties, nulls and boundary values."""
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty_fleet(tmp_path_factory) -> str:
    """Path to a dataset whose tables are all empty."""
    return write_dataset(tmp_path_factory.mktemp("empty"))
