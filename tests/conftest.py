"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import contextlib
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import hypothesis
import pytest
from pyspark.sql import SparkSession

from shipgauge.session import build_session
from shipgauge.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.records import write_input_tables

# Each example runs a Spark job, so use a few examples with many rows each.
hypothesis.settings.register_profile(
    "spark", max_examples=8, deadline=None, derandomize=True, database=None
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session", autouse=True)
def working_directory(tmp_path_factory: pytest.TempPathFactory) -> Iterator[Path]:
    with contextlib.chdir(tmp_path_factory.mktemp("working")):
        yield Path.cwd()


@pytest.fixture(autouse=True)
def working_directory_stays_clean(working_directory: Path) -> Iterator[None]:
    """Fail the test if a job writes to a relative path instead of its configured location."""
    initial_entries = set(working_directory.glob("[!.]*"))
    yield
    assert set(working_directory.glob("[!.]*")) == initial_entries


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a Spark session in a daylight-saving time zone to expose time zone dependencies."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.liveUpdate.period": "0",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Provide a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def nothing_is_small(configure: Callable[[str, object], None]) -> None:
    """Disable automatic broadcast joins to exercise the join strategies used for large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


def _get_sample_dir(config: pytest.Config, scale_factor: str) -> str:
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return str(config.invocation_params.dir / data_dir / scale_factor)


@pytest.fixture(scope="session")
def sample_data(pytestconfig: pytest.Config) -> str:
    return _get_sample_dir(pytestconfig, "sf0.01")


@pytest.fixture(scope="session")
def large_sample_data(pytestconfig: pytest.Config) -> str:
    return _get_sample_dir(pytestconfig, "sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_input_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def simultaneous_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    tables = generate_edge_case_tables(seed=3, simultaneous=True)
    return write_input_tables(tmp_path_factory.mktemp("simultaneous"), tables)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_input_tables(tmp_path_factory.mktemp("empty"), {})
