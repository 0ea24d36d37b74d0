"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support import made_up
from tests.support.brute_force import BruteForce

DATASET_NAMES = ("sf0.01", "odd", "awkward", "empty")


def pytest_addoption(parser):
    parser.addoption(
        "--folders",
        default=",".join(DATASET_NAMES),
        help="data folders to check the jobs on: awkward, empty, or any under TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption(
            "--folders", ",".join(DATASET_NAMES)
        ).split(",")
        metafunc.parametrize("data_dir", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session with a large UTC offset to catch time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "3g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write a small edge-case dataset with malformed rows, ties and skewed keys."""
    return made_up.write_data_dir(
        tmp_path_factory.mktemp("awkward"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write a dataset in which only the parameter tables have rows."""
    return made_up.write_data_dir(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a realistic dataset with a few hundred images."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def data_dir(request) -> str:
    """Return the directory of each parametrized dataset."""
    if request.param in ("awkward", "empty"):
        return request.getfixturevalue(f"{request.param}_dir")
    path = Path(os.environ["TEST_DATA_DIR"]) / request.param
    if request.param == "odd" and not path.exists():
        pytest.skip("TEST_DATA_DIR has no folder of odd rows")
    return str(path)


@pytest.fixture(scope="session")
def brute_force(data_dir) -> BruteForce:
    return BruteForce(data_dir)


@pytest.fixture
def session_settings(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)
