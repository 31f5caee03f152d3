"""Shared Spark session and test dataset fixtures."""

import os

import pytest

from cartorio.session import build_session
from tests.support.hostile import write_fuzzed_tables
from tests.support.tables import write_empty_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="hostile",
        help="comma-separated table sets for whole-job tests: hostile, empty, or folders in TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "any_data_dir" in metafunc.fixturenames:
        metafunc.parametrize(
            "any_data_dir",
            metafunc.config.getoption("tables").split(","),
            indirect=True,
        )


def get_test_data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The optimising JIT compiler (C2) is not worth its overhead for thousands of tiny queries.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_dir / "shared"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory, medium_dir):
    """A fuzzed copy of the medium dataset, with edge-case values in every column that allows them."""
    return write_fuzzed_tables(medium_dir, tmp_path_factory.mktemp("hostile"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def any_data_dir(request):
    is_generated = request.param in ("hostile", "empty")
    return (
        request.getfixturevalue(f"{request.param}_dir")
        if is_generated
        else get_test_data_dir(request.param)
    )


@pytest.fixture
def data_dir(tmp_path):
    """A directory of empty tables for a test to populate."""
    return write_empty_tables(tmp_path / "data")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
