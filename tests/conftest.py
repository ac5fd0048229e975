"""Shared fixtures for the Spark session and test datasets."""

import os
from contextlib import ExitStack

import pytest

from playmart.operators.hot_keys import HOT_KEY_ROWS_CONF
from playmart.session import build_session, session_settings
from playmart.sinks.exports import ExportFolder
from playmart.sinks.store import Store
from tests.compare import NO_BROADCASTS
from tests.feeds import hostile_tables, write_landed

_SYNTHETIC_DATASETS = {"hostile": hostile_tables, "empty": dict}


def pytest_addoption(parser):
    parser.addoption(
        "--data",
        default="sf0.01,hostile",
        help="comma-separated data sets: folders in TEST_DATA_DIR, 'hostile' or 'empty'",
    )


def pytest_generate_tests(metafunc):
    if "data_set" in metafunc.fixturenames:
        names = metafunc.config.getoption("--data").split(",")
        metafunc.parametrize("data_set", names, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "playmart-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # The driver and executor share a JVM, so avoid compiling each generated class twice.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a time zone with a half-hour offset and DST to catch code that assumes UTC.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory, data_set) -> str:
    if data_set in _SYNTHETIC_DATASETS:
        return write_landed(
            tmp_path_factory.mktemp(data_set), **_SYNTHETIC_DATASETS[data_set]()
        )
    return f"{request.getfixturevalue('data_root')}/{data_set}"


@pytest.fixture(scope="session")
def data_settings(data_set) -> dict[str, str]:
    """Return Spark settings that force large-scale query plans for the hostile dataset only."""
    return {**NO_BROADCASTS, HOT_KEY_ROWS_CONF: "30"} if data_set == "hostile" else {}


@pytest.fixture(autouse=True)
def apply_data_settings(request):
    with ExitStack() as stack:
        if "data_set" in request.fixturenames:
            spark, settings = map(request.getfixturevalue, ["spark", "data_settings"])
            stack.enter_context(session_settings(spark, settings))
        yield


@pytest.fixture
def lake(spark, tmp_path) -> ExportFolder:
    return ExportFolder(spark, str(tmp_path / "lake"))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))
