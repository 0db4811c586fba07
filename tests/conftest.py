import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from fitloom.plans.checkpoints import BROADCAST_LIMIT_SETTING
from fitloom.plans.ranking import SLICE_BYTES_SETTING
from fitloom.session import start_session
from tests.rough_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = start_session(
        "fitloom-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def _test_data_path(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def tiny() -> str:
    return _test_data_path("sf0.001")


@pytest.fixture(scope="session")
def small() -> str:
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def medium() -> str:
    return _test_data_path("sf0.1")


@pytest.fixture(scope="session")
def rough(tiny: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("rough")
    write_edge_case_tables(tiny, data_dir)
    return str(data_dir)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that sets Spark config options for the duration of one test."""
    modified_keys = []

    def set_option(key: str, value: object) -> None:
        modified_keys.append(key)
        spark.conf.set(key, str(value))

    yield set_option
    for key in modified_keys:
        spark.conf.unset(key)


@pytest.fixture
def as_if_large(configure: Callable[[str, object], None]) -> None:
    """Lower the size thresholds so that only the smallest tables are broadcast or sorted in a single task."""
    configure(BROADCAST_LIMIT_SETTING, 600)
    configure(SLICE_BYTES_SETTING, 2000)


@pytest.fixture(params=["small plans", "large plans"])
def either_plan(
    request: pytest.FixtureRequest, configure: Callable[[str, object], None]
) -> None:
    """Run a test with the default settings, then with large-table plans and broadcasting disabled."""
    if request.param == "large plans":
        request.getfixturevalue("as_if_large")
        configure(BROADCAST_LIMIT_SETTING, -1)
