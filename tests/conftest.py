"""Shared fixtures: one Spark session for all tests, and the sample dataset as NumPy arrays for brute-force checks."""

import pytest

from pixlex.session import build_session
from tests.brute_force import ReferenceDataset
from tests.support import get_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def archive(data_dir) -> ReferenceDataset:
    return ReferenceDataset(data_dir)
