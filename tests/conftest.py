"""Shared fixtures for the local Spark session and the sample data directories."""

import os

import pytest

from tests.awkward_data import write_edge_case_data
from tests.failures import forbid_renames
from voxelmill.session import SHARED_FOLDER_SETTING, build_session

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            # Use four cores and retry a failed task once.
            "spark.master": "local[4,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            # A fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_data(spark, folder)
    return folder


@pytest.fixture
def output(tmp_path):
    """Return an output path that does not exist yet."""
    return str(tmp_path / "output")


@pytest.fixture
def object_store(output, monkeypatch):
    """Return a nonexistent output path that simulates an object store by rejecting renames."""
    forbid_renames(monkeypatch, output)
    return output
