"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from curvefold.plans import limits
from curvefold.plans.settings import MAX_OPEN_FILES_KEY
from curvefold.session import build_session
from curvefold.sources.folders import Folder
from tests.odd_study import write_edge_case_study
from tests.support import session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def study_dir() -> str:
    """Return the path to a sample study of about 7,500 measurements."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write a study of a few hundred measurements with valid edge cases and return its path."""
    folder = tmp_path_factory.mktemp("odd study")
    write_edge_case_study(folder)
    return str(folder)


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "output"))


@pytest.fixture
def large_table_plans(spark):
    """Lower the size limits so small tables take the sliced, salted and shuffled code paths."""
    settings = {
        limits.SLICE_ROWS_KEY: "3",
        limits.BROADCAST_BYTES_KEY: "100",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def plain_spark(spark):
    """Yield the session with Spark's default limit on open files per task."""
    with session_settings(spark, {MAX_OPEN_FILES_KEY: "0"}):
        spark.conf.unset(MAX_OPEN_FILES_KEY)
        yield spark
