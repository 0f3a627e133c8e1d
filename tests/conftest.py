"""Shared fixtures for the Spark session and input tables."""

import os

import pytest

from tallymill.session import build_session
from tests.support.awkward_rows import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local session in a time zone with daylight saving time, which must not affect results."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    """Path to the smallest sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Path to a sample dataset large enough for statistics and models."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory):
    """Path to the smallest dataset with handcrafted edge-case rows and skewed keys added."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(small_dir, output_dir)
    return str(output_dir)
