"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from hourvane.session import build_session
from hourvane.settings import Warehouse, load_settings
from tests.awkward_tables import generate_edge_case_tables
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with DST and a half-hour offset, which must not affect results."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the sample data directory with the smallest scale factor."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write the small edge-case tables and return their directory."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a directory in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(tmp_path):
    """Return an empty warehouse with the default settings."""
    return Warehouse(str(tmp_path / "warehouse"), load_settings())
