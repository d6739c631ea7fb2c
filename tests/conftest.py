"""Shared fixtures for the Spark session and test datasets."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from tallyloom import build_session
from tests import odd_tables
from tests.building import write_tables
from tests.conditions import changed_settings, large_data_paths


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


def sample_tables_path(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small() -> str:
    """Return the path to the smallest sample dataset."""
    return sample_tables_path("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    """Return the path to a sample dataset large enough for model training."""
    return sample_tables_path("sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    """Write small edge-case tables and return their directory."""
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.TABLES)


@pytest.fixture
def tables(tmp_path_factory):
    """Return a factory that writes rows as tables to a new directory and returns its path."""
    return lambda **rows: write_tables(tmp_path_factory.mktemp("tables"), **rows)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings until the test ends."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(changed_settings(spark, settings))


@pytest.fixture
def as_if_large(spark):
    """Force the test to use the large-data code paths."""
    with large_data_paths(spark):
        yield
