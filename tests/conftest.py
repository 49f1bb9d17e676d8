"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from tallyframe.operators.literals import inline_table
from tallyframe.session import build_session
from tests import odd_tables
from tests.settings import SESSION_SETTINGS, NO_COALESCE_OR_BROADCAST


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", SESSION_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the small sample dataset."""
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    """Return the path to a sample dataset large enough for sketches to become approximate."""
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Create a small edge-case dataset with nulls, ties, duplicates and boundary values."""
    return odd_tables.write_data_folder(
        tmp_path_factory.mktemp("odd"), odd_tables.all_rows()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Create a dataset in which every table is empty."""
    return odd_tables.write_data_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def table(spark):
    """Return a DataFrame factory taking a schema and rows; single-column rows may be scalars."""

    def create_df(schema, rows):
        return inline_table(
            spark, [r if isinstance(r, tuple) else (r,) for r in rows], schema
        )

    return create_df


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def spread_out(configure):
    """Disable partition coalescing and broadcast joins so that small tables run like large ones."""
    configure(NO_COALESCE_OR_BROADCAST)
