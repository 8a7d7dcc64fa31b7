"""Shared fixtures: one local session for the whole run, data folders by scale."""

import os
from pathlib import Path

import pytest

from corelens.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = str(tmp_path_factory.mktemp("checkpoints"))
    session = build_session(
        "corelens-tests", master="local[4]", shuffle_partitions=8,
        extra={"spark.ui.showConsoleProgress": "false", "spark.checkpoint.dir": checkpoints,
               "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    return str(data_root / "odd")
