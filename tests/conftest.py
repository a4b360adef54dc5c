from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from driftset.sources.folders import Folder, RunFolder


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a time zone far from UTC to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        message = "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        pytest.fail(message, pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def folder(tmp_path) -> Folder:
    """Return a temporary folder that represents a user-supplied location."""
    return Folder(tmp_path / "given")


@pytest.fixture
def own_folder(tmp_path) -> RunFolder:
    """Return a temporary run folder managed by the library."""
    return RunFolder(Folder(tmp_path), "own")
