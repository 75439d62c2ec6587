"""Shared fixtures: one local Spark session and the test table folders.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01, sf0.1 (and odd).
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="skillgrid-test-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = (SparkSession.builder.master("local[8]")
               .appName("skillgrid-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .config("skillgrid.output.dir", os.path.join(scratch, "out"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
