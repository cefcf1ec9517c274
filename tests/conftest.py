from __future__ import annotations

import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def spark():
    """A local session in a zone with daylight saving, to catch zone-dependent results."""
    session = (
        SparkSession.builder.master("local[4]")
        .appName("monsoon-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="monsoon-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    from support import data_dir

    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    from support import data_dir

    return data_dir("odd")
