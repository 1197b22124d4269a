"""Shared fixtures. Set the TEST_DATA_DIR environment variable to the directory containing the sample snapshots."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from pumplake import settings
from pumplake.session import build_session
from pumplake.sources.lake import Lake
from tests import dirty_snapshot

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -Xmn400m -Dderby.system.home={tmp_dir}",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained(spark) -> SparkSession:
    """Return a session that forces the large-scale query plans on small inputs.

    Its time zone is deliberately neither UTC nor the oil field's local time zone.
    """
    session = spark.newSession()
    session.conf.set(settings.SLICE_ROWS, "40")
    session.conf.set(settings.BROADCAST_BYTES, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Australia/Lord_Howe")
    return session


@pytest.fixture(params=["spark", "strained"])
def any_scale(request) -> SparkSession:
    """Parametrize a test over the small-scale and large-scale query plans."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark) -> Lake:
    return Lake.scratch(spark, refreshable=True)


@pytest.fixture(scope="session")
def samples() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def dirty(tmp_path_factory) -> str:
    """Return the path to a small snapshot containing every kind of data quality issue."""
    return dirty_snapshot.write(tmp_path_factory.mktemp("dirty"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Return the path to a snapshot whose tables are empty."""
    return dirty_snapshot.write(tmp_path_factory.mktemp("empty"), with_rows=False)
