from __future__ import annotations

import os
from contextlib import ExitStack

import pytest

from tests.support.made_up import SyntheticFleet, write_tables
from tests.support.streams import FileFeed
from vaultpulse.session import build_session, default_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession in a time zone far from UTC to expose time-zone-dependent results."""
    spark_conf = {
        "spark.driver.memory": "4g",
        # The test tables are tiny, so the optimising JIT compiler would cost more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), SyntheticFleet(seed=1).tables()
    )


@pytest.fixture(scope="session")
def extreme_tables(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("extreme"),
        SyntheticFleet(seed=2, extreme=True).tables(),
    )


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward", "extreme", "empty"])
def tables(request):
    """Parametrize a test over the table directories of all test datasets."""
    return request.getfixturevalue(f"{request.param}_tables")


@pytest.fixture
def folder(tmp_path):
    """Return a temporary output path for the job under test."""
    return str(tmp_path / "out")


@pytest.fixture
def feed(spark, tmp_path):
    """Return an empty file-based streaming source for readings."""
    return FileFeed(spark, tmp_path / "readings")


@pytest.fixture
def settings(spark):
    """Return a function that applies Spark session settings for the duration of the test."""
    with ExitStack() as stack:
        yield lambda spark_conf: stack.enter_context(
            default_settings(spark, spark_conf)
        )
