"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from quayside.session import build_session, scoped_settings
from tests.awkward_rows import EDGE_CASE_TABLES
from tests.helpers import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Mount the pytest temp directory under a URI scheme that only Hadoop can open.
        "spark.hadoop.fs.viewfs.mounttable.store.link./bucket": tmp_path_factory.getbasetemp().as_uri(),
        # Use a time zone far from UTC, with daylight saving, to expose time-zone-dependent results.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in EDGE_CASE_TABLES}
    )


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request) -> str:
    """Parametrize a test over the sample, edge-case and empty data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def fixed_partitions(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to simulate large inputs."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with scoped_settings(spark, settings):
        yield
