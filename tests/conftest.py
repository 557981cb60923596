"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from postpulse.operators.skew import HOT_KEY_ROWS_SETTING
from postpulse.session import build_session, overridden, create_local_df
from postpulse.storage.location import Location
from tests.support.datasets import write_edge_case_dataset

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "8",
            # Keep partitioning independent of the core count.
            "spark.default.parallelism": "8",
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.driver.memory": "6g",
            "spark.buffer.pageSize": "2m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample input sf0.01"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: create_local_df(spark, rows, schema)


@pytest.fixture
def counts(table):
    """Return a factory for per-post like and comment counts, with post IDs starting at 1."""

    def build(likes, comments):
        rows = zip(range(1, len(likes) + 1), likes, comments, strict=True)
        return table("post_id bigint, likes bigint, comments bigint", rows)

    return build


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path / "output"))


@pytest.fixture
def hot_keys(spark):
    """Lower the hot key threshold to 16 rows so that small inputs exercise skew handling."""
    with overridden(spark, {HOT_KEY_ROWS_SETTING: "16"}):
        yield


@pytest.fixture
def plain_shuffles(spark):
    """Disable AQE and automatic broadcast joins so that partitioning is observable on small inputs."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(spark, settings):
        yield
