"""Shared pytest fixtures for the Spark session and input directories."""

import os

import pytest

from driftline.session import build_session
from tests import awkward as awkward_rows
from tests.support import JobRuns, write_input_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[4]",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    with build_session("tests", spark_conf) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Directory containing the smallest sample tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample(spark, tmp_path_factory) -> JobRuns:
    """Cached job runs on sample tables large enough for model training."""
    input_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return JobRuns(spark, input_dir, tmp_path_factory.mktemp("sample"))


@pytest.fixture(scope="session")
def awkward(spark, small_dir, tmp_path_factory) -> JobRuns:
    """Cached job runs on the smallest sample tables plus the edge-case rows."""
    base_dir = tmp_path_factory.mktemp("awkward")
    return JobRuns(
        spark,
        write_input_tables(base_dir / "input", small_dir, **awkward_rows.ROWS_BY_TABLE),
        base_dir,
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> JobRuns:
    """Cached job runs on empty input tables."""
    base_dir = tmp_path_factory.mktemp("empty")
    return JobRuns(spark, write_input_tables(base_dir / "input"), base_dir)
