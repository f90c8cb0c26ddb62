import os
from pathlib import Path

import pytest

from crankwatch.operators.slicing import MIN_SLICE_ROWS_SETTING
from crankwatch.registry import all_jobs
from crankwatch.session import build_session, session_settings
from crankwatch.sources.workspace import Workspace
from tests.support import Inputs, assert_same_rows, collect_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Use a large, fractional-hour UTC offset to verify that no job depends on the time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_tables() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def inputs(tmp_path) -> Inputs:
    return Inputs(tmp_path / "inputs")


@pytest.fixture
def expect(spark, inputs):
    """Return a helper asserting that a job produces exactly the given rows for the test inputs."""

    def assert_job_output(job_name: str, *expected: tuple, **settings: object) -> None:
        assert_same_rows(
            collect_rows(all_jobs()[job_name](spark, inputs.path, **settings)),
            list(expected),
        )

    return assert_job_output


@pytest.fixture
def reopen(spark, tmp_path):
    """Return a factory that reopens the same workspace to simulate a process restart."""
    return lambda: Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def as_if_huge(spark):
    """Force large-input code paths on small inputs: slice groups and disable auto-broadcast."""
    settings = {
        MIN_SLICE_ROWS_SETTING: "2",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield
