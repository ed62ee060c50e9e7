"""Shared Spark session and input table fixtures for the test suite."""

import os
from pathlib import Path

import pytest
from pyspark import cloudpickle

import tests
from tablescope.runtime.session import build_session, session_settings
from tablescope.runtime.sizing import create_small_dataframe
from tests.odd_rows import write_with_edge_case_rows

# Pickle by value so Python workers can load the tests' stub models from any working directory.
cloudpickle.register_pickle_by_value(tests)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with daylight saving to verify that no result depends on it.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def folder(data_root, tmp_path_factory) -> str:
    """Return a directory containing the standard tables at a small scale factor, plus edge-case rows."""
    output_dir = tmp_path_factory.mktemp("tables")
    write_with_edge_case_rows(
        data_root / os.environ.get("TEST_SCALE", "sf0.01"), output_dir
    )
    return str(output_dir)


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from a DDL schema and rows; single-column rows may be scalars."""
    return lambda schema, rows: create_small_dataframe(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to exercise the join strategy used for large tables."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
