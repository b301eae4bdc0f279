"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from tallyweir.operators.slices import MIN_ROWS_CONF_KEY
from tallyweir.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # The test data spans a DST transition in this time zone, which must not affect results.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        # Low enough to trigger hot-key splitting on small test tables.
        MIN_ROWS_CONF_KEY: "20",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def given_dir():
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return _get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["given_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    """Parametrize a test over the provided, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)
