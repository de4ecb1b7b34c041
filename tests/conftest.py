"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from candlewick.session import get_session
from tests.samples import make_edge_case_tables, write_tables
from tests.support import DataFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session whose time zone has a DST change in the data. Results must be unaffected."""
    settings = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "3",
        # Simulate cluster storage with a ViewFS mount of the local disk that only Hadoop can open.
        "spark.hadoop.fs.viewfs.mounttable.shared.link./disk": "file:///",
        "spark.driver.memory": "4g",
        # Test inputs are too small to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = get_session(cores=4, settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory):
    """Create a small dataset of edge-case rows."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_tables(data_dir, **make_edge_case_tables())
    return DataFolder(data_dir)


@pytest.fixture(scope="session")
def data(request, spark, tmp_path_factory):
    """Provide each dataset selected with ``--data``."""
    if request.param == "odd-rows":
        return request.getfixturevalue("odd_data")
    if request.param == "no-rows":
        return DataFolder(Path(write_tables(tmp_path_factory.mktemp("empty"))))
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return DataFolder(Path(os.environ["TEST_DATA_DIR"]) / request.param)


def pytest_addoption(parser):
    parser.addoption(
        "--data",
        default="odd-rows,sf0.001",
        help="what to run the queries on: odd-rows, no-rows, or folders in TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "data" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--data").split(",")
        metafunc.parametrize("data", dataset_names, indirect=True, scope="session")
