"""Shared Spark session, warehouse and dataset fixtures."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from ratemill.plans.setup import default_currencies
from ratemill.session import build_session
from ratemill.sources.warehouse import Warehouse
from tests.awkward_tables import write_edge_case_tables

EDGE_CASE_DATASET = "awkward"


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--dataset",
        action="append",
        help="a folder of TEST_DATA_DIR to check the queries on",
    )


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if "data_dir" in metafunc.fixturenames:
        datasets = metafunc.config.getoption("dataset", None) or [
            "sf0.01",
            EDGE_CASE_DATASET,
        ]
        metafunc.parametrize("data_dir", datasets, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local session in a time zone far from UTC, since results must not depend on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the medium-sized sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def data_dir(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Return a dataset path, parametrized over the datasets that the queries are tested against."""
    if request.param == EDGE_CASE_DATASET:
        return write_edge_case_tables(tmp_path_factory.mktemp(EDGE_CASE_DATASET))
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    """Create a warehouse seeded with only the default currencies."""
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.currencies.append(default_currencies(spark))
    return warehouse
