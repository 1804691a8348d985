"""Shared fixtures for the Spark session and the test data directories."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from ledger_risk.session import build_session
from ledger_risk.sources.scratch import CHECKPOINT_SETTING
from tests.builders import write_data_dir
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in an unusual time zone, since results must be time zone independent."""
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("tests", spark_conf)
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the sample data path: a few hundred wallets with every kind of data quality issue."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data_dir() -> str:
    """Return the path of a sample dataset large enough to measure model accuracy."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def data_dirs(
    spark: SparkSession, data_dir: str, tmp_path_factory: pytest.TempPathFactory
) -> dict[str, str]:
    """Return the datasets every query is tested on: 'sample', 'odd' (edge cases) and 'empty'."""
    return {
        "sample": data_dir,
        "odd": write_edge_case_tables(tmp_path_factory.mktemp("odd")),
        "empty": write_data_dir(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_slices(configure: Callable[[str, str], None]) -> None:
    """Disable AQE partition coalescing so that even a few rows of one key span partitions."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
