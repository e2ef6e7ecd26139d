"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from lendscope.session import build_session
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone, so test with one that has daylight saving time.
        "spark.sql.session.timeZone": "America/New_York",
        # Keep small inputs spread across multiple partitions, as large inputs would be.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def too_large_to_broadcast(spark: SparkSession) -> Iterator[None]:
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="session")
def tiny() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def lone(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("lone"), made_up.make_single_row_tables()
    )


@pytest.fixture(scope="session")
def hollow(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("hollow"), made_up.make_all_null_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("empty"), {"model_terms": made_up.MODEL_TERMS}
    )
