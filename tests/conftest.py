"""Shared test fixtures. `TEST_DATA_DIR` points to the folder containing sf0.001, sf0.01 and sf0.1."""

import os

import pytest

from playmart.session import build_session
from playmart.warehouse import Warehouse
from tests import odd_tables
from tests.support import settings


@pytest.fixture(scope="session")
def spark():
    # Allow one retry per task to mimic a cluster.
    session = build_session(
        "local[*, 2]",
        {"spark.sql.shuffle.partitions": "4", "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def data_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_on_a_cluster(spark):
    """Simulate large tables by disabling auto-broadcast and partition coalescing, and use a time zone far from UTC."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    with settings(spark, conf_overrides):
        yield
