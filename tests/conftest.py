import os
from itertools import takewhile
from pathlib import Path

import pytest

import adledger
from adledger.session import build_session
from adledger.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    """A Spark session that retries failed tasks once and deliberately uses a zone far from UTC."""
    session = build_session(
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.executorEnv.PYTHONPATH": str(Path(adledger.__file__).parents[1]),
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """The directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def dataset(warehouse):
    return warehouse.dataset()


@pytest.fixture
def configure(spark):
    """A function that overrides Spark settings for the duration of the test."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def executed_plans(spark):
    """A function that runs a callable and returns the final physical plans of its queries."""

    def iter_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return (executions.apply(i) for i in reversed(range(executions.size())))

    def capture_plans(action):
        last_id = next((execution.executionId() for execution in iter_executions()), -1)
        action()
        new_executions = takewhile(
            lambda execution: execution.executionId() > last_id, iter_executions()
        )
        return [execution.physicalPlanDescription() for execution in new_executions]

    return capture_plans
