"""Fixtures for all tests. TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1."""

import os
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from tallyhouse.sources.warehouse import Warehouse
from tests.awkward import write_edge_case_extract, write_empty_extract

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(settings):
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def no_broadcasts(configure, monkeypatch):
    """Disable broadcast joins so that every join uses its large-table strategy."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("tallyhouse.operators.joins.MAX_BROADCAST_ROWS", 0)


@pytest.fixture
def jobs_of(spark):
    """Provide a helper that runs an action and returns the IDs of the Spark jobs it triggered."""

    def run(action):
        job_group = uuid4().hex
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            action()
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return spark.sparkContext.statusTracker().getJobIdsForGroup(job_group)

    return run


@pytest.fixture(scope="session")
def awkward_extract(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_extract(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_extract(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    write_empty_extract(data_dir)
    return str(data_dir)
