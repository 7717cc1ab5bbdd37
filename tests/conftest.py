import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from skyledger import workspace
from tests import invented

# The suite runs thousands of tiny queries, so compilation and bookkeeping overhead dominate its runtime.
SMALL_DATA_SPARK_CONF = {
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "30",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.shuffle.sort.bypassMergeThreshold": "1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone with daylight saving time, which must not affect any result."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SMALL_DATA_SPARK_CONF)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        .config("spark.checkpoint.dir", str(base_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def settings(spark):
    """Override Spark configuration for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def like_a_cluster(settings, monkeypatch):
    """Treat every table as large by disabling partition coalescing and broadcast joins."""
    monkeypatch.setattr(workspace, "SMALL_BYTES", -1)
    monkeypatch.setattr(workspace, "BROADCAST_LIMIT_BYTES", -1)
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(params=["as small", "as large"])
def either_size(request):
    """Run a test with both the small-table and the large-table query plans."""
    if request.param == "as large":
        request.getfixturevalue("like_a_cluster")


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def larger_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return invented.write_tables(
        tmp_path_factory.mktemp("awkward"), **invented.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return invented.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    """Run a test against realistic tables, edge-case tables (treated as large) and empty tables."""
    if request.param == "awkward_dir":
        request.getfixturevalue("like_a_cluster")
    return request.getfixturevalue(request.param)
