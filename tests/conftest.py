"""Shared pytest fixtures."""

import pytest

from curvematch.runtime import build_session
from tests.awkward import write_edge_case_tables
from tests.limits import setting, tiny_limits


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The tests compile many plans and run each on few rows, so use only the fast C1 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a fractional-hour UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture
def as_if_huge(spark):
    with tiny_limits(spark):
        yield


@pytest.fixture
def many_tasks(spark, as_if_huge):
    """Extend `as_if_huge` by stopping AQE from coalescing small shuffle partitions into one task."""
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield
