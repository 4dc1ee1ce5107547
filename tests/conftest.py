import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward_market import write_edge_case_market

FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC -Xms1g"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Thousands of tiny jobs benefit more from fast JIT compilation than from optimized code.
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a zone with a large UTC offset and DST to expose reliance on the session time zone.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session options for one test and restore them afterwards."""
    original_options = {}

    def set_options(options: dict[str, object]) -> None:
        for name, value in options.items():
            original_options.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_options
    for name, value in original_options.items():
        spark.conf.set(name, value)


@pytest.fixture
def like_a_cluster(configure) -> None:
    """Disable partition coalescing and auto-broadcast joins so small inputs act like large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )


@pytest.fixture(scope="session")
def small_market() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def market() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_market(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward-market")
    write_edge_case_market(folder)
    return str(folder)
