"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.dirt import write_dirty_copy
from tests.support import DATA_DIR, write_tables
from tillhouse.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    # The tests are too short to benefit from the JVM's optimizing JIT compiler.
    java_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    session = build_session(
        "local[*]",
        {
            "spark.driver.extraJavaOptions": f"{java_options} -Dderby.system.home={tmp_dir}",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_dir / "shared"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shuffling_spark(spark: SparkSession) -> SparkSession:
    """Session with auto-broadcast and partition coalescing disabled to mimic large-table plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture(scope="session")
def frugal_spark(spark: SparkSession) -> SparkSession:
    """Session with a low broadcast threshold, so only highly selective join sides qualify."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "200")
    return session


@pytest.fixture(params=["spark", "shuffling_spark"])
def any_spark(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_tables() -> Path:
    return DATA_DIR / "sf0.01"


@pytest.fixture(scope="session")
def tiny_tables() -> Path:
    return DATA_DIR / "sf0.001"


@pytest.fixture(scope="session")
def dirty_tables(tmp_path_factory: pytest.TempPathFactory, sample_tables: Path) -> Path:
    return write_dirty_copy(sample_tables, tmp_path_factory.mktemp("dirty"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> Path:
    return write_tables(tmp_path_factory.mktemp("empty"))
