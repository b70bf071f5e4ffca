"""SparkSession configuration and helpers for this package's jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join, avoiding both sorts, if no build-side partition exceeds this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Beyond 2000 partitions Spark averages shuffle block sizes, which would hide a hot key.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression dominates planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The reports share most of their generated code; the default cache holds 100 classes.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # The JVM won't JIT-compile larger methods, which whole-stage codegen emits to parse wide tables.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Per-session class loaders force every generated class to be recompiled for each session.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}
# AQE coalesces small shuffle partitions but never adds any, so start with many on a cluster.
CLUSTER_PARTITIONS = 8192


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session configured with `SETTINGS`; `master` defaults to the spark-submit value.

    Unless already configured, the number of shuffle partitions is chosen based on the master.
    """
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        min_partitions = 1 if is_local(spark) else CLUSTER_PARTITIONS
        num_partitions = max(min_partitions, 4 * spark.sparkContext.defaultParallelism)
        spark.conf.set("spark.sql.shuffle.partitions", num_partitions)
    return spark


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override runtime settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    workers: int = 4,
) -> list[Result]:
    """Run one Spark job per item concurrently, so small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
