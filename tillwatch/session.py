"""Spark session setup and concurrent execution of independent Spark actions."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Static settings that cannot change once the session is created.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Tuning defaults, applied only if the cluster has not set them. They do not affect results.
TUNING = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# In local mode, listing directories on the driver is faster than launching a listing job.
LOCAL_TUNING = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "10000"}


def build_session(
    app_name: str = "tillwatch",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, it is taken from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    set_defaults(spark, TUNING | (LOCAL_TUNING if is_local(spark) else {}))
    return spark


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply the settings that are not already configured."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply the settings that are not already configured, and unset them on exit."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    set_defaults(spark, settings)
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
