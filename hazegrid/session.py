"""Spark session configuration and helpers for running independent jobs concurrently."""

import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cached_property
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

import hazegrid

# These settings don't affect results: the jobs also run on an externally created session.
RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.maxConcurrentOutputFileWriters": "12",  # writes a year of monthly partitions without a sort
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "hazegrid", conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, extended or overridden by `conf`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_CONF, **(conf or {})})
        .getOrCreate()
    )


def clone_session(spark: SparkSession, conf: dict[str, str]) -> SparkSession:
    """Create a session with the caller's settings plus `conf` overrides, isolated from jobs in other threads."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in {**spark.conf.getAll, **conf}.items():
        if inherited_conf.get(key) != value:
            new_session.conf.set(key, value)
    return new_session


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


class once(cached_property):
    """A thread-safe `cached_property` that is computed only once, even under concurrent access."""

    def __get__(self, instance, owner=None):
        if instance is None:
            return self
        with instance.__dict__.setdefault(f"_{self.attrname}_lock", threading.Lock()):
            return super().__get__(instance, owner)


def register_pickle_by_value() -> None:
    """Pickle this package's task functions by value, so that executors don't need the package installed.

    Task functions must therefore reference names imported from this package's modules, not the modules themselves.
    """
    cloudpickle.register_pickle_by_value(hazegrid)
