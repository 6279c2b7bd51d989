"""SparkSession setup and helpers for running jobs."""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import copy_context
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One account can own a third of all usage, so split skewed join partitions even if that adds
    # a shuffle to the next step.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A single billing plan generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Spark regenerates the full plan description after each of the plan's many stages.
    "spark.sql.ui.explainMode": "simple",
    # Recording a Python call site for every column expression makes building plans slow.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_cleanup_lock = Lock()
_cleanup_ref_counts: Counter[SparkSession] = Counter()
_cleanup_settings: dict[SparkSession, ExitStack] = defaultdict(ExitStack)


def start_session(
    name: str = "meterbook", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings, overridden by ``settings``."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(name).config(map=merged_settings).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, Any]
) -> Iterator[None]:
    """Apply runtime settings inside a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in reversed(previous_settings.items()):
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each write in the block completes.

    Spark otherwise keeps them until the next garbage collection. The setting is reference-counted,
    so blocks may overlap across threads; the last one to exit restores the previous value.
    """
    with _cleanup_lock:
        if not _cleanup_ref_counts[spark]:
            settings = session_settings(spark, {SHUFFLE_CLEANUP_SETTING: "true"})
            _cleanup_settings[spark].enter_context(settings)
        _cleanup_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _cleanup_lock:
            _cleanup_ref_counts[spark] -= 1
            if not _cleanup_ref_counts[spark]:
                del _cleanup_ref_counts[spark]
                _cleanup_settings.pop(spark).close()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that small jobs do not leave cores idle.

    Returns results in submission order. If a job fails, its error is raised after all jobs finish.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
