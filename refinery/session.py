"""Spark session defaults, library configuration and concurrent job submission."""

import contextvars
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.refinery.broadcastBytes"
TASK_ROWS = "spark.refinery.taskRows"

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. The jobs also run in any other session."""
    builder = SparkSession.builder.appName("refinery").config(
        map={**_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum on-disk size, in bytes, of a table that a join may broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(32 * 1024 * 1024)))


def task_rows(spark: SparkSession) -> int:
    """Return the approximate per-task row limit for one key, above which a skewed key is split."""
    return int(spark.conf.get(TASK_ROWS, "100000"))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, Any]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def tune_for_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily tune the session for listing and reading many small files or folders.

    By default, Spark packs at most 32 files into a task, fetches block locations for every file,
    and launches one listing task per path.
    """
    parallelism = spark.sparkContext.defaultParallelism
    values = {
        "spark.sql.files.openCostInBytes": 256 * 1024,
        "spark.sql.sources.ignoreDataLocality": "true",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
    }
    return settings(spark, values)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently, so that straggler tasks don't leave the cluster idle."""
    first_job, *other_jobs = jobs
    inherit = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [
            pool.submit(contextvars.copy_context().run, inherit(job))
            for job in other_jobs
        ]
        return [first_job(), *[future.result() for future in futures]]
