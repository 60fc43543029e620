"""SparkSession builders for the CLI and tests, and a helper for running jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A micro-batch generates more classes than the default cache size of 100, forcing recompilation on every batch.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording a Python call site for every Column costs more than planning most of these jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(app_name: str, config: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session on the cluster configured by ``spark-submit``; ``config`` overrides the defaults."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_DEFAULTS, **(config or {})})
        .getOrCreate()
    )


def local_session(
    app_name: str, cores: int | str = "*", config: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session with the Spark UI and console progress bar disabled."""
    local_config = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    return get_session(app_name, {**local_config, **(config or {})})


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 4,
) -> list[Result]:
    """Run ``job`` for each item in a thread pool, so that small tables don't leave the cluster idle.

    Each job inherits the caller's job group and tags, so it is cancelled along with the caller.
    """
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]
