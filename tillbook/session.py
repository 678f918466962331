"""Helpers for creating a Spark session and running independent jobs on it concurrently."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

log = logging.getLogger(__name__)

# Unless this is set, Spark reports only the average shuffle block size above 2000 partitions, which hides data skew.
SKEWED_BLOCKS_SETTING = "spark.shuffle.accurateBlockSkewedFactor"
MAX_PARTITIONS_REPORTED = 2000

# These settings don't affect results. The first group is fixed at startup; the second never overrides user values.
STARTUP_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    SKEWED_BLOCKS_SETTING: "5",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
}

MAX_CONCURRENT_JOBS = 10


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults plus `settings`. `master` defaults to spark-submit's value."""
    builder = SparkSession.builder.appName("tillbook").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    set_if_unset(spark, DEFAULT_SETTINGS)
    return spark


def warn_if_skew_undetectable(spark: SparkSession) -> None:
    """Warn if skew detection needs a startup-only setting that is unset, as it may be in externally built sessions."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if (
        num_partitions > MAX_PARTITIONS_REPORTED
        and spark.conf.get(SKEWED_BLOCKS_SETTING, None) is None
    ):
        log.warning(
            "hot keys will not be split over %d partitions; start with %s=5",
            num_partitions,
            SKEWED_BLOCKS_SETTING,
        )


def set_if_unset(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the `settings` that the user has not already set, and return their names."""
    applied = [name for name in settings if spark.conf.get(name, None) is None]
    for name in applied:
        spark.conf.set(name, settings[name])
    return applied


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run `job` for each item in a thread pool, so small tables don't leave the cluster idle.

    Jobs inherit the caller's job group, tags and context. The first failure is raised after all jobs have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(job), item
            )
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def together(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs with `run_concurrently` and return their results in argument order."""
    return list(
        run_concurrently(spark, lambda index: jobs[index](), range(len(jobs))).values()
    )
