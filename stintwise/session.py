"""Spark session setup, library configuration and concurrent execution of independent jobs."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor, as_completed
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The streaming queries never drop late data, so the state store must scale beyond the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# In local mode, runtime is dominated by query planning and compilation for many small jobs.
LOCAL_DEFAULTS = {
    "spark.sql.shuffle.partitions": str(os.cpu_count() or 8),
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -Xmn1g -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
    ),
    "spark.broadcast.blockSize": "512k",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. Jobs also run in any other session."""
    builder = SparkSession.builder.appName("stintwise")
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config(map=LOCAL_DEFAULTS)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def holdout_year(spark: SparkSession) -> int:
    """Return the season held out for the final evaluation."""
    return int(spark.conf.get("spark.stintwise.holdoutYear", "2025"))


def max_window_rows(spark: SparkSession) -> int:
    """Return the row count above which a window partition or input file is split across tasks."""
    return int(spark.conf.get("spark.stintwise.maxWindowRows", "250000"))


def max_task_rows(spark: SparkSession) -> int:
    """Return the approximate limit on score rows per task for deduplication, joins and sorts."""
    return int(spark.conf.get("spark.stintwise.maxTaskRows", "500000"))


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the row limit for broadcasting a per-group summary."""
    return int(spark.conf.get("spark.stintwise.maxBroadcastRows", "20000"))


def max_distinct_values(spark: SparkSession) -> int:
    """Return the cardinality limit for pivots, per-value models and one-hot encoding."""
    return int(spark.conf.get("spark.stintwise.maxDistinctValues", "10000"))


def max_training_laps(spark: SparkSession) -> int:
    """Return the approximate limit on training laps per cross-validation fit; 0 means no limit."""
    return int(spark.conf.get("spark.stintwise.maxTrainingLaps", "0"))


def max_unbinned_laps(spark: SparkSession) -> int:
    """Return the lap count above which trees train on blocks of binned laps, not single rows."""
    return int(spark.conf.get("spark.stintwise.maxUnbinnedLaps", "200000"))


def table_buckets(spark: SparkSession) -> int:
    """Return the number of buckets for a new mutable lap table."""
    return int(
        spark.conf.get("spark.stintwise.tableBuckets", None)
        or shuffle_partitions(spark)
    )


def concurrent_jobs(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.stintwise.concurrentJobs", "10"))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 0,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool and return the results in input order.

    A model fit is a long sequence of short Spark jobs, so running several fits concurrently keeps
    the executors busy. Threads inherit the caller's job group, so cancellation propagates to them.
    The first failure cancels any items that have not started. ``max_workers`` overrides the
    thread count configured on the session.
    """
    pool = ThreadPoolExecutor(max_workers or concurrent_jobs(spark))
    try:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        for future in as_completed(futures):
            future.result()
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
