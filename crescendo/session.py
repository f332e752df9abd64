"""SparkSession defaults and helpers for running independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8

# Settings that only take effect at application startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Let Spark clean up checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One run generates several hundred classes, and a sweep reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Settings that apply unless the session already has a value for them.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Feature engineering needs far more compute per shuffled byte than the default minimum size assumes.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # The feeds compress to a few bytes per row, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state never expires, so it must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for the jobs. The jobs also run on any other session."""
    builder = SparkSession.builder.appName("crescendo").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def run_concurrently(*actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in input order.

    This overlaps one job's straggler tasks with the next job's tasks. Each action inherits the caller's job group.
    """
    if len(actions) <= 1:
        return [action() for action in actions]
    spark = SparkSession.active()
    with ThreadPoolExecutor(min(len(actions), MAX_CONCURRENT_ACTIONS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item using ``run_concurrently``."""
    return run_concurrently(*(partial(action, item) for item in items))
