"""Spark session helpers: creation, configuration, shared storage and concurrent job submission."""

from __future__ import annotations

import tempfile
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_RUNTIME_SETTINGS = {
    # The JVM does not JIT-compile methods above this size, and an interpreted wide projection is three times slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Keep streaming state on disk: duplicates can arrive at any time, so request IDs are retained indefinitely.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SETTINGS = {
    **_RUNTIME_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_settings_lock = threading.Lock()
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def start_session(
    name: str = "underwright", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's default settings. The jobs also run on any other session."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def tuned(
    spark: SparkSession, settings: Mapping[str, str] = _RUNTIME_SETTINGS
) -> Iterator[None]:
    """Apply the runtime settings not already set on the session, and unset them when the last thread exits."""
    with _settings_lock:
        managed_keys = [
            key
            for key in settings
            if _setting_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            _setting_ref_counts[spark, key] += 1
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _settings_lock:
            for key in managed_keys:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    spark.conf.unset(key)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. A cluster must name one.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="underwright-")
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the greater of the session's shuffle partition count and its default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Submit independent Spark jobs concurrently and return their results in the order of ``items``.

    The threads inherit the caller's job group, so cancelling it stops them. A failure cancels any pending calls.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run a few independent steps with ``map_concurrently`` and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps, len(steps))
