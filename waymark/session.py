"""Recommended Spark session configuration and helpers for running actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A job runs many queries with shared subplans, so their generated code is worth caching.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Recording the Python call site of every column expression slows down building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming queries keep a state row per user or request, far more than fits on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, which do not affect results."""
    settings = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("waymark").config(map=settings).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def task_memory_mb(spark: SparkSession) -> int:
    """Return the heap memory available per task, in MB, when all cores are busy."""
    sc = spark.sparkContext
    if is_local(spark):
        heap_bytes = sc._jvm.java.lang.Runtime.getRuntime().maxMemory()
        return heap_bytes // 2**20 // sc.defaultParallelism
    conf = sc._jsc.getConf()
    cores = conf.getInt("spark.executor.cores", 1)
    return conf.getSizeAsMb("spark.executor.memory", "1g") // cores


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks needed to keep the whole cluster busy after a shuffle."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def in_parallel(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent actions concurrently and return their results in input order."""
    actions = list(actions)
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


class RefCountedResource:
    """A resource shared by concurrent actions, opened on first use and closed on last release."""

    def __init__(self) -> None:
        self._lock = Lock()
        self._stack = ExitStack()
        self._users = 0
        self._value = None

    @contextmanager
    def use(self, factory: Callable[[], AbstractContextManager[T]]) -> Iterator[T]:
        """Yield the shared resource, opening it with ``factory`` if it is not already open."""
        with self._lock:
            if not self._users:
                self._value = self._stack.enter_context(factory())
            self._users += 1
        try:
            yield self._value
        finally:
            with self._lock:
                self._users -= 1
                if not self._users:
                    self._value = None
                    self._stack.close()
