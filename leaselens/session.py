"""SparkSession setup and session-level utilities."""

from __future__ import annotations

import re
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

_STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
_BROADCAST_THRESHOLD = "spark.sql.autoBroadcastJoinThreshold"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_FILE_OPEN_COST = "spark.sql.files.openCostInBytes"
_SETTINGS_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. Their results do not depend on this configuration."""
    builder = SparkSession.builder.appName("leaselens").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if spark.conf.get(_BROADCAST_THRESHOLD, None) is None:
        spark.conf.set(_BROADCAST_THRESHOLD, "64m")
    return spark


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few in-memory rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes."""
    setting = spark.conf.get(_BROADCAST_THRESHOLD).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each query in this context finishes, instead of at the next garbage collection.

    Intended for queries whose results are materialized. Other queries simply repeat the shuffle if rerun.
    """
    with _SETTINGS_LOCK:
        was_disabled = spark.conf.get(_SHUFFLE_CLEANUP) != "true"
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if was_disabled:
            with _SETTINGS_LOCK:
                spark.conf.set(_SHUFFLE_CLEANUP, "false")


@contextmanager
def packing_small_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily lower the file open cost, unless explicitly set, so scans pack more small files per partition.

    Spark's default open cost of 4 MB limits each partition to 32 files, however small they are.
    """
    with _SETTINGS_LOCK:
        was_unset = spark.conf.get(_FILE_OPEN_COST, None) is None
        if was_unset:
            spark.conf.set(_FILE_OPEN_COST, "64k")
    try:
        yield
    finally:
        if was_unset:
            with _SETTINGS_LOCK:
                spark.conf.unset(_FILE_OPEN_COST)


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Submit independent Spark jobs from a thread pool, so each can use cores the others leave idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
