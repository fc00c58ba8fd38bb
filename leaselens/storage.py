"""Shared storage: reliable checkpoints, run folders and small metadata files.

Intermediate results are written to ``spark.checkpoint.dir``, never to executor-local
disk, so they survive executor loss.
"""

from __future__ import annotations

import atexit
import posixpath
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared folder. Local sessions fall back to a temporary folder that is deleted on exit."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if folder is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="leaselens-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique folder path in shared storage without creating the folder."""
    return posixpath.join(get_shared_folder(spark), f"{purpose}-{uuid.uuid4().hex}")


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary folder in shared storage and delete it recursively when the block exits."""
    folder = qualify_path(spark, new_run_folder(spark, purpose))
    make_folder(spark, folder)
    try:
        yield folder
    finally:
        file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
        file_system.delete(hadoop_path, True)


def get_mounted_path(folder: str) -> str | None:
    """Return the local path for a ``file:`` folder URI, or None for any other scheme."""
    return folder.removeprefix("file:") if urlsplit(folder).scheme == "file" else None


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in shared storage and truncate its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_measure(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Checkpoint ``df`` and evaluate one aggregate over its rows in the same pass."""
    observation = Observation()
    checkpointed = checkpoint(df.observe(observation, metric.alias("measure")))
    return checkpointed, observation.get["measure"]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, using the cluster's default file system if it has no scheme."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the input file URIs of ``df`` in an ``address`` column. The listing stays in the JVM."""
    jvm = df.sparkSession._jvm
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(df._jdf.inputFiles())
    java_dataset = df.sparkSession._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(java_dataset.toDF(), df.sparkSession).toDF("address")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith("."))


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size of the files in a folder, in bytes."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read the full contents of a small file."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically, raising ``FileExistsError`` if it already exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    _, temp_path = _get_filesystem_and_path(
        spark, posixpath.join(posixpath.dirname(path), f".draft-{uuid.uuid4().hex}")
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(path)


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
