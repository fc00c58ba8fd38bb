"""Read and write whole text files as DataFrames with ``file_name`` and ``body`` columns."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leaselens.session import packing_small_files
from leaselens.storage import list_input_files, make_folder, qualify_path

_FILES_PER_SUBFOLDER = 1000


def read_files(spark: SparkSession, folder: str, pattern: str = "*.json") -> DataFrame:
    """Read each file under a folder as one row, including its ``file_path``. Zero-byte files get an empty body."""
    return _read_files_including_empty(spark, folder, pattern).select(
        F.col("path").alias("file_path"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.coalesce(F.col("content").cast("string"), F.lit("")).alias("body"),
    )


def fingerprint(spark: SparkSession, path: str, pattern: str = "*") -> str:
    """Return a metadata-only hash that changes when a file under ``path`` is added, removed or rewritten."""
    file_hash = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    with packing_small_files(spark):
        return str(
            _read_files_including_empty(spark, path, pattern)
            .agg(F.sum(file_hash))
            .first()[0]
        )


def write_files(files: DataFrame, folder: str) -> None:
    """Write each row to a separate file from the executors. Task retries are idempotent.

    Files are hash-partitioned by name into subfolders so that executors can list them in parallel.
    """
    make_folder(files.sparkSession, folder)
    folder_uri = quote(
        re.sub(r"^s3[an]:", "s3:", qualify_path(files.sparkSession, folder)), safe=":/@"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(folder_uri)
        for batch in batches:
            for subfolder in batch["subfolder"].unique():
                file_system.create_dir(f"{root}/{subfolder}")
            for subfolder, name, body in zip(*batch.columns):
                temp_path = f"{root}/{subfolder}/.draft-{uuid.uuid4().hex}"
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(body.as_buffer())
                file_system.move(temp_path, f"{root}/{subfolder}/{name}")
            yield batch.select(["file_name"])

    subfolder = F.pmod(
        F.hash("file_name"), F.lit(files.count() // _FILES_PER_SUBFOLDER + 1)
    ).alias("subfolder")
    output_files = files.select(
        subfolder, "file_name", F.coalesce("body", F.lit("")).alias("body")
    )
    output_files.mapInArrow(write_partition, "file_name string").write.format(
        "noop"
    ).mode("append").save()


def _read_files_including_empty(
    spark: SparkSession, path: str, pattern: str
) -> DataFrame:
    """Read binary files, adding back the zero-byte files that Spark lists but does not scan."""
    scanned = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=pattern, recursiveFileLookup=True)
        .load(path)
    )
    listed = list_input_files(scanned).select(
        _decode_file_uri(F.col("address")).alias("path")
    )
    return scanned.unionByName(
        listed.exceptAll(scanned.select("path")), allowMissingColumns=True
    )


def _decode_file_uri(uri: Column) -> Column:
    """Convert a percent-encoded URI from the file listing to the path format returned by the scan."""
    return F.regexp_replace(
        F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))), "^([^/]+):///", "$1:/"
    )
