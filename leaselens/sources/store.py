"""A job output store that commits results atomically and never deletes files.

Every write goes to a new subfolder. A small versioned manifest then lists the subfolders that make up
each output, so readers never see a partial change and a failed rerun leaves the previous
result intact.
"""

from __future__ import annotations

import copy
import hashlib
import json
import posixpath
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leaselens import storage
from leaselens.functions.cells import col, cols
from leaselens.operators.tables import get_latest_rows
from leaselens.session import run_concurrently
from leaselens.sources.buckets import write_by_bucket
from leaselens.sources.csv_files import write_csv

_MAX_PARTS = 12


@dataclass
class _StoreState:
    """Mutable state shared by all views of a store."""

    manifest: dict
    in_transaction: bool = False


class Store:
    """A single-writer store of named tables and files under one folder."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = (
            str(folder) if folder else storage.new_run_folder(spark, "outputs")
        )
        self._manifests = posixpath.join(self.folder, "_manifests")
        self._basis: str | None = None
        self._ledger = _StoreState({"version": 0, "batches": {}, "outputs": {}})
        if manifest_names := storage.list_names(spark, self._manifests):
            self._ledger.manifest = json.loads(
                storage.read_file(
                    spark, posixpath.join(self._manifests, manifest_names[-1])
                )
            )

    def based_on(self, *inputs: object) -> Store:
        """Return a view scoped to outputs derived from ``inputs``, such as file fingerprints and settings.

        Outputs written with different inputs are treated as missing, so they get rebuilt.
        """
        view = copy.copy(self)
        view._basis = hashlib.sha256(repr((self._basis, *inputs)).encode()).hexdigest()[
            :32
        ]
        return view

    def __contains__(self, name: str) -> bool:
        return name in self._outputs and self._basis in (
            None,
            self._outputs[name].get("basis"),
        )

    def __iter__(self) -> Iterator[str]:
        return (name for name in self._outputs if name in self)

    def last_batch(self, stream_name: str) -> int:
        """Return the ID of the stream's last committed batch, or -1 if there is none."""
        return self._ledger.manifest["batches"].get(stream_name, -1)

    def paths(self, name: str) -> list[str]:
        """Return the folders of an output's current parts, oldest first."""
        return [self._absolute(part) for part in self._outputs[name]["parts"]]

    def path(self, name: str) -> str:
        """Return the folder of a single-part output."""
        (path,) = self.paths(name)
        return path

    def superseded_paths(self) -> list[str]:
        """List folders left by superseded or failed writes. They are safe to delete when no job is using them."""
        all_parts = [
            f"{name}/{part}"
            for name in self
            for part in storage.list_names(self.spark, self._absolute(name))
        ]
        active_parts = {
            "/".join(part.split("/")[:2])
            for output in self._outputs.values()
            for part in output["parts"]
        }
        return [self._absolute(part) for part in all_parts if part not in active_parts]

    def read(self, name: str, bucket_filter: Column | None = None) -> DataFrame:
        """Read a snapshot of a table, optionally filtered by bucket. Later writes do not affect the result."""
        output = self._outputs[name]
        return self._read_parts(output, output["parts"], bucket_filter)

    @contextmanager
    def transaction(self, batch_ids: Mapping[str, int] | None = None) -> Iterator[None]:
        """Commit all writes in the block atomically, along with the IDs of the stream batches that produced them."""
        state = self._ledger
        if state.in_transaction:
            yield
            return
        previous_manifest = copy.deepcopy(state.manifest)
        state.in_transaction = True
        try:
            yield
            state.manifest["version"] += 1
            state.manifest["batches"].update(batch_ids or {})
            path = posixpath.join(
                self._manifests, f"{state.manifest['version']:012d}.json"
            )
            storage.create_file(self.spark, path, json.dumps(state.manifest).encode())
        except BaseException:
            state.manifest = previous_manifest
            raise
        finally:
            state.in_transaction = False

    def write_together(self, *write_fns: Callable[[], object]) -> None:
        """Run independent writes to different outputs concurrently in a single transaction."""
        with self.transaction():
            run_concurrently(self.spark, lambda write_fn: write_fn(), write_fns)

    def write_files(self, name: str, write_fn: Callable[[str], object]) -> str:
        """Replace an output with the files written by ``write_fn(folder)`` and return that folder."""
        with self.transaction():
            self._enter(name, parts=[self._write_part(name, write_fn)])
        return self.path(name)

    def write_csv(self, name: str, df: DataFrame) -> str:
        """Replace an output with a folder of CSV files and return that folder."""
        return self.write_files(name, partial(write_csv, df))

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table and return it as read back from storage."""
        with self.transaction():
            self._enter(
                name, parts=[self._write_table(name, df)], schema=df.schema.jsonValue()
            )
        return self.read(name)

    def replace_several(
        self,
        df: DataFrame,
        target_table: Column,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> None:
        """Replace the tables in ``columns_by_table`` in one pass, routing each row to its ``target_table``."""
        with self.transaction():
            writer = df.withColumn("table", target_table).write.partitionBy("table")
            part = self._write_part(next(iter(columns_by_table)), writer.parquet)
            for name, columns in columns_by_table.items():
                storage.make_folder(self.spark, self._absolute(f"{part}/table={name}"))
                self._enter(
                    name,
                    parts=[f"{part}/table={name}"],
                    schema=df.select(*cols(columns)).schema.jsonValue(),
                )

    def read_or_build(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Return a table, building it only if no earlier run has committed it."""
        return self.read(name) if name in self else self.replace(name, build_fn())

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table."""
        self.upsert(name, df, keys=())

    def upsert(self, name: str, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df``, which must have one row per key, by writing it as a new part that is merged on read."""
        with self.transaction():
            if name not in self:
                self._enter(name, parts=[], schema=df.schema.jsonValue())
            output = self._outputs[name]
            output["keys"] = list(keys)
            output["parts"].append(self._write_table(name, df))
            if len(output["parts"]) > _MAX_PARTS:
                self._fold_newest_parts(name, output)

    @property
    def _outputs(self) -> dict[str, dict]:
        return self._ledger.manifest["outputs"]

    def _enter(self, name: str, **metadata: object) -> None:
        self._outputs[name] = {"basis": self._basis, **metadata}

    def _fold_newest_parts(self, name: str, output: dict) -> None:
        """Compact the newest parts to keep reads fast. A large old part is skipped until newer ones total its size."""
        parts = output["parts"]
        sizes = [
            storage.get_folder_size(self.spark, self._absolute(part)) for part in parts
        ]
        start = next(
            (i for i in range(len(parts)) if sizes[i] <= sum(sizes[i + 1 :])),
            len(parts) - 2,
        )
        parts[start:] = [
            self._write_table(name, self._read_parts(output, parts[start:]))
        ]

    def _read_parts(
        self, output: dict, parts: Sequence[str], bucket_filter: Column | None = None
    ) -> DataFrame:
        def read_parquet(*part_paths: str) -> DataFrame:
            df = self.spark.read.schema(StructType.fromJson(output["schema"])).parquet(
                *map(self._absolute, part_paths)
            )
            return df if bucket_filter is None else df.filter(bucket_filter)

        keys = output.get("keys")
        if not keys or len(parts) == 1:
            return read_parquet(*parts)
        base, *deltas = map(read_parquet, parts)
        changes = reduce(
            DataFrame.union,
            [delta.withColumn("_part", F.lit(i)) for i, delta in enumerate(deltas)],
        )
        changed_keys = changes.select(
            *[col(key).alias(f"_changed_{key}") for key in keys]
        )
        unchanged = base.join(
            changed_keys,
            [col(key).eqNullSafe(col(f"_changed_{key}")) for key in keys],
            "left_anti",
        )
        return unchanged.union(get_latest_rows(changes, keys, ["_part"]).drop("_part"))

    def _write_table(self, name: str, df: DataFrame) -> str:
        return self._write_part(name, partial(write_by_bucket, df))

    def _write_part(self, name: str, write_fn: Callable[[str], object]) -> str:
        part = (
            f"{name}/{self._ledger.manifest['version'] + 1:06d}-{uuid.uuid4().hex[:12]}"
        )
        write_fn(self._absolute(part))
        return part

    def _absolute(self, part: str) -> str:
        return posixpath.join(self.folder, part)
