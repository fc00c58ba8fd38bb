"""Intermediate tables in shared storage that survive executor loss and are deleted when their operator finishes."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaselens.operators.lookup import LookupTable
from leaselens.session import releasing_shuffles
from leaselens.storage import temporary_folder


class ScratchStore:
    """Materializes an operator's intermediate results as Parquet.

    Materializing truncates lineage and allows column pruning. A join between two materialized tables also
    has the plan shape that adaptive query execution (AQE) needs to split a skewed key across tasks.
    """

    def __init__(self, folder: str) -> None:
        self.folder = folder
        self._numbers = count()

    def table(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and read it back. The result is valid until the scratch space is closed."""
        path = posixpath.join(self.folder, f"step-{next(self._numbers)}")
        with releasing_shuffles(df.sparkSession):
            df.write.options(
                **{"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}
            ).parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_space(spark: SparkSession, purpose: str) -> Iterator[ScratchStore]:
    """Yield a ``ScratchStore`` backed by a temporary folder in shared storage, which is deleted on exit."""
    with temporary_folder(spark, purpose) as folder:
        yield ScratchStore(folder)


def checkpoint_for_join(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` for a later join to an operator's input on ``key``.

    If its measured size is small enough, the table is broadcast to avoid shuffling the texts.
    """
    with releasing_shuffles(df.sparkSession):
        lookup = LookupTable.build(df, ["key"])
    return F.broadcast(lookup.table) if lookup.is_small else lookup.table.hint("merge")
