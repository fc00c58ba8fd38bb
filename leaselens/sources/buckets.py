"""Bucketed table layout for data skipping, so incremental updates read only the rows they can affect.

Tables with a ``BUCKET`` column are sorted by it and written in small Parquet pages. A bucket predicate
then prunes every file and page with no matching buckets. A key's bucket must never change.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaselens.functions.cells import col
from leaselens.functions.distances import resolve_metric
from leaselens.operators.grid import RadiusNeighborhood

BUCKET = "bucket"

_NUM_BUCKETS = 2**16
_ROWS_PER_PAGE = 128
_MAX_FILTER_RANGES = 64


def key_bucket(*key_columns: Column | str) -> Column:
    """Return the hash bucket for the given key columns."""
    return F.pmod(F.hash(*key_columns), F.lit(_NUM_BUCKETS))


def spatial_bucket(neighborhood: RadiusNeighborhood) -> Column:
    """Return the hash bucket of a row's grid cell, or null if its coordinates are invalid."""
    return F.when(
        resolve_metric(neighborhood.metric).accepts(neighborhood.point()),
        key_bucket(*neighborhood.cell(neighborhood.point())),
    )


def build_bucket_filter(changes: DataFrame, bucket: Column) -> Column:
    """Build a range predicate covering all changed buckets, merging the closest ranges if there are too many."""
    changed_buckets = np.sort(changes.select(bucket).distinct().toArrow()[0].to_numpy())
    if not len(changed_buckets):
        return F.lit(False)
    bucket_ranges = np.split(
        changed_buckets,
        np.sort(np.argsort(-np.diff(changed_buckets))[: _MAX_FILTER_RANGES - 1]) + 1,
    )
    return F.expr(
        " OR ".join(
            f"({BUCKET} >= {buckets[0]} AND {BUCKET} <= {buckets[-1]})"
            for buckets in bucket_ranges
        )
    )


def build_neighbor_bucket_filter(
    changes: DataFrame, neighborhood: RadiusNeighborhood
) -> Column:
    """Build a predicate covering the :func:`spatial_bucket` of every row with a change in its neighborhood."""
    cell_columns = [
        f"_cell{axis}" for axis in range(len(neighborhood.cell(neighborhood.point())))
    ]
    return build_bucket_filter(
        neighborhood.cells_in_reach(
            neighborhood.located(changes, []), neighborhood.point(), cell_columns
        ),
        key_bucket(*cell_columns),
    )


def write_by_bucket(df: DataFrame, path: str) -> None:
    """Write Parquet, sorted by bucket if present. Also partitioning on the first column splits skewed buckets across tasks."""
    if BUCKET in df.columns:
        sorted_df = df.repartitionByRange(
            BUCKET, col(df.columns[0])
        ).sortWithinPartitions(BUCKET)
        sorted_df.write.option("parquet.page.row.count.limit", _ROWS_PER_PAGE).parquet(
            path
        )
    else:
        df.write.parquet(path)
