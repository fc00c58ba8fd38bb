"""Distributed row numbers and running totals that avoid sorting all rows in a single task.

A standard window function processes each window partition in one task. These operators instead split
the rows into contiguous sort-key ranges, which also splits hot keys. Each range is processed
independently, and an offset table with at most two rows per range propagates totals across ranges.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from enum import Enum, auto
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from leaselens.functions.aggregates import Combine
from leaselens.functions.cells import col, cols, alias_columns
from leaselens.session import get_shuffle_partitions, create_small_df
from leaselens.storage import checkpoint, checkpoint_and_measure

_RANGE_ID = "_slice"
_MIN_ROWS_PER_RANGE = 20_000
_SAMPLES_PER_RANGE = 40
_MICROSECOND_TIMESTAMP_FORMATS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


class FrameExtent(Enum):
    """The window frame of a running total, relative to the current row."""

    BEFORE = auto()
    THROUGH = auto()
    AFTER = auto()
    WHOLE = auto()


class RunningTotal(NamedTuple):
    """A running total of ``term``; null when the frame has no non-null values."""

    term: Column
    combine: Combine
    reach: FrameExtent = FrameExtent.THROUGH


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add consecutive row numbers, starting at 1, in the given order."""
    sorted_df = df.repartitionByRange(*cols(order_by)).sortWithinPartitions(
        *cols(order_by)
    )
    ranged_df = checkpoint(
        sorted_df.withColumns(
            {
                _RANGE_ID: F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    range_stats = sorted(
        ranged_df.groupBy(_RANGE_ID)
        .agg(F.count("*").alias("rows"), F.max(col(output_col)).alias("last"))
        .collect()
    )
    offsets = [
        (stats[_RANGE_ID], running_count - stats.last)
        for stats, running_count in zip(
            range_stats, accumulate(row.rows for row in range_stats)
        )
    ]
    joined_df = ranged_df.join(
        F.broadcast(
            create_small_df(df.sparkSession, offsets, f"{_RANGE_ID} int, _shift bigint")
        ),
        _RANGE_ID,
    )
    return joined_df.select(
        *cols(df.columns), (col(output_col) + F.col("_shift")).alias(output_col)
    )


def running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    totals: Mapping[str, RunningTotal],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Append running totals within each ``partition_by`` group. The order of ties is nondeterministic."""
    checkpointed_df, row_count = checkpoint_and_measure(df, F.count("*"))
    ranged_df, num_ranges = _assign_range_ids(
        checkpointed_df, row_count, [*partition_by, *order_by]
    )
    # Hash partitioning on the range ID would give some tasks several ranges and others none.
    partitioned_df = (
        ranged_df.repartitionById(num_ranges, _RANGE_ID)
        if num_ranges > 1
        else ranged_df.coalesce(1)
    )
    local_totals_df = window_totals(
        partitioned_df, order_by, totals, [_RANGE_ID, *partition_by]
    )
    if num_ranges == 1:
        return local_totals_df.drop(_RANGE_ID)

    join_keys = [_RANGE_ID, *partition_by]
    offsets_df = _compute_range_offsets(ranged_df, totals, partition_by)
    offsets_df = offsets_df.toDF(*[f"_carried_{name}" for name in offsets_df.columns])
    joined_df = local_totals_df.join(
        F.broadcast(offsets_df),
        [col(key).eqNullSafe(col(f"_carried_{key}")) for key in join_keys],
        "left",
    )
    global_totals = {
        name: (F.coalesce if total.reach is FrameExtent.WHOLE else total.combine.pair)(
            col(f"_carried_{name}"), col(name)
        )
        for name, total in totals.items()
    }
    return joined_df.select(*cols(df.columns), *alias_columns(global_totals))


def window_totals(
    df: DataFrame,
    order_by: Sequence[str],
    totals: Mapping[str, RunningTotal],
    partition_by: Sequence[str],
) -> DataFrame:
    """Append running totals using standard window functions, for partitions known to be small."""
    return df.withColumns(
        {
            name: total.combine.many(total.term).over(
                _build_window_spec(partition_by, order_by, total.reach)
            )
            for name, total in totals.items()
        }
    )


def _assign_range_ids(
    checkpointed_df: DataFrame, row_count: int, order_by: Sequence[str]
) -> tuple[DataFrame, int]:
    """Assign each row a range ID by binary search over sampled range boundaries.

    Unlike the partition ID from ``repartitionByRange``, it is known before the shuffle, so rows are shuffled only once.
    """
    spark = checkpointed_df.sparkSession
    num_ranges = get_shuffle_partitions(spark)
    if spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true":
        num_ranges = min(num_ranges, row_count // _MIN_ROWS_PER_RANGE)
    if min(num_ranges, row_count) <= 1:
        return checkpointed_df.withColumn(_RANGE_ID, F.lit(0)), 1

    keyed_df = checkpointed_df.withColumn(
        "_key", F.struct(*[col(name).alias(f"k{i}") for i, name in enumerate(order_by)])
    )
    sample_df = keyed_df.select("_key").sample(
        min(1.0, _SAMPLES_PER_RANGE * num_ranges / row_count), seed=0
    )
    boundary_indices = F.sequence(F.lit(1), F.lit(num_ranges - 1))
    sample_quantiles = F.transform(
        boundary_indices,
        lambda i: F.get("_keys", (i / num_ranges * F.size("_keys")).cast("int")),
    )
    sorted_keys_df = sample_df.agg(F.sort_array(F.collect_list("_key")).alias("_keys"))
    (boundaries_json,) = sorted_keys_df.select(
        F.to_json(sample_quantiles, _MICROSECOND_TIMESTAMP_FORMATS)
    ).first()
    boundaries = F.sort_array(
        F.from_json(
            F.lit(boundaries_json),
            sorted_keys_df.schema["_keys"].dataType,
            _MICROSECOND_TIMESTAMP_FORMATS,
        )
    )

    keyed_df = keyed_df.withColumn(_RANGE_ID, F.lit(0))
    for bit in reversed(range((num_ranges - 1).bit_length())):
        at_or_above_boundary = F.get(
            boundaries, F.col(_RANGE_ID) + 2**bit - 1
        ) <= F.col("_key")
        keyed_df = keyed_df.withColumn(
            _RANGE_ID,
            F.col(_RANGE_ID) + F.when(at_or_above_boundary, 2**bit).otherwise(0),
        )
    return keyed_df.drop("_key"), num_ranges


def _compute_range_offsets(
    ranged_df: DataFrame,
    totals: Mapping[str, RunningTotal],
    partition_by: Sequence[str],
) -> DataFrame:
    """Compute offsets for the first and last window partition of each range; only those can span ranges."""
    subtotals_df = ranged_df.groupBy(_RANGE_ID, *cols(partition_by)).agg(
        *[total.combine.many(total.term).alias(name) for name, total in totals.items()]
    )
    if partition_by:
        subtotal = F.struct(*cols([*partition_by, *totals]))
        boundary_df = subtotals_df.groupBy(_RANGE_ID).agg(
            F.array_distinct(F.array(F.min(subtotal), F.max(subtotal))).alias("ends")
        )
        subtotals_df = boundary_df.select(_RANGE_ID, F.inline("ends"))
    offsets = {
        name: total.combine.many(col(name)).over(
            _build_window_spec(
                partition_by,
                [_RANGE_ID],
                (
                    FrameExtent.BEFORE
                    if total.reach is FrameExtent.THROUGH
                    else total.reach
                ),
            )
        )
        for name, total in totals.items()
    }
    return subtotals_df.select(_RANGE_ID, *cols(partition_by), *alias_columns(offsets))


def _build_window_spec(
    partition_by: Sequence[str], order_by: Sequence[str], extent: FrameExtent
) -> WindowSpec:
    """Build a window whose frame starts at ``unboundedPreceding``, so Spark evaluates it in linear time."""
    sort_cols = [
        column.desc() if extent is FrameExtent.AFTER else column
        for column in cols(order_by)
    ]
    frame_end = {
        FrameExtent.THROUGH: Window.currentRow,
        FrameExtent.WHOLE: Window.unboundedFollowing,
    }.get(extent, -1)
    window = Window.partitionBy(*(cols(partition_by) or [F.lit(0)]))
    return window.orderBy(*sort_cols).rowsBetween(Window.unboundedPreceding, frame_end)
