"""Exact order statistics for groups of any size.

Rows are first aggregated into value counts. A running total then gives each distinct value's rank
range, so medians and trimmed sums become ordinary aggregates. Groups are split across tasks unless
the whole column is measured to have low cardinality.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leaselens.functions.aggregates import SUM, Summary, Values
from leaselens.functions.cells import col, cols, alias_columns
from leaselens.operators.lookup import LookupTable
from leaselens.operators.ordered import (
    FrameExtent,
    RunningTotal,
    running_totals,
    window_totals,
)
from leaselens.session import get_broadcast_threshold

VALUE = "_value"
WEIGHT = "_weight"

_BYTES_PER_COUNT = 256


def value_counts(df: DataFrame, keys: Sequence[str], values: Values) -> DataFrame:
    """Count how often each non-missing value occurs in each group."""
    non_null_df = df.filter(values.cell.isNotNull())
    return non_null_df.groupBy(
        *cols(keys), values.cell.cast("double").alias(VALUE)
    ).agg(F.count("*").alias(WEIGHT))


def has_low_cardinality(spark: SparkSession, value: Column) -> Column:
    """Return an aggregate that checks whether the column's value counts, and thus any group's, fit in one task."""
    return F.approx_count_distinct(value) * _BYTES_PER_COUNT <= get_broadcast_threshold(
        spark
    )


def compute_rank_stats(
    counts_df: DataFrame, keys: Sequence[str], values: Values, is_low_cardinality: bool
) -> DataFrame:
    """Compute the order statistics requested by ``values`` from value counts, returning one row per group."""
    value, weight = F.col(VALUE), F.col(WEIGHT)
    totals = {
        "_stop": RunningTotal(weight, SUM),
        values.count_name: RunningTotal(weight, SUM, FrameExtent.WHOLE),
    }
    ranked_df = (window_totals if is_low_cardinality else running_totals)(
        counts_df, [VALUE], totals, partition_by=keys
    )
    stop = F.col("_stop")
    start = stop - weight

    def sum_rank_range(range_start: Column, range_stop: Column) -> Column:
        overlap = F.least(stop, range_stop) - F.greatest(start, range_start)
        return F.sum(F.when(overlap > 0, value * overlap))

    rank_stats = {
        **{
            name: F.max(F.when((start <= rank) & (rank < stop), value))
            for name, rank in values.picks.items()
        },
        **{
            name: sum_rank_range(*rank_range)
            for name, rank_range in values.spans.items()
        },
    }
    return ranked_df.groupBy(*cols(keys)).agg(*alias_columns(rank_stats))


def combine_by_key(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Merge DataFrames with at most one row per key in one shuffle, like a null-safe full outer join."""
    if len(dfs) == 1:
        return dfs[0]
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    value_cols = [name for name in union_df.columns if name not in keys]
    return union_df.groupBy(*cols(keys)).agg(
        *[F.first(col(name), ignorenulls=True).alias(name) for name in value_cols]
    )


def attach_group_stats(
    df: DataFrame,
    on: Sequence[Column],
    lookup: LookupTable,
    summary: Summary,
    census: DataFrame | None = None,
) -> DataFrame:
    """Join group statistics onto each row. Unmatched rows get the statistics of an empty group."""
    return (
        lookup.join(df, on=on, census=census)
        .withColumns(summary.results)
        .drop(*lookup.table.columns)
    )
