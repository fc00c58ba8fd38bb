"""Grouped statistics, and encodings that pool rare keys into a single fallback."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaselens.functions.aggregates import Stats, Summary, Values
from leaselens.functions.cells import col, cols, alias_columns, nan_as_null
from leaselens.operators.folding import finalize_groups, fold_groups
from leaselens.operators.lookup import LookupTable
from leaselens.operators.ranks import (
    VALUE,
    WEIGHT,
    compute_rank_stats,
    has_low_cardinality,
    combine_by_key,
)
from leaselens.storage import checkpoint_and_measure

SUPPORT = "_support"


def aggregate_groups(df: DataFrame, keys: Sequence[str], stats: Stats) -> DataFrame:
    """Return one row of statistics per distinct key, including null. Empty ``keys`` gives a global aggregate."""
    summary = Summary(stats, df.schema)
    aggregator = _GroupAggregator(df, keys, [summary])
    agg_dfs = [
        aggregator.totals,
        *aggregator.ranks(aggregator.cells, keys, summary),
        *_compute_fold_results(df, keys, summary),
    ]
    return combine_by_key(agg_dfs, keys).select(
        *cols(keys), *alias_columns(summary.results)
    )


@dataclass(frozen=True)
class FrequencyThreshold:
    """A key is frequent if it is non-null and has at least ``min_count`` non-missing values in ``counted``."""

    key: str
    counted: str
    min_count: int = 10

    def support(self, df: DataFrame) -> Column:
        """Return the count of non-null, non-NaN values in ``counted``, aliased as ``SUPPORT``."""
        return F.count(nan_as_null(df.schema[self.counted])).alias(SUPPORT)

    def holds(self) -> Column:
        """Return a predicate that is true when the key is non-null and its ``SUPPORT`` meets the threshold."""
        return col(self.key).isNotNull() & (F.col(SUPPORT) >= self.min_count)


def filter_rare_rows(df: DataFrame, threshold: FrequencyThreshold) -> DataFrame:
    """Return the rows whose key is null or below the frequency threshold."""
    frequent_keys = (
        df.groupBy(col(threshold.key))
        .agg(threshold.support(df))
        .filter(threshold.holds())
        .drop(SUPPORT)
    )
    return LookupTable.build(frequent_keys, [threshold.key]).join(df, "left_anti")


@dataclass(frozen=True)
class GroupEncoding:
    """Statistics for each frequent key, and one fallback for rare, unseen and null keys."""

    lookup: LookupTable
    fallback: Mapping[str, Any]

    @classmethod
    def fit(
        cls,
        history: DataFrame,
        threshold: FrequencyThreshold,
        stats: Stats,
        fallback_stats: Stats | None = None,
    ) -> GroupEncoding:
        """Fit ``stats`` for each frequent key, and ``fallback_stats`` over all remaining rows.

        The fallback aggregates rows, not per-group statistics. ``fallback_stats`` defaults to ``stats``;
        any statistic it omits falls back to null. Unless a statistic is a Python fold, the history is
        scanned once, because the fallback is merged from the partial aggregates of the rare keys.
        """
        keys = [threshold.key]
        fallback_stats = stats if fallback_stats is None else fallback_stats
        summary = Summary(stats, history.schema)
        fallback_plan = (
            Summary(fallback_stats, history.schema, "_pool") if fallback_stats else None
        )
        aggregator = _GroupAggregator(
            history,
            keys,
            [summary, fallback_plan] if fallback_plan else [summary],
            threshold.support(history),
        )
        agg_dfs = [
            aggregator.totals,
            *aggregator.ranks(aggregator.cells, keys, summary),
            *_compute_fold_results(history, keys, summary),
        ]
        groups = LookupTable.build(
            combine_by_key(agg_dfs, keys).withColumns(summary.results), keys
        )
        lookup = groups.narrowed(
            lambda table: table.filter(threshold.holds()).select(*cols([*keys, *stats]))
        )

        fallback = dict.fromkeys(stats)
        if fallback_plan:
            fallback_dfs = [
                groups.table.filter(~threshold.holds()).agg(
                    *fallback_plan.totals_of_totals()
                )
            ]
            if fallback_plan.ordered:
                fallback_dfs += aggregator.ranks(
                    lookup.join(aggregator.cells, "left_anti"), [], fallback_plan
                )
            if fallback_plan.folding:
                fallback_dfs += _compute_fold_results(
                    lookup.join(history, "left_anti"), [], fallback_plan
                )
            fallback.update(
                combine_by_key(fallback_dfs, [])
                .select(*alias_columns(fallback_plan.results))
                .first()
                .asDict()
            )
        return cls(lookup, fallback)

    @classmethod
    def from_table(cls, table: DataFrame, key: str) -> GroupEncoding:
        """Load an encoding from the saved output of :meth:`as_table`."""
        fallback = table.filter(col(key).isNull()).drop(key).first().asDict()
        return cls(
            LookupTable.of_stored(table.filter(col(key).isNotNull()), [key]), fallback
        )

    def encode(self, df: DataFrame, census: DataFrame | None = None) -> DataFrame:
        """Append each row's group statistics. The fallback also fills null statistics of frequent keys."""
        joined = self.lookup.join(df.drop(*self.fallback), census=census)
        return joined.withColumns(
            {
                name: F.coalesce(col(name), F.lit(value))
                for name, value in self.fallback.items()
            }
        )

    def as_table(self) -> DataFrame:
        """Return one row per frequent key, plus a fallback row with a null key."""
        table = self.lookup.table
        fallback_cols = {
            field.name: F.lit(self.fallback.get(field.name)).cast(field.dataType)
            for field in table.schema
        }
        return table.unionByName(
            table.sparkSession.range(1, numPartitions=1).select(
                *alias_columns(fallback_cols)
            )
        )


class _GroupAggregator:
    """Aggregates rows for several plans in one scan. ``totals`` holds each key's totals and ``SUPPORT``.

    If rank statistics are requested, the rows are first pre-aggregated and checkpointed as ``cells``, with
    one row per key and combination of ranked values. Both the totals and the ranks are derived from it.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        plans: Sequence[Summary],
        support: Column | None = None,
    ) -> None:
        rank_cols = {
            values.cell_name: values.cell.cast("double")
            for plan in plans
            for values in plan.ordered
        }
        self.totals = self.cells = rows.groupBy(
            *cols(keys), *alias_columns(rank_cols)
        ).agg(
            F.count("*").alias(WEIGHT),
            F.count("*").alias(SUPPORT) if support is None else support,
            *[total for plan in plans for total in plan.totals_of_rows()],
        )
        if rank_cols:
            low_cardinality = F.struct(
                *[
                    has_low_cardinality(rows.sparkSession, F.col(name)).alias(name)
                    for name in rank_cols
                ]
            )
            self.cells, self._has_few_values = checkpoint_and_measure(
                self.cells, low_cardinality
            )
            merge_exprs = [total for plan in plans for total in plan.totals_of_totals()]
            self.totals = self.cells.groupBy(*cols(keys)).agg(
                F.sum(SUPPORT).alias(SUPPORT), *merge_exprs
            )

    def ranks(
        self, partial_aggs: DataFrame, keys: Sequence[str], summary: Summary
    ) -> list[DataFrame]:
        """Compute the rank statistics in ``summary`` from ``partial_aggs``, which is ``self.cells`` or a subset."""

        def compute_ranks(values: Values) -> DataFrame:
            non_null_df = partial_aggs.withColumnRenamed(
                values.cell_name, VALUE
            ).dropna(subset=VALUE)
            counts = non_null_df.groupBy(*cols(keys), VALUE).agg(
                F.sum(WEIGHT).alias(WEIGHT)
            )
            return compute_rank_stats(
                counts, keys, values, self._has_few_values[values.cell_name]
            )

        return [compute_ranks(values) for values in summary.ordered]


def _compute_fold_results(
    rows: DataFrame, keys: Sequence[str], summary: Summary
) -> list[DataFrame]:
    return (
        [finalize_groups(fold_groups(rows, keys, summary), keys, summary.folding)]
        if summary.folding
        else []
    )
