"""Point-in-time features, computed for each row from strictly earlier rows of the same table.

Rows are pre-aggregated by timestamp before sorting, so ties add no sorting cost and never leak into each
other's features. Timestamps must not be null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from leaselens.functions.aggregates import SUM, Stats, Summary
from leaselens.functions.cells import col, cols, alias_columns, nan_as_null
from leaselens.operators.grid import RadiusNeighborhood, SpatialGrid
from leaselens.operators.groups import SUPPORT, FrequencyThreshold
from leaselens.operators.lookup import LookupTable
from leaselens.operators.ordered import FrameExtent, RunningTotal, running_totals
from leaselens.operators.ranks import attach_group_stats
from leaselens.storage import checkpoint

_NODE_KEYS = ["_site", "_members"]


class Backfill:
    """Computes point-in-time features over a materialized table.

    Each method appends columns to ``df``, which must have the same rows as that table.
    """

    def __init__(self, rows: DataFrame, time: str) -> None:
        self._rows, self._time = rows, time

    def overall(self, df: DataFrame, stats: Stats) -> DataFrame:
        """Append statistics of all earlier rows."""
        summary, time = self._summary(stats), self._time
        partials = self._rows.groupBy(col(time)).agg(*summary.totals_of_rows())
        prior_totals = self._before(partials, summary, []).withColumnRenamed(
            time, "_at"
        )
        return attach_group_stats(
            df,
            [col(time)],
            LookupTable.build(prior_totals, ["_at"]),
            summary,
            self._rows,
        )

    def neighborhoods(
        self, df: DataFrame, neighborhood: RadiusNeighborhood, stats: Stats
    ) -> DataFrame:
        """Append statistics of the earlier rows in each row's neighborhood.

        Grid cells with at most ``neighborhood.crowded_cell`` (position, timestamp) pairs are joined directly, and
        their matches are aggregated map-side. Denser cells use running totals to avoid an all-pairs join.
        """
        summary = self._summary(stats)
        time = self._time
        sites = neighborhood.site_columns
        probes = neighborhood.probe_columns
        partials = (
            neighborhood.located(self._rows, sites)
            .groupBy(*sites, col(time))
            .agg(*summary.totals_of_rows())
        )
        cell_cols = {
            f"_home{i}": cell_index
            for i, cell_index in enumerate(neighborhood.cell(cols(sites)))
        }
        partials = checkpoint(partials.withColumns(cell_cols))
        cell_counts = partials.groupBy(*cell_cols).count()
        dense_cells = LookupTable.build(
            cell_counts.filter(F.col("count") > neighborhood.crowded_cell).select(
                *cell_cols
            ),
            list(cell_cols),
        )
        queries = partials.select(*sites, col(time)).toDF(*probes, "_at")

        sparse_grid = SpatialGrid(
            dense_cells.join(partials, "left_anti").drop(*cell_cols), neighborhood
        )
        matches = (
            sparse_grid.matches(queries)
            .filter(col(time) < F.col("_at"))
            .select(*queries.columns, *summary.totals)
        )
        if not dense_cells.table.isEmpty():
            dense_matches = self._ask_time_lines(
                queries,
                dense_cells.join(partials, "left_semi").drop(*cell_cols),
                neighborhood,
                summary,
            )
            matches = matches.unionByName(dense_matches)
        lookup = LookupTable.build(
            matches.groupBy(*queries.columns).agg(*summary.totals_of_totals()),
            queries.columns,
        )
        return attach_group_stats(
            df, [*neighborhood.point(), col(time)], lookup, summary, self._rows
        )

    def group_means(
        self, df: DataFrame, threshold: FrequencyThreshold, columns: Mapping[str, str]
    ) -> DataFrame:
        """Append means over earlier rows with the same key, or pooled means if the key was still rare at the time.

        ``columns`` maps output names to source columns. The pool holds the earlier rows of all keys that were
        still rare. It is also a running total: a key's rows are added while it is rare, and all are subtracted
        at the timestamp where it reaches the frequency threshold.
        """
        time = self._time
        keys = [threshold.key, self._time]
        aggs = {}
        for name, source in columns.items():
            field = self._rows.schema[source]
            value = nan_as_null(field).cast(
                "decimal(19,0)"
                if isinstance(field.dataType, IntegralType)
                else "double"
            )
            aggs.update(
                {
                    f"{name}_count": F.count(value),
                    f"{name}_sum": F.coalesce(F.sum(value), F.lit(0)),
                }
            )
        means = [
            F.try_divide(col(f"{name}_sum").cast("double"), col(f"{name}_count")).alias(
                name
            )
            for name in columns
        ]

        partials = self._rows.groupBy(*cols(keys)).agg(
            threshold.support(self._rows), *alias_columns(aggs)
        )
        partials = partials.toDF(*keys, *[f"_new_{name}" for name in (SUPPORT, *aggs)])
        prior_specs = {
            name: RunningTotal(col(f"_new_{name}"), SUM, FrameExtent.BEFORE)
            for name in (SUPPORT, *aggs)
        }
        key_totals = checkpoint(
            running_totals(partials, [time], prior_specs, [threshold.key]).fillna(
                0, list(prior_specs)
            )
        )

        rare_totals = key_totals.filter(~threshold.holds()).withColumn(
            SUPPORT, col(SUPPORT) + col(f"_new_{SUPPORT}")
        )
        pool_deltas = rare_totals.groupBy(col(time)).agg(
            *[
                F.sum(
                    F.when(threshold.holds(), -col(name)).otherwise(col(f"_new_{name}"))
                )
                for name in aggs
            ]
        )
        pool_deltas = pool_deltas.toDF(time, *[f"_new_{name}" for name in aggs])
        pool_totals = running_totals(
            pool_deltas, [time], {name: prior_specs[name] for name in aggs}
        )

        key_lookup = LookupTable.build(
            key_totals.filter(threshold.holds()).select(
                *cols(keys), F.struct(*means).alias("_own")
            ),
            keys,
        )
        pool_lookup = LookupTable.build(
            pool_totals.select(col(time), F.struct(*means).alias("_pooled")), [time]
        )
        joined = pool_lookup.join(
            key_lookup.join(df, census=self._rows), census=self._rows
        )
        resolved_means = F.coalesce("_own", "_pooled")
        return joined.withColumns(
            {name: resolved_means[name] for name in columns}
        ).drop("_own", "_pooled")

    def _summary(self, stats: Stats) -> Summary:
        summary = Summary(stats, self._rows.schema)
        if not summary.has_only_totals:
            raise ValueError("Point-in-time features take statistics made of totals")
        return summary

    def _ask_time_lines(
        self,
        queries: DataFrame,
        partials: DataFrame,
        neighborhood: RadiusNeighborhood,
        summary: Summary,
    ) -> DataFrame:
        """For each query, return the prior totals of every grid node matched by the radius search.

        A node is a position in ``partials`` or a tile of a dense cell. Each has its own series of running totals.
        """
        time = self._time
        sites = neighborhood.site_columns
        probes = neighborhood.probe_columns
        node_cols = {
            "_site": F.monotonically_increasing_id(),
            "_members": F.lit(1).cast("long"),
        }
        grid = SpatialGrid(
            partials.select(*sites).distinct().withColumns(node_cols),
            neighborhood,
            _merge_nodes,
        )

        node_partials = (
            LookupTable.build(grid.representatives().distinct(), sites)
            .join(partials, "inner")
            .drop(*sites)
        )
        matched_nodes = grid.matches(queries.select(*probes).distinct()).select(
            *probes, *_NODE_KEYS
        )
        node_queries = LookupTable.build(matched_nodes, probes).join(
            queries.toDF(*probes, time), "inner"
        )
        events = node_partials.withColumn("_enters", F.lit(True)).unionByName(
            node_queries, allowMissingColumns=True
        )
        query_totals = self._before(events, summary, _NODE_KEYS, ["_enters"]).filter(
            F.col("_enters").isNull()
        )
        return query_totals.select(*probes, col(time).alias("_at"), *summary.totals)

    def _before(
        self,
        events: DataFrame,
        summary: Summary,
        partition_by: Sequence[str],
        tie_break: Sequence[str] = (),
    ) -> DataFrame:
        """Replace each event's totals with the running totals of all preceding events in its window partition."""
        totals = summary.totals.items()
        prior_specs = {
            f"{name}_before": RunningTotal(
                F.col(name), total.combine, FrameExtent.BEFORE
            )
            for name, total in totals
        }
        replacements = {name: F.col(f"{name}_before") for name in summary.totals}
        return (
            running_totals(events, [self._time, *tie_break], prior_specs, partition_by)
            .withColumns(replacements)
            .drop(*prior_specs)
        )


def _merge_nodes(sites: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge nodes into tiles. Tiles are nested, so the minimum site ID and site count identify a tile's sites."""
    return sites.groupBy(*keys).agg(
        F.min("_site").alias("_site"), F.sum("_members").alias("_members")
    )
