"""Aggregations and joins over the history rows within a radius of each row."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaselens.functions.aggregates import Stats, Summary
from leaselens.functions.cells import col, cols, finite_or_null, alias_columns
from leaselens.functions.distances import resolve_metric
from leaselens.operators.folding import finalize_groups, fold_groups, merge_groups
from leaselens.operators.grid import WITHIN, RadiusNeighborhood, SpatialGrid
from leaselens.operators.lookup import LookupTable
from leaselens.operators.ranks import (
    VALUE,
    WEIGHT,
    compute_rank_stats,
    attach_group_stats,
    has_low_cardinality,
    combine_by_key,
    value_counts,
)
from leaselens.session import get_shuffle_partitions
from leaselens.storage import checkpoint

_ROWS_PER_BUNDLE = 256


class NeighborIndex:
    """A reusable index of the history, pre-aggregated by position, for computing neighborhood statistics.

    Both sides are reduced to distinct positions before the search, so a building with a
    million listings costs the same as a building with one.
    """

    def __init__(
        self,
        area: RadiusNeighborhood,
        summary: Summary,
        site_tables: Sequence[DataFrame],
        stored: bool = False,
    ) -> None:
        self._area = area
        self._summary = summary
        merge_fns = [
            partial(_merge_totals, summary=summary),
            *[_merge_counts] * len(summary.ordered),
        ]
        merge_fns.append(partial(merge_groups, folding=summary.folding))
        self._grids = [
            SpatialGrid(table, area, merge_fn, stored)
            for table, merge_fn in zip(site_tables, merge_fns)
        ]

    @classmethod
    def fit(
        cls, history: DataFrame, area: RadiusNeighborhood, stats: Stats
    ) -> NeighborIndex:
        """Aggregate the history by position and build the spatial index."""
        summary = Summary(stats, history.schema)
        valid_df = area.located(history, area.site_columns)
        totals = valid_df.groupBy(*area.site_columns).agg(*summary.totals_of_rows())
        counts = [
            value_counts(valid_df, area.site_columns, values)
            for values in summary.ordered
        ]
        states = (
            [fold_groups(valid_df, area.site_columns, summary)]
            if summary.folding
            else []
        )
        return cls(area, summary, [totals, *counts, *states])

    @property
    def site_tables(self) -> list[DataFrame]:
        """The tables that must be saved to rebuild the index without the history."""
        return [grid.sites for grid in self._grids]

    def attach(self, df: DataFrame, census: DataFrame | None = None) -> DataFrame:
        """Append the statistics of each row's neighbors, preserving all input rows.

        ``census`` is an optional DataFrame with the same positions as ``df`` that is cheaper to read.
        """
        keys = self._area.probe_columns
        summary = self._summary
        positions = (
            self._area.located(df if census is None else census, keys)
            .select(*keys)
            .distinct()
        )
        if len(self._grids) > 1 or not self._grids[0].reads_probes_once:
            positions = _rebalance_probes(positions)
        agg_dfs = [_merge_totals(self._grids[0].matches(positions), keys, summary)]
        for grid, values in zip(self._grids[1:], summary.ordered):
            (low_cardinality,) = grid.sites.agg(
                has_low_cardinality(df.sparkSession, F.col(VALUE))
            ).first()
            agg_dfs.append(
                compute_rank_stats(
                    _merge_counts(grid.matches(positions), keys),
                    keys,
                    values,
                    low_cardinality,
                )
            )
        if summary.folding:
            states = merge_groups(
                self._grids[-1].matches(positions), keys, summary.folding
            )
            agg_dfs.append(finalize_groups(states, keys, summary.folding))
        return attach_group_stats(
            df,
            self._area.point(),
            LookupTable.build(combine_by_key(agg_dfs, keys), keys),
            summary,
            census,
        )


def neighbor_stats(
    df: DataFrame, history: DataFrame, area: RadiusNeighborhood, stats: Stats
) -> DataFrame:
    """Append to each row of ``df`` exact statistics of the history rows in its neighborhood."""
    return NeighborIndex.fit(history, area, stats).attach(df)


def neighbor_stats_by_area(
    df: DataFrame,
    history: DataFrame,
    areas: Sequence[RadiusNeighborhood],
    stats: Stats,
    index_col: str,
) -> DataFrame:
    """Return one row per input row and area, with its neighbor statistics and 0-based area index in ``index_col``.

    The areas may differ in radius and planar metric. A single search with the largest radius covers all of them.
    """
    summary = Summary(stats, history.schema)
    if (
        len(
            {
                (tuple(area.coordinates), type(resolve_metric(area.metric)))
                for area in areas
            }
        )
        != 1
    ):
        raise ValueError(
            "Areas that are searched together have the same coordinates, all flat or all on the globe"
        )
    if not summary.has_only_totals:
        raise ValueError("Areas are compared by statistics made of totals")
    widest = max(areas, key=lambda area: area.radius)
    keys = widest.probe_columns
    sites = (
        widest.located(history, widest.site_columns)
        .groupBy(*widest.site_columns)
        .agg(*summary.totals_of_rows())
    )
    grid = SpatialGrid(sites, widest, partial(_merge_totals, summary=summary))

    def aggregate_area(area_index: int) -> Column:
        in_area = F.col(WITHIN)[area_index]
        totals = {
            name: total.combine.many(F.when(in_area, F.col(name)))
            for name, total in summary.totals.items()
        }
        return F.struct(F.lit(area_index).alias("_area"), *alias_columns(totals))

    matches = grid.matches(
        _rebalance_probes(widest.located(df, keys).select(*keys).distinct()), areas
    )
    area_totals = matches.groupBy(*keys).agg(
        F.array(*map(aggregate_area, range(len(areas)))).alias("_areas")
    )
    lookup = LookupTable.build(
        area_totals.select(*keys, F.inline("_areas")), [*keys, "_area"]
    )
    exploded_df = df.withColumn(
        index_col, F.explode(F.sequence(F.lit(0), F.lit(len(areas) - 1)))
    )
    return attach_group_stats(
        exploded_df, [*widest.point(), col(index_col)], lookup, summary
    )


def radius_join(
    df: DataFrame,
    history: DataFrame,
    area: RadiusNeighborhood,
    columns: Mapping[str, str],
    history_columns: Mapping[str, str],
) -> DataFrame:
    """Join each row to the history rows in its neighborhood, adding a ``distance`` column.

    ``columns`` and ``history_columns`` map output names to source columns on each side. Rows that share
    a position are batched into arrays for the search and exploded only after their positions match.
    """
    probes = _rebalance_probes(_bundles(df, area, area.probe_columns, columns, "_rows"))
    grid = SpatialGrid(
        _bundles(history, area, area.site_columns, history_columns, "_history_rows"),
        area,
    )
    distance = resolve_metric(area.metric).distance(
        cols(area.probe_columns), cols(area.site_columns)
    )
    pairs = grid.matches(probes).select(
        F.inline("_rows"), "_history_rows", distance.alias("distance")
    )
    return pairs.select(*cols(columns), F.inline("_history_rows"), "distance")


def approximate_box_stats(
    df: DataFrame,
    history: DataFrame,
    coordinates: Sequence[str],
    radius: float,
    stats: Stats,
    tolerance: float = 0.1,
) -> DataFrame:
    """Append statistics of the history in a square around each row, including the row's own position.

    Positions snap to a grid, so each side of the square lies within ``tolerance * radius`` of the
    true radius. The cost depends on the number of occupied cells, not on the number of neighbors.
    """
    summary = Summary(stats, history.schema)
    if not summary.has_only_totals:
        raise ValueError("Only statistics made of totals can be estimated over boxes")
    radius_in_cells = math.floor(0.5 / tolerance + 0.5)
    cell_width = radius / (radius_in_cells + 0.5)
    cell = [F.rint(finite_or_null(col(name)) / cell_width) for name in coordinates]
    keys = [f"_cell{i}" for i in range(len(cell))]

    boxes = (
        history.withColumns(dict(zip(keys, cell)))
        .dropna(subset=keys)
        .groupBy(*keys)
        .agg(*summary.totals_of_rows())
    )
    offsets = F.sequence(F.lit(-radius_in_cells), F.lit(radius_in_cells))
    for key in keys:
        neighbor_cells = F.array_distinct(
            F.transform(offsets, lambda offset: F.col(key) + offset)
        )
        boxes = (
            boxes.withColumn(key, F.explode(neighbor_cells))
            .groupBy(*keys)
            .agg(*summary.totals_of_totals())
        )
    return attach_group_stats(df, cell, LookupTable.build(boxes, keys), summary)


def _rebalance_probes(probes: DataFrame) -> DataFrame:
    """Repartition the probes evenly and checkpoint them.

    Probes are small but expensive to process, which Spark's size-based partitioning does not account for.
    """
    return checkpoint(probes.repartition(get_shuffle_partitions(probes.sparkSession)))


def _merge_totals(sites: DataFrame, keys: Sequence[str], summary: Summary) -> DataFrame:
    return sites.groupBy(*keys).agg(*summary.totals_of_totals())


def _merge_counts(sites: DataFrame, keys: Sequence[str]) -> DataFrame:
    return sites.groupBy(*keys, VALUE).agg(F.sum(WEIGHT).alias(WEIGHT))


def _bundles(
    df: DataFrame,
    area: RadiusNeighborhood,
    position_cols: Sequence[str],
    columns: Mapping[str, str],
    output_col: str,
) -> DataFrame:
    """Batch the rows at each position into arrays with a target size of ``_ROWS_PER_BUNDLE``."""
    row_struct = F.struct(
        *[col(source).alias(target) for target, source in columns.items()]
    )
    rows = area.located(df, position_cols).select(
        *position_cols, row_struct.alias("_row")
    )
    batch_counts = rows.groupBy(*position_cols).agg(
        F.ceil(F.count("*") / _ROWS_PER_BUNDLE).alias("_bundles")
    )
    rows = LookupTable.build(
        batch_counts.filter(F.col("_bundles") > 1), position_cols
    ).join(rows)
    batch_id = F.pmod(F.xxhash64("_row"), F.col("_bundles")).alias("_bundle")
    return (
        rows.groupBy(*position_cols, batch_id)
        .agg(F.collect_list("_row").alias(output_col))
        .drop("_bundle")
    )
