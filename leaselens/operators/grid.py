"""Grid-based spatial index for the radius searches used by the neighbor operators.

Sites (indexed points) are assigned to grid cells, and each probe (query point) is equi-joined to the
few cells that its radius overlaps. Dense cells are recursively subdivided into tiles. A search prunes
tiles outside the radius, uses the pre-aggregated payload of tiles fully inside, and descends only into
tiles on the boundary, so a dense region costs far less than a cross join and spans many join keys.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaselens.functions.cells import col, cols, alias_columns
from leaselens.functions.distances import Metric, resolve_metric
from leaselens.operators.lookup import LookupTable

MergeFunction = Callable[[DataFrame, Sequence[str]], DataFrame]

WITHIN = "_within"

_TILE = "_tile"
_CHILD = "_child"
_GRID_AXES = 3
_SLOTS_PER_AXIS = 8
_CHILDREN = _SLOTS_PER_AXIS**2
_MAX_DEPTH = 8


@dataclass(frozen=True)
class RadiusNeighborhood:
    """A neighborhood defined by ``0 < distance < radius``. Rows without a valid position have no neighbors.

    ``include_same_position`` also includes distance 0, so a row can match itself. A cell is subdivided
    when it has more than ``crowded_cell`` sites, and a tile when it has more than ``crowded_tile``.
    These two thresholds affect only performance.
    """

    coordinates: Sequence[str]
    radius: float
    metric: str | Metric = "chebyshev"
    include_same_position: bool = False
    crowded_cell: int = 2048
    crowded_tile: int = 256

    def __post_init__(self) -> None:
        if not self.coordinates or not 0 < self.radius < math.inf:
            raise ValueError(
                "A neighborhood needs coordinates and a positive, finite radius"
            )
        resolve_metric(self.metric)

    @property
    def probe_columns(self) -> list[str]:
        """The column names a search expects for probe coordinates."""
        return [f"_probe{i}" for i in range(len(self.coordinates))]

    @property
    def site_columns(self) -> list[str]:
        """The column names a search expects for site coordinates."""
        return [f"_site{i}" for i in range(len(self.coordinates))]

    def point(self) -> list[Column]:
        """Return the input coordinate columns cast to double."""
        return [col(name).cast("double") for name in self.coordinates]

    def cell(self, point: Sequence[Column]) -> list[Column]:
        """Return the grid cell indices of a valid position. The cell width is twice the radius."""
        return [
            F.floor(axis / (2 * self.radius))
            for axis in resolve_metric(self.metric).axes(point)[:_GRID_AXES]
        ]

    def cells_in_reach(
        self, df: DataFrame, point: Sequence[Column], output_cols: Sequence[str]
    ) -> DataFrame:
        """Explode each row to the cells its radius overlaps (two per axis), with cell indices in ``output_cols``."""
        metric = resolve_metric(self.metric)
        padded_radius = self.radius * (1 + 1e-9) + metric.tolerance
        for name, axis in zip(output_cols, metric.axes(point)):
            bounds = (
                F.floor((axis + offset) / (2 * self.radius))
                for offset in (-padded_radius, padded_radius)
            )
            df = df.withColumn(name, F.explode(F.sequence(*bounds)))
        return df

    def contains(self, probe: Sequence[Column], site: Sequence[Column]) -> Column:
        """Return a predicate that is true when ``site`` is in the neighborhood of ``probe``."""
        metric = resolve_metric(self.metric)
        within_radius = metric.distance(probe, site) < self.radius
        return (
            within_radius
            if self.include_same_position
            else within_radius & metric.apart(probe, site)
        )

    def located(self, df: DataFrame, output_cols: Sequence[str]) -> DataFrame:
        """Filter to rows with a valid position and append their coordinates as ``output_cols``."""
        return df.filter(resolve_metric(self.metric).accepts(self.point())).withColumns(
            dict(zip(output_cols, self.point()))
        )


class _GridLevel(NamedTuple):
    """One index level: the sites in leaf tiles, and the child bounding boxes and payloads of subdivided tiles."""

    sites: LookupTable
    child_boxes: LookupTable | None = None
    child_payloads: LookupTable | None = None


class SpatialGrid:
    """A spatial index of sites, each a position with a payload, for repeated radius searches.

    ``merge(sites, keys)`` aggregates site payloads by ``keys``. If it is omitted, every matching
    site is returned individually. Set ``stored`` to skip checkpointing ``sites`` if it is cheap to re-read.
    """

    def __init__(
        self,
        sites: DataFrame,
        area: RadiusNeighborhood,
        merge: MergeFunction | None = None,
        stored: bool = False,
    ) -> None:
        self._area = area
        self._site_axes = resolve_metric(area.metric).axes(cols(area.site_columns))
        self._cells = [
            f"_cell{i}" for i in range(min(len(self._site_axes), _GRID_AXES))
        ]
        self._keys = [*self._cells, _TILE]
        self._corners = [(f"_low{i}", f"_high{i}") for i in range(len(self._site_axes))]

        with_cells = sites.withColumns(
            dict(zip(self._cells, area.cell(cols(area.site_columns))))
        )
        root = (LookupTable.of_stored if stored else LookupTable.build)(
            with_cells.withColumn(_TILE, _root_tile_id()), self._keys
        )
        self.sites = root.table.select(*cols(sites.columns))
        self._tiled_sites: list[DataFrame] = []
        self._levels = self._divide(root, merge)

    @property
    def reads_probes_once(self) -> bool:
        """Whether a search is a single broadcast join."""
        return len(self._levels) == 1 and self._levels[0].sites.is_small

    def matches(
        self, probes: DataFrame, areas: Sequence[RadiusNeighborhood] = ()
    ) -> DataFrame:
        """Join each probe to the payloads in its neighborhood. Merged payloads have no position.

        Pass ``areas`` to search several neighborhoods at once; their radii must not exceed the grid's.
        The boolean array ``WITHIN`` then indicates which of them contain each payload.
        """
        grid_area = self._area
        probe = cols(grid_area.probe_columns)
        site = cols(grid_area.site_columns)
        active_probes = grid_area.cells_in_reach(
            probes.withColumn(_TILE, _root_tile_id()), probe, self._cells
        )

        def filter_matches(pairs: DataFrame, conditions: Sequence[Column]) -> DataFrame:
            return pairs.filter(reduce(operator.or_, conditions)).withColumns(
                {WITHIN: F.array(*conditions)} if areas else {}
            )

        match_dfs = []
        for level in self._levels:
            is_neighbor = [area.contains(probe, site) for area in areas or [grid_area]]
            match_dfs.append(
                filter_matches(level.sites.join(active_probes, "inner"), is_neighbor)
            )
            if level.child_boxes is None:
                break
            intersects, contained = zip(*map(self._box_tests, areas or [grid_area]))
            on_boundary = reduce(
                operator.or_,
                [overlaps & ~inside for overlaps, inside in zip(intersects, contained)],
            )
            candidates = level.child_boxes.join(active_probes, "inner").withColumn(
                _TILE, F.col(_CHILD)
            )
            if level.child_payloads is None:
                candidates = candidates.filter(reduce(operator.or_, intersects))
            else:
                interior_tiles = filter_matches(
                    candidates.filter(~on_boundary), contained
                ).drop(_CHILD, "_sites", *chain(*self._corners))
                match_dfs.append(level.child_payloads.join(interior_tiles, "inner"))
                candidates = candidates.filter(on_boundary)
            active_probes = candidates.select(*cols(active_probes.columns))
        all_matches = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), match_dfs
        )
        return all_matches.drop(*self._keys)

    def representatives(self) -> DataFrame:
        """Return each site's position with its own payload and with the merged payload of each enclosing tile."""
        tile_payloads = [
            level.child_payloads.join(
                sites.select(*self._keys, *self._area.site_columns), "inner"
            ).drop(*self._keys)
            for level, sites in zip(self._levels, self._tiled_sites)
        ]
        return reduce(DataFrame.unionByName, tile_payloads, self.sites)

    def _divide(
        self, sites: LookupTable, merge: MergeFunction | None
    ) -> list[_GridLevel]:
        levels: list[_GridLevel] = []
        while len(levels) < _MAX_DEPTH:
            max_sites = self._area.crowded_tile if levels else self._area.crowded_cell
            dense_tiles = self._boxes(sites.table).filter(F.col("_sites") > max_sites)
            if dense_tiles.isEmpty():
                break
            parents = LookupTable.build(dense_tiles, self._keys)
            child_id = F.col(_TILE) * _CHILDREN + self._child_slot()
            child_sites = (
                parents.join(sites.table, "inner")
                .withColumn(_TILE, child_id)
                .select(*cols(sites.table.columns))
            )
            children = LookupTable.build(child_sites, self._keys)
            self._tiled_sites.append(children.table)
            boxes = self._boxes(children.table).withColumns(
                {_CHILD: F.col(_TILE), _TILE: F.floor(F.col(_TILE) / _CHILDREN)}
            )
            levels.append(
                _GridLevel(
                    LookupTable.build(
                        parents.join(sites.table, "left_anti"), self._keys
                    ),
                    LookupTable.build(boxes, self._keys),
                    (
                        LookupTable.build(merge(children.table, self._keys), self._keys)
                        if merge
                        else None
                    ),
                )
            )
            sites = children
        return [*levels, _GridLevel(sites)]

    def _boxes(self, sites: DataFrame) -> DataFrame:
        bounds = {}
        for (low, high), axis in zip(self._corners, self._site_axes):
            bounds.update({low: F.min(axis), high: F.max(axis)})
        return sites.groupBy(*self._keys).agg(
            F.count("*").alias("_sites"), *alias_columns(bounds)
        )

    def _child_slot(self) -> Column:
        """Return a site's child index, splitting its tile's bounding box along the two longest sides.

        If all sites in the tile share one position, they are distributed by hash instead.
        """
        sides = []
        for axis_index, ((low, high), axis) in enumerate(
            zip(self._corners, self._site_axes)
        ):
            length = F.col(high) - F.col(low)
            fraction = F.try_divide(axis - F.col(low), length)
            slot = F.least(
                F.floor(fraction * _SLOTS_PER_AXIS), F.lit(_SLOTS_PER_AXIS - 1)
            )
            sides.append(
                F.struct(
                    length.alias("length"),
                    F.lit(axis_index).alias("axis"),
                    slot.alias("slot"),
                )
            )
        longest, second_longest = (
            F.get(F.sort_array(F.array(*sides), asc=False), i) for i in range(2)
        )
        spatial_slot = longest["slot"] * _SLOTS_PER_AXIS + F.coalesce(
            second_longest["slot"], F.lit(0)
        )
        hash_slot = F.pmod(
            F.xxhash64(_TILE, *cols(self.sites.columns)), F.lit(_CHILDREN)
        )
        return F.when(longest["length"] > 0, spatial_slot).otherwise(hash_slot)

    def _box_tests(self, area: RadiusNeighborhood) -> tuple[Column, Column]:
        """Return two predicates: a tile's bounding box may intersect the probe's neighborhood, and is fully inside it."""
        metric = resolve_metric(area.metric)
        min_deltas, max_deltas = [], []
        for (low, high), axis in zip(
            self._corners, metric.axes(cols(area.probe_columns))
        ):
            min_deltas.append(
                F.greatest(F.col(low) - axis, axis - F.col(high), F.lit(0.0))
            )
            max_deltas.append(F.greatest(axis - F.col(low), F.col(high) - axis))
        min_dist = metric.norm(min_deltas) - metric.tolerance
        max_dist = metric.norm(max_deltas) + metric.tolerance
        if area.include_same_position:
            return min_dist < area.radius, max_dist < area.radius
        return (min_dist < area.radius) & (max_dist > 0), (max_dist < area.radius) & (
            min_dist > 0
        )


def _root_tile_id() -> Column:
    """Return the root tile ID, 1. Each level appends one digit, so an ID encodes the tile's path from its cell."""
    return F.lit(1).cast("long")
