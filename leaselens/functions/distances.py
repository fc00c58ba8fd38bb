"""Distance metrics for neighbor searches."""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from leaselens.functions.cells import is_finite

Point = Sequence[Column]

EARTH_RADIUS_METERS = 6_371_000.0


@dataclass(frozen=True)
class Metric:
    """A distance metric defined by a norm of the absolute coordinate differences.

    The norm must be at least as large as each difference and non-decreasing in each. These two
    properties let a search prune distant grid cells and include nearby ones without per-point checks.
    """

    name: str
    norm: Callable[[Point], Column]

    # Maximum rounding error between ``distance`` and the norm of the differences in ``axes``.
    tolerance = 0.0

    def accepts(self, point: Point) -> Column:
        """Check whether the point has valid coordinates."""
        return reduce(operator.and_, [is_finite(value) for value in point])

    def axes(self, point: Point) -> list[Column]:
        """Return the point's coordinates in the Cartesian space that the search grid partitions."""
        return list(point)

    def distance(self, first: Point, second: Point) -> Column:
        """Return the distance between two valid points."""
        return self.norm([F.abs(a - b) for a, b in zip(first, second)])

    def apart(self, first: Point, second: Point) -> Column:
        """Check whether two valid points are distinct."""
        return self.distance(first, second) > 0


class GreatCircle(Metric):
    """Great-circle (haversine) distance in meters between (latitude, longitude) points in degrees.

    The grid partitions 3D Cartesian space, so the poles and the antimeridian need no special handling.
    """

    tolerance = 1e-3

    def __init__(self) -> None:
        super().__init__(
            "great_circle",
            lambda gaps: _half_chord_to_meters(
                _euclidean(gaps) / (2 * EARTH_RADIUS_METERS)
            ),
        )

    def accepts(self, point: Point) -> Column:
        latitude, longitude = point
        return latitude.between(-90, 90) & longitude.between(-180, 180)

    def axes(self, point: Point) -> list[Column]:
        latitude, longitude = (F.radians(value) for value in point)
        xy_radius = F.cos(latitude) * EARTH_RADIUS_METERS
        return [
            xy_radius * F.cos(longitude),
            xy_radius * F.sin(longitude),
            F.sin(latitude) * EARTH_RADIUS_METERS,
        ]

    def distance(self, first: Point, second: Point) -> Column:
        sin_half_dlat, sin_half_dlon = (
            F.sin(F.radians(a - b) / 2) for a, b in zip(first, second)
        )
        cos_lat_product = F.cos(F.radians(first[0])) * F.cos(F.radians(second[0]))
        return _half_chord_to_meters(
            F.sqrt(
                sin_half_dlat * sin_half_dlat
                + cos_lat_product * sin_half_dlon * sin_half_dlon
            )
        )

    def apart(self, first: Point, second: Point) -> Column:
        return (first[0] != second[0]) | (first[1] != second[1])


def _half_chord_to_meters(half_chord: Column) -> Column:
    return 2 * EARTH_RADIUS_METERS * F.asin(F.least(half_chord, F.lit(1.0)))


def _chebyshev(gaps: Point) -> Column:
    return reduce(F.greatest, gaps)


def _cityblock(gaps: Point) -> Column:
    return reduce(operator.add, gaps)


def _euclidean(gaps: Point) -> Column:
    return F.sqrt(_cityblock([gap * gap for gap in gaps]))


def _minkowski(power: float) -> Callable[[Point], Column]:
    def norm(gaps: Point) -> Column:
        if power == 3:
            return F.cbrt(_cityblock([gap * gap * gap for gap in gaps]))
        return F.pow(_cityblock([F.pow(gap, power) for gap in gaps]), 1 / power)

    return norm


_NORMS = {"chebyshev": _chebyshev, "cityblock": _cityblock, "euclidean": _euclidean}


def resolve_metric(metric: str | Metric) -> Metric:
    """Look up a metric by name: ``chebyshev``, ``cityblock``, ``euclidean``, ``minkowski<p>`` or ``great_circle``."""
    if isinstance(metric, Metric):
        return metric
    if metric in _NORMS:
        return Metric(metric, _NORMS[metric])
    if metric == "great_circle":
        return GreatCircle()
    if match := re.fullmatch(r"minkowski([1-9]\d*(?:\.\d+)?)", metric):
        return Metric(metric, _minkowski(float(match[1])))
    raise ValueError(f"Unknown metric {metric!r}")
