import math
import random

import pytest
from pyspark.sql import functions as F

from leaselens.functions.aggregates import Stat
from leaselens.operators.backfill import Backfill
from leaselens.operators.grid import RadiusNeighborhood, SpatialGrid
from leaselens.operators.neighbors import (
    approximate_box_stats,
    neighbor_stats,
    neighbor_stats_by_area,
    radius_join,
)
from tests.brute_force import ALL_AGGREGATES, compute_expected_aggregates, build_stats
from tests.support import assert_same_rows

SCHEMA = "id int, x double, y double, z double, v double"
LOW_SKEW_THRESHOLDS = {"crowded_cell": 30, "crowded_tile": 12}


def great_circle(a, b):
    sin_half_dlat, sin_half_dlon = (
        math.sin(math.radians(p - q) / 2) for p, q in zip(a, b)
    )
    cos_lat_product = math.cos(math.radians(a[0])) * math.cos(math.radians(b[0]))
    return (
        2
        * 6_371_000
        * math.asin(math.sqrt(sin_half_dlat**2 + cos_lat_product * sin_half_dlon**2))
    )


DISTANCES = {
    "chebyshev": lambda a, b: max(abs(p - q) for p, q in zip(a, b)),
    "cityblock": lambda a, b: sum(abs(p - q) for p, q in zip(a, b)),
    "euclidean": math.dist,
    "minkowski2.5": lambda a, b: sum(abs(p - q) ** 2.5 for p, q in zip(a, b)) ** 0.4,
    "great_circle": great_circle,
}


def make_skewed_points(seed, count=240):
    """Generate skewed points: a third colocated, a third tightly clustered, and a few with invalid coordinates."""
    rng = random.Random(seed)

    def make_point(index):
        if index % 40 == 0:
            return rng.choice([None, math.nan, math.inf, 1e30]), 0.0, 0.0
        spread = [0, 0.4, 3][index % 3]
        return tuple(0.5 + rng.uniform(-spread, spread) for _ in range(3))

    return [
        (n, *make_point(n), rng.choice([None, math.nan, *map(float, range(-5, 45))]))
        for n in range(count)
    ]


def find_neighbors(row, history, area):
    def get_position(candidate):
        point = candidate[1 : 1 + len(area.coordinates)]
        return (
            point
            if all(value is not None and math.isfinite(value) for value in point)
            else None
        )

    candidates = filter(get_position, history) if get_position(row) else []
    distances = [
        (DISTANCES[area.metric](get_position(row), get_position(other)), other)
        for other in candidates
    ]
    return [
        (dist, other)
        for dist, other in distances
        if dist < area.radius and (dist > 0 or area.include_same_position)
    ]


def assert_matches_brute_force(session, rows, history, area, names):
    result = neighbor_stats(
        session.createDataFrame(rows, SCHEMA),
        session.createDataFrame(history, SCHEMA),
        area,
        build_stats("v", names),
    )
    values_by_id = {
        row[0]: [other[-1] for _, other in find_neighbors(row, history, area)]
        for row in rows
    }
    expected = [
        (row_id, *compute_expected_aggregates(values, names))
        for row_id, values in values_by_id.items()
    ]
    assert_same_rows(result.select("id", *names).collect(), expected)


@pytest.mark.parametrize(
    ("metric", "include_same_position", "expected"),
    [
        ("chebyshev", False, [40, 40, 70 / 3, 30, 15, None]),
        ("chebyshev", True, [27.5, 27.5, 25, 35, 80 / 3, 60]),
        ("euclidean", False, [30, 30, 70 / 3, 30, None, None]),
    ],
)
def test_distance_bounds_are_exclusive(spark, metric, include_same_position, expected):
    points = [
        (0.0, 0.0),
        (0.0, 0.0),
        (0.5, 0.5),
        (1.0, 0.0),
        (-0.75, -0.75),
        (9.0, 9.0),
    ]
    rows = [(n, x, y, 10.0 * n) for n, (x, y) in enumerate(points, 1)]
    df = spark.createDataFrame(rows, "id int, x double, `y.1` double, v double")
    area = RadiusNeighborhood(["x", "y.1"], 1.0, metric, include_same_position)
    result = neighbor_stats(df, df, area, {"mean": Stat("v", "mean")})
    assert result.columns == [*df.columns, "mean"]
    assert_same_rows(result.select("id", "mean").collect(), enumerate(expected, 1))


@pytest.mark.parametrize(
    "area",
    [
        RadiusNeighborhood(["x"], 0.7, "cityblock", **LOW_SKEW_THRESHOLDS),
        RadiusNeighborhood(
            ["x", "y"],
            0.7,
            "chebyshev",
            include_same_position=True,
            **LOW_SKEW_THRESHOLDS,
        ),
        RadiusNeighborhood(["x", "y"], 0.7, "minkowski2.5", **LOW_SKEW_THRESHOLDS),
        RadiusNeighborhood(["x", "y", "z"], 0.7, "euclidean", **LOW_SKEW_THRESHOLDS),
    ],
    ids=lambda area: area.metric,
)
def test_subdivided_cells_match_brute_force(spark, area):
    assert_matches_brute_force(
        spark,
        make_skewed_points(1),
        make_skewed_points(2),
        area,
        ("count", "sum", "min", "var"),
    )


def test_all_aggregates_with_subdivided_cells_and_no_broadcast(as_if_large):
    area = RadiusNeighborhood(["x", "y"], 0.7, **LOW_SKEW_THRESHOLDS)
    assert_matches_brute_force(
        as_if_large, make_skewed_points(3), make_skewed_points(4), area, ALL_AGGREGATES
    )


def test_great_circle_finds_neighbors_across_pole_and_antimeridian(spark):
    rng = random.Random(5)
    polar = [(90 - rng.uniform(0, 0.001), rng.uniform(-180, 180)) for _ in range(200)]
    antimeridian = [
        (rng.uniform(0, 0.001), rng.choice([-1, 1]) * (180 - rng.uniform(0, 0.001)))
        for _ in range(80)
    ]
    rows = [(n, *point, 0.0, float(n)) for n, point in enumerate(polar + antimeridian)]
    area = RadiusNeighborhood(["x", "y"], 100, "great_circle", **LOW_SKEW_THRESHOLDS)
    assert_matches_brute_force(spark, rows, rows, area, ("count", "sum"))


def test_radius_join_returns_each_pair_once_with_skewed_positions(spark):
    rows = make_skewed_points(6, 60)
    history = make_skewed_points(7, 900)
    area = RadiusNeighborhood(["x", "y"], 0.3, crowded_cell=30, crowded_tile=30)
    pairs = radius_join(
        spark.createDataFrame(rows, SCHEMA),
        spark.createDataFrame(history, SCHEMA),
        area,
        {"a": "id"},
        {"b": "id"},
    )
    expected = [
        (row[0], other[0], dist)
        for row in rows
        for dist, other in find_neighbors(row, history, area)
    ]
    assert_same_rows(pairs.collect(), expected)


def test_dense_region_avoids_pairwise_search(spark):
    side = 150
    area = RadiusNeighborhood(["x", "y"], 1.0)
    points = spark.range(side**2).selectExpr(
        f"id % {side} / {side} AS x", f"id div {side} / {side} AS y"
    )
    sites = area.located(points, area.site_columns).select(
        *area.site_columns, F.lit(1).alias("rows")
    )
    grid = SpatialGrid(
        sites,
        area,
        lambda tiles, keys: tiles.groupBy(*keys).agg(F.sum("rows").alias("rows")),
    )
    matches, pairs = (
        grid.matches(area.located(points, area.probe_columns))
        .agg(F.count("*"), F.sum("rows"))
        .first()
    )
    assert pairs == side**2 * (side**2 - 1)
    assert matches < pairs / 100


def test_box_estimate_is_bounded_by_exact_counts_at_smaller_and_larger_radii(spark):
    rows = make_skewed_points(8, 600)
    df = spark.createDataFrame(rows, SCHEMA)
    result = approximate_box_stats(df, df, ["x", "y"], 0.5, {"n": Stat("id", "count")})
    estimates = dict(result.select("id", "n").collect())
    bounding_areas = [
        RadiusNeighborhood(["x", "y"], radius, include_same_position=True)
        for radius in (0.45, 0.55)
    ]
    for row in rows:
        lower_bound, upper_bound = (
            len(find_neighbors(row, rows, area)) for area in bounding_areas
        )
        assert lower_bound <= estimates[row[0]] <= upper_bound


def test_empty_history_preserves_all_rows(spark):
    area = RadiusNeighborhood(["x", "y"], 1.0)
    assert_matches_brute_force(
        spark, make_skewed_points(9, 5), [], area, ("count", "sum", "mean", "median")
    )


@pytest.mark.parametrize(
    "arguments", [([], 1.0), (["x"], 0.0), (["x"], math.inf), (["x"], 1.0, "cosine")]
)
def test_invalid_neighborhood_arguments_are_rejected(arguments):
    with pytest.raises(ValueError):
        RadiusNeighborhood(*arguments)


def test_stats_by_area_supports_multiple_metrics_and_radii_in_skewed_cells(as_if_large):
    rows = make_skewed_points(11)
    history = make_skewed_points(12)
    names = ("count", "mean", "max")
    area_specs = [
        (1.0, "cityblock", False),
        (0.3, "chebyshev", True),
        (1.0, "euclidean", False),
    ]
    areas = [
        RadiusNeighborhood(["x", "y"], *spec, **LOW_SKEW_THRESHOLDS)
        for spec in area_specs
    ]
    dfs = (as_if_large.createDataFrame(data, SCHEMA) for data in (rows, history))
    result = neighbor_stats_by_area(*dfs, areas, build_stats("v", names), "area")
    expected = [
        (
            row[0],
            area_index,
            *compute_expected_aggregates(
                [other[-1] for _, other in find_neighbors(row, history, area)], names
            ),
        )
        for row in rows
        for area_index, area in enumerate(areas)
    ]
    assert_same_rows(result.select("id", "area", *names).collect(), expected)


def test_backfill_uses_only_earlier_neighbors_in_skewed_cells(spark):
    rows = make_skewed_points(13)
    area = RadiusNeighborhood(["x", "y"], 1.0, **LOW_SKEW_THRESHOLDS)
    names = ("count", "mean", "min")
    df = spark.createDataFrame(rows, SCHEMA).withColumn("t", F.col("id") % 7)
    result = Backfill(df, "t").neighborhoods(df, area, build_stats("v", names))
    prior_values = [
        [
            other[-1]
            for _, other in find_neighbors(row, rows, area)
            if other[0] % 7 < row[0] % 7
        ]
        for row in rows
    ]
    expected = [
        (row_id, *compute_expected_aggregates(values, names))
        for row_id, values in enumerate(prior_values)
    ]
    assert_same_rows(result.select("id", *names).collect(), expected)
