"""Check that approximate jobs stay within their error bounds relative to exact results."""

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from leaselens.expected import get_expected_sql
from leaselens.operators.tags import estimate_most_frequent
from leaselens.plans import amenities, exploration, neighborhoods
from tests.support import data_dir, run_sql


@pytest.fixture(params=["sf0.1", "odd"])
def folder(request, odd_dir):
    return odd_dir if request.param == "odd" else data_dir(request.param)


def assert_near_rank(estimate, values, quantile, rank_error):
    values = sorted(values)
    assert bisect_left(values, estimate) <= (quantile + rank_error) * len(values) + 1
    assert bisect_right(values, estimate) >= (quantile - rank_error) * len(values) - 1


def test_approx_top_tags_are_within_count_error(spark, folder):
    exact_counts = dict(run_sql(folder, get_expected_sql(amenities.tag_frequency))[1])
    total = sum(exact_counts.values())
    estimates = dict(amenities.approx_top_tags(spark, folder).collect())
    assert len(estimates) == min(30, len(exact_counts))
    assert all(
        abs(estimate - exact_counts[tag]) <= 0.001 * total
        for tag, estimate in estimates.items()
    )
    max_omitted_count = max(
        (count for tag, count in exact_counts.items() if tag not in estimates),
        default=0,
    )
    assert (
        max_omitted_count <= min(exact_counts[tag] for tag in estimates) + 0.002 * total
    )


@pytest.mark.parametrize(("distinct", "expected"), [(0, 0), (3, 3), (5000, 10)])
def test_top_k_estimate_is_complete_for_uniform_frequencies(spark, distinct, expected):
    df = spark.range(distinct).select(
        F.array(F.col("id").cast("string")).alias("features")
    )
    assert estimate_most_frequent(df, "features", 10, tracked=20).count() == expected


def test_approx_quartiles_are_within_rank_error(spark, folder):
    estimates = exploration.approx_numeric_quartiles(spark, folder).collect()
    assert len(estimates) == 5
    for name, count, *quartiles in estimates:
        rows = run_sql(
            folder, f"SELECT {name} FROM train_listings WHERE {name} NOTNULL"
        )[1]
        values = [value for (value,) in rows if math.isfinite(value)]
        assert count == len(values)
        for estimate, quantile in zip(quartiles, (0.25, 0.5, 0.75)):
            assert_near_rank(estimate, values, quantile, 0.001)


def test_approx_building_medians_are_within_rank_error(spark, folder):
    sql = """
        SELECT building_id, list(price) FROM train_listings
        WHERE price NOTNULL AND building_id NOTNULL GROUP BY 1 HAVING count(*) >= 10
    """
    prices = dict(run_sql(folder, sql)[1])
    estimates = exploration.approx_building_medians(spark, folder).collect()
    assert {row.building_id: row.price_count for row in estimates} == {
        building_id: len(prices[building_id]) for building_id in prices
    }
    for row in estimates:
        assert_near_rank(row.median_price, prices[row.building_id], 0.5, 0.01)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"], indirect=True)
def test_approx_wide_area_interest_is_within_exact_bounds(spark, folder):
    sql = """
        WITH labeled AS (
            SELECT *, list_position(['low', 'medium', 'high'], interest_level) - 1 AS label
            FROM train_listings WHERE label IS NOT NULL
        )
        SELECT t.listing_id, [count(h.label), coalesce(sum(h.label), 0)]
        FROM labeled t LEFT JOIN labeled h
            ON abs(t.latitude - h.latitude) < {0} AND abs(t.longitude - h.longitude) < {0}
        GROUP BY 1
    """
    lower_bounds, upper_bounds = (
        dict(run_sql(folder, sql.format(radius))[1]) for radius in (0.045, 0.055)
    )
    rows = neighborhoods.approx_wide_area_interest(spark, folder).collect()
    assert len(rows) == len(lower_bounds)
    for key, count, total, mean in rows:
        assert (
            lower_bounds[key][0] <= count <= upper_bounds[key][0]
            and lower_bounds[key][1] <= total <= upper_bounds[key][1]
        )
        assert mean == (pytest.approx(total / count) if count else None)
