"""Spatial features: price and interest statistics aggregated over nearby listings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaselens.functions.aggregates import Stat, Stats
from leaselens.listings import (
    NEIGHBORHOOD,
    POSITION_COLUMNS,
    filter_labeled,
    read_table,
    with_label,
)
from leaselens.operators.grid import RadiusNeighborhood
from leaselens.operators.neighbors import (
    approximate_box_stats,
    neighbor_stats,
    neighbor_stats_by_area,
    radius_join,
)

_COUNT = Stat("listing_id", "count")
_MEAN_LABEL = Stat("label", "mean")
_MEAN_PRICE = Stat("price", "mean")


def radius_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of unlabeled and historical listings within the neighborhood radius, with their distance."""
    return radius_join(
        read_table(spark, data_dir, "test_listings"),
        read_table(spark, data_dir, "train_listings"),
        NEIGHBORHOOD,
        columns={"test_listing_id": "listing_id"},
        history_columns={"train_listing_id": "listing_id"},
    )


def neighbor_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each unlabeled listing's mean neighborhood interest and price, and its difference from that price."""
    mean_price_column = "feature_price_mean_nbr_chebyshev"
    stats = {
        "neighbor_count": _COUNT,
        "feature_interest_level_mean_nbr_chebyshev": _MEAN_LABEL,
        mean_price_column: _MEAN_PRICE,
    }
    enriched_df = _compute_test_neighbor_stats(spark, data_dir, NEIGHBORHOOD, stats)
    return enriched_df.select(
        "listing_id",
        *stats,
        (F.col("price") - F.col(mean_price_column)).alias("feature_price_diff"),
    )


def neighbor_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the price distribution in each unlabeled listing's neighborhood, including the exact median."""
    stats = {
        f"price_{name}": Stat("price", name)
        for name in ("count", "sum", "min", "max", "median")
    }
    stats["price_std"] = Stat("price", "std_pop")
    return _compute_test_neighbor_stats(spark, data_dir, NEIGHBORHOOD, stats).select(
        "listing_id", *stats
    )


def neighbor_means_by_metric(
    spark: SparkSession,
    data_dir: str,
    metrics: Sequence[str] = ("cityblock", "euclidean", "minkowski3"),
    radius: float = NEIGHBORHOOD.radius,
) -> DataFrame:
    """Compare each unlabeled listing's mean neighborhood price across distance metrics."""
    stats = {"neighbor_count": _COUNT, "mean_price": _MEAN_PRICE}
    history, listings = (
        read_table(spark, data_dir, name)
        for name in ("train_listings", "test_listings")
    )
    neighborhoods = [
        RadiusNeighborhood(POSITION_COLUMNS, radius, metric) for metric in metrics
    ]
    enriched_df = neighbor_stats_by_area(
        listings, history, neighborhoods, stats, "area"
    )
    return enriched_df.select(
        "listing_id", F.get(F.lit(list(metrics)), "area").alias("metric"), *stats
    )


def neighbor_means_great_circle(
    spark: SparkSession, data_dir: str, radius_meters: float = 100.0
) -> DataFrame:
    """Compute mean interest and price within a great-circle radius in meters, which is consistent across latitudes."""
    stats = {
        "neighbor_count": _COUNT,
        "mean_label": _MEAN_LABEL,
        "mean_price": _MEAN_PRICE,
    }
    neighborhood = RadiusNeighborhood(POSITION_COLUMNS, radius_meters, "great_circle")
    return _compute_test_neighbor_stats(spark, data_dir, neighborhood, stats).select(
        "listing_id", *stats
    )


def comparable_unit_price(
    spark: SparkSession,
    data_dir: str,
    coordinates: Sequence[str] = (*POSITION_COLUMNS, "bedrooms", "bathrooms"),
) -> DataFrame:
    """Compare each unlabeled listing's price with nearby units of the same size."""
    stats = {"comparable_count": _COUNT, "mean_price": _MEAN_PRICE}
    enriched_df = _compute_test_neighbor_stats(
        spark, data_dir, replace(NEIGHBORHOOD, coordinates=coordinates), stats
    )
    return enriched_df.select(
        "listing_id", *stats, (F.col("price") - F.col("mean_price")).alias("price_diff")
    )


def approx_wide_area_interest(
    spark: SparkSession, data_dir: str, radius: float = 0.05
) -> DataFrame:
    """Estimate mean interest over a wide area around each labeled listing, with at most 10% error in the radius."""
    listings = filter_labeled(read_table(spark, data_dir, "train_listings"))
    stats = {
        "neighbor_count": Stat("label", "count"),
        "label_sum": Stat("label", "sum"),
        "mean_label": _MEAN_LABEL,
    }
    return approximate_box_stats(
        listings, listings, POSITION_COLUMNS, radius, stats
    ).select("listing_id", *stats)


def _compute_test_neighbor_stats(
    spark: SparkSession, data_dir: str, neighborhood: RadiusNeighborhood, stats: Stats
) -> DataFrame:
    history = with_label(read_table(spark, data_dir, "train_listings"))
    return neighbor_stats(
        read_table(spark, data_dir, "test_listings"), history, neighborhood, stats
    )
