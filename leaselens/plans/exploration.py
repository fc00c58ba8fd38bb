"""Exploratory analysis of the listings: class balance, distributions, outliers and per-class profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaselens.functions.aggregates import Stat
from leaselens.listings import (
    FREQUENT_BUILDINGS,
    CLASSES,
    NEIGHBORHOOD_WITH_SELF,
    POSITION_COLUMNS,
    label_rejection_reason,
    filter_labeled,
    read_table,
    with_label,
)
from leaselens.operators import profile
from leaselens.operators.groups import SUPPORT
from leaselens.operators.neighbors import neighbor_stats
from leaselens.plans.exports import read_exports, store_exports, unpack_archive
from leaselens.sources.store import Store

NUMERIC_COLUMNS = ("bathrooms", "bedrooms", "latitude", "longitude", "price")


def preview_listings(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the listings with the lowest IDs, so the preview does not depend on file layout."""
    return (
        read_table(spark, data_dir, "train_listings").orderBy("listing_id").limit(count)
    )


def class_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and proportion of listings in each interest class."""
    distribution_df = profile.compute_class_distribution(
        filter_labeled(read_table(spark, data_dir, "train_listings")),
        "label",
        len(CLASSES),
    )
    return distribution_df.withColumnRenamed("row_count", "listing_count")


def describe_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each numeric column."""
    return profile.describe(
        read_table(spark, data_dir, "train_listings"), NUMERIC_COLUMNS
    )


def approx_numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each numeric column's quartiles with quantile sketches, avoiding an expensive sort."""
    return profile.estimate_quartiles(
        read_table(spark, data_dir, "train_listings"), NUMERIC_COLUMNS
    )


def approx_building_medians(
    spark: SparkSession, data_dir: str, rank_error: float = 0.002
) -> DataFrame:
    """Estimate each frequent building's median price with a sketch whose size is independent of group size."""
    listings = read_table(spark, data_dir, "train_listings")
    median = F.percentile_approx(
        F.col("price").cast("double"), 0.5, round(1 / rank_error)
    )
    buildings = listings.groupBy(FREQUENT_BUILDINGS.key).agg(
        FREQUENT_BUILDINGS.support(listings), median.alias("median_price")
    )
    return buildings.filter(FREQUENT_BUILDINGS.holds()).withColumnRenamed(
        SUPPORT, "price_count"
    )


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings in each of ten equal-width price bins from 0 to 10,000."""
    bins = profile.histogram(
        read_table(spark, data_dir, "train_listings"), "price", range(0, 10_001, 1000)
    )
    edges = {edge: F.col(edge).cast("long") for edge in ("lower_edge", "upper_edge")}
    return bins.withColumns(edges).withColumnRenamed("row_count", "listing_count")


def most_expensive_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all listings with the maximum price, which often reveal data quality issues."""
    return profile.filter_max_rows(
        read_table(spark, data_dir, "train_listings"), "price"
    )


def most_expensive_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most expensive listing's coordinates as floats for a map marker, breaking ties by lowest ID."""
    priced_df = read_table(spark, data_dir, "train_listings").filter(
        F.col("price").isNotNull()
    )
    top_df = priced_df.orderBy(F.desc("price"), "listing_id").limit(1)
    return top_df.select(
        "listing_id", *[F.col(name).cast("float") for name in POSITION_COLUMNS]
    )


def explore_exports(
    spark: SparkSession, exports_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the labeled listings from ``exports_dir`` with their mean neighborhood interest, and profile each class."""
    store = Store(spark, output_dir)
    files = read_exports(spark, exports_dir).filter(F.col("kind") == "train")
    stats = {"average_neighbor_interest": Stat("label", "mean")}
    with store.transaction():
        listings = with_label(
            store_exports(store, "labeled_listings", files, label_rejection_reason())
        )
        enriched_df = store.replace(
            "listings",
            neighbor_stats(listings, listings, NEIGHBORHOOD_WITH_SELF, stats),
        )
    mean_columns = {f"mean_{name}": name for name in NUMERIC_COLUMNS} | {
        "mean_neighbor_interest": "average_neighbor_interest"
    }
    return profile.profile_classes(enriched_df, "label", len(CLASSES), mean_columns)


def exploration_class_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare size, location, price and neighborhood interest across classes in the archived exports."""
    store = Store(spark, output_dir)
    return explore_exports(spark, unpack_archive(spark, data_dir, store), store.folder)
