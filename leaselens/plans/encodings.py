"""Historical aggregates and feature encodings for managers and buildings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaselens.functions.aggregates import Aggregate, Stat, trimmed_mean
from leaselens.listings import (
    FREQUENT_BUILDINGS,
    FREQUENT_MANAGERS,
    NEIGHBORHOOD,
    filter_labeled,
    read_table,
    with_label,
)
from leaselens.ml.chains import apply_chain
from leaselens.ml.history_stages import GroupStats
from leaselens.operators.columns import select_features
from leaselens.operators.folds import (
    group_stats_out_of_fold,
    neighbor_stats_out_of_fold,
)
from leaselens.operators.groups import (
    FrequencyThreshold,
    GroupEncoding,
    filter_rare_rows,
    aggregate_groups,
)
from leaselens.operators.neighbors import neighbor_stats
from leaselens.plans.features import Stages, fit_recipe, build_group_recipe
from leaselens.session import run_concurrently
from leaselens.sources.store import Store
from leaselens.storage import checkpoint


def manager_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price and interest statistics per manager, including the exact median price."""
    listings_df = with_label(read_table(spark, data_dir, "train_listings")).filter(
        F.col("manager_id").isNotNull()
    )
    aggregations = {
        "price": ("count", "sum", "mean", "min", "max", "median", "std"),
        "label": ("count", "mean"),
    }
    stats = {
        f"{column}_{name}": Stat(column, name)
        for column, names in aggregations.items()
        for name in names
    }
    return aggregate_groups(listings_df, ["manager_id"], stats)


def rare_manager_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings whose manager is below the frequency threshold for per-manager statistics."""
    listings_df = read_table(spark, data_dir, "train_listings")
    return filter_rare_rows(
        listings_df.select("listing_id", "manager_id", "price", "interest_level"),
        FREQUENT_MANAGERS,
    )


def fit_group_encoders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the manager and building lookup tables. The row with a null ``key_value`` is the fallback."""
    train_df = with_label(read_table(spark, data_dir, "train_listings"))
    stats = {
        "row_count": Stat("listing_id", "count"),
        "price_count": Stat("price", "count"),
        "mean_price": Stat("price", "mean"),
        "mean_label": Stat("label", "mean"),
    }

    def build_lookup_table(threshold: FrequencyThreshold) -> DataFrame:
        encoding_df = GroupEncoding.fit(train_df, threshold, stats).as_table()
        return encoding_df.select(
            F.lit(threshold.key).alias("key_column"),
            F.col(threshold.key).alias("key_value"),
            *stats,
        )

    lookup_dfs = run_concurrently(
        spark, build_lookup_table, [FREQUENT_MANAGERS, FREQUENT_BUILDINGS]
    )
    return Store(spark, output_dir).replace(
        "group_encoders", reduce(DataFrame.union, lookup_dfs)
    )


def group_mean_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each unlabeled listing's manager and building by their mean price and interest."""
    return _encode_test_listings(spark, data_dir, build_group_recipe())


def group_median_encoding(
    spark: SparkSession,
    data_dir: str,
    min_count: int = 10,
    statistic: str | Aggregate = "median",
    on_rare_managers: str | Aggregate = "same",
    on_rare_buildings: str | Aggregate = "",
) -> DataFrame:
    """Encode by median price, which is robust to outliers. Rare managers are pooled; rare buildings get null.

    The ``on_rare_*`` options accept ``same``, another aggregate of the pooled prices, or an empty string for null.
    """
    stages = [
        GroupStats(
            key=key,
            columns=["price"],
            aggregate=statistic,
            on_rare=on_rare,
            min_count=min_count,
        )
        for key, on_rare in (
            ("manager_id", on_rare_managers),
            ("building_id", on_rare_buildings),
        )
    ]
    return _encode_test_listings(spark, data_dir, stages)


def custom_aggregate_features(
    spark: SparkSession, data_dir: str, aggregate: Aggregate = trimmed_mean
) -> DataFrame:
    """Apply a custom aggregate to prices per neighborhood and per manager, pooling rare managers."""
    train_df, test_df = (
        read_table(spark, data_dir, name)
        for name in ("train_listings", "test_listings")
    )
    stat = Stat("price", aggregate)
    manager_encoding = GroupEncoding.fit(
        train_df, FREQUENT_MANAGERS, {"manager_trimmed_price": stat}
    )
    encoded_df = manager_encoding.encode(
        neighbor_stats(
            test_df, train_df, NEIGHBORHOOD, {"neighbor_trimmed_price": stat}
        ),
        test_df,
    )
    return encoded_df.select(
        "listing_id", "neighbor_trimmed_price", "manager_trimmed_price"
    )


def out_of_fold_encoding(
    spark: SparkSession, data_dir: str, num_folds: int = 3
) -> DataFrame:
    """Compute out-of-fold target encodings, so a listing's own label never leaks into its features."""
    fold = F.pmod("listing_id", F.lit(num_folds)).cast("int")
    listings_df = filter_labeled(
        read_table(spark, data_dir, "train_listings")
    ).withColumn("fold", fold)
    join_cols = (
        FREQUENT_MANAGERS.key,
        FREQUENT_BUILDINGS.key,
        *NEIGHBORHOOD.coordinates,
    )
    listings_df = checkpoint(
        listings_df.select("listing_id", "fold", "label", "price", *join_cols)
    )
    mean_interest = Stat("label", "mean")
    encoded_df = neighbor_stats_out_of_fold(
        listings_df,
        listings_df,
        "fold",
        num_folds,
        NEIGHBORHOOD,
        {"neighbor_interest": mean_interest},
    )
    for name, threshold in {
        "manager_interest": FREQUENT_MANAGERS,
        "building_interest": FREQUENT_BUILDINGS,
    }.items():
        encoded_df = group_stats_out_of_fold(
            encoded_df,
            listings_df,
            "fold",
            num_folds,
            threshold,
            {name: mean_interest},
            listings_df,
        )
    return encoded_df.select(
        "listing_id",
        "fold",
        "neighbor_interest",
        "manager_interest",
        "building_interest",
    )


def _encode_test_listings(
    spark: SparkSession, data_dir: str, stages: Stages
) -> DataFrame:
    fitted_state = fit_recipe(
        stages, with_label(read_table(spark, data_dir, "train_listings"))
    )
    test_df = read_table(spark, data_dir, "test_listings")
    return select_features(
        apply_chain(fitted_state, test_df, census=test_df), ["listing_id"]
    )
