"""Additional feature jobs: user-defined recipes and a point-in-time backfill."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from leaselens.functions.aggregates import Stat
from leaselens.functions.cells import col
from leaselens.listings import (
    FREQUENT_BUILDINGS,
    FREQUENT_MANAGERS,
    NEIGHBORHOOD,
    POSITION_COLUMNS,
    read_table,
)
from leaselens.ml import (
    Formula,
    GroupStats,
    IntervalStats,
    MapCells,
    NeighborStats,
    apply_chain,
    fit_chain,
)
from leaselens.operators.backfill import Backfill
from leaselens.operators.columns import select_features
from leaselens.plans.features import Stages, load_dated_listings
from leaselens.sources.store import Store
from leaselens.storage import checkpoint

_STREET_COLUMN = "helper_street_address_street"
_STREET_STAT_COLUMNS = {
    name: f"feature_price_groupby_{_STREET_COLUMN}_{name}_min_10"
    for name in ("mean", "median", "std")
}
# Output aliases for the street recipe's columns.
STREET_COLUMNS = {
    "street": _STREET_COLUMN,
    **{f"street_{name}": column for name, column in _STREET_STAT_COLUMNS.items()},
    "neighbor_std": "feature_price_std_nbr_chebyshev",
    "day_std": "feature_price_std_prior_24h",
    "street_score": "feature_street_score",
}


def street(address: str) -> str:
    """Strip the leading house number from an address."""
    return address.lstrip("0123456789 ")


def build_street_recipe() -> Stages:
    """Build stages for a per-street price z-score and price dispersion features, using plain Python functions."""
    aggregates = (np.mean, np.median, np.std)
    zscore_columns = [
        "price",
        _STREET_STAT_COLUMNS["mean"],
        _STREET_STAT_COLUMNS["std"],
    ]
    return [
        MapCells(
            columns=["street_address"],
            function=street,
            return_type="string",
            prefix="helper_",
        ),
        *[
            GroupStats(key=_STREET_COLUMN, columns=["price"], aggregate=aggregate)
            for aggregate in aggregates
        ],
        NeighborStats(
            columns=["price"],
            coordinates=POSITION_COLUMNS,
            radius=NEIGHBORHOOD.radius,
            aggregate=np.std,
        ),
        IntervalStats(columns=["price"], time="created", hours=24, aggregate=np.std),
        Formula(name="street_score", template="({0}-{1})/{2}", columns=zscore_columns),
    ]


def custom_feature_recipe(
    spark: SparkSession,
    data_dir: str,
    stages: Stages | None = None,
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Fit a custom pipeline on all training listings and apply it to the unlabeled listings.

    A stage may be fitted on an upstream stage's output. ``columns`` maps output aliases to pipeline
    columns; if omitted, all features are returned. Defaults to the street recipe and its columns.
    """
    if stages is None:
        stages, columns = build_street_recipe(), columns or STREET_COLUMNS
    pipeline_model = fit_chain(stages, read_table(spark, data_dir, "train_listings"))
    transformed_df = apply_chain(
        pipeline_model, read_table(spark, data_dir, "test_listings")
    )
    if columns is None:
        return select_features(transformed_df, ["listing_id"])
    return transformed_df.select(
        "listing_id", *[col(source).alias(name) for name, source in columns.items()]
    )


def point_in_time_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill a training table, computing each listing's features from strictly earlier listings only.

    The features are point-in-time correct, which prevents target leakage from later listings.
    """
    store = Store(spark, output_dir)
    measures = {"interest": "label", "price": "price"}
    groups = {"manager": FREQUENT_MANAGERS, "building": FREQUENT_BUILDINGS}
    with store.transaction():
        join_columns = (
            "created_at",
            FREQUENT_MANAGERS.key,
            FREQUENT_BUILDINGS.key,
            *POSITION_COLUMNS,
        )
        listings = checkpoint(
            load_dated_listings(spark, data_dir, store).select(
                "listing_id", "label", "price", *join_columns
            )
        )
        backfill = Backfill(listings, "created_at")
        enriched_df = backfill.overall(
            listings, {"history_count": Stat("label", "count")}
        )
        neighborhood_stats = {
            f"neighbor_{name}": Stat(source, "mean")
            for name, source in measures.items()
        }
        enriched_df = backfill.neighborhoods(
            enriched_df, NEIGHBORHOOD, neighborhood_stats
        )
        for group, threshold in groups.items():
            mean_columns = {
                f"{group}_{name}": source for name, source in measures.items()
            }
            enriched_df = backfill.group_means(enriched_df, threshold, mean_columns)
        return store.replace(
            "point_in_time_features", enriched_df.drop("price", *join_columns)
        )
