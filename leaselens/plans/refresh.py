"""Incremental refresh of stored price features, equivalent to a full refit on the corrected history.

The state consists of price counts and sums per manager, building and listing neighborhood.
A correction retracts the listing's old price and adds the new one, so only the affected keys and
grid cells are read and written. Manager and building means are stored once and joined to the
listings at read time, because a single correction can change the mean for most listings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaselens.functions.aggregates import Stat
from leaselens.listings import (
    FREQUENT_BUILDINGS,
    FREQUENT_MANAGERS,
    NEIGHBORHOOD,
    POSITION_COLUMNS,
    read_table,
    table_fingerprint,
)
from leaselens.operators.groups import FrequencyThreshold
from leaselens.operators.neighbors import neighbor_stats
from leaselens.operators.tables import update_by_key
from leaselens.plans.preparation import get_latest_corrections
from leaselens.sources.buckets import (
    BUCKET,
    build_neighbor_bucket_filter,
    key_bucket,
    spatial_bucket,
    build_bucket_filter,
)
from leaselens.sources.pooled_totals import PooledTotals
from leaselens.sources.store import Store
from leaselens.storage import checkpoint

_GROUP_AND_POSITION_COLUMNS = (
    FREQUENT_MANAGERS.key,
    FREQUENT_BUILDINGS.key,
    *POSITION_COLUMNS,
)
_HISTORY_COLUMNS = (*_GROUP_AND_POSITION_COLUMNS, "price")
_GROUP_FEATURES = {
    "manager_price": FREQUENT_MANAGERS,
    "building_price": FREQUENT_BUILDINGS,
}


def fit_price_features(store: Store, history: DataFrame, listings: DataFrame) -> None:
    """Store the aggregate state for ``history`` and the resulting ``price_features`` for ``listings``."""
    initial_columns = {
        "nearby_count": F.lit(0),
        "nearby_sum": F.lit(0),
        BUCKET: spatial_bucket(NEIGHBORHOOD),
    }
    initial_df = listings.select(
        "listing_id", *_GROUP_AND_POSITION_COLUMNS
    ).withColumns(initial_columns)
    bucketed_history = history.select("listing_id", *_HISTORY_COLUMNS).withColumn(
        BUCKET, key_bucket("listing_id")
    )
    with store.transaction():
        deltas = _build_deltas(store.replace("price_history", bucketed_history), sign=1)
        _write_price_updates(store, deltas, _apply_neighbor_deltas(initial_df, deltas))


def refresh_price_features(store: Store, patches: DataFrame) -> None:
    """Update the stored state and features from all patches to date. Patches already applied are no-ops."""
    tracked_values = F.struct(*_HISTORY_COLUMNS)
    corrections = checkpoint(get_latest_corrections(patches).drop("features"))
    history = store.read(
        "price_history", build_bucket_filter(corrections, key_bucket("listing_id"))
    )
    patched_df = update_by_key(
        history.withColumn("before", tracked_values),
        corrections,
        "listing_id",
        only_matched=True,
    )
    changed_df = checkpoint(patched_df.filter(tracked_values != F.col("before")))
    if changed_df.isEmpty():
        return
    deltas = _build_deltas(changed_df.select("before.*"), sign=-1).union(
        _build_deltas(changed_df, sign=1)
    )
    candidates_df = _apply_neighbor_deltas(
        store.read(
            "price_features", build_neighbor_bucket_filter(deltas, NEIGHBORHOOD)
        ),
        deltas,
    )
    with store.transaction():
        store.upsert("price_history", changed_df.drop("before"), ["listing_id"])
        _write_price_updates(store, deltas, candidates_df.filter("is_affected"))


def read_price_features(store: Store) -> DataFrame:
    """Read each listing's stored price features and join the manager and building means."""
    features = stored_df = store.read("price_features")
    for name, group in _GROUP_FEATURES.items():
        features = (
            _totals(store, group)
            .mean_encoding({name: "price"})
            .encode(features, census=stored_df)
        )
    return features.select("listing_id", "neighbor_price", *_GROUP_FEATURES)


def refresh_features_after_patches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the unlabeled listings' price features from the corrections, running an initial fit if none are stored."""
    tables = ("train_listings", "test_listings")
    store = Store(spark, output_dir).based_on(
        *[table_fingerprint(spark, data_dir, name) for name in tables]
    )
    if "price_features" not in store:
        fit_price_features(
            store, *[read_table(spark, data_dir, name) for name in tables]
        )
    refresh_price_features(store, read_table(spark, data_dir, "listing_patches"))
    return read_price_features(store)


def _totals(store: Store, group: FrequencyThreshold) -> PooledTotals:
    return PooledTotals(
        store, f"{group.key}_totals", f"{group.key}_pool", group, ["price"]
    )


def _build_deltas(history: DataFrame, sign: int) -> DataFrame:
    """Build signed count and sum deltas for listings with a price. Decimals keep retractions exact."""
    signed_price = (F.col("price").cast("decimal(19,0)") * sign).cast("decimal(38,0)")
    priced_df = history.filter(F.col("price").isNotNull())
    return priced_df.select(
        *_GROUP_AND_POSITION_COLUMNS,
        F.lit(sign).cast("long").alias("price_count"),
        signed_price.alias("price_sum"),
    )


def _apply_neighbor_deltas(features: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add nearby deltas to each listing's neighborhood totals and flag changed rows with ``is_affected``."""
    delta_stats = {
        "added_count": Stat("price_count", "sum"),
        "added_sum": Stat("price_sum", "sum"),
    }
    new_count = F.col("nearby_count") + F.col("added_count")
    new_sum = F.col("nearby_sum") + F.col("added_sum")
    updated_columns = {
        "nearby_count": new_count,
        "nearby_sum": new_sum,
        "neighbor_price": F.try_divide(new_sum.cast("double"), new_count),
        "is_affected": (F.col("added_count") != 0) | (F.col("added_sum") != 0),
    }
    return (
        neighbor_stats(features, deltas, NEIGHBORHOOD, delta_stats)
        .withColumns(updated_columns)
        .drop(*delta_stats)
    )


def _write_price_updates(store: Store, deltas: DataFrame, features: DataFrame) -> None:
    store.upsert("price_features", features.drop("is_affected"), ["listing_id"])
    for group in _GROUP_FEATURES.values():
        _totals(store, group).add(deltas)
