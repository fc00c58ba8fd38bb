"""Price time series jobs. The whole market is one series, ordered by creation time and then listing ID."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaselens.functions.aggregates import Aggregate, Stat, Stats, trimmed_mean
from leaselens.functions.sequences import MAX_DRAWDOWN, LAST_TEXT, MEAN_ABS_CHANGE
from leaselens.functions.times import is_in_lookback_window
from leaselens.listings import read_table, with_created_at, with_label
from leaselens.operators import temporal
from leaselens.operators.columns import select_features
from leaselens.operators.ordered import add_row_numbers
from leaselens.plans.features import fit_recipe, build_price_history_recipe
from leaselens.sources.store import Store

SERIES_ORDER = ("created_at", "listing_id")
DAY = timedelta(days=1)
WEEK = timedelta(days=7)
SEQUENCE_STATS = {
    "price_count": Stat("price", len),
    "mean_price_step": Stat("price", MEAN_ABS_CHANGE),
    "largest_price_drop": Stat("price", MAX_DRAWDOWN),
    "last_manager_id": Stat("manager_id", LAST_TEXT),
}


def price_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price series with 1-based row numbers in chronological order."""
    numbered_df = add_row_numbers(
        _read_price_series(spark, data_dir), SERIES_ORDER, "series_position"
    )
    return numbered_df.select("series_position", "listing_id", "created_at", "price")


def price_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing values in the price series."""
    return temporal.forward_fill(
        _read_price_series(spark, data_dir), SERIES_ORDER, {"filled_price": "price"}
    )


def listings_in_prior_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 24 hours of history before the lowest-ID dated unlabeled listing, to spot-check trailing features."""
    dated_df = _read_prices(spark, data_dir, "test_listings").dropna(
        subset="created_at"
    )
    window_end = dated_df.agg(F.min_by("created_at", "listing_id")).scalar()
    return _read_price_series(spark, data_dir).filter(
        is_in_lookback_window(F.col("created_at"), window_end, DAY)
    )


def asof_price_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the latest historical price as of each unlabeled listing's creation time."""
    columns = {
        f"history_{name}": name for name in ("listing_id", "created_at", "price")
    }
    listings = _read_prices(spark, data_dir, "test_listings")
    price_history = _read_price_series(spark, data_dir).dropna(subset="price")
    return temporal.asof_join(
        listings, price_history, "created_at", columns, ["listing_id"]
    ).select("listing_id", *columns)


def trailing_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market price statistics over the 24 hours before each unlabeled listing."""
    return _compute_prior_day_stats(
        spark, data_dir, _build_price_stats(["count", "sum", "mean", "min", "max"])
    )


def trailing_day_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median market price over the 24 hours before each unlabeled listing."""
    return _compute_prior_day_stats(
        spark, data_dir, _build_price_stats(["count", "median"])
    )


def trailing_day_trimmed_mean(
    spark: SparkSession, data_dir: str, aggregate: Aggregate = trimmed_mean
) -> DataFrame:
    """Apply a custom aggregate to market prices over the 24 hours before each unlabeled listing."""
    return _compute_prior_day_stats(
        spark,
        data_dir,
        {**_build_price_stats(["count"]), "trimmed_price": Stat("price", aggregate)},
    )


def trailing_sequence_features(
    spark: SparkSession,
    data_dir: str,
    stats: Stats = SEQUENCE_STATS,
    hours: float = 24.0,
) -> DataFrame:
    """Apply order-dependent Python aggregates to the history in each unlabeled listing's lookback window.

    ``stats`` pairs numeric or string columns with fold functions, which receive values ordered by time, then listing ID.
    """
    history = with_created_at(read_table(spark, data_dir, "train_listings"))
    listings = _read_prices(spark, data_dir, "test_listings")
    lookback = timedelta(hours=hours)
    enriched_df = temporal.trailing_stats(
        listings, history, "created_at", lookback, stats, tie_break=["listing_id"]
    )
    return enriched_df.select("listing_id", *stats)


def rolling_row_stats(
    spark: SparkSession, data_dir: str, window_size: int = 7, min_values: int = 1
) -> DataFrame:
    """Compute price statistics over a row window ending at each listing; ``full_mean`` requires a full window of prices."""
    stats = {
        **_build_price_stats(["count"]),
        **_build_price_stats(
            ["sum", "mean", "min", "max", "median", "var", "std"], min_values
        ),
        "full_mean": Stat("price", "mean", min_values=window_size),
    }
    return temporal.rolling_by_rows(
        _read_price_series(spark, data_dir), SERIES_ORDER, window_size, stats
    ).select("listing_id", *stats)


def rolling_week_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price statistics over the seven days up to and including each listing's creation time."""
    stats = {
        **_build_price_stats(["count"]),
        **_build_price_stats(["sum", "mean", "min", "max", "var", "std"], min_values=1),
    }
    return temporal.rolling_by_time(
        _read_price_series(spark, data_dir), "created_at", WEEK, stats
    ).select("listing_id", *stats)


def rolling_week_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact seven-day rolling median price at each listing, a market baseline robust to outliers."""
    stats = _build_price_stats(["median"])
    return temporal.rolling_by_time(
        _read_price_series(spark, data_dir), "created_at", WEEK, stats
    ).select("listing_id", *stats)


def price_rollup_by_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the latest seven-row mean of historical prices and its difference from each unlabeled listing's price."""
    return _compute_price_rollup(spark, data_dir, output_dir, "rows")


def price_rollup_by_days(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the latest seven-day mean of historical prices and its difference from each unlabeled listing's price."""
    return _compute_price_rollup(spark, data_dir, output_dir, "days")


def rolling_with_test_rows(
    spark: SparkSession, data_dir: str, window_size: int = 7, fill_value: int = 0
) -> DataFrame:
    """Compute a rolling mean price over the union of historical and unlabeled listings, imputing missing prices."""
    history = _read_prices(spark, data_dir, "train_listings").fillna(
        fill_value, "price"
    )
    listings = _read_prices(spark, data_dir, "test_listings").fillna(
        fill_value, "price"
    )
    stats = {f"feature_price_rollup_{window_size}_days": Stat("price", "mean")}
    rolling_df = temporal.rolling_with_history(
        listings, history, "created_at", ["listing_id"], window_size, stats
    )
    return rolling_df.select("listing_id", *stats)


def _read_prices(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return with_created_at(read_table(spark, data_dir, table)).select(
        "listing_id", "created_at", "price"
    )


def _read_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_prices(spark, data_dir, "train_listings").filter(
        F.col("created_at").isNotNull()
    )


def _build_price_stats(aggregates: Sequence[str], min_values: int = 0) -> Stats:
    return {f"price_{name}": Stat("price", name, min_values) for name in aggregates}


def _compute_prior_day_stats(
    spark: SparkSession, data_dir: str, stats: Stats
) -> DataFrame:
    history, listings = (
        _read_prices(spark, data_dir, name)
        for name in ("train_listings", "test_listings")
    )
    return temporal.trailing_stats(listings, history, "created_at", DAY, stats).select(
        "listing_id", *stats
    )


def _compute_price_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None, unit: str
) -> DataFrame:
    history = with_label(read_table(spark, data_dir, "train_listings"))
    pipeline_model = fit_recipe(
        build_price_history_recipe(unit, prefix="feature_"), history
    )
    Store(spark, output_dir).write_files("rolled_prices", pipeline_model.save)
    return select_features(
        pipeline_model.transform(read_table(spark, data_dir, "test_listings")),
        ["listing_id"],
    )
