"""Streaming jobs that maintain counts and means. Late-arriving listings update previously written results."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaselens.functions.aggregates import Stat
from leaselens.functions.cells import alias_columns
from leaselens.listings import (
    FREQUENT_MANAGERS,
    NEIGHBORHOOD,
    POSITION_COLUMNS,
    read_table,
    stream_table,
    table_fingerprint,
    with_created_at,
    with_label,
)
from leaselens.operators.lookup import LookupTable
from leaselens.operators.neighbors import neighbor_stats
from leaselens.operators.tags import tag_counts
from leaselens.operators.temporal import trailing_stats
from leaselens.sources.buckets import (
    BUCKET,
    build_neighbor_bucket_filter,
    spatial_bucket,
)
from leaselens.sources.pooled_totals import PooledTotals
from leaselens.storage import checkpoint
from leaselens.streaming.runner import (
    process_available_batches,
    read_deduplicated_feed,
    open_stream_outputs,
)


def stream_tag_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a running count for each tag in the feed. Each batch upserts only the changed tags."""
    outputs = open_stream_outputs(spark, data_dir, output_dir)
    counts = tag_counts(read_deduplicated_feed(spark, data_dir, "features"), "features")
    process_available_batches(
        "tags",
        counts,
        outputs,
        lambda batch: outputs.upsert("tag_counts", batch, ["tag"]),
    )
    return outputs.read("tag_counts")


def stream_group_encoder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the manager mean encoding as labeled listings arrive.

    The pooled fallback is stored once, in a separate table. Each batch applies the affected managers'
    deltas to it, so when a manager becomes frequent, all their earlier listings are removed from the pool.
    """
    outputs = open_stream_outputs(spark, data_dir, output_dir)
    pooled_totals = PooledTotals(
        outputs, "managers", "fallback", FREQUENT_MANAGERS, measures=("price", "label")
    )
    totals = (
        with_label(stream_table(spark, data_dir, "train_listings"))
        .groupBy(FREQUENT_MANAGERS.key)
        .agg(
            *[F.count(name).alias(f"{name}_count") for name in pooled_totals.measures],
            *[
                F.sum(F.col(name).cast("decimal(19,0)")).alias(f"{name}_sum")
                for name in pooled_totals.measures
            ],
        )
    )
    process_available_batches("managers", totals, outputs, pooled_totals.put)

    output_measures = {f"encoded_{name}": name for name in pooled_totals.measures}
    managers = outputs.read("managers").filter(F.col(FREQUENT_MANAGERS.key).isNotNull())
    return pooled_totals.mean_encoding(output_measures).encode(
        managers.select(FREQUENT_MANAGERS.key, "price_count", "is_frequent")
    )


def stream_neighbor_means(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each unlabeled listing's mean neighborhood price as nearby listings arrive.

    Listings are bucketed by grid cell. Each batch reads the cells within range of its new listings and
    upserts only the listings that gain a neighbor.
    """
    outputs = open_stream_outputs(
        spark, data_dir, output_dir, table_fingerprint(spark, data_dir, "test_listings")
    )
    stats = {
        "neighbor_count": Stat("listing_id", "count"),
        "price_count": Stat("price", "count"),
        "price_sum": Stat("price", "sum"),
    }
    initial_totals = {
        name: F.lit(0).cast("double" if name == "price_sum" else "long")
        for name in stats
    }
    test_listings = read_table(spark, data_dir, "test_listings").select(
        "listing_id", *POSITION_COLUMNS, *alias_columns(initial_totals)
    )
    outputs.read_or_build(
        "neighborhoods",
        lambda: test_listings.withColumn(BUCKET, spatial_bucket(NEIGHBORHOOD)),
    )

    def update_neighborhoods(batch: DataFrame) -> None:
        delta_stats = {f"added_{name}": stat for name, stat in stats.items()}
        new_listings = checkpoint(batch).withColumn(
            "price", F.col("price").cast("double")
        )
        candidates = outputs.read(
            "neighborhoods", build_neighbor_bucket_filter(new_listings, NEIGHBORHOOD)
        )
        affected = neighbor_stats(
            candidates, new_listings, NEIGHBORHOOD, delta_stats
        ).filter(F.col("added_neighbor_count") > 0)
        updated = affected.withColumns(
            {name: F.col(name) + F.col(f"added_{name}") for name in stats}
        )
        outputs.upsert(
            "neighborhoods", checkpoint(updated.drop(*delta_stats)), ["listing_id"]
        )

    process_available_batches(
        "neighborhoods",
        read_deduplicated_feed(spark, data_dir, *POSITION_COLUMNS, "price"),
        outputs,
        update_neighborhoods,
    )
    mean_price = F.try_divide("price_sum", "price_count").alias("mean_price")
    return outputs.read("neighborhoods").select(
        "listing_id", "neighbor_count", mean_price
    )


def stream_weekly_price(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, days: int = 7
) -> DataFrame:
    """Maintain the mean price over a ``days``-day window ending at each midnight. Quarantine invalid timestamps."""
    outputs = open_stream_outputs(spark, data_dir, output_dir, days)

    def update_weekly_prices(batch: DataFrame) -> None:
        updates = checkpoint(batch)
        rejected = updates.filter(F.col("period_end").isNull())
        outputs.append(
            "quarantined_times",
            rejected.select("undated.*", F.lit("unreadable_time").alias("reason")),
        )
        outputs.upsert(
            "weekly_prices",
            updates.dropna(subset="period_end").drop("undated"),
            ["period_end"],
        )

    # The window end is inclusive, so a listing created at midnight counts toward the previous day.
    day = F.to_date(F.col("created_at") - F.lit(timedelta(microseconds=1)))
    period_ends = F.array_compact(
        F.array(
            *[
                F.date_add(day, offset).cast("timestamp_ntz")
                for offset in range(1, days + 1)
            ]
        )
    )
    # Give each listing without a valid timestamp its own group so it can be quarantined after the aggregation.
    undated = F.when(day.isNull(), F.struct("listing_id", "created", "price")).alias(
        "undated"
    )
    listings = with_created_at(
        read_deduplicated_feed(spark, data_dir, "created", "price")
    )
    by_period = listings.withColumn("period_end", F.explode_outer(period_ends)).groupBy(
        "period_end", undated
    )
    prices = by_period.agg(
        F.count("*").alias("listing_count"),
        F.count("price").alias("price_count"),
        F.avg("price").alias("mean_price"),
    )
    process_available_batches("weekly_prices", prices, outputs, update_weekly_prices)
    return outputs.read("weekly_prices")


def stream_trailing_day_mean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the feed's trailing 24-hour mean price for each incoming listing.

    A new listing can only affect listings from the same day and the next, so only those days are
    recomputed from the stored feed.
    """
    outputs = open_stream_outputs(spark, data_dir, output_dir)
    stats = {"price_count": Stat("price", "count"), "mean_price": Stat("price", "mean")}

    def update_trailing_means(batch: DataFrame) -> None:
        new_listings = (
            with_created_at(checkpoint(batch))
            .drop("created")
            .withColumn("day", F.to_date("created_at"))
        )
        outputs.append("feed_prices", new_listings.sortWithinPartitions("day"))
        history = _select_adjacent_days(outputs.read("feed_prices"), new_listings)
        affected = (
            history.filter("is_revised")
            .drop("is_revised")
            .union(new_listings.filter(F.col("day").isNull()))
        )
        means = trailing_stats(
            affected, history, "created_at", timedelta(days=1), stats
        )
        outputs.upsert(
            "trailing_means", means.select("listing_id", *stats), ["listing_id"]
        )

    process_available_batches(
        "trailing_means",
        read_deduplicated_feed(spark, data_dir, "created", "price"),
        outputs,
        update_trailing_means,
    )
    return outputs.read("trailing_means")


def _select_adjacent_days(stored: DataFrame, new_listings: DataFrame) -> DataFrame:
    """Return stored rows within a day of a new listing's date, flagging the same and next day as ``is_revised``."""
    offsets = (
        new_listings.select("day")
        .dropna()
        .distinct()
        .withColumn("offset", F.explode(F.lit([-1, 0, 1])))
    )
    days = offsets.groupBy(F.date_add("day", "offset").alias("day")).agg(
        (F.max("offset") >= 0).alias("is_revised")
    )
    lookup = LookupTable.build(days, ["day"])
    # A literal lower bound is pushed down to the Parquet scan, which then skips files from older batches.
    first_day = F.date_from_unix_date(
        F.lit(lookup.table.agg(F.min(F.unix_date("day"))).first()[0])
    )
    return checkpoint(lookup.join(stored.filter(F.col("day") >= first_day), "inner"))
