"""Amenity tag reports: frequencies, pattern matches and interest lift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from leaselens.listings import AMENITY_PATTERNS, filter_labeled, read_table
from leaselens.operators import tags
from leaselens.operators.profile import compute_flag_lift
from leaselens.operators.tables import ensure_min_parallelism
from leaselens.session import create_small_df


def tag_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each distinct amenity tag."""
    return tags.tag_counts(read_table(spark, data_dir, "train_listings"), "features")


def top_tags(spark: SparkSession, data_dir: str, count: int = 30) -> DataFrame:
    """Return the most frequent amenity tags with their ranks."""
    return tags.get_most_frequent(tag_frequency(spark, data_dir), count)


def approx_top_tags(spark: SparkSession, data_dir: str, count: int = 30) -> DataFrame:
    """Estimate the most frequent amenity tags with a sketch, for vocabularies too large to count exactly."""
    return tags.estimate_most_frequent(
        read_table(spark, data_dir, "train_listings"), "features", count
    )


def tag_vocabulary_search(
    spark: SparkSession, data_dir: str, candidates: Sequence[str] = ("doorman",)
) -> DataFrame:
    """Return the tags that match each stored rule and each candidate pattern, with their counts."""
    stored_patterns_df = read_table(spark, data_dir, "tag_rules").select("tag_regex")
    patterns_df = stored_patterns_df.union(
        create_small_df(
            spark, [(pattern,) for pattern in candidates], "tag_regex string"
        )
    )
    return tags.search_vocabulary(tag_frequency(spark, data_dir), patterns_df)


def tag_rule_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's flags from the matching rules in ``tag_rules``."""
    listings_df = ensure_min_parallelism(
        read_table(spark, data_dir, "train_listings").select("listing_id", "features")
    )
    return tags.match_rules(
        listings_df, "features", read_table(spark, data_dir, "tag_rules"), "flags"
    ).drop("features")


def amenity_interest_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean interest with and without each of the model's amenity flags, and their ratio (lift)."""
    listings_df = ensure_min_parallelism(
        filter_labeled(read_table(spark, data_dir, "train_listings"))
    )
    return compute_flag_lift(
        tags.flag_patterns(listings_df, "features", AMENITY_PATTERNS),
        list(AMENITY_PATTERNS),
        "label",
    )
