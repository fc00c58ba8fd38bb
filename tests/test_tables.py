"""Tests for dataset splits, keyed updates, tag matching and data profiling."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from leaselens.listings import AMENITY_PATTERNS
from leaselens.operators import profile, tags
from leaselens.operators.splits import exact_split, assign_stratified_folds
from leaselens.operators.tables import update_by_key
from leaselens.plans import preparation
from leaselens.session import create_small_df
from tests.support import assert_same_rows, data_dir


@pytest.mark.parametrize(
    ("rows", "fraction", "wanted"),
    [(0, 0.2, 0), (1, 0.2, 1), (15, 0.2, 3), (30_001, 0.4, 12_001)],
)
def test_exact_split_selects_expected_row_count(spark, rows, fraction, wanted):
    assert (
        exact_split(spark.range(rows), "id", fraction, 1, "chosen")
        .filter("chosen")
        .count()
        == wanted
    )


def test_split_depends_on_seed_but_not_on_partitioning(spark):
    def sample_ids(df, seed):
        return {
            row.id
            for row in exact_split(df, "id", 0.3, seed, "chosen")
            .filter("chosen")
            .collect()
        }

    ids = spark.range(-100, 100)
    assert (
        sample_ids(ids.repartition(7).withColumn("other", F.lit(1)), 1)
        == sample_ids(ids, 1)
        != sample_ids(ids, 2)
    )


def test_holdout_is_uniform_across_listing_ids(spark):
    flags = [
        flag
        for _, flag in sorted(
            preparation.holdout_split(spark, data_dir("sf0.01")).collect()
        )
    ]
    bin_size = len(flags) // 10
    assert sum(flags) == math.ceil(len(flags) / 5)
    assert all(
        0.12 <= sum(flags[i : i + bin_size]) / bin_size <= 0.28
        for i in range(0, 10 * bin_size, bin_size)
    )


def test_folds_are_balanced_overall_and_within_each_label(as_if_large):
    df = as_if_large.range(101).withColumn("label", F.least(F.col("id") % 7, F.lit(2)))
    rows = assign_stratified_folds(df, "id", "label", 3, 1, "fold").collect()
    for group_rows in [
        rows,
        *[[row for row in rows if row.label == label] for label in range(3)],
    ]:
        fold_sizes = Counter(row.fold for row in group_rows)
        assert (
            len(fold_sizes) == 3
            and max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
        )


def test_update_by_key_ignores_missing_values_and_unmatched_keys(spark):
    target_df = create_small_df(
        spark, [(key, 1.0) for key in range(4)], "key int, y double"
    )
    updates_df = create_small_df(
        spark, [(0, 2.0), (1, None), (2, math.nan), (9, 2.0)], "key int, y double"
    )
    assert_same_rows(
        update_by_key(target_df, updates_df, "key").collect(),
        [(0, 2.0), (1, 1.0), (2, 1.0), (3, 1.0)],
    )


def test_pet_friendly_regex_is_applied_as_written(spark):
    matching = [
        ["Cats Allowed"],
        ["Pets on approval"],
        ["no dogs allowed"],
        [None, "Petite kitchen"],
    ]
    non_matching = [["cats"], ["No pets"], ["roof\npets"], [], [None], None]
    df = create_small_df(spark, zip(matching + non_matching), "features array<string>")
    flags = [
        row.petfriendly
        for row in tags.flag_patterns(df, "features", AMENITY_PATTERNS).collect()
    ]
    assert flags == [True] * len(matching) + [False] * len(non_matching)


def test_all_rules_are_applied_across_multiple_batches(spark):
    rules = create_small_df(
        spark,
        [(f"^t{n}$", f"f{n % 250}") for n in range(260)],
        "pattern string, flag string",
    )
    df = create_small_df(
        spark,
        [(1, ["T3", "t253", "t249"]), (2, None)],
        "id int, features array<string>",
    )
    flagged_df = tags.match_rules(df, "features", rules, "flags").drop("features")
    assert_same_rows(flagged_df.collect(), [(1, ["f249", "f3"]), (2, [])])
    matches_df = tags.search_vocabulary(
        tags.tag_counts(df, "features"), rules.select("pattern")
    )
    assert_same_rows(
        matches_df.collect(), [(f"^t{n}$", f"t{n}", 1) for n in (3, 249, 253)]
    )


def test_describe_interpolates_quartiles_and_includes_all_null_columns(spark):
    df = create_small_df(
        spark,
        [(value, None) for value in (1.0, 2.0, 3.0, 10.0, math.nan, -math.inf)],
        "a double, b int",
    )
    expected = [
        ("a", 4, 4.0, math.sqrt(50 / 3), 1.0, 1.75, 2.5, 4.75, 10.0),
        ("b", 0, *[None] * 7),
    ]
    assert_same_rows(profile.describe(df, ["a", "b"]).collect(), expected)


def test_only_last_histogram_bin_includes_upper_edge(spark):
    df = create_small_df(
        spark, zip([-1, 0, 999, 1000, 10_000, 10_001, None]), "price int"
    )
    counts = [
        row.row_count
        for row in profile.histogram(df, "price", range(0, 10_001, 1000)).collect()
    ]
    assert counts == [2, 1, 0, 0, 0, 0, 0, 0, 0, 1]


def test_class_distribution_includes_empty_classes(spark):
    distribution = profile.compute_class_distribution(
        create_small_df(spark, [], "label int"), "label", 2
    )
    assert_same_rows(distribution.collect(), [(0, 0, None), (1, 0, None)])
