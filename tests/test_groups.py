import math
import random

import pytest
from pyspark.sql import functions as F

from leaselens.functions.aggregates import MIN, SUM, Stat
from leaselens.functions.folds import from_series_function
from leaselens.operators.groups import (
    FrequencyThreshold,
    GroupEncoding,
    filter_rare_rows,
    aggregate_groups,
)
from leaselens.operators.lookup import LookupTable
from leaselens.operators.ordered import (
    FrameExtent,
    RunningTotal,
    add_row_numbers,
    running_totals,
)
from tests.brute_force import compute_expected_aggregates, build_stats
from tests.support import assert_same_rows, get_executed_plan

HISTORY = [
    ("a", 10.0, 0.0),
    ("a", 20.0, 2.0),
    ("b", 100.0, 1.0),
    ("c", 40.0, 0.0),
    ("c", math.nan, 2.0),
    (None, 70.0, 2.0),
]
SCHEMA = "key string, price double, y double"
MIN_TWO_PRICES = FrequencyThreshold("key", counted="price", min_count=2)


def make_skewed_rows(count=400):
    rng = random.Random(1)
    values = [None, *range(-9, 90)]
    return [
        (n, rng.choice(["hot", "hot", None, f"k{n % 40}"]), rng.choice(values))
        for n in range(count)
    ]


def collect_encodings(spark, history, stats, fallback_stats=None):
    encoding = GroupEncoding.fit(
        spark.createDataFrame(history, SCHEMA), MIN_TWO_PRICES, stats, fallback_stats
    )
    keys_df = spark.createDataFrame(
        [("a",), ("c",), ("unseen",), (None,)], "key string"
    )
    return {row.key: row[1:] for row in encoding.encode(keys_df).collect()}


def test_all_aggregates_handle_group_spanning_multiple_partitions(as_if_large):
    rows = make_skewed_rows()
    result_df = aggregate_groups(
        as_if_large.createDataFrame(rows, "id int, key string, v bigint"),
        ["key"],
        build_stats("v"),
    )
    keys = {key for _, key, _ in rows}
    assert_same_rows(
        result_df.collect(),
        [
            (key, *compute_expected_aggregates(v for _, k, v in rows if k == key))
            for key in keys
        ],
    )


def test_integer_variance_is_numerically_stable_with_large_offset(spark):
    df = spark.createDataFrame([(10**17 + step,) for step in (0, 1, 2)], "v bigint")
    assert aggregate_groups(df, [], {"var": Stat("v", "var")}).first().var == 1.0


def test_rare_unseen_and_null_keys_fall_back_to_mean_of_rare_rows(spark):
    result = collect_encodings(
        spark, HISTORY, {"price": Stat("price", "mean"), "y": Stat("y", "mean")}
    )
    assert result == {
        "a": (15, 1),
        "c": (70, 1.25),
        "unseen": (70, 1.25),
        None: (70, 1.25),
    }


def test_fallback_can_be_another_aggregate_or_null(spark):
    stats = {"price": Stat("price", "max"), "y": Stat("y", "max")}
    result = collect_encodings(spark, HISTORY, stats, {"y": Stat("y", "median")})
    assert (result["a"], result["c"]) == ((20, 2), (None, 1.5))


def test_frequent_key_with_only_null_values_uses_fallback(spark):
    assert collect_encodings(
        spark,
        [("a", 1.0, None), ("a", 2.0, None), ("b", 3.0, 2.0)],
        {"y": Stat("y", "mean")},
    )["a"] == (2,)


def test_fallback_is_null_without_rare_rows(spark):
    assert collect_encodings(spark, HISTORY[:2], {"y": Stat("y", "mean")})[
        "unseen"
    ] == (None,)


def test_null_keys_are_rare_regardless_of_frequency(as_if_large):
    df = as_if_large.createDataFrame(HISTORY + [(None, 1.0, 1.0)] * 20, SCHEMA)
    assert_same_rows(
        filter_rare_rows(df, MIN_TWO_PRICES).groupBy("key").count().collect(),
        [("b", 1), ("c", 2), (None, 21)],
    )


def test_pandas_aggregate_handles_small_and_large_groups(spark):
    df = spark.createDataFrame(HISTORY, SCHEMA)

    def compute_range(series):
        return series.max() - series.min()

    result_df = aggregate_groups(
        df, ["key"], {"spread": Stat("price", from_series_function(compute_range))}
    )
    assert_same_rows(
        result_df.collect(), [("a", 10.0), ("b", 0.0), ("c", 0.0), (None, 0.0)]
    )
    large_group_result_df = aggregate_groups(
        spark.range(1_200_000),
        [],
        {"spread": Stat("id", from_series_function(compute_range, "bigint"))},
    )
    assert large_group_result_df.collect() == [(1_199_999,)]


def test_running_totals_reset_per_key_and_carry_across_partitions(as_if_large):
    rows = make_skewed_rows()
    totals = {
        extent.name: RunningTotal(
            F.col("v"), MIN if extent is FrameExtent.AFTER else SUM, extent
        )
        for extent in FrameExtent
    }
    result_df = running_totals(
        as_if_large.createDataFrame(rows, "id int, key string, v bigint"),
        ["id"],
        totals,
        ["key"],
    )

    def compute_expected_totals(row_id, key):
        def aggregate_frame(agg_func, in_frame):
            values = [
                v for n, k, v in rows if k == key and v is not None and in_frame(n)
            ]
            return agg_func(values) if values else None

        return (
            aggregate_frame(sum, row_id.__gt__),
            aggregate_frame(sum, row_id.__ge__),
            aggregate_frame(min, row_id.__lt__),
            aggregate_frame(sum, lambda _: True),
        )

    assert_same_rows(
        result_df.collect(),
        [(n, key, v, *compute_expected_totals(n, key)) for n, key, v in rows],
    )


def test_row_numbers_are_consecutive_with_skewed_sort_key(as_if_large):
    rows = [(min(n % 9, 1), n) for n in range(500)]
    result_df = add_row_numbers(
        as_if_large.createDataFrame(rows, "a int, b int"), ["a", "b"], "place"
    )
    assert_same_rows(
        result_df.collect(),
        [(*row, row_number) for row_number, row in enumerate(sorted(rows), 1)],
    )


def test_lookup_is_broadcast_only_when_within_size_threshold(spark, as_if_large):
    for session, strategy in (
        (spark, "BroadcastHashJoin [key"),
        (as_if_large, "ShuffledHashJoin [key"),
    ):
        lookup = LookupTable.build(
            session.range(5).select(
                F.col("id").alias("key"), F.lit("x").alias("found")
            ),
            ["key"],
        )
        assert strategy in get_executed_plan(lookup.join(session.range(9).toDF("key")))


@pytest.mark.parametrize("hot_key", [3, None])
def test_shuffle_join_distributes_hot_key_across_tasks(as_if_large, hot_key):
    join_key = F.when(F.col("id") % 4 > 0, hot_key).otherwise(F.col("id")).cast("int")
    skewed_df = as_if_large.range(0, 8000, 1, 8).select(join_key.alias("key"))
    lookup = LookupTable.build(
        as_if_large.range(8000).select(
            F.col("id").alias("key"), F.col("id").alias("found")
        ),
        ["key"],
    )
    joined_pdf = (
        lookup.join(skewed_df).withColumn("task", F.spark_partition_id()).toPandas()
    )
    assert len(joined_pdf) == 8000
    assert (joined_pdf.key.fillna(-1) == joined_pdf.found.fillna(-1)).all()
    assert joined_pdf.task.value_counts().max() < 4000


def test_shuffle_join_distributes_hot_key_from_single_input_partition(as_if_large):
    skewed_df = as_if_large.range(0, 8000, 1, 1).withColumn("key", F.lit(3))
    joined_df = LookupTable.build(as_if_large.range(9).toDF("key"), ["key"]).join(
        skewed_df
    )
    assert (
        joined_df.select(F.spark_partition_id().alias("task"))
        .toPandas()
        .task.value_counts()
        .max()
        < 4000
    )
