import math
import random
from datetime import datetime, timedelta

import pytest

from leaselens.functions.aggregates import Stat
from leaselens.operators import temporal
from tests.brute_force import ALL_AGGREGATES, compute_expected_aggregates, build_stats
from tests.support import assert_same_rows

SCHEMA = "id int, t timestamp_ntz, v double"
HOUR = timedelta(hours=1)
MICROSECOND = timedelta(microseconds=1)


def series(seed, count=300):
    """Generate rows at or near hour boundaries around the epoch, a third tied on time, with a long run of nulls."""
    rng = random.Random(seed)

    def make_row(row_id):
        hours = 2 if row_id % 3 == 0 else rng.randrange(-30, 30)
        timestamp = (
            datetime(1970, 1, 1)
            + hours * HOUR
            + rng.choice([-1, 0, 0, 1]) * MICROSECOND * (row_id % 3)
        )
        value = (
            None
            if 8 <= hours <= 20
            else rng.choice([None, math.nan, *map(float, range(-20, 80))])
        )
        return row_id, None if row_id % 50 == 1 else timestamp, value

    return [make_row(row_id) for row_id in range(count)]


def sort_by_time(rows):
    return sorted((row for row in rows if row[1]), key=lambda row: (row[1], row[0]))


@pytest.mark.parametrize(
    ("include_end", "names"),
    [(False, ALL_AGGREGATES), (True, ("count", "max", "median"))],
)
def test_trailing_stats_match_brute_force(as_if_large, include_end, names):
    rows, history = series(1, 120), series(2)
    dfs = (as_if_large.createDataFrame(data, SCHEMA) for data in (rows, history))
    result = temporal.trailing_stats(
        *dfs, "t", 5 * HOUR, build_stats("v", names), include_end=include_end
    )

    def get_frame(end):
        return [
            v
            for _, t, v in sort_by_time(history)
            if end and (end - 5 * HOUR < t < end or (include_end and t == end))
        ]

    assert_same_rows(
        result.select("id", *names).collect(),
        [(n, *compute_expected_aggregates(get_frame(t), names)) for n, t, _ in rows],
    )


@pytest.mark.parametrize(
    ("count", "length", "names"),
    [
        (60, 1, ("count", "mean")),
        (9000, 12, ALL_AGGREGATES),
        (700, 300, ("count", "min", "median")),
    ],
)
def test_row_frames_match_slices_of_sorted_series(as_if_large, count, length, names):
    rows = sort_by_time(series(3, count))
    df = as_if_large.createDataFrame(rows[::-1], SCHEMA)
    result = temporal.rolling_by_rows(df, ["t", "id"], length, build_stats("v", names))
    frames = [
        [v for *_, v in rows[max(0, i + 1 - length) : i + 1]] for i in range(len(rows))
    ]
    assert result.columns == ["id", "t", "v", *names]
    expected = [
        (row[0], *compute_expected_aggregates(frame, names))
        for row, frame in zip(rows, frames)
    ]
    assert_same_rows(result.drop("t", "v").collect(), expected)


@pytest.mark.parametrize("strict", [False, True])
def test_asof_join_matches_latest_row_regardless_of_age(as_if_large, strict):
    rows = series(4)
    history = [row for row in series(5) if row[2] is not None]
    dfs = (as_if_large.createDataFrame(data, SCHEMA) for data in (rows, history))
    result = temporal.asof_join(*dfs, "t", {"match": "id"}, ["id"], strict=strict)

    def find_latest_id(as_of):
        candidate_ids = [
            n
            for n, t, _ in sort_by_time(history)
            if as_of and (t < as_of if strict else t <= as_of)
        ]
        return candidate_ids[-1] if candidate_ids else None

    assert_same_rows(
        result.select("id", "match").collect(),
        [(n, find_latest_id(t)) for n, t, _ in rows],
    )


def test_forward_fill_propagates_across_all_null_partitions(as_if_large):
    values = [None, math.nan, 5.0, *[None] * 80, -1.0, math.nan]
    df = as_if_large.createDataFrame(list(enumerate(values)), "id int, v double")
    filled_df = temporal.forward_fill(df, ["id"], {"v": "v"})
    assert_same_rows(
        filled_df.collect(), enumerate([None, None, *[5.0] * 81, -1.0, -1.0])
    )


def test_rolling_with_history_orders_history_first_on_timestamp_ties(spark):
    noon = datetime(2016, 6, 1, 12)
    history_df = spark.createDataFrame(
        [(9, noon, 10.0), (8, noon + HOUR, 99.0)], SCHEMA
    )
    df = spark.createDataFrame(
        [(1, noon, 20.0), (2, noon, 40.0), (3, None, 1.0)], SCHEMA
    )
    result = temporal.rolling_with_history(
        df, history_df, "t", ["id"], 2, {"mean": Stat("v", "mean")}
    )
    assert_same_rows(
        result.select("id", "mean").collect(), [(1, 15.0), (2, 30.0), (3, None)]
    )


def test_empty_history_produces_empty_frames(spark):
    df = spark.createDataFrame(series(6, 4), SCHEMA)
    result = temporal.trailing_stats(
        df, df.limit(0), "t", HOUR, build_stats("v", ("count", "median"))
    )
    assert_same_rows(result.select("count", "median").collect(), [(0, None)] * 4)
