"""Tests for NumPy aggregates and custom Python folds over groups, neighborhoods and window frames."""

import operator
import random
import re
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel

from leaselens.functions.aggregates import Stat
from leaselens.functions.folds import Fold, from_series_function
from leaselens.functions.sequences import MAX_DRAWDOWN
from leaselens.ml import (
    Formula,
    GroupStats,
    IntervalStats,
    MapCells,
    NeighborStats,
    apply_chain,
    fit_chain,
)
from leaselens.operators import folding, temporal
from leaselens.operators.grid import RadiusNeighborhood
from leaselens.operators.groups import aggregate_groups
from leaselens.operators.neighbors import neighbor_stats
from leaselens.session import create_small_df
from tests.support import assert_same_rows, get_executed_plan

SCHEMA = "id int, key string, x double, t timestamp_ntz, v bigint"
CONCAT_FOLD = Fold(
    "joined",
    lambda values: "".join(f"{value} " for value in values),
    operator.add,
    returns="string",
)


def rows(count):
    rng = random.Random(count)
    values = [None, *range(-9, 9)]
    timestamps = [
        datetime(2024, 3, 9) + timedelta(hours=rng.choice([5, rng.randrange(90)]))
        for _ in range(count)
    ]
    return [
        (
            n,
            rng.choice([None, "a", "a", f"k{n % 9}"]),
            rng.randrange(40) / 8,
            timestamp,
            rng.choice(values),
        )
        for n, timestamp in enumerate(timestamps)
    ]


def matches(row, data):
    """Return time-ordered values for the row's group (rare keys pooled), neighborhood and trailing 24 hours."""
    non_null = sorted(
        (other for other in data if other[4] is not None),
        key=lambda other: (other[3], other[0]),
    )
    frequent_keys = {
        key
        for _, key, *_ in non_null
        if key and sum(other[1] == key for other in non_null) >= 10
    }
    return (
        [
            v
            for _, key, _, _, v in non_null
            if (key == row[1] if row[1] in frequent_keys else key not in frequent_keys)
        ],
        [v for _, _, x, _, v in non_null if 0 < abs(x - row[2]) < 1],
        [v for _, _, _, t, v in non_null if row[3] - timedelta(hours=24) < t < row[3]],
    )


def build_history_stages(aggregate):
    return [
        GroupStats(key="key", columns=["v"], aggregate=aggregate),
        NeighborStats(
            coordinates=["x"], radius=1.0, columns=["v"], aggregate=aggregate
        ),
        IntervalStats(time="t", tie_break=["id"], columns=["v"], aggregate=aggregate),
    ]


@pytest.mark.parametrize("function", [np.mean, np.median, np.std])
def test_numpy_aggregates_run_in_jvm(spark, function, monkeypatch):
    data = rows(90)
    plans = []
    dataframe_class = type(spark.range(1))
    checkpoint = dataframe_class.checkpoint
    monkeypatch.setattr(
        dataframe_class,
        "checkpoint",
        lambda df: plans.append(get_executed_plan(df)) or checkpoint(df),
    )
    df = create_small_df(spark, data, SCHEMA)
    result = apply_chain(fit_chain(build_history_stages(function), df), df)
    expected = [
        (*row, *[function(values) if values else None for values in matches(row, data)])
        for row in data
    ]
    assert_same_rows(result.collect(), expected)
    assert not re.search(
        "Python|Pandas|Arrow", "".join([*plans, get_executed_plan(result)])
    )


def test_series_function_works_in_all_stages_after_save_and_load(spark, tmp_path):
    data = rows(90)
    df = create_small_df(spark, data, SCHEMA)
    fit_chain(build_history_stages(from_series_function(np.ptp, "bigint")), df).save(
        str(tmp_path / "model")
    )
    expected = [
        (
            *row,
            *[
                max(values) - min(values) if values else None
                for values in matches(row, data)
            ],
        )
        for row in data
    ]
    assert_same_rows(
        PipelineModel.load(str(tmp_path / "model")).transform(df).collect(), expected
    )


def test_fold_processes_large_group_in_bounded_batches(spark):
    size_fold = Fold(
        "sizes", lambda values: [len(values)], operator.add, returns="array<int>"
    )
    (batch_sizes,) = aggregate_groups(
        spark.range(0, 2_500_000, 1, 8), [], {"parts": Stat("id", size_fold)}
    ).first()
    assert sum(batch_sizes) == 2_500_000 and max(batch_sizes) <= 10_000


def test_folds_merge_across_tiles_of_skewed_cell(as_if_large):
    data = rows(200)
    df = create_small_df(as_if_large, data, SCHEMA)
    area = RadiusNeighborhood(["x"], 1.0, crowded_cell=4)
    result = neighbor_stats(
        df,
        df,
        area,
        {"sum": Stat("v", Fold("sum", sum, operator.add, returns="bigint"))},
    )
    assert_same_rows(
        result.collect(), [(*row, sum(matches(row, data)[1])) for row in data]
    )


def test_interval_folds_preserve_string_and_integer_order_across_merge_levels(
    as_if_large, monkeypatch
):
    monkeypatch.setattr(folding, "_FAN_OUT", 5)
    data = rows(300)
    df = create_small_df(as_if_large, data, SCHEMA)
    stats = {"all": Stat("v", CONCAT_FOLD), "drop": Stat("v", MAX_DRAWDOWN)}
    stats["keys"] = Stat("key", CONCAT_FOLD)
    result = temporal.trailing_stats(
        df, df, "t", timedelta(hours=24), stats, tie_break=["id"]
    )

    def build_expected_row(row):
        values = matches(row, data)[2]
        keys = matches(row, [(*other[:4], other[1]) for other in data])[2]
        max_drawdown = max(
            (value - later for i, value in enumerate(values) for later in values[i:]),
            default=None,
        )
        return (
            *row,
            CONCAT_FOLD.partial(values) or None,
            max_drawdown,
            CONCAT_FOLD.partial(keys) or None,
        )

    assert_same_rows(result.collect(), map(build_expected_row, data))


@pytest.mark.parametrize("length", [3, 256, 257])
def test_row_frames_preserve_order_for_any_length(spark, length):
    values = [5, 6, 0, *random.Random(0).choices(range(99), k=300)]
    endpoints_fold = from_series_function(
        lambda frame: [frame.iloc[0], frame.iloc[-1], len(frame)], "array<bigint>"
    )
    df = create_small_df(spark, enumerate(values), "id int, v bigint")
    frames = [values[max(0, i + 1 - length) : i + 1] for i in range(len(values))]
    expected = [
        (i, frame[-1], [frame[0], frame[-1], len(frame)])
        for i, frame in enumerate(frames)
    ]
    assert_same_rows(
        temporal.rolling_by_rows(
            df, ["id"], length, {"ends": Stat("v", endpoints_fold)}
        ).collect(),
        expected,
    )


def test_map_cells_applies_python_function_and_skips_nulls(spark):
    def word_count(text):
        return len(text.split())

    df = create_small_df(spark, [("a b  c",), ("",), (None,)], "text string")
    result = MapCells(
        columns=["text"], function=word_count, return_type="int"
    ).transform(df)
    assert result.dtypes[-1] == ("feature_text_word_count", "int")
    assert_same_rows(result.collect(), [("a b  c", 3), ("", 0), (None, None)])


def test_chain_matches_pipeline_when_stages_read_and_overwrite_upstream_columns(spark):
    df = create_small_df(spark, rows(90), SCHEMA)
    stages = [
        GroupStats(key="key", columns=["v"]),
        Formula(
            name="x",
            template="{0}*{1}",
            columns=["x", "feature_v_groupby_key_mean_min_10"],
            prefix="",
        ),
        NeighborStats(coordinates=["x"], radius=1.0, columns=["v"]),
    ]
    expected = Pipeline(stages=stages).fit(df).transform(df).collect()
    assert_same_rows(apply_chain(fit_chain(stages, df), df).collect(), expected)
