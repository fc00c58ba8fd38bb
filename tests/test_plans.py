"""Tests for physical plans: scans, shuffles and disallowed operators."""

import re

import pytest

from leaselens.operators.tables import ensure_min_parallelism
from leaselens.plans import (
    amenities,
    encodings,
    exploration,
    features,
    market,
    neighborhoods,
)
from tests.support import data_dir, parametrize_jobs, get_executed_plan


@pytest.fixture
def plans_of(as_if_large, monkeypatch):
    """Provide a function that runs a job and returns the physical plans of its checkpoints and result."""
    plans = []
    dataframe_class = type(as_if_large.range(1))
    original_checkpoint = dataframe_class.checkpoint

    def record_plan_and_checkpoint(df):
        plans.append(get_executed_plan(df))
        return original_checkpoint(df)

    def collect_plans(job):
        plans.append(get_executed_plan(job(as_if_large, data_dir("sf0.001"))))
        return "\n".join(plans)

    monkeypatch.setattr(dataframe_class, "checkpoint", record_plan_and_checkpoint)
    return collect_plans


@parametrize_jobs(
    [
        features.scoring_feature_table,
        neighborhoods.radius_pairs,
        market.trailing_day_stats,
        encodings.manager_aggregates,
    ]
)
def test_feature_plans_avoid_non_equi_joins_python_udfs_and_description_column(
    plans_of, job
):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|InPandas|description", plans_of(job)
    )


def test_feature_table_joins_do_not_shuffle_array_columns(as_if_large, capsys):
    features.scoring_feature_table(as_if_large, data_dir("sf0.001")).explain(
        "formatted"
    )
    shuffled = re.findall(
        r"\) Exchange\nInput (.*)\nArguments: hashpartitioning", capsys.readouterr().out
    )
    assert shuffled and not any(
        "photos#" in columns or "features#" in columns for columns in shuffled
    )


def test_patterns_are_matched_after_tag_aggregation(spark, capsys):
    amenities.tag_vocabulary_search(spark, data_dir("sf0.001")).explain("formatted")
    before_shuffle, _, after_shuffle = capsys.readouterr().out.partition(") Exchange")
    assert "RLIKE" in after_shuffle and "RLIKE" not in before_shuffle


def test_repartitions_only_below_min_parallelism(spark):
    parallelism = spark.sparkContext.defaultParallelism
    assert "RoundRobin" in get_executed_plan(
        ensure_min_parallelism(spark.range(0, 100, 1, 1))
    )
    assert "Exchange" not in get_executed_plan(
        ensure_min_parallelism(spark.range(0, 100, 1, parallelism + 1))
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(plans_of):
    plan = plans_of(exploration.price_histogram)
    assert (
        "GreaterThanOrEqual(price,0)" in plan
        and "ReadSchema: struct<price:bigint>" in plan
    )
