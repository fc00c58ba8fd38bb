import math

import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from leaselens.functions.aggregates import trimmed_mean
from leaselens.functions.cells import words
from leaselens.ml.history_stages import GroupStats, NeighborStats, Rollup
from leaselens.ml.row_stages import (
    CopyColumns,
    Formula,
    KeepFeatures,
    MapCells,
    TagFlags,
    TimeParts,
)
from leaselens.session import create_small_df
from tests.support import assert_same_rows

SCHEMA = "id int, key string, x double, t string, tags array<string>, `v.1` double"
HISTORY = [
    (1, "a", 0.0, "2016-06-01 00:00:00", ["Big Pool"], 10.0),
    (2, "a", 0.5, "2016-06-02 00:00:00", [], 20.0),
    (3, "b", 0.6, "2016-06-03 00:00:00", None, 30.0),
    (4, None, 9.0, "2016-06-10 00:00:00", ["pool"], 40.0),
]
NEW_ROWS = [
    (5, "a", 0.0, "2016-05-31 00:00:00", ["POOL"], 1.0),
    (6, "z", 0.2, "2016-06-03 00:00:00", None, math.nan),
    (7, None, None, "2016-06-20 00:00:00", [], 3.0),
]


def test_saved_pipeline_produces_same_features_without_training_data(spark, tmp_path):
    stages = [
        TagFlags(column="tags", patterns={"pool": "pool"}),
        GroupStats(key="key", columns=["v.1"], min_count=2, on_rare="max"),
        NeighborStats(
            columns=["v.1"],
            coordinates=["x"],
            radius=1.0,
            aggregate=trimmed_mean,
            metric="euclidean",
        ),
        Rollup(column="v.1", time="t", window=2, prefix="helper_"),
        Formula(
            name="gap", template="{0}-{1}", columns=["helper_v.1_rollup_2_days", "id"]
        ),
        CopyColumns(columns=["v.1"]),
        MapCells(columns=["tags"], function=len),
        MapCells(columns=["t"], function=words),
        TimeParts(column="t"),
        KeepFeatures(keys=["id", "label"]),
    ]
    fitted_model = Pipeline(stages=stages).fit(create_small_df(spark, HISTORY, SCHEMA))
    fitted_model.save(str(tmp_path / "model"))
    for model in (fitted_model, PipelineModel.load(str(tmp_path / "model"))):
        features = model.transform(create_small_df(spark, NEW_ROWS, SCHEMA))
        assert features.columns == [
            "id",
            "feature_pool",
            "feature_v.1_groupby_key_mean_min_2",
            "feature_v.1_trimmed_mean_nbr_euclidean",
            "feature_gap",
            "feature_v.1",
            "feature_tags_len",
            "feature_t_words",
            "feature_time_month",
        ]
        expected = [
            (5, True, 15.0, 25.0, None, 1.0, 1, 2, 5),
            (6, False, 40.0, 20.0, 19.0, None, None, 2, 6),
            (7, False, 40.0, None, 28.0, 3.0, 0, 2, 6),
        ]
        assert_same_rows(features.collect(), expected)


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        ({"unit": "days"}, [None, 25.0, 40.0]),
        ({"unit": "days", "min_values": 2}, [None, 25.0, 25.0]),
        ({"aggregate": "sum"}, [None, 50.0, 70.0]),
    ],
)
def test_rollup_returns_latest_rolling_value_regardless_of_age(
    spark, settings, expected
):
    model = Rollup(column="v.1", time="t", window=2, **settings).fit(
        create_small_df(spark, HISTORY, SCHEMA)
    )
    assert [
        row[-1]
        for row in sorted(
            model.transform(create_small_df(spark, NEW_ROWS, SCHEMA)).collect()
        )
    ] == expected


def test_map_cells_accepts_pandas_udf(spark):
    @F.pandas_udf("string")
    def shouted(texts: pd.Series) -> pd.Series:
        return texts.str.upper()

    result = MapCells(columns=["key"], function=shouted, prefix="").transform(
        create_small_df(spark, NEW_ROWS, SCHEMA)
    )
    assert [row.key_shouted for row in result.collect()] == ["A", "Z", None]


def test_save_rejects_non_importable_function(spark, tmp_path):
    with pytest.raises(ValueError, match="top level of a module"):
        MapCells(columns=["key"], function=lambda value: value).save(
            str(tmp_path / "stage")
        )


def test_stage_constructor_rejects_invalid_params():
    with pytest.raises(TypeError, match="columns"):
        CopyColumns()
    with pytest.raises(TypeError, match="suffix"):
        CopyColumns(columns=["a"], suffix="_x")
    with pytest.raises(ValueError, match="slots"):
        Formula(name="ratio", template="{0}/{0}", columns=["a", "b"])
