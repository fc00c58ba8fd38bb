"""Stateless, row-wise feature stages that require no fitting."""

from __future__ import annotations

from typing import Any

from pyspark.ml import Transformer
from pyspark.sql import DataFrame

from leaselens.functions.cells import cols
from leaselens.functions.formulas import validate_placeholders, evaluate_formula
from leaselens.ml.base import Setting, Stage
from leaselens.operators.columns import (
    FEATURE_PREFIX,
    add_time_parts,
    copy_columns,
    select_features,
    transform_columns,
)
from leaselens.operators.tags import flag_patterns


class FeatureStage(Stage):
    """A stage that prefixes its output columns. Use a different prefix to exclude helper columns from the model."""

    prefix = Setting("start of the names of feature columns", FEATURE_PREFIX)


class TagFlags(FeatureStage, Transformer):
    """Adds ``{prefix}{flag}``: whether any lowercased tag contains the flag's pattern."""

    column = Setting("list of free-text tags")
    patterns = Setting("regular expression for each flag name")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        params = self.settings
        patterns = {
            params.prefix + flag: pattern for flag, pattern in params.patterns.items()
        }
        return flag_patterns(dataset, params.column, patterns)


class CopyColumns(FeatureStage, Transformer):
    """Adds ``{prefix}{column}``: a raw column used as a feature, with NaN replaced by null."""

    columns = Setting("columns to copy, or a mapping from new names to them")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return copy_columns(dataset, self.settings.columns, self.settings.prefix)


class Formula(FeatureStage, Transformer):
    """Adds ``{prefix}{name}``: an arithmetic template such as ``{0}/{1}`` evaluated on the input columns."""

    name = Setting("name of the result, without the prefix")
    template = Setting("Python arithmetic in which {0}, {1}, ... stand for the columns")
    columns = Setting("one column for each distinct slot")

    def __init__(self, **settings: Any) -> None:
        super().__init__(**settings)
        validate_placeholders(self.settings.template, len(self.settings.columns))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        params = self.settings
        return dataset.withColumn(
            params.prefix + params.name,
            evaluate_formula(params.template, cols(params.columns)),
        )


class MapCells(FeatureStage, Transformer):
    """Adds ``{prefix}{column}_{function name}``: the result of applying a function element-wise."""

    columns = Setting("columns to map")
    function = Setting(
        "len, a function from column to column, a UDF, or a plain function of one cell"
    )
    return_type = Setting(
        "the Spark type of a plain function's result, such as 'int'", None
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        params = self.settings
        return transform_columns(
            dataset, params.columns, params.function, params.prefix, params.return_type
        )


class TimeParts(FeatureStage, Transformer):
    """Adds ``{prefix}time_{part}``: calendar fields of a timestamp, or null if it cannot be parsed."""

    column = Setting("text or timestamp column")
    parts = Setting("calendar fields to extract", ("month",))
    time_format = Setting(
        "strptime format, if the text is not like 2024-03-05 07:04:09", None
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        params = self.settings
        return add_time_parts(
            dataset, params.column, params.parts, params.time_format, params.prefix
        )


class KeepFeatures(FeatureStage, Transformer):
    """Selects only the key columns and those whose names start with the prefix."""

    keys = Setting(
        "columns to keep in front of the features, where the input has them", ()
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        keys = [key for key in self.settings.keys if key in dataset.columns]
        return select_features(dataset, keys, self.settings.prefix)
