"""Feature stages fitted on historical data. Their state stays in DataFrames and is saved as Parquet."""

from __future__ import annotations

import json
from abc import abstractmethod
from datetime import timedelta

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from leaselens.functions.aggregates import (
    Aggregate,
    Stat,
    Stats,
    Summary,
    get_aggregate_name,
)
from leaselens.functions.cells import col, cols
from leaselens.functions.distances import resolve_metric
from leaselens.functions.times import as_timestamp_ntz
from leaselens.ml.base import Setting
from leaselens.ml.row_stages import FeatureStage
from leaselens.operators.grid import RadiusNeighborhood
from leaselens.operators.groups import FrequencyThreshold, GroupEncoding
from leaselens.operators.neighbors import NeighborIndex
from leaselens.operators.temporal import (
    asof_join,
    deduplicate_by_timestamp,
    rolling_by_rows,
    trailing_stats,
)
from leaselens.storage import checkpoint, create_file, read_file


class HistoryStage(FeatureStage):
    """A stage that computes features for each row from the matching history rows."""

    @property
    @abstractmethod
    def match_columns(self) -> list[str]:
        """The columns used to join input rows to the history."""

    @property
    def history_columns(self) -> list[str]:
        """All columns required for fitting."""
        return [*self.match_columns, *self.settings.columns]


class HistoryModel(HistoryStage, Model):
    """A fitted :class:`HistoryStage`."""

    @abstractmethod
    def attach(self, dataset: DataFrame, census: DataFrame | None = None) -> DataFrame:
        """Transform ``dataset``. ``census`` is an optional, cheaper DataFrame with the same ``match_columns`` values."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.attach(dataset)


class _NeighborSettings(HistoryStage):
    columns = Setting("history columns to aggregate")
    coordinates = Setting("numeric columns that give a row's position")
    radius = Setting("neighbors are strictly closer than this")
    aggregate = Setting(
        "name of a built-in aggregate, a stock function, an aggregate function or a fold",
        "mean",
    )
    metric = Setting("distance measure", "chebyshev")
    include_same_position = Setting(
        "whether rows at distance 0, and so a row itself, count", False
    )

    @property
    def match_columns(self) -> list[str]:
        return list(self.settings.coordinates)

    def _area(self) -> RadiusNeighborhood:
        params = self.settings
        return RadiusNeighborhood(
            params.coordinates,
            params.radius,
            params.metric,
            params.include_same_position,
        )

    def _stats(self) -> Stats:
        params = self.settings
        suffix = f"{get_aggregate_name(params.aggregate)}_nbr_{resolve_metric(params.metric).name}"
        return {
            f"{params.prefix}{column}_{suffix}": Stat(column, params.aggregate)
            for column in params.columns
        }


class NeighborStats(_NeighborSettings, Estimator):
    """Adds ``{prefix}{column}_{aggregate}_nbr_{metric}``: an aggregate of the history rows within a radius."""

    def _fit(self, dataset: DataFrame) -> NeighborStatsModel:
        model = NeighborStatsModel(**vars(self.settings))
        model.index = NeighborIndex.fit(dataset, self._area(), self._stats())
        model.value_schema = dataset.select(*cols(self.settings.columns)).schema
        return model


class NeighborStatsModel(_NeighborSettings, HistoryModel):
    """Model fitted by :class:`NeighborStats`. Holds the history pre-aggregated to one row per position."""

    index: NeighborIndex
    value_schema: StructType

    def attach(self, dataset: DataFrame, census: DataFrame | None = None) -> DataFrame:
        return self.index.attach(dataset, census)

    def save_state(self, spark: SparkSession, path: str) -> None:
        create_file(
            spark, f"{path}/value_schema.json", self.value_schema.json().encode()
        )
        for i, table in enumerate(self.index.site_tables):
            table.write.parquet(f"{path}/sites{i}")

    def load_state(self, spark: SparkSession, path: str) -> None:
        self.value_schema = StructType.fromJson(
            json.loads(read_file(spark, f"{path}/value_schema.json"))
        )
        plan = Summary(self._stats(), self.value_schema)
        num_tables = 1 + len(plan.ordered) + bool(plan.folding)
        tables = [spark.read.parquet(f"{path}/sites{i}") for i in range(num_tables)]
        self.index = NeighborIndex(self._area(), plan, tables, stored=True)


class _GroupSettings(HistoryStage):
    key = Setting("column to group by")
    columns = Setting(
        "history columns to aggregate; the first decides whether a key is frequent"
    )
    aggregate = Setting(
        "name of a built-in aggregate, a stock function, an aggregate function or a fold",
        "mean",
    )
    on_rare = Setting(
        "aggregate over the rows of all rare keys: 'same', another aggregate, or None for null",
        "same",
    )
    min_count = Setting("values that a key needs in order to be frequent", 10)

    @property
    def match_columns(self) -> list[str]:
        return [self.settings.key]

    def _stats(self, aggregate: str | Aggregate) -> Stats:
        params = self.settings
        suffix = f"groupby_{params.key}_{get_aggregate_name(params.aggregate)}_min_{params.min_count}"
        return {
            f"{params.prefix}{column}_{suffix}": Stat(column, aggregate)
            for column in params.columns
        }


class GroupStats(_GroupSettings, Estimator):
    """Adds ``{prefix}{column}_groupby_{key}_{aggregate}_min_{min_count}``: an aggregate of the row's group.

    Rare, unseen and null keys share one fallback.
    """

    def _fit(self, dataset: DataFrame) -> GroupStatsModel:
        params = self.settings
        fallback_aggregate = (
            params.aggregate if params.on_rare == "same" else params.on_rare
        )
        model = GroupStatsModel(**vars(params))
        model.encoding = GroupEncoding.fit(
            dataset,
            FrequencyThreshold(params.key, params.columns[0], params.min_count),
            self._stats(params.aggregate),
            self._stats(fallback_aggregate) if fallback_aggregate else {},
        )
        return model


class GroupStatsModel(_GroupSettings, HistoryModel):
    """Model fitted by :class:`GroupStats`. Holds the lookup table and fallback values."""

    encoding: GroupEncoding

    def attach(self, dataset: DataFrame, census: DataFrame | None = None) -> DataFrame:
        return self.encoding.encode(dataset, census)

    def save_state(self, spark: SparkSession, path: str) -> None:
        self.encoding.as_table().write.parquet(path)

    def load_state(self, spark: SparkSession, path: str) -> None:
        self.encoding = GroupEncoding.from_table(
            spark.read.parquet(path), self.settings.key
        )


class _SeriesSettings(HistoryStage):
    time = Setting("text or timestamp column that orders the series")
    aggregate = Setting(
        "name of a built-in aggregate, a stock function, an aggregate function or a fold",
        "mean",
    )
    tie_break = Setting("columns that order rows with equal times", ())
    time_format = Setting(
        "strptime format, if the text is not like 2024-03-05 07:04:09", None
    )

    @property
    def match_columns(self) -> list[str]:
        return [self.settings.time]

    def _with_time(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            "_time",
            as_timestamp_ntz(
                dataset.schema[self.settings.time], self.settings.time_format
            ),
        )


class _IntervalSettings(_SeriesSettings):
    columns = Setting("history columns to aggregate")
    hours = Setting("length of the interval", 24)

    @property
    def history_columns(self) -> list[str]:
        return [*super().history_columns, *self.settings.tie_break]


class IntervalStats(_IntervalSettings, Estimator):
    """Adds ``{prefix}{column}_{aggregate}_prior_{hours}h``: an aggregate of the history in a trailing time window.

    The window ends at the row's timestamp, and both bounds are exclusive.
    """

    def _fit(self, dataset: DataFrame) -> IntervalStatsModel:
        model = IntervalStatsModel(**vars(self.settings))
        series = self._with_time(dataset).filter(col("_time").isNotNull())
        model.series = checkpoint(
            series.select("_time", *cols(dict.fromkeys(self.history_columns)))
        )
        return model


class IntervalStatsModel(_IntervalSettings, HistoryModel):
    """Model fitted by :class:`IntervalStats`. Holds the history rows that have a valid timestamp."""

    series: DataFrame

    def attach(self, dataset: DataFrame, census: DataFrame | None = None) -> DataFrame:
        params = self.settings
        suffix = f"{get_aggregate_name(params.aggregate)}_prior_{params.hours}h"
        duration = timedelta(hours=params.hours)
        stats = {
            f"{params.prefix}{column}_{suffix}": Stat(column, params.aggregate)
            for column in params.columns
        }
        input_df = self._with_time(dataset)
        keys_df = census and self._with_time(census)
        result = trailing_stats(
            input_df,
            self.series,
            "_time",
            duration,
            stats,
            tie_break=params.tie_break,
            census=keys_df,
        )
        return result.drop("_time")

    def save_state(self, spark: SparkSession, path: str) -> None:
        self.series.write.parquet(path)

    def load_state(self, spark: SparkSession, path: str) -> None:
        self.series = spark.read.parquet(path)


class _RollupSettings(_SeriesSettings):
    column = Setting("history column to roll")
    window = Setting("length of the frame, in the given unit")
    unit = Setting("'rows' or 'days'", "rows")
    min_values = Setting("values that a frame needs in order to have a statistic", 1)

    @property
    def history_columns(self) -> list[str]:
        return [*self.match_columns, self.settings.column, *self.settings.tie_break]

    def _output(self) -> str:
        params = self.settings
        return f"{params.prefix}{params.column}_rollup_{params.window}_days"


class Rollup(_RollupSettings, Estimator):
    """Adds ``{prefix}{column}_rollup_{window}_days``: the latest rolling aggregate as of the row's timestamp.

    Rolling aggregates of the history are computed once, at fit time. The column name ends in ``days`` for either unit.
    """

    def _fit(self, dataset: DataFrame) -> RollupModel:
        params = self.settings
        stats = {"rolled": Stat(params.column, params.aggregate, params.min_values)}
        sort_cols = list(dict.fromkeys([*params.tie_break, params.column]))
        series = (
            self._with_time(dataset)
            .select("_time", *cols(sort_cols))
            .filter(col("_time").isNotNull())
        )
        if params.unit == "rows":
            rolling_df = rolling_by_rows(
                series,
                ["_time", *sort_cols],
                params.window,
                stats,
                position="_position",
            )
            rolling_df = deduplicate_by_timestamp(
                rolling_df.dropna(subset="rolled"),
                "_time",
                {"rolled": "rolled"},
                ["_position"],
            )
        elif params.unit == "days":
            timestamps = series.select("_time").distinct()
            duration = timedelta(days=params.window)
            rolling_df = trailing_stats(
                timestamps, series, "_time", duration, stats, include_end=True
            ).dropna()
        else:
            raise ValueError(f"Unknown unit {params.unit!r}; choose 'rows' or 'days'")
        model = RollupModel(**vars(params))
        model.rolled = checkpoint(rolling_df)
        return model


class RollupModel(_RollupSettings, HistoryModel):
    """Model fitted by :class:`Rollup`. Holds one rolling aggregate per timestamp."""

    rolled: DataFrame

    def attach(self, dataset: DataFrame, census: DataFrame | None = None) -> DataFrame:
        input_df = self._with_time(dataset)
        keys_df = census and self._with_time(census)
        return asof_join(
            input_df, self.rolled, "_time", {self._output(): "rolled"}, census=keys_df
        ).drop("_time")

    def save_state(self, spark: SparkSession, path: str) -> None:
        self.rolled.write.parquet(path)

    def load_state(self, spark: SparkSession, path: str) -> None:
        self.rolled = spark.read.parquet(path)
