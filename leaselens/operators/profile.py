"""Summary statistics for data profiling."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaselens.functions.aggregates import Stat, Summary, quantile
from leaselens.functions.cells import col, finite_or_null, alias_columns, nan_as_null
from leaselens.operators.ranks import (
    VALUE,
    WEIGHT,
    compute_rank_stats,
    has_low_cardinality,
    combine_by_key,
)
from leaselens.session import create_small_df
from leaselens.storage import checkpoint_and_measure

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def compute_class_distribution(
    df: DataFrame, label_col: str, class_count: int
) -> DataFrame:
    """Return the ``row_count`` and ``share`` of each class, including classes with no rows."""
    counts = [F.count_if(col(label_col) == class_id) for class_id in range(class_count)]
    return _aggregate_to_rows(
        df,
        (
            {
                label_col: F.lit(class_id),
                "row_count": count,
                "share": F.try_divide(count, sum(counts)),
            }
            for class_id, count in enumerate(counts)
        ),
    )


def profile_classes(
    df: DataFrame, label_col: str, class_count: int, columns: Mapping[str, str]
) -> DataFrame:
    """Return each observed class's row count, share and column means. ``columns`` maps output names to source columns."""

    def build_class_profile(class_id: int) -> dict[str, Column]:
        in_class = col(label_col) == class_id
        means = {
            name: F.avg(F.when(in_class, nan_as_null(df.schema[source])))
            for name, source in columns.items()
        }
        share = F.try_divide(F.count_if(in_class), F.count(col(label_col)))
        return {
            label_col: F.lit(class_id),
            "row_count": F.count_if(in_class),
            "share": share,
            **means,
        }

    return _aggregate_to_rows(df, map(build_class_profile, range(class_count))).filter(
        F.col("row_count") > 0
    )


def compute_flag_lift(
    df: DataFrame, flag_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compare the mean of ``value_col`` between rows where each flag is true and rows where it is false."""

    def build_lift_stats(flag_col: str) -> dict[str, Column]:
        with_mean, without_mean = (
            F.avg(F.when(condition, col(value_col)))
            for condition in (col(flag_col), ~col(flag_col))
        )
        return {
            "flag": F.lit(flag_col),
            "with_count": F.count_if(col(flag_col)),
            "without_count": F.count_if(~col(flag_col)),
            "with_mean": with_mean,
            "without_mean": without_mean,
            "lift": F.try_divide(with_mean, without_mean),
        }

    return _aggregate_to_rows(df, map(build_lift_stats, flag_cols))


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles of each column's finite values.

    The input is scanned once to checkpoint value counts, from which all statistics are derived.
    """
    spark = df.sparkSession
    keys = ["column_name"]
    value = F.col(VALUE)
    weight = F.col(WEIGHT)
    unpivoted_df = df.select(
        _inline_rows(
            {"column_name": F.lit(name), VALUE: finite_or_null(col(name))}
            for name in columns
        )
    )
    value_counts_df = (
        unpivoted_df.dropna().groupBy(*keys, VALUE).agg(F.count("*").alias(WEIGHT))
    )

    def build_column_stats(name: str) -> Column:
        column_value = F.when(F.col("column_name") == name, value)
        count = F.coalesce(F.sum(F.when(column_value.isNotNull(), weight)), F.lit(0))
        return F.struct(
            F.lit(name),
            count,
            F.try_divide(F.sum(column_value * weight), count),
            F.min(column_value),
            F.max(column_value),
        )

    metrics = F.struct(
        has_low_cardinality(spark, value), *map(build_column_stats, columns)
    )
    counts_df, (is_low_cardinality, *column_stats) = checkpoint_and_measure(
        value_counts_df, metrics
    )
    schema = "column_name string, value_count bigint, mean double, min_value double, max_value double"
    basic_stats_df = create_small_df(spark, column_stats, schema)

    # Center on the mean to avoid losing precision when the variance is very small.
    deviation = F.when(
        F.col("min_value") < F.col("max_value"), value - F.col("mean")
    ).otherwise(0.0)
    variance = F.try_divide(F.sum(weight * deviation * deviation), F.sum(weight) - 1)
    stddev_df = (
        counts_df.join(F.broadcast(basic_stats_df), keys)
        .groupBy(*keys)
        .agg(F.sqrt(variance).alias("std"))
    )
    summary = Summary(
        {name: Stat(VALUE, quantile(fraction)) for name, fraction in QUARTILES.items()},
        counts_df.schema,
    )
    (values,) = summary.ordered
    stats_df = combine_by_key(
        [
            basic_stats_df,
            stddev_df,
            compute_rank_stats(counts_df, keys, values, is_low_cardinality),
        ],
        keys,
    )
    stats_df = stats_df.withColumn(values.count_name, F.col("value_count")).withColumns(
        summary.results
    )
    return stats_df.select(
        "column_name",
        "value_count",
        "mean",
        "std",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def estimate_quartiles(
    df: DataFrame, columns: Sequence[str], rank_error: float = 2e-4
) -> DataFrame:
    """Estimate quartiles of each column's finite values in one pass, with relative rank error at most ``rank_error``."""

    def build_estimates(name: str) -> dict[str, Column]:
        value = finite_or_null(col(name))
        percentiles = F.percentile_approx(
            value, list(QUARTILES.values()), round(1 / rank_error)
        )
        quartiles = {
            quartile: F.get(percentiles, index)
            for index, quartile in enumerate(QUARTILES)
        }
        return {"column_name": F.lit(name), "value_count": F.count(value), **quartiles}

    return _aggregate_to_rows(df, map(build_estimates, columns))


def histogram(df: DataFrame, column: str, edges: Sequence[float]) -> DataFrame:
    """Return the ``row_count`` of each bin, including empty bins. Only the last bin includes its upper edge."""
    value = col(column)
    return _aggregate_to_rows(
        df.filter(value.between(edges[0], edges[-1])),
        (
            {
                "bin": F.lit(bin_index),
                "lower_edge": F.lit(lower),
                "upper_edge": F.lit(upper),
                "row_count": F.count_if(
                    (value >= lower) & ((value < upper) | F.lit(upper == edges[-1]))
                ),
            }
            for bin_index, (lower, upper) in enumerate(pairwise(edges))
        ),
    )


def filter_max_rows(df: DataFrame, column: str) -> DataFrame:
    """Return all rows with the column's maximum value, ignoring nulls and NaNs."""
    return df.filter(
        col(column) == df.agg(F.max(nan_as_null(df.schema[column]))).scalar()
    )


def _inline_rows(rows: Iterable[Mapping[str, Column]]) -> Column:
    return F.inline(F.array(*[F.struct(*alias_columns(row)) for row in rows]))


def _aggregate_to_rows(
    df: DataFrame, rows: Iterable[Mapping[str, Column]]
) -> DataFrame:
    """Compute a fixed set of report rows in one scan, shuffling only one partial aggregate per task."""
    return df.agg(_inline_rows(rows))
