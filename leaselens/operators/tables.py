"""Table-level operations: unions, updates by key, deduplication and repartitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaselens.functions.cells import col, cols, nan_as_null


def union_with_source_flag(
    left_df: DataFrame, right_df: DataFrame, flag_col: str
) -> DataFrame:
    """Union two DataFrames by column name, prepending a flag that is true for rows from ``left_df``."""
    return left_df.select(F.lit(True).alias(flag_col), "*").unionByName(
        right_df.select(F.lit(False).alias(flag_col), "*"), allowMissingColumns=True
    )


def merge_patches(
    patches_df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Merge partial updates into one row per key, taking the latest non-missing value of each column.

    Map-side aggregation prevents skew from hot keys. The result is unaffected by duplicates or
    arrival order. Streaming DataFrames are supported.
    """
    latest_values = [
        F.max_by(
            col(field.name),
            F.when(nan_as_null(field).isNotNull(), F.struct(*cols(order_by))),
        ).alias(field.name)
        for field in patches_df.schema
        if field.name not in (key, *order_by)
    ]
    return patches_df.groupBy(col(key)).agg(*latest_values)


def update_by_key(
    target_df: DataFrame, updates_df: DataFrame, key: str, *, only_matched: bool = False
) -> DataFrame:
    """Apply the non-missing values of ``updates_df``, which must have one row per key. New keys are not inserted."""
    fields = [
        field
        for field in updates_df.schema
        if field.name != key and field.name in target_df.columns
    ]
    new_values_df = updates_df.select(
        col(key), *[nan_as_null(field).alias(f"_new_{field.name}") for field in fields]
    )
    updated_cols = {
        field.name: F.coalesce(col(f"_new_{field.name}"), col(field.name))
        for field in fields
    }
    joined_df = target_df.join(new_values_df, key, "inner" if only_matched else "left")
    return joined_df.withColumns(updated_cols).select(*cols(target_df.columns))


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` for each key, using map-side aggregation."""
    latest = F.max_by(F.struct(*cols(df.columns)), F.struct(*cols(order_by)))
    return df.groupBy(*cols(keys)).agg(latest.alias("_latest")).select("_latest.*")


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition across all cores before expensive per-row work, unless there are already more partitions than cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() <= parallelism else df
    )
