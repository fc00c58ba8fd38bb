"""Out-of-fold features: each row's features are computed only from rows in the other folds.

A single aggregation or search covers all folds, which avoids fitting once per fold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaselens.functions.aggregates import Stats, Summary
from leaselens.functions.cells import col, cols, alias_columns
from leaselens.operators.grid import RadiusNeighborhood
from leaselens.operators.groups import SUPPORT, FrequencyThreshold
from leaselens.operators.lookup import LookupTable
from leaselens.operators.neighbors import neighbor_stats


def neighbor_stats_out_of_fold(
    df: DataFrame,
    history: DataFrame,
    fold_col: str,
    num_folds: int,
    area: RadiusNeighborhood,
    stats: Stats,
) -> DataFrame:
    """Append statistics of each row's neighbors in the other folds. Folds are numbered from 0."""
    masked_cols, fold_stats = {}, {}
    for fold_id in range(num_folds):
        for name, stat in stats.items():
            masked_name = f"_outside{fold_id}_{stat.column}"
            masked_cols[masked_name] = F.when(
                col(fold_col) != fold_id, col(stat.column)
            )
            fold_stats[f"_for{fold_id}_{name}"] = stat._replace(column=masked_name)
    features = {
        name: F.get(
            F.array(*[col(f"_for{i}_{name}") for i in range(num_folds)]), col(fold_col)
        )
        for name in stats
    }
    return (
        neighbor_stats(df, history.withColumns(masked_cols), area, fold_stats)
        .withColumns(features)
        .drop(*fold_stats)
    )


def group_stats_out_of_fold(
    df: DataFrame,
    history: DataFrame,
    fold_col: str,
    num_folds: int,
    threshold: FrequencyThreshold,
    stats: Stats,
    census: DataFrame | None = None,
) -> DataFrame:
    """Append each row's group encoding fitted on the other folds, with a pooled fallback for rare keys."""
    summary = Summary(stats, history.schema)
    if not summary.has_only_totals:
        raise ValueError("Out-of-fold encodings take statistics made of totals")
    keys = [threshold.key, fold_col]
    other_folds = F.array_remove(
        F.sequence(F.lit(0), F.lit(num_folds - 1)), col(fold_col).cast("int")
    )
    fold_totals = history.groupBy(*cols(keys)).agg(
        threshold.support(history), *summary.totals_of_rows()
    )
    out_of_fold = fold_totals.withColumn(fold_col, F.explode(other_folds)).groupBy(
        *cols(keys)
    )
    groups = LookupTable.build(
        out_of_fold.agg(F.sum(SUPPORT).alias(SUPPORT), *summary.totals_of_totals()),
        keys,
    )

    result_cols = alias_columns(summary.results)
    frequent_lookup = groups.narrowed(
        lambda table: table.filter(threshold.holds()).select(*cols(keys), *result_cols)
    )
    rare_by_fold = groups.table.filter(~threshold.holds()).groupBy(
        col(fold_col).alias("_pool_fold")
    )
    fallbacks = rare_by_fold.agg(*summary.totals_of_totals()).select(
        "_pool_fold", F.struct(*result_cols).alias("_pool")
    )
    joined = frequent_lookup.join(df, census=census)
    joined = joined.join(
        F.broadcast(fallbacks), col(fold_col) == F.col("_pool_fold"), "left"
    )
    encoded_cols = {name: F.coalesce(col(name), F.col("_pool")[name]) for name in stats}
    return joined.withColumns(encoded_cols).drop("_pool_fold", "_pool")
