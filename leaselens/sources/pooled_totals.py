"""Incrementally maintained counts and sums per key, plus pooled totals across all rare keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaselens.functions.cells import col, alias_columns
from leaselens.operators.groups import SUPPORT, FrequencyThreshold, GroupEncoding
from leaselens.operators.lookup import LookupTable
from leaselens.sources.buckets import BUCKET, key_bucket, build_bucket_filter
from leaselens.sources.store import Store
from leaselens.storage import checkpoint


@dataclass(frozen=True)
class PooledTotals:
    """Per-key and pooled tables in ``outputs``, with ``{measure}_count`` and ``{measure}_sum`` for each measure.

    Sums must be decimals or integers so that subtracting a key's totals from the pool is exact.
    """

    outputs: Store
    keys_table: str
    pool_table: str
    frequent: FrequencyThreshold
    measures: Sequence[str]

    def put(self, totals: DataFrame) -> None:
        """Upsert per-key totals and update the pool, reading only the affected buckets."""
        key = self.frequent.key
        total_columns = self._names
        with_support = totals.select(
            key, *total_columns, col(f"{self.frequent.counted}_count").alias(SUPPORT)
        )
        updates = with_support.withColumns(
            {"is_frequent": self.frequent.holds(), BUCKET: key_bucket(key)}
        ).drop(SUPPORT)
        updates = checkpoint(updates)
        pool_rows = updates.filter(~F.col("is_frequent")).select(*total_columns)
        if self.keys_table in self.outputs:
            retractions = (
                self._stored(updates)
                .filter(~F.col("is_frequent"))
                .select(*[-col(name) for name in total_columns])
            )
            pool_rows = pool_rows.union(retractions).union(
                self.outputs.read(self.pool_table).select(*total_columns)
            )
        pool = pool_rows.agg(*self._sums()).withColumns(
            {measure: _mean(measure) for measure in self.measures}
        )
        self.outputs.write_together(
            lambda: self.outputs.replace(self.pool_table, pool),
            lambda: self.outputs.upsert(self.keys_table, updates, [key]),
        )

    def add(self, increments: DataFrame) -> None:
        """Add ``increments`` to the stored totals. Multiple rows per key are allowed."""
        increments = increments.select(self.frequent.key, *self._names)
        if self.keys_table in self.outputs:
            increments = increments.union(
                self._stored(increments).select(increments.columns)
            )
        self.put(increments.groupBy(self.frequent.key).agg(*self._sums()))

    def mean_encoding(self, measures: Mapping[str, str]) -> GroupEncoding:
        """Build a mean encoding that falls back to the pooled means. ``measures`` maps output names to measures."""
        means = alias_columns(
            {name: _mean(measure) for name, measure in measures.items()}
        )
        key_means = (
            self.outputs.read(self.keys_table)
            .filter("is_frequent")
            .select(self.frequent.key, *means)
        )
        pooled_means = self.outputs.read(self.pool_table).select(*means).first()
        return GroupEncoding(
            LookupTable.of_stored(key_means, [self.frequent.key]), pooled_means.asDict()
        )

    @property
    def _names(self) -> list[str]:
        return [
            f"{measure}_{suffix}"
            for measure in self.measures
            for suffix in ("count", "sum")
        ]

    def _sums(self) -> list[Column]:
        return [F.sum(name).alias(name) for name in self._names]

    def _stored(self, wanted: DataFrame) -> DataFrame:
        key = self.frequent.key
        bucket_rows = self.outputs.read(
            self.keys_table, build_bucket_filter(wanted, key_bucket(key))
        )
        return bucket_rows.join(
            wanted.select(col(key).alias("_wanted")),
            col(key).eqNullSafe(col("_wanted")),
            "left_semi",
        )


def _mean(measure: str) -> Column:
    return F.try_divide(col(f"{measure}_sum").cast("double"), col(f"{measure}_count"))
