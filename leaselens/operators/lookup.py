"""Lookup joins that stay balanced even when the join keys are heavily skewed."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, IntegralType, StringType

from leaselens.functions.cells import col, cols
from leaselens.session import (
    get_shuffle_partitions,
    create_small_df,
    get_broadcast_threshold,
)
from leaselens.storage import checkpoint_and_measure

_SALT = "_salt"
_BYTES_PER_FIELD = 8
# Salted keys are hash partitioned, so an even spread needs several salts per partition's worth of rows.
_SALTS_PER_PARTITION = 4
# Up to this many lookup table bytes per task, use a shuffle hash join to avoid sorting the much wider input rows.
_HASHED_BYTES_PER_TASK = 32 * 2**20


@dataclass(frozen=True)
class LookupTable:
    """A materialized table with few rows per key, and its estimated size.

    A table within ``spark.sql.autoBroadcastJoinThreshold`` is broadcast. A larger one uses a shuffle
    join in which each hot key is salted in proportion to its share of the rows.
    """

    table: DataFrame
    keys: Sequence[str]
    size_bytes: int

    @classmethod
    def build(cls, table: DataFrame, keys: Sequence[str]) -> LookupTable:
        """Checkpoint a computed table and estimate its size in the same pass."""
        checkpointed, size_bytes = checkpoint_and_measure(
            table, _estimate_total_bytes(table)
        )
        return cls(checkpointed, keys, size_bytes)

    @classmethod
    def of_stored(cls, table: DataFrame, keys: Sequence[str]) -> LookupTable:
        """Wrap a table that is already cheap to re-read, estimating its size without checkpointing."""
        return cls(table, keys, table.agg(_estimate_total_bytes(table)).first()[0])

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.size_bytes <= get_broadcast_threshold(self.table.sparkSession)

    def narrowed(self, transform: Callable[[DataFrame], DataFrame]) -> LookupTable:
        """Filter or project the table, keeping the original size estimate as an upper bound."""
        return replace(self, table=transform(self.table))

    def join(
        self,
        df: DataFrame,
        how: str = "left",
        on: Sequence[Column] | None = None,
        census: DataFrame | None = None,
    ) -> DataFrame:
        """Append the table's non-key columns to ``df``, or filter ``df`` with a semi or anti join.

        ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. ``on`` gives the join key
        expressions for ``df`` and defaults to the columns named in ``keys``. Null keys never match.

        A shuffle join first counts the keys to detect skew. If ``df`` is expensive to compute, pass a
        cheaper DataFrame with the same key columns as ``census`` to count them there instead.
        """
        aliases = {key: f"_lookup_key{i}" for i, key in enumerate(self.keys)}
        table = self.table.withColumnsRenamed(aliases)
        left_keys, right_keys = list(on or cols(self.keys)), list(aliases.values())
        if self.is_small:
            table = F.broadcast(table)
        else:
            num_partitions = get_shuffle_partitions(df.sparkSession)
            df, table = _salt_hot_keys(
                df, df if census is None else census, left_keys, table, right_keys
            )
            if self.size_bytes <= num_partitions * _HASHED_BYTES_PER_TASK:
                table = table.hint("shuffle_hash")
            left_keys, right_keys = [*left_keys, F.col(_SALT)], [
                *right_keys,
                f"{_SALT}_copy",
            ]
        join_conditions = [
            value == F.col(key) for value, key in zip(left_keys, right_keys)
        ]
        return df.join(table, join_conditions, how).drop(_SALT, *right_keys)


def _salt_hot_keys(
    df: DataFrame,
    census: DataFrame,
    left_keys: Sequence[Column],
    table: DataFrame,
    right_keys: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys in ``df`` and replicate the matching lookup rows for each salt value."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    key_hash = F.xxhash64(
        *[
            value.try_cast(table.schema[key].dataType)
            for value, key in zip(left_keys, right_keys)
        ]
    )

    # A hot key has more rows than the average partition, so there are fewer hot keys than partitions.
    key_counts = census.select(key_hash.alias("hash")).rollup("hash").count()
    top_counts = dict(
        key_counts.orderBy(F.desc("count"), "hash").limit(num_partitions + 1).collect()
    )
    total = top_counts.pop(None, 0)
    hot_keys = [
        (key, _SALTS_PER_PARTITION * count * num_partitions // total)
        for key, count in top_counts.items()
        if count * num_partitions > total
    ]
    salts = F.broadcast(
        create_small_df(df.sparkSession, hot_keys, "_hot_hash bigint, _salts int")
    )

    # Use IDs to distinguish rows within a partition. Hashing every column would prevent pruning of wide columns.
    id_cols = [
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    ]
    row_hash = (
        F.hash(col(df.columns[0]).cast("string"), *cols(id_cols)).cast("long")
        + F.spark_partition_id()
    )
    salt_count = F.coalesce(F.col("_salts"), F.lit(1))
    df = df.join(salts, key_hash == F.col("_hot_hash"), "left")
    table = table.join(salts, F.xxhash64(*right_keys) == F.col("_hot_hash"), "left")
    return (
        df.withColumn(_SALT, F.pmod(row_hash, salt_count).cast("int")).drop(
            *salts.columns
        ),
        table.withColumn(
            f"{_SALT}_copy", F.explode(F.sequence(F.lit(0), salt_count - 1))
        ).drop(*salts.columns),
    )


def _estimate_total_bytes(table: DataFrame) -> Column:
    sizes = [F.lit(_BYTES_PER_FIELD * (len(table.columns) + 1)).cast("long")]
    for field in table.schema:
        if isinstance(field.dataType, (StringType, BinaryType)) or not isinstance(
            field.dataType, AtomicType
        ):
            sizes.append(
                F.coalesce(F.octet_length(col(field.name).cast("string")), F.lit(0))
            )
    return F.coalesce(F.sum(reduce(operator.add, sizes)), F.lit(0))
