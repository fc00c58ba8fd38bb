"""Deterministic splits. Assignment depends on keys and a seed, never on row order or file layout."""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaselens.functions.cells import col
from leaselens.operators.ordered import add_row_numbers

_BUCKET_BITS = 12


def in_hash_sample(key: Column, fraction: float, seed: int) -> Column:
    """Return true for about ``fraction`` of all keys. A key's assignment is stable as the table grows."""
    _validate_fraction(fraction)
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return digest < f"{math.floor(fraction * 16**8):08x}"


def exact_split(
    df: DataFrame, key: str, fraction: float, seed: int, flag_col: str
) -> DataFrame:
    """Append a flag that is true for exactly ``fraction`` of the rows, rounded up. Keys must be unique.

    The rows with the lowest hashes are selected. A histogram of the hashes locates the bucket that
    contains the cutoff, and only that bucket is sorted, so the full table is never shuffled.
    """
    _validate_fraction(fraction)
    key_hash = F.xxhash64(F.lit(seed), col(key))
    bucket = F.shiftright(key_hash, 64 - _BUCKET_BITS)
    bucket_counts = sorted(df.groupBy(bucket).count().collect())
    running_counts = list(accumulate(count for _, count in bucket_counts))
    if not running_counts:
        return df.withColumn(flag_col, F.lit(False))
    target_count = math.ceil(running_counts[-1] * Fraction(str(fraction)))
    cutoff_bucket, offset = next(
        (bucket_id, total - count)
        for (bucket_id, count), total in zip(bucket_counts, running_counts)
        if total >= target_count
    )

    candidates_df = df.filter(bucket == cutoff_bucket).select(
        key_hash.alias("draw"), col(key).alias("key")
    )
    cutoff = (
        add_row_numbers(candidates_df, ["draw", "key"], "place")
        .filter(F.col("place") == target_count - offset)
        .first()
    )
    return df.withColumn(
        flag_col,
        (key_hash < cutoff.draw)
        | ((key_hash == cutoff.draw) & (col(key) <= cutoff.key)),
    )


def assign_stratified_folds(
    df: DataFrame, key: str, label_col: str, num_folds: int, seed: int, fold_col: str
) -> DataFrame:
    """Assign each label's rows to folds round-robin, so fold sizes differ by at most one row."""
    hashed_df = df.withColumn("_draw", F.xxhash64(F.lit(seed), col(key)))
    numbered_df = add_row_numbers(hashed_df, [label_col, "_draw", key], fold_col)
    return numbered_df.withColumn(
        fold_col, (col(fold_col) % num_folds).cast("int")
    ).drop("_draw")


def _validate_fraction(fraction: float) -> None:
    if not 0 < fraction < 1:
        raise ValueError("A split's fraction lies strictly between 0 and 1")
