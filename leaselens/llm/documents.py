"""Helpers for keying documents and joining per-document results back to their rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaselens.llm.batches import utf8_bytes

OutputBuilder = Callable[[Column], Mapping[str, Column]]


def document_key() -> Column:
    """Return a composite key of ``doc_id`` and a text checksum, to distinguish rows with null or duplicate ids."""
    return F.struct("doc_id", F.hash("text").alias("checksum"))


def to_keyed_content(documents_df: DataFrame) -> DataFrame:
    """Select each document's ``key`` and its text as the binary column ``content``."""
    return documents_df.select(
        document_key().alias("key"), utf8_bytes(F.col("text")).alias("content")
    )


def digest(content: Column) -> Column:
    """Return the SHA-256 digest of the content, truncated to 16 bytes."""
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))


def unique_column_name(df: DataFrame, wanted: str) -> str:
    """Prefix ``wanted`` with underscores until it differs from every lowercased column name in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while wanted in existing_names:
        wanted = f"_{wanted}"
    return wanted


def with_outputs(
    df: DataFrame, result: Column, build_outputs: OutputBuilder
) -> DataFrame:
    """Evaluate ``result`` once per row, and add or replace the columns that ``build_outputs`` derives from it."""
    temp_col = unique_column_name(df, "result")
    return (
        df.withColumn(temp_col, result)
        .withColumns(dict(build_outputs(F.col(temp_col))))
        .drop(temp_col)
    )


def attach(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    build_outputs: OutputBuilder,
    how: str = "left",
) -> DataFrame:
    """Join ``lookup_df`` on its ``key`` column, and add or replace the columns ``build_outputs`` derives from the match."""
    left_key, right_key, match_col = (
        unique_column_name(df, name) for name in ("own_key", "other_key", "found")
    )
    packed_df = lookup_df.select(
        F.col("key").alias(right_key),
        F.struct(*lookup_df.drop("key").columns).alias(match_col),
    )
    joined_df = df.withColumn(left_key, join_key).join(
        packed_df, F.col(left_key) == F.col(right_key), how
    )
    return joined_df.withColumns(dict(build_outputs(F.col(match_col)))).drop(
        left_key, right_key, match_col
    )


def sample_labeled_documents(
    documents_df: DataFrame, labels_df: DataFrame, max_ids: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for a hash-based sample of at most ``max_ids`` ids.

    ``labels_df`` has the columns ``doc_id`` and ``label``. Labels other than 0 and 1 and ids without a document
    are ignored, and an id with both labels gets label 1. The sampled ids are broadcast to avoid shuffling text.
    """
    valid_labels_df = labels_df.filter(F.col("label").isin(0, 1)).join(
        documents_df.select("doc_id"), "doc_id", "left_semi"
    )
    deduped_df = valid_labels_df.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    # Pre-filter to about twice the sample size. Otherwise every task would send a full sample to the top-k merge.
    id_hash = F.xxhash64("doc_id")
    fraction = (2 * max_ids + 100) / max(deduped_df.count(), 1)
    sample_df = (
        deduped_df.filter(id_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(id_hash, "doc_id")
        .limit(max_ids)
    )
    return documents_df.select("doc_id", "text").join(F.broadcast(sample_df), "doc_id")
