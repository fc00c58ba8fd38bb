"""Utilities for merging, measuring and removing half-open text spans."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaselens.llm.batches import ColumnBatch, per_text, utf8_bytes


def merge_spans(spans: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate ``key``, ``start`` and ``stop`` rows into one row per key with sorted, merged ``spans``.

    Rows with a null start contribute only to ``aggregates``.
    """
    span = F.when(F.col("start").isNotNull(), F.struct("start", "stop"))
    grouped = spans.groupBy("key").agg(F.collect_set(span).alias("spans"), *aggregates)
    with_bounds = grouped.withColumns(
        {bound: F.sort_array(F.col("spans")[bound]) for bound in ("start", "stop")}
    )
    return with_bounds.withColumn("spans", maximal_spans("start", "stop")).drop(
        "start", "stop"
    )


def maximal_spans(starts_col: str, stops_col: str) -> Column:
    """Merge overlapping or adjacent spans, given independently sorted array columns of starts and stops.

    A new span begins wherever a start is greater than the previous stop.
    """
    merged_starts = F.filter(
        starts_col,
        lambda start, i: F.coalesce(start > F.get(stops_col, i - 1), F.lit(True)),
    )
    merged_stops = F.filter(
        stops_col,
        lambda stop, i: F.coalesce(F.get(starts_col, i + 1) > stop, F.lit(True)),
    )
    return F.zip_with(
        merged_starts,
        merged_stops,
        lambda start, stop: F.struct(start.alias("start"), stop.alias("stop")),
    )


def array_or_empty(items: Column) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(items, F.array())


def total_length(spans: Column) -> Column:
    """Return the total length of an array of disjoint spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )


def remove_spans_as_bytes(text: Column, spans: Column) -> Column:
    """Remove sorted, disjoint byte spans from a text and return the remaining UTF-8 bytes."""

    def remove_spans(texts: Sequence[bytes], span_lists: pa.Array) -> ColumnBatch:
        return {
            "kept": [
                b"".join(parts) for parts in _split_around_spans(texts, span_lists)
            ]
        }

    return _apply_span_removal(text, spans, remove_spans, "kept binary").otherwise(
        utf8_bytes(text)
    )


def remove_spans_as_text(text: Column, spans: Column) -> Column:
    """Remove sorted, disjoint byte spans from a text, dropping partially covered characters and preserving nulls."""

    def remove_spans(texts: Sequence[bytes], span_lists: pa.Array) -> ColumnBatch:
        remaining = [
            "".join(part.decode(errors="ignore") for part in parts)
            for parts in _split_around_spans(texts, span_lists)
        ]
        return {"kept": remaining}

    return _apply_span_removal(text, spans, remove_spans, "kept string").otherwise(text)


def _apply_span_removal(
    text: Column, spans: Column, remove_fn: Callable[..., ColumnBatch], schema: str
) -> Column:
    """Apply ``remove_fn`` to texts that have spans, without serializing the other texts to Python."""
    has_spans = F.size(spans) > 0
    return F.when(
        has_spans,
        per_text(remove_fn, schema, utf8_bytes(F.when(has_spans, text)), spans)["kept"],
    )


def _split_around_spans(
    texts: Sequence[bytes], span_lists: pa.Array
) -> Iterator[list[bytes]]:
    for text, spans in zip(texts, span_lists.to_pylist()):
        boundaries = [
            0,
            *(span[bound] for span in spans or () for bound in ("start", "stop")),
            len(text),
        ]
        yield [
            text[start:stop] for start, stop in zip(boundaries[0::2], boundaries[1::2])
        ]
