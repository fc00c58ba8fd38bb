"""Exact substring deduplication: use suffix arrays to remove every passage that occurs more than once.

A single suffix array for the whole corpus would have to be built by one task. Instead, the corpus is
partitioned by content so that identical passages are co-located in the same shard:

1. Each window of ``min_bytes`` gets an anchor (minimizer), the minimum hash of its shorter substrings.
   Identical windows have identical anchors, so windows whose anchor occurs only once are pruned.
2. Each anchor gets a partition key, ``home``, derived from one of its occurrences. Consecutive windows with
   the same partition key are extracted as one chunk, and identical chunks are deduplicated and counted.
3. Each task sorts the suffixes of its shard by external induced sorting. Adjacent suffixes with a common
   prefix of at least ``min_bytes`` are duplicates.

To handle skew, chunks whose anchor is too frequent for one shard are processed recursively with longer,
more selective anchors. Hashes are used only for routing; the suffix sort compares the actual text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaselens.llm.arrays import (
    sliding_uint64,
    ngram_hashes,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
    mix64,
    sliding_min,
    find_true_runs,
)
from leaselens.llm.batches import ColumnBatch, flat_map_texts, iter_text_slices
from leaselens.llm.documents import attach, digest, document_key, to_keyed_content
from leaselens.llm.induced_sort import iter_suffixes_descending
from leaselens.llm.scratch import ScratchStore, checkpoint_for_join, scratch_space
from leaselens.llm.spans import merge_spans, array_or_empty, remove_spans_as_text
from leaselens.llm.spilling import SpillingPriorityQueue, SpillWorkspace
from leaselens.storage import get_mounted_path

_WINDOWS_PER_HASH_BATCH = 2**16
_WINDOWS_PER_CHUNK = 2**12
_MIN_SHARD_BYTES = 2**18
# Shard encoding: 0 is the end-of-text sentinel, 1 terminates a chunk, and byte values start at 2.
_PIECE_END, _FIRST_BYTE = 1, 2


@dataclass(frozen=True)
class SuffixDedup:
    """Finds byte spans covered by a substring of length ``min_bytes`` that also occurs at another position.

    All occurrences are reported, including the first, overlapping ones and those within a single text.
    Matches never cross document boundaries. Null, empty and short texts have no duplicates. Every row counts
    as an occurrence regardless of its id, so duplicate rows match each other. Empty input gives empty output.

    The other settings affect only the execution plan. ``shard_bytes`` is the target shard size, and anchors
    that occur more than ``crowd`` times are treated as skewed and split further. A shard that exceeds the
    ``workspace`` budget spills to its folder, which defaults to shared storage if that is a mounted file system.
    """

    min_bytes: int = 200
    shard_bytes: int = 4 * 2**20
    crowd: int = 1024
    workspace: SpillWorkspace = SpillWorkspace()

    def __post_init__(self) -> None:
        if self.min_bytes < 1:
            raise ValueError("A repeat is at least one byte long")

    def mark(self, documents: DataFrame) -> DataFrame:
        """Add ``repeated_spans``, the maximal spans of duplicated bytes in each UTF-8 text."""
        duplicates = self._find(documents)
        return attach(
            documents,
            document_key(),
            duplicates,
            lambda match: {"repeated_spans": array_or_empty(match["spans"])},
        )

    def remove(self, documents: DataFrame) -> DataFrame:
        """Remove duplicate spans from ``text``, including partially covered characters. All rows are preserved."""
        duplicates = self._find(documents)
        text = F.col("text")
        return attach(
            documents,
            document_key(),
            duplicates,
            lambda match: {"text": remove_spans_as_text(text, match["spans"])},
        )

    def _find(self, documents: DataFrame) -> DataFrame:
        anchor_sizes = sorted(
            {
                -(-self.min_bytes // 3),
                self.min_bytes - self.min_bytes // 12,
                self.min_bytes,
            }
        )
        with scratch_space(documents.sparkSession, "suffix-dedup") as scratch:
            return checkpoint_for_join(
                merge_spans(
                    self._repeats(to_keyed_content(documents), anchor_sizes, scratch)
                )
            )

    def _repeats(
        self, texts: DataFrame, anchor_sizes: Sequence[int], scratch: ScratchStore
    ) -> DataFrame:
        """Return spans that together cover all duplicate substrings in the ``key`` and ``content`` rows."""
        chunks = scratch.table(self._cut_pieces(texts, anchor_sizes[0], scratch))
        chunk_counts = scratch.table(
            chunks.groupBy(F.col("piece").alias("key"), "home", "content").count()
        )
        size = F.length("content").cast("long")
        non_skewed, skewed = (
            chunk_counts.filter(F.col("home").isNull() == is_skewed)
            for is_skewed in (False, True)
        )

        duplicates = chunk_counts.filter(F.col("count") > 1).select(
            "key", F.lit(0).alias("start"), size.alias("stop")
        )
        duplicates = duplicates.union(
            scratch.table(self._search_shards(non_skewed, scratch))
        )
        if not skewed.isEmpty():
            duplicates = duplicates.union(
                self._repeats(
                    skewed.select("key", "content"), anchor_sizes[1:], scratch
                )
            )
        spans_by_chunk = scratch.table(
            merge_spans(duplicates).withColumnRenamed("key", "piece")
        )
        relative_spans = chunks.join(spans_by_chunk, "piece").select(
            "key", "offset", F.inline("spans")
        )
        return relative_spans.select(
            "key",
            *[
                (F.col("offset") + F.col(bound)).alias(bound)
                for bound in ("start", "stop")
            ],
        )

    def _cut_pieces(
        self, texts: DataFrame, anchor_bytes: int, scratch: ScratchStore
    ) -> DataFrame:
        """Extract candidate chunks that may contain duplicates. Chunks with a skewed anchor have a null ``home``."""
        find_runs = partial(
            _find_anchor_runs, length=self.min_bytes, anchor_bytes=anchor_bytes
        )
        runs = scratch.table(
            flat_map_texts(
                texts, find_runs, "anchor bigint, start int, size int, echoes boolean"
            )
        )

        # A full-window anchor needs no skew limit: its windows are identical and deduplicate to one chunk.
        fits_in_shard = (F.count("*") <= self.crowd) | F.lit(
            anchor_bytes == self.min_bytes
        )
        partition_key = F.min(
            F.hash("key", F.floor(F.col("start") / _WINDOWS_PER_CHUNK))
        )
        is_repeated = (F.count("*") > 1) | F.bool_or("echoes")
        anchors = runs.groupBy("anchor").agg(
            F.when(fits_in_shard, partition_key).alias("home"),
            is_repeated.alias("recurs"),
        )
        repeated_anchors = scratch.table(anchors.filter("recurs").drop("recurs"))

        sorted_runs = F.sort_array(F.collect_set(F.struct("start", "size", "home")))
        candidates = scratch.table(
            runs.join(repeated_anchors, "anchor")
            .groupBy("key")
            .agg(sorted_runs.alias("runs"))
        )
        extract_chunks = partial(_extract_run_chunks, length=self.min_bytes)
        schema = "offset int, home int, content binary"
        chunks = flat_map_texts(
            texts.join(candidates, "key"), extract_chunks, schema, ("content", "runs")
        )
        return chunks.withColumn("piece", digest(F.col("content")))

    def _search_shards(self, chunks: DataFrame, scratch: ScratchStore) -> DataFrame:
        total_bytes = chunks.agg(F.sum(F.length("content"))).first()[0] or 0
        parallelism = chunks.sparkSession.sparkContext.defaultParallelism
        num_shards = 1 + max(
            total_bytes // self.shard_bytes,
            min(parallelism - 1, total_bytes // _MIN_SHARD_BYTES),
        )
        space = replace(
            self.workspace,
            folder=self.workspace.folder or get_mounted_path(scratch.folder),
        )
        partitioned = chunks.repartitionById(
            num_shards, F.pmod(F.hash("home"), F.lit(num_shards))
        ).select("key", "content")
        find_duplicates = partial(
            _find_duplicate_spans, length=self.min_bytes, space=space
        )
        return partitioned.mapInArrow(
            find_duplicates, "key binary, start bigint, stop bigint"
        )


def _find_anchor_runs(
    texts: Sequence[bytes], length: int, anchor_bytes: int
) -> Iterator[ColumnBatch]:
    """Yield runs of consecutive windows that share an anchor. ``echoes`` flags anchors repeated within their run."""
    content = b"".join(texts)
    offsets = sizes_to_offsets([len(text) for text in texts])
    boundaries = np.concatenate([offsets, offsets - length + 1])
    word_bytes = min(anchor_bytes, 8)
    for batch_start in range(0, len(content) - length + 1, _WINDOWS_PER_HASH_BATCH):
        batch = content[
            batch_start : batch_start + _WINDOWS_PER_HASH_BATCH + length - 1
        ]
        word_hashes = mix64(
            sliding_uint64(batch)[: len(batch) - word_bytes + 1]
            << (64 - 8 * word_bytes)
        )
        hashes = ngram_hashes(word_hashes, anchor_bytes, word_bytes)
        anchors = sliding_min(hashes, length - anchor_bytes + 1)

        is_run_start = run_start_mask(anchors)
        is_run_start[
            boundaries[
                (boundaries >= batch_start) & (boundaries < batch_start + len(anchors))
            ]
            - batch_start
        ] = True
        run_starts = np.flatnonzero(is_run_start)
        sizes = np.diff(run_starts, append=len(anchors))
        has_repeat = np.logical_or.reduceat(
            (hashes[length - anchor_bytes :] == anchors) & ~is_run_start, run_starts
        )
        rows = offsets.searchsorted(batch_start + run_starts, "right") - 1
        runs = {
            "row": rows,
            "anchor": anchors[run_starts],
            "start": batch_start + run_starts - offsets[rows],
        }
        within_text = batch_start + run_starts + length <= offsets[rows + 1]
        yield {
            name: values[within_text]
            for name, values in {**runs, "size": sizes, "echoes": has_repeat}.items()
        }


def _extract_run_chunks(
    texts: Sequence[bytes], runs: pa.ListArray, length: int
) -> Iterator[ColumnBatch]:
    """Merge adjacent runs that share a partition key and extract their text in chunks of bounded length."""
    rows = np.repeat(np.arange(len(texts)), pc.list_value_length(runs).to_numpy())
    starts, sizes, partition_keys = runs.flatten().flatten()
    starts = starts.to_numpy()
    sizes = sizes.to_numpy()
    is_group_start = run_start_mask(rows)
    is_group_start[1:] |= starts[1:] != (starts + sizes)[:-1]
    is_group_start[1:] |= (
        pc.not_equal(partition_keys[1:], partition_keys[:-1])
        .fill_null(True)
        .to_numpy(zero_copy_only=False)
    )
    group_starts = np.flatnonzero(is_group_start)
    window_counts = np.add.reduceat(sizes, group_starts)

    chunk_counts = -(-window_counts // _WINDOWS_PER_CHUNK)
    offsets = concat_ranges(starts[group_starts], chunk_counts, _WINDOWS_PER_CHUNK)
    stops = (
        np.minimum(
            offsets + _WINDOWS_PER_CHUNK,
            np.repeat(starts[group_starts] + window_counts, chunk_counts),
        )
        + length
        - 1
    )
    run_indices = np.repeat(group_starts, chunk_counts)
    contents = [
        texts[row][start:stop]
        for row, start, stop in zip(rows[run_indices], offsets, stops)
    ]
    yield {
        "row": rows[run_indices],
        "offset": offsets,
        "home": partition_keys.take(run_indices),
        "content": contents,
    }


def _find_duplicate_spans(
    batches: Iterator[pa.RecordBatch], length: int, space: SpillWorkspace
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of each chunk covered by windows that occur more than once in the shard."""
    text, groups = _read_shard(batches, space)
    is_duplicate = space.zeros(len(text), bool)
    positions = np.zeros(1, np.int64)
    for block in iter_suffixes_descending(text, _FIRST_BYTE + 256, space):
        positions = np.append(positions[-1:], block.positions)
        matches = np.flatnonzero(block.shared >= length)
        is_duplicate[positions[matches]] = is_duplicate[positions[matches + 1]] = True

    for keys, offsets in groups:
        is_duplicate[
            concat_ranges(offsets[1:] - length, np.full(len(keys), length))
        ] = False
        starts, stops = (
            offsets[0] + bounds
            for bounds in find_true_runs(is_duplicate[offsets[0] : offsets[-1]])
        )
        chunk_indices = offsets.searchsorted(starts, "right") - 1
        spans = {
            "start": starts - offsets[chunk_indices],
            "stop": stops - offsets[chunk_indices] + length - 1,
        }
        yield pa.record_batch({"key": keys.take(chunk_indices), **spans})


def _read_shard(
    batches: Iterator[pa.RecordBatch], space: SpillWorkspace
) -> tuple[np.ndarray, list[tuple[pa.Array, np.ndarray]]]:
    """Concatenate a shard's chunks into one symbol array and return it with each group's keys and offsets."""
    buffer = SpillingPriorityQueue(space, 2, np.uint16)
    groups = []
    size = 0
    for batch in batches:
        for _, (contents, keys) in iter_text_slices(batch["content"], batch["key"]):
            offsets = sizes_to_offsets([len(content) + 1 for content in contents])
            symbols = np.frombuffer(b" ".join([*contents, b""]), np.uint8) + np.uint16(
                _FIRST_BYTE
            )
            symbols[offsets[1:] - 1] = _PIECE_END
            buffer.push(np.stack([np.zeros_like(symbols), symbols]))
            groups.append((pa.concat_arrays([keys]), size + offsets))
            size += len(symbols)
    text = space.zeros(size + 1, np.uint16)
    for block in space.blocks(size):
        text[block] = buffer.pop(1, space.block)[1]
    return text, groups
