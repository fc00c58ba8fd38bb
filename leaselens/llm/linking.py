"""Verify near-duplicate candidates on their full shingle sets and group them into connected components."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaselens.llm.batches import (
    ColumnBatch,
    flat_map_texts,
    per_text,
    iter_text_slices,
)
from leaselens.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    local_connected_components,
)
from leaselens.llm.scratch import ScratchStore
from leaselens.llm.shingles import Shingles, JaccardSimilarity
from leaselens.session import get_shuffle_partitions

# Approximate maximum block size. The fixed per-text overhead also caps a block at about 1,024 texts.
_BLOCK_BYTES, _BYTES_PER_TEXT = 2**22, 2**12
_MIN_BLOCK_TEXTS = 128
_TILE_KEYS = ("crowd", "row", "column")
_TILES_PER_BATCH = 256


class NearDuplicateLinker:
    """Finds connected components of near duplicates in ``texts``, a DataFrame of ``node`` and ``content``.

    Verifying a few candidate pairs per text connects most of each component at linear cost. The rest is
    resolved exactly: in any bucket that still spans multiple components, texts outside the largest one
    are compared with all other texts. Comparisons run on blocks of bounded size and emit one edge per
    component rather than all matching pairs. Candidate groups (the ``crowd`` column) with more than
    ``pruned_from`` texts are first pruned of texts with too many unique shingles to match any other.
    """

    def __init__(
        self,
        texts: DataFrame,
        similarity: JaccardSimilarity,
        scratch: ScratchStore,
        pruned_from: int = 1024,
    ) -> None:
        self._texts = texts
        self._similarity = similarity
        self._scratch = scratch
        self._pruned_from = pruned_from

    def components(
        self, candidate_pairs: DataFrame, bucket_members: DataFrame
    ) -> DataFrame:
        """Return each linked ``node`` with its ``component``, identified by the component's minimum node ID.

        ``candidate_pairs`` has columns ``node`` and ``other``; ``bucket_members`` has ``bucket`` and ``node``.
        The result is equivalent to comparing all candidate pairs and all pairs that share a bucket.
        """
        initial_components = connected_components(
            self._confirm(candidate_pairs), self._scratch
        )
        groups = self._open_crowds(bucket_members, initial_components)
        if groups.isEmpty():
            return initial_components
        return connected_components(
            initial_components.toDF("node", "other").union(
                self._compare_blocks(groups)
            ),
            self._scratch,
        )

    def _confirm(self, pairs: DataFrame) -> DataFrame:
        with_texts = pairs.join(self._texts, "node").join(
            self._texts.toDF("other", "other_content"), "other"
        )
        verify_pairs = partial(_verify_pairs, similarity=self._similarity)
        result = per_text(
            verify_pairs, "similar boolean", F.col("content"), F.col("other_content")
        )
        return with_texts.select(
            "node", "other", result["similar"].alias("similar")
        ).filter("similar")

    def _open_crowds(
        self, bucket_members: DataFrame, components: DataFrame
    ) -> DataFrame:
        """Return the texts in multi-component buckets, grouped by each bucket's largest component (``crowd``)."""
        assignments = bucket_members.join(components, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
        assignments = self._scratch.table(assignments)
        largest = F.max_by("component", F.struct("count", "component")).alias("crowd")
        buckets = (
            assignments.groupBy("bucket", "component")
            .count()
            .groupBy("bucket")
            .agg(largest, F.count("*").alias("n"))
        )
        unresolved = self._scratch.table(buckets.filter(F.col("n") > 1).drop("n"))
        return self._scratch.table(
            assignments.join(unresolved, "bucket")
            .drop("bucket")
            .distinct()
            .join(self._texts, "node")
        )

    def _compare_blocks(self, groups: DataFrame) -> DataFrame:
        """Find edges by comparing each block outside a group's dominant component with itself and all later blocks."""
        layouts = self._lay_out(groups)
        large_groups = layouts.filter(F.col("texts") > self._pruned_from)
        if not large_groups.isEmpty():
            groups = groups.withColumn("text", F.xxhash64("content"))
            prunable = self._hopeless(groups.join(large_groups, "crowd", "left_semi"))
            groups = self._scratch.table(
                groups.join(prunable, ["crowd", "text"], "left_anti")
            )
            layouts = self._lay_out(groups)

        block, other_block, n_outer, n_inner = map(
            F.col, ("block", "other_block", "outer_blocks", "inner_blocks")
        )
        block_id = F.when(
            _is_outside_dominant_component(), F.pmod(F.hash("node"), n_outer)
        ).otherwise(n_outer + F.pmod(F.hash("node"), n_inner))
        paired_blocks = F.sequence(
            F.lit(0), F.when(block < n_outer, n_outer + n_inner).otherwise(n_outer) - 1
        )
        replicated = (
            groups.join(layouts, "crowd")
            .withColumn("block", block_id)
            .withColumn("other_block", F.explode(paired_blocks))
        )
        tiles = replicated.select(
            "crowd",
            F.least(block, other_block).alias("row"),
            F.greatest(block, other_block).alias("column"),
            (block <= other_block).alias("left"),
            (block >= other_block).alias("right"),
            "component",
            "content",
        )
        # Set the partition count explicitly: tiles are small but CPU-heavy, and Spark sizes tasks by bytes.
        partitioned = tiles.repartition(
            get_shuffle_partitions(groups.sparkSession), *_TILE_KEYS
        ).sortWithinPartitions(*_TILE_KEYS)
        return partitioned.mapInArrow(
            partial(_link_tiles, similarity=self._similarity), EDGE_SCHEMA
        )

    def _lay_out(self, groups: DataFrame) -> DataFrame:
        """Choose block counts per group that bound task memory and, for large groups, maximize parallelism."""
        target_blocks = math.isqrt(get_shuffle_partitions(groups.sparkSession))

        def count_blocks(condition: Column) -> Column:
            by_size = (
                F.sum(F.when(condition, F.length("content") + _BYTES_PER_TEXT))
                / _BLOCK_BYTES
            )
            return F.ceil(
                F.greatest(
                    by_size,
                    F.least(
                        F.count_if(condition) / _MIN_BLOCK_TEXTS, F.lit(target_blocks)
                    ),
                )
            )

        layouts = groups.groupBy("crowd").agg(
            F.count("*").alias("texts"),
            count_blocks(_is_outside_dominant_component()).alias("outer_blocks"),
            count_blocks(~_is_outside_dominant_component()).alias("inner_blocks"),
        )
        return self._scratch.table(layouts.filter(F.col("outer_blocks") > 0))

    def _hopeless(self, groups: DataFrame) -> DataFrame:
        """Return texts that miss the threshold even in the best case: a minimal set with all their shared shingles."""
        explode_shingles = partial(_explode_shingles, similarity=self._similarity)
        shingles = flat_map_texts(
            groups.select("crowd", "text", "content"),
            explode_shingles,
            "size bigint, shingle bigint",
        )
        text_if_unique = F.when(F.count("*") == 1, F.min("text")).alias("text")
        shingle_stats = shingles.groupBy("crowd", "shingle").agg(
            text_if_unique, F.min("size").alias("size")
        )
        unique_counts = self._scratch.table(
            shingle_stats.groupBy("crowd", "text", "size").count()
        )
        min_sizes = self._scratch.table(
            unique_counts.groupBy("crowd").agg(F.min("size").alias("least_size"))
        )
        max_overlap = F.col("size") - F.col("count")
        can_match = self._similarity.holds(
            max_overlap, F.col("size"), F.greatest(max_overlap, "least_size")
        )
        return unique_counts.join(min_sizes, "crowd").filter(~can_match)


def _is_outside_dominant_component() -> Column:
    return F.col("component") != F.col("crowd")


def _verify_pairs(
    texts: Sequence[bytes], others: pa.Array, similarity: JaccardSimilarity
) -> ColumnBatch:
    left, right = (
        similarity.shingles(side).distinct() for side in (texts, others.to_pylist())
    )
    overlaps = [
        len(np.intersect1d(*pair, assume_unique=True))
        for pair in zip(left.split(), right.split())
    ]
    return {"similar": similarity.holds(np.array(overlaps), left.sizes, right.sizes)}


def _explode_shingles(
    texts: Sequence[bytes], similarity: JaccardSimilarity
) -> Iterator[ColumnBatch]:
    hashes, sizes = similarity.shingles(texts).distinct()
    yield {
        "row": np.repeat(np.arange(len(texts)), sizes),
        "size": np.repeat(sizes, sizes),
        "shingle": hashes,
    }


class _TileMember(NamedTuple):
    """A text in a tile (a pair of blocks), flagged as being on the left side, the right side or both."""

    tile: tuple[int, ...]
    left: bool
    right: bool
    component: int
    shingles: np.ndarray


def _link_tiles(
    batches: Iterator[pa.RecordBatch], similarity: JaccardSimilarity
) -> Iterator[pa.RecordBatch]:
    """Yield the near-duplicate edges within each tile. Most tiles are tiny, so input and output are batched."""
    tiles = groupby(_members(batches, similarity), attrgetter("tile"))
    edge_tables = (_link_tile(members, similarity) for _, members in tiles)
    while chunk := list(islice(edge_tables, _TILES_PER_BATCH)):
        yield from pa.concat_tables(chunk).combine_chunks().to_batches()


def _members(
    batches: Iterator[pa.RecordBatch], similarity: JaccardSimilarity
) -> Iterator[_TileMember]:
    for batch in batches:
        columns = batch.select(
            ["content", "left", "right", "component", *_TILE_KEYS]
        ).columns
        for _, (texts, *metadata) in iter_text_slices(*columns):
            left, right, components, *tile_keys = (
                column.to_numpy(zero_copy_only=False).tolist() for column in metadata
            )
            yield from map(
                _TileMember,
                zip(*tile_keys),
                left,
                right,
                components,
                similarity.shingles(texts).distinct().split(),
            )


def _link_tile(
    members: Iterable[_TileMember], similarity: JaccardSimilarity
) -> pa.Table:
    _, *metadata, shingles = zip(*members)
    left, right, components = map(np.array, metadata)
    shingle_sets = Shingles(
        np.concatenate(shingles), np.array([len(hashes) for hashes in shingles])
    )
    is_similar = similarity.holds(
        shingle_sets.overlaps(left, right),
        shingle_sets.sizes[left, None],
        shingle_sets.sizes[right],
    )
    rows, columns = np.nonzero(
        is_similar & (components[left, None] != components[right])
    )
    return local_connected_components(
        components[left][rows], components[right][columns]
    )
