"""Group near-duplicate documents with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree sorts the documents by a signature of MinHash digits. The more similar two documents are, the
longer their common signature prefix. A document's search region in a tree is the deepest subtree that
still contains enough neighbors: deep when it has many near duplicates, shallow otherwise. Its
candidates are the neighbors with the longest common prefixes across all trees.

Regions are never shallower than the root depth, at which near duplicates share a bucket in at least one
tree with high probability. Documents in a root bucket that the candidate pairs leave unconnected are
compared exactly, so the number of candidates affects only performance, never the result.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaselens.llm.arrays import mix64
from leaselens.llm.batches import ColumnBatch, to_list_array, per_text, utf8_bytes
from leaselens.llm.documents import attach, unique_column_name
from leaselens.llm.linking import NearDuplicateLinker
from leaselens.llm.scratch import ScratchStore, checkpoint_for_join, scratch_space
from leaselens.llm.shingles import JaccardSimilarity, band_keys
from leaselens.storage import checkpoint

# Number of one-byte signature digits after the root prefix. They are packed into one integer sort key.
_PATH_DIGITS = 8
_MIN_RECALL_PER_TREE = 0.4
_SORT_BATCH_SIZE = 512


@dataclass(frozen=True)
class LshForest:
    """Links near-duplicate documents according to ``similarity`` and groups them into connected components.

    The number of trees is chosen so that a pair exactly at the threshold is missed with probability at
    most ``miss_rate``. Every edge is verified on the full shingle sets.

    IDs must be integers. Texts that are null or have no words are never linked. Neither are rows with a
    null ID, which get a null component. Rows sharing an ID count as one document, which can match on any
    of their texts. Texts are never truncated. Empty input produces empty output.
    """

    similarity: JaccardSimilarity = JaccardSimilarity()
    miss_rate: float = 1e-6
    neighbors: int = 3

    @property
    def root_depth(self) -> int:
        """Number of leading digits two signatures must share to fall into the same bucket."""
        depths = range(1, _PATH_DIGITS + 1)
        return max(
            (
                depth
                for depth in depths
                if self.similarity.threshold**depth >= _MIN_RECALL_PER_TREE
            ),
            default=1,
        )

    @property
    def trees(self) -> int:
        """Number of trees needed to stay within ``miss_rate``."""
        tree_miss_rate = 1 - self.similarity.threshold**self.root_depth
        return (
            math.ceil(math.log(self.miss_rate, tree_miss_rate)) if tree_miss_rate else 1
        )

    def group(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (minimum connected ID) and ``kept`` flag."""
        with scratch_space(documents.sparkSession, "lsh-forest") as scratch:
            return checkpoint(self._group(documents, scratch))

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Keep the document with the lowest ID in each group, and drop duplicate rows with the same ID and text."""
        with scratch_space(documents.sparkSession, "lsh-forest") as scratch:
            by_id = self._group(documents, scratch).groupBy(
                F.struct("doc_id").alias("key")
            )
            id_flags = by_id.agg(
                F.bool_and("kept").alias("kept"), (F.count("*") > 1).alias("repeated")
            )
            duplicate_ids = checkpoint_for_join(
                id_flags.filter(~F.col("kept") | F.col("repeated"))
            )
        keep_col = unique_column_name(documents, "kept")
        flagged = attach(
            documents,
            F.struct("doc_id"),
            duplicate_ids,
            lambda match: {keep_col: match["kept"]},
        )
        deduplicated = flagged.filter(F.col(keep_col).isNull())
        if not duplicate_ids.filter("kept").isEmpty():
            deduplicated = deduplicated.union(
                flagged.filter(keep_col).dropDuplicates(["doc_id", "text"])
            )
        return deduplicated.drop(keep_col)

    def _group(self, documents: DataFrame, scratch: ScratchStore) -> DataFrame:
        texts = documents.select(
            F.col("doc_id").cast("long").alias("node"),
            utf8_bytes(F.col("text")).alias("content"),
        )
        compute_signatures = partial(
            _compute_signatures,
            similarity=self.similarity,
            trees=self.trees,
            root_depth=self.root_depth,
        )
        schema = "n_shingles bigint, shingle_set binary, roots array<bigint>, paths array<bigint>"
        signatures = texts.select(
            "node",
            per_text(compute_signatures, schema, F.col("content")).alias("label"),
        )
        signatures = scratch.table(signatures.select("node", "label.*"))

        # Deduplicate identical shingle sets so that each is indexed once, under its minimum document ID.
        indexable = signatures.filter(
            (F.col("n_shingles") > 0) & F.col("node").isNotNull()
        )
        distinct_sets = scratch.table(
            indexable.groupBy("shingle_set", "roots", "paths").agg(
                F.min("node").alias("node")
            )
        )
        leaves = distinct_sets.select(
            "node", F.inline(F.arrays_zip("roots", "paths"))
        ).toDF("node", "bucket", "path")
        shared_buckets = scratch.table(
            leaves.groupBy("bucket").count().filter(F.col("count") > 1)
        )
        leaves = scratch.table(leaves.join(shared_buckets, "bucket"))

        candidate_texts = scratch.table(
            texts.join(leaves.select("node").distinct(), "node", "left_semi")
        )
        linker = NearDuplicateLinker(candidate_texts, self.similarity, scratch)
        components = linker.components(
            self._candidates(leaves), leaves.select("bucket", "node")
        )

        set_components = distinct_sets.join(components, "node", "left").select(
            "shingle_set", F.coalesce("component", "node")
        )
        grouped = signatures.join(
            set_components.toDF("shingle_set", "component"), "shingle_set", "left"
        )
        component = F.when(F.col("node").isNotNull(), F.coalesce("component", "node"))
        return grouped.select(
            F.col("node").alias("doc_id"),
            "n_shingles",
            component.alias("component_id"),
            component.eqNullSafe(F.col("node")).alias("kept"),
        )

    def _candidates(self, leaves: DataFrame) -> DataFrame:
        """Pair each document with the neighbors that share the longest signature prefixes with it."""
        # Salt large buckets to avoid skew, so that no single task has to sort all of a bucket's rows.
        salt = F.pmod(
            F.hash("bucket", "node"), F.ceil(F.col("count") / _SORT_BATCH_SIZE)
        )
        path_window = Window.partitionBy("bucket", salt).orderBy("path", "node")
        offsets = [
            offset for offset in range(-self.neighbors, self.neighbors + 1) if offset
        ]
        adjacent_leaves = F.array(
            *[
                F.lag(F.struct("node", "path"), offset).over(path_window)
                for offset in offsets
            ]
        )

        def with_depth(leaf: Column) -> Column:
            depth = self.root_depth + _common_prefix_digits(F.col("path"), leaf["path"])
            return F.struct(depth.alias("depth"), leaf["node"].alias("other"))

        deepest_first = F.sort_array(
            F.transform(F.array_compact("beside"), with_depth), asc=False
        )
        with_neighbors = leaves.withColumn("beside", adjacent_leaves).select(
            "node", deepest_first.alias("around")
        )
        region_depth = F.coalesce(
            F.get("around", self.neighbors - 1)["depth"], F.lit(self.root_depth)
        )
        region_pairs = with_neighbors.select(
            "node",
            F.inline(F.filter("around", lambda leaf: leaf["depth"] >= region_depth)),
        )

        pair_scores = region_pairs.groupBy("node", "other").agg(
            F.sum("depth").alias("depth")
        )
        rank = F.row_number().over(
            Window.partitionBy("node").orderBy(F.desc("depth"), "other")
        )
        top_pairs = pair_scores.withColumn("rank", rank).filter(
            F.col("rank") <= self.neighbors
        )
        return (
            top_pairs.select(F.least("node", "other"), F.greatest("node", "other"))
            .toDF("node", "other")
            .distinct()
        )


def _common_prefix_digits(path: Column, other_path: Column) -> Column:
    diff_bits = path.bitwiseXOR(other_path)
    return sum(
        (F.shiftrightunsigned(diff_bits, 8 * shift_bytes) == 0).cast("int")
        for shift_bytes in range(_PATH_DIGITS)
    )


def _compute_signatures(
    texts: Sequence[bytes], similarity: JaccardSimilarity, trees: int, root_depth: int
) -> ColumnBatch:
    shingle_sets = similarity.shingles(texts).distinct()
    minhashes = shingle_sets.minhashes(trees * (root_depth + _PATH_DIGITS)).reshape(
        len(texts), trees, -1
    )
    paths = (
        np.ascontiguousarray(mix64(minhashes[:, :, root_depth:]), np.uint8)
        .view(">i8")
        .astype(np.int64)
    )
    list_lengths = np.full(len(texts), trees)
    return {
        "n_shingles": shingle_sets.sizes,
        "shingle_set": [
            hashlib.sha256(hashes).digest()[:16] for hashes in shingle_sets.split()
        ],
        "roots": to_list_array(
            band_keys(minhashes[:, :, :root_depth]).ravel(), list_lengths
        ),
        "paths": to_list_array(paths.ravel(), list_lengths),
    }
