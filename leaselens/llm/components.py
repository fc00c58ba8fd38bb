"""Distributed connected components using randomized contraction.

Each iteration merges every node into its minimum-hash neighbor, which removes a constant fraction of
the nodes even on a long path (Bögeholz, Brand and Todor, "In-database connected component analysis",
2020). Once the edge count is small enough, the remaining graph is solved in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaselens.llm.scratch import ScratchStore

EDGE_SCHEMA = "node bigint, other bigint"


def connected_components(
    edges_df: DataFrame, scratch: ScratchStore, task_links: int = 1_000_000
) -> DataFrame:
    """Label each node of a (``node``, ``other``) edge list with its ``component``, the smallest connected node id."""
    return _compute_components(
        scratch.table(edges_df.select("node", "other")), scratch, task_links, step=0
    )


def local_connected_components(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Compute components in memory, mapping each ``node`` to the smallest reachable node id in ``other``."""
    node_ids, edges = np.unique(np.stack([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(node_ids))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
    return pa.table({"node": node_ids, "other": node_ids[roots]})


def _compute_components(
    edges_df: DataFrame, scratch: ScratchStore, task_links: int, step: int
) -> DataFrame:
    if edges_df.count() <= task_links:
        return scratch.table(
            edges_df.coalesce(1)
            .mapInArrow(_resolve_partition_components, EDGE_SCHEMA)
            .toDF("node", "component")
        )

    endpoints = F.array("node", "other")
    neighbors_df = edges_df.select(
        F.explode(endpoints).alias("node"), endpoints.alias("ends")
    ).withColumn("other", F.explode("ends"))
    parents_df = scratch.table(
        neighbors_df.groupBy("node").agg(
            F.min_by("other", F.xxhash64("other", F.lit(step))).alias("to")
        )
    )
    for endpoint in ("node", "other"):
        edges_df = (
            edges_df.join(parents_df.toDF(endpoint, "to"), endpoint)
            .drop(endpoint)
            .withColumnRenamed("to", endpoint)
        )
    canonical_df = edges_df.select(
        F.least("node", "other").alias("node"),
        F.greatest("node", "other").alias("other"),
    )
    contracted_df = scratch.table(
        canonical_df.filter(F.col("node") != F.col("other")).distinct()
    )

    parent_roots_df = _compute_components(
        contracted_df, scratch, task_links, step + 1
    ).toDF("to", "root")
    roots_df = scratch.table(
        parents_df.join(parent_roots_df, "to", "left").select(
            "node", F.coalesce("root", "to").alias("root")
        )
    )
    component_ids_df = scratch.table(
        roots_df.groupBy("root").agg(F.min("node").alias("component"))
    )
    return scratch.table(
        roots_df.join(component_ids_df, "root").select("node", "component")
    )


def _resolve_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if all_batches := list(batches):
        yield from local_connected_components(
            *(
                column.to_numpy()
                for column in pa.Table.from_batches(all_batches).columns
            )
        ).to_batches()
