"""Sample sources to target mixture weights using hierarchical token budgets.

Documents are grouped into a hierarchy, such as domain, language and source. The token budget is allocated
top-down, split by weight at each node. A node that cannot fill its share contributes its full capacity, and
the shortfall is redistributed to its siblings. It moves up to the parent's siblings only once all of them
are exhausted. Each leaf then samples its documents, with a new seeded shuffle per epoch, up to its budget.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaselens.functions.aggregates import SUM
from leaselens.functions.cells import col
from leaselens.llm.documents import attach, document_key, unique_column_name
from leaselens.llm.scratch import checkpoint_for_join, scratch_space
from leaselens.llm.tokens import TokenCounter
from leaselens.operators.ordered import FrameExtent, RunningTotal, running_totals
from leaselens.storage import checkpoint

_SELECTION_COLUMNS = (
    "epoch",
    "n_tokens",
    "token_offset",
    "taken_tokens",
    "leaf_budget",
)


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy: a grouping column and the weights of its values relative to their siblings.

    Weights are keyed by value, or by full path (such as ``"web/en"``) to target a single node. Unlisted
    values and nulls use ``default``. A weight of 0 excludes the subtree, even if the budget cannot be met.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < float("inf")
            for weight in [self.default, *self.weights.values()]
        ):
            raise ValueError("Weights are finite and not negative")

    def weight(self, node_path: Column) -> Column:
        """Look up a node's weight by full path, then by value, falling back to ``default``."""
        weight_map = F.map_from_arrays(
            F.lit(list(self.weights)).cast("array<string>"),
            F.lit([*map(float, self.weights.values())]),
        )
        path_key = F.array_join(node_path, "/", "")
        value_key = F.element_at(node_path, -1)
        return F.coalesce(
            *[F.try_element_at(weight_map, key) for key in (path_key, value_key)],
            F.lit(float(self.default)),
        )


@dataclass(frozen=True)
class MixtureSampler:
    """Samples ``total_tokens`` tokens (default: the corpus size), using each document at most ``max_epochs`` times.

    Budgets are integers that sum exactly to the total, unless the entire hierarchy is exhausted. Null
    values form their own nodes. Tokens are counted without truncation, and texts with no tokens are never
    sampled. Rows with the same ID, text and leaf are deduplicated. The result depends on ``seed`` but not
    on partitioning. Empty input produces empty output.
    """

    levels: Sequence[MixtureLevel]
    count_tokens: TokenCounter
    total_tokens: int | None = None
    max_epochs: int = 4
    seed: int = 0

    def budgets(self, documents: DataFrame) -> DataFrame:
        """Return each ``leaf`` (an array of level values) with its available ``tokens`` and allocated ``budget``."""
        return self._budgets(self._sizes(documents))

    def draw(self, documents: DataFrame) -> DataFrame:
        """Return one row per sampled document and zero-based ``epoch``, with ``n_tokens`` and ``leaf_budget``.

        ``token_offset`` is the document's offset in the leaf's token stream. ``taken_tokens`` is the number
        of leading tokens included in the mixture; only the last document of a leaf can be truncated.
        """
        with scratch_space(documents.sparkSession, "mixing") as scratch:
            sizes = scratch.table(self._sizes(documents))
            budgets = scratch.table(self._budgets(sizes).filter(F.col("budget") > 0))
            epochs = F.explode(
                F.sequence(F.lit(0), F.expr("int((budget - 1) div tokens)"))
            )
            shuffle_key = F.xxhash64(F.lit(self.seed), "epoch", "key")
            doc_epochs = scratch.table(
                sizes.join(budgets, "leaf")
                .withColumn("epoch", epochs)
                .withColumn("turn", shuffle_key)
            )
            offset_spec = {
                "before": RunningTotal(F.col("n_tokens"), SUM, FrameExtent.BEFORE)
            }
            streams = running_totals(
                doc_epochs, ["epoch", "turn", "key"], offset_spec, ["leaf"]
            )

            offset = F.coalesce("before", F.lit(0))
            taken_tokens = F.least("n_tokens", F.col("budget") - offset)
            with_offsets = streams.withColumns(
                {
                    "token_offset": offset,
                    "taken_tokens": taken_tokens,
                    "leaf_budget": col("budget"),
                }
            )
            selected = checkpoint_for_join(
                with_offsets.filter(F.col("taken_tokens") > 0).select(
                    "key", *_SELECTION_COLUMNS
                )
            )
            if not sizes.filter(F.col("count") > 1).isEmpty():
                key_col = unique_column_name(documents, "key")
                documents = (
                    documents.withColumn(key_col, self._key())
                    .dropDuplicates([key_col])
                    .drop(key_col)
                )
        return attach(
            documents,
            self._key(),
            selected,
            lambda match: {name: match[name] for name in _SELECTION_COLUMNS},
            "inner",
        )

    def _key(self) -> Column:
        leaf = F.array(*[col(level.column).cast("string") for level in self.levels])
        return F.struct(document_key().alias("document"), leaf.alias("leaf"))

    def _sizes(self, documents: DataFrame) -> DataFrame:
        token_counts = documents.select(
            self._key().alias("key"), self.count_tokens(F.col("text")).alias("n_tokens")
        )
        distinct_docs = (
            token_counts.filter(F.col("n_tokens") > 0)
            .groupBy("key", "n_tokens")
            .count()
        )
        return distinct_docs.withColumn("leaf", F.col("key.leaf"))

    def _budgets(self, sizes: DataFrame) -> DataFrame:
        leaves = checkpoint(
            sizes.groupBy("leaf").agg(F.sum("n_tokens").alias("tokens"))
        )
        total_budget = (
            leaves.agg(F.sum("tokens")).first()[0]
            if self.total_tokens is None
            else self.total_tokens
        )
        paths = [F.slice("leaf", 1, depth) for depth in range(len(self.levels) + 1)]
        is_included = reduce(
            operator.and_,
            [level.weight(path) > 0 for level, path in zip(self.levels, paths[1:])],
        )

        parent_budgets = leaves.select(
            paths[0].alias("parent"), F.lit(total_budget).cast("long").alias("budget")
        ).distinct()
        for level, parent_path, node_path in zip(self.levels, paths, paths[1:]):
            nodes = leaves.filter(is_included).groupBy(
                parent_path.alias("parent"), node_path.alias("node")
            )
            nodes = nodes.agg((F.sum("tokens") * self.max_epochs).alias("capacity"))
            parent_budgets = _divide(
                nodes.withColumn("weight", level.weight(F.col("node"))).join(
                    parent_budgets, "parent"
                )
            )
        return leaves.join(parent_budgets.withColumnRenamed("parent", "leaf"), "leaf")


def _divide(nodes: DataFrame) -> DataFrame:
    """Allocate each parent's budget to its children by weight, up to capacity, and return them as the next parents.

    This is weighted water-filling. Sorting siblings by capacity-to-weight ratio puts the exhausted ones
    first: each has no more capacity than its share of the budget remaining after the preceding siblings.
    """
    capacity, weight, budget = map(F.col, ("capacity", "weight", "budget"))
    sibling_window = Window.partitionBy("parent")
    asc_window = sibling_window.orderBy(capacity / weight, "node")
    desc_window = sibling_window.orderBy(F.desc(capacity / weight), F.desc("node"))
    remaining_budget = budget - F.sum(capacity).over(asc_window) + capacity
    nodes = nodes.withColumn(
        "exhausted",
        capacity * F.sum(weight).over(desc_window) <= remaining_budget * weight,
    )

    cumulative_weight = F.sum(F.when(~F.col("exhausted"), weight)).over(asc_window)
    unallocated_budget = budget - F.coalesce(
        F.sum(F.when(F.col("exhausted"), capacity)).over(sibling_window), F.lit(0)
    )
    nodes = nodes.withColumns(
        {"open_weight": cumulative_weight, "rest": unallocated_budget}
    )
    # Round cumulative shares rather than individual ones so that the integer budgets sum exactly.
    cumulative_share = F.round(
        F.col("rest")
        * (F.col("open_weight") / F.max("open_weight").over(sibling_window))
    ).cast("long")
    share = F.col("edge") - F.coalesce(F.lag("edge").over(asc_window), F.lit(0))
    return (
        nodes.withColumn("edge", cumulative_share)
        .select("node", F.least(share, capacity))
        .toDF("parent", "budget")
    )
