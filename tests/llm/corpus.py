"""Small test corpora and reference helpers. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaselens.session import create_small_df

# Column names that collide with the operators' internal columns.
COLLIDING_COLUMNS = (
    "key",
    "Content",
    "found",
    "own_key",
    "result",
    "spans",
    "node",
    "start",
    "hit",
    "a.b",
)


def random_text(seed: int, n_words: int) -> str:
    """Generate deterministic random text that is unique to the seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstuvwéñ", k=rng.randint(2, 11)))
        for _ in range(n_words)
    )


def replace_words(text: str, positions: Iterable[int], prefix: str = "x") -> str:
    """Replace the words at the given positions with placeholder tokens."""
    words = text.split(" ")
    for pos in positions:
        words[pos] = f"{prefix}{pos}"
    return " ".join(words)


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows covering null, empty, blank and very long texts, null and duplicate IDs, and a duplicate row."""
    texts = [
        None,
        "",
        " \t\n\n",
        "one",
        "\x00",
        "🌿 É\u00a0é\r\nz",
        random_text(-1, 50_000),
        "a" * 9000,
        "la " * 4000,
    ]
    duplicate_row = (first_id - 1, random_text(-2002, 70))
    bad_id_rows = [
        (None, random_text(-2003, 70)),
        (None, None),
        (first_id - 2, random_text(-2004, 70)),
        (first_id - 2, "other text"),
    ]
    return [*enumerate(texts, first_id), duplicate_row, duplicate_row, *bad_id_rows]


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and the ``COLLIDING_COLUMNS``."""
    return with_colliding_columns(
        create_small_df(spark, rows, "doc_id bigint, text string").repartition(3)
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in COLLIDING_COLUMNS})


def assert_colliding_columns_preserved(rows: Sequence) -> None:
    assert rows and all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingle_set(text: str | None, size: int) -> set[tuple]:
    words = split_on_whitespace(ascii_lower(text))
    return (
        {
            tuple(words[start : start + size])
            for start in range(max(len(words) - size + 1, 1))
        }
        if words
        else set()
    )


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_similar_pairs(
    keyed_sets: Sequence[tuple[object, set]], threshold_pct: int
) -> list[tuple]:
    """Return the key pairs with Jaccard similarity of at least ``threshold_pct`` percent, by brute force."""
    pairs = (
        (a, b, len(x & y), len(x) + len(y))
        for (a, x), (b, y) in combinations(keyed_sets, 2)
    )
    return [
        (a, b)
        for a, b, overlap, total in pairs
        if overlap and 100 * overlap >= threshold_pct * (total - overlap)
    ]


def find_contiguous_ranges(positions: Iterable[int]) -> list[tuple[int, int]]:
    """Merge consecutive integers into maximal half-open ranges."""
    positions = set(positions)
    next_positions = {pos + 1 for pos in positions}
    return list(
        zip(sorted(positions - next_positions), sorted(next_positions - positions))
    )
