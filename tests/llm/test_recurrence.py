import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from leaselens.llm.recurrence import (
    _partition_by_hash,
    filter_duplicate_hashes,
    find_duplicate_ranges,
)
from leaselens.session import create_small_df

SCHEMA = "owner bigint, hashes array<bigint>, places array<int>"


@pytest.mark.parametrize("shard_entries", [40, 2**19])
def test_keeps_duplicate_hashes_in_order_with_parallel_arrays_aligned(
    cluster, shard_entries
):
    rng = random.Random(0)
    hash_pool = [rng.randrange(-(2**63), 2**63) for _ in range(2000)] + [
        2**63 - 1
    ] * 1000
    hashes = {
        owner: rng.choices(hash_pool, k=rng.randrange(12)) for owner in range(-5, 300)
    }
    counts = Counter(value for values in hashes.values() for value in values)
    duplicate_positions = {
        owner: [i for i, value in enumerate(values) if counts[value] > 1]
        for owner, values in hashes.items()
    }
    expected = [
        (owner, [hashes[owner][i] for i in positions], positions)
        for owner, positions in duplicate_positions.items()
        if positions
    ]

    rows = [
        (owner, values, list(range(len(values)))) for owner, values in hashes.items()
    ]
    duplicates_df = filter_duplicate_hashes(
        create_small_df(cluster, rows, SCHEMA).repartition(5, "owner"), shard_entries
    )
    assert sorted(map(tuple, duplicates_df.collect())) == expected


@pytest.mark.parametrize("rows", [[], [(1, [], [])], [(1, [7], [0]), (2, [8], [0])]])
def test_returns_no_rows_without_duplicate_hashes(cluster, rows):
    assert (
        filter_duplicate_hashes(create_small_df(cluster, rows, SCHEMA)).collect() == []
    )


@pytest.mark.parametrize("shard_entries", [2, 2**19])
def test_duplicate_hashes_are_reported_as_maximal_ranges(cluster, shard_entries):
    rows = [
        (1, [1, 2, 3, 4, 5]),
        (2, [10, 11, 12, 13, 14, 1, 2, 3, 5]),
        (3, [6, 7, 6]),
        (4, [8]),
        (5, []),
    ]
    ranges_df = find_duplicate_ranges(
        create_small_df(cluster, rows, "owner bigint, hashes array<bigint>"),
        18,
        shard_entries,
    )
    assert sorted(map(tuple, ranges_df.collect())) == [
        (1, [0, 4], [3, 1]),
        (2, [5], [4]),
        (3, [0, 2], [1, 1]),
    ]


def test_hot_hash_is_distributed_across_all_shards():
    entry_dtype = np.dtype(
        [
            ("owner", np.int64),
            ("place", np.int32),
            ("settled", bool),
            ("hashes", np.int64),
        ]
    )
    batch = pa.record_batch({"owner": range(8000), "hashes": [[42]] * 8000})
    (sharded_batch,) = _partition_by_hash(iter([batch]), entry_dtype, shards=8)
    assert (
        max(map(len, sharded_batch["entries"].to_pylist()))
        < 1200 * entry_dtype.itemsize
    )
