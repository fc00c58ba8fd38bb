"""Distributed duplicate detection for large numbers of hashes.

Most hashes in a corpus are unique, and shuffling one row per hash would cost far more than the hash itself.
Entries are therefore packed into binary blocks and shuffled twice: first by hash, to drop the unique ones,
and then by ``owner``, the id of their source row. The number of shards scales with the input size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leaselens.llm.arrays import sizes_to_offsets, recurs, run_start_mask, mix64
from leaselens.llm.batches import to_list_array

_PACKED_SHARD_SCHEMA = "shard bigint, entries binary"
_ORIGIN_FIELDS = [("owner", np.int64), ("place", np.int32), ("settled", bool)]
_RANGE_DTYPE = np.dtype([("owner", np.int64), ("place", np.int32), ("size", np.int32)])


def filter_duplicate_hashes(df: DataFrame, entries_per_shard: int = 2**19) -> DataFrame:
    """Filter each row's ``hashes`` to those that occur at least twice in the table, preserving order.

    ``df`` must be materialized and have a unique bigint ``owner``. Its other columns must be equal-length
    numeric arrays without nulls, and are all filtered to the same positions. Rows left empty are dropped.

    Each shard holds about ``entries_per_shard`` entries regardless of skew: a hash repeated within a batch
    is a known duplicate (``settled``), so only one of its entries goes to the hash's shard and the rest are salted.
    """
    df = df.select("owner", *df.drop("owner").columns)
    value_fields = [
        (field.name, field.type.value_type.to_pandas_dtype())
        for field in to_arrow_schema(df.schema[1:])
    ]
    layout = np.dtype([*_ORIGIN_FIELDS, *value_fields])
    shards = 1 + (df.agg(F.sum(F.size("hashes"))).first()[0] or 0) // entries_per_shard
    field_names = [name for name, _ in value_fields]
    return _shuffle_duplicates(
        df,
        layout,
        shards,
        lambda blocks: _rows(_unpack_entries(blocks, layout), field_names),
        df.schema,
    )


def find_duplicate_ranges(
    df: DataFrame, hash_count: int, entries_per_shard: int = 2**19
) -> DataFrame:
    """Return the maximal ranges of duplicate ``hashes`` per ``owner``, as sorted starts (``places``) and ``sizes``.

    Best suited to duplicates that form long contiguous ranges: ``df`` is read once and need not be materialized,
    and hashes are omitted from the second shuffle. ``hash_count`` is an estimate used only to set the shard count.
    """
    layout = np.dtype([*_ORIGIN_FIELDS, ("hashes", np.int64)])
    shards = 1 + hash_count // entries_per_shard
    schema = StructType.fromDDL("owner bigint, places array<int>, sizes array<int>")

    def build_range_rows(blocks: pa.Table) -> pa.Table:
        return _rows(
            _merge_into_ranges(_unpack_entries(blocks, np.dtype(_ORIGIN_FIELDS))),
            ["place", "size"],
        ).rename_columns(schema.names)

    return _shuffle_duplicates(
        df.select("owner", "hashes"),
        layout,
        shards,
        build_range_rows,
        schema,
        _select_origins,
    )


def _shuffle_duplicates(
    df: DataFrame,
    layout: np.dtype,
    shards: int,
    finalize: Callable[[pa.Table], pa.Table],
    schema: StructType,
    project: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> DataFrame:
    """Shuffle entries by hash, apply ``project`` to the duplicates, then shuffle by owner and apply ``finalize``."""
    by_hash = df.mapInArrow(
        partial(_partition_by_hash, layout=layout, shards=shards), _PACKED_SHARD_SCHEMA
    ).groupBy("shard")
    by_owner = by_hash.applyInArrow(
        lambda blocks: _route_duplicates_to_owners(
            _unpack_entries(blocks, layout), shards, project
        ),
        _PACKED_SHARD_SCHEMA,
    )
    return by_owner.groupBy("shard").applyInArrow(finalize, schema)


def _partition_by_hash(
    batches: Iterator[pa.RecordBatch], layout: np.dtype, shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = pc.list_parent_indices(batch["hashes"]).to_numpy()
        entries = np.zeros(len(rows), layout)
        offsets = sizes_to_offsets(np.bincount(rows, minlength=len(batch)))
        entries["owner"], entries["place"] = (
            batch["owner"].to_numpy()[rows],
            np.arange(len(rows)) - offsets[rows],
        )
        for name in batch.schema.names[1:]:
            entries[name] = batch[name].flatten().to_numpy()
        # Use a stable sort so that shard assignment is deterministic across task retries.
        order = np.argsort(entries["hashes"], kind="stable")
        sorted_hashes = entries["hashes"][order]
        is_first = np.empty(len(rows), bool)
        entries["settled"][order], is_first[order] = recurs(
            sorted_hashes
        ), run_start_mask(sorted_hashes)
        salts = np.where(is_first, 0, entries["owner"] + np.arange(len(rows)))
        # Keep entries in owner order, which gives the packed blocks the best compression.
        yield from _pack_by_shard(
            entries, entries["hashes"] + salts, shards
        ).to_batches()


def _route_duplicates_to_owners(
    entries: np.ndarray, shards: int, project: Callable[[np.ndarray], np.ndarray]
) -> pa.Table:
    order = np.argsort(entries["hashes"])
    is_duplicate = entries["settled"].copy()
    is_duplicate[order[recurs(entries["hashes"][order])]] = True
    duplicates = project(entries.take(np.flatnonzero(is_duplicate)))
    return _pack_by_shard(duplicates, duplicates["owner"], shards)


def _select_origins(entries: np.ndarray) -> np.ndarray:
    return entries[[name for name, _ in _ORIGIN_FIELDS]].astype(_ORIGIN_FIELDS)


def _merge_into_ranges(entries: np.ndarray) -> np.ndarray:
    """Merge each owner's consecutive positions into ranges."""
    entries = entries.take(np.lexsort((entries["place"], entries["owner"])))
    range_starts = np.flatnonzero(
        run_start_mask(entries["owner"])
        | run_start_mask(entries["place"] - np.arange(len(entries)))
    )
    sizes = np.diff(range_starts, append=len(entries))
    return np.rec.fromarrays(
        [entries["owner"][range_starts], entries["place"][range_starts], sizes],
        _RANGE_DTYPE,
    )


def _rows(entries: np.ndarray, field_names: list[str]) -> pa.Table:
    entries = entries.take(np.lexsort((entries["place"], entries["owner"])))
    owners, sizes = np.unique(entries["owner"], return_counts=True)
    return pa.table(
        {
            "owner": owners,
            **{
                name: to_list_array(entries[name].copy(), sizes) for name in field_names
            },
        }
    )


def _pack_by_shard(
    entries: np.ndarray, partition_keys: np.ndarray, shards: int
) -> pa.Table:
    """Hash-partition entries by ``partition_keys`` and pack them into one binary block per non-empty shard."""
    shard_ids = (mix64(partition_keys.astype(np.uint64)) % shards).astype(
        np.min_scalar_type(shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    shard_starts = np.flatnonzero(run_start_mask(shard_ids[order]))
    byte_offsets = np.append(shard_starts, len(entries)) * entries.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(entries.take(order).view(np.uint8)),
    ]
    blocks = pa.Array.from_buffers(pa.large_binary(), len(shard_starts), buffers).cast(
        pa.binary()
    )
    return pa.table(
        {"shard": shard_ids[order[shard_starts]].astype(np.int64), "entries": blocks}
    )


def _unpack_entries(blocks: pa.Table, layout: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(blocks["entries"].to_pylist()), layout)
