"""Evaluate user-defined Python aggregations (folds) over groups and over ranges of an ordered series.

Each task aggregates its rows into partial states, and only those states are shuffled and merged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from leaselens.functions.aggregates import Summary
from leaselens.functions.cells import cols, alias_columns
from leaselens.functions.folds import Folding
from leaselens.operators.lookup import LookupTable
from leaselens.storage import checkpoint

STATE = "_state"
PLACE = "_place"
START = "_start"
STOP = "_stop"

_FAN_OUT = 256
_GROUPS_PER_BATCH = 1024
_SEGMENT_COLUMNS = ["_unit", "_from", "_to"]

# Takes a table of raw values or partial states and returns a function that computes the state of a row range.
StateReader = Callable[[Folding, pa.Table], Callable[[int, int], list]]


def fold_groups(rows: DataFrame, keys: Sequence[str], summary: Summary) -> DataFrame:
    """Aggregate rows into one ``STATE`` per distinct key. A group of any size shuffles only one state per task."""
    partials = _fold_sorted_partitions(
        rows.select(*cols(keys), *alias_columns(summary.folded_cells)),
        keys,
        summary.folding,
        _make_value_reader,
    )
    return _fold_sorted_partitions(
        partials.repartition(*(cols(keys) or [1])),
        keys,
        summary.folding,
        _make_state_reader,
    )


def merge_groups(states: DataFrame, keys: Sequence[str], folding: Folding) -> DataFrame:
    """Merge states by ``keys``, with a map-side combine before the shuffle."""
    partials = _fold_sorted_partitions(
        states.select(*cols(keys), STATE), keys, folding, _make_state_reader
    )
    return _fold_sorted_partitions(
        partials.repartition(*(cols(keys) or [1])), keys, folding, _make_state_reader
    )


def finalize_groups(
    states: DataFrame, keys: Sequence[str], folding: Folding
) -> DataFrame:
    """Replace each key's ``STATE`` with the final aggregate values."""
    return _finalize_states(states, keys, F.array(STATE), folding)


def fold_ranges(series: DataFrame, ranges: DataFrame, folding: Folding) -> DataFrame:
    """Aggregate each distinct non-empty range ``[START, STOP)`` of a materialized series, zero-indexed by ``PLACE``.

    Builds a segment tree by folding blocks of rows, then blocks of their states, and so on. A range splits into
    at most two segments per level, each within one block, so its cost is nearly independent of its length.
    """
    num_rows = series.count()
    levels = [
        series.select(
            F.lit(1).cast("long").alias("_unit"), PLACE, *dict.fromkeys(folding.columns)
        )
    ]
    units = [1]

    def fold_block(key: tuple, block: pa.Table) -> pa.Table:
        state = _make_block_reader(folding, block)(0, len(block))
        return pa.table(
            {
                "_unit": [key[0].as_py() * _FAN_OUT],
                PLACE: [key[1]],
                STATE: [cloudpickle.dumps(state)],
            }
        )

    def fold_segments(block: pa.Table, block_segments: pa.Table) -> pa.Table:
        compute_state = _make_block_reader(folding, block)
        starts, stops = (block_segments[name].to_numpy() for name in ("_from", "_to"))
        states = [
            cloudpickle.dumps(compute_state(offset, offset + size))
            for offset, size in zip(starts % _FAN_OUT, stops - starts)
        ]
        return block_segments.select(_SEGMENT_COLUMNS).append_column(
            STATE, pa.array(states, pa.binary())
        )

    while units[-1] * _FAN_OUT <= num_rows:
        parent_level = _group_by_block(levels[-1], PLACE).applyInArrow(
            fold_block, f"_unit bigint, {PLACE} bigint, {STATE} binary"
        )
        levels.append(checkpoint(parent_level))
        units.append(units[-1] * _FAN_OUT)

    all_segments = F.array(
        *[segment for unit in units for segment in _boundary_segments(unit)]
    )
    segments = (
        ranges.select(START, STOP)
        .distinct()
        .select(START, STOP, F.inline(all_segments))
    )
    segments = checkpoint(segments.where(F.col("_from") < F.col("_to")))
    tree = reduce(
        lambda acc, level: acc.unionByName(level, allowMissingColumns=True), levels
    )
    blocks = _group_by_block(tree, PLACE).cogroup(
        _group_by_block(segments.select(*_SEGMENT_COLUMNS).distinct(), "_from")
    )
    states = blocks.applyInArrow(
        fold_segments, f"_unit bigint, _from bigint, _to bigint, {STATE} binary"
    )

    sorted_states = F.sort_array(
        F.collect_list(F.struct(F.col("_from") * F.col("_unit"), STATE))
    )[STATE]
    range_states = (
        LookupTable.build(states, _SEGMENT_COLUMNS)
        .join(segments, "inner")
        .groupBy(START, STOP)
        .agg(sorted_states.alias("_states"))
    )
    return _finalize_states(range_states, [START, STOP], F.col("_states"), folding)


def _boundary_segments(unit: int) -> list[Column]:
    """Return a range's head and tail segments at the tree level whose nodes each span ``unit`` rows.

    These hold the fully covered nodes before the range's first complete block and after its last.
    """
    first = F.expr(f"({START} + {unit - 1}) div {unit}")
    last = F.expr(f"{STOP} div {unit}")
    head_stop = F.least(first + F.pmod(-first, F.lit(_FAN_OUT)), last)
    tail_start = F.greatest(last - last % _FAN_OUT, head_stop)
    return [
        F.struct(
            *alias_columns(
                dict(zip(_SEGMENT_COLUMNS, (F.lit(unit).cast("long"), start, stop)))
            )
        )
        for start, stop in ((first, head_stop), (tail_start, last))
    ]


def _group_by_block(table: DataFrame, place: str) -> GroupedData:
    return table.withColumn("_block", F.expr(f"{place} div {_FAN_OUT}")).groupBy(
        "_unit", "_block"
    )


def _make_block_reader(folding: Folding, block: pa.Table) -> Callable[[int, int], list]:
    return (
        _make_value_reader if block["_unit"][0].as_py() == 1 else _make_state_reader
    )(folding, block.sort_by(PLACE))


def _make_value_reader(folding: Folding, rows: pa.Table) -> Callable[[int, int], list]:
    valid_values = [rows[name].drop_null().to_numpy() for name in folding.columns]
    valid_offsets = [
        np.append(0, np.cumsum(rows[name].is_valid().to_numpy()))
        for name in folding.columns
    ]

    def compute_state(start: int, stop: int) -> list:
        return folding.partial(
            [
                pd.Series(values[offsets[start] : offsets[stop]])
                for values, offsets in zip(valid_values, valid_offsets)
            ]
        )

    return compute_state


def _make_state_reader(folding: Folding, rows: pa.Table) -> Callable[[int, int], list]:
    states = [cloudpickle.loads(pickled) for pickled in rows[STATE].to_pylist()]
    return lambda start, stop: folding.merge(states[start:stop])


def _fold_sorted_partitions(
    table: DataFrame, keys: Sequence[str], folding: Folding, make_reader: StateReader
) -> DataFrame:
    """Sort each partition by key and aggregate it in a streaming pass, emitting one state per key and partition."""

    def iter_partial_states(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.RecordBatch, list]]:
        for batch in batches:
            compute_state = make_reader(folding, pa.table(batch))
            group_ids = batch["_group"].to_numpy()
            for start, stop in pairwise(
                [
                    0,
                    *np.flatnonzero(group_ids[1:] != group_ids[:-1]) + 1,
                    len(group_ids),
                ]
            ):
                yield group_ids[start], batch.select([*keys, "_group"]).take(
                    [start]
                ), compute_state(start, stop)

    def iter_group_states(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, bytes]]:
        for _, partials in groupby(iter_partial_states(batches), itemgetter(0)):
            _, key, state = next(partials)
            for *_, next_state in partials:
                state = folding.merge([state, next_state])
            yield key, cloudpickle.dumps(state)

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = iter_group_states(batches)
        while chunk := list(islice(groups, _GROUPS_PER_BATCH)):
            group_keys, states = zip(*chunk)
            yield pa.concat_batches(group_keys).append_column(STATE, pa.array(states))

    group_id = F.xxhash64(F.lit(0), *cols(keys), *[key.isNull() for key in cols(keys)])
    sorted_df = table.sortWithinPartitions(*(cols(keys) or [F.lit(True)])).withColumn(
        "_group", group_id
    )
    schema = sorted_df.select(*cols(keys), "_group").schema.add(STATE, "binary")
    return sorted_df.mapInArrow(fold_partition, schema).drop("_group")


def _finalize_states(
    table: DataFrame, keys: Sequence[str], states: Column, folding: Folding
) -> DataFrame:
    result_schema = StructType.fromDDL(
        ", ".join(
            f"{name} {fold.returns}" for name, fold in zip(folding.names, folding.folds)
        )
    )
    arrow_type = to_arrow_type(result_schema)

    def finalize(pickled: pa.Array) -> pa.Array:
        return pa.array(
            [folding.finish(row_states.as_py()) for row_states in pickled],
            arrow_type,
            from_pandas=True,
        )

    results = table.select(
        *cols(keys), F.arrow_udf(finalize, result_schema)(states).alias("_results")
    )
    return results.select(*cols(keys), "_results.*")
