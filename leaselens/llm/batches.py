"""Helpers for running NumPy code on text columns in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leaselens.llm.arrays import sizes_to_offsets, run_start_mask

ColumnBatch = Mapping[str, Sequence]

# This slice size keeps a task's working arrays in the CPU cache. Longer texts are not split.
_SLICE_BYTES = 2**18
_ROW_OVERHEAD_BYTES = 64


def utf8_bytes(text: Column) -> Column:
    """Cast a text column to binary, replacing nulls with empty bytes."""
    return F.coalesce(text.cast("binary"), F.lit(b""))


def per_text(
    func: Callable[..., ColumnBatch],
    output_ddl: str,
    content: Column,
    *extra_cols: Column,
) -> Column:
    """Apply ``func(texts, *extra_cols)`` to each slice of rows and return a struct with schema ``output_ddl``.

    ``func`` receives ``texts`` as a list of bytes and the extra columns as Arrow arrays.
    """
    spark_schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def evaluate(*columns: pa.Array) -> pa.Array:
        results = (
            _to_arrow(func(*args), arrow_schema)
            for _, args in iter_text_slices(*columns)
        )
        return pa.concat_arrays(
            [
                pa.StructArray.from_arrays(result, arrow_schema.names)
                for result in results
            ]
        )

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for a filter on its result.
    return F.arrow_udf(evaluate, spark_schema).asNondeterministic()(
        content, *extra_cols
    )


def flat_map_texts(
    df: DataFrame,
    func: Callable[..., Iterable[ColumnBatch]],
    output_ddl: str,
    input_cols: Sequence[str] = ("content",),
) -> DataFrame:
    """Map each row to zero or more rows, replacing ``input_cols`` with the fields of ``output_ddl``.

    ``func`` is called as in :func:`per_text` and yields column batches. Each batch must include a ``row``
    column with the index, within the slice, of each output row's source row.
    """
    spark_schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(spark_schema)
    passthrough_cols = [name for name in df.columns if name not in input_cols]

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_offset, args in iter_text_slices(*batch.select(input_cols).columns):
                for result in func(*args):
                    source_rows = pa.array(
                        row_offset + np.asarray(result["row"], np.int64)
                    )
                    columns = [
                        *(batch[name].take(source_rows) for name in passthrough_cols),
                        *_to_arrow(result, arrow_schema),
                    ]
                    yield pa.RecordBatch.from_arrays(
                        columns, [*passthrough_cols, *arrow_schema.names]
                    )

    return df.mapInArrow(
        expand_batches,
        StructType([*(df.schema[name] for name in passthrough_cols), *spark_schema]),
    )


def iter_text_slices(
    texts: pa.Array, *extra_cols: pa.Array
) -> Iterator[tuple[int, list]]:
    """Split a batch by byte size, yielding each slice's starting row index and columns."""
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES)
    slice_starts = np.flatnonzero(run_start_mask(offsets[:-1] // _SLICE_BYTES)).tolist()
    for start, stop in pairwise([*slice_starts, len(texts)]):
        yield start, [
            texts[start:stop].to_pylist(),
            *(column[start:stop] for column in extra_cols),
        ]


def to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and per-list sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), _as_signed(values)
    )


def _to_arrow(columns: ColumnBatch, schema: pa.Schema) -> list[pa.Array]:
    return [pa.array(_as_signed(columns[field.name]), field.type) for field in schema]


def _as_signed(values: Sequence) -> Sequence:
    """Reinterpret uint64 hashes as int64, since Spark has no unsigned integer types."""
    return (
        values.view(np.int64)
        if isinstance(values, np.ndarray) and values.dtype == np.uint64
        else values
    )
