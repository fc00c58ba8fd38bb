"""Row-by-row feature columns. All of these are projections: no shuffle, and every row is kept."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, MapType, StructField

from leaselens.functions.cells import col, cols, finite_or_null, nan_as_null
from leaselens.functions.times import as_timestamp_ntz, time_part

FEATURE_PREFIX = "feature_"


def copy_columns(
    df: DataFrame,
    columns: Sequence[str] | Mapping[str, str],
    prefix: str = FEATURE_PREFIX,
) -> DataFrame:
    """Append ``{prefix}{column}`` for each column, with NaN as null. A mapping goes from new names to columns."""
    sources = columns if isinstance(columns, Mapping) else dict(zip(columns, columns))
    return df.withColumns(
        {
            prefix + name: nan_as_null(df.schema[source])
            for name, source in sources.items()
        }
    )


def transform_columns(
    df: DataFrame,
    columns: Sequence[str],
    function: Callable,
    prefix: str = FEATURE_PREFIX,
    return_type: str | None = None,
) -> DataFrame:
    """Append ``{prefix}{column}_{function name}`` for each column.

    ``function`` is Python's ``len``, a function from column to column, or a UDF. With a ``return_type``
    it is a plain function of one cell, which runs in Arrow batches; a missing cell then gives null.
    """

    def mapped(name: str) -> Column:
        if return_type:
            return _make_elementwise_udf(function, DataType.fromDDL(return_type))(
                nan_as_null(df.schema[name])
            )
        return _length(df.schema[name]) if function is len else function(col(name))

    return df.withColumns(
        {f"{prefix}{name}_{function.__name__}": mapped(name) for name in columns}
    )


def add_time_parts(
    df: DataFrame,
    column: str,
    parts: Sequence[str],
    time_format: str | None = None,
    prefix: str = FEATURE_PREFIX,
) -> DataFrame:
    """Append ``{prefix}time_{part}`` for each calendar part of a text or timestamp column."""
    timed = df.withColumn("_time", as_timestamp_ntz(df.schema[column], time_format))
    return timed.withColumns(
        {f"{prefix}time_{part}": time_part(F.col("_time"), part) for part in parts}
    ).drop("_time")


def get_feature_names(df: DataFrame, prefix: str = FEATURE_PREFIX) -> list[str]:
    """The columns, in order, whose names start with ``prefix``, which is a regular expression."""
    return [name for name in df.columns if re.match(prefix, name)]


def select_features(
    df: DataFrame, keys: Sequence[str] = (), prefix: str = FEATURE_PREFIX
) -> DataFrame:
    """Keep ``keys`` and then the feature columns."""
    return df.select(*cols(dict.fromkeys([*keys, *get_feature_names(df, prefix)])))


def impute_and_assemble(
    df: DataFrame, columns: Sequence[str], fill: float, name: str, count_name: str
) -> DataFrame:
    """Pack columns into one array of doubles, and count the null, NaN or infinite ones replaced by ``fill``."""
    entries = [finite_or_null(column) for column in cols(columns)]
    return df.withColumns(
        {
            name: F.array(
                *[F.coalesce(entry, F.lit(float(fill))) for entry in entries]
            ),
            count_name: sum(entry.isNull().cast("int") for entry in entries),
        }
    )


def _make_elementwise_udf(
    function: Callable, return_type: DataType
) -> Callable[[Column], Column]:
    kind = to_arrow_type(return_type)

    def apply(cells: pa.Array) -> pa.Array:
        results = [
            None if cell is None else function(cell) for cell in cells.to_pylist()
        ]
        return pa.array(results, kind, from_pandas=True)

    return F.arrow_udf(apply, return_type)


def _length(field: StructField) -> Column:
    cell = col(field.name)
    is_collection = isinstance(field.dataType, (ArrayType, MapType))
    return F.when(cell.isNotNull(), F.size(cell)) if is_collection else F.length(cell)
