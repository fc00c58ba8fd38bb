"""Helpers for column name escaping, missing values and scalar expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField


def col(name: str) -> Column:
    """Reference a column by its exact name, escaping dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def cols(names: Iterable[str]) -> list[Column]:
    """Reference multiple columns by their exact names."""
    return [col(name) for name in names]


def alias_columns(expressions: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key."""
    return [expression.alias(name) for name, expression in expressions.items()]


def nan_as_null(field: StructField) -> Column:
    """Replace NaN with null so that aggregates skip it, preserving the column's type."""
    if isinstance(field.dataType, (FloatType, DoubleType)):
        return F.when(~F.isnan(col(field.name)), col(field.name))
    return col(field.name)


def is_finite(value: Column) -> Column:
    """Return true for finite numbers, false for NaN and infinity, and null for null."""
    return F.abs(value.cast("double")) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Cast the value to double, returning null if it is NaN or infinite."""
    return F.when(is_finite(value), value.cast("double"))


def words(text: Column) -> Column:
    """Count the words in ``text``, delimited by spaces, tabs, CR or LF."""
    return F.regexp_count(text, F.lit(r"[^ \t\r\n]+"))
