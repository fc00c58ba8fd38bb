"""Aggregates that scale to groups, neighborhoods and time windows of any size.

An aggregate is a function from :class:`Values` to a column. It has no direct access to the values.
Instead, it requests totals and order statistics (values by rank) and combines the results::

    def geometric_mean(values):
        return F.exp(values.sum(F.log) / values.count)

Operators compute totals by merging partial aggregates and order statistics with a distributed sort, so
an aggregate written this way stays exact and parallel even under heavy data skew.

Standard functions such as ``np.mean`` resolve to the equivalent built-in aggregate. Anything that totals and
order statistics cannot express can be written in plain Python as a :class:`~leaselens.functions.folds.Fold`.
"""

from __future__ import annotations

import statistics
from collections.abc import Callable, Mapping
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField, StructType

from leaselens.functions.cells import nan_as_null
from leaselens.functions.folds import Fold, Folding


class Combine(NamedTuple):
    """An associative merge operation that ignores nulls, in aggregate (``many``) and binary (``pair``) form."""

    many: Callable[[Column], Column]
    pair: Callable[[Column, Column], Column]


SUM = Combine(F.sum, lambda left, right: F.coalesce(left + right, left, right))
MIN = Combine(F.min, F.least)
MAX = Combine(F.max, F.greatest)


class PartialAggregate(NamedTuple):
    """A mergeable total, defined by a per-row expression and the operation that merges its values."""

    term: Column
    combine: Combine


class Values:
    """An aggregate's view of the non-missing values of one column within one group.

    Each method registers a request and returns a reference to the column that the operator will populate.
    """

    def __init__(self, field: StructField, prefix: str) -> None:
        self.cell = nan_as_null(field)
        self.is_integral = isinstance(field.dataType, IntegralType)
        self.count_name = f"{prefix}_count"
        self.cell_name = f"{prefix}_cell"
        self.totals = {
            self.count_name: PartialAggregate(self.cell.isNotNull().cast("long"), SUM)
        }
        self.picks: dict[str, Column] = {}
        self.spans: dict[str, tuple[Column, Column]] = {}
        self.folds: dict[str, Fold] = {}
        self._prefix = prefix
        self._total_names: dict[tuple, str] = {}

    @property
    def count(self) -> Column:
        """The number of non-missing values."""
        return F.coalesce(F.col(self.count_name), F.lit(0))

    @property
    def needs_order(self) -> bool:
        """Whether any request requires sorting the values."""
        return bool(self.picks or self.spans)

    def sum(self, transform: Callable[[Column], Column] | None = None) -> Column:
        """Return the sum of the values, applying ``transform`` to each if given. Null if there are no values."""
        return self._total(SUM, transform)

    def min(self) -> Column:
        """Return the minimum value."""
        return self._total(MIN, None)

    def max(self) -> Column:
        """Return the maximum value."""
        return self._total(MAX, None)

    def at(self, rank: Column) -> Column:
        """Return the value at a zero-based rank, as a double. The rank may depend only on ``count``."""
        return self._request(self.picks, "pick", rank.cast("long"))

    def sum_between(self, start: Column, stop: Column) -> Column:
        """Return the sum of the sorted values from rank ``start`` (inclusive) to rank ``stop`` (exclusive)."""
        return self._request(
            self.spans, "span", (start.cast("long"), stop.cast("long"))
        )

    def fold(self, fold: Fold) -> Column:
        """Return the result of applying a Python fold to the values."""
        return self._request(self.folds, "fold", fold)

    def _total(
        self, merge_op: Combine, transform: Callable[[Column], Column] | None
    ) -> Column:
        name = self._total_names.setdefault(
            (merge_op, transform), f"{self._prefix}_total{len(self.totals)}"
        )
        self.totals[name] = PartialAggregate(
            (
                F.when(self.cell.isNotNull(), transform(self.cell))
                if transform
                else self.cell
            ),
            merge_op,
        )
        return F.col(name)

    def _request(self, requests: dict, kind: str, request: object) -> Column:
        name = f"{self._prefix}_{kind}{len(requests)}"
        requests[name] = request
        return F.col(name)


Aggregate = Callable[[Values], Column]


def _as_double(value: Column) -> Column:
    return value.cast("double")


def _as_decimal(value: Column) -> Column:
    return value.cast("decimal(19,0)")


def _double_square(value: Column) -> Column:
    return _as_double(value) * _as_double(value)


def _decimal_square(value: Column) -> Column:
    return _as_decimal(value) * _as_decimal(value)


def _variance(values: Values, ddof: int) -> Column:
    """Compute the variance from the sum and sum of squares, which are exact for integer columns."""
    count = values.count
    total = values.sum(_as_decimal if values.is_integral else _as_double)
    sum_squares = values.sum(_decimal_square if values.is_integral else _double_square)
    numerator = F.coalesce(
        _as_double(
            F.try_subtract(
                F.try_multiply(sum_squares, count), F.try_multiply(total, total)
            )
        ),
        _as_double(sum_squares) * count - _double_square(total),
    )
    numerator = F.when(
        values.min() < values.max(), F.greatest(numerator, F.lit(0.0))
    ).otherwise(0.0)
    return F.when(count > ddof, numerator / count / (count - ddof))


def quantile(fraction: float) -> Aggregate:
    """Build an aggregate for the exact quantile, interpolated linearly between the two nearest values."""
    if not 0 <= fraction <= 1:
        raise ValueError("A quantile's fraction lies between 0 and 1")

    def interpolate(values: Values) -> Column:
        rank = (values.count - 1) * float(fraction)
        lower = values.at(F.floor(rank))
        upper = values.at(F.ceil(rank))
        return F.when(lower == upper, lower).otherwise(
            lower + (upper - lower) * (rank - F.floor(rank))
        )

    interpolate.__name__ = f"q{fraction * 100:g}"
    return interpolate


def trimmed_mean(values: Values, share: Fraction = Fraction(1, 10)) -> Column:
    """Return the mean after trimming ``share`` of the values from each tail, rounding the trim count down."""
    trim_count = F.floor(values.count * share.numerator / share.denominator)
    return F.try_divide(
        values.sum_between(trim_count, values.count - trim_count),
        values.count - 2 * trim_count,
    )


AGGREGATES: dict[str, Aggregate] = {
    "count": lambda values: values.count,
    "sum": lambda values: F.coalesce(values.sum(), F.lit(0)),
    "mean": lambda values: F.try_divide(values.sum(_as_double), values.count),
    "min": Values.min,
    "max": Values.max,
    "median": quantile(0.5),
    "var": lambda values: _variance(values, 1),
    "std": lambda values: F.sqrt(_variance(values, 1)),
    "var_pop": lambda values: _variance(values, 0),
    "std_pop": lambda values: F.sqrt(_variance(values, 0)),
}

# Standard functions equivalent to each built-in aggregate. NumPy's var and std are population statistics (ddof=0).
_STANDARD_FUNCTIONS = {
    "count": (len, np.size, pd.Series.count),
    "sum": (sum, np.sum, np.nansum, pd.Series.sum),
    "mean": (
        np.mean,
        np.nanmean,
        np.average,
        pd.Series.mean,
        statistics.mean,
        statistics.fmean,
    ),
    "min": (min, np.min, np.amin, np.nanmin, pd.Series.min),
    "max": (max, np.max, np.amax, np.nanmax, pd.Series.max),
    "median": (np.median, np.nanmedian, pd.Series.median, statistics.median),
    "var": (pd.Series.var, statistics.variance),
    "std": (pd.Series.std, statistics.stdev),
    "var_pop": (np.var, np.nanvar, statistics.pvariance),
    "std_pop": (np.std, np.nanstd, statistics.pstdev),
}


def get_aggregate_name(aggregate: str | Aggregate | Fold) -> str:
    """Return the aggregate's name as used in output column names."""
    if isinstance(aggregate, str):
        return aggregate
    return aggregate.name if isinstance(aggregate, Fold) else aggregate.__name__


def resolve_aggregate(aggregate: str | Aggregate | Fold) -> Aggregate:
    """Resolve a name, standard function or fold to an aggregate. Any other callable is returned unchanged."""
    if isinstance(aggregate, Fold):
        return lambda values: values.fold(aggregate)
    for name, functions in _STANDARD_FUNCTIONS.items():
        if aggregate in functions:
            return AGGREGATES[name]
    if callable(aggregate):
        return aggregate
    if aggregate not in AGGREGATES:
        raise ValueError(
            f"Unknown aggregate {aggregate!r}; choose from {sorted(AGGREGATES)}"
        )
    return AGGREGATES[aggregate]


class Stat(NamedTuple):
    """An aggregate of one column. The result is null if there are fewer than ``min_values`` non-missing values."""

    column: str
    aggregate: str | Aggregate | Fold
    min_values: int = 0


Stats = Mapping[str, Stat]


class Summary:
    """Named statistics, decomposed into the totals, order statistics and folds that an operator must compute."""

    def __init__(self, stats: Stats, schema: StructType, prefix: str = "_stat") -> None:
        if not stats:
            raise ValueError("Name at least one statistic")
        by_column: dict[str, Values] = {}
        self.results: dict[str, Column] = {}
        for name, stat in stats.items():
            if stat.column not in by_column:
                by_column[stat.column] = Values(
                    schema[stat.column], f"{prefix}{len(by_column)}"
                )
            values = by_column[stat.column]
            result = resolve_aggregate(stat.aggregate)(values)
            self.results[name] = (
                F.when(values.count >= stat.min_values, result)
                if stat.min_values
                else result
            )
        self.totals = {
            name: total
            for values in by_column.values()
            for name, total in values.totals.items()
        }
        self.ordered = [values for values in by_column.values() if values.needs_order]
        self.folded_cells = {
            values.cell_name: values.cell
            for values in by_column.values()
            if values.folds
        }
        folds = {
            name: (values.cell_name, fold)
            for values in by_column.values()
            for name, fold in values.folds.items()
        }
        self.folding = Folding(folds) if folds else None

    @property
    def has_only_totals(self) -> bool:
        """Whether every statistic can be computed from mergeable totals alone."""
        return not self.ordered and not self.folding

    def totals_of_rows(self) -> list[Column]:
        """Return aggregate expressions that compute the totals from input rows."""
        return [
            total.combine.many(total.term).alias(name)
            for name, total in self.totals.items()
        ]

    def totals_of_totals(self) -> list[Column]:
        """Return aggregate expressions that merge partial totals."""
        return [
            total.combine.many(F.col(name)).alias(name)
            for name, total in self.totals.items()
        ]
