"""Pure-Python reference implementations of the built-in aggregates, for testing the distributed operators."""

import math
import statistics

from pyspark.sql import functions as F

from leaselens.functions.aggregates import Stat, quantile, trimmed_mean


def root_mean_square(values):
    return F.sqrt(F.try_divide(values.sum(lambda value: value * value), values.count))


def _with_min_count(min_count, aggregate_fn):
    return lambda values: aggregate_fn(values) if len(values) >= min_count else None


def _percentile_90(values):
    return (
        values[0]
        if len(values) == 1
        else statistics.quantiles(values, n=10, method="inclusive")[-1]
    )


def _reference_trimmed_mean(values):
    trim_count = len(values) // 10
    return statistics.fmean(values[trim_count : len(values) - trim_count])


_CUSTOM_AGGREGATES = {
    "q90": quantile(0.9),
    "trimmed": trimmed_mean,
    "rms": root_mean_square,
}
_REFERENCE_AGGREGATES = {
    "count": len,
    "sum": sum,
    "mean": _with_min_count(1, statistics.fmean),
    "min": _with_min_count(1, min),
    "max": _with_min_count(1, max),
    "var": _with_min_count(2, statistics.variance),
    "std_pop": _with_min_count(1, statistics.pstdev),
    "rms": _with_min_count(
        1, lambda values: math.sqrt(statistics.fmean(value**2 for value in values))
    ),
    "median": _with_min_count(1, statistics.median),
    "q90": _with_min_count(1, _percentile_90),
    "trimmed": _with_min_count(1, _reference_trimmed_mean),
}
ALL_AGGREGATES = tuple(_REFERENCE_AGGREGATES)


def build_stats(column, names=ALL_AGGREGATES):
    return {name: Stat(column, _CUSTOM_AGGREGATES.get(name, name)) for name in names}


def compute_expected_aggregates(values, names=ALL_AGGREGATES):
    valid_values = sorted(
        value for value in values if value is not None and not math.isnan(value)
    )
    return [_REFERENCE_AGGREGATES[name](valid_values) for name in names]
