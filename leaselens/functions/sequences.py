"""Order-dependent folds, which also serve as examples for writing custom folds."""

from __future__ import annotations

from typing import Any

import numpy as np
import pandas as pd

from leaselens.functions.folds import Fold


def _abs_change_partial(values: pd.Series) -> tuple:
    """Return the first value, the last value, and the sum and count of absolute consecutive differences."""
    array = values.to_numpy(object)
    return array[0], array[-1], np.abs(np.diff(array)).sum(), len(array) - 1


def _abs_change_merge(earlier: tuple, later: tuple) -> tuple:
    first, earlier_last, earlier_sum, earlier_count = earlier
    later_first, last, later_sum, later_count = later
    return (
        first,
        last,
        earlier_sum + abs(later_first - earlier_last) + later_sum,
        earlier_count + 1 + later_count,
    )


def _abs_change_finish(steps: tuple) -> float | None:
    *_, total, count = steps
    return total / count if count else None


def _drawdown_partial(values: pd.Series) -> tuple:
    """Return the maximum, the minimum and the maximum drawdown (largest decline from a value to a later one)."""
    array = values.to_numpy(object)
    running_max = np.maximum.accumulate(array)
    return running_max[-1], array.min(), (running_max - array).max()


def _drawdown_merge(earlier: tuple, later: tuple) -> tuple:
    highs, lows, drawdowns = zip(earlier, later)
    return max(highs), min(lows), max(*drawdowns, highs[0] - lows[1])


def _drawdown_finish(extremes: tuple) -> int:
    return extremes[-1]


def _last(values: pd.Series) -> Any:
    return values.iloc[-1]


def _keep_last(_earlier: Any, later: Any) -> Any:
    return later


MEAN_ABS_CHANGE = Fold(
    "mean_step",
    _abs_change_partial,
    _abs_change_merge,
    _abs_change_finish,
    returns="double",
)
MAX_DRAWDOWN = Fold(
    "largest_drop",
    _drawdown_partial,
    _drawdown_merge,
    _drawdown_finish,
    returns="bigint",
)
LAST_TEXT = Fold("last", _last, _keep_last, returns="string")
