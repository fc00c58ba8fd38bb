"""User-defined Python aggregates that merge partial states instead of collecting all values into one task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any, Generic, TypeVar

import pandas as pd
from pyspark import cloudpickle

State = TypeVar("State")


def _unchanged(value: Any) -> Any:
    return value


def _concatenate(earlier: pd.Series, later: pd.Series) -> pd.Series:
    return pd.concat([earlier, later], ignore_index=True)


@dataclass(frozen=True)
class Fold(Generic[State]):
    """An aggregate defined by three functions, none of which may mutate its arguments.

    ``partial`` reduces a chunk (a non-empty pandas Series of consecutive, non-missing values) to a state.
    ``merge`` combines the states of two adjacent chunks, the earlier one first. ``finish`` converts a
    state to a result of the Spark type ``returns``. The result is null if there are no values.

    Values keep their column's type. They are ordered within a window frame, but not within a group or neighborhood.
    """

    name: str
    partial: Callable[[pd.Series], State]
    merge: Callable[[State, State], State]
    finish: Callable[[State], Any] = _unchanged
    returns: str = "double"


def from_series_function(
    func: Callable[[pd.Series], Any], returns: str = "double"
) -> Fold:
    """Wrap a function of an entire pandas Series as a fold.

    The state holds all the values, so each group must fit in a single task's memory. For larger groups,
    write a :class:`Fold` with a small state.
    """
    return Fold(func.__name__, _unchanged, _concatenate, func, returns)


class Folding:
    """Evaluates multiple folds together, each on a named column. A state has one entry per fold, None if empty."""

    def __init__(self, folds: dict[str, tuple[str, Fold]]) -> None:
        self.names = list(folds)
        self.columns = [column for column, _ in folds.values()]
        self.folds = [fold for _, fold in folds.values()]

    def partial(self, chunks: Sequence[pd.Series]) -> list:
        """Compute the partial state from one chunk of values per fold."""
        return [
            fold.partial(chunk) if len(chunk) else None
            for fold, chunk in zip(self.folds, chunks)
        ]

    def merge(self, states: Iterable[list]) -> list:
        """Merge consecutive partial states in order."""
        non_empty_entries = (
            [entry for entry in entries if entry is not None]
            for entries in zip(*states)
        )
        return [
            reduce(fold.merge, entries) if entries else None
            for fold, entries in zip(self.folds, non_empty_entries)
        ]

    def finish(self, serialized_states: Iterable[bytes]) -> dict[str, Any]:
        """Deserialize and merge consecutive states, and return each fold's result by name."""
        entries = zip(
            self.names,
            self.folds,
            self.merge(map(cloudpickle.loads, serialized_states)),
        )
        return {
            name: None if entry is None else fold.finish(entry)
            for name, fold, entry in entries
        }
