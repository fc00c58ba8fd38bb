"""Arrays and a priority queue that spill to disk when they exceed their memory budget within a task."""

from __future__ import annotations

import heapq
import math
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np

from leaselens.llm.arrays import radix_argsort


@dataclass(frozen=True)
class SpillWorkspace:
    """Memory budget and spill directory for a task.

    An array or queue larger than ``memory_bytes`` is backed by anonymous temporary files in ``folder``, which
    are released when the task ends. Spilling is disabled without a folder. ``block`` is the batch size in items.
    """

    folder: str | None = None
    memory_bytes: int = 48 * 2**20
    block: int = 2**16

    def overflows(self, size_bytes: int) -> bool:
        """Return whether an allocation of this size should spill to disk."""
        return self.folder is not None and size_bytes > self.memory_bytes

    def zeros(self, size: int, dtype: np.dtype) -> np.ndarray:
        """Allocate a zero-filled array, on disk if it exceeds the memory budget."""
        if self.overflows(size * np.dtype(dtype).itemsize):
            return self.on_disk((size,), dtype)
        return np.zeros(size, dtype)

    def on_disk(self, shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
        """Allocate a zero-filled, memory-mapped array backed by a temporary file."""
        with tempfile.TemporaryFile(dir=self.folder) as file:
            file.truncate(math.prod(shape) * np.dtype(dtype).itemsize)
            return np.asarray(np.memmap(file, dtype, "r+", shape=shape))

    def blocks(self, size: int) -> Iterator[slice]:
        """Return slices that split ``size`` items into blocks."""
        return (
            slice(start, min(start + self.block, size))
            for start in range(0, size, self.block)
        )


class SpillingPriorityQueue:
    """A priority queue of integer tuples with block-wise push and pop and FIFO tie-breaking.

    A block has one row per field, and the first row is the priority. The queue is a heap of sorted runs.
    When the in-memory runs exceed the memory budget, they are merged into a single on-disk run, which is
    written and read sequentially.
    """

    def __init__(self, space: SpillWorkspace, num_fields: int, dtype: np.dtype) -> None:
        self._space = space
        self._nothing = np.empty((num_fields, 0), dtype)
        self._runs: list[tuple[int, int, np.ndarray]] = []
        self._ages = count()
        self._last_spilled = -1
        self._resident_bytes = 0

    def push(self, block: np.ndarray) -> None:
        """Add a block of tuples, which must already be sorted by priority."""
        self._add(next(self._ages), block)
        self._resident_bytes += block.nbytes
        if self._space.overflows(self._resident_bytes):
            self._spill()

    def pop(self, upper_bound: int, at_most: float = math.inf) -> np.ndarray:
        """Remove and return the tuples with priority less than ``upper_bound``, in insertion order.

        ``at_most`` limits the result to the oldest matching tuples and requires all matches to have the same priority.
        """
        popped = {}
        while self._runs and self._runs[0][0] < upper_bound and at_most:
            _, seq_num, run = heapq.heappop(self._runs)
            size = min(int(run[0].searchsorted(run.dtype.type(upper_bound))), at_most)
            popped[seq_num], at_most = run[:, :size], at_most - size
            self._add(seq_num, run[:, size:])
        return self._by_age(popped)

    def _add(self, seq_num: int, run: np.ndarray) -> None:
        if run.size:
            heapq.heappush(self._runs, (int(run[0, 0]), seq_num, run))

    def _spill(self) -> None:
        in_memory = self._by_age(
            {
                seq_num: run
                for _, seq_num, run in self._runs
                if seq_num > self._last_spilled
            }
        )
        self._runs = sorted(
            entry for entry in self._runs if entry[1] <= self._last_spilled
        )
        merged = self._space.on_disk(in_memory.shape, in_memory.dtype)
        merged[:] = in_memory.take(radix_argsort(in_memory[0]), axis=1)
        self._last_spilled, self._resident_bytes = next(self._ages), 0
        self._add(self._last_spilled, merged)

    def _by_age(self, runs: dict[int, np.ndarray]) -> np.ndarray:
        return np.concatenate(
            [self._nothing, *(runs[seq_num] for seq_num in sorted(runs))], axis=1
        )
