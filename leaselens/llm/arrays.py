"""Vectorized NumPy helpers for processing batches of texts."""

from __future__ import annotations

import numpy as np

# Odd 64-bit multipliers with well-distributed bits, from the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
_MIX_FIRST = 0xBF58476D1CE4E5B9
_MIX_SECOND = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= _MIX_FIRST
    values ^= values >> 27
    values *= _MIX_SECOND
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ``range(start, start + size * step, step)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - step * offsets[:-1], sizes) + np.arange(
        0, step * offsets[-1], step
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def recurs(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that equal the previous or next value."""
    is_run_start = run_start_mask(values)
    return ~(is_run_start & np.roll(is_run_start, -1))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive stop indices of each maximal run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[0::2], boundaries[1::2]


def sliding_uint64(data: bytes) -> np.ndarray:
    """Read the eight bytes at each offset as a little-endian uint64, zero-padded past the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def ngram_hashes(
    hashes: np.ndarray, length: int, current_length: int = 1
) -> np.ndarray:
    """Hash every n-gram of ``length`` items, given the hash of every n-gram of ``current_length`` items."""
    while current_length < length:
        step = min(current_length, length - current_length)
        extended_hashes = hashes[:-step] * np.uint64(pow(GOLDEN, current_length, 2**64))
        extended_hashes += hashes[step:]
        hashes = extended_hashes
        current_length = current_length + step
    return hashes


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def radix_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort non-negative integer keys, using a stable LSD radix sort."""
    order = np.argsort(keys.astype(np.uint16), kind="stable")
    for shift in range(16, int(keys.max(initial=0)).bit_length(), 16):
        order = order.take(
            np.argsort((keys.take(order) >> shift).astype(np.uint16), kind="stable")
        )
    return order
