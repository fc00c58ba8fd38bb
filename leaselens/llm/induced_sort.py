"""Build the suffix array and longest common prefix (LCP) array of one shard by external induced sorting.

An LMS (leftmost S-type) suffix, called a valley in the method names, is smaller than both its neighbors in
the text. Once the LMS suffixes are sorted, an ascending and then a descending pass induce the order of the
rest: each suffix popped from a priority queue pushes the suffix that precedes it in the text. The LMS suffixes
are sorted by naming the LMS substrings and recursing on the reduced text of names, which is at most half as long.

This follows Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory" (2013),
but processes tuples in blocks rather than one at a time. The queues are read and written sequentially.
The text and name tables need random access, and are memory-mapped when they are large.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from leaselens.llm.arrays import run_start_mask, radix_argsort
from leaselens.llm.spilling import SpillingPriorityQueue, SpillWorkspace

_KEY, _POSITION, _SHARED = range(3)


class SuffixBlock(NamedTuple):
    """A block of sorted suffixes: their start ``positions`` and each one's LCP with the previous (``shared``)."""

    positions: np.ndarray
    shared: np.ndarray


def iter_suffixes_descending(
    text: np.ndarray, alphabet_size: int, space: SpillWorkspace
) -> Iterator[SuffixBlock]:
    """Yield all suffixes in descending order. Symbols must be below ``alphabet_size`` and end with a unique 0 sentinel."""
    level = _RecursionLevel(text, alphabet_size, space)
    if len(text) == 1:
        yield SuffixBlock(*np.zeros((2, 1), level.index))
        return
    lms_positions = level.find_valleys()
    reduced_text, name_count = level.name_valleys(lms_positions)
    reduced_suffixes = level.reverse(
        iter_suffixes_descending(reduced_text, name_count, space), len(reduced_text)
    )
    for block, _ in level.induce(
        level.lift(lms_positions, reduced_suffixes), with_shared=True
    ):
        yield SuffixBlock(block[_POSITION], block[_SHARED])


class _RecursionLevel:
    """Holds the text and sorting steps for one level of the recursion."""

    def __init__(
        self, text: np.ndarray, alphabet_size: int, space: SpillWorkspace
    ) -> None:
        self.text = text
        self.alphabet = alphabet_size
        self.space = space
        self.index = np.int32 if len(text) < 2**29 else np.int64
        self.pages = self._cut_alphabet()

    def find_valleys(self) -> np.ndarray:
        """Return the LMS positions, where the text decreases and then, after any equal symbols, increases or ends."""
        lms_positions = self.space.zeros(len(self.text) // 2 + 1, self.index)
        count = 0
        run_starts = np.empty(0, np.int64)
        for chunk in self.space.blocks(len(self.text) - 1):
            run_starts = np.append(
                run_starts[-1:],
                np.flatnonzero(self.text[1:][chunk] != self.text[chunk])
                + chunk.start
                + 1,
            )
            is_descent = self.text.take(run_starts) < self.text.take(run_starts - 1)
            local_minima = run_starts.take(
                np.flatnonzero(is_descent[:-1] & ~is_descent[1:])
            )
            lms_positions[count : count + len(local_minima)] = local_minima
            count += len(local_minima)
        lms_positions[count] = len(self.text) - 1
        return lms_positions[: count + 1]

    def name_valleys(self, lms_positions: np.ndarray) -> tuple[np.ndarray, int]:
        """Name each LMS substring by its dense rank, and return the reduced text and its alphabet size."""
        lms_index_lookup = self.space.zeros(len(self.text) // 2 + 1, self.index)
        for chunk in self.space.blocks(len(lms_positions)):
            lms_index_lookup[lms_positions[chunk] >> 1] = np.arange(
                chunk.start, chunk.stop
            )
        lms_chunks = (
            lms_positions[chunk] for chunk in self.space.blocks(len(lms_positions))
        )
        seeds = (
            SuffixBlock(
                chunk.take(radix_argsort(self.text.take(chunk))), np.zeros_like(chunk)
            )
            for chunk in lms_chunks
        )

        names = self.space.zeros(len(lms_positions), self.index)
        name_count = 0
        starts = lms_positions[-1:]
        for block, is_seed in self.induce(seeds, with_shared=False):
            s_positions = block[_POSITION].take(np.flatnonzero(~is_seed))
            is_lms = self.text.take(s_positions - 1) > self.text.take(s_positions)
            starts = np.append(starts[-1:], s_positions.take(np.flatnonzero(is_lms)))
            lms_indices = lms_index_lookup.take(starts >> 1)
            lengths = lms_positions.take(lms_indices + 1, mode="clip") - starts + 1
            is_duplicate = (
                self.compare(
                    starts[:-1], starts[1:], lengths[1:] * (lengths[1:] == lengths[:-1])
                )
                == lengths[1:]
            )
            names[lms_indices[1:]] = name_count + np.cumsum(~is_duplicate)
            name_count += int(np.count_nonzero(~is_duplicate))
        return np.subtract(name_count, names, out=names), max(name_count, 1)

    def lift(
        self, lms_positions: np.ndarray, reduced_suffixes: Iterable[SuffixBlock]
    ) -> Iterator[SuffixBlock]:
        """Map the sorted suffixes and LCP values of the reduced text back to LMS suffixes of this text."""
        starts = lms_positions[-1:]
        for lms_indices, reduced_lcp in reduced_suffixes:
            starts = np.append(starts[-1:], lms_positions.take(lms_indices))
            known_lcp = lms_positions.take(lms_indices + reduced_lcp) - starts[1:]
            limit = len(self.text) * (starts[:-1] != starts[1:])
            yield SuffixBlock(
                starts[1:],
                known_lcp
                + self.compare(starts[:-1] + known_lcp, starts[1:] + known_lcp, limit),
            )

    def induce(
        self, lms_blocks: Iterable[SuffixBlock], with_shared: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Induce all suffixes from ascending LMS suffixes, returning the descending output of the second pass."""
        ascending_pass = _InductionPass(self, False, with_shared).run(lms_blocks)
        l_suffixes = (
            SuffixBlock(*block[1:].take(np.flatnonzero(~is_seed), axis=1))
            for block, is_seed in ascending_pass
        )
        return _InductionPass(self, True, with_shared).run(
            self.reverse(l_suffixes, len(self.text))
        )

    def reverse(
        self, blocks: Iterable[SuffixBlock], max_size: int
    ) -> Iterator[SuffixBlock]:
        """Yield the suffixes in reverse order, realigning their LCP values."""
        positions, lcp = (self.space.zeros(max_size + 1, self.index) for _ in range(2))
        size = 0
        for block in blocks:
            chunk = slice(size, size + len(block.positions))
            positions[chunk], lcp[chunk], size = (
                block.positions,
                block.shared,
                chunk.stop,
            )
        for chunk in self.space.blocks(size):
            yield SuffixBlock(
                positions[:size][::-1][chunk], lcp[: size + 1][::-1][chunk]
            )

    def compare(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Compute the LCP of each pair of suffixes, up to its ``limit``, by comparing symbols directly."""
        lcp, offset = np.zeros(len(left), self.index), 0
        active_pairs = np.flatnonzero(limit)
        while len(active_pairs):
            is_match = self.text.take(
                left.take(active_pairs) + offset
            ) == self.text.take(right.take(active_pairs) + offset)
            lcp[active_pairs] = offset + is_match
            offset += 1
            active_pairs = active_pairs.take(
                np.flatnonzero(is_match & (limit.take(active_pairs) > offset))
            )
        return lcp

    def _cut_alphabet(self) -> list[int]:
        """Partition the alphabet into pages and return their boundaries.

        Each page has either a single symbol or fewer suffixes than the block size.
        """
        counts = self.space.zeros(self.alphabet, np.int64)
        for chunk in self.space.blocks(len(self.text)):
            np.add.at(counts, self.text[chunk], 1)
        block_ends = np.arange(self.space.block, len(self.text) + 1, self.space.block)
        boundary_symbols = np.cumsum(counts, out=counts).searchsorted(block_ends)
        return sorted(
            {
                0,
                *boundary_symbols.tolist(),
                *(boundary_symbols + 1).tolist(),
                self.alphabet,
            }
        )


class _InductionPass:
    """One induction pass, run in increasing key order. Keys are the symbols, inverted if ``descending``."""

    def __init__(
        self, level: _RecursionLevel, descending: bool, with_shared: bool
    ) -> None:
        self._level = level
        self._descending = descending
        self._with_shared = with_shared
        self._induced = SpillingPriorityQueue(level.space, 3, level.index)
        self._latest = np.full((3, 1), -1, level.index)
        self._minima = _LcpInducer(level) if with_shared else None

    def run(
        self, sorted_seeds: Iterable[SuffixBlock]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield sorted blocks of (key, position, LCP) tuples, each with a mask marking its seeds."""
        level = self._level
        seed_queue = SpillingPriorityQueue(level.space, 3, level.index)
        for positions, lcp in sorted_seeds:
            seed_queue.push(np.stack([self._keys(positions), positions, lcp]))
        page_bounds = (
            [level.alphabet - bound for bound in reversed(level.pages)]
            if self._descending
            else level.pages
        )
        for low, high in pairwise(page_bounds):
            if high - low == 1:
                for queue, min_key in ((self._induced, low), (seed_queue, high)):
                    while (block := queue.pop(high, level.space.block)).size:
                        self._join_seeds(block)
                        yield self._settle(block, min_key), np.full(
                            block.shape[1], queue is seed_queue
                        )
            else:
                block, is_seed = self._sort_page(
                    self._induced.pop(high), seed_queue.pop(high), low, high
                )
                if block.size:
                    yield self._settle(block, high), is_seed

    def _keys(self, positions: np.ndarray) -> np.ndarray:
        symbols = self._level.text.take(positions).astype(self._level.index, copy=False)
        return self._level.alphabet - 1 - symbols if self._descending else symbols

    def _settle(self, block: np.ndarray, min_key: int) -> np.ndarray:
        """Enqueue the suffixes induced by a sorted block: its text predecessors with a key of at least ``min_key``."""
        # The text is treated as circular, so the first suffix induces the last, which ends the descending pass.
        block[_POSITION, -1] %= len(self._level.text)
        preceding_keys = self._keys(block[_POSITION] - 1)
        inducers = np.flatnonzero(preceding_keys >= min_key)
        inducers = inducers.take(radix_argsort(preceding_keys.take(inducers)))
        keys = preceding_keys.take(inducers)
        lcp = (
            self._minima.induce(block[_SHARED], inducers, keys)
            if self._with_shared
            else np.zeros_like(keys)
        )
        self._induced.push(np.stack([keys, block[_POSITION].take(inducers) - 1, lcp]))
        self._latest = block[:, -1:]
        return block

    def _join_seeds(self, block: np.ndarray) -> None:
        """Set the LCP between each key's last induced suffix and first seed, which share only a run of that symbol."""
        if self._with_shared:
            keys, positions, lcp = np.concatenate([self._latest, block], axis=1)
            boundaries = np.flatnonzero((lcp[1:] == 0) & (keys[1:] == keys[:-1]))
            no_limit = np.full(len(boundaries), len(self._level.text))
            block[_SHARED, boundaries] = self._level.compare(
                positions[boundaries], positions[boundaries + 1], no_limit
            )

    def _sort_page(
        self, induced: np.ndarray, seeds: np.ndarray, low: int, high: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort a multi-key page in memory, including the suffixes it induces within its own key range."""
        entries = np.concatenate([induced, seeds], axis=1)
        order = radix_argsort(entries[_KEY] - low)
        entries = entries.take(order, axis=1)
        is_seed = order >= induced.shape[1]
        self._join_seeds(entries)
        keys, inducers, roots = self._follow_chains(entries, is_seed, high)
        if len(keys) == len(is_seed):
            return entries, is_seed

        # Within a key, suffixes induced from earlier pages come first, then those from this page, then seeds.
        priorities = np.concatenate(
            [2 * is_seed, np.ones(len(keys) - len(is_seed), int)]
        )
        order = _order_chains(3 * (keys - low) + priorities, inducers, len(is_seed))
        depths = _chain_depths(inducers, len(is_seed)).take(order).astype(entries.dtype)
        roots = roots.take(order)
        block = np.stack(
            [
                keys.take(order),
                entries[_POSITION].take(roots) - depths,
                entries[_SHARED].take(roots),
            ]
        )
        if self._with_shared:
            # If adjacent suffixes match all the way to their root entries, add the LCP of those entries.
            left = np.flatnonzero(depths[:-1] + depths[1:])
            limit = np.where(
                depths[left] == depths[left + 1], depths[left], len(self._level.text)
            )
            lcp = self._level.compare(
                block[_POSITION, left], block[_POSITION, left + 1], limit
            )
            full_matches = left[lcp == limit]
            lcp[lcp == limit] += _range_minima(
                entries[_SHARED], roots[full_matches] + 1, roots[full_matches + 1]
            )
            block[_SHARED, left + 1] = lcp
        return block, priorities.take(order) == 2

    def _follow_chains(
        self, entries: np.ndarray, is_seed: np.ndarray, high: int
    ) -> list[np.ndarray]:
        """Return the keys, inducers and roots of the entries and of all they induce below ``high``, breadth first."""
        positions = entries[_POSITION]
        min_keys = entries[_KEY] + is_seed
        roots = np.arange(len(is_seed))
        frontiers = [(entries[_KEY], roots, roots)]
        offset = 0
        while len(positions):
            preceding_keys = self._keys(positions - 1)
            in_page = np.flatnonzero(
                (preceding_keys >= min_keys) & (preceding_keys < high)
            )
            frontiers.append(
                (preceding_keys[in_page], offset + in_page, roots[in_page])
            )
            offset += len(positions)
            positions = positions[in_page] - 1
            min_keys = preceding_keys[in_page]
            roots = roots[in_page]
        return [np.concatenate(column) for column in zip(*frontiers)]


class _LcpInducer:
    """Induces LCP values: the LCP of two suffixes with the same key is one more than that of their inducers.

    The inducers' LCP is the minimum of the values scanned between them. From earlier blocks, it is enough
    to keep a monotonic stack of the values that are smaller than all later ones.
    """

    def __init__(self, level: _RecursionLevel) -> None:
        self._last_inducer = level.space.zeros(level.alphabet, level.index)
        self._ranks = np.zeros(1, np.int64)
        self._values = np.full(1, -1, level.index)

    def induce(
        self, block_lcp: np.ndarray, inducers: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Consume a block's LCP values and return those of its induced suffixes, which must be sorted by key."""
        values = np.concatenate([self._values, block_lcp])
        ranks = np.concatenate(
            [self._ranks, self._ranks[-1] + 1 + np.arange(len(block_lcp))]
        )
        range_ends = inducers + len(self._values)
        range_starts = np.roll(range_ends, 1) + 1
        bucket_starts = np.flatnonzero(run_start_mask(keys))
        # The range for a key's very first suffix includes the initial -1 sentinel, so its LCP is 0.
        range_starts[bucket_starts] = self._ranks.searchsorted(
            self._last_inducer[keys[bucket_starts]]
        )
        self._last_inducer[keys[bucket_starts]] = (
            ranks[range_ends[np.roll(bucket_starts, -1) - 1]] + 1
        )

        trailing_minima = np.minimum.accumulate(values[:0:-1])[::-1]
        stack_indices = np.append(
            np.flatnonzero(values[:-1] < trailing_minima), len(values) - 1
        )
        self._ranks, self._values = ranks[stack_indices], values[stack_indices]
        return _range_minima(values, range_starts, range_ends) + 1


def _order_chains(keys: np.ndarray, inducers: np.ndarray, n_roots: int) -> np.ndarray:
    """Argsort by key. The first ``n_roots`` items are already sorted; ties among the rest are broken by inducer rank."""
    order = radix_argsort(keys)
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.arange(len(order))
    slots = np.flatnonzero(order >= n_roots)
    induced = order[slots]
    is_group_start = run_start_mask(keys[induced])
    while not is_group_start.all():
        ranks[induced] = np.maximum.accumulate(slots * is_group_start)
        rank_pairs = ranks[induced] * len(order) + ranks[inducers[induced]]
        refined_order = np.argsort(rank_pairs)
        induced = induced[refined_order]
        is_group_start = run_start_mask(rank_pairs[refined_order])
        inducers = inducers[inducers]
    order[slots] = induced
    return order


def _chain_depths(inducers: np.ndarray, n_roots: int) -> np.ndarray:
    """Compute each item's distance from its root entry by pointer jumping."""
    depths = (np.arange(len(inducers)) >= n_roots).astype(np.int64)
    while inducers[-1] >= n_roots:
        depths = depths + depths[inducers]
        inducers = inducers[inducers]
    return depths


def _range_minima(
    values: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries over the inclusive ranges ``[first, last]`` using a sparse table."""
    levels = np.frexp(last - first + 1)[1] - 1
    table = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        size = len(values) - (1 << level) + 1
        np.minimum(
            table[level - 1, :size],
            table[level - 1, half : half + size],
            out=table[level, :size],
        )
    row_offsets = levels * len(values)
    return np.minimum(
        table.take(row_offsets + first),
        table.take(row_offsets + last + 1 - (1 << levels)),
    )
