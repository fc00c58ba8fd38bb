"""Vectorized tokenization and word hashing for batches of UTF-8 texts."""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np

from leaselens.llm.arrays import (
    GOLDEN,
    sliding_uint64,
    sizes_to_offsets,
    concat_ranges,
    mix64,
    find_true_runs,
)


def _build_translation_table(separator_pattern: bytes, lower_case: bool) -> bytes:
    """Build a ``bytes.translate`` table that maps separators to spaces and optionally lowercases A-Z."""
    table = re.sub(separator_pattern, b" ", bytes(range(256)))
    return table.lower() if lower_case else table


WHITESPACE_TABLE = _build_translation_table(rb"[\x20\x09-\x0D]", lower_case=False)
LOWERCASE_WHITESPACE_TABLE = _build_translation_table(
    rb"[\x20\x09-\x0D]", lower_case=True
)
LOWERCASE_ALPHANUMERIC_TABLE = _build_translation_table(
    rb"[^0-9A-Za-z\x80-\xFF]", lower_case=True
)


class TokenizedTexts:
    """A batch of tokenized texts, with words indexed consecutively across the batch.

    ``content`` concatenates the newline-terminated texts, and ``text_offsets`` holds their start offsets.
    Word ``i`` is ``content[starts[i]:stops[i]]``. Text ``j`` has ``counts[j]`` words, starting at word ``offsets[j]``.
    """

    def __init__(self, texts: Sequence[bytes], translation_table: bytes) -> None:
        self.content = b"\n".join([*texts, b""])
        self.text_offsets = sizes_to_offsets([len(text) + 1 for text in texts])
        normalized = self.content.translate(translation_table)
        self.starts, self.stops = find_true_runs(
            np.frombuffer(normalized, np.uint8) != ord(" ")
        )
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)
        self.hashes = _hash_spans(normalized, self.starts, self.stops)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every n-gram of ``length`` words within a single text."""
        counts = np.maximum(self.counts - length + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.offsets[:-1], counts
        )

    def line_offsets(self) -> np.ndarray:
        """Return the start offset of each line in ``content``, followed by the end offset of the last line."""
        return np.concatenate(
            [
                [0],
                np.flatnonzero(np.frombuffer(self.content, np.uint8) == ord("\n")) + 1,
            ]
        )


def _hash_spans(content: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash each span by summing the hashes of its 8-byte chunks, each salted with its distance from the span's end."""
    uint64_windows = sliding_uint64(content)

    def hash_chunks(chunk_starts: np.ndarray, span_stops: np.ndarray) -> np.ndarray:
        remaining = (span_stops - chunk_starts).view(np.uint64)
        return mix64(
            (uint64_windows[chunk_starts] << (64 - 8 * np.minimum(remaining, 8)))
            + remaining * GOLDEN
        )

    hashes = hash_chunks(starts, stops)
    long_span_indices = np.flatnonzero(stops - starts > 8)
    starts = starts[long_span_indices] + 8
    stops = stops[long_span_indices]
    chunk_counts = (stops - starts + 7) >> 3
    prefix_sums = np.cumsum(
        hash_chunks(
            concat_ranges(starts, chunk_counts, step=8), np.repeat(stops, chunk_counts)
        )
    )
    hashes[long_span_indices] += np.diff(
        prefix_sums.take(np.cumsum(chunk_counts) - 1), prepend=np.uint64(0)
    )
    return hashes
