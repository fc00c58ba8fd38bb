"""Word shingle sets, exact intersection sizes and MinHash signatures."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple, TypeVar

import numpy as np
from pyspark.sql import Column

from leaselens.llm.arrays import (
    GOLDEN,
    ngram_hashes,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
    mix64,
)
from leaselens.llm.words import LOWERCASE_WHITESPACE_TABLE, TokenizedTexts

Numbers = TypeVar("Numbers", np.ndarray, Column)

_PRODUCT_COLUMNS = 2048


class Shingles(NamedTuple):
    """Concatenated 64-bit shingle hashes for a batch of texts, with the shingle count of each text."""

    hashes: np.ndarray
    sizes: np.ndarray

    def split(self) -> list[np.ndarray]:
        """Return one array of hashes per text."""
        return [
            self.hashes[start:stop]
            for start, stop in pairwise(sizes_to_offsets(self.sizes).tolist())
        ]

    def distinct(self) -> Shingles:
        """Sort and deduplicate each text's hashes."""
        hash_sets = [
            hashes[run_start_mask(hashes)] for hashes in map(np.sort, self.split())
        ]
        return Shingles(
            np.concatenate([self.hashes[:0], *hash_sets]),
            np.array([len(hashes) for hashes in hash_sets], np.int64),
        )

    def minhashes(self, num_perm: int) -> np.ndarray:
        """Return each text's MinHash signature over ``num_perm`` permutations, or zeros if it has no shingles."""
        values = (self.hashes >> 32).astype(np.uint32) | 1
        non_empty = np.flatnonzero(self.sizes)
        starts = sizes_to_offsets(self.sizes)[non_empty]
        permuted = np.empty_like(values)
        signatures = np.zeros((num_perm, len(self.sizes)), np.uint64)
        for row, multiplier in zip(
            signatures,
            mix64(np.arange(1, num_perm + 1, dtype=np.uint64)).astype(np.uint32) | 1,
        ):
            row[non_empty] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        return signatures.T

    def overlaps(self, left_mask: np.ndarray, right_mask: np.ndarray) -> np.ndarray:
        """Compute pairwise intersection sizes between the sets selected by the two masks, using matrix products."""
        set_indices = np.repeat(np.arange(len(self.sizes)), self.sizes)
        order = np.argsort(self.hashes)
        set_indices = set_indices[order]
        is_first = run_start_mask(self.hashes[order])
        is_duplicate = ~(is_first & np.roll(is_first, -1))
        set_indices = set_indices[is_duplicate]
        columns = np.cumsum(is_first[is_duplicate]) - 1

        intersection_sizes = np.zeros(
            (np.count_nonzero(left_mask), np.count_nonzero(right_mask)), np.int64
        )
        chunk_starts = np.flatnonzero(
            run_start_mask(columns // _PRODUCT_COLUMNS)
        ).tolist()
        for start, stop in pairwise([*chunk_starts, len(columns)]):
            incidence = np.zeros(
                (len(self.sizes), columns[stop - 1] - columns[start] + 1), np.float32
            )
            incidence[set_indices[start:stop], columns[start:stop] - columns[start]] = 1
            intersection_sizes += (
                incidence[left_mask] @ incidence[right_mask].T
            ).astype(np.int64)
        return intersection_sizes


@dataclass(frozen=True)
class JaccardSimilarity:
    """Treats two texts as near-duplicates if the Jaccard similarity of their shingle sets is at least ``threshold``.

    Words are split on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words`` consecutive
    words, or all the words of a shorter text. A text with no words never matches.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need at least one word, and the threshold lies above 0 and up to 1"
            )

    def shingles(self, texts: Sequence[bytes]) -> Shingles:
        """Return the shingle hashes of each text, including duplicates."""
        words = TokenizedTexts(texts, LOWERCASE_WHITESPACE_TABLE)
        padded_sizes = np.maximum(words.counts, self.shingle_words)
        offsets = sizes_to_offsets(padded_sizes)
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes
        sizes = (padded_sizes - self.shingle_words + 1) * (words.counts > 0)
        return Shingles(
            mix64(
                ngram_hashes(padded, self.shingle_words).take(
                    concat_ranges(offsets[:-1], sizes)
                )
            ),
            sizes,
        )

    def holds(
        self, intersection_size: Numbers, size: Numbers, other_size: Numbers
    ) -> Numbers:
        """Check whether sets with the given sizes and intersection size meet the threshold, using exact arithmetic."""
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        return (intersection_size > 0) & (
            intersection_size * threshold.denominator
            >= (size + other_size - intersection_size) * threshold.numerator
        )


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """Hash signatures of shape (texts, bands, rows) to one LSH key per band. Different bands get different keys."""
    keys = np.arange(signatures.shape[1], dtype=np.uint64)
    for row in range(signatures.shape[2]):
        keys = mix64(keys * GOLDEN + signatures[:, :, row])
    return keys
