"""Detect benchmark text in training documents using winnowing (Schleimer, Wilkerson and Aiken, 2003).

A window's fingerprint is the minimum hash of its word n-grams, where n is half the window length. Identical
windows select the same n-gram, so joining on fingerprints finds every shared window even though only about
two in seven n-grams are selected. Each match is then extended word by word to the boundaries of the overlap.

Each fingerprint includes its surrounding words, and a fixed-size bitmap filter drops nearly all fingerprints
that are not in the benchmark. Documents are therefore read once and never shuffled, whatever the benchmark size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaselens.llm.arrays import (
    ngram_hashes,
    concat_ranges,
    run_start_mask,
    mix64,
    sliding_min,
)
from leaselens.llm.batches import ColumnBatch, flat_map_texts, to_list_array, utf8_bytes
from leaselens.llm.documents import (
    attach,
    document_key,
    to_keyed_content,
    unique_column_name,
)
from leaselens.llm.scratch import ScratchStore, checkpoint_for_join, scratch_space
from leaselens.llm.spans import merge_spans, array_or_empty
from leaselens.llm.words import LOWERCASE_ALPHANUMERIC_TABLE, TokenizedTexts
from leaselens.storage import checkpoint

_FINGERPRINT_SCHEMA = "n_words bigint, length int, fingerprint bigint, place int, before array<bigint>, onward array<bigint>"
_FILTER_BITS = 2**26
_POSITION_MASK = 2**32 - 1


@dataclass(frozen=True)
class Decontaminator:
    """Finds all occurrences of windows from ``benchmark``, a DataFrame of ``item_id`` and ``text``.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. Words
    are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.

    Null and empty texts have no words, in both documents and benchmark, and long texts are never truncated.
    Matching depends only on a row's text, so null and duplicate ids are safe. Duplicate items count once.
    An item with a null id produces hit spans but is omitted from ``item_ids``. An empty benchmark matches nothing.
    """

    benchmark: DataFrame
    window_words: int = 10

    def report(self, documents_df: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_words``, ``hit_spans`` (word offsets) and matching ``item_ids``."""
        with scratch_space(documents_df.sparkSession, "decontamination") as scratch:
            word_counts_df, hits_df = self._search(documents_df, scratch)
            word_counts_df, hits_df = checkpoint(word_counts_df), checkpoint_for_join(
                hits_df
            )
        return word_counts_df.join(hits_df, "key", "left").select(
            "key.doc_id",
            "n_words",
            array_or_empty(F.col("spans")).alias("hit_spans"),
            array_or_empty(F.col("item_ids")).alias("item_ids"),
        )

    def drop_contaminated(self, documents_df: DataFrame) -> DataFrame:
        """Drop documents that contain any benchmark window."""
        with scratch_space(documents_df.sparkSession, "decontamination") as scratch:
            hits_df = checkpoint_for_join(
                self._search(documents_df, scratch)[1].select(
                    "key", F.lit(True).alias("hit")
                )
            )
        hit_col = unique_column_name(documents_df, "hit")
        flagged_df = attach(
            documents_df, document_key(), hits_df, lambda match: {hit_col: match["hit"]}
        )
        return flagged_df.filter(F.col(hit_col).isNull()).drop(hit_col)

    def _search(
        self, documents_df: DataFrame, scratch: ScratchStore
    ) -> tuple[DataFrame, DataFrame]:
        """Return the word count of every row, and the spans and item ids of contaminated documents."""
        item_fingerprints_df = scratch.table(self._item_fingerprints())
        lengths = sorted(
            row.length
            for row in item_fingerprints_df.select("length").distinct().collect()
        )
        bitmap_broadcast = documents_df.sparkSession.sparkContext.broadcast(
            _build_bitmap_filter(item_fingerprints_df)
        )
        winnow = partial(
            _generate_fingerprints, lengths=lengths, wanted=bitmap_broadcast
        )
        doc_fingerprints_df = scratch.table(
            flat_map_texts(to_keyed_content(documents_df), winnow, _FINGERPRINT_SCHEMA)
        )

        matches_df = doc_fingerprints_df.join(
            item_fingerprints_df, ["length", "fingerprint"]
        ).select(
            "key",
            "item_id",
            "length",
            (F.col("place") - _common_prefix_length("before", "item_before")).alias(
                "start"
            ),
            (F.col("place") + _common_prefix_length("onward", "item_onward")).alias(
                "stop"
            ),
        )
        hits_df = matches_df.filter(F.col("stop") - F.col("start") >= F.col("length"))
        word_counts_df = doc_fingerprints_df.filter(F.col("length") == 0).select(
            "key", "n_words"
        )
        return word_counts_df, merge_spans(
            hits_df, F.sort_array(F.collect_set("item_id")).alias("item_ids")
        )

    def _item_fingerprints(self) -> DataFrame:
        texts_df = self.benchmark.select(
            "item_id", utf8_bytes(F.col("text")).alias("content")
        )
        all_lengths_df = flat_map_texts(
            texts_df,
            partial(_generate_fingerprints, lengths=range(1, self.window_words + 1)),
            _FINGERPRINT_SCHEMA,
        )
        fingerprints_df = all_lengths_df.filter(
            (F.col("length") == F.least("n_words", F.lit(self.window_words)))
            & (F.col("length") > 0)
        )
        context_cols = [
            F.col(side).alias(f"item_{side}") for side in ("before", "onward")
        ]
        return fingerprints_df.select(
            "item_id", "length", "fingerprint", *context_cols
        ).distinct()


def _build_bitmap_filter(fingerprints_df: DataFrame) -> np.ndarray:
    """Build a bitmap of the benchmark fingerprints, indexed by their low-order bits."""
    bits_df = fingerprints_df.select(
        F.pmod("fingerprint", F.lit(_FILTER_BITS)).alias("bit")
    )
    nonzero_blocks = (
        bits_df.groupBy(F.shiftright("bit", 6))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit & 63)))"))
        .toArrow()
    )
    bitmap = np.zeros(_FILTER_BITS // 64, np.int64)
    bitmap[nonzero_blocks[0].to_numpy()] = nonzero_blocks[1].to_numpy()
    return bitmap


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    """Return the length of the common prefix of two array columns."""
    is_equal = F.zip_with(
        left_col, right_col, lambda left, right: left.eqNullSafe(right)
    )
    return F.array_position(F.array_append(is_equal, False), False) - 1


def _generate_fingerprints(
    texts: Sequence[bytes], lengths: Sequence[int], wanted: Broadcast | None = None
) -> Iterator[ColumnBatch]:
    """Yield a header row (``length`` 0) for each text, then the fingerprints for each window length."""
    words = TokenizedTexts(texts, LOWERCASE_ALPHANUMERIC_TABLE)
    yield _fingerprints_with_context(
        words,
        np.arange(len(texts)),
        words.offsets[:-1],
        np.zeros(len(texts), np.uint64),
        0,
        0,
    )
    for length in lengths:
        ngram_size = (length + 1) // 2
        hashes = mix64(ngram_hashes(words.hashes, ngram_size))
        packed_hashes = (hashes << 32) | np.arange(len(hashes), dtype=np.uint64)
        rows, window_starts = words.windows(length)
        positions = (
            sliding_min(packed_hashes, length - ngram_size + 1)
            .take(window_starts)
            .view(np.int64)
            & _POSITION_MASK
        )
        selected = np.flatnonzero(run_start_mask(positions))
        fingerprints = mix64(hashes.take(positions.take(selected)))
        if wanted is not None:
            bits = fingerprints.view(np.int64) & (_FILTER_BITS - 1)
            filter_hits = np.flatnonzero(
                (wanted.value.take(bits >> 6) >> (bits & 63)) & 1
            )
            selected = selected[filter_hits]
            fingerprints = fingerprints[filter_hits]
        yield _fingerprints_with_context(
            words,
            rows[selected],
            positions[selected],
            fingerprints,
            length,
            length - ngram_size,
        )


def _fingerprints_with_context(
    words: TokenizedTexts,
    rows: np.ndarray,
    positions: np.ndarray,
    fingerprints: np.ndarray,
    length: int,
    max_lookback: int,
) -> ColumnBatch:
    """Return fingerprints with the hashes of all words an enclosing window can cover, ordered nearest first."""
    local_positions = positions - words.offsets[rows]
    n_before = np.minimum(local_positions, max_lookback)
    n_onward = np.minimum(words.counts[rows] - local_positions, length)
    return {
        "row": rows,
        "n_words": words.counts[rows],
        "length": np.full(len(rows), length),
        "fingerprint": fingerprints,
        "place": local_positions,
        "before": to_list_array(
            words.hashes[concat_ranges(positions - 1, n_before, -1)], n_before
        ),
        "onward": to_list_array(
            words.hashes[concat_ranges(positions, n_onward)], n_onward
        ),
    }
