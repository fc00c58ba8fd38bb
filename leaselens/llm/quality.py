"""Document quality filtering based on the fraction of words in content lines rather than boilerplate.

A conditional random field (CRF) labels each text's lines in sequence, using their surface features and
the labels of adjacent lines. All features are language-independent.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaselens.llm.arrays import GOLDEN, ngram_hashes, sizes_to_offsets, run_start_mask
from leaselens.llm.batches import (
    ColumnBatch,
    flat_map_texts,
    to_list_array,
    per_text,
    utf8_bytes,
)
from leaselens.llm.crf import ChainCrf
from leaselens.llm.documents import digest, sample_labeled_documents, with_outputs
from leaselens.llm.words import WHITESPACE_TABLE, TokenizedTexts

_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "content_words",
)
# Byte classes counted per line. Each code point is counted once, by its leading byte.
_BYTE_CLASS_PATTERNS = {
    "characters": rb"[^\x20\x09-\x0D\x80-\xBF]",
    "symbols": rb"[#*$%&|<>]",
    "capitals": rb"[A-Z]",
    "digits": rb"[0-9]",
    "stops": rb"[.,;:?]",
}
_BYTE_CLASS_TABLES = {
    name: bytes(bool(re.match(pattern, bytes([byte]))) for byte in range(256))
    for name, pattern in _BYTE_CLASS_PATTERNS.items()
}
_NUM_FEATURES = 15
_REPEAT_WINDOW_WORDS = 8
_CHAIN_LINES = 16


@dataclass(frozen=True)
class QualityFilter:
    """Keeps documents that pass two base rules and have at least ``min_content_share`` of their words in content lines.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` percent of them
    in eight-word windows that repeat within the text. Words are split on ASCII whitespace.
    """

    lines: ChainCrf
    min_content_share: float = 0.5
    min_words: int = 20
    max_repeat_percent: int = 30

    def judge(self, documents: DataFrame) -> DataFrame:
        """Add quality metrics, ``is_content`` (one label per non-blank line), ``base_failed`` and ``kept``.

        The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` and
        ``content_words``. Each row is evaluated independently on its full text. Null or blank texts have
        zero counts and ``kept`` set to false.
        """
        schema = ", ".join(
            [
                *(f"{name} bigint" for name in _COUNT_COLUMNS),
                "is_content array<boolean>",
            ]
        )
        metrics = per_text(
            partial(_measure, model=self.lines), schema, utf8_bytes(F.col("text"))
        )
        return with_outputs(documents, metrics, self._verdict)

    def _verdict(self, metrics: Column) -> Mapping[str, Column]:
        word_count = metrics["n_words"]
        base_failed = (word_count < self.min_words) | (
            100 * metrics["n_repeat_words"] > self.max_repeat_percent * word_count
        )
        has_content = (word_count > 0) & (
            metrics["content_words"] >= self.min_content_share * word_count
        )
        columns = {name: metrics[name] for name in (*_COUNT_COLUMNS, "is_content")}
        return {
            **columns,
            "base_failed": base_failed,
            "kept": ~base_failed & has_content,
        }


def fit_line_model(examples: DataFrame, max_chains: int = 5000) -> ChainCrf:
    """Train the line CRF on ``text`` and ``is_content``, which holds one label per line, including empty lines.

    Texts are split into chains of 16 lines, and at most ``max_chains`` chains are sampled by hash.
    With no training data, the returned model labels every line as content.
    """
    valid_examples = examples.filter(
        F.size("is_content") == F.size(F.split("text", "\n"))
    )
    texts = valid_examples.select(
        utf8_bytes(F.col("text")).alias("content"), "is_content"
    )
    chains = flat_map_texts(
        texts,
        _build_training_chains,
        "features array<double>, labels array<boolean>",
        texts.columns,
    )
    sample = (
        chains.orderBy(F.xxhash64("features", "labels")).limit(max_chains).toArrow()
    )
    if not sample.num_rows:
        return ChainCrf(np.zeros(_NUM_FEATURES), np.zeros((2, 2)))
    features, labels = (pc.list_flatten(column).to_numpy() for column in sample.columns)
    lengths = pc.list_value_length(sample["labels"]).to_numpy()
    return ChainCrf.fit(
        features.reshape(-1, _NUM_FEATURES), labels.astype(int), lengths
    )


def label_lines(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 5000,
    common_share: float = 0.001,
) -> DataFrame:
    """Derive weak line labels from a document-level ``label`` (1 for high quality, 0 for low quality).

    Every line of a low-quality document is boilerplate. In a high-quality document, a line is boilerplate if
    it duplicates an earlier line or if, regardless of length, it makes up at least ``common_share`` of the
    corpus's non-empty lines and occurs in at least five texts. Identical texts count once, so duplicate
    articles do not inflate line frequencies. At most ``max_examples`` documents are labeled, sampled by id hash.
    """
    lines = F.split("text", "\n")
    line_hashes = F.transform(F.array_remove(lines, ""), lambda line: F.xxhash64(line))
    distinct_texts = documents.select(
        digest(F.col("text")), F.array_distinct(line_hashes).alias("lines")
    ).distinct()
    line_counts = (
        distinct_texts.select(F.explode("lines").alias("line")).rollup("line").count()
    )
    top_counts = dict(
        line_counts.orderBy(F.desc("count")).limit(int(1 / common_share) + 1).collect()
    )
    min_count = max(5, common_share * top_counts.pop(None, 0))
    common_hashes = [
        line_hash for line_hash, count in top_counts.items() if count >= min_count
    ]

    sample = sample_labeled_documents(documents, labels, max_examples)
    duplicate_flags = per_text(
        _flag_duplicate_lines, "lines array<boolean>", utf8_bytes(F.col("text"))
    )["lines"]
    is_high_quality = F.col("label") == 1
    is_content = F.zip_with(
        lines,
        "repeats",
        lambda line, is_duplicate: is_high_quality
        & ~is_duplicate
        & ~F.xxhash64(line).isin(common_hashes),
    )
    return sample.withColumn("repeats", duplicate_flags).select(
        "text", is_content.alias("is_content")
    )


class _LineFeatures:
    """Counts and features for the non-blank lines in a batch of texts. The lines of text j start at ``offsets[j]``."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        words = TokenizedTexts(texts, WHITESPACE_TABLE)
        line_offsets = words.line_offsets()
        first_words = words.starts.searchsorted(line_offsets)
        self.numbers = np.flatnonzero(np.diff(first_words))
        starts = line_offsets[self.numbers]
        first_words = first_words[self.numbers]
        self.offsets = starts.searchsorted(words.text_offsets)

        self.counts = {
            name: np.add.reduceat(
                np.frombuffer(words.content.translate(table), np.uint8),
                starts,
                dtype=np.int32,
            )
            for name, table in _BYTE_CLASS_TABLES.items()
        }
        repeats_previous_word = ~run_start_mask(words.hashes)
        repeats_previous_word[first_words] = False
        self.counts["words"] = np.diff(first_words, append=len(words.hashes))
        self.counts["echoes"] = np.add.reduceat(
            repeats_previous_word, first_words, dtype=np.int32
        )
        self.counts["repeated_words"] = np.add.reduceat(
            _repeated_window_mask(words), first_words, dtype=np.int32
        )
        self.counts["is_repeat"] = np.fromiter(
            chain(*_flag_duplicate_lines(texts)["lines"]), bool
        )[self.numbers]
        last_bytes = np.frombuffer(words.content, np.uint8)[
            words.stops[first_words + self.counts["words"] - 1] - 1
        ]
        self._ends_sentence = np.isin(last_bytes, list(b".!?"))

    def per_text(self, counts: np.ndarray) -> np.ndarray:
        """Sum per-line counts into per-text totals."""
        return np.diff(sizes_to_offsets(counts)[self.offsets])

    def features(self) -> np.ndarray:
        """Return the feature matrix, with one row per line."""
        word_counts = self.counts["words"]
        char_counts = np.maximum(self.counts["characters"], 1)
        line_indices = np.arange(len(word_counts))
        columns = [
            np.ones(len(word_counts)),
            np.log(np.minimum(word_counts, 64) / 32),
            word_counts <= 3,
            np.minimum(char_counts / word_counts, 16) - 6,
            *(
                np.minimum(self.counts[name] / word_counts, 1)
                for name in ("symbols", "stops", "echoes", "repeated_words")
            ),
            *(self.counts[name] / char_counts for name in ("capitals", "digits")),
            self.counts["symbols"] > 0,
            self.counts["is_repeat"],
            self._ends_sentence,
            np.isin(line_indices, self.offsets) & (word_counts <= 16),
            np.isin(line_indices + 1, self.offsets) & (word_counts <= 16),
        ]
        return np.column_stack(columns)


def _repeated_window_mask(words: TokenizedTexts) -> np.ndarray:
    """Return a mask of the words covered by any window that occurs at least twice in the same text."""
    rows, window_starts = words.windows(_REPEAT_WINDOW_WORDS)
    hashes = (
        ngram_hashes(words.hashes, _REPEAT_WINDOW_WORDS).take(window_starts)
        + rows.view(np.uint64) * GOLDEN
    )
    order = np.argsort(hashes)
    is_duplicate = ~run_start_mask(hashes.take(order))
    repeated_starts = window_starts.take(
        order[is_duplicate | np.roll(is_duplicate, -1)]
    )
    window_stops = np.zeros(len(words.hashes), np.int64)
    window_stops[repeated_starts] = repeated_starts + _REPEAT_WINDOW_WORDS
    return np.maximum.accumulate(window_stops) > np.arange(len(window_stops))


def _flag_duplicate_lines(texts: Sequence[bytes]) -> ColumnBatch:
    """Flag each line that duplicates an earlier line in the same text."""

    def flag_duplicates(text: bytes) -> list[bool]:
        first_seen: dict[bytes, int] = {}
        return [
            first_seen.setdefault(line, index) < index
            for index, line in enumerate(text.split(b"\n"))
        ]

    return {"lines": [flag_duplicates(text) for text in texts]}


def _measure(texts: Sequence[bytes], model: ChainCrf) -> ColumnBatch:
    lines = _LineFeatures(texts)
    features = lines.features()
    labels = [
        model.decode(features[start:stop]) for start, stop in pairwise(lines.offsets)
    ]
    count_names = ("words", "characters", "symbols", "is_repeat", "repeated_words")
    counts = [
        *(lines.counts[name] for name in count_names),
        lines.counts["words"] * np.fromiter(chain(*labels), bool),
    ]
    return {
        **dict(zip(_COUNT_COLUMNS, map(lines.per_text, counts))),
        "is_content": labels,
    }


def _build_training_chains(
    texts: Sequence[bytes], is_content: pa.ListArray
) -> Iterator[ColumnBatch]:
    lines = _LineFeatures(texts)
    labels = (
        is_content.flatten()
        .fill_null(False)
        .to_numpy(zero_copy_only=False)[lines.numbers]
    )
    rows = np.repeat(np.arange(len(texts)), np.diff(lines.offsets))
    chain_starts = np.flatnonzero(
        (np.arange(len(rows)) - lines.offsets[rows]) % _CHAIN_LINES == 0
    )
    lengths = np.diff(chain_starts, append=len(rows))
    features = to_list_array(lines.features().ravel(), lengths * _NUM_FEATURES)
    yield {
        "row": rows[chain_starts],
        "features": features,
        "labels": to_list_array(labels, lengths),
    }
