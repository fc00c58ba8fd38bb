"""Exact and near-duplicate paragraph removal across a corpus, using MinHash LSH.

A paragraph is a line that meets the minimum word count, or an entire text below it. Duplicated text can also appear
mid-line with no line break to delimit it, so each span of repeated word n-grams is extracted as an inline paragraph,
called an inset. Both kinds follow the same pipeline: candidates that share an LSH bucket are verified by exact Jaccard
similarity, near-duplicates are clustered by connected components, and the first paragraph of each cluster is kept.
A duplicate inset is removed along with any surrounding words that match the context of the first occurrence.

A duplicate passage can be nested in a longer inset, e.g. a quote from a document that is itself duplicated. A second
pass therefore groups the remaining duplicate n-grams by the documents that contain them and compares those spans.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaselens.llm.arrays import (
    ngram_hashes,
    concat_ranges,
    run_start_mask,
    mix64,
    sliding_min,
)
from leaselens.llm.batches import ColumnBatch, flat_map_texts, to_list_array, per_text
from leaselens.llm.documents import attach, digest, document_key, to_keyed_content
from leaselens.llm.linking import NearDuplicateLinker
from leaselens.llm.recurrence import filter_duplicate_hashes, find_duplicate_ranges
from leaselens.llm.scratch import ScratchStore, checkpoint_for_join, scratch_space
from leaselens.llm.shingles import Shingles, JaccardSimilarity, band_keys
from leaselens.llm.spans import (
    maximal_spans,
    merge_spans,
    array_or_empty,
    remove_spans_as_text,
    total_length,
)
from leaselens.llm.words import LOWERCASE_WHITESPACE_TABLE, TokenizedTexts

_MIN_ANCHOR_WORDS = 3
_EXCERPT_SCHEMA = "content binary, starts array<int>, stops array<int>, run_count int"
_SPACED_WORD_PATTERN = re.compile(rb"\s+\S+")


class LshBanding(NamedTuple):
    """LSH parameters that split a signature into ``bands`` bands of ``rows`` MinHash values each."""

    bands: int
    rows: int

    @classmethod
    def tune(cls, threshold: float, recall: float, max_hashes: int) -> LshBanding:
        """Return the most selective banding within ``max_hashes`` hashes that achieves ``recall`` at ``threshold``."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).collision_chance(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
        )

    def collision_chance(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity collide in at least one band."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)


@dataclass(frozen=True)
class ParagraphDedup:
    """Removes near-duplicate paragraphs, keeping the first occurrence by document id and then by offset.

    Lines shorter than ``min_words`` words, such as headings, are not compared individually, but a text that
    short is compared as a whole. Every repeated n-gram of ``min_words`` words yields an inset, even across line
    breaks. Paragraph pairs exactly at the threshold collide with probability ``recall``, and more similar pairs
    with a higher probability. For a near-duplicate inside a longer line, the unmodified spans of at least
    ``min_words`` words are removed. A short phrase repeated back to back forms a single inset and is kept.

    Null and empty texts pass through unchanged, and long texts are never truncated. Null ids sort first.
    Rows with the same id and text count as one document and get the same result. Empty input gives empty output.
    """

    similarity: JaccardSimilarity = JaccardSimilarity()
    min_words: int = 25
    recall: float = 0.999
    max_hashes: int = 64

    def __post_init__(self) -> None:
        if self.min_words <= max(self.similarity.shingle_words, _MIN_ANCHOR_WORDS):
            raise ValueError("A paragraph has to be longer than a shingle")

    def remove(self, documents: DataFrame) -> DataFrame:
        """Remove duplicate paragraphs from ``text``, keeping the first occurrence.

        Adds ``removed_spans`` (UTF-8 byte offsets into the original text), ``n_removed`` (their total length) and
        ``kept_in`` (ids of the documents that retain the first occurrences of the row's duplicated paragraphs).
        """
        texts = to_keyed_content(documents)
        with scratch_space(documents.sparkSession, "paragraph-dedup") as scratch:
            duplicate_excerpts = self._repeats(texts, scratch)
            insets = duplicate_excerpts.select(
                "key", maximal_spans("starts", "stops").alias("spans")
            )
            cuts = self._cuts(
                self._split(texts.join(insets, "key", "left"), with_lines=True), scratch
            )
            nested_insets = self._nested_insets(duplicate_excerpts, cuts, scratch)
            if not nested_insets.isEmpty():
                cuts = cuts.union(
                    self._cuts(
                        self._split(texts.join(nested_insets, "key"), with_lines=False),
                        scratch,
                    )
                )
            removals = checkpoint_for_join(
                merge_spans(
                    cuts, F.sort_array(F.collect_set("kept_in")).alias("kept_in")
                )
            )
        return attach(documents, document_key(), removals, _outputs)

    def _repeats(self, texts: DataFrame, scratch: ScratchStore) -> DataFrame:
        """Return an excerpt of all duplicate word n-grams for each ``key``.

        An n-gram can only be a duplicate if its anchor is. There are far fewer anchors, so they serve as a prefilter.
        """
        anchors = per_text(
            partial(_compute_anchors, length=self.min_words),
            "hashes array<bigint>",
            F.col("content"),
        )
        with scratch_space(texts.sparkSession, "anchors") as step_scratch:
            candidates = texts.join(
                _filter_duplicate_entries(texts, anchors, step_scratch), "key"
            )
            return self._recurring_runs(
                self._excerpts(candidates, _select_anchored_ngrams, "hashes"), scratch
            )

    def _excerpts(
        self,
        texts: DataFrame,
        selector: Callable[..., ColumnBatch],
        *others: Column | str,
    ) -> DataFrame:
        """Return an excerpt per ``key`` of the n-grams ``selector`` picks from ``content``, dropping empty excerpts."""
        excerpt = per_text(
            partial(selector, length=self.min_words),
            _EXCERPT_SCHEMA,
            F.col("content"),
            *others,
        )
        return (
            texts.select("key", excerpt.alias("excerpt"))
            .select("key", "excerpt.*")
            .filter(F.col("run_count") > 0)
        )

    def _recurring_runs(self, excerpts: DataFrame, scratch: ScratchStore) -> DataFrame:
        """Filter excerpts to the n-grams that occur at least twice overall, returning one row per ``key``."""
        with scratch_space(excerpts.sparkSession, "excerpts") as step_scratch:
            staged = step_scratch.table(
                excerpts.withColumn("owner", F.monotonically_increasing_id())
            )
            hashes = staged.select(
                "owner",
                self._listed_runs("hashes array<bigint>")["hashes"].alias("hashes"),
            )
            ranges = step_scratch.table(
                find_duplicate_ranges(
                    hashes, staged.agg(F.sum("run_count")).first()[0] or 0
                )
            )
            owners = (
                staged.groupBy("key").agg(F.min("owner").alias("owner")).select("owner")
            )
            with_ranges = staged.join(owners.join(ranges, "owner"), "owner")
            return scratch.table(
                self._excerpts(
                    with_ranges,
                    _select_ngram_ranges,
                    "starts",
                    "stops",
                    "places",
                    "sizes",
                )
            )

    def _listed_runs(self, schema: str) -> Column:
        return per_text(
            partial(_list_ngrams, length=self.min_words),
            schema,
            *map(F.col, ("content", "starts", "stops")),
        )

    def _nested_insets(
        self, duplicate_excerpts: DataFrame, cuts: DataFrame, scratch: ScratchStore
    ) -> DataFrame:
        """Return each text's ``spans`` of n-grams still duplicated after ``cuts``, split by containing documents."""
        sorted_cuts = F.sort_array(F.collect_set(F.struct("start", "stop"))).alias(
            "cuts"
        )
        with_cuts = duplicate_excerpts.join(
            cuts.dropna(subset="start").groupBy("key").agg(sorted_cuts), "key", "left"
        )
        remaining = self._excerpts(
            with_cuts,
            _exclude_cut_ngrams,
            "starts",
            "stops",
            array_or_empty(F.col("cuts")),
        )
        ngrams_col = self._listed_runs(
            "hashes array<bigint>, starts array<int>, stops array<int>"
        ).alias("runs")
        ngram_arrays = (
            self._recurring_runs(remaining, scratch)
            .select("key", ngrams_col)
            .select("key", "runs.*")
        )
        exploded = ngram_arrays.select(
            "key", F.inline(F.arrays_zip("hashes", "starts", "stops"))
        )
        ngrams = scratch.table(exploded.toDF("key", "run", "start", "stop"))

        ngram_stats = ngrams.groupBy("run").agg(
            F.count("*").alias("copies"), F.sum(F.hash("key")).alias("owners")
        )
        rekeyed = ngrams.join(scratch.table(ngram_stats), "run").withColumn(
            "key", F.struct("key", "copies", "owners")
        )
        merged_spans = merge_spans(rekeyed).select("key.key", "spans")
        return scratch.table(
            merged_spans.groupBy("key").agg(
                F.flatten(F.collect_list("spans")).alias("spans")
            )
        )

    def _split(self, texts: DataFrame, with_lines: bool) -> DataFrame:
        """Explode texts and their inset ``spans`` into one row per paragraph."""
        banding = LshBanding.tune(
            self.similarity.threshold, self.recall, self.max_hashes
        )
        extract = partial(
            _extract_paragraphs,
            similarity=self.similarity,
            min_words=self.min_words,
            banding=banding,
            with_lines=with_lines,
        )
        schema = "start int, stop int, is_inset boolean, content binary, margins array<binary>, buckets array<bigint>"
        paragraphs = flat_map_texts(texts, extract, schema, ("content", "spans"))
        return paragraphs.withColumns(
            {
                "digest": digest(F.col("content")),
                "node": F.monotonically_increasing_id(),
            }
        )

    def _cuts(self, paragraphs: DataFrame, scratch: ScratchStore) -> DataFrame:
        """Cluster the paragraphs and return the spans to remove."""
        with scratch_space(paragraphs.sparkSession, "paragraphs") as step_scratch:
            paragraphs = step_scratch.table(paragraphs)
            clustered = paragraphs.join(
                self._clusters(paragraphs, step_scratch), ["digest", "is_inset"]
            )
            return scratch.table(_find_duplicate_paragraphs(clustered, step_scratch))

    def _clusters(self, paragraphs: DataFrame, scratch: ScratchStore) -> DataFrame:
        """Assign a ``cluster`` to each distinct paragraph that has an exact or near duplicate."""
        by_content = paragraphs.groupBy("digest", "is_inset", "buckets")
        with scratch_space(paragraphs.sparkSession, "bands") as step_scratch:
            signatures = step_scratch.table(
                by_content.agg(
                    F.min("node").alias("node"), F.count("*").alias("copies")
                )
            )
            collisions = filter_duplicate_hashes(
                signatures.select(
                    F.col("node").alias("owner"), F.col("buckets").alias("hashes")
                )
            )
            node_buckets = step_scratch.table(
                collisions.select(
                    F.col("owner").alias("node"), F.explode("hashes").alias("bucket")
                )
            )
            bucket_stats = node_buckets.groupBy("bucket").agg(
                F.min("node").alias("other"), F.count("*").alias("size")
            )
            members = scratch.table(
                node_buckets.join(step_scratch.table(bucket_stats), "bucket")
            )
            distinct_paragraphs = scratch.table(signatures.drop("buckets"))

        candidates = paragraphs.select("node", "content").join(
            members.select("node").distinct(), "node", "left_semi"
        )
        candidate_pairs = (
            members.filter(F.col("node") != F.col("other"))
            .select("node", "other")
            .distinct()
        )
        linker = NearDuplicateLinker(
            scratch.table(candidates), self.similarity, scratch
        )
        components = linker.components(
            candidate_pairs, members.filter(F.col("size") > 2).select("bucket", "node")
        )
        clustered = distinct_paragraphs.join(components, "node", "left").filter(
            "copies > 1 OR component IS NOT NULL"
        )
        return scratch.table(
            clustered.select(
                "digest", "is_inset", F.coalesce("component", "node").alias("cluster")
            )
        )


def _filter_duplicate_entries(
    texts: DataFrame, entries: Column, scratch: ScratchStore
) -> DataFrame:
    """For each ``key``, filter the arrays in the ``entries`` struct to the positions with duplicate ``hashes``."""
    with_ids = texts.select("key", entries.alias("entries")).withColumn(
        "owner", F.monotonically_increasing_id()
    )
    with scratch_space(texts.sparkSession, "word-runs") as step_scratch:
        staged = step_scratch.table(with_ids.select("key", "owner", "entries.*"))
        owners = staged.groupBy("key").agg(F.min("owner").alias("owner"))
        return scratch.table(
            owners.join(filter_duplicate_hashes(staged.drop("key")), "owner").drop(
                "owner"
            )
        )


def _find_duplicate_paragraphs(
    clustered: DataFrame, scratch: ScratchStore
) -> DataFrame:
    """Return ``key``, ``start``, ``stop`` and ``kept_in`` per paragraph. The first in each cluster has a null span."""
    members = scratch.table(
        clustered.select("cluster", "key", "start", "stop", "margins")
    )
    first_occurrences = scratch.table(
        members.groupBy("cluster").agg(
            F.min(F.struct("key", "start", "margins")).alias("first")
        )
    )
    is_duplicate = (F.col("key") != F.col("first.key")) | (
        F.col("start") != F.col("first.start")
    )
    bytes_before, bytes_after = (
        per_text(
            _shared_margin_lengths,
            "size int",
            F.col("margins")[side],
            F.col("first.margins")[side],
        )["size"]
        for side in range(2)
    )
    extended_span = {
        "start": F.when(is_duplicate, F.col("start") - bytes_before),
        "stop": F.when(is_duplicate, F.col("stop") + bytes_after),
    }
    cuts = members.join(first_occurrences, "cluster").withColumns(extended_span)
    return cuts.select(
        "key", "start", "stop", F.col("first.key.doc_id").alias("kept_in")
    )


def _outputs(found: Column) -> Mapping[str, Column]:
    spans = array_or_empty(found["spans"])
    return {
        "text": remove_spans_as_text(F.col("text"), spans),
        "removed_spans": spans,
        "n_removed": total_length(spans),
        "kept_in": array_or_empty(found["kept_in"]),
    }


class _WordNgrams:
    """All n-grams of ``length`` words in a batch of texts. N-gram i is in text ``rows[i]`` at word ``firsts[i]``.

    An n-gram's anchor is its minimizer: the minimum hash of the shorter n-grams it contains. It depends only on
    the n-gram's own words, and adjacent n-grams usually share it. ``is_new`` flags the n-grams that introduce
    a new occurrence of an anchor.
    """

    def __init__(self, texts: Sequence[bytes], length: int) -> None:
        self.words = TokenizedTexts(texts, LOWERCASE_WHITESPACE_TABLE)
        self.rows, self.firsts = self.words.windows(length)
        anchor_words = max(length // 3, _MIN_ANCHOR_WORDS)
        candidate_hashes = mix64(ngram_hashes(self.words.hashes, anchor_words)).view(
            np.int64
        )
        self.anchors = sliding_min(candidate_hashes, length - anchor_words + 1).take(
            self.firsts
        )
        ends_with_anchor = (
            candidate_hashes.take(self.firsts + length - anchor_words) == self.anchors
        )
        self.is_new = (
            run_start_mask(self.rows) | run_start_mask(self.anchors) | ends_with_anchor
        )


def _compute_anchors(texts: Sequence[bytes], length: int) -> ColumnBatch:
    """Return each text's anchor hashes. Identical n-grams never share an entry, even if they overlap."""
    ngrams = _WordNgrams(texts, length)
    return {
        "hashes": to_list_array(
            ngrams.anchors[ngrams.is_new],
            np.bincount(ngrams.rows[ngrams.is_new], minlength=len(texts)),
        )
    }


class _SelectedNgrams(NamedTuple):
    """An ordered subset of n-grams of ``length`` words. N-gram i is in text ``rows[i]`` at word ``firsts[i]``.

    A list of n-grams is several times larger than its source text, so they are stored as excerpts. An excerpt holds
    the ``starts`` and ``stops`` of each span of consecutive n-grams, and ``content`` blanked outside those spans.
    """

    words: TokenizedTexts
    rows: np.ndarray
    firsts: np.ndarray
    length: int

    @classmethod
    def of_excerpts(
        cls, texts: Sequence[bytes], starts: pa.Array, stops: pa.Array, length: int
    ) -> _SelectedNgrams:
        words = TokenizedTexts(texts, LOWERCASE_WHITESPACE_TABLE)
        rows = _list_parent_indices(starts)
        start_indices, stop_indices = (
            words.starts.searchsorted(
                words.text_offsets[rows] + offsets.flatten().to_numpy()
            )
            for offsets in (starts, stops)
        )
        counts = stop_indices - start_indices - length + 1
        return cls(
            words, np.repeat(rows, counts), concat_ranges(start_indices, counts), length
        )

    def pick(self, selection: np.ndarray) -> _SelectedNgrams:
        return self._replace(rows=self.rows[selection], firsts=self.firsts[selection])

    def counts(self) -> np.ndarray:
        return np.bincount(self.rows, minlength=len(self.words.counts))

    def starts(self) -> np.ndarray:
        return self.words.starts[self.firsts] - self.words.text_offsets[self.rows]

    def stops(self) -> np.ndarray:
        return (
            self.words.stops[self.firsts + self.length - 1]
            - self.words.text_offsets[self.rows]
        )

    def excerpts(self, texts: Sequence[bytes]) -> ColumnBatch:
        is_span_start = run_start_mask(self.firsts - np.arange(len(self.firsts)))
        first_ngrams = self.pick(is_span_start)
        starts = first_ngrams.starts()
        stops = self.pick(np.roll(is_span_start, -1)).stops()
        contents = [bytearray() for _ in texts]
        for row, start, stop in zip(
            first_ngrams.rows.tolist(), starts.tolist(), stops.tolist()
        ):
            contents[row] += b" " * (start - len(contents[row]))
            contents[row][start:] = texts[row][start:stop]
        return {
            "content": list(map(bytes, contents)),
            "starts": to_list_array(starts, first_ngrams.counts()),
            "stops": to_list_array(stops, first_ngrams.counts()),
            "run_count": self.counts(),
        }


def _select_anchored_ngrams(
    texts: Sequence[bytes], anchors: pa.ListArray, length: int
) -> ColumnBatch:
    """Return excerpts of the n-grams of ``length`` words whose anchor is in ``anchors``."""
    ngrams = _WordNgrams(texts, length)
    is_selected = np.isin(ngrams.anchors[ngrams.is_new], anchors.flatten().to_numpy())[
        np.cumsum(ngrams.is_new) - 1
    ]
    return (
        _SelectedNgrams(ngrams.words, ngrams.rows, ngrams.firsts, length)
        .pick(is_selected)
        .excerpts(texts)
    )


def _select_ngram_ranges(
    texts: Sequence[bytes],
    starts: pa.Array,
    stops: pa.Array,
    places: pa.Array,
    sizes: pa.Array,
    length: int,
) -> ColumnBatch:
    """Filter excerpts to the n-gram index ranges given by ``places`` and ``sizes``."""
    ngrams = _SelectedNgrams.of_excerpts(texts, starts, stops, length)
    range_starts = (
        ngrams.rows.searchsorted(_list_parent_indices(places))
        + places.flatten().to_numpy()
    )
    return ngrams.pick(
        concat_ranges(range_starts, sizes.flatten().to_numpy())
    ).excerpts(texts)


def _exclude_cut_ngrams(
    texts: Sequence[bytes],
    starts: pa.Array,
    stops: pa.Array,
    cuts: pa.Array,
    length: int,
) -> ColumnBatch:
    """Drop the n-grams fully contained in a removed span from the excerpts. Each text's ``cuts`` must be sorted."""
    ngrams = _SelectedNgrams.of_excerpts(texts, starts, stops, length)
    cut_starts, cut_stops = (
        (_list_parent_indices(cuts) << 32) + offsets.to_numpy()
        for offsets in cuts.flatten().flatten()
    )
    ngram_starts, ngram_stops = (
        (ngrams.rows << 32) + offsets for offsets in (ngrams.starts(), ngrams.stops())
    )
    max_cut_stops = np.maximum.accumulate(np.append(0, cut_stops))[
        cut_starts.searchsorted(ngram_starts, "right")
    ]
    return ngrams.pick(ngram_stops > max_cut_stops).excerpts(texts)


def _list_ngrams(
    texts: Sequence[bytes], starts: pa.Array, stops: pa.Array, length: int
) -> ColumnBatch:
    """Return the hash, start offset and stop offset of every n-gram in the excerpts."""
    ngrams = _SelectedNgrams.of_excerpts(texts, starts, stops, length)
    hashes = ngram_hashes(ngrams.words.hashes, length)[ngrams.firsts]
    counts = ngrams.counts()
    columns = {"hashes": hashes, "starts": ngrams.starts(), "stops": ngrams.stops()}
    return {name: to_list_array(values, counts) for name, values in columns.items()}


def _list_parent_indices(list_array: pa.ListArray) -> np.ndarray:
    return np.repeat(
        np.arange(len(list_array)),
        pc.list_value_length(list_array).fill_null(0).to_numpy(),
    )


def _extract_paragraphs(
    texts: Sequence[bytes],
    insets: pa.ListArray,
    similarity: JaccardSimilarity,
    min_words: int,
    banding: LshBanding,
    with_lines: bool,
) -> Iterator[ColumnBatch]:
    """Yield paragraphs with their LSH band keys.

    Insets are always extracted. ``with_lines`` adds whole short texts and long lines, including the trailing newline.
    """
    is_short_by_row = {
        row: len(text.split(None, min_words)) < min_words
        for row, text in enumerate(texts)
        if with_lines
    }
    spans = [
        (row, 0, len(texts[row]))
        for row, is_short in is_short_by_row.items()
        if is_short
    ]
    num_short_texts = len(spans)
    spans += [
        (row, *span)
        for row, is_short in is_short_by_row.items()
        if not is_short
        for span in _line_spans(texts[row])
    ]
    first_inset_index = len(spans)
    spans += zip(
        _list_parent_indices(insets).tolist(),
        *(offsets.to_pylist() for offsets in insets.flatten().flatten()),
    )
    contents = [texts[row][start:stop].strip() for row, start, stop in spans]

    hashes, sizes = similarity.shingles(contents)
    is_selected = sizes > np.where(
        np.arange(len(sizes)) < num_short_texts, 0, min_words - similarity.shingle_words
    )
    selected = np.flatnonzero(is_selected)
    signatures = Shingles(
        hashes[np.repeat(is_selected, sizes)], sizes[selected]
    ).minhashes(banding.bands * banding.rows)
    is_inset = selected >= first_inset_index
    # Use separate buckets for insets and lines so that an inset does not match its enclosing line.
    buckets = band_keys(signatures.reshape(-1, *banding)) + is_inset[:, None]
    margin_pattern = re.compile(rb"(?:\s+\S+){0,%d}" % min_words)
    get_reversed_text = cache(lambda row: texts[row][::-1])

    def extract_margins(row: int, start: int, stop: int) -> list[bytes]:
        """Return the context words before and after an inset, with the left context byte-reversed."""
        return [
            margin_pattern.match(get_reversed_text(row), len(texts[row]) - start)[0],
            margin_pattern.match(texts[row], stop)[0],
        ]

    rows, starts, stops = np.array(spans, np.int64).reshape(-1, 3)[selected].T
    yield {
        "row": rows,
        "start": starts,
        "stop": stops,
        "is_inset": is_inset,
        "content": [contents[i] for i in selected],
        "margins": [
            extract_margins(*spans[i]) if i >= first_inset_index else [b"", b""]
            for i in selected
        ],
        "buckets": to_list_array(
            buckets.ravel(), np.full(len(selected), banding.bands)
        ),
    }


def _shared_margin_lengths(margins: Sequence[bytes], others: pa.Array) -> ColumnBatch:
    """Return the byte length of the whole-word prefix that each margin shares with its counterpart in ``others``."""

    def common_prefix_length(margin: bytes, other: bytes) -> int:
        pairs = zip(_SPACED_WORD_PATTERN.findall(margin), other.split())
        return sum(
            len(word)
            for word, _ in takewhile(lambda pair: pair[0].lstrip() == pair[1], pairs)
        )

    return {"size": list(map(common_prefix_length, margins, others.to_pylist()))}


def _line_spans(text: bytes) -> Iterator[tuple[int, int]]:
    start = 0
    while start < len(text):
        stop = text.find(b"\n", start) + 1 or len(text)
        yield start, stop
        start = stop
