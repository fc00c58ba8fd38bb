import hashlib
import os
import random
import tracemalloc
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from leaselens.llm.induced_sort import iter_suffixes_descending
from leaselens.llm.jobs import repeated_bytes_report
from leaselens.llm.spilling import SpillingPriorityQueue, SpillWorkspace
from leaselens.llm.suffix_dedup import SuffixDedup
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    replace_words,
    make_edge_case_rows,
    random_text,
    find_contiguous_ranges,
)
from tests.support import assert_same_rows, data_dir, read_input_rows


def repeated_spans(texts, length):
    """Find the repeated spans of each text by brute force, counting every window of ``length`` bytes."""
    windows = [
        [text[start : start + length] for start in range(len(text) - length + 1)]
        for text in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    start_ranges = [
        find_contiguous_ranges(
            start for start, window in enumerate(doc_windows) if counts[window] > 1
        )
        for doc_windows in windows
    ]
    return [
        find_contiguous_ranges(
            offset
            for start, stop in doc_ranges
            for offset in range(start, stop + length - 1)
        )
        for doc_ranges in start_ranges
    ]


def assert_marks_like_brute_force(dedup, session, rows):
    marked_rows = dedup.mark(documents(session, rows)).collect()
    expected_spans = repeated_spans(
        [(text or "").encode() for _, text in rows], dedup.min_bytes
    )
    actual = [
        (row.doc_id, row.text, [tuple(span) for span in row.repeated_spans])
        for row in marked_rows
    ]
    assert_same_rows(
        actual, [(*row, doc_spans) for row, doc_spans in zip(rows, expected_spans)]
    )
    assert_colliding_columns_preserved(marked_rows)


symbol_runs = st.lists(
    st.tuples(st.integers(1, 4), st.sampled_from([1, 1, 1, 2, 7])), max_size=40
)


@settings(max_examples=120, deadline=None, database=None, derandomize=True)
@given(symbol_runs, st.integers(1, 3), st.sampled_from([2, 7, 1000]))
@example([(3, 300)], 1, 7)
def test_induced_sort_returns_suffix_and_lcp_arrays(
    tmp_path_factory, runs, copies, block_size
):
    text = [symbol for symbol, length in runs for _ in range(length)] * copies + [0]
    workspace = SpillWorkspace(
        str(tmp_path_factory.getbasetemp()), memory_bytes=100, block=block_size
    )
    positions, lcp = map(
        np.concatenate,
        zip(*iter_suffixes_descending(np.array(text, np.uint16), 5, workspace)),
    )
    expected = sorted(range(len(text)), key=lambda start: text[start:], reverse=True)
    assert positions.tolist() == expected
    assert lcp.tolist() == [
        0,
        *(
            len(os.path.commonprefix([text[a:], text[b:]]))
            for a, b in pairwise(expected)
        ),
    ]


def test_shard_exceeding_memory_budget_is_sorted_on_disk(tmp_path):
    half = np.random.default_rng(0).integers(1, 5, 150_000, np.uint16)
    text = np.concatenate([half, half, np.zeros(1, np.uint16)])
    expected = np.concatenate(
        [
            np.stack(block)
            for block in iter_suffixes_descending(text, 5, SpillWorkspace())
        ],
        axis=1,
    )
    tracemalloc.start()
    offset = 0
    for block in iter_suffixes_descending(
        text, 5, SpillWorkspace(str(tmp_path), memory_bytes=2**15, block=2**11)
    ):
        assert np.array_equal(
            block, expected[:, offset : offset + len(block.positions)]
        )
        offset += len(block.positions)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert offset == len(text) and expected[1].max() == len(half)
    assert peak_bytes < expected.nbytes / 3 and not list(tmp_path.iterdir())


def test_priority_queue_preserves_insertion_order_of_ties_across_spills(tmp_path):
    queue = SpillingPriorityQueue(
        SpillWorkspace(str(tmp_path), memory_bytes=40), 2, np.int32
    )
    for index in range(20):
        queue.push(np.array([[1, 2], [index, index]], np.int32))
    assert queue.pop(2, at_most=7)[1].tolist() == list(range(7))
    assert queue.pop(2)[1].tolist() == list(range(7, 20))
    assert queue.pop(9).tolist() == [[2] * 20, list(range(20))]


def test_finds_repeats_across_shards_with_skew_and_edge_cases(cluster):
    passage = random_text(1, 60)
    long_text = random_text(2, 1500)
    min_length_text = "".join(random.Random(3).choices("0123456789", k=200))
    texts = [
        f"{random_text(10 + seed, 30)} {passage} {random_text(50 + seed, 30)}"
        for seed in range(25)
    ]
    texts += [replace_words(passage, [position]) for position in range(0, 60, 5)]
    texts += [
        long_text,
        f"x{long_text}",
        replace_words(long_text, [700]),
        f"{random_text(4, 50)} - {random_text(4, 50)}",
    ]
    texts += [
        f"<{min_length_text}>",
        f"[{min_length_text}]",
        f"({min_length_text[:199]})",
        min_length_text[:120],
        min_length_text[120:],
        "z" * 200,
        "y" * 201,
    ]
    assert_marks_like_brute_force(
        SuffixDedup(shard_bytes=4000, crowd=5),
        cluster,
        [*enumerate(texts), *make_edge_case_rows()],
    )


@pytest.mark.parametrize("min_bytes", [1, 13])
def test_finds_short_repeats_in_random_text_when_shards_spill(cluster, min_bytes):
    rng = random.Random(min_bytes)
    rows = list(
        enumerate(
            [
                "q",
                *("".join(rng.choices("ab", k=rng.randrange(120))) for _ in range(40)),
            ]
        )
    )
    dedup = SuffixDedup(
        min_bytes, crowd=200, workspace=SpillWorkspace(memory_bytes=500, block=64)
    )
    assert_marks_like_brute_force(dedup, cluster, rows)


def test_remove_returns_valid_utf8_when_repeat_ends_mid_character(spark):
    passage = random_text(1, 60)
    rows = [
        (1, f"one {passage}é end"),
        (2, f"two: {passage}è end"),
        (3, None),
        (4, "short"),
    ]
    cleaned_df = SuffixDedup().remove(documents(spark, rows)).select("doc_id", "text")
    assert_same_rows(
        cleaned_df.collect(), [(1, "one end"), (2, "two: end"), (3, None), (4, "short")]
    )


def test_empty_input_returns_no_rows(spark):
    assert SuffixDedup().mark(documents(spark, [])).collect() == []


def test_repeated_bytes_report_matches_brute_force(spark):
    input_rows = read_input_rows("sf0.001", "documents")
    texts = [row["text"].encode() for row in input_rows]

    def build_report(text, spans):
        boundaries = [0, *(boundary for span in spans for boundary in span), len(text)]
        retained_bytes = b"".join(
            text[start:stop] for start, stop in zip(boundaries[0::2], boundaries[1::2])
        )
        return (
            len(text),
            len(text) - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )

    reports = map(build_report, texts, repeated_spans(texts, 200))
    expected = [(row["doc_id"], *report) for row, report in zip(input_rows, reports)]
    assert_same_rows(
        repeated_bytes_report(spark, data_dir("sf0.001")).collect(), expected
    )
