import hashlib
import random
import re

import pytest

from leaselens.llm.decontamination import Decontaminator
from leaselens.llm.jobs import contamination_report
from leaselens.session import create_small_df
from tests.llm.corpus import (
    ascii_lower,
    assert_colliding_columns_preserved,
    documents,
    make_edge_case_rows,
    random_text,
    find_contiguous_ranges,
)
from tests.support import assert_same_rows, data_dir, read_input_rows


def tokenize(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def brute_force_scan(rows, items, window=10):
    """Yield the expected report rows by checking every benchmark n-gram at every document position."""
    items_by_ngram = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            items_by_ngram.setdefault(words[start : start + window], set()).add(item_id)
    for doc_id, text in rows:
        words = tokenize(text)
        spans = [
            (start, start + size)
            for size in set(map(len, items_by_ngram))
            for start in range(len(words) - size + 1)
        ]
        matches = [
            (start, stop)
            for start, stop in spans
            if words[start:stop] in items_by_ngram
        ]
        item_ids = {
            item_id
            for start, stop in matches
            for item_id in items_by_ngram[words[start:stop]]
        } - {None}
        yield doc_id, len(words), find_contiguous_ranges(
            pos for span in matches for pos in range(*span)
        ), sorted(item_ids)


def benchmark(spark, items):
    return create_small_df(spark, items, "item_id bigint, text string")


@pytest.mark.parametrize("window", [7, 10])
def test_finds_all_shared_ngrams_with_small_vocabulary_short_items_and_edge_cases(
    cluster, window
):
    rng = random.Random(window)

    def make_text(n_words):
        return " ".join(rng.choices(["a", "B,", "c\n", "la"], [5, 5, 1, 1], k=n_words))

    items = [
        *enumerate(map(make_text, [4, 6, 9, 10, 11, 30, 30, 60])),
        (20, "ONE"),
        (21, "la " * 12),
        (21, "la " * 12),
    ]
    items += [(22, None), (23, "?!"), (None, "other, text")]
    rows = [
        *((doc_id, make_text(rng.randrange(150))) for doc_id in range(60)),
        *make_edge_case_rows(),
    ]
    report = (
        Decontaminator(benchmark(cluster, items), window)
        .report(documents(cluster, rows))
        .collect()
    )
    actual = [
        (doc_id, n_words, [tuple(span) for span in spans], item_ids)
        for doc_id, n_words, spans, item_ids in report
    ]
    assert_same_rows(actual, brute_force_scan(rows, items, window))


def test_drops_ten_word_overlap_but_not_nine_at_any_offset(spark):
    item_words = random_text(1, 40).split()
    rows = list(
        enumerate(
            " ".join(["x", *item_words[start : start + size]])
            for size in (9, 10)
            for start in range(30)
        )
    )
    decontaminator = Decontaminator(benchmark(spark, [(1, " ".join(item_words))]))
    clean_rows = decontaminator.drop_contaminated(
        documents(spark, rows + make_edge_case_rows())
    ).collect()
    assert_same_rows([row[:2] for row in clean_rows], rows[:30] + make_edge_case_rows())
    assert_colliding_columns_preserved(clean_rows)


def test_empty_inputs_report_no_contamination(spark):
    assert Decontaminator(benchmark(spark, [])).report(
        documents(spark, [(1, "a b")])
    ).collect() == [(1, 2, [], [])]
    assert (
        Decontaminator(benchmark(spark, [(1, "a")]))
        .report(documents(spark, []))
        .collect()
        == []
    )


def test_report_matches_brute_force_scan(spark):
    rows = [
        (row["doc_id"], row["text"]) for row in read_input_rows("sf0.01", "documents")
    ]
    items = [
        (row["item_id"], row["text"]) for row in read_input_rows("sf0.01", "benchmark")
    ]

    def to_report_row(doc_id, n_words, spans, item_ids):
        items_digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        return (
            doc_id,
            n_words,
            sum(stop - start for start, stop in spans),
            len(item_ids),
            items_digest,
            bool(spans),
        )

    expected = [to_report_row(*row) for row in brute_force_scan(rows, items)]
    assert_same_rows(
        contamination_report(spark, data_dir("sf0.01")).collect(), expected
    )
