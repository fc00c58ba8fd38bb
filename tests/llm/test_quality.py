import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pandas as pd
import pytest

from leaselens.llm.crf import ChainCrf
from leaselens.llm.jobs import is_held_out, quality_verdicts
from leaselens.llm.quality import QualityFilter, fit_line_model, label_lines
from leaselens.session import create_small_df
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    make_edge_case_rows,
    random_text,
    split_on_whitespace,
)
from tests.support import assert_same_rows, data_dir, read_input_rows

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
FOOTER = "Share this page"


def compute_base_counts(doc_id, text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, failed = len(re.findall(r"[#*$%&|<>]", text or "")), len(
        words
    ) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def make_article(seed):
    return "\n".join(f"{random_text(10 * seed + line, 30)}." for line in range(3))


def make_menu(seed, n_words=30):
    return random_text(-seed - 10_000, n_words).replace(" ", " | ")


def labels(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, label int")


def score(model, features, path):
    return (features @ model.weights) @ path + sum(
        model.transitions[transition] for transition in pairwise(path)
    )


@pytest.fixture(scope="module")
def quality(cluster):
    rows = [
        (
            doc_id,
            (
                f"{make_article(doc_id)}\n{FOOTER}"
                if doc_id % 3
                else f"{make_menu(doc_id)}\n\n{make_menu(doc_id + 99)}"
            ),
        )
        for doc_id in range(60)
    ]
    label_rows = [
        *((doc_id, int(doc_id % 3 > 0)) for doc_id, _ in rows),
        (9000, 1),
        (9001, 0),
        (9002, None),
        (None, 1),
    ]
    return QualityFilter(
        fit_line_model(
            label_lines(
                documents(cluster, rows + make_edge_case_rows()),
                labels(cluster, label_rows),
            )
        )
    )


def test_viterbi_matches_brute_force_search():
    rng = np.random.default_rng(0)
    for length in [*range(9)] * 5:
        model, features = ChainCrf(
            rng.normal(size=3), rng.normal(size=(2, 2)) * 2
        ), rng.normal(size=(length, 3))
        best_path = max(
            product((0, 1), repeat=length),
            key=lambda path: score(model, features, path),
        )
        assert model.decode(features) == list(best_path)


def test_fit_recovers_true_crf_parameters():
    rng = np.random.default_rng(1)
    true_model = ChainCrf(np.array([1.5, -0.5]), np.array([[1.0, -1.0], [0.0, 1.0]]))
    lengths = rng.integers(1, 5, 2500)
    sequences = [rng.normal(size=(length, 2)) for length in lengths]

    def sample_labels(features):
        return max(
            product((0, 1), repeat=len(features)),
            key=lambda path: score(true_model, features, path) + rng.gumbel(),
        )

    fitted_model = ChainCrf.fit(
        np.concatenate(sequences),
        np.concatenate([*map(sample_labels, sequences)]),
        lengths,
    )
    assert fitted_model.weights == pytest.approx(true_model.weights, abs=0.15)
    assert 2 * np.trace(
        fitted_model.transitions
    ) - fitted_model.transitions.sum() == pytest.approx(3, abs=0.3)


def test_filters_documents_by_content_ratio(spark, quality):
    rows = [
        (1, f"{make_menu(500, 8)}\n{make_article(500)}\n\n{FOOTER}"),
        (2, f"{make_article(501)}\n{make_menu(501, 100)}"),
    ]
    mostly_content, mostly_menu = (
        quality.judge(documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert mostly_content.is_content == [False, True, True, True, False]
    assert (mostly_content.content_words, mostly_content.kept) == (90, True)
    assert (mostly_menu.base_failed, mostly_menu.kept) == (False, False)


def test_long_shared_line_is_boilerplate_but_duplicate_article_is_not(spark):
    # The cookie notice is synthetic.
    notice = f"This site uses cookies: {random_text(-7, 60)}."
    rows = [(doc_id, f"{make_article(doc_id)}\n{notice}") for doc_id in range(6)] + [
        (doc_id, make_article(50)) for doc_id in range(6, 12)
    ]
    labeled_df = label_lines(
        documents(spark, rows), labels(spark, [(doc_id, 1) for doc_id, _ in rows])
    )
    assert dict(labeled_df.collect()) == {
        text: [line != notice for line in text.split("\n")] for _, text in rows
    }


def test_base_counts_match_reference_on_edge_cases(spark, quality):
    ngram = random_text(1, 8)
    texts = [
        "a\n \n \na\na \na\r\n<é>#",
        f"{ngram}\n{random_text(2, 37)} {ngram}",
        f"{ngram} {random_text(2, 38)} {ngram}",
        ngram,
    ]
    texts += [
        f"{ngram} {ngram.upper()}",
        random_text(3, 19),
        random_text(3, 20),
        "x " * 8,
        "x " * 9,
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    results = quality.judge(documents(spark, rows)).collect()
    assert_same_rows(
        [[row[name] for name in BASE_COLUMNS] for row in results],
        [compute_base_counts(*row) for row in rows],
    )
    assert not any(row.kept for row in results if row.base_failed)
    assert_colliding_columns_preserved(results)
    assert [
        row.n_words
        for row in quality.judge(documents(spark, [(1, None), (2, "\n")])).collect()
    ] == [0, 0]


def test_only_base_rules_apply_without_training_data(spark):
    untrained_filter = QualityFilter(
        fit_line_model(label_lines(documents(spark, []), labels(spark, [])))
    )
    assert untrained_filter.judge(documents(spark, [(1, make_menu(1))])).first().kept
    assert untrained_filter.judge(documents(spark, [])).collect() == []


def test_job_matches_reference_counts_and_held_out_labels(spark):
    results_pdf = (
        quality_verdicts(spark, data_dir("sf0.01"))
        .withColumn("held_out", is_held_out())
        .toPandas()
    )
    expected = [
        compute_base_counts(row["doc_id"], row["text"])
        for row in read_input_rows("sf0.01", "documents")
    ]
    assert_same_rows(results_pdf[BASE_COLUMNS].itertuples(index=False), expected)
    held_out_pdf = results_pdf[results_pdf.held_out & ~results_pdf.base_failed].merge(
        pd.DataFrame(read_input_rows("sf0.01", "labels"))
    )
    assert held_out_pdf.kept[held_out_pdf.quality == 1].mean() >= 0.97
    assert held_out_pdf.kept[held_out_pdf.quality == 0].mean() <= 0.1
