import math
import os
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from leaselens.llm.jobs import token_length_histogram
from leaselens.llm.tokens import LengthHistogram, load_token_counter
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import assert_same_rows, data_dir, read_input_rows


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_pair_lengths(texts):
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [
        len(encoding)
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def piece_lengths(texts):
    return [
        len(ids)
        for ids in SentencePieceProcessor(
            model_file=vocabulary("piece_bpe_32k.model")
        ).encode(texts)
    ]


def characters(text):
    return F.coalesce(F.length(text), F.lit(0)).cast("long")


@pytest.mark.parametrize(
    ("name", "lengths"),
    [
        ("byte_bpe_50k.tiktoken", byte_pair_lengths),
        ("byte_bpe_50k.json", byte_pair_lengths),
        ("piece_bpe_32k.model", piece_lengths),
    ],
)
def test_token_counts_match_reference_tokenizer_for_each_vocabulary_format(
    spark, name, lengths
):
    rows = [
        (1, "it's <|endoftext|> <s>"),
        (2, f"a{' ' * 250_000}b"),
        *make_edge_case_rows(),
    ]
    token_counts = (
        documents(spark, rows)
        .select("text", load_token_counter(spark, vocabulary(name))(F.col("text")))
        .collect()
    )
    assert [count for _, count in token_counts] == lengths(
        [text or "" for text, _ in token_counts]
    )


def test_token_counter_handles_millions_of_spaces(spark):
    count_tokens = load_token_counter(spark, vocabulary("byte_bpe_50k.tiktoken"))
    assert (
        spark.range(1)
        .select(count_tokens(F.concat(F.repeat(F.lit(" "), 2_000_000), F.lit("a"))))
        .first()[0]
        == 2_000_000
    )


def test_histogram_computes_totals_quantiles_and_truncated_totals(cluster):
    lengths = [0, 0, *[7] * 40, *range(3, 60, 2), *range(30, 59)]
    rows = [
        (length % 3 or None, "x" * length if index else None)
        for index, length in enumerate(lengths)
    ]
    histogram = LengthHistogram.of(documents(cluster, rows), characters)
    assert histogram.totals().collect() == [(100, sum(lengths), 59)]

    fractions = [0.0, 0.02, 0.07, 0.5, 0.555, 0.58, 1.0]
    ranks = [max(math.ceil(Fraction(str(fraction)) * 100), 1) for fraction in fractions]
    assert_same_rows(
        histogram.quantiles(fractions).collect(),
        zip(fractions, [sorted(lengths)[n - 1] for n in ranks]),
    )
    expected_truncated_totals = [
        (limit, sum(n > limit for n in lengths), sum(min(n, limit) for n in lengths))
        for limit in range(70)
    ]
    assert_same_rows(
        histogram.truncated_totals(range(70)).collect(), expected_truncated_totals
    )


def test_empty_input_returns_empty_histogram(spark):
    histogram = LengthHistogram.of(documents(spark, []), load_token_counter(spark))
    assert (histogram.curve().collect(), histogram.totals().collect()) == (
        [],
        [(0, 0, None)],
    )


def test_histogram_job_reports_each_token_length(spark):
    lengths = byte_pair_lengths(
        [row["text"] for row in read_input_rows("sf0.001", "documents")]
    )
    histogram_df = token_length_histogram(
        spark, data_dir("sf0.001"), vocabulary("byte_bpe_50k.tiktoken")
    )
    expected = [
        (limit, lengths.count(limit), sum(min(n, limit) for n in lengths))
        for limit in set(lengths)
    ]
    assert_same_rows(
        histogram_df.select("n_tokens", "documents", "kept_tokens").collect(), expected
    )
