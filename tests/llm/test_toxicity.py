"""Tests for the toxicity classifier. All insults are synthetic."""

import zlib

import pandas as pd
import pytest
from pyspark.sql import functions as F

from leaselens.llm.documents import sample_labeled_documents
from leaselens.llm.jobs import toxicity_scores, read_training_labels
from leaselens.llm.toxicity import fit_toxicity
from leaselens.session import create_small_df
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    replace_words,
    make_edge_case_rows,
    random_text,
)
from tests.support import data_dir, read_input_rows

INSULT = "You Zyxxqoid jabberwock!"
EXAMPLES = [
    (doc_id, f"{random_text(doc_id, 40)} {INSULT * (doc_id % 4 == 0)}")
    for doc_id in range(80)
]


def labels(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, label int")


@pytest.fixture(scope="module")
def model(cluster):
    label_rows = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in EXAMPLES]
    label_rows += [(0, 1), (1, None), (2, 7), (None, 1), (9000, 0), (-5, 1)]
    return fit_toxicity(
        documents(cluster, EXAMPLES + make_edge_case_rows()),
        labels(cluster, label_rows),
    )


def test_detects_spelling_variants_and_insult_at_end_of_long_text(spark, model):
    rows = [
        (1, "such ZYXXQOIDS, and jabberwocky"),
        (2, f"{random_text(500, 60_000)} {INSULT}"),
        (3, random_text(500, 60_000)),
    ]
    scores = dict(
        model.score(documents(spark, rows)).select("doc_id", "score").collect()
    )
    assert scores[1] >= 0.5 and scores[2] >= 0.5 > scores[3]


def test_edge_case_rows_score_low_and_scores_depend_only_on_text(spark, model):
    scored_rows = model.score(documents(spark, make_edge_case_rows())).collect()
    assert len(scored_rows) == len(make_edge_case_rows()) and all(
        0 < row.score < 0.5 for row in scored_rows
    )
    assert len({row.score for row in scored_rows if not row.text}) == 1
    assert_colliding_columns_preserved(scored_rows)
    batch_scored_df = model.score(
        documents(spark, [(1, "zyxx"), (2, "qoid"), (3, INSULT)]).coalesce(1)
    ).where("doc_id = 2")
    assert (
        batch_scored_df.first().score
        == model.score(documents(spark, [(7, "qoid")])).first().score
    )


@pytest.mark.parametrize(
    ("rows", "share"),
    [([], 1 / 3), ([(1, 0), (2, 0)], 1 / 5), ([(0, 1), (4, 1)], 3 / 5)],
)
def test_scores_fall_back_to_smoothed_prior_when_a_class_is_missing(spark, rows, share):
    model = fit_toxicity(documents(spark, EXAMPLES), labels(spark, rows))
    assert [
        row.score for row in model.score(documents(spark, EXAMPLES[:2])).collect()
    ] == pytest.approx([share] * 2)
    assert model.score(documents(spark, [])).collect() == []


def test_learns_rarer_insults_despite_many_toxic_near_duplicates(spark):
    toxic_text = f"{random_text(700, 600)} Vrombulous snarkle!"
    near_duplicates = [
        (doc_id, replace_words(toxic_text, [doc_id])) for doc_id in range(100, 160)
    ]
    label_rows = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in EXAMPLES] + [
        (doc_id, 1) for doc_id, _ in near_duplicates
    ]
    model = fit_toxicity(
        documents(spark, EXAMPLES + near_duplicates), labels(spark, label_rows)
    )
    rows = [
        (1, f"{random_text(701, 40)} {INSULT}"),
        (2, toxic_text),
        (3, random_text(701, 40)),
    ]
    scores = dict(
        model.score(documents(spark, rows)).select("doc_id", "score").collect()
    )
    assert scores[1] >= 0.5 and scores[2] >= 0.5 > scores[3]


def test_training_labels_exclude_holdout_split(spark):
    training_ids = {
        row.doc_id
        for row in read_training_labels(spark, data_dir("sf0.01"), "toxic").collect()
    }
    labeled_ids = [row["doc_id"] for row in read_input_rows("sf0.01", "labels")]
    assert training_ids == {
        doc_id for doc_id in labeled_ids if zlib.crc32(str(doc_id).encode()) % 5
    }


def test_holdout_recall_and_false_positive_rate_meet_thresholds(spark):
    scores_pdf = toxicity_scores(spark, data_dir("sf0.1")).toPandas()
    assert scores_pdf.doc_id.is_unique and len(scores_pdf) == len(
        read_input_rows("sf0.1", "documents")
    )
    holdout_pdf = scores_pdf[scores_pdf.held_out].merge(
        pd.DataFrame(read_input_rows("sf0.1", "labels"))
    )
    assert holdout_pdf.predicted[holdout_pdf.toxic == 1].mean() >= 0.85
    assert holdout_pdf.predicted[holdout_pdf.toxic == 0].mean() <= 0.01


def test_sample_selects_labeled_documents_with_smallest_hashes(spark):
    ids_df = spark.range(6000).toDF("doc_id")
    corpus_ids_df = ids_df.where("doc_id < 5000")
    sample_df = sample_labeled_documents(
        corpus_ids_df.withColumn("text", F.lit("")),
        ids_df.withColumn("label", F.lit(1)),
        30,
    )
    expected = corpus_ids_df.orderBy(F.xxhash64("doc_id")).take(30)
    assert sorted(sample_df.select("doc_id").collect()) == sorted(expected)
