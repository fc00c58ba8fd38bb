import random

import pytest

from leaselens.llm.jobs import deduplicated_paragraphs
from leaselens.llm.paragraph_dedup import LshBanding, ParagraphDedup
from tests.event_log import recorded
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    replace_words,
    find_connected_components,
    make_edge_case_rows,
    random_text,
    shingle_set,
    find_similar_pairs,
    split_on_whitespace,
)
from tests.support import assert_same_rows, data_dir, read_input_rows

PARAGRAPH = random_text(1, 120)
PASSAGE = random_text(2, 51)
HEADING = random_text(3, 12)
QUOTED = random_text(5, 51)
BORROWED = random_text(6, 51)
REFRAIN = random_text(7, 70)


def embed_passage(seed, passage=PASSAGE):
    return f"{random_text(seed, 80)} {passage} {random_text(-seed - 500, 80)}"


@pytest.fixture(scope="module")
def results(cluster):
    rows = [
        (1, f"{HEADING}\n{PARAGRAPH}\nfirst"),
        (2, f"{HEADING}\nsecond\n{PARAGRAPH}"),
        (3, f"near\n{replace_words(PARAGRAPH, [30, 90])}\ncopy"),
        (4, f"chained\n{replace_words(PARAGRAPH, [10, 30, 50, 90])}"),
        (5, replace_words(PARAGRAPH, range(5, 120, 12))),
        (6, f"{random_text(4, 40)}\nagain:\n{random_text(4, 40)}"),
        *[
            (10, embed_passage(10, QUOTED)),
            (11, embed_passage(10, QUOTED)),
            (12, embed_passage(12, QUOTED)),
        ],
        *[
            (13, embed_passage(13, BORROWED)),
            (14, embed_passage(14, BORROWED)),
            (15, embed_passage(14, BORROWED)),
        ],
        (16, embed_passage(16, " ".join([REFRAIN] * 4))),
        *[(doc_id, embed_passage(doc_id)) for doc_id in range(20, 30)],
        *make_edge_case_rows(),
    ]
    return ParagraphDedup().remove(documents(cluster, rows)).collect()


@pytest.fixture(scope="module")
def by_id(results):
    return {row.doc_id: row for row in results}


def test_keeps_first_paragraph_of_each_near_duplicate_cluster(by_id):
    assert by_id[1].n_removed == 0
    assert [by_id[doc_id].text for doc_id in (2, 3, 4)] == [
        f"{HEADING}\nsecond\n",
        "near\ncopy",
        "chained\n",
    ]
    assert all(1 in by_id[doc_id].kept_in for doc_id in (1, 2, 3, 4))
    assert by_id[6].text == f"{random_text(4, 40)}\nagain:\n"


def test_keeps_paragraph_below_similarity_threshold(by_id):
    assert (by_id[5].n_removed, by_id[5].kept_in) == (0, [])


def test_keeps_only_first_occurrence_of_embedded_passage(by_id):
    assert by_id[20].text == embed_passage(20)
    for doc_id in range(21, 30):
        ((start, stop),) = by_id[doc_id].removed_spans
        assert embed_passage(doc_id).encode()[start:stop].decode() == PASSAGE
        assert (by_id[doc_id].text, by_id[doc_id].kept_in) == (
            embed_passage(doc_id).replace(PASSAGE, ""),
            [20],
        )


def test_removes_passage_copied_from_duplicated_document(by_id):
    assert [by_id[doc_id].text for doc_id in (10, 11, 12)] == [
        embed_passage(10, QUOTED),
        "",
        embed_passage(12, ""),
    ]
    assert by_id[12].kept_in == [10]


def test_removes_passage_copied_into_duplicated_document(by_id):
    assert [by_id[doc_id].text for doc_id in (13, 14, 15)] == [
        embed_passage(13, BORROWED),
        embed_passage(14, ""),
        "",
    ]
    assert by_id[14].kept_in == [13, 14]


def test_collapses_consecutive_repeats_of_passage(by_id):
    assert by_id[16].text.split() == embed_passage(16, REFRAIN).split()


@pytest.mark.parametrize("space", [" ", "\n"])
def test_removes_duplicate_passages_only_at_or_above_min_length(cluster, space):
    rows, expected = [], []
    for doc_id, n_words in enumerate([24, 25, 25, 25, *range(25, 46)], 100):
        passage = random_text(doc_id + 1000, n_words).replace(" ", space)
        first_row = (doc_id, embed_passage(doc_id, passage))
        later_row = (doc_id + 100, embed_passage(doc_id + 100, passage))
        rows += [first_row, later_row]
        expected += [
            first_row,
            (
                (doc_id + 100, embed_passage(doc_id + 100, ""))
                if n_words >= 25
                else later_row
            ),
        ]
        if doc_id % 2:
            rows.append((doc_id + 200, embed_passage(doc_id, passage)))
            expected.append((doc_id + 200, ""))
    assert_same_rows(
        ParagraphDedup()
        .remove(documents(cluster, rows))
        .select("doc_id", "text")
        .collect(),
        expected,
    )


def test_removes_short_text_only_if_it_duplicates_entire_document(cluster):
    short_text = f"{HEADING}\n{random_text(8, 6)}"
    texts = [
        short_text,
        short_text,
        "word",
        "word",
        HEADING,
        f"{HEADING}\n{PARAGRAPH}",
        " \n",
        " \n",
    ]
    deduped_df = ParagraphDedup().remove(documents(cluster, list(enumerate(texts))))
    expected = [
        (doc_id, "" if doc_id in (1, 3) else text) for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(deduped_df.select("doc_id", "text").collect(), expected)


def test_shuffle_and_scratch_writes_are_bounded_for_duplicate_texts(spark, tmp_path):
    texts = [random_text(seed, 4000) for seed in range(100)] * 2
    documents(spark, list(enumerate(texts))).write.parquet(str(tmp_path / "documents"))
    with recorded(spark) as job_events:
        deduped_df = ParagraphDedup().remove(
            spark.read.parquet(str(tmp_path / "documents"))
        )
    assert_same_rows(
        deduped_df.select("doc_id", "text").collect(),
        list(enumerate(texts[:100] + [""] * 100)),
    )
    assert job_events.most_written_bytes() < 4 * sum(
        len(text.encode()) for text in texts
    )


def test_edge_case_rows_are_unchanged(results):
    assert_same_rows(
        [row[:2] for row in results if row.doc_id not in range(30)],
        make_edge_case_rows(),
    )
    assert_colliding_columns_preserved(results)


def test_empty_input_returns_no_rows(spark):
    assert ParagraphDedup().remove(documents(spark, [])).collect() == []


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95])
def test_banding_maximizes_rows_per_band_at_target_recall(threshold):
    bands, rows_per_band = banding = LshBanding.tune(threshold, 0.999, 64)
    assert bands * rows_per_band <= 64 and banding.collision_chance(threshold) >= 0.999
    assert (
        LshBanding(64 // (rows_per_band + 1), rows_per_band + 1).collision_chance(
            threshold
        )
        < 0.999
    )


def test_clustering_matches_brute_force_on_many_near_duplicates(cluster):
    rng = random.Random(0)
    base_text = random_text(9, 150)
    texts = [
        replace_words(
            base_text, rng.sample(range(150), rng.randint(1, 4)), f"v{doc_id}"
        )
        for doc_id in range(150)
    ]
    components = find_connected_components(
        range(150),
        find_similar_pairs(
            [(doc_id, shingle_set(text, 5)) for doc_id, text in enumerate(texts)], 80
        ),
    )
    deduped_df = ParagraphDedup(min_words=150, recall=1 - 1e-6).remove(
        documents(cluster, list(enumerate(texts)))
    )
    expected = [
        (doc_id, text if components[doc_id] == doc_id else "")
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(deduped_df.select("doc_id", "text").collect(), expected)


def test_lsh_false_positives_are_not_clustered(cluster):
    texts = [
        replace_words(random_text(9, 150), range(10, 150, 35), f"v{doc_id}")
        for doc_id in range(30)
    ]
    assert not list(
        find_similar_pairs(
            [(doc_id, shingle_set(text, 5)) for doc_id, text in enumerate(texts)], 80
        )
    )
    deduped_df = ParagraphDedup(min_words=150).remove(
        documents(cluster, list(enumerate(texts)))
    )
    assert [(row.n_removed, row.kept_in) for row in deduped_df.collect()] == [
        (0, [])
    ] * len(texts)


def test_job_removes_lines_with_earlier_near_duplicate(spark):
    texts = {
        row["doc_id"]: row["text"] for row in read_input_rows("sf0.001", "documents")
    }
    lines = {
        (doc_id, pos): line
        for doc_id, text in texts.items()
        for pos, line in enumerate(text.split("\n"))
    }
    shingle_sets = [
        (key, shingle_set(line, 5))
        for key, line in lines.items()
        if len(split_on_whitespace(line)) >= 25
    ]
    duplicate_keys = [
        key
        for key, first_key in find_connected_components(
            dict(shingle_sets), find_similar_pairs(shingle_sets, 80)
        ).items()
        if key[0] != first_key[0]
    ]
    deduped_texts = dict(
        deduplicated_paragraphs(spark, data_dir("sf0.001"))
        .select("doc_id", "text")
        .collect()
    )
    assert duplicate_keys and not any(
        lines[key] in deduped_texts[key[0]] for key in duplicate_keys
    )
    assert sum(
        deduped_texts[doc_id] == text for doc_id, text in texts.items()
    ) > 0.75 * len(texts)
