import random

import numpy as np
import pytest

from leaselens.llm.components import EDGE_SCHEMA, connected_components
from leaselens.llm.jobs import near_duplicate_groups
from leaselens.llm.linking import NearDuplicateLinker
from leaselens.llm.lsh_forest import LshForest
from leaselens.llm.scratch import scratch_space
from leaselens.llm.shingles import JaccardSimilarity
from leaselens.session import create_small_df
from leaselens.storage import list_names
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    replace_words,
    find_connected_components,
    make_edge_case_rows,
    random_text,
    shingle_set,
    find_similar_pairs,
)
from tests.support import assert_same_rows, data_dir, read_input_rows

STRICT_SIMILARITY = JaccardSimilarity(shingle_words=3, threshold=0.85)


def brute_force_clusters(rows):
    shingle_sets = [(doc_id, shingle_set(text, 3)) for doc_id, text in rows]
    keyed_sets = [
        (doc_id, shingles) for doc_id, shingles in shingle_sets if doc_id is not None
    ]
    components = find_connected_components(
        dict(keyed_sets), find_similar_pairs(keyed_sets, 85)
    )
    return [
        (
            doc_id,
            len(shingles),
            components.get(doc_id),
            components.get(doc_id) == doc_id,
        )
        for doc_id, shingles in shingle_sets
    ]


def make_near_duplicates(base_text, count):
    """Return lightly edited copies, so that many pairs fall just above or below the similarity threshold."""
    rng = random.Random(count)
    return [
        replace_words(
            base_text, rng.sample(range(100), rng.randint(1, 5)), rng.choice("xyz")
        )
        for _ in range(count)
    ]


def test_groups_match_brute_force_on_dense_clusters_chains_and_edge_cases(cluster):
    chain_words = random_text(2, 400).split()
    boundary_words = random_text(3, 102).split()
    texts = [
        *make_near_duplicates(random_text(1, 100), 700),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)),
    ]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:87]),
        " ".join(boundary_words[16:]),
        "A b",
        "a\tB",
        "a b a",
        *[random_text(4, 30)] * 40,
    ]
    random.Random(0).shuffle(texts)
    rows = [*enumerate(texts, -5), *make_edge_case_rows()]
    assert_same_rows(
        LshForest(STRICT_SIMILARITY).group(documents(cluster, rows)).collect(),
        brute_force_clusters(rows),
    )


def test_single_bucket_is_clustered_exactly_without_candidate_pairs(cluster):
    template = random_text(5, 80)
    texts = [
        *make_near_duplicates(random_text(1, 100), 200),
        *(f"{template} {random_text(seed, 3 + seed % 20)}" for seed in range(100, 250)),
    ]
    nodes_df = create_small_df(
        cluster, enumerate(map(str.encode, texts)), "node bigint, content binary"
    )
    with scratch_space(cluster, "test") as scratch:
        linker = NearDuplicateLinker(
            nodes_df, STRICT_SIMILARITY, scratch, pruned_from=10
        )
        components = dict(
            linker.components(
                create_small_df(cluster, [], EDGE_SCHEMA),
                nodes_df.selectExpr("0 bucket", "node"),
            ).collect()
        )
    expected = [
        component for _, _, component, _ in brute_force_clusters(enumerate(texts))
    ]
    assert [components.get(node, node) for node in range(len(texts))] == expected
    assert list_names(cluster, scratch.folder) == []


def test_contraction_connects_long_chains_and_stars(cluster):
    nodes = random.Random(0).sample(range(-999, 999), 260)
    edges = [
        *zip(nodes[:150], nodes[1:150]),
        *((nodes[150], node) for node in nodes[150:250]),
    ]
    edges += [tuple(nodes[-2:])] * 2
    with scratch_space(cluster, "test") as scratch:
        actual = connected_components(
            create_small_df(cluster, edges, EDGE_SCHEMA), scratch, task_links=60
        ).collect()
    assert_same_rows(
        actual,
        find_connected_components(
            {node for edge in edges for node in edge}, edges
        ).items(),
    )


def test_minhash_match_rate_approximates_jaccard_similarity():
    texts = [random_text(1, 300), replace_words(random_text(1, 300), range(0, 300, 25))]
    first, second = (shingle_set(text, 3) for text in texts)
    signatures = STRICT_SIMILARITY.shingles(
        [text.encode() for text in texts]
    ).minhashes(4000)
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(
        len(first & second) / len(first | second), abs=0.02
    )


@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.85, 1.0])
def test_forest_size_meets_target_false_negative_rate(threshold):
    forest = LshForest(JaccardSimilarity(threshold=threshold))
    assert (1 - threshold**forest.root_depth) ** forest.trees <= 1e-6


def test_deduplicate_keeps_one_row_per_group_and_drops_duplicate_rows(spark):
    text = random_text(1, 200)
    edge_case_rows = make_edge_case_rows()
    deduped_rows = (
        LshForest()
        .deduplicate(
            documents(
                spark,
                [(3, text), (1, replace_words(text, [50])), (2, text), *edge_case_rows],
            )
        )
        .collect()
    )
    assert_same_rows(
        [row[:2] for row in deduped_rows],
        [(1, replace_words(text, [50])), *set(edge_case_rows)],
    )
    assert_colliding_columns_preserved(deduped_rows)


def test_empty_input_returns_no_rows(spark):
    assert LshForest().group(documents(spark, [])).collect() == []


def test_job_matches_brute_force_clusters(spark):
    rows = [
        (row["doc_id"], row["text"]) for row in read_input_rows("sf0.001", "documents")
    ]
    assert_same_rows(
        near_duplicate_groups(spark, data_dir("sf0.001")).collect(),
        brute_force_clusters(rows),
    )
