import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from leaselens.llm.jobs import training_mixture
from leaselens.llm.mixing import MixtureLevel, MixtureSampler
from leaselens.session import create_small_df
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    make_edge_case_rows,
    with_colliding_columns,
)
from tests.support import data_dir

LEVELS = [
    MixtureLevel("domain", {"web": 3, "spam": 0}),
    MixtureLevel("lang", {"en": 2, "books/en": 1}),
    MixtureLevel("source"),
]
MIXTURE = MixtureSampler(LEVELS, lambda text: F.length(text).cast("long"), max_epochs=2)


def corpus(spark, rows):
    schema = "doc_id bigint, text string, domain string, lang string, source string"
    return with_colliding_columns(create_small_df(spark, rows, schema))


def budgets(spark, sizes, total_tokens):
    rows = [
        (doc_id, "x" * size, *leaf) for doc_id, (leaf, size) in enumerate(sizes.items())
    ]
    budgets_df = replace(MIXTURE, total_tokens=total_tokens).budgets(
        corpus(spark, rows)
    )
    return {tuple(row.leaf): row.budget for row in budgets_df.collect()}


def allocate_budget(budget, capacities, path=()):
    """Recursively allocate a budget by weight, redistributing the excess from children that reach capacity."""
    if len(path) == len(LEVELS):
        return {path: budget}
    weights = LEVELS[len(path)].weights
    child_capacities = {}
    for leaf, capacity in capacities.items():
        if leaf[: len(path)] == path:
            child_capacities[leaf[: len(path) + 1]] = (
                child_capacities.get(leaf[: len(path) + 1], 0) + capacity
            )
    shares = dict.fromkeys(child_capacities, 0.0)
    for _ in child_capacities:
        below_capacity = [
            node for node in child_capacities if shares[node] < child_capacities[node]
        ]
        active_weights = {
            node: weights.get("/".join(node), weights.get(node[-1], 1))
            for node in below_capacity
        }
        remaining = budget - sum(shares.values())
        for node, weight in active_weights.items():
            shares[node] = min(
                child_capacities[node],
                shares[node] + remaining * weight / sum(active_weights.values()),
            )
    return {
        leaf: leaf_budget
        for node, share in shares.items()
        for leaf, leaf_budget in allocate_budget(share, capacities, node).items()
    }


def assert_token_prefixes(sample_pdf, level_cols):
    for _, leaf in sample_pdf.sort_values("token_offset").groupby(
        level_cols, dropna=False
    ):
        assert list(leaf.token_offset) == [0, *leaf.n_tokens.cumsum()[:-1]]
        assert leaf.taken_tokens.sum() == leaf.leaf_budget.iloc[0]
        assert (leaf.taken_tokens == leaf.n_tokens)[
            :-1
        ].all() and leaf.epoch.is_monotonic_increasing
        assert (
            leaf[leaf.epoch < leaf.epoch.max()]
            .groupby("epoch")
            .n_tokens.sum()
            .nunique()
            <= 1
        )


def test_unused_budget_is_redistributed_to_siblings_before_ancestors(spark):
    small = ("web", "en", "a")
    large = ("web", "en", "b")
    german = ("web", "de", "c")
    books = ("books", "en", "d")
    sizes = {
        small: 50,
        large: 5000,
        german: 5000,
        books: 5000,
        ("spam", "en", "e"): 5000,
    }
    assert budgets(spark, sizes, 1200) == {
        small: 100,
        large: 500,
        german: 300,
        books: 300,
    }
    assert budgets(spark, {**sizes, large: 100}, 1200) == {
        small: 100,
        large: 200,
        german: 600,
        books: 300,
    }
    assert budgets(spark, sizes, 10**6) == {
        small: 100,
        large: 10_000,
        german: 10_000,
        books: 10_000,
    }


def test_budgets_match_iterative_redistribution_and_sum_to_total(cluster):
    rng = random.Random(0)
    leaves = [
        (rng.choice(["web", "books", "code"]), rng.choice(["en", "de", "fr"]), f"s{n}")
        for n in range(40)
    ]
    sizes = {leaf: rng.choice([3, 40, 900]) + rng.randrange(9) for leaf in leaves}
    actual = budgets(cluster, sizes, 9973)
    assert sum(actual.values()) == 9973
    assert actual == pytest.approx(
        allocate_budget(9973, {leaf: 2 * size for leaf, size in sizes.items()}), abs=3
    )


def test_samples_seeded_token_prefix_per_leaf_regardless_of_partitioning(
    spark, cluster
):
    rows = [
        (
            n,
            "x" * (1 + n % 17),
            "web" if n % 9 else None,
            "en",
            "hot" if n % 4 else None,
        )
        for n in range(300)
    ]
    rows += [(*row, "books", None, "odd") for row in make_edge_case_rows()]
    sampler = replace(MIXTURE, total_tokens=5000)
    sample_pdf = sampler.draw(corpus(cluster, rows).repartition(5)).toPandas()
    assert_token_prefixes(sample_pdf, ["domain", "lang", "source"])
    assert (
        sample_pdf.taken_tokens.sum() == 5000
        and sample_pdf.epoch.max() == 1
        and sample_pdf.text.str.len().min() > 0
    )
    assert not sample_pdf.duplicated(["doc_id", "text", "epoch"]).any()
    assert all((sample_pdf[name] == name).all() for name in COLLIDING_COLUMNS)

    def get_positions(pdf):
        return sorted(zip(pdf.doc_id.fillna(-1), pdf.epoch, pdf.token_offset))

    assert get_positions(
        sampler.draw(corpus(spark, rows[::-1])).toPandas()
    ) == get_positions(sample_pdf)
    assert get_positions(
        replace(sampler, seed=1).draw(corpus(spark, rows)).toPandas()
    ) != get_positions(sample_pdf)


def test_duplicate_row_is_sampled_once_per_epoch(spark):
    sample_df = replace(MIXTURE, total_tokens=100).draw(
        corpus(spark, [(1, "abc", "web", "en", "a")] * 3)
    )
    assert sorted(sample_df.select("epoch", "taken_tokens").collect()) == [
        (0, 3),
        (1, 3),
    ]


def test_empty_input_returns_no_rows(spark):
    assert MIXTURE.draw(corpus(spark, [])).collect() == []


def test_job_token_shares_match_domain_weights(spark):
    sample_pdf = training_mixture(spark, data_dir("sf0.01")).toPandas()
    assert_token_prefixes(sample_pdf, ["lang", "source"])
    shares = (
        sample_pdf.groupby("domain").taken_tokens.sum() / sample_pdf.taken_tokens.sum()
    )
    assert shares.to_dict() == pytest.approx(
        {"web": 0.4, "books": 0.25, "news": 0.15, "science": 0.2}, abs=1e-5
    )
