"""Tests for URL filtering and rule mining. All URLs are synthetic."""

import random
import re
from itertools import combinations

import pytest

from leaselens.llm.jobs import URL_RULES, url_verdicts
from leaselens.llm.url_filter import LISTED_RULES_SCHEMA, RuleMiner, classify_urls
from leaselens.session import create_small_df
from tests.llm.corpus import (
    ascii_lower,
    assert_colliding_columns_preserved,
    with_colliding_columns,
)
from tests.support import assert_same_rows, data_dir, read_input_rows


def expected_url_verdict(url):
    """Return the expected host, path, rule and verdict by scanning all listed rules for the longest match."""
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = ascii_lower(host)
    matching_rules = [
        (rule_host + rule_path, verdict)
        for rule_host, rule_path, verdict in URL_RULES
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None)),
    )


def make_labeled_urls(spark, rows):
    return create_small_df(spark, rows, "url string, blocked boolean")


def collect_url_verdicts(spark, urls, mined_rules_df):
    pages_df = create_small_df(
        spark,
        [(None, url, "x") for url in urls],
        "page_id bigint, url string, host string",
    )
    return classify_urls(
        with_colliding_columns(pages_df),
        create_small_df(spark, URL_RULES, LISTED_RULES_SCHEMA),
        mined_rules_df,
    ).collect()


def test_applies_longest_matching_listed_rule_to_edge_case_urls(cluster):
    urls = [
        *[
            "http://example.org/es/1",
            "HTTPS://A.Example.ORG/en/17?x#y",
            "http://example.org/en/2",
            "http://org/",
        ],
        *[
            "http://badexample.org/es/",
            "http://example.org/ES/",
            "http://example.org",
            "http://example.org?/es/",
        ],
        *[
            "http://example.org:80/es/",
            "http://a.com/de/",
            "http://a.com/de/",
            "http://É.com/fr/\n",
            "x?y://.com/de/",
        ],
        *[
            "http://a.net/?http://a.com/de/",
            "example.org/es/",
            "://",
            "",
            None,
            f"http://{'a.' * 50_000}com/de/",
        ],
    ]
    rows = collect_url_verdicts(
        cluster, urls, RuleMiner().mine(make_labeled_urls(cluster, []))
    )
    expected = [
        (url, *expected_url_verdict(url)[:3], expected_url_verdict(url)[3] or "allow")
        for url in urls
    ]
    assert_same_rows(
        [(row.url, row.host, row.path, row.rule, row.verdict) for row in rows], expected
    )
    assert_colliding_columns_preserved(rows)


@pytest.mark.parametrize("basket_tokens", [2, 12])
def test_mined_rules_are_minimal_confident_itemsets_and_listed_rules_take_precedence(
    cluster, basket_tokens
):
    rng = random.Random(0)
    words = ["free", "prize", "news", "casino", "blog", "win", "now"]
    baskets = [set(rng.sample(words, rng.randint(1, 4))) for _ in range(400)]
    labels = [
        {"free", "prize"} <= basket or "casino" in basket or rng.random() < 0.1
        for basket in baskets
    ]
    rows = [
        (f"http://h{n}/{'-'.join(sorted(basket))}", blocked)
        for n, (basket, blocked) in enumerate(zip(baskets, labels))
    ]
    miner = RuleMiner(min_count=8, basket_tokens=basket_tokens)
    mined_rules_df = miner.mine(
        make_labeled_urls(
            cluster, [*rows, *rows[:50], ("http://h/news", None), (None, False)]
        )
    )

    expected_rules = {}
    for rule in (
        frozenset(rule) for size in (1, 2, 3) for rule in combinations(words, size)
    ):
        matched_labels = [
            blocked for basket, blocked in zip(baskets, labels) if rule <= basket
        ]
        if sum(matched_labels) >= max(8, 0.95 * len(matched_labels)) and not any(
            other_rule < rule for other_rule in expected_rules
        ):
            expected_rules[rule] = (
                sorted(f"path:{word}" for word in rule),
                sum(matched_labels),
                sum(matched_labels) / len(matched_labels),
            )
    assert_same_rows(
        [(sorted(tokens), *metrics) for tokens, *metrics in mined_rules_df.collect()],
        expected_rules.values(),
    )

    urls = [
        "http://a.net/Prize/for/free",
        "http://a.net/free",
        "http://casino.net/news",
        "http://a.org/casino",
    ]
    verdicts = {
        row.url: row.verdict
        for row in collect_url_verdicts(cluster, urls, mined_rules_df)
    }
    assert [verdicts[url] for url in urls] == ["block", "allow", "allow", "allow"]
    assert collect_url_verdicts(cluster, [], mined_rules_df) == []


def test_mines_rule_from_least_predictive_tokens_of_long_urls(spark):
    padding = "/".join(f"p{n}" for n in range(40))
    rule = ["free", "prize", "win"]
    paths = [(f"{padding}/{'/'.join(rule)}", True)] * 30 + [(padding, False)] * 2
    for pair in map("/".join, combinations(rule, 2)):
        paths += [(f"{padding}/{pair}", False)] * 2 + [(pair, False)] * 20
    mined_rules_df = RuleMiner().mine(
        make_labeled_urls(
            spark,
            [
                (f"http://h{n}/{path}", blocked)
                for n, (path, blocked) in enumerate(paths)
            ],
        )
    )
    assert [
        (sorted(tokens), *metrics) for tokens, *metrics in mined_rules_df.collect()
    ] == [([f"path:{w}" for w in rule], 30, 1.0)]


@pytest.mark.parametrize("basket_tokens", [2, 12])
def test_mines_rule_requiring_five_tokens(spark, basket_tokens):
    rule = ["claim", "free", "now", "prize", "win"]
    paths = [(rule, True)] * 20 + [
        (subset, False) for subset in combinations(rule, 4)
    ] * 5
    rows = [
        (f"http://h{n}/{'/'.join(words)}", blocked)
        for n, (words, blocked) in enumerate(paths)
    ]
    mined_rules_df = RuleMiner(basket_tokens=basket_tokens).mine(
        make_labeled_urls(spark, rows)
    )
    assert [
        (sorted(tokens), *metrics) for tokens, *metrics in mined_rules_df.collect()
    ] == [([f"path:{w}" for w in rule], 20, 1.0)]
    verdicts = {
        f"http://a.net/{'-'.join(rule)}": "block",
        f"http://a.net/{'-'.join(rule[1:])}": "allow",
    }
    assert {
        row.url: row.verdict
        for row in collect_url_verdicts(spark, verdicts, mined_rules_df)
    } == verdicts


def test_mines_rules_from_urls_with_thousands_of_common_tokens(spark):
    path = "/".join(map(str, range(3000)))
    mined_rules_df = RuleMiner().mine(
        make_labeled_urls(spark, [(f"http://h{n}/{path}", True) for n in range(4)])
    )
    assert [
        row.verdict
        for row in collect_url_verdicts(spark, [f"http://other/{path}"], mined_rules_df)
    ] == ["block"]


def test_job_applies_listed_rules_and_generalizes_to_unlisted_hosts(spark):
    rows_by_page_id = {
        row.page_id: row for row in url_verdicts(spark, data_dir("sf0.01")).collect()
    }
    for page in read_input_rows("sf0.01", "pages"):
        host, path, rule, verdict = expected_url_verdict(page["url"])
        assert rows_by_page_id.pop(page["page_id"])[1:5] == (
            host,
            path,
            rule,
            verdict or ("block" if "/es/" in path else "allow"),
        )
    assert not rows_by_page_id
