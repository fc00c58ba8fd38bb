"""URL filtering with a curated allow/block list, falling back to association rules mined with FP-growth."""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaselens.llm.documents import attach
from leaselens.llm.scratch import ScratchStore, checkpoint_for_join, scratch_space
from leaselens.session import create_small_df
from leaselens.storage import checkpoint

LISTED_RULES_SCHEMA = "host string, path string, verdict string"
_MINED_RULES_SCHEMA = "tokens array<string>, support bigint, confidence double"


def url_host(url: Column) -> Column:
    """Extract the host from the first ``://`` up to ``/``, ``?`` or ``#``, ASCII-lowercased. Empty if absent."""
    host = F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path from the end of the host up to ``?`` or ``#``. Empty if the URL has no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(url: Column) -> Column:
    """Return the distinct tokens in a URL's host, path and query, prefixed by component, e.g. ``path:login``."""
    components = {
        "host": url_host(url),
        "path": url_path(url),
        "query": F.regexp_extract(url, r"://[^?#]*\?([^#]*)", 1),
    }

    def tokenize(name: str, component: Column) -> Column:
        words = F.regexp_extract_all(
            F.lower(F.coalesce(component, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{name}:"), word))

    return F.array_distinct(
        F.concat(*[tokenize(name, component) for name, component in components.items()])
    )


def apply_listed_rules(pages: DataFrame, listed_rules: DataFrame) -> DataFrame:
    """Return the ``rule`` and ``verdict`` for each distinct ``url`` matching a (``host``, ``path``, ``verdict``) rule.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The longest rule
    takes precedence, with ties broken by the longer host and then by ``block`` over ``allow``.
    """
    max_depth = listed_rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    host_suffixes = F.array_distinct(
        F.array(*[F.substring_index("own_host", ".", i) for i in range(-max_depth, 0)])
    )
    urls = pages.select("url").distinct().withColumn("own_host", url_host(F.col("url")))
    host_matches = urls.withColumn("host", F.explode(host_suffixes)).join(
        listed_rules, "host"
    )
    rule = F.concat("host", "path")
    precedence = F.struct(
        F.length(rule), F.length("host"), "verdict", rule.alias("rule")
    )
    matches = host_matches.filter(url_path(F.col("url")).startswith(F.col("path")))
    return (
        matches.groupBy("url")
        .agg(F.max(precedence).alias("best"))
        .select("url", "best.rule", "best.verdict")
    )


@dataclass(frozen=True)
class RuleMiner:
    """Mines association rules that predict blocking from URL token itemsets of any size.

    A rule must match at least a ``min_support`` fraction of the blocked URLs and at least ``min_count`` of them,
    and at least a ``min_confidence`` fraction of the labeled URLs it matches must be blocked. A rule is pruned if
    a proper subset already qualifies, or if its support is not significant at level ``max_luck`` after
    Bonferroni correction for the number of candidate rules.

    FP-growth enumerates itemsets of every size, which is exponential in basket size. It therefore runs only
    on URLs with at most ``basket_tokens`` frequent tokens, and longer baskets are mined level-wise, one token
    at a time. Every token of every URL is still counted, so this setting never causes a rule to be missed.
    """

    min_support: float = 0.01
    min_count: int = 3
    min_confidence: float = 0.95
    max_luck: float = 0.05
    basket_tokens: int = 12

    def mine(self, labeled_urls: DataFrame) -> DataFrame:
        """Mine rules (``tokens`` rarest first, ``support``, ``confidence``) from ``url`` and boolean ``blocked``.

        Each URL counts once per label, and null labels are skipped. Returns no rules if no URLs are blocked.
        """
        spark = labeled_urls.sparkSession
        deduplicated = (
            labeled_urls.select("url", "blocked")
            .filter(F.col("blocked").isNotNull())
            .distinct()
        )
        with scratch_space(spark, "url-rules") as scratch:
            examples = scratch.table(
                deduplicated.withColumn("basket", url_tokens(F.col("url")))
            )
            total_count, blocked_count = examples.agg(
                F.count("*"), F.count_if("blocked")
            ).first()
            min_freq = max(self.min_count, math.ceil(self.min_support * blocked_count))
            occurrences = examples.select(
                "url", "blocked", F.explode("basket").alias("token")
            )
            token_counts = occurrences.filter("blocked").groupBy("token").count()
            frequent_tokens = scratch.table(
                token_counts.filter(F.col("count") >= min_freq)
            )
            if frequent_tokens.isEmpty():
                return create_small_df(spark, [], _MINED_RULES_SCHEMA)

            rarest_first = F.sort_array(
                F.collect_list(F.struct("count", "token"))
            ).alias("basket")
            baskets = (
                occurrences.join(frequent_tokens, "token")
                .groupBy("url", "blocked")
                .agg(rarest_first)
                .drop("url")
            )
            candidates = reduce(
                DataFrame.union, self._proposals(baskets, min_freq, scratch)
            )
            candidates = scratch.table(
                candidates.select(F.col("tokens.token").alias("tokens")).distinct()
            )
            if blocked_count < total_count:
                min_freq = max(
                    min_freq,
                    math.log(
                        self.max_luck / max(candidates.count(), 1),
                        blocked_count / total_count,
                    ),
                )
            rule_stats = (
                _match_rules(examples, candidates)
                .groupBy("tokens")
                .agg(
                    F.count_if("blocked").alias("support"),
                    F.avg(F.col("blocked").cast("int")).alias("confidence"),
                )
            )
            meets_thresholds = (F.col("support") >= min_freq) & (
                F.col("confidence") >= self.min_confidence
            )
            strong_rules = scratch.table(rule_stats.filter(meets_thresholds))
            subset_pairs = _match_rules(
                strong_rules.select(F.col("tokens").alias("basket")), strong_rules
            )
            redundant = subset_pairs.filter(F.size("tokens") < F.size("basket")).select(
                F.col("basket").alias("tokens")
            )
            return checkpoint(strong_rules.join(redundant, "tokens", "left_anti"))

    def _proposals(
        self, baskets: DataFrame, min_freq: int, scratch: ScratchStore
    ) -> Iterator[DataFrame]:
        """Yield frequent itemsets. Each is either frequent in the short baskets alone or contained in a long one."""
        baskets = baskets.withColumn(
            "is_long", F.col("blocked") & (F.size("basket") > self.basket_tokens)
        )
        blocked = scratch.table(baskets.filter("blocked"))
        short_count, long_count = blocked.agg(
            F.count_if(~F.col("is_long")), F.count_if("is_long")
        ).first()
        if short_count >= min_freq:
            model = FPGrowth(
                itemsCol="basket", minSupport=(min_freq - 0.5) / short_count
            ).fit(blocked.filter("NOT is_long"))
            yield model.freqItemsets.select(F.sort_array("items").alias("tokens"))
        if long_count:
            yield from self._grow(scratch.table(baskets), min_freq, scratch)

    def _grow(
        self, baskets: DataFrame, min_freq: int, scratch: ScratchStore
    ) -> Iterator[DataFrame]:
        """Yield the frequent itemsets of the long baskets level by level, counting each over all baskets.

        An itemset is not extended once it meets ``min_confidence`` or its last token excludes no further URLs.
        In both cases, any qualifying extension would be redundant because a subset also qualifies.
        """
        frontier = baskets.withColumns(
            {"tokens": F.slice("basket", 1, 0), "urls": F.lit(0)}
        )
        last_token = F.try_element_at("tokens", F.lit(-1))
        while True:
            extended = frontier.withColumn("next", F.explode("basket")).filter(
                last_token.isNull() | (F.col("next") > last_token)
            )
            itemset_stats = extended.groupBy(
                F.array_append("tokens", F.col("next")).alias("tokens")
            ).agg(
                F.count_if("blocked").alias("support"),
                F.max("urls").alias("urls_before"),
                F.count("*").alias("urls"),
                F.bool_or("is_long").alias("in_long"),
            )
            frequent_itemsets = scratch.table(
                itemset_stats.filter(F.col("in_long") & (F.col("support") >= min_freq))
            )
            yield frequent_itemsets.select("tokens")
            is_low_confidence = F.col("support") / F.col("urls") < self.min_confidence
            extendable = frequent_itemsets.filter(
                is_low_confidence & (F.col("urls") != F.col("urls_before"))
            )
            if extendable.isEmpty():
                return
            frontier = _match_rules(baskets, extendable.select("tokens", "urls"))


def classify_urls(
    pages: DataFrame, listed_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Add ``host``, ``path``, listed ``rule``, best ``mined_rule``, its ``confidence`` and ``verdict`` for each ``url``.

    Listed rules take precedence. Otherwise, a URL is blocked if it contains all tokens of a mined rule. All
    other URLs, including null and malformed ones, are allowed. Each distinct URL is classified once, without
    truncation. All rows are preserved, and empty input gives empty output.
    """
    urls = pages.select("url").distinct().withColumn("basket", url_tokens(F.col("url")))
    best_rule = F.max(
        F.struct("confidence", "support", F.sort_array("tokens").alias("tokens"))
    )
    mined_matches = (
        _match_rules(urls, mined_rules).groupBy("url").agg(best_rule.alias("mined"))
    )
    matches = checkpoint_for_join(
        apply_listed_rules(pages, listed_rules)
        .join(mined_matches, "url", "full")
        .withColumnRenamed("url", "key")
    )
    return attach(pages, F.col("url"), matches, _outputs)


def _outputs(found: Column) -> Mapping[str, Column]:
    return {
        "host": url_host(F.col("url")),
        "path": url_path(F.col("url")),
        "rule": found["rule"],
        "verdict": F.coalesce(
            found["verdict"],
            F.when(found["mined"].isNull(), "allow").otherwise("block"),
        ),
        "mined_rule": found["mined"]["tokens"],
        "confidence": found["mined"]["confidence"],
    }


def _match_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each ``basket`` to the rules it contains, using an inverted index on each rule's rarest token."""
    index = rules.withColumn("token", F.get("tokens", 0))
    candidates = baskets.withColumn("token", F.explode("basket")).join(index, "token")
    return candidates.filter(
        F.forall("tokens", lambda token: F.array_contains("basket", token))
    )
