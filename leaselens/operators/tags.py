"""Free-text tag lists: pattern flags and the tag vocabulary.

Tags are lower-cased but never trimmed or split. Patterns are Java regular expressions, used as
written and searched for anywhere within a single tag.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from itertools import islice

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from leaselens.functions.cells import col
from leaselens.session import create_small_df
from leaselens.storage import checkpoint

_TAGS = "_tags"
_PATTERNS_PER_PASS = 200


def flag_patterns(
    df: DataFrame, tags_col: str, patterns: Mapping[str, str]
) -> DataFrame:
    """Append a boolean column per named pattern, true if any tag matches it. Flags are never null."""
    flags = {name: _any_tag_matches(pattern) for name, pattern in patterns.items()}
    return (
        df.withColumn(_TAGS, _filter_nonempty_tags(tags_col))
        .withColumns(flags)
        .drop(_TAGS)
    )


def match_rules(
    df: DataFrame, tags_col: str, rules_df: DataFrame, output_col: str
) -> DataFrame:
    """Append a sorted array of the distinct flags from the (pattern, flag) rules that match each row.

    Rules are compiled into the plan, a bounded batch per pass, so rows are neither exploded nor shuffled.
    """
    df = df.withColumns(
        {
            _TAGS: _filter_nonempty_tags(tags_col),
            output_col: F.array().cast("array<string>"),
        }
    )
    for batch_index, batch in enumerate(_iter_rule_batches(rules_df)):
        flags = F.array_compact(
            F.array(
                *[F.when(_any_tag_matches(pattern), flag) for pattern, flag in batch]
            )
        )
        df = (checkpoint(df) if batch_index else df).withColumn(
            output_col, F.array_union(col(output_col), flags)
        )
    return df.withColumn(output_col, F.sort_array(col(output_col))).drop(_TAGS)


def explode_tags(df: DataFrame, tags_col: str) -> DataFrame:
    """Return one ``tag`` row per non-null element, including duplicates and empty strings."""
    return (
        df.select(F.explode(col(tags_col)).alias("tag"))
        .dropna()
        .select(F.lower("tag").alias("tag"))
    )


def tag_counts(df: DataFrame, tags_col: str) -> DataFrame:
    """Count the ``occurrences`` of each distinct ``tag`` to build the vocabulary. Supports streaming DataFrames."""
    return (
        explode_tags(df, tags_col).groupBy("tag").agg(F.count("*").alias("occurrences"))
    )


def get_most_frequent(vocabulary: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most frequent tags with their ``tag_rank``, breaking ties in code point order."""
    sort_cols = [F.desc("occurrences"), F.col("tag")]
    rank = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*sort_cols))
    return (
        vocabulary.orderBy(*sort_cols)
        .limit(k)
        .select(rank.alias("tag_rank"), "tag", "occurrences")
    )


def estimate_most_frequent(
    df: DataFrame, tags_col: str, k: int, tracked: int = 10_000
) -> DataFrame:
    """Estimate the ``k`` most frequent tags with a fixed-size sketch, without shuffling the vocabulary.

    The error is at most about ``3.5 / tracked`` of all occurrences, so tags with counts within that
    margin are interchangeable. If the sketch returns fewer than ``k`` tags, the result is padded using
    the minimum tag of each of ``tracked`` hash buckets, with an estimate of 1.
    """
    tags_df = explode_tags(df, tags_col)
    estimates = dict(
        tags_df.agg(F.expr(f"approx_top_k(tag, {k:d}, {tracked:d})")).first()[0]
    )
    if len(estimates) < k:
        buckets_df = tags_df.groupBy(F.pmod(F.hash("tag"), F.lit(tracked))).agg(
            F.min("tag").alias("tag")
        )
        padding_df = (
            buckets_df.filter(~F.col("tag").isin(*estimates))
            .orderBy("tag")
            .limit(k - len(estimates))
        )
        estimates.update((row.tag, 1) for row in padding_df.collect())
    return create_small_df(
        df.sparkSession, estimates.items(), "tag string, estimated_occurrences bigint"
    )


def search_vocabulary(vocabulary: DataFrame, patterns_df: DataFrame) -> DataFrame:
    """Return one row per matching (pattern, vocabulary row) pair. ``patterns_df`` must have a single column."""
    (pattern_col,) = patterns_df.columns
    matches_df = vocabulary.withColumn("_found", F.array().cast("array<string>"))
    for batch_index, batch in enumerate(_iter_rule_batches(patterns_df.distinct())):
        batch_matches = F.array_compact(
            F.array(
                *[
                    F.when(_matches_pattern(F.col("tag"), pattern), pattern)
                    for (pattern,) in batch
                ]
            )
        )
        matches_df = (checkpoint(matches_df) if batch_index else matches_df).withColumn(
            "_found", F.concat("_found", batch_matches)
        )
    # With a plain explode, Catalyst would infer a filter and push the pattern matching down to every tag occurrence.
    return matches_df.select(
        F.explode_outer("_found").alias(pattern_col), *vocabulary.columns
    ).dropna(subset=pattern_col)


def _filter_nonempty_tags(tags_col: str) -> Column:
    """Lower-case tags and drop null or empty ones, so they never set a flag even if a pattern matches the empty string."""
    return F.transform(
        F.filter(col(tags_col), lambda tag: tag != ""), lambda tag: F.lower(tag)
    )


def _any_tag_matches(pattern: str) -> Column:
    return F.coalesce(
        F.exists(_TAGS, lambda tag: _matches_pattern(tag, pattern)), F.lit(False)
    )


def _matches_pattern(tag: Column, pattern: str) -> Column:
    """Check whether a tag matches. Literal patterns use a substring search, which is several times cheaper than a regex."""
    return (
        tag.contains(pattern)
        if re.fullmatch(r"[\w ]+", pattern)
        else tag.rlike(pattern)
    )


def _iter_rule_batches(rules_df: DataFrame) -> Iterator[list[Row]]:
    rows = rules_df.toLocalIterator()
    while batch := list(islice(rows, _PATTERNS_PER_PASS)):
        yield batch
