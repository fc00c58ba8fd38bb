"""Five-stage pipeline from raw documents to a training mixture. Each stage reads the previous stage's full output.

A stage takes a session, the documents and the directory containing the ``labels`` and ``benchmark`` tables.
All stages but the last preserve their input columns, including extra ones. Empty input produces empty output.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaselens.llm.decontamination import Decontaminator
from leaselens.llm.documents import unique_column_name
from leaselens.llm.jobs import (
    TOXICITY_THRESHOLD,
    sample_mixture,
    read_table,
    train_toxicity,
)
from leaselens.llm.lsh_forest import LshForest
from leaselens.llm.suffix_dedup import SuffixDedup
from leaselens.session import releasing_shuffles
from leaselens.storage import new_run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labeled documents and drop those scored as toxic. Null text is scored as empty."""
    score_col = unique_column_name(docs, "score")
    return (
        train_toxicity(spark, docs, sf_dir)
        .score(docs, score_col)
        .filter(F.col(score_col) < TOXICITY_THRESHOLD)
        .drop(score_col)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster and deduplicate rows. All texts without words are kept."""
    return LshForest().deduplicate(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 200-byte passage that occurs more than once, and update ``n_chars`` for modified texts.

    Documents that become empty are dropped. Documents that were already null or empty are kept.
    """
    original_size_col = unique_column_name(docs, "old_size")
    deduped_df = SuffixDedup().remove(
        docs.withColumn(original_size_col, F.octet_length("text"))
    )
    is_unchanged = F.octet_length("text").eqNullSafe(F.col(original_size_col))
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    return (
        deduped_df.filter(is_unchanged | (F.col("text") != ""))
        .withColumn("n_chars", n_chars)
        .drop(original_size_col)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null and empty texts are kept."""
    return Decontaminator(read_table(spark, sf_dir, "benchmark")).drop_contaminated(
        docs
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per occurrence of a document in the sampled mixture.

    Null languages and sources form their own leaf groups. Empty texts are dropped.
    """
    return sample_mixture(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("suffix_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each to a new Parquet directory (in shared storage by default)."""
    output_dir = output_dir or new_run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        path = posixpath.join(output_dir, name)
        with releasing_shuffles(spark):
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
