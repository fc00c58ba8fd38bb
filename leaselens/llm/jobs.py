"""Corpus jobs that apply each operator, with production settings, to a full table in a data directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url) and ``conversations`` (conv_id, turn, role, text).
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leaselens.llm.batches import utf8_bytes
from leaselens.llm.chat import ChatFormat, extract_loss_texts, parse_turns
from leaselens.llm.decontamination import Decontaminator
from leaselens.llm.lsh_forest import LshForest
from leaselens.llm.mixing import MixtureLevel, MixtureSampler
from leaselens.llm.paragraph_dedup import ParagraphDedup
from leaselens.llm.quality import QualityFilter, fit_line_model, label_lines
from leaselens.llm.shingles import JaccardSimilarity
from leaselens.llm.spans import remove_spans_as_bytes, total_length
from leaselens.llm.suffix_dedup import SuffixDedup
from leaselens.llm.tokens import LengthHistogram, load_token_counter
from leaselens.llm.toxicity import ToxicityModel, fit_toxicity
from leaselens.llm.url_filter import (
    LISTED_RULES_SCHEMA,
    RuleMiner,
    classify_urls,
    apply_listed_rules,
)
from leaselens.session import create_small_df

TOXICITY_THRESHOLD = 0.5
# Curated URL rules as (host, path prefix, verdict).
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
# Training mixture config: sources per domain (unlisted sources map to "web") and sampling weights per level.
DOMAIN_SOURCES = {
    "books": ["src1", "src2", "src3", "src4"],
    "news": ["src5", "src6", "src7", "src8"],
    "science": ["src9", "src10"],
}
MIXTURE_LEVELS = [
    MixtureLevel("domain", {"web": 0.4, "books": 0.25, "news": 0.15, "science": 0.2}),
    MixtureLevel("lang", {"en": 0.5, "de": 0.15, "fr": 0.15, "es": 0.2}, default=0.01),
    MixtureLevel("source"),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout split, whose labels must not be used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def read_training_labels(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read ``doc_id`` and the ``kind`` column as ``label``, excluding the holdout split."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out())
        .select("doc_id", F.col(kind).alias("label"))
    )


def train_toxicity(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> ToxicityModel:
    """Fit the toxicity model on the documents that have a training label."""
    return fit_toxicity(documents, read_training_labels(spark, data_dir, "toxic"))


def sample_mixture(
    documents: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Derive ``domain`` from the source and draw a weighted, corpus-sized token sample over at most three epochs."""
    domain_cases = [
        F.when(F.col("source").isin(sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    ]
    sampler = MixtureSampler(
        MIXTURE_LEVELS,
        load_token_counter(documents.sparkSession, tokenizer_file),
        max_epochs=3,
    )
    return sampler.draw(
        documents.withColumn("domain", F.coalesce(*domain_cases, F.lit("web")))
    )


def deduplicated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs that are exact or near duplicates of an earlier paragraph from every document."""
    return ParagraphDedup().remove(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def training_mixture(
    spark: SparkSession, data_dir: str, tokenizer_file: str = ""
) -> DataFrame:
    """List the documents sampled for the training mixture, with their epochs and token counts."""
    return sample_mixture(
        read_table(spark, data_dir, "documents"), tokenizer_file
    ).drop("text", "n_chars")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the curated rules, falling back to rules mined from the URLs they label."""
    pages = read_table(spark, data_dir, "pages")
    curated_rules = create_small_df(spark, URL_RULES, LISTED_RULES_SCHEMA)
    mined_rules = RuleMiner().mine(
        apply_listed_rules(pages, curated_rules).withColumn(
            "blocked", F.col("verdict") == "block"
        )
    )
    return classify_urls(
        pages.select("page_id", "url"), curated_rules, mined_rules
    ).drop("url")


def token_length_histogram(
    spark: SparkSession, data_dir: str, tokenizer_file: str = ""
) -> DataFrame:
    """Count documents by token length, along with the tokens retained at each context length."""
    return LengthHistogram.of(
        read_table(spark, data_dir, "documents"),
        load_token_counter(spark, tokenizer_file),
    ).curve()


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the contaminated words and matching benchmark items per document, based on 10-gram word overlap."""
    report = Decontaminator(read_table(spark, data_dir, "benchmark")).report(
        read_table(spark, data_dir, "documents")
    )
    hit_word_count = total_length(F.col("hit_spans"))
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return report.select(
        "doc_id",
        "n_words",
        hit_word_count.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (hit_word_count > 0).alias("contaminated"),
    )


def repeated_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes removed per document by deduplicating 200-byte substrings, with a hash of the remaining text."""
    text = F.col("text")
    spans = F.col("repeated_spans")
    marked = SuffixDedup().mark(read_table(spark, data_dir, "documents"))
    return marked.select(
        "doc_id",
        F.length(utf8_bytes(text)).cast("long").alias("n_bytes"),
        total_length(spans).alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"),
        F.sha2(remove_spans_as_bytes(text, spans), 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep or reject each document based on the base quality rules and its fraction of content lines."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    line_model = fit_line_model(
        label_lines(documents, read_training_labels(spark, data_dir, "quality"))
    )
    return (
        QualityFilter(line_model)
        .judge(documents)
        .select(
            *[
                "doc_id",
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
            ],
            *["base_failed", "kept", "content_words"],
        )
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingle sets have a Jaccard similarity of at least 0.85."""
    return LshForest(JaccardSimilarity(shingle_words=3, threshold=0.85)).group(
        read_table(spark, data_dir, "documents")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity using a model trained without the holdout labels."""
    documents = read_table(spark, data_dir, "documents")
    scored = train_toxicity(spark, documents, data_dir).score(documents)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def chat_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every conversation as training windows with loss masks."""
    return ChatFormat().windows(read_table(spark, data_dir, "conversations"))


def audit_chat_windows(windows: DataFrame) -> DataFrame:
    """Parse formatted windows and hash each conversation's turns and the text selected by its loss mask.

    SHA-256 digests of separate chunks cannot be merged, so unlike the formatting step this collects
    each conversation's text into a single row.
    """
    new_turns = F.filter(
        parse_turns(F.col("text")), lambda _, index: index >= F.col("n_repeated")
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    loss_text = extract_loss_texts(F.col("text"), F.col("loss_spans"))
    part = F.struct(
        "first_turn",
        F.array_join(lines, "").alias("said"),
        F.array_join(loss_text, "").alias("learned"),
    )
    conversations = (
        windows.withColumn("turns", new_turns)
        .groupBy("conv_id")
        .agg(
            F.sum(F.size("turns")).alias("n_turns"),
            F.sort_array(F.collect_list(part)).alias("parts"),
            F.sum(F.length("text")).alias("formatted_chars"),
        )
    )
    transcript, loss_text = (
        F.array_join(F.col("parts")[name], "") for name in ("said", "learned")
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2(transcript, 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )
