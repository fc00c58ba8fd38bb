"""Toxicity scoring with a linear model on character n-grams scaled by naive Bayes log-count ratios.

Implements the classifier from Wang and Manning, "Baselines and Bigrams" (2012), with a logistic loss. Each
feature is an indicator multiplied by its n-gram's log-count ratio, so n-grams with strong naive Bayes
evidence are regularized less than the rest. Each n-gram has two indicators: one for presence and one for
high frequency within the text. The second distinguishes abuse from an isolated word in a long text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaselens.llm.arrays import concat_ranges
from leaselens.llm.batches import (
    ColumnBatch,
    to_list_array,
    per_text,
    iter_text_slices,
    utf8_bytes,
)
from leaselens.llm.documents import sample_labeled_documents, with_outputs
from leaselens.llm.lsh_forest import LshForest
from leaselens.llm.scratch import ScratchStore, scratch_space
from leaselens.llm.words import LOWERCASE_ALPHANUMERIC_TABLE

_BUCKET_BITS = 23
# Odd 32-bit hash multipliers with good bit dispersion.
_NEXT_CHARACTER, _FINISH = 0x9E3779B1, 0x85EBCA6B
_SMOOTHING = 0.25
_MIN_LOG_COUNT_RATIO = 1.0
_NGRAMS_PER_TOXIC_TEXT = 8
# An n-gram is frequent in a text if it averages at least one occurrence per this many bytes.
_FREQUENT_EVERY = 2000
# When the two indicators are collinear in the training data, this gives most of the weight to presence.
_INDICATOR_SCALES = (1.0, 0.5)
# Multiples of this step sum without rounding error, so feature selection does not depend on row order.
_WEIGHT_STEP = 2.0**-30


@dataclass(frozen=True)
class Vocabulary:
    """The hashed, lowercased character n-grams of the given ``sizes`` that a model uses as features."""

    sizes: tuple[int, ...]
    buckets: np.ndarray

    @cached_property
    def _numbers(self) -> np.ndarray:
        bucket_to_id = np.zeros(2**_BUCKET_BITS, np.min_scalar_type(len(self.buckets)))
        bucket_to_id[self.buckets] = np.arange(1, len(self.buckets) + 1)
        return bucket_to_id

    def present(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted (row, feature) indices of active indicators. N-gram i maps to features 2i and 2i + 1."""
        packed_pairs = []
        for rows, buckets in _hash_ngrams(texts, self.sizes):
            ngram_ids = self._numbers.take(buckets)
            in_vocab = np.flatnonzero(ngram_ids > 0)
            packed_pairs.append(
                rows[in_vocab].astype(np.int64) * 2**_BUCKET_BITS
                + ngram_ids[in_vocab]
                - 1
            )
        unique_pairs, counts = np.unique(
            np.concatenate(packed_pairs), return_counts=True
        )
        rows, ngram_ids = np.divmod(unique_pairs, 2**_BUCKET_BITS)
        indicator_counts = 1 + (
            counts * _FREQUENT_EVERY >= np.array([len(text) for text in texts])[rows]
        )
        return np.repeat(rows, indicator_counts), concat_ranges(
            2 * ngram_ids, indicator_counts
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model whose log odds are ``intercept`` plus the ``weights`` of a text's active indicators."""

    vocabulary: Vocabulary
    weights: np.ndarray
    intercept: float

    def score(self, documents: DataFrame, output_col: str = "score") -> DataFrame:
        """Add a toxicity probability computed solely from each document's full text.

        Null and empty texts are scored by the intercept alone. Identical texts get identical scores.
        """
        predict = partial(
            _predict_probabilities,
            vocabulary=self.vocabulary,
            weights=self.weights,
            intercept=self.intercept,
        )
        result = per_text(predict, "chance double", utf8_bytes(F.col("text")))
        return with_outputs(
            documents, result, lambda prediction: {output_col: prediction["chance"]}
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    ngram_sizes: Sequence[int] = (4, 5, 6, 7, 8),
    max_ngrams: int = 2**14,
    penalty: float = 1.0,
) -> ToxicityModel:
    """Train a toxicity model on the documents whose ``label`` in ``labels`` is 1 (toxic) or 0 (clean).

    At most ``max_examples`` documents are sampled by id hash. Exact and near duplicates with the same
    label share the weight of one example, so that their ordinary words cannot displace rarer insults.
    Feature selection keeps the n-grams most associated with toxicity by chi-square, a few per toxic
    example and at most ``max_ngrams``. If either class is missing, every text is scored with the smoothed
    toxic class prior, which is 1/3 for an empty training set.
    """
    spark = documents.sparkSession
    sizes = tuple(sorted(ngram_sizes))
    sample = sample_labeled_documents(documents, labels, max_examples)
    with scratch_space(spark, "toxicity") as scratch:
        examples = _build_weighted_examples(sample, scratch).coalesce(
            spark.sparkContext.defaultParallelism
        )
        groups = examples.select("group", "label").distinct()
        total_count, toxic_count = groups.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        counts = examples.mapInArrow(
            partial(_count_ngrams, sizes=sizes),
            "bucket bigint, clean double, toxic double",
        )
        counts = scratch.table(
            counts.groupBy("bucket").agg(
                *[F.sum(name).alias(name) for name in ("clean", "toxic")]
            )
        )
        selected = _select_ngrams(
            counts,
            total_count,
            toxic_count,
            min(max_ngrams, _NGRAMS_PER_TOXIC_TEXT * toxic_count),
        )
        vocabulary = Vocabulary(sizes, selected["bucket"].to_numpy())
        ratios = np.outer(selected["ratio"].to_numpy(), _INDICATOR_SCALES).ravel()
        if not len(ratios):
            return ToxicityModel(
                vocabulary,
                ratios,
                math.log((toxic_count + 1) / (total_count - toxic_count + 2)),
            )

        estimator = LogisticRegression(
            regParam=penalty / total_count, standardization=False, maxIter=40, tol=1e-5
        )
        model = estimator.setWeightCol("weight").fit(
            _build_scaled_features(examples, vocabulary, ratios)
        )
    return ToxicityModel(
        vocabulary, model.coefficients.toArray() * ratios, model.intercept
    )


def _build_weighted_examples(sample: DataFrame, scratch: ScratchStore) -> DataFrame:
    """Deduplicate on ``label`` and ``content``, then add each row's near-duplicate ``group`` and sample ``weight``."""
    deduplicated = sample.select(
        "label", utf8_bytes(F.col("text")).alias("content")
    ).distinct()
    # Assign surrogate ids, because the LSH forest would group unrelated texts that share an id.
    texts = scratch.table(
        deduplicated.withColumn("doc_id", F.monotonically_increasing_id())
    )
    groups = LshForest().group(texts.withColumnRenamed("content", "text"))
    grouped = texts.join(
        groups.select("doc_id", F.col("component_id").alias("group")), "doc_id"
    )
    weight = F.floor(1 / _WEIGHT_STEP / F.count("*")) * _WEIGHT_STEP
    weights = grouped.groupBy("group", "label").agg(weight.alias("weight"))
    weights_by_id = scratch.table(
        grouped.join(weights, ["group", "label"]).select("doc_id", "group", "weight")
    )
    return scratch.table(texts.join(weights_by_id, "doc_id").drop("doc_id"))


def _select_ngrams(
    counts: DataFrame, total_count: int, toxic_count: int, max_ngrams: int
) -> pa.Table:
    """Return the ``bucket`` and log-count ``ratio`` of the top toxicity-associated n-grams by chi-square."""
    toxic_mass, clean_mass = counts.agg(
        *[F.sum(F.col(name) + _SMOOTHING) for name in ("toxic", "clean")]
    ).first()
    ratio = F.log((F.col("toxic") + _SMOOTHING) / toxic_mass) - F.log(
        (F.col("clean") + _SMOOTHING) / clean_mass
    )
    doc_freq = F.col("toxic") + F.col("clean")
    residual = F.col("toxic") * total_count - doc_freq * toxic_count
    candidates = counts.withColumn("ratio", ratio).filter(
        (F.col("ratio") >= _MIN_LOG_COUNT_RATIO) & (residual > 0)
    )
    by_chi_square = candidates.orderBy(
        F.desc(F.pow(residual, 2) / doc_freq / (total_count - doc_freq)), "bucket"
    )
    return by_chi_square.limit(max_ngrams).select("bucket", "ratio").toArrow()


def _build_scaled_features(
    examples: DataFrame, vocabulary: Vocabulary, ratios: np.ndarray
) -> DataFrame:
    indices = per_text(
        partial(_extract_feature_indices, vocabulary=vocabulary),
        "numbers array<bigint>",
        F.col("content"),
    )
    with_indices = examples.select(
        "label", "weight", indices["numbers"].cast("array<string>").alias("numbers")
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        [*map(str, range(len(ratios)))], "numbers", "present"
    )
    scaler = ElementwiseProduct(
        scalingVec=Vectors.dense(ratios), inputCol="present", outputCol="features"
    )
    return scaler.transform(vectorizer.transform(with_indices)).select(
        "label", "weight", "features"
    )


def _hash_ngrams(
    texts: Sequence[bytes], sizes: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size, yield the row indices and hash buckets of all character n-grams within space-padded words."""
    normalized = [
        f" {text.translate(LOWERCASE_ALPHANUMERIC_TABLE).decode(errors='replace').lower()}"
        for text in texts
    ]
    code_points = np.frombuffer(
        "".join([*normalized, " " * max(sizes)]).encode("utf-32-le"), np.uint32
    )
    rows = np.repeat(
        np.arange(len(texts), dtype=np.int32), [len(text) for text in normalized]
    )
    hashes = np.zeros(len(rows), np.uint32)
    within_word = np.ones(len(rows), bool)
    for size in range(1, max(sizes) + 1):
        last_chars = code_points[size - 1 : size - 1 + len(rows)]
        hashes *= _NEXT_CHARACTER
        hashes += last_chars
        if size in sizes:
            starts = np.flatnonzero(within_word)
            yield rows.take(starts), (hashes.take(starts) * _FINISH) >> (
                32 - _BUCKET_BITS
            )
        if size > 1:
            within_word &= last_chars != ord(" ")


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], sizes: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    """Compute each bucket's weighted document frequency in a partition's clean and toxic texts."""
    counts = np.zeros((2, 2**_BUCKET_BITS))
    for batch in batches:
        for _, (texts, labels, weights) in iter_text_slices(
            batch["content"], batch["label"], batch["weight"]
        ):
            for rows, buckets in _hash_ngrams(texts, sizes):
                buckets_by_text = np.split(
                    buckets, rows.searchsorted(range(1, len(texts)))
                )
                for label, weight, text_buckets in zip(
                    labels.to_pylist(), weights.to_pylist(), buckets_by_text
                ):
                    # NumPy advanced indexing increments a repeated bucket only once.
                    counts[label][text_buckets] += weight
    nonzero_buckets = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        {
            "bucket": nonzero_buckets,
            "clean": counts[0, nonzero_buckets],
            "toxic": counts[1, nonzero_buckets],
        }
    )


def _extract_feature_indices(
    texts: Sequence[bytes], vocabulary: Vocabulary
) -> ColumnBatch:
    rows, features = vocabulary.present(texts)
    return {"numbers": to_list_array(features, np.bincount(rows, minlength=len(texts)))}


def _predict_probabilities(
    texts: Sequence[bytes],
    vocabulary: Vocabulary,
    weights: np.ndarray,
    intercept: float,
) -> ColumnBatch:
    rows, features = vocabulary.present(texts)
    log_odds = intercept + np.bincount(rows, weights[features], minlength=len(texts))
    return {"chance": np.exp(-np.logaddexp(0, -log_odds))}
