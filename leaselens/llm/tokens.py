"""Token counting with public tokenizers, and exact histograms of document length."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leaselens.functions.aggregates import MAX, SUM
from leaselens.llm.batches import ColumnBatch, per_text, utf8_bytes
from leaselens.operators.ordered import FrameExtent, RunningTotal, running_totals
from leaselens.storage import checkpoint

TokenCounter = Callable[[Column], Column]

DEFAULT_TOKENIZER = "byte_bpe_multi_50k.tiktoken"
# The regex that byte-level BPE tokenizers use to split text into pre-tokens before encoding.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# A whitespace-only pre-token this long can overflow the stack of tiktoken's regex engine.
_LONG_WHITESPACE_CHARS = 200_000
_LONG_WHITESPACE_PATTERN = re.compile(
    rf"(?<![^\S\x1c-\x1f])([^\S\x1c-\x1f]{{{_LONG_WHITESPACE_CHARS},}})(?![\S\x1c-\x1f])"
)


def estimate_tokens(text: Column) -> Column:
    """Count byte-level BPE pre-tokens, giving a lower bound on the token count without a Python UDF."""
    return F.coalesce(F.regexp_count(text, F.lit(PRETOKENIZE_PATTERN)), F.lit(0)).cast(
        "long"
    )


def load_token_counter(spark: SparkSession, path: str | None = None) -> TokenCounter:
    """Load an exact token counter from a ``.tiktoken``, ``.json`` or SentencePiece ``.model`` file.

    Defaults to a multilingual vocabulary in ``TOKENIZER_DIR``. The file is read on the driver and
    broadcast to the executors. Special tokens are neither added nor recognized, and null texts have
    zero tokens.
    """
    file = Path(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    if file.suffix not in _LOADERS:
        raise ValueError(
            f"Unknown kind of tokenizer file {file.name!r}; use one of {sorted(_LOADERS)}"
        )
    tokenizer = _Tokenizer(
        _LOADERS[file.suffix], spark.sparkContext.broadcast(file.read_bytes())
    )
    return lambda text: per_text(tokenizer.lengths, "tokens bigint", utf8_bytes(text))[
        "tokens"
    ]


@dataclass(frozen=True)
class LengthHistogram:
    """Histogram of document lengths in tokens, with suffix sums for evaluating context limits.

    ``table`` has one row per distinct length: ``n_tokens``, its ``documents`` count, the preceding ``shorter_length``,
    the suffix sums ``longer_documents`` and ``longer_tokens``, and the totals ``all_documents`` and ``all_tokens``.
    """

    table: DataFrame

    @classmethod
    def of(cls, documents: DataFrame, count_tokens: TokenCounter) -> LengthHistogram:
        """Tokenize each row's full text once. Null texts have length 0, and empty input gives an empty histogram."""
        lengths = documents.select(count_tokens(F.col("text")).alias("n_tokens"))
        counts = checkpoint(
            lengths.groupBy("n_tokens").agg(F.count("*").alias("documents"))
        )
        measures = {
            "documents": F.col("documents"),
            "tokens": F.col("documents") * F.col("n_tokens"),
        }
        sums = {
            f"{scope}_{name}": RunningTotal(measure, SUM, extent)
            for scope, extent in (
                ("longer", FrameExtent.AFTER),
                ("all", FrameExtent.WHOLE),
            )
            for name, measure in measures.items()
        }
        prev_length = {
            "shorter_length": RunningTotal(F.col("n_tokens"), MAX, FrameExtent.BEFORE)
        }
        return cls(
            checkpoint(
                running_totals(counts, ["n_tokens"], {**prev_length, **sums}).fillna(
                    0, list(sums)
                )
            )
        )

    def totals(self) -> DataFrame:
        """Return one row with the total ``documents``, the total ``tokens`` and the ``longest`` length."""
        sums = [
            F.coalesce(F.max(f"all_{name}"), F.lit(0)).alias(name)
            for name in ("documents", "tokens")
        ]
        return self.table.agg(*sums, F.max("n_tokens").alias("longest"))

    def quantiles(self, fractions: Sequence[float]) -> DataFrame:
        """Return the nearest-rank quantile of document length, ``n_tokens``, for each ``fraction``."""
        return self.table.select(
            F.explode(_matching_quantiles(fractions)).alias("fraction"), "n_tokens"
        )

    def truncated_totals(self, limits: Sequence[int]) -> DataFrame:
        """Return the corpus-wide ``truncated_documents`` and ``kept_tokens`` counts for each ``context_limit``."""
        limit = F.col("context_limit")
        length = F.col("n_tokens")
        is_longest = F.col("longer_documents") == 0

        def is_in_bin(value: Column) -> Column:
            return (value >= F.coalesce("shorter_length", F.lit(0))) & (
                (value < length) | is_longest
            )

        bin_limits = F.filter(
            F.lit(sorted(set(limits))).cast("array<bigint>"), is_in_bin
        )
        return self.table.withColumn("context_limit", F.explode(bin_limits)).select(
            limit, *_truncation_stats(limit)
        )

    def curve(
        self, fractions: Sequence[float] = (0.25, 0.5, 0.75, 0.9, 0.99)
    ) -> DataFrame:
        """Return the histogram with each length's ``quantiles`` and its truncation statistics as a context limit.

        Between consecutive lengths, raising the limit by one retains ``truncated_documents`` more tokens.
        """
        quantiles = _matching_quantiles(fractions).alias("quantiles")
        return self.table.select(
            "n_tokens",
            "documents",
            *_truncation_stats(F.col("n_tokens")),
            "all_documents",
            "all_tokens",
            quantiles,
        )


def _truncation_stats(limit: Column) -> list[Column]:
    """Compute truncation statistics. ``limit`` must truncate all documents longer than this row's and none shorter."""
    excess_tokens = F.greatest(F.col("n_tokens") - limit, F.lit(0))
    dropped_tokens = (
        excess_tokens * F.col("documents")
        + F.col("longer_tokens")
        - limit * F.col("longer_documents")
    )
    num_truncated = F.col("longer_documents") + F.when(
        excess_tokens > 0, F.col("documents")
    ).otherwise(0)
    return [
        num_truncated.alias("truncated_documents"),
        (F.col("all_tokens") - dropped_tokens).alias("kept_tokens"),
    ]


def _matching_quantiles(fractions: Sequence[float]) -> Column:
    """Return the fractions whose quantile rank falls in the current histogram bin."""
    if not all(0 <= fraction <= 1 for fraction in fractions):
        raise ValueError("A quantile's fraction lies between 0 and 1")
    cumulative_count = F.col("all_documents") - F.col("longer_documents")

    def match_quantile(fraction: float) -> Column:
        numerator, denominator = (
            Fraction(fraction).limit_denominator(10**6).as_integer_ratio()
        )
        rank = F.greatest(
            F.expr(
                f"(all_documents * {numerator} + {denominator - 1}) div {denominator}"
            ),
            F.lit(1),
        )
        return F.when(
            rank.between(cumulative_count - F.col("documents") + 1, cumulative_count),
            float(fraction),
        )

    return F.array_compact(
        F.array(*map(match_quantile, fractions)).cast("array<double>")
    )


@dataclass(frozen=True)
class _Tokenizer:
    """Tokenizer that lazily initializes its encoder once per task."""

    load: Callable[[bytes], Callable[[str], int]]
    vocabulary: Broadcast

    @cached_property
    def _count(self) -> Callable[[str], int]:
        return self.load(self.vocabulary.value)

    def lengths(self, texts: Sequence[bytes]) -> ColumnBatch:
        return {
            "tokens": [self._count(text.decode(errors="replace")) for text in texts]
        }


def _load_tiktoken(content: bytes) -> Callable[[str], int]:
    import tiktoken

    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }

    def make_counter(pattern: str) -> Callable[[str], int]:
        encoding = tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        return lambda text: len(encoding.encode_to_numpy(text, disallowed_special=()))

    default_counter = make_counter(PRETOKENIZE_PATTERN)

    def count_tokens(text: str) -> int:
        parts = (
            _LONG_WHITESPACE_PATTERN.split(text)
            if len(text) >= _LONG_WHITESPACE_CHARS
            else [text]
        )
        return sum(map(default_counter, parts[0::2])) + sum(
            make_counter(r"\s+")(whitespace) for whitespace in parts[1::2]
        )

    return count_tokens


def _load_huggingface(content: bytes) -> Callable[[str], int]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _load_sentencepiece(content: bytes) -> Callable[[str], int]:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=content)
    return lambda text: len(processor.encode(text))


_LOADERS = {
    ".tiktoken": _load_tiktoken,
    ".json": _load_huggingface,
    ".model": _load_sentencepiece,
}
