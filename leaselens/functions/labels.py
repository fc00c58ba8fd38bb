"""Column expressions for class labels and class probabilities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_PROBABILITY = 1e-15


def encode_label(
    text: Column, classes: Sequence[str], *, strict: bool = False
) -> Column:
    """Return the index of ``text`` in ``classes``. Unknown labels return null, or raise an error if ``strict``."""
    cases = [F.when(text == name, index) for index, name in enumerate(classes)]
    if strict:
        cases.append(
            F.raise_error(
                F.concat(F.lit("Unknown label: "), F.coalesce(text, F.lit("null")))
            )
        )
    return F.coalesce(*cases)


def one_hot_encode(
    label: Column, classes: Sequence[str], prefix: str = "is_"
) -> dict[str, Column]:
    """Return a 0/1 indicator column for each class, including classes absent from the data."""
    return {
        prefix + name: (label == index).cast("int")
        for index, name in enumerate(classes)
    }


def argmax_class(probabilities: Sequence[Column]) -> Column:
    """Return the index of the most probable class, breaking ties by lowest index."""
    probability_array = F.array(*probabilities)
    return (
        F.array_position(probability_array, F.array_max(probability_array)) - 1
    ).cast("int")


def label_probability(label: Column, probabilities: Sequence[Column]) -> Column:
    """Return the probability assigned to the class at index ``label``."""
    return F.get(F.array(*probabilities), label)


def negative_log_likelihood(probability: Column) -> Column:
    """Return ``-ln p``, clipping ``p`` so that a probability of 0 yields a large loss instead of a skipped null."""
    return -F.log(F.greatest(probability, F.lit(MIN_PROBABILITY)))
