"""A baseline that predicts each manager's class distribution. A trained model should outperform it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaselens.functions.aggregates import Stat
from leaselens.functions.labels import one_hot_encode, argmax_class
from leaselens.listings import CLASSES, is_holdout, filter_labeled, read_table
from leaselens.ml.evaluation import log_loss, misclassified
from leaselens.operators.groups import FrequencyThreshold, GroupEncoding


def baseline_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's multiclass log loss on the holdout set."""
    return log_loss(_predict_holdout(spark, data_dir), CLASSES)


def baseline_misclassified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout listings that the baseline misclassifies."""
    misclassified_df = misclassified(_predict_holdout(spark, data_dir))
    return misclassified_df.select(
        "listing_id", "manager_id", "price", "label", *CLASSES, "predicted"
    )


def _predict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score holdout listings using their manager's class proportions as probabilities, and add the ``predicted`` class.

    Managers with fewer than ten training listings are pooled. If the pool is empty, probabilities are uniform.
    """
    listings_df = filter_labeled(read_table(spark, data_dir, "train_listings"))
    train_df = listings_df.filter(~is_holdout()).withColumns(
        one_hot_encode(F.col("label"), CLASSES)
    )
    class_proportions = {name: Stat(f"is_{name}", "mean") for name in CLASSES}
    manager_encoding = GroupEncoding.fit(
        train_df, FrequencyThreshold("manager_id", counted="label"), class_proportions
    )
    scored_df = manager_encoding.encode(listings_df.filter(is_holdout())).fillna(
        1 / len(CLASSES), list(CLASSES)
    )
    return scored_df.withColumn(
        "predicted", argmax_class([F.col(name) for name in CLASSES])
    )
