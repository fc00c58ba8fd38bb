"""Streaming jobs that apply a saved feature pipeline or model to incoming listings."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from leaselens.listings import MODEL_INPUTS, table_fingerprint
from leaselens.ml.chains import apply_chain
from leaselens.operators.columns import select_features
from leaselens.plans.features import save_feature_state
from leaselens.plans.submission import SUBMISSION_COLUMNS
from leaselens.plans.training import interest_run
from leaselens.sources.text_files import fingerprint
from leaselens.storage import checkpoint
from leaselens.streaming.runner import (
    process_available_batches,
    read_deduplicated_feed,
    open_stream_outputs,
)


def stream_listing_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the 30 features of each incoming listing to a table. The feature pipeline is fitted once, up front."""
    outputs = open_stream_outputs(
        spark,
        data_dir,
        output_dir,
        table_fingerprint(spark, data_dir, "train_listings"),
    )
    if "feature_state" not in outputs:
        save_feature_state(spark, data_dir, outputs)
    feature_model = PipelineModel.load(outputs.path("feature_state"))

    def featurize_batch(listings: DataFrame) -> None:
        outputs.append(
            "feed_features",
            select_features(
                apply_chain(feature_model, checkpoint(listings)), ["listing_id"]
            ),
        )

    process_available_batches(
        "features",
        read_deduplicated_feed(spark, data_dir, *MODEL_INPUTS),
        outputs,
        featurize_batch,
    )
    return outputs.read("feed_features")


def score_feed(
    spark: SparkSession, data_dir: str, model_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming listings with a saved model and append their class probabilities to a table."""
    outputs = open_stream_outputs(
        spark, data_dir, output_dir, fingerprint(spark, model_dir)
    )
    model = PipelineModel.load(model_dir)

    def score_batch(listings: DataFrame) -> None:
        outputs.append(
            "feed_scores",
            apply_chain(model, checkpoint(listings)).select(*SUBMISSION_COLUMNS),
        )

    process_available_batches(
        "scores",
        read_deduplicated_feed(spark, data_dir, *MODEL_INPUTS),
        outputs,
        score_batch,
    )
    return outputs.read("feed_scores")


def stream_score_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the feed with the saved interest model, training it first if it is not in the output folder."""
    run = interest_run(spark, data_dir, output_dir)
    return score_feed(spark, data_dir, run.model_dir(), run.outputs.folder)
