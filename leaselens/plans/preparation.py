"""Listing preprocessing: corrections, holdout splits, label encoding and row-level features."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaselens.functions.cells import finite_or_null, words
from leaselens.functions.labels import one_hot_encode
from leaselens.listings import (
    CLASSES,
    HOLDOUT_FRACTION,
    SEED,
    read_table,
    with_created_at,
)
from leaselens.ml.row_stages import CopyColumns, MapCells
from leaselens.operators.columns import (
    FEATURE_PREFIX,
    add_time_parts,
    impute_and_assemble,
    select_features,
)
from leaselens.operators.splits import exact_split
from leaselens.operators.tables import (
    merge_patches,
    union_with_source_flag,
    update_by_key,
)
from leaselens.plans.features import (
    PRICE_RATIOS,
    RAW_MEASURES,
    Formulas,
    build_formula_stages,
    load_labeled_listings,
)
from leaselens.sources.store import Store

CALENDAR_PARTS = ("year", "month", "day", "hour", "minute", "second", "weekday")
PRICE_CURVE = {"price_curve": ("{0}*{1}**2-{0}", ["price", "bathrooms"])}
CELL_FUNCTIONS = {
    len: ("photos", "features", "description"),
    words: ("description", "street_address"),
}
PACKED_COLUMNS = (*RAW_MEASURES, "photos_len", *PRICE_RATIOS)


def get_latest_corrections(patches: DataFrame) -> DataFrame:
    """Return one row per patched listing, with the latest non-null value of each column."""
    return merge_patches(patches, "listing_id", order_by=["patched_at", "patch_id"])


def apply_listing_patches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all corrections into the training listings, and publish the result as ``listings``."""
    corrections = get_latest_corrections(read_table(spark, data_dir, "listing_patches"))
    patched_df = update_by_key(
        read_table(spark, data_dir, "train_listings"), corrections, "listing_id"
    )
    return Store(spark, output_dir).replace("listings", patched_df)


def stack_train_and_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the labeled and unlabeled listings; ``is_stored`` is true for the labeled ones."""
    history, listings = (
        read_table(spark, data_dir, name)
        for name in ("train_listings", "test_listings")
    )
    return union_with_source_flag(history, listings, "is_stored")


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    fraction: float = HOLDOUT_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Hold out an exact fraction of the listings, determined only by the seed and listing IDs."""
    ids = read_table(spark, data_dir, "train_listings").select("listing_id")
    return exact_split(ids, "listing_id", fraction, seed, "is_holdout")


def encode_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode the interest level as 0, 1 or 2 and add one-hot columns; unknown labels are quarantined."""
    listings = load_labeled_listings(spark, data_dir, Store(spark, output_dir))
    return listings.select("listing_id", "label").withColumns(
        one_hot_encode(F.col("label"), CLASSES)
    )


def row_expression_features(
    spark: SparkSession,
    data_dir: str,
    passthrough_columns: Sequence[str] = RAW_MEASURES,
    formulas: Formulas = PRICE_RATIOS | PRICE_CURVE,
    prefix: str = FEATURE_PREFIX,
) -> DataFrame:
    """Copy the raw numeric columns and derive price ratios and a price curve from formulas.

    ``formulas`` maps each feature name to a template and its input columns.
    """
    stages = [
        CopyColumns(columns=passthrough_columns, prefix=prefix),
        *build_formula_stages(formulas, prefix),
    ]
    transformed_df = PipelineModel(stages).transform(
        read_table(spark, data_dir, "train_listings")
    )
    return select_features(transformed_df, ["listing_id"], re.escape(prefix))


def mapped_cell_features(
    spark: SparkSession,
    data_dir: str,
    functions: Mapping[Callable, Sequence[str]] = CELL_FUNCTIONS,
    return_types: Mapping[Callable, str] | None = None,
    prefix: str = FEATURE_PREFIX,
) -> DataFrame:
    """Compute element-wise features: by default, array lengths, string lengths and word counts.

    ``functions`` maps each function to its input columns. A scalar Python function needs an entry in ``return_types``.
    """
    stages = [
        MapCells(
            columns=columns,
            function=function,
            prefix=prefix,
            return_type=(return_types or {}).get(function),
        )
        for function, columns in functions.items()
    ]
    transformed_df = PipelineModel(stages).transform(
        read_table(spark, data_dir, "train_listings")
    )
    return select_features(transformed_df, ["listing_id"], re.escape(prefix))


def created_time_parts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    parts: Sequence[str] = CALENDAR_PARTS,
) -> DataFrame:
    """Derive calendar features from the creation time. Unparseable timestamps are written to ``unreadable_times``."""
    listings = with_created_at(read_table(spark, data_dir, "train_listings"))
    unparseable_df = listings.filter(F.col("created_at").isNull()).select(
        "listing_id", "created"
    )
    Store(spark, output_dir).replace("unreadable_times", unparseable_df)
    return select_features(
        add_time_parts(listings, "created_at", parts), ["listing_id", "created_at"]
    )


def filled_model_input(
    spark: SparkSession,
    data_dir: str,
    fill_value: float = 0.0,
    columns: Sequence[str] = PACKED_COLUMNS,
) -> DataFrame:
    """Impute size, price, photo count and price ratios and assemble them into arrays, for models that reject missing values.

    ``columns`` may include any numeric listing column, ``photos_len`` and the two ratios.
    """
    listings = read_table(spark, data_dir, "train_listings").withColumn(
        "bathrooms", finite_or_null(F.col("bathrooms"))
    )
    stages = [
        MapCells(columns=["photos"], function=len, prefix=""),
        *build_formula_stages(PRICE_RATIOS, prefix=""),
    ]
    assembled_df = impute_and_assemble(
        PipelineModel(stages).transform(listings),
        columns,
        fill_value,
        "model_input",
        "filled_count",
    )
    return assembled_df.select("listing_id", "model_input", "filled_count")
