"""The model's feature recipes (lists of pipeline stages) and the jobs that build feature tables from them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaselens.listings import (
    AMENITY_PATTERNS,
    NEIGHBORHOOD,
    is_holdout,
    label_rejection_reason,
    filter_labeled,
    read_table,
    table_fingerprint,
    filter_unlabeled,
    with_created_at,
)
from leaselens.ml.chains import apply_chain
from leaselens.ml.history_stages import GroupStats, HistoryStage, NeighborStats, Rollup
from leaselens.ml.row_stages import CopyColumns, Formula, MapCells, TagFlags, TimeParts
from leaselens.operators.columns import FEATURE_PREFIX, select_features
from leaselens.operators.tables import ensure_min_parallelism
from leaselens.session import run_concurrently
from leaselens.sources.store import Store
from leaselens.storage import checkpoint

Stages = list[Estimator | Transformer]
Formulas = Mapping[str, tuple[str, Sequence[str]]]

LABELED_KEYS = ("listing_id", "label", "is_holdout")
# Numeric passthrough features, and the price per bedroom and per bathroom.
RAW_MEASURES = ("bathrooms", "bedrooms", "price")
PRICE_RATIOS = {
    "price_bedroom_ratio": ("{0}/{1}", ["price", "bedrooms"]),
    "price_bathrooms_ratio": ("{0}/{1}", ["price", "bathrooms"]),
}


def build_price_gap_formula(name: str, baseline_column: str) -> Formula:
    """Build a stage that subtracts a neighborhood or group baseline from the listing's price."""
    return Formula(name=name, template="{0}-{1}", columns=["price", baseline_column])


def build_formula_stages(formulas: Formulas, prefix: str = FEATURE_PREFIX) -> Stages:
    """Build one ``Formula`` stage per ``name: (template, columns)`` entry."""
    return [
        Formula(name=name, template=template, columns=columns, prefix=prefix)
        for name, (template, columns) in formulas.items()
    ]


def build_group_recipe() -> Stages:
    """Build stages for mean price and interest by manager and by building, and the price difference from each mean."""
    return [
        GroupStats(key="manager_id", columns=["price", "interest_level"]),
        GroupStats(key="building_id", columns=["price", "interest_level"]),
        build_price_gap_formula(
            "mgr_price_diff", "feature_price_groupby_manager_id_mean_min_10"
        ),
        build_price_gap_formula(
            "building_price_diff", "feature_price_groupby_building_id_mean_min_10"
        ),
    ]


def build_full_recipe() -> Stages:
    """Build the interest model's 30-feature recipe. Both array columns are reduced first so joins don't shuffle them."""
    return [
        TagFlags(column="features", patterns=AMENITY_PATTERNS),
        MapCells(columns=["photos"], function=len, prefix="intermediate_"),
        NeighborStats(
            columns=["interest_level", "price"],
            coordinates=NEIGHBORHOOD.coordinates,
            radius=NEIGHBORHOOD.radius,
        ),
        CopyColumns(columns=RAW_MEASURES),
        build_price_gap_formula("price_diff", "feature_price_mean_nbr_chebyshev"),
        CopyColumns(columns={"photos_len": "intermediate_photos_len"}),
        *build_group_recipe(),
        TimeParts(column="created", parts=["month", "day"]),
        *build_formula_stages(PRICE_RATIOS),
    ]


def build_compact_recipe() -> Stages:
    """Build the quick experiment's 17-feature recipe. Neighborhood interest includes the listing's own label."""
    return [
        TagFlags(column="features", patterns=AMENITY_PATTERNS),
        NeighborStats(
            columns=["interest_level"],
            coordinates=NEIGHBORHOOD.coordinates,
            radius=NEIGHBORHOOD.radius,
            include_same_position=True,
        ),
        CopyColumns(columns=RAW_MEASURES),
    ]


def build_price_history_recipe(
    unit: str = "rows", prefix: str = "intermediate_"
) -> Stages:
    """Build stages for the latest mean market price over seven rows or days, and that mean minus the listing's price."""
    return [
        Rollup(
            column="price",
            time="created",
            window=7,
            unit=unit,
            tie_break=["listing_id"],
            prefix=prefix,
        ),
        Formula(
            name="history_price_diff",
            template="{0}-{1}",
            columns=[f"{prefix}price_rollup_7_days", "price"],
        ),
    ]


def materialize_history(
    stages: Sequence[Estimator | Transformer], listings: DataFrame, *extra_columns: str
) -> DataFrame:
    """Checkpoint the labeled listings' columns needed to fit a recipe, so all stages share one scan."""
    required_columns = [
        name
        for stage in stages
        if isinstance(stage, HistoryStage)
        for name in stage.history_columns
    ]
    return checkpoint(
        listings.select(*dict.fromkeys([*extra_columns, "label", *required_columns]))
    )


def fit_recipe(
    stages: Sequence[Estimator | Transformer], history: DataFrame
) -> PipelineModel:
    """Fit a recipe on labeled listings, using ``label`` as the encoded ``interest_level``.

    The estimators in these recipes read only raw columns, so they are fitted concurrently on
    ``history`` without applying any upstream stages.
    """
    encoded_df = history.withColumn("interest_level", F.col("label"))

    def fit_stage(stage: Estimator | Transformer) -> Transformer:
        return stage.fit(encoded_df) if isinstance(stage, Estimator) else stage

    return PipelineModel(run_concurrently(history.sparkSession, fit_stage, stages))


def build_feature_table(
    pipeline_model: PipelineModel,
    listings: DataFrame,
    keys: Sequence[str] = ("listing_id",),
    projected_df: DataFrame | None = None,
) -> DataFrame:
    """Apply a fitted pipeline to stored listings and select ``keys`` and the feature columns.

    ``projected_df`` may be the output of :func:`materialize_history` for the same listings.
    """
    return select_features(
        apply_chain(pipeline_model, ensure_min_parallelism(listings), projected_df),
        keys,
    )


def load_labeled_listings(
    spark: SparkSession, data_dir: str, store: Store
) -> DataFrame:
    """Return the labeled training listings and write the rest to ``quarantined_rows``."""
    listings = read_table(spark, data_dir, "train_listings")
    store.replace("quarantined_rows", filter_unlabeled(listings))
    return filter_labeled(listings)


def load_dated_listings(spark: SparkSession, data_dir: str, store: Store) -> DataFrame:
    """Return the labeled training listings with a valid ``created_at`` and write the rest to ``quarantined_rows``."""
    listings = with_created_at(read_table(spark, data_dir, "train_listings"))
    is_undated = F.isnull("created_at")
    reason = F.coalesce(label_rejection_reason(), F.when(is_undated, "unreadable_time"))
    store.replace(
        "quarantined_rows",
        listings.withColumn("reason", reason).dropna(subset="reason"),
    )
    return filter_labeled(listings.filter(~is_undated))


def training_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the 30 features for training and holdout listings, fitting the pipeline on the training split only."""
    store = Store(spark, output_dir)
    with store.transaction():
        listings = load_labeled_listings(spark, data_dir, store).withColumn(
            "is_holdout", is_holdout()
        )
        recipe = build_full_recipe()
        projected_df = materialize_history(recipe, listings, "is_holdout")
        pipeline_model = fit_recipe(recipe, projected_df.filter(~F.col("is_holdout")))
        store.write_together(
            lambda: store.write_files("feature_state", pipeline_model.save),
            lambda: store.replace(
                "training_features",
                build_feature_table(
                    pipeline_model, listings, LABELED_KEYS, projected_df
                ),
            ),
        )
    return store.read("training_features")


def save_feature_state(spark: SparkSession, data_dir: str, store: Store) -> str:
    """Fit the 30-feature pipeline on the training split, save it as ``feature_state`` and return its directory."""
    recipe = build_full_recipe()
    history = filter_labeled(read_table(spark, data_dir, "train_listings")).filter(
        ~is_holdout()
    )
    return store.write_files(
        "feature_state", fit_recipe(recipe, materialize_history(recipe, history)).save
    )


def scoring_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the 30 features for unlabeled listings from the saved pipeline, which needs no training table once fitted."""
    pipeline_model = PipelineModel.load(
        save_feature_state(spark, data_dir, Store(spark, output_dir))
    )
    return build_feature_table(
        pipeline_model, read_table(spark, data_dir, "test_listings")
    )


def build_compact_features(
    spark: SparkSession, data_dir: str, store: Store
) -> DataFrame:
    """Fit the 17-feature pipeline on all labeled listings and apply it to those same listings."""
    listings = load_labeled_listings(spark, data_dir, store)
    return build_feature_table(
        fit_recipe(build_compact_recipe(), listings), listings, ["listing_id", "label"]
    )


def compact_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and store the 17-feature input table for the quick experiment."""
    store = Store(spark, output_dir).based_on(
        table_fingerprint(spark, data_dir, "train_listings")
    )
    with store.transaction():
        return store.replace(
            "compact_features", build_compact_features(spark, data_dir, store)
        )
