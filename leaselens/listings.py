"""Listing table schemas, plus the constants and helpers shared by all listing jobs."""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from leaselens.functions.labels import encode_label
from leaselens.functions.times import parse_timestamp
from leaselens.operators.grid import RadiusNeighborhood
from leaselens.operators.groups import FrequencyThreshold
from leaselens.operators.splits import in_hash_sample
from leaselens.sources.text_files import fingerprint

# Interest classes, ordered by label index (0, 1, 2).
CLASSES = ("low", "medium", "high")

# Maps each amenity flag to the regex that sets it when it matches a lowercased tag.
AMENITY_PATTERNS = {
    "laundry": "laundry",
    "prewar": "prewar|pre-war",
    "petfriendly": "^cats* | cats* |^dogs* | dogs* |^pets*| pets* !no",
    "nofee": "no fee",
    "elevator": "elevator",
    "woodenfloor": "wood",
    "gardenpatio": "garden|patio",
    "dishwasher": "dishwasher",
    "fitness": "fitness",
    "diningroom": "dining",
    "pool": "pool",
    "garage": "garage",
    "doorman": "doorman",
}

POSITION_COLUMNS = ("latitude", "longitude")
NEIGHBORHOOD = RadiusNeighborhood(POSITION_COLUMNS, radius=0.001)
NEIGHBORHOOD_WITH_SELF = RadiusNeighborhood(
    POSITION_COLUMNS, NEIGHBORHOOD.radius, include_same_position=True
)
FREQUENT_MANAGERS = FrequencyThreshold("manager_id", counted="price", min_count=10)
FREQUENT_BUILDINGS = FrequencyThreshold("building_id", counted="price", min_count=10)
HOLDOUT_FRACTION = 0.2
SEED = 123


def _build_schema(**field_types) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


_PATCHABLE_FIELDS = {
    "manager_id": StringType(),
    "building_id": StringType(),
    "latitude": DoubleType(),
    "longitude": DoubleType(),
    "price": LongType(),
    "bedrooms": LongType(),
    "bathrooms": DoubleType(),
}
_LISTING_FIELDS = {
    "listing_id": LongType(),
    **_PATCHABLE_FIELDS,
    "created": StringType(),
    "features": ArrayType(StringType()),
    "photos": ArrayType(StringType()),
    "street_address": StringType(),
    "description": StringType(),
}
# Source columns for the model's features.
MODEL_INPUTS = (*_PATCHABLE_FIELDS, "created", "features", "photos")
LISTING_SCHEMA = _build_schema(**_LISTING_FIELDS, interest_level=StringType())
SCHEMAS = {
    "train_listings": LISTING_SCHEMA,
    "test_listings": _build_schema(**_LISTING_FIELDS),
    "listing_feed": _build_schema(**_LISTING_FIELDS, sent_at=TimestampNTZType()),
    "listing_patches": _build_schema(
        patch_id=LongType(),
        listing_id=LongType(),
        patched_at=TimestampNTZType(),
        **_PATCHABLE_FIELDS,
        features=ArrayType(StringType()),
    ),
    "listing_files": _build_schema(
        file_id=LongType(),
        kind=StringType(),
        received_at=TimestampNTZType(),
        body=StringType(),
    ),
    "tag_rules": _build_schema(tag_regex=StringType(), flag_name=StringType()),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet`` (a file or directory) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        posixpath.join(data_dir, f"{name}.parquet")
    )


def table_fingerprint(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a fingerprint of the table's files, used to verify that stored results were derived from them."""
    return fingerprint(spark, posixpath.join(data_dir, f"{name}.parquet"))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read the table as a stream that picks up new files as they arrive."""
    # The streaming file source only accepts a single file via a glob; the braces match a file or a directory.
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(posixpath.join(data_dir, f"{{{name}.parquet}}"))


def with_label(listings: DataFrame) -> DataFrame:
    """Add ``label``: the class index of ``interest_level``, or null unless it exactly matches a class name."""
    return listings.withColumn("label", encode_label(F.col("interest_level"), CLASSES))


def filter_labeled(listings: DataFrame) -> DataFrame:
    """Return the listings with a known label, adding the ``label`` column."""
    return with_label(listings.filter(F.col("interest_level").isin(*CLASSES)))


def label_rejection_reason() -> Column:
    """Return the reason a listing is excluded from training, or null if its label is known."""
    return F.when(
        encode_label(F.col("interest_level"), CLASSES).isNull(), "unknown_label"
    )


def filter_unlabeled(listings: DataFrame) -> DataFrame:
    """Return the listings that :func:`filter_labeled` excludes, adding a ``reason`` column."""
    return listings.withColumn("reason", label_rejection_reason()).filter(
        F.col("reason").isNotNull()
    )


def with_created_at(listings: DataFrame) -> DataFrame:
    """Add ``created_at``: ``created`` parsed as a timestamp, or null if parsing fails."""
    return listings.withColumn("created_at", parse_timestamp(F.col("created")))


def is_holdout(fraction: float = HOLDOUT_FRACTION) -> Column:
    """Check whether a listing is in the holdout set. Rows with the same ``listing_id`` fall in the same split."""
    return in_hash_sample(F.col("listing_id"), fraction, SEED)
