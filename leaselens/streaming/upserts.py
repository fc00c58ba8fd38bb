"""Streaming upserts that maintain a table of current listings despite duplicate and out-of-order changes.

Tables are bucketed by listing ID, and each batch reads only the affected buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaselens.listings import (
    LISTING_SCHEMA,
    read_table,
    stream_table,
    table_fingerprint,
)
from leaselens.operators.tables import (
    get_latest_rows,
    update_by_key,
    ensure_min_parallelism,
)
from leaselens.plans.exports import parse_exports
from leaselens.plans.preparation import get_latest_corrections
from leaselens.sources.buckets import BUCKET, key_bucket, build_bucket_filter
from leaselens.storage import checkpoint
from leaselens.streaming.runner import process_available_batches, open_stream_outputs

_RECENCY_ORDER = ("received_at", "file_id", "row_key")


def stream_upsert_listing_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each listing's most recently received row as exports arrive, replacing the entire stored row."""
    outputs = open_stream_outputs(spark, data_dir, output_dir)
    bucket = key_bucket("listing_id")

    def upsert_batch(files: DataFrame) -> None:
        parsed = checkpoint(parse_exports(ensure_min_parallelism(files)))
        invalid_files = parsed.dropna(subset="reason").select(
            *files.drop("body").columns, "reason"
        )
        rows = parsed.filter(F.col("reason").isNull()).drop("reason")
        missing_id_rows = rows.filter(F.col("listing_id").isNull()).withColumn(
            "reason", F.lit("no_listing_id")
        )
        latest_rows = get_latest_rows(
            rows.filter(F.col("listing_id").isNotNull()), ["listing_id"], _RECENCY_ORDER
        )
        if "listings" in outputs:
            stored = outputs.read("listings", build_bucket_filter(rows, bucket))
            stored = stored.select(
                "listing_id", F.struct(*_RECENCY_ORDER).alias("stored")
            )
            is_newer = F.col("stored").isNull() | (
                F.struct(*_RECENCY_ORDER) > F.col("stored")
            )
            latest_rows = (
                latest_rows.join(stored, "listing_id", "left")
                .filter(is_newer)
                .select(*latest_rows.columns)
            )
        outputs.append("quarantined_files", invalid_files)
        outputs.append("quarantined_rows", missing_id_rows)
        outputs.upsert(
            "listings", latest_rows.withColumn(BUCKET, bucket), ["listing_id"]
        )

    process_available_batches(
        "exports", stream_table(spark, data_dir, "listing_files"), outputs, upsert_batch
    )
    return outputs.read("listings").select(*LISTING_SCHEMA.names, "file_id", "kind")


def stream_apply_patches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge corrections into a stored copy of the training listings and return the patchable columns.

    Streaming state tracks which patch last set each field, so an older patch that arrives late updates
    only the fields that no newer patch has set. Each batch writes only the affected listings.
    """
    outputs = open_stream_outputs(
        spark,
        data_dir,
        output_dir,
        table_fingerprint(spark, data_dir, "train_listings"),
    )
    bucket = key_bucket("listing_id")
    outputs.read_or_build(
        "listings",
        lambda: read_table(spark, data_dir, "train_listings").withColumn(
            BUCKET, bucket
        ),
    )

    def merge_batch(batch: DataFrame) -> None:
        updates = checkpoint(batch)
        stored = outputs.read("listings", build_bucket_filter(updates, bucket))
        outputs.upsert(
            "listings",
            update_by_key(stored, updates, "listing_id", only_matched=True),
            ["listing_id"],
        )

    corrections = get_latest_corrections(
        stream_table(spark, data_dir, "listing_patches")
    )
    process_available_batches("patches", corrections, outputs, merge_batch)
    return outputs.read("listings").select(*corrections.columns)
