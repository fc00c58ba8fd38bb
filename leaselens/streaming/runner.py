"""Run streaming queries that write to a store with exactly-once semantics."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from leaselens.listings import stream_table
from leaselens.sources.store import Store
from leaselens.storage import make_folder, qualify_path

# Session setting for the trigger interval, e.g. "1 minute". If set, streams keep running after catching up.
INTERVAL_SETTING = "spark.leaselens.streamInterval"

# Duplicates and late records can arrive at any time, so streaming state is unbounded and must be kept on disk.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def open_stream_outputs(
    spark: SparkSession, data_dir: str, output_dir: str | None, *inputs: object
) -> Store:
    """Open a stream's output store. Changing ``data_dir`` or the static ``inputs`` restarts the stream from scratch."""
    return Store(spark, output_dir).based_on(qualify_path(spark, data_dir), *inputs)


def read_deduplicated_feed(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Stream ``listing_id`` and ``columns`` from the listing feed, deduplicated by ID without a watermark.

    Streaming deduplication happens only after the shuffle. Each Arrow batch is therefore deduplicated
    first, which needs no state and prevents a heavily duplicated listing from skewing a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            batch.take(np.unique(batch["listing_id"], return_index=True)[1])
            for batch in batches
        )

    feed = stream_table(spark, data_dir, "listing_feed").select("listing_id", *columns)
    return feed.mapInArrow(deduplicate_batches, feed.schema).dropDuplicates(
        ["listing_id"]
    )


def process_available_batches(
    name: str,
    stream: DataFrame,
    outputs: Store,
    process_batch: Callable[[DataFrame], object],
) -> None:
    """Call ``process_batch`` on each micro-batch of rows added or updated since stream ``name`` last ran.

    Its writes to ``outputs`` are committed atomically with the batch ID, so a batch that Spark
    replays after a restart is skipped if it was already committed.

    ``process_batch`` must checkpoint a batch to read it more than once. If no data has ever arrived,
    it is called with an empty batch so that its output tables exist.
    """
    # Derive the stream name from an empty marker output, which is recreated whenever the store's inputs change.
    if (start_marker := f"{name}_start") not in outputs:
        outputs.write_files(start_marker, partial(make_folder, outputs.spark))
    name = f"{name}-{posixpath.basename(outputs.path(start_marker))}"

    def process_batch_once(batch: DataFrame, batch_id: int) -> None:
        if batch_id > outputs.last_batch(name):
            with outputs.transaction({name: batch_id}):
                process_batch(batch)
        else:
            # A skipped batch must still be evaluated to update Spark's state store.
            batch.write.format("noop").mode("append").save()

    interval = stream.sparkSession.conf.get(INTERVAL_SETTING, None)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch_once)
        .trigger(**trigger)
    )
    with _use_state_defaults(stream.sparkSession):
        query = writer.start(
            checkpointLocation=posixpath.join(outputs.folder, "_streams", name)
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if outputs.last_batch(name) < 0:
        with outputs.transaction():
            process_batch(stream.sparkSession.createDataFrame([], stream.schema))


@contextmanager
def _use_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings, which a query copies when it starts."""
    unset_keys = [key for key in _STATE_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
