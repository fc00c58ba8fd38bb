"""Streams fed in several deliveries, with late and repeated rows, and stopped at the worst moments."""

import time
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from leaselens import storage
from leaselens.plans.refresh import refresh_features_after_patches
from leaselens.sources.store import Store
from leaselens.streaming import aggregates, scoring, upserts
from leaselens.streaming.runner import INTERVAL_SETTING
from tests import odd_tables
from tests.support import (
    add_rows,
    assert_matches_sql,
    in_background,
    get_selected_jobs,
    session_with_settings,
)

FEW_PARTITIONS = {"spark.sql.shuffle.partitions": "2"}
STREAMED_TABLES = {
    upserts.stream_upsert_listing_files: "listing_files",
    upserts.stream_apply_patches: "listing_patches",
    scoring.stream_listing_features: "listing_feed",
    aggregates.stream_group_encoder: "train_listings",
    aggregates.stream_neighbor_means: "listing_feed",
    aggregates.stream_weekly_price: "listing_feed",
    aggregates.stream_trailing_day_mean: "listing_feed",
    aggregates.stream_tag_counts: "listing_feed",
}


@pytest.fixture(scope="module")
def session(spark):
    return session_with_settings(spark, FEW_PARTITIONS)


def prepare_stream_batches(folder, streamed):
    """Write every table but one, and return that one's rows in three uneven parts."""
    tables = odd_tables.build()
    rows = tables.pop(streamed)
    for table, static_rows in tables.items():
        add_rows(folder, table, static_rows)
    return rows[: len(rows) // 2], rows[len(rows) // 2 : -4], rows[-4:]


@pytest.fixture(scope="module")
def stops():
    """Output folders whose next publication fails, mapped to whether it becomes visible first.

    Either way Spark has not yet noted the batch, and will deliver it again.
    """
    planned, create_file = {}, storage.create_file

    def create_or_stop(spark, path, content):
        becomes_visible = planned.pop(path.partition("/_manifests")[0], None)
        if becomes_visible is not False:
            create_file(spark, path, content)
        if becomes_visible is not None:
            raise OSError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(storage, "create_file", create_or_stop)
        yield planned


@pytest.fixture(scope="module")
def eventful_runs(request, spark, stops, tmp_path_factory):
    folders = {
        job: tmp_path_factory.mktemp(job.__name__) for job in get_selected_jobs(request)
    }

    def scenario(job):
        folder = folders[job]
        table = STREAMED_TABLES[job]
        session = session_with_settings(spark, FEW_PARTITIONS)
        run = partial(job, session, str(folder), str(folder / "out"))
        first, second, third = prepare_stream_batches(folder, table)
        (folder / f"{table}.parquet").mkdir()
        run().collect()

        add_rows(folder, table, first)
        run()
        add_rows(folder, table, second)
        for becomes_visible in (False, True):
            stops[str(folder / "out")] = becomes_visible
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                run()
        add_rows(folder, table, third)
        assert_matches_sql(run(), job, folder)
        (stream,) = (folder / "out" / "_streams").iterdir()
        assert Store(session, folder / "out").last_batch(stream.name) == 2

    with in_background(scenario, folders) as runs:
        yield runs


def test_an_unreadable_time_is_quarantined_once(session, tmp_path):
    rows = [
        {"listing_id": 1, "created": "soon"},
        {"listing_id": 2, "created": "2024-3-5 0:0:0"},
    ]
    for _ in range(2):
        add_rows(tmp_path, "listing_feed", rows)
        periods = aggregates.stream_weekly_price(
            session, str(tmp_path), str(tmp_path / "out")
        )
    counts = sorted(
        (row.period_end.day, row.listing_count) for row in periods.collect()
    )
    assert counts == [(day, 1) for day in range(5, 12)]
    quarantined = Store(session, tmp_path / "out").read("quarantined_times")
    assert [(row.listing_id, row.reason) for row in quarantined.collect()] == [
        (1, "unreadable_time")
    ]


def test_a_stream_with_an_interval_keeps_running_until_stopped(spark, tmp_path):
    session = session_with_settings(
        spark, {**FEW_PARTITIONS, INTERVAL_SETTING: "200 milliseconds"}
    )
    (tmp_path / "listing_feed.parquet").mkdir()
    job = aggregates.stream_tag_counts
    with in_background(
        lambda job: job(session, str(tmp_path), str(tmp_path / "out")), [job]
    ) as runs:
        while not session.streams.active and not runs[job].done():
            time.sleep(0.1)
        (query,) = session.streams.active
        try:
            for key in range(2):
                add_rows(
                    tmp_path,
                    "listing_feed",
                    [{"listing_id": key, "features": ["Pool"]}],
                )
                query.processAllAvailable()
        finally:
            query.stop()
        assert runs[job].result().collect() == [("pool", 2)]


def test_repeated_refreshes_equal_a_fresh_fit(session, tmp_path):
    folders = (str(tmp_path), str(tmp_path / "out"))
    for part in prepare_stream_batches(tmp_path, "listing_patches")[:2]:
        add_rows(tmp_path, "listing_patches", part)
        assert_matches_sql(
            refresh_features_after_patches(session, *folders),
            refresh_features_after_patches,
            tmp_path,
        )
    stored = Store(session, folders[1]).paths("price_features")
    refresh_features_after_patches(session, *folders)
    assert Store(session, folders[1]).paths("price_features") == stored
