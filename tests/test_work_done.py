"""Tests for execution metrics: scan, join and shuffle counts, and rows read by incremental updates."""

import pytest
from pyspark.sql import functions as F

from leaselens.functions.aggregates import SUM, Stat
from leaselens.listings import read_table
from leaselens.operators.backfill import Backfill
from leaselens.operators.grid import RadiusNeighborhood
from leaselens.operators.ordered import RunningTotal, running_totals
from leaselens.operators.tags import estimate_most_frequent
from leaselens.plans import encodings, exploration, features, neighborhoods, refresh
from leaselens.sources.store import Store
from tests.event_log import FULL_PATH_SETTINGS, recorded
from tests.support import (
    LARGE_TABLE_SETTINGS,
    add_rows,
    data_dir,
    read_input_rows,
    session_with_settings,
)

ROWS_OUT = "number of output rows"
ROWS_SHUFFLED = "shuffle records written"


@pytest.fixture(scope="module")
def session(spark):
    return session_with_settings(
        spark,
        {
            **LARGE_TABLE_SETTINGS,
            **FULL_PATH_SETTINGS,
            "spark.sql.shuffle.partitions": "3",
        },
    )


def record_job_events(session, job):
    with recorded(session) as events:
        job(session, data_dir("sf0.001")).collect()
    return events


def count_history_scans(events):
    return len(events.metric(ROWS_OUT, "^FileScan.*train_listings"))


def test_feature_table_scans_three_times_and_runs_each_join_once(session):
    events = record_job_events(session, features.training_feature_table)
    assert count_history_scans(events) == 3
    for join_key in ("latitude", "manager_id", "building_id"):
        assert (
            len(events.metric(ROWS_OUT, rf"^ShuffledHashJoin \[[a-z(]*{join_key}#"))
            == 1
        )


@pytest.mark.parametrize(
    ("job", "scans"),
    [
        (exploration.describe_numeric_columns, 1),
        (encodings.manager_aggregates, 1),
        (encodings.group_median_encoding, 2),
    ],
)
def test_exact_statistics_scan_once_per_key(session, job, scans):
    assert count_history_scans(record_job_events(session, job)) == scans


def test_distance_metrics_share_one_scan_and_spatial_join(session):
    events = record_job_events(session, neighborhoods.neighbor_means_by_metric)
    assert (
        count_history_scans(events),
        len(events.metric(ROWS_OUT, r"Join \[_cell0#")),
    ) == (1, 1)


def test_running_totals_shuffle_rows_once(session):
    with recorded(session) as events:
        totals = running_totals(
            session.range(9000), ["id"], {"sum": RunningTotal(F.col("id"), SUM)}
        ).collect()
    assert sorted(totals) == [(n, n * (n + 1) // 2) for n in range(9000)]
    assert 9000 <= sum(events.metric(ROWS_SHUFFLED, "^Exchange")) < 9100


def test_backfill_of_unskewed_cells_does_not_shuffle_neighbor_pairs(session):
    df = session.range(300).select(
        "id", (F.col("id") / 1000).alias("x"), F.lit(0.0).alias("y")
    )
    with recorded(session) as events:
        result = Backfill(df, "id").neighborhoods(
            df, RadiusNeighborhood(["x", "y"], 1.0), {"n": Stat("id", "count")}
        )
    assert sorted(result.select("id", "n").collect()) == [(n, n) for n in range(300)]
    assert max(events.metric(ROWS_SHUFFLED, "^Exchange")) < 300 * 20


def test_top_tags_estimate_avoids_full_shuffle_of_uniform_vocabulary(session):
    tags = session.range(0, 400_000, 1, 2).select(
        F.array(F.col("id").cast("string")).alias("features")
    )
    with recorded(session) as events:
        estimates = dict(estimate_most_frequent(tags, "features", 30).collect())
    assert len(estimates) == 30
    assert all(
        int(tag) < 400_000 and abs(count - 1) <= 400 for tag, count in estimates.items()
    )
    assert sum(events.metric(ROWS_SHUFFLED, "^Exchange")) < 21_000


def make_random_table(spark, num_rows, num_features):
    feature_columns = [
        F.pmod(F.hash("id", F.lit(n)), F.lit(64)).alias(f"feature_{n}")
        for n in range(num_features)
    ]
    return spark.range(num_rows).select(
        "id", *feature_columns, (F.hash("id") % 9).alias("label")
    )


def make_incremental_row(rows, table):
    """Build a new input row that affects an existing listing, neighborhood or manager."""
    if table == "listing_files":
        return {
            **rows[0],
            "file_id": -1,
            "body": '{"listing_id": {"1": 7}, "price": {"1": 900}}',
        }
    listing = next(
        row
        for row in read_input_rows("sf0.01", "train_listings")
        if row["latitude"] and row["price"]
    )
    if table == "listing_patches":
        return {
            **max(rows, key=lambda row: row["patched_at"]),
            "patch_id": 2**62,
            "listing_id": listing["listing_id"],
        }
    return {**rows[0], **listing, "listing_id": -1}


def test_single_patch_refresh_reads_few_pages(session, tmp_path):
    store = Store(session, tmp_path)
    tables = [
        read_table(session, data_dir("sf0.01"), name)
        for name in ("train_listings", "test_listings")
    ]
    refresh.fit_price_features(store, *tables)
    patch = make_incremental_row(
        read_input_rows("sf0.01", "listing_patches"), "listing_patches"
    )
    add_rows(tmp_path, "listing_patches", [{**patch, "price": 1}])
    with recorded(session) as events:
        refresh.refresh_price_features(
            store, read_table(session, str(tmp_path), "listing_patches")
        )
    assert 0 < max(events.metric(ROWS_OUT, "^FileScan")) <= 5 * 128
