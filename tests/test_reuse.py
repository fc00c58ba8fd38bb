"""Tests that stored outputs are reused only when the input is unchanged."""

import pytest
from leaselens.plans import features, refresh
from leaselens.sources.store import Store
from leaselens.sources.text_files import fingerprint
from leaselens.streaming import aggregates
from tests.support import assert_matches_sql, data_dir, session_with_settings


@pytest.mark.parametrize(
    "job", [aggregates.stream_neighbor_means, refresh.refresh_features_after_patches]
)
def test_incremental_jobs_reset_state_when_input_tables_differ(
    spark, tmp_path, odd_dir, job
):
    session = session_with_settings(spark, {"spark.sql.shuffle.partitions": "2"})
    for input_dir in (data_dir("sf0.001"), odd_dir):
        assert_matches_sql(job(session, input_dir, str(tmp_path)), job, input_dir)


def test_store_view_hides_and_replaces_outputs_from_different_input(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.based_on("old").append("rows", spark.range(5))
    assert (
        "rows" in store,
        "rows" in store.based_on("old"),
        "rows" in store.based_on("new"),
    ) == (True, True, False)
    store.based_on("new").append("rows", spark.range(2))
    assert Store(spark, tmp_path).read("rows").count() == 2


def test_fingerprint_changes_when_file_is_added_or_modified(spark, tmp_path):
    fingerprints = []
    for name, content in [("a", "1"), ("b", "1"), ("b", "12"), ("c", "")]:
        (tmp_path / name).write_text(content)
        fingerprints.append(fingerprint(spark, str(tmp_path)))
    assert (
        len(set(fingerprints)) == 4
        and fingerprint(spark, str(tmp_path)) == fingerprints[-1]
    )
