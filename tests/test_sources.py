"""Tests for column-oriented JSON, CSV and the output store. The malformed documents are synthetic."""

import json
import math
from datetime import datetime
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType
from leaselens.session import create_small_df
from leaselens.sources.csv_files import read_csv
from leaselens.sources.discovery import discover_columns, infer_schema, read_column_json
from leaselens.sources.store import Store
from leaselens.sources.text_files import write_files
from tests.support import assert_same_rows


def files(spark, *bodies):
    return spark.createDataFrame(list(enumerate(bodies)), "id int, body string")


def test_discovers_column_types_and_infers_schema(spark):
    first = json.dumps(
        {
            "big": {"1": 10**20},
            "n": {"1": 1},
            "N": {"1": 1, "2": "x"},
            "none": {},
            "tags": {"1": []},
        }
    )
    second = '{"big": {"1": null}, "n": {"1": 1.0}, "none": {"1": null}, "tags": {"1": ["a"]}, "a.b": {"1": true}}'
    files_df = files(spark, first, second, "[]")
    expected = [
        ("N", 1, 2, 0, "mixed"),
        ("a.b", 1, 1, 0, "boolean"),
        ("big", 2, 2, 1, "integer"),
        ("n", 2, 2, 0, "number"),
        ("none", 2, 1, 1, "empty"),
        ("tags", 2, 2, 0, "array"),
    ]
    assert_same_rows(discover_columns(files_df).collect(), expected)
    expected_schema = "struct<N:variant,a.b:boolean,big:variant,n:double,none:variant,tags:array<string>>"
    assert infer_schema(files_df).simpleString() == expected_schema


def test_reads_directory_with_inferred_schema_or_selected_columns(spark, tmp_path):
    (tmp_path / "a.json").write_text(
        '{"floor": {"1": 3}, "note": {"1": "quiet", "2": "loud"}}'
    )
    full_df = read_column_json(spark, str(tmp_path))
    assert_same_rows(
        full_df.drop("file_path").collect(), [("1", 3, "quiet"), ("2", None, "loud")]
    )
    selected_df = read_column_json(spark, str(tmp_path), columns=["note", "floor"])
    assert selected_df.columns == ["file_path", "row_key", "note", "floor"]
    with pytest.raises(ValueError, match="Unknown columns"):
        read_column_json(spark, str(tmp_path), columns=["Floor"])
    (tmp_path / "b.json").write_text('{"floor": ')
    with pytest.raises(Exception, match=r"b\.json is malformed"):
        read_column_json(spark, str(tmp_path)).collect()


def test_write_files_shards_output_across_subdirectories(spark, tmp_path):
    write_files(
        spark.range(2500).selectExpr(
            "id || '.json' AS file_name", "string(id) AS body"
        ),
        str(tmp_path),
    )
    assert len(list(tmp_path.iterdir())) == 3
    assert sorted(int(path.read_text()) for path in tmp_path.glob("*/*")) == list(
        range(2500)
    )


def test_schema_inference_has_no_column_limit(spark):
    bodies = [
        json.dumps({f"c{file}_{column}": {"1": 1} for column in range(101)})
        for file in range(100)
    ]
    assert len(infer_schema(files(spark, *bodies))) == 10_100


texts = st.none() | st.text(st.sampled_from(',"\\\r\n\t #\x00\ufeff aé🌿'), max_size=6)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            texts,
            st.none() | st.floats(),
            st.none() | st.lists(texts, max_size=3),
            texts,
        ),
        min_size=40,
    )
)
@example(
    [
        ("x" * 300_000, math.nan, [], ""),
        (None, -math.inf, [None, ""], "\r\n"),
        (None, None, None, None),
    ]
)
def test_csv_round_trip_is_lossless(spark, rows):
    schema = "a string, b double, c array<string>, d string, t timestamp_ntz"
    timestamped_rows = [
        (*row, datetime(2024, 3, 10, 2, 30, 0, 1) if row[0] else None) for row in rows
    ]
    df = create_small_df(spark, timestamped_rows, schema)
    assert_same_rows(
        read_csv(spark, Store(spark).write_csv("rows", df), df.schema).collect(),
        timestamped_rows,
    )


def test_failed_transaction_commits_nothing(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.replace("a", spark.range(1))
    with pytest.raises(KeyboardInterrupt), store.transaction({"feed": 4}):
        store.replace("a", spark.range(2))
        store.append("b", spark.range(3))
        raise KeyboardInterrupt
    for view in (store, Store(spark, tmp_path)):
        assert (list(view), view.read("a").count(), view.last_batch("feed")) == (
            ["a"],
            1,
            -1,
        )
    (orphaned_path,) = store.superseded_paths()
    assert spark.read.parquet(orphaned_path).count() == 2


def test_concurrent_writer_cannot_overwrite_committed_version(spark, tmp_path):
    first_writer = Store(spark, tmp_path)
    second_writer = Store(spark, tmp_path)
    first_writer.replace("a", spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.replace("a", spark.range(2))


def test_upserts_replace_rows_and_compact_old_parts(spark, tmp_path):
    store, expected = Store(spark, tmp_path), {}
    for step in range(15):
        changes = {None if step % 4 == 0 else 100: step, step % 6: step}
        store.upsert(
            "t", create_small_df(spark, changes.items(), "key int, step int"), ["key"]
        )
        expected.update(changes)
    assert len(store.paths("t")) < 13
    assert_same_rows(Store(spark, tmp_path).read("t").collect(), expected.items())
