"""Helpers shared by the tests."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from leaselens.expected import get_expected_sql
from leaselens.listings import SCHEMAS

# Force small tables through the large-table code paths: shuffle joins, salting and cross-partition running totals.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def session_with_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


@contextmanager
def in_background(work: Callable, items: Iterable) -> Iterator[dict[object, Future]]:
    """Run ``work`` on each item concurrently; intended for slow, independent scenarios that mostly wait on small Spark jobs."""
    pool = ThreadPoolExecutor(6)
    try:
        yield {item: pool.submit(work, item) for item in items}
    finally:
        pool.shutdown(cancel_futures=True)


def get_selected_jobs(request: pytest.FixtureRequest) -> list[Callable]:
    """Return the ``job`` parameters of the selected tests that use the requesting fixture."""
    return [
        item.callspec.params["job"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]


def parametrize_jobs(jobs: Iterable[Callable]) -> pytest.MarkDecorator:
    return pytest.mark.parametrize("job", list(jobs), ids=lambda job: job.__name__)


def add_rows(input_dir: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Atomically append one Parquet file to an input table, filling missing columns with null."""
    table_dir = input_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table])),
        table_dir / ".unfinished",
    )
    (table_dir / ".unfinished").rename(part_path)


def read_input_rows(scale: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(data_dir(scale), f"{table}.parquet")).to_pylist()


def run_sql(input_dir: str | Path, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables found in ``input_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(input_dir) / f"{table}.parquet"
            if path.exists():
                connection.execute(
                    f"CREATE TABLE {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(result_df: DataFrame, job, input_dir: str | Path) -> None:
    columns, rows = run_sql(input_dir, get_expected_sql(job))
    assert result_df.columns == columns
    assert_same_rows(result_df.collect(), rows)


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    """Assert that two multisets of rows are equal within a float tolerance, treating null and NaN as distinct."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    mismatches = [
        (got, wanted) for got, wanted in zip(actual, expected) if not _same(got, wanted)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual)} rows differ, such as {mismatches[0][0]} instead of {mismatches[0][1]}"


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value:.6g}" for value in row if isinstance(value, float)
    ]


def _same(got, wanted) -> bool:
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_same, got, wanted))
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
