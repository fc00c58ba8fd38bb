"""Tests for the entry points documented in the README."""

import re
from pathlib import Path

import pytest

from leaselens.__main__ import build_parser, main
from leaselens.catalog import find_jobs
from leaselens.listings import filter_labeled, read_table
from tests.support import data_dir

README = (Path(__file__).resolve().parents[1] / "README.md").read_text()


def test_readme_and_cli_help_list_all_jobs():
    help_text = build_parser().format_help()
    assert [
        name
        for name in find_jobs()
        if f"`{name}`" not in README or name not in help_text
    ] == []


def test_readme_pipeline_example_runs(spark):
    (example,) = [
        block
        for block in re.findall(r"```python\n(.*?)```", README, re.DOTALL)
        if "Pipeline" in block
    ]
    history, listings = (
        read_table(spark, data_dir("sf0.001"), name)
        for name in ("train_listings", "test_listings")
    )
    namespace = {"labeled_listings": filter_labeled(history), "new_listings": listings}
    exec(example, namespace)
    assert len(namespace["scored"].collect()) == listings.count()


def test_cli_runs_job_with_options(spark, tmp_path, capsys):
    dir_args = [
        "--data-dir",
        data_dir("sf0.001"),
        "--output-dir",
        str(tmp_path / "out"),
    ]
    main(
        [
            "created_time_parts",
            *dir_args,
            "--parts",
            "year",
            "hour",
            "--result-dir",
            str(tmp_path / "result"),
        ]
    )
    result = spark.read.parquet(str(tmp_path / "result"))
    assert result.columns == [
        "listing_id",
        "created_at",
        "feature_time_year",
        "feature_time_hour",
    ]
    assert capsys.readouterr().out.startswith("unreadable_times: ")


def test_missing_directory_argument_raises_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["score_listings", "--data-dir", "tables"])
    assert "--model-dir" in capsys.readouterr().err
