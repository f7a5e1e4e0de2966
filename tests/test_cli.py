"""Tests for the command-line interface."""

from __future__ import annotations

import os
from datetime import timedelta
from pathlib import Path

import pytest

from fleetlens import cli


@pytest.fixture(autouse=True)
def use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda cores: spark)


def test_parses_job_arguments_as_typed_options():
    arguments = ["stream_error_rate", "data", "--batches", "5", "--lateness", "90"]
    options = cli.build_parser().parse_args(arguments)
    assert (options.batches, options.lateness, options.out_dir) == (
        5,
        timedelta(seconds=90),
        None,
    )


def test_parses_extra_directory_and_json_arguments():
    arguments = ["database_sync", "a", "b", "--keys", '{"users": ["id"]}']
    options = cli.build_parser().parse_args(arguments)
    assert (options.replica_dir, options.keys) == ("b", {"users": ["id"]})


def test_runs_job_and_saves_result(spark, sample_dir, tmp_path):
    cli.main(
        ["top_talkers", sample_dir, "--count", "3", "--save", str(tmp_path / "top")]
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 3


@pytest.mark.parametrize("job", ["stream_compact_changelog", "log_redaction"])
def test_out_dir_accepts_relative_path_with_spaces(spark, awkward_dir, tmp_path, job):
    cli.main([job, awkward_dir, "--out-dir", os.path.relpath(tmp_path / "my output")])
    assert list((tmp_path / "my output").rglob("part-*"))


def test_help_and_readme_list_every_job():
    usage = cli.build_parser().format_help()
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    for name in cli.discover_jobs():
        assert name in usage and f"`{name}`" in readme
