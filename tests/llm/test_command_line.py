"""Tests for running corpus jobs from the command line."""

from __future__ import annotations

import runpy
import sys

import pytest

from fleetlens import cli
from tests.support import distinct_rows


@pytest.mark.parametrize(
    ("job", "table", "key"),
    [
        ("paragraph_fingerprints", "documents", "doc_id"),
        ("chat_transcripts", "conversations", "conv_id"),
    ],
)
def test_job_writes_one_row_per_input_key(
    spark, sample_dir, out, monkeypatch, job, table, key
):
    monkeypatch.setattr(cli, "build_session", lambda cores: spark)
    monkeypatch.setattr(sys, "argv", ["llm", job, sample_dir, "--save", str(out)])
    runpy.run_module("fleetlens.llm", run_name="__main__")
    expected_keys = {getattr(row, key) for row in distinct_rows(sample_dir, table)}
    assert sorted(row[key] for row in spark.read.parquet(str(out)).collect()) == sorted(
        expected_keys
    )
