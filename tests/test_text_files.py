"""Tests for reading text files from directories, either whole or in splits."""

from __future__ import annotations

import gzip
import random
import re
from datetime import datetime
from pathlib import Path

import pytest

from fleetlens.operators import ordered
from fleetlens.operators.privacy import redact_log
from fleetlens.sources import text_files
from fleetlens.sources.cluster_log import read_cluster_log
from fleetlens.sources.general_log import read_general_log
from fleetlens.sources.listings import read_listings
from fleetlens.sources.option_files import read_settings
from fleetlens.sources.slow_log import read_slow_log
from fleetlens.sources.sql_scripts import read_statements
from fleetlens.sources.text_files import (
    TextFiles,
    load_collected_files,
    load_collected_bodies,
    unpack_collected_files,
)
from tests.models.cluster import HOST_OR_IP_PATTERN, log_redaction
from tests.models.common import load_files
from tests.support import assert_same_rows, write_tables

READERS = {
    "slow": lambda files: read_slow_log(files).accepted,
    "general": read_general_log,
    "cluster": read_cluster_log,
    "cnf": read_settings,
    "sql": read_statements,
}


@pytest.fixture
def folder_with(spark, tmp_path):
    def write_log(text):
        path = tmp_path / "east+1" / "db 7" / "any.log"
        path.parent.mkdir(parents=True)
        path.write_text(text)
        return TextFiles.from_folder(spark, str(tmp_path))

    return write_log


@pytest.mark.parametrize("kind", READERS)
def test_split_reads_match_whole_file_reads(spark, awkward_dir, configure, kind):
    input_dir = unpack_collected_files(spark, awkward_dir, kind)
    expected = READERS[kind](load_collected_files(spark, awkward_dir, kind)).collect()
    configure({"spark.sql.files.maxPartitionBytes": "250"})
    files = TextFiles.from_folder(spark, input_dir, max_whole_bytes=200)
    assert files.split_lines is not None
    assert_same_rows(READERS[kind](files).collect(), expected)


def test_large_file_bodies_from_table_are_split(
    spark, awkward_dir, split_eagerly, monkeypatch
):
    monkeypatch.setattr(ordered, "LINES_PER_BLOCK", 3)
    bodies_df = load_collected_bodies(spark, awkward_dir, "cluster")
    files = TextFiles.from_bodies(bodies_df, max_whole_bytes=500)
    assert files.split_lines is not None
    assert_same_rows(redact_log(files).collect(), log_redaction(awkward_dir))


@pytest.mark.parametrize("max_whole_bytes", [1, 10**6])
@pytest.mark.parametrize(
    ("name", "pack"), [("a.log", bytes), ("a.log.gz", gzip.compress)]
)
def test_bom_and_gzip_are_handled_at_any_size_threshold(
    spark, tmp_path, name, pack, max_whole_bytes
):
    (tmp_path / name).write_bytes(
        pack("2025-03-01 09:00:00 é\r\n\nlast".encode("utf-8-sig"))
    )
    files = TextFiles.from_folder(spark, str(tmp_path), max_whole_bytes=max_whole_bytes)
    lines = read_cluster_log(files).orderBy("line_no").collect()
    assert [line.line for line in lines] == ["2025-03-01 09:00:00 é\r", "", "last"]
    assert {line.ts for line in lines} == {datetime(2025, 3, 1, 9)}
    assert pack is bytes or files.bodies.isEmpty()


def test_same_filename_in_different_directories_gets_distinct_ids(spark, tmp_path):
    for day in ("day 1", "day 2"):
        (tmp_path / day / "east" / "db1").mkdir(parents=True)
        (tmp_path / day / "east" / "db1" / "slow.log").write_text("same")
    listing = TextFiles.from_folder(spark, f"{tmp_path}/").listing().collect()
    assert len({file.file_id for file in listing}) == 2
    assert {(file.cluster_name, file.server) for file in listing} == {("east", "db1")}


def test_newline_only_file_is_not_empty(spark, tmp_path):
    metadata = {
        "cluster_name": "c",
        "server": "s",
        "kind": "k",
        "collected_at": datetime(2025, 3, 1),
    }
    rows = [
        metadata | {"file_id": file_id, "body": body}
        for file_id, body in enumerate(["", "\n"])
    ]
    input_dir = unpack_collected_files(
        spark, write_tables(tmp_path, collected_files=rows), "k"
    )
    listing_df = (
        TextFiles.from_folder(spark, input_dir).listing().select("file_id", "is_empty")
    )
    assert dict(listing_df.collect()) == {0: True, 1: False}


def test_large_log_without_dates_or_semicolons_skips_record_assembly(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "a.log").write_text("no date here\n" * 50)
    files = TextFiles.from_folder(spark, str(tmp_path), max_whole_bytes=1)
    monkeypatch.delattr(text_files, "_gather_records")
    assert read_cluster_log(files).count() == redact_log(files).count() == 50


def test_large_crlf_script_is_assembled_into_one_record_per_statement(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "a.sql").write_bytes(b"SELECT\r\n1;\r\n" * 20)
    captured_dfs = []
    original_gather = text_files._gather_records
    monkeypatch.setattr(
        text_files,
        "_gather_records",
        lambda *args: captured_dfs.append(original_gather(*args)) or captured_dfs[0],
    )
    statements_df = read_statements(
        TextFiles.from_folder(spark, str(tmp_path), max_whole_bytes=1)
    )
    assert statements_df.count() == captured_dfs[0].count() == 20


def test_unpacking_preserves_file_bytes(spark, awkward_dir):
    unpacked_dir = Path(unpack_collected_files(spark, awkward_dir, "incidents"))
    written_bodies = [
        path.read_bytes().decode() for path in unpacked_dir.rglob("*.txt")
    ]
    expected_bodies = [
        file.body or "\n" for file, _ in load_files(awkward_dir, "incidents")
    ]
    assert sorted(written_bodies) == sorted(expected_bodies)


def test_unpacking_supports_hadoop_filesystems(
    spark, awkward_dir, tmp_path, monkeypatch
):
    mount_key = "fs.viewfs.mounttable.unpacking.link./shared"
    spark.sparkContext._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    stored_files = load_collected_files(spark, awkward_dir, "counters")
    monkeypatch.setattr(
        text_files, "scratch_folder", lambda *_: "viewfs://unpacking/shared/logs"
    )
    unpacked_files = TextFiles.from_folder(
        spark, unpack_collected_files(spark, awkward_dir, "counters")
    )
    assert_same_rows(unpacked_files.lines().collect(), stored_files.lines().collect())
    assert_same_rows(
        unpacked_files.listing().collect(), stored_files.listing().collect()
    )


def test_cluster_and_server_are_derived_from_file_path(folder_with):
    lines_df = (
        folder_with("one\ntwo")
        .lines()
        .select("cluster_name", "server", "line_no", "line")
    )
    assert_same_rows(
        lines_df.collect(), [("east+1", "db 7", 1, "one"), ("east+1", "db 7", 2, "two")]
    )


@pytest.mark.parametrize(
    ("delimiter", "expected"),
    [
        ("\n", ["a; b", "c $$ d;"]),
        ("$$", ["a; b\n\nc", "d;"]),
        (";\n", ["a; b\n\nc $$ d"]),
    ],
)
def test_statements_split_on_custom_delimiter(folder_with, delimiter, expected):
    statements_df = read_statements(folder_with("a; b\n\nc $$ d;\n"), delimiter)
    actual = statements_df.select("statement_no", "statement").collect()
    assert_same_rows(actual, enumerate(expected, start=1))


def test_listings_parse_custom_columns_in_mixed_layouts(folder_with):
    files = folder_with(
        "| Id | User | Info |\n| 1 | app | a | b |\n2\tetl\t\n"
        "*** 1. row ***\n  Id: 3\nUser: web\nInfo: c\n"
    )
    rows = (
        read_listings(files, ["Id", "User", "Info"])
        .select("Id", "User", "Info")
        .collect()
    )
    assert_same_rows(rows, [("1", "app", "a | b"), ("2", "etl", ""), ("3", "web", "c")])


def test_hosts_are_masked_in_random_and_very_long_lines(folder_with):
    rng = random.Random(5)
    lines = ["".join(rng.choices("ab1112...- ", k=24)) for _ in range(5000)]
    lines.append("a." * 100_000 + "example")
    redacted_rows = (
        redact_log(folder_with("\n".join(lines))).orderBy("line_no").collect()
    )
    expected = [re.sub(HOST_OR_IP_PATTERN, "hostname", line) for line in lines]
    assert [entry.redacted for entry in redacted_rows] == expected


def test_redaction_supports_extra_statement_prefixes(folder_with):
    files = folder_with("failed: DELETE FROM t WHERE name = 'made up for the test'\n")
    redacted = redact_log(files, extra_openers=["DELETE FROM"]).first().redacted
    assert redacted == "failed: delete from t where name = ?"
