"""Tests for persisted job outputs, idempotent reruns and crash recovery."""

from __future__ import annotations

import csv
import gzip
import io
import json
from collections import Counter
from datetime import date, datetime

import pytest

from fleetlens.cli import discover_jobs
from fleetlens.plans import (
    diagnostics,
    documents,
    maintenance,
    privacy,
    query_logs,
    reconciliation,
    reliability,
    schema_audit,
    web,
)
from fleetlens.sinks.tables import VerificationError, require_empty
from fleetlens.sources.tables import load_table
from tests.awkward.files import SLOW_LOG
from tests.models import find_model
from tests.support import (
    assert_same_rows,
    get_latest_version_dir,
    distinct_rows,
    group_by_key,
    read_job_summary,
    read_part_files,
    write_tables,
)


def test_failed_check_keeps_previous_version_current(spark, table):
    numbers_table = table("numbers")
    numbers_table.publish(spark.range(2))
    with pytest.raises(VerificationError):
        numbers_table.publish(
            spark.range(5), check=lambda df: require_empty(df, "not empty")
        )
    assert numbers_table.read().count() == 2
    numbers_table.publish(spark.range(7))
    assert (numbers_table.read(1).count(), numbers_table.read().count()) == (2, 7)


@pytest.mark.parametrize(
    "name", ["binlog_ingest", "deadlock_log", "foreign_key_error_log"]
)
def test_rerun_is_idempotent(spark, awkward_dir, out, name):
    job = discover_jobs()[name]
    first_run_rows = job(spark, awkward_dir, str(out)).collect()
    assert_same_rows(job(spark, awkward_dir, str(out)).collect(), first_run_rows)


def test_slow_log_ingest_appends_only_new_records(spark, tmp_path, out):
    log_path = tmp_path / "logs" / "east" / "db1" / "slow.log"
    log_path.parent.mkdir(parents=True)

    def ingest(text):
        log_path.write_text(text)
        events_df = query_logs.slow_log_ingest(
            spark, "", str(out), raw_dir=str(tmp_path / "logs")
        )
        return sorted(event.record_no for event in events_df.collect())

    assert ingest(SLOW_LOG) == [1, 2, 3, 5]
    assert ingest(SLOW_LOG + "FROM t;\n") == [1, 2, 3, 5, 8]
    partition_df = spark.read.parquet(str(out / "events" / "log_date=2025-03-09"))
    assert partition_df.where("record_no = 1").first().attrs == [
        ("Full_scan", "Yes"),
        ("Filesort", "No"),
    ]
    rejected_df = spark.read.parquet(str(out / "rejected")).select(
        "record_no", "reason"
    )
    unterminated = "unterminated statement"
    expected = [
        (4, unterminated),
        (6, "no numeric Query_time"),
        (7, unterminated),
        (8, unterminated),
    ]
    assert_same_rows(rejected_df.collect(), expected)


LOG_TEMPLATES = {
    "slow_log_ingest": "# Time: 250301  9:00:00\n# Query_time: 1\nSELECT {};\n",
    "general_log_ingest": "250301  9:00:00\t 1 Query\tSELECT {}\n",
    "binlog_ingest": "# at 4\n#250301  9:00:00 server id 1  end_log_pos 9 \tQuery\nSELECT {}\n",
}


@pytest.mark.parametrize("job", LOG_TEMPLATES)
def test_log_rotation_does_not_drop_or_duplicate_events(spark, tmp_path, out, job):
    def ingest(snapshot, logs):
        log_dir = tmp_path / snapshot / "east" / "db1"
        log_dir.mkdir(parents=True)
        for name, numbers in logs.items():
            data = "".join(map(LOG_TEMPLATES[job].format, numbers)).encode()
            (log_dir / name).write_bytes(
                gzip.compress(data) if name.endswith(".gz") else data
            )
        events_df = discover_jobs()[job](
            spark, "", str(out), raw_dir=str(tmp_path / snapshot)
        )
        return sorted(int(event.arg.split()[1]) for event in events_df.collect())

    assert ingest("first", {"db.log": [1, 2]}) == [1, 2]
    rotated_logs = {"db.log": [4, 5], "db.log.1": [1, 2, 3], "db.log.1.gz": [1, 2, 3]}
    assert ingest("rotated", rotated_logs) == [1, 2, 3, 4, 5]
    with pytest.raises(VerificationError, match="begin alike"):
        ingest("rewritten", {"db.log": [1, 7, 8]})


@pytest.mark.parametrize(
    ("job", "name"),
    [
        ("stream_high_value_orders", "high_value_orders"),
        ("stream_compact_changelog", "compacted"),
        ("stream_tail_sample", "kept_spans"),
        ("stream_dedupe_messages", "kept_messages"),
        ("throttle_fixed_window", "decisions"),
    ],
)
def test_table_reader_returns_full_job_result(
    spark, awkward_dir, out, table, job, name
):
    result_df = discover_jobs()[job](spark, awkward_dir, str(out))
    stored_df = table(name).read()
    assert_same_rows(
        stored_df.select(*result_df.columns).collect(), result_df.collect()
    )
    assert not {"_batch", "part", "quota_state"} & set(stored_df.columns)
    if name == "kept_messages":
        assert (
            stored_df.columns
            == load_table(spark, awkward_dir, "order_messages").columns
        )


def test_second_archive_run_appends_to_archive(spark, awkward_dir, out, table):
    maintenance.archive_old_orders(spark, awkward_dir, str(out))
    first_run_count = table("archive").read().count()
    maintenance.archive_old_orders(spark, awkward_dir, str(out), before="2030-01-01")
    orders = distinct_rows(awkward_dir, "shop_orders")
    assert 0 < first_run_count < table("archive").read().count() == len(orders) - 1


def test_slow_log_digest_writes_nested_report(spark, awkward_dir, out):
    digest_df = query_logs.slow_log_digest(spark, awkward_dir, str(out)).orderBy(
        "class_rank"
    )
    report = map(
        json.loads, read_part_files(get_latest_version_dir(out / "report")).splitlines()
    )
    written_rows = [
        (r["query_id"], r["metrics"]["calls"], r["sample"]["statement"]) for r in report
    ]
    assert (
        written_rows == digest_df.select("query_id", "calls", "worst_sample").collect()
    )
    assert read_job_summary(out) == {"rejected_records": 12}


def test_document_digest_counts_unreadable_records(spark, awkward_dir, out):
    digest_df = documents.document_digest(spark, awkward_dir, str(out))
    readable_count = len(find_model("document_fingerprints")(awkward_dir))
    unreadable_count = len(distinct_rows(awkward_dir, "profile_docs")) - readable_count
    assert read_job_summary(out) == {"unreadable_records": unreadable_count}
    assert (
        len(read_part_files(get_latest_version_dir(out / "report")).splitlines())
        == digest_df.count()
    )


def test_malformed_records_are_quarantined(spark, awkward_dir, tmp_path, out, table):
    reliability.incident_csv_load(spark, awkward_dir, str(out))
    rejected_ids = {
        row.record.split(",")[0] for row in table("rejected").read().collect()
    }
    assert rejected_ids == {"", "I5", "I6"}
    diagnostics.app_log_search(spark, awkward_dir, str(tmp_path / "app"))
    rejected_lines_df = spark.read.parquet(str(tmp_path / "app" / "rejected"))
    assert {row.line_no for row in rejected_lines_df.collect()} == {7, 8, 9, 10}


def test_checksums_resume_after_last_stored_batch(spark, sample_dir, out, monkeypatch):
    original_waves = reconciliation._waves
    with monkeypatch.context() as patch:
        patch.setattr(reconciliation, "_waves", lambda *args: original_waves(*args)[:1])
        stored_count = reconciliation.table_checksum(
            spark, sample_dir, str(out), 800
        ).count()
    expected = list(find_model("table_checksum")(sample_dir))
    assert 0 < stored_count < len(expected)
    resumed_df = reconciliation.table_checksum(spark, sample_dir, str(out), 800)
    assert_same_rows(resumed_df.collect(), expected)
    assert read_job_summary(out) == {
        "differing_chunks": sum(any(row[5:]) for row in expected)
    }


def test_syncing_flagged_chunks_fully_repairs_replica(spark, sample_dir, out, table):
    reconciliation.table_checksum(spark, sample_dir, str(out))
    changes_df = reconciliation.table_sync(
        spark, sample_dir, str(out), str(out / "checksums")
    )
    assert read_job_summary(out) == Counter(
        change.action.lower() for change in changes_df.collect()
    )
    source_df = load_table(spark, sample_dir, "shop_orders")
    assert_same_rows(table("shop_orders_replica").read().collect(), source_df.collect())


def test_sync_does_not_publish_when_stale_checksums_miss_a_change(
    spark, awkward_dir, out, table
):
    stale_checksums_df = spark.createDataFrame(
        [(0, 1, True)], "chunk bigint, cnt_diff bigint, crc_diff boolean"
    )
    stale_checksums_df.write.parquet(str(out / "checksums"))
    with pytest.raises(VerificationError):
        reconciliation.table_sync(spark, awkward_dir, str(out), str(out / "checksums"))
    assert not table("shop_orders_replica").versions()


def test_only_conflicting_rows_differ_after_two_way_sync(
    spark, awkward_dir, out, table
):
    reconciliation.two_way_sync(spark, awkward_dir, str(out))
    source_df = table("shop_orders").read()
    replica_df = table("shop_orders_replica").read()
    conflicts = table("conflicts").read().collect()
    assert conflicts
    assert_same_rows(
        source_df.exceptAll(replica_df).collect(), [row.source for row in conflicts]
    )
    assert_same_rows(
        replica_df.exceptAll(source_df).collect(), [row.replica for row in conflicts]
    )


@pytest.mark.parametrize("step", ["archive", "dump", "shop_orders"])
def test_archiving_recovers_from_crash(
    spark, awkward_dir, out, table, crash_before_publishing, step
):
    with crash_before_publishing(f"/{step}/"):
        maintenance.archive_old_orders(spark, awkward_dir, str(out))
    assert not table("shop_orders").versions()
    rows = maintenance.archive_old_orders(spark, awkward_dir, str(out)).collect()
    orders = distinct_rows(awkward_dir, "shop_orders")
    assert sorted(row.order_id for row in rows) == sorted(
        order.order_id for order in orders
    )
    dump = "".join(
        read_part_files(marker.parent) for marker in out.glob("dump/*/_PUBLISHED")
    )
    expected_lines = [
        row.dump_line + "\n" for row in rows if row.destination == "archive"
    ]
    assert len(dump) == sum(map(len, expected_lines)) and all(
        line in dump for line in expected_lines
    )


def test_restarted_migration_reuses_existing_copy(
    spark, awkward_dir, out, crash_before_publishing
):
    with crash_before_publishing("/shop_orders/"):
        maintenance.online_schema_migration(spark, awkward_dir, str(out))
    assert maintenance.online_schema_migration(spark, awkward_dir, str(out)).count() > 0
    assert len(list((out / "copy").iterdir())) == 1


def test_restore_preserves_all_columns_and_stores_skipped_messages(
    spark, awkward_dir, out, table
):
    maintenance.point_in_time_restore(spark, awkward_dir, str(out))
    replayed_df = table("shop_orders").read().where("email = 'none'")
    assert {row.created_at for row in replayed_df.collect()} == {
        datetime(2025, 3, 9, 2, 30)
    }
    skipped_by_reason = group_by_key(
        table("left_out").read().collect(), lambda message: message.reason
    )
    assert {message.txn_id for message in skipped_by_reason["mistaken"]} == {4}
    assert '{"total": "2000"}' in {
        message.payload for message in skipped_by_reason["unusable"]
    }


def test_erasure_can_delete_rows(spark, awkward_dir):
    remaining_rows = privacy.erase_customers(
        spark, awkward_dir, delete_rows=True
    ).collect()
    expected_orders = [
        row for row in distinct_rows(awkward_dir, "shop_orders") if row.customer_id != 2
    ]
    assert sorted(row.order_id for row in remaining_rows) == sorted(
        order.order_id for order in expected_orders
    )


def test_tenant_export_excludes_other_customers(spark, awkward_dir, out):
    privacy.tenant_export(spark, awkward_dir, str(out), tenant=3)
    for name in ("shop_orders", "shop_orders_replica"):
        records = list(
            csv.DictReader(io.StringIO(read_part_files(out / name), newline=""))
        )
        assert {record["customer_id"] for record in records} == {"3"}
        assert len(records[0]) == 10


def test_column_protection_requires_key(spark, awkward_dir, out, table):
    key = b"0123456789abcdef"  # Dummy key for testing only.
    with pytest.raises(ValueError, match="needs a key"):
        privacy.protect_columns(spark, awkward_dir, str(out))
    privacy.protect_columns(spark, awkward_dir, str(out), key)
    assert "email" not in table("shop_orders").read().columns
    assert not any(
        key in path.read_bytes() for path in out.rglob("*") if path.is_file()
    )


def test_redacted_logs_preserve_line_order(spark, awkward_dir, out):
    entries = sorted(privacy.log_redaction(spark, awkward_dir, str(out)).collect())
    for file_id, file_entries in group_by_key(
        entries, lambda entry: entry.file_id
    ).items():
        text = read_part_files(
            get_latest_version_dir(out / "redacted_logs") / str(file_id)
        )
        assert text == "".join(entry.redacted + "\n" for entry in file_entries)


def test_funnel_report_is_quoted_csv(spark, awkward_dir, out):
    funnel_rows = web.keyword_funnel(spark, awkward_dir, str(out)).collect()
    text = read_part_files(out / "report")
    assert text.startswith('"keyword","searches"')
    written_rows = [
        (r["keyword"], int(r["searches"])) for r in csv.DictReader(io.StringIO(text))
    ]
    assert_same_rows(written_rows, [row[:2] for row in funnel_rows])


def test_redundant_indexes_job_writes_fix_statements(spark, tmp_path, out, table):
    columns_by_index = {"PRIMARY": ["id"], "short": ["a"], "odd`name": ["a", "b", "id"]}
    indexes = [
        {"idx": name, "cols": columns_by_index[name]} for name in columns_by_index
    ]
    catalog_entry = {
        "server": "s",
        "db": "d",
        "tbl": "t",
        "engine": "InnoDB",
        "index_defs": indexes,
    }
    schema_audit.redundant_indexes(
        spark, write_tables(tmp_path, table_catalog=[catalog_entry]), str(out)
    )
    assert {row.statement for row in table("fixes").read().collect()} == {
        "ALTER TABLE `d`.`t` DROP INDEX `short`;",
        "ALTER TABLE `d`.`t` DROP INDEX `odd``name`, ADD INDEX `odd``name` (`a`, `b`);",
    }
