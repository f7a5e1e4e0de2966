"""Tests for the rule catalogs. All log lines and settings are synthetic."""

from __future__ import annotations

import re

import pytest

from fleetlens.operators.cluster import classify_lines
from fleetlens.operators.configuration import evaluate_config_rules
from fleetlens.plans import cluster, configuration, schema_audit
from fleetlens.rules import advisor
from fleetlens.rules.cluster_log import ALL_RULES, LogRule
from fleetlens.sources.pod_log import read_pod_log
from fleetlens.sources.text_files import load_collected_files

UUID = "«0000000a-1111-11f0-aaaa-000000000001»"
PEER = "tcp://«10.0.0.2»:4567"

# One example line per rule, with each expected field value enclosed in « and ».
EXAMPLE_LOG_LINES = {
    "started": "/bin/mysqld (mysqld «8.0.31»-23) starting as process 4",
    "stopped": "/bin/mysqld: Shutdown complete",
    "terminated": "/bin/mysqld: Terminated.",
    "abort_signal": "mysqld got signal 6 ;",
    "segfault": "mysqld got signal 11 ;",
    "shutdown_requested": "Received SHUTDOWN from user root",
    "aborting": "[ERROR] Aborting",
    "provider_loaded": "wsrep_load(): loading provider library 'x.so'",
    "position_recovered": "Recovered position 1:2",
    "unknown_variable": "unknown variable '«colour=red»'",
    "assertion_failed": "Assertion failure: a.cc:1",
    "address_in_use": "asio error 'bind: Address already in use'",
    "too_many_connections": "Too many connections",
    "history_reversed": "Reversing history: «9» -> 7, this member has applied «2» more events",
    "state_shifted": "Shifting «DONOR»/DESYNCED -> «JOINED» (TO: 1)",
    "state_restored": "Restored state «OPEN» -> «SYNCED» (1)",
    "peer_connected": f"connection established to «ab-cd» {PEER}",
    "peer_joined": f"declaring «ab-cd» at {PEER} stable",
    "peer_left": f"forgetting «ab-cd» ({PEER})",
    "new_view": "New COMPONENT: primary = «yes», bootstrap = «no», my_idx = 0, memb_num = «3»",
    "peer_suspected": "suspecting node: «ab-cd»",
    "peer_changed_identity": f"remote endpoint {PEER} changed identity «ab» -> «cd»",
    "liveness_check_late": "last inactive check more than PT1.5S ago (PT«2.25»S), skipping check",
    "bootstrap_unsafe": "[ERROR] It may not be safe to bootstrap",
    "consistency_lost": "Node consistency compromized, leaving",
    "no_primary_view": "failed to reach primary view",
    "bootstrapping": "gcomm: bootstrapping new group 'c'",
    "bootstrap_allowed": "safe_to_bootstrap: 1",
    "state_file_missing": "Could not open state file for reading: '/data/grastate.dat'",
    "bootstrapping_empty": "Bootstraping with default state",
    "donor_selected": "Member 2.0 («c») requested state transfer. Selected 0.0 («a»)(SYNCED)",
    "no_donor": "Member 2.0 («c») requested state transfer, but Resource temporarily unavailable",
    "transfer_complete": "0.0 («a»): State transfer to 2.0 («c») complete.",
    "transfer_complete_joiner_gone": "0.0 («a»): State transfer to -1.-1 (left the group) complete",
    "transfer_failed_joiner_gone": "0.0 («a»): State transfer to -1.-1 (left the group) failed: 1",
    "transfer_failed": "0.0 («a»): State transfer to 2.0 («c») failed: -32",
    "script_failed": "Process completed with error: wsrep_sst_rsync",
    "donor_started": "SST/IST transfer on DONOR side («copy» --role 'donor' --address '«1.2.3.4»:4",
    "snapshot_cancelled": "Initiating SST cancellation",
    "snapshot_receiving": "Proceeding with SST",
    "snapshot_streaming": "Streaming the backup to joiner at «10.0.0.2» 4444",
    "increment_received": f"IST received: {UUID}:«9»",
    "increment_sending": f"IST sender starting to serve {PEER} sending 2-«9»",
    "increment_awaited": "Prepared IST receiver for «2»-«9», listening",
    "increment_impossible": "Failed to prepare for incremental state transfer",
    "increment_announced": "backup_ist received from donor",
    "snapshot_bypassed": "Bypassing SST",
    "relay_refused": "relay[88] E connect to 10.0.0.2:4444: Connection refused",
    "snapshot_preparing": "Preparing the backup at /data",
    "donor_timed_out": "Possible timeout in receving first data from donor",
    "state_never_arriving": "Will never receive state. Need to abort.",
    "increment_failed": f"async IST sender failed to serve {PEER}: asio error: 32 («Broken pipe»)",
    "own_endpoint": f"(«ab», 'tcp://0.0.0.0:1') local endpoint found, blacklisting address {PEER}",
    "own_address": "base_dir = /data; base_host = «10.0.0.1»;",
    "member_listed": f"\t«0»: {UUID}, «db-1.example»",
    "member_count": "  members(«3»):",
    "own_uuid": f"My UUID: {UUID}",
    "own_tag": f"(«ab-cd», '{PEER}') turning message relay requesting off",
    "own_index": "New COMPONENT: primary = no, bootstrap = no, my_idx = «-1», memb_num = 0",
    "state_message": "STATE EXCHANGE: got state msg: abc from «1» («b»)",
    "desynced": "Member 0.0 («a») desyncs itself from group",
    "resynced": "Member 0.0 («a») resyncs itself to group",
    "vote_initiated": f"Member 1(«b») initiates vote on {UUID}:«7»,«beef»:  «Gone», Error_code: 1;",
    "vote_answered": f"Member 0(«a») responds to vote on {UUID}:«7»,«0000»: «Success»",
    "outvoted": f"Vote 0 (success) on {UUID}:«7» is inconsistent with group. Leaving cluster.",
    "found_inconsistent": "Inconsistency detected: Inconsistent by consensus",
    "vote_won": "Winner: «0000»",
    "vote_recovered": f"Recovering vote result from history: {UUID}:«7»,«beef»",
    "vote_recomputed": "Recomputed vote based on codes. New vote «ab» will be used. Old Vote: «cd»",
    "pod_node_name": "+ NODE_NAME=«db-0.db»",
    "pod_address": "+ NODE_IP=«10.0.0.1»",
    "cache_scan": '{"log":"GCache::RingBuffer initial scan',
    "pod_view": '{"log":"======\\nView:\\n  own_index: «1»\\n  members(«2»):',
    "pod_identity": "wsrep_node_incoming_address=«db-0».«db».«prod».svc",
}

# Settings that trigger every advisor rule except the few that require conflicting values.
RISKY_SETTINGS = """
    auto_increment_increment=2 concurrent_insert=ALWAYS connect_timeout=11 debug=d:t
    delay_key_write=ON expire_logs_days=0 flush= flush_time=1 have_bdb=YES init_connect=x
    init_file=x init_replica=x init_slave=x innodb_additional_mem_pool_size=20971521
    innodb_buffer_pool_size=134217728 innodb_checksums=0 innodb_data_file_path=a:1M:autoextend
    innodb_doublewrite=off innodb_fast_shutdown=2 innodb_file_io_threads=8
    innodb_flush_log_at_trx_commit=0 innodb_flush_method=fsync innodb_force_recovery=1
    innodb_lock_wait_timeout=51 innodb_locks_unsafe_for_binlog=1 innodb_log_buffer_size=67108865
    innodb_log_file_size=50331648 innodb_max_dirty_pages_pct=74.5 innodb_support_xa=false
    key_buffer_size=8388608 large_pages=1 locked_in_memory=ON log_bin=binlog log_output=FILE,TABLE
    log_warnings=0 low_priority_updates=1 max_binlog_size=1 max_connect_errors=10
    max_connections=1001 max_relay_log_size=1 myisam_recover_options=OFF myisam_repair_threads=2
    old_passwords=1 optimizer_prune_level=0 port=1 query_cache_size=536870913
    read_buffer_size=8388609 read_rnd_buffer_size=4194305 relay_log_space_limit=1
    replica_net_timeout=61 replica_skip_errors=all slave_net_timeout=61 slave_skip_errors=1062
    sort_buffer_size=4194305 sql_notes=0 storage_engine=MyISAM sync_binlog=0 sync_frm=no
    tmp_table_size=2 tx_isolation=SERIALIZABLE version=5.7.8-log
"""


def get_triggered_rules(spark, settings):
    rows = [("db1", *setting.split("=")) for setting in settings.split()]
    settings_df = spark.createDataFrame(
        rows, "server string, option_name string, option_value string"
    )
    return {
        finding.rule_name
        for finding in evaluate_config_rules(
            settings_df, advisor.get_all_rules()
        ).collect()
    }


def test_every_log_rule_matches_example_and_extracts_fields(spark):
    assert list(EXAMPLE_LOG_LINES) == [rule.name for rule in ALL_RULES]
    lines = [
        (name, re.sub("[«»]", "", line)) for name, line in EXAMPLE_LOG_LINES.items()
    ]
    events_df = classify_lines(
        spark.createDataFrame(lines, "wanted string, line string"), ALL_RULES
    )
    matches = events_df.where("rule_name = wanted").collect()
    fields_by_rule = {
        event.rule_name: sorted(event.fields.values()) for event in matches
    }
    assert fields_by_rule == {
        name: sorted(re.findall("«(.*?)»", line))
        for name, line in EXAMPLE_LOG_LINES.items()
    }


def test_log_rules_match_independent_sample_logs(spark, sample_dir):
    host_lines_df = (
        load_collected_files(spark, sample_dir, "cluster", "node_logs")
        .lines()
        .select("line")
    )
    pod_lines_df = read_pod_log(
        load_collected_files(spark, sample_dir, "pod", "node_logs")
    ).accepted
    events_df = classify_lines(
        host_lines_df.union(pod_lines_df.select("message")), ALL_RULES
    )
    matched_rules = {
        row.rule_name for row in events_df.select("rule_name").distinct().collect()
    }
    # pod_view needs the entire view on one line, which only holds before the pod log is unwrapped.
    assert matched_rules == set(EXAMPLE_LOG_LINES) - {"pod_view"}


def test_every_advisor_rule_can_be_triggered(spark):
    triggered_rules = get_triggered_rules(spark, RISKY_SETTINGS) | get_triggered_rules(
        spark, "log_bin=OFF log_warnings=1"
    )
    assert triggered_rules == {rule.name for rule in advisor.get_all_rules()}
    assert len(triggered_rules) == 70


def test_safe_or_unset_options_trigger_no_rules(spark):
    safe_settings = "version=8.0.11 log_bin= sync_binlog=1 innodb_flush_method=O_DIRECT init_connect="
    assert not get_triggered_rules(
        spark, f"{safe_settings} max_connections=1000 port=auto"
    )


def test_custom_rules_are_applied(spark, awkward_dir):
    custom_rule = advisor.AdvisorRule(
        "skip_name_resolve", "note", advisor.is_on("skip_name_resolve")
    )
    advice = configuration.config_advice(spark, awkward_dir, [custom_rule]).collect()
    assert ("a", "skip_name_resolve", "note", "") in advice

    winner_rule = LogRule("winner", r"(Winner): (?P<detail>\w+)")
    events_df = cluster.cluster_log_events(
        spark, awkward_dir, extra_rules=[winner_rule]
    )
    codes = {
        event.detail for event in events_df.where("rule_name = 'winner'").collect()
    }
    assert codes == {"ffff", "0000"}


@pytest.mark.parametrize(("least", "risks"), [("M", {"M", "H"}), ("H", {"H"})])
def test_lint_filters_findings_by_minimum_risk(spark, awkward_dir, least, risks):
    findings = schema_audit.workload_lint(spark, awkward_dir, least).collect()
    assert {finding.risk for finding in findings} == risks
