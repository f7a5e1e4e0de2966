"""Rules for parsing a cluster node's error log lines into typed events."""

from __future__ import annotations

import re
from dataclasses import dataclass

_NAMED_GROUP = re.compile(r"\(\?P<\w+>")

_TOKEN = re.compile(r"(?s)(\\.|\[\^?\]?(?:\\.|[^\]])*\]|.)((?:[?*+]|\{[\d,]*\})*)")
_LITERAL = re.compile(r"\\(\W)|([^\\.^$\[()|])")
# Inline flags and escape sequences longer than two characters.
_UNSUPPORTED_SYNTAX = re.compile(r"\(\?[a-zA-Z]+\)|\\[^\WdDwWsSbBAZ]")


@dataclass(frozen=True)
class LogRule:
    """A rule that emits an event when ``pattern`` matches anywhere in a log line.

    Named groups (``(?P<name>...)``) become the event's fields.
    """

    name: str
    pattern: str
    family: str = "custom"

    @property
    def fields(self) -> dict[str, int]:
        """Map each field name to its capture group index."""
        return dict(re.compile(self.pattern).groupindex)

    @property
    def jvm_pattern(self) -> str:
        """Return the pattern without group names, since Java regex uses a different syntax for them."""
        return "(?s)" + _NAMED_GROUP.sub("(", self.pattern)

    @property
    def guard(self) -> str:
        """Return the longest literal that every match must contain, for use as a cheap prefilter."""
        substrings, depth = [""], 0
        for token, quantifier in _TOKEN.findall(self.pattern):
            depth += (token == "(") - (token == ")")
            if token == "|" and not depth:
                return ""
            if not depth and not quantifier and (literal := _LITERAL.fullmatch(token)):
                substrings[-1] += literal[1] or literal[2]
            else:
                substrings.append("")
        return (
            "" if _UNSUPPORTED_SYNTAX.search(self.pattern) else max(substrings, key=len)
        )


def _family(family: str, **patterns: str) -> tuple[LogRule, ...]:
    return tuple(LogRule(name, pattern, family) for name, pattern in patterns.items())


# Events included in the timeline. Each captures at most one field, ``detail``.
TIMELINE_RULES = _family(
    "timeline",
    start=r"\(mysqld (?P<detail>[^)]*)\) starting as process",
    stop="mysqld: Shutdown complete",
    crash=r"mysqld got signal (?P<detail>\d+)",
    abort="Aborting",
    overload="Too many connections",
    shift="(?:Shifting|Restored state) .* -> (?P<detail>[A-Z]+)",
    view=r"New COMPONENT:.*memb_num = (?P<detail>\d+)",
    joined="declaring (?P<detail>[0-9a-fA-F-]+) at.*stable",
    left="forgetting (?P<detail>[0-9a-fA-F-]+)",
    suspect="suspecting node: (?P<detail>[0-9a-fA-F-]+)",
    transfer_request=r"\((?P<detail>[^()]*)\) requested state transfer.*Selected",
    transfer_done="State transfer to.*complete",
    transfer_failed="State transfer to.*failed:",
    vote="initiates vote on",
)

_IP = r"(?P<ip>\d+\.\d+\.\d+\.\d+)"
_ENDPOINT = rf"\w+://{_IP}"
_TAG = r"(?P<tag>[\w-]+)"
_UUID = r"(?P<uuid>\w+-\w{4}-\w{4}-\w{4}-\w+)"
_POSITION = rf"{_UUID}:(?P<seqno>\d+)"
_NODE = r"\((?P<node>[\w.-]+)\)"
_DONOR = r"\((?P<donor>[\w.-]+)\)"
_JOINER = r"\((?P<joiner>[\w.-]+)\)"
_VOTE_PREFIX = rf"vote on {_POSITION},(?P<code>\w*): *"

# The full catalog. Patterns match the messages logged by the server, its replication library and
# its state transfer scripts, including their misspellings.
ALL_RULES = (
    *_family(
        "process",
        started=r"\(mysqld (?P<version>\d+\.\d+\.\d+)[^)]*\) starting as process",
        stopped="mysqld: Shutdown complete",
        terminated="mysqld: Terminated",
        abort_signal=r"mysqld got signal 6\b",
        segfault=r"mysqld got signal 11\b",
        shutdown_requested="(?:Normal|Received) (?i:shutdown)",
        aborting="Aborting",
        provider_loaded=r"wsrep_load\(\): loading provider library",
        position_recovered="Recovered position",
        unknown_variable="unknown variable(?: '(?P<variable>[^']*)')?",
        assertion_failed="Assertion failure",
        address_in_use="bind: Address already in use",
        too_many_connections="Too many connections",
        history_reversed=r"Reversing history: (?P<seqno>\d+) ->.*applied (?P<lost>\d+) more events",
    ),
    *_family(
        "state",
        state_shifted=r"Shifting (?P<old_state>[A-Z]+)\S* -> (?P<new_state>[A-Z]+)",
        state_restored=r"Restored state (?P<old_state>[A-Z]+)\S* -> (?P<new_state>[A-Z]+)",
    ),
    *_family(
        "membership",
        peer_connected=f"connection established to {_TAG} {_ENDPOINT}",
        peer_joined=f"declaring {_TAG} at {_ENDPOINT}.* stable",
        peer_left=rf"forgetting {_TAG} \({_ENDPOINT}",
        new_view=(
            r"New COMPONENT: primary = (?P<primary>\w+), bootstrap = (?P<bootstrap>\w+),"
            r".*memb_num = (?P<members>\d+)"
        ),
        peer_suspected=f"suspecting node: {_TAG}",
        peer_changed_identity=rf"{_ENDPOINT}\S* changed identity {_TAG} -> (?P<new_tag>[\w-]+)",
        liveness_check_late=r"last inactive check more than .* ago \(PT(?P<seconds>[\d.]+)S\)",
        bootstrap_unsafe="ERROR.*not be safe to bootstrap",
        consistency_lost="[Nn]ode consistency compromi[sz]ed",
        no_primary_view="failed to reach primary view",
        bootstrapping="bootstrapping new group",
        bootstrap_allowed="safe_to_bootstrap: 1",
        state_file_missing=r"Could not open state file for reading.*grastate\.dat",
        bootstrapping_empty="Bootstrapp?ing with default state",
    ),
    *_family(
        "transfer",
        donor_selected=rf"{_JOINER} requested state transfer.*Selected \S+ {_DONOR}",
        no_donor=f"{_JOINER} requested state transfer.*Resource temporarily unavailable",
        transfer_complete=rf"{_DONOR}: State transfer to \S+ {_JOINER} complete",
        transfer_complete_joiner_gone=rf"{_DONOR}: State transfer to .*\(left the group\) complete",
        transfer_failed_joiner_gone=rf"{_DONOR}: State transfer to .*\(left the group\) failed",
        transfer_failed=rf"{_DONOR}: State transfer to \S+ {_JOINER} failed",
        script_failed="Process completed with error: wsrep_sst",
        donor_started=rf"transfer on DONOR side \((?P<script>[\w-]+) .*?--address '{_IP}",
        snapshot_cancelled="Initiating SST cancellation",
        snapshot_receiving="Proceeding with SST",
        snapshot_streaming=f"Streaming the backup to joiner at {_IP}",
        increment_received=f"IST received: {_POSITION}",
        increment_sending=rf"IST sender starting to serve {_ENDPOINT}.* sending \d+-(?P<seqno>\d+)",
        increment_awaited=r"Prepared IST receiver(?: for (?P<first_seqno>\d+)-(?P<seqno>\d+))?",
        increment_impossible="Failed to prepare for incremental state transfer",
        increment_announced="_ist received from donor",
        snapshot_bypassed="Bypassing SST",
        relay_refused="E connect.*Connection refused",
        snapshot_preparing="Preparing the backup at",
        donor_timed_out="Possible timeout in recei?ving first data from donor",
        state_never_arriving="Will never receive state",
        increment_failed=rf"IST sender failed to serve {_ENDPOINT}(?:.*?\((?P<error>[\w ]+)\))?",
    ),
    *_family(
        "identity",
        own_endpoint=(
            rf"\({_TAG}, '[^']*'\)(?=.*(?:local endpoint|own listening address).*blacklisting)"
            f".*?{_ENDPOINT}"
        ),
        own_address=f"base_host = {_IP}",
        member_listed=rf"\b(?P<index>\d+): {_UUID}, (?P<node>[\w.-]+)",
        member_count=r"members\((?P<members>\d+)\):",
        own_uuid=f"My UUID: {_UUID}",
        own_tag=rf"\({_TAG}, '{_ENDPOINT}[^']*'\) turning message relay requesting",
        own_index=r"New COMPONENT:.*my_idx = (?P<index>-?\d+)",
        state_message=rf"STATE EXCHANGE: got state msg.* from (?P<index>\d+) {_NODE}",
    ),
    *_family(
        "consistency",
        desynced=f"{_NODE} desyncs itself from group",
        resynced=f"{_NODE} resyncs itself to group",
        vote_initiated=f"{_NODE} initiates {_VOTE_PREFIX}(?P<error>.*?)(?:, Error_code:|$)",
        vote_answered=f"{_NODE} responds to {_VOTE_PREFIX}(?P<error>.*)",
        outvoted=f"on {_POSITION} is inconsistent with group",
        found_inconsistent="Inconsistency detected: Inconsistent by consensus",
        vote_won=r"Winner: (?P<code>\w+)",
        vote_recovered=rf"Recovering vote result from history: {_POSITION},(?P<code>\w*)",
        vote_recomputed=r"Recomputed vote .*New vote (?P<code>\w+) .*Old Vote: (?P<old_code>\w*)",
    ),
    *_family(
        "kubernetes",
        pod_node_name=r" NODE_NAME=(?P<node>[\w.-]+)",
        pod_address=f" NODE_IP={_IP}",
        cache_scan="GCache::RingBuffer initial scan",
        pod_view=r"=====.*View:.*own_index: (?P<index>-?\d+).*members\((?P<members>\d+)\)",
        pod_identity=(
            r"^wsrep_node_incoming_address="
            r"(?P<pod>[\w-]*)\.(?P<deployment>[\w-]*)\.(?P<namespace>[\w-]*)\."
        ),
    ),
)
