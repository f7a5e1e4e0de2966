"""Text files for the edge-case dataset. All content, including corrupted records, is synthetic."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

LOG_BANNER = """\
/opt/db/bin/mysqld, Version: 8.0.31. started with:
Tcp port: 3306  Unix socket: /run/db.sock
Time                 Id Command    Argument
"""

SLOW_LOG = f"""\
junk above the first record;
{LOG_BANNER}# Time: 2025-03-09T04:30:00.900000+02:00
{LOG_BANNER}# User@Host: app[app] @ web.example [10.0.0.1]  Id:    69
# Query_time: 1.5  Lock_time: n/a  Rows_sent: 1  Rows_examined: 20
# Schema:   Full_scan: Yes  Filesort: No
use shop;
SET timestamp=1;
SELECT 'é😀;'
# a comment, not a header
  FROM t;
# User@Host: [] @  [10.0.0.2]
# Thread_id: 7
# Query_time: 1.5  Lock_time: 0.25
SET timestamp=1741487400;
SELECT 'other'
FROM t;
# Time: 250230  9:11:12
# Query_time: 0
# administrator command: Quit;
# Time: 250304  9:11:12
# Time: 250304 09:11:13
# Query_time: 2e-3
USE shop;
# User@Host: a[a] @ b []
# Query_time: NaN
SELECT 2;
# User@Host: a[a] @ b []
# Query_time: 1
use shop;
# User@Host: a[a] @ b []
# Query_time: 1
SELECT cut
"""

GENERAL_LOG = f"""\
{LOG_BANNER}\t\t    5 Query\tSELECT 'no database yet'
2025-03-09T02:30:00.000001Z\t    5 Connect\tapp@web.example on shop
not part of the login
250309  2:30:01\t    6 Connect\tetl@job.example on\x20
\t\t    5 Query\tSELECT a

  FROM t
\t\t    5 Connect\tAccess denied for user x@y
\t\t    5 Query\t
\t\t    6 Init DB\tops
\t\t    6 Query\tSELECT\tb
\t\t    5 Quit\t
\t\t    5 Connect\tother@web.example on\x20
\t\t    5 Query\tCOMMIT"""

BINLOG = """\
DELIMITER /*!*/;
# at 4
#250309  2:30:00 server id 1  end_log_pos 35 \tStart: binlog v 4
# at 35
#250309  2:30:01 server id 1  end_log_pos 90 CRC32 0x1f \tQuery\t\
thread_id=4\texec_time=2\terror_code=0
use `my db`/*!*/;
SET TIMESTAMP=1/*!*/;
UPDATE t
SET a = 'thread_id=9'
/*!*/;
# at 90
#251399 12:00:00 server id 1  end_log_pos 95 \tQuery\tthread_id=4\texec_time=0\terror_code=0
BEGIN
# at 95
#250309 12:00:00 server id 1  end_log_pos 99 \tQuery\tthread_id=4\texec_time=0\terror_code=0
SET TIMESTAMP=1/*!*/;
# at 99
#250309 12:00:01 server id 1  end_log_pos 120 \tXid = 77
COMMIT/*!*/;
DELIMITER ;
# End of log file
# at 120
"""

CLUSTER_LOG = """\
Aborting before any time is known
\t0: 0000000a-1111-11f0-aaaa-000000000001, undated
Winner: ffff
2025-03-09T02:30:00.000001Z 0 [Note] /bin/mysqld (mysqld 5.7.8) starting as process 4
2025-03-09T04:30:01+02:00 0 [Note] declaring 0000000a-aaaa at tcp://10.0.0.1:4567 stable
2025-03-09  2:30:02 0 [Note] New COMPONENT: primary = yes, bootstrap = no, my_idx = 0, memb_num = 2
\t0: 0000000a-1111-11f0-aaaa-000000000001, zeta
\t1: 0000000a-1111-11f0-aaaa-000000000001, alpha
\t2: 0000000b-1111-11f0-bbbb-000000000002, alpha
2025/03/09 02:30:03 forgetting 0000000a-aaaa (tcp://10.0.0.2:4567)
suspecting node: 0000000c-cccc
250309  2:59:58 Too many connections
Too many connections
250309  3:00:01 Too many connections
250230  3:00:01 Too many connections, Aborting
250309  3:01:00 Member 1.0 (zeta) requested state transfer from any. Selected 0.0 (alpha)(SYNCED)
2025-03-09T03:01:00.010000Z Shifting PRIMARY -> JOINER (TO: 1)
Shifting SYNCED -> DONOR/DESYNCED (TO: 1)
250309  3:02:00 Member 1.0 (zeta) requested state transfer from any. Selected 0.0 (alpha)(SYNCED)
2025-03-09T03:02:00.010001Z Shifting SYNCED -> DONOR/DESYNCED (TO: 1)
Member 0(alpha) initiates vote on 0000000a-1111-11f0-aaaa-000000000001:7,beef:  Gone, Error_code: 1;
Member 1(zeta) responds to vote on 0000000a-1111-11f0-aaaa-000000000001:7,0000: Success
Winner: 0000
Member 1(zeta) responds to vote on 0000000a-1111-11f0-aaaa-000000000001:8,0000: Success
Member 1(zeta) initiates vote on 0000000a-1111-11f0-aaaa-000000000001:9,cafe:  Gone, Error_code: 1;
250309  3:03:00 mysqld got signal 11 ;
select is not a statement here, nor is an offset or reset on db-1.example.com (10.0.0.300)

Select email FROM users
  WHERE email = 'someone@mail.example'
  AND id IN (4, 60);
COMMIT;
slow apply of: update t SET a = 'made-up secret' WHERE id = 4
DROP TABLE cut_off_7
  at the end of the file
"""

ENGINE_STATUS = """\
------------------------
LATEST FOREIGN KEY ERROR
------------------------
250309  2:30:00 Transaction 5:
no parent row\x20

------------------------
LATEST DETECTED DEADLOCK
------------------------
2025-03-09 02:30:01 0x7f
*** (1) TRANSACTION:
TRANSACTION 31, ACTIVE 2 sec fetching rows
MySQL thread id 7, OS thread handle 1, query id 10 job.example 10.0.0.7 etl updating
SELECT a FROM t1
\tWHERE id IN (9)   AND s = 'y' LIMIT 1
*** (1) HOLDS THE LOCK(S):
TABLE LOCK table `shop`.`t1` trx id 31 lock mode AUTO-INC
*** (2) TRANSACTION:
TRANSACTION 32, ACTIVE 0 sec
MySQL thread id 8, OS thread handle 1, query id 11 10.0.0.8 app Sending data
*** (2) HOLDS THE LOCK(S):
RECORD LOCKS space id 9 index PRIMARY of table `shop`.`t1` trx id 32 lock mode S
*** (2) WAITING FOR THIS LOCK TO BE GRANTED:
RECORD LOCKS space id 9 index `by_a` of table `shop`.`t2` trx id 32 lock_mode X waiting
*** (3) TRANSACTION:
TRANSACTION 33, ACTIVE 1 sec
*** WE ROLL BACK TRANSACTION (2)
------------
TRANSACTIONS
------------
"""

TCP_DUMP = """\
capture started
2025-03-09 02:30:00.000000 IP 10.1.0.1.3306 > 10.0.0.1.1: tcp 9
2025-03-09 02:30:01.000000 IP 10.0.0.1.1 > 10.1.0.1.3306: tcp 9
2025-03-09 02:30:02.000000 IP 10.0.0.1.1 > 10.1.0.1.3306: tcp 0
2025-03-09 02:30:03.000000 IP 10.0.0.2.1 > 10.1.0.1.3306: tcp 9
2025-03-09 02:30:04.000000 IP 10.1.0.1.3306 > 10.0.0.2.1: tcp 9
2025-03-09 02:30:05.000000 IP 10.0.0.2.1 > 10.1.0.1.13306: tcp 9
2025-03-09 02:30:30.000000 IP 10.1.0.1.3306 > 10.0.0.1.1: tcp 9
2025-03-09 02:30:29.000000 IP 10.1.0.1.3306 > 10.0.0.1.1: tcp 9
2025-03-09 02:30:41.000000 IP 10.0.0.1.1 > 10.1.0.1.3306: tcp 9
2025-03-09 02:30:40.500000 IP 10.1.0.1.3306 > 10.0.0.1.1: tcp 9
2025-03-09 02:31:00.000000 IP 10.0.0.2.1 > 10.1.0.1.3306: tcp 9
2025-03-09 02:31:00.000000 IP 10.1.0.1.3306 > 10.0.0.2.1: tcp 9
2025-03-09 02:31:01.000000 IP 10.0.0.2.1 > 10.1.0.1.3306: tcp 9
"""

DISK_SAMPLES = """\
8 0 sda 1 1 1 1 1 1 1 1 1 1 1
TS 1741487400.25 any text
8 0 sda 10 1 80 10 10 1 80 10 5 10 10
8 1 sdb 10 1 80 10 10 1 80 10 2 10 10 4 0 0 0
TS 1741487405.5
8 0 sda 30 6 880 70 25 1 480 40 0 90 200 0 0 0 0 0 0
8 1 sdb 10 1 80 10 12 1 80 10 0 19 30 4 0 0 0
8 1 sdb 99 9 99 99 99 9 99 99 0 99 99 4 0 0 0
8 0 sda 1 2 3
TS 1741487410
8 0 sda 30 6 880 70 25 1 480 40 3 90 260
8 1 sdb 99 9 99 99 99 9 99 99 0 99 99 3 0 0 0
TS 1741487415
8 0 sda 1 1 1 1 1 1 1 1 0 1 1
8 1 sdb 99 9 99 99 99 9 99 99 0 99 many 3 0 0 0
"""

STATUS_COUNTER_DUMPS = [
    "+--+\n| Variable_name | Value |\n+--+\n| Uptime | 10 |\n| Hits | 5 |\n| Hits | ON |\n+--+\n",
    "Variable_name\tValue\nUptime\t0\nHits\t 9 \nHits\t2\nhits\t1\nCipher\t\n",
    "*** 1. row ***\nVariable_name: Hits\n        Value: 40\n*** 2. row ***\nVariable_name: Cut\n",
]

OPTION_FILES = [
    """\
port = 1
[mysqld]
  max-connections\t= 10
max_connections = 1001  # the last one wins
innodb_buffer_pool_size = "128m" # quoted
innodb_lock_wait_timeout=51
innodb_log_buffer_size = 65MB
tmp_table_size = 1K
init_connect = 'SET @a=1 # kept'
sql_mode = B,a
datadir = /data/
long_query_time = 1.50
slow_query_log = ON
skip-name-resolve # bare
; port = 2
!include other.cnf
= nameless
time_format = a
[client]
port = 3
[mysqld]
port = 4
""",
    """\
[mysqld]
max_connections = many
sql_mode = A,b
datadir = /data
long_query_time = 1.5
slow_query_log = yes
port = 3307
time_format = b
""",
]

SQL_SCRIPT = """\
-- first; second
CREATE TABLE tree (id INT, parent_id VARCHAR(9) NOT NULL REFERENCES tree(id), phone1 FLOAT);;

create   table
user_attributes(k ENUM('a;b'), pwd TEXT, INDEX a, INDEX b, INDEX c, INDEX d, PRIMARY KEY (k));
CREATE INDEX i ON t (a); ALTER TABLE t ADD image_path VARCHAR(9)
"""

APP_LOG = """\
{"timestamp": "2025-03-09T04:30:00+02:00", "level": "ERROR", "message": "Lock TIMEOUT\\n\\u00e9"}
{"timestamp": 5, "level": "ERROR", "message": "x_deadlock", "service": 1, "duration_ms": "slow"}
{"level": "ERROR", "message": "deadlock", "error": "E_1", "duration_ms": 7, "service": "cart"}
{"level": "ERROR", "message": "timeouts"}
{"level": "ERROR", "message": "timeout, Retry queued"}
{"level": "error", "message": "timeout"}
{"level": "ERROR", "message": "timeout"} junk
{"level": "ERROR", "message": "timeout"

["timeout"]
"""

STACK_DUMP = """\
#0  before_any_thread ()
Thread 2 (LWP 2):
#0  0x00ff in wait@@LIB_2.3 () from libsys.so
#1  Tree<Key<long>>::seek<int> (this=<optimized out>)
junk
#2  0x00ff in ?? ()
Thread 1 (LWP 1):
Thread 0 (LWP 0):
#0  main ()
"""

SYSCALL_TRACE = """\
COMMAND PID USER FD TYPE DEVICE SIZE NODE NAME
mysqld 1 db cwd DIR 8,0 4096 2 /data
mysqld 1 db mem REG 8,0 1 3 /lib/libsys.so
mysqld 1 db 3uW REG 8,0 1 4 /data/redo log
mysqld 1 db 9u IPv4 77 0 TCP *:3306
Process 1 attached
[pid 1] pread64(3, <unfinished ...>
[pid 2] pread64(4, <unfinished ...>
[pid 3] open("./t.ibd", <unfinished ...>
[pid 3] <... open resumed> ) = 4 <0.5>
[pid 1] <... pread64 resumed> ) = 512 <0.25>
[pid 2] <... pread64 resumed> ) = -1 <0.125>
[pid 4] <... fsync resumed> ) = 0 <0.5>
[pid 1] open("/absent", O_RDWR) = -1 <0.5>
[pid 1] close(3) = 0 <0.5>
[pid 1] write(3, "a) = 1 <9>", 8) = 8 <0.5>
[pid 1] open("/tmp/other", O_RDWR) = 3 <0.5>
[pid 1] lseek(3) = 4096 <0.5>
[pid 1] futex(3) = 0 <0.5>
[pid 1] write(9, 0x1, 8) = 8 <0.5>
"""

INCIDENTS_CSV = "\r\n".join(
    [
        "Incident Id,Service,Severity,Started At,Detected At,Acknowledged At,Mitigated At,"
        "Resolved At,Users Affected,Summary",
        'I1,cart,SEV1,2025-03-09 02:30:00,2025-03-09T02:40:00Z,250309  2:35:00,,1741490000,10,"a, '
        '""b""\nc\\"',
        "I2,cart,SEV1,250309 2:30:00,2025-02-30 00:00:00,soon,2025-03-09,250310 10:00:00,"
        "many, pad ",
        'I2,cart,SEV1,250311 02:30:00,,,,,15,""',
        "I3,,SEV2,1741490000,,,,,-4,é😀",
        "I4,web,SEV2,1741490000,,,,,,",
        "",
        ",cart,SEV1,,,,,,1,no id",
        "I5,cart,SEV1",
        "I6,cart,SEV1,,,,,,1,one field,too many",
        "",
    ]
)


def _slice_lines(text: str, start: int | None, end: int | None) -> str:
    return "".join(text.splitlines(keepends=True)[start:end])


def collected_files() -> list[dict]:
    """Return complete, duplicate, truncated, empty and null versions of each sample, plus variants."""
    samples = {
        "slow": SLOW_LOG,
        "general": GENERAL_LOG,
        "binlog": BINLOG,
        "cluster": CLUSTER_LOG,
        "status": ENGINE_STATUS,
        "tcp": TCP_DUMP,
        "disk": DISK_SAMPLES,
        "counters": STATUS_COUNTER_DUMPS[0],
        "sql": SQL_SCRIPT,
        "app": APP_LOG,
        "stacks": STACK_DUMP,
        "syscalls": SYSCALL_TRACE,
        "incidents": INCIDENTS_CSV,
    }
    special_char_server = "nœud 2/*,~%+"
    files = [
        (kind, server, 0, body)
        for kind, text in samples.items()
        for server, body in [
            ("a", text),
            ("a", text),
            (special_char_server, _slice_lines(text, 0, -2)),
        ]
        + [("a", ""), ("a", None)]
    ]
    files += [
        ("counters", "a", day_offset, text)
        for day_offset, text in enumerate(STATUS_COUNTER_DUMPS)
    ]
    files += [
        ("status", "cut", 0, _slice_lines(ENGINE_STATUS, 0, end))
        for end in (9, 13, 16, 23)
    ]
    shutdown_line = "250309  9:00:00 mysqld: Shutdown complete\n"
    files += [
        ("cluster", "a", 0, _slice_lines(CLUSTER_LOG, 9, 14)),
        ("cluster", "", 0, _slice_lines(CLUSTER_LOG, 3, 5)),
    ]
    files += [("cluster", "a", 0, _slice_lines(CLUSTER_LOG, 11, 20) + shutdown_line)]
    files += [
        ("cnf", "a", 1, OPTION_FILES[0]),
        ("cnf", "a", 0, OPTION_FILES[1]),
        ("cnf", "a", 2, None),
    ]
    files += [
        ("cnf", special_char_server, 0, OPTION_FILES[0]),
        ("cnf", special_char_server, 0, OPTION_FILES[1]),
    ]
    files += [("cnf", "A emptied", 0, OPTION_FILES[1]), ("cnf", "A emptied", 1, "")]
    return _build_file_rows(files)


def settings_files() -> list[dict]:
    """Return each kind of settings dump, older and empty versions, and a mismatched option file."""
    settings = [
        ("datadir", "/data/", "/data"),
        ("socket", "/data/db.sock", "./db.sock"),
        ("pid_file", "/run/db.pid", "db.pid"),
        ("log_bin", "ON", "/logs/bin"),
        ("log_error", "", "error.log"),
        ("long_query_time", "2.000000", "2"),
        ("sql_mode", "B,A", "a,b"),
        ("read_only", "OFF", ""),
        ("time_format", "%H | %i", "other"),
        (
            "wsrep_provider_options",
            "cache = 128M; a=b=c; =x; junk;",
            "'cache=1G;a=b=c'",
        ),
    ]
    runtime_variables = [
        ("Variable_name", "Value"),
        *(setting[:2] for setting in settings),
    ]
    runtime_variables += [("max_connections", "2000")]
    table_dump = "".join(f"| {name} | {value} |\n" for name, value in runtime_variables)
    tsv_dump = "".join(
        f"{name}\t{value}\n" for name, value in [*runtime_variables, ("log_bin", "OFF")]
    )
    option_file = "[mysqld]\n" + "".join(
        f"{name} = {value}\n" for name, _, value in settings
    )
    help_output = (
        "Usage\n--port=#\n\n----- ---\nlog-error\nlog-slow (No default value)\nskip-x\ndebug\n"
        "size  4M # note\n  indented 1\nname 'a # b'\nsize 5K\n\nafter 1\n-- --\nagain 2\n"
    )
    defaults = "note\n--a-b=1\n--flag\n--a_b=2G\n--empty=\n--\n--wsrep-provider-options=p=1;q=\n"
    files = [
        ("variables", "a", 1, table_dump),
        ("variables", "a", 0, tsv_dump),
        ("variables", "a", 2, ""),
    ]
    files += [
        ("variables", "b", 0, table_dump),
        ("variables", "b", 0, tsv_dump),
        ("help", "b", 0, None),
    ]
    files += [
        ("cnf", "a", 0, option_file),
        ("cnf", "b", 0, option_file),
        ("cnf", "c", 0, option_file),
    ]
    files += [
        ("help", "a", 0, help_output),
        ("help", "c", 0, help_output),
        ("help", "c", 1, "\n"),
    ]
    return _build_file_rows([*files, ("defaults", "a", 0, defaults)])


def node_logs() -> list[dict]:
    """Return host logs and JSON-wrapped pod logs with overlapping state transfers and timestamp ties."""

    def format_transfer_request(joiner: str, donor: str) -> str:
        return f"Member 1.0 ({joiner}) requested state transfer. Selected 0.0 ({donor})(SYNCED)"

    def format_transfer_result(donor: str, joiner: str, status: str) -> str:
        return f"0.0 ({donor}): State transfer to 1.0 ({joiner}) {status}."

    messages_by_second = [
        [
            format_transfer_request("j", "d"),
            "Proceeding with SST",
            format_transfer_result("d", "j", "failed"),
        ],
        ["IST sender starting", "Prepared IST receiver for 0-5"],
        [
            format_transfer_result("d", "j", "complete"),
            format_transfer_result("d", "j", "failed"),
            "Bypassing SST",
        ],
        [format_transfer_request("j", "d"), format_transfer_request("k", "e")],
        ["Prepared IST receiver for 3-5"],
        [
            format_transfer_request("k", "d"),
            format_transfer_result("d", "j", "complete"),
            "Proceeding with SST",
        ],
        [format_transfer_result("e", "left the group", "complete")],
    ]
    lines = [
        f"2025-03-09T02:30:0{second}Z {message}\n"
        for second, messages in enumerate(messages_by_second)
        for message in messages
    ]
    pod_header = "+ NODE_NAME=p-0.x\n+ NODE_IP=10.0.0.1\n\nwsrep_node_incoming_address=p-0.db.ns.svc:1\n"
    json_records = [
        {"log": "".join(lines[:4]) + "\nundated é\n", "file": "/var/error.log"}
    ]
    json_records += [
        {"log": ""},
        {"log": 5},
        *({"log": line, "file": 7} for line in lines[4:]),
    ]
    pod_log = (
        pod_header
        + "".join(json.dumps(record) + "\n" for record in json_records)
        + '{"log":"cu\n+ NODE_IP=\nend'
    )
    host_log = format_transfer_request("undated", "d") + "\n" + "".join(lines)
    files = [
        ("cluster", "a", 0, host_log),
        ("cluster", "a", 0, _slice_lines(host_log, 0, 10)),
    ]
    return _build_file_rows(
        [*files, ("pod", "p", 0, pod_log), ("pod", "p", 0, ""), ("pod", "q", 0, None)]
    )


def _build_file_rows(files: list[tuple]) -> list[dict]:
    return [
        {
            "file_id": file_id,
            "cluster_name": "c,1",
            "server": server,
            "kind": kind,
            "file_path": f"../{kind}",
            "collected_at": datetime(2025, 3, 9, 2, 30, 0, 1)
            + timedelta(days=day_offset),
            "body": body,
        }
        for file_id, (kind, server, day_offset, body) in enumerate(files, start=-1)
    ]
