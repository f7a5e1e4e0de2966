"""Structured tables for the ``awkward`` edge-case dataset. All values are synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from math import inf, nan

# This hour does not exist in New York, the time zone of the test session.
DST_GAP_START = datetime(2025, 3, 9, 2)

STATEMENTS = [
    None,
    "",
    " \n",
    "SELECT a FROM t7 WHERE id IN (1, 2) AND s = 'x' LIMIT 5, 10",
    'select  A\nfrom T8 where id in (3) and s = "it\'s" limit 7 offset 2',
    "/* trace 9 */ SELECT * FROM `shop`.`order items` o, users AS u JOIN t ON o.a < t.a WHERE 1",
    "SELECT 'a -- b', 'c # d', 'from nowhere' FROM zürich -- trailing\nORDER BY a ASC, ascii(b)",
    "SELECT 'o\\'k', 'c:\\\\', TRUE, NULL, -1.5e3, 0xFF, x'1f' FROM products FOR UPDATE",
    "SELECT 1 FROM a UNION ALL SELECT 2 FROM a UNION ALL SELECT 3 FROM a",
    "SELECT COUNT(*) FROM (SELECT 1 FROM b) c WHERE d IN (SELECT e FROM f) GROUP BY g HAVING 1",
    "SELECT name FROM products WHERE a LIKE '%😀%' OR password = 'made-up' ORDER BY RAND()",
    "SELECT id FROM big WHERE id IN ("
    + ", ".join(map(str, range(20_000)))
    + ") AND k IN (1)",
    "SELECT /*!40001 SQL_NO_CACHE */ * FROM `t`",
    "SELECT $$",
    "SELECT 'unclosed",
    "SELECT 1\n# Time: 250301  1:00:00\nTcp port: 1\nstarted with:\n;",
    "SET timestamp=5",
    "INSERT INTO t (a) VALUES ('),(', now()), (2, 3) ON DUPLICATE KEY UPDATE a = 1",
    "replace into t values " + ", ".join(f"({n}, 'v')" for n in range(5_000)),
    "INSERT INTO feed SELECT * FROM feed JOIN orders_1 a JOIN orders_2 b",
    "UPDATE a, b SET a.x = b.x || 'y'",
    "DELETE FROM a # why\nWHERE 1",
    "CALL Refresh_2(3)",
    "use `Shop`",
    "SHOW FULL SESSION Variables LIKE 'x'",
    "administrator command: Init DB",
    "CREATE TABLE IF NOT EXISTS t9 (id int)",
    "DROP TABLE IF EXISTS a, b",
    "ALTER TABLE t DROP COLUMN c",
    "truncate t",
    "GRANT SELECT ON *.* TO 'u'@'%'",
    "CREATE USER 'u'",
    "ALTER USER 'u' PASSWORD EXPIRE",
    "select pg_terminate_backend(7), 'drop table x'",
    "COMMIT",
]
TEXTS = [
    None,
    "",
    " ",
    "plain",
    "Plain",
    ' a,"b" \t\\N\nc\r\nd ',
    "\\N",
    "é😀#",
    "null",
    '""',
]


def _generate_rows(seed: int, count: int, key: str, **choices: list) -> list[dict]:
    """Generate rows with a sequential ``key`` and other columns sampled from ``choices``."""
    choice = random.Random(seed).choice
    return [
        {key: row_id, **{name: choice(values) for name, values in choices.items()}}
        for row_id in range(1, count + 1)
    ]


def _add_duplicates(rows: list[dict]) -> list[dict]:
    return rows + rows[::-7]


def _make_timestamps(*seconds: float) -> list[datetime]:
    return [DST_GAP_START + timedelta(seconds=offset) for offset in seconds]


def _make_structs(field_names: str, *rows: tuple | None) -> list[dict | None]:
    return [row and dict(zip(field_names.split(), row, strict=True)) for row in rows]


def query_events():
    attrs = [
        ("Full_scan", "No"),
        ("Full_scan", "Yes"),
        ("db", "x"),
        (None, "y"),
        ("host", None),
    ]
    plan_rows = [
        ("t", "a,,a", "a,b,c"),
        ("t", None, "d"),
        (None, "a", "a"),
        ("u", "a,b", None),
        None,
    ]
    rows = _generate_rows(
        1,
        500,
        "event_id",
        server=["s1", "s1", "s2", ""],
        ts=[
            None,
            *_make_timestamps(0, 0, 1799.5, 3600),
            *[datetime(2025, 3, d) for d in (18, 20, 31)],
        ]
        + [datetime(2025, 4, 1)],
        cmd=["Query", "Query", "Query", "Admin"],
        arg=STATEMENTS,
        user_name=[None, "app", "App", "two words"],
        host=[None, "h1"],
        db=[None, "shop", "shop", "", "odd;\nname"],
        thread_id=[None, 7],
        query_time=[
            None,
            nan,
            inf,
            -1.0,
            0.0,
            4e-7,
            1e-6,
            0.001,
            0.0123,
            1.5,
            2.5,
            7.0,
            40.0,
        ],
        lock_time=[None, nan, 0.25],
        rows_sent=[None, 0, 1],
        rows_examined=[None, 0, 100, 9000],
        attrs=[
            None,
            [],
            _make_structs("attr val", *attrs, None, ("Tmp_table_on_disk", "Yes")),
        ],
        plan_rows=[
            None,
            [],
            _make_structs("tbl chosen_keys possible_keys", *plan_rows),
        ],
    )
    rare_queries = [
        ("a", 1.0),
        ("b", 1.0),
        ("c", 1.0),
        ("c", 3.0),
        *[("d", 2.0**n) for n in range(4)],
    ]
    for event_id, (name, seconds) in enumerate(rare_queries, start=1000):
        event = {
            "server": "quiet",
            "cmd": "Query",
            "arg": f"do {name}",
            "query_time": seconds,
        }
        rows.append({"event_id": event_id, **event})
    return _add_duplicates(rows)


def profile_docs():
    selector = {"b": {"$in": [{"Größe": 1}]}, 'a"\\': 'x":', "$or": [[{"c.d": None}]]}
    commands = [
        {},
        {"find": "c"},
        {"find": "c", "filter": selector, "sort": {"z": -1}},
        {"query": None, "filter": selector, "orderby": {"y": 1}},
        {"q": selector, "u": {"$set": {"seen": True}}},
        {"query": '{"inside": "text"}'},
        {"distinct": "c", "key": "k", "query": selector},
        {"group": {"ns": "g", "key": {"k": 1}, "cond": selector}},
        {"group": 1},
        {"aggregate": "é", "pipeline": [{"$match": selector}], "sort": {"z": 1}},
        {"explain": {"find": "c"}},
        {"zeta": 1, "alpha": "c"},
    ]
    json_strings = [
        None,
        None,
        "",
        "[1]",
        '{"a": ',
        '{"a": 1} junk',
        *map(json.dumps, commands),
    ]
    return _generate_rows(
        2,
        400,
        "profile_id",
        server=["d1"],
        ns=[None, "nodot", "db.c", "db.a.b", "db.system.profile"],
        op=[None, "query", "update", "remove", "insert", "command", "command"],
        ts=[None, *_make_timestamps(0, 1.000001, 90)],
        query_json=json_strings,
        command_json=[None] * 6 + json_strings,
        millis=[None, 0, 3, 50, 900],
        nreturned=[None, 0, 4],
        docs_examined=[None, -1, 0, 30],
        plan_summary=[None, "COLLSCAN", "IXSCAN"],
    )


def session_polls():
    def make_lock_rows(conn_id: int, *blockers: int) -> list[dict | None]:
        pending_locks = [
            (f"{conn_id}>{blocker}", None, "S", str(blocker)) for blocker in blockers
        ]
        held_locks = [(str(conn_id), "t", "X", None)] * 2
        return _make_structs(
            "lock_id tbl lock_mode waits_for", *held_locks, *pending_locks, None
        )

    # Wait-for graph: a long chain, multiple paths to a root, cycles with and without an exit,
    # a self-loop and a missing blocker.
    waits_for = {1: [], 20: [], **{conn_id: [conn_id - 1] for conn_id in range(2, 12)}}
    waits_for |= {12: [11, 2], 13: [12], 14: [13, 20, 15], 15: [14], 16: [17], 17: [16]}
    waits_for |= {18: [18], 19: [99], 21: [19]}
    choice = random.Random(3).choice
    rows = []
    for offset_s in (-10, -5, 0, 5, 10, 3600, 3605):
        for conn_id, blockers in waits_for.items():
            row = {
                "server": choice(["s1"] * 9 + ["s2"]),
                "poll_ts": _make_timestamps(offset_s)[0],
                "conn_id": conn_id,
                "user_name": choice([None, "app", "app", "backup", "system user"]),
                "host": choice([None, "h:1", "h:2", "h"]),
                "command": choice(
                    [None, "Query", "Query", "Query", "Sleep", "Binlog Dump"]
                ),
                "time_s": choice(
                    [None, 60, 300, offset_s + 100, offset_s + 99, offset_s + 98]
                ),
                "info": choice(
                    [None, "", "SELECT 1", "SELECT 1", "SELECT 1", "SELECT 2"]
                ),
                "lock_rows": choice([make_lock_rows(conn_id, *blockers)] * 30 + [None]),
            }
            rows.append(row)
    return _add_duplicates(rows)


def metric_samples():
    bucket_metric = "http_request_duration_seconds_bucket"
    partition_labels = 'partition="0",topic="t"'
    since_epoch = DST_GAP_START - datetime(1970, 1, 1)
    series = {
        ("http_requests_total", 'status="200"'): lambda n: n % 30 * 7,
        ("http_requests_total", 'method="GET",status="503"'): lambda n: n // 9,
        ("http_requests_total", 'upstream_status="500"'): lambda n: n,
        ("cache_hits_total", ""): lambda n: min(n, 9) * 5,
        ("cache_misses_total", ""): lambda n: 3,
        (bucket_metric, 'le="0.1"'): lambda n: n * 90,
        (bucket_metric, 'le="1"'): lambda n: min(n, 50) * 100,
        (bucket_metric, 'le="+Inf"'): lambda n: min(n, 90) * 100,
        (bucket_metric, 'le="soon"'): lambda n: n,
        ("replica_lag_seconds", ""): lambda n: min(n % 40 * 5, 100),
        ("heartbeat_timestamp_seconds", ""): lambda n: since_epoch.total_seconds()
        + (n - 20) * 59.9,
        ("log_end_offset", partition_labels): lambda n: n * 1000,
        ("log_end_offset", f'{partition_labels},replica="b"'): lambda n: n * 1001,
        ("committed_offset", f'group="g",{partition_labels}'): lambda n: (
            5000 if n < 40 else n * 1001 - 12000
        ),
        ("committed_offset", 'group="g",partition="9",topic="t"'): lambda n: n,
        ("disk_used_bytes", 'mount="/a"'): lambda n: 1e9 * 1.0001**n,
        ("disk_size_bytes", 'mount="/a"'): lambda n: 2e9 + n,
        ("disk_used_bytes", 'mount="/flat"'): lambda n: n % 2 * 500,
        ("disk_size_bytes", 'mount="/flat"'): lambda n: 900,
        ("disk_used_bytes", 'mount="/full"'): lambda n: 1e6 + n,
        ("disk_size_bytes", 'mount="/full"'): lambda n: 1e5,
        ("disk_used_bytes", 'mount="/unsized"'): lambda n: 1e6 + n,
    }
    choice = random.Random(4).choice
    rows = [
        {
            "instance": "i1",
            "metric": metric,
            "label_set": labels,
            "ts": _make_timestamps((minute - 20) * 60)[0],
            "reading": choice([float(reading_fn(minute))] * 30 + [None, nan, inf]),
        }
        for (metric, labels), reading_fn in series.items()
        for minute in (*range(60), *range(64, 70), *range(75, 200))
    ]
    return _add_duplicates(rows)


def trace_spans():
    parents = {("deep", 0): None, **{("deep", n): n - 1 for n in range(1, 140)}}
    parents |= {
        ("odd", 0): None,
        ("odd", 1): None,
        ("odd", 2): 2,
        ("odd", 3): 4,
        ("odd", 4): 3,
    }
    parents |= {("odd", 5): 99, ("odd", 6): 5, ("odd", 7): 1, ("rootless", 0): 1}
    parents |= {
        (f"t{t}", n): None if n == 0 else n // 3 for t in range(60) for n in range(5)
    }
    rows = _generate_rows(
        5,
        len(parents),
        "span_id",
        service=[None, "web", "web", "db"],
        span_name=[None, "get", "put"],
        start_ts=_make_timestamps(0, 0.5, 10, 10.000001, 300, 86400 * 23, 86400 * 30),
        length=[None, -5, 0, 0.2, 0.2, 1, 1.000001],
        status=[None, "error", "ERROR", *["OK"] * 7],
    )
    for row, ((trace_id, span_id), parent_id) in zip(
        rows, parents.items(), strict=True
    ):
        duration_s = row.pop("length")
        row["end_ts"] = (
            None
            if duration_s is None
            else row["start_ts"] + timedelta(seconds=duration_s)
        )
        row["parent_span_id"] = None if parent_id is None else str(parent_id)
        row.update(trace_id=trace_id, span_id=str(span_id))
    return _add_duplicates(rows)


def table_catalog():
    rng = random.Random(6)
    choice = rng.choice
    column_lists = [
        None,
        [],
        ["id"],
        ["a"],
        ["a", "b"],
        ["b", "a"],
        ["a", "id"],
        ["a", "b", "id"],
    ]

    def generate_index():
        name = choice([None, "PRIMARY", "PRIMARY", "_id_", *"abcdZ"])
        index_type = choice([None, "BTREE", "BTREE", "FULLTEXT"])
        return name, index_type, choice([None, True, False]), choice(column_lists)

    def generate_foreign_key():
        return (
            choice([None, *"fghI"]),
            choice(column_lists[4:6]),
            choice([None, "p", "p"]),
            choice(column_lists[3:6]),
        )

    columns = [
        ("Rank", "INT ZEROFILL", None, None),
        ("Rank", "ENUM('a')", "0000-00-00", "ON UPDATE now()"),
        (None, "enum('a')", None, None),
        ("fine", None, "0000-00-00 00:00:00", ""),
    ]
    rows = _generate_rows(
        6,
        120,
        "tbl",
        server=["s1", "s2", ""],
        db=["shop", "Shop", ""],
        engine=[None, "InnoDB", "InnoDB", "MyISAM"],
        tbl_collation=[None, "UTF8_bin", "utf8mb3_bin", "utf8mb4_bin"],
        row_estimate=[None, 0, 5],
        data_bytes=[None, 0, 2**30 - 1],
        index_bytes=[None, 0, 1, 1],
        updated_at=[None, datetime(2025, 1, 5), datetime(2025, 1, 5, 0, 0, 1)],
        column_defs=[
            None,
            [],
            _make_structs("col col_type col_default extra", *columns, None),
        ],
    )
    for row in rows:
        row["tbl"] = f"t_{row['tbl'] * 50}"
        indexes = _make_structs(
            "idx idx_type is_unique cols", *[generate_index() for _ in range(7)], None
        )
        foreign_keys = _make_structs(
            "fk cols parent_tbl parent_cols",
            *[generate_foreign_key() for _ in range(5)],
            None,
        )
        row.update(
            index_defs=choice([indexes] * 9 + [None]),
            fk_defs=choice([foreign_keys, foreign_keys, None]),
        )
    rows[0].update(server="s1", db="shop", tbl="t")
    return rows


def web_log():
    return _generate_rows(
        7,
        700,
        "hit_id",
        log_type=["search", "search", "detail_tab", "code_fix", "other"],
        access_ts=_make_timestamps(
            *[0] * 30, *[n * 0.35 for n in range(-9, 200)], 60, 61, 7200, 90000
        ),
        session_id=[None, "", *"abcdefghijklmnop"],
        ip=[None, "", *["crawler"] * 20, *[f"10.0.0.{n}" for n in range(11)]],
        keyword=[None, "", " ", "Bolt", " bolt ", "bölt", 'tab\t"and"\nline', "m  8"],
        status=[None, "Hit", "hit", "NotFound", "Link", "Link", "LinkCtg"],
        url=[None, "/1", "/2", "/3"],
        series_code=[None, "", "S1", "S2"],
        link_url=[None, "/1", "/2", "/4"],
        tab_name=[None, "1", "2"],
        referer_url=[None, "/1", "/3", "/4"],
        product_code=[None, "P1", "P2"],
    )


def replay_results():
    long_result = [[str(n)] for n in range(9)]
    choices = {
        "arg": ["SELECT 1", "SELECT a", "SELECT b"],
        "query_time": [
            None,
            nan,
            -1.0,
            0.0,
            1e-6,
            6e-6,
            1e-5,
            2e-5,
            10.0,
            10.1,
            10.05,
            900.0,
        ],
        "error_code": [*[None] * 5, 0, 1064],
        "warning_codes": [None, [], [None], [1, 1, 2], [2, 1], [3]],
        "result_rows": [
            None,
            [],
            [None],
            [[]],
            [[None]],
            [[""]],
            long_result,
            long_result[::-1],
            long_result[:2],
        ],
    }
    baseline_rows = _generate_rows(
        8, 300, "statement_id", run_name=["old"] * 9 + ["other"], **choices
    )
    return baseline_rows + _generate_rows(
        9, 310, "statement_id", run_name=["new"], **choices
    )


def shop_orders():
    attributes = [
        {"channel": "web", "gift": False, "weight_g": -5, "ship": {"zone": ""}},
        {
            "channel": 5,
            "gift": "true",
            "weight_g": 1.0,
            "ship": "north",
            "Channel": "x",
        },
        {"channel": None, "weight_g": "7", "ship": {"zone": {"name": "x"}}},
        {},
        [1],
    ]
    rows = _generate_rows(
        10,
        200,
        "order_id",
        customer_id=[1, 1, 2, 3, -4],
        total=[Decimal("0.00"), Decimal("-1.50"), Decimal("99999999.99")],
        status=["pending", "Pending", "paid"],
        created_at=[
            datetime(1969, 12, 31, 23, 59, 59, 500),
            datetime(2018, 3, 1),
            *_make_timestamps(0.25),
        ],
        updated_at=[None, *_make_timestamps(0)],
        email=[None, None, "", "no-at", "a@b@Mail.Example", "ü😀@x.example"],
        note=TEXTS,
        tag_list=[None, "", " , ", "Été, ,gift ,GIFT,\tx"],
        attrs_json=[
            None,
            "",
            '{"gift": true',
            '{"gift": true}}',
            *map(json.dumps, attributes),
        ],
    )
    rows[-1]["created_at"] = datetime(2015, 1, 1)
    return [{**row, "order_id": row["order_id"] ** 2 - 1500} for row in rows]


def shop_orders_replica():
    overrides = [
        {},
        {},
        {"note": None},
        {"note": ""},
        {"status": "PAID", "email": "new@x.example"},
    ]
    overrides += [
        {"updated_at": ts, "note": "x"}
        for ts in (None, *_make_timestamps(-1800, 1799.9, 1800))
    ]
    choice = random.Random(11).choice
    rows = [{**row, **choice(overrides)} for row in shop_orders()[3:]]
    return [*rows, {**rows[0], "order_id": 10**12}]


def order_messages():
    payloads = [
        {"total": 1000, "status": "paid", "email": "A@B.example"},
        {"total": 1000.004},
        {"total": 2.675, "email": "none", "created_at": "2025-03-09 02:30:00"},
        {"total": -1234.565},
        {"total": "2000"},
        {"total": None},
        [{"total": 5}],
    ]
    routing_keys = [
        "orders.paid",
        "orders",
        "orders.",
        "ordersync.paid",
        "Orders.Paid",
        "orders.paid.x",
    ]
    rows = _generate_rows(
        12,
        300,
        "log_pos",
        partition_no=[0, 1],
        message_id=[None, "", *[f"m{n}" for n in range(12)]],
        txn_id=[None, *range(30)],
        ts=_make_timestamps(0, 100, 299.999999, 300, 400, 600)
        + [datetime(2025, 3, d) for d in (15, 25)],
        routing_key=[None, "", *routing_keys, *["orders.created"] * 8],
        order_id=[None, *[n**2 - 1500 for n in range(30)], *range(9000, 9020)],
        customer_id=[None, 1, 2],
        payload=[
            None,
            None,
            "",
            '{"total": 1e4',
            '{"total": 2e3}',
            *map(json.dumps, payloads),
        ],
        failures=[None, 0, 0, 2, 3],
    )
    rows[0].update(routing_key="customers.erased", customer_id=2)
    rows[1].update(routing_key="customers.erased", customer_id=None)
    rows[2].update(routing_key="orders.bulk.deleted", txn_id=None)
    rows[3].update(
        routing_key="orders.bulk.deleted", txn_id=4, ts=datetime(2025, 3, 25)
    )
    return _add_duplicates(rows)


_PRICES = [
    None,
    nan,
    -inf,
    -3.0,
    0.0,
    1.005,
    2.675,
    1000.0,
    50_000.0,
    50_000.004,
    250_000.0,
]


def customer():
    return _generate_rows(
        13, 8, "c_custkey", c_name=[None, "Ann"], c_acctbal=[None, nan, -0.01, 0.0]
    )


def part():
    brands = [None, "A", "A", "A", "a"]
    return _generate_rows(
        14, 40, "p_partkey", p_name=[None, "nut"], p_brand=brands, p_retailprice=_PRICES
    )


def orders():
    order_dates = [
        datetime(1996, 1, 1),
        datetime(1998, 6, 30, 23),
        datetime(2000, 12, 31, 12),
    ]
    return _generate_rows(
        15,
        700,
        "o_orderkey",
        o_custkey=[None, 1, 1, 1, 2, 3, 77],
        o_orderstatus=[None, "F", *"OPOP"],
        o_totalprice=_PRICES,
        o_orderdate=[None, datetime(2001, 1, 1), *order_dates, *order_dates],
        o_orderpriority=[None, "5-LOW", *["1-URGENT", "2-HIGH"] * 2],
    )


def lineitem():
    ship_deadline = datetime(1996, 3, 31)
    rows = _generate_rows(
        16,
        200,
        "l_suppkey",
        l_orderkey=list(range(660, 720)),
        l_partkey=[None, *[1] * 20, *range(5, 45)],
        l_linenumber=[None, 1, 2],
        l_extendedprice=_PRICES,
        l_shipdate=[
            None,
            ship_deadline,
            ship_deadline + timedelta(seconds=1),
            datetime(2002, 1, 1),
        ],
    )
    return _add_duplicates(rows)
