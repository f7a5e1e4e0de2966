"""Test column expressions against hand-computed expected values."""

from __future__ import annotations

import math
import time
from datetime import datetime
from functools import partial
from itertools import islice, product

import pytest

from fleetlens.functions import histograms, json_values, sql_text, times
from fleetlens.functions.search import matches_words
from fleetlens.operators import digest
from fleetlens.streaming.messages import matches_topic


@pytest.fixture
def check(evaluate):
    def assert_cases(expression, cases, data_type="string"):
        assert (
            dict(zip(cases, evaluate(expression, cases, data_type), strict=True))
            == cases
        )

    return assert_cases


def test_fingerprints(check):
    cases = {
        "SELECT a FROM t7 WHERE id IN (1, 2) AND s = 'x' LIMIT 5, 10": (
            "select a from t? where id in(?+) and s = ? limit ?"
        ),
        "INSERT INTO t (a) VALUES (1), (2)": "insert into t (a) values(?+)",
        "CALL Refresh(3)": "call refresh",
        "USE shop": "use ?",
        "administrator command: Ping": "administrator command: Ping",
        "/* c */ SELECT /*!5 hint */ NULL, True -- why\n, 'it\\'s'": "select /*!? hint */ ?, ? , ?",
        "SELECT 1 UNION SELECT 2 UNION SELECT 3": "select ? /*repeat union*/",
        "SELECT q asc FROM t ORDER BY m ASC, n DESC, o ASC": (
            "select q asc from t order by m, n desc, o"
        ),
        "(SELECT q LIMIT 1) LIMIT 2 OFFSET 3": "(select q limit ?) limit ? offset ?",
        "SELECT nullif(untrue, isnull)": "select nullif(untrue, isnull)",
        None: None,
    }
    check(sql_text.fingerprint, cases)


def test_fingerprint_handles_malformed_sql(check, evaluate):
    # Synthetic malformed statements.
    cases = {
        "": "",
        " \t\v\f\r\n": "",
        "q\tz  y \n w": "q z y w",
        "q -/* joined */- gone": "q",
        "q # gone\n'open /* z": "q 'open /* z",
        "\"it's\" 'q\\\\' \\z": "? ? \\z",
        "-fALSE tRUE frue talse true_ 'rue": "?? ? frue talse true_ 'rue",
        "x b . xx1f b.5 0x-": "x b . x? b? ?",
        "IN(1),(2) VALUE (3) min(4) vn(5) ialue(6)": "in(?+) value(?+) min(?) vn(?) ialue(?)",
    }
    check(sql_text.fingerprint, cases)
    check(
        partial(sql_text.fingerprint, keep_embedded_numbers=True),
        {"q1-2 x1 .5": "q1? x1 ?"},
    )
    fingerprints = evaluate(
        lambda raw: sql_text.fingerprint(raw.cast("string")), [b"Q\xff"], "binary"
    )
    assert fingerprints == ["q�"]


def test_truncates_only_multi_row_inserts(check):
    nested = "INSERT INTO t VALUES (NOW(), (SELECT max(id) FROM u))"
    upsert = "INSERT INTO t VALUES (1) ON DUPLICATE KEY UPDATE q=IF((q>1),(z),0)"
    set_upsert = "INSERT INTO t SET q=1 ON DUPLICATE KEY UPDATE q=IF(VALUES(q),(z),0)"
    multi_row = (
        "INSERT INTO t VALUES (g((q), ('),(')), 1) , (2, 3) ON DUPLICATE KEY UPDATE q=1"
    )
    cases = {
        nested: "insert into t values (now(), (select max(id) from u))",
        upsert: "insert into t values(?+) on duplicate key update q=if((q>?),(z),?)",
        set_upsert: "insert into t set q=? on duplicate key update q=if(values(q),(z),?)",
        multi_row: "insert into t values (g((q), (?)), ?)",
        "INSERT INTO t VALUES (g(q), (z": "insert into t values (g(q), (z",
    }
    check(sql_text.fingerprint, cases)
    compacted = multi_row.replace(" , (2, 3) ", " /*... omitted ...*/")
    check(
        sql_text.compact_statement,
        {text: text for text in cases} | {multi_row: compacted},
    )


def test_collapses_only_identical_union_branches(check):
    distinct_unions = [
        "select id from orders union select id from orders_archive",
        "select id from t union select id from t where q = z",
        "select q from (select id from t) z union select id from t",
    ]
    cases = {
        "select q from t union all select q from t union all select q from tt": (
            "select q from t /*repeat union all*/ union all select q from tt"
        ),
        "insert into z select q from t union select q from t order by q": (
            "insert into z select q from t /*repeat union*/ order by q"
        ),
        "select * from (select (select q) union select (select q)) z": (
            "select * from (select (select q) /*repeat union*/) z"
        ),
    }
    check(sql_text.fingerprint, {text: text for text in distinct_unions} | cases)


def test_fingerprint_scales_linearly_with_distinct_union_branches(evaluate):
    names = ("".join(letters) for letters in product("ghijklmnopqrstuvwyz", repeat=4))
    statement = " union ".join(
        f"select q from z_{name}" for name in islice(names, 30_000)
    )
    start_time = time.monotonic()
    assert evaluate(sql_text.fingerprint, [statement]) == [statement]
    assert time.monotonic() - start_time < 30


def test_fingerprint_options(check):
    fingerprint_with_numbers = partial(sql_text.fingerprint, keep_embedded_numbers=True)
    check(
        fingerprint_with_numbers,
        {"SELECT q FROM t7 WHERE q = 7": "select q from t7 where q = ?"},
    )
    check(
        partial(sql_text.fingerprint, fold_md5=True),
        {f"DROP t_{'fe12' * 8}": "drop t_?"},
    )


def test_processes_multi_megabyte_statement_in_full(evaluate):
    statement = f"SELECT '{'#' * 10**6}' FROM t WHERE q IN ({'1,' * 10**6}2) AND z IN (SELECT z FROM u)"
    expected = "select ? from t where q in(?+) and z in (select z from u)"
    assert evaluate(sql_text.fingerprint, [statement]) == [expected]
    assert evaluate(sql_text.statement_label, [statement]) == ["SELECT t u"]
    assert (
        "omitted 999981 items" in evaluate(sql_text.compact_statement, [statement])[0]
    )


def test_extracts_table_names(check):
    cases = {
        "SELECT 'from x' FROM a AS p, `d b`.c q JOIN (SELECT 1 FROM e) f": [
            "a",
            "d b.c",
            "e",
        ],
        "INSERT INTO a (x) VALUES (1) ON DUPLICATE KEY  UPDATE x = 1, y = 2": ["a"],
        "CREATE TABLE IF NOT EXISTS a (x int) -- from b": ["a"],
        "SELECT valid_from, updated": [],
        "UPDATE LOW_PRIORITY IGNORE a SET x = 1": ["a"],
        "SELECT x FROM a FOR UPDATE SKIP LOCKED": ["a"],
        "LOAD DATA INFILE 'x' INTO TABLE a": ["a"],
        "INSERT INTO table_a SELECT x FROM ignored": ["table_a", "ignored"],
        "LOCK TABLES a AS p READ LOCAL, b WRITE, c LOW_PRIORITY WRITE, d READ": list(
            "abcd"
        ),
    }
    check(
        lambda text: sql_text.extract_table_names(
            sql_text.strip_strings_and_comments(text)
        ),
        cases,
    )


def test_statement_labels(check):
    cases = {
        "insert into feed select * from orders_1 join orders_2": "INSERT SELECT feed orders_?",
        "SELECT 1 FROM a UNION SELECT 2 FROM b FOR UPDATE": "SELECT UNION a b",
        "show full columns from a": "SHOW COLUMNS",
        "/* x */ drop  table a": "DROP TABLE a",
        "administrator command: Init DB": "ADMIN INIT DB",
        "explain": "",
    }
    check(sql_text.statement_label, cases)


def test_parses_all_log_timestamp_formats(check):
    timestamp = datetime(2025, 3, 9, 2, 30, 5)
    cases = {
        "2025-03-09T02:30:05.000123Z x": timestamp.replace(microsecond=123),
        "2025-03-09T08:00:05+05:30": timestamp,
        "2025-03-08T23:00:05-03:30": timestamp,
        "2025-03-09  2:30:05": timestamp,
        "2025/03/09 02:30:05": timestamp,
        "250309  2:30:05": timestamp,
        "250230  2:30:05": None,
        "at 2025-03-09 02:30:05": None,
    }
    check(times.parse_log_time, cases)


def test_time_buckets_are_epoch_aligned_including_before_1970(check):
    cases = {
        datetime(2025, 3, 9, 2, 59, 59, 999999): datetime(2025, 3, 9, 2),
        datetime(1969, 12, 31, 23, 59, 59): datetime(1969, 12, 31, 23),
    }
    check(lambda ts: times.time_bucket_start(ts, times.HOUR), cases, "timestamp_ntz")


@pytest.mark.parametrize(
    "bound",
    [
        "2d",
        "48h",
        "2880m",
        1741046400,
        "250304",
        "250304  0:00:00",
        "2025-03-04T02:00+02:00",
    ],
)
def test_resolves_time_bounds(bound):
    assert times.resolve_time_bound(bound, now=datetime(2025, 3, 6)) == datetime(
        2025, 3, 4
    )


def test_histogram_bucket_lower_bound_is_inclusive(check):
    edge = histograms.MIN_TIME * histograms.BUCKET_GROWTH_FACTOR
    cases = {
        0.0: -1,
        9e-7: -1,
        1e-6: 0,
        math.nextafter(edge, 0): 0,
        edge: 1,
        1e300: 998,
    }
    check(histograms.time_bucket, cases, "double")


def test_latency_stats_are_exact_for_two_calls(spark):
    calls_df = spark.createDataFrame(
        [(1.0, None), (3.0, None)], "query_time double, ts timestamp_ntz"
    )
    stat_columns = digest.median_time(), digest.p95_time(), digest.stddev_time()
    row = digest.build_latency_digest(calls_df, []).select(*stat_columns).first()
    assert tuple(row) == pytest.approx((2, 3, math.sqrt(2)))


def test_parses_only_single_complete_json_object_regardless_of_session_config(spark):
    strict_session = spark.newSession()
    strict_session.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    invalid = [
        '{"a": 1}}',
        "{} {}",
        "{},{}",
        "[{}]",
        "",
        '{},"x":{}',
        '{"a":1}},{"v":{}',
        "{}]}",
    ]
    cases = dict.fromkeys(invalid, False) | {
        ' {"a": {}} ': True,
        '{"a": 1, "a": 2}': True,
    }
    text_df = strict_session.createDataFrame([(text,) for text in cases], "text string")
    parsed_df = json_values.with_json_object(text_df, "text", "body")
    assert (
        dict(parsed_df.select("text", parsed_df["body"].isNotNull()).collect()) == cases
    )


def test_word_search(check):
    search = partial(matches_words, every=["Lock", "wait"], none=["retry"])
    check(search, {"LOCK_wait!": True, "lock waits": False, "lock wait, retry": False})


def test_topic_wildcards(check):
    cases = {"a.b.z": True, "a..z": True, "a.b.c.d.z": True, "a.z": False, None: False}
    check(partial(matches_topic, pattern="a.*.#.z"), cases)
