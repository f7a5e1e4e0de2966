"""Reference models for the catalog, option file and SQL script audits, and for table checksums."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from datetime import datetime
from itertools import dropwhile, takewhile

from tests.models.common import load_files, is_digits, micros, squeeze
from tests.support import distinct_rows, group_by_key


def _get_constraint_strength(index, indexes):
    unique_keys = [
        set(key["cols"])
        for key in indexes
        if key["is_unique"] or key["idx"] == "PRIMARY"
    ]
    if index["idx"] == "PRIMARY":
        return 2
    return int(
        bool(index["is_unique"])
        and not any(key < set(index["cols"]) for key in unique_keys)
    )


def _find_covering_indexes(index, indexes):
    def priority(candidate):
        return (
            -_get_constraint_strength(candidate, indexes),
            -len(candidate["cols"]),
            candidate["idx"],
        )

    columns = index["cols"]
    is_fulltext = index["idx_type"] == "FULLTEXT"
    for other in sorted(indexes, key=priority):
        if is_fulltext:
            is_covered = set(columns) == set(other["cols"])
        elif _get_constraint_strength(index, indexes) == 1:
            is_covered = columns == other["cols"]
        else:
            is_covered = columns == other["cols"][: len(columns)]
        is_compatible_type = (other["idx_type"] == "FULLTEXT") == is_fulltext
        if is_covered and is_compatible_type and priority(other) < priority(index):
            yield other


def redundant_indexes(data_dir):
    for table in distinct_rows(data_dir, "table_catalog"):
        valid_defs = [
            d
            for d in table.index_defs or []
            if d and d["idx"] is not None and d["cols"]
        ]
        indexes = {index["idx"]: index for index in reversed(valid_defs)}
        pk_columns = indexes.get("PRIMARY", {}).get("cols")
        for name, index in indexes.items():
            index_key = (table.server, table.db, table.tbl, name)
            columns = index["cols"]
            if covering_index := next(
                _find_covering_indexes(index, indexes.values()), None
            ):
                is_exact = len(covering_index["cols"]) == len(columns)
                yield *index_key, "exact" if is_exact else "prefix", covering_index[
                    "idx"
                ]
            elif (
                pk_columns
                and table.engine == "InnoDB"
                and index["idx_type"] != "FULLTEXT"
            ):
                if (
                    len(columns) > len(pk_columns)
                    and columns[-len(pk_columns) :] == pk_columns
                ):
                    yield *index_key, "clustered", "PRIMARY"


def duplicate_foreign_keys(data_dir):
    for table in distinct_rows(data_dir, "table_catalog"):
        valid_defs = [
            fk for fk in table.fk_defs or [] if fk and None not in fk.values()
        ]
        retained_fks = {}
        for name, fk in sorted({fk["fk"]: fk for fk in reversed(valid_defs)}.items()):
            dedup_key = (
                fk["parent_tbl"],
                ",".join(sorted(fk["cols"])),
                *sorted(fk["parent_cols"]),
            )
            if retained_fks.setdefault(dedup_key, name) != name:
                yield table.server, table.db, table.tbl, name, retained_fks[
                    dedup_key
                ], *dedup_key[:2]


def _parse_option_value(text):
    quoted = re.fullmatch(r"""(?:'(.*?)'|"(.*?)")\s*(?:#.*)?""", text)
    value = quoted[1] or quoted[2] or "" if quoted else text.partition("#")[0].strip()
    if size := re.fullmatch(r"([0-9]+)([kmgt])b?", value.lower()):
        return str(int(size[1]) << 10 * (1 + "kmgt".index(size[2])))
    return value


def _load_settings(data_dir, table="collected_files"):
    """Map each (cluster, server) to the [mysqld] options in its latest option file."""
    files = sorted(
        load_files(data_dir, "cnf", table), key=lambda pair: pair[0].collected_at
    )
    settings = {}
    for file, lines in {file.server: (file, lines) for file, lines in files}.values():
        lines = [*(line.strip() for line in lines), "[mysqld]"]
        section = takewhile(
            lambda line: line[:1] != "[", lines[lines.index("[mysqld]") + 1 :]
        )
        for line in section:
            name, _, value = line.partition("=")
            name = name.partition("#")[0].strip().replace("-", "_")
            if name and line[0] not in "#;!":
                options = settings.setdefault((file.cluster_name, file.server), {})
                options[name] = _parse_option_value(value.strip())
    return settings


def config_ingest(data_dir):
    for (cluster, server), options in _load_settings(data_dir).items():
        yield from ((server, name, cluster, value) for name, value in options.items())


def _normalize_value(name, value):
    value = value.lower()
    if name == "long_query_time" and re.fullmatch(r"[0-9]*\.?[0-9]+", value):
        return float(value)
    boolean_aliases = {
        "on": "1",
        "yes": "1",
        "true": "1",
        "off": "0",
        "no": "0",
        "false": "0",
    }
    value = boolean_aliases.get(value, value)
    return sorted((value.removesuffix("/") if name == "datadir" else value).split(","))


def config_drift(data_dir):
    ignored = {
        "date_format",
        "datetime_format",
        "time_format",
        "timestamp",
        "ft_stopword_file",
    }
    settings = {
        node: options
        for node, options in _load_settings(data_dir).items()
        if set(options) - ignored
    }
    for (cluster, server), actual in settings.items():
        baseline_server = min(
            name for other_cluster, name in settings if other_cluster == cluster
        )
        baseline = settings[cluster, baseline_server]
        for name in (actual.keys() | baseline.keys()) - ignored:
            finding = (
                "missing"
                if name not in actual
                else "extra" if name not in baseline else "differs"
            )
            in_both = finding == "differs"
            if not in_both or _normalize_value(name, actual[name]) != _normalize_value(
                name, baseline[name]
            ):
                yield server, name, cluster, baseline_server, finding, baseline.get(
                    name
                ), actual.get(name)


def _parse_variable_listing(lines):
    for line, next_line in zip(lines, [*lines[1:], ""]):
        if line.startswith("|") and line.rstrip().endswith("|"):
            yield line.strip()[1:-1].partition("|")[::2]
        elif line.strip().startswith("Variable_name:") and next_line.strip().startswith(
            "Value:"
        ):
            yield line.partition(":")[2], next_line.partition(":")[2]
        elif "\t" in line:
            yield line.partition("\t")[::2]


def _parse_dump(kind, lines):
    if kind == "variables":
        pairs = [
            (name.strip(), value.strip())
            for name, value in _parse_variable_listing(lines)
        ]
        return dict(pair for pair in pairs if pair != ("Variable_name", "Value"))
    if kind == "help":
        table_lines = list(
            dropwhile(lambda line: not re.fullmatch("-+ -+", line), lines)
        )[1:]
        pairs = [line.partition(" ")[::2] for line in takewhile(str.strip, table_lines)]
    else:
        pairs = [
            line[2:].partition("=")[::2] for line in lines if line.startswith("--")
        ]
    options = {}
    for name, value in pairs:
        name = name.partition("#")[0].strip().replace("-", "_")
        is_flag = name.startswith(("log", "skip", "ignore")) and name != "log_error"
        fallback = "ON" if kind == "defaults" else "OFF" if is_flag else ""
        options[name] = (
            _parse_option_value(value.strip()).replace("(No default value)", "")
            or fallback
        )
    return options


def _expand_provider_options(options):
    expanded = {}
    for name, value in options.items():
        is_list = name == "wsrep_provider_options" and value
        parts = [
            map(str.strip, part.split("=", 1))
            for part in value.split(";")
            if "=" in part
        ]
        expanded.update(parts if is_list else {name: value})
    return {name: value for name, value in expanded.items() if name}


def variable_dump_ingest(data_dir):
    for kind in ("variables", "help", "defaults"):
        files = sorted(
            load_files(data_dir, kind, "settings_files"),
            key=lambda f: f[0].collected_at,
        )
        for file, lines in {
            file.server: (file, lines) for file, lines in files if lines
        }.values():
            for name, value in _expand_provider_options(
                _parse_dump(kind, lines)
            ).items():
                yield file.server, kind, name, file.cluster_name, value


def _resolve_option(name, options):
    value = options[name]
    datadir = options.get("datadir")
    path_options = (
        "general_log_file",
        "log_error",
        "pid_file",
        "slow_query_log_file",
        "socket",
    )
    if name in path_options and datadir and value[:1] not in ("", "/"):
        value = f"{datadir.removesuffix('/')}/{value.removeprefix('./')}"
    return _normalize_value(
        name, value.removesuffix("/") if name.endswith("dir") else value
    )


def config_runtime_drift(data_dir):
    ignored = {
        "date_format",
        "datetime_format",
        "time_format",
        "timestamp",
        "ft_stopword_file",
    }
    dumps = group_by_key(variable_dump_ingest(data_dir), lambda row: row[:2])
    for (cluster, server), options in _load_settings(
        data_dir, "settings_files"
    ).items():
        configured = _expand_provider_options(
            {name: value or "ON" for name, value in options.items()}
        )
        runtime = {row[2]: row[4] for row in dumps[server, "variables"]}
        for name in (configured.keys() & runtime.keys()) - ignored:
            resolved = [
                _resolve_option(name, source) for source in (configured, runtime)
            ]
            both_enable_binlog = name == "log_bin" and all(
                value not in ([""], ["0"]) for value in resolved
            )
            is_unreported = (
                name in ("log_error", "secure_file_priv") and not runtime[name]
            )
            if (
                resolved[0] != resolved[1]
                and not both_enable_binlog
                and not is_unreported
            ):
                yield server, name, cluster, configured[name], runtime[name]


def config_advice(data_dir):
    rules = {
        "max_connections": ("warn", lambda n, _: n > 1000),
        "innodb_buffer_pool_size": ("warn", lambda n, _: n == 134217728),
        "innodb_flush_log_at_trx_commit": ("warn", lambda n, _: n != 1),
        "innodb_force_recovery": ("warn", lambda n, _: n > 0),
        "innodb_lock_wait_timeout": ("warn", lambda n, _: n > 50),
        "innodb_log_buffer_size": ("warn", lambda n, _: n > 67108864),
        "connect_timeout": ("note", lambda n, _: n > 10),
        "port": ("note", lambda n, _: n != 3306),
        "max_binlog_size": ("note", lambda n, _: n < 1073741824),
        "sort_buffer_size": ("note", lambda n, _: n > 4194304),
        "tmp_table_size": (
            "note",
            lambda n, config: n > config.get("max_heap_table_size", 0),
        ),
    }
    for (_, server), options in _load_settings(data_dir).items():
        numeric_options = {
            name: int(value) for name, value in options.items() if is_digits(value)
        }
        for name, (severity, is_violated) in rules.items():
            if name in numeric_options and is_violated(
                numeric_options[name], numeric_options
            ):
                yield server, name, severity, options[name]


def _find_design_issues(text):
    is_create_table = "create table" in text
    is_table_ddl = is_create_table or "alter table" in text
    table_name = re.split("[ (]", text.partition("create table")[2].lstrip())[0]
    rule_matches = {
        ("multi_valued", "H"): re.search("id (varchar|text|regexp)", text),
        ("imprecise_type", "M"): re.search(r"float|real|double precision|0\.000", text),
        ("file_path", "M"): re.search(r"path varchar|unlink ?\(", text),
        ("index_order", "L"): "create index" in text,
        ("readable_password", "L"): re.search("(password|pwd) (varchar|text|=)", text),
        ("generic_key", "H"): is_table_ddl
        and any(key in text for key in (" id ", " (id ", ",id ")),
        ("numbered_name", "M"): is_table_ddl and re.search("[a-z_@-][0-9]+ ", text),
        ("values_in_definition", "M"): is_table_ddl
        and (" enum" in text or " in (" in text),
        ("self_reference", "H"): is_create_table and f"references {table_name}" in text,
        ("attribute_table", "M"): is_create_table and "attribute" in table_name,
        ("no_primary_key", "M"): is_create_table and "primary key" not in text,
        ("no_foreign_key", "M"): is_create_table and "foreign key" not in text,
        ("many_indexes", "M"): is_create_table and text.count("index") > 3,
        ("not_null", "N"): is_create_table and "not null" in text,
    }
    return filter(rule_matches.get, rule_matches)


def sql_script_lint(data_dir):
    for file, _ in load_files(data_dir, "sql"):
        statements = filter(None, map(squeeze, file.body.lower().split(";")))
        for statement_no, text in enumerate(statements, start=1):
            yield from (
                (file.file_id, statement_no, *rule)
                for rule in _find_design_issues(text)
            )


def _compute_row_crc(order):
    values = list(vars(order).values())
    fields = [
        micros(v) // 10**6 if isinstance(v, datetime) else v
        for v in values
        if v is not None
    ]
    null_bitmap = "".join(str(int(value is None)) for value in values[5:])
    return zlib.crc32("#".join(map(str, [*fields, null_bitmap])).encode())


def table_checksum(data_dir):
    tables = ("shop_orders", "shop_orders_replica")
    counts, checksums = Counter(), Counter()
    for table in tables:
        for order in distinct_rows(data_dir, table):
            counts[order.order_id // 1000, table] += 1
            checksums[order.order_id // 1000, table] ^= _compute_row_crc(order)
    for chunk in {chunk for chunk, _ in counts}:
        row_counts = [counts[chunk, table] for table in tables]
        digests = [f"{checksums[chunk, table]:x}" for table in tables]
        yield chunk, *row_counts, *digests, row_counts[1] - row_counts[0], digests[
            0
        ] != digests[1]


def shard_modulo_moves(data_dir):
    def assign_shards(customer_id):
        digest = int(hashlib.md5(str(customer_id).encode()).hexdigest(), 16)
        return f"S{digest % 6}", f"S{digest % 7}"

    customer_ids = [
        order.customer_id for order in distinct_rows(data_dir, "shop_orders")
    ]
    for (old, new), group in group_by_key(customer_ids, assign_shards).items():
        yield old, new, len(group), len(set(group)), len(group) / len(
            customer_ids
        ), old != new
