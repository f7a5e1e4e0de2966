"""Scanner-based reference models for SQL fingerprinting, table extraction, labels and compaction."""

from __future__ import annotations

import hashlib
import re
from functools import cache
from itertools import groupby, takewhile

from tests.models.common import squeeze

_TOKEN_PATTERN = re.compile(r"(?:\w+|`[^`]+`)(?:\.(?:\w+|`[^`]+`))?|\S", re.ASCII)


def _find_string_end(text, start):
    index = start + 1
    while index < len(text) and text[index] != text[start]:
        index += 2 if text[index] == "\\" else 1
    return index + 1 if index < len(text) else None


def _find_first_tuple_end(text):
    """Return the end offset of the first VALUES tuple in a multi-row INSERT or REPLACE, else None."""
    prefix_match = re.match(r"\s*(insert|replace)\b.*?\bvalues\s*\(", text, re.I | re.S)
    index = prefix_match and prefix_match.end()
    depth = 1
    while index and index < len(text):
        if text[index] in "'\"":
            index = _find_string_end(text, index)
            continue
        depth += {"(": 1, ")": -1}.get(text[index], 0)
        index += 1
        if depth == 0:
            return index if re.match(r"\s*,\s*\(", text[index:]) else None
    return None


def _strip_comments(text):
    lines = re.split(r"([\r\n])", re.sub(r"/\*(?!!).*?\*/", "", text, flags=re.S))
    for index, line in enumerate(lines):
        search_start = max(line.rfind("'"), line.rfind('"')) + 1
        if comment_match := re.compile("--|#").search(line, search_start):
            lines[index] = line[: comment_match.start()]
    return "".join(lines)


def _collapse_repeated_unions(text):
    """Collapse repeated UNION branches, taken as SELECT-to-UNION spans with balanced parentheses."""
    terminators = (" union", ")", " )", ";", " ;", " order by", " limit")
    for union in re.finditer(" union", text):
        for select in reversed(list(re.finditer(r"\bselect ", text[: union.start()]))):
            branch = text[select.start() : union.start()]
            rest = text[union.start() :]
            marker = None
            if branch.count("(") != branch.count(")"):
                continue
            while repeat_match := re.match(
                f"( union(?: all)?) {re.escape(branch)}(.*)", rest
            ):
                if repeat_match[2] and not repeat_match[2].startswith(terminators):
                    break
                marker = f" /*repeat{repeat_match[1]}*/"
                rest = repeat_match[2]
            if marker:
                return text[: union.start()] + marker + _collapse_repeated_unions(rest)
            break
    return text


@cache
def fingerprint(text):
    if text.startswith("administrator command: "):
        return text
    if text.startswith("SELECT /*!40001 SQL_NO_CACHE */"):
        return "mysqldump"
    if call := re.match(r"call \S+?(?=\()", squeeze(text).lower()):
        return call[0]
    if squeeze(text).lower().startswith("use "):
        return "use ?"
    text = _strip_comments(text[: _find_first_tuple_end(text)])
    text = re.sub(r"""\\\\|\\'|\\\"""", "", text)
    text = re.sub(r"""(['"]).*?\1""", "?", text, flags=re.S)
    text = re.sub(r"\b(true|false)\b", "?", text, flags=re.I)
    text = squeeze(re.sub(r"[xb.]?[0-9+-][0-9a-f.xb+-]*", "?", text)).lower()
    text = re.sub(r"\bnull\b", "?", text)
    text = re.sub(r"\b(in|value|values)([ ,]*\([ ,?]*\))+", r"\1(?+)", text)
    text = _collapse_repeated_unions(text)
    text = re.sub(r"\blimit \?(,\?|, \?| offset \?)?", "limit ?", text, count=1)
    head, clause, tail = text.partition("order by")
    return head + clause + re.sub(r" asc\b", "", tail)


def query_id(text):
    return hashlib.md5(fingerprint(text).encode()).hexdigest().upper()


@cache
def code_of(text):
    """Replace each string literal and comment with a space."""
    chars, index = [], 0
    while index < len(text):
        end = None
        if text[index] in "'\"":
            end = _find_string_end(text, index)
        elif text.startswith("/*", index) and "*/" in text[index + 2 :]:
            end = text.index("*/", index + 2) + 2
        elif text.startswith(("--", "#"), index):
            end = (text + "\n").index("\n", index)
        chars.append(" " if end else text[index])
        index = end or index + 1
    return "".join(chars).strip()


@cache
def tables_of(text):
    tokens = [*_TOKEN_PATTERN.findall(code_of(text)), *[""] * 5]
    words = [token.upper() for token in tokens]
    is_identifier = [bool(re.match(r"\w|`.", token, re.ASCII)) for token in tokens]
    tables = []
    for start, word in enumerate(words):
        is_table_keyword = word in ("FROM", "JOIN", "INTO", "UPDATE", "TABLE")
        if not is_table_keyword and (words[start - 1], word) != ("LOCK", "TABLES"):
            continue
        if word == "UPDATE" and words[start - 1] in ("KEY", "FOR"):
            continue
        if word == "INTO" and words[start + 1] == "TABLE":
            continue
        pos = start + 1
        while words[pos] in ("IF", "NOT", "EXISTS", "LOW_PRIORITY", "IGNORE"):
            pos += 1
        while is_identifier[pos]:
            tables.append(tokens[pos].replace("`", ""))
            pos += 1 + (words[pos + 1] == "AS")
            pos += is_identifier[pos]
            while words[pos] in ("READ", "LOCAL", "LOW_PRIORITY", "WRITE"):
                pos += 1
            if tokens[pos] != ",":
                break
            pos += 1
    return tables


def _dedupe_consecutive(items):
    return [item for item, _ in groupby(items)]


def get_query_label(text):
    code = code_of(text)
    words = re.findall(r"\w+", code.upper())
    first_word = words[0] if re.match(r"\w", code) else ""
    if code.startswith("administrator command: "):
        return "ADMIN " + code.partition(": ")[2].upper()
    if call := re.match(r"call\s+(\S+?)\(", code, re.I):
        return f"CALL {call[1]}"
    if first_word == "USE":
        return "USE"
    if first_word == "SHOW":
        show_words = takewhile(
            lambda word: word not in ("FROM", "LIKE", "WHERE"), words
        )
        return " ".join(
            [word for word in show_words if word not in ("FULL", "SESSION")][:3]
        )
    if first_word in ("CREATE", "ALTER", "DROP", "TRUNCATE", "RENAME"):
        verbs = words[:2] if words[1:2] == ["TABLE"] else [first_word]
    else:
        verbs = (
            [first_word] if first_word in ("BEGIN", "COMMIT", "ROLLBACK", "SET") else []
        )
        verbs += [
            w for w in words if w in "SELECT INSERT UPDATE DELETE REPLACE UNION".split()
        ]
        if verbs[:1] == ["SELECT"]:
            verbs = ["SELECT", "UNION"] if "UNION" in verbs else ["SELECT"]
    tables = [re.sub("[0-9]+", "?", name) for name in tables_of(text)]
    return " ".join(_dedupe_consecutive(verbs) + _dedupe_consecutive(tables))


def compacted(text):
    def truncate_in_list(match):
        items = match[0].split(",")
        marker = f"/*... omitted {len(items) - 20} items ...*/"
        return match[0] if len(items) <= 20 else ",".join(items[:20]) + marker

    text = _strip_comments(text)
    if end := _find_first_tuple_end(text):
        upsert_clause = re.search(r"on\s+duplicate.*|\Z", text[end:], re.I | re.S)[0]
        text = f"{text[:end]} /*... omitted ...*/{upsert_clause}"
    if len(text) > 256:
        text = re.sub(
            r"\bin\s*\((?!\s*select)[^)]*(?=\))", truncate_in_list, text, flags=re.I
        )
    return text
