"""Queries recomputed row by row in plain Python over the stored tables, and compared."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest

from regiflow.operators.responses import COUNTED_FIELDS
from regiflow.plans import registry


def _python_status(data_type, status, body):
    try:
        parsed = json.loads(body) if body else None
    except ValueError:
        parsed = None
    if status != 200 or not isinstance(parsed, list):
        return "fetch_failed", None
    if not parsed:
        return "invalid_id", None
    first = parsed[0] if isinstance(parsed[0], dict) else {}

    def missing(field):
        v = first.get(field)
        if v is None:
            return True
        return isinstance(v, str) and not v.strip()

    count = sum(missing(f) for f in COUNTED_FIELDS[data_type])
    return ("suspected_business" if count >= 7 else "ok"), count


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_response_classification_matches_python(spark, data_root, tables):
    root = os.path.join(data_root, tables)
    rows = pq.read_table(os.path.join(root, "registry_responses.parquet")).to_pylist()
    expected = {
        r["response_id"]: _python_status(r["data_type"], r["http_status"], r["raw_json"])
        for r in rows
        if r["data_type"] in ("COMPANY", "BUSINESS")
    }
    got = {r.response_id: (r.status, r.missing_fields) for r in registry.response_classification(spark, root).collect()}
    assert got == expected


def _latest(rows, data_type):
    """Newest response per request key of one type: greatest (crawled_at, response_id)."""
    best = {}
    for r in rows:
        if r["data_type"] != data_type:
            continue
        k = r["request_key"]
        if k not in best or (r["crawled_at"], r["response_id"]) > (best[k]["crawled_at"], best[k]["response_id"]):
            best[k] = r
    return best


def _json(body):
    try:
        return json.loads(body) if body else None
    except ValueError:
        return None


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_entity_type_flags_match_python(spark, data_root, tables):
    root = os.path.join(data_root, tables)
    rows = pq.read_table(os.path.join(root, "registry_responses.parquet")).to_pylist()
    expected = {}
    for key, r in _latest(rows, "TYPE").items():
        entries = _json(r["raw_json"])
        if r["http_status"] != 200 or not isinstance(entries, list):
            continue

        def flag(kind):
            hit = any(isinstance(e, dict) and (e.get("TYPE") or "").strip() == kind and e.get("exist") == "Y" for e in entries)
            return "Y" if hit else "N"

        expected[key] = (flag("公司"), flag("分公司"), flag("商業"))
    got = {r.party_id: (r.com_type, r.bnh_type, r.biz_type) for r in registry.entity_type_flags(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_trade_records_match_python(spark, data_root, tables):
    root = os.path.join(data_root, tables)
    rows = pq.read_table(os.path.join(root, "registry_responses.parquet")).to_pylist()
    expected = {}
    for key, r in _latest(rows, "TRADE").items():
        body = _json(r["raw_json"])
        if r["http_status"] != 200 or not isinstance(body, dict):
            continue
        for g in body.get("grades") or []:
            year = g.get("year")
            year = int(year) if isinstance(year, int) or (isinstance(year, str) and year.strip().isdigit()) else None

            def band(v):
                v = (v or "").strip().upper() if isinstance(v, str) else None
                return v or None

            expected[(key, year)] = (band(g.get("import")), band(g.get("export")))
    got = {(r.party_id, r.year): (r.import_band, r.export_band) for r in registry.trade_records(spark, root).collect()}
    assert got == expected


# Unicode White_Space, the set the text rules collapse (Python's isspace also counts U+001C..U+001F).
_WHITE = set("\t\n\x0b\x0c\r \x85\xa0     　") | {chr(c) for c in range(0x2000, 0x200B)}


def _clean(v):
    if v is None:
        return None
    out = " ".join("".join(" " if c in _WHITE else c for c in v).split(" "))
    out = " ".join(p for p in out.split(" ") if p)
    return out or None


def _digits(v, bits):
    v = _clean(v)
    if v is None or not (v.isascii() and v.isdigit()):
        return None
    n = int(v)
    return n if n < 2 ** (bits - 1) else None


def _roc(v):
    import datetime as dt

    v = _clean(v)
    if v is None or not v.isascii() or not v.isdigit() or not (len(v) == 7 or (len(v) == 8 and v[0] == "0")):
        return None
    d = v[-7:]
    if int(d[:3]) == 0:
        return None
    try:
        return dt.date(int(d[:3]) + 1911, int(d[3:5]), int(d[5:7]))
    except ValueError:
        return None


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_tax_staging_matches_python_csv(spark, data_root, tables):
    import csv

    from regiflow.plans import tax
    from regiflow.sources.tax_files import TAX_COLUMNS

    root = os.path.join(data_root, tables)
    expected = {}
    for r in pq.read_table(os.path.join(root, "tax_file_lines.parquet")).to_pylist():
        if r["line_no"] < 3:
            continue
        fields = next(csv.reader([r["line_text"].lstrip("﻿")])) if r["line_text"] else [""]
        fields = (fields + [None] * 16)[:16]
        typed = []
        for value, (_, kind) in zip(fields, TAX_COLUMNS):
            if kind == "string":
                typed.append(_clean(value))
            elif kind == "date":
                typed.append(_roc(value))
            else:
                typed.append(_digits(value, 64 if kind == "bigint" else 32))
        expected[(r["file_name"], r["line_no"])] = tuple(typed)
    names = [n for n, _ in TAX_COLUMNS]
    got = {(r.file_name, r.row_num): tuple(r[n] for n in names) for r in tax.tax_staging(spark, root).collect()}
    assert got == expected


def _factory_clean(v, punctuation):
    import html
    import unicodedata

    if v is None:
        return None
    v = unicodedata.normalize("NFC", html.unescape(v))
    v = "".join(c for c in v if not 0xE000 <= ord(c) <= 0xF8FF)
    v = "".join(chr(ord(c) - 0xFEE0) if 0xFF01 <= ord(c) <= 0xFF5E else (" " if c == "　" else c) for c in v)
    if punctuation:
        v = "".join(c for c in v if not unicodedata.category(c).startswith("P"))
    return _clean(v)


def _trim_blank(v):
    if v is None:
        return None
    out = v
    while out and out[0] in _WHITE:
        out = out[1:]
    while out and out[-1] in _WHITE:
        out = out[:-1]
    return out or None


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_factory_text_clean_matches_python(spark, data_root, tables):
    from regiflow.plans import factory

    root = os.path.join(data_root, tables)
    rows = pq.read_table(os.path.join(root, "factory_rows.parquet")).to_pylist()
    full = ["factory_name", "address", "industry", "products"]
    punct = ["owner_name", "status"]
    trim = ["factory_id", "party_id", "registered_date"]

    def expected_row(r):
        out = {c: _factory_clean(r[c], False) for c in full}
        out.update({c: _factory_clean(r[c], True) for c in punct})
        out.update({c: _trim_blank(r[c]) for c in trim})
        out["file_month"] = r["file_month"]
        return tuple(out[c] for c in factory.FACTORY_COLUMNS)

    from collections import Counter

    expected = Counter(expected_row(r) for r in rows)
    got = Counter(tuple(r) for r in factory.factory_text_clean(spark, root).select(*factory.FACTORY_COLUMNS).collect())
    assert got == expected


def _python_targets(rows):
    """Targets as uploaded, trimmed of white space, kept only when exactly eight ASCII digits."""
    out = []
    for r in rows:
        pid = _trim_blank(r["party_id"]) if r["party_id"] is not None else None
        if pid is not None and len(pid) == 8 and pid.isascii() and pid.isdigit():
            out.append((pid, r["list_name"]))
    return out


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_pending_targets_and_done_union_match_python(spark, data_root, tables):
    root = os.path.join(data_root, tables)
    targets = pq.read_table(os.path.join(root, "crawl_targets.parquet")).to_pylist()
    done = pq.read_table(os.path.join(root, "crawl_done.parquet")).to_pylist()
    done_ids = {r["party_id"] for r in done}
    expected = {t for t in _python_targets(targets) if t[0] not in done_ids}
    got = {(r.party_id, r.list_name) for r in registry.pending_targets(spark, root).collect()}
    assert got == expected

    sessions = {}
    for r in done:
        if r["session_id"] <= "S05":
            sessions.setdefault(r["party_id"], set()).add(r["session_id"])
    expected_union = {p: (min(s), len(s), "S05" in s) for p, s in sessions.items()}
    got_union = {r.party_id: (r.first_session, r.sessions, r.in_current) for r in registry.done_id_union(spark, root).collect()}
    assert got_union == expected_union
