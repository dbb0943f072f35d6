"""Laws of the text and number functions, checked on generated values against plain Python."""

from __future__ import annotations

import datetime as dt
import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from regiflow.functions.parse import parse_digits, parse_roc_date
from regiflow.functions.text import clean_whitespace, fold_fullwidth, normalize_nfc

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))

# Text drawn from ASCII, white space of several kinds, full-width forms and CJK ideographs.
alphabet = st.sampled_from(list("ab 1-,\t\n") + ["　", " ", " ", "Ａ", "１", "－", "甲", "乙", "、"])
texts = st.lists(st.one_of(st.none(), st.text(alphabet, max_size=12)), min_size=1, max_size=40)


def _values(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def _python_clean(v):
    if v is None:
        return None
    out = " ".join("".join(" " if c.isspace() else c for c in v).split())
    return out or None


@SETTINGS
@given(texts)
def test_clean_whitespace_matches_python_and_is_idempotent(spark, values):
    once = _values(spark, values, clean_whitespace)
    assert once == [_python_clean(v) for v in values]
    assert _values(spark, once, clean_whitespace) == once


@SETTINGS
@given(texts)
def test_fold_fullwidth_is_idempotent_and_leaves_no_fullwidth(spark, values):
    once = _values(spark, values, fold_fullwidth)
    assert _values(spark, once, fold_fullwidth) == once
    assert not any(v and any(0xFF01 <= ord(c) <= 0xFF5E or c == "　" for c in v) for v in once)


@SETTINGS
@given(st.lists(st.text(st.sampled_from(["e", "́", "a", "̈", "Ａ", "甲"]), max_size=6), min_size=1, max_size=20))
def test_nfc_matches_python(spark, values):
    assert _values(spark, values, normalize_nfc) == [unicodedata.normalize("NFC", v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.integers(0, 10**20).map(str), st.text(st.sampled_from(list("0123456789+-, ")), max_size=8)), min_size=1, max_size=40))
def test_parse_digits_matches_python(spark, values):
    def expected(v):
        t = v.strip(" ")
        return int(t) if t.isascii() and t.isdigit() and int(t) < 2**63 else None

    assert _values(spark, values, lambda c: parse_digits(c, "bigint")) == [expected(v) for v in values]


@SETTINGS
@given(st.lists(st.text(st.sampled_from(list("0123456789")), min_size=5, max_size=9), min_size=1, max_size=40))
def test_roc_dates_match_python(spark, values):
    def expected(v):
        if not (len(v) == 7 or (len(v) == 8 and v[0] == "0")):
            return None
        d = v[-7:]
        year = int(d[:3])
        if year == 0:
            return None
        try:
            return dt.date(year + 1911, int(d[3:5]), int(d[5:7]))
        except ValueError:
            return None

    assert _values(spark, values, parse_roc_date) == [expected(v) for v in values]


fields = st.lists(st.text(st.sampled_from(list('ab," 1') + ["甲", "　"]), max_size=6), min_size=1, max_size=18)


@SETTINGS
@given(st.lists(fields, min_size=1, max_size=30))
def test_csv_split_matches_python_csv(spark, rows):
    import csv
    import io

    from regiflow.sources.tax_files import split_csv_line

    lines = []
    for row in rows:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(row)
        lines.append(buf.getvalue())
    got = _values(spark, lines, split_csv_line)
    expected = [next(csv.reader([line])) if line else [""] for line in lines]
    assert got == expected


values = st.one_of(st.none(), st.sampled_from(["", "a", "b", "1", "null", '"', "甲"]))


@SETTINGS
@given(st.lists(st.tuples(values, values, values), min_size=2, max_size=30))
def test_fingerprint_equal_exactly_when_values_equal(spark, rows):
    from regiflow.functions.parse import fingerprint

    df = spark.createDataFrame(rows, "x string, y string, z string")
    digests = [r[0] for r in df.select(fingerprint(["x", "y", "z"])).collect()]
    for i in range(len(rows)):
        for j in range(len(rows)):
            assert (digests[i] == digests[j]) == (rows[i] == rows[j])


def _python_pairs(text):
    """Code/name pairs by the rule: a code is a maximal ASCII digit run; its name runs to the next code,
    without the separators (、 , ; white space) just before that code or the end."""
    if text is None:
        return []
    pairs, i, n = [], 0, len(text)
    while i < n:
        if "0" <= text[i] <= "9":
            j = i
            while j < n and "0" <= text[j] <= "9":
                j += 1
            k = j
            while k < n and not ("0" <= text[k] <= "9"):
                k += 1
            name = text[j:k]
            while name and (name[-1] in "、,;" or name[-1].isspace()):
                name = name[:-1]
            pairs.append((text[i:j], name))
            i = k
        else:
            i += 1
    return pairs


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(st.sampled_from(list("0189、,; ") + ["食", "品", "業"]), max_size=14)), min_size=1, max_size=40))
def test_code_pairs_match_python(spark, values):
    from regiflow.plans.factory import code_pairs

    got = [[(p["code"], p["name"]) for p in (r or [])] for r in _values(spark, values, code_pairs)]
    assert got == [_python_pairs(v) for v in values]


_NUMERALS = "一二三四五六七八九十"


def _python_items(text):
    """Numbered items by the rule: markers are a numeral 一..十, then any of 一..十 〇 ○ 零 0, then 、."""
    import re

    segments = re.split(f"[{_NUMERALS}][{_NUMERALS}〇○零0]*、", text)[1:]
    rows = []
    for seg in segments:
        if not seg.strip():
            continue
        m = re.match(r"\s*([A-Z][A-Z0-9][0-9]{5})", seg)
        code = m.group(1) if m else None
        rest = seg[m.end():] if m else seg
        rows.append((len(rows) + 1, code, rest.strip() or None))
    return rows


item_text = st.lists(
    st.sampled_from(["一、", "一0、", "十一、", "二、", "F113010", "A1", " ", "機械", "業", "、", "三"]), max_size=10
).map("".join)


@SETTINGS
@given(st.lists(item_text, min_size=1, max_size=25))
def test_business_items_match_python(spark, texts):
    from regiflow.operators.responses import explode_items

    df = spark.createDataFrame([(f"p{i}", t) for i, t in enumerate(texts)], "party_id string, business_items string")
    got = {}
    for r in explode_items(df).collect():
        got.setdefault(r.party_id, []).append((r.pos, r.code, r.name))
    for i, t in enumerate(texts):
        assert sorted(got.get(f"p{i}", [])) == _python_items(t), t
