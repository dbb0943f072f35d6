"""Literal cases of the column functions and response parsers, on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from regiflow.functions.parse import fingerprint, is_party_id, parse_digits, parse_roc_date, party_id_reason
from regiflow.functions.text import (
    clean_whitespace,
    count_private_use,
    fold_fullwidth,
    normalize_nfc,
    scrub_private_use,
    strip_punctuation,
    unescape_html,
)
from regiflow.operators import responses as resp
from regiflow.plans.factory import code_pairs
from regiflow.sources.tax_files import land_raw, split_csv_line, stage


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_fold_fullwidth(spark):
    assert one_column(spark, ["ＡＢＣ０３０７－１", "甲、乙", None], fold_fullwidth) == ["ABC0307-1", "甲、乙", None]


def test_clean_whitespace(spark):
    assert one_column(spark, ["　甲  乙　", "   ", "a\tb\nc d", None], clean_whitespace) == [
        "甲 乙", None, "a b c d", None,
    ]


def test_unescape_html(spark):
    assert one_column(spark, ["&amp;&#22531;&apos;", "&amp;amp;", "&nosuch;", "plain", None], unescape_html) == [
        "&堃'", "&amp;", "&nosuch;", "plain", None,
    ]


def test_strip_punctuation(spark):
    assert one_column(spark, ["甲(股)、乙-1。"], strip_punctuation) == ["甲股乙1"]


def test_private_use(spark):
    text = "甲\ue000乙\uf8ff"
    assert one_column(spark, [text], scrub_private_use) == ["甲乙"]
    assert one_column(spark, [text, None], count_private_use) == [2, 0]
    assert one_column(spark, [text], lambda c: scrub_private_use(c, {"\ue000": "丙"})) == ["甲丙乙"]


def test_normalize_nfc(spark):
    assert one_column(spark, ["é", "Ａ", None], normalize_nfc) == ["é", "Ａ", None]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("1140625", dt.date(2025, 6, 25)),
        ("0990101", dt.date(2010, 1, 1)),
        ("01140625", dt.date(2025, 6, 25)),
        ("1130229", dt.date(2024, 2, 29)),
        (" 1140625 ", dt.date(2025, 6, 25)),
        ("1141301", None),
        ("1140229", None),
        ("990101", None),
        ("20250625", None),
        ("0000101", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_roc_date(spark, text, expected):
    assert one_column(spark, [text], parse_roc_date) == [expected]


def test_parse_digits(spark):
    values = ["5000000", "011999", "-5", "+5", "471,112", "", "１２", "99999999999999999999", None]
    assert one_column(spark, values, lambda c: parse_digits(c, "bigint")) == [
        5000000, 11999, None, None, None, None, None, None, None,
    ]


def test_party_id_checks(spark):
    values = ["00000002", "1234567", "12345678\n", None, "１２３４５６７８", "1234567A"]
    assert one_column(spark, values, is_party_id) == [True, False, False, False, False, False]
    assert one_column(spark, values, party_id_reason) == [None, "length", "length", "null", "non_digit", "non_digit"]


def test_fingerprint_tells_null_and_position_apart(spark):
    df = spark.createDataFrame([("a", None, "b"), ("a", "b", None), ("a", "", "b"), ("a", None, "b")], "x string, y string, z string")
    digests = [r[0] for r in df.select(fingerprint(["x", "y", "z"])).collect()]
    assert len(set(digests[:3])) == 3 and digests[0] == digests[3]
    assert all(len(d) == 32 for d in digests)


def test_code_pairs(spark):
    df = spark.createDataFrame([("08食品製造業、09飲料製造業",), ("無代碼",), ("前言12甲、乙;34丙",)], "v string")
    got = [[(p["code"], p["name"]) for p in r[0]] for r in df.select(code_pairs(F.col("v"))).collect()]
    assert got == [[("08", "食品製造業"), ("09", "飲料製造業")], [], [("12", "甲、乙"), ("34", "丙")]]


def test_csv_split_and_staging(spark):
    # A made-up snapshot file in the delivered layout: header, date line, two records.
    lines = [
        "統一編號,營業地址,總機構統一編號,營業人名稱,資本額,設立日期,組織別名稱,使用統一發票,行業代號,名稱,行業代號1,名稱1,行業代號2,名稱2,行業代號3,名稱3",
        "2026-01-22",
        "10000001,範例路１２號,10000002,甲商店,5000000,1090106,其它,Y,471112,便利商店,,,,,,",
        '00000002,"範例路3號,2樓",,　乙商行　,,1141301,獨資,N',
        "",
    ]
    df = spark.createDataFrame(
        [("f.csv", i + 1, t, "u", dt.datetime(2026, 1, 22)) for i, t in enumerate(lines)],
        "file_name string, line_no int, line_text string, source_url string, downloaded_at timestamp",
    )
    raw = land_raw(df).orderBy("row_num").collect()
    assert [r.row_type for r in raw] == ["HEADER", "META", "DATA", "DATA", "DATA"]
    assert raw[3].c02 == "範例路3號,2樓" and raw[3].c09 is None and raw[3].c08 == "N"
    assert raw[4].c01 == "" and raw[4].c02 is None
    staged = stage(land_raw(df)).orderBy("row_num").collect()
    assert len(staged) == 3
    assert staged[0].setup_date == dt.date(2020, 1, 6) and staged[0].paidin_capital == 5000000
    assert staged[0].party_addr == "範例路１２號"
    assert staged[1].party_id == "00000002" and staged[1].party_name == "乙商行"
    assert staged[1].paidin_capital is None and staged[1].setup_date is None
    assert staged[2].party_id is None


def test_csv_split_quotes(spark):
    df = spark.createDataFrame([('a,"b ""c"", d",,e',), ("\ufeffx,y",)], "v string")
    got = [r[0] for r in df.select(split_csv_line(F.col("v"))).collect()]
    assert got == [["a", 'b "c", d', "", "e"], ["x", "y"]]


def _responses(spark, rows):
    return spark.createDataFrame(
        [(i, "RUN_1", key, kind, "u", body, status, dt.datetime(2026, 1, 5, 0, 0, i)) for i, (key, kind, body, status) in enumerate(rows)],
        "response_id bigint, run_id string, request_key string, data_type string, api_url string, raw_json string, "
        "http_status int, crawled_at timestamp",
    )


def test_classify_responses(spark):
    import json

    fields = resp.COUNTED_FIELDS["COMPANY"]
    six_missing = {f: (None if i < 6 else "x") for i, f in enumerate(fields)}
    seven_missing = {f: (" " if i < 7 else "x") for i, f in enumerate(fields)}
    rows = [
        ("00000001", "COMPANY", json.dumps([six_missing]), 200),
        ("00000002", "COMPANY", json.dumps([seven_missing]), 200),
        ("00000003", "COMPANY", "[]", 200),
        ("00000004", "COMPANY", "<html>busy</html>", 503),
        ("00000005", "COMPANY", '{"error": "too many"}', 429),
        ("00000006", "COMPANY", "", 200),
    ]
    got = {r.request_key: (r.status, r.missing_fields) for r in resp.classify(_responses(spark, rows)).collect()}
    assert got == {
        "00000001": ("ok", 6),
        "00000002": ("suspected_business", 7),
        "00000003": ("invalid_id", None),
        "00000004": ("fetch_failed", None),
        "00000005": ("fetch_failed", None),
        "00000006": ("fetch_failed", None),
    }


def test_entity_types_compare_whole_values(spark):
    body = '[{"TYPE":"分公司","exist":"Y"},{"TYPE":"公司","exist":"N"}]'
    rows = resp.entity_type_rows(_responses(spark, [("00000001", "TYPE", body, 200), ("00000002", "TYPE", "[]", 200)])).collect()
    got = {r.party_id: (r.com_type, r.bnh_type, r.biz_type) for r in rows}
    assert got == {"00000001": ("N", "Y", "N"), "00000002": ("N", "N", "N")}


def test_explode_business_items(spark):
    df = spark.createDataFrame([("p", "一、F113010 機械批發業一0、F401010 國際貿易業十一、其他")], "party_id string, business_items string")
    got = [(r.pos, r.code, r.name) for r in resp.explode_items(df).orderBy("pos").collect()]
    assert got == [(1, "F113010", "機械批發業"), (2, "F401010", "國際貿易業"), (3, None, "其他")]


def test_item_descriptions_split_at_tab(spark):
    rows = [
        ("A101", "ITEM_DESC", '[{"Business_Item":"A101","Category":"A","Dgbas":"0111\\t稻作"}]', 200),
        ("A102", "ITEM_DESC", '[{"Business_Item":"A102","Category":"","Dgbas":"0111"}]', 200),
        ("A103", "ITEM_DESC", "[]", 200),
    ]
    got = {r.business_item: (r.category, r.dgbas_code, r.dgbas_desc) for r in resp.item_description_rows(_responses(spark, rows)).collect()}
    assert got == {"A101": ("A", "0111", "稻作"), "A102": (None, "0111", None)}


def test_trade_grades_keep_later_year_entry(spark):
    body = '{"basic":{"name":"甲"},"grades":[{"year":2024,"import":" a ","export":"B"},{"year":2024,"import":"C","export":""}]}'
    parsed = resp.trade_latest(_responses(spark, [("00000001", "TRADE", body, 200)]))
    got = [(r.year, r.import_band, r.export_band) for r in resp.trade_grade_rows(parsed).collect()]
    assert got == [(2024, "C", None)]


def test_map_columns_renames_present_fields_only(spark):
    from regiflow.operators.quality import map_columns

    df = spark.createDataFrame([("00000001", "1140625")], "Business_Accounting_NO string, Company_Setup_Date string")
    out = map_columns(df, {"Business_Accounting_NO": "party_id", "Company_Setup_Date": "setup_date", "Missing": "x"})
    assert out.columns == ["party_id", "setup_date"]
