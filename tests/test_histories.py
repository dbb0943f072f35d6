"""Histories loaded in pieces, again, and from archives; crawls that stop and start again. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import re
import zipfile

import pytest
from pyspark.sql import functions as F

from regiflow.operators.components import components
from regiflow.operators.versions import changes_in_order
from regiflow.plans import histories, registry, tax
from regiflow.sources.tables import read_table


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_months_loaded_in_parts_or_again_give_the_same_history(spark, small, tmp_path):
    store = str(tmp_path / "store")
    at_once = rows(histories.factory_history_job(spark, small))
    months = sorted({r[1] for r in at_once})
    in_parts = [row for part in (months[:-1], months[-1:]) for row in rows(histories.factory_history_job(spark, small, part, store))]
    assert sorted(in_parts, key=repr) == at_once
    assert rows(histories.factory_history_job(spark, small, months[-1:], store)) == [r for r in at_once if r[1] == months[-1]]


def test_odd_factory_rows_reach_the_error_log_with_all_their_codes(spark, tmp_path):
    names = ["factory_id", "factory_name", "owner_name", "party_id", "address", "registered_date", "status", "industry", "products", "file_month"]
    row = lambda factory_id, party_id, month="202601", name="mill", date="1000101": (factory_id, name, "owner", party_id, "road 1", date, "open", "08food", "081rice", month)
    given = [
        row("1", "10000001"), row("2", "10000001"), row("3", "10000002"), row("3", "10000002"), row(None, "10000003"), row(None, None),
        row("4", "10000001", name=" "), row("5", "123", date="soon"), row("1", "10000001", "202602"), row("3", None, "202602"),
    ]
    empty = spark.createDataFrame([], ", ".join(f"{c} string" for c in names))
    spark.createDataFrame(given, empty.schema).write.parquet(str(tmp_path / "factory_rows.parquet"))
    empty.write.parquet(str(tmp_path / "factory_archive.parquet"))
    found = histories.factory_history_job(spark, str(tmp_path), store=str(tmp_path / "store"))
    assert rows(found.select("factory_id", "file_month", "change_kind")) == [("1", "202601", "NEW"), ("2", "202601", "NEW")]
    log = spark.read.parquet(str(tmp_path / "store" / "error_log" / "rows")).select("factory_id", F.col("file_month").cast("string"), F.array_join("error_codes", " "), "error_reason")
    assert rows(log) == sorted([
        ("3", "202601", "E04 E06", "E06"), ("3", "202601", "E04 E06", "E06"), (None, "202601", "E05", "E05"), (None, "202601", "E01 E05", "E01,E05"),
        ("4", "202601", "E04 E07", "E07"), ("5", "202601", "E02 E10", "E02,E10"), ("3", "202602", "E01", "E01"),
    ], key=repr)


def test_runs_loaded_in_parts_give_the_same_trade_history(spark, small, tmp_path):
    store = str(tmp_path / "store")
    at_once = rows(histories.trade_history_job(spark, small))
    runs = sorted({r[0] for r in at_once})
    assert sorted((r for part in (runs[:3], runs[3:]) for r in rows(histories.trade_history_job(spark, small, part, store))), key=repr) == at_once


def test_business_history_with_kept_versions_equals_a_full_comparison(spark, small, tmp_path):
    runs = sorted(r[0] for r in read_table(spark, small, "registry_responses").select("run_id").distinct().collect())
    store = str(tmp_path / "store")
    registry.business_history_job(spark, small, runs[-3], store)
    assert rows(registry.business_history_job(spark, small, runs[-1], store)) == rows(registry.business_history_job(spark, small, runs[-1]))


def test_changes_treat_null_keys_as_one_key_and_null_values_as_equal(spark):
    given = [(None, 1, None), (None, 2, None), (None, 3, ""), ("a", 1, "x"), ("a", 2, None), ("a", 3, None), ("b", 2, "x")]
    found = changes_in_order(spark.createDataFrame(given, "party_id string, day int, name string"), ["party_id"], "day", ["name"])
    assert rows(found) == sorted([(None, 1, None, "NEW"), (None, 3, "", "CHANGED"), ("a", 1, "x", "NEW"), ("a", 2, None, "CHANGED"), ("b", 2, "x", "NEW")], key=repr)


def write_snapshot(folder, day, records):
    name = f"TAXREG_DAILY_{day}_000.csv"
    with zipfile.ZipFile(folder / f"{name}.zip", "w") as archive:
        archive.writestr(name, "\r\n".join(["header", f"{day[:4]}-{day[4:6]}-{day[6:]}", *records]))


def test_archives_reach_the_history_day_by_day(spark, tmp_path):
    folder = tmp_path / "first"
    folder.mkdir()
    write_snapshot(folder, "20260102", ["10000001,b road", "10000002,c road", ",no id"])
    write_snapshot(folder, "20260101", ["10000001,a road", "10000002,c road"])
    (folder / "damaged.zip").write_bytes(b"PK\x03\x04 cut short")
    store = str(tmp_path / "store")
    found = histories.load_tax_archives(spark, str(folder), store).select("party_id", "file_date", "party_addr", "change_kind")
    first, second, third = (dt.date(2026, 1, d) for d in (1, 2, 3))
    assert rows(found) == sorted(
        [("10000001", first, "a road", "NEW"), ("10000002", first, "c road", "NEW"), ("10000001", second, "b road", "CHANGED")], key=repr
    )
    later = tmp_path / "later"
    later.mkdir()
    write_snapshot(later, "20260103", ["10000001,b road", "10000002,d road", "10000003,e road"])
    found = histories.load_tax_archives(spark, str(later), store).select("party_id", "file_date", "party_addr", "change_kind")
    assert rows(found) == [("10000002", third, "d road", "CHANGED"), ("10000003", third, "e road", "NEW")]


def test_delivered_files_load_alike_in_one_run_and_in_several(spark, small, tmp_path):
    known = read_table(spark, small, "tax_versions").where("false")
    control = spark.createDataFrame([], "party_id string, " + ", ".join(f"{c} string" for c in tax.CONTROL_FLAGS))

    def deliver(folder, day, date, parties):
        folder.mkdir(exist_ok=True)
        (folder / f"TAX_{day}.csv").write_bytes("\r\n".join(["id,address", date, *parties]).encode())

    def load(folder, store):
        found = tax.load_delivered_files(spark, str(folder), known, control, str(tmp_path / store))
        return rows(found.select("party_id", "party_addr", F.col("file_date").cast("string")))

    first, refused, last = ("20260101", "2026-01-01", ["10000001,a", "10000002,b"]), ("20260102", "2026-01-05", ["10000001,x"]), ("20260103", "2026-01-03", ["10000001,c", ",d"])
    both = [("10000001", "c", "2026-01-03"), ("10000002", "b", "2026-01-01")]
    for delivery in (first, refused, last):
        deliver(tmp_path / "all", *delivery)
    assert load(tmp_path / "all", "one") == both
    deliver(tmp_path / "daily", *first)
    assert load(tmp_path / "daily", "several") == [("10000001", "a", "2026-01-01"), ("10000002", "b", "2026-01-01")]
    deliver(tmp_path / "daily", *refused)
    deliver(tmp_path / "daily", *last)
    assert load(tmp_path / "daily", "several") == both and load(tmp_path / "daily", "several") == both
    assert spark.read.parquet(str(tmp_path / "several" / "history")).count() == 3
    assert rows(spark.read.parquet(str(tmp_path / "several" / "refused_days")).select(F.col("day").cast("string"))) == [("2026-01-02",)]


@pytest.mark.parametrize("kind", ["string", "bigint"])
def test_components_follow_long_chains_and_circles(spark, kind):
    links = [(i, i + 1) for i in range(10, 60)] + [(71, 72), (72, 73), (73, 71), (80, 80)]
    edges = spark.createDataFrame(links, "a long, b long").selectExpr(f"cast(a as {kind}) a", f"cast(b as {kind}) b")
    assert sorted((int(r.a), int(r.b)) for r in components(edges).collect()) == [(i, 10) for i in range(11, 61)] + [(72, 71), (73, 71)]
