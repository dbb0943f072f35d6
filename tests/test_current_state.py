"""Bucketed current-state tables: only touched buckets are written, readers see whole versions."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException

from regiflow.plans import registry, tax
from regiflow.sources.current_state import CurrentTable
from regiflow.sources.tables import read_table


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture()
def table(spark, tmp_path):
    table = CurrentTable(spark, str(tmp_path / "t"), "id", n_buckets=16)
    table.upsert(spark.createDataFrame([(i, f"old {i}") for i in range(400)], "id long, name string"), label="a")
    return table


def test_an_update_rewrites_only_its_buckets(spark, table):
    before = table.versions()[-1]
    found = table.upsert(spark.createDataFrame([(7, "new"), (1000, None)], "id long, name string"), label="b")
    after = table.versions()[-1]
    assert sum(a != b for a, b in zip(before.folders, after.folders)) in (1, 2)
    assert rows(found) == sorted([(i, f"old {i}") for i in range(400) if i != 7] + [(7, "new"), (1000, None)], key=str)
    assert rows(table.read(before)) == sorted([(i, f"old {i}") for i in range(400)], key=str)


def test_many_updates_equal_a_plain_dictionary(spark, table):
    held = {i: f"old {i}" for i in range(400)}
    for step in range(3):
        new = {i: f"step {step}" for i in range(step * 50, 600, 7 + step)}
        table.upsert(spark.createDataFrame(list(new.items()), "id long, name string"))
        held |= new
    assert rows(table.read()) == sorted(held.items(), key=str)


def test_no_updates_and_empty_tables(spark, tmp_path, table):
    none = spark.createDataFrame([], "id long, name string")
    before = table.versions()[-1].folders
    assert table.upsert(none).count() == 400 and table.versions()[-1].folders == before
    empty = CurrentTable(spark, str(tmp_path / "empty"), "id", n_buckets=4)
    assert empty.upsert(none).columns == ["id", "name"] and empty.read().count() == 0
    assert rows(empty.upsert(spark.createDataFrame([(1, "x")], "id long, name string"))) == [(1, "x")]


def test_the_second_of_two_loads_from_one_version_fails(spark, table, monkeypatch):
    old = table.versions()
    table.upsert(spark.createDataFrame([(1, "first")], "id long, name string"))
    monkeypatch.setattr(table, "versions", lambda: old)
    with pytest.raises(AnalysisException):
        table.upsert(spark.createDataFrame([(1, "second")], "id long, name string"))
    monkeypatch.undo()
    assert table.read().where("id = 1").first().name == "first"


def test_version_before_a_load(spark, table):
    one = spark.createDataFrame([(1, "x")], "id long, name string")
    table.upsert(one, label="b")
    table.upsert(one, label="failed")
    label = lambda name, counting: (v := table.version_before(name, counting)) and v.label
    assert label("c", {"a", "b"}) == "b"
    assert label("b", {"a", "b"}) == "a"
    assert label("a", {"a", "b"}) is None


def test_second_daily_load_reads_no_history(spark, small, tmp_path):
    """Two days into one store append what they append against the whole history, and a repeated day replaces itself."""
    store, key = str(tmp_path / "store"), ["party_id", "change_kind", "paidin_capital"]
    tax.tax_backfill_load(spark, small, store=store, run_id="RUN_1")
    loaded = rows(tax.tax_daily_load(spark, small, day=dt.date(2026, 1, 23), store=store, run_id="RUN_2").select(*key))
    history = read_table(spark, small, "tax_versions").select("party_id", *[c for c in tax.BUSINESS_COLUMNS if c != "party_id"], "update_time", "run_id", "file_date")
    history = history.unionByName(spark.read.parquet(os.path.join(store, "history")).where("run_id = 'RUN_1'").select(*history.columns))
    lines = tax.files_named_for(read_table(spark, small, "tax_file_lines"), dt.date(2026, 1, 23))
    expected = tax.changes_against(tax.stage(tax.land_raw(lines)), history)
    assert loaded == rows(expected.select(*key)) and loaded
    assert rows(tax.tax_daily_load(spark, small, day=dt.date(2026, 1, 23), store=store, run_id="RUN_2").select(*key)) == loaded
    kept = tax._kept_latest(spark, store)
    assert [v.label for v in kept.versions()] == ["RUN_1", "RUN_2", "RUN_2"]
    whole = tax.latest_versions(tax._history(spark, small, store))
    assert rows(kept.read().select(*whole.columns)) == rows(whole)


def test_company_loads_build_on_each_other(spark, small, tmp_path):
    store = str(tmp_path / "store")
    first = rows(registry.company_current_upsert(spark, small, store=store))
    assert rows(registry.company_current_upsert(spark, small, store=store)) == first


def test_reruns_without_changes_return_nothing(spark, small, tmp_path):
    """A month compared with itself has no changes, also where the store holds rows of an earlier run."""
    from regiflow.plans import factory

    store = str(tmp_path / "store")
    assert factory.factory_month_changes(spark, small, store=store).count() > 0
    assert factory.factory_month_changes(spark, small, previous="202601", store=store).count() == 0
