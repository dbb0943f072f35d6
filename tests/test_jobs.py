"""Job behaviour: gates stop a run before merging, reruns are idempotent, nothing is lost or doubled."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from regiflow.operators import responses as resp
from regiflow.plans import factory, registry, tax
from regiflow.sources.tables import read_table
from regiflow.sources.tax_files import files_named_for, land_raw, stage
from regiflow.streaming import jobs


def test_daily_load_fails_on_file_date_and_writes_no_history(spark, small, tmp_path):
    # The file named for 2026-01-22 carries its date as yyyy/MM/dd, which the gate rejects.
    store = str(tmp_path / "store")
    with pytest.raises(tax.GateError):
        tax.tax_daily_load(spark, small, day=dt.date(2026, 1, 22), store=store)
    assert not os.path.exists(os.path.join(store, "history"))
    assert tax._committed_runs(spark, store) == []


def test_rerun_of_a_run_replaces_its_output(spark, small, tmp_path):
    store = str(tmp_path / "store")
    lines = files_named_for(read_table(spark, small, "tax_file_lines"), dt.date(2026, 1, 23))
    history = read_table(spark, small, "tax_versions")
    control = read_table(spark, small, "tax_control")
    when = dt.datetime(2026, 1, 23, 3, 0, 0)
    first = tax.load_snapshot(spark, lines, history, control, store, expected_day=dt.date(2026, 1, 23), run_time=when, run_id="RUN_X")
    n = first.count()
    again = tax.load_snapshot(spark, lines, history, control, store, expected_day=dt.date(2026, 1, 23), run_time=when, run_id="RUN_X")
    assert again.count() == n > 0
    assert spark.read.parquet(os.path.join(store, "history")).where(F.col("run_id") == "RUN_X").count() == n


def test_reloading_a_snapshot_appends_nothing(spark, small, tmp_path):
    store = str(tmp_path / "store")
    appended = tax.tax_daily_load(spark, small, day=dt.date(2026, 1, 23), store=store)
    assert appended.count() > 0
    lines = files_named_for(read_table(spark, small, "tax_file_lines"), dt.date(2026, 1, 23))
    history = tax._history(spark, small, store)
    assert tax.changes_against(stage(land_raw(lines)), history).count() == 0


def test_a_then_b_then_a_gives_three_versions(spark, tmp_path):
    # Made-up one-party snapshot files; the party's name flips between two values.
    header = "統一編號,營業地址,總機構統一編號,營業人名稱,資本額,設立日期,組織別名稱,使用統一發票,行業代號,名稱,行業代號1,名稱1,行業代號2,名稱2,行業代號3,名稱3"

    def snapshot(day, name):
        text = [header, day.isoformat(), f"10000001,範例路12號,,{name},100,1090106,獨資,Y,471112,便利商店,,,,,,"]
        return spark.createDataFrame(
            [(f"T_{day:%Y%m%d}.csv", i + 1, t, "u", dt.datetime(2026, 1, 1)) for i, t in enumerate(text)],
            "file_name string, line_no int, line_text string, source_url string, downloaded_at timestamp",
        )

    store = str(tmp_path / "store")
    history = spark.createDataFrame([], read_table(spark, os.environ["TEST_DATA_DIR"] + "/sf0.001", "tax_versions").schema)
    control = spark.createDataFrame([], "party_id string, com_1_type string, com_3_type string, com_d_type string, com_type string, bnh_type string, biz_type string")
    kinds = []
    for n, (day, name) in enumerate([(dt.date(2026, 2, 1), "甲"), (dt.date(2026, 2, 2), "乙"), (dt.date(2026, 2, 3), "甲")]):
        out = tax.load_snapshot(spark, snapshot(day, name), history, control, store, expected_day=day,
                                run_time=dt.datetime(2026, 2, 1 + n, 3), run_id=f"RUN_{n}")
        kinds += [r.change_kind for r in out.collect()]
        history = history.unionByName(spark.read.parquet(os.path.join(store, "history")).where(F.col("run_id") == f"RUN_{n}").select(*history.columns))
    assert kinds == ["NEW", "CHANGED", "CHANGED"]
    assert history.count() == 3


def test_trade_export_lists_every_target_once(spark, small):
    out = registry.trade_export_job(spark, small)
    targets = registry.clean_targets(read_table(spark, small, "crawl_targets")).select("party_id").distinct()
    assert out.count() == targets.count() == out.select("party_id").distinct().count()
    assert out.join(targets, "party_id", "left_anti").count() == 0


def test_daily_load_against_a_latest_table_appends_the_same_rows(spark, small, tmp_path):
    key = ["party_id", "change_kind", "paidin_capital", "party_name", "file_date"]
    plain = tax.tax_daily_load(spark, small, day=dt.date(2026, 1, 23), store=str(tmp_path / "plain")).select(*key)
    latest_path = str(tmp_path / "latest_v0")
    tax.tax_latest_versions(spark, small).write.parquet(latest_path)
    store = str(tmp_path / "with_latest")
    fast = tax.tax_daily_load(spark, small, day=dt.date(2026, 1, 23), store=store, latest_table=latest_path).select(*key)
    assert fast.exceptAll(plain).count() == 0 and plain.exceptAll(fast).count() == 0
    run = tax._committed_runs(spark, store)[0]
    refreshed = spark.read.parquet(os.path.join(store, "latest", run))
    recomputed = tax.latest_versions(tax._history(spark, small, store))
    assert refreshed.exceptAll(recomputed).count() == 0 and recomputed.exceptAll(refreshed).count() == 0


def test_daily_load_backfills_control_and_logs_keyless_rows(spark, small, tmp_path):
    store = str(tmp_path / "store")
    tax.tax_daily_load(spark, small, day=dt.date(2026, 1, 23), store=store)
    run = tax._committed_runs(spark, store)[0]
    control = spark.read.parquet(os.path.join(store, "control", run))
    old = read_table(spark, small, "tax_control")
    assert control.select("party_id").distinct().count() == control.count() >= old.count()
    schema = "file_name string, line_no int, party_id string, reason string, raw_line string, logged_at timestamp, run_id string"
    errors = spark.read.schema(schema).parquet(os.path.join(store, "error_log"))
    assert errors.where(F.col("reason").isin("missing_id", "bad_id")).count() == errors.count()


def test_strict_date_gate_raises_and_lenient_gate_reports(spark, small):
    with pytest.raises(tax.GateError):
        tax.file_date_gate(spark, small, dt.date(2026, 1, 23), strict=True)
    rows = {r.file_name: r.passed for r in tax.file_date_gate(spark, small, dt.date(2026, 1, 23), strict=False).collect()}
    assert sorted(rows.values()) == [False, False, True]


def test_raw_and_staging_counts_reconcile(spark, small):
    assert all(r.matched for r in tax.raw_staging_reconcile(spark, small).collect())


def test_quarantine_and_valid_rows_make_up_the_input(spark, small, tmp_path):
    store = str(tmp_path / "store")
    errors = factory.factory_quarantine(spark, small, store=store)
    valid = spark.read.parquet(os.path.join(store, "valid_stage"))
    assert errors.count() + valid.count() == read_table(spark, small, "factory_rows").count()
    assert errors.where(F.col("error_reason") == "").count() == 0


def test_monthly_job_writes_every_output(spark, small, tmp_path):
    store = str(tmp_path / "store")
    valid = factory.factory_monthly_job(spark, small, "202601", store=store)
    assert valid.count() > 0
    for name in ["error_log", "anomaly_summary", "quality_report", "text_profile", "top_owners", "export", "factory_history"]:
        assert os.path.isdir(os.path.join(store, name)), name
    header = spark.read.text(os.path.join(store, "export", "202601")).first()[0]
    assert header == ",".join(factory.EXPORT_COLUMNS)


def test_shards_partition_the_targets(spark, small):
    shards = [registry.worklist_shard(spark, small, 4, r) for r in range(4)]
    ids = [set(r.party_id for r in s.collect()) for s in shards]
    every = set(r.party_id for r in registry.clean_targets(read_table(spark, small, "crawl_targets")).select("party_id").collect())
    assert set().union(*ids) == every
    assert sum(len(s) for s in ids) == len(every)
    positions = sorted(r.position for r in shards[0].collect())
    assert positions == list(range(1, len(positions) + 1))
    resumed = registry.worklist_shard(spark, small, 4, 0, after=3)
    assert resumed.count() == max(0, len(positions) - 3)


def test_party_id_validation_raise_mode(spark, small):
    with pytest.raises(registry.InvalidPartyId):
        registry.party_id_validation(spark, small, on_invalid="raise")


def test_distinct_estimates_within_five_percent(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    est = {r.file_month: r for r in factory.factory_distinct_estimate(spark, root).collect()}
    cleaned = factory.clean_factories(read_table(spark, root, "factory_rows"))
    exact = cleaned.groupBy("file_month").agg(F.count_distinct("owner_name").alias("o"), F.count_distinct("party_id").alias("p"))
    for r in exact.collect():
        assert abs(est[r.file_month].owners_est - r.o) <= 0.05 * r.o
        assert abs(est[r.file_month].parties_est - r.p) <= 0.05 * r.p
    keys = {(r.run_id, r.data_type): r.keys_est for r in registry.approx_run_request_keys(spark, root).collect()}
    responses = read_table(spark, root, "registry_responses")
    for r in responses.groupBy("run_id", "data_type").agg(F.count_distinct("request_key").alias("k")).collect():
        assert abs(keys[(r.run_id, r.data_type)] - r.k) <= 0.05 * r.k


def test_enrichment_keeps_tried_flags(spark, small):
    # Basic and directors flags, once tried, are never retried; type flags change only for parties
    # on the type list (some type flag untried). The items flag is retried while a company has no items.
    before = {r.party_id: r for r in read_table(spark, small, "tax_control").collect()}
    after = {r.party_id: r for r in registry.enrichment_run(spark, small).collect()}
    assert set(after) == set(before)
    type_flags = ("com_type", "bnh_type", "biz_type")
    for pid, row in before.items():
        for flag in ("com_1_type", "com_d_type"):
            if row[flag] is not None:
                assert after[pid][flag] == row[flag], (pid, flag)
        if all(row[f] is not None for f in type_flags):
            assert all(after[pid][f] == row[f] for f in type_flags), pid


def _split_table(spark, root, name, dest, pieces):
    """Copy a stored table into ``pieces`` files, in reverse order of response time, as a folder."""
    df = read_table(spark, root, name)
    path = os.path.join(dest, f"{name}.parquet")
    df.repartitionByRange(pieces, F.desc("crawled_at")).write.parquet(path)
    return path


def test_profile_stream_equals_batch_in_any_arrival_order(spark, small, tmp_path):
    root = str(tmp_path / "tables")
    _split_table(spark, small, "registry_responses", root, 5)
    store = str(tmp_path / "store")
    streamed = jobs.response_stream_parse(spark, root, store=store, max_files=1)
    batch = registry.company_profiles(spark, small).select(*jobs.PROFILE_COLUMNS)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    restarted = jobs.response_stream_parse(spark, root, store=store, max_files=1)
    assert restarted.exceptAll(batch).count() == 0 and batch.exceptAll(restarted).count() == 0


def test_snapshot_stream_restart_applies_nothing_twice(spark, small, tmp_path):
    store = str(tmp_path / "store")
    first = jobs.tax_snapshot_stream(spark, small, store=store)
    n = first.count()
    assert n > 0
    again = jobs.tax_snapshot_stream(spark, small, store=store)
    assert again.count() == n
    assert again.groupBy("party_id", "file_date").count().where(F.col("count") > 1).count() == 0
    assert os.path.isdir(os.path.join(store, "quarantine"))


def test_snapshot_stream_adds_each_days_parties_to_the_control_table(spark, small, tmp_path):
    # Made-up snapshot files: the first party is known to the control table, the second comes on the second day.
    root, store = str(tmp_path / "tables"), str(tmp_path / "store")
    texts = {
        "T_20260201.csv": ["統一編號", "2026-02-01", "10000001,範例路12號,,甲,100,1090106,獨資,Y,471112,便利商店,,,,,,"],
        "T_20260202.csv": ["統一編號", "2026-02-02", "10000002,範例路13號,,乙,100,1090106,獨資,Y,471112,便利商店,,,,,,"],
    }
    lines = [(name, i + 1, text, "u", dt.datetime(2026, 2, 3)) for name, file in texts.items() for i, text in enumerate(file)]
    spark.createDataFrame(lines, read_table(spark, small, "tax_file_lines").schema).write.parquet(f"{root}/tax_file_lines.parquet")
    spark.createDataFrame([], read_table(spark, small, "tax_versions").schema).write.parquet(f"{root}/tax_versions.parquet")
    spark.createDataFrame([("10000001", "Y")], "party_id string, com_type string").write.parquet(f"{root}/tax_control.parquet")
    jobs.tax_snapshot_stream(spark, root, store=store)
    control = lambda day: sorted(map(tuple, spark.read.parquet(f"{store}/control/RUN_{day}_000000").collect()))
    assert control("20260201") == [("10000001", "Y")]
    assert control("20260202") == [("10000001", "Y"), ("10000002", None)]


def test_trade_stream_exports_each_response_once(spark, small, tmp_path):
    store = str(tmp_path / "store")
    first = jobs.trade_stream_export(spark, small, store=store)
    n = first.count()
    again = jobs.trade_stream_export(spark, small, store=store)
    assert again.count() == n > 0
    assert again.groupBy("response_id", "year").count().where(F.col("count") > 1).count() == 0


def test_unattended_trade_export_resumes_after_stop(spark, small, tmp_path):
    store = str(tmp_path / "store")
    query = jobs.start_trade_export(spark, small, store, flush="1 second")
    query.processAllAvailable()
    query.stop()
    again = jobs.start_trade_export(spark, small, store, flush="1 second")
    again.processAllAvailable()
    again.stop()
    schema = "response_id bigint, party_id string, name string, year int, import_band string, export_band string"
    out = spark.read.schema(schema).option("header", True).csv(os.path.join(store, "trade_csv"))
    batch = jobs.trade_export_rows(read_table(spark, small, "registry_responses"))
    assert out.exceptAll(batch).count() == 0 and batch.exceptAll(out).count() == 0


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_snapshot_stream_keeps_late_and_split_files(spark, small, tmp_path):
    # Every file arrives in two pieces, the newest day's first lines last.
    lines = read_table(spark, small, "tax_file_lines")
    root = str(tmp_path / "tables")
    piece = F.when(F.col("file_name").contains("20260115"), 1 + F.col("line_no") % 2).otherwise(F.col("line_no") % 2 * 3)
    for n in range(4):
        lines.where(piece == n).coalesce(1).write.mode("append").parquet(f"{root}/tax_file_lines.parquet")
    read_table(spark, small, "tax_versions").write.parquet(f"{root}/tax_versions.parquet")
    read_table(spark, small, "tax_control").write.parquet(f"{root}/tax_control.parquet")
    at_once = jobs.tax_snapshot_stream(spark, small, store=str(tmp_path / "at_once"))
    store = str(tmp_path / "pieces")
    in_pieces = jobs.tax_snapshot_stream(spark, root, store=store, max_files=1)
    assert _same(at_once, in_pieces)
    assert _same(at_once, jobs.tax_snapshot_stream(spark, root, store=store, max_files=1))


def test_failed_gate_leaves_an_empty_store(spark, small, tmp_path):
    store = tmp_path / "store"
    with pytest.raises(tax.GateError):
        tax.tax_daily_load(spark, small, day=dt.date(2026, 1, 22), store=str(store))
    assert not store.exists()


def test_loads_into_one_store_build_on_each_other(spark, small, tmp_path):
    store = str(tmp_path / "store")
    first = tax.tax_backfill_load(spark, small, store=store, run_id="RUN_A").count()
    second = tax.tax_daily_load(spark, small, store=store, run_id="RUN_B").count()
    parties = lambda run: spark.read.parquet(os.path.join(store, "control", run)).select("party_id")
    assert parties("RUN_A").exceptAll(parties("RUN_B")).count() == 0
    # A rerun replaces the run's own rows and nothing else, also when it finds no changes.
    assert tax.tax_daily_load(spark, small, store=store, run_id="RUN_B").count() == second
    lines = files_named_for(read_table(spark, small, "tax_file_lines"), dt.date(2026, 1, 23))
    history, control = tax._history(spark, small, store), read_table(spark, small, "tax_control")
    assert tax.load_snapshot(spark, lines, history, control, store, expected_day=None, run_id="RUN_B").count() == 0
    assert spark.read.parquet(os.path.join(store, "history")).count() == first


def test_enrichment_runs_keep_each_others_rows(spark, small, tmp_path):
    # Two work lists: the parties with even and with odd IDs.
    store, found = str(tmp_path / "store"), {}
    for n in range(2):
        root = str(tmp_path / f"tables{n}")
        for name in ("registry_responses", "company_items", "item_catalog"):
            read_table(spark, small, name).write.parquet(f"{root}/{name}.parquet")
        read_table(spark, small, "tax_control").where(F.col("party_id").cast("long") % 2 == n).write.parquet(f"{root}/tax_control.parquet")
        registry.enrichment_run(spark, root, store=store)
        for table in ("company_status", "holdings"):
            rows = registry.enriched_rows(spark, store, table)
            found[table, n] = {r.party_id for r in rows.select("party_id").distinct().collect()}
    for table in ("company_status", "holdings"):
        assert found[table, 0] and found[table, 0] < found[table, 1]


RESPONSE = "response_id long, run_id string, request_key string, data_type string, api_url string, raw_json string, http_status int, crawled_at timestamp"


def _response(n, kind, body, status=200):
    return (n, "RUN_1", "10000001", kind, "u", body, status, dt.datetime(2026, 1, n))


def test_a_failed_fetch_does_not_hide_an_earlier_record(spark, tmp_path):
    # A made-up company record, then an error page.
    fields = ",".join(f'"{f}":"1"' for f in ("Company_Status_Desc", "Capital_Stock_Amount", "Responsible_Name", "Company_Location", "Register_Organization_Desc", "Case_Status"))
    rows = [_response(1, "COMPANY", '[{"Company_Name":"範例",' + fields + "}]"), _response(2, "COMPANY", "<html>", 503)]
    spark.createDataFrame(rows, RESPONSE).write.parquet(f"{tmp_path}/registry_responses.parquet")
    assert [r.party_name for r in registry.company_profiles(spark, str(tmp_path)).collect()] == ["範例"]
    assert [r.party_name for r in jobs.response_stream_parse(spark, str(tmp_path)).collect()] == ["範例"]


def test_trade_stream_keeps_names_and_grades_without_a_year(spark, tmp_path):
    # A made-up trade record.
    body = '{"basic":{"name":" a\\nb "},"grades":[{"year":"2020","import":"A"},{"year":null,"import":"B"},{"year":"2021","import":"C"}]}'
    spark.createDataFrame([_response(1, "TRADE", body)], RESPONSE).write.parquet(f"{tmp_path}/registry_responses.parquet")
    found = jobs.trade_stream_export(spark, str(tmp_path)).collect()
    assert {(r.name, r.year, r.import_band) for r in found} == {(" a\nb ", 2020, "A"), (" a\nb ", None, "B"), (" a\nb ", 2021, "C")}


def test_trade_export_resumes_after_its_own_runs(spark, small, tmp_path):
    store = str(tmp_path / "store")
    first = registry.trade_export_job(spark, small, store=store).where("not is_placeholder").collect()
    registry.trade_export_job(spark, small, store=store)
    again = {r.party_id for r in spark.read.parquet(f"{store}/fetch_list").collect()}
    assert first and again.isdisjoint(r.party_id for r in first)


def test_a_trade_answer_without_a_profile_hides_none(spark, tmp_path):
    # Made-up trade records: a profile, then bands alone.
    rows = [_response(1, "TRADE", '{"basic":{"name":"a"},"grades":[]}'), _response(2, "TRADE", '{"grades":[{"year":"2020","import":"A"}]}')]
    spark.createDataFrame(rows, RESPONSE).write.parquet(f"{tmp_path}/registry_responses.parquet")
    spark.createDataFrame([("10000001", "company")], "party_id string, list_name string").write.parquet(f"{tmp_path}/crawl_targets.parquet")
    spark.createDataFrame([], "party_id string, session_id string, done_at timestamp").write.parquet(f"{tmp_path}/crawl_done.parquet")
    found = registry.trade_export_job(spark, str(tmp_path)).collect()
    assert [(r.name, r.is_placeholder) for r in found] == [("a", False)]


@pytest.mark.parametrize("value, amount", [("5", 5), ("-5", -5), ('"5"', 5), ('"-5"', None), ('" 5 "', None), ("5.5", None), ("null", None), ('"99999999999999999999"', None), ("true", None)])
def test_amounts_are_whole_numbers_or_digits(spark, value, amount):
    # Made-up holdings.
    rows = spark.createDataFrame([_response(1, "DIRECTORS", f'[{{"Person_Name":"a","Person_Shareholding":{value}}}]')], RESPONSE)
    assert [r.shares for r in resp.director_holding_rows(rows).collect()] == [amount]
