"""Physical plans: Python runs only where Spark has no built-in, and no join pairs every row with every row."""

from __future__ import annotations

import pytest

from regiflow.operators.versions import changes_in_order
from regiflow.plans import factory, histories, registry, tax
from regiflow.sources.tables import read_table

# Queries whose plans may hold Arrow-batched pandas UDFs (HTML entities and NFC in factory text cleaning).
TEXT_UDF = {factory.factory_text_clean, factory.html_unescape, factory.nfc_normalize, factory.factory_anomaly_tags, factory.top_factory_owners}
QUERIES = [
    tax.tax_change_detection, tax.tax_latest_versions, tax.row_fingerprint, tax.orphan_branches, tax.version_field_diff,
    tax.history_repeat_check, tax.change_rate_alerts, tax.run_layer_report, tax.raw_staging_reconcile,
    factory.factory_text_clean, factory.html_unescape, factory.nfc_normalize, factory.factory_anomaly_tags,
    factory.top_factory_owners, factory.whitespace_clean, factory.roc_date_parse, factory.factory_duplicate_keys,
    registry.response_classification, registry.company_profiles, registry.business_item_explode,
    registry.entity_type_flags, registry.trade_band_decode, registry.company_target_completion,
    registry.worklist_shard, registry.undescribed_item_codes, registry.enrichment_type_stage,
]


def _executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_plan_has_no_row_at_a_time_python_or_pairwise_join(spark, small, query):
    plan = _executed_plan(query(spark, small))
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    if query not in TEXT_UDF:
        assert "ArrowEvalPython" not in plan and "MapInPandas" not in plan


def test_change_detection_pushes_the_file_filter_and_prunes_columns(spark, small):
    plan = _executed_plan(tax.tax_change_detection(spark, small))
    lines_scan = [line for line in plan.splitlines() if "tax_file_lines" in line and "FileScan" in line]
    assert lines_scan, plan
    assert "StringContains(file_name,20260123)" in lines_scan[0]
    assert "source_url" not in lines_scan[0] and "downloaded_at" not in lines_scan[0]


def test_repeated_parties_are_joined_only_where_codes_are_used(spark, small):
    tagged = factory.tag_factories(factory.clean_factories(read_table(spark, small, "factory_rows")))
    joins = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count("Join LeftOuter")
    assert joins(tagged.where("not quarantined").select(*factory.FACTORY_COLUMNS)) == 1
    assert joins(tagged) == 2


def test_fingerprints_are_made_after_the_shuffle(spark, small):
    rows = spark.range(9).selectExpr("cast(id % 3 as string) as party_id", "id as day", "cast(id as string) as name")
    for df in (changes_in_order(rows, ["party_id"], "day", ["name"]), histories.tax_record_periods(spark, small)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert plan.index("md5(") < plan.index("Exchange hashpartitioning(party_id")


def _nodes(plan):
    yield plan
    for i in range(plan.children().size()):
        yield from _nodes(plan.children().apply(i))


def test_rollup_joins_factory_counts_without_moving_text(spark, small):
    plan = histories.factory_history_rollup(spark, small)._jdf.queryExecution().optimizedPlan()
    join, = [n for n in _nodes(plan) if n.nodeName() == "Join"]
    moved = {join.left().output().apply(i).name() for i in range(join.left().output().size())}
    assert moved == {"factory_id", "file_month", "__faulty", "__key"}
