"""Every deterministic query against its reference SQL, on the small tables and on the odd ones.

The odd tables carry NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from oracle import diff, duck
from regiflow.plans import factory, factory_sql, histories, histories_sql, overview, overview_sql, registry, registry_sql, tax, tax_sql
from regiflow.streaming import jobs, streaming_sql

CASES = [
    (tax.tax_raw_landing, tax_sql.TAX_RAW_LANDING),
    (tax.tax_file_dates, tax_sql.TAX_FILE_DATES),
    (tax.file_date_check, tax_sql.FILE_DATE_GATE),
    (tax.tax_staging, tax_sql.TAX_STAGING),
    (tax.raw_staging_reconcile, tax_sql.RAW_STAGING_RECONCILE),
    (tax.tax_latest_versions, tax_sql.TAX_LATEST_VERSIONS),
    (tax.tax_change_detection, tax_sql.TAX_CHANGE_DETECTION),
    (tax.tax_error_log, tax_sql.TAX_ERROR_LOG),
    (tax.fullwidth_fold, tax_sql.FULLWIDTH_FOLD),
    (tax.digit_parse, tax_sql.DIGIT_PARSE),
    (tax.row_fingerprint, tax_sql.ROW_FINGERPRINT),
    (tax.orphan_branches, tax_sql.ORPHAN_BRANCHES),
    (tax.history_repeat_check, tax_sql.HISTORY_REPEAT_CHECK),
    (tax.version_field_diff, tax_sql.VERSION_FIELD_DIFF),
    (tax.change_rate_alerts, tax_sql.CHANGE_RATE_ALERTS),
    (tax.run_layer_report, tax_sql.RUN_LAYER_REPORT),
    (tax.control_backfill, tax_sql.CONTROL_BACKFILL),
    (tax.tax_daily_load, tax_sql.TAX_DAILY_LOAD),
    (tax.tax_backfill_load, tax_sql.TAX_BACKFILL_LOAD),
    (tax.latest_table_refresh, tax_sql.LATEST_TABLE_REFRESH),
    (tax.merge_audit, tax_sql.MERGE_AUDIT),
    (factory.factory_text_clean, factory_sql.FACTORY_TEXT_CLEAN),
    (factory.html_unescape, factory_sql.HTML_UNESCAPE),
    (factory.punctuation_strip, factory_sql.PUNCTUATION_STRIP),
    (factory.private_use_scrub, factory_sql.PRIVATE_USE_SCRUB),
    (factory.nfc_normalize, factory_sql.NFC_NORMALIZE),
    (factory.whitespace_clean, factory_sql.WHITESPACE_CLEAN),
    (factory.roc_date_parse, factory_sql.ROC_DATE_PARSE),
    (factory.factory_code_split, factory_sql.FACTORY_CODE_SPLIT),
    (factory.factory_anomaly_tags, factory_sql.FACTORY_ANOMALY_TAGS),
    (factory.factory_duplicate_keys, factory_sql.FACTORY_DUPLICATE_KEYS),
    (factory.factory_anomaly_summary, factory_sql.FACTORY_ANOMALY_SUMMARY),
    (factory.factory_quality_report, factory_sql.FACTORY_QUALITY_REPORT),
    (factory.factory_text_profile, factory_sql.FACTORY_TEXT_PROFILE),
    (factory.top_factory_owners, factory_sql.TOP_FACTORY_OWNERS),
    (factory.factory_monthly_job, factory_sql.FACTORY_MONTHLY_JOB),
    (factory.factory_csv_export, factory_sql.FACTORY_CSV_EXPORT),
    (factory.factory_month_changes, factory_sql.FACTORY_MONTH_CHANGES),
    (registry.response_classification, registry_sql.RESPONSE_CLASSIFICATION),
    (registry.response_run_report, registry_sql.RESPONSE_RUN_REPORT),
    (registry.repeated_request_report, registry_sql.REPEATED_REQUEST_REPORT),
    (registry.raw_response_landing, registry_sql.RAW_RESPONSE_LANDING),
    (registry.entity_type_flags, registry_sql.ENTITY_TYPE_FLAGS),
    (registry.company_profiles, registry_sql.COMPANY_PROFILES),
    (registry.business_profiles, registry_sql.BUSINESS_PROFILES),
    (registry.business_item_explode, registry_sql.BUSINESS_ITEM_EXPLODE),
    (registry.company_item_rows, registry_sql.COMPANY_ITEM_ROWS),
    (registry.item_description_rows, registry_sql.ITEM_DESCRIPTION_ROWS),
    (registry.director_holding_rows, registry_sql.DIRECTOR_HOLDING_ROWS),
    (registry.default_fill, registry_sql.DEFAULT_FILL),
    (registry.trade_records, registry_sql.TRADE_RECORDS),
    (registry.trade_band_decode, registry_sql.TRADE_BAND_DECODE),
    (registry.trade_export_job, registry_sql.TRADE_EXPORT_JOB),
    (registry.company_target_completion, registry_sql.COMPANY_TARGET_COMPLETION),
    (registry.company_current_upsert, registry_sql.COMPANY_CURRENT_UPSERT),
    (registry.company_upsert_job, registry_sql.COMPANY_UPSERT_JOB),
    (registry.business_upsert_job, registry_sql.BUSINESS_UPSERT_JOB),
    (registry.registry_history_job, registry_sql.REGISTRY_HISTORY_JOB),
    (registry.business_history_job, registry_sql.BUSINESS_HISTORY_JOB),
    (registry.party_id_validation, registry_sql.PARTY_ID_VALIDATION),
    (registry.pending_targets, registry_sql.PENDING_TARGETS),
    (registry.done_id_union, registry_sql.DONE_ID_UNION),
    (registry.worklist_shard, registry_sql.WORKLIST_SHARD),
    (registry.enrichment_worklists, registry_sql.ENRICHMENT_WORKLISTS),
    (registry.companies_without_items, registry_sql.COMPANIES_WITHOUT_ITEMS),
    (registry.undescribed_item_codes, registry_sql.UNDESCRIBED_ITEM_CODES),
    (registry.control_flag_update, registry_sql.CONTROL_FLAG_UPDATE),
    (registry.enrichment_type_stage, registry_sql.ENRICHMENT_TYPE_STAGE),
    (registry.enrichment_basic_stage, registry_sql.ENRICHMENT_BASIC_STAGE),
    (registry.enrichment_items_stage, registry_sql.ENRICHMENT_ITEMS_STAGE),
    (registry.enrichment_directors_stage, registry_sql.ENRICHMENT_DIRECTORS_STAGE),
    (registry.enrichment_descriptions_stage, registry_sql.ENRICHMENT_DESCRIPTIONS_STAGE),
    (registry.enrichment_run, registry_sql.ENRICHMENT_RUN),
    (histories.factory_history_job, histories_sql.FACTORY_HISTORY_JOB),
    (histories.factory_history_rollup, histories_sql.FACTORY_HISTORY_ROLLUP),
    (histories.trade_history_job, histories_sql.TRADE_HISTORY_JOB),
    (histories.tax_record_periods, histories_sql.TAX_RECORD_PERIODS),
    (overview.party_overview, overview_sql.PARTY_OVERVIEW),
    (overview.registry_mismatches, overview_sql.REGISTRY_MISMATCHES),
    (tax.tax_closed_parties, tax_sql.TAX_CLOSED_PARTIES),
    (tax.head_office_groups, tax_sql.HEAD_OFFICE_GROUPS),
    (jobs.tax_snapshot_stream, streaming_sql.TAX_SNAPSHOT_STREAM),
]


@pytest.fixture(scope="module")
def connections(small, odd):
    return {"small": (small, duck(small)), "odd": (odd, duck(odd))}


@pytest.mark.parametrize("tables", ["small", "odd"])
@pytest.mark.parametrize("query, sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, connections, tables, query, sql):
    root, con = connections[tables]
    only_spark, only_sql = diff(query(spark, root), con, sql)
    assert not only_spark and not only_sql, (only_spark[:5], only_sql[:5])


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_quarantine_matches_reference_sql_apart_from_its_clock(spark, connections, tables, tmp_path):
    root, con = connections[tables]
    errors = factory.factory_quarantine(spark, root, store=str(tmp_path / "store"))
    columns = ["factory_id", "party_id", "factory_name", "file_month", "error_codes", "error_reason"]
    only_spark, only_sql = diff(errors, con, factory_sql.FACTORY_QUARANTINE, columns)
    assert not only_spark and not only_sql, (only_spark[:5], only_sql[:5])
