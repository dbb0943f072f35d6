"""Parsing of stored registry API responses.

Responses are landed verbatim (body, URL, status, time) before any parsing,
so every parser here reads the stored copy. Each parser first keeps the newest
response per key and type, then checks that it is usable, then reads the body
with a declared schema. Amounts are read as variants, which tell the number -5
from the text "-5".
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiflow.functions.parse import json_integer, parse_roc_date
from regiflow.functions.text import clean_whitespace, fold_fullwidth, trim_blank
from regiflow.operators.versions import latest_by

RESPONSE_ORDER = ["crawled_at", "response_id"]

# Fields of the first record of each response type, as the API names them.
COMPANY_FIELDS = [
    "Business_Accounting_NO", "Company_Name", "Company_Status_Desc", "Capital_Stock_Amount",
    "Paid_In_Capital_Amount", "Responsible_Name", "Company_Location", "Register_Organization_Desc",
    "Company_Setup_Date", "Change_Of_Approval_Data", "Revoke_App_Date", "Sus_App_Date",
    "Case_Status", "Case_Status_Desc",
]
BUSINESS_FIELDS = [
    "President_No", "Business_Name", "Business_Current_Status_Desc", "Business_Register_Funds",
    "Responsible_Name", "Business_Organization_Type_Desc", "Business_Address", "Agency",
    "Business_Setup_Approve_Date", "Business_Item_Old",
]
ITEM_DESC_FIELDS = ["Business_Item", "Category", "Subcategory", "Description", "Content", "Dgbas"]
DIRECTOR_FIELDS = ["Person_Position_Name", "Person_Name", "Juristic_Person_Name", "Person_Shareholding"]
# Fields whose absence counts toward the "suspected business" threshold: all but the ID.
COUNTED_FIELDS = {"COMPANY": COMPANY_FIELDS[1:], "BUSINESS": BUSINESS_FIELDS[1:]}
SUSPECT_THRESHOLD = 7

_STRING_RECORD = "array<map<string,string>>"


# Fields that hold an amount.
AMOUNTS = {"Capital_Stock_Amount", "Paid_In_Capital_Amount", "Business_Register_Funds", "Person_Shareholding"}


def _record_schema(fields: Sequence[str]) -> str:
    return "array<struct<" + ",".join(f"`{f}`:{'variant' if f in AMOUNTS else 'string'}" for f in fields) + ">>"


COMPANY_SCHEMA = _record_schema(COMPANY_FIELDS)
BUSINESS_SCHEMA = _record_schema(BUSINESS_FIELDS)
ITEM_DESC_SCHEMA = _record_schema(ITEM_DESC_FIELDS)
DIRECTORS_SCHEMA = _record_schema(DIRECTOR_FIELDS)
ITEMS_SCHEMA = "array<struct<Business_Accounting_NO:string,Cmp_Business:array<struct<Business_Seq_NO:string,Business_Item:string,Business_Item_Desc:string>>>>"
TYPE_SCHEMA = "array<struct<`TYPE`:string,`exist`:string>>"
TRADE_SCHEMA = (
    "struct<basic:struct<Business_Accounting_NO:string,name:string,name_en:string,address:string>,"
    "grades:array<struct<year:string,`import`:string,`export`:string>>>"
)


# ---------------------------------------------------------------- body checks


def is_json_array(body: Column) -> Column:
    """True when the body parses as a JSON array."""
    return F.coalesce(F.json_array_length(body).isNotNull(), F.lit(False))


def is_json_object(body: Column) -> Column:
    """True when the body parses as a JSON object."""
    return F.coalesce(F.json_object_keys(body).isNotNull(), F.lit(False))


def usable_array(status: str = "http_status", body: str = "raw_json") -> Column:
    """HTTP 200 with a JSON-array body (possibly empty)."""
    return (F.col(status) == 200) & is_json_array(F.col(body))


def body_outcome(status_col: str = "http_status", body_col: str = "raw_json") -> Column:
    """``failed`` (bad status, or body NULL, empty or not JSON), ``empty`` (``[]``) or ``ok``."""
    status, body = F.col(status_col), F.col(body_col)
    valid = is_json_array(body) | is_json_object(body)
    return (
        F.when((status != 200) | body.isNull() | ~valid, "failed")
        .when(F.coalesce(F.json_array_length(body) == 0, F.lit(False)), "empty")
        .otherwise("ok")
    )


def latest_responses(responses: DataFrame, data_type: str, usable: Column | None = None) -> DataFrame:
    """Newest response per request key of one type (crawled_at, then response_id), among the ``usable`` ones if given."""
    rows = responses.where(F.col("data_type") == data_type)
    rows = (rows if usable is None else rows.where(usable)).select(
        "request_key", *RESPONSE_ORDER, "run_id", "http_status", "raw_json"
    )
    return latest_by(rows, ["request_key"], RESPONSE_ORDER)


def latest_classified(responses: DataFrame, data_type: str, statuses: Sequence[str] = ("ok", "suspected_business")) -> DataFrame:
    """Newest response per request key among those of one type that are classified in ``statuses``.

    A later response that failed or holds no record doesn't hide an earlier good one.
    """
    kept = classify(responses.where(F.col("data_type") == data_type)).where(F.col("status").isin(*statuses))
    return latest_by(kept.select("request_key", *RESPONSE_ORDER, "run_id", "http_status", "raw_json"), ["request_key"], RESPONSE_ORDER)


# ---------------------------------------------------------------- classification


def classify(responses: DataFrame) -> DataFrame:
    """Status of COMPANY and BUSINESS responses: fetch_failed, invalid_id, suspected_business or ok."""
    rows = responses.where(F.col("data_type").isin("COMPANY", "BUSINESS"))
    first = F.get(F.from_json(F.col("raw_json"), _STRING_RECORD), 0)

    def missing(record, fields):
        return sum(F.when(trim_blank(F.try_element_at(record, F.lit(f))).isNull(), 1).otherwise(0) for f in fields)

    # The record is bound to a lambda's variable, so a body is parsed once and not once for each field.
    missing_count = F.get(F.transform(F.array(first), lambda record: F.when(
        F.col("data_type") == "COMPANY", missing(record, COUNTED_FIELDS["COMPANY"])
    ).otherwise(missing(record, COUNTED_FIELDS["BUSINESS"]))), 0)
    failed = (F.col("http_status") != 200) | ~is_json_array(F.col("raw_json"))
    empty = F.json_array_length(F.col("raw_json")) == 0
    status = (
        F.when(failed, "fetch_failed")
        .when(empty, "invalid_id")
        .when(missing_count >= SUSPECT_THRESHOLD, "suspected_business")
        .otherwise("ok")
    )
    return rows.select(
        "response_id", "request_key", "data_type", "run_id", "crawled_at", "http_status", "raw_json",
        status.alias("status"),
        F.when(~failed & ~empty, missing_count).cast("int").alias("missing_fields"),
    )


# ---------------------------------------------------------------- per-type parsers


def _text(c: Column) -> Column:
    return clean_whitespace(c)


def company_profile_rows(latest: DataFrame) -> DataFrame:
    """Typed company-status rows from latest COMPANY responses (already filtered to usable ones)."""
    r = F.col("__record")
    return latest.withColumn("__record", F.get(F.from_json("raw_json", COMPANY_SCHEMA), 0)).select(
        F.col("request_key").alias("party_id"),
        _text(r["Company_Name"]).alias("party_name"),
        json_integer(r["Capital_Stock_Amount"]).alias("capital"),
        json_integer(r["Paid_In_Capital_Amount"]).alias("paidin_capital"),
        _text(r["Responsible_Name"]).alias("rep_name"),
        _text(r["Company_Location"]).alias("address"),
        _text(r["Register_Organization_Desc"]).alias("authority"),
        parse_roc_date(r["Company_Setup_Date"]).alias("setup_date"),
        parse_roc_date(r["Change_Of_Approval_Data"]).alias("change_date"),
        parse_roc_date(r["Revoke_App_Date"]).alias("revoke_date"),
        parse_roc_date(r["Sus_App_Date"]).alias("suspend_date"),
        _text(r["Company_Status_Desc"]).alias("status"),
        _text(r["Case_Status"]).alias("case_status"),
        _text(r["Case_Status_Desc"]).alias("case_status_desc"),
        F.col("crawled_at").alias("update_time"),
    )


def company_profiles(responses: DataFrame, statuses: Sequence[str] = ("ok", "suspected_business")) -> DataFrame:
    """One company row per party from its latest COMPANY response classified in ``statuses``."""
    return company_profile_rows(latest_classified(responses, "COMPANY", statuses))


def profiles_from(latest: DataFrame, statuses: Sequence[str] = ("ok", "suspected_business")) -> DataFrame:
    """Company rows of already-latest COMPANY responses classified in ``statuses``."""
    classified = classify(latest.withColumn("data_type", F.lit("COMPANY")))
    return company_profile_rows(classified.where(F.col("status").isin(*statuses)))


def business_profile_rows(latest: DataFrame) -> DataFrame:
    """Typed business rows from already-latest BUSINESS responses (text folded to half width)."""
    r = F.col("__record")

    def text(field):
        return clean_whitespace(fold_fullwidth(r[field]))

    return latest.withColumn("__record", F.get(F.from_json("raw_json", BUSINESS_SCHEMA), 0)).select(
        F.col("request_key").alias("party_id"),
        text("Business_Name").alias("business_name"),
        json_integer(r["Business_Register_Funds"]).alias("capital"),
        text("Responsible_Name").alias("rep_name"),
        text("Business_Address").alias("address"),
        text("Business_Organization_Type_Desc").alias("organization_type"),
        text("Business_Current_Status_Desc").alias("status"),
        text("Agency").alias("agency"),
        parse_roc_date(r["Business_Setup_Approve_Date"]).alias("setup_date"),
        fold_fullwidth(r["Business_Item_Old"]).alias("business_items"),
        F.col("crawled_at").alias("update_time"),
    )


def business_profiles(responses: DataFrame, statuses: Sequence[str] = ("ok", "suspected_business")) -> DataFrame:
    """One business row per party from its latest BUSINESS response classified in ``statuses``."""
    return business_profile_rows(latest_classified(responses, "BUSINESS", statuses))


# Item-list markers: a Chinese numeral 一..十, then any of 一..十, 〇, ○, 零 or 0, then 、
ITEM_MARKER = r"[一二三四五六七八九十][一二三四五六七八九十〇○零0]*、"
# Item code: an ASCII capital, a capital or digit, then five digits.
ITEM_CODE = r"\A(?U)\s*([A-Z][A-Z0-9][0-9]{5})"


def explode_items(profiles: DataFrame, col: str = "business_items") -> DataFrame:
    """One (party_id, pos, code, name) row per numbered item of a business item list."""
    segments = F.slice(F.split(F.col(col), ITEM_MARKER, -1), 2, 1 << 30)
    kept = F.filter(segments, lambda s: F.regexp_replace(s, r"(?U)^\s+|\s+$", "") != "")
    exploded = profiles.select("party_id", F.posexplode(kept).alias("__pos", "__seg"))
    code = F.nullif(F.regexp_extract(F.col("__seg"), ITEM_CODE, 1), F.lit(""))
    rest = F.when(code.isNull(), F.col("__seg")).otherwise(F.regexp_replace(F.col("__seg"), ITEM_CODE, ""))
    return exploded.select(
        "party_id",
        (F.col("__pos") + 1).cast("int").alias("pos"),
        code.alias("code"),
        F.nullif(F.regexp_replace(rest, r"(?U)^\s+|\s+$", ""), F.lit("")).alias("name"),
    )


def company_item_rows(responses: DataFrame) -> DataFrame:
    """Distinct (party_id, business_item) of each party's latest usable COMPANY_ITEMS response."""
    return item_rows_from(latest_responses(responses, "COMPANY_ITEMS", usable_array()))


def item_rows_from(latest: DataFrame) -> DataFrame:
    """Distinct (party_id, business_item) of already-latest COMPANY_ITEMS responses that are usable."""
    latest = latest.where(usable_array())
    records = latest.select(F.col("request_key").alias("party_id"), F.explode(F.from_json("raw_json", ITEMS_SCHEMA)).alias("__r"))
    items = records.select("party_id", F.explode("__r.Cmp_Business").alias("__i")).select(
        "party_id", F.nullif(F.trim(F.col("__i.Business_Item")), F.lit("")).alias("business_item")
    )
    return items.where(F.col("business_item").isNotNull()).distinct()


def item_description_rows(responses: DataFrame) -> DataFrame:
    """Hierarchy and text of each item code from its latest non-empty ITEM_DESC response."""
    latest = latest_responses(responses, "ITEM_DESC", usable_array() & (F.json_array_length("raw_json") > 0))
    r = F.get(F.from_json(F.col("raw_json"), ITEM_DESC_SCHEMA), 0)
    parts = F.split(r["Dgbas"], "\t", 2)
    blank = lambda c: F.nullif(c, F.lit(""))
    return latest.select(
        F.col("request_key").alias("business_item"),
        blank(r["Category"]).alias("category"),
        blank(r["Subcategory"]).alias("subcategory"),
        blank(r["Description"]).alias("description"),
        blank(r["Content"]).alias("content"),
        blank(F.get(parts, 0)).alias("dgbas_code"),
        blank(F.get(parts, 1)).alias("dgbas_desc"),
    )


def director_holding_rows(responses: DataFrame) -> DataFrame:
    """One row per entry of each party's latest usable DIRECTORS response, with its run."""
    return holding_rows_from(latest_responses(responses, "DIRECTORS", usable_array()))


def holding_rows_from(latest: DataFrame) -> DataFrame:
    """One row per entry of already-latest DIRECTORS responses that are usable, with their run."""
    latest = latest.where(usable_array())
    entries = latest.select(
        F.col("request_key").alias("party_id"), "run_id",
        F.posexplode(F.from_json("raw_json", DIRECTORS_SCHEMA)).alias("__pos", "__e"),
    )
    return entries.select(
        "party_id",
        (F.col("__pos") + 1).cast("int").alias("seq"),
        trim_blank(F.col("__e.Person_Position_Name")).alias("position"),
        trim_blank(F.col("__e.Person_Name")).alias("person_name"),
        trim_blank(F.col("__e.Juristic_Person_Name")).alias("juristic_person"),
        json_integer(F.col("__e.Person_Shareholding")).alias("shares"),
        "run_id",
    )


# Entity types named in type-check responses.
TYPE_COMPANY, TYPE_BRANCH, TYPE_BUSINESS = "公司", "分公司", "商業"


def entity_type_rows(responses: DataFrame) -> DataFrame:
    """Company, branch and business flags from each party's latest usable TYPE response."""
    latest = latest_responses(responses, "TYPE").where(usable_array())
    entries = F.from_json(F.col("raw_json"), TYPE_SCHEMA)

    def flag(kind):
        hit = F.exists(entries, lambda e: (F.trim(e["TYPE"]) == kind) & (e["exist"] == "Y"))
        return F.when(F.coalesce(hit, F.lit(False)), "Y").otherwise("N")

    return latest.select(
        F.col("request_key").alias("party_id"),
        flag(TYPE_COMPANY).alias("com_type"),
        flag(TYPE_BRANCH).alias("bnh_type"),
        flag(TYPE_BUSINESS).alias("biz_type"),
        "crawled_at",
    )


def parsed_trade(responses: DataFrame) -> DataFrame:
    """TRADE responses with status 200 whose body is a JSON object with a basic record, parsed as ``__t``."""
    return responses.where((F.col("data_type") == "TRADE") & (F.col("http_status") == 200)).select(
        "run_id", "request_key", *RESPONSE_ORDER,
        F.when(is_json_object(F.col("raw_json")), F.from_json("raw_json", TRADE_SCHEMA)).alias("__t"),
    ).where(F.col("__t.basic").isNotNull())


def trade_latest(responses: DataFrame) -> DataFrame:
    """Latest TRADE response per party whose body is a JSON object, parsed."""
    latest = latest_responses(responses, "TRADE", (F.col("http_status") == 200) & is_json_object(F.col("raw_json")))
    return latest.select(
        F.col("request_key").alias("party_id"), "response_id", "crawled_at",
        F.from_json("raw_json", TRADE_SCHEMA).alias("__t"),
    )


def _band(c: Column) -> Column:
    return F.nullif(F.upper(F.trim(c)), F.lit(""))


def trade_grade_rows(parsed: DataFrame) -> DataFrame:
    """Yearly import and export bands per party; a year listed twice keeps its later entry."""
    entries = parsed.select("party_id", F.posexplode("__t.grades").alias("__pos", "__g")).select(
        "party_id", F.col("__g.year").try_cast("int").alias("year"), "__pos",
        _band(F.col("__g.import")).alias("import_band"), _band(F.col("__g.export")).alias("export_band"),
    )
    return latest_by(entries, ["party_id", "year"], ["__pos"]).select("party_id", "year", "import_band", "export_band")
