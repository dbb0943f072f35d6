"""Reference SQL (DuckDB dialect) for the registry-response, crawl-list and enrichment queries.

Each constant states in plain SQL what the query of the same name in
:mod:`regiflow.plans.registry` returns; the tests compare the two.
"""

from __future__ import annotations

from regiflow.plans.tax_sql import WS, clean_ws, digits, fold_width, roc_date, trim_ws


# Responses with bodies that are not valid JSON (HTML pages, empty text) read as NULL bodies,
# so JSON functions only ever see valid input.
RESPONSES = (
    "(SELECT * REPLACE (CASE WHEN coalesce(json_valid(raw_json), false) THEN raw_json END AS raw_json) "
    "FROM registry_responses)"
)


def latest(data_type: str, name: str | None = None, where: str = "TRUE") -> str:
    """CTE: the newest response per request key of one type (crawled_at, then response_id)."""
    name = name or f"latest_{data_type.lower()}"
    return f"""{name} AS (
  SELECT * FROM {RESPONSES} WHERE data_type = '{data_type}' AND {where}
  QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY crawled_at DESC, response_id DESC) = 1
)"""


IS_ARRAY = "coalesce(json_valid(raw_json) AND json_type(raw_json) = 'ARRAY', false)"
IS_OBJECT = "coalesce(json_valid(raw_json) AND json_type(raw_json) = 'OBJECT', false)"
# The body, or an empty object where it is not JSON: for functions that fail on malformed text.
SAFE_BODY = "(CASE WHEN json_valid(raw_json) THEN raw_json ELSE '{}' END)"
USABLE_ARRAY = f"(http_status = 200 AND {IS_ARRAY})"

_COMPANY_COUNTED = [
    "Company_Name", "Company_Status_Desc", "Capital_Stock_Amount", "Paid_In_Capital_Amount", "Responsible_Name",
    "Company_Location", "Register_Organization_Desc", "Company_Setup_Date", "Change_Of_Approval_Data",
    "Revoke_App_Date", "Sus_App_Date", "Case_Status", "Case_Status_Desc",
]
_BUSINESS_COUNTED = [
    "Business_Name", "Business_Current_Status_Desc", "Business_Register_Funds", "Responsible_Name",
    "Business_Organization_Type_Desc", "Business_Address", "Agency", "Business_Setup_Approve_Date", "Business_Item_Old",
]


def _missing(fields) -> str:
    return " + ".join(f"(CASE WHEN nullif({trim_ws(f'(raw_json->0->>{chr(39)}{f}{chr(39)})')}, '') IS NULL THEN 1 ELSE 0 END)" for f in fields)


CLASSIFY = f"""(
  CASE WHEN http_status <> 200 OR NOT {IS_ARRAY} THEN 'fetch_failed'
       WHEN json_array_length(raw_json) = 0 THEN 'invalid_id'
       WHEN (CASE WHEN data_type = 'COMPANY' THEN {_missing(_COMPANY_COUNTED)} ELSE {_missing(_BUSINESS_COUNTED)} END) >= 7
         THEN 'suspected_business'
       ELSE 'ok' END)"""

MISSING = f"""(
  CASE WHEN http_status <> 200 OR NOT {IS_ARRAY} OR json_array_length(raw_json) = 0 THEN NULL
       WHEN data_type = 'COMPANY' THEN {_missing(_COMPANY_COUNTED)} ELSE {_missing(_BUSINESS_COUNTED)} END)"""


def _r(field: str) -> str:
    return f"(raw_json->0->>'{field}')"


def _amount(field: str) -> str:
    """A JSON integer, or a string of ASCII digits."""
    return _whole(f"(raw_json->0->'{field}')")


def _whole(value: str) -> str:
    return f"""(CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(({value}->>'$') AS BIGINT)
       WHEN json_type({value}) = 'VARCHAR' THEN {digits(f"({value}->>'$')", "BIGINT")} END)"""


COMPANY_PROFILE_COLUMNS = f"""
  request_key AS party_id,
  {clean_ws(_r("Company_Name"))} AS party_name,
  {_amount("Capital_Stock_Amount")} AS capital,
  {_amount("Paid_In_Capital_Amount")} AS paidin_capital,
  {clean_ws(_r("Responsible_Name"))} AS rep_name,
  {clean_ws(_r("Company_Location"))} AS address,
  {clean_ws(_r("Register_Organization_Desc"))} AS authority,
  {roc_date(_r("Company_Setup_Date"))} AS setup_date,
  {roc_date(_r("Change_Of_Approval_Data"))} AS change_date,
  {roc_date(_r("Revoke_App_Date"))} AS revoke_date,
  {roc_date(_r("Sus_App_Date"))} AS suspend_date,
  {clean_ws(_r("Company_Status_Desc"))} AS status,
  {clean_ws(_r("Case_Status"))} AS case_status,
  {clean_ws(_r("Case_Status_Desc"))} AS case_status_desc,
  crawled_at AS update_time"""

# Company profiles: one per party from its latest COMPANY response classified ok or suspected_business.
_RECORD = f"{CLASSIFY} IN ('ok', 'suspected_business')"
PROFILES = (
    latest("COMPANY", where=_RECORD)
    + f""",
profiles AS (
  SELECT {COMPANY_PROFILE_COLUMNS} FROM latest_company
  WHERE {CLASSIFY} IN ('ok', 'suspected_business')
)"""
)


def _biz(field: str) -> str:
    return clean_ws(fold_width(_r(field)))


BUSINESS_PROFILES_CTE = (
    latest("BUSINESS", where=_RECORD)
    + f""",
business AS (
  SELECT request_key AS party_id,
    {_biz("Business_Name")} AS business_name,
    {_amount("Business_Register_Funds")} AS capital,
    {_biz("Responsible_Name")} AS rep_name,
    {_biz("Business_Address")} AS address,
    {_biz("Business_Organization_Type_Desc")} AS organization_type,
    {_biz("Business_Current_Status_Desc")} AS status,
    {_biz("Agency")} AS agency,
    {roc_date(_r("Business_Setup_Approve_Date"))} AS setup_date,
    {fold_width(_r("Business_Item_Old"))} AS business_items,
    crawled_at AS update_time,
    {CLASSIFY} AS cls
  FROM latest_business
)"""
)

_MARKER = "[一二三四五六七八九十][一二三四五六七八九十〇○零0]*、"
_CODE = f"^{WS}*([A-Z][A-Z0-9][0-9]{{5}})"

ITEMS_EXPLODED = f"""
segs AS (
  SELECT party_id, list_filter(regexp_split_to_array(business_items, '{_MARKER}')[2:],
                               lambda s: {trim_ws("s")} <> '') AS segs
  FROM business WHERE cls IN ('ok', 'suspected_business') AND business_items IS NOT NULL
),
one AS (SELECT party_id, p, segs[p] AS seg FROM (SELECT *, unnest(range(1, len(segs) + 1)) AS p FROM segs)),
items AS (
  SELECT party_id, CAST(p AS INTEGER) AS pos, nullif(regexp_extract(seg, '{_CODE}', 1), '') AS code,
    nullif({trim_ws(f"CASE WHEN regexp_matches(seg, '{_CODE}') THEN regexp_replace(seg, '{_CODE}', '') ELSE seg END")}, '') AS name
  FROM one
)"""

RESPONSE_CLASSIFICATION = f"""
SELECT response_id, request_key, data_type, {CLASSIFY} AS status, CAST({MISSING} AS INTEGER) AS missing_fields
FROM {RESPONSES} WHERE data_type IN ('COMPANY', 'BUSINESS')
"""

_FAILED = f"(http_status <> 200 OR raw_json IS NULL OR NOT (coalesce(json_valid(raw_json), false) AND json_type(raw_json) IN ('ARRAY', 'OBJECT')))"
_EMPTY = f"(http_status = 200 AND {IS_ARRAY} AND json_array_length(raw_json) = 0)"

RESPONSE_RUN_REPORT = f"""
SELECT run_id, data_type, count(*) AS responses,
  count(*) FILTER (WHERE NOT {_FAILED} AND NOT {_EMPTY}) AS ok,
  count(*) FILTER (WHERE NOT {_FAILED} AND {_EMPTY}) AS empty,
  count(*) FILTER (WHERE {_FAILED}) AS failed,
  count(DISTINCT request_key) AS keys,
  count(*) FILTER (WHERE {_FAILED}) / count(*) AS failure_rate
FROM {RESPONSES} GROUP BY run_id, data_type
"""

REPEATED_REQUEST_REPORT = f"""
SELECT request_key, data_type, count(*) AS requests, count(DISTINCT run_id) AS runs,
  count(*) FILTER (WHERE http_status = 200 AND (
      ({IS_ARRAY} AND json_array_length(raw_json) > 0) OR ({IS_OBJECT} AND len(json_keys(raw_json)) > 0))) AS usable,
  max(crawled_at) AS last_crawled
FROM {RESPONSES} GROUP BY request_key, data_type HAVING count(*) > 1
"""

RAW_RESPONSE_LANDING = """
SELECT response_id, run_id, data_type, request_key, api_url, raw_json, http_status, crawled_at,
       CAST(length(raw_json) AS INTEGER) AS body_chars
FROM registry_responses WHERE run_id = (SELECT max(run_id) FROM registry_responses)
"""

_TYPES = "json_transform(raw_json, '[{\"TYPE\":\"VARCHAR\",\"exist\":\"VARCHAR\"}]')"


def _type_flag(kind: str) -> str:
    return f"CASE WHEN len(list_filter({_TYPES}, lambda e: {trim_ws('e.TYPE')} = '{kind}' AND e.exist = 'Y')) > 0 THEN 'Y' ELSE 'N' END"


TYPE_FLAGS = (
    latest("TYPE")
    + f""",
type_flags AS (
  SELECT request_key AS party_id, {_type_flag("公司")} AS com_type, {_type_flag("分公司")} AS bnh_type,
         {_type_flag("商業")} AS biz_type
  FROM latest_type WHERE {USABLE_ARRAY}
)"""
)

ENTITY_TYPE_FLAGS = f"WITH {TYPE_FLAGS} SELECT * FROM type_flags"

COMPANY_PROFILES = f"WITH {PROFILES} SELECT * FROM profiles"

BUSINESS_PROFILES = f"""
WITH {BUSINESS_PROFILES_CTE}
SELECT party_id, business_name, capital, rep_name, address, organization_type, status, agency, setup_date,
       business_items, update_time
FROM business WHERE cls IN ('ok', 'suspected_business')
"""

BUSINESS_ITEM_EXPLODE = f"WITH {BUSINESS_PROFILES_CTE}, {ITEMS_EXPLODED.strip()} SELECT * FROM items"

_ITEMS_JSON = "json_transform(raw_json, '[{\"Cmp_Business\":[{\"Business_Item\":\"VARCHAR\"}]}]')"

ITEM_ROWS = (
    latest("COMPANY_ITEMS", where=USABLE_ARRAY)
    + f""",
recs AS (SELECT request_key AS party_id, unnest({_ITEMS_JSON}) AS rec FROM latest_company_items WHERE {USABLE_ARRAY}),
ents AS (SELECT party_id, unnest(rec.Cmp_Business) AS e FROM recs),
item_rows AS (
  SELECT DISTINCT party_id, nullif(trim(e.Business_Item), '') AS business_item FROM ents
  WHERE nullif(trim(e.Business_Item), '') IS NOT NULL
)"""
)

COMPANY_ITEM_ROWS = f"WITH {ITEM_ROWS} SELECT * FROM item_rows"

_TAB = "strpos(d, chr(9))"

DESCRIPTIONS = (
    latest("ITEM_DESC", where=f"{USABLE_ARRAY} AND json_array_length(raw_json) > 0")
    + f""",
descs AS (
  SELECT request_key AS business_item,
    nullif({_r("Category")}, '') AS category, nullif({_r("Subcategory")}, '') AS subcategory,
    nullif({_r("Description")}, '') AS description, nullif({_r("Content")}, '') AS content,
    nullif(CASE WHEN {_TAB} > 0 THEN left(d, {_TAB} - 1) ELSE d END, '') AS dgbas_code,
    nullif(CASE WHEN {_TAB} > 0 THEN substr(d, {_TAB} + 1) END, '') AS dgbas_desc
  FROM (SELECT *, {_r("Dgbas")} AS d FROM latest_item_desc)
  WHERE {USABLE_ARRAY} AND json_array_length(raw_json) > 0
)"""
)

ITEM_DESCRIPTION_ROWS = f"WITH {DESCRIPTIONS} SELECT * FROM descs"

_DIRECTORS_JSON = (
    "json_transform(raw_json, '[{\"Person_Position_Name\":\"VARCHAR\",\"Person_Name\":\"VARCHAR\","
    "\"Juristic_Person_Name\":\"VARCHAR\",\"Person_Shareholding\":\"JSON\"}]')"
)

HOLDINGS = (
    latest("DIRECTORS", where=USABLE_ARRAY)
    + f""",
dl AS (SELECT request_key AS party_id, run_id, {_DIRECTORS_JSON} AS es FROM latest_directors WHERE {USABLE_ARRAY}),
de AS (SELECT party_id, run_id, p, es[p] AS e FROM (SELECT *, unnest(range(1, len(es) + 1)) AS p FROM dl)),
holdings AS (
  SELECT party_id, CAST(p AS INTEGER) AS seq,
    nullif({trim_ws("e.Person_Position_Name")}, '') AS position,
    nullif({trim_ws("e.Person_Name")}, '') AS person_name,
    nullif({trim_ws("e.Juristic_Person_Name")}, '') AS juristic_person,
    {_whole("e.Person_Shareholding")} AS shares,
    run_id
  FROM de
)"""
)

DIRECTOR_HOLDING_ROWS = f"WITH {HOLDINGS} SELECT * FROM holdings"

DEFAULT_FILL = f"""
WITH {PROFILES}
SELECT party_id, coalesce(paidin_capital, 0) AS paidin_capital, paidin_capital IS NULL AS filled FROM profiles
"""

_TRADE_JSON = (
    "json_transform(raw_json, '{\"basic\":{\"name\":\"VARCHAR\",\"address\":\"VARCHAR\"},"
    "\"grades\":[{\"year\":\"VARCHAR\",\"import\":\"VARCHAR\",\"export\":\"VARCHAR\"}]}')"
)

TRADE = (
    latest("TRADE", where=f"http_status = 200 AND {IS_OBJECT}")
    + f""",
trade AS (SELECT request_key AS party_id, response_id, {_TRADE_JSON} AS t FROM latest_trade
          WHERE http_status = 200 AND {IS_OBJECT}),
grades AS (
  SELECT party_id, TRY_CAST(g.year AS INTEGER) AS year, p,
         nullif(upper(trim(g.import)), '') AS import_band, nullif(upper(trim(g.export)), '') AS export_band
  FROM (SELECT party_id, p, t.grades[p] AS g FROM (SELECT *, unnest(range(1, len(t.grades) + 1)) AS p FROM trade))
),
trade_rows AS (
  SELECT party_id, year, import_band, export_band FROM grades
  QUALIFY row_number() OVER (PARTITION BY party_id, year ORDER BY p DESC) = 1
)"""
)

TRADE_RECORDS = f"WITH {TRADE} SELECT * FROM trade_rows"


def _band(col: str, what: str) -> str:
    letter = f"trim({col})"
    values = {"range": ("'>=10'", "'>=9,<10'"), "lower": ("10", "9"), "upper": ("NULL", "10")}[what]
    return f"CASE WHEN {letter} = 'A' THEN {values[0]} WHEN {letter} = 'B' THEN {values[1]} END"


TRADE_BAND_DECODE = f"""
WITH {TRADE}
SELECT party_id, year, import_band, {_band("import_band", "range")} AS import_range,
  CAST({_band("import_band", "lower")} AS INTEGER) AS import_lower, CAST({_band("import_band", "upper")} AS INTEGER) AS import_upper,
  export_band, {_band("export_band", "range")} AS export_range
FROM trade_rows
"""


def targets(list_name: str | None = None) -> str:
    """CTE ``targets``: trimmed 8-digit target IDs (with their list), as typed in the uploaded lists."""
    where = f"list_name = '{list_name}'" if list_name else "TRUE"
    return f"""targets AS (
  SELECT party_id, list_name FROM (SELECT {trim_ws("party_id")} AS party_id, list_name FROM crawl_targets WHERE {where})
  WHERE regexp_full_match(party_id, '[0-9]{{8}}')
)"""


TRADE_EXPORT_JOB = f"""
WITH {latest("TRADE", where=f"http_status = 200 AND {IS_OBJECT} AND json_type(raw_json->'basic') = 'OBJECT'")}, {targets()},
ids AS (SELECT DISTINCT party_id FROM targets),
prof AS (SELECT request_key AS party_id, raw_json->'basic'->>'name' AS name, raw_json->'basic'->>'address' AS address FROM latest_trade)
SELECT i.party_id, p.name, p.address, p.party_id IS NULL AS is_placeholder FROM ids i LEFT JOIN prof p USING (party_id)
"""

COMPANY_TARGET_COMPLETION = f"""
WITH {PROFILES}, {targets("company")},
ids AS (SELECT DISTINCT party_id FROM targets)
SELECT i.party_id, p.party_name, p.status, p.party_id IS NULL AS is_placeholder FROM ids i LEFT JOIN profiles p USING (party_id)
"""

_CURRENT = ["party_id", "party_name", "capital", "paidin_capital", "rep_name", "address", "setup_date", "status", "update_time"]
_CUR = ", ".join(_CURRENT)

COMPANY_CURRENT_UPSERT = f"""
WITH {PROFILES}
SELECT {_CUR} FROM profiles
UNION ALL
SELECT {_CUR} FROM company_current WHERE party_id NOT IN (SELECT party_id FROM profiles)
"""

COMPANY_UPSERT_JOB = (
    f"WITH {latest('COMPANY', where=CLASSIFY + " = 'ok'")}, {targets('company')},\n"
    + f"""ok AS (
  SELECT {COMPANY_PROFILE_COLUMNS} FROM latest_company
  WHERE {CLASSIFY} = 'ok' AND request_key IN (SELECT party_id FROM targets)
)
SELECT {_CUR} FROM ok
UNION ALL
SELECT {_CUR} FROM company_current WHERE party_id NOT IN (SELECT party_id FROM ok)
"""
)

BUSINESS_UPSERT_JOB = f"""
WITH {BUSINESS_PROFILES_CTE.replace(_RECORD, CLASSIFY + " = 'ok'")}, {targets("business")},
b AS (SELECT * FROM business WHERE cls = 'ok' AND party_id IN (SELECT party_id FROM targets)),
{ITEMS_EXPLODED.strip().replace("FROM business WHERE cls IN ('ok', 'suspected_business')", "FROM b WHERE TRUE")},
n AS (SELECT party_id, count(*) AS item_count FROM items GROUP BY party_id)
SELECT party_id, business_name, capital, rep_name, address, organization_type, status,
       CAST(coalesce(item_count, 0) AS INTEGER) AS item_count, update_time
FROM b LEFT JOIN n USING (party_id)
"""

_COMPARED = ["party_name", "capital", "paidin_capital", "rep_name", "address", "setup_date", "status"]

REGISTRY_HISTORY_JOB = f"""
WITH run AS (SELECT max(run_id) AS r FROM registry_responses),
parsed AS (
  SELECT {COMPANY_PROFILE_COLUMNS}, response_id, crawled_at FROM {RESPONSES}, run
  WHERE run_id = r AND data_type = 'COMPANY' AND {CLASSIFY} = 'ok'
  QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY crawled_at DESC, response_id DESC) = 1
)
SELECT {", ".join("p." + c for c in _CURRENT)}, CASE WHEN c.party_id IS NULL THEN 'NEW' ELSE 'CHANGED' END AS change_kind
FROM parsed p LEFT JOIN company_current c ON p.party_id = c.party_id
WHERE c.party_id IS NULL OR {" OR ".join(f"p.{x} IS DISTINCT FROM c.{x}" for x in _COMPARED)}
"""

PENDING_TARGETS = f"""
WITH {targets()}
SELECT DISTINCT party_id, list_name FROM targets WHERE party_id NOT IN (SELECT party_id FROM crawl_done)
"""

DONE_ID_UNION = """
SELECT party_id, min(session_id) AS first_session, count(DISTINCT session_id) AS sessions,
       bool_or(session_id = 'S05') AS in_current
FROM crawl_done WHERE session_id <= 'S05' GROUP BY party_id
"""

WORKLIST_SHARD = f"""
WITH {targets()},
ids AS (SELECT DISTINCT party_id FROM targets WHERE CAST(party_id AS BIGINT) % 4 = 0)
SELECT party_id, row_number() OVER (ORDER BY party_id) AS position FROM ids
"""

_WORKLISTS = """
worklists AS (
  SELECT 'type' AS stage, party_id FROM tax_control WHERE com_type IS NULL OR bnh_type IS NULL OR biz_type IS NULL
  UNION ALL SELECT 'basic', party_id FROM tax_control WHERE com_1_type IS NULL
  UNION ALL SELECT 'directors', party_id FROM tax_control WHERE com_d_type IS NULL AND com_type = 'Y'
)"""

ENRICHMENT_WORKLISTS = f"WITH {_WORKLISTS.strip()} SELECT * FROM worklists"

COMPANIES_WITHOUT_ITEMS = """
SELECT party_id FROM tax_control WHERE com_1_type = 'Y' AND party_id NOT IN (SELECT party_id FROM company_items)
"""

_UNDESCRIBED = """
undescribed AS (
  SELECT business_item, count(DISTINCT party_id) AS companies
  FROM (SELECT party_id, nullif(trim(business_item), '') AS business_item FROM company_items)
  WHERE business_item IS NOT NULL AND business_item NOT IN (SELECT business_item FROM item_catalog)
  GROUP BY business_item
)"""

UNDESCRIBED_ITEM_CODES = f"WITH {_UNDESCRIBED.strip()} SELECT * FROM undescribed"

# The enrichment stages judge a party by its newest response, whatever became of it.
_NEWEST_PROFILES = PROFILES.replace(f"AND {_RECORD}", "")
_NEWEST_ITEM_ROWS, _NEWEST_HOLDINGS = (sql.replace(f"AND {USABLE_ARRAY}", "", 1) for sql in (ITEM_ROWS, HOLDINGS))

# Basic-stage outcome per party: Y when the latest COMPANY response yields a profile, N when it is an empty array.
_BASIC_OUTCOME = f"""
basic_outcome AS (
  SELECT request_key AS party_id,
    CASE WHEN {CLASSIFY} IN ('ok', 'suspected_business') THEN 'Y' WHEN {USABLE_ARRAY} THEN 'N' END AS outcome
  FROM latest_company
)"""

CONTROL_FLAG_UPDATE = f"""
WITH {latest("COMPANY")}, {_BASIC_OUTCOME.strip()}
SELECT c.party_id, CASE WHEN c.com_1_type IS NULL THEN coalesce(o.outcome, c.com_1_type) ELSE c.com_1_type END AS flag,
       c.com_1_type IS NULL AND o.outcome IS NOT NULL AS changed
FROM tax_control c LEFT JOIN basic_outcome o USING (party_id)
"""

ENRICHMENT_TYPE_STAGE = f"""
WITH {TYPE_FLAGS}
SELECT c.party_id, coalesce(t.com_type, c.com_type) AS com_type, coalesce(t.bnh_type, c.bnh_type) AS bnh_type,
       coalesce(t.biz_type, c.biz_type) AS biz_type, t.party_id IS NOT NULL AS updated
FROM tax_control c LEFT JOIN type_flags t USING (party_id)
WHERE c.com_type IS NULL OR c.bnh_type IS NULL OR c.biz_type IS NULL
"""

ENRICHMENT_BASIC_STAGE = f"""
WITH {_NEWEST_PROFILES}
SELECT party_id, party_name, capital, paidin_capital, rep_name, address, authority, setup_date, status, case_status, update_time
FROM profiles WHERE party_id IN (SELECT party_id FROM tax_control WHERE com_1_type IS NULL)
"""

ENRICHMENT_ITEMS_STAGE = f"""
WITH {_NEWEST_ITEM_ROWS}
SELECT * FROM item_rows WHERE party_id IN ({COMPANIES_WITHOUT_ITEMS})
"""

ENRICHMENT_DIRECTORS_STAGE = f"""
WITH {_NEWEST_HOLDINGS}
SELECT * FROM holdings WHERE party_id IN (SELECT party_id FROM tax_control WHERE com_d_type IS NULL AND com_type = 'Y')
"""

_CATALOG = ["business_item", "category", "subcategory", "description", "content", "dgbas_code", "dgbas_desc"]

ENRICHMENT_DESCRIPTIONS_STAGE = f"""
WITH {DESCRIPTIONS}, {_UNDESCRIBED.strip()}
SELECT {", ".join(_CATALOG)}, false AS is_new FROM item_catalog
UNION ALL
SELECT {", ".join(_CATALOG)}, true AS is_new FROM descs WHERE business_item IN (SELECT business_item FROM undescribed)
"""

ENRICHMENT_RUN = f"""
WITH {TYPE_FLAGS}, {latest("COMPANY")}, {_BASIC_OUTCOME.strip()}, {_NEWEST_ITEM_ROWS}, {_NEWEST_HOLDINGS},
t AS (
  SELECT c.* REPLACE (
    CASE WHEN c.com_type IS NULL OR c.bnh_type IS NULL OR c.biz_type IS NULL THEN coalesce(f.com_type, c.com_type) ELSE c.com_type END AS com_type,
    CASE WHEN c.com_type IS NULL OR c.bnh_type IS NULL OR c.biz_type IS NULL THEN coalesce(f.bnh_type, c.bnh_type) ELSE c.bnh_type END AS bnh_type,
    CASE WHEN c.com_type IS NULL OR c.bnh_type IS NULL OR c.biz_type IS NULL THEN coalesce(f.biz_type, c.biz_type) ELSE c.biz_type END AS biz_type)
  FROM tax_control c LEFT JOIN type_flags f USING (party_id)
),
b AS (
  SELECT t.* REPLACE (CASE WHEN t.com_1_type IS NULL THEN coalesce(o.outcome, t.com_1_type) ELSE t.com_1_type END AS com_1_type)
  FROM t LEFT JOIN basic_outcome o USING (party_id)
),
items_outcome AS (
  SELECT request_key AS party_id,
    CASE WHEN request_key IN (SELECT party_id FROM item_rows) THEN 'Y' WHEN {USABLE_ARRAY} THEN 'N' END AS outcome
  FROM latest_company_items
),
i AS (
  SELECT b.* REPLACE (
    CASE WHEN b.com_1_type = 'Y' AND b.party_id NOT IN (SELECT party_id FROM company_items)
         THEN coalesce(o.outcome, b.com_3_type) ELSE b.com_3_type END AS com_3_type)
  FROM b LEFT JOIN items_outcome o USING (party_id)
),
directors_outcome AS (
  SELECT request_key AS party_id,
    CASE WHEN request_key IN (SELECT party_id FROM holdings) THEN 'Y' WHEN {USABLE_ARRAY} THEN 'N' END AS outcome
  FROM latest_directors
)
SELECT i.party_id, com_1_type, com_3_type,
  CASE WHEN i.com_d_type IS NULL AND i.com_type = 'Y' THEN coalesce(o.outcome, i.com_d_type) ELSE i.com_d_type END AS com_d_type,
  com_type, bnh_type, biz_type
FROM i LEFT JOIN directors_outcome o USING (party_id)
"""

PARTY_ID_VALIDATION = """
SELECT party_id, list_name, coalesce(regexp_full_match(party_id, '[0-9]{8}'), false) AS valid,
  CASE WHEN party_id IS NULL THEN 'null' WHEN length(party_id) <> 8 THEN 'length'
       WHEN NOT regexp_full_match(party_id, '[0-9]{8}') THEN 'non_digit' END AS reason
FROM crawl_targets
"""

_BUSINESS_ROWS = f"""
  request_key AS party_id,
  {_biz("Business_Name")} AS business_name,
  {_amount("Business_Register_Funds")} AS capital,
  {_biz("Responsible_Name")} AS rep_name,
  {_biz("Business_Address")} AS address,
  {_biz("Business_Organization_Type_Desc")} AS organization_type,
  {_biz("Business_Current_Status_Desc")} AS status,
  {_biz("Agency")} AS agency,
  {roc_date(_r("Business_Setup_Approve_Date"))} AS setup_date,
  {fold_width(_r("Business_Item_Old"))} AS business_items,
  crawled_at AS update_time"""
_BUSINESS_COMPARED = ["business_name", "capital", "rep_name", "address", "organization_type", "status", "agency", "setup_date", "business_items"]

BUSINESS_HISTORY_JOB = f"""
WITH run AS (SELECT max(run_id) AS r FROM registry_responses),
ok AS (SELECT *, run_id = r AS in_run, run_id < r AS earlier FROM {RESPONSES}, run WHERE data_type = 'BUSINESS' AND {CLASSIFY} = 'ok'),
cur AS (
  SELECT {_BUSINESS_ROWS} FROM ok WHERE in_run
  QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY crawled_at DESC, response_id DESC) = 1
),
prev AS (
  SELECT {_BUSINESS_ROWS} FROM ok WHERE earlier
  QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY crawled_at DESC, response_id DESC) = 1
)
SELECT c.party_id, {", ".join("c." + x for x in _BUSINESS_COMPARED)}, c.update_time,
       CASE WHEN p.party_id IS NULL THEN 'NEW' ELSE 'CHANGED' END AS change_kind
FROM cur c LEFT JOIN prev p ON c.party_id = p.party_id
WHERE p.party_id IS NULL OR {" OR ".join(f"c.{x} IS DISTINCT FROM p.{x}" for x in _BUSINESS_COMPARED)}
"""
