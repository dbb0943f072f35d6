"""Reference SQL (DuckDB dialect) for the monthly factory queries.

Each constant states in plain SQL what the query of the same name in
:mod:`regiflow.plans.factory` returns; the tests compare the two. Entity
decoding here covers numeric entities and the five XML named entities, which
is all the tables use; the Spark job decodes every HTML5 entity.
"""

from __future__ import annotations

from regiflow.plans.tax_sql import WS, clean_ws, fold_width, roc_date, trim_ws


def unescape(x: str) -> str:
    """Numeric and XML named entities decoded once (split at '&', decode each piece's head)."""
    return (
        f"(CASE WHEN {x} IS NULL THEN NULL ELSE array_to_string(list_transform(string_split({x}, '&'), lambda s, i: "
        "CASE WHEN i = 1 THEN s "
        "WHEN regexp_matches(s, '^#[0-9]+;') THEN chr(CAST(regexp_extract(s, '^#([0-9]+);', 1) AS INTEGER)) || regexp_replace(s, '^#[0-9]+;', '') "
        "WHEN regexp_matches(s, '^#[xX][0-9a-fA-F]+;') THEN chr(CAST('0x' || regexp_extract(s, '^#[xX]([0-9a-fA-F]+);', 1) AS INTEGER)) || regexp_replace(s, '^#[xX][0-9a-fA-F]+;', '') "
        "WHEN starts_with(s, 'amp;') THEN '&' || substr(s, 5) "
        "WHEN starts_with(s, 'lt;') THEN '<' || substr(s, 4) "
        "WHEN starts_with(s, 'gt;') THEN '>' || substr(s, 4) "
        "WHEN starts_with(s, 'quot;') THEN '\"' || substr(s, 6) "
        "WHEN starts_with(s, 'apos;') THEN '''' || substr(s, 6) "
        "ELSE '&' || s END), '') END)"
    )


PUA = r"[\x{E000}-\x{F8FF}]"


def scrub(x: str) -> str:
    return f"regexp_replace({x}, '{PUA}', '', 'g')"


def full_clean(x: str, punctuation: bool = False) -> str:
    v = fold_width(scrub(f"nfc_normalize({unescape(x)})"))
    if punctuation:
        v = f"regexp_replace({v}, '\\pP', '', 'g')"
    return clean_ws(v)


def trim_blank(x: str) -> str:
    return f"nullif({trim_ws(x)}, '')"


_COLUMNS = ["factory_id", "factory_name", "owner_name", "party_id", "address", "registered_date", "status", "industry", "products", "file_month"]
_CLEAN = {
    "factory_id": trim_blank("factory_id"),
    "factory_name": full_clean("factory_name"),
    "owner_name": full_clean("owner_name", punctuation=True),
    "party_id": trim_blank("party_id"),
    "address": full_clean("address"),
    "registered_date": trim_blank("registered_date"),
    "status": full_clean("status", punctuation=True),
    "industry": full_clean("industry"),
    "products": full_clean("products"),
    "file_month": "file_month",
}

CLEANED = "cleaned AS (SELECT " + ", ".join(f"{_CLEAN[c]} AS {c}" for c in _COLUMNS) + " FROM factory_rows)"

_RULES = [
    ("E01", "party_id IS NULL"),
    ("E02", "party_id IS NOT NULL AND length(party_id) <> 8"),
    ("E03", "party_id IS NOT NULL AND regexp_matches(party_id, '[^0-9]')"),
    ("E04", "party_rows > 1"),
    ("E05", "factory_id IS NULL"),
    ("E06", "factory_rows > 1"),
    ("E07", "factory_name IS NULL"),
    ("E08", "owner_name IS NULL"),
    ("E09", "address IS NULL OR length(address) > 150"),
    ("E10", "registered_date IS NOT NULL AND registered_on IS NULL"),
    ("E11", "industry IS NULL OR NOT regexp_matches(industry, '[0-9]')"),
]
QUARANTINE = ["E01", "E02", "E03", "E05", "E06", "E07", "E10"]
WARNING = ["E04", "E08", "E09", "E11"]


def _lst(codes):
    return "[" + ", ".join(f"'{c}'" for c in codes) + "]"


TAGGED = (
    CLEANED
    + """,
counted AS (
  SELECT *, """ + roc_date("registered_date") + """ AS registered_on,
    CASE WHEN party_id IS NOT NULL THEN count(*) OVER (PARTITION BY file_month, party_id) END AS party_rows,
    CASE WHEN factory_id IS NOT NULL THEN count(*) OVER (PARTITION BY file_month, factory_id) END AS factory_rows,
    regexp_extract_all(industry, '([0-9]+)([^0-9]*)', 1) AS industry_codes
  FROM cleaned
),
tagged AS (
  SELECT *, list_has_any(codes, """ + _lst(QUARANTINE) + """) AS quarantined FROM (
    SELECT *, list_filter(["""
    + ", ".join(f"CASE WHEN {rule} THEN '{code}' END" for code, rule in _RULES)
    + """], lambda c: c IS NOT NULL) AS codes FROM counted
  )
)"""
)

FACTORY_TEXT_CLEAN = f"WITH {CLEANED} SELECT * FROM cleaned"

HTML_UNESCAPE = f"SELECT factory_id, factory_name AS raw, {unescape('factory_name')} AS name FROM factory_rows"

PUNCTUATION_STRIP = "SELECT factory_id, regexp_replace(owner_name, '\\pP', '', 'g') AS owner_name, factory_name FROM factory_rows"

PRIVATE_USE_SCRUB = f"""
SELECT factory_id, {scrub("factory_name")} AS name,
       CAST(coalesce(length(factory_name) - length({scrub("factory_name")}), 0) AS INTEGER) AS pua_count
FROM factory_rows
"""

NFC_NORMALIZE = "SELECT factory_id, nfc_normalize(factory_name) AS factory_name, nfc_normalize(address) AS address FROM factory_rows"

WHITESPACE_CLEAN = (
    f"SELECT factory_id, {clean_ws('factory_name')} AS factory_name, {clean_ws('owner_name')} AS owner_name, "
    f"{clean_ws('address')} AS address FROM factory_rows"
)

ROC_DATE_PARSE = f"SELECT factory_id, registered_date AS raw, {roc_date('registered_date')} AS parsed FROM factory_rows"

_NAME_TAIL = f"'[、,;{WS[1:-1]}]+$'"

FACTORY_CODE_SPLIT = (
    f"WITH {CLEANED},\n"
    + "pairs AS (\n"
    + "\nUNION ALL\n".join(
        f"SELECT factory_id, file_month, '{f}' AS field, regexp_extract_all({f}, '([0-9]+)([^0-9]*)', 1) AS codes, "
        f"regexp_extract_all({f}, '([0-9]+)([^0-9]*)', 2) AS names FROM cleaned"
        for f in ("industry", "products")
    )
    + "\n),\nnumbered AS (SELECT *, unnest(range(1, len(codes) + 1)) AS p FROM pairs WHERE len(codes) > 0)\n"
    + f"SELECT factory_id, file_month, field, CAST(p AS INTEGER) AS pos, codes[p] AS code, "
    + f"regexp_replace(names[p], {_NAME_TAIL}, '') AS name FROM numbered"
)

FACTORY_ANOMALY_TAGS = f"WITH {TAGGED} SELECT factory_id, party_id, file_month, codes, quarantined FROM tagged"

FACTORY_DUPLICATE_KEYS = f"""
WITH k AS (SELECT {trim_blank("factory_id")} AS factory_id, file_month FROM factory_rows)
SELECT factory_id, file_month,
  CASE WHEN factory_id IS NOT NULL THEN count(*) OVER (PARTITION BY file_month, factory_id) END AS key_count,
  coalesce(CASE WHEN factory_id IS NOT NULL THEN count(*) OVER (PARTITION BY file_month, factory_id) END > 1, false) AS duplicate
FROM k
"""

FACTORY_QUARANTINE = f"""
WITH {TAGGED}
SELECT factory_id, party_id, factory_name, file_month, codes AS error_codes,
       array_to_string(list_filter(codes, lambda c: list_contains({_lst(QUARANTINE)}, c)), ',') AS error_reason
FROM tagged WHERE quarantined
"""

FACTORY_ANOMALY_SUMMARY = f"""
WITH {TAGGED},
m AS (SELECT file_month, count(*) AS month_rows FROM tagged GROUP BY file_month),
c AS (SELECT file_month, code, count(*) AS rows_tagged FROM (SELECT file_month, unnest(codes) AS code FROM tagged) GROUP BY ALL)
SELECT c.file_month, code, rows_tagged, month_rows, rows_tagged / month_rows AS rate, rows_tagged / month_rows > 0.05 AS alert
FROM c JOIN m USING (file_month)
"""

FACTORY_QUALITY_REPORT = f"""
WITH {TAGGED}
SELECT file_month, count(*) AS total_rows,
  count(*) FILTER (WHERE quarantined) AS quarantined_rows,
  count(*) FILTER (WHERE NOT quarantined AND len(codes) > 0) AS warned_rows,
  (count(*) - count(*) FILTER (WHERE quarantined)) / count(*) AS valid_rate,
  count(party_id) / count(*) AS party_id_fill,
  count(owner_name) / count(*) AS owner_fill,
  count(address) / count(*) AS address_fill,
  count(registered_on) / count(*) AS date_rate
FROM tagged GROUP BY file_month
"""

FACTORY_TEXT_PROFILE = f"""
WITH {CLEANED},
v AS (
  SELECT file_month, 'status' AS column_name, status AS value FROM cleaned
  UNION ALL SELECT file_month, 'owner_name', owner_name FROM cleaned
)
SELECT file_month, column_name, value, count(*) AS value_count, CAST(length(value) AS INTEGER) AS value_length
FROM v GROUP BY file_month, column_name, value
"""

TOP_FACTORY_OWNERS = f"""
WITH {TAGGED},
c AS (SELECT owner_name, count(*) AS factories FROM tagged
      WHERE file_month = '202601' AND NOT quarantined AND owner_name IS NOT NULL GROUP BY owner_name)
SELECT CAST(row_number() OVER (ORDER BY factories DESC, owner_name) AS INTEGER) AS rank, owner_name, factories
FROM c ORDER BY factories DESC, owner_name LIMIT 100
"""

_VALID = f"""
valid AS (
  SELECT factory_id, factory_name, owner_name, party_id, address, registered_on AS registered_date, status,
         industry_codes, products, list_filter(codes, lambda c: list_contains({_lst(WARNING)}, c)) AS warn_codes,
         file_month, industry, registered_date AS registered_text
  FROM tagged WHERE NOT quarantined
)"""

FACTORY_MONTHLY_JOB = f"""
WITH {TAGGED}, {_VALID.strip()}
SELECT factory_id, factory_name, owner_name, party_id, address, registered_date, status, industry_codes, products, warn_codes
FROM valid WHERE file_month = '202601'
"""

FACTORY_CSV_EXPORT = f"""
WITH {TAGGED}, {_VALID.strip()}
SELECT factory_id, factory_name, owner_name, party_id, address, strftime(registered_date, '%Y-%m-%d') AS registered_date,
       status, array_to_string(industry_codes, '、') AS industry_codes, products
FROM valid WHERE file_month = '202601'
"""

_COMPARED = ["factory_name", "owner_name", "party_id", "address", "registered_text", "status", "industry", "products"]
_COMPARED_NAMES = {"registered_text": "registered_date"}

FACTORY_MONTH_CHANGES = f"""
WITH {TAGGED}, {_VALID.strip()},
cur AS (SELECT * FROM valid WHERE file_month = '202601'),
prev AS (SELECT * FROM valid WHERE file_month = '202512')
SELECT c.factory_id,
  CASE WHEN p.factory_id IS NULL THEN 'NEW' ELSE 'CHANGED' END AS change_kind,
  CASE WHEN p.factory_id IS NULL THEN CAST([] AS VARCHAR[]) ELSE list_filter([{
    ", ".join(f"CASE WHEN c.{x} IS DISTINCT FROM p.{x} THEN '{_COMPARED_NAMES.get(x, x)}' END" for x in _COMPARED)
  }], lambda f: f IS NOT NULL) END AS changed_fields
FROM cur c LEFT JOIN prev p ON c.factory_id = p.factory_id
WHERE p.factory_id IS NULL OR {" OR ".join(f"c.{x} IS DISTINCT FROM p.{x}" for x in _COMPARED)}
"""
