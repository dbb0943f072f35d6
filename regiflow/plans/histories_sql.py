"""Reference SQL (DuckDB dialect) for the histories; the tests compare the queries of :mod:`regiflow.plans.histories` with it."""

from __future__ import annotations

from regiflow.plans.factory_sql import TAGGED
from regiflow.plans.registry_sql import SAFE_BODY
from regiflow.plans.tax_sql import BUSINESS, STAGED

_FILES = "(SELECT * FROM factory_archive UNION ALL BY NAME SELECT * FROM factory_rows)"
ALL_TAGGED = TAGGED.replace("FROM factory_rows", f"FROM {_FILES}")

_FACTORY = ["factory_name", "owner_name", "party_id", "address", "registered_on", "status", "industry", "products"]


def _changed(columns: list[str], keys: str, order: str) -> str:
    """``change_kind`` of a row against the row before it under the same key; NULL if equal."""
    window = f"OVER (PARTITION BY {keys} ORDER BY {order})"
    differs = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) {window}" for c in columns)
    return f"CASE WHEN row_number() {window} = 1 THEN 'NEW' WHEN {differs} THEN 'CHANGED' END"


FACTORY_HISTORY_JOB = f"""
WITH {ALL_TAGGED}
SELECT factory_id, file_month, factory_name, owner_name, party_id, address, registered_on AS registered_date, status, industry, products, change_kind
FROM (SELECT *, {_changed(_FACTORY, "factory_id", "file_month")} AS change_kind FROM tagged WHERE NOT quarantined)
WHERE change_kind IS NOT NULL
"""

FACTORY_HISTORY_ROLLUP = f"""
WITH {ALL_TAGGED},
months AS (SELECT DISTINCT file_month FROM {_FILES}),
factories AS (SELECT DISTINCT factory_id FROM tagged WHERE factory_id IS NOT NULL),
states AS (
  SELECT f.factory_id, m.file_month, coalesce((SELECT CASE WHEN bool_or(NOT quarantined) THEN 'valid' WHEN count(*) > 0 THEN 'quarantined' END
    FROM tagged t WHERE t.factory_id = f.factory_id AND t.file_month = m.file_month), 'missing') AS state
  FROM factories f, months m
)
SELECT factory_id,
  coalesce(list(file_month ORDER BY file_month) FILTER (WHERE state = 'valid'), []) AS valid_months,
  coalesce(list(file_month ORDER BY file_month) FILTER (WHERE state = 'quarantined'), []) AS quarantined_months,
  coalesce(list(file_month ORDER BY file_month) FILTER (WHERE state = 'missing'), []) AS missing_months
FROM states GROUP BY factory_id
"""

TRADE_HISTORY_JOB = f"""
WITH good AS (
  SELECT DISTINCT run_id, request_key, crawled_at, response_id, CAST({SAFE_BODY} AS JSON) AS body
  FROM (SELECT * FROM trade_responses UNION ALL BY NAME SELECT * FROM registry_responses)
  WHERE data_type = 'TRADE' AND http_status = 200 AND json_type({SAFE_BODY}, '$.basic') = 'OBJECT'
),
newest AS (SELECT * FROM good QUALIFY row_number() OVER (PARTITION BY run_id, request_key ORDER BY crawled_at DESC, response_id DESC) = 1),
grades AS (
  SELECT run_id, request_key, crawled_at, unnest(range(CAST(json_array_length(body, '$.grades') AS BIGINT))) AS pos, body FROM newest
),
records AS (
  SELECT run_id, request_key AS party_id, CAST(NULL AS INTEGER) AS year, body->'basic'->>'name' AS name, body->'basic'->>'address' AS address,
    CAST(NULL AS VARCHAR) AS import_band, CAST(NULL AS VARCHAR) AS export_band, crawled_at AS update_time
  FROM newest
  UNION ALL
  SELECT run_id, request_key, year, NULL, NULL, nullif(upper(trim(g->>'import')), ''), nullif(upper(trim(g->>'export')), ''), crawled_at
  FROM (SELECT *, json_extract(body, '$.grades[' || pos || ']') AS g, TRY_CAST(g->>'year' AS INTEGER) AS year FROM grades)
  WHERE year IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run_id, request_key, year ORDER BY pos DESC) = 1
)
SELECT run_id, party_id, year, name, address, import_band, export_band, change_kind, update_time
FROM (SELECT *, {_changed(["name", "address", "import_band", "export_band"], "party_id, year", "run_id")} AS change_kind FROM records)
WHERE change_kind IS NOT NULL
"""

# Over the lines that archives of tax_file_lines hold.
TAX_ARCHIVE_HISTORY = f"""
WITH {STAGED.strip()},
per_day AS (
  SELECT *, run_date AS file_date FROM staged WHERE party_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run_date, party_id ORDER BY file_name DESC, row_num DESC) = 1
)
SELECT {", ".join(BUSINESS)}, file_date, change_kind
FROM (SELECT *, {_changed(BUSINESS, "party_id", "file_date")} AS change_kind FROM per_day)
WHERE change_kind IS NOT NULL
"""

# A party's state on each day with a version or with files: its record, or none once it has left.
_STATE_DIFFERS = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in ["present", *BUSINESS])
TAX_RECORD_PERIODS = f"""
WITH {STAGED.strip()},
from_files AS (
  SELECT {", ".join(BUSINESS)}, run_date AS day FROM staged
  QUALIFY row_number() OVER (PARTITION BY run_date, party_id ORDER BY file_name DESC, row_num DESC) = 1
),
from_history AS (
  SELECT {", ".join(BUSINESS)}, file_date AS day FROM tax_versions
  QUALIFY row_number() OVER (PARTITION BY file_date, party_id ORDER BY update_time DESC NULLS LAST, run_id DESC NULLS LAST, {", ".join(f"{c} DESC NULLS LAST" for c in BUSINESS)}) = 1
),
versions AS (
  SELECT *, true AS present FROM (
    SELECT * FROM from_files UNION ALL SELECT * FROM from_history h WHERE NOT EXISTS (SELECT 1 FROM from_files f WHERE f.party_id = h.party_id AND f.day = h.day)
  ) WHERE regexp_full_match(party_id, '[0-9]{{8}}') AND day IS NOT NULL
),
absences AS (
  SELECT party_id, day, false AS present
  FROM (SELECT party_id, min(day) AS first_day FROM versions GROUP BY party_id), (SELECT DISTINCT run_date AS day FROM split_lines)
  WHERE day > first_day AND (party_id, day) NOT IN (SELECT (party_id, day) FROM versions)
),
turns AS (
  SELECT * FROM (SELECT * FROM versions UNION ALL BY NAME SELECT * FROM absences)
  WINDOW w AS (PARTITION BY party_id ORDER BY day)
  QUALIFY row_number() OVER w = 1 OR {_STATE_DIFFERS}
)
SELECT {", ".join(BUSINESS)}, valid_from, valid_to
FROM (SELECT *, day AS valid_from, lead(day) OVER (PARTITION BY party_id ORDER BY day) AS valid_to FROM turns) WHERE present
"""
