"""Reference SQL (DuckDB dialect) for the final results of the stream jobs in :mod:`regiflow.streaming.jobs`.

A stream's final result does not depend on arrival order, so each can be
stated as a query over the whole stored table; the tests compare the two.
"""

from __future__ import annotations

from regiflow.plans.registry_sql import COMPANY_PROFILES, IS_OBJECT, RESPONSES
from regiflow.plans.tax_sql import _FILE_DATES, BUSINESS, LATEST, STAGED

_DIFFERS = " OR ".join(f"s.{c} IS DISTINCT FROM l.{c}" for c in BUSINESS)
_COLS = ", ".join(BUSINESS)


def _run(name: str, day: str, latest: str) -> str:
    """CTE ``name``: parties of the run whose files carry date ``day`` that are NEW or CHANGED against ``latest``."""
    return f"""
{name}_staged AS (
  SELECT s.* FROM staged s JOIN file_dates f ON s.file_name = f.file_name
  WHERE f.file_date = DATE '{day}' AND s.party_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY s.party_id ORDER BY s.file_name DESC, s.row_num DESC) = 1
),
{name} AS (
  SELECT {", ".join("s." + c for c in BUSINESS)}, DATE '{day}' AS file_date,
         CASE WHEN l.party_id IS NULL THEN 'NEW' ELSE 'CHANGED' END AS change_kind
  FROM {name}_staged s LEFT JOIN {latest} l ON s.party_id = l.party_id
  WHERE l.party_id IS NULL OR {_DIFFERS}
)"""


# The snapshot files carry the dates 2026-01-15 and 2026-01-23 (one file's date line does not parse and is
# rejected); the earlier run is applied first and becomes the latest version of the parties it wrote.
TAX_SNAPSHOT_STREAM = f"""
WITH {STAGED.strip()}, {LATEST.strip()}, {_FILE_DATES.strip()},
{_run("first_run", "2026-01-15", "latest").strip()},
after_first AS (
  SELECT {_COLS} FROM first_run
  UNION ALL SELECT {_COLS} FROM latest WHERE party_id NOT IN (SELECT party_id FROM first_run)
),
{_run("second_run", "2026-01-23", "after_first").strip()}
SELECT * FROM first_run UNION ALL SELECT * FROM second_run
"""

RESPONSE_STREAM_PARSE = (
    "SELECT party_id, party_name, capital, paidin_capital, rep_name, address, setup_date, status, update_time FROM ("
    + COMPANY_PROFILES
    + ")"
)

_TRADE_JSON = (
    "json_transform(raw_json, '{\"basic\":{\"name\":\"VARCHAR\"},"
    "\"grades\":[{\"year\":\"VARCHAR\",\"import\":\"VARCHAR\",\"export\":\"VARCHAR\"}]}')"
)

TRADE_STREAM_EXPORT = f"""
WITH t AS (
  SELECT response_id, request_key AS party_id, {_TRADE_JSON} AS j FROM {RESPONSES}
  WHERE data_type = 'TRADE' AND http_status = 200 AND {IS_OBJECT}
),
g AS (
  SELECT response_id, party_id, j.basic.name AS name, p, j.grades[p] AS e
  FROM (SELECT *, unnest(range(1, coalesce(len(j.grades), 0) + 1)) AS p FROM t)
)
SELECT response_id, party_id, name, TRY_CAST(e.year AS INTEGER) AS year, trim(e.import) AS import_band,
       trim(e.export) AS export_band
FROM g QUALIFY row_number() OVER (PARTITION BY response_id, e.year ORDER BY p DESC) = 1
UNION ALL
SELECT response_id, party_id, j.basic.name, NULL, NULL, NULL FROM t WHERE coalesce(len(j.grades), 0) = 0
"""
