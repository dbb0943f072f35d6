"""Reference SQL (DuckDB dialect) for the queries across registries."""

from __future__ import annotations

from regiflow.plans.factory_sql import TAGGED
from regiflow.plans.registry_sql import BUSINESS_PROFILES, COMPANY_PROFILES, SAFE_BODY
from regiflow.plans.tax_sql import LATEST, STAGED, WS, fold_width

PARTY_OVERVIEW = f"""
WITH {LATEST.strip()}, {TAGGED},
company AS ({COMPANY_PROFILES}),
business AS ({BUSINESS_PROFILES}),
trade AS (
  SELECT request_key AS party_id, CAST({SAFE_BODY} AS JSON)->'basic'->>'name' AS trade_name FROM registry_responses
  WHERE data_type = 'TRADE' AND http_status = 200 AND json_type({SAFE_BODY}, '$.basic') = 'OBJECT'
  QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY crawled_at DESC, response_id DESC) = 1
),
factory AS (
  SELECT party_id, count(*) AS factories FROM tagged
  WHERE NOT quarantined AND file_month = (SELECT max(file_month) FROM factory_rows) GROUP BY party_id
),
ids AS (
  SELECT party_id FROM latest UNION SELECT party_id FROM company UNION SELECT party_id FROM business
  UNION SELECT party_id FROM trade UNION SELECT party_id FROM factory
)
SELECT i.party_id, l.party_name AS tax_name, l.paidin_capital AS tax_capital, c.party_name AS company_name, c.status AS company_status,
  c.paidin_capital AS company_capital, b.business_name, b.status AS business_status, t.trade_name, coalesce(f.factories, 0) AS factories
FROM ids i LEFT JOIN latest l ON l.party_id = i.party_id LEFT JOIN company c ON c.party_id = i.party_id
  LEFT JOIN business b ON b.party_id = i.party_id LEFT JOIN trade t ON t.party_id = i.party_id LEFT JOIN factory f ON f.party_id = i.party_id
"""


def _plain(value: str) -> str:
    return f"regexp_replace({fold_width(value)}, '{WS}+', '', 'g')"


_PAIRS = [("name", "party_name"), ("address", "party_addr"), ("capital", "paidin_capital"), ("setup_date", "setup_date")]
_MISMATCHES = " UNION ALL ".join(
    f"SELECT p.party_id, registry, '{field}' AS field, CAST(t.{column} AS VARCHAR) AS tax_value, CAST(p.{field} AS VARCHAR) AS registry_value "
    f"FROM profiles_of_both p JOIN newest t USING (party_id) WHERE " + (f"{_plain(f't.{column}')} <> {_plain(f'p.{field}')}" if field in ("name", "address") else f"t.{column} <> p.{field}")
    for field, column in _PAIRS
)
REGISTRY_MISMATCHES = f"""
WITH {STAGED.strip()},
newest AS (
  SELECT * FROM staged WHERE run_date = (SELECT max(run_date) FROM staged) AND party_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY party_id ORDER BY file_name DESC, row_num DESC) = 1
),
profiles_of_both AS (
  SELECT party_id, 'COMPANY' AS registry, party_name AS name, address, paidin_capital AS capital, setup_date FROM ({COMPANY_PROFILES})
  UNION ALL SELECT party_id, 'BUSINESS', business_name, address, capital, setup_date FROM ({BUSINESS_PROFILES})
)
{_MISMATCHES}
UNION ALL SELECT party_id, registry, 'party_id', NULL, party_id FROM profiles_of_both WHERE party_id IS NULL OR party_id NOT IN (SELECT party_id FROM newest)
"""
