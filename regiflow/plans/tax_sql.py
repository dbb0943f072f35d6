"""Reference SQL (DuckDB dialect) for the tax-registry queries.

Each constant states, in plain SQL over the stored tables (registered as views
under their own names), what the query of the same name in
:mod:`regiflow.plans.tax` returns. The tests run both and compare the rows.
The SQL is written from the job's rules, not from the Spark code, so that the
two can disagree when either is wrong.
"""

from __future__ import annotations

# Any Unicode white space: separators (category Z), ASCII controls \t\n\v\f\r and U+0085.
WS = r"[\s\x{0B}\x{85}\pZ]"


def clean_ws(x: str) -> str:
    """White-space runs to one space, trimmed, blank to NULL."""
    return f"nullif(trim(regexp_replace({x}, '{WS}+', ' ', 'g')), '')"


def trim_ws(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def digits(x: str, sql_type: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[0-9]+') THEN TRY_CAST({x} AS {sql_type}) END)"


def roc_date(x: str) -> str:
    """ROC yyyMMdd (or 0yyyMMdd) to a date; NULL otherwise."""
    t = trim_ws(x)
    d = f"right({t}, 7)"
    return (
        f"(CASE WHEN regexp_full_match({t}, '0?[0-9]{{7}}') AND CAST(left({d}, 3) AS INTEGER) > 0 "
        f"THEN CAST(try_strptime(lpad(CAST(CAST(left({d}, 3) AS INTEGER) + 1911 AS VARCHAR), 4, '0') || right({d}, 4), '%Y%m%d') AS DATE) END)"
    )


# A CSV line split into fields: quoted fields unquoted, a leading byte-order mark dropped. Every field
# is matched together with the comma before it (one is put in front of the line), so no match is empty.
_FIELDS = (
    "list_transform(regexp_extract_all(',' || regexp_replace(line_text, '^\\x{FEFF}', ''), "
    "',(\"(?:[^\"]|\"\")*\"|[^,]*)', 1), "
    "lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '\"') AND ends_with(f, '\"') "
    "THEN replace(substr(f, 2, length(f) - 2), '\"\"', '\"') ELSE f END)"
)

SPLIT_LINES = f"""
split_lines AS (
  SELECT file_name, line_no, line_text, source_url, downloaded_at, {_FIELDS} AS fld,
         CAST(strptime(regexp_extract(file_name, '_([0-9]{{8}})', 1), '%Y%m%d') AS DATE) AS run_date
  FROM tax_file_lines
)"""

_TYPED = [
    ("party_id", "text"), ("party_addr", "text"), ("parent_party_id", "INTEGER"), ("party_name", "text"),
    ("paidin_capital", "BIGINT"), ("setup_date", "date"), ("party_type", "text"), ("use_invoice", "text"),
    ("ind_code", "INTEGER"), ("ind_name", "text"), ("ind_code1", "INTEGER"), ("ind_name1", "text"),
    ("ind_code2", "INTEGER"), ("ind_name2", "text"), ("ind_code3", "INTEGER"), ("ind_name3", "text"),
]
BUSINESS = [n for n, _ in _TYPED]


def _typed(i: int, kind: str) -> str:
    v = f"fld[{i}]"
    if kind == "text":
        return clean_ws(v)
    if kind == "date":
        return roc_date(v)
    return digits(clean_ws(v), kind)


STAGED = SPLIT_LINES + ",\nstaged AS (\n  SELECT file_name, line_no AS row_num, run_date,\n    " + ",\n    ".join(
    f"{_typed(i + 1, k)} AS {n}" for i, (n, k) in enumerate(_TYPED)
) + "\n  FROM split_lines WHERE line_no >= 3\n)"

# Newest version per party; versions tied on (update_time, run_id) resolve to the greatest remaining values.
LATEST = """
latest AS (
  SELECT * FROM (SELECT DISTINCT * FROM tax_versions)
  QUALIFY row_number() OVER (PARTITION BY party_id ORDER BY update_time DESC, run_id DESC, """ + ", ".join(
    f"{c} DESC NULLS LAST" for c in BUSINESS[1:] + ["file_date"]
) + """) = 1
)"""

_DIFFERS = " OR ".join(f"s.{c} IS DISTINCT FROM l.{c}" for c in BUSINESS)


def _changes(day: str) -> str:
    """NEW or CHANGED parties of the files named for ``day`` (yyyyMMdd)."""
    return f"""
per_party AS (
  SELECT * FROM staged WHERE party_id IS NOT NULL AND file_name LIKE '%{day}%'
  QUALIFY row_number() OVER (PARTITION BY party_id ORDER BY file_name DESC, row_num DESC) = 1
),
changes AS (
  SELECT s.*, l.paidin_capital AS old_capital,
         CASE WHEN l.party_id IS NULL THEN 'NEW' ELSE 'CHANGED' END AS change_kind
  FROM per_party s LEFT JOIN latest l ON s.party_id = l.party_id
  WHERE l.party_id IS NULL OR {_DIFFERS}
)"""


_FILE_DATES = """
file_dates AS (
  SELECT file_name,
    max(CASE WHEN line_no = 2 AND regexp_full_match(""" + trim_ws("fld[1]") + """, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(""" + trim_ws("fld[1]") + """, '%Y-%m-%d') AS DATE) END) AS file_date,
    count(*) FILTER (WHERE line_no >= 3) AS data_rows
  FROM split_lines GROUP BY file_name
)"""

TAX_RAW_LANDING = f"""
WITH {SPLIT_LINES.strip()}
SELECT file_name, CAST(line_no AS INTEGER) AS row_num,
  CASE WHEN line_no = 1 THEN 'HEADER' WHEN line_no = 2 THEN 'META' ELSE 'DATA' END AS row_type,
  {", ".join(f"fld[{i}] AS c{i:02d}" for i in range(1, 17))},
  line_text AS raw_line, source_url, downloaded_at
FROM split_lines
"""

TAX_FILE_DATES = f"""
WITH {SPLIT_LINES.strip()}, {_FILE_DATES.strip()}
SELECT file_name, file_date, data_rows FROM file_dates
"""

FILE_DATE_GATE = f"""
WITH {SPLIT_LINES.strip()}, {_FILE_DATES.strip()},
expected AS (SELECT max(run_date) AS e FROM split_lines)
SELECT file_name, file_date, e AS expected, coalesce(file_date = e, false) AS passed FROM file_dates, expected
"""

TAX_STAGING = f"""
WITH {STAGED.strip()}
SELECT file_name, CAST(row_num AS INTEGER) AS row_num, {", ".join(BUSINESS)} FROM staged
"""

RAW_STAGING_RECONCILE = f"""
WITH {STAGED.strip()},
raw AS (SELECT run_date, count(*) FILTER (WHERE line_no >= 3) AS raw_data_rows FROM split_lines GROUP BY run_date),
stg AS (SELECT run_date, count(*) AS staging_rows FROM staged GROUP BY run_date)
SELECT raw.run_date, raw_data_rows, coalesce(staging_rows, 0) AS staging_rows,
       raw_data_rows = coalesce(staging_rows, 0) AS matched
FROM raw LEFT JOIN stg USING (run_date)
"""

TAX_LATEST_VERSIONS = f"""
WITH {LATEST.strip()}
SELECT {", ".join(BUSINESS)}, update_time, run_id, file_date FROM latest
"""

TAX_CHANGE_DETECTION = f"""
WITH {STAGED.strip()}, {LATEST.strip()}, {_changes("20260123").strip()}
SELECT party_id, change_kind, old_capital, paidin_capital AS new_capital FROM changes
"""

TAX_ERROR_LOG = f"""
WITH {STAGED.strip()}
SELECT s.file_name, CAST(s.row_num AS INTEGER) AS line_no, s.party_id,
  CASE WHEN s.party_id IS NULL THEN 'missing_id' ELSE 'bad_id' END AS reason, l.line_text AS raw_line
FROM staged s JOIN split_lines l ON s.file_name = l.file_name AND s.row_num = l.line_no
WHERE s.party_id IS NULL OR NOT regexp_full_match(s.party_id, '[0-9]{{8}}')
"""

# Full-width forms U+FF01..U+FF5E and their ASCII counterparts U+0021..U+007E, plus U+3000 -> space.
_FULL = "".join(chr(c) for c in range(0xFF01, 0xFF5F)) + "　"
_HALF = "".join(chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F)) + " "


def fold_width(x: str) -> str:
    full = _FULL.replace("'", "''")
    half = _HALF.replace("'", "''")
    return f"translate({x}, '{full}', '{half}')"


FULLWIDTH_FOLD = f"""
WITH {SPLIT_LINES.strip()}
SELECT file_name, CAST(line_no AS INTEGER) AS line_no, {fold_width("fld[2]")} AS address, {fold_width("fld[4]")} AS name
FROM split_lines WHERE line_no >= 3
"""

DIGIT_PARSE = f"""
WITH {SPLIT_LINES.strip()}
SELECT file_name, CAST(line_no AS INTEGER) AS line_no,
  {digits("trim(fld[5])", "BIGINT")} AS capital,
  {digits("trim(fld[9])", "INTEGER")} AS ind_code,
  {digits("trim(fld[3])", "INTEGER")} AS parent
FROM split_lines WHERE line_no >= 3
"""

_FINGERPRINT = "md5(to_json(list_value(" + ", ".join(f"CAST({c} AS VARCHAR)" for c in BUSINESS) + ")))"

ROW_FINGERPRINT = f"""
WITH v AS (SELECT *, {_FINGERPRINT} AS fingerprint FROM tax_versions),
d AS (
  SELECT party_id, run_id, update_time, fingerprint,
         lag(fingerprint) OVER (PARTITION BY party_id ORDER BY update_time, run_id, fingerprint) AS prev
  FROM (SELECT DISTINCT party_id, run_id, update_time, fingerprint FROM v)
)
SELECT v.party_id, v.run_id, v.update_time, v.fingerprint,
       CASE WHEN d.prev IS NULL THEN NULL ELSE d.prev = d.fingerprint END AS same_as_previous
FROM v JOIN d ON v.party_id = d.party_id AND v.run_id = d.run_id AND v.update_time = d.update_time
             AND v.fingerprint = d.fingerprint
"""

ORPHAN_BRANCHES = f"""
WITH {LATEST.strip()},
b AS (SELECT party_id, lpad(CAST(parent_party_id AS VARCHAR), 8, '0') AS parent_id FROM latest WHERE parent_party_id IS NOT NULL)
SELECT party_id, parent_id, parent_id = party_id AS self_parent FROM b
WHERE parent_id = party_id OR parent_id NOT IN (SELECT party_id FROM latest)
"""

_HISTORY_COLUMNS = BUSINESS + ["update_time", "run_id", "file_date"]

HISTORY_REPEAT_CHECK = """
SELECT 'repeat' AS kind, party_id, update_time, run_id, count(*) AS copies
FROM tax_versions GROUP BY """ + ", ".join(_HISTORY_COLUMNS) + """ HAVING count(*) > 1
UNION ALL
SELECT 'tie' AS kind, party_id, update_time, max(run_id) AS run_id, count(DISTINCT run_id) AS copies
FROM tax_versions GROUP BY party_id, update_time HAVING count(DISTINCT run_id) > 1
"""

_FIELDS_TEXT = [(c, f"strftime({c}, '%Y-%m-%d')" if c == "setup_date" else f"CAST({c} AS VARCHAR)") for c in BUSINESS[1:]]

VERSION_FIELD_DIFF = """
WITH s AS (
  SELECT DISTINCT * FROM tax_versions WHERE TRY_CAST(party_id AS HUGEINT) % 100 = 0
),
t AS (
  SELECT party_id, run_id, update_time, """ + ", ".join(f"{e} AS {c}" for c, e in _FIELDS_TEXT) + """,
    """ + ", ".join(
    f"lag({e}) OVER w AS old_{c}" for c, e in _FIELDS_TEXT
) + """,
    row_number() OVER w AS n
  FROM s WINDOW w AS (PARTITION BY party_id ORDER BY update_time, run_id)
)
""" + "\nUNION ALL\n".join(
    f"SELECT party_id, run_id, update_time, '{c}' AS field, old_{c} AS old_value, {c} AS new_value "
    f"FROM t WHERE n > 1 AND {c} IS DISTINCT FROM old_{c}"
    for c, _ in _FIELDS_TEXT
)

CHANGE_RATE_ALERTS = """
WITH v AS (SELECT DISTINCT * FROM tax_versions),
runs AS (SELECT run_id, count(DISTINCT party_id) AS rows_written, max(update_time) AS run_end FROM v GROUP BY run_id),
k AS (
  SELECT r.run_id, r.rows_written,
         (SELECT count(DISTINCT party_id) FROM v WHERE v.update_time <= r.run_end) AS parties_known
  FROM runs r
)
SELECT run_id, rows_written, parties_known, rows_written / parties_known AS change_rate,
       rows_written / parties_known > 0.05 AS alert
FROM k
"""

RUN_LAYER_REPORT = f"""
WITH {SPLIT_LINES.strip()},
layers AS (
  SELECT run_date, count(DISTINCT file_name) AS files, count(*) AS raw_lines,
         count(*) FILTER (WHERE line_no >= 3) AS data_rows,
         count(*) FILTER (WHERE line_no >= 3 AND {clean_ws("fld[1]")} IS NULL) AS keyless_rows
  FROM split_lines GROUP BY run_date
),
hist AS (SELECT file_date AS run_date, count(*) AS history_rows FROM tax_versions GROUP BY file_date)
SELECT l.run_date, files, raw_lines, data_rows, keyless_rows, coalesce(history_rows, 0) AS history_rows
FROM layers l LEFT JOIN hist h ON l.run_date = h.run_date
"""

_FLAGS = ["com_1_type", "com_3_type", "com_d_type", "com_type", "bnh_type", "biz_type"]

CONTROL_BACKFILL = f"""
WITH {STAGED.strip()},
seen AS (SELECT DISTINCT party_id FROM staged WHERE party_id IS NOT NULL AND file_name LIKE '%20260123%')
SELECT party_id, {", ".join(_FLAGS)}, false AS is_new FROM tax_control
UNION ALL
SELECT party_id, {", ".join(f"CAST(NULL AS VARCHAR) AS {f}" for f in _FLAGS)}, true AS is_new
FROM seen WHERE party_id NOT IN (SELECT party_id FROM tax_control)
"""

_RESULT = ", ".join(BUSINESS)

# Daily load of the newest snapshot day in the table; empty when any of its files fails the date gate.
TAX_DAILY_LOAD = f"""
WITH {STAGED.strip()}, {LATEST.strip()}, {_FILE_DATES.strip()},
day AS (SELECT max(run_date) AS d FROM split_lines),
{_changes("20260123").strip()},
gate AS (
  SELECT count(*) AS failed FROM file_dates, day
  WHERE file_name LIKE '%' || strftime(d, '%Y%m%d') || '%' AND coalesce(file_date <> d, true)
)
SELECT {_RESULT}, d AS file_date, change_kind FROM changes, day, gate WHERE failed = 0
"""

TAX_BACKFILL_LOAD = f"""
WITH {STAGED.strip()}, {LATEST.strip()}, {_FILE_DATES.strip()}, {_changes("20260115").strip()}
SELECT {", ".join("c." + c for c in BUSINESS)}, f.file_date, c.change_kind
FROM changes c JOIN file_dates f ON c.file_name = f.file_name
"""

LATEST_TABLE_REFRESH = f"""
WITH {STAGED.strip()}, {LATEST.strip()}, {_changes("20260122").strip()}
SELECT {_RESULT}, DATE '2026-01-22' AS file_date FROM changes
UNION ALL
SELECT {_RESULT}, file_date FROM latest WHERE party_id NOT IN (SELECT party_id FROM changes)
"""

MERGE_AUDIT = f"""
WITH {STAGED.strip()}, {LATEST.strip()}, {_changes("20260123").strip()}
SELECT count(*) AS expected_changes, count(*) FILTER (WHERE change_kind = 'NEW') AS new_count,
       count(*) FILTER (WHERE change_kind = 'CHANGED') AS changed_count, count(*) AS written_rows, true AS audit_ok
FROM changes
"""

TAX_CLOSED_PARTIES = f"""
WITH {STAGED.strip()}, {LATEST.strip()},
seen AS (SELECT party_id, max(run_date) AS last_seen FROM staged GROUP BY party_id),
ids AS (SELECT party_id FROM seen UNION SELECT party_id FROM latest)
SELECT ids.party_id, last_seen, party_name
FROM ids LEFT JOIN seen ON ids.party_id = seen.party_id LEFT JOIN latest ON ids.party_id = latest.party_id
WHERE regexp_full_match(ids.party_id, '[0-9]{{8}}')
  AND (last_seen IS NULL OR last_seen < (SELECT max(run_date) FROM split_lines))
"""

HEAD_OFFICE_GROUPS = f"""
WITH RECURSIVE {LATEST.strip()},
links AS (
  SELECT l.party_id AS a, p.party_id AS b
  FROM latest l JOIN latest p ON p.party_id = lpad(CAST(l.parent_party_id AS VARCHAR), 8, '0') WHERE l.party_id <> p.party_id
),
both_ways AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reached AS (SELECT a, b FROM both_ways UNION SELECT r.a, e.b FROM reached r JOIN both_ways e ON r.b = e.a),
grouped AS (SELECT a AS party_id, least(a, min(b)) AS group_id FROM reached GROUP BY a)
SELECT party_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM grouped
"""

# Each party's records of the days whose files all carry that day's date, after its latest stored version.
TAX_CURRENT_REGISTRY = f"""
WITH {STAGED.strip()}, {LATEST.strip()}, {_FILE_DATES.strip()},
good_days AS (
  SELECT run_date FROM (SELECT DISTINCT file_name, run_date FROM split_lines) JOIN file_dates USING (file_name)
  GROUP BY run_date HAVING bool_and(coalesce(file_date = run_date, false))
),
per_day AS (
  SELECT {_RESULT}, run_date AS file_date, run_date AS day FROM staged JOIN good_days USING (run_date) WHERE party_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run_date, party_id ORDER BY file_name DESC, row_num DESC) = 1
),
states AS (SELECT {_RESULT}, file_date, CAST(NULL AS DATE) AS day FROM latest UNION ALL SELECT * FROM per_day),
changed AS (
  SELECT * FROM states
  WINDOW w AS (PARTITION BY party_id ORDER BY day NULLS FIRST)
  QUALIFY row_number() OVER w = 1 OR {" OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in BUSINESS)}
)
SELECT {_RESULT}, file_date FROM changed QUALIFY row_number() OVER (PARTITION BY party_id ORDER BY day DESC NULLS LAST) = 1
"""
