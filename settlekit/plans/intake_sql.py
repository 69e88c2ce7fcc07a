"""Independent SQL statements (DuckDB dialect) for the report intake jobs.

Rule matching here is a plain containment test of every rule title in every
subject (a brute-force statement of the rule), independent of the Spark job's
title extraction.
"""

from __future__ import annotations

from settlekit.plans.intake import BROKERS, KINDS

_BROKER_ROWS = ", ".join(f"('{b}')" for b in BROKERS)
_KIND_ROWS = ", ".join(f"('{k}')" for k in KINDS)

ELIGIBLE_CTE = """
att AS (SELECT DISTINCT * FROM inbound_files WHERE message_id IS NOT NULL),
d AS (SELECT *, CAST(try_strptime(substr(folder, 1, 8), '%Y%m%d') AS DATE) AS dd,
        lower(coalesce(subject, '') || coalesce(file_name, '')) AS txt FROM att),
el AS (SELECT *,
   coalesce(contains(txt, strftime(dd, '%Y%m%d')), FALSE) OR coalesce(contains(txt, lower(strftime(dd, '%d%b%Y'))), FALSE)
     OR coalesce(contains(txt, strftime(dd, '%m%d%y')), FALSE) AS dated,
   coalesce(ends_with(lower(file_name), '.pdf'), FALSE) OR coalesce(lower(content_type) = 'application/pdf', FALSE) AS is_pdf
   FROM d)
"""

RULES_CTE = f"""
rb AS (SELECT * FROM (VALUES {_BROKER_ROWS}) t(broker)),
rk AS (SELECT * FROM (VALUES {_KIND_ROWS}) t(kind)),
rules AS (SELECT broker, kind, lower(broker || ' ' || replace(kind, '_', ' ') || ' report') AS title FROM rb, rk)
"""

FILTER_ATTACHMENTS_SQL = f"""
WITH {ELIGIBLE_CTE}
SELECT file_id, dated, is_pdf, dated AND NOT is_pdf AS eligible FROM el
"""

MATCH_MAIL_RULES_SQL = f"""
WITH att AS (SELECT DISTINCT * FROM inbound_files WHERE message_id IS NOT NULL), {RULES_CTE},
s AS (SELECT file_id, lower(regexp_replace(coalesce(subject, ''), '\\s+', ' ', 'g')) AS subj FROM att)
SELECT DISTINCT s.file_id, r.broker, r.kind FROM s JOIN rules r ON contains(s.subj, r.title)
"""


def _clean(c: str, digits: bool = False) -> str:
    pattern = "[-/:\\r\\n0-9]" if digits else "[-/:\\r\\n]"
    return f"regexp_replace(coalesce({c}, ''), '{pattern}', '', 'g')"


KEYS_SELECT = (
    f"folder || '/' || {_clean('subject')} || ' - ' || {_clean('file_name')} AS landing_key, "
    f"folder || '/' || {_clean('subject', True)} || ' - ' || {_clean('file_name', True)} AS revision_key"
)

NAME_ATTACHMENTS_SQL = f"""
SELECT file_id, {KEYS_SELECT}
FROM (SELECT DISTINCT * FROM inbound_files WHERE message_id IS NOT NULL)
"""

LAND_REPORT_ATTACHMENTS_SQL = f"""
WITH {ELIGIBLE_CTE}, {RULES_CTE},
k AS (SELECT *, {KEYS_SELECT}, lower(regexp_replace(coalesce(subject, ''), '\\s+', ' ', 'g')) AS subj
      FROM el WHERE dated AND NOT is_pdf),
cand AS (SELECT DISTINCT k.folder, r.broker, r.kind, k.file_id, k.file_name, k.sent_ts, k.landing_key
         FROM k JOIN rules r ON contains(k.subj, r.title)),
p AS (SELECT *, row_number() OVER (PARTITION BY folder, broker, kind ORDER BY sent_ts DESC, file_id DESC) AS n FROM cand),
q AS (SELECT *, row_number() OVER (PARTITION BY landing_key ORDER BY sent_ts DESC, file_id DESC, broker, kind) AS m
      FROM p WHERE n = 1)
SELECT folder, broker, kind, file_id, file_name, sent_ts, landing_key FROM q WHERE m = 1
"""

_VERSIONED = "^(.*)_([0-9]+)(\\.[^.]*)$"

LATEST_FILE_VERSION_SQL = f"""
WITH f AS (SELECT DISTINCT ON (file_id) file_id, folder, file_name FROM inbound_files ORDER BY file_id),
v AS (SELECT file_id, folder,
   CASE WHEN regexp_matches(file_name, '{_VERSIONED}')
        THEN regexp_extract(file_name, '{_VERSIONED}', 1) || regexp_extract(file_name, '{_VERSIONED}', 3)
        ELSE file_name END AS base,
   CASE WHEN regexp_matches(file_name, '{_VERSIONED}') THEN TRY_CAST(regexp_extract(file_name, '{_VERSIONED}', 2) AS INT)
        ELSE 0 END AS version
   FROM f)
SELECT file_id, folder, base, version, version = max(version) OVER (PARTITION BY folder, base) AS is_latest FROM v
"""

LATEST_REPORT_FILE_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM inbound_files),
g AS (SELECT *, CAST(try_strptime(substr(folder, 1, 8), '%Y%m%d') AS DATE) AS report_date,
        regexp_extract(folder, '[^/]*$') AS broker FROM f),
rk AS (SELECT * FROM (VALUES {_KIND_ROWS}) t(kind)),
rb AS (SELECT * FROM (VALUES {_BROKER_ROWS}) t(broker)),
m AS (SELECT g.*, rk.kind FROM g JOIN rk ON contains(g.file_name, '_' || rk.kind || '_')
      WHERE NOT ends_with(lower(g.file_name), '.pdf')),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY report_date, broker, kind
                                ORDER BY modified_ts DESC, size_bytes DESC, file_id DESC) AS n FROM m) WHERE n = 1),
days AS (SELECT CAST(x AS DATE) AS report_date FROM (SELECT min(report_date) AS lo, max(report_date) AS hi FROM g),
         generate_series(lo, hi, INTERVAL 1 DAY) t(x) WHERE isodow(CAST(x AS DATE)) <= 5),
grid AS (SELECT * FROM days, rb, rk)
SELECT grid.report_date, grid.broker, grid.kind, best.file_id, best.file_name,
  CASE WHEN best.file_id IS NULL THEN 'missing' ELSE 'found' END AS status
FROM grid LEFT JOIN best ON best.report_date = grid.report_date AND best.broker = grid.broker AND best.kind = grid.kind
"""

CARRY_FORWARD_EMPTY_REPORT_SQL = f"""
WITH lr AS ({LATEST_REPORT_FILE_SQL}),
s AS (SELECT DISTINCT ON (file_id) file_id, size_bytes FROM inbound_files ORDER BY file_id),
f AS (SELECT lr.report_date, lr.broker, lr.file_id, s.size_bytes FROM lr LEFT JOIN s ON s.file_id = lr.file_id
      WHERE lr.kind = 'loan_rates' AND lr.status = 'found'),
w AS (SELECT *, lag(file_id) OVER (PARTITION BY broker ORDER BY report_date) AS prev_id,
        lag(size_bytes) OVER (PARTITION BY broker ORDER BY report_date) AS prev_size FROM f)
SELECT report_date, broker, file_id,
  CASE WHEN coalesce(size_bytes, 0) > 0 THEN file_id WHEN prev_size > 0 THEN prev_id END AS used_file_id,
  coalesce(size_bytes, 0) <= 0 AS carried
FROM w
"""
