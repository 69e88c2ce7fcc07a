"""Independent SQL statements (DuckDB dialect) for the final state the streaming jobs must reach, and the ledger archive."""

from __future__ import annotations

from settlekit.plans.intake_sql import ELIGIBLE_CTE, KEYS_SELECT

BLOTTER_STATE_STREAM_SQL = """
SELECT DISTINCT ON (emsx_date, emsx_sequence) emsx_date, emsx_sequence, snapshot_ts, emsx_status, emsx_amount,
  emsx_day_fill, emsx_day_avg_price
FROM blotter_snapshots WHERE msg_sub_type = 'O'
ORDER BY emsx_date, emsx_sequence, snapshot_ts DESC NULLS LAST, emsx_status DESC NULLS LAST,
  emsx_amount DESC NULLS LAST, emsx_day_fill DESC NULLS LAST, emsx_day_avg_price DESC NULLS LAST
"""

ATTACHMENT_LANDING_STREAM_SQL = f"""
WITH {ELIGIBLE_CTE},
k AS (SELECT *, {KEYS_SELECT} FROM el WHERE dated AND NOT is_pdf)
SELECT DISTINCT ON (landing_key) landing_key, file_id, sent_ts FROM k
ORDER BY landing_key, sent_ts NULLS FIRST, file_id NULLS FIRST
"""

SNAPSHOT_WITH_RETENTION_SQL = """
WITH ends AS (SELECT last_day(make_date(y, mo, 1)) AS a
              FROM (SELECT DISTINCT year(date) AS y FROM cash_tickets WHERE date IS NOT NULL) ys, range(1, 13) t(mo)),
labels AS (SELECT DISTINCT (SELECT max(c.date) FROM cash_tickets c WHERE c.date <= ends.a) AS snapshot_date FROM ends),
kept AS (SELECT snapshot_date FROM labels WHERE snapshot_date IS NOT NULL ORDER BY snapshot_date DESC LIMIT 6)
SELECT snapshot_date, (SELECT count(*) FROM cash_tickets c WHERE c.date <= kept.snapshot_date) AS rows FROM kept
"""
