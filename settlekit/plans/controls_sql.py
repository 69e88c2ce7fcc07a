"""Independent SQL statements (DuckDB dialect) for the controls over all sources."""

from __future__ import annotations

from settlekit.plans.cash_sql import RECONCILE_DIVIDENDS_SQL, RECONCILE_UNWINDS_SQL
from settlekit.plans.holdings_sql import CONSOLIDATE_HOLDINGS_SQL, RECONCILE_POSITIONS_SQL
from settlekit.plans.intake_sql import LATEST_REPORT_FILE_SQL
from settlekit.plans.valuation_sql import ADMIN_SWAPS_CTE

DAILY_CONTROL_REPORT_SQL = f"""
WITH r AS (SELECT report_date AS date, broker AS prime, count(*) FILTER (WHERE status = 'missing') AS n
           FROM ({LATEST_REPORT_FILE_SQL}) GROUP BY ALL),
p AS (SELECT date, prime, count(*) FILTER (WHERE status <> 'matched') AS n FROM ({RECONCILE_POSITIONS_SQL}) GROUP BY ALL),
u AS (SELECT settle_date AS date, prime, count(*) FILTER (WHERE status <> 'matched') AS n,
        sum(abs(diff)) FILTER (WHERE status <> 'matched') AS d FROM ({RECONCILE_UNWINDS_SQL}) GROUP BY ALL),
v AS (SELECT settle_date AS date, prime, count(*) FILTER (WHERE status <> 'matched') AS n,
        sum(abs(diff)) FILTER (WHERE status <> 'matched') AS d FROM ({RECONCILE_DIVIDENDS_SQL}) GROUP BY ALL),
k AS (SELECT date, prime FROM r UNION SELECT date, prime FROM p UNION SELECT date, prime FROM u UNION SELECT date, prime FROM v)
SELECT k.date, k.prime, coalesce(r.n, 0) AS missing_reports, coalesce(p.n, 0) AS position_breaks,
  coalesce(u.n, 0) AS unwind_breaks, coalesce(v.n, 0) AS dividend_breaks,
  CAST(coalesce(u.d, 0) + coalesce(v.d, 0) AS DECIMAL(28,6)) AS cash_diff,
  coalesce(r.n, 0) + coalesce(p.n, 0) + coalesce(u.n, 0) + coalesce(v.n, 0) = 0 AS clean
FROM k
LEFT JOIN r ON r.date = k.date AND r.prime IS NOT DISTINCT FROM k.prime
LEFT JOIN p ON p.date = k.date AND p.prime IS NOT DISTINCT FROM k.prime
LEFT JOIN u ON u.date = k.date AND u.prime IS NOT DISTINCT FROM k.prime
LEFT JOIN v ON v.date = k.date AND v.prime IS NOT DISTINCT FROM k.prime
WHERE k.date IS NOT NULL
"""

_POSITIONS_CTE = f"""
{ADMIN_SWAPS_CTE},
bi AS (SELECT isin AS k, first(bb_code ORDER BY sedol) AS v FROM security_master WHERE isin IS NOT NULL GROUP BY 1),
bs AS (SELECT substr(sedol, 1, 6) AS k, first(bb_code ORDER BY sedol) AS v FROM security_master GROUP BY 1),
b AS (SELECT h.date, h.prime, coalesce(bs.v, h.bb_code) AS ticker,
        CASE WHEN h.on_swap = 'PHYSICAL' THEN 'physical' ELSE 'swap' END AS kind, h.quantity
      FROM ({CONSOLIDATE_HOLDINGS_SQL}) h LEFT JOIN bs ON bs.k = substr(h.sedol, 1, 6)
      WHERE h.date IN (SELECT valuation_date FROM admin_valuations)),
i AS (SELECT date, prime, bb_code AS ticker, CASE WHEN on_swap = 'PHYSICAL' THEN 'physical' ELSE 'swap' END AS kind,
        quantity_adj AS quantity FROM internal_lots WHERE date IN (SELECT valuation_date FROM admin_valuations)),
a AS (SELECT valuation_date AS date, sheet AS prime, bb_code AS ticker, 'swap' AS kind, contracts AS quantity FROM cfd
      UNION ALL
      SELECT v.valuation_date, v.sheet, coalesce(bi.v, bs.v), 'physical', v.contracts FROM admin_valuations v
      LEFT JOIN bi ON bi.k = trim(v.investment) LEFT JOIN bs ON bs.k = substr(trim(v.investment), 1, 6)
      WHERE v.asset_type = 'EQYLST')
"""

THREE_WAY_POSITIONS_SQL = f"""
WITH {_POSITIONS_CTE},
k AS (SELECT date, prime, ticker, kind FROM b UNION SELECT date, prime, ticker, kind FROM i
      UNION SELECT date, prime, ticker, kind FROM a),
q AS (SELECT k.*,
  (SELECT CAST(round(sum(quantity), 3) AS DOUBLE) FROM b WHERE b.date = k.date AND b.prime = k.prime AND b.ticker = k.ticker AND b.kind = k.kind) AS broker_qty,
  (SELECT CAST(round(sum(quantity), 3) AS DOUBLE) FROM i WHERE i.date = k.date AND i.prime = k.prime AND i.ticker = k.ticker AND i.kind = k.kind) AS books_qty,
  (SELECT CAST(round(sum(quantity), 3) AS DOUBLE) FROM a WHERE a.date = k.date AND a.prime = k.prime AND a.ticker = k.ticker AND a.kind = k.kind) AS admin_qty
  FROM k WHERE ticker IS NOT NULL AND date IS NOT NULL),
z AS (SELECT *, coalesce(broker_qty, 0) AS x, coalesce(books_qty, 0) AS y, coalesce(admin_qty, 0) AS w FROM q)
SELECT date, prime, ticker, kind, broker_qty, books_qty, admin_qty,
  CASE (x = y)::INT + (y = w)::INT + (x = w)::INT WHEN 3 THEN 'none' WHEN 0 THEN 'all'
    ELSE CASE WHEN x = y THEN 'admin' WHEN y = w THEN 'broker' ELSE 'books' END END AS odd_one
FROM z
"""
