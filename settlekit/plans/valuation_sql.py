"""Independent SQL statements (DuckDB dialect) for the month-end valuation jobs."""

from __future__ import annotations

from settlekit.plans.securities_sql import TRADED_TICKER_MAP_SQL

MONTH_END_LOTS_CTE = """
ends AS (SELECT max(date) AS date FROM internal_lots GROUP BY date_trunc('month', date)),
me AS (SELECT * FROM internal_lots WHERE date IN (SELECT date FROM ends))
"""

SWAP_VALUATION_SQL = f"""
WITH {MONTH_END_LOTS_CTE},
t AS (SELECT *, quantity_adj * (price_local_now / nullif(fx_rate_now, 0) - price_local_adj / nullif(fx_rate_adj, 0))
      AS term FROM me WHERE on_swap = 'SWAP')
SELECT date, bb_code, name, curr_underlying AS currency, price_local_now, fx_rate_now, sum(quantity_adj) AS quantity,
  CASE WHEN count(*) FILTER (WHERE term IS NULL) > 0 THEN NULL ELSE sum(term) END AS pnl_usd
FROM t GROUP BY ALL
"""

PHYSICAL_VALUATION_SQL = f"""
WITH {MONTH_END_LOTS_CTE},
t AS (SELECT *, quantity_adj * (price_local_now / nullif(fx_rate_now, 0)) AS term FROM me
      WHERE on_swap = 'PHYSICAL' AND (bb_code IS NULL OR NOT contains(bb_code, 'CASH')))
SELECT date, bb_code, price_local_now, fx_rate_now, sum(quantity_adj) AS quantity,
  CASE WHEN count(*) FILTER (WHERE term IS NULL) > 0 THEN NULL ELSE sum(term) END AS value_usd
FROM t GROUP BY ALL
"""

SWAP_POSITION_MTM_SQL = f"""
WITH {MONTH_END_LOTS_CTE},
t AS (SELECT *, price_local_now / nullif(fx_rate_now, 0) AS price_usd_now,
        price_local_adj / nullif(fx_rate_adj, 0) AS cost FROM me WHERE on_swap = 'SWAP')
SELECT date, bb_code, name, prime, price_usd_now, sum(quantity_adj) AS quantity,
  CASE WHEN sum(quantity_adj) = 0 THEN NULL ELSE sum(quantity_adj * cost) / sum(quantity_adj) END AS open_price_usd,
  sum(quantity_adj * (price_usd_now - cost)) AS mtm_usd
FROM t GROUP BY ALL
"""

HOLDINGS_CONCENTRATION_SQL = """
WITH n AS (SELECT *, abs(quantity_adj * (price_local_now / nullif(fx_rate_now, 0))) AS x FROM internal_lots),
per AS (SELECT date, account, bb_code, sum(x) AS notional FROM n WHERE x IS NOT NULL AND bb_code IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER w AS rk, sum(notional) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
      FROM per WINDOW w AS (PARTITION BY date, account ORDER BY notional DESC, bb_code))
SELECT date, account, bb_code, notional, CAST(rk AS INT) AS rank,
  running / nullif(max(running) OVER (PARTITION BY date, account), 0) AS cum_share
FROM r
"""

DIVIDEND_ACCRUAL_REPORT_SQL = """
WITH bs AS (SELECT substr(sedol, 1, 6) AS k, first(bb_code ORDER BY sedol) AS v FROM security_master GROUP BY 1)
SELECT a.src_file, a.row_no, a.valuation_date, substr(trim(a.investment), 1, 6) AS sedol, bs.v AS bb_code,
  a.final_value AS accrued_usd
FROM admin_valuations a LEFT JOIN bs ON bs.k = substr(trim(a.investment), 1, 6)
WHERE a.asset_type = 'DIVACC'
"""

ADMIN_RIC_SQL = (
    "replace(replace(replace(split_part(trim(investment), '^', 1), '_N', '_n'), 'F.BK', '_f.BK'), 'N.BK', '_n.BK')"
)

ADMIN_SWAPS_CTE = f"""
ttm AS ({TRADED_TICKER_MAP_SQL}),
tk AS (SELECT ric_traded AS k, first(bb_code_traded ORDER BY sedol) AS v FROM ttm WHERE ric_traded IS NOT NULL GROUP BY 1),
cfd AS (SELECT a.*, tk.v AS bb_code FROM admin_valuations a JOIN tk ON tk.k = {ADMIN_RIC_SQL} WHERE a.asset_type = 'CFD')
"""


def _compare(admin: str, internal: str) -> str:
    return f"""
sides AS (SELECT date, bb_code, value AS a, NULL AS i, 1 AS on_a, 0 AS on_i FROM ({admin})
          UNION ALL SELECT date, bb_code, NULL, value, 0, 1 FROM ({internal})),
g AS (SELECT date, bb_code, max(on_a) = 1 AS has_a, max(on_i) = 1 AS has_i, sum(a) AS sa, sum(i) AS si
      FROM sides GROUP BY ALL),
v AS (SELECT *, CASE WHEN has_a THEN CAST(round_even(sa, 2) AS DECIMAL(28,2)) END AS admin_value,
        CASE WHEN has_i THEN CAST(round_even(si, 2) AS DECIMAL(28,2)) END AS internal_value FROM g)
SELECT date, bb_code, admin_value, internal_value,
  CASE WHEN has_a AND has_i THEN CAST(admin_value - internal_value AS DECIMAL(28,2)) END AS diff,
  CASE WHEN has_a AND has_i AND abs(admin_value - internal_value) > 10 THEN 'check' END AS comment,
  CASE WHEN NOT has_i THEN 'internal missing' WHEN NOT has_a THEN 'admin missing' ELSE 'matched' END AS status
FROM v
"""


RECONCILE_SWAP_VALUATIONS_SQL = f"""
WITH {ADMIN_SWAPS_CTE},
{_compare("SELECT valuation_date AS date, bb_code, final_value AS value FROM cfd",
          f"SELECT date, bb_code, pnl_usd AS value FROM ({SWAP_VALUATION_SQL})")}
"""

RECONCILE_PHYSICAL_VALUATIONS_SQL = f"""
WITH bi AS (SELECT isin AS k, first(bb_code ORDER BY sedol) AS v FROM security_master WHERE isin IS NOT NULL GROUP BY 1),
bs AS (SELECT substr(sedol, 1, 6) AS k, first(bb_code ORDER BY sedol) AS v FROM security_master GROUP BY 1),
eq AS (SELECT a.valuation_date AS date, coalesce(bi.v, bs.v) AS bb_code, a.final_value AS value
       FROM admin_valuations a LEFT JOIN bi ON bi.k = trim(a.investment)
       LEFT JOIN bs ON bs.k = substr(trim(a.investment), 1, 6) WHERE a.asset_type = 'EQYLST'),
{_compare("SELECT * FROM eq WHERE bb_code IS NOT NULL",
          f"SELECT date, bb_code, value_usd AS value FROM ({PHYSICAL_VALUATION_SQL})")}
"""

RECONCILE_NAV_SWAPS_SQL = f"""
WITH {ADMIN_SWAPS_CTE},
adm AS (SELECT valuation_date AS date, bb_code, sheet AS prime, contracts AS aq, mtm_usd AS am, cash_adjustment AS aa,
          NULL AS iq, NULL AS im FROM cfd),
int AS (SELECT date, bb_code, prime, NULL, NULL, NULL, quantity, mtm_usd FROM ({SWAP_POSITION_MTM_SQL})),
g AS (SELECT date, bb_code, prime, coalesce(sum(iq), 0) AS iq, coalesce(sum(aq), 0) AS aq, coalesce(sum(im), 0) AS im,
        coalesce(sum(am), 0) AS am, coalesce(sum(aa), 0) AS aa
      FROM (SELECT * FROM adm UNION ALL SELECT * FROM int) GROUP BY ALL)
SELECT date, bb_code, prime, CAST(iq AS DOUBLE) AS internal_quantity, CAST(aq AS DOUBLE) AS admin_quantity,
  CAST(im AS DOUBLE) AS internal_mtm, CAST(am AS DOUBLE) AS admin_mtm, CAST(aa AS DOUBLE) AS admin_adjustment,
  CAST(im - am - aa AS DOUBLE) AS diff
FROM g
"""
