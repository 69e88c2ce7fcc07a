"""Independent SQL statements (DuckDB dialect) for the trade chain: enrichment, allocation, costs, settlement, files.

Settlement dates are stated by brute force here: candidate days after the
trade date are enumerated and open days counted, independent of the Spark
job's open-day calendar.
"""

from __future__ import annotations

from settlekit.plans.securities_sql import (
    CUTOFF_ROWS_CTE,
    FX_LONG_SQL,
    NORMALIZE_TICKERS_SQL,
    REQUESTS_CTE,
    ROUTING_CTE,
)

_LAG_CASE = """CASE CASE WHEN country_exchange = 'CN_A' THEN 'CN' ELSE country_exchange END
  WHEN 'CN' THEN 0 WHEN 'IN' THEN 1 WHEN 'PH' THEN 3
  WHEN 'AU' THEN 2 WHEN 'HK' THEN 2 WHEN 'ID' THEN 2 WHEN 'JP' THEN 2 WHEN 'KR' THEN 2 WHEN 'MY' THEN 2 WHEN 'NZ' THEN 2
  WHEN 'PK' THEN 2 WHEN 'SG' THEN 2 WHEN 'TH' THEN 2 WHEN 'TW' THEN 2 WHEN 'US' THEN 2 WHEN 'VN' THEN 2 END"""

SECURITY_CTE = f"""
tk AS ({NORMALIZE_TICKERS_SQL}),
ms AS (SELECT bb_code AS k, first(sedol ORDER BY sedol) AS sedol, first(isin ORDER BY sedol) AS isin,
         first(sedol_hist_0 ORDER BY sedol) AS z_sedol, first(currency ORDER BY sedol) AS currency,
         first(lot_size ORDER BY sedol) AS lot_size, first(multiplier ORDER BY sedol) AS multiplier
       FROM security_master WHERE bb_code IS NOT NULL GROUP BY 1),
sec AS (SELECT cut.*, tk.bb_code, ms.sedol, ms.isin, ms.z_sedol, ms.currency, ms.lot_size,
          coalesce(ms.multiplier, 1.0) AS multiplier
        FROM cut LEFT JOIN tk ON tk.emsx_ticker = cut.emsx_ticker LEFT JOIN ms ON ms.k = tk.bb_code)
"""

ENRICHED_CTE = f"""
{SECURITY_CTE},
fxl AS ({FX_LONG_SQL}),
rd AS (SELECT d.emsx_date, (SELECT max(f.date) FROM fx_daily f WHERE f.date <= d.emsx_date) AS rate_date
       FROM (SELECT DISTINCT emsx_date FROM sec) d),
enr AS (SELECT sec.*, CASE WHEN sec.currency = 'USD' THEN 1.0 ELSE fxl.fx END AS fx
        FROM sec LEFT JOIN rd ON rd.emsx_date = sec.emsx_date
        LEFT JOIN fxl ON fxl.date = rd.rate_date AND fxl.currency = sec.currency
        WHERE sec.emsx_status <> 'CANCEL')
"""

ENRICH_ORDERS_SQL = f"""
WITH {CUTOFF_ROWS_CTE}, {ENRICHED_CTE}
SELECT emsx_sequence, emsx_date, bb_code, sedol, isin, z_sedol, currency, lot_size, multiplier, fx, country_exchange
FROM enr
"""


def _sizes_cte(orders: str) -> str:
    """Allocation sizes and fills for the requests of the orders in relation ``orders``."""
    return f"""
ra AS (SELECT r.emsx_sequence, r.position, r.account, r.requested, o.emsx_amount AS amount, o.emsx_day_fill AS fill,
         greatest(coalesce(o.lot_size, 1), 1) AS lot
       FROM req r JOIN {orders} o ON o.emsx_sequence = r.emsx_sequence),
rt AS (SELECT *, sum(requested) OVER (PARTITION BY emsx_sequence) AS total,
         max(CASE WHEN requested IS NULL THEN 1 ELSE 0 END) OVER (PARTITION BY emsx_sequence) AS bad FROM ra),
rs AS (SELECT *, CASE WHEN bad = 1 THEN NULL WHEN total = amount THEN requested WHEN total = 0 THEN NULL
         ELSE CAST((CAST(requested AS HUGEINT) * amount) // (CAST(total AS HUGEINT) * lot) AS BIGINT) * lot END AS sz
       FROM rt),
rf AS (SELECT *, row_number() OVER (PARTITION BY emsx_sequence
          ORDER BY CAST(requested AS HUGEINT) * amount - CAST(sz AS HUGEINT) * total DESC NULLS LAST, sz DESC NULLS LAST,
          position) AS rn,
        amount - sum(sz) OVER (PARTITION BY emsx_sequence) AS rem FROM rs),
sized AS (SELECT emsx_sequence, position, account, requested, fill, lot,
            CASE WHEN rn = 1 THEN sz + rem ELSE sz END AS size FROM rf),
fa AS (SELECT *, sum(size) OVER (PARTITION BY emsx_sequence) AS tot,
         max(CASE WHEN size IS NULL THEN 1 ELSE 0 END) OVER (PARTITION BY emsx_sequence) AS bad FROM sized),
fb AS (SELECT *, (bad = 1 OR fill > tot) AS rej,
         CASE WHEN bad = 1 OR fill > tot THEN NULL WHEN tot = fill THEN size
              ELSE CAST((CAST(size AS HUGEINT) * fill) // (CAST(tot AS HUGEINT) * lot) AS BIGINT) * lot END AS base
       FROM fa),
fc AS (SELECT *, fill - sum(base) OVER (PARTITION BY emsx_sequence) AS rest, size - base AS unf FROM fb),
fd AS (SELECT *, coalesce(sum(unf) OVER (PARTITION BY emsx_sequence ORDER BY unf DESC, base, size DESC, account, position
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before FROM fc),
alloc AS (SELECT emsx_sequence, position, account, requested, size,
            CASE WHEN rej THEN NULL ELSE base + least(unf, greatest(0, rest - before)) END AS filled,
            CASE WHEN rej THEN 'rejected' ELSE 'ok' END AS status FROM fd)
"""


ALLOCATE_ORDER_SIZES_SQL = f"""
WITH {CUTOFF_ROWS_CTE}, {REQUESTS_CTE}, {SECURITY_CTE}, {_sizes_cte('sec')}
SELECT emsx_sequence, position, account, size FROM sized
"""

ALLOCATE_FILLS_SQL = f"""
WITH {CUTOFF_ROWS_CTE}, {REQUESTS_CTE}, {SECURITY_CTE}, {_sizes_cte('sec')}
SELECT emsx_sequence, position, account, size, filled, status FROM alloc
"""

TRADES_CTE = f"""
{CUTOFF_ROWS_CTE}, {REQUESTS_CTE}, {ENRICHED_CTE},
cut_routed AS (SELECT * FROM enr),
{ROUTING_CTE.replace('FROM cut)', 'FROM cut_routed)')},
{_sizes_cte('enr')},
tr AS (
  SELECT o.emsx_date AS trade_date, o.emsx_sequence, CAST(coalesce(a.position, 1) AS INT) AS position,
    CASE WHEN a.status IS NOT NULL THEN a.account ELSE coalesce(o.emsx_account, o.emsx_port_name) END AS account,
    o.bb_code, o.side, o.prime_broker, o.exec_broker, o.emsx_cfd_flag AS swap,
    CAST(CASE WHEN a.status IS NOT NULL THEN a.size ELSE o.emsx_amount END AS BIGINT) AS shares,
    CAST(CASE WHEN a.status IS NOT NULL THEN a.filled ELSE o.emsx_day_fill END AS BIGINT) AS filled,
    o.emsx_day_avg_price AS avg_price_local, o.multiplier, o.currency, o.fx, o.country_exchange, o.emsx_ticker,
    o.emsx_notes, o.emsx_ts_ordnum
  FROM routed o LEFT JOIN alloc a ON a.emsx_sequence = o.emsx_sequence
  WHERE a.status IS NULL OR a.status = 'ok'),
trades AS (SELECT *, CAST(filled * avg_price_local * multiplier AS DOUBLE) AS principal_local,
             filled * avg_price_local * multiplier / nullif(fx, 0) AS principal_usd FROM tr)
"""

ALLOCATE_TRADES_SQL = f"""
WITH {TRADES_CTE}
SELECT trade_date, emsx_sequence, position, account, bb_code, side, prime_broker, exec_broker, swap, shares, filled,
  avg_price_local, multiplier, currency, principal_local, principal_usd
FROM trades
"""

TRADE_COSTS_SQL = f"""
WITH {TRADES_CTE},
fs AS (SELECT DISTINCT ON (account, broker, country_exchange, type, date) * FROM fee_schedule ORDER BY ALL),
t2 AS (SELECT t.*, CASE WHEN t.swap = 'N' THEN 'PHYSICAL' ELSE 'SWAP' END AS type FROM trades t WHERE t.filled > 0),
t3 AS (SELECT t2.*, (SELECT max(f.date) FROM fs f WHERE f.account = t2.account AND f.broker = t2.prime_broker
          AND f.country_exchange = t2.country_exchange AND f.type = t2.type AND f.date <= t2.trade_date) AS rd FROM t2),
t4 AS (SELECT t3.*, fs.commission AS c_rate, fs.fees_buy, fs.fees_sell FROM t3 LEFT JOIN fs
         ON fs.account = t3.account AND fs.broker = t3.prime_broker AND fs.country_exchange = t3.country_exchange
         AND fs.type = t3.type AND fs.date = t3.rd)
SELECT emsx_sequence, position, principal_local, principal_local * c_rate AS commission,
  principal_local * CASE WHEN side IN ('B', 'C') THEN fees_buy WHEN side IN ('S', 'H') THEN fees_sell END AS fee,
  CASE WHEN side IN ('B', 'C') THEN principal_local + principal_local * c_rate + principal_local * fees_buy
       WHEN side IN ('S', 'H') THEN principal_local - principal_local * c_rate - principal_local * fees_sell END AS net_local
FROM t4
"""

UNIQUE_ORDER_NUMBERS_SQL = f"""
WITH {TRADES_CTE},
nb AS (SELECT *, trim(replace(split_part(emsx_notes, '|', 1), '#', '')) AS f1 FROM trades WHERE filled > 0),
nc AS (SELECT *, CASE WHEN coalesce(f1, '') = '' THEN CAST(emsx_sequence AS VARCHAR) ELSE f1 END AS base FROM nb)
SELECT trade_date, emsx_sequence, position,
  CASE WHEN row_number() OVER (PARTITION BY trade_date, base ORDER BY emsx_sequence, position) = 1 THEN base
       ELSE base || 'b' END AS order_number
FROM nc
"""

UNALLOCATED_TRADES_SQL = f"""
WITH {TRADES_CTE}
SELECT trade_date, emsx_sequence, position, account, bb_code, filled FROM trades
WHERE filled > 0 AND (account IS NULL OR account NOT IN (SELECT DISTINCT account FROM fee_schedule))
"""

DAILY_TRADE_SUMMARY_SQL = f"""
WITH {TRADES_CTE}
SELECT trade_date, account, prime_broker, count(DISTINCT emsx_sequence) AS orders, count(*) AS trades,
  sum(filled) AS filled, sum(principal_usd) AS principal_usd,
  CASE WHEN sum(principal_usd) IS NULL OR sum(principal_usd) = 0 THEN NULL
       ELSE coalesce(sum(principal_usd) FILTER (WHERE swap = 'Y'), 0) / sum(principal_usd) END AS swap_share
FROM trades WHERE filled > 0 GROUP BY ALL
"""

EXPORT_INTRADAY_FILLS_SQL = f"""
WITH {TRADES_CTE}
SELECT emsx_sequence, position, strftime(trade_date, '%m/%d/%y') AS trade_date, '000001' AS account_id,
  'Internal' AS counterparty_code,
  CASE side WHEN 'B' THEN 'Buy' WHEN 'S' THEN 'Sell' WHEN 'C' THEN 'BuyToCover' WHEN 'H' THEN 'SellShort' END
    AS transaction_type,
  emsx_ticker AS identifier, 'Bloomberg Yellow' AS identifier_type, shares AS quantity, currency AS trade_ccy,
  avg_price_local AS trade_price, CASE WHEN swap = 'Y' THEN 'USD' ELSE currency END AS settle_ccy,
  CASE WHEN swap = 'Y' THEN CAST(emsx_ts_ordnum AS VARCHAR) ELSE '' END AS trs_id
FROM trades WHERE account IN ('KTF_QNT', 'KTF_EVT')
"""

EXPORT_ORDER_LOAD_SQL = f"""
WITH {TRADES_CTE}
SELECT trade_date, emsx_ticker AS bb_code_traded, exec_broker, account, side, filled AS trade_shares,
  avg_price_local AS price,
  CASE WHEN prime_broker = 'GS' AND swap = 'N' AND NOT contains(emsx_ticker, '=') THEN 'GSI' ELSE prime_broker END
    AS prime_broker,
  replace(prime_broker, 'GSI', 'GS') AS strategy, swap AS cfd_flag, 'MKT' AS order_type,
  CAST(NULL AS DOUBLE) AS limit_price, emsx_notes, 'DAY' AS tif, CAST(NULL AS VARCHAR) AS algo,
  CAST(NULL AS VARCHAR) AS parameters, emsx_sequence, position
FROM trades WHERE filled > 0
"""

SETTLE_PROBES_CTE = f"""
p AS (SELECT DISTINCT emsx_date, country_exchange, {_LAG_CASE} AS lag,
        CASE WHEN country_exchange = 'CN_A' THEN 'CN' ELSE country_exchange END AS cc FROM enr),
h AS (SELECT DISTINCT iso_country, date FROM holidays),
cand AS (SELECT p.emsx_date, p.country_exchange, p.lag, p.cc, CAST(p.emsx_date + CAST(k AS INTEGER) AS DATE) AS d
         FROM p, range(0, 400) r(k) WHERE p.lag IS NOT NULL),
opened AS (SELECT cand.*, isodow(d) <= 5 AND NOT EXISTS (SELECT 1 FROM h WHERE h.iso_country = cand.cc AND h.date = cand.d)
           AS is_open, EXISTS (SELECT 1 FROM h WHERE h.iso_country = cand.cc AND h.date = cand.d) AS is_hol FROM cand)
"""

SETTLEMENT_DATES_SQL = f"""
WITH {CUTOFF_ROWS_CTE}, {ENRICHED_CTE}, {SETTLE_PROBES_CTE},
nth AS (SELECT emsx_date, country_exchange, d, row_number() OVER (PARTITION BY emsx_date, country_exchange ORDER BY d) AS n
        FROM opened WHERE is_open AND d > emsx_date)
SELECT p.emsx_date, p.country_exchange, CAST(p.lag AS INT) AS lag,
  CASE WHEN p.lag IS NULL THEN NULL WHEN p.lag = 0 THEN p.emsx_date ELSE nth.d END AS settle_date
FROM p LEFT JOIN nth ON nth.emsx_date = p.emsx_date AND nth.country_exchange = p.country_exchange AND nth.n = p.lag
"""

SETTLEMENT_DATES_LANDING_SQL = f"""
WITH {CUTOFF_ROWS_CTE}, {ENRICHED_CTE}, {SETTLE_PROBES_CTE},
wk AS (SELECT emsx_date, country_exchange, d, row_number() OVER (PARTITION BY emsx_date, country_exchange ORDER BY d) AS n
       FROM opened WHERE isodow(d) <= 5 AND d > emsx_date),
landing AS (SELECT p.emsx_date, p.country_exchange, p.lag,
              CASE WHEN p.lag = 0 THEN p.emsx_date ELSE wk.d END AS landing
            FROM p LEFT JOIN wk ON wk.emsx_date = p.emsx_date AND wk.country_exchange = p.country_exchange AND wk.n = p.lag),
moved AS (SELECT l.emsx_date, l.country_exchange,
            CASE WHEN (SELECT o.is_hol FROM opened o WHERE o.emsx_date = l.emsx_date
                         AND o.country_exchange = l.country_exchange AND o.d = l.landing)
                 THEN (SELECT min(o.d) FROM opened o WHERE o.emsx_date = l.emsx_date
                         AND o.country_exchange = l.country_exchange AND o.is_open AND o.d > l.landing)
                 ELSE l.landing END AS settle_date
          FROM landing l)
SELECT p.emsx_date, p.country_exchange, CAST(p.lag AS INT) AS lag,
  CASE WHEN p.lag IS NULL THEN NULL ELSE m.settle_date END AS settle_date
FROM p LEFT JOIN moved m ON m.emsx_date = p.emsx_date AND m.country_exchange = p.country_exchange
"""
