"""SQL statements of financing, ticket and futures jobs, for comparison."""

from settlekit.plans.cash_sql import CASH_BREAK_REPORT_SQL, RECONCILE_DIVIDENDS_SQL, RECONCILE_UNWINDS_SQL
from settlekit.plans.holdings_sql import CONSOLIDATE_HOLDINGS_SQL

CHECK_FINANCING_RATES_SQL = f"""
WITH h AS (SELECT * FROM ({CONSOLIDATE_HOLDINGS_SQL}) WHERE on_swap IN ('SWAP', 'SWAP_FF') AND ref_spread IS NOT NULL),
c AS (SELECT h.*, coalesce(
        (SELECT first(country_exchange ORDER BY m.sedol) FROM security_master m WHERE substr(m.sedol, 1, 6) = substr(h.sedol, 1, 6)),
        (SELECT first(country_exchange ORDER BY m.sedol) FROM security_master m WHERE m.bb_code = h.bb_code)) AS country FROM h),
f AS (SELECT DISTINCT * FROM fee_schedule WHERE type = 'SWAP'),
r AS (SELECT c.*, (SELECT arg_max(CASE c.type WHEN 'L' THEN f.long_finance WHEN 'S' THEN f.short_finance END, f.date) FROM f
        WHERE f.account = c.account AND f.broker = c.prime AND f.country_exchange = c.country AND f.date <= c.date) / 100 AS agreed FROM c),
e AS (SELECT *, round(ref_spread - agreed, 8) AS excess FROM r)
SELECT src_file, line_no, date, prime, account, type, ref_spread AS charged, agreed, excess,
  excess * abs(CAST(net_notional_usd AS DOUBLE)) AS yearly_cost_usd,
  CASE WHEN excess IS NULL THEN 'no rate' WHEN excess > 0 THEN 'over' WHEN excess < 0 THEN 'under' ELSE 'agreed' END AS status
FROM e
"""

CHEAPEST_FINANCING_SQL = """
WITH d AS (SELECT DISTINCT * FROM loan_rate_lines WHERE spread IS NOT NULL),
r AS (SELECT report_date, broker, broker_id, side, round(sum(spread * quantity) / sum(quantity), 9) AS rate FROM d GROUP BY ALL HAVING sum(quantity) <> 0),
p AS (SELECT date, prime, bb_code, CASE WHEN quantity_adj > 0 THEN 'L' ELSE 'S' END AS side,
        sum(CASE WHEN price_local_now IS NULL OR fx_rate_now = 0 THEN 0 ELSE abs(quantity_adj) * price_local_now / fx_rate_now END) AS value_usd
      FROM internal_lots WHERE on_swap IN ('SWAP', 'SWAP_FF') AND bb_code IS NOT NULL AND quantity_adj <> 0 GROUP BY ALL),
b AS (SELECT report_date, broker_id, side, min(rate) AS best_rate FROM r GROUP BY ALL)
SELECT p.*, o.rate AS own_rate, b.best_rate,
  CASE WHEN o.rate = b.best_rate THEN p.prime ELSE (SELECT min(broker) FROM r WHERE r.report_date = p.date AND r.broker_id = p.bb_code
       AND r.side = p.side AND r.rate = b.best_rate) END AS best_prime,
  (o.rate - b.best_rate) / 100 * value_usd AS saving_usd
FROM p LEFT JOIN r o ON o.report_date = p.date AND o.broker = p.prime AND o.broker_id = p.bb_code AND o.side = p.side
LEFT JOIN b ON b.report_date = p.date AND b.broker_id = p.bb_code AND b.side = p.side
"""

_TICKET_TEXTS = ("portfolio", "cfd", "bb_code", "long_desc", "action", "broker", "prime_broker", "short_notes", "type", "trader")
_CLEANED = ", ".join(f"regexp_replace(regexp_replace({c}, '[\\r\\n]', '', 'g'), '^\\s+|\\s+$', '', 'g') AS {c}" for c in _TICKET_TEXTS)
NORMALIZE_TICKETS_SQL = f"""
WITH t AS (SELECT * REPLACE ({_CLEANED}) FROM manual_tickets),
x AS (SELECT *, bb_code ILIKE '%curncy' AS fx FROM t)
SELECT ticket_id, date AS trade_date, settle_date, portfolio AS account, cfd,
  CASE WHEN fx THEN '' ELSE regexp_replace(bb_code, '\\s+equity$', '', 'i') END AS ticker,
  coalesce(long_desc, '') AS long_desc, action AS side, quantity, price, broker, prime_broker, type,
  CASE WHEN fx THEN quantity ELSE quantity * price END AS net_amount, quantity * price AS settle_amount, coalesce(short_notes, '') AS short_notes,
  trader, 'ticket-ts' || stamp AS notes, portfolio || ':' || CAST(trunc(quantity) AS BIGINT) AS allocation
FROM x
"""

DOUBLE_BOOKINGS_SQL = """
SELECT min(ticket_id) AS first_ticket_id, count(*) AS tickets, prime, date_settle, bb_code, event, currency,
  (count(*) - 1) * (cash_local + coalesce(accrued_fin, 0)) AS overstated
FROM cash_tickets
GROUP BY account, date_trade_entry, date_settle, prime, bb_code, event, on_swap, currency, cash_local, accrued_fin HAVING count(*) > 1
"""

FUTURES_CONTRACT_MASTER_SQL = """
WITH a AS (SELECT bb_code, multiplier, date, false AS today FROM futures_history
           UNION ALL SELECT bb_code, multiplier, NULL, true FROM security_master WHERE sec_type = 'FUT')
SELECT bb_code, multiplier, max(date) AS last_date, bool_or(today) AS current,
  (SELECT first(ric ORDER BY sedol) FROM security_master m WHERE m.sec_type = 'FUT' AND m.bb_code = a.bb_code) AS ric
FROM a WHERE multiplier IS NOT NULL GROUP BY bb_code, multiplier
"""

TICKER_HISTORY_SQL = """
WITH m AS (SELECT DISTINCT sedol, bb_code FROM security_master),
e AS (SELECT sedol, date, min(bb_code_old) AS bb_code FROM security_changes WHERE bb_code_old IS NOT NULL GROUP BY ALL
      UNION ALL SELECT sedol, NULL, bb_code FROM m),
s AS (SELECT *, lag(date) OVER w AS valid_from, lag(bb_code) OVER w AS before FROM e WINDOW w AS (PARTITION BY sedol ORDER BY date NULLS LAST)),
k AS (SELECT * FROM s WHERE before IS DISTINCT FROM bb_code)
SELECT k.sedol, row_number() OVER w AS period, k.bb_code, valid_from, lead(valid_from) OVER w - 1 AS valid_to, m.bb_code AS current_bb_code
FROM k JOIN m USING (sedol) WINDOW w AS (PARTITION BY k.sedol ORDER BY valid_from NULLS FIRST)
"""

EXPLAIN_UNWIND_BREAKS_SQL = f"""
WITH g AS (SELECT prime, bb_code, trade_date, sum(internal_amount) AS internal_amount, sum(broker_amount) AS broker_amount,
             count(DISTINCT settle_date) AS settle_dates
           FROM ({RECONCILE_UNWINDS_SQL}) WHERE bb_code IS NOT NULL AND trade_date IS NOT NULL
           GROUP BY ALL HAVING bool_or(status <> 'matched'))
SELECT *, coalesce(broker_amount, 0) - coalesce(internal_amount, 0) AS diff,
  CASE WHEN internal_amount IS NULL THEN 'internal missing' WHEN broker_amount IS NULL THEN 'broker missing'
       WHEN abs(broker_amount - internal_amount) <= 10 THEN 'timing' ELSE 'amount' END AS cause
FROM g
"""

TOTAL_LINES_OF_DIVIDEND_DAYS_SQL = f"""
WITH r AS ({CASH_BREAK_REPORT_SQL}),
d AS (SELECT prime, settle_date FROM ({RECONCILE_DIVIDENDS_SQL}) EXCEPT SELECT prime, settle_date FROM ({RECONCILE_UNWINDS_SQL}))
SELECT r.prime, r.settle_date, list_position(['matched', 'break', 'all'], label) AS seq, label, diff
FROM r JOIN d ON r.prime IS NOT DISTINCT FROM d.prime AND r.settle_date IS NOT DISTINCT FROM d.settle_date WHERE section = 'total'
"""
