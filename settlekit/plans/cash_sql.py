"""Independent SQL statements (DuckDB dialect) stating what the cash reconciliation jobs return.

Each constant is an independent statement of one job's result over the raw
tables registered as views under their own names. The test suite runs them
with DuckDB and compares with the Spark jobs.
"""

from __future__ import annotations


def amount_sql(cell: str) -> str:
    """SQL expression parsing a broker amount cell into DECIMAL(28,6)."""
    t = f"trim({cell})"
    inner = f"(CASE WHEN regexp_full_match({t}, '\\((.*)\\)') THEN replace(trim(substr({t}, 2, length({t}) - 2)), ',', '') ELSE replace({t}, ',', '') END)"
    num = f"(CASE WHEN regexp_full_match({inner}, '-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN CAST({inner} AS DECIMAL(38,10)) END)"
    return (
        f"CAST(CASE WHEN {cell} IS NULL OR {t} = '' THEN NULL WHEN {t} = '-' THEN 0 "
        f"WHEN regexp_full_match({t}, '\\((.*)\\)') THEN -{num} ELSE {num} END AS DECIMAL(28,6))"
    )


def date_sql(cell: str, month_first: str = "FALSE") -> str:
    """SQL expression parsing a broker date cell in any accepted form."""
    t = f"trim({cell})"
    mon = "list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper({}))"

    def yy(e: str) -> str:
        return f"(CASE WHEN CAST({e} AS INT) >= 69 THEN 1900 + CAST({e} AS INT) ELSE 2000 + CAST({e} AS INT) END)"

    def part(pattern: str, i: int) -> str:
        return f"regexp_extract({t}, '{pattern}', {i})"

    d_mon_yy = "^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{2})$"
    mon_d_y = "^([A-Za-z]{3})-([0-9]{1,2})-([0-9]{4})$"
    slash4 = "^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
    slash2 = "^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})$"
    return f"""(CASE
 WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE)
 WHEN regexp_full_match({t}, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}') THEN CAST(try_strptime({t}, '%Y/%m/%d') AS DATE)
 WHEN regexp_full_match({t}, '[0-9]{{8}}') AND CAST(substr({t}, 1, 4) AS INT) BETWEEN 1976 AND 2099 THEN CAST(try_strptime({t}, '%Y%m%d') AS DATE)
 WHEN regexp_full_match({t}, '[0-9]{{1,7}}') AND CAST({t} AS INT) <= 2958465 THEN DATE '1899-12-30' + CAST({t} AS INT)
 WHEN regexp_full_match({t}, '[0-9]{{1,2}} [A-Za-z]{{3}} [0-9]{{4}}') THEN CAST(try_strptime({t}, '%d %b %Y') AS DATE)
 WHEN regexp_full_match({t}, '{d_mon_yy[1:-1]}') THEN try(make_date({yy(part(d_mon_yy, 3))}, {mon.format(part(d_mon_yy, 2))}, CAST({part(d_mon_yy, 1)} AS INT)))
 WHEN regexp_full_match({t}, '{mon_d_y[1:-1]}') THEN try(make_date(CAST({part(mon_d_y, 3)} AS INT), {mon.format(part(mon_d_y, 1))}, CAST({part(mon_d_y, 2)} AS INT)))
 WHEN regexp_full_match({t}, '{slash4[1:-1]}') THEN try(make_date(CAST({part(slash4, 3)} AS INT), CAST({part(slash4, 2)} AS INT), CAST({part(slash4, 1)} AS INT)))
 WHEN regexp_full_match({t}, '{slash2[1:-1]}') AND {month_first} THEN try(make_date({yy(part(slash2, 3))}, CAST({part(slash2, 1)} AS INT), CAST({part(slash2, 2)} AS INT)))
 WHEN regexp_full_match({t}, '{slash2[1:-1]}') THEN try(make_date({yy(part(slash2, 3))}, CAST({part(slash2, 2)} AS INT), CAST({part(slash2, 1)} AS INT)))
END)"""


def sedol_from_text_sql(cell: str) -> str:
    t = f"trim({cell})"
    return (
        f"(CASE WHEN {cell} IS NULL OR length({t}) < 7 THEN NULL "
        f"WHEN instr(upper({t}), 'SEDOL') > 0 THEN substr({t}, instr(upper({t}), 'SEDOL') + 6, 6) "
        f"ELSE substr({t}, length({t}) - 6, 6) END)"
    )


def ticker_sql(cell: str) -> str:
    return f"nullif(trim(regexp_replace(trim({cell}), '(^|\\s+)[Ee][Qq][Uu][Ii][Tt][Yy]$', '')), '')"


_RESOLVED_LINES = f"""
m_ric AS (SELECT ric, arg_min(bb_code, sedol) AS bb_code FROM security_master WHERE ric IS NOT NULL GROUP BY ric),
m_sed AS (SELECT substr(sedol, 1, 6) AS s6, arg_min(bb_code, sedol) AS bb_code FROM security_master
          WHERE sedol IS NOT NULL GROUP BY 1),
cf AS (
  SELECT c.*, nullif(trim(c.ric_cell), '') AS ric, {sedol_from_text_sql('c.description_cell')} AS sedol,
         {amount_sql('c.amount_cell')} AS amount, {amount_sql('c.financing_cell')} AS financing,
         {date_sql('c.trade_date_cell', "c.broker = 'UBS'")} AS trade_date,
         {date_sql('c.settle_date_cell', "c.broker = 'UBS'")} AS settle_date,
         lower(trim(c.event_cell)) AS ev, lower(trim(c.status_cell)) AS st, lower(trim(c.level_cell)) AS lv
  FROM broker_cashflows c),
resolved AS (
  SELECT cf.*, coalesce({ticker_sql('cf.ticker_cell')}, r.bb_code, s.bb_code) AS bb_code
  FROM cf LEFT JOIN m_ric r ON r.ric = cf.ric LEFT JOIN m_sed s ON s.s6 = cf.sedol)
"""

BROKER_UNWIND_CASHFLOWS_SQL = f"""
WITH {_RESOLVED_LINES}
SELECT src_file, line_no, broker, bb_code, trade_date, settle_date, amount
FROM resolved
WHERE ev IN ('unwind', 'close') AND (level_cell IS NULL OR lv = 'trade') AND st NOT IN ('cancelled', 'cncelled')
"""

BROKER_DIVIDENDS_SQL = f"""
WITH {_RESOLVED_LINES}
SELECT src_file, line_no, broker, bb_code, settle_date, amount
FROM resolved
WHERE ev = 'dividend' AND upper(trim(pay_ccy_cell)) = 'USD' AND st NOT IN ('cancelled', 'cncelled')
  AND (broker <> 'JPM' OR (lv = 'trade' AND st = 'settled'))
"""

UNMAPPED_IDENTIFIERS_SQL = f"""
WITH {_RESOLVED_LINES}
SELECT broker, ric, sedol, count(*) AS lines, CAST(sum(amount) AS DECIMAL(28,6)) AS amount
FROM resolved WHERE ev IN ('unwind', 'close', 'dividend') AND bb_code IS NULL
GROUP BY broker, ric, sedol
"""

CLEAN_AMOUNTS_SQL = f"""
SELECT src_file, line_no, {amount_sql('amount_cell')} AS amount, {amount_sql('financing_cell')} AS financing,
  ((amount_cell IS NULL OR trim(amount_cell) IN ('', '-') OR {amount_sql('amount_cell')} IS NOT NULL)
   AND (financing_cell IS NULL OR trim(financing_cell) IN ('', '-') OR {amount_sql('financing_cell')} IS NOT NULL)) AS ok
FROM broker_cashflows
"""

CLEAN_DATES_SQL = f"""
SELECT src_file, line_no, {date_sql('trade_date_cell', "broker = 'UBS'")} AS trade_date,
       {date_sql('settle_date_cell', "broker = 'UBS'")} AS settle_date
FROM broker_cashflows
"""

EXTRACT_SEDOLS_SQL = f"""
SELECT src_file, line_no, {sedol_from_text_sql('description_cell')} AS sedol
FROM broker_cashflows WHERE description_cell IS NOT NULL
"""


def _two_sided(internal: str, broker: str, keys: list[str], extra: str = "") -> str:
    k = ", ".join(keys)
    return f"""
sides AS (
  SELECT {k}, internal_amount, NULL AS broker_amount, 1 AS on_left, 0 AS on_right{extra and ', ' + extra.split('|')[0]} FROM ({internal})
  UNION ALL
  SELECT {k}, NULL, broker_amount, 0, 1{extra and ', ' + extra.split('|')[1]} FROM ({broker})),
g AS (
  SELECT {k}, max(on_left) = 1 AS has_l, max(on_right) = 1 AS has_r,
         CAST(coalesce(sum(internal_amount), 0) AS DECIMAL(28,6)) AS i_amt,
         CAST(coalesce(sum(broker_amount), 0) AS DECIMAL(28,6)) AS b_amt{extra and ', ' + extra.split('|')[2]}
  FROM sides GROUP BY ALL),
r AS (
  SELECT *, CASE WHEN has_l THEN i_amt END AS internal_amount, CASE WHEN has_r THEN b_amt END AS broker_amount,
         CAST((CASE WHEN has_r THEN b_amt ELSE 0 END) - (CASE WHEN has_l THEN i_amt ELSE 0 END) AS DECIMAL(28,6)) AS diff
  FROM g)
"""


RECONCILE_UNWINDS_SQL = f"""
WITH {_RESOLVED_LINES},
{_two_sided(
    "SELECT prime, date_settle AS settle_date, bb_code, date_trade_entry AS trade_date, "
    "coalesce(cash_local, 0) + coalesce(accrued_fin, 0) AS internal_amount FROM cash_tickets "
    "WHERE event = 'close trade' AND on_swap = 'SWAP'",
    "SELECT broker AS prime, settle_date, bb_code, trade_date, amount AS broker_amount FROM resolved "
    "WHERE ev IN ('unwind', 'close') AND (level_cell IS NULL OR lv = 'trade') AND st NOT IN ('cancelled', 'cncelled')",
    ["prime", "settle_date", "bb_code", "trade_date"],
)}
SELECT prime, settle_date, bb_code, trade_date, internal_amount, broker_amount, diff,
  CASE WHEN NOT has_l THEN 'internal missing' WHEN NOT has_r THEN 'broker missing'
       WHEN abs(diff) > 10 THEN 'break' ELSE 'matched' END AS status
FROM r
"""

RECONCILE_DIVIDENDS_SQL = f"""
WITH {_RESOLVED_LINES},
{_two_sided(
    "SELECT prime, date_settle AS settle_date, bb_code, cash_local AS internal_amount, ticket_id, date_trade_entry "
    "FROM cash_tickets WHERE event = 'cash dividend' AND currency = 'USD'",
    "SELECT broker AS prime, settle_date, bb_code, amount AS broker_amount FROM resolved "
    "WHERE ev = 'dividend' AND upper(trim(pay_ccy_cell)) = 'USD' AND st NOT IN ('cancelled', 'cncelled') "
    "AND (broker <> 'JPM' OR (lv = 'trade' AND st = 'settled'))",
    ["prime", "settle_date", "bb_code"],
    extra="ticket_id, date_trade_entry|NULL, NULL|arg_min(date_trade_entry, ticket_id) AS ex_date",
)}
SELECT prime, settle_date, bb_code, ex_date, internal_amount, broker_amount, diff,
  CASE WHEN NOT has_l THEN 'internal missing' WHEN NOT has_r THEN 'broker missing'
       WHEN abs(diff) > 10 THEN 'break' ELSE 'matched' END AS status
FROM r
"""

BREAK_TOTALS_SQL = f"""
WITH u AS ({RECONCILE_UNWINDS_SQL})
SELECT prime, settle_date,
  CAST(round_even(coalesce(sum(diff) FILTER (WHERE status = 'matched'), 0), 2) AS DECIMAL(28,2)) AS matched_total,
  CAST(round_even(coalesce(sum(diff) FILTER (WHERE status = 'break'), 0), 2) AS DECIMAL(28,2)) AS break_total,
  CAST(round_even(coalesce(sum(diff), 0), 2) AS DECIMAL(28,2)) AS all_total
FROM u GROUP BY prime, settle_date
"""

RESET_FINANCING_SQL = f"""
WITH {_RESOLVED_LINES},
counted AS (
  SELECT broker, settle_date,
    CASE WHEN broker = 'MS' THEN financing ELSE amount END AS v
  FROM resolved
  WHERE st NOT IN ('cancelled', 'cncelled') AND (
    (broker = 'GS' AND ev = 'financing payment' AND settle_date = last_day(settle_date))
    OR (broker = 'BOAML' AND ev = 'reset')
    OR (broker = 'JPM' AND ev = 'reset' AND st = 'unsettled')
    OR (broker = 'MS' AND ev = 'reset')))
SELECT broker, settle_date, CAST(sum(v) AS DECIMAL(28,6)) AS interest,
  strftime(settle_date - INTERVAL 1 MONTH, '%b %y') AS month_label
FROM counted GROUP BY broker, settle_date
"""

LOOKBACK_REPORT_DATES_SQL = """
WITH closes AS (
  SELECT prime, date_settle AS settle_date, date_trade_entry FROM cash_tickets
  WHERE event = 'close trade' AND on_swap = 'SWAP'),
t AS (SELECT DISTINCT prime, settle_date FROM closes),
back AS (
  SELECT prime, settle_date, d AS report_date
  FROM t, LATERAL (SELECT CAST(settle_date - INTERVAL (k) DAY AS DATE) AS d FROM range(1, 12) r(k)) x
  WHERE isodow(d) <= 5),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY prime, settle_date ORDER BY report_date DESC) AS n FROM back)
SELECT DISTINCT prime, settle_date, report_date FROM (
  SELECT prime, settle_date, date_trade_entry AS report_date FROM closes
  UNION ALL SELECT prime, settle_date, report_date FROM ranked WHERE n <= 5)
"""

MONTH_BOUNDARIES_SQL = """
SELECT DISTINCT date_settle, date_settle = last_day(date_settle) AS is_month_end,
  strftime(date_settle - INTERVAL 1 MONTH, '%b %y') AS previous_month
FROM cash_tickets
"""

SWAP_ACCRUALS_SQL = """
WITH a AS (
  SELECT last_day(CAST(m AS DATE)) AS asof_date
  FROM range(date_trunc('month', (SELECT min(date) FROM cash_tickets)),
             date_trunc('month', (SELECT max(date) FROM cash_tickets)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH) t(m))
SELECT c.prime, a.asof_date, CAST(coalesce(sum(c.accrued_fin + c.cash_local), 0) AS DECIMAL(28,6)) AS accrual,
  count(*) AS tickets
FROM cash_tickets c JOIN a ON c.date <= a.asof_date AND a.asof_date < c.date_settle
WHERE c.event = 'close trade' AND c.currency = 'USD'
GROUP BY c.prime, a.asof_date
"""

FINANCING_COST_BY_ACCOUNT_SQL = """
SELECT account, prime, CAST(date_trunc('month', date_settle) AS DATE) AS month,
  CAST(coalesce(sum(cash_local) FILTER (WHERE event = 'financing reset'), 0)
       + coalesce(sum(accrued_fin) FILTER (WHERE event = 'close trade'), 0) AS DECIMAL(28,6)) AS financing,
  CAST(coalesce(sum(cash_local) FILTER (WHERE event = 'cash dividend'), 0) AS DECIMAL(28,6)) AS dividends
FROM cash_tickets WHERE currency = 'USD'
GROUP BY ALL
"""


CASH_BREAK_REPORT_SQL = f"""
WITH u AS ({RECONCILE_UNWINDS_SQL}),
d AS ({RECONCILE_DIVIDENDS_SQL}),
rf AS ({RESET_FINANCING_SQL}),
keys AS (SELECT prime, settle_date FROM u UNION SELECT prime, settle_date FROM d),
bt AS (SELECT k.prime, k.settle_date, coalesce(b.matched_total, 0) AS matched_total, coalesce(b.break_total, 0) AS break_total,
         coalesce(b.all_total, 0) AS all_total
       FROM keys k LEFT JOIN ({BREAK_TOTALS_SQL}) b ON k.prime IS NOT DISTINCT FROM b.prime AND k.settle_date IS NOT DISTINCT FROM b.settle_date),
lines AS (
  SELECT prime, settle_date, 'unwind' AS section,
    CAST(row_number() OVER (PARTITION BY prime, settle_date
         ORDER BY abs(diff) DESC NULLS LAST, bb_code NULLS LAST, trade_date NULLS LAST) AS INT) AS rank,
    CAST(NULL AS VARCHAR) AS label, bb_code, trade_date, internal_amount, broker_amount, diff, status, 1 AS so FROM u
  UNION ALL SELECT prime, settle_date, 'total', NULL, 'matched', NULL, NULL, NULL, NULL,
    CAST(matched_total AS DECIMAL(28,6)), NULL, 21 FROM bt
  UNION ALL SELECT prime, settle_date, 'total', NULL, 'break', NULL, NULL, NULL, NULL,
    CAST(break_total AS DECIMAL(28,6)), NULL, 22 FROM bt
  UNION ALL SELECT prime, settle_date, 'total', NULL, 'all', NULL, NULL, NULL, NULL,
    CAST(all_total AS DECIMAL(28,6)), NULL, 23 FROM bt
  UNION ALL SELECT broker, settle_date, 'reset', NULL, month_label, NULL, NULL, NULL, NULL, interest, NULL, 30 FROM rf
    WHERE EXISTS (SELECT 1 FROM keys k WHERE k.prime IS NOT DISTINCT FROM rf.broker
                  AND k.settle_date IS NOT DISTINCT FROM rf.settle_date)
  UNION ALL SELECT prime, settle_date, 'dividend',
    CAST(row_number() OVER (PARTITION BY prime, settle_date ORDER BY abs(diff) DESC NULLS LAST, bb_code NULLS LAST) AS INT),
    NULL, bb_code, CAST(NULL AS DATE), internal_amount, broker_amount, diff, status, 40 FROM d)
SELECT prime, settle_date,
  CAST(row_number() OVER (PARTITION BY prime, settle_date ORDER BY so, rank NULLS FIRST) AS INT) AS seq,
  section, rank, label, bb_code, trade_date, internal_amount, broker_amount, diff, status
FROM lines
"""
