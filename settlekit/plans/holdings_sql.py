"""Independent SQL statements (DuckDB dialect) for the holdings and identifier-resolution jobs."""

from __future__ import annotations

from settlekit.plans.cash_sql import ticker_sql
from settlekit.plans.securities_sql import SECURITY_ALIASES_SQL


def number_sql(cell: str) -> str:
    """SQL expression parsing a report cell into DOUBLE (``-`` is 0, ``(x)`` is -x, commas dropped)."""
    t = f"trim({cell})"
    bracketed = f"(starts_with({t}, '(') AND ends_with({t}, ')') AND length({t}) >= 2)"
    inner = f"trim(replace(CASE WHEN {bracketed} THEN substr({t}, 2, length({t}) - 2) ELSE {t} END, ',', ''))"
    num = f"(CASE WHEN regexp_full_match({inner}, '-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN CAST({inner} AS DOUBLE) END)"
    return (
        f"(CASE WHEN {cell} IS NULL OR {t} = '' THEN NULL WHEN {t} = '-' THEN 0.0 "
        f"WHEN {bracketed} THEN -{num} ELSE {num} END)"
    )


def _blank(c: str) -> str:
    return f"({c} IS NULL OR trim({c}) = '')"


_TEXT = [
    "account_cell", "sedol_cell", "ric_cell", "ticker_cell", "isin_cell", "name_cell", "product_cell", "side_cell",
    "quantity_cell", "price_local_cell", "price_usd_cell", "notional_local_cell", "notional_usd_cell", "fx_cell",
    "spread_cell", "ccy_cell", "maturity_cell",
]
_IDS = ["sedol_cell", "ric_cell", "ticker_cell", "isin_cell"]

STATUS_CTE = f"""
q0 AS (SELECT *, {number_sql('quantity_cell')} AS q FROM position_lines),
st AS (SELECT *, CASE
   WHEN {' AND '.join(_blank(c) for c in _TEXT)} THEN 'blank'
   WHEN coalesce(lower(trim(quantity_cell)) = 'quantity' OR lower(trim(sedol_cell)) = 'sedol', FALSE) THEN 'header'
   WHEN q IS NULL THEN 'bad_number' WHEN q = 0 THEN 'zero'
   WHEN {' AND '.join(_blank(c) for c in _IDS)} THEN 'no_id' ELSE 'ok' END AS status FROM q0),
superseded AS (SELECT DISTINCT regexp_replace(src_file, '_corrected\\.csv$', '.csv') AS src_file FROM position_lines
               WHERE ends_with(src_file, '_corrected.csv')),
kept AS (SELECT * FROM st WHERE status IN ('ok', 'no_id') AND src_file NOT IN (SELECT src_file FROM superseded))
"""

SIGNED_CTE = """
signed AS (SELECT *,
   CASE WHEN broker IN ('JPM', 'CS') THEN (CASE WHEN lower(trim(side_cell)) IN ('l', 'long') THEN 'L'
                                                WHEN lower(trim(side_cell)) IN ('s', 'short') THEN 'S' END)
        WHEN q < 0 THEN 'S' ELSE 'L' END AS side
   FROM {src} WHERE q IS NOT NULL AND q <> 0),
signed2 AS (SELECT *, CASE WHEN broker IN ('JPM', 'CS') THEN (CASE side WHEN 'L' THEN abs(q) WHEN 'S' THEN -abs(q) END)
                           ELSE q END AS quantity FROM signed)
"""

RATED_CTE = f"""
rated AS (SELECT *,
   CASE WHEN {_blank('spread_cell')} THEN NULL
        WHEN broker = 'JPM' AND side = 'S' AND {number_sql('spread_cell')} = 0 THEN NULL
        WHEN broker = 'GS' THEN {number_sql('spread_cell')} / 10000 ELSE {number_sql('spread_cell')} / 100 END AS spread,
   CASE WHEN {number_sql('fx_cell')} = 0 THEN NULL
        WHEN broker = 'CS' AND upper(trim(ccy_cell)) = 'AUD' THEN 1.0 / {number_sql('fx_cell')}
        ELSE {number_sql('fx_cell')} END AS fx_rate
   FROM signed2)
"""

VALIDATE_POSITION_LINES_SQL = f"""
WITH {STATUS_CTE}
SELECT src_file, line_no, broker, report_date, status FROM st
"""

FILL_DOWN_ACCOUNTS_SQL = f"""
WITH {STATUS_CTE},
c AS (SELECT src_file, line_no, nullif(trim(account_cell), '') AS acc FROM st WHERE status NOT IN ('blank', 'header'))
SELECT src_file, line_no,
  coalesce(acc, last_value(acc IGNORE NULLS) OVER (PARTITION BY src_file ORDER BY line_no
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS account
FROM c
"""

SIGN_QUANTITIES_SQL = f"""
WITH {STATUS_CTE}, {SIGNED_CTE.format(src='st')}
SELECT src_file, line_no, broker, side, quantity FROM signed2
"""

NORMALIZE_RATES_SQL = f"""
WITH {STATUS_CTE}, {SIGNED_CTE.format(src='st')}, {RATED_CTE}
SELECT src_file, line_no, spread, fx_rate,
  {number_sql('price_local_cell')} / fx_rate AS price_usd, {number_sql('notional_local_cell')} / fx_rate AS notional_usd
FROM rated
"""

_GS = "^([0-9]{1,2}) ([A-Za-z]{3}) ([0-9]{4})$"
_UBS = "^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})$"
_ISO = "^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"

FLAG_EXPIRING_SWAPS_SQL = f"""
WITH m AS (SELECT src_file, line_no, report_date, broker, trim(maturity_cell) AS t FROM position_lines
           WHERE NOT {_blank('maturity_cell')}),
p AS (SELECT src_file, line_no, report_date, CASE
   WHEN broker = 'GS' AND regexp_matches(t, '{_GS}') THEN CAST(try_strptime(t, '%d %b %Y') AS DATE)
   WHEN broker = 'UBS' AND regexp_matches(t, '{_UBS}') THEN try(make_date(
        CASE WHEN CAST(regexp_extract(t, '{_UBS}', 3) AS INT) >= 69 THEN 1900 ELSE 2000 END
          + CAST(regexp_extract(t, '{_UBS}', 3) AS INT),
        CAST(regexp_extract(t, '{_UBS}', 1) AS INT), CAST(regexp_extract(t, '{_UBS}', 2) AS INT)))
   WHEN broker NOT IN ('GS', 'UBS') AND regexp_matches(t, '{_ISO}') THEN try(make_date(
        CAST(regexp_extract(t, '{_ISO}', 1) AS INT), CAST(regexp_extract(t, '{_ISO}', 2) AS INT),
        CAST(regexp_extract(t, '{_ISO}', 3) AS INT)))
   END AS maturity FROM m)
SELECT src_file, line_no, maturity, CAST(maturity - report_date AS INT) AS days_left,
  CASE WHEN maturity IS NULL THEN NULL ELSE maturity - report_date <= 7 END AS is_expiring
FROM p
"""

WEIGHTED_FINANCING_SQL = f"""
WITH {STATUS_CTE}, {SIGNED_CTE.format(src='kept')}, {RATED_CTE}
SELECT report_date, broker, nullif(trim(sedol_cell), '') AS sedol, side, sum(quantity) AS quantity,
  CASE WHEN count(*) = 1 THEN max(spread) WHEN count(*) FILTER (WHERE spread IS NULL) > 0 OR sum(abs(quantity)) = 0 THEN NULL
       ELSE sum(spread * abs(quantity)) / sum(abs(quantity)) END AS spread,
  count(*) AS lines
FROM rated GROUP BY ALL
"""

MEAN_SHORT_SPREAD_SQL = f"""
WITH {STATUS_CTE}, {SIGNED_CTE.format(src='kept')}, {RATED_CTE},
s AS (SELECT *, {ticker_sql('ticker_cell')} AS bb_code FROM rated
      WHERE side = 'S' AND upper(trim(product_cell)) IN ('SWAP', 'SWAP_FF', 'EQS') AND spread IS NOT NULL)
SELECT report_date, broker, bb_code, avg(spread) AS mean_spread, count(*) AS lines
FROM s WHERE bb_code IS NOT NULL GROUP BY ALL
"""


def _sentinel(c: str) -> str:
    return f"(CASE WHEN trim({c}) = '' OR lower(trim({c})) IN ('nan', 'null', 'no_id') THEN NULL ELSE trim({c}) END)"


CLEAN_IDENTIFIERS_SQL = f"""
WITH c AS (SELECT *, {_sentinel('sedol_cell')} AS s FROM position_lines)
SELECT src_file, line_no,
  CASE WHEN contains(s, '_CASH_') OR contains(s, '_FRWD_') OR contains(s, '_SWAP_') THEN s ELSE substr(s, 1, 6) END AS sedol,
  {_sentinel('ric_cell')} AS ric, {_sentinel('isin_cell')} AS isin,
  {_sentinel("regexp_replace(trim(ticker_cell), '(?i)\\s+equity$', '')")} AS bb_code,
  trim(regexp_replace(replace(name_cell, ',', ''), '\\s+', ' ', 'g')) AS name
FROM c
"""

COMBOS_CTE = f"""
combos AS (SELECT DISTINCT nullif(substr(trim(sedol_cell), 1, 6), '') AS sedol, {ticker_sql('ticker_cell')} AS bb_code,
           nullif(trim(isin_cell), '') AS isin FROM kept)
"""

RESOLVE_PARENT_SECURITY_SQL = f"""
WITH {STATUS_CTE}, {COMBOS_CTE},
al AS ({SECURITY_ALIASES_SQL}),
bs AS (SELECT substr(sedol, 1, 6) AS k, first(parent_sedol ORDER BY priority, master_sedol) AS p FROM al
       WHERE sedol IS NOT NULL GROUP BY 1),
bt AS (SELECT bb_code AS k, first(parent_sedol ORDER BY priority, master_sedol) AS p FROM al
       WHERE bb_code IS NOT NULL GROUP BY 1),
bi AS (SELECT isin AS k, first(sedol_hist_0 ORDER BY sedol) AS p FROM security_master WHERE isin IS NOT NULL GROUP BY 1),
z AS (SELECT c.*, CASE WHEN c.sedol IS NOT NULL THEN coalesce(bs.p, c.sedol) ELSE coalesce(bt.p, bi.p) END AS z_sedol
      FROM combos c LEFT JOIN bs ON bs.k = c.sedol LEFT JOIN bt ON bt.k = c.bb_code LEFT JOIN bi ON bi.k = c.isin)
SELECT z.sedol, z.bb_code, z.isin, z.z_sedol, (SELECT first(m.bb_code ORDER BY m.sedol) FROM security_master m
       WHERE m.sedol = z.z_sedol) AS z_bb_code
FROM z
"""


def _by(key: str, value: str, name: str) -> str:
    return (
        f"{name} AS (SELECT {key} AS k, first({value} ORDER BY sedol) AS v FROM security_master "
        f"WHERE {key} IS NOT NULL GROUP BY 1)"
    )


COMPLETE_IDENTIFIERS_SQL = f"""
WITH {STATUS_CTE}, {COMBOS_CTE},
{_by('substr(sedol, 1, 6)', 'bb_code', 'bb_s')}, {_by('isin', 'bb_code', 'bb_i')},
{_by('substr(sedol, 1, 6)', 'sedol', 'sd_s')}, {_by('bb_code', 'sedol', 'sd_b')}, {_by('isin', 'sedol', 'sd_i')},
{_by('substr(sedol, 1, 6)', 'isin', 'is_s')}, {_by('bb_code', 'isin', 'is_b')},
{_by('substr(sedol, 1, 6)', 'fs_id_r', 'fs_s')}, {_by('fs_id_r', 'sedol_hist_0', 'z_f')},
{_by('substr(sedol, 1, 6)', 'sedol_hist_0', 'z_s')}, {_by('sedol', 'bb_code', 'zb')},
s1 AS (SELECT c.*, coalesce(c.bb_code, bb_s.v, bb_i.v) AS bb_code_out FROM combos c
       LEFT JOIN bb_s ON bb_s.k = c.sedol LEFT JOIN bb_i ON bb_i.k = c.isin),
s2 AS (SELECT s1.*, CASE WHEN s1.sedol IS NOT NULL THEN coalesce(sd_s.v, s1.sedol) ELSE coalesce(sd_b.v, sd_i.v) END
       AS sedol_out FROM s1 LEFT JOIN sd_s ON sd_s.k = s1.sedol LEFT JOIN sd_b ON sd_b.k = s1.bb_code_out
       LEFT JOIN sd_i ON sd_i.k = s1.isin),
s3 AS (SELECT s2.*, coalesce(s2.isin, is_s.v, is_b.v) AS isin_out FROM s2
       LEFT JOIN is_s ON is_s.k = substr(s2.sedol_out, 1, 6) LEFT JOIN is_b ON is_b.k = s2.bb_code_out),
s4 AS (SELECT s3.*, coalesce(fs_s.v, s3.sedol_out) AS fs_id_r FROM s3 LEFT JOIN fs_s ON fs_s.k = substr(s3.sedol_out, 1, 6)),
s5 AS (SELECT s4.*, coalesce(z_f.v, z_s.v, s4.sedol_out) AS z_sedol FROM s4
       LEFT JOIN z_f ON z_f.k = s4.fs_id_r LEFT JOIN z_s ON z_s.k = substr(s4.sedol_out, 1, 6))
SELECT s5.sedol, s5.bb_code, s5.isin, bb_code_out, sedol_out, isin_out, fs_id_r, z_sedol, zb.v AS z_bb_code
FROM s5 LEFT JOIN zb ON zb.k = s5.z_sedol
"""


def _decimal(cell: str) -> str:
    return f"CAST({number_sql(cell).replace('AS DOUBLE', 'AS DECIMAL(38,10)').replace('0.0', '0')} AS DECIMAL(28,6))"


CONSOLIDATE_HOLDINGS_SQL = f"""
WITH {STATUS_CTE},
content AS (SELECT *, nullif(trim(account_cell), '') AS acc FROM st
            WHERE status NOT IN ('blank', 'header') AND src_file NOT IN (SELECT src_file FROM superseded)),
filled AS (SELECT *, coalesce(acc, last_value(acc IGNORE NULLS) OVER (PARTITION BY src_file ORDER BY line_no
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS account FROM content),
kept2 AS (SELECT * FROM filled WHERE status IN ('ok', 'no_id')),
{SIGNED_CTE.format(src='kept2')}, {RATED_CTE},
n AS (SELECT report_date AS date, broker AS prime, account, src_file, line_no,
        nullif(trim(sedol_cell), '') AS sedol, nullif(trim(ric_cell), '') AS ric, {ticker_sql('ticker_cell')} AS bb_code,
        nullif(trim(isin_cell), '') AS isin,
        CASE upper(trim(product_cell)) WHEN 'PHYSICAL' THEN 'PHYSICAL' WHEN 'PB' THEN 'PHYSICAL' WHEN 'SWAP' THEN 'SWAP'
             WHEN 'EQS' THEN 'SWAP' WHEN 'SWAP_FF' THEN 'SWAP_FF' END AS on_swap,
        side AS type, quantity, {number_sql('price_local_cell')} AS net_price_local,
        {number_sql('price_usd_cell')} AS net_price_usd,
        {_decimal('notional_local_cell')} AS net_notional_local, {_decimal('notional_usd_cell')} AS net_notional_usd,
        fx_rate, spread AS ref_spread
      FROM rated),
combos AS (SELECT DISTINCT substr(sedol, 1, 6) AS sedol, bb_code, isin FROM n),
al AS ({SECURITY_ALIASES_SQL}),
bs AS (SELECT substr(sedol, 1, 6) AS k, first(parent_sedol ORDER BY priority, master_sedol) AS p FROM al
       WHERE sedol IS NOT NULL GROUP BY 1),
bt AS (SELECT bb_code AS k, first(parent_sedol ORDER BY priority, master_sedol) AS p FROM al
       WHERE bb_code IS NOT NULL GROUP BY 1),
bi AS (SELECT isin AS k, first(sedol_hist_0 ORDER BY sedol) AS p FROM security_master WHERE isin IS NOT NULL GROUP BY 1),
z AS (SELECT c.*, CASE WHEN c.sedol IS NOT NULL THEN coalesce(bs.p, c.sedol) ELSE coalesce(bt.p, bi.p) END AS z_sedol
      FROM combos c LEFT JOIN bs ON bs.k = c.sedol LEFT JOIN bt ON bt.k = c.bb_code LEFT JOIN bi ON bi.k = c.isin)
SELECT row_number() OVER (ORDER BY n.date, n.src_file, n.line_no) AS h_ref, n.date, n.prime, n.account, n.src_file,
  n.line_no, n.sedol, n.ric, n.bb_code, n.isin, n.on_swap, n.type, n.quantity, n.net_price_local, n.net_price_usd,
  n.net_notional_local, n.net_notional_usd, n.fx_rate, n.ref_spread, z.z_sedol
FROM n LEFT JOIN z ON z.sedol IS NOT DISTINCT FROM substr(n.sedol, 1, 6) AND z.bb_code IS NOT DISTINCT FROM n.bb_code
  AND z.isin IS NOT DISTINCT FROM n.isin
"""

FINANCING_RATE_HISTORY_SQL = f"""
WITH wf AS ({WEIGHTED_FINANCING_SQL}),
ok AS (SELECT * FROM wf WHERE spread IS NOT NULL AND NOT isnan(spread) AND NOT isinf(spread)),
r AS (SELECT substr(sedol, 1, 6) AS k, first(ric ORDER BY sedol) AS ric FROM security_master GROUP BY 1),
j AS (SELECT ok.*, r.ric FROM ok JOIN r ON r.k = substr(ok.sedol, 1, 6) WHERE r.ric IS NOT NULL)
SELECT report_date AS date, broker, ric, side AS type,
  CASE WHEN sum(abs(quantity)) = 0 THEN NULL ELSE sum(spread * abs(quantity)) / sum(abs(quantity)) END AS spread,
  broker AS src
FROM j GROUP BY report_date, broker, ric, side
"""


RECONCILE_POSITIONS_SQL = f"""
WITH h AS ({CONSOLIDATE_HOLDINGS_SQL}),
m6 AS (SELECT substr(sedol, 1, 6) AS k, first(bb_code ORDER BY sedol) AS v FROM security_master GROUP BY 1),
b AS (SELECT h.date, h.account, h.prime, coalesce(m6.v, h.bb_code) AS ticker, h.quantity
      FROM h LEFT JOIN m6 ON m6.k = substr(h.sedol, 1, 6)),
rep AS (SELECT DISTINCT date, prime FROM b),
i AS (SELECT l.date, l.account, l.prime, l.bb_code AS ticker, l.quantity_adj AS quantity FROM internal_lots l
      WHERE EXISTS (SELECT 1 FROM rep WHERE rep.date = l.date AND rep.prime = l.prime)),
g AS (SELECT date, account, prime, ticker, max(on_b) = 1 AS has_b, max(on_i) = 1 AS has_i,
        coalesce(sum(bq), 0) AS bq, coalesce(sum(iq), 0) AS iq
      FROM (SELECT date, account, prime, ticker, quantity AS bq, NULL AS iq, 1 AS on_b, 0 AS on_i FROM b
            UNION ALL SELECT date, account, prime, ticker, NULL, quantity, 0, 1 FROM i) GROUP BY ALL)
SELECT date, account, prime, ticker,
  CASE WHEN has_b THEN CAST(bq AS DOUBLE) END AS broker_qty, CASE WHEN has_i THEN CAST(iq AS DOUBLE) END AS internal_qty,
  CAST((CASE WHEN has_b THEN bq ELSE 0 END) - (CASE WHEN has_i THEN iq ELSE 0 END) AS DOUBLE) AS diff,
  CASE WHEN NOT has_i THEN 'internal missing' WHEN NOT has_b THEN 'broker missing'
       WHEN bq <> iq THEN 'break' ELSE 'matched' END AS status
FROM g
"""
