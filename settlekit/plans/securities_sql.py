"""Independent SQL statements (DuckDB dialect) for the security master, calendar and blotter identifier jobs."""

from __future__ import annotations

_LISTINGS = [
    (1, "primary", "sedol", "bb_code"),
    (2, "long", "sedol_long", "bb_code_long"),
    (3, "short", "sedol_short", "bb_code_short"),
    (4, "long_alt", "sedol_long_alt", "bb_code_long_alt"),
    (5, "short_alt", "sedol_short_alt", "bb_code_short_alt"),
]

SECURITY_ALIASES_SQL = "\nUNION ALL\n".join(
    f"SELECT sedol AS master_sedol, {p} AS priority, '{name}' AS listing, {s} AS sedol, {b} AS bb_code, "
    f"sedol_hist_0 AS parent_sedol FROM security_master WHERE {s} IS NOT NULL OR {b} IS NOT NULL"
    for p, name, s, b in _LISTINGS
)

TRADED_TICKER_MAP_SQL = """
WITH t AS (SELECT *, trim(regexp_replace(bb_code, '\\s+Equity$', '')) AS bbt FROM security_master)
SELECT sedol, bbt AS bb_code_traded,
  CASE WHEN contains(bbt, '/F') THEN split_part(bbt, '/', 1) || '_f.BK'
       WHEN contains(bbt, '-R') THEN split_part(bbt, '-', 1) || '_n.BK' ELSE ric END AS ric_traded,
  isin, currency, country_exchange, lot_size
FROM t
"""

NORMALIZE_ADMIN_RICS_SQL = """
SELECT src_file, row_no, investment,
  replace(replace(replace(split_part(trim(investment), '^', 1), '_N', '_n'), 'F.BK', '_f.BK'), 'N.BK', '_n.BK') AS ric
FROM admin_valuations WHERE asset_type = 'CFD'
"""

PUBLISH_SECURITY_MASTER_SQL = """
SELECT bb_code, count(*) AS rows, list_sort(list(sedol)) AS sedols
FROM security_master GROUP BY bb_code HAVING bb_code IS NULL OR count(*) > 1
"""

FX_LONG_SQL = """
SELECT date, upper(replace(c, 'xrate_usd', '')) AS currency, CAST(fx AS DOUBLE) AS fx
FROM fx_daily UNPIVOT INCLUDE NULLS (fx FOR c IN (COLUMNS('xrate_usd.*')))
UNION ALL SELECT date, 'USD', 1.0 FROM fx_daily
"""

FX_RATES_LONG_SQL = FX_LONG_SQL

ASOF_FX_RATES_SQL = f"""
WITH p AS (SELECT DISTINCT date, curr_underlying AS currency FROM internal_lots),
r AS (SELECT p.date, p.currency, (SELECT max(f.date) FROM fx_daily f WHERE f.date <= p.date) AS rate_date FROM p),
l AS ({FX_LONG_SQL})
SELECT r.date, r.currency, r.rate_date, l.fx
FROM r LEFT JOIN l ON l.date = r.rate_date AND l.currency = r.currency
"""


def _rewound(field: str) -> str:
    return (
        f"coalesce((SELECT c.{field}_old FROM ch c WHERE c.sedol = m.sedol AND c.date > a.asof_date "
        f"AND c.{field}_old IS NOT NULL ORDER BY c.date, c.{field}_old LIMIT 1), m.{field}) AS {field}"
    )


SECURITY_MASTER_ASOF_SQL = f"""
WITH a AS (SELECT last_day(make_date(y, mo, 1)) AS asof_date
           FROM (SELECT DISTINCT year(date) AS y FROM security_changes) ys, range(1, 13) t(mo)),
ch AS (SELECT DISTINCT * FROM security_changes)
SELECT a.asof_date, m.sedol AS current_sedol, {', '.join(_rewound(f) for f in ['sedol', 'bb_code', 'isin', 'name', 'ric'])}
FROM security_master m, a
"""

BUSINESS_CALENDAR_SQL = """
WITH span AS (SELECT min(date) AS lo, max(date) AS hi FROM internal_lots),
d AS (SELECT CAST(g AS DATE) AS date FROM span, generate_series(lo, hi, INTERVAL 1 DAY) t(g)),
w AS (SELECT date FROM d WHERE isodow(date) <= 5)
SELECT date, CAST(row_number() OVER (ORDER BY date) AS INT) AS bd_index,
  CAST(CASE isodow(date) WHEN 1 THEN date - 3 ELSE date - 1 END AS DATE) AS prev_bd,
  CAST(CASE isodow(date) WHEN 5 THEN date + 3 ELSE date + 1 END AS DATE) AS next_bd,
  CAST(date - 7 AS DATE) AS minus_5_bd
FROM w
"""

COMPLETE_SEDOLS_SQL = """
WITH s AS (SELECT DISTINCT trim(emsx_sedol) AS v FROM blotter_snapshots WHERE emsx_sedol IS NOT NULL),
c AS (SELECT v, upper(v) AS u FROM s),
d AS (SELECT v, u,
  CAST((10 - (list_sum(list_transform(range(1, 7), lambda i:
     (CASE WHEN substr(u, i, 1) BETWEEN '0' AND '9' THEN ascii(substr(u, i, 1)) - 48 ELSE ascii(substr(u, i, 1)) - 55 END)
     * [1, 3, 1, 7, 3, 9][i])) % 10)) % 10 AS VARCHAR) AS cd,
  regexp_matches(u, '[AEIOU]') OR NOT regexp_full_match(u, '[0-9A-Z]*') AS bad
  FROM c)
SELECT v AS emsx_sedol,
  CASE WHEN starts_with(v, '_') THEN v WHEN bad THEN NULL WHEN length(u) = 6 THEN u || cd WHEN length(u) = 7 THEN u END AS sedol7,
  CASE WHEN starts_with(v, '_') THEN TRUE WHEN bad THEN FALSE WHEN length(u) = 6 THEN TRUE
       WHEN length(u) = 7 THEN substr(u, 7, 1) = cd ELSE FALSE END AS valid
FROM d
"""

_VENUES = [
    ("JT", "JP"), ("AT", "AU"), ("NZ", "NZ"), ("TT", "TW"), ("KS", "KR"), ("HK", "HK"), ("C1", "CN"), ("C2", "CN"),
    ("IS", "IN"), ("TB", "TH"), ("IJ", "ID"), ("MK", "MY"), ("PM", "PH"), ("SP", "SG"), ("UW", "US"), ("UN", "US"),
]
_VENUE_CASE = "CASE last " + " ".join(f"WHEN '{a}' THEN '{b}'" for a, b in _VENUES) + " ELSE last END"

NORMALIZE_TICKERS_SQL = f"""
WITH t AS (SELECT DISTINCT emsx_ticker FROM blotter_snapshots),
c AS (SELECT emsx_ticker,
        trim(regexp_replace(regexp_replace(emsx_ticker, '(?i)\\s*\\bequity\\s*$', ''), '\\s+', ' ', 'g')) AS x FROM t),
p AS (SELECT emsx_ticker, x, regexp_extract(x, '^(.*) (\\S+)$', 1) AS head, regexp_extract(x, '^(.*) (\\S+)$', 2) AS last
      FROM c)
SELECT emsx_ticker,
  CASE WHEN regexp_matches(x, '^(.*) (\\S+)$')
       THEN (CASE WHEN regexp_full_match(head, '\\S*=\\S*') THEN regexp_replace(head, '=\\S*$', '=') ELSE head END)
            || ' ' || {_VENUE_CASE}
       ELSE nullif(x, '') END AS bb_code
FROM p
"""

TRADING_DATE_SQL = """
WITH s AS (SELECT DISTINCT snapshot_ts FROM blotter_snapshots),
b AS (SELECT snapshot_ts,
        CASE WHEN snapshot_ts <= CAST(snapshot_ts AS DATE) + TIME '06:25:00' THEN CAST(snapshot_ts AS DATE) - 1
             ELSE CAST(snapshot_ts AS DATE) END AS d FROM s)
SELECT snapshot_ts, CAST(CASE isodow(d) WHEN 6 THEN d - 1 WHEN 7 THEN d - 2 ELSE d END AS DATE) AS trading_date FROM b
"""

ARCHIVE_EOD_SNAPSHOTS_SQL = """
WITH per AS (SELECT snapshot_ts, count(*) AS rows, CAST(snapshot_ts AS DATE) AS snapshot_day
             FROM blotter_snapshots GROUP BY snapshot_ts),
early AS (SELECT * FROM per WHERE strftime(snapshot_ts, '%H:%M:%S') < '18:30:00')
SELECT snapshot_day, max(snapshot_ts) AS snapshot_ts, arg_max(rows, snapshot_ts) AS rows
FROM early WHERE snapshot_day < (SELECT max(snapshot_day) FROM per)
GROUP BY snapshot_day
"""

_EXCHANGES = [
    ("C1", "CN"), ("C2", "CN"), ("CH", "CN"), ("IS", "IN"), ("KS", "KR"), ("TT", "TW"), ("TB", "TH"), ("IJ", "ID"),
    ("SP", "SG"), ("MK", "MY"), ("PM", "PH"),
]
COUNTRY_OF_EXCHANGE = (
    "CASE trim(emsx_exchange) " + " ".join(f"WHEN '{a}' THEN '{b}'" for a, b in _EXCHANGES) + " ELSE trim(emsx_exchange) END"
)

# Blotter columns after the order key, loaded time and fill, in table order (the final tie-break).
_REST_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in [
    "snapshot_ts", "msg_sub_type", "emsx_ticker", "emsx_sedol", "emsx_exchange", "emsx_status", "emsx_side",
    "emsx_account", "emsx_port_name", "emsx_broker", "emsx_amount", "emsx_day_avg_price", "emsx_cfd_flag",
    "emsx_basket_name", "emsx_notes", "emsx_ts_ordnum", "emsx_custom_note1", "emsx_custom_note2",
    "emsx_custom_note3", "emsx_custom_note4",
])

CUTOFF_ROWS_CTE = f"""
o AS (SELECT DISTINCT b.*, {COUNTRY_OF_EXCHANGE} AS country_exchange FROM blotter_snapshots b WHERE msg_sub_type = 'O'),
g AS (SELECT *, CASE WHEN country_exchange IN ('JP', 'AU', 'NZ', 'TW', 'KR') THEN '16:10'
                     WHEN country_exchange IN ('CN', 'HK', 'ID', 'MY', 'PH', 'SG', 'IN', 'TH') THEN '21:10'
                     WHEN country_exchange IN ('NO', 'EU', 'FR', 'GB', 'DE') THEN '05:10'
                     WHEN country_exchange = 'US' THEN '06:45' END AS market_group FROM o),
c AS (SELECT DISTINCT emsx_date, market_group,
        CASE market_group WHEN '16:10' THEN emsx_date + TIME '16:10:00' WHEN '21:10' THEN emsx_date + TIME '21:10:00'
             WHEN '05:10' THEN emsx_date + 1 + TIME '05:10:00' ELSE emsx_date + 1 + TIME '06:45:00' END AS cutoff
      FROM g WHERE market_group IS NOT NULL),
s AS (SELECT DISTINCT snapshot_ts FROM blotter_snapshots),
pick AS (SELECT c.emsx_date, c.market_group, (SELECT max(s.snapshot_ts) FROM s WHERE s.snapshot_ts < c.cutoff) AS snap FROM c),
cut0 AS (SELECT g.* FROM g JOIN pick p ON g.emsx_date = p.emsx_date AND g.market_group = p.market_group
        AND g.snapshot_ts = p.snap),
cut AS (SELECT DISTINCT ON (emsx_date, emsx_sequence) * FROM cut0
        ORDER BY emsx_date, emsx_sequence, loaded_ts DESC NULLS LAST, emsx_day_fill DESC NULLS LAST,
        {_REST_ORDER})
"""

SNAPSHOT_AT_CUTOFF_SQL = f"""
WITH {CUTOFF_ROWS_CTE}
SELECT emsx_date, market_group, snapshot_ts, emsx_sequence, emsx_status, emsx_amount, emsx_day_fill, emsx_day_avg_price
FROM cut
"""

SIDE_SQL = "CASE upper(trim({})) WHEN 'BUY' THEN 'B' WHEN 'SELL' THEN 'S' WHEN 'SHRT' THEN 'H' WHEN 'SHORT' THEN 'H' WHEN 'COVR' THEN 'C' WHEN 'COVER' THEN 'C' END"

ROUTING_CTE = f"""
r0 AS (SELECT *, nullif(trim(emsx_custom_note2), '') AS n2, nullif(trim(emsx_custom_note3), '') AS n3,
              nullif(trim(emsx_custom_note4), '') AS n4 FROM cut),
routed AS (SELECT *,
  CASE WHEN contains(n2, '|') THEN nullif(trim(split_part(n2, '|', 1)), '') ELSE coalesce(n2, emsx_broker) END AS prime_broker,
  CASE WHEN contains(n2, '|') THEN nullif(trim(split_part(n2, '|', 2)), '') ELSE coalesce(n4, emsx_broker) END AS exec_broker,
  CASE WHEN contains(n2, '|') THEN {SIDE_SQL.format("split_part(n2, '|', 3)")}
       ELSE coalesce({SIDE_SQL.format('n3')}, {SIDE_SQL.format('emsx_side')}) END AS side
  FROM r0)
"""

DECODE_ROUTING_NOTES_SQL = f"""
WITH {CUTOFF_ROWS_CTE}, {ROUTING_CTE}
SELECT emsx_sequence, prime_broker, exec_broker, side FROM routed
"""

REQUESTS_CTE = """
a AS (SELECT *, nullif(trim(emsx_custom_note1), '') AS n1 FROM cut),
a2 AS (SELECT * FROM a WHERE contains(n1, ';') OR emsx_account = 'MULTI'),
e AS (SELECT a2.*, unnest(str_split(n1, ';')) AS entry, generate_subscripts(str_split(n1, ';'), 1) AS pos FROM a2
      WHERE n1 IS NOT NULL),
req AS (SELECT e.*, CAST(pos AS INT) AS position,
   CASE WHEN starts_with(trim(split_part(entry, ':', 1)), 'KTF_') THEN trim(split_part(entry, ':', 1))
        ELSE 'KTF_' || trim(split_part(entry, ':', 1)) END AS account,
   TRY_CAST(nullif(trim(split_part(entry, ':', 2)), '') AS BIGINT) AS requested
   FROM e)
"""

EXPLODE_ALLOCATIONS_SQL = f"""
WITH {CUTOFF_ROWS_CTE}, {REQUESTS_CTE}
SELECT emsx_sequence, position, account, requested FROM req
"""

BROKER_FILL_RATES_SQL = f"""
WITH {CUTOFF_ROWS_CTE}, {ROUTING_CTE}
SELECT emsx_date, exec_broker, count(*) AS orders, sum(emsx_amount) AS ordered, sum(emsx_day_fill) AS filled,
  CASE WHEN sum(emsx_amount) = 0 THEN NULL ELSE sum(emsx_day_fill) / sum(emsx_amount) END AS fill_rate,
  count(*) FILTER (WHERE emsx_day_fill = 0) AS unfilled_orders
FROM routed GROUP BY emsx_date, exec_broker
"""
