"""Business code tables: trade sides, settlement lags and market cutoffs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from settlekit.functions.identifiers import map_lookup

# Blotter side words -> side codes (B buy, S sell, H short, C cover).
SIDE_CODES = {"BUY": "B", "SELL": "S", "SHRT": "H", "SHORT": "H", "COVR": "C", "COVER": "C"}

# Settlement lag in business days by country of listing.
SETTLEMENT_LAGS = {
    "CN": 0, "IN": 1, "PH": 3,
    "AU": 2, "HK": 2, "ID": 2, "JP": 2, "KR": 2, "MY": 2, "NZ": 2,
    "PK": 2, "SG": 2, "TH": 2, "TW": 2, "US": 2, "VN": 2,
}
# Country aliases that settle like another country.
SETTLEMENT_ALIASES = {"CN_A": "CN"}

# Blotter cutoff groups: (group name, countries, days after the order date, time of day).
# An order's end-of-day state is its row in the last snapshot taken strictly
# before its market's cutoff.
MARKET_CUTOFFS = [
    ("16:10", ["JP", "AU", "NZ", "TW", "KR"], 0, "16:10:00"),
    ("21:10", ["CN", "HK", "ID", "MY", "PH", "SG", "IN", "TH"], 0, "21:10:00"),
    ("05:10", ["NO", "EU", "FR", "GB", "DE"], 1, "05:10:00"),
    ("06:45", ["US"], 1, "06:45:00"),
]


def side_code(word: Column) -> Column:
    """Side word (any case, trimmed) -> B, S, H or C; null when unknown."""
    return map_lookup(SIDE_CODES, F.upper(F.trim(word)))


def settlement_lag(country: Column) -> Column:
    c = F.coalesce(map_lookup(SETTLEMENT_ALIASES, country), country)
    return map_lookup(SETTLEMENT_LAGS, c).cast("int")


def settlement_country(country: Column) -> Column:
    return F.coalesce(map_lookup(SETTLEMENT_ALIASES, country), country)


def market_group(country: Column) -> Column:
    expr = None
    for name, countries, _, _ in MARKET_CUTOFFS:
        cond = country.isin(countries)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def cutoff_ts(order_date: Column, group: Column) -> Column:
    """Cutoff timestamp of a market group for an order date."""
    expr = None
    for name, _, days, time in MARKET_CUTOFFS:
        ts = F.to_timestamp_ntz(F.concat(F.date_add(order_date, days).cast("string"), F.lit(" " + time)))
        expr = F.when(group == name, ts) if expr is None else expr.when(group == name, ts)
    return expr
