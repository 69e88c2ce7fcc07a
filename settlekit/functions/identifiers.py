"""Security identifier cleaning as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# SEDOL check-digit weights for the six leading characters.
SEDOL_WEIGHTS = [1, 3, 1, 7, 3, 9]

# Blotter venue code (last word of a ticker) -> country code of the listing.
VENUE_COUNTRY = {
    "JT": "JP", "AT": "AU", "NZ": "NZ", "TT": "TW", "KS": "KR", "HK": "HK",
    "C1": "CN", "C2": "CN", "IS": "IN", "TB": "TH", "IJ": "ID", "MK": "MY",
    "PM": "PH", "SP": "SG", "UW": "US", "UN": "US",
}

# Blotter exchange code -> country; codes not listed are already countries.
EXCHANGE_COUNTRY = {
    "C1": "CN", "C2": "CN", "CH": "CN", "IS": "IN", "KS": "KR", "TT": "TW",
    "TB": "TH", "IJ": "ID", "SP": "SG", "MK": "MY", "PM": "PH",
}

# Placeholder identifier values that mean "no identifier".
NULL_SENTINELS = ["nan", "null", "no_id"]

# SEDOL-like ids that are kept whole rather than cut to six characters.
WHOLE_ID_MARKERS = ["_CASH_", "_FRWD_", "_SWAP_"]


def map_lookup(mapping: dict, key: Column) -> Column:
    """Look ``key`` up in a literal map; null when absent."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), key)


def blank_to_null(c: Column) -> Column:
    """Trimmed value, or null when empty."""
    t = F.trim(c)
    return F.when(t != "", t)


def null_sentinels(c: Column) -> Column:
    """Trimmed value; null when empty or a placeholder such as ``nan`` or ``NO_ID``."""
    t = F.trim(c)
    return F.when((t != "") & ~F.lower(t).isin(NULL_SENTINELS), t)


def strip_equity(ticker: Column) -> Column:
    """Ticker without a trailing ``Equity`` word, trimmed; null when empty."""
    return blank_to_null(F.regexp_replace(F.trim(ticker), r"(?i)(^|\s+)equity$", ""))


def sedol6(sedol: Column) -> Column:
    """First six characters of a trimmed SEDOL, except whole cash/forward/swap ids."""
    t = F.trim(sedol)
    keep = F.lit(False)
    for m in WHOLE_ID_MARKERS:
        keep = keep | t.contains(m)
    return F.when(keep, t).otherwise(F.substring(t, 1, 6))


def sedol_check_digit(six: Column) -> Column:
    """Check digit of a six-character SEDOL body (digits 0-9, letters 10-35)."""
    u = F.upper(six)
    total = F.lit(0)
    for i, w in enumerate(SEDOL_WEIGHTS):
        ch = F.substring(u, i + 1, 1)
        total = total + F.conv(ch, 36, 10).cast("int") * w
    return F.pmod(F.lit(10) - F.pmod(total, F.lit(10)), F.lit(10)).cast("string")


def complete_sedol(sedol: Column) -> tuple[Column, Column]:
    """Return (seven-character SEDOL, valid flag) for a trimmed SEDOL.

    Six characters get their check digit; seven are kept and validated;
    values starting with ``_`` pass unchanged; vowels, other characters and
    other lengths are invalid.
    """
    t = F.trim(sedol)
    u = F.upper(t)
    passthrough = t.startswith("_")
    bad_chars = u.rlike("[AEIOU]") | ~u.rlike("^[0-9A-Z]*$")
    six = F.length(u) == 6
    seven = F.length(u) == 7
    check_ok = F.substring(u, 7, 1) == sedol_check_digit(F.substring(u, 1, 6))
    out = (
        F.when(passthrough, t)
        .when(bad_chars, F.lit(None))
        .when(six, F.concat(u, sedol_check_digit(u)))
        .when(seven, u)
    )
    valid = (
        F.when(passthrough, F.lit(True))
        .when(bad_chars, F.lit(False))
        .when(six, F.lit(True))
        .when(seven, check_ok)
        .otherwise(F.lit(False))
    )
    return out, valid


def extract_sedol(text: Column) -> Column:
    """SEDOL inside free text.

    After the word ``SEDOL`` (any case) and one space, the next six
    characters; otherwise the six characters before the last one. Null for
    text shorter than seven characters.
    """
    t = F.trim(text)
    pos = F.instr(F.upper(t), "SEDOL")
    after = t.substr(pos + 6, F.lit(6))
    before_last = t.substr(F.length(t) - 6, F.lit(6))
    return F.when(F.length(t) < 7, F.lit(None)).when(pos > 0, after).otherwise(before_last)


def country_ticker(ticker: Column) -> Column:
    """Blotter ticker -> country-level ticker matching the security master.

    Drops a trailing ``Equity`` word, collapses spaces, maps the venue code in
    the last word to its country, and cuts futures codes ``X=<suffix>`` to
    ``X=``. Example: ``1234 JT Equity`` -> ``1234 JP``.
    """
    t = F.regexp_replace(ticker, r"(?i)\s*\bequity\s*$", "")
    t = F.trim(F.regexp_replace(t, r"\s+", " "))
    pattern = r"^(.*) (\S+)$"
    head = F.regexp_extract(t, pattern, 1)
    last = F.regexp_extract(t, pattern, 2)
    head = F.when(head.rlike(r"^\S*=\S*$"), F.regexp_replace(head, r"=\S*$", "=")).otherwise(head)
    venue = F.coalesce(map_lookup(VENUE_COUNTRY, last), last)
    return F.when(t.rlike(pattern), F.concat_ws(" ", head, venue)).otherwise(blank_to_null(t))


def exchange_country(exchange: Column) -> Column:
    """Blotter exchange code -> country code."""
    t = F.trim(exchange)
    return F.coalesce(map_lookup(EXCHANGE_COUNTRY, t), t)


def admin_ric(investment: Column) -> Column:
    """Administrator RIC in the firm's form.

    Drops everything from the first ``^``, then ``_N`` -> ``_n``,
    ``F.BK`` -> ``_f.BK`` and ``N.BK`` -> ``_n.BK``, in that order.
    """
    t = F.trim(investment)
    t = F.substring_index(t, "^", 1)
    t = F.replace(t, F.lit("_N"), F.lit("_n"))
    t = F.replace(t, F.lit("F.BK"), F.lit("_f.BK"))
    t = F.replace(t, F.lit("N.BK"), F.lit("_n.BK"))
    return t


def traded_ric(bb_code_traded: Column, ric: Column) -> Column:
    """RIC used by administrators: Thai foreign ``/F`` -> ``_f.BK``, NVDR ``-R`` -> ``_n.BK``."""
    return (
        F.when(bb_code_traded.contains("/F"), F.concat(F.substring_index(bb_code_traded, "/", 1), F.lit("_f.BK")))
        .when(bb_code_traded.contains("-R"), F.concat(F.substring_index(bb_code_traded, "-", 1), F.lit("_n.BK")))
        .otherwise(ric)
    )


def clean_name(name: Column) -> Column:
    """Name without commas and with runs of spaces collapsed."""
    return F.trim(F.regexp_replace(F.regexp_replace(name, ",", ""), r"\s+", " "))
