"""Date parsing and calendar arithmetic as column expressions.

Business days here are Monday to Friday. Weekday arithmetic uses an ordinal
that counts weekdays from a fixed Monday, so "n business days after" is one
addition and no calendar table or join is needed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper-case English month abbreviations and their numbers.
MONTHS = {
    "JAN": 1, "FEB": 2, "MAR": 3, "APR": 4, "MAY": 5, "JUN": 6,
    "JUL": 7, "AUG": 8, "SEP": 9, "OCT": 10, "NOV": 11, "DEC": 12,
}

# Spreadsheet serial day 0.
SERIAL_EPOCH = "1899-12-30"
# Largest serial that is still a valid date (9999-12-31).
MAX_SERIAL = 2958465
# A Monday used as the origin of weekday ordinals.
_ORIGIN_MONDAY = "1970-01-05"


def month_number(abbrev: Column) -> Column:
    """Month number of an English three-letter month name, any case."""
    pairs = []
    for k, v in MONTHS.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), F.upper(abbrev))


def two_digit_year(yy: Column) -> Column:
    """69-99 map to 19xx, 00-68 to 20xx."""
    n = yy.cast("int")
    return F.when(n >= 69, n + 1900).otherwise(n + 2000)


def ymd(y: Column, m: Column, d: Column) -> Column:
    """Build a date from parts; null when the parts are not a real date."""
    text = F.concat_ws(
        "-",
        F.lpad(y.cast("string"), 4, "0"),
        F.lpad(m.cast("string"), 2, "0"),
        F.lpad(d.cast("string"), 2, "0"),
    )
    return F.try_to_date(text, "yyyy-MM-dd")


def parse_report_date(cell: Column, month_first: Column | bool = False) -> Column:
    """Parse a date cell written in any of the broker forms.

    Accepted after trimming: ``yyyy-MM-dd``, ``yyyy/MM/dd``, ``yyyyMMdd`` with
    a year in 1976-2099, other whole numbers as spreadsheet serials,
    ``dd MMM yyyy``, ``dd-MMM-yy``, ``MMM-dd-yyyy``, ``dd/MM/yyyy`` and
    ``dd/MM/yy``; when ``month_first`` holds, the two-digit-year slash form is
    read as ``MM/dd/yy``. Anything else is null.
    """
    mf = F.lit(month_first) if isinstance(month_first, bool) else month_first
    t = F.trim(cell)

    def g(pattern: str, i: int) -> Column:
        return F.regexp_extract(t, pattern, i)

    iso = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"
    iso_slash = r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$"
    compact = r"^([0-9]{4})([0-9]{2})([0-9]{2})$"
    whole = r"^[0-9]+$"
    d_mon_y = r"^([0-9]{1,2}) ([A-Za-z]{3}) ([0-9]{4})$"
    d_mon_yy = r"^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{2})$"
    mon_d_y = r"^([A-Za-z]{3})-([0-9]{1,2})-([0-9]{4})$"
    slash4 = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
    slash2 = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})$"

    compact_year = g(compact, 1).cast("int")
    serial = F.when(t.rlike(whole) & (F.length(t) <= 7), t.cast("int"))
    return (
        F.when(t.rlike(iso), ymd(g(iso, 1), g(iso, 2), g(iso, 3)))
        .when(t.rlike(iso_slash), ymd(g(iso_slash, 1), g(iso_slash, 2), g(iso_slash, 3)))
        .when(
            t.rlike(compact) & compact_year.between(1976, 2099),
            ymd(g(compact, 1), g(compact, 2), g(compact, 3)),
        )
        .when(
            serial.isNotNull() & (serial <= MAX_SERIAL),
            F.date_add(F.lit(SERIAL_EPOCH).cast("date"), serial),
        )
        .when(t.rlike(d_mon_y), ymd(g(d_mon_y, 3), month_number(g(d_mon_y, 2)), g(d_mon_y, 1)))
        .when(
            t.rlike(d_mon_yy),
            ymd(two_digit_year(g(d_mon_yy, 3)), month_number(g(d_mon_yy, 2)), g(d_mon_yy, 1)),
        )
        .when(t.rlike(mon_d_y), ymd(g(mon_d_y, 3), month_number(g(mon_d_y, 1)), g(mon_d_y, 2)))
        .when(t.rlike(slash4), ymd(g(slash4, 3), g(slash4, 2), g(slash4, 1)))
        .when(
            t.rlike(slash2),
            F.when(mf, ymd(two_digit_year(g(slash2, 3)), g(slash2, 1), g(slash2, 2))).otherwise(
                ymd(two_digit_year(g(slash2, 3)), g(slash2, 2), g(slash2, 1))
            ),
        )
    )


def weekday_index(d: Column) -> Column:
    """0 for Monday ... 6 for Sunday."""
    return F.pmod(F.datediff(d, F.lit(_ORIGIN_MONDAY).cast("date")), F.lit(7))


def is_weekday(d: Column) -> Column:
    return weekday_index(d) < 5


def bd_ordinal(d: Column, weekend_forward: bool = True) -> Column:
    """Number of weekdays between a fixed Monday and ``d``.

    A weekend date takes the ordinal of the following Monday when
    ``weekend_forward`` is true (use it to count days *before* ``d``), else
    that of the preceding Friday (use it to count days *after* ``d``).
    """
    days = F.datediff(d, F.lit(_ORIGIN_MONDAY).cast("date"))
    weeks = F.floor(days / 7)
    rest = days - weeks * 7
    cap = 5 if weekend_forward else 4
    return (weeks * 5 + F.least(rest, F.lit(cap))).cast("long")


def from_bd_ordinal(o: Column) -> Column:
    """Inverse of :func:`bd_ordinal` for weekday ordinals."""
    weeks = F.floor(o / 5)
    rest = o - weeks * 5
    return F.date_add(F.lit(_ORIGIN_MONDAY).cast("date"), (weeks * 7 + rest).cast("int"))


def add_weekdays(d: Column, n: int | Column) -> Column:
    """The n-th weekday after ``d`` (n > 0) or before it (n < 0); holidays ignored."""
    n_col = F.lit(n) if isinstance(n, int) else n
    forward = from_bd_ordinal(bd_ordinal(d, weekend_forward=False) + n_col)
    backward = from_bd_ordinal(bd_ordinal(d, weekend_forward=True) + n_col)
    return F.when(n_col >= 0, forward).otherwise(backward)


def previous_month_label(d: Column) -> Column:
    """The month before ``d`` as English ``MMM yy``, e.g. ``Sep 24``."""
    return F.date_format(F.add_months(d, -1), "MMM yy")


def is_month_end(d: Column) -> Column:
    return F.last_day(d) == d


def trading_date(ts: Column) -> Column:
    """Business day a timestamp belongs to.

    Times up to and including 06:25:00 belong to the previous day; a Saturday
    or Sunday then moves back to the Friday before. Holidays are ignored.
    """
    day = F.to_date(ts)
    early = ts <= F.to_timestamp_ntz(F.concat(day.cast("string"), F.lit(" 06:25:00")))
    base = F.when(early, F.date_sub(day, 1)).otherwise(day)
    wd = weekday_index(base)
    return F.when(wd == 5, F.date_sub(base, 1)).when(wd == 6, F.date_sub(base, 2)).otherwise(base)
