"""Parsing of numbers as brokers write them in report cells.

Rules: trim; a lone ``-`` is zero; ``(x)`` is minus x; thousands commas are
dropped; a leading minus is kept; what remains must be a plain decimal
number. Anything else is not a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(28,6)"

_NUMBER = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _cleaned(cell: Column) -> tuple[Column, Column, Column]:
    """Return (trimmed text, body without brackets or commas, bracketed flag)."""
    t = F.trim(cell)
    bracketed = t.startswith("(") & t.endswith(")") & (F.length(t) >= 2)
    inner = F.when(bracketed, F.substring(t, 2, F.length(t) - 2)).otherwise(t)
    body = F.trim(F.translate(inner, ",", ""))
    return t, body, bracketed


def is_blank(cell: Column) -> Column:
    """True when a cell is null or empty after trimming."""
    return cell.isNull() | (F.trim(cell) == "")


def amount_ok(cell: Column) -> Column:
    """True when the cell is blank or parses as a number that fits money columns."""
    return is_blank(cell) | parse_decimal(cell).isNotNull()


def parse_decimal(cell: Column, dtype: str = MONEY) -> Column:
    """Parse a report cell into a decimal; null when blank, not a number or too large for ``dtype``."""
    t, body, bracketed = _cleaned(cell)
    value = F.when(body.rlike(_NUMBER), body.try_cast("decimal(38,10)"))
    signed = F.when(bracketed, -value).otherwise(value)
    return (
        F.when(is_blank(cell), F.lit(None))
        .when(t == "-", F.lit(0))
        .otherwise(signed)
        .try_cast(dtype)
    )


def parse_double(cell: Column) -> Column:
    """Parse a report cell into a double; null when blank or not a number."""
    t, body, bracketed = _cleaned(cell)
    value = F.when(body.rlike(_NUMBER), body.try_cast("double"))
    signed = F.when(bracketed, -value).otherwise(value)
    return (
        F.when(is_blank(cell), F.lit(None).cast("double"))
        .when(t == "-", F.lit(0.0))
        .otherwise(signed)
    )
