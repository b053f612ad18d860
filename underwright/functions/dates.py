"""SQL expressions for the date formats used in extracts: YYYYMMDD integers, DD.MM.YYYY strings and two-digit years."""

from __future__ import annotations

from datetime import timedelta

from underwright.domain import CENTURY_PIVOT, Period
from underwright.functions.sql import literal


def _has_valid_month(yyyymmdd: str) -> str:
    return f"{yyyymmdd} BETWEEN 19000000 AND 20999999 AND {yyyymmdd} DIV 100 % 100 BETWEEN 1 AND 12"


def month_of(yyyymmdd: str) -> str:
    """Convert a YYYYMMDD integer to the first day of its month; null if the month is invalid or outside 1900-2099."""
    return f"IF({_has_valid_month(yyyymmdd)}, make_date({yyyymmdd} DIV 10000, {yyyymmdd} DIV 100 % 100, 1), NULL)"


def year_of(yyyymmdd: str) -> str:
    """Extract the year from a YYYYMMDD integer; null if the year or month is invalid."""
    return f"IF({_has_valid_month(yyyymmdd)}, int({yyyymmdd} DIV 10000), NULL)"


def months_between(start: str, end: str) -> str:
    """Count the calendar months between two YYYYMMDD integers, ignoring the day. The result may be negative."""
    months = f"({end} DIV 10000 - {start} DIV 10000) * 12 + {end} DIV 100 % 100 - {start} DIV 100 % 100"
    return f"IF({_has_valid_month(start)} AND {_has_valid_month(end)}, int({months}), NULL)"


def birth_year(text: str) -> str:
    """Extract the year from a DD.MM.YYYY string. Day and month are often swapped at data entry, so they are ignored."""
    year_str = f"substr({text}, 7)"
    year_int = f"try_cast({year_str} AS INT)"
    return f"IF({year_int} BETWEEN 1900 AND 2099 AND octet_length({year_str}) = 4, {year_int}, NULL)"


def parse_two_digit_int(text: str) -> str:
    """Parse one or two ASCII digits as an integer; null for anything else, such as the placeholder ``**``."""
    is_numeric = f"ascii({text}) BETWEEN 48 AND 57 AND ascii(substr({text}, -1)) BETWEEN 48 AND 57"
    return (
        f"IF(octet_length({text}) <= 2 AND {is_numeric}, try_cast({text} AS INT), NULL)"
    )


def full_year(short_year: str) -> str:
    """Expand a two-digit year to four digits using ``CENTURY_PIVOT``."""
    return f"({short_year} + IF({short_year} > {CENTURY_PIVOT}, 1900, 2000))"


def in_period(date_expr: str, period: Period) -> str:
    """Check whether a date or timestamp is in the period, using plain comparisons to allow predicate pushdown."""
    predicates = []
    if period.start:
        predicates.append(f"{date_expr} >= {literal(period.start)}")
    if period.end:
        predicates.append(f"{date_expr} < {literal(period.end + timedelta(days=1))}")
    return f"({' AND '.join(predicates) or 'true'})"


def in_months_of(yyyymmdd: str, period: Period) -> str:
    """Check whether a YYYYMMDD integer is in a month that overlaps the period. Supports predicate pushdown."""
    predicates = []
    if period.start:
        predicates.append(f"{yyyymmdd} >= {period.start:%Y%m}00")
    if period.end:
        predicates.append(f"{yyyymmdd} <= {period.end:%Y%m}99")
    return f"({' AND '.join(predicates) or 'true'})"
