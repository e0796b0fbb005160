"""Calendar expressions: period starts, month names, calendar shifts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIODS = ("month", "week", "year", "quarter")

#: English month names, January to December, as reports label them.
MONTH_NAMES = ("January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_start(c: Column | str, period: str = "month") -> Column:
    """First day of the period holding a date or timestamp, as a date.

    Weeks start on Monday (the Monday on or before the date).
    """
    if period not in PERIODS:
        raise ValueError(f"unknown period {period!r}; use one of {PERIODS}")
    return F.trunc(_col(c).cast("date"), period)


def shift_period(c: Column | str, periods: int, period: str = "month") -> Column:
    """Move a period start by whole calendar periods."""
    if period == "month":
        return F.add_months(_col(c), periods)
    if period == "quarter":
        return F.add_months(_col(c), 3 * periods)
    if period == "year":
        return F.add_months(_col(c), 12 * periods)
    if period == "week":
        return F.date_add(_col(c), 7 * periods)
    raise ValueError(f"unknown period {period!r}")


def months_between_starts(later: Column | str, earlier: Column | str) -> Column:
    """Whole calendar months from ``earlier`` to ``later`` (both month starts)."""
    a, b = _col(later), _col(earlier)
    return ((F.year(a) - F.year(b)) * 12 + F.month(a) - F.month(b)).cast("int")


def summer_month_name(c: Column | str, months: tuple[int, ...] = (6, 7, 8)) -> Column:
    """English name for the listed month numbers of a date; NULL otherwise."""
    m = F.month(_col(c))
    out = None
    for number in months:
        cond = m == number
        out = F.when(cond, F.lit(MONTH_NAMES[number - 1])) if out is None else \
            out.when(cond, F.lit(MONTH_NAMES[number - 1]))
    return out


def add_years_clamped(c: Column | str, years: int) -> Column:
    """Date plus whole years; 29 February becomes 28 February in common years."""
    return F.add_months(_col(c).cast("date"), 12 * years)
