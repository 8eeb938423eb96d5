"""Calendar expressions: integer date keys and ISO week parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(date: Column | str) -> Column:
    """Date -> integer key ``yyyyMMdd`` (null stays null)."""
    d = _col(date)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_parts(date: Column | str) -> dict[str, Column]:
    """Day, month, calendar year and ISO-8601 week of a date, as smallints.

    The week is ISO but the year is the calendar year, so 2025-12-29 is
    (2025, week 1) and 2027-01-01 is (2027, week 53).
    """
    d = _col(date)
    return {
        "day": F.dayofmonth(d).cast("smallint"),
        "month": F.month(d).cast("smallint"),
        "year": F.year(d).cast("smallint"),
        "week_of_year": F.weekofyear(d).cast("smallint"),
    }


def parse_date_key(key: Column | str) -> Column:
    """``yyyyMMdd`` (integer or eight-digit text) -> date.

    Built with ``make_date`` so that, with ANSI mode on, a key naming no real
    day (such as 20260230) raises instead of yielding null.
    """
    text = F.lpad(_col(key).cast("string"), 8, "0")
    return F.make_date(
        F.substring(text, 1, 4).cast("int"),
        F.substring(text, 5, 2).cast("int"),
        F.substring(text, 7, 2).cast("int"),
    )


def month_start(date: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(date), "month")
