"""Date helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WEEKDAYS = ["sunday", "monday", "tuesday", "wednesday", "thursday", "friday", "saturday"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: str | Column, fmt: str = "M/d/yyyy") -> Column:
    """Text to DATE; month and day may be zero-padded or not; anything else, also a
    year of more or fewer than four digits, gives NULL."""
    text = _col(c)
    return F.try_to_date(F.when(text.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), text) if fmt == "M/d/yyyy" else text, fmt)


def week_start(c: str | Column, first_day: str = "sunday") -> Column:
    """The first day of ``c``'s week, weeks starting on ``first_day``."""
    d = _col(c)
    offset = _WEEKDAYS.index(first_day.lower())
    # dayofweek: Sunday=1 ... Saturday=7
    back = F.pmod(F.dayofweek(d) - 1 - F.lit(offset), F.lit(7))
    return F.date_sub(d, back)


def date_parts(c: str | Column) -> dict[str, Column]:
    """Year, month, day of month, ISO-8601 week and English weekday name of a date."""
    d = _col(c)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "week": F.weekofyear(d),
        "day_name": F.date_format(d, "EEEE"),
    }


def shift_days(c: str | Column, n: int | Column) -> Column:
    """``c`` shifted by ``n`` days."""
    return F.date_add(_col(c), n if isinstance(n, Column) else F.lit(n))


def iso_text(c: str | Column) -> Column:
    """A date written ``yyyy-MM-dd``."""
    return F.date_format(_col(c), "yyyy-MM-dd")
