"""Season calendar: day numbers to day of year and month-day labels.

Labels come from the non-leap year 1900 whatever a record's year, so day 1 of the season
(day of year 91) is always ``04-01`` and day 214 is ``10-31``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day of year of the first season day (1 April in a non-leap year).
SEASON_START_DAY_OF_YEAR = 91
# The non-leap reference year for labels.
LABEL_YEAR = 1900


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of_year(day="day", start: int = SEASON_START_DAY_OF_YEAR) -> Column:
    """Season day ``d`` (1-based) as day of year ``d + start - 1``."""
    return (_col(day) + (start - 1)).cast("int")


def date_from_day_of_year(doy, year: int = LABEL_YEAR) -> Column:
    """The date of day of year ``doy`` in ``year``."""
    return F.date_add(F.make_date(F.lit(year), F.lit(1), F.lit(1)), _col(doy) - 1)


def month_day_label(day="day", start: int = SEASON_START_DAY_OF_YEAR) -> Column:
    """``'MM-DD'`` label of season day ``d``."""
    return F.date_format(date_from_day_of_year(day_of_year(day, start)), "MM-dd")


def split_month_day(label) -> tuple[Column, Column]:
    """Month and day-of-month numbers of an ``'MM-DD'`` label."""
    parts = F.split(_col(label), "-")
    return parts.getItem(0).cast("int"), parts.getItem(1).cast("int")
