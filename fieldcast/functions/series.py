"""Expressions over a weather series stored as ``array<array<double>>``: element ``d - 1`` is
day ``d`` of the season and each day lists the variables in a fixed order.

Everything here is a built-in higher-order function, so it runs inside the JVM on each row
and needs no shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The seven daily weather variables, in the order they appear inside each day.
WEATHER_VARIABLES = ["adni", "ap", "arh", "mdni", "max_sur", "min_sur", "avg_sur"]
# Days in a full season, 1 April to 31 October.
SEASON_DAYS = 214


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(series="series") -> Column:
    """The series with every NaN replaced by null; null days stay null, day order is kept."""
    return F.transform(
        _col(series),
        lambda day: F.transform(day, lambda v: F.when(~F.isnan(v), v)),
    )


def reject_reason(series="series", max_days: int = SEASON_DAYS, width: int = len(WEATHER_VARIABLES)) -> Column:
    """The first failed validation rule of a series, null when it is valid.

    Rules in order: ``null_series``, ``no_days``, ``too_many_days`` (more than ``max_days``),
    ``bad_day_width`` (a non-null day without exactly ``width`` values; null values inside a
    day are allowed)."""
    s = _col(series)
    return (
        F.when(s.isNull(), F.lit("null_series"))
        .when(F.size(s) == 0, F.lit("no_days"))
        .when(F.size(s) > max_days, F.lit("too_many_days"))
        .when(F.exists(s, lambda day: day.isNotNull() & (F.size(day) != width)), F.lit("bad_day_width"))
    )


def is_valid(series="series", max_days: int = SEASON_DAYS, width: int = len(WEATHER_VARIABLES)) -> Column:
    """True when the series passes every rule of :func:`reject_reason`."""
    return reject_reason(series, max_days, width).isNull()


def day_value(day: Column, index: int) -> Column:
    """Value ``index`` (0-based) of one day; null for a null day or a missing position."""
    return F.get(day, index)


def variable_values(series, index: int) -> Column:
    """Variable ``index`` of every day as an array."""
    return F.transform(_col(series), lambda day: day_value(day, index))


def variable_mean(series, index: int) -> Column:
    """Mean of the non-null values of variable ``index`` over all days; null if there is none.

    Expects NaN already turned into null."""
    init = F.struct(F.lit(0.0).alias("s"), F.lit(0).cast("bigint").alias("n"))

    def step(acc, day):
        v = day_value(day, index)
        return F.when(v.isNull(), acc).otherwise(
            F.struct((acc["s"] + v).alias("s"), (acc["n"] + 1).alias("n")))

    return F.aggregate(_col(series), init, step, lambda acc: F.when(acc["n"] > 0, acc["s"] / acc["n"]))


def variable_means(series="series", names=WEATHER_VARIABLES) -> list[Column]:
    """One mean column per variable, named after it."""
    return [variable_mean(series, i).alias(name) for i, name in enumerate(names)]


def count_days(series, predicate) -> Column:
    """Number of days for which ``predicate(day)`` holds."""
    return F.size(F.filter(_col(series), predicate)).cast("int")
