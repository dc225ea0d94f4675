"""Landing of weather deliveries: current series per record, validation and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcast.functions import series as S
from fieldcast.sources.tables import latest_rows


def checked_weather(raw: DataFrame, keys=("record_id",)) -> DataFrame:
    """Every delivery, valid or not, with its validation result.

    Columns: keys, ``series`` (NaN turned into null), ``n_days`` (null for a null series),
    ``reason`` (first failed rule, null when valid) and ``loaded_at``."""
    return raw.select(
        *keys,
        S.nan_to_null("series").alias("series"),
        F.when(F.col("series").isNotNull(), F.size("series")).cast("int").alias("n_days"),
        S.reject_reason("series").alias("reason"),
        "loaded_at",
    )


def current_weather(raw: DataFrame, keys=("record_id",)) -> DataFrame:
    """Each record's current delivery with the columns of :func:`checked_weather`.

    Deliveries are checked before the latest one is picked, so a job that needs only the day
    count or the validation result never shuffles a series."""
    return latest_rows(checked_weather(raw, keys), keys)


def season_deliveries(raw: DataFrame, keys=("record_id",)) -> DataFrame:
    """Every delivery reduced to a few numbers: keys, ``reason``, ``loaded_at``, ``n_days`` and
    the mean of each variable's non-null daily values."""
    return checked_weather(raw, keys).select(*keys, "reason", "loaded_at", "n_days", *S.variable_means("series"))


def current_season(deliveries: DataFrame, keys=("record_id",)) -> DataFrame:
    """Day count and variable means of every record whose latest delivery is valid."""
    latest = latest_rows(deliveries, keys)
    return latest.where(F.col("reason").isNull()).select(*keys, "n_days", *S.WEATHER_VARIABLES)


def landed_weather(current: DataFrame, keys=("record_id",)) -> DataFrame:
    """Valid current series: keys, ``n_days``, ``series``, ``loaded_at``."""
    return current.where(F.col("reason").isNull()).select(*keys, "n_days", "series", "loaded_at")


def weather_rejects(current: DataFrame, keys=("record_id",)) -> DataFrame:
    """Invalid current series with the first failed rule: keys, ``reason``, ``n_days``, ``loaded_at``."""
    return current.where(F.col("reason").isNotNull()).select(*keys, "reason", "n_days", "loaded_at")


def daily_rows(landed: DataFrame, keys=("record_id",), names=S.WEATHER_VARIABLES) -> DataFrame:
    """One row per record and day: keys, ``day`` (1-based position) and one column per variable.

    A null day gives nulls in every variable. The explode runs inside each partition, so the
    daily table keeps the partitioning of its records."""
    exploded = landed.select(*keys, F.posexplode("series").alias("_pos", "_day"))
    return exploded.select(
        *keys,
        (F.col("_pos") + 1).cast("int").alias("day"),
        *[S.day_value(F.col("_day"), i).alias(n) for i, n in enumerate(names)],
    )
