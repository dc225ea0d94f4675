"""Typing of trait deliveries: numbers read from text, quotes removed from states."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcast.functions.text import is_decimal, parse_int, strip_quotes, trim_space
from fieldcast.sources.tables import latest_rows

# Trait columns that hold numbers as text, in the order they are checked.
NUMERIC_TRAITS = ["maturity_group", "genotype_id", "year"]


def typed_traits(current: DataFrame, keys=("record_id",)) -> DataFrame:
    """Typed trait columns of current trait rows.

    ``maturity_group``, ``genotype_id`` and ``year`` are read as numbers and truncated (null
    when not a number); ``state`` loses every double quote and surrounding white space, case
    kept; ``location`` is trimmed text."""
    return current.select(
        *keys,
        parse_int("maturity_group").alias("maturity_group"),
        parse_int("genotype_id").alias("genotype_id"),
        strip_quotes("state").alias("state"),
        parse_int("year").alias("year"),
        trim_space("location").alias("location"),
        "loaded_at",
    )


def current_traits(raw: DataFrame, keys=("record_id",)) -> DataFrame:
    """Typed current trait row of every record."""
    return typed_traits(latest_rows(raw, keys), keys)


def trait_rejects(current: DataFrame, keys=("record_id",)) -> DataFrame:
    """Current trait rows with a numeric field that is null or not a decimal number.

    One row each: keys, ``field`` (first failing column), ``raw_value`` (its stored text) and
    ``loaded_at``."""
    fails = [(name, F.col(name).isNull() | ~is_decimal(name)) for name in NUMERIC_TRAITS]
    field = F.lit(None).cast("string")
    raw = F.lit(None).cast("string")
    for name, failed in reversed(fails):
        field = F.when(failed, F.lit(name)).otherwise(field)
        raw = F.when(failed, F.col(name)).otherwise(raw)
    return (
        current.select(*keys, field.alias("field"), raw.alias("raw_value"), "loaded_at")
        .where(F.col("field").isNotNull())
    )
