"""Current yield deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcast.sources.tables import latest_rows


def yield_deliveries(raw: DataFrame) -> DataFrame:
    """Every yield delivery with NaN turned into null."""
    return raw.select(
        "record_id",
        F.when(~F.isnan("yield_value"), F.col("yield_value")).alias("yield_value"),
        "loaded_at",
    )


def current_yields(raw: DataFrame) -> DataFrame:
    """Each record's latest yield delivery as delivered, NaN turned into null.

    A null latest value stays null and never falls back to an older delivery; no range
    cleaning is applied."""
    return latest_rows(yield_deliveries(raw))
