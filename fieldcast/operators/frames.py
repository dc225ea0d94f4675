"""Supervised framing: lags and leads within a record, the literal whole-table framing, and
fixed-length windows of daily vectors.

Windows are partitioned by record and ordered by day, so a lag never crosses records and the
daily table's partitioning by record is reused without another shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lag_name(c: str, i: int) -> str:
    return f"{c}_lag{i}"


def lead_name(c: str, i: int) -> str:
    return f"{c}_lead{i}"


def lag_lead_columns(cols, key="record_id", order="day", n_in: int = 1, n_out: int = 1) -> dict:
    """Expressions for ``c_lag{n_in}`` … ``c_lag1``, ``c`` and ``c_lead1`` … ``c_lead{n_out-1}``."""
    w = Window.partitionBy(key).orderBy(order)
    out = {}
    for c in cols:
        for i in range(n_in, 0, -1):
            out[lag_name(c, i)] = F.lag(c, i).over(w)
        out[c] = F.col(c)
        for i in range(1, n_out):
            out[lead_name(c, i)] = F.lead(c, i).over(w)
    return out


def supervised_frame(df: DataFrame, cols, key="record_id", order="day", n_in: int = 1, n_out: int = 1,
                     drop_incomplete: bool = True, by_offset: bool = True) -> DataFrame:
    """Each row beside the same record's ``n_in`` previous and ``n_out - 1`` next rows.

    Columns run by time offset then variable when ``by_offset`` (``a_lag1, b_lag1, a, b``),
    else by variable then offset (``a_lag1, a, b_lag1, b``). With ``drop_incomplete``, rows
    with any missing value among the framed columns are dropped, which also drops the edges
    of each record."""
    cols = list(cols)
    exprs = lag_lead_columns(cols, key, order, n_in, n_out)
    if by_offset:
        names = ([lag_name(c, i) for i in range(n_in, 0, -1) for c in cols] + cols
                 + [lead_name(c, i) for i in range(1, n_out) for c in cols])
    else:
        names = list(exprs)
    framed = df.select(key, order, *[exprs[n].alias(n) for n in names])
    return framed.dropna(how="any", subset=names) if drop_incomplete else framed


def previous_row_frame(daily: DataFrame, records_in_order: DataFrame, cols, key="record_id", order="day",
                       last_values: DataFrame | None = None) -> DataFrame:
    """The literal framing of the whole table as one sequence ordered by key then day: each
    row beside the preceding row, so a record's first day takes the previous record's last.

    ``records_in_order`` holds ``key`` and a dense ``position``; ``last_values`` holds each
    record's last-day values of ``cols``. The previous record is found by a record-level
    self-join on ``position - 1``; no window spans more than one record."""
    cols = list(cols)
    prev = records_in_order.select(F.col(key).alias("_prev_key"), (F.col("position") + 1).alias("position"))
    links = records_in_order.select(key, "position").join(prev, "position").select(key, "_prev_key")
    carried = links.join(last_values.select(F.col(key).alias("_prev_key"),
                                            *[F.col(c).alias(f"_carry_{c}") for c in cols]), "_prev_key")
    carried = carried.select(key, *[f"_carry_{c}" for c in cols])
    w = Window.partitionBy(key).orderBy(order)
    with_carry = daily.join(carried, key, "left")
    first = F.row_number().over(w) == 1
    framed = with_carry.select(
        key, order,
        *[F.when(first, F.col(f"_carry_{c}")).otherwise(F.lag(c, 1).over(w)).alias(lag_name(c, 1)) for c in cols],
        *cols)
    names = [lag_name(c, 1) for c in cols] + cols
    return framed.dropna(how="any", subset=names)


def series_windows(landed: DataFrame, timesteps: int, width: int, key="record_id") -> DataFrame:
    """Per record and day ``d >= timesteps``: the array of days ``d - timesteps + 1`` to ``d``,
    oldest first, taken from the series array with no shuffle. A null day becomes ``width``
    nulls; no rows are dropped for nulls."""
    blank = F.array_repeat(F.lit(None).cast("double"), width)
    filled = F.transform("series", lambda d: F.coalesce(d, blank))
    days = F.sequence(F.lit(timesteps), F.col("n_days"))
    def window(d):
        return F.struct(d.cast("int").alias("day"),
                        F.slice(F.col("_filled"), d - (timesteps - 1), timesteps).alias("window"))

    per_day = F.transform(days, window)
    return (landed.where(F.col("n_days") >= timesteps).select(key, filled.alias("_filled"), "n_days")
            .select(key, F.explode(per_day).alias("w")).select(key, "w.day", "w.window"))


def rolling_windows(df: DataFrame, vector: str, timesteps: int, key="record_id", order="day",
                    name: str = "window") -> DataFrame:
    """Per row, the list of ``vector`` over the ``timesteps`` rows before it in the same record,
    oldest first; rows with fewer predecessors get a shorter list."""
    w = Window.partitionBy(key).orderBy(order).rowsBetween(-timesteps, -1)
    return df.withColumn(name, F.collect_list(vector).over(w))


def step_index(df: DataFrame, key="record_id", order="day", name: str = "step") -> DataFrame:
    """1-based position of each row within its record in ``order``, for tables that do not
    carry the position from the series."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(key).orderBy(order)))
