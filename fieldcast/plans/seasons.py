"""Season weather of every training and scoring record: gaps filled from the same place and
year, and the heat, rain and drought that season means hide."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcast.functions.series import SEASON_DAYS, WEATHER_VARIABLES as W, day_value, variable_values
from fieldcast.plans import sql_parts as P
from fieldcast.plans.common import both_datasets, traits_current, weather_valid
from fieldcast.sources.tables import DATASET_TABLES, latest_rows, read_table
from fieldcast.sources.weather import checked_weather, daily_rows

# Temperatures between which a crop grows, in degrees; the lower one is the base of degree days.
COLDEST, HOTTEST = 10.0, 30.0


def fill_weather_gaps(spark: SparkSession, data_dir: str, n_days: int = SEASON_DAYS) -> DataFrame:
    """Weather of all ``n_days`` season days for every record with traits or valid weather.

    A value that a record lacks is the mean of that day over all valid records, of both datasets,
    grown at the same location in the same year; ``n_filled`` counts such values. Profiles of
    locations and years are joined to whole series, and days appear only in the result."""
    traits = both_datasets(traits_current, spark, data_dir).select("dataset", "record_id", "location", "year")
    weather = both_datasets(weather_valid, spark, data_dir).select("dataset", "record_id", "series")
    records = traits.join(weather, ["dataset", "record_id"], "full")
    group = ["location", "year"]
    grown = records.where(F.col("location").isNotNull() & F.col("year").isNotNull() & F.col("series").isNotNull())
    means = daily_rows(grown, group).groupBy(*group, "day").agg(*[F.avg(c).alias(c) for c in W])
    profiles = means.groupBy(*group).agg(F.map_from_entries(F.collect_list(F.struct("day", F.array(*W)))).alias("profile"))
    days = records.join(profiles, group, "left").select("dataset", "record_id", "series", "profile",
                                                        F.explode(F.sequence(F.lit(1), F.lit(n_days))).alias("day"))
    days = days.select("dataset", "record_id", "day", F.get("series", F.col("day") - 1).alias("own"),
                       F.try_element_at("profile", F.col("day")).alias("others"))
    own, others = ([day_value(F.col(side), i) for i in range(len(W))] for side in ("own", "others"))
    filled = [(a.isNull() & b.isNotNull()).cast("int") for a, b in zip(own, others)]
    return days.select("dataset", "record_id", "day", *[F.coalesce(a, b).alias(c) for a, b, c in zip(own, others, W)],
                       sum(filled[1:], filled[0]).alias("n_filled"))


def _both_sql(parts) -> str:
    return " UNION ALL ".join(parts(ds, names) for ds, names in DATASET_TABLES.items())


_BOTH_VALID_SQL = ", ".join(P.weather_valid_cte(names["weather"], f"v_{ds}") for ds, names in DATASET_TABLES.items())
_BOTH_DAYS_SQL = ", ".join(P.daily_cte(f"v_{ds}", f"d_{ds}") for ds in DATASET_TABLES)
FILL_WEATHER_GAPS_SQL = (
    f"WITH {_BOTH_VALID_SQL}, {_BOTH_DAYS_SQL}, "
    + ", ".join(P.traits_cte(names["traits"], f"t_{ds}") for ds, names in DATASET_TABLES.items())
    + f", t AS ({_both_sql(lambda ds, _: f'SELECT {chr(39)}{ds}{chr(39)} AS dataset, record_id, location, year FROM t_{ds}')})"
    + f", d AS ({_both_sql(lambda ds, _: f'SELECT {chr(39)}{ds}{chr(39)} AS dataset, * FROM d_{ds}')})"
    + ", r AS (SELECT dataset, record_id FROM t UNION SELECT dataset, record_id FROM d)"
    + f", m AS (SELECT location, year, day, {', '.join(f'avg({c}) AS m_{c}' for c in W)} FROM d "
      "JOIN t USING (dataset, record_id) WHERE location IS NOT NULL AND year IS NOT NULL GROUP BY ALL) "
    + f"SELECT r.dataset, r.record_id, CAST(i AS INTEGER) AS day, {', '.join(f'coalesce(d.{c}, m_{c}) AS {c}' for c in W)}, "
    + "CAST(" + " + ".join(f"(d.{c} IS NULL AND m_{c} IS NOT NULL)::INTEGER" for c in W) + " AS INTEGER) AS n_filled "
    + "FROM r CROSS JOIN range(1, 215) x(i) LEFT JOIN d ON d.dataset = r.dataset AND d.record_id = r.record_id AND d.day = i "
    + "LEFT JOIN t ON t.dataset = r.dataset AND t.record_id = r.record_id "
    + "LEFT JOIN m ON m.location = t.location AND m.year = t.year AND m.day = i")


def _heat(day: Column) -> Column:
    """Degree days of one day; null unless both temperatures are known."""
    low, high = (F.greatest(F.least(day_value(day, W.index(c)), F.lit(HOTTEST)), F.lit(COLDEST)) for c in ("min_sur", "max_sur"))
    known = day_value(day, W.index("min_sur")).isNotNull() & day_value(day, W.index("max_sur")).isNotNull()
    return F.when(known, (low + high) / 2 - COLDEST)


def _total(values: Column) -> Column:
    """Sum of the known values of an array; null if there are none."""
    known = F.filter(values, lambda v: v.isNotNull())
    return F.when(F.size(known) > 0, F.aggregate(known, F.lit(0.0), lambda total, v: total + v))


def longest_spell(values: Column, holds) -> Column:
    """The longest run of array elements for which ``holds`` is true, as a struct of ``length``
    and its 1-based ``start``: 0 and null without any, the earliest of equally long ones.

    A fold over the array keeps the current run and the best one so far."""
    start = F.struct(*[F.lit(0).alias(n) for n in ("place", "run", "length", "start")])

    def step(s, value):
        run = F.when(F.coalesce(holds(value), F.lit(False)), s["run"] + 1).otherwise(0)
        place, longer = s["place"] + 1, run > s["length"]
        return F.struct(place.alias("place"), run.alias("run"), F.when(longer, run).otherwise(s["length"]).alias("length"),
                        F.when(longer, place - run + 1).otherwise(s["start"]).alias("start"))

    return F.aggregate(values, start, step, lambda s: F.struct(
        s["length"].alias("length"), F.when(s["length"] > 0, s["start"]).alias("start")))


def season_heat_and_drought(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heat sum in degree days, rain and longest dry spell of every valid record.

    Deliveries are reduced to these numbers before the latest one is picked, so no series is
    shuffled. A day without a rain value ends a dry spell."""
    def reduced(spark, data_dir, dataset):
        found = checked_weather(read_table(spark, data_dir, DATASET_TABLES[dataset]["weather"]))
        rain = variable_values("series", W.index("ap"))
        return latest_rows(found.select("record_id", "loaded_at", "reason", _total(F.transform("series", _heat)).alias("heat_sum"),
                                        _total(rain).alias("rain"), longest_spell(rain, lambda v: v == 0).alias("dry")))

    return both_datasets(reduced, spark, data_dir).where(F.col("reason").isNull()).select(
        "dataset", "record_id", "heat_sum", "rain", F.col("dry.length").alias("longest_dry_spell"),
        F.col("dry.start").alias("dry_spell_start"))


def _spells_sql(ds: str) -> str:
    """Runs of dry days as islands: days less their number within dry days stay the same."""
    return (f"SELECT '{ds}' AS dataset, v.record_id, heat_sum, rain, coalesce(n, 0) AS longest_dry_spell, first_day AS dry_spell_start "
            f"FROM v_{ds} v JOIN (SELECT record_id, sum((greatest(least(max_sur, 30), 10) + greatest(least(min_sur, 30), 10)) / 2 - 10) "
            f"FILTER (WHERE max_sur IS NOT NULL AND min_sur IS NOT NULL) AS heat_sum, sum(ap) AS rain FROM d_{ds} GROUP BY record_id) "
            f"USING (record_id) LEFT JOIN (SELECT record_id, CAST(count(*) AS INTEGER) AS n, min(day) AS first_day, row_number() OVER "
            f"(PARTITION BY record_id ORDER BY count(*) DESC, min(day)) AS place FROM (SELECT record_id, day, day - row_number() OVER "
            f"(PARTITION BY record_id ORDER BY day) AS island FROM d_{ds} WHERE ap = 0) GROUP BY record_id, island) s "
            f"ON s.record_id = v.record_id AND place = 1")


SEASON_HEAT_AND_DROUGHT_SQL = f"WITH {_BOTH_VALID_SQL}, {_BOTH_DAYS_SQL} " + " UNION ALL ".join(_spells_sql(ds) for ds in DATASET_TABLES)
