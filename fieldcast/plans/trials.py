"""Variety-trial analyses: yields relative to the check variety of the same environment and
genotype stability across environments. An environment is one trial location in one year.

The check variety is grown nearly everywhere, so it holds a large share of the records;
both analyses aggregate by genotype with map-side partial aggregation and join
environment-level tables, one row per location and year, by broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcast.functions.series import WEATHER_VARIABLES as W
from fieldcast.functions.stats import varies
from fieldcast.functions.text import parse_number
from fieldcast.operators.panel import broadcast_if_small
from fieldcast.operators.two_way import row_effects
from fieldcast.plans import sql_parts as P
from fieldcast.plans.common import traits_current
from fieldcast.plans.explore import weekly_means, yielded_traits
from fieldcast.sources.tables import read_table

# Genotype number of the check variety grown across the trial network.
CHECK_GENOTYPE = 2417


def _environment_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return (yielded_traits(spark, data_dir)
            .where(F.col("location").isNotNull() & F.col("year").isNotNull() & F.col("genotype_id").isNotNull()))


def check_relative_yield(spark: SparkSession, data_dir: str, check_genotype: int = CHECK_GENOTYPE) -> DataFrame:
    """Each record's yield over the mean yield of the check genotype in its environment;
    null when the check was not grown there."""
    recs = _environment_records(spark, data_dir)
    checks = (recs.where(F.col("genotype_id") == check_genotype).groupBy("location", "year")
              .agg(F.avg("yield_value").alias("check_mean"), F.count(F.lit(1)).alias("n_check_records")))
    out = recs.join(broadcast_if_small(checks), ["location", "year"], "left")
    ratio = F.when(F.col("check_mean") != 0, F.col("yield_value") / F.col("check_mean"))
    return out.select("record_id", "location", "year", "genotype_id", "yield_value", "check_mean",
                      "n_check_records", ratio.alias("relative_yield"))


CHECK_RELATIVE_YIELD_SQL = (
    f"WITH {P.labelled_cte()}, r AS (SELECT * FROM ty WHERE yield_value IS NOT NULL AND location IS NOT NULL "
    f"AND year IS NOT NULL AND genotype_id IS NOT NULL), c AS (SELECT location, year, avg(yield_value) AS check_mean, "
    f"count(*) AS n_check_records FROM r WHERE genotype_id = 2417 GROUP BY ALL) SELECT r.record_id, r.location, "
    f"r.year, r.genotype_id, r.yield_value, c.check_mean, c.n_check_records, CASE WHEN c.check_mean <> 0 THEN "
    f"r.yield_value / c.check_mean END AS relative_yield FROM r LEFT JOIN c USING (location, year)")


def genotype_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genotype: records, environments, mean and variance of yield, and the slope of its
    yields on the environment mean yield (Finlay-Wilkinson stability; 1 is average
    responsiveness, null with fewer than two environments' worth of spread)."""
    recs = _environment_records(spark, data_dir)
    envs = recs.groupBy("location", "year").agg(F.avg("yield_value").alias("environment_mean"))
    joined = recs.join(broadcast_if_small(envs), ["location", "year"])
    y, e = F.col("yield_value"), F.col("environment_mean")
    slope = F.when(varies(e, y) & (F.regr_sxx(y, e) > 0), F.regr_sxy(y, e) / F.regr_sxx(y, e))
    return joined.groupBy("genotype_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.countDistinct("location", "year").alias("n_environments"),
        F.avg(y).alias("mean_yield"),
        F.var_pop(y).alias("yield_variance"),
        slope.alias("stability_slope"))


GENOTYPE_STABILITY_SQL = (
    f"WITH {P.labelled_cte()}, r AS (SELECT * FROM ty WHERE yield_value IS NOT NULL AND location IS NOT NULL "
    f"AND year IS NOT NULL AND genotype_id IS NOT NULL), e AS (SELECT location, year, avg(yield_value) AS em "
    f"FROM r GROUP BY ALL), j AS (SELECT r.*, e.em FROM r JOIN e USING (location, year)) "
    f"SELECT genotype_id, count(*) AS n_records, count(DISTINCT (location, year)) AS n_environments, "
    f"avg(yield_value) AS mean_yield, var_pop(yield_value) AS yield_variance, CASE WHEN min(em) < max(em) "
    f"THEN regr_sxy(yield_value, em) / regr_sxx(yield_value, em) END AS stability_slope FROM j GROUP BY genotype_id")


def environment_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per environment and genotype: records, the genotype's mean yield there, the
    environment's mean over all its records, and the deviation of the one from the other,
    the table behind genotype-by-environment analysis."""
    recs = _environment_records(spark, data_dir)
    envs = recs.groupBy("location", "year").agg(F.avg("yield_value").alias("environment_mean"))
    per_genotype = recs.groupBy("location", "year", "genotype_id").agg(
        F.count(F.lit(1)).alias("n_records"), F.avg("yield_value").alias("genotype_mean"))
    out = per_genotype.join(broadcast_if_small(envs), ["location", "year"])
    return out.select("location", "year", "genotype_id", "n_records", "genotype_mean", "environment_mean",
                      (F.col("genotype_mean") - F.col("environment_mean")).alias("deviation"))


ENVIRONMENT_MEANS_SQL = (
    f"WITH {P.labelled_cte()}, r AS (SELECT * FROM ty WHERE yield_value IS NOT NULL AND location IS NOT NULL "
    f"AND year IS NOT NULL AND genotype_id IS NOT NULL), e AS (SELECT location, year, avg(yield_value) AS em "
    f"FROM r GROUP BY ALL), g AS (SELECT location, year, genotype_id, count(*) AS n_records, "
    f"avg(yield_value) AS gm FROM r GROUP BY ALL) SELECT g.location, g.year, g.genotype_id, g.n_records, "
    f"g.gm AS genotype_mean, e.em AS environment_mean, g.gm - e.em AS deviation FROM g JOIN e USING (location, year)")


def weekly_weather_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training record's weekly weather minus the mean of that week at its location over
    all of the location's records and years."""
    weeks = weekly_means(spark, data_dir).join(
        traits_current(spark, data_dir).select("record_id", "location", "year").where(F.col("location").isNotNull()),
        "record_id")
    normals = weeks.groupBy("location", "week").agg(*[F.avg(c).alias(f"_normal_{c}") for c in W])
    out = weeks.join(broadcast_if_small(normals), ["location", "week"])
    return out.select("record_id", "week", "location", "year",
                      *[(F.col(c) - F.col(f"_normal_{c}")).alias(f"{c}_anomaly") for c in W])


_W = P.WEATHER_NAMES
WEEKLY_WEATHER_ANOMALIES_SQL = (
    f"WITH {P.weather_valid_cte()}, {P.daily_cte()}, {P.traits_cte()}, wk AS (SELECT record_id, "
    f"CAST(least(floor((day - 1) / 7) + 1, 30) AS INTEGER) AS week, {', '.join(f'avg({c}) AS {c}' for c in _W)} "
    f"FROM w_daily GROUP BY ALL), j AS (SELECT wk.*, t.location, t.year FROM wk JOIN t_typed t USING (record_id) "
    f"WHERE t.location IS NOT NULL), n AS (SELECT location, week, {', '.join(f'avg({c}) AS n_{c}' for c in _W)} "
    f"FROM j GROUP BY ALL) SELECT j.record_id, j.week, j.location, j.year, "
    f"{', '.join(f'j.{c} - n.n_{c} AS {c}_anomaly' for c in _W)} FROM j JOIN n USING (location, week)")


def adjusted_genotype_yields(spark: SparkSession, data_dir: str, check_genotype: int = CHECK_GENOTYPE) -> DataFrame:
    """Every genotype's yield as if all had been grown in the same environments.

    Genotype and environment effects are fitted together; a genotype's adjusted yield is its
    effect relative to the check variety's, plus the check's own mean yield. It is null for
    genotypes that no chain of shared environments links to the check."""
    recs = _environment_records(spark, data_dir)
    effects = row_effects(recs, "genotype_id", ["location", "year"], "yield_value", check_genotype)
    check_mean = recs.where(F.col("genotype_id") == check_genotype).agg(F.avg("yield_value")).first()[0]
    return effects.select("genotype_id", "n_records", F.col("n_columns").alias("n_environments"),
                          (F.col("effect") + F.lit(check_mean)).alias("adjusted_yield"))


def maturity_location_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean yield of each maturity group in the latitude band of every station.

    Yields are added up by station and group first. Band totals then go back to every station of
    the band, also to those that never grew the group."""
    stations = (read_table(spark, data_dir, "stations").where(F.col("latitude").between(-90, 90))
                .select("location", F.floor("latitude").cast("int").alias("latitude_band")))
    recs = yielded_traits(spark, data_dir).where(F.col("maturity_group").isNotNull())
    grown = recs.groupBy(parse_number("location").alias("_number"), "maturity_group").agg(
        F.count(F.lit(1)).alias("n_station_records"), F.sum("yield_value").alias("total"))
    own = stations.join(grown, F.col("location").cast("double") == F.col("_number")).drop("_number")
    bands = own.groupBy("latitude_band", "maturity_group").agg(
        F.sum("n_station_records").alias("n_records"), (F.sum("total") / F.sum("n_station_records")).alias("mean_yield"))
    out = stations.join(bands, "latitude_band").join(own.drop("latitude_band", "total"), ["location", "maturity_group"], "left")
    return out.select("location", "latitude_band", "maturity_group", "n_records", "mean_yield",
                      F.coalesce("n_station_records", F.lit(0)).cast("bigint").alias("n_station_records"))


MATURITY_LOCATION_FIT_SQL = (
    f"WITH {P.labelled_cte()}, s AS (SELECT location, CAST(floor(latitude) AS INTEGER) AS band FROM stations "
    f"WHERE latitude BETWEEN -90 AND 90), r AS (SELECT s.location, band, maturity_group, yield_value FROM ty "
    f"JOIN s ON CASE WHEN regexp_matches(ty.location, '{P.DECIMAL_RE}') THEN TRY_CAST(ty.location AS DOUBLE) END = s.location "
    f"WHERE yield_value IS NOT NULL AND maturity_group IS NOT NULL), b AS (SELECT band, maturity_group, count(*) AS n_records, "
    f"avg(yield_value) AS mean_yield FROM r GROUP BY ALL) SELECT s.location, s.band AS latitude_band, b.maturity_group, b.n_records, "
    f"b.mean_yield, (SELECT count(*) FROM r WHERE r.location = s.location AND r.maturity_group = b.maturity_group) AS n_station_records "
    f"FROM s JOIN b USING (band)")
