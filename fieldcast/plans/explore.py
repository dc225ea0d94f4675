"""Exploration jobs: season summaries, group means, lists, cross-tabs, box statistics and
correlations over the current training records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcast.functions.series import WEATHER_VARIABLES
from fieldcast.operators import quantiles as Q
from fieldcast.operators.correlation import correlation_matrix, grouped_correlations
from fieldcast.operators.panel import attach
from fieldcast.operators.summaries import collect_in_order, crosstab_counts, weekly_means as _weekly_means
from fieldcast.plans import sql_parts as P
from fieldcast.plans.common import clusters, daily_weather, traits_current, yields_current
from fieldcast.session import write_table
from fieldcast.sources.tables import read_table
from fieldcast.sources.weather import current_season, season_deliveries

W = WEATHER_VARIABLES
_W_SQL = ", ".join(W)
# Maturity groups of the cross-tab's fixed row domain.
MATURITY_DOMAIN = list(range(-1, 9))
# The state whose maturity groups the per-state comparisons look at.
FOCUS_STATE = "AR"
# States of the per-state maturity comparison.
COMPARED_STATES = ["AR", "NC"]


def labelled_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed current training traits with the current yield attached (null when absent)."""
    return attach(traits_current(spark, data_dir), yields_current(spark, data_dir), cols=["yield_value"])


def yielded_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current training trait rows that have a non-null current yield."""
    return labelled_traits(spark, data_dir).where(F.col("yield_value").isNotNull())


def record_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season means of every valid current training record.

    Each delivery is reduced to its means before the latest one is picked."""
    return current_season(season_deliveries(read_table(spark, data_dir, "weather_train")))


# ---------------------------------------------------------------- season summaries

def season_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid training record: its day count and the mean of each weather variable."""
    return record_season(spark, data_dir)


SEASON_MEANS_SQL = (f"WITH {P.weather_valid_cte()}, {P.season_cte()} "
                    f"SELECT record_id, n_days, {_W_SQL} FROM season")


def season_means_with_yield(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The record-level summary table: season means with the record's year and yield.

    Records match by record_id; traits and yields hold one current row per record, so no
    record is repeated. The table is written and returned as read back."""
    season = record_season(spark, data_dir).drop("n_days")
    years = traits_current(spark, data_dir).select("record_id", "year")
    out = attach(attach(season, years), yields_current(spark, data_dir), cols=["yield_value"])
    return write_table(out.select("record_id", *W, "year", "yield_value"), "season_means_with_yield", output_dir)


SEASON_MEANS_WITH_YIELD_SQL = (
    f"WITH {P.weather_valid_cte()}, {P.season_cte()}, {P.traits_cte()}, {P.yields_cte()} "
    f"SELECT s.record_id, {', '.join('s.' + n for n in W)}, t.year, y.yield_value FROM season s "
    f"LEFT JOIN t_typed t USING (record_id) LEFT JOIN y_cur y USING (record_id)")


def state_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: record count, mean yield and the mean of each record's season means.

    Only valid weather records with a current trait row and a state count, each once."""
    season = record_season(spark, data_dir)
    traits = traits_current(spark, data_dir).select("record_id", "state").where(F.col("state").isNotNull())
    recs = attach(season.join(traits, "record_id"), yields_current(spark, data_dir), cols=["yield_value"])
    return recs.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_records"), F.avg("yield_value").alias("mean_yield"), *[F.avg(c).alias(c) for c in W])


STATE_SEASON_SUMMARY_SQL = (
    f"WITH {P.weather_valid_cte()}, {P.season_cte()}, {P.traits_cte()}, {P.yields_cte()} "
    f"SELECT t.state, count(*) AS n_records, avg(y.yield_value) AS mean_yield, "
    f"{', '.join(f'avg(s.{n}) AS {n}' for n in W)} FROM season s JOIN t_typed t USING (record_id) "
    f"LEFT JOIN y_cur y USING (record_id) WHERE t.state IS NOT NULL GROUP BY t.state")


def location_year_season_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trial location and year: record count, mean yield and mean season weather."""
    season = record_season(spark, data_dir)
    traits = (traits_current(spark, data_dir).select("record_id", "location", "year")
              .where(F.col("location").isNotNull() & F.col("year").isNotNull()))
    recs = attach(season.join(traits, "record_id"), yields_current(spark, data_dir), cols=["yield_value"])
    return recs.groupBy("location", "year").agg(
        F.count(F.lit(1)).alias("n_records"), F.avg("yield_value").alias("mean_yield"), *[F.avg(c).alias(c) for c in W])


LOCATION_YEAR_SEASON_MEANS_SQL = (
    f"WITH {P.weather_valid_cte()}, {P.season_cte()}, {P.traits_cte()}, {P.yields_cte()} "
    f"SELECT t.location, t.year, count(*) AS n_records, avg(y.yield_value) AS mean_yield, "
    f"{', '.join(f'avg(s.{n}) AS {n}' for n in W)} FROM season s JOIN t_typed t USING (record_id) "
    f"LEFT JOIN y_cur y USING (record_id) WHERE t.location IS NOT NULL AND t.year IS NOT NULL "
    f"GROUP BY t.location, t.year")


def weekly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per training record and season week (1 to 30): day count and weather means."""
    return _weekly_means(daily_weather(spark, data_dir))


WEEKLY_MEANS_SQL = (
    f"WITH {P.weather_valid_cte()}, {P.daily_cte()} "
    f"SELECT record_id, CAST(least(floor((day - 1) / 7) + 1, 30) AS INTEGER) AS week, "
    f"CAST(count(*) AS INTEGER) AS n_days, {', '.join(f'avg({n}) AS {n}' for n in W)} "
    f"FROM w_daily GROUP BY ALL")


# ---------------------------------------------------------------- group means and lists

def mean_yield_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean yield and record count per trial year."""
    recs = yielded_traits(spark, data_dir).where(F.col("year").isNotNull())
    return recs.groupBy("year").agg(F.count(F.lit(1)).alias("n_records"), F.avg("yield_value").alias("mean_yield"))


MEAN_YIELD_BY_YEAR_SQL = (
    f"WITH {P.labelled_cte()} SELECT year, count(*) AS n_records, avg(yield_value) AS mean_yield "
    f"FROM ty WHERE year IS NOT NULL AND yield_value IS NOT NULL GROUP BY year")


def state_maturity_mean_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean yield per maturity group within the compared states."""
    recs = (yielded_traits(spark, data_dir)
            .where(F.col("state").isin(COMPARED_STATES) & F.col("maturity_group").isNotNull()))
    return recs.groupBy("state", "maturity_group").agg(
        F.count(F.lit(1)).alias("n_records"), F.avg("yield_value").alias("mean_yield"))


STATE_MATURITY_MEAN_YIELD_SQL = (
    f"WITH {P.labelled_cte()} SELECT state, maturity_group, count(*) AS n_records, avg(yield_value) AS mean_yield "
    f"FROM ty WHERE state IN ('AR', 'NC') AND maturity_group IS NOT NULL AND yield_value IS NOT NULL "
    f"GROUP BY state, maturity_group")


def maturity_mean_yield_all_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and maturity group: record count, mean yield and the group's share of the state."""
    recs = (yielded_traits(spark, data_dir)
            .where(F.col("state").isNotNull() & F.col("maturity_group").isNotNull()))
    groups = recs.groupBy("state", "maturity_group").agg(
        F.count(F.lit(1)).alias("n_records"), F.avg("yield_value").alias("mean_yield"))
    totals = groups.groupBy("state").agg(F.sum("n_records").alias("_state_n"))
    return groups.join(totals, "state").select(
        "state", "maturity_group", "n_records", "mean_yield", (F.col("n_records") / F.col("_state_n")).alias("share"))


MATURITY_MEAN_YIELD_ALL_STATES_SQL = (
    f"WITH {P.labelled_cte()}, g AS (SELECT state, maturity_group, count(*) AS n_records, "
    f"avg(yield_value) AS mean_yield FROM ty WHERE state IS NOT NULL AND maturity_group IS NOT NULL "
    f"AND yield_value IS NOT NULL GROUP BY ALL) SELECT state, maturity_group, n_records, mean_yield, "
    f"n_records / sum(n_records) OVER (PARTITION BY state) AS share FROM g")


def state_year_mean_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and year: record count and the mean, least and greatest yield."""
    recs = yielded_traits(spark, data_dir).where(F.col("state").isNotNull() & F.col("year").isNotNull())
    return recs.groupBy("state", "year").agg(
        F.count(F.lit(1)).alias("n_records"), F.avg("yield_value").alias("mean_yield"),
        F.min("yield_value").alias("min_yield"), F.max("yield_value").alias("max_yield"))


STATE_YEAR_MEAN_YIELD_SQL = (
    f"WITH {P.labelled_cte()} SELECT state, year, count(*) AS n_records, avg(yield_value) AS mean_yield, "
    f"min(yield_value) AS min_yield, max(yield_value) AS max_yield FROM ty WHERE state IS NOT NULL "
    f"AND year IS NOT NULL AND yield_value IS NOT NULL GROUP BY ALL")


def cluster_mean_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pedigree cluster (null for records without one): records, genotypes and mean yield."""
    recs = attach(yielded_traits(spark, data_dir), clusters(spark, data_dir), key="genotype_id")
    return recs.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_records"), F.countDistinct("genotype_id").alias("n_genotypes"),
        F.avg("yield_value").alias("mean_yield"))


CLUSTER_MEAN_YIELD_SQL = (
    f"WITH {P.labelled_cte()} SELECT g.cluster, count(*) AS n_records, count(DISTINCT ty.genotype_id) "
    f"AS n_genotypes, avg(ty.yield_value) AS mean_yield FROM ty LEFT JOIN genotype_cluster g "
    f"USING (genotype_id) WHERE ty.yield_value IS NOT NULL GROUP BY g.cluster")


def state_yield_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maturity group and yield of every record of the focus state, the scatter plot's data."""
    return (labelled_traits(spark, data_dir).where(F.col("state") == FOCUS_STATE)
            .select("record_id", "maturity_group", "yield_value"))


STATE_YIELD_POINTS_SQL = (
    f"WITH {P.labelled_cte()} SELECT record_id, maturity_group, yield_value FROM ty WHERE state = 'AR'")


def state_location_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, its records' locations in record order, duplicates kept."""
    recs = traits_current(spark, data_dir).where(F.col("state").isNotNull())
    return collect_in_order(recs, "state", "location", "record_id", "locations")


STATE_LOCATION_LISTS_SQL = (
    f"WITH {P.traits_cte()} SELECT state, count(*) AS n_records, "
    f"coalesce(list(location ORDER BY record_id) FILTER (WHERE location IS NOT NULL), []) AS locations "
    f"FROM t_typed WHERE state IS NOT NULL GROUP BY state")


def state_maturity_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, its records' maturity groups in record order, duplicates kept."""
    recs = traits_current(spark, data_dir).where(F.col("state").isNotNull())
    return collect_in_order(recs, "state", "maturity_group", "record_id", "maturity_groups")


STATE_MATURITY_LISTS_SQL = (
    f"WITH {P.traits_cte()} SELECT state, count(*) AS n_records, "
    f"coalesce(list(maturity_group ORDER BY record_id) FILTER (WHERE maturity_group IS NOT NULL), []) "
    f"AS maturity_groups FROM t_typed WHERE state IS NOT NULL GROUP BY state")


def maturity_state_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record counts by maturity group (-1 to 8) and state, empty cells as zero."""
    return crosstab_counts(traits_current(spark, data_dir), "maturity_group", "state", MATURITY_DOMAIN)


MATURITY_STATE_CROSSTAB_SQL = (
    f"WITH {P.traits_cte()}, s AS (SELECT DISTINCT state FROM t_typed WHERE state IS NOT NULL), "
    f"m AS (SELECT CAST(range AS INTEGER) AS maturity_group FROM range(-1, 9)) "
    f"SELECT m.maturity_group, s.state, (SELECT count(*) FROM t_typed t WHERE t.state = s.state "
    f"AND t.maturity_group = m.maturity_group) AS n FROM m, s")


# ---------------------------------------------------------------- box statistics

def _yields_by_state(spark, data_dir):
    return yielded_traits(spark, data_dir).where(F.col("state").isNotNull())


def _yields_by_maturity_in_state(spark, data_dir):
    return (yielded_traits(spark, data_dir)
            .where((F.col("state") == FOCUS_STATE) & F.col("maturity_group").isNotNull()))


def yield_box_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact box-plot statistics of yield per state."""
    return Q.box_stats(_yields_by_state(spark, data_dir), "state", "yield_value")


def yield_box_by_maturity_in_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact box-plot statistics of yield per maturity group within the focus state."""
    return Q.box_stats(_yields_by_maturity_in_state(spark, data_dir), "maturity_group", "yield_value")


def yield_outliers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose yield lies strictly beyond their state's 1.5 IQR fences."""
    out = Q.box_outliers(_yields_by_state(spark, data_dir), "state", "yield_value", "record_id")
    return out.select("state", "record_id", "yield_value", "side")


def yield_outliers_by_maturity_in_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Focus-state records whose yield lies strictly beyond their maturity group's fences."""
    out = Q.box_outliers(_yields_by_maturity_in_state(spark, data_dir), "maturity_group", "yield_value", "record_id")
    return out.select("maturity_group", "record_id", "yield_value", "side")


def _box_sql(group: str, where: str) -> str:
    return (
        f"WITH {P.labelled_cte()}, v AS (SELECT {group} AS g, yield_value AS y FROM ty WHERE yield_value IS NOT NULL "
        f"AND {where}), q AS (SELECT g, count(*) AS n, quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.5) AS median, "
        f"quantile_cont(y, 0.75) AS q3 FROM v GROUP BY g), f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, "
        f"q3 + 1.5 * (q3 - q1) AS hf FROM q) ")


def _box_stats_sql(group: str, where: str) -> str:
    return (_box_sql(group, where) +
            f"SELECT f.g AS {group}, f.n, f.q1, f.median, f.q3, least(f.q1, min(v.y) FILTER (WHERE v.y >= f.lf)) "
            f"AS lower_whisker, greatest(f.q3, max(v.y) FILTER (WHERE v.y <= f.hf)) AS upper_whisker, "
            f"count(*) FILTER (WHERE v.y < f.lf OR v.y > f.hf) AS n_outliers FROM f JOIN v USING (g) "
            f"GROUP BY f.g, f.n, f.q1, f.median, f.q3")


def _box_outliers_sql(group: str, where: str) -> str:
    return (
        f"WITH {P.labelled_cte()}, v AS (SELECT {group} AS g, record_id, yield_value AS y FROM ty "
        f"WHERE yield_value IS NOT NULL AND {where}), q AS (SELECT g, quantile_cont(y, 0.25) AS q1, "
        f"quantile_cont(y, 0.75) AS q3 FROM v GROUP BY g), f AS (SELECT g, q1 - 1.5 * (q3 - q1) AS lf, "
        f"q3 + 1.5 * (q3 - q1) AS hf FROM q) SELECT v.g AS {group}, v.record_id, v.y AS yield_value, "
        f"CASE WHEN v.y < f.lf THEN 'low' ELSE 'high' END AS side FROM v JOIN f USING (g) "
        f"WHERE v.y < f.lf OR v.y > f.hf")


YIELD_BOX_BY_STATE_SQL = _box_stats_sql("state", "state IS NOT NULL")
YIELD_BOX_BY_MATURITY_IN_STATE_SQL = _box_stats_sql("maturity_group", "state = 'AR' AND maturity_group IS NOT NULL")
YIELD_OUTLIERS_BY_STATE_SQL = _box_outliers_sql("state", "state IS NOT NULL")
YIELD_OUTLIERS_BY_MATURITY_IN_STATE_SQL = _box_outliers_sql(
    "maturity_group", "state = 'AR' AND maturity_group IS NOT NULL")


def approx_yield_box_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch quartiles of yield per state, with whiskers exact for those quartiles."""
    recs = _yields_by_state(spark, data_dir)
    quart = Q.approx_quantiles(recs, "state", "yield_value").drop("min_value", "max_value")
    return Q.whiskers(recs, "state", "yield_value", quart).drop("n_outliers")


def approx_yield_box_by_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch quartiles of yield per maturity group over all states, exact count and range."""
    recs = yielded_traits(spark, data_dir).where(F.col("maturity_group").isNotNull())
    return (Q.approx_quantiles(recs, "maturity_group", "yield_value")
            .withColumnRenamed("min_value", "min_yield").withColumnRenamed("max_value", "max_yield"))


# ---------------------------------------------------------------- correlations

def season_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations among season-mean weather and yield of valid training records."""
    recs = attach(record_season(spark, data_dir), yields_current(spark, data_dir), cols=["yield_value"])
    return correlation_matrix(recs, [*W, "yield_value"])


def daily_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations among daily weather, day number and day of year."""
    daily = daily_weather(spark, data_dir).withColumn("day_of_year", F.col("day") + 90)
    return correlation_matrix(daily, [*W, "day", "day_of_year"])


def _matrix_sql(cte: str, src: str, cols: list[str]) -> str:
    parts = []
    for a in cols:
        for b in cols:
            parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, regr_count({a}, {b}) AS n_pairs, "
                         f"{P.guarded_corr(a, b)} AS r FROM {src}")
    return f"WITH {cte} " + " UNION ALL ".join(parts)


SEASON_CORRELATION_MATRIX_SQL = _matrix_sql(
    f"{P.weather_valid_cte()}, {P.season_cte()}, {P.yields_cte()}, "
    f"sy AS (SELECT s.*, y.yield_value FROM season s LEFT JOIN y_cur y USING (record_id))",
    "sy", [*W, "yield_value"])
DAILY_CORRELATION_MATRIX_SQL = _matrix_sql(
    f"{P.weather_valid_cte()}, {P.daily_cte()}, dd AS (SELECT *, day + 90 AS day_of_year FROM w_daily)",
    "dd", [*W, "day", "day_of_year"])


def weekly_weather_yield_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season week and variable, the correlation across records of weekly mean and yield.

    All 30 weeks appear for every variable; a week without records has no pairs."""
    weekly = attach(weekly_means(spark, data_dir), yields_current(spark, data_dir), cols=["yield_value"])
    corr = grouped_correlations(weekly, "week", [(v, v, "yield_value") for v in W])
    grid = spark.range(1, 31).select(F.col("id").cast("int").alias("week"),
                                     F.explode(F.array(*[F.lit(v) for v in W])).alias("variable"))
    return grid.join(corr, ["week", "variable"], "left").select(
        "week", "variable", F.coalesce("n_pairs", F.lit(0)).cast("bigint").alias("n_pairs"), "r")


WEEKLY_WEATHER_YIELD_CORRELATION_SQL = (
    f"WITH {P.weather_valid_cte()}, {P.daily_cte()}, {P.yields_cte()}, wk AS (SELECT record_id, "
    f"CAST(least(floor((day - 1) / 7) + 1, 30) AS INTEGER) AS week, "
    f"{', '.join(f'avg({n}) AS {n}' for n in W)} FROM w_daily GROUP BY ALL), "
    f"wy AS (SELECT wk.*, y.yield_value FROM wk LEFT JOIN y_cur y USING (record_id)), "
    f"long AS (UNPIVOT wy ON {_W_SQL} INTO NAME variable VALUE m), "
    f"grid AS (SELECT CAST(w.range AS INTEGER) AS week, v.variable FROM range(1, 31) w, "
    f"(SELECT unnest(['adni', 'ap', 'arh', 'mdni', 'max_sur', 'min_sur', 'avg_sur']) AS variable) v), "
    f"c AS (SELECT week, variable, regr_count(m, yield_value) AS n_pairs, {P.guarded_corr('m', 'yield_value')} AS r "
    f"FROM long GROUP BY week, variable) "
    f"SELECT g.week, g.variable, coalesce(c.n_pairs, 0) AS n_pairs, c.r FROM grid g LEFT JOIN c USING (week, variable)")
