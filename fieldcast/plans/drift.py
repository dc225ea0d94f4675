"""How far the scoring records have moved from the training records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcast.functions.series import WEATHER_VARIABLES, day_value
from fieldcast.operators.panel import attach
from fieldcast.operators.positions import global_prefix
from fieldcast.plans import sql_parts as P
from fieldcast.plans.common import clusters, traits_current, weather_valid
from fieldcast.session import write_table

# Traits compared as numbers, and those compared as names.
NUMBERS, NAMES = ["maturity_group", "year"], ["state", "cluster"]


def _values(spark: SparkSession, data_dir: str, dataset: str) -> list[DataFrame]:
    """``feature`` and ``value`` of a dataset: numbers first, then names."""
    days = weather_valid(spark, data_dir, dataset).select(F.explode("series").alias("day"))
    weather = F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), day_value(F.col("day"), i).alias("value"))
                                 for i, c in enumerate(WEATHER_VARIABLES)]))
    traits = attach(traits_current(spark, data_dir, dataset), clusters(spark, data_dir), key="genotype_id")
    numbers, names = (traits.select(F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast(kind).alias("value")) for c in cols])))
                      for cols, kind in ((NUMBERS, "double"), (NAMES, "string")))
    return [days.select(weather).union(numbers), names]


def _shares(train: DataFrame, test: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per feature and value, ``apart``: its share of the training less that of the test values;
    and the counts (feature, n_train, n_test). Both shares of a feature without values are null."""
    both = train.withColumn("side", F.lit(1)).union(test.withColumn("side", F.lit(0))).where("value is not null")
    counts = write_table(both.groupBy("feature", "value").agg(F.sum("side").alias("train"), F.sum(1 - F.col("side")).alias("test")), "value-counts")
    totals = counts.groupBy("feature").agg(F.sum("train").alias("n_train"), F.sum("test").alias("n_test"))
    apart = F.try_divide("train", "n_train") - F.try_divide("test", "n_test")
    return counts.join(F.broadcast(totals), "feature").select("feature", "value", apart.alias("apart")), totals


def scoring_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature, how many training and scoring values there are and how far apart they lie: 0
    for equal shares, 1 for values that never meet, null where a side has none.

    For names it is half the sum of all differences between shares. For numbers it is the largest
    difference between the shares of values up to any number: a running sum over all distinct
    values in order. Each feature's differences add up to nothing, so one sum runs through all."""
    sides = zip(*(_values(spark, data_dir, dataset) for dataset in ("train", "test")))
    (numbers, n_numbers), (names, n_names) = (_shares(*pair) for pair in sides)
    sums, _ = global_prefix(numbers.where("apart is not null"), ["feature", "value"], "apart", "before", kind="double")
    far = sums.groupBy("feature").agg(F.max(F.abs(F.col("before") + F.col("apart"))).alias("distance"))
    far = far.union(names.groupBy("feature").agg((F.sum(F.abs("apart")) / 2).alias("distance")))
    features = spark.range(1).select(F.explode(F.array(*map(F.lit, [*WEATHER_VARIABLES, *NUMBERS, *NAMES]))).alias("feature"))
    out = features.join(n_numbers.union(n_names), "feature", "left").join(far, "feature", "left")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return out.select("feature", count("n_train").alias("n_train"), count("n_test").alias("n_test"),
                      F.when((F.col("n_train") > 0) & (F.col("n_test") > 0), F.col("distance")).alias("distance"))


def _feature_sql(feature: str) -> str:
    source = "d" if feature in WEATHER_VARIABLES else "t"
    sides = ", ".join(f"x{i} AS (SELECT {feature} AS v FROM {source}{i} WHERE {feature} IS NOT NULL)" for i in (1, 2))
    up_to = "abs((SELECT count(*) FROM x1 WHERE v {0} k.v) / n1 - (SELECT count(*) FROM x2 WHERE v {0} k.v) / n2)"
    distance = f"sum({up_to.format('=')}) / 2" if feature in NAMES else f"max({up_to.format('<=')})"
    return (f"SELECT * FROM (WITH {sides}, n AS (SELECT (SELECT count(*) FROM x1) AS n1, (SELECT count(*) FROM x2) AS n2), "
            f"k AS (SELECT v FROM x1 UNION SELECT v FROM x2) SELECT '{feature}' AS feature, any_value(n1) AS n_train, any_value(n2) AS n_test, "
            f"CASE WHEN any_value(n1) > 0 AND any_value(n2) > 0 THEN {distance} END AS distance FROM k, n)")


SCORING_DRIFT_SQL = (
    "WITH " + ", ".join(f"{P.weather_valid_cte(f'weather_{ds}', f'w{i}')}, {P.daily_cte(f'w{i}', f'd{i}')}, {P.traits_cte(f'traits_{ds}', f'r{i}')}, "
                        f"t{i} AS (SELECT r{i}.*, g.cluster FROM r{i} LEFT JOIN genotype_cluster g USING (genotype_id))"
                        for i, ds in ((1, "train"), (2, "test"))) + " "
    + " UNION ALL ".join(_feature_sql(c) for c in [*WEATHER_VARIABLES, *NUMBERS, *NAMES]))
