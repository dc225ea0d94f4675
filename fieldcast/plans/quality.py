"""Data-quality reports: panel shape, record coverage across inputs, re-deliveries, series
completeness, unknown genotypes and categories seen only at scoring."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcast.functions import series as S
from fieldcast.operators.panel import attach
from fieldcast.plans import sql_parts as P
from fieldcast.plans.common import both_datasets, clusters, traits_current, weather_current, yields_current
from fieldcast.sources.tables import DATASET_TABLES, latest_rows, read_table

RAW_TABLES = ["weather_train", "weather_test", "traits_train", "traits_test", "yield_train"]


def panel_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset: stored rows, records, valid records, daily rows, shortest and longest valid
    series and full-season series."""
    def build(spark, data_dir, ds):
        raw = read_table(spark, data_dir, DATASET_TABLES[ds]["weather"])
        checked = raw.select("record_id", "loaded_at", F.struct(
            S.is_valid("series").alias("valid"), F.size("series").alias("n")).alias("shape"))
        per_record = checked.groupBy("record_id").agg(
            F.count(F.lit(1)).alias("n_rows"), F.max_by("shape", "loaded_at").alias("cur"))
        rec = per_record.select("n_rows", "cur.valid", "cur.n")
        valid_n = F.when(F.col("valid"), F.col("n"))
        return rec.agg(
            F.sum("n_rows").cast("bigint").alias("n_raw_rows"), F.count(F.lit(1)).alias("n_records"),
            F.count(F.when(F.col("valid"), 1)).alias("n_valid"),
            F.coalesce(F.sum(valid_n), F.lit(0)).cast("bigint").alias("n_daily_rows"),
            F.min(valid_n).cast("int").alias("min_days"), F.max(valid_n).cast("int").alias("max_days"),
            F.count(F.when(F.col("valid") & (F.col("n") == S.SEASON_DAYS), 1)).alias("n_full"))
    return both_datasets(build, spark, data_dir)


def _shape_sql(table: str, ds: str) -> str:
    v = P.valid_series()
    return (f"SELECT '{ds}' AS dataset, (SELECT count(*) FROM {table}) AS n_raw_rows, count(*) AS n_records, "
            f"count(*) FILTER (WHERE {v}) AS n_valid, coalesce(sum(len(series)) FILTER (WHERE {v}), 0) AS n_daily_rows, "
            f"CAST(min(len(series)) FILTER (WHERE {v}) AS INTEGER) AS min_days, "
            f"CAST(max(len(series)) FILTER (WHERE {v}) AS INTEGER) AS max_days, "
            f"count(*) FILTER (WHERE {v} AND len(series) = 214) AS n_full FROM {P.latest(table)} c")


PANEL_SHAPE_SQL = f"{_shape_sql('weather_train', 'train')} UNION ALL {_shape_sql('weather_test', 'test')}"


def record_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every record id of a dataset, which inputs exist and whether it is fully labelled.

    Presence flags from each table are appended and reduced by one aggregation per record,
    rather than chained outer joins."""
    def build(spark, data_dir, ds):
        tables = DATASET_TABLES[ds]
        false = F.lit(False)
        w = weather_current(spark, data_dir, ds).select(
            "record_id", F.lit(True).alias("has_weather"), F.col("reason").isNull().alias("valid_weather"),
            false.alias("has_traits"), false.alias("has_yield"), false.alias("yield_known"))
        t = read_table(spark, data_dir, tables["traits"]).select(
            "record_id", false.alias("has_weather"), false.alias("valid_weather"), F.lit(True).alias("has_traits"),
            false.alias("has_yield"), false.alias("yield_known"))
        parts = [w, t]
        if "yield" in tables:
            parts.append(yields_current(spark, data_dir).select(
                "record_id", false.alias("has_weather"), false.alias("valid_weather"), false.alias("has_traits"),
                F.lit(True).alias("has_yield"), F.col("yield_value").isNotNull().alias("yield_known")))
        flags = ["has_weather", "valid_weather", "has_traits", "has_yield", "yield_known"]
        merged = reduce(DataFrame.unionByName, parts).groupBy("record_id").agg(
            *[F.bool_or(c).alias(c) for c in flags])
        return merged.select(
            "record_id", "has_weather", "valid_weather", "has_traits", "has_yield",
            (F.col("valid_weather") & F.col("has_traits") & F.col("yield_known")).alias("labelled"))
    return both_datasets(build, spark, data_dir)


RECORD_COVERAGE_SQL = (
    f"WITH wtr AS (SELECT record_id, {P.valid_series()} AS v FROM {P.latest('weather_train')} a), "
    f"wte AS (SELECT record_id, {P.valid_series()} AS v FROM {P.latest('weather_test')} b), {P.yields_cte()}, "
    f"ids AS (SELECT 'train' AS dataset, record_id FROM weather_train UNION SELECT 'train', record_id FROM traits_train "
    f"UNION SELECT 'train', record_id FROM yield_train UNION SELECT 'test', record_id FROM weather_test "
    f"UNION SELECT 'test', record_id FROM traits_test) "
    f"SELECT i.dataset, i.record_id, "
    f"CASE WHEN i.dataset = 'train' THEN i.record_id IN (SELECT record_id FROM wtr) "
    f"ELSE i.record_id IN (SELECT record_id FROM wte) END AS has_weather, "
    f"coalesce(CASE WHEN i.dataset = 'train' THEN (SELECT v FROM wtr WHERE wtr.record_id = i.record_id) "
    f"ELSE (SELECT v FROM wte WHERE wte.record_id = i.record_id) END, false) AS valid_weather, "
    f"CASE WHEN i.dataset = 'train' THEN i.record_id IN (SELECT record_id FROM traits_train) "
    f"ELSE i.record_id IN (SELECT record_id FROM traits_test) END AS has_traits, "
    f"(i.dataset = 'train' AND i.record_id IN (SELECT record_id FROM y_cur)) AS has_yield, "
    f"(coalesce(CASE WHEN i.dataset = 'train' THEN (SELECT v FROM wtr WHERE wtr.record_id = i.record_id) END, false) "
    f"AND i.record_id IN (SELECT record_id FROM traits_train) AND i.dataset = 'train' "
    f"AND coalesce((SELECT yield_value IS NOT NULL FROM y_cur WHERE y_cur.record_id = i.record_id), false)) AS labelled "
    f"FROM ids i")


def content_digest(df: DataFrame, cols: list[str]) -> Column:
    """SHA-256 of the named columns' JSON text, in which nulls, NaN and nesting stay distinct.
    Negative zero counts as zero."""
    def plain(v):
        return F.when(v == 0, F.lit(0.0)).otherwise(v)

    def value(c):
        kind = df.schema[c].dataType.simpleString()
        if kind == "double":
            return plain(F.col(c)).alias(c)
        if kind == "array<array<double>>":
            return F.transform(c, lambda day: F.transform(day, plain)).alias(c)
        return F.col(c)
    return F.sha2(F.to_json(F.struct(*[value(c) for c in cols])), 256)


def redelivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records stored more than once in a raw table: rows, distinct deliveries, distinct
    contents and the first and last delivery time.

    Contents are compared by a digest taken on each row. Rows equal in record and delivery
    time are copies of one delivery, so they are counted together first and what remains is
    one short row per delivery."""
    parts = []
    for name in RAW_TABLES:
        raw = read_table(spark, data_dir, name)
        content = [c for c in raw.columns if c not in ("record_id", "loaded_at")]
        digests = raw.select("record_id", "loaded_at", content_digest(raw, content).alias("digest"))
        deliveries = digests.groupBy("record_id", "loaded_at").agg(
            F.count(F.lit(1)).alias("n_copies"), F.min("digest").alias("digest"))
        parts.append(deliveries.groupBy("record_id").agg(
            F.sum("n_copies").alias("n_rows"), F.count("loaded_at").alias("n_deliveries"),
            F.countDistinct("digest").alias("n_versions"),
            F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"),
        ).where(F.col("n_rows") > 1).select(F.lit(name).alias("source"), "*"))
    return reduce(DataFrame.unionByName, parts)


def _redelivered_sql(table: str, content: str) -> str:
    return (f"SELECT '{table}' AS source, record_id, count(*) AS n_rows, count(DISTINCT loaded_at) AS n_deliveries, "
            f"count(DISTINCT {content}) AS n_versions, min(loaded_at) AS first_loaded_at, "
            f"max(loaded_at) AS last_loaded_at FROM {table} GROUP BY record_id HAVING count(*) > 1")


REDELIVERED_RECORDS_SQL = " UNION ALL ".join([
    _redelivered_sql("weather_train", "struct_pack(series)"),
    _redelivered_sql("weather_test", "struct_pack(series)"),
    _redelivered_sql("traits_train", "struct_pack(maturity_group, genotype_id, state, year, location)"),
    _redelivered_sql("traits_test", "struct_pack(maturity_group, genotype_id, state, year, location)"),
    _redelivered_sql("yield_train", "struct_pack(yield_value)"),
])


def weather_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record, the completeness of its current weather series, valid or not.

    Counts come from higher-order functions over the stored series; a null series has no row."""
    width = len(S.WEATHER_VARIABLES)

    def build(spark, data_dir, ds):
        raw = read_table(spark, data_dir, DATASET_TABLES[ds]["weather"])
        s = F.col("series")
        days = F.filter(s, lambda d: d.isNotNull())

        def missing_at(i):
            return F.size(F.filter(days, lambda d: F.get(d, i).isNull() | F.isnan(F.get(d, i)))).cast("int")

        values = F.flatten(days)
        report = raw.select(
            "record_id", "loaded_at", s.isNotNull().alias("has_series"),
            F.size(s).cast("int").alias("n_days"),
            S.count_days(s, lambda d: d.isNull()).alias("n_null_days"),
            S.count_days(s, lambda d: d.isNotNull() & (F.size(d) != width)).alias("n_bad_width"),
            F.size(F.filter(values, lambda v: F.isnan(v))).cast("int").alias("n_nan"),
            F.size(F.filter(values, lambda v: v.isNull())).cast("int").alias("n_null_values"),
            F.array(*[missing_at(i) for i in range(width)]).alias("missing_by_variable"),
        )
        complete = ((F.col("n_days") == S.SEASON_DAYS) & (F.col("n_null_days") == 0) & (F.col("n_bad_width") == 0)
                    & (F.col("n_nan") == 0) & (F.col("n_null_values") == 0)
                    & F.forall("missing_by_variable", lambda m: m == 0))
        current = latest_rows(report).where("has_series").drop("has_series", "loaded_at")
        return current.withColumn("complete", complete)
    return both_datasets(build, spark, data_dir)


def _quality_sql(table: str, ds: str) -> str:
    days = "list_filter(series, lambda d: d IS NOT NULL)"
    vals = f"flatten({days})"
    miss = ", ".join(
        f"CAST(len(list_filter({days}, lambda d: d[{i + 1}] IS NULL OR isnan(d[{i + 1}]))) AS INTEGER)"
        for i in range(7))
    return (f"SELECT '{ds}' AS dataset, record_id, CAST(len(series) AS INTEGER) AS n_days, "
            f"CAST(len(list_filter(series, lambda d: d IS NULL)) AS INTEGER) AS n_null_days, "
            f"CAST(len(list_filter({days}, lambda d: len(d) <> 7)) AS INTEGER) AS n_bad_width, "
            f"CAST(len(list_filter({vals}, lambda v: isnan(v))) AS INTEGER) AS n_nan, "
            f"CAST(len(list_filter({vals}, lambda v: v IS NULL)) AS INTEGER) AS n_null_values, "
            f"[{miss}] AS missing_by_variable FROM {P.latest(table)} c WHERE series IS NOT NULL")


WEATHER_QUALITY_REPORT_SQL = (
    f"WITH q AS ({_quality_sql('weather_train', 'train')} UNION ALL {_quality_sql('weather_test', 'test')}) "
    f"SELECT *, (n_days = 214 AND n_null_days = 0 AND n_bad_width = 0 AND n_nan = 0 AND n_null_values = 0 "
    f"AND list_bool_and(list_transform(missing_by_variable, lambda m: m = 0))) AS complete FROM q")


def genotype_cluster_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pedigree cluster of every training and test record's genotype, null when unknown."""
    dims = clusters(spark, data_dir)

    def build(spark, data_dir, ds):
        return attach(traits_current(spark, data_dir, ds).select("record_id", "genotype_id"), dims, key="genotype_id")
    return both_datasets(build, spark, data_dir).select("dataset", "record_id", "genotype_id", "cluster")


def _typed_both_sql() -> str:
    return (f"{P.traits_cte('traits_train', 'ttr')}, {P.traits_cte('traits_test', 'tte')}, "
            f"tb AS (SELECT 'train' AS dataset, * FROM ttr UNION ALL SELECT 'test' AS dataset, * FROM tte)")


GENOTYPE_CLUSTER_LOOKUP_SQL = (
    f"WITH {_typed_both_sql()} SELECT tb.dataset, tb.record_id, tb.genotype_id, g.cluster FROM tb "
    f"LEFT JOIN genotype_cluster g USING (genotype_id)")


def unknown_genotypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genotypes of records without a pedigree cluster, with the reason and record counts."""
    dims = clusters(spark, data_dir).select("genotype_id", F.lit(True).alias("_known"), "cluster")

    def build(spark, data_dir, ds):
        return traits_current(spark, data_dir, ds).select("genotype_id")
    recs = attach(both_datasets(build, spark, data_dir), dims, key="genotype_id")
    reason = (F.when(F.col("genotype_id").isNull(), F.lit("unparsed"))
              .when(F.col("_known").isNull(), F.lit("absent"))
              .when(F.col("cluster").isNull(), F.lit("no_cluster")))
    return (recs.select("dataset", "genotype_id", reason.alias("reason")).where(F.col("reason").isNotNull())
            .groupBy("dataset", "genotype_id", "reason").agg(F.count(F.lit(1)).alias("n_records")))


UNKNOWN_GENOTYPES_SQL = (
    f"WITH {_typed_both_sql()}, r AS (SELECT tb.dataset, tb.genotype_id, CASE WHEN tb.genotype_id IS NULL THEN "
    f"'unparsed' WHEN g.genotype_id IS NULL THEN 'absent' WHEN g.cluster IS NULL THEN 'no_cluster' END AS reason "
    f"FROM tb LEFT JOIN genotype_cluster g USING (genotype_id)) SELECT dataset, genotype_id, reason, "
    f"count(*) AS n_records FROM r WHERE reason IS NOT NULL GROUP BY ALL")


def _attribute_values(df: DataFrame) -> DataFrame:
    pairs = F.array(
        F.struct(F.lit("state").alias("attribute"), F.col("state").alias("value")),
        F.struct(F.lit("maturity_group").alias("attribute"), F.col("maturity_group").cast("string").alias("value")),
        F.struct(F.lit("genotype_id").alias("attribute"), F.col("genotype_id").cast("string").alias("value")))
    return df.select(F.explode(pairs).alias("p")).select("p.*").where(F.col("value").isNotNull())


def unseen_scoring_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of state, maturity group and genotype present in test records but in no
    training record, with the number of test records holding them."""
    test = _attribute_values(traits_current(spark, data_dir, "test"))
    seen = _attribute_values(traits_current(spark, data_dir, "train")).distinct()
    counts = test.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("n_test_records"))
    return counts.join(seen, ["attribute", "value"], "left_anti")


def _values_sql(src: str) -> str:
    return (f"SELECT 'state' AS attribute, state AS value FROM {src} UNION ALL "
            f"SELECT 'maturity_group', CAST(maturity_group AS VARCHAR) FROM {src} UNION ALL "
            f"SELECT 'genotype_id', CAST(genotype_id AS VARCHAR) FROM {src}")


UNSEEN_SCORING_CATEGORIES_SQL = (
    f"WITH {P.traits_cte('traits_train', 'ttr')}, {P.traits_cte('traits_test', 'tte')}, "
    f"a AS ({_values_sql('tte')}), b AS ({_values_sql('ttr')}) SELECT attribute, value, count(*) AS n_test_records "
    f"FROM a WHERE value IS NOT NULL AND (attribute, value) NOT IN (SELECT (attribute, value) FROM b "
    f"WHERE value IS NOT NULL) GROUP BY ALL")
