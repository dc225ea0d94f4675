"""Streaming jobs: weather, trait and yield deliveries landed as they arrive, season means kept
current and the labelled daily table.

Each job reads raw tables as file streams with declared schemas, reduces every delivery to
what the job needs and appends it through Spark's own file sink, whose log makes a restart
neither lose nor repeat rows. A record's current state is the delivery with the greatest
``loaded_at``, picked when the table is read, so arrival order, late rows, exact repeats and
the size of any micro-batch do not change the result, and no batch rewrites earlier rows."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcast.functions.series import WEATHER_VARIABLES
from fieldcast.model.linear import LinearModel
from fieldcast.plans.common import clusters
from fieldcast.plans.explore import SEASON_MEANS_SQL
from fieldcast.plans.ingest import (INGEST_TRAITS_SQL, INGEST_WEATHER_SERIES_SQL, INGEST_YIELDS_SQL,
                                    LANDED_WEATHER_COLUMNS, WEATHER_REJECT_COLUMNS)
from fieldcast.plans.forecast import fit_record_model
from fieldcast.plans.tables import PREPARE_TRAINING_TABLE_SQL, TRAINING_COLUMNS, label_records, training_days
from fieldcast.session import fresh_path, write_table
from fieldcast.sources.schemas import TABLE_SCHEMAS
from fieldcast.sources.tables import DATASET_TABLES, latest_rows, table_path
from fieldcast.sources.traits import typed_traits
from fieldcast.sources.weather import (checked_weather, current_season, landed_weather, season_deliveries,
                                       weather_rejects)
from fieldcast.sources.yields import yield_deliveries

DATASET_KEYS = ["dataset", "record_id"]

# Once all rows are consumed, each stream's target equals the batch job over whole tables.
STREAM_WEATHER_INGEST_SQL = INGEST_WEATHER_SERIES_SQL
STREAM_TRAIT_UPSERT_SQL = INGEST_TRAITS_SQL
STREAM_YIELD_UPSERT_SQL = INGEST_YIELDS_SQL
STREAM_SEASON_MEANS_SQL = SEASON_MEANS_SQL
STREAM_DAILY_TABLE_SQL = PREPARE_TRAINING_TABLE_SQL


def _file_system(spark: SparkSession, path: str):
    """The storage that a path lies on, and the path, as Spark sees them."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _file_system(spark, path)
    return fs.exists(p)


def source_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Stream location of a landed table: its folder, or the single file through an
    exact-match pattern, since file streams read folders."""
    path = table_path(data_dir, name)
    fs, p = _file_system(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return path
    head, _, tail = path.rpartition("/")
    return f"{head}/{{{tail}}}"


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def land_stream(deliveries: DataFrame, root: str, name: str) -> DataFrame:
    """Append all available deliveries to the table ``name`` under ``root`` and return the whole
    table. A restart passes the same ``root`` and continues after the last finished batch."""
    path = f"{root}/{name}"
    query = (deliveries.writeStream.format("parquet").option("path", path)
             .option("checkpointLocation", f"{root}/_checkpoint_{name}").trigger(availableNow=True).start())
    query.awaitTermination()
    return deliveries.sparkSession.read.schema(deliveries.schema).parquet(path)


def _one_stream(spark, data_dir, name, max_files, paths) -> DataFrame:
    return read_stream(spark, (paths or {}).get(name) or source_path(spark, data_dir, name), name, max_files)


def _tagged_streams(spark, data_dir, kind, max_files, paths) -> DataFrame:
    """Training and test deliveries of one kind as one stream with a ``dataset`` tag."""
    return reduce(DataFrame.unionByName, [
        _one_stream(spark, data_dir, names[kind], max_files, paths).withColumn("dataset", F.lit(ds))
        for ds, names in DATASET_TABLES.items()])


def land_weather_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                        max_files_per_trigger: int | None = None,
                        paths: dict | None = None) -> tuple[DataFrame, DataFrame]:
    """Land weather deliveries of both datasets; returns the valid current series and the
    quarantine, records whose current delivery fails validation with the first failed rule."""
    stream = _tagged_streams(spark, data_dir, "weather", max_files_per_trigger, paths)
    landed = land_stream(checked_weather(stream, DATASET_KEYS), root or fresh_path(spark, "weather_stream"), "weather")
    current = latest_rows(landed, DATASET_KEYS)
    return (landed_weather(current, DATASET_KEYS).select(*LANDED_WEATHER_COLUMNS),
            weather_rejects(current, DATASET_KEYS).select(*WEATHER_REJECT_COLUMNS))


def stream_weather_ingest(spark: SparkSession, data_dir: str, root: str | None = None,
                          max_files_per_trigger: int | None = None, paths: dict | None = None) -> DataFrame:
    """Valid current weather series of both datasets once all available input is consumed."""
    return land_weather_stream(spark, data_dir, root, max_files_per_trigger, paths)[0]


def stream_trait_upsert(spark: SparkSession, data_dir: str, root: str | None = None,
                        max_files_per_trigger: int | None = None, paths: dict | None = None) -> DataFrame:
    """Typed current traits of both datasets; a later delivery replaces an earlier one."""
    stream = _tagged_streams(spark, data_dir, "traits", max_files_per_trigger, paths)
    landed = land_stream(typed_traits(stream, DATASET_KEYS), root or fresh_path(spark, "traits_stream"), "traits")
    return latest_rows(landed, DATASET_KEYS)


def stream_yield_upsert(spark: SparkSession, data_dir: str, root: str | None = None,
                        max_files_per_trigger: int | None = None, paths: dict | None = None) -> DataFrame:
    """Current yields of the training records; corrections replace values."""
    stream = _one_stream(spark, data_dir, "yield_train", max_files_per_trigger, paths)
    return latest_rows(land_stream(yield_deliveries(stream), root or fresh_path(spark, "yield_stream"), "yield"))


def stream_season_means(spark: SparkSession, data_dir: str, root: str | None = None,
                        max_files_per_trigger: int | None = None, paths: dict | None = None) -> DataFrame:
    """Season-mean weather per record, from its latest delivery only, so no record counts
    twice. Each delivery is stored as its means; no series is kept."""
    stream = _one_stream(spark, data_dir, "weather_train", max_files_per_trigger, paths)
    return current_season(land_stream(season_deliveries(stream), root or fresh_path(spark, "season_stream"), "season"))


# Partitions of the daily table. A changed record has its own partition rebuilt and no other, so
# a larger table wants more of them. A table keeps the number it was begun with.
DAILY_BUCKETS = 64


def _rebuild_changed(path: str, weather: DataFrame, traits: DataFrame, yields: DataFrame, dims: DataFrame, buckets: int) -> DataFrame:
    """Bring the daily table at ``path`` up to date with all landed deliveries and return it.

    The table remembers from which deliveries each record was built. Records for which these are
    no longer the current ones are found by delivery times alone, and the partitions they lie in
    are written anew. So a run that was cut off anywhere is made good by the next one."""
    spark = weather.sparkSession
    bucket = F.pmod(F.xxhash64("record_id"), F.lit(buckets)).cast("int")

    def times(log: DataFrame, name: str, *rest) -> DataFrame:
        return latest_rows(log.select("record_id", "loaded_at", *rest)).withColumnRenamed("loaded_at", name)

    now = (times(weather, "weather_at", "reason").where(F.col("reason").isNull())
           .join(times(traits, "traits_at"), "record_id", "left").join(times(yields, "yield_at"), "record_id", "left")
           .select("record_id", F.struct("weather_at", "traits_at", "yield_at").alias("built_from")))
    changed = now
    if _exists(spark, path):
        before = spark.read.parquet(path).where("day = 1").select("record_id", F.col("built_from").alias("before"))
        changed = now.join(before, "record_id", "full").where(~F.col("built_from").eqNullSafe(F.col("before")))
    touched = [r[0] for r in changed.select(bucket.alias("bucket")).distinct().collect()]  # at most ``buckets``
    if touched:
        weather, traits, yields = (latest_rows(log.where(bucket.isin(touched))) for log in (weather, traits, yields))
        recs = label_records(landed_weather(weather), traits, yields, dims).join(now, "record_id")
        days = training_days(recs, ["built_from"]).withColumn("bucket", bucket)
        # A row without a record holds the place of a partition whose last record is gone.
        holders = spark.createDataFrame([(b,) for b in touched], "bucket int")
        (days.unionByName(holders, allowMissingColumns=True).repartition("bucket").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path))
    return spark.read.parquet(path).where(F.col("record_id").isNotNull())


def stream_daily_table(spark: SparkSession, data_dir: str, root: str | None = None,
                       max_files_per_trigger: int | None = None, paths: dict | None = None,
                       buckets: int = DAILY_BUCKETS) -> DataFrame:
    """The labelled daily training table of all weather, trait and yield deliveries so far.

    The three inputs land independently, in any order. Then the days of records with a new
    current delivery are rebuilt, so no stale or doubled day remains."""
    root = root or fresh_path(spark, "daily_stream")

    def landed(name, reduced, table):
        return land_stream(reduced(_one_stream(spark, data_dir, name, max_files_per_trigger, paths)), root, table)

    table = _rebuild_changed(f"{root}/daily_{buckets}", landed("weather_train", checked_weather, "weather"),
                             landed("traits_train", typed_traits, "traits"), landed("yield_train", yield_deliveries, "yield"),
                             clusters(spark, data_dir), buckets)
    return table.select(*TRAINING_COLUMNS)


def stream_yield_scoring(spark: SparkSession, data_dir: str, model_folder: str | None = None, root: str | None = None,
                         max_files_per_trigger: int | None = None, paths: dict | None = None) -> DataFrame:
    """A yield for every scoring record that has arrived with both weather and traits, by a saved
    model; ``inputs_at`` is when the later of the two was delivered.

    Without ``model_folder`` a model is fitted on the training tables and saved under ``root``
    before the streams first start; restarts load it. Deliveries land reduced to the model's inputs. A later one replaces a record's
    prediction; malformed weather counts as missing. The predictions are written as a table."""
    root = root or fresh_path(spark, "yield_scoring")
    if model_folder is None:
        model_folder = f"{root}/model"
        if not _exists(spark, f"{model_folder}/_SUCCESS"):
            fit_record_model(spark, data_dir, model_folder)
    model = LinearModel.load(spark, model_folder)
    weather = season_deliveries(_one_stream(spark, data_dir, "weather_test", max_files_per_trigger, paths))
    means = [F.when(F.col("reason").isNull(), F.col(c)).alias(c) for c in WEATHER_VARIABLES]
    weather = latest_rows(land_stream(weather.select("record_id", "loaded_at", *means), root, "weather"))
    traits = typed_traits(_one_stream(spark, data_dir, "traits_test", max_files_per_trigger, paths))
    traits = latest_rows(land_stream(traits, root, "traits"))
    recs = weather.withColumnRenamed("loaded_at", "weather_at").join(traits, "record_id")
    recs = recs.join(clusters(spark, data_dir), "genotype_id", "left").withColumn("inputs_at", F.greatest("weather_at", "loaded_at"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column("record_id"), batch.column("inputs_at"), pa.array(model.predict(batch))],
                                                 names=["record_id", "inputs_at", "prediction"])

    scored = model.inputs.select(recs, "record_id", "inputs_at").mapInArrow(
        predict, "record_id bigint, inputs_at timestamp_ntz, prediction double")
    return write_table(scored, "predictions", root)
