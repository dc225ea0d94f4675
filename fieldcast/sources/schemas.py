"""Declared schemas of the raw landed tables and the fixed dimensions."""

from __future__ import annotations

from pyspark.sql import types as T

WEATHER_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("series", T.ArrayType(T.ArrayType(T.DoubleType()))),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

TRAITS_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("maturity_group", T.StringType()),
    T.StructField("genotype_id", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("year", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

YIELD_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("yield_value", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

CLUSTER_SCHEMA = T.StructType([
    T.StructField("genotype_id", T.IntegerType()),
    T.StructField("cluster", T.IntegerType()),
])

STATION_SCHEMA = T.StructType([
    T.StructField("location", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

# Each landed table with its schema. Training and test sets are separate tables whose record
# numbers overlap but name different records.
TABLE_SCHEMAS = {
    "weather_train": WEATHER_SCHEMA,
    "weather_test": WEATHER_SCHEMA,
    "traits_train": TRAITS_SCHEMA,
    "traits_test": TRAITS_SCHEMA,
    "yield_train": YIELD_SCHEMA,
    "genotype_cluster": CLUSTER_SCHEMA,
    "stations": STATION_SCHEMA,
}
