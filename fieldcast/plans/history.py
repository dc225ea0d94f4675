"""What was known about each training record, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldcast.plans import sql_parts as P
from fieldcast.sources.tables import read_table
from fieldcast.sources.traits import typed_traits
from fieldcast.sources.yields import yield_deliveries

TRAITS = ["maturity_group", "genotype_id", "state", "year", "location"]


def known_periods(deliveries: dict[str, DataFrame], key: str = "record_id", at: str = "loaded_at") -> DataFrame:
    """The periods in which nothing known about a key changes, from several logs of deliveries.

    Each log has ``key``, ``at`` and its own columns. At any moment the latest delivery of each
    log counts, null before the first; deliveries of one moment make one change, and one that
    changes no value starts no period. ``valid_to`` is null for a key's last period. Copies are
    merged before the shuffle, and each key's deliveries are read once, in order."""
    logs = []
    for name, log in deliveries.items():
        own = F.struct(*[c for c in log.columns if c not in (key, at)])
        logs.append(log.select(key, at, *[(own if n == name else F.lit(None).cast(_struct_type(other, key, at))).alias(n)
                                          for n, other in deliveries.items()]))
    moments = logs[0]
    for log in logs[1:]:
        moments = moments.unionByName(log)
    moments = moments.groupBy(key, at).agg(*[F.max(n).alias(n) for n in deliveries])
    in_order = Window.partitionBy(key).orderBy(at)
    values = [F.col(f"{n}.{c}") for n, log in deliveries.items() for c in log.columns if c not in (key, at)]
    known = moments.select(key, at, *[F.last(n, ignorenulls=True).over(in_order).alias(n) for n in deliveries])
    known = known.select(key, at, F.struct(*values).alias("known"))
    changes = known.withColumn("before", F.lag("known").over(in_order)).where(~F.col("known").eqNullSafe(F.col("before")))
    return changes.select(key, F.col(at).alias("valid_from"), F.lead(at).over(in_order).alias("valid_to"), "known.*")


def _struct_type(log: DataFrame, key: str, at: str):
    return log.drop(key, at).schema


def record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training record's traits and yield as they were known, period by period, so that the
    training data of any earlier date can be rebuilt."""
    traits = typed_traits(read_table(spark, data_dir, "traits_train")).select("record_id", "loaded_at", *TRAITS)
    yields = yield_deliveries(read_table(spark, data_dir, "yield_train")).select("record_id", "loaded_at", "yield_value")
    return known_periods({"traits": traits, "yields": yields})


def as_of(history: DataFrame, moment) -> DataFrame:
    """The rows of a history that were valid at a moment, one for each record known by then."""
    at = F.lit(moment)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


_KNOWN = [*TRAITS, "yield_value"]
RECORD_HISTORY_SQL = (
    f"WITH m AS (SELECT DISTINCT record_id, loaded_at FROM traits_train UNION SELECT DISTINCT record_id, loaded_at FROM yield_train), "
    f"t AS (SELECT DISTINCT record_id, loaded_at, {P.parse_int('maturity_group')} AS maturity_group, {P.parse_int('genotype_id')} AS genotype_id, "
    f"{P.strip_quotes('state')} AS state, {P.parse_int('year')} AS year, {P.trim_ws('location')} AS location FROM traits_train), "
    f"y AS (SELECT DISTINCT record_id, loaded_at, CASE WHEN isnan(yield_value) THEN NULL ELSE yield_value END AS yield_value FROM yield_train), "
    f"k AS (SELECT m.record_id, m.loaded_at, {', '.join(_KNOWN)} FROM m ASOF LEFT JOIN t ON t.record_id = m.record_id AND t.loaded_at <= m.loaded_at "
    f"ASOF LEFT JOIN y ON y.record_id = m.record_id AND y.loaded_at <= m.loaded_at), "
    f"c AS (SELECT *, row_number() OVER w AS place, {', '.join(f'lag({c}) OVER w AS b_{c}' for c in _KNOWN)} FROM k "
    f"WINDOW w AS (PARTITION BY record_id ORDER BY loaded_at)) "
    f"SELECT record_id, loaded_at AS valid_from, lead(loaded_at) OVER (PARTITION BY record_id ORDER BY loaded_at) AS valid_to, {', '.join(_KNOWN)} "
    f"FROM c WHERE place = 1 OR {' OR '.join(f'{c} IS DISTINCT FROM b_{c}' for c in _KNOWN)}")
