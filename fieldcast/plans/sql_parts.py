"""DuckDB SQL building blocks for the reference SQL kept beside the jobs.

Each job's reference SQL restates what the job returns over the raw tables, registered as
views under their own names, so tests can compare the Spark result with an independent
engine."""

from __future__ import annotations

# A decimal number: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
WEATHER_NAMES = ["adni", "ap", "arh", "mdni", "max_sur", "min_sur", "avg_sur"]


def latest(table: str, keys: str = "record_id") -> str:
    """Each key's row with the greatest loaded_at."""
    return (f"(SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY {keys} "
            f"ORDER BY loaded_at DESC) AS _rn FROM {table}) WHERE _rn = 1)")


def trim_ws(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def parse_int(x: str) -> str:
    t = trim_ws(x)
    return (f"TRY_CAST(trunc(CASE WHEN regexp_matches({t}, '{DECIMAL_RE}') "
            f"THEN TRY_CAST({t} AS DOUBLE) END) AS INTEGER)")


def strip_quotes(x: str) -> str:
    return trim_ws(f"replace({x}, '\"', '')")


def clean_series(x: str = "series") -> str:
    return f"list_transform({x}, lambda d: list_transform(d, lambda v: CASE WHEN isnan(v) THEN NULL ELSE v END))"


def valid_series(x: str = "series") -> str:
    return (f"({x} IS NOT NULL AND len({x}) BETWEEN 1 AND 214 AND "
            f"list_bool_and(list_transform({x}, lambda d: d IS NULL OR len(d) = 7)))")


def weather_valid_cte(table: str = "weather_train", name: str = "w_valid") -> str:
    return (f"{name} AS (SELECT record_id, CAST(len(series) AS INTEGER) AS n_days, "
            f"{clean_series()} AS series, loaded_at FROM {latest(table)} c WHERE {valid_series()})")


def daily_cte(src: str = "w_valid", name: str = "w_daily") -> str:
    values = ", ".join(f"series[i][{k + 1}] AS {n}" for k, n in enumerate(WEATHER_NAMES))
    return (f"{name} AS (SELECT record_id, CAST(i AS INTEGER) AS day, {values} "
            f"FROM {src}, range(1, n_days + 1) t(i))")


def season_cte(src: str = "w_valid", name: str = "season") -> str:
    means = ", ".join(f"avg(series[i][{k + 1}]) AS {n}" for k, n in enumerate(WEATHER_NAMES))
    return (f"{name} AS (SELECT record_id, n_days, {means} "
            f"FROM {src}, range(1, n_days + 1) t(i) GROUP BY record_id, n_days)")


def traits_cte(table: str = "traits_train", name: str = "t_typed") -> str:
    return (f"{name} AS (SELECT record_id, {parse_int('maturity_group')} AS maturity_group, "
            f"{parse_int('genotype_id')} AS genotype_id, {strip_quotes('state')} AS state, "
            f"{parse_int('year')} AS year, {trim_ws('location')} AS location, loaded_at "
            f"FROM {latest(table)} c)")


def yields_cte(name: str = "y_cur") -> str:
    return (f"{name} AS (SELECT record_id, CASE WHEN isnan(yield_value) THEN NULL ELSE yield_value END "
            f"AS yield_value, loaded_at FROM {latest('yield_train')} c)")


def labelled_cte(name: str = "ty") -> str:
    """Typed training traits with the current yield (left join)."""
    return (f"{traits_cte()}, {yields_cte()}, {name} AS (SELECT t.*, y.yield_value FROM t_typed t "
            f"LEFT JOIN y_cur y USING (record_id))")


def guarded_corr(a: str, b: str) -> str:
    def varies(x: str, y: str) -> str:
        return f"min({x}) FILTER (WHERE {y} IS NOT NULL) < max({x}) FILTER (WHERE {y} IS NOT NULL)"
    return (f"CASE WHEN {varies(a, b)} AND {varies(b, a)} AND regr_sxx({a}, {b}) > 0 AND regr_syy({a}, {b}) > 0 "
            f"THEN regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})) END")


def month_day(day: str) -> str:
    return f"strftime(DATE '1900-01-01' + CAST({day} + 89 AS INTEGER), '%m-%d')"
