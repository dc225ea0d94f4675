"""Every job that has reference SQL returns the same rows as DuckDB over the same tables,
on the smallest tables and on the copy with nulls, repeats and re-deliveries."""

import inspect
import os

import pytest

from fieldcast.plans import drift, explore, features, history, ingest, quality, seasons, tables, trials
from fieldcast.streaming import jobs as streams
from tests.oracle import compare, duck_connection

MODULES = [explore, ingest, quality, tables, features, trials, history, seasons, drift,
           streams]


def _pairs():
    out = []
    for mod in MODULES:
        for name, sql in vars(mod).items():
            if name.endswith("_SQL") and isinstance(sql, str):
                fn = getattr(mod, name[:-4].lower(), None)
                if inspect.isfunction(fn) and fn.__module__ == mod.__name__:
                    out.append(pytest.param(fn, sql, id=fn.__name__))
    return out


def _folders(test_data_dir):
    """The smallest tables, and the copy with nulls, repeats and re-deliveries when present
    (inside the test data folder or beside it)."""
    folders = [os.path.join(test_data_dir, "sf0.001")]
    for odd in (os.path.join(test_data_dir, "odd"), os.path.join(test_data_dir, os.pardir, "odd")):
        if os.path.isdir(odd):
            folders.append(os.path.normpath(odd))
            break
    return folders


@pytest.fixture(scope="module")
def connections(test_data_dir):
    return {d: duck_connection(d) for d in _folders(test_data_dir)}


def test_reference_sql_pairs_found(test_data_dir):
    assert len(_pairs()) >= 55
    assert len(_folders(test_data_dir)) == 2


@pytest.mark.parametrize("job,sql", _pairs())
def test_job_matches_reference_sql(spark, connections, job, sql):
    for folder, con in connections.items():
        ok, detail = compare(job(spark, folder), con, sql)
        assert ok, f"{folder}: {detail}"
