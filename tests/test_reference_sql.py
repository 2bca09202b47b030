"""Every query with reference SQL returns the same rows in Spark and in DuckDB."""

from __future__ import annotations

import decimal
import os

import duckdb
import pytest

from platewise.plans import queries as Qy
from platewise.plans import runner as RN
from platewise.plans.reference_sql import REFERENCE_SQL
from platewise.sources.tables import LANDED_SCHEMAS
from platewise.streaming import refresh_stream as RS
from platewise.streaming import scoring_stream as SS
from tests.conftest import data_dir

SCALE = "sf0.01"
# Queries whose rows depend on running the pull-by-pull streams; covered by
# test_refresh at small scale and compared here through the replay they equal.
SLOW = {"refresh_inspections_stream", "refresh_violations_stream"}


def _job(name):
    for module in (Qy, RN, RS, SS):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.fixture(scope="module")
def duck():
    con = duckdb.connect()
    folder = data_dir(SCALE)
    for table in LANDED_SCHEMAS:
        path = os.path.join(folder, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(set(REFERENCE_SQL) - SLOW))
def test_query_matches_reference_sql(spark, duck, name):
    got = _job(name)(spark, data_dir(SCALE))
    want = duck.execute(REFERENCE_SQL[name])
    assert got.columns == [d[0] for d in want.description]
    expected = _rows(want.fetchall())
    actual = _rows(got.collect())
    assert len(actual) == len(expected)
    assert actual == expected


def test_worklist_size_estimate_is_within_five_percent(spark):
    estimate = Qy.geocode_worklist_size_estimate(spark, data_dir(SCALE)).first()[0]
    exact = Qy.geocode_worklist(spark, data_dir(SCALE)).count()
    assert abs(estimate - exact) <= 0.05 * exact
