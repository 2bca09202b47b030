"""Properties: coordinate round trip, flagship plan shape, merge equals ordered upserts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from platewise.operators import geocoding as G
from platewise.operators import merge as M
from platewise.operators import nearest as N
from platewise.sources import schemas as S


def _table(spark, rows):
    out = []
    for i, permit, facility, address, lat, lon in rows:
        row = {c: None for c in S.INSPECTION_COLUMNS}
        row.update(inspection_id=i, permit_number=permit, facility=facility, address=address,
                   city="Town", state="GA", zipcode="30303",
                   latitude=None if lat is None else Decimal(lat),
                   longitude=None if lon is None else Decimal(lon))
        out.append(tuple(row[c] for c in S.INSPECTION_COLUMNS))
    return spark.createDataFrame(out, S.INSPECTIONS_SCHEMA)


def test_snapshot_reset_restore_round_trip(spark):
    table = _table(spark, [
        ("1", "P-1", "Cafe", "1 Main", "33.1", "-84.1"),
        ("2", "P-1", "Cafe Renamed", "1 Main", "33.1", "-84.1"),   # same key, new name
        ("3", "P-2", "Deli", "2 Elm", "33.2", "-84.2"),
        ("4", "P-3", "Grill", "3 Oak", None, None),
    ])
    snapshot = G.geocode_snapshot(table)
    restored = G.apply_locations(G.reset_coordinates(table), G.one_location_per_key(snapshot),
                                 only_missing=False)
    assert restored.count() == table.count()
    assert sorted(restored.collect()) == sorted(table.collect())


def test_flagship_plan_has_no_shuffle_and_no_python(spark, scratch):
    table = _table(spark, [("1", "P-1", "Cafe", "1 Main", "33.1", "-84.1"),
                           ("2", "P-2", "Deli", "2 Elm", "33.2", "-84.2")])
    N.latest_per_key(table).write.parquet(f"{scratch}/latest")
    latest = spark.read.parquet(f"{scratch}/latest")
    plan = N.closest_restaurants(latest, 33.0, -84.0, 1)._jdf.queryExecution().executedPlan()
    text = plan.toString()
    assert "TakeOrderedAndProject" in text
    assert "Exchange" not in text and "Python" not in text


_ids = st.sampled_from(["1", "2", "3", "4"])
_batch = st.lists(st.tuples(_ids, st.sampled_from(["a", "b", None]),
                            st.one_of(st.none(), st.integers(0, 100))),
                  max_size=4, unique_by=lambda r: r[0])


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batches=st.lists(_batch, min_size=1, max_size=3))
def test_one_pass_merge_equals_ordered_upserts(spark, batches):
    def typed(rows):
        out = []
        for i, grade, score in rows:
            row = {c: None for c in S.INSPECTION_COLUMNS}
            row.update(inspection_id=i, grade=grade, score=score)
            out.append(tuple(row[c] for c in S.INSPECTION_COLUMNS))
        return spark.createDataFrame(out, S.INSPECTIONS_SCHEMA)

    start = dt.datetime(2024, 1, 1)
    target = S.conform(M.insert_new(typed([("1", "x", 1), ("3", "y", 3)]), S.INSPECTION_COLUMNS,
                                    F.lit(start)), S.INSPECTIONS_SCHEMA)
    sequential, changes = target, None
    for n, rows in enumerate(batches):
        ts = start + dt.timedelta(days=n + 1)
        batch = typed(rows)
        sequential = M.upsert(sequential, batch, S.INSPECTION_KEY, S.INSPECTION_LOADED_COLUMNS,
                              S.INSPECTION_COLUMNS, F.lit(ts))
        part = batch.select(*S.INSPECTION_KEY, *S.INSPECTION_LOADED_COLUMNS,
                            F.lit(ts).alias(M.SEQ), F.lit(ts).alias(M.RUN_TS))
        changes = part if changes is None else changes.unionByName(part)
    merged = M.merge_changes(target, changes, S.INSPECTION_KEY, S.INSPECTION_LOADED_COLUMNS,
                             S.INSPECTION_COLUMNS)
    assert sorted(merged.collect()) == sorted(sequential.collect())
