"""Staging, counting, key checks, upserts and the initial loads."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from platewise.operators import merge as M
from platewise.operators import staging as ST
from platewise.plans import initial_load as IL
from platewise.sources import schemas as S

RUN1 = dt.datetime(2024, 1, 1)
RUN2 = dt.datetime(2024, 1, 2)


def _history_row(**values):
    row = {c: None for c in S.HISTORY_INSPECTION_COLUMNS}
    row.update({"inspection_id": "1", "permit_number": "P-1", "facility": "Cafe",
                "address": "1 Main St", "city": "Town", "state": "GA", "zipcode": "30303",
                "inspection_date": "2021-02-14T00:00:00.000", "score": "90"})
    row.update(values)
    return tuple(row[c] for c in S.HISTORY_INSPECTION_COLUMNS)


def _history(spark, *rows):
    return spark.createDataFrame(list(rows), S.INSPECTION_HISTORY_SCHEMA)


def _geocodes(spark, rows):
    return spark.createDataFrame(
        [(p, f, a, c, s, z, Decimal(lat), Decimal(lon)) for p, f, a, c, s, z, lat, lon in rows],
        S.SAVED_GEOCODES_SCHEMA)


def test_stage_renames_and_fills_missing_fields(spark):
    feed = spark.createDataFrame([("1", "2021-02-14T00:00:00.000", "", "P")],
                                 "inspection_id string, date string, last_score string, "
                                 "prior_score string")
    staged = ST.stage_inspections(feed)
    assert staged.columns == S.RAW_INSPECTION_COLUMNS
    r = staged.first()
    assert (r.inspection_date, r.last_inspection_score, r.prior_inspection_score,
            r.facility) == ("2021-02-14T00:00:00.000", "", "P", None)


def test_lookback_window_bounds(spark):
    days = [dt.date(2021, 1, 23), dt.date(2021, 1, 24), dt.date(2021, 2, 15),
            dt.date(2021, 2, 16)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = df.where(ST.lookback_window(F.col("d"), F.lit(dt.date(2021, 2, 14)))).collect()
    assert [r.d for r in got] == [dt.date(2021, 1, 24), dt.date(2021, 2, 15)]


def test_count_violations_types_flag_before_grouping(spark):
    raw = spark.createDataFrame(
        [("1", "A", None, "true"), ("1", "A", "-", "t"), ("1", "A", "", " TRUE "),
         ("1", "B", "Core", "No"), ("1", "B", "Core", "No")],
        "inspection_id string, inspection_item string, inspection_type string, "
        "foodborne_illness_risk string")
    got = sorted(tuple(r) for r in ST.count_violations(raw).collect())
    assert got == [("1", "A", "", True, 1), ("1", "A", "-", True, 2), ("1", "B", "Core", False, 2)]
    assert sum(r[-1] for r in got) == raw.count()


def test_key_conflicts(spark):
    df = spark.createDataFrame([("1",), ("1",), (None,), ("2",)], "inspection_id string")
    got = sorted((r.inspection_id or "", r.row_count) for r in
                 M.key_conflicts(df, ["inspection_id"]).collect())
    assert got == [("", 1), ("1", 2)]
    with pytest.raises(M.KeyConflictError):
        M.check_keys(df, ["inspection_id"], "test")


def test_initial_load_types_cleans_and_restores_coordinates(spark):
    history = _history(
        spark,
        _history_row(inspection_id="1", last_inspection_score="", prior_inspection_score="P",
                     follow_up_needed=" Y ", inspection_date="2/14/2021",
                     inspector_date_time_in="2021-02-14T09:30:00.000", lat_long="x"),
        _history_row(inspection_id="2", zipcode=None, score=" 88 "),
        _history_row(inspection_id="3", permit_number="P-3", address="3 Oak"))
    geocodes = _geocodes(spark, [
        ("P-1", "Cafe", "1 Main St", "Town", "GA", "30303", "33.1", "-84.1"),
        ("P-1", "Cafe Renamed", "1 Main St", "Town", "GA", "30303", "33.2", "-84.0"),
        ("P-1", "Cafe", "1 Main St", "Town", "GA", None, "1.0", "1.0"),
    ])
    table = IL.initial_inspections(history, geocodes, RUN1)
    assert table.columns == S.INSPECTION_COLUMNS
    rows = {r.inspection_id: r for r in table.collect()}
    assert len(rows) == 3
    r1 = rows["1"]
    assert (r1.last_inspection_score, r1.prior_inspection_score, r1.follow_up_needed,
            r1.inspection_date, r1.inspector_date_time_in) == (
        None, None, True, dt.date(2021, 2, 14), dt.datetime(2021, 2, 14, 9, 30))
    # The greatest pair wins for a key with two locations; NULL key parts never match.
    assert (r1.latitude, r1.longitude) == (Decimal("33.2000000"), Decimal("-84.0000000"))
    assert rows["2"].latitude is None and rows["2"].score == 88
    assert rows["3"].latitude is None
    assert r1.created_ymd == r1.updated_ymd == RUN1


@pytest.mark.parametrize("bad", [
    {"score": "P"}, {"score": ""}, {"follow_up_needed": "maybe"},
    {"inspection_date": "2021"}, {"inspector_date_time_out": "noon"},
])
def test_initial_load_refuses_bad_values(spark, bad):
    history = _history(spark, _history_row(**bad))
    with pytest.raises(IL.LoadError):
        IL.initial_inspections(history, _geocodes(spark, []), RUN1)


def test_initial_load_refuses_key_conflicts(spark):
    history = _history(spark, _history_row(inspection_id="1"), _history_row(inspection_id="1"))
    with pytest.raises(M.KeyConflictError):
        IL.initial_inspections(history, _geocodes(spark, []), RUN1)


def _violation_history(spark, rows):
    full = []
    for i, item, typ, flag in rows:
        row = {c: None for c in S.RAW_VIOLATION_COLUMNS}
        row.update(inspection_id=i, inspection_item=item, inspection_type=typ,
                   foodborne_illness_risk=flag)
        full.append(tuple(row[c] for c in S.RAW_VIOLATION_COLUMNS))
    return spark.createDataFrame(full, S.VIOLATION_HISTORY_SCHEMA)


def test_initial_violations(spark):
    hist = _violation_history(spark, [(" 7 ", "A", None, "true"), (" 7 ", "A", "-", " T "),
                                      ("8", "B", "", "no")])
    got = sorted(tuple(r)[:5] for r in IL.initial_violations(hist, RUN1).collect())
    assert got == [(" 7 ", "A", "-", True, 2), ("8", "B", "", False, 1)]
    for bad in [(None, "A", "Core", "t"), ("1", None, "Core", "t"), ("1", "A", "Core", None),
                ("1", "A", "Core", "sometimes")]:
        with pytest.raises(IL.LoadError):
            IL.initial_violations(_violation_history(spark, [bad]), RUN1)


def _typed(spark, rows):
    """Typed inspection rows (id, address, grade, score) with other columns NULL."""
    out = []
    for i, address, grade, score in rows:
        row = {c: None for c in S.INSPECTION_COLUMNS}
        row.update(inspection_id=i, address=address, grade=grade, score=score)
        out.append(row)
    return spark.createDataFrame([tuple(r[c] for c in S.INSPECTION_COLUMNS) for r in out],
                                 S.INSPECTIONS_SCHEMA)


def test_upsert_replaces_values_keeps_coordinates_and_created(spark):
    target = S.conform(M.insert_new(_typed(spark, [("1", "Old St", "A", 90), ("2", "Elm", "B", 80)]),
                                    S.INSPECTION_COLUMNS, F.lit(RUN1)), S.INSPECTIONS_SCHEMA)
    target = target.withColumn("latitude", F.lit(Decimal("33.1")).cast(S.COORDINATE))
    batch = _typed(spark, [("1", "New St", None, 91), ("3", "Oak", "C", 70)])
    out = M.upsert(target, batch, S.INSPECTION_KEY, S.INSPECTION_LOADED_COLUMNS,
                   S.INSPECTION_COLUMNS, F.lit(RUN2))
    rows = {r.inspection_id: r for r in out.collect()}
    assert (rows["1"].address, rows["1"].grade, rows["1"].score) == ("New St", None, 91)
    assert rows["1"].latitude == Decimal("33.1000000")
    assert (rows["1"].created_ymd, rows["1"].updated_ymd) == (RUN1, RUN2)
    assert (rows["2"].address, rows["2"].updated_ymd) == ("Elm", RUN1)
    assert rows["3"].latitude is None and rows["3"].created_ymd == rows["3"].updated_ymd == RUN2
    # The same batch at the same time changes nothing more.
    again = M.upsert(out, batch, S.INSPECTION_KEY, S.INSPECTION_LOADED_COLUMNS,
                     S.INSPECTION_COLUMNS, F.lit(RUN2))
    assert sorted(again.collect()) == sorted(out.collect())


def test_violation_counts_are_replaced_not_added(spark):
    target = spark.createDataFrame([("1", "A", "Core", True, 3, RUN1, RUN1),
                                    ("2", "B", "Core", False, 5, RUN1, RUN1)],
                                   S.VIOLATIONS_SCHEMA)
    batch = spark.createDataFrame([("1", "A", "Core", True, 1)],
                                  "inspection_id string, inspection_item string, "
                                  "inspection_type string, foodborne_illness_risk boolean, "
                                  "num_item_violations int")
    out = M.upsert(target, batch, S.VIOLATION_KEY, ["num_item_violations"],
                   S.VIOLATION_COLUMNS, F.lit(RUN2))
    rows = {r.inspection_id: r for r in out.collect()}
    assert (rows["1"].num_item_violations, rows["1"].created_ymd, rows["1"].updated_ymd) \
        == (1, RUN1, RUN2)
    assert rows["2"].num_item_violations == 5


def test_merge_of_many_batches_equals_upserts_in_order(spark):
    target = S.conform(M.insert_new(_typed(spark, [("1", "a", "A", 1), ("2", "b", "B", 2)]),
                                    S.INSPECTION_COLUMNS, F.lit(RUN1)), S.INSPECTIONS_SCHEMA)
    batches = [
        (dt.datetime(2024, 2, 1), [("1", "x", None, 5), ("3", "c", "C", 3)]),
        (dt.datetime(2024, 2, 5), [("3", "d", "D", 4)]),
        (dt.datetime(2024, 2, 9), [("1", "y", "Y", 6), ("4", "e", None, None)]),
    ]
    sequential = target
    changes = None
    for ts, rows in batches:
        batch = _typed(spark, rows)
        sequential = M.upsert(sequential, batch, S.INSPECTION_KEY, S.INSPECTION_LOADED_COLUMNS,
                              S.INSPECTION_COLUMNS, F.lit(ts))
        part = batch.select(*S.INSPECTION_KEY, *S.INSPECTION_LOADED_COLUMNS,
                            F.lit(ts).alias(M.SEQ), F.lit(ts).alias(M.RUN_TS))
        changes = part if changes is None else changes.unionByName(part)
    merged = M.merge_changes(target, changes, S.INSPECTION_KEY, S.INSPECTION_LOADED_COLUMNS,
                             S.INSPECTION_COLUMNS)
    assert sorted(merged.collect()) == sorted(sequential.collect())
