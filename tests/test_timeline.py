"""The interval form of the scheduled runs against a loop over the runs."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from platewise.plans import timeline as TL
from platewise.sources import schemas as S

START = dt.datetime(2024, 1, 1, 6)
OUTCOME = "pull_id long, pulled_at timestamp_ntz, records long, status string"


def _day(n, minutes=0):
    return START + dt.timedelta(days=n, minutes=minutes)


def _key(i):
    """A made-up address; every seventh lacks its zip code."""
    return (f"P{i}", f"{i} Main St", "Town", "GA", None if i % 7 == 6 else "30303")


def _reply(reply_id, when, key, lat):
    body = json.dumps({"status": "OK", "results": [{"geometry": {"location": {"lat": lat, "lng": -84.5}}}]})
    return (reply_id, when, *key, 200, body)


def _loop(initial, changes, runs, replies):
    """The periodic job run by run. ``initial``: id -> [key, lat]; ``changes``: run -> {id: key}."""
    table, report = {i: list(v) for i, v in initial.items()}, {}
    for n, (pull_id, start, loads) in enumerate(runs):
        for i, key in changes.get(n, {}).items():
            table.setdefault(i, [key, None])[0] = key
        if not loads:
            report[pull_id] = (None, None)
            continue
        until = runs[n + 1][1] if n + 1 < len(runs) else dt.datetime.max
        work = {key for key, lat in table.values() if lat is None}
        answers = {}
        for _, when, *rest in sorted(replies, key=lambda r: (r[1], r[0])):
            key = tuple(rest[:5])
            if when < until and key in work and None not in key:
                answers.setdefault(key, json.loads(rest[6])["results"][0]["geometry"]["location"]["lat"])
        for row in table.values():
            row[1] = answers.get(row[0], row[1])
        report[pull_id] = (len(work), len(answers))
    return {i: lat for i, (_, lat) in table.items()}, report


def _compare(spark, initial, changes, runs, replies):
    ins = spark.createDataFrame([(p, t, 1, "success" if ok or n % 2 else "failure") for n, (p, t, ok) in enumerate(runs)], OUTCOME)
    vio = spark.createDataFrame([(p, t + dt.timedelta(minutes=5), 1, "success" if ok else "failure" if n % 2 else "skipped")
                                 for n, (p, t, ok) in enumerate(runs)], OUTCOME)
    key = ", ".join(f"{k} string" for k in S.ADDRESS_KEY)
    start = spark.createDataFrame([(i, *k, lat, lat and -84.0) for i, (k, lat) in initial.items()],
                                  f"inspection_id string, {key}, latitude double, longitude double")
    loaded = spark.createDataFrame([(i, runs[n][0], *k) for n, rows in changes.items() for i, k in rows.items()],
                                   f"inspection_id string, pull_id long, {key}")
    schedule = TL.run_schedule(ins, vio)
    spans = TL.address_spans(start, loaded, schedule, spark.createDataFrame(replies, S.GEOCODER_REPLIES_SCHEMA)).cache()
    new = loaded.select("inspection_id").distinct().join(start, "inspection_id", "left_anti").selectExpr(
        "inspection_id", "CAST(NULL AS double) AS latitude", "CAST(NULL AS double) AS longitude")
    table = start.select("inspection_id", "latitude", "longitude").unionByName(new)
    got = {r.inspection_id: r.latitude and float(r.latitude) for r in TL.with_found_locations(table, spans).collect()}
    report = {r.pull_id: (r.addresses_to_geocode, r.addresses_geocoded) for r in TL.run_reports(schedule, spans).collect()}
    wanted, wanted_report = _loop(initial, changes, runs, replies)
    assert got == wanted
    assert report == wanted_report
    return got, report


def test_a_reply_belongs_to_the_run_whose_time_it_falls_in(spark):
    runs = [(1, _day(0), True), (2, _day(5), False), (3, _day(10), True)]
    initial = {"a": (_key(0), None), "b": (_key(1), None), "c": (_key(0), 1.0)}
    # The reply for address 1 arrives after run 1 has ended by the clock of run 2, whose load fails.
    replies = [_reply(1, _day(3), _key(0), 33.5), _reply(2, _day(6), _key(1), 34.5)]
    got, report = _compare(spark, initial, {0: {"d": _key(2)}}, runs, replies)
    assert got == {"a": 33.5, "b": 34.5, "c": 33.5, "d": None}
    assert report == {1: (3, 1), 2: (None, None), 3: (2, 1)}


@pytest.mark.parametrize("seed", range(4))
def test_intervals_equal_a_loop_over_the_runs(spark, seed):
    draw = random.Random(seed)
    runs = [(100 + n, _day(5 * n), draw.random() < 0.7) for n in range(9)]
    initial = {f"i{i}": (_key(draw.randrange(12)), draw.choice([None, 1.0])) for i in range(15)}
    changes = {n: {f"i{draw.randrange(40)}": _key(draw.randrange(12)) for _ in range(6)}
               for n in range(9) if runs[n][2] or n % 2}
    replies = [_reply(i, _day(draw.randrange(-3, 50)), _key(draw.randrange(12)), 30.0 + i) for i in range(14)]
    _compare(spark, initial, changes, runs, replies)
