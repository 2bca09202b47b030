"""Geocoder replies, coordinate write-back, and request payload checks."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from platewise.operators import geocoding as G
from platewise.operators import nearest as N
from platewise.plans.state import backfill_geocodes
from platewise.sources import schemas as S

T0 = dt.datetime(2024, 5, 1, 6, 0)
KEY = ("P-1", "1 Main St", "Town", "GA", "30303")


def _ok(*points):
    results = ", ".join('{"geometry": {"location": {"lat": %s, "lng": %s}}}' % p for p in points)
    return '{"results": [%s], "status": "OK"}' % results


def _replies(spark, rows):
    return spark.createDataFrame(
        [(i, T0 + dt.timedelta(minutes=i), *key, status, body) for i, key, status, body in rows],
        S.GEOCODER_REPLIES_SCHEMA)


def test_reply_outcomes_and_usable_locations(spark):
    other = ("P-2", "2 Elm", "Town", "GA", "30303")
    replies = _replies(spark, [
        (1, KEY, 200, _ok(("33.1", "-84.1"), ("33.12345678", "-84.2"))),  # two results: last wins
        (2, KEY, 200, '{"results": [], "status": "ZERO_RESULTS"}'),
        (3, KEY, 500, "<html>upstream error</html>"),
        (4, KEY, None, None),
        (5, other, 200, '{"results": [], "status": "OK"}'),
        (6, other, 200, '{"results": [{"geometry": {"location": {"lat": "33", "lng": 1}}}], "status": "OK"}'),
        (7, other, 200, '{"results": [{"geometry": {"location": {"lat": 33.0'),
        (8, other, 200, '[1, 2]'),
        (9, other, 200, '{"status": 5}'),
        (10, other, 429, '{"status": "OVER_QUERY_LIMIT"}'),
    ])
    outcome = {r.reply_id: r.outcome for r in G.reply_outcomes(replies).collect()}
    assert outcome == {1: "usable", 2: "ZERO_RESULTS", 3: "http_500", 4: "no_reply",
                       5: "ok_without_location", 6: "ok_without_location", 7: "unparsable",
                       8: "unparsable", 9: "unparsable", 10: "http_429"}
    usable = G.usable_replies(replies).collect()
    assert [(r.reply_id, r.latitude, r.longitude) for r in usable] == [
        (1, Decimal("33.1234568"), Decimal("-84.2000000"))]


def _table(spark, rows):
    out = []
    for i, key, lat, lon in rows:
        row = {c: None for c in S.INSPECTION_COLUMNS}
        row.update(dict(zip(S.ADDRESS_KEY, key)), inspection_id=i,
                   latitude=None if lat is None else Decimal(lat),
                   longitude=None if lon is None else Decimal(lon),
                   updated_ymd=dt.datetime(2024, 1, 1))
        out.append(tuple(row[c] for c in S.INSPECTION_COLUMNS))
    return spark.createDataFrame(out, S.INSPECTIONS_SCHEMA)


def test_backfill_fills_only_missing_from_earliest_usable_reply(spark):
    null_zip = ("P-3", "3 Oak", "Town", "GA", None)
    table = _table(spark, [("1", KEY, None, None), ("2", KEY, "30.0", "-80.0"),
                           ("3", KEY, "31.0", None), ("4", null_zip, None, None),
                           ("5", ("P-9", "9 Nowhere", "Town", "GA", "30303"), None, None)])
    replies = _replies(spark, [(2, KEY, 200, _ok(("33.5", "-84.5"))),
                               (1, KEY, 200, _ok(("33.1", "-84.1"))),
                               (3, null_zip, 200, _ok(("1", "1")))])
    out = {r.inspection_id: r for r in backfill_geocodes(table, replies).collect()}
    assert len(out) == 5
    assert (out["1"].latitude, out["1"].longitude) == (Decimal("33.1000000"), Decimal("-84.1000000"))
    assert (out["2"].latitude, out["2"].longitude) == (Decimal("30.0000000"), Decimal("-80.0000000"))
    assert (out["3"].latitude, out["3"].longitude) == (Decimal("33.1000000"), Decimal("-84.1000000"))
    assert out["4"].latitude is None and out["5"].latitude is None
    assert {r.updated_ymd for r in out.values()} == {dt.datetime(2024, 1, 1)}


def test_geocode_worklist_and_snapshot(spark):
    table = _table(spark, [("1", KEY, None, None), ("2", KEY, None, None),
                           ("3", ("P-2", "2 Elm", "Town", "GA", None), "1", None),
                           ("4", ("P-4", "4 Ash", "Town", "GA", "30001"), "33", "-84")])
    work = [tuple(r) for r in G.geocode_worklist(table).collect()]
    assert work == [KEY, ("P-2", "2 Elm", "Town", "GA", None)]
    assert G.geocode_requests(G.geocode_worklist(table)).count() == 1
    snap = G.geocode_snapshot(table).collect()
    assert [(r.permit_number, r.latitude) for r in snap] == [("P-4", Decimal("33.0000000"))]


def test_snapshot_csv_round_trip(spark, scratch):
    from platewise.sources import tables as TB
    rows = [("P-1", "Cafe, \"The\"", "", "Town", "GA", "30303", Decimal("33.1"), Decimal("-84.1")),
            ("P-2", None, " 2 Elm ", "Town", None, "30303-1234", Decimal("33.2"), Decimal("-84.2"))]
    df = spark.createDataFrame(rows, S.SAVED_GEOCODES_SCHEMA)
    TB.write_geocodes_csv(df, f"{scratch}/snap")
    back = TB.read_geocodes_csv(spark, f"{scratch}/snap")
    assert sorted(back.collect()) == sorted(df.collect())


def _requests(spark, payloads):
    return spark.createDataFrame([(i, T0, p) for i, p in enumerate(payloads)],
                                 S.SCORE_REQUESTS_SCHEMA)


def test_request_validation(spark):
    # Tokens below are made up for the test.
    good = '{"token": "abc", "token_type": "bearer", "latitude": 33.7, "longitude": -84.3, "num_scores": 5}'
    payloads = [
        good,
        '{"token": "abc", "token_type": "bearer", "latitude": null, "longitude": -84.3, "num_scores": 5}',
        '{"token": "abc", "token_type": "bearer", "latitude": 33.7, "longitude": -84.3}',
        '{"token": "abc", "token_type": "bearer", "latitude": 33.7, "longitude": -84.3, "num_scores": 5, "x": 1}',
        '{"token": "", "token_type": "bearer", "latitude": 33.7, "longitude": -84.3, "num_scores": 5}',
        '[1]',
        '{"token": "abc", "token_type": "bearer", "latitude": 33.7',
        None,
        '{"token": "abc", "token_type": "bearer", "latitude": 33.7, "longitude": -84.3, "num_scores": "5"}',
        '{"token": "a", "token": "b", "token_type": "k", "latitude": 1, "longitude": 2, "num_scores": -3}',
        '{"token": 0, "token_type": "k", "latitude": 1, "longitude": 2, "num_scores": 1}',
        '{"token": [1], "token_type": {"a": 1}, "latitude": 1, "longitude": 2, "num_scores": 3000000000}',
    ]
    got = N.validate_requests(_requests(spark, payloads)).orderBy("request_id").collect()
    assert [r.is_valid for r in got] == [True, True, False, False, False, False, False, False,
                                         True, True, False, True]
    assert (got[0].latitude, got[0].longitude, got[0].num_scores) == (33.7, -84.3, 5)
    assert got[1].latitude is None and got[1].num_scores == 5
    assert got[8].num_scores is None and got[9].num_scores == -3
    assert got[11].num_scores is None
    assert got[3].latitude is None
    assert "token" not in N.validate_requests(_requests(spark, payloads)).columns
    usable = N.validate_requests(_requests(spark, payloads))
    assert usable.where(N.answerable(usable)).count() == 1
