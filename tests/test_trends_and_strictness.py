"""Trend reports, strict JSON, and readers on awkward input; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pandas as pd

from platewise.functions.json import parse_whole
from platewise.operators import geocoding as G
from platewise.operators import trends as TR
from platewise.sources import feed as FD
from platewise.sources import schemas as S
from platewise.sources import tables as TB


def test_score_history(spark):
    day = dt.date(2024, 1, 1)
    rows = spark.createDataFrame(
        [("P", "2", "f", day, 80, "B"), ("P", "10", "f", day, 90, "A"), ("P", "3", "f", None, 70, "C"),
         ("P", "4", "f", day.replace(month=2), None, None), (None, "5", "f", day, 50, "U")],
        "permit_number string, inspection_id string, facility string, inspection_date date, score int, grade string")
    got = TR.score_history(rows).orderBy("inspection_number").collect()
    assert [(r.inspection_id, r.previous_score, r.score_change) for r in got] == [
        ("10", None, None), ("2", 90, -10), ("4", 80, None), ("3", None, None)]


def test_item_frequency(spark):
    inspections = spark.createDataFrame([("7", dt.date(2024, 3, 9)), (" 7", dt.date(2024, 2, 9)), ("8", None)],
                                        "inspection_id string, inspection_date date")
    violations = spark.createDataFrame([("7", "A", 2), (" 7 ", "A", 1), ("8", "A", 1), ("9", "A", 4), ("7", "B", 1)],
                                       "inspection_id string, inspection_item string, num_item_violations int")
    got = {(r.inspection_item, r.month): (r.citations, r.inspections) for r in TR.item_frequency(violations, inspections).collect()}
    february = dt.date(2024, 2, 1)
    assert got == {("A", february): (3, 1), ("A", None): (5, 2), ("B", february): (1, 1)}


def test_only_whole_json_values_parse(spark):
    good = ['{"a":1}', ' {"a":[{}]} \n', "[1]"]
    bad = ['{"a":1} more', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1}] x', '{"a":1}} x', '{"a":1', "", None]
    rows = spark.createDataFrame([(x,) for x in good + bad], "body string")
    got = {r.body: r.ok for r in rows.select("body", parse_whole("body").isNotNull().alias("ok")).collect()}
    assert got == {**dict.fromkeys(good, True), **dict.fromkeys(bad, False)}


def test_coordinate_that_does_not_fit_is_unusable(spark):
    body = '{"status":"OK","results":[{"geometry":{"location":{"lat":%s,"lng":2}}}]}'
    replies = spark.createDataFrame(
        [(i, dt.datetime(2024, 1, 1), *["k"] * 5, 200, body % lat) for i, lat in enumerate(["1.5", "1234567.5", "1e300"])],
        S.GEOCODER_REPLIES_SCHEMA)
    assert [(r.reply_id, r.latitude) for r in G.usable_replies(replies).collect()] == [(0, Decimal("1.5"))]
    assert {r.outcome for r in G.reply_outcomes(replies).where("reply_id > 0").collect()} == {"ok_without_location"}


def test_one_failed_lookup_costs_one_lookup():
    def client(queries: pd.Series) -> pd.DataFrame:
        if (queries == "bad").any():
            raise OSError("lost connection")
        return pd.DataFrame({"http_status": [200] * len(queries), "body": queries.values})

    got = G._ask(client, pd.Series(["a", "bad", "c"]))
    assert got["body"].tolist() == ["a", None, "c"]


def test_feed_goes_on_after_a_short_page():
    records = [{"inspection_id": str(i)} for i in range(25)]
    reader = FD._FeedReader({"kind": "inspections", "start": "2024-01-01", "end": "2024-01-01", "page_size": "10"},
                            lambda kind, day, offset, size: (200, records[offset: offset + min(size, 7)]))
    assert len(list(reader.read(reader.partitions()[0]))) == 25


def test_geocode_snapshot_keeps_awkward_text(spark, scratch):
    texts = ["two\nlines", "return\rin it", 'quo"te', "back\\slash", "", None, " pad ", "a,b"]
    rows = spark.createDataFrame([(str(i), t, t, "c", "s", "z", Decimal("1.5"), None) for i, t in enumerate(texts)],
                                 S.SAVED_GEOCODES_SCHEMA)
    TB.write_geocodes_csv(rows, f"{scratch}/csv")
    assert sorted(TB.read_geocodes_csv(spark, f"{scratch}/csv").collect()) == sorted(rows.collect())
