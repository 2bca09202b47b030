"""Feed sources and one scheduled run, with in-process fakes instead of services."""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd
import pytest

from platewise.operators import geocoding as G
from platewise.plans import refresh as RF
from platewise.plans import runner as RN
from platewise.plans import scheduled as SC
from platewise.plans.initial_load import initial_inspections, initial_violations
from platewise.sources import feed as FD
from platewise.sources import schemas as S

DAY = dt.date(2024, 1, 20)


class FakeFeed:
    """Made-up feed: 2,500 records on DAY, served in pages; another day fails."""

    def __init__(self, failing_day=None):
        self.failing_day = failing_day

    def __call__(self, kind, day, offset, limit):
        if day == self.failing_day:
            return 500, []
        total = 2500 if day == DAY else 0
        rows = [{"inspection_id": str(i), "score": 90, "date": f"{day.isoformat()}T00:00:00.000"}
                for i in range(offset, min(offset + limit, total))]
        return 200, rows


def test_live_feed_pages_to_the_end(spark):
    df = FD.read_feed(spark, FakeFeed(), "inspections", DAY - dt.timedelta(days=1), DAY,
                      page_size=1000)
    assert df.columns == S.FEED_FIELDS
    rows = df.collect()
    assert len(rows) == 2500 and rows[0].score == "90" and rows[0].facility is None


def test_live_feed_errors(spark):
    with pytest.raises(Exception, match="HTTP 500"):
        FD.read_feed(spark, FakeFeed(failing_day=DAY), "inspections", DAY, DAY).collect()
    with pytest.raises(FD.FeedError):
        FD.read_feed(spark, FakeFeed(), "permits", DAY, DAY)


def test_landed_pages(spark, scratch):
    with open(f"{scratch}/page-1.json", "w") as fh:
        json.dump([{"inspection_id": "1", "item": "02B", "type": None, "extra": 1},
                   {"inspection_id": "2", "foodborne_illness_risk": True}], fh)
    df = FD.read_feed_pages(spark, scratch, "violations")
    assert df.columns == S.VIOLATION_FEED_FIELDS
    got = sorted((r.inspection_id, r.item, r.foodborne_illness_risk) for r in df.collect())
    assert got == [("1", "02B", None), ("2", None, "true")]


def fake_geocoder(queries: pd.Series) -> pd.DataFrame:
    """Made-up geocoder: 'Nowhere' addresses get ZERO_RESULTS, others a fixed point."""
    bodies = ['{"results": [], "status": "ZERO_RESULTS"}' if "Nowhere" in q else
              '{"results": [{"geometry": {"location": {"lat": 33.5, "lng": -84.5}}}], "status": "OK"}'
              for q in queries]
    return pd.DataFrame({"http_status": [200] * len(queries), "body": bodies})


def _pull(spark, pull_id, pulled_at, rows):
    out = []
    for i, address, score in rows:
        row = {f: None for f in S.FEED_FIELDS}
        row.update(inspection_id=i, permit_number=f"P-{i}", address=address, city="Town",
                   state="GA", zipcode="30303", score=score,
                   date=(pulled_at.date() - dt.timedelta(days=2)).isoformat())
        out.append((pull_id, pulled_at, *[row[f] for f in S.FEED_FIELDS]))
    return spark.createDataFrame(out, S.INSPECTION_FEED_SCHEMA)


def test_scheduled_run_geocodes_after_loading(spark, scratch):
    hist = spark.createDataFrame([], S.INSPECTION_HISTORY_SCHEMA)
    runner = RN.RefreshRunner(spark, f"{scratch}/runner",
                 initial_inspections(hist, spark.createDataFrame([], S.SAVED_GEOCODES_SCHEMA),
                                     dt.datetime(2024, 1, 1)),
                 initial_violations(spark.createDataFrame([], S.VIOLATION_HISTORY_SCHEMA),
                                    dt.datetime(2024, 1, 1)))
    t1 = dt.datetime(2024, 2, 1, 6)
    ins = _pull(spark, 20240201, t1, [("1", "1 Main St", "90"), ("2", "9 Nowhere Rd", "80")])
    vio = spark.createDataFrame([], S.VIOLATION_FEED_SCHEMA)
    replies = f"{scratch}/replies"
    report = SC.scheduled_run(spark, runner, 20240201, ins, vio, fake_geocoder, replies, 2)
    assert (report.inspections_status, report.violations_status) == ("success", "success")
    assert (report.addresses_to_geocode, report.addresses_geocoded) == (2, 1)
    current = {r.inspection_id: r for r in SC.current_inspections(spark, runner, replies).collect()}
    assert current["1"].latitude is not None and current["2"].latitude is None
    # The next run asks again only for the key without a usable answer.
    t2 = dt.datetime(2024, 2, 6, 6)
    ins2 = _pull(spark, 20240206, t2, [("3", "3 Oak St", "P")])          # fails typing
    report2 = SC.scheduled_run(spark, runner, 20240206, ins2, vio, fake_geocoder, replies, 2)
    assert (report2.inspections_status, report2.violations_status) == ("failure", "skipped")
    assert report2.addresses_to_geocode == 0
    t3 = dt.datetime(2024, 2, 11, 6)
    ins3 = _pull(spark, 20240211, t3, [("4", "4 Elm St", "70")])
    report3 = SC.scheduled_run(spark, runner, 20240211, ins3, vio, fake_geocoder, replies, 2)
    assert (report3.addresses_to_geocode, report3.addresses_geocoded) == (2, 1)
    assert SC.stored_replies(spark, replies).count() == 4


def test_geocode_transport_error_is_recorded_for_retry(spark):
    def broken(queries):
        raise ConnectionError("made-up outage")
    keys = spark.createDataFrame([("P-1", "1 Main St", "Town", "GA", "30303", "1+Main")],
                                 "permit_number string, address string, city string, "
                                 "state string, zipcode string, query string")
    got = G.geocode(keys, broken, 1).collect()
    assert len(got) == 1 and got[0].http_status is None and got[0].body is None


def test_failed_violations_keep_inspections_and_skip_geocoding(spark, scratch):
    runner = RN.RefreshRunner(spark, f"{scratch}/runner",
                 initial_inspections(spark.createDataFrame([], S.INSPECTION_HISTORY_SCHEMA),
                                     spark.createDataFrame([], S.SAVED_GEOCODES_SCHEMA),
                                     dt.datetime(2024, 1, 1)),
                 initial_violations(spark.createDataFrame([], S.VIOLATION_HISTORY_SCHEMA),
                                    dt.datetime(2024, 1, 1)))
    t1 = dt.datetime(2024, 2, 1, 6)
    ins = _pull(spark, 20240201, t1, [("1", "1 Main St", "90")])
    row = {f: None for f in S.VIOLATION_FEED_FIELDS}
    row.update(inspection_id="1", item="02B", type="Core", foodborne_illness_risk=None,
               date="2024-01-30")
    vio = spark.createDataFrame([(20240201, t1, *[row[f] for f in S.VIOLATION_FEED_FIELDS])],
                                S.VIOLATION_FEED_SCHEMA)
    report = SC.scheduled_run(spark, runner, 20240201, ins, vio, fake_geocoder,
                              f"{scratch}/replies", 2)
    assert (report.inspections_status, report.violations_status) == ("success", "failure")
    assert report.addresses_to_geocode == 0
    assert [r.inspection_id for r in runner.table(RN.INSPECTIONS).collect()] == ["1"]
    assert runner.table(RN.VIOLATIONS).count() == 0


def test_records_of_stored_replies(spark):
    at = dt.datetime(2024, 2, 1, 6)
    # Made-up replies with awkward texts, an unknown field and an unreadable page.
    texts = ['a "b" \\ c', " é\n ", ""]
    bodies = [json.dumps([{"inspection_id": t, "colour": "x", "score": 7} for t in texts]), "[]", '[{"inspection_id": "9"', '{"inspection_id": "9"}', None]
    pages = spark.createDataFrame([(i, at, b) for i, b in enumerate(bodies)], "pull_id long, pulled_at timestamp_ntz, body string")
    got = FD.page_records(pages, "inspections")
    assert got.columns == S.INSPECTION_FEED_SCHEMA.fieldNames()
    assert sorted(((r.pull_id, r.inspection_id or "", r.score, r.date, r.facility) for r in got.collect()), key=str) == sorted(
        [(0, t, "7", None, None) for t in texts] + [(i, "", None, "unreadable page", None) for i in (2, 3, 4)], key=str)
    outcomes = {r.pull_id: r.status for r in RF.inspection_outcomes(RF.inspection_records(got)).collect()}
    assert outcomes == {0: "success", 2: "failure", 3: "failure", 4: "failure"}
