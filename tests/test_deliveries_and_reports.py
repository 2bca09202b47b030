"""CSV deliveries, the stage of a chosen pull, retagged coordinates and follow-ups."""

from __future__ import annotations

import os
from datetime import date as D

from pyspark.sql import functions as F

from platewise.operators import trends as TR
from platewise.plans import queries as Q
from platewise.plans import refresh as RF
from platewise.sources import schemas as S
from platewise.sources import tables as TB

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def same(left, right) -> bool:
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def test_delivery_keeps_every_text(spark, scratch):
    # Made-up awkward texts.
    texts = ["", None, "NULL", "\\N", "a\nb", "a\r\nb", "\r", '"', '""', 'a"b', ",", "\\", '\\"', " x ", "\t", "é", "#x", "x\\"]
    rows = spark.createDataFrame([(a, b, "x", None, "", c, None, None) for a, b, c in
                                  zip(texts, texts[1:] + texts[:1], texts[2:] + texts[:2])], S.SAVED_GEOCODES_SCHEMA)
    TB.write_delivery(rows, f"{scratch}/delivery", "saved_geocodes")
    assert same(TB.read_delivery(spark, f"{scratch}/delivery", "saved_geocodes"), rows)


def test_stage_of_newest_pull_and_of_failed_ones(spark):
    inspections, violations = (TB.read_landed(spark, FOLDER, n) for n in ("inspection_feed", "violation_feed"))
    outcomes = {r.pull_id: r.status for r in RF.inspection_outcomes(RF.inspection_records(inspections)).collect()}
    for pull in [max(outcomes), *[p for p, status in outcomes.items() if status == RF.FAILURE][:1]]:
        got = {r.stage_table: r["count"] for r in
               RF.stage_of_pull(inspections, violations, pull).groupBy("stage_table").count().collect()}
        assert got["inspections"] == inspections.where(F.col("pull_id") == pull).count()
        cited = violations.where(F.col("pull_id") == pull).count() if outcomes[pull] == RF.SUCCESS else 0
        assert got.get("violations", 0) == cited
    assert RF.stage_of_pull(inspections, violations, -1).isEmpty()
    assert RF.stage_of_pull(inspections, violations, None).isEmpty()


def test_retagged_addresses_have_one_location(spark):
    before, after = Q.backfill_geocodes(spark, FOLDER), Q.retag_coordinates(spark, FOLDER)
    assert same(before.drop("latitude", "longitude"), after.drop("latitude", "longitude"))
    places = after.dropna(subset=S.ADDRESS_KEY).groupBy(*S.ADDRESS_KEY).agg(
        F.count_distinct(F.struct("latitude", "longitude")).alias("n"))
    assert places.where("n > 1").isEmpty()


def test_follow_ups(spark):
    rows = [("1", "A", D(2024, 1, 1), 70, True, D(2024, 1, 10)), ("2", "A", D(2024, 1, 12), 80, True, None),
            ("3", "A", D(2024, 2, 1), 90, False, None), ("4", "B", D(2024, 1, 1), 60, True, D(2024, 1, 5)),
            ("5", None, D(2024, 1, 1), 60, True, D(2024, 1, 5)), ("6", None, D(2024, 1, 2), 60, None, None)]
    got = TR.follow_ups(spark.createDataFrame(
        [(*r, "Name") for r in rows], "inspection_id string, permit_number string, inspection_date date, score int, "
        "follow_up_needed boolean, follow_up_date date, facility string"))
    assert {r.inspection_id: (r.next_inspection_id, r.next_score, r.days_late) for r in got.collect()} == {
        "1": ("2", 80, 2), "2": ("3", 90, None), "4": (None, None, None), "5": (None, None, None)}
