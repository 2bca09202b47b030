"""Quality checks over small hand-made tables."""

from __future__ import annotations

import datetime as dt

from platewise.operators import quality as Q
from platewise.sources import schemas as S

T = dt.datetime


def _inspections(spark, rows):
    """rows: (inspection_id, inspection_date, address, created_ymd)."""
    out = []
    for i, d, address, created in rows:
        row = {c: None for c in S.INSPECTION_COLUMNS}
        row.update(inspection_id=i, inspection_date=d, address=address, created_ymd=created,
                   permit_number=f"P-{i.strip()}")
        out.append(tuple(row[c] for c in S.INSPECTION_COLUMNS))
    return spark.createDataFrame(out, S.INSPECTIONS_SCHEMA)


def _violations(spark, ids):
    return spark.createDataFrame([(i, "A", "Core", True, 1, T(2024, 1, 1), T(2024, 1, 1))
                                  for i in ids], S.VIOLATIONS_SCHEMA)


def test_trimmed_id_matching_both_ways(spark):
    ins = _inspections(spark, [("7", dt.date(2021, 1, 1), "x", None),
                               ("8", None, "x", None),
                               ("9", dt.date(2021, 5, 1), "x", None),
                               ("\t10", dt.date(2021, 3, 1), "x", None)])
    vio = _violations(spark, [" 7 ", "10", None, "11"])
    without = [r.inspection_id for r in Q.inspections_without_violations(ins, vio).collect()]
    assert without == ["8", "9", "\t10"]           # NULL date first, then newest
    orphans = [r.inspection_id for r in Q.orphan_violations(vio, ins).collect()]
    assert orphans == [None, "11", "10"]            # descending as text, NULL first


def test_most_recent_puts_null_first_then_key(spark):
    ins = _inspections(spark, [("2", None, "x", T(2024, 1, 2)), ("1", None, "x", T(2024, 1, 2)),
                               ("3", None, "x", None), ("4", None, "x", T(2024, 1, 1))])
    got = [r.inspection_id for r in Q.most_recent(ins, "created_ymd", ["inspection_id"], 3).collect()]
    assert got == ["3", "1", "2"]


def test_search_address_is_case_free_like(spark):
    ins = _inspections(spark, [("1", None, "6000 TERMINAL Pkwy", None), ("2", None, None, None),
                               ("3", None, "Terminal", None), ("4", None, "Termina", None)])
    got = sorted(r.inspection_id for r in Q.search_address(ins, "%terminal%").collect())
    assert got == ["1", "3"]
    assert [r.inspection_id for r in Q.search_address(ins, "termina_").collect()] == ["3"]


def test_feed_corrections(spark):
    def rec(pull, at, **values):
        row = {f: None for f in S.FEED_FIELDS}
        row.update(inspection_id="1", date=(at.date() - dt.timedelta(days=1)).isoformat())
        row.update(values)
        return (pull, at, *[row[f] for f in S.FEED_FIELDS])
    a, b, c = T(2024, 1, 10), T(2024, 1, 15), T(2024, 1, 20)
    feed = spark.createDataFrame([
        rec(1, a, score="90", grade="A"),
        rec(2, b, score="91", grade=None, date=(a.date() - dt.timedelta(days=1)).isoformat()),
        rec(3, c, score="91", grade=None, date=(a.date() - dt.timedelta(days=1)).isoformat()),
        rec(3, c, inspection_id="2"), rec(3, c, inspection_id="2"),   # repeated: not compared
    ], S.INSPECTION_FEED_SCHEMA)
    got = [(r.inspection_id, r.pull_id, r.previous_pull_id, r.changed_columns)
           for r in Q.feed_corrections(feed).collect()]
    assert got == [("1", 2, 1, ["grade", "score"])]
