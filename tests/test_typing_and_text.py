"""Typing of delivered text, short dates, distances and geocoder query text."""

from __future__ import annotations

import datetime as dt
import random
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from platewise.functions import typing as TY
from platewise.functions.geo import distance_miles
from platewise.functions.text import geocode_query, short_date


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("text, expected", [
    ("95", 95), (" 95 ", 95), ("+7", 7), ("-3", -3), (None, None),
    ("", None), ("P", None), ("95.0", None), ("9 5", None), ("99999999999", None),
])
def test_strict_integer(spark, text, expected):
    assert _one(spark, TY.parse_int, text) == expected


@pytest.mark.parametrize("text, bad", [
    ("", False), ("P", False), (None, False), ("12", False), ("p", True), ("x", True),
])
def test_sentinel_scores_are_not_failures(spark, text, bad):
    assert _one(spark, lambda c: TY.bad("sentinel_int", c), text) is bad
    assert _one(spark, TY.parse_sentinel_int, text) == (12 if text == "12" else None)


@pytest.mark.parametrize("text, expected", [
    ("2021-02-14T09:30:00.000", dt.date(2021, 2, 14)),
    ("2021-02-14", dt.date(2021, 2, 14)),
    ("2/14/2021", dt.date(2021, 2, 14)),
    ("02/04/2021", dt.date(2021, 2, 4)),
    ("2021", None), ("2024-02-30", None), ("13/01/2021", None), ("yesterday", None),
])
def test_dates(spark, text, expected):
    assert _one(spark, TY.parse_date, text) == expected
    assert _one(spark, lambda c: TY.bad("date", c), text) is (expected is None)


@pytest.mark.parametrize("text, expected", [
    ("2021-02-14T09:30:00.000", dt.datetime(2021, 2, 14, 9, 30)),
    ("2021-02-14T09:30:00", dt.datetime(2021, 2, 14, 9, 30)),
    ("2021-02-14 09:30:00", None), ("2021-02-14T25:00:00", None),
])
def test_timestamps(spark, text, expected):
    assert _one(spark, TY.parse_timestamp, text) == expected


@pytest.mark.parametrize("text, expected", [
    ("on", True), (" Y ", True), ("TRUE", True), ("t", True), ("1", True),
    ("off", False), (" NO ", False), ("f", False), ("0", False),
    ("maybe", None), ("", None), (None, None),
])
def test_flags(spark, text, expected):
    assert _one(spark, TY.parse_flag, text) == expected


def test_short_date(spark):
    got = (spark.createDataFrame([(dt.date(2021, 2, 14),), (None,)], "d date")
           .select(short_date(F.col("d")).alias("s")).collect())
    assert [r.s for r in got] == ["02/14/21", None]


def test_distances(spark):
    # Same point; 0.01 degree north; 1 degree north; antipode; NULL latitude.
    rows = [(0.0, 0.0, "0", "0"), (0.0, 0.0, "0.01", "0"), (0.0, 0.0, "1", "0"),
            (0.0, 0.0, "0", "180"), (0.0, 0.0, None, "0")]
    df = spark.createDataFrame(rows, "a double, b double, c string, d string").select(
        distance_miles(F.col("a"), F.col("b"), F.col("c").cast("decimal(12,7)"),
                       F.col("d").cast("decimal(12,7)")).alias("m"))
    assert [r.m for r in df.collect()] == [Decimal("0.00"), Decimal("0.69"),
                                           Decimal("69.17"), Decimal("12450.79"), None]


def test_geocode_query_text(spark):
    rows = [(" 12 Oak St #2 ", "East Point", "GA", "30344"),
            ("1 A*B~C", "X", "GA", "30344 1234"),
            ("9 Main", None, "GA", "30344")]
    df = spark.createDataFrame(rows, "a string, c string, s string, z string")
    got = [r.q for r in df.select(geocode_query(F.col("a"), F.col("c"), F.col("s"),
                                                F.col("z")).alias("q")).collect()]
    assert got == ["12+Oak+St+%232+East+Point+GA+30344",
                   "1+A%2AB~C+X+GA+30344%201234", None]


def test_timestamp_literal_ignores_time_zones(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = spark.range(1).select(TY.timestamp_literal(dt.datetime(2024, 1, 1, 6, 30))
                                    .alias("t")).first().t
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == dt.datetime(2024, 1, 1, 6, 30)


def test_repeated_json_keys_keep_the_last_value_in_any_session(spark):
    from platewise.operators import nearest as N
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    # Made-up request: the latitude appears twice.
    payload = ('{"token": "t", "token_type": "k", "latitude": 1.5, "longitude": 2.5, '
               '"num_scores": 3, "latitude": 4.5}')
    df = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), payload)],
                               "request_id long, received_at timestamp_ntz, payload string")
    row = N.validate_requests(df).first()
    assert row.is_valid and row.latitude == 4.5


def _python_int(text):
    t = text.strip(" ")
    if re.fullmatch(r"[+-]?[0-9]+", t) and -2**31 <= int(t) < 2**31:
        return int(t)
    return None


def _python_date(text):
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})([T ].*)?", text, re.S)
    us = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", text)
    try:
        if m:
            return dt.date(int(m[1]), int(m[2]), int(m[3]))
        if us:
            return dt.date(int(us[3]), int(us[1]), int(us[2]))
    except ValueError:
        return None
    return None


def _python_flag(text):
    w = text.strip(" ").lower()
    return True if w in TY.TRUE_WORDS else False if w in TY.FALSE_WORDS else None


def test_parsers_agree_with_plain_rules_on_random_text(spark):
    # Made-up strings: random mixes of digits, signs, spaces, separators and words.
    rng = random.Random(7)
    pieces = ["1", "9", "0", "12", "2021", "-", "+", " ", "/", "T", "02", "31", "13",
              "yes", "No", "t", "OFF", "x", "2024-02-29", "2023-02-29", "\t", "00:00"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 5))) for _ in range(400)]
    texts += ["2021-02-14T09:30:00.000", "2/14/2021", " 42 ", "2147483648", "-2147483648"]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = df.select("v", TY.parse_int(F.col("v")).alias("i"), TY.parse_date(F.col("v")).alias("d"),
                    TY.parse_flag(F.col("v")).alias("f")).collect()
    for r in got:
        assert r.i == _python_int(r.v), r.v
        assert r.d == _python_date(r.v), r.v
        assert r.f == _python_flag(r.v), r.v
