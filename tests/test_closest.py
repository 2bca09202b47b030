"""Latest row per restaurant, the closest-restaurants query in its three forms."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from platewise.functions.geo import distance_miles
from platewise.operators import knn as K
from platewise.operators import nearest as N
from platewise.sources import schemas as S

D = dt.date


def _inspections(spark, rows):
    """rows: (inspection_id, permit, date, lat, lon); other columns filled."""
    full = [(i, d, p, f"Name {p}", "1 Main St", "City", "GA", "30303",
             None if lat is None else Decimal(lat), None if lon is None else Decimal(lon),
             90) for i, p, d, lat, lon in rows]
    schema = ("inspection_id string, inspection_date date, permit_number string, "
              "facility string, address string, city string, state string, zipcode string, "
              "latitude decimal(12,7), longitude decimal(12,7), score int")
    return spark.createDataFrame(full, schema)


def test_latest_row_rules(spark):
    df = _inspections(spark, [
        ("1", "P-1", D(2021, 2, 1), "33.0", "-84.0"),
        ("2", "P-1", None, None, None),                  # NULL date counts as latest
        ("9", "P-2", D(2021, 1, 1), None, None),
        ("10", "P-2", D(2021, 1, 1), None, None),        # '9' > '10' as text
        ("3", None, D(2020, 1, 1), None, None),          # NULL permits form one group
        ("4", None, D(2020, 5, 1), None, None),
        ("5", "P-3", D(2021, 3, 1), None, None),         # newer row without location
        ("6", "P-3", D(2021, 1, 1), "33.0", "-84.0"),
    ])
    got = {r.permit_number: r.inspection_id for r in N.latest_per_key(df).collect()}
    assert got == {"P-1": "2", "P-2": "9", None: "4", "P-3": "5"}


def _closest_fixture(spark):
    return N.latest_per_key(_inspections(spark, [
        ("1", "P-1", D(2021, 1, 1), "33.0144770", "-84.0"),   # ~1.0 mile north
        ("2", "P-2", D(2021, 1, 1), "33.0144770", "-84.0"),   # same distance, tie on permit
        ("3", "P-3", D(2021, 1, 1), "33.1", "-84.0"),
        ("4", "P-4", D(2021, 1, 1), None, None),             # no coordinates
        ("5", None, D(2021, 1, 1), None, None),
    ]))


def test_nulls_last_and_ties_by_permit(spark):
    latest = _closest_fixture(spark)
    got = N.closest_restaurants(latest, 33.0, -84.0, None).collect()
    assert [r.restaurant for r in got] == ["Name P-1", "Name P-2", "Name P-3", "Name P-4",
                                           "Name None"]
    assert got[3].distance is None and got[4].distance is None
    assert [r.restaurant for r in N.closest_restaurants(latest, 33.0, -84.0, 2).collect()] \
        == ["Name P-1", "Name P-2"]
    assert N.closest_restaurants(latest, 33.0, -84.0, 0).count() == 0
    with pytest.raises(ValueError):
        N.closest_restaurants(latest, 33.0, -84.0, -1)


def test_columns_and_types(spark):
    got = N.closest_restaurants(_closest_fixture(spark), 33.0, -84.0, 3)
    assert got.columns == S.CLOSEST_COLUMNS
    assert dict(got.dtypes)["distance"] == "decimal(10,2)"
    scores = N.score_answer(got)
    assert scores.columns == ["restaurant", "inspection_date", "score"]
    assert scores.first().inspection_date == "01/01/21"


def test_sql_function_matches_dataframe_query(spark):
    latest = _closest_fixture(spark)
    N.register_sql_function(spark, latest, name="closest_test")
    for k in (1, 2, 4, 5, 7):
        sql = spark.sql(f"SELECT * FROM closest_test(33.0, -84.0, {k})").collect()
        df = N.closest_restaurants(latest, 33.0, -84.0, k).collect()
        assert sql == df
    assert spark.sql("SELECT * FROM closest_test(33.0, -84.0, NULL)").count() == 5
    with pytest.raises(Exception):
        spark.sql("SELECT * FROM closest_test(33.0, -84.0, -1)").collect()


def _brute_force(requests, latest):
    """Every request paired with every restaurant: the definition, for small inputs."""
    pairs = requests.crossJoin(latest.select(
        "permit_number", F.col("facility").alias("restaurant"),
        F.col("latitude").alias("rlat"), F.col("longitude").alias("rlon")))
    pairs = pairs.withColumn("distance", distance_miles(F.col("latitude"), F.col("longitude"),
                                                        F.col("rlat"), F.col("rlon")))
    w = Window.partitionBy("request_id").orderBy(F.col("distance").asc_nulls_last(),
                                                 F.col("permit_number").asc_nulls_last())
    return (pairs.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= F.col("num_scores"))
            .select("request_id", "rank", "restaurant", "distance"))


@pytest.mark.parametrize("base_cell", [None, 0.001, 0.05])
def test_batch_equals_brute_force(spark, base_cell):
    rows = []
    for i in range(60):
        lat = f"{33.5 + (i * 7919 % 600) / 1000:.7f}"
        lon = f"{-84.7 + (i * 104729 % 600) / 1000:.7f}"
        located = i % 7 != 0
        rows.append((str(i), f"P-{i % 50:02d}", D(2021, 1, 1 + i % 28),
                     lat if located else None, lon if located else None))
    latest = N.latest_per_key(_inspections(spark, rows))
    reqs = spark.createDataFrame(
        [(1, 33.75, -84.39, 3), (2, 33.75, -84.39, 10), (3, 0.0, 0.0, 2),
         (4, 33.6, -84.6, 0), (5, 34.0, -84.0, 55), (6, 33.75, -84.39, 1),
         (7, -33.0, 151.0, 4)],
        "request_id long, latitude double, longitude double, num_scores int")
    got = K.closest_restaurants_batch(reqs, latest, base_cell=base_cell)
    assert got.columns == ["request_id", "rank"] + S.CLOSEST_COLUMNS
    assert (sorted(tuple(r) for r in got.select("request_id", "rank", "restaurant",
                                                "distance").collect())
            == sorted(tuple(r) for r in _brute_force(reqs, latest).collect()))
    counts = {r.request_id: r["count"] for r in got.groupBy("request_id").count().collect()}
    groups = latest.count()
    assert counts == {1: 3, 2: 10, 3: 2, 5: min(55, groups), 6: 1, 7: 4}


def test_batch_single_point_equals_flagship(spark):
    latest = _closest_fixture(spark)
    reqs = spark.createDataFrame([(1, 33.0, -84.0, 4)],
                                 "request_id long, latitude double, longitude double, num_scores int")
    batch = K.closest_restaurants_batch(reqs, latest).orderBy("rank").drop("request_id", "rank")
    assert batch.collect() == N.closest_restaurants(latest, 33.0, -84.0, 4).collect()


def test_batch_at_the_date_line_the_poles_and_beyond(spark):
    places = [(33.7, -84.3), (10.0, 179.99), (10.0, -179.995), (9.5, 179.2), (10.2, -179.0), (89.9, 0.0), (89.8, 180.0),
              (-45.0, 170.0)]
    latest = N.latest_per_key(_inspections(spark, [
        (str(i), f"P-{i}", D(2021, 1, 1), str(lat), str(lon)) for i, (lat, lon) in enumerate(places)]))
    points = [(10.0, 179.999), (10.0, -179.999), (10.0, 539.9), (90.0, 12.0), (-90.0, 0.0), (95.0, 10.0), (1e15, 3.0),
              (1e20, 1e20), (0.0, 0.0)]
    reqs = spark.createDataFrame([(10 * i + k, lat, lon, k) for i, (lat, lon) in enumerate(points) for k in (1, 3)]
                                 + [(999, 10.0, 180.0, 2147483647)],
                                 "request_id long, latitude double, longitude double, num_scores int")
    got = K.closest_restaurants_batch(reqs, latest).select("request_id", "rank", "restaurant", "distance")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, _brute_force(reqs, latest).collect()))


def test_points_are_dealt_to_tasks_by_the_cells_they_open(spark, monkeypatch):
    tasks, ranked = [], K._ranked
    monkeypatch.setattr(K, "TASK_WORK", 500)
    monkeypatch.setattr(K, "_ranked", lambda points, restaurants, n: tasks.append(n) or ranked(points, restaurants, n))
    # Made-up restaurants on a line; each request asks for the three around it.
    latest = spark.range(60).selectExpr(
        "concat('P', lpad(id, 3, '0')) permit_number", "concat('R', id) facility", "'' address", "'' city", "'' state", "'' zipcode",
        "DATE'2024-01-01' inspection_date", "90 score", "CAST(33 + id / 100 AS decimal(12,7)) latitude", "CAST(-84 AS decimal(12,7)) longitude")
    requests = spark.range(1, 59).selectExpr("id request_id", "CAST(33 + id / 100 AS double) latitude", "-84D longitude", "3 num_scores")
    placed = K.place(latest)
    for batch in (requests, requests.where("request_id > 30")):  # cells serve any number of batches
        got = {}
        for r in K.closest_restaurants_batch(batch, placed).collect():
            got.setdefault(r.request_id, set()).add(r.restaurant)
        assert got == {r.request_id: {f"R{r.request_id + d}" for d in (-1, 0, 1)} for r in batch.collect()}
    assert tasks == [-(-58 * (3 + K.OPENED) // 500), -(-28 * (3 + K.OPENED) // 500)]


def test_what_lies_beyond_a_known_bound_is_dropped_where_it_is_found(spark):
    # Two made-up cells beside a point that needs five restaurants and knows them within 0.1.
    point = spark.sql("SELECT 1L _point, 0D _qlat, 0D _qlon, 5 _k, 0D _x, 0D _y, 0D _z, 0.1D _bound, 0L _cx, 0L _cy, 0L _cz")
    box = ", ".join(f"far _{side}{a}" for a in K.AXES for side in ("lo", "hi"))
    cells = spark.sql(f"SELECT id _cx, 0L _cy, 0L _cz, 1L _n, {box}, 0L _px, 0L _py, 0L _pz FROM VALUES (1L, 0.01D), (2L, 0.5D) AS t(id, far)")
    assert [(r["_cx"], r["_k"]) for r in K._open_cells(point, cells).collect()] == [(1, 5)]
