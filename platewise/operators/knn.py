"""Exact k-nearest restaurants for a whole table of query points.

Pairing every request with every restaurant costs requests x restaurants.
Instead places are points of the unit sphere in space, where no date line, pole
or out-of-range coordinate needs care, and restaurants lie in a tree of cubic
cells. All points descend the tree together, one join per level. At each level
a point knows the number of restaurants of its cells and how near and how far
each can be. The nearest cells that hold ``k`` restaurants bound the k-th
distance, and only cells within that bound are opened. So a point far from all
restaurants opens few cells too. The bound goes down the tree with the point:
what lies beyond it is dropped in the join that finds it, before points are
brought together again. The restaurants left at the end are ranked by their distance.

Identical points are answered once, with the largest ``k`` asked there.
Restaurants without coordinates sort after all located ones, by permit number;
a point asking for more than the located count gets them next.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.geo import EARTH_RADIUS_MILES, distance_miles
from platewise.operators.nearest import answer_order
from platewise.sources.tables import materialize

# Smallest cell edge in sphere radii (about 20 feet). The edge adapts to the data.
MIN_EDGE = 1e-6
# A cell of the next level is 2**LEVEL_BITS times as wide.
LEVEL_BITS = 2
# Twice the rounding step of distances, in sphere radii: a restaurant further
# than the k-th distance plus this can't tie with or beat it.
SLACK = 0.02 / EARTH_RADIUS_MILES
# Levels below the top whose cells are broadcast. The top has 8 cells at most and
# a cell has 64 parts at most, so that is 32,768 cells.
BROADCAST_LEVELS = 2
# A point opens cells for its ``k`` restaurants and about OPENED more around them;
# a task takes points that open TASK_WORK together.
OPENED, TASK_WORK = 32, 50_000

POINT = ["_qlat", "_qlon"]
# What a point takes down the tree. Windows go by its number ``_point``: Spark adjusts
# floating-point keys first and would deal the points out anew.
CARRIED = ["_point", *POINT, "_k", "_x", "_y", "_z", "_bound"]
AXES = ["x", "y", "z"]
ANSWER_COLUMNS = ["restaurant", "address", "city", "state", "zipcode",
                  "inspection_date", "score", "latitude", "longitude", "distance"]


def _restaurants(latest: DataFrame) -> tuple[DataFrame, DataFrame]:
    located_cond = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    cols = ["permit_number", F.col("facility").alias("restaurant"), "address", "city",
            "state", "zipcode", "inspection_date", "score", "latitude", "longitude"]
    located = (latest.where(located_cond).select(*cols)
               .withColumns({"_rlat": F.col("latitude").cast("double"),
                             "_rlon": F.col("longitude").cast("double")}))
    unlocated = latest.where(~located_cond).select(*cols)
    return located, unlocated


def _on_sphere(lat: str, lon: str) -> dict[str, Column]:
    phi, lam = F.radians(F.col(lat) % 360), F.radians(F.col(lon) % 360)
    return {"_x": F.cos(phi) * F.cos(lam), "_y": F.cos(phi) * F.sin(lam), "_z": F.sin(phi)}


def _cell(level: int) -> list[Column]:
    return [F.shiftright(f"_c{a}", LEVEL_BITS * level).alias(f"_c{a}") for a in AXES]


def _cells(grid: DataFrame, level: int) -> DataFrame:
    """Cells of a level: the cell above (``_p*``), restaurants, and the box around them."""
    box = [f(f"_{a}").alias(f"_{name}{a}") for a in AXES for f, name in ((F.min, "lo"), (F.max, "hi"))]
    return (grid.groupBy(*_cell(level)).agg(F.count(F.lit(1)).alias("_n"), *box)
            .withColumns({f"_p{a}": F.shiftright(f"_c{a}", LEVEL_BITS) for a in AXES}))


def _length(parts: list[Column]) -> Column:
    return F.sqrt(reduce(Column.__add__, [p * p for p in parts]))


def _within_bound(near: Column) -> Column:
    """Whether what is ``near`` at least may be among the point's ``_k`` nearest, as far as known."""
    return F.col("_bound").isNull() | (near <= F.col("_bound") + SLACK)


def _open_cells(pairs: DataFrame, cells: DataFrame) -> DataFrame:
    """The parts of each point's cells that may hold one of its ``_k`` nearest restaurants."""
    above = [F.col(f"_c{a}").alias(f"_p{a}") for a in AXES]
    parts = pairs.select(*CARRIED, *above).join(cells, [f"_p{a}" for a in AXES])
    parts = parts.withColumns({
        "_near": _length([F.greatest(F.col(f"_lo{a}") - F.col(f"_{a}"), F.col(f"_{a}") - F.col(f"_hi{a}"), F.lit(0.0))
                          for a in AXES]),
        "_far": _length([F.greatest(F.abs(F.col(f"_{a}") - F.col(f"_lo{a}")), F.abs(F.col(f"_{a}") - F.col(f"_hi{a}")))
                         for a in AXES])}).where(_within_bound(F.col("_near")))
    point = Window.partitionBy("_point")
    within = F.sum("_n").over(point.orderBy("_far"))
    bound = F.min(F.when(F.col("_within") >= F.col("_k"), F.col("_far"))).over(point)
    return (parts.withColumn("_within", within).withColumn("_bound", bound).where(_within_bound(F.col("_near")))
            .select(*CARRIED, *[f"_c{a}" for a in AXES]))


def _edge(extents: list[float], n_located: int) -> float:
    """Cell edge at which a cell holds about two restaurants, at their average density."""
    long, wide = sorted(extents)[:0:-1]
    return max(MIN_EDGE, math.sqrt(2 * long * wide / n_located))


@dataclass(frozen=True)
class Restaurants:
    """Latest inspections dealt to cells once, to answer any number of batches."""

    count: int
    n_located: int
    located: DataFrame
    unlocated: DataFrame
    grid: DataFrame | None = None    # located restaurants with their smallest cells
    levels: tuple[DataFrame, ...] = ()  # cells of each level below the top, widest first
    top: Column | None = None        # the cells of the top level


def place(latest: DataFrame, base_cell: float | None = None) -> Restaurants:
    """Deals ``latest`` to cells. ``base_cell`` sets the edge of the smallest ones, in degrees."""
    spark = latest.sparkSession
    located, unlocated = _restaurants(latest)
    placed = located.select("permit_number", "_rlat", "_rlon").withColumns(_on_sphere("_rlat", "_rlon"))
    n_located, *ends = placed.agg(F.count(F.lit(1)), *[f(f"_{a}") for a in AXES for f in (F.min, F.max)]).first()
    restaurants = Restaurants(n_located + unlocated.count(), n_located, located, unlocated)
    if not n_located:
        return restaurants
    extents = [ends[i + 1] - ends[i] for i in (0, 2, 4)]
    edge = math.radians(base_cell) if base_cell else _edge(extents, n_located)
    grid = materialize(placed.withColumns({f"_c{a}": F.floor((F.col(f"_{a}") + 1) / edge) for a in AXES}),
                       spark, "restaurant-cells")
    # At the top level the restaurants span two cells along each axis at most.
    top = max(0, math.ceil(math.log(max(max(extents) / edge, 1), 2**LEVEL_BITS)))
    first = F.array(*[F.struct(*[F.lit(c[f"_c{a}"]).alias(f"_c{a}") for a in AXES])
                      for c in grid.select(*_cell(top)).distinct().collect()])
    levels = tuple(materialize(_cells(grid, level), spark, "cells") for level in range(top - 1, -1, -1))
    return replace(restaurants, grid=grid, levels=levels, top=first)


def _ranked(points: DataFrame, restaurants: Restaurants, tasks: int) -> DataFrame:
    """``_qlat, _qlon, rank, permit_number, distance`` of each point's nearest located restaurants.

    Points are few bytes but open many cells, so the number of ``tasks`` is set by what they open.
    """
    grid = restaurants.grid.withColumnsRenamed({f"_{a}": f"_r{a}" for a in AXES})
    pairs = (points.where(F.col("_k") > 0).repartition(tasks, "_point").withColumns(_on_sphere("_qlat", "_qlon"))
             .withColumn("_bound", F.lit(None).cast("double")).select(*CARRIED, F.inline(restaurants.top)))
    for depth, cells in enumerate(restaurants.levels, 1):
        pairs = _open_cells(pairs, F.broadcast(cells) if depth <= BROADCAST_LEVELS else cells)
    distance = distance_miles(F.col("_qlat"), F.col("_qlon"), F.col("_rlat"), F.col("_rlon"))
    rank = F.row_number().over(Window.partitionBy("_point").orderBy(*answer_order()))
    return (pairs.join(grid, [f"_c{a}" for a in AXES])
            .where(_within_bound(_length([F.col(f"_{a}") - F.col(f"_r{a}") for a in AXES])))
            .select("_point", *POINT, "_k", "permit_number", distance.alias("distance"))
            .withColumn("rank", rank).where(F.col("rank") <= F.col("_k"))
            .select(*POINT, "rank", "permit_number", "distance"))


def nearest_for_points(points: DataFrame, latest: DataFrame | Restaurants,
                       base_cell: float | None = None) -> DataFrame:
    """Top ``_k`` restaurants for each distinct point (``_qlat``, ``_qlon``, ``_k``).

    Returns ``_qlat, _qlon, rank`` and the answer columns, ranks 1..k in
    answer order. ``latest`` may have been dealt to cells before (:func:`place`).
    """
    restaurants = latest if isinstance(latest, Restaurants) else place(latest, base_cell)
    located, unlocated, n_located = restaurants.located, restaurants.unlocated, restaurants.n_located
    points = materialize(points.withColumn("_point", F.monotonically_increasing_id()), points.sparkSession, "request-points")
    opened = F.least("_k", F.lit(n_located)).cast("long") + OPENED
    max_k, work = points.agg(F.max("_k"), F.sum(opened)).first()
    result = None
    if n_located:
        result = _ranked(points, restaurants, math.ceil((work or 1) / TASK_WORK))
        # One latest row per permit (NULL permits are one group), so the
        # null-safe join adds exactly one row of details per answer.
        details = located.drop("_rlat", "_rlon")
        result = (result.join(details, result["permit_number"].eqNullSafe(details["permit_number"]))
                  .select(*POINT, "rank", *ANSWER_COLUMNS))
    need = points.where(F.col("_k") > n_located)
    if (max_k or 0) > n_located:
        fill = (unlocated.orderBy(F.col("permit_number").asc_nulls_last())
                .limit(int(max_k - n_located))
                .withColumn("_urank", F.row_number().over(
                    Window.orderBy(F.col("permit_number").asc_nulls_last())))
                .withColumn("distance", F.lit(None).cast("decimal(10,2)")))
        # One probe row per missing rank: an equi-join that emits only answer rows.
        probes = need.select(*POINT, F.explode(F.sequence(
            F.lit(1), (F.col("_k") - F.lit(n_located)).cast("int"))).alias("_urank"))
        extra = (probes.join(fill, "_urank")
                 .select(*POINT, (F.col("_urank") + F.lit(n_located)).cast("int")
                         .alias("rank"), *ANSWER_COLUMNS))
        result = extra if result is None else result.unionByName(extra)
    if result is None:
        result = points.limit(0).select(*POINT, F.lit(None).cast("int").alias("rank"),
                                        *[F.lit(None).alias(c) for c in ANSWER_COLUMNS])
    return result


def closest_restaurants_batch(requests: DataFrame, latest: DataFrame | Restaurants,
                              base_cell: float | None = None) -> DataFrame:
    """For each request ``(request_id, latitude, longitude, num_scores)``, its
    ``num_scores`` closest restaurants with ``rank`` 1, 2, ...

    Requests are answered per distinct point with the largest ``num_scores``
    asked there, then each request keeps the ranks up to its own count.
    """
    restaurants = latest if isinstance(latest, Restaurants) else place(latest, base_cell)
    req = requests.select("request_id", F.col("latitude").alias("_qlat"),
                          F.col("longitude").alias("_qlon"),
                          F.col("num_scores").alias("_n"))
    # No answer is longer than the list of restaurants.
    points = req.groupBy(*POINT).agg(F.least(F.max("_n"), F.lit(restaurants.count)).alias("_k"))
    answers = nearest_for_points(points, restaurants)
    return (req.join(answers, POINT)
            .where(F.col("rank") <= F.col("_n"))
            .select("request_id", F.col("rank").cast("int").alias("rank"), *ANSWER_COLUMNS))
