"""Closest restaurants: latest inspection per restaurant, distance, top-k.

A restaurant is a ``permit_number``. Its latest inspection is the row with
the greatest ``inspection_date`` (a NULL date counts as latest), ties broken
by ``inspection_id`` descending as text; all NULL permits form one group.
The latest row is used even without coordinates; such rows get a NULL
distance and sort after every located restaurant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewise.functions.geo import EARTH_RADIUS_M, METERS_TO_MILES, distance_miles
from platewise.functions.json import parse_whole
from platewise.functions.text import short_date
from platewise.session import allow_repeated_json_keys
from platewise.sources import schemas as S


def latest_per_key(df: DataFrame, key: str = "permit_number") -> DataFrame:
    """One whole row per ``key`` value: its latest inspection.

    ``row_number() == 1`` lets Catalyst insert a partial window group limit
    before the shuffle, so each map task sends at most one row per key.
    """
    w = Window.partitionBy(key).orderBy(F.col("inspection_date").desc_nulls_first(),
                                        F.col("inspection_id").desc_nulls_last())
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def answer_order() -> list[Column]:
    """Nearest first, NULL distances last, ties by permit number (NULL last)."""
    return [F.col("distance").asc_nulls_last(), F.col("permit_number").asc_nulls_last()]


def with_distance(latest: DataFrame, latitude: float | Column,
                  longitude: float | Column) -> DataFrame:
    lat = latitude if isinstance(latitude, Column) else F.lit(float(latitude))
    lon = longitude if isinstance(longitude, Column) else F.lit(float(longitude))
    return latest.withColumn("distance", distance_miles(lat, lon, F.col("latitude"),
                                                        F.col("longitude")))


def _answer_columns() -> list[Column]:
    return [F.col("facility").alias("restaurant"), "address", "city", "state", "zipcode",
            "inspection_date", "score", "latitude", "longitude", "distance"]


def check_k(k: int | None) -> None:
    if k is not None and k < 0:
        raise ValueError(f"the number of results must not be negative, got {k}")


def closest_restaurants(latest: DataFrame, latitude: float, longitude: float,
                        k: int | None) -> DataFrame:
    """The ``k`` restaurants of ``latest`` closest to the point, nearest first.

    ``latest`` is the output of :func:`latest_per_key`. ``k=None`` returns
    every restaurant, ``0`` none, a negative ``k`` raises. The plan is a scan,
    a projection and ``TakeOrderedAndProject``: a per-partition top-k merged
    on the driver, with no shuffle.
    """
    check_k(k)
    ranked = with_distance(latest, latitude, longitude).orderBy(*answer_order())
    if k is not None:
        ranked = ranked.limit(k)
    return ranked.select(*_answer_columns())


def score_answer(closest: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The client's view: name, inspection day as ``MM/dd/yy`` text, and score."""
    return closest.select(*(keep or []), "restaurant",
                          short_date(F.col("inspection_date")).alias("inspection_date"),
                          "score")


def inspections_view(inspections: DataFrame, name: str | None = None) -> DataFrame:
    """The narrow restaurant view; registered as a temporary view when ``name`` is given."""
    view = inspections.select(*S.VIEW_COLUMNS)
    if name:
        view.createOrReplaceTempView(name)
    return view


# --- request payloads ---------------------------------------------------------

REQUEST_KEYS = ["latitude", "longitude", "num_scores", "token", "token_type"]
_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
_INTEGRAL = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\([0-9]+,0\))$"


def _truthy(v: Column) -> Column:
    """JSON truthiness: not absent, null, false, 0, '', [] or {}."""
    t = F.schema_of_variant(v)
    falsy = (v.isNull() | (t == "VOID")
             | ((t == "BOOLEAN") & ~F.coalesce(F.try_variant_get(v, "$", "boolean"), F.lit(True)))
             | (t.rlike(_NUMERIC) & (F.try_variant_get(v, "$", "double") == 0))
             | ((t == "STRING") & (F.try_variant_get(v, "$", "string") == ""))
             | (t.startswith("ARRAY") & (F.array_size(F.try_variant_get(v, "$", "array<variant>")) == 0))
             | (t == "OBJECT<>"))
    return ~F.coalesce(falsy, F.lit(True))


def validate_requests(requests: DataFrame, payload: str = "payload",
                      keep: list[str] | None = None) -> DataFrame:
    """Flag each closest-restaurants payload and extract its point and count.

    Valid: a JSON object whose keys are exactly ``latitude``, ``longitude``,
    ``num_scores``, ``token`` and ``token_type`` (a repeated key counts once,
    its last value winning) with truthy token fields. Values of the other
    three keys are not checked: a non-number gives NULL. Token values never
    leave this function.
    """
    keep = keep or ["request_id", "received_at"]
    allow_repeated_json_keys(requests.sparkSession)
    v = parse_whole(payload)
    field = {k: F.try_variant_get(v, f"$.{k}", "variant") for k in REQUEST_KEYS}
    keys = F.array_sort(F.map_keys(F.try_variant_get(v, "$", "map<string,variant>")))
    valid = F.coalesce(F.schema_of_variant(v).startswith("OBJECT")
                       & (keys == F.array(*[F.lit(k) for k in sorted(REQUEST_KEYS)]))
                       & _truthy(field["token"]) & _truthy(field["token_type"]), F.lit(False))

    def number(k: str, pattern: str, to: str) -> Column:
        t = F.schema_of_variant(field[k])
        return F.when(valid & t.rlike(pattern), F.try_variant_get(field[k], "$", to))

    return requests.select(*keep, valid.alias("is_valid"),
                           number("latitude", _NUMERIC, "double").alias("latitude"),
                           number("longitude", _NUMERIC, "double").alias("longitude"),
                           number("num_scores", _INTEGRAL, "int").alias("num_scores"))


def answerable(validated: DataFrame) -> Column:
    """True for a valid request with a point and a result count of at least 0."""
    return F.coalesce(F.col("is_valid") & F.col("latitude").isNotNull()
                      & F.col("longitude").isNotNull() & (F.col("num_scores") >= 0), F.lit(False))


def rejection_reason() -> Column:
    """Why a validated request gets no answer."""
    return (F.when(~F.col("is_valid"), F.lit("invalid payload"))
            .when(F.col("latitude").isNull() | F.col("longitude").isNull(), F.lit("no point"))
            .otherwise(F.lit("no usable result count")))


# --- SQL table function ---------------------------------------------------------

def register_sql_function(spark: SparkSession, latest: DataFrame,
                          name: str = "closest_restaurants",
                          source_view: str = "restaurant_latest_inspections") -> None:
    """Register ``name(latitude, longitude, k)`` as a SQL table function.

    ``latest`` (one row per restaurant) is registered as ``source_view``. A
    SQL function cannot take ``LIMIT k`` from an argument, so the body counts the
    restaurants at each distance and keeps those with fewer than ``k`` nearer ones.
    Only restaurants at the distance where ``k`` is reached are ranked among
    themselves. ``k`` NULL returns every restaurant; a negative ``k`` raises.
    """
    latest.createOrReplaceTempView(source_view)
    order = "distance ASC NULLS LAST, permit_number ASC NULLS LAST"
    columns = ("permit_number, restaurant, address, city, state, zipcode, "
               "inspection_date, score, latitude, longitude, distance")
    # A negative k raises when the rows are ranked (raise_error is never folded away).
    checked_k = ("CASE WHEN k < 0 THEN raise_error('the number of results must not be "
                 "negative') ELSE k END")
    spark.sql(f"""
CREATE OR REPLACE TEMPORARY FUNCTION {name}(lat DOUBLE, lon DOUBLE, k INT)
RETURNS TABLE (restaurant STRING, address STRING, city STRING, state STRING,
               zipcode STRING, inspection_date DATE, score INT,
               latitude DECIMAL(12,7), longitude DECIMAL(12,7), distance DECIMAL(10,2))
RETURN
WITH located AS (
  SELECT permit_number, facility AS restaurant, address, city, state, zipcode,
         inspection_date, score, latitude, longitude,
         CAST(2 * {EARTH_RADIUS_M}D * asin(sqrt(CASE WHEN h > 1 THEN 1.0 ELSE h END))
              * {METERS_TO_MILES}D AS DECIMAL(10,2)) AS distance
  FROM (SELECT *, pow(sin((radians(CAST(latitude AS DOUBLE)) - radians(lat % 360)) / 2), 2)
                  + cos(radians(lat % 360)) * cos(radians(CAST(latitude AS DOUBLE)))
                  * pow(sin(radians(CAST(longitude AS DOUBLE) - lon % 360) / 2), 2) AS h
        FROM {source_view})
),
-- Distances are in hundredths of a mile, so these are 1.3 million rows at most.
nearer AS (
  SELECT distance AS at, n, sum(n) OVER (ORDER BY distance ASC NULLS LAST) - n AS nearer
  FROM (SELECT distance, count(*) AS n FROM located GROUP BY distance)
),
counted AS (
  SELECT {columns}, n, nearer FROM located JOIN nearer ON distance <=> at WHERE nearer < {checked_k}
),
last_ones AS (
  SELECT *, row_number() OVER (PARTITION BY distance ORDER BY permit_number ASC NULLS LAST) AS place
  FROM counted WHERE nearer + n > k
)
SELECT restaurant, address, city, state, zipcode, inspection_date, score,
       latitude, longitude, distance
FROM (SELECT {columns} FROM located WHERE k IS NULL
      UNION ALL
      SELECT {columns} FROM counted WHERE nearer + n <= k
      UNION ALL
      SELECT {columns} FROM last_ones WHERE nearer + place <= k)
ORDER BY {order}
""")
