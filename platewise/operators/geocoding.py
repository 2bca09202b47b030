"""Address geocoding as table operators.

The worklist, the parsing of stored geocoder replies and the write-back of
coordinates are joins and aggregations on the address key
``(permit_number, address, city, state, zipcode)``, matched exactly (no
trimming or case folding; a NULL part never matches).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from platewise.functions.json import parse_whole
from platewise.functions.text import geocode_query
from platewise.session import allow_repeated_json_keys
from platewise.sources.schemas import ADDRESS_KEY, COORDINATE



def missing_location() -> Column:
    return F.col("latitude").isNull() | F.col("longitude").isNull()


def key_complete() -> Column:
    cond = None
    for k in ADDRESS_KEY:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    return cond


def geocode_worklist(inspections: DataFrame) -> DataFrame:
    """Distinct address keys of rows lacking a coordinate, by zip code (NULL last)."""
    return (inspections.where(missing_location())
            .select(*ADDRESS_KEY).distinct()
            .orderBy(F.col("zipcode").asc_nulls_last(), *[F.col(k).asc_nulls_last()
                                                          for k in ADDRESS_KEY]))


def ungeocoded_facilities(inspections: DataFrame) -> DataFrame:
    """Distinct facility, address and coordinates of rows lacking a coordinate."""
    return (inspections.where(missing_location())
            .select("facility", "address", "city", "state", "zipcode",
                    "latitude", "longitude").distinct())


def geocode_snapshot(inspections: DataFrame) -> DataFrame:
    """Distinct key, facility and coordinates of rows with both coordinates set."""
    return (inspections.where(F.col("latitude").isNotNull()
                              & F.col("longitude").isNotNull())
            .select("permit_number", "facility", "address", "city", "state",
                    "zipcode", "latitude", "longitude").distinct())


def reset_coordinates(inspections: DataFrame) -> DataFrame:
    """Set both coordinates to NULL on every row."""
    return inspections.withColumns({c: F.lit(None).cast(COORDINATE)
                                    for c in ("latitude", "longitude")})


def one_location_per_key(geocodes: DataFrame) -> DataFrame:
    """Reduce saved geocodes to one location per address key: the greatest pair.

    Keys with a NULL part are dropped, since they can never match.
    """
    return (geocodes.where(key_complete())
            .groupBy(*ADDRESS_KEY)
            .agg(F.max(F.struct("latitude", "longitude")).alias("_location"))
            .select(*ADDRESS_KEY, F.col("_location.latitude").alias("_lat"),
                    F.col("_location.longitude").alias("_lng")))


def apply_locations(inspections: DataFrame, locations: DataFrame,
                    only_missing: bool) -> DataFrame:
    """Overwrite coordinates from ``locations`` (one row per key: ``_lat``, ``_lng``).

    With ``only_missing`` only rows lacking a coordinate are touched: rows
    that have both pass through without joining, so only the (usually small)
    ungeocoded part is shuffled against the locations. Other columns,
    including ``updated_ymd``, never change, and the row count is unchanged
    (a left join on the five key columns; a NULL key part never matches).
    """
    if only_missing:
        have = inspections.where(~missing_location())
        need = inspections.where(missing_location())
        return have.unionByName(apply_locations(need, locations, only_missing=False))
    joined = inspections.join(locations, on=ADDRESS_KEY, how="left")
    matched = F.col("_lat").isNotNull() | F.col("_lng").isNotNull()
    return joined.select(*[
        (F.when(matched, F.col(f"_{'lat' if c == 'latitude' else 'lng'}"))
          .otherwise(F.col(c)).alias(c)) if c in ("latitude", "longitude") else F.col(c)
        for c in inspections.columns])


def _reply_fields(replies: DataFrame) -> DataFrame:
    """Add parsed reply columns: object check, status text, last result's location."""
    allow_repeated_json_keys(replies.sparkSession)
    v = parse_whole("body")
    status = F.try_variant_get(v, "$.status", "variant")
    last = F.try_element_at(F.try_variant_get(v, "$.results", "array<variant>"), F.lit(-1))
    lat = F.try_variant_get(last, "$.geometry.location.lat", "variant")
    lng = F.try_variant_get(last, "$.geometry.location.lng", "variant")
    numeric = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
    return replies.withColumns({
        "_is_object": F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False)),
        "_status_is_text": F.coalesce(F.schema_of_variant(status) == "STRING", F.lit(False)),
        "_status": F.try_variant_get(status, "$", "string"),
        "_has_location": F.coalesce(F.schema_of_variant(lat).rlike(numeric)
                                    & F.schema_of_variant(lng).rlike(numeric), F.lit(False)),
        # Read as an exact decimal so the rounding to 7 places is half-up on
        # the delivered digits, not on a binary double.
        "_lat": F.try_variant_get(lat, "$", "decimal(38,15)").try_cast(COORDINATE),
        "_lng": F.try_variant_get(lng, "$", "decimal(38,15)").try_cast(COORDINATE),
    })


def _usable() -> Column:
    return ((F.col("http_status") == 200) & F.col("_is_object") & F.col("_status_is_text")
            & (F.col("_status") == "OK") & F.col("_has_location")
            & F.col("_lat").isNotNull() & F.col("_lng").isNotNull())


def usable_replies(replies: DataFrame) -> DataFrame:
    """Replies that yield a location: HTTP 200, a JSON object, status ``OK`` and a
    last result with numeric ``geometry.location.lat``/``lng`` that fit a coordinate.

    The location is the last result's, rounded half-up to 7 places.
    """
    return (_reply_fields(replies).where(_usable())
            .select("reply_id", "requested_at", *ADDRESS_KEY,
                    F.col("_lat").alias("latitude"),
                    F.col("_lng").alias("longitude")))


def reply_outcomes(replies: DataFrame) -> DataFrame:
    """Outcome of each reply: no_reply, http_<code>, unparsable, usable,
    ok_without_location, or the delivered status text."""
    r = _reply_fields(replies)
    outcome = (F.when(F.col("http_status").isNull(), F.lit("no_reply"))
                .when(F.col("http_status") != 200,
                      F.concat(F.lit("http_"), F.col("http_status").cast("string")))
                .when(~F.col("_is_object"), F.lit("unparsable"))
                .when(_usable(), F.lit("usable"))
                .when(F.col("_status_is_text") & (F.col("_status") == "OK"),
                      F.lit("ok_without_location"))
                .when(F.col("_status_is_text"), F.col("_status"))
                .otherwise(F.lit("unparsable")))
    return r.withColumn("outcome", outcome)


def earliest_usable_reply(replies: DataFrame) -> DataFrame:
    """Per address key, when its earliest usable reply (by ``requested_at``, then
    ``reply_id``) was asked for, and its location."""
    return (usable_replies(replies).where(key_complete())
            .groupBy(*ADDRESS_KEY)
            .agg(F.min_by(F.struct("requested_at", F.col("latitude").alias("_lat"),
                                   F.col("longitude").alias("_lng")),
                          F.struct("requested_at", "reply_id")).alias("_reply"))
            .select(*ADDRESS_KEY, "_reply.*"))


def earliest_usable_location(replies: DataFrame) -> DataFrame:
    """Per address key, the location of its earliest usable reply."""
    return earliest_usable_reply(replies).drop("requested_at")


def retag(inspections: DataFrame, saved: DataFrame, replies: DataFrame) -> DataFrame:
    """Clear all coordinates, then take each address's location from ``saved``
    geocodes or else from its earliest usable reply."""
    known = one_location_per_key(saved)
    found = earliest_usable_location(replies).join(known, ADDRESS_KEY, "left_anti")
    return apply_locations(reset_coordinates(inspections), known.unionByName(found), only_missing=False)


def geocode_requests(worklist: DataFrame) -> DataFrame:
    """Query text per worklist key; keys with a NULL part are skipped."""
    return (worklist.where(key_complete())
            .select(*ADDRESS_KEY, geocode_query(F.col("address"), F.col("city"),
                                                F.col("state"), F.col("zipcode"))
                    .alias("query")))


# A geocoder client: takes a batch of query texts, returns (http_status, body)
# per query. It runs inside executor tasks and must be picklable; the service
# key lives inside the client, never in a DataFrame column.
GeocodeClient = Callable[[pd.Series], pd.DataFrame]

REPLY_SCHEMA = T.StructType(
    [T.StructField(k, T.StringType()) for k in ADDRESS_KEY]
    + [T.StructField("requested_at", T.TimestampNTZType()),
       T.StructField("http_status", T.IntegerType()),
       T.StructField("body", T.StringType())])


def _ask(client: GeocodeClient, queries: pd.Series) -> pd.DataFrame:
    """Replies to ``queries``. A client that raises is asked again one query at a
    time, so one failed lookup costs one lookup."""
    try:
        return client(queries)
    except Exception:
        if len(queries) == 1:
            return pd.DataFrame({"http_status": [None], "body": [None]})
    return pd.concat([_ask(client, queries.iloc[i:i + 1]) for i in range(len(queries))], ignore_index=True)


def geocode(requests: DataFrame, client: GeocodeClient, partitions: int) -> DataFrame:
    """Look up every request with ``client``, in ``partitions`` parallel tasks.

    The partition count bounds the request rate on the paid service. A
    transport error is recorded as a reply with NULL status and body, so it
    is retried at the next run. Store the result before using it: a retried
    task would otherwise call the service again.
    """
    def lookups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            now = pd.Timestamp.now(tz="UTC").tz_localize(None)
            got = _ask(client, pdf["query"])
            out = pdf[ADDRESS_KEY].copy()
            out["requested_at"] = now
            out["http_status"] = got["http_status"].astype("Int32").values
            out["body"] = got["body"].values
            yield out

    return requests.repartition(partitions).mapInPandas(lookups, REPLY_SCHEMA)
