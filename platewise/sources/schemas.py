"""Fixed schemas of the feeds, the raw stage tables and the keyed tables.

Feeds and raw files are read with an explicit all-text schema so a changed or
missing field never changes a column's type; typing happens in one place
(:mod:`platewise.functions.typing`).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Feed field names of one inspection record, in feed order.
FEED_FIELDS = [
    "inspection_id", "facility", "address", "city", "state", "zipcode", "date",
    "permit_number", "score", "grade", "purpose", "risk_type", "last_score",
    "last_grade", "last_date", "prior_score", "prior_grade", "prior_date",
    "follow_up_needed", "follow_up_date", "date_time_in", "date_time_out",
]

# Feed fields that the raw and keyed tables store under another name.
FEED_TO_RAW = {
    "date": "inspection_date",
    "last_score": "last_inspection_score",
    "last_grade": "last_inspection_grade",
    "last_date": "last_inspection_date",
    "prior_score": "prior_inspection_score",
    "prior_grade": "prior_inspection_grade",
    "prior_date": "prior_inspection_date",
    "date_time_in": "inspector_date_time_in",
    "date_time_out": "inspector_date_time_out",
    "item": "inspection_item",
    "type": "inspection_type",
}
RAW_TO_FEED = {raw: feed for feed, raw in FEED_TO_RAW.items()}

# Raw inspection columns, in stage-table order.
RAW_INSPECTION_COLUMNS = [FEED_TO_RAW.get(f, f) for f in FEED_FIELDS]

# The historical inspections file adds one unused text column.
HISTORY_INSPECTION_COLUMNS = RAW_INSPECTION_COLUMNS + ["lat_long"]

# Raw violation columns, in stage-table order.
RAW_VIOLATION_COLUMNS = [
    "inspection_id", "inspection_item", "inspection_type", "facility", "address",
    "city", "state", "zipcode", "inspection_date", "permit_number", "score",
    "grade", "purpose", "risk_type", "last_inspection_score",
    "last_inspection_grade", "last_inspection_date", "prior_inspection_score",
    "prior_inspection_grade", "prior_inspection_date", "follow_up_needed",
    "follow_up_date", "foodborne_illness_risk", "inspector_date_time_in",
    "inspector_date_time_out",
]

# Violation feed fields, in feed order.
VIOLATION_FEED_FIELDS = (["inspection_id", "item", "type"] + FEED_FIELDS[1:]
                         + ["foodborne_illness_risk"])

PULL_COLUMNS = [T.StructField("pull_id", T.LongType()),
                T.StructField("pulled_at", T.TimestampNTZType())]


def text_schema(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


INSPECTION_FEED_SCHEMA = T.StructType(PULL_COLUMNS + text_schema(FEED_FIELDS).fields)
VIOLATION_FEED_SCHEMA = T.StructType(
    PULL_COLUMNS + text_schema(VIOLATION_FEED_FIELDS).fields)
INSPECTION_HISTORY_SCHEMA = text_schema(HISTORY_INSPECTION_COLUMNS)
VIOLATION_HISTORY_SCHEMA = text_schema(RAW_VIOLATION_COLUMNS)
RAW_INSPECTION_SCHEMA = text_schema(RAW_INSPECTION_COLUMNS)
RAW_VIOLATION_SCHEMA = text_schema(RAW_VIOLATION_COLUMNS)

COORDINATE = T.DecimalType(12, 7)
DISTANCE = T.DecimalType(10, 2)

ADDRESS_KEY = ["permit_number", "address", "city", "state", "zipcode"]

SAVED_GEOCODES_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in
     ["permit_number", "facility", "address", "city", "state", "zipcode"]]
    + [T.StructField("latitude", COORDINATE), T.StructField("longitude", COORDINATE)])

GEOCODER_REPLIES_SCHEMA = T.StructType(
    [T.StructField("reply_id", T.LongType()),
     T.StructField("requested_at", T.TimestampNTZType())]
    + [T.StructField(n, T.StringType()) for n in ADDRESS_KEY]
    + [T.StructField("http_status", T.IntegerType()),
       T.StructField("body", T.StringType())])

SCORE_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("payload", T.StringType()),
])

# How each raw inspection column is typed; the rest stay text.
DATE_COLUMNS = ["inspection_date", "last_inspection_date", "prior_inspection_date",
                "follow_up_date"]
STRICT_INT_COLUMNS = ["score"]
SENTINEL_INT_COLUMNS = ["last_inspection_score", "prior_inspection_score"]
FLAG_COLUMNS = ["follow_up_needed"]
TIMESTAMP_COLUMNS = ["inspector_date_time_in", "inspector_date_time_out"]
TYPED_RAW_COLUMNS = (DATE_COLUMNS + STRICT_INT_COLUMNS + SENTINEL_INT_COLUMNS
                     + FLAG_COLUMNS + TIMESTAMP_COLUMNS)

# The keyed inspections table.
INSPECTIONS_SCHEMA = T.StructType([
    T.StructField("inspection_id", T.StringType()),
    T.StructField("inspection_date", T.DateType()),
    T.StructField("permit_number", T.StringType()),
    T.StructField("facility", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("zipcode", T.StringType()),
    T.StructField("latitude", COORDINATE),
    T.StructField("longitude", COORDINATE),
    T.StructField("score", T.IntegerType()),
    T.StructField("grade", T.StringType()),
    T.StructField("purpose", T.StringType()),
    T.StructField("risk_type", T.StringType()),
    T.StructField("last_inspection_score", T.IntegerType()),
    T.StructField("last_inspection_grade", T.StringType()),
    T.StructField("last_inspection_date", T.DateType()),
    T.StructField("prior_inspection_score", T.IntegerType()),
    T.StructField("prior_inspection_grade", T.StringType()),
    T.StructField("prior_inspection_date", T.DateType()),
    T.StructField("follow_up_needed", T.BooleanType()),
    T.StructField("follow_up_date", T.DateType()),
    T.StructField("inspector_date_time_in", T.TimestampNTZType()),
    T.StructField("inspector_date_time_out", T.TimestampNTZType()),
    T.StructField("created_ymd", T.TimestampNTZType()),
    T.StructField("updated_ymd", T.TimestampNTZType()),
])
INSPECTION_COLUMNS = INSPECTIONS_SCHEMA.fieldNames()
INSPECTION_KEY = ["inspection_id"]
COORDINATE_COLUMNS = ["latitude", "longitude"]
AUDIT_COLUMNS = ["created_ymd", "updated_ymd"]
# The 21 columns an upsert replaces besides the key.
INSPECTION_LOADED_COLUMNS = [c for c in INSPECTION_COLUMNS
                             if c not in INSPECTION_KEY + COORDINATE_COLUMNS + AUDIT_COLUMNS]

# The keyed violations table.
VIOLATIONS_SCHEMA = T.StructType([
    T.StructField("inspection_id", T.StringType()),
    T.StructField("inspection_item", T.StringType()),
    T.StructField("inspection_type", T.StringType()),
    T.StructField("foodborne_illness_risk", T.BooleanType()),
    T.StructField("num_item_violations", T.IntegerType()),
    T.StructField("created_ymd", T.TimestampNTZType()),
    T.StructField("updated_ymd", T.TimestampNTZType()),
])
VIOLATION_COLUMNS = VIOLATIONS_SCHEMA.fieldNames()
VIOLATION_KEY = ["inspection_id", "inspection_item", "inspection_type",
                 "foodborne_illness_risk"]

# The narrow restaurant view.
VIEW_COLUMNS = ["permit_number", "facility", "address", "city", "state", "zipcode",
                "inspection_date", "score", "latitude", "longitude"]

# Answer of the closest-restaurants query.
CLOSEST_COLUMNS = ["restaurant", "address", "city", "state", "zipcode",
                   "inspection_date", "score", "latitude", "longitude", "distance"]


def conform(df, schema: T.StructType):
    """Select ``schema``'s columns from ``df`` in order, cast to its types."""
    from pyspark.sql import functions as F
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
