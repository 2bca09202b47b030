"""Reference SQL (DuckDB dialect) stating what the queries return.

The same rules as the Spark jobs, written independently as plain SQL over the
landed tables (registered as views under their table names). The test suite
runs them in DuckDB and compares the rows with the Spark results. The
replay is stated directly as "latest loaded pull per key", the shape the
one-pass refresh relies on.
"""

from __future__ import annotations

from platewise.functions.geo import EARTH_RADIUS_M, METERS_TO_MILES
from platewise.functions.typing import FALSE_WORDS, TRUE_WORDS
from platewise.sources import schemas as S

_ISO_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?"
_US_DATE = "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"
_ISO_TS = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?"
_RUN_TS = "TIMESTAMP '2024-01-01 00:00:00'"
_KEY5 = S.ADDRESS_KEY


def _words(ws):
    return ", ".join(f"'{w}'" for w in ws)


def sql_date(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, '{_ISO_DATE}') "
            f"THEN CAST(try_strptime(substr({x}, 1, 10), '%Y-%m-%d') AS DATE) "
            f"WHEN regexp_full_match({x}, '{_US_DATE}') "
            f"THEN CAST(try_strptime({x}, '%m/%d/%Y') AS DATE) END)")


def sql_int(x: str) -> str:
    t = f"trim({x}, ' ')"
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END)"


def sql_sentinel_int(x: str) -> str:
    return f"(CASE WHEN {x} IN ('', 'P') THEN NULL ELSE {sql_int(x)} END)"


def sql_ts(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, '{_ISO_TS}') "
            f"THEN TRY_CAST(replace({x}, 'T', ' ') AS TIMESTAMP) END)")


def sql_flag(x: str) -> str:
    w = f"lower(trim({x}, ' '))"
    return (f"(CASE WHEN {w} IN ({_words(TRUE_WORDS)}) THEN true "
            f"WHEN {w} IN ({_words(FALSE_WORDS)}) THEN false END)")


_KIND_SQL = {"date": sql_date, "int": sql_int, "sentinel_int": sql_sentinel_int,
             "timestamp": sql_ts, "flag": sql_flag}


def _kinds() -> dict[str, str]:
    from platewise.functions.typing import inspection_kinds
    return inspection_kinds()


def sql_bad(kind: str, x: str) -> str:
    extra = f" AND {x} NOT IN ('', 'P')" if kind == "sentinel_int" else ""
    return f"({x} IS NOT NULL AND {_KIND_SQL[kind](x)} IS NULL{extra})"


def _typed_columns(prefix: str, name_of) -> list[str]:
    """Typed select list of the 22 loaded columns from raw text ``prefix.name_of(col)``."""
    kinds = _kinds()
    out = []
    for c in S.INSPECTION_KEY + S.INSPECTION_LOADED_COLUMNS:
        src = f"{prefix}{name_of(c)}"
        out.append(f"{_KIND_SQL[kinds[c]](src)} AS {c}" if c in kinds else f"{src} AS {c}")
    return out


def _any_bad(name_of) -> str:
    return " OR ".join(sql_bad(k, name_of(c)) for c, k in _kinds().items())


def _eq5(a: str, b: str) -> str:
    return " AND ".join(f"{a}.{k} = {b}.{k}" for k in _KEY5)


def _feed_name(c: str) -> str:
    return S.RAW_TO_FEED.get(c, c)


def current_tables_ctes(inspection_feed: str = "inspection_feed",
                        violation_feed: str = "violation_feed") -> str:
    """CTEs of the initial load, the refresh replay and the geocode backfill."""
    typed_hist = ",\n    ".join(_typed_columns("h.", lambda c: c))
    loaded_from_change = ",\n    ".join(
        f"CASE WHEN c.inspection_id IS NOT NULL THEN c.{c} ELSE t.{c} END AS {c}"
        for c in S.INSPECTION_LOADED_COLUMNS)
    typed_feed = ",\n      ".join(_typed_columns("", _feed_name))
    cols = ", ".join(S.INSPECTION_COLUMNS)
    backfilled = ", ".join(
        (f"CASE WHEN (r.latitude IS NULL OR r.longitude IS NULL) AND e.latitude IS NOT NULL "
         f"THEN e.{c} ELSE r.{c} END AS {c}") if c in ("latitude", "longitude") else f"r.{c}"
        for c in S.INSPECTION_COLUMNS)
    key5 = ", ".join(_KEY5)
    not_null5 = " AND ".join(f"{k} IS NOT NULL" for k in _KEY5)
    return f"""
geo_lat AS (
  SELECT {key5}, max(latitude) AS lat FROM saved_geocodes WHERE {not_null5} GROUP BY ALL
),
geo AS (
  SELECT g.permit_number, g.address, g.city, g.state, g.zipcode, l.lat, max(g.longitude) AS lng
  FROM saved_geocodes g JOIN geo_lat l ON {_eq5('g', 'l')} AND g.latitude = l.lat
  GROUP BY ALL
),
initial_typed AS (
  SELECT {typed_hist},
    CAST(geo.lat AS DECIMAL(12,7)) AS latitude, CAST(geo.lng AS DECIMAL(12,7)) AS longitude,
    {_RUN_TS} AS created_ymd, {_RUN_TS} AS updated_ymd
  FROM inspection_history h LEFT JOIN geo ON {_eq5('h', 'geo')}
),
initial_inspections AS (SELECT {cols} FROM initial_typed),
initial_violations AS (
  SELECT inspection_id, inspection_item, coalesce(inspection_type, '-') AS inspection_type,
         {sql_flag('foodborne_illness_risk')} AS foodborne_illness_risk,
         CAST(count(*) AS INTEGER) AS num_item_violations,
         {_RUN_TS} AS created_ymd, {_RUN_TS} AS updated_ymd
  FROM violation_history GROUP BY 1, 2, 3, 4
),
feed_i AS (
  SELECT f.*, CAST(f.pulled_at AS DATE) AS as_of, {sql_date('f.date')} AS day
  FROM {inspection_feed} f
),
feed_ik AS (
  SELECT *, coalesce(day BETWEEN as_of - 21 AND as_of + 1, false) AS kept,
         (date IS NOT NULL AND day IS NULL) AS date_bad,
         ({_any_bad(_feed_name)}) AS row_bad
  FROM feed_i
),
pull_i_id AS (
  SELECT pull_id, inspection_id, max(pulled_at) AS pulled_at, count(*) AS n,
         sum(CAST(kept AS INTEGER)) AS kept, sum(CAST(date_bad AS INTEGER)) AS date_bad,
         sum(CAST(kept AND row_bad AS INTEGER)) AS value_bad
  FROM feed_ik GROUP BY pull_id, inspection_id
),
pull_i AS (
  SELECT pull_id, sum(n) AS records,
    CASE WHEN sum(date_bad) > 0 OR sum(value_bad) > 0
           OR sum(CASE WHEN inspection_id IS NULL THEN kept ELSE 0 END) > 0
           OR sum(CASE WHEN inspection_id IS NOT NULL AND kept > 1 THEN 1 ELSE 0 END) > 0
         THEN 'failure' ELSE 'success' END AS status
  FROM pull_i_id GROUP BY pull_id
),
chg_i AS (
  SELECT k.pull_id, k.pulled_at,
      {typed_feed}
  FROM feed_ik k JOIN pull_i p ON k.pull_id = p.pull_id
  WHERE p.status = 'success' AND k.kept
),
last_i AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY inspection_id ORDER BY pulled_at DESC, pull_id DESC) AS rn,
           min(pulled_at) OVER (PARTITION BY inspection_id) AS first_ts
    FROM chg_i) WHERE rn = 1
),
refreshed_inspections AS (
  SELECT coalesce(t.inspection_id, c.inspection_id) AS inspection_id,
    {loaded_from_change},
    t.latitude, t.longitude,
    CASE WHEN t.inspection_id IS NOT NULL THEN t.created_ymd ELSE c.first_ts END AS created_ymd,
    CASE WHEN c.inspection_id IS NOT NULL THEN c.pulled_at ELSE t.updated_ymd END AS updated_ymd
  FROM initial_inspections t FULL OUTER JOIN last_i c ON t.inspection_id = c.inspection_id
),
reply_json AS (
  SELECT *, CASE WHEN json_valid(body) THEN body END AS jbody FROM geocoder_replies
),
reply_fields AS (
  SELECT *, json_type(jbody) AS body_type,
    CASE WHEN json_type(jbody) = 'OBJECT' THEN json_type(jbody, '$.status') END AS status_type,
    CASE WHEN json_type(jbody) = 'OBJECT' THEN json_extract_string(jbody, '$.status') END AS status_text,
    CASE WHEN json_type(jbody) = 'OBJECT' AND json_type(jbody, '$.results') = 'ARRAY'
         THEN json_type(jbody, '$.results[#-1].geometry.location.lat') END AS lat_type,
    CASE WHEN json_type(jbody) = 'OBJECT' AND json_type(jbody, '$.results') = 'ARRAY'
         THEN json_type(jbody, '$.results[#-1].geometry.location.lng') END AS lng_type
  FROM reply_json
),
reply_usable AS (
  SELECT *, (http_status = 200 AND body_type = 'OBJECT' AND status_type = 'VARCHAR'
             AND status_text = 'OK'
             AND coalesce(lat_type IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT'), false)
             AND coalesce(lng_type IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT'), false)) AS usable
  FROM reply_fields
),
usable_replies AS (
  SELECT reply_id, requested_at, {key5},
    CAST(CAST(json_extract(jbody, '$.results[#-1].geometry.location.lat') AS DOUBLE) AS DECIMAL(12,7)) AS latitude,
    CAST(CAST(json_extract(jbody, '$.results[#-1].geometry.location.lng') AS DOUBLE) AS DECIMAL(12,7)) AS longitude
  FROM reply_usable WHERE usable
),
earliest_reply AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY {key5} ORDER BY requested_at, reply_id) AS rn
    FROM usable_replies WHERE {not_null5}) WHERE rn = 1
),
current_inspections AS (
  SELECT {backfilled}
  FROM refreshed_inspections r LEFT JOIN earliest_reply e ON {_eq5('r', 'e')}
),
latest_inspections AS (
  SELECT {cols} FROM (
    SELECT *, row_number() OVER (PARTITION BY permit_number
                                 ORDER BY inspection_date DESC NULLS FIRST, inspection_id DESC) AS rn
    FROM current_inspections) WHERE rn = 1
),
feed_v AS (
  SELECT f.*, CAST(f.pulled_at AS DATE) AS as_of, {sql_date('f.date')} AS day
  FROM {violation_feed} f
),
feed_vk AS (
  SELECT *, coalesce(day BETWEEN as_of - 21 AND as_of + 1, false) AS kept,
         (date IS NOT NULL AND day IS NULL) AS date_bad,
         (inspection_id IS NULL OR item IS NULL OR {sql_flag('foodborne_illness_risk')} IS NULL) AS key_gap
  FROM feed_v
),
pull_v AS (
  SELECT v.pull_id, count(*) AS records,
    CASE WHEN any_value(pi.status) = 'failure' THEN 'skipped'
         WHEN sum(CAST(v.date_bad AS INTEGER)) > 0 OR sum(CAST(v.kept AND v.key_gap AS INTEGER)) > 0
         THEN 'failure' ELSE 'success' END AS status
  FROM feed_vk v LEFT JOIN pull_i pi ON v.pull_id = pi.pull_id GROUP BY v.pull_id
),
chg_v AS (
  SELECT k.pull_id, max(k.pulled_at) AS pulled_at, k.inspection_id, k.item AS inspection_item,
         coalesce(k.type, '-') AS inspection_type,
         {sql_flag('k.foodborne_illness_risk')} AS foodborne_illness_risk,
         CAST(count(*) AS INTEGER) AS num_item_violations
  FROM feed_vk k JOIN pull_v p ON k.pull_id = p.pull_id
  WHERE p.status = 'success' AND k.kept
  GROUP BY k.pull_id, 3, 4, 5, 6
),
last_v AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY inspection_id, inspection_item, inspection_type,
                                 foodborne_illness_risk ORDER BY pulled_at DESC, pull_id DESC) AS rn,
           min(pulled_at) OVER (PARTITION BY inspection_id, inspection_item, inspection_type,
                                foodborne_illness_risk) AS first_ts
    FROM chg_v) WHERE rn = 1
),
refreshed_violations AS (
  SELECT coalesce(t.inspection_id, c.inspection_id) AS inspection_id,
    coalesce(t.inspection_item, c.inspection_item) AS inspection_item,
    coalesce(t.inspection_type, c.inspection_type) AS inspection_type,
    coalesce(t.foodborne_illness_risk, c.foodborne_illness_risk) AS foodborne_illness_risk,
    CASE WHEN c.inspection_id IS NOT NULL THEN c.num_item_violations ELSE t.num_item_violations END AS num_item_violations,
    CASE WHEN t.inspection_id IS NOT NULL THEN t.created_ymd ELSE c.first_ts END AS created_ymd,
    CASE WHEN c.inspection_id IS NOT NULL THEN c.pulled_at ELSE t.updated_ymd END AS updated_ymd
  FROM initial_violations t FULL OUTER JOIN last_v c
    ON t.inspection_id = c.inspection_id AND t.inspection_item = c.inspection_item
   AND t.inspection_type = c.inspection_type AND t.foodborne_illness_risk = c.foodborne_illness_risk
)"""


def _with(body: str, **feeds) -> str:
    return f"WITH {current_tables_ctes(**feeds)}\n{body}"


def _distance(lat, lon, table: str = "") -> str:
    """Distance in miles from the point (numbers or SQL expressions) to the row."""
    p = f"{table}." if table else ""
    lat2 = f"CAST({p}latitude AS DOUBLE)"
    lon2 = f"CAST({p}longitude AS DOUBLE)"
    h = (f"(pow(sin((radians({lat2}) - radians({lat})) / 2), 2) + cos(radians({lat})) * "
         f"cos(radians({lat2})) * pow(sin(radians({lon2} - {lon}) / 2), 2))")
    miles = (f"({2 * EARTH_RADIUS_M} * asin(sqrt(CASE WHEN {h} > 1 THEN 1.0 ELSE {h} END)) "
             f"* {METERS_TO_MILES})")
    # Half-up rounding of the shortest decimal text of the double, as Spark's cast does.
    return (f"CAST(coalesce(TRY_CAST(CAST({miles} AS VARCHAR) AS DECIMAL(38,18)), "
            f"CAST({miles} AS DECIMAL(38,18))) AS DECIMAL(10,2))")


def _closest(source: str, lat: float, lon: float, k: int | None) -> str:
    limit = f"LIMIT {k}" if k is not None else ""
    return f"""SELECT facility AS restaurant, address, city, state, zipcode, inspection_date, score,
       latitude, longitude, {_distance(lat, lon)} AS distance
FROM {source}
ORDER BY distance ASC NULLS LAST, permit_number ASC NULLS LAST {limit}"""


_POINT = (33.7650, -84.3870)
_INSP_COLS = ", ".join(S.INSPECTION_COLUMNS)

INITIAL_LOAD_INSPECTIONS_SQL = _with("SELECT * FROM initial_inspections")
INITIAL_LOAD_VIOLATIONS_SQL = _with("SELECT * FROM initial_violations")
REFRESHED_INSPECTIONS_SQL = _with(f"SELECT {_INSP_COLS} FROM refreshed_inspections")
REFRESHED_VIOLATIONS_SQL = _with("SELECT * FROM refreshed_violations")
NEWEST_PULL_REFRESH_SQL = _with(
    f"SELECT {_INSP_COLS} FROM refreshed_inspections",
    inspection_feed="(SELECT * FROM inspection_feed WHERE pull_id = "
                    "(SELECT max(pull_id) FROM inspection_feed))")
CURRENT_INSPECTIONS_SQL = _with("SELECT * FROM current_inspections")
LATEST_INSPECTIONS_SQL = _with("SELECT * FROM latest_inspections")
LOAD_METRICS_SQL = _with("""
SELECT coalesce(i.pull_id, v.pull_id) AS pull_id,
       CAST(coalesce(i.records, 0) AS BIGINT) AS inspections_extracted,
       CAST(coalesce(v.records, 0) AS BIGINT) AS violations_extracted,
       coalesce(i.status, 'success') AS inspections_status,
       coalesce(v.status, CASE WHEN i.status = 'failure' THEN 'skipped' ELSE 'success' END) AS violations_status
FROM pull_i i FULL OUTER JOIN pull_v v ON i.pull_id = v.pull_id""")

CLOSEST_RESTAURANTS_SQL = _with(_closest("latest_inspections", *_POINT, 10))
CLOSEST_RESTAURANT_SCORES_SQL = _with(f"""
SELECT restaurant, strftime(inspection_date, '%m/%d/%y') AS inspection_date, score
FROM ({_closest("latest_inspections", *_POINT, 10)})""")
RESTAURANT_DISTANCES_SQL = _with(_closest("latest_inspections", *_POINT, None))
CLOSEST_AFTER_INITIAL_LOAD_SQL = _with(f"""
SELECT * FROM ({_closest('''(SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY permit_number
                                 ORDER BY inspection_date DESC NULLS FIRST, inspection_id DESC) AS rn
    FROM initial_inspections) WHERE rn = 1)''', *_POINT, 10)})""")
INSPECTIONS_VIEW_SQL = _with(f"SELECT {', '.join(S.VIEW_COLUMNS)} FROM current_inspections")

_TRIM_ID = "trim(inspection_id, ' ')"
INSPECTIONS_WITHOUT_VIOLATIONS_SQL = _with(f"""
SELECT * FROM current_inspections i
WHERE NOT EXISTS (SELECT 1 FROM refreshed_violations v
                  WHERE trim(v.inspection_id, ' ') = trim(i.inspection_id, ' '))
ORDER BY inspection_date DESC NULLS FIRST, inspection_id""")
ORPHAN_VIOLATIONS_SQL = _with(f"""
SELECT * FROM refreshed_violations v
WHERE NOT EXISTS (SELECT 1 FROM current_inspections i
                  WHERE trim(v.inspection_id, ' ') = trim(i.inspection_id, ' '))
ORDER BY inspection_id DESC NULLS FIRST""")
UNGEOCODED_FACILITIES_SQL = _with("""
SELECT DISTINCT facility, address, city, state, zipcode, latitude, longitude
FROM current_inspections WHERE latitude IS NULL OR longitude IS NULL""")
GEOCODE_WORKLIST_SQL = _with("""
SELECT DISTINCT permit_number, address, city, state, zipcode
FROM refreshed_inspections WHERE latitude IS NULL OR longitude IS NULL
ORDER BY zipcode ASC NULLS LAST""")


def _recent(table: str, column: str, key: list[str]) -> str:
    order = ", ".join(f"{k} ASC NULLS FIRST" for k in key)
    return _with(f"SELECT * FROM {table} ORDER BY {column} DESC NULLS FIRST, {order} LIMIT 5000")


RECENTLY_CREATED_SQL = _recent("current_inspections", "created_ymd", S.INSPECTION_KEY)
RECENTLY_UPDATED_SQL = _recent("current_inspections", "updated_ymd", S.INSPECTION_KEY)
RECENTLY_INSPECTED_SQL = _recent("current_inspections", "inspection_date", S.INSPECTION_KEY)
RECENT_VIOLATIONS_SQL = _recent("refreshed_violations", "created_ymd", S.VIOLATION_KEY)
REPEAT_VIOLATIONS_SQL = _with("SELECT * FROM refreshed_violations WHERE num_item_violations > 1")
VIOLATIONS_FOR_INSPECTION_SQL = _with("""
SELECT * FROM refreshed_violations
WHERE inspection_id = (SELECT min(inspection_id) FROM refreshed_violations)""")
SEARCH_ADDRESS_SQL = _with("SELECT * FROM current_inspections WHERE address ILIKE '%terminal%'")
VIOLATION_TOTALS_SQL = _with(f"""
SELECT i.inspection_id,
       CAST(coalesce(sum(v.num_item_violations), 0) AS BIGINT) AS citations,
       CAST(coalesce(sum(CASE WHEN v.foodborne_illness_risk THEN v.num_item_violations ELSE 0 END), 0) AS BIGINT) AS risk_citations,
       CAST(count(DISTINCT v.inspection_item) AS BIGINT) AS items
FROM current_inspections i
LEFT JOIN refreshed_violations v ON trim(v.inspection_id, ' ') = trim(i.inspection_id, ' ')
GROUP BY i.inspection_id""")
LATEST_INSPECTION_VIOLATIONS_SQL = _with("""
SELECT l.permit_number, l.inspection_id, v.inspection_id AS violation_id, v.inspection_item,
       v.inspection_type, v.foodborne_illness_risk, v.num_item_violations
FROM latest_inspections l JOIN refreshed_violations v
  ON trim(v.inspection_id, ' ') = trim(l.inspection_id, ' ')""")
RENAMED_FACILITIES_SQL = _with("""
SELECT n.permit_number, n.names, l.facility AS current_facility
FROM (SELECT permit_number, count(DISTINCT facility) AS names FROM current_inspections
      WHERE permit_number IS NOT NULL GROUP BY permit_number HAVING count(DISTINCT facility) > 1) n
LEFT JOIN latest_inspections l ON l.permit_number = n.permit_number""")
GEOCODE_COVERAGE_SQL = _with("""
SELECT count(*) AS rows,
       count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS rows_without_location,
       count(DISTINCT (permit_number, address, city, state, zipcode)) AS address_keys,
       count(DISTINCT (permit_number, address, city, state, zipcode))
         FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS keys_without_location
FROM current_inspections""")
EXPORT_GEOCODE_SNAPSHOT_SQL = _with("""
SELECT DISTINCT permit_number, facility, address, city, state, zipcode, latitude, longitude
FROM current_inspections WHERE latitude IS NOT NULL AND longitude IS NOT NULL""")
USABLE_GEOCODER_REPLIES_SQL = _with("SELECT * FROM usable_replies")
GEOCODE_REPLY_OUTCOMES_SQL = _with("""
SELECT outcome, count(*) AS replies,
       count(DISTINCT (permit_number, address, city, state, zipcode)) AS address_keys
FROM (SELECT *, CASE WHEN http_status IS NULL THEN 'no_reply'
                     WHEN http_status <> 200 THEN 'http_' || CAST(http_status AS VARCHAR)
                     WHEN coalesce(body_type, '') <> 'OBJECT' THEN 'unparsable'
                     WHEN usable THEN 'usable'
                     WHEN status_type = 'VARCHAR' AND status_text = 'OK' THEN 'ok_without_location'
                     WHEN status_type = 'VARCHAR' THEN status_text
                     ELSE 'unparsable' END AS outcome
      FROM reply_usable)
GROUP BY outcome""")
GEOCODE_KEY_CONFLICTS_SQL = """
SELECT permit_number, address, city, state, zipcode,
       count(DISTINCT (latitude, longitude)) AS locations,
       arg_max(latitude, (latitude, longitude)) AS latitude,
       arg_max(longitude, (latitude, longitude)) AS longitude
FROM saved_geocodes GROUP BY ALL HAVING count(DISTINCT (latitude, longitude)) > 1"""

SENTINEL_SCORES_SQL = """
SELECT * FROM inspection_history
WHERE score = 'P' OR last_inspection_score = 'P' OR prior_inspection_score = 'P'"""
HISTORY_KEY_CONFLICTS_SQL = """
SELECT inspection_id, count(*) AS row_count FROM inspection_history
GROUP BY inspection_id HAVING inspection_id IS NULL OR count(*) > 1"""
HISTORY_VIOLATION_KEY_GAPS_SQL = f"""
SELECT inspection_id, inspection_item, foodborne_illness_risk, count(*) AS row_count
FROM violation_history
WHERE inspection_id IS NULL OR inspection_item IS NULL OR {sql_flag('foodborne_illness_risk')} IS NULL
GROUP BY ALL"""
VIOLATION_KEY_GAPS_SQL = f"""
SELECT pull_id, inspection_id, item, foodborne_illness_risk, count(*) AS row_count
FROM violation_feed
WHERE inspection_id IS NULL OR item IS NULL OR {sql_flag('foodborne_illness_risk')} IS NULL
GROUP BY ALL"""
FEED_KEY_CONFLICTS_SQL = _with("""
SELECT pull_id, inspection_id, count(*) AS row_count FROM feed_ik WHERE kept
GROUP BY pull_id, inspection_id HAVING inspection_id IS NULL OR count(*) > 1""")
LATE_FEED_RECORDS_SQL = _with("""
SELECT DISTINCT pull_id, inspection_id, day AS record_date, as_of
FROM feed_ik WHERE day IS NOT NULL AND NOT kept""")


def _cast_failures(table: str, keep: list[str], name_of) -> str:
    parts = [f"SELECT DISTINCT {', '.join(keep)}, '{name_of(c)}' AS column_name, "
             f"{name_of(c)} AS value FROM {table} WHERE {sql_bad(k, name_of(c))}"
             for c, k in _kinds().items()]
    return "\nUNION ALL\n".join(parts)


HISTORY_CAST_FAILURES_SQL = _cast_failures("inspection_history", ["inspection_id"], lambda c: c)
FEED_CAST_FAILURES_SQL = ("SELECT DISTINCT * FROM (\n"
                          + _cast_failures("inspection_feed", ["pull_id", "inspection_id"],
                                           _feed_name) + "\n)")

_STAGE_I = ", ".join(f"{_feed_name(c)} AS {c}" for c in S.RAW_INSPECTION_COLUMNS)
_STAGE_V = ", ".join(f"{S.RAW_TO_FEED.get(c, c)} AS {c}" for c in S.RAW_VIOLATION_COLUMNS)
STAGE_LATEST_INSPECTIONS_SQL = f"""
SELECT {_STAGE_I} FROM inspection_feed
WHERE pulled_at = (SELECT max(pulled_at) FROM inspection_feed)"""
STAGE_LATEST_VIOLATIONS_SQL = f"""
SELECT {_STAGE_V} FROM violation_feed
WHERE pulled_at = (SELECT max(pulled_at) FROM violation_feed)"""

_FIELDS = [f for f in S.FEED_FIELDS if f != "inspection_id"]
FEED_CORRECTIONS_SQL = _with(f"""
SELECT inspection_id, pull_id, previous_pull_id, changed_columns FROM (
  SELECT inspection_id, pull_id,
         lag(pull_id) OVER w AS previous_pull_id,
         list_filter([{', '.join(f"CASE WHEN {f} IS DISTINCT FROM lag({f}) OVER w THEN '{f}' END" for f in sorted(_FIELDS))}],
                     lambda x: x IS NOT NULL) AS changed_columns
  FROM (SELECT *, count(*) OVER (PARTITION BY pull_id, inspection_id) AS n
        FROM feed_ik WHERE kept AND inspection_id IS NOT NULL)
  WHERE n = 1
  WINDOW w AS (PARTITION BY inspection_id ORDER BY pulled_at, pull_id))
WHERE previous_pull_id IS NOT NULL AND len(changed_columns) > 0""")

QUALITY_SUMMARY_SQL = _with(f"""
SELECT 'inspections_without_violations' AS check_name, count(*) AS row_count
FROM current_inspections i WHERE NOT EXISTS (
  SELECT 1 FROM refreshed_violations v WHERE trim(v.inspection_id, ' ') = trim(i.inspection_id, ' '))
UNION ALL
SELECT 'orphan_violations', count(*) FROM refreshed_violations v WHERE NOT EXISTS (
  SELECT 1 FROM current_inspections i WHERE trim(v.inspection_id, ' ') = trim(i.inspection_id, ' '))
UNION ALL
SELECT 'ungeocoded_facilities', count(*) FROM (
  SELECT DISTINCT facility, address, city, state, zipcode, latitude, longitude
  FROM current_inspections WHERE latitude IS NULL OR longitude IS NULL)
UNION ALL
SELECT 'geocode_worklist', count(*) FROM (
  SELECT DISTINCT permit_number, address, city, state, zipcode
  FROM current_inspections WHERE latitude IS NULL OR longitude IS NULL)
UNION ALL
SELECT 'repeat_violations', count(*) FROM refreshed_violations WHERE num_item_violations > 1
UNION ALL
SELECT 'sentinel_scores', count(*) FROM inspection_history
WHERE score = 'P' OR last_inspection_score = 'P' OR prior_inspection_score = 'P'""")


_NUMBER_TYPES = "('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')"


def _last(key: str) -> str:
    """JSON text of the last value of ``key`` in the payload object (repeats: last wins)."""
    return f"list_filter(pairs, lambda x: x[1] = '{key}')[-1][2]"


def _truthy(v: str) -> str:
    t = f"json_type({v})"
    return (f"coalesce(NOT ({v} IS NULL OR {t} = 'NULL' OR ({t} = 'BOOLEAN' AND {v} = 'false')"
            f" OR ({t} IN {_NUMBER_TYPES} AND TRY_CAST({v} AS DOUBLE) = 0)"
            f" OR ({t} = 'VARCHAR' AND json_extract_string({v}, '$') = '')"
            f" OR ({t} = 'ARRAY' AND json_array_length({v}) = 0)"
            f" OR ({t} = 'OBJECT' AND len(json_keys({v})) = 0)), false)")


# Request checks and answers stated the plain way: every usable request paired
# with every restaurant and ranked. This brute-force definition runs only in
# DuckDB, as the check the grid k-nearest join is compared against.
VALIDATED_REQUESTS_CTES = f"""
req_json AS (
  SELECT request_id, received_at,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS jp
  FROM score_requests
),
req_pairs AS (
  SELECT *, list_zip(json_keys(jp), json_extract(jp, '$.*')) AS pairs,
         list_sort(list_distinct(json_keys(jp))) AS keys
  FROM req_json
),
req_values AS (
  SELECT request_id, received_at, keys,
         {_last('token')} AS token, {_last('token_type')} AS token_type,
         {_last('latitude')} AS lat, {_last('longitude')} AS lon, {_last('num_scores')} AS n
  FROM req_pairs
),
validated AS (
  SELECT request_id, received_at, is_valid,
    CASE WHEN is_valid AND json_type(lat) IN {_NUMBER_TYPES} THEN TRY_CAST(lat AS DOUBLE) END AS latitude,
    CASE WHEN is_valid AND json_type(lon) IN {_NUMBER_TYPES} THEN TRY_CAST(lon AS DOUBLE) END AS longitude,
    CASE WHEN is_valid AND (json_type(n) IN ('UBIGINT', 'BIGINT', 'HUGEINT')
                            OR (json_type(n) = 'DOUBLE' AND NOT regexp_matches(n, '[eE]')
                                AND TRY_CAST(n AS DOUBLE) = floor(TRY_CAST(n AS DOUBLE))))
         THEN TRY_CAST(TRY_CAST(n AS DOUBLE) AS INTEGER) END AS num_scores
  FROM (SELECT *, coalesce(keys = ['latitude', 'longitude', 'num_scores', 'token', 'token_type']
                           AND {_truthy('token')} AND {_truthy('token_type')}, false) AS is_valid
        FROM req_values)
),
usable_requests AS (
  SELECT * FROM validated
  WHERE is_valid AND latitude IS NOT NULL AND longitude IS NOT NULL AND num_scores >= 0
),
request_answers AS (
  SELECT request_id, CAST(rank AS INTEGER) AS rank, facility AS restaurant, address, city,
         state, zipcode, inspection_date, score, latitude, longitude, distance
  FROM (
    SELECT r.request_id, r.num_scores, l.*,
           {_distance('r.latitude', 'r.longitude', 'l')} AS distance,
           row_number() OVER (PARTITION BY r.request_id
                              ORDER BY {_distance('r.latitude', 'r.longitude', 'l')} ASC NULLS LAST,
                                       l.permit_number ASC NULLS LAST) AS rank
    FROM usable_requests r CROSS JOIN latest_inspections l)
  WHERE rank <= num_scores
)"""


def _with_requests(body: str) -> str:
    return f"WITH {current_tables_ctes()},{VALIDATED_REQUESTS_CTES}\n{body}"


VALIDATE_SCORE_REQUESTS_SQL = _with_requests(
    "SELECT request_id, received_at, is_valid, latitude, longitude, num_scores FROM validated")
CLOSEST_RESTAURANTS_BATCH_SQL = _with_requests("SELECT * FROM request_answers")
SERVE_SCORE_REQUESTS_SQL = _with_requests("""
SELECT request_id, rank, restaurant, strftime(inspection_date, '%m/%d/%y') AS inspection_date, score
FROM request_answers""")
SCORE_REQUEST_OUTCOMES_SQL = _with_requests("""
SELECT CAST(v.received_at AS DATE) AS received_day, count(*) AS requests,
       count(*) FILTER (WHERE v.is_valid) AS valid,
       count(*) FILTER (WHERE a.n > 0) AS answered,
       CAST(coalesce(sum(a.n), 0) AS BIGINT) AS result_rows
FROM validated v
LEFT JOIN (SELECT request_id, count(*) AS n FROM request_answers GROUP BY request_id) a
  ON v.request_id = a.request_id
GROUP BY 1""")
REJECTED_SCORE_REQUESTS_SQL = _with_requests("""
SELECT request_id, received_at,
       CASE WHEN NOT is_valid THEN 'invalid payload'
            WHEN latitude IS NULL OR longitude IS NULL THEN 'no point'
            ELSE 'no usable result count' END AS reason
FROM validated
WHERE NOT (is_valid AND latitude IS NOT NULL AND longitude IS NOT NULL
           AND coalesce(num_scores >= 0, false))""")


# Reference SQL per query name.
_LOADED = ", ".join(S.INSPECTION_LOADED_COLUMNS)

INSPECTION_VERSIONS_SQL = _with(f"""
, loads AS (
  SELECT inspection_id, {_LOADED}, created_ymd AS valid_from, 0 AS pull_id FROM initial_inspections
  UNION ALL SELECT inspection_id, {_LOADED}, pulled_at, pull_id FROM chg_i
), marked AS (
  SELECT *, lag(row({_LOADED})) OVER w IS DISTINCT FROM row({_LOADED}) AS starts
  FROM loads WINDOW w AS (PARTITION BY inspection_id ORDER BY valid_from, pull_id)
)
SELECT inspection_id, CAST(row_number() OVER w AS INTEGER) AS version, valid_from, lead(valid_from) OVER w AS valid_to, {_LOADED}
FROM marked WHERE starts WINDOW w AS (PARTITION BY inspection_id ORDER BY valid_from, pull_id)""")

MISSING_INSPECTIONS_SQL = _with("""
, named AS (
  SELECT inspection_id, permit_number, last_inspection_date AS day, last_inspection_score AS s FROM current_inspections
  UNION ALL SELECT inspection_id, permit_number, prior_inspection_date, prior_inspection_score FROM current_inspections
)
SELECT permit_number, day AS missing_date, count(DISTINCT inspection_id) AS mentions,
       coalesce(list_sort(list(DISTINCT s) FILTER (s IS NOT NULL)), []) AS reported_scores
FROM named n
WHERE permit_number IS NOT NULL AND day IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM current_inspections c WHERE c.permit_number = n.permit_number AND c.inspection_date = n.day)
GROUP BY 1, 2""")

PERSISTENT_VIOLATIONS_SQL = _with("""
, numbered AS (
  SELECT *, row_number() OVER (PARTITION BY permit_number ORDER BY inspection_date ASC NULLS LAST, inspection_id) AS nr
  FROM current_inspections WHERE permit_number IS NOT NULL
), cites AS (
  SELECT DISTINCT n.permit_number, n.nr, n.inspection_id, n.inspection_date, v.inspection_item
  FROM numbered n JOIN refreshed_violations v ON trim(n.inspection_id, ' ') = trim(v.inspection_id, ' ')
), ends AS (SELECT permit_number, max(nr) AS last_nr FROM numbered GROUP BY 1
), streaks AS (
  SELECT c.permit_number, c.inspection_item, c.inspection_id, last_nr,
    coalesce((SELECT max(nr) FROM numbered n WHERE n.permit_number = c.permit_number AND NOT EXISTS (
      SELECT 1 FROM cites d WHERE d.permit_number = n.permit_number AND d.nr = n.nr AND d.inspection_item = c.inspection_item)), 0) AS broken
  FROM cites c JOIN ends e ON c.permit_number = e.permit_number AND c.nr = e.last_nr
)
SELECT s.permit_number, inspection_item, s.inspection_id, CAST(last_nr - broken AS INTEGER) AS inspections_in_a_row, n.inspection_date AS since
FROM streaks s JOIN numbered n ON n.permit_number = s.permit_number AND n.nr = broken + 1""")

RECONCILE_VIOLATIONS_SQL = _with("""
, delivered AS (
  SELECT pull_id, trim(inspection_id, ' ') AS id FROM feed_ik WHERE kept
  UNION SELECT pull_id, trim(inspection_id, ' ') FROM feed_vk WHERE kept
), latest AS (
  SELECT id, arg_max(d.pull_id, row(t.at, d.pull_id)) AS pull_id
  FROM delivered d JOIN pull_v p ON d.pull_id = p.pull_id AND p.status = 'success'
  JOIN (SELECT pull_id, max(pulled_at) AS at FROM violation_feed GROUP BY 1) t ON t.pull_id = d.pull_id
  WHERE id IS NOT NULL GROUP BY id
)
SELECT v.* FROM refreshed_violations v LEFT JOIN latest l ON l.id = trim(v.inspection_id, ' ')
WHERE l.pull_id IS NULL OR EXISTS (
  SELECT 1 FROM chg_v c WHERE c.pull_id = l.pull_id AND c.inspection_id = v.inspection_id AND c.inspection_item = v.inspection_item
    AND c.inspection_type = v.inspection_type AND c.foodborne_illness_risk = v.foodborne_illness_risk)""")

_FEED_VALUES = ", ".join(f'"{f}"' for f in S.FEED_FIELDS)
RECOVER_MISSED_INSPECTIONS_SQL = _with(f"""
, usable AS (
  SELECT pull_id, inspection_id, max(pulled_at) AS pulled_at, any_value(row({_FEED_VALUES})) AS v,
         count(DISTINCT row({_FEED_VALUES})) AS kinds
  FROM feed_ik WHERE inspection_id IS NOT NULL AND date IS NOT NULL AND NOT row_bad GROUP BY 1, 2
), newest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY inspection_id ORDER BY pulled_at DESC, pull_id DESC) AS rn
                 FROM usable WHERE kinds = 1) WHERE rn = 1
), typed AS (
  SELECT f.pulled_at, {', '.join(_typed_columns("f.", _feed_name))}
  FROM (SELECT DISTINCT pull_id, pulled_at, {_FEED_VALUES} FROM feed_ik WHERE NOT row_bad AND date IS NOT NULL) f
  JOIN newest n ON f.pull_id = n.pull_id AND f.inspection_id = n.inspection_id
)
SELECT coalesce(t.inspection_id, c.inspection_id) AS inspection_id, {', '.join(
    f"t.{c}" if c in ("latitude", "longitude")
    else "coalesce(t.created_ymd, c.pulled_at) AS created_ymd" if c == "created_ymd"
    else "coalesce(c.pulled_at, t.updated_ymd) AS updated_ymd" if c == "updated_ymd"
    else f"CASE WHEN c.inspection_id IS NOT NULL THEN c.{c} ELSE t.{c} END AS {c}" for c in S.INSPECTION_COLUMNS[1:])}
FROM current_inspections t FULL OUTER JOIN (
  SELECT * FROM typed y WHERE NOT EXISTS (
    SELECT 1 FROM current_inspections o WHERE o.inspection_id = y.inspection_id AND o.updated_ymd >= y.pulled_at)) c
  ON t.inspection_id = c.inspection_id""")

REFERENCE_SQL = {
    "sentinel_scores": SENTINEL_SCORES_SQL,
    "history_key_conflicts": HISTORY_KEY_CONFLICTS_SQL,
    "feed_key_conflicts": FEED_KEY_CONFLICTS_SQL,
    "violation_key_gaps": VIOLATION_KEY_GAPS_SQL,
    "feed_cast_failures": FEED_CAST_FAILURES_SQL,
    "late_feed_records": LATE_FEED_RECORDS_SQL,
    "feed_corrections": FEED_CORRECTIONS_SQL,
    "usable_geocoder_replies": USABLE_GEOCODER_REPLIES_SQL,
    "geocode_reply_outcomes": GEOCODE_REPLY_OUTCOMES_SQL,
    "geocode_key_conflicts": GEOCODE_KEY_CONFLICTS_SQL,
    "renamed_facilities": RENAMED_FACILITIES_SQL,
    "geocode_coverage": GEOCODE_COVERAGE_SQL,
    "violation_totals_per_inspection": VIOLATION_TOTALS_SQL,
    "latest_inspection_violations": LATEST_INSPECTION_VIOLATIONS_SQL,
    "initial_load_inspections": INITIAL_LOAD_INSPECTIONS_SQL,
    "initial_load_violations": INITIAL_LOAD_VIOLATIONS_SQL,
    "refresh_inspections_replay": REFRESHED_INSPECTIONS_SQL,
    "refresh_violations_replay": REFRESHED_VIOLATIONS_SQL,
    "refresh_one_pull": NEWEST_PULL_REFRESH_SQL,
    "refresh_resume_after_stop": REFRESHED_INSPECTIONS_SQL,
    "refresh_load_metrics": LOAD_METRICS_SQL,
    "refresh_inspections_stream": REFRESHED_INSPECTIONS_SQL,
    "refresh_violations_stream": REFRESHED_VIOLATIONS_SQL,
    "backfill_geocodes": CURRENT_INSPECTIONS_SQL,
    "export_geocode_snapshot": EXPORT_GEOCODE_SNAPSHOT_SQL,
    "inspections_without_violations": INSPECTIONS_WITHOUT_VIOLATIONS_SQL,
    "orphan_violations": ORPHAN_VIOLATIONS_SQL,
    "ungeocoded_facilities": UNGEOCODED_FACILITIES_SQL,
    "geocode_worklist": GEOCODE_WORKLIST_SQL,
    "recently_created": RECENTLY_CREATED_SQL,
    "recently_updated": RECENTLY_UPDATED_SQL,
    "recently_inspected": RECENTLY_INSPECTED_SQL,
    "recent_violations": RECENT_VIOLATIONS_SQL,
    "repeat_violations": REPEAT_VIOLATIONS_SQL,
    "violations_for_inspection": VIOLATIONS_FOR_INSPECTION_SQL,
    "search_address": SEARCH_ADDRESS_SQL,
    "quality_summary": QUALITY_SUMMARY_SQL,
    "closest_restaurants": CLOSEST_RESTAURANTS_SQL,
    "closest_restaurant_scores": CLOSEST_RESTAURANT_SCORES_SQL,
    "closest_restaurants_sql_function": CLOSEST_RESTAURANTS_SQL,
    "restaurant_distances": RESTAURANT_DISTANCES_SQL,
    "latest_inspections": LATEST_INSPECTIONS_SQL,
    "inspections_view": INSPECTIONS_VIEW_SQL,
    "stage_latest_inspections": STAGE_LATEST_INSPECTIONS_SQL,
    "stage_latest_violations": STAGE_LATEST_VIOLATIONS_SQL,
    "history_cast_failures": HISTORY_CAST_FAILURES_SQL,
    "history_violation_key_gaps": HISTORY_VIOLATION_KEY_GAPS_SQL,
    "closest_restaurants_after_initial_load": CLOSEST_AFTER_INITIAL_LOAD_SQL,
    "validate_score_requests": VALIDATE_SCORE_REQUESTS_SQL,
    "closest_restaurants_batch": CLOSEST_RESTAURANTS_BATCH_SQL,
    "serve_score_requests": SERVE_SCORE_REQUESTS_SQL,
    "score_requests_stream": SERVE_SCORE_REQUESTS_SQL,
    "score_request_outcomes": SCORE_REQUEST_OUTCOMES_SQL,
    "rejected_score_requests": REJECTED_SCORE_REQUESTS_SQL,
    "inspection_versions": INSPECTION_VERSIONS_SQL,
    "missing_inspections": MISSING_INSPECTIONS_SQL,
    "persistent_violations": PERSISTENT_VIOLATIONS_SQL,
    "reconcile_violations": RECONCILE_VIOLATIONS_SQL,
    "recover_missed_inspections": RECOVER_MISSED_INSPECTIONS_SQL,
}
