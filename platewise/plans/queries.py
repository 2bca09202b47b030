"""Named jobs over a landed-data folder.

Each function takes ``(spark, data_dir)`` -- ``data_dir`` holds the landed
tables as ``<name>.parquet`` -- and returns a DataFrame. The current tables
they read come from :class:`platewise.plans.state.Warehouse`, which builds and
stores them once per set of input files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.operators import geocoding as G
from platewise.operators import nearest as N
from platewise.operators import quality as Q
from platewise.operators import staging as ST
from platewise.operators import trends as TR
from platewise.plans import initial_load as IL
from platewise.plans import refresh as RF
from platewise.plans.state import warehouse
from platewise.sources import schemas as S
from platewise.sources import tables as TB

# Query point and result count of the closest-restaurants reports.
DEFAULT_POINT = (33.7650, -84.3870)
DEFAULT_K = 10
# Address pattern of the address search report.
DEFAULT_ADDRESS_PATTERN = "%terminal%"
# Row count of the "most recent" quality reports.
RECENT_ROWS = 5000


# --- landed-data reports ---------------------------------------------------------

def sentinel_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Historical inspection rows holding the placeholder score 'P'."""
    return ST.sentinel_scores(TB.read_landed(spark, data_dir, "inspection_history"))


def history_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Historical inspection ids that are NULL or repeated."""
    from platewise.operators.merge import key_conflicts
    return key_conflicts(TB.read_landed(spark, data_dir, "inspection_history"),
                         ["inspection_id"])


def history_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of the historical inspections file that fail typing."""
    return IL.history_cast_failures(TB.read_landed(spark, data_dir, "inspection_history"))


def history_violation_key_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Historical citations whose key cannot be stored."""
    return IL.history_violation_key_gaps(TB.read_landed(spark, data_dir, "violation_history"))


def feed_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per inspections pull, kept ids that are NULL or repeated."""
    records = RF.inspection_records(TB.read_landed(spark, data_dir, "inspection_feed"))
    from platewise.operators.merge import key_conflicts
    return key_conflicts(records.where("_kept"), ["inspection_id"], by=["pull_id"])


def violation_key_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per violations pull, citations whose key cannot be stored."""
    feed = TB.read_landed(spark, data_dir, "violation_feed")
    return (feed.where(ST.violation_key_gap(item_col="item"))
            .groupBy("pull_id", "inspection_id", "item", "foodborne_illness_risk")
            .agg(F.count(F.lit(1)).alias("row_count")))


def feed_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed inspection records holding a value that fails typing."""
    staged = ST.stage_inspections(TB.read_landed(spark, data_dir, "inspection_feed"),
                                  keep=["pull_id"])
    return (ST.inspection_value_failures(staged, keep=["pull_id", "inspection_id"],
                                         name_of=lambda c: S.RAW_TO_FEED.get(c, c))
            .distinct())


def late_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed inspection records outside their pull's lookback window."""
    records = RF.inspection_records(TB.read_landed(spark, data_dir, "inspection_feed"))
    return (records.where(F.col("_day").isNotNull() & ~F.col("_kept"))
            .select("pull_id", "inspection_id", F.col("_day").alias("record_date"),
                    F.col("_as_of").alias("as_of"))
            .distinct())


def feed_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspections whose delivered values changed between consecutive pulls."""
    return Q.feed_corrections(TB.read_landed(spark, data_dir, "inspection_feed"))


def stage_latest_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw inspections stage as the last refresh run leaves it."""
    feed = TB.read_landed(spark, data_dir, "inspection_feed")
    return ST.stage_inspections(RF.latest_pull(feed))


def stage_latest_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw violations stage as the last refresh run leaves it."""
    feed = TB.read_landed(spark, data_dir, "violation_feed")
    return ST.stage_violations(RF.latest_pull(feed))


def usable_geocoder_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored geocoder replies that yield a location."""
    return G.usable_replies(TB.read_landed(spark, data_dir, "geocoder_replies"))


def geocode_reply_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored geocoder replies summarised by outcome."""
    r = G.reply_outcomes(TB.read_landed(spark, data_dir, "geocoder_replies"))
    # NULL key parts are equal for counting keys: count distinct over a struct.
    return (r.groupBy("outcome")
            .agg(F.count(F.lit(1)).alias("replies"),
                 F.count_distinct(F.struct(*S.ADDRESS_KEY)).alias("address_keys")))


def geocode_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved address keys with more than one distinct location."""
    g = TB.read_landed(spark, data_dir, "saved_geocodes")
    return (g.groupBy(*S.ADDRESS_KEY)
            .agg(F.count_distinct(F.struct("latitude", "longitude")).alias("locations"),
                 F.max(F.struct("latitude", "longitude")).alias("_top"))
            .where(F.col("locations") > 1)
            .select(*S.ADDRESS_KEY, "locations", "_top.latitude", "_top.longitude"))


# --- loads and refresh ---------------------------------------------------------------

def initial_load_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed inspections table after the initial load."""
    return warehouse(spark, data_dir).table("initial_inspections")


def initial_load_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed violations table after the initial load."""
    return warehouse(spark, data_dir).table("initial_violations")


def refresh_inspections_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inspections table after every landed pull was applied in order."""
    return warehouse(spark, data_dir).table("refreshed_inspections")


def refresh_violations_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The violations table after every landed pull was applied in order."""
    return warehouse(spark, data_dir).table("refreshed_violations")


def refresh_load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: records extracted per feed and each table's load status."""
    w = warehouse(spark, data_dir)
    return RF.load_metrics(w.table("inspection_outcomes"), w.table("violation_outcomes"))


def refresh_one_pull(spark: SparkSession, data_dir: str) -> DataFrame:
    """The initial inspections table after applying only the newest pull."""
    w = warehouse(spark, data_dir)
    feed = w.landed("inspection_feed")
    newest = RF.latest_pull(feed, by="pull_id")
    table, _ = RF.replay_inspections(w.table("initial_inspections"), newest)
    return table


def backfill_geocodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The refreshed inspections table with coordinates from stored replies."""
    return warehouse(spark, data_dir).current_inspections()


def scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inspections table after every run of the periodic job: loads, then geocoding."""
    w = warehouse(spark, data_dir)
    w.table("run_reports")
    return w.table("scheduled_inspections")


def geocoding_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run of the periodic job, the addresses to geocode and those found."""
    return warehouse(spark, data_dir).table("run_reports").select("pull_id", "addresses_to_geocode", "addresses_geocoded")


def refresh_stage_history(spark: SparkSession, data_dir: str, pull_id: int | None = None) -> DataFrame:
    """Both raw stage tables as one pull filled them; by default the last but one."""
    feed = TB.read_landed(spark, data_dir, "inspection_feed")
    if pull_id is None:
        newest = feed.select("pull_id").distinct().orderBy(F.desc("pull_id")).limit(2).collect()
        pull_id = newest[1].pull_id if len(newest) > 1 else None
    return RF.stage_of_pull(feed, TB.read_landed(spark, data_dir, "violation_feed"), pull_id)


def retag_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current inspections with all coordinates looked up anew by address."""
    return warehouse(spark, data_dir).table("retagged_inspections")


def reconcile_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The violations table without those the feed has withdrawn or delivers under another key."""
    return warehouse(spark, data_dir).table("reconciled_violations")


def withdrawn_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The violations that the reconciliation drops."""
    return warehouse(spark, data_dir).table("judged_violations").where("withdrawn").drop("withdrawn")


def recover_missed_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current inspections with deliveries lost to failed pulls or the window."""
    return warehouse(spark, data_dir).table("recovered_inspections")


def unusable_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspection records that the recovery sets aside, with the reason."""
    return warehouse(spark, data_dir).table("judged_records").where("reason IS NOT NULL").select("pull_id", "inspection_id", "reason")


# --- current-table reports ------------------------------------------------------------

def export_geocode_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocoded addresses of the current table, written as CSV and read back."""
    w = warehouse(spark, data_dir)
    path = f"{w.root}/exports/geocode_snapshot"
    TB.write_geocodes_csv(G.geocode_snapshot(w.current_inspections()), path)
    return TB.read_geocodes_csv(spark, path)


def geocode_requests_to_send(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocoder query text for every address still lacking coordinates."""
    w = warehouse(spark, data_dir)
    keys = w.current_inspections().where(G.missing_location()).select(*S.ADDRESS_KEY).distinct()
    return G.geocode_requests(keys)


def geocode_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address keys the next geocoding run must look up, by zip code."""
    return G.geocode_worklist(warehouse(spark, data_dir).table("refreshed_inspections"))


def geocode_worklist_size_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate count of worklist keys (HyperLogLog++, 1% relative error)."""
    t = warehouse(spark, data_dir).table("refreshed_inspections")
    # A 64-bit hash of the key (NULL parts hash alike) feeds a HyperLogLog++
    # sketch: one pass, partial sketches merged, no shuffle of the keys.
    key = F.xxhash64(*[F.col(k) for k in S.ADDRESS_KEY])
    return (t.where(G.missing_location())
            .agg(F.approx_count_distinct(key, 0.01).cast("double").alias("estimated_keys")))


def geocode_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row geocoding coverage of the current table."""
    return Q.geocode_coverage(warehouse(spark, data_dir).current_inspections())


def renamed_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurants whose facility name changed, with the name now shown."""
    w = warehouse(spark, data_dir)
    return Q.renamed_facilities(w.current_inspections(), w.latest())


def latest_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """One whole row per restaurant: its latest inspection."""
    return warehouse(spark, data_dir).latest()


def inspections_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The narrow restaurant view, registered as ``inspections_view``."""
    N.inspections_view(warehouse(spark, data_dir).current_inspections(), "inspections_view")
    return spark.table("inspections_view")


def violation_totals_per_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per inspection: citations, risk citations and distinct items."""
    w = warehouse(spark, data_dir)
    return Q.violation_totals(w.current_inspections(), w.current_violations())


def latest_inspection_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations cited at each restaurant's latest inspection."""
    w = warehouse(spark, data_dir)
    return Q.latest_inspection_violations(w.latest(), w.current_violations())


def inspections_without_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspections with no violation recorded, newest first."""
    w = warehouse(spark, data_dir)
    return Q.inspections_without_violations(w.current_inspections(), w.current_violations())


def orphan_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation rows whose inspection is missing, by id descending."""
    w = warehouse(spark, data_dir)
    return Q.orphan_violations(w.current_violations(), w.current_inspections())


def ungeocoded_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct facilities and addresses still lacking a coordinate."""
    return G.ungeocoded_facilities(warehouse(spark, data_dir).current_inspections())


def recently_created(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5,000 most recently created inspections."""
    return Q.most_recent(warehouse(spark, data_dir).current_inspections(), "created_ymd",
                         S.INSPECTION_KEY, RECENT_ROWS)


def recently_updated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5,000 most recently updated inspections."""
    return Q.most_recent(warehouse(spark, data_dir).current_inspections(), "updated_ymd",
                         S.INSPECTION_KEY, RECENT_ROWS)


def recently_inspected(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5,000 most recent inspections by inspection date."""
    return Q.most_recent(warehouse(spark, data_dir).current_inspections(), "inspection_date",
                         S.INSPECTION_KEY, RECENT_ROWS)


def recent_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5,000 most recently created violation rows."""
    return Q.most_recent(warehouse(spark, data_dir).current_violations(), "created_ymd",
                         S.VIOLATION_KEY, RECENT_ROWS)


def repeat_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation keys cited more than once in one inspection."""
    return Q.repeat_violations(warehouse(spark, data_dir).current_violations())


def violations_for_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation rows of one inspection id: the smallest id of the current table."""
    v = warehouse(spark, data_dir).current_violations()
    first = v.agg(F.min("inspection_id")).first()[0]
    return Q.violations_for(v, first)


def search_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspections whose address matches ``%terminal%``, ignoring case."""
    return Q.search_address(warehouse(spark, data_dir).current_inspections(),
                            DEFAULT_ADDRESS_PATTERN)


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the data-quality checks after a load."""
    w = warehouse(spark, data_dir)
    cur, vio = w.current_inspections(), w.current_violations()
    checks = {
        "inspections_without_violations": Q.inspections_without_violations(cur, vio, ordered=False),
        "orphan_violations": Q.orphan_violations(vio, cur, ordered=False),
        "ungeocoded_facilities": G.ungeocoded_facilities(cur),
        "geocode_worklist": cur.where(G.missing_location()).select(*S.ADDRESS_KEY).distinct(),
        "repeat_violations": Q.repeat_violations(vio),
        "sentinel_scores": ST.sentinel_scores(w.landed("inspection_history")),
    }
    return Q.count_checks(spark, checks)


# --- closest restaurants -----------------------------------------------------------

def closest_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: the 10 restaurants closest to the default point."""
    lat, lon = DEFAULT_POINT
    return N.closest_restaurants(warehouse(spark, data_dir).latest(), lat, lon, DEFAULT_K)


def closest_restaurant_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The client's answer: name, short inspection date and score."""
    return N.score_answer(closest_restaurants(spark, data_dir))


def restaurant_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every restaurant's distance from the default point, nearest first."""
    lat, lon = DEFAULT_POINT
    return N.closest_restaurants(warehouse(spark, data_dir).latest(), lat, lon, None)


def closest_restaurants_sql_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship query called as a SQL table function."""
    N.register_sql_function(spark, warehouse(spark, data_dir).latest())
    lat, lon = DEFAULT_POINT
    return spark.sql(f"SELECT * FROM closest_restaurants({lat}, {lon}, {DEFAULT_K})")


def closest_restaurants_after_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship query over the initially loaded table."""
    lat, lon = DEFAULT_POINT
    latest = N.latest_per_key(warehouse(spark, data_dir).table("initial_inspections"))
    return N.closest_restaurants(latest, lat, lon, DEFAULT_K)


def validate_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request payload checked, with its point and result count."""
    return N.validate_requests(TB.read_landed(spark, data_dir, "score_requests"))


def closest_restaurants_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closest restaurants for every usable request (grid k-nearest join)."""
    return warehouse(spark, data_dir).table("request_answers")


def serve_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers of the scoring service: name, short date and score per rank."""
    return N.score_answer(closest_restaurants_batch(spark, data_dir),
                          keep=["request_id", "rank"])


def score_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: requests received, valid and answered, and result rows."""
    valid = validate_score_requests(spark, data_dir)
    answers = (closest_restaurants_batch(spark, data_dir)
               .groupBy("request_id").agg(F.count(F.lit(1)).alias("_rows")))
    return (valid.join(answers, "request_id", "left")
            .groupBy(F.to_date("received_at").alias("received_day"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count(F.when(F.col("is_valid"), 1)).alias("valid"),
                 F.count(F.when(F.col("_rows") > 0, 1)).alias("answered"),
                 F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("result_rows")))


# --- operational reports --------------------------------------------------------------

def refresh_pull_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed pull of both feeds with its load status and failure reason."""
    w = warehouse(spark, data_dir)
    cols = ["pull_id", "pulled_at", "records", "kept", "status", "reason"]
    i = w.table("inspection_outcomes").select(F.lit("inspections").alias("feed"), *cols)
    v = w.table("violation_outcomes").select(F.lit("violations").alias("feed"), *cols)
    return i.unionByName(v)


def rejected_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests the scoring service does not answer, with the reason."""
    valid = validate_score_requests(spark, data_dir)
    return (valid.where(~N.answerable(valid))
            .select("request_id", "received_at", N.rejection_reason().alias("reason")))


# --- trends ---------------------------------------------------------------------------

def restaurant_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every restaurant's inspections in date order, with the change of its score."""
    return TR.score_history(warehouse(spark, data_dir).current_inspections())


def violation_item_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citations per violation item and month, and the inspections citing it."""
    w = warehouse(spark, data_dir)
    return TR.item_frequency(w.table("refreshed_violations"), w.current_inspections())


def follow_up_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspections that called for a follow-up, and how late the next one came."""
    return TR.follow_ups(warehouse(spark, data_dir).current_inspections())


def inspection_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each inspection that the loads stored, with its time."""
    return warehouse(spark, data_dir).table("inspection_versions")


def missing_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates of earlier inspections that the current table lacks, per restaurant."""
    return TR.missing(warehouse(spark, data_dir).current_inspections())


def persistent_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items cited at each restaurant's last inspection, and for how many in a row."""
    w = warehouse(spark, data_dir)
    return TR.persistent(w.current_inspections(), w.current_violations())
