"""One scheduled refresh run: inspections, then violations, then geocoding.

The run stops at the first failed load: a failed inspections pull leaves the
violations pull skipped and nothing geocoded; a failed violations pull leaves
the inspections committed but skips geocoding. Geocoder replies are appended
to the replies table before they are used, and coordinates are applied from
that table (see :func:`platewise.plans.state.backfill_geocodes`), so a retried
task or a rerun never calls the paid service twice for a stored answer and
unanswered keys are simply asked again next run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.operators import geocoding as G
from platewise.plans import refresh as RF
from platewise.plans import runner as RN
from platewise.plans.state import backfill_geocodes
from platewise.sources import schemas as S
from platewise.sources import tables as TB


@dataclass
class RunReport:
    """Counts and outcome of one run (the per-run load metrics)."""

    pull_id: int
    inspections_extracted: int
    violations_extracted: int
    inspections_status: str
    violations_status: str
    addresses_to_geocode: int = 0
    addresses_geocoded: int = 0


def stored_replies(spark: SparkSession, path: str) -> DataFrame:
    """The replies table at ``path`` (empty when nothing was stored yet)."""
    df = TB.try_read_table(spark, path, S.GEOCODER_REPLIES_SCHEMA)
    return df if df is not None else spark.createDataFrame([], S.GEOCODER_REPLIES_SCHEMA)


def geocode_missing(spark: SparkSession, inspections: DataFrame, client: G.GeocodeClient,
                    replies_path: str, partitions: int) -> tuple[int, int]:
    """Look up every worklist key without a usable stored reply; store the replies.

    Returns (keys asked, keys now answered with a usable location).
    """
    stored = stored_replies(spark, replies_path)
    answered = G.earliest_usable_location(stored).select(*S.ADDRESS_KEY)
    work = (inspections.where(G.missing_location()).select(*S.ADDRESS_KEY).distinct()
            .join(answered, S.ADDRESS_KEY, "left_anti"))
    requests = G.geocode_requests(work)
    first_id = (stored.agg(F.max("reply_id")).first()[0] or 0) + 1
    replies = (G.geocode(requests, client, partitions)
               .withColumn("reply_id", F.monotonically_increasing_id() + F.lit(first_id)))
    replies = replies.select(*S.GEOCODER_REPLIES_SCHEMA.fieldNames())
    mark = TB.scratch_mark()
    scratch = TB.materialize(replies, spark, "geocoder-replies")   # one call per key
    asked = scratch.count()
    scratch.write.mode("append").parquet(replies_path)
    usable = G.usable_replies(scratch).select(*S.ADDRESS_KEY).distinct().count()
    TB.drop_scratch(spark, mark)
    return asked, usable


def land_pull(spark: SparkSession, pull: DataFrame, folder: str, pull_id: int,
              schema) -> DataFrame:
    """Write one pull's records once to ``folder/pull_id=<id>`` and read them back."""
    path = f"{folder}/pull_id={pull_id}"
    TB.write_table(S.conform(pull, schema).drop("pull_id"), path)
    return spark.read.option("basePath", folder).schema(schema).parquet(path) \
        .select(*schema.fieldNames())


def scheduled_run(spark: SparkSession, runner: RN.RefreshRunner, pull_id: int,
                  inspection_pull: DataFrame, violation_pull: DataFrame,
                  client: G.GeocodeClient | None = None, replies_path: str | None = None,
                  partitions: int = 8) -> RunReport:
    """Apply one run's pulls and geocode what is missing; returns the run report.

    Both pulls are landed first (written once under the runner's folder), so
    a feed read through a live source is fetched exactly once per run.
    """
    inspection_pull = land_pull(spark, inspection_pull, f"{runner.root}/landing/inspections",
                                pull_id, S.INSPECTION_FEED_SCHEMA)
    violation_pull = land_pull(spark, violation_pull, f"{runner.root}/landing/violations",
                               pull_id, S.VIOLATION_FEED_SCHEMA)
    report = RunReport(pull_id, inspection_pull.count(), violation_pull.count(),
                       RF.SUCCESS, RF.SUCCESS)
    report.inspections_status = runner.apply_inspections(inspection_pull, pull_id)
    report.violations_status = runner.apply_violations(violation_pull, pull_id,
                                                       report.inspections_status)
    if report.inspections_status != RF.SUCCESS or report.violations_status != RF.SUCCESS:
        return report
    if client is not None and replies_path is not None:
        table = runner.table(RN.INSPECTIONS)
        current = backfill_geocodes(table, stored_replies(spark, replies_path))
        report.addresses_to_geocode, report.addresses_geocoded = geocode_missing(
            spark, current, client, replies_path, partitions)
    return report


def current_inspections(spark: SparkSession, runner: RN.RefreshRunner,
                        replies_path: str) -> DataFrame:
    """The runner's inspections table with coordinates from the stored replies."""
    return backfill_geocodes(runner.table(RN.INSPECTIONS), stored_replies(spark, replies_path))
