"""Repairs of the current tables with what the refresh lost or never removes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions import typing as TY
from platewise.operators import merge as M
from platewise.operators import staging as ST
from platewise.plans import refresh as RF
from platewise.sources import schemas as S


def _order() -> Column:
    return F.struct("pulled_at", "pull_id")


# --- violations the feed has withdrawn -----------------------------------------------------------

def judge_violations(violations: DataFrame, inspection_feed: DataFrame, violation_feed: DataFrame,
                     violation_outcomes: DataFrame, changes: DataFrame | None) -> DataFrame:
    """Stored violations with ``withdrawn``: whether the feed no longer delivers them under their key.

    The latest run that loaded both feeds and delivered a violation's inspection
    decides: the violation stands if that run counted its key (``changes``: the
    counted keys per ``pull_id``). Ids are compared without surrounding spaces to
    find the inspection, exactly to find the key. What no run delivered stands.
    """
    runs = violation_outcomes.where(F.col("status") == RF.SUCCESS).select("pull_id", _order().alias("_run"))  # one row per run
    delivered = None
    for records in (RF.inspection_records(inspection_feed), RF.violation_records(violation_feed)):
        ids = records.where("_kept AND inspection_id IS NOT NULL").select("pull_id", F.trim("inspection_id").alias("_id")).distinct()
        delivered = ids if delivered is None else delivered.unionByName(ids)
    latest = (delivered.join(F.broadcast(runs), "pull_id").groupBy("_id").agg(F.max("_run").alias("_run"))
              .select("_id", F.col("_run.pull_id").alias("_latest")))
    judged = violations.withColumn("_id", F.trim("inspection_id")).join(latest, "_id", "left")
    if changes is None:
        return judged.select(*violations.columns, F.col("_latest").isNotNull().alias("withdrawn"))
    counted = changes.select(*S.VIOLATION_KEY, F.col("pull_id").alias("_latest"), F.lit(True).alias("_counted"))
    return (judged.join(counted, [*S.VIOLATION_KEY, "_latest"], "left")
            .select(*violations.columns, (F.col("_latest").isNotNull() & F.col("_counted").isNull()).alias("withdrawn")))


# --- inspections lost to failed pulls or the window ----------------------------------------------

def judge_records(inspection_feed: DataFrame) -> DataFrame:
    """Every delivered inspection record with the ``reason`` why it can't be loaded (NULL: it can).

    A record is judged by itself, whatever became of its pull. Usable records of one
    id in one pull that differ contradict each other, so none of them counts.
    """
    staged = ST.stage_inspections(inspection_feed, keep=RF.PULL_KEYS)
    kinds = TY.inspection_kinds()
    bad = F.concat_ws(", ", *[F.when(TY.bad(kinds[c], F.col(c)), F.lit(c)) for c in kinds])
    reason = (F.when(F.col("inspection_id").isNull(), F.lit("no inspection_id"))
              .when(F.col("inspection_date").isNull(), F.lit("no inspection_date"))
              .when(bad != "", F.concat(F.lit("values failing typing: "), bad)))
    judged = staged.withColumn("reason", reason)
    same = Window.partitionBy("pull_id", "inspection_id", "reason")
    values = F.struct(*S.RAW_INSPECTION_COLUMNS)
    differ = F.col("reason").isNull() & (F.min(values).over(same) != F.max(values).over(same))
    return judged.withColumn("reason", F.when(differ, F.lit("differing records in one pull")).otherwise(F.col("reason")))


def recover_inspections(inspections: DataFrame, judged: DataFrame) -> DataFrame:
    """``inspections`` with the newest usable record of each id, where it is newer than the row.

    Rows keep their coordinates and creation stamp; new ids get NULL coordinates.
    """
    newest = (judged.where("reason IS NULL").groupBy("inspection_id")
              .agg(F.max_by(F.struct(*RF.PULL_KEYS, *S.RAW_INSPECTION_COLUMNS[1:]), _order()).alias("r"))
              .select("inspection_id", "r.*"))
    stored = inspections.select("inspection_id", F.col("updated_ymd").alias("_stored"))
    newer = newest.join(stored, "inspection_id", "left").where("_stored IS NULL OR pulled_at > _stored")
    changes = ST.type_inspections(newer, keep=RF.PULL_KEYS).select(
        *S.INSPECTION_KEY, *S.INSPECTION_LOADED_COLUMNS, _order().alias(M.SEQ), F.col("pulled_at").alias(M.RUN_TS))
    return M.merge_changes(inspections, changes, S.INSPECTION_KEY, S.INSPECTION_LOADED_COLUMNS, S.INSPECTION_COLUMNS)
