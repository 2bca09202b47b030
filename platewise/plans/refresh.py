"""Periodic refresh: landed feed pulls applied, in pull order, to the keyed tables.

A pull is one complete extract of the lookback window around its run day.
Whether a pull loads depends only on its own records:

* inspections: it fails when any record's date fails typing, or a kept
  record (date inside ``[as_of - 21, as_of + 1]``) has a value failing
  typing, a NULL id, or an id kept twice;
* violations: it is skipped when the same run's inspections pull failed, and
  fails when any record's date fails typing or a kept citation has an
  unusable key (NULL id, NULL item, missing or unreadable flag).

Because outcomes are independent of the table and an upsert is
last-writer-wins per key, replaying every pull in order equals one pass:
per-pull outcomes by aggregation, the kept rows of the loaded pulls as
ordered change batches, and one :func:`~platewise.operators.merge.merge_changes`.
:mod:`platewise.plans.runner` applies pulls one at a time with a durable
commit per pull; both give the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.functions import typing as TY
from platewise.operators import merge as M
from platewise.operators import staging as ST
from platewise.sources import schemas as S

PULL_KEYS = ["pull_id", "pulled_at"]
SUCCESS, FAILURE, SKIPPED = "success", "failure", "skipped"


def _pull_order() -> Column:
    return F.struct("pulled_at", "pull_id")


def inspection_records(feed: DataFrame) -> DataFrame:
    """Staged inspection records with their pull's window and row checks.

    Adds ``_as_of`` (day of ``pulled_at``), ``_day`` (typed record date),
    ``_date_bad``, ``_kept`` (inside the window) and ``_row_bad`` (any value
    failing typing).
    """
    staged = ST.stage_inspections(feed, keep=PULL_KEYS)
    date = F.col("inspection_date")
    return staged.withColumns({
        "_as_of": F.to_date("pulled_at"),
        "_day": TY.parse_date(date),
        "_date_bad": TY.bad("date", date),
    }).withColumns({
        "_kept": F.coalesce(ST.lookback_window(F.col("_day"), F.col("_as_of")), F.lit(False)),
        "_row_bad": ST.any_inspection_failure(),
    })


def _reason(parts: list[tuple[Column, str]]) -> Column:
    texts = [F.when(n > 0, F.concat(F.lit(f"{label}: "), n.cast("string")))
             for n, label in parts]
    return F.concat_ws("; ", *texts)


def inspection_outcomes(records: DataFrame) -> DataFrame:
    """One row per inspections pull: counts, ``status`` and failure ``reason``.

    Aggregates per (pull, id) first, so a repeated id is found without
    collecting a pull's ids anywhere; the second aggregate has one row per id.
    """
    per_id = (records.groupBy("pull_id", "inspection_id")
              .agg(F.max("pulled_at").alias("pulled_at"),
                   F.count(F.lit(1)).alias("records"),
                   F.sum(F.col("_kept").cast("long")).alias("kept"),
                   F.sum(F.col("_date_bad").cast("long")).alias("date_bad"),
                   F.sum((F.col("_kept") & F.col("_row_bad")).cast("long")).alias("value_bad")))
    pulls = (per_id.groupBy("pull_id")
             .agg(F.max("pulled_at").alias("pulled_at"),
                  F.sum("records").alias("records"),
                  F.sum("kept").alias("kept"),
                  F.sum("date_bad").alias("date_failures"),
                  F.sum("value_bad").alias("value_failures"),
                  F.sum(F.when(F.col("inspection_id").isNull(), F.col("kept"))
                        .otherwise(0)).alias("null_ids"),
                  F.sum(F.when(F.col("inspection_id").isNotNull() & (F.col("kept") > 1), 1)
                        .otherwise(0)).alias("repeated_ids")))
    failed = ((F.col("date_failures") > 0) | (F.col("value_failures") > 0)
              | (F.col("null_ids") > 0) | (F.col("repeated_ids") > 0))
    return pulls.withColumns({
        "status": F.when(failed, F.lit(FAILURE)).otherwise(F.lit(SUCCESS)),
        "reason": _reason([(F.col("date_failures"), "records with a date failing typing"),
                           (F.col("value_failures"), "kept records with a value failing typing"),
                           (F.col("null_ids"), "kept records with a NULL inspection_id"),
                           (F.col("repeated_ids"), "inspection_ids kept more than once")]),
    })


def _loaded(records: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Kept records of pulls that loaded.

    The outcome table has one row per pull (the run schedule: a few per week),
    so it is broadcast; the join needs no shuffle of the records.
    """
    ok = outcomes.where(F.col("status") == SUCCESS).select("pull_id")
    return records.where(F.col("_kept")).join(F.broadcast(ok), "pull_id", "left_semi")


def inspection_changes(records: DataFrame, outcomes: DataFrame | None) -> DataFrame:
    """Typed kept rows of the loaded pulls, as ordered change batches.

    ``outcomes`` None means every pull in ``records`` is known to load.
    """
    kept = records.where(F.col("_kept")) if outcomes is None else _loaded(records, outcomes)
    typed = ST.type_inspections(kept, keep=PULL_KEYS)
    return typed.select(*S.INSPECTION_KEY, *S.INSPECTION_LOADED_COLUMNS,
                        _pull_order().alias(M.SEQ), F.col("pulled_at").alias(M.RUN_TS))


def replay_inspections(initial: DataFrame, feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every inspections pull applied in pull order; returns (table, outcomes)."""
    records = inspection_records(feed)
    outcomes = inspection_outcomes(records)
    changes = inspection_changes(records, outcomes)
    table = M.merge_changes(initial, changes, S.INSPECTION_KEY,
                            S.INSPECTION_LOADED_COLUMNS, S.INSPECTION_COLUMNS)
    return table, outcomes


def violation_records(feed: DataFrame) -> DataFrame:
    """Staged citations with their pull's window and key checks."""
    staged = ST.stage_violations(feed, keep=PULL_KEYS)
    date = F.col("inspection_date")
    return staged.withColumns({
        "_as_of": F.to_date("pulled_at"),
        "_day": TY.parse_date(date),
        "_date_bad": TY.bad("date", date),
        "_key_gap": ST.violation_key_gap(),
    }).withColumn(
        "_kept", F.coalesce(ST.lookback_window(F.col("_day"), F.col("_as_of")), F.lit(False)))


def violation_outcomes(records: DataFrame, inspection_outcome: DataFrame) -> DataFrame:
    """One row per violations pull: counts, status (success/failure/skipped), reason.

    A pull whose run has no inspections pull counts as following an empty,
    successful one.
    """
    pulls = (records.groupBy("pull_id")
             .agg(F.max("pulled_at").alias("pulled_at"),
                  F.count(F.lit(1)).alias("records"),
                  F.sum(F.col("_kept").cast("long")).alias("kept"),
                  F.sum(F.col("_date_bad").cast("long")).alias("date_failures"),
                  F.sum((F.col("_kept") & F.col("_key_gap")).cast("long")).alias("key_gaps")))
    insp = inspection_outcome.select("pull_id", F.col("status").alias("_insp_status"))
    failed = (F.col("date_failures") > 0) | (F.col("key_gaps") > 0)
    return (pulls.join(F.broadcast(insp), "pull_id", "left")
            .withColumns({
                "status": F.when(F.col("_insp_status") == FAILURE, F.lit(SKIPPED))
                           .when(failed, F.lit(FAILURE)).otherwise(F.lit(SUCCESS)),
                "reason": F.when(F.col("_insp_status") == FAILURE,
                                 F.lit("inspections pull of the same run failed"))
                           .otherwise(_reason([
                               (F.col("date_failures"), "records with a date failing typing"),
                               (F.col("key_gaps"), "kept citations with an unusable key")])),
            }).drop("_insp_status"))


def violation_changes(records: DataFrame, outcomes: DataFrame | None) -> DataFrame:
    """Citation counts per key of each loaded pull, as ordered change batches.

    ``outcomes`` None means every pull in ``records`` is known to load.
    """
    kept = records.where(F.col("_kept")) if outcomes is None else _loaded(records, outcomes)
    counts = ST.count_violations(kept, keep=PULL_KEYS)
    return counts.select(*S.VIOLATION_KEY, "num_item_violations",
                         _pull_order().alias(M.SEQ), F.col("pulled_at").alias(M.RUN_TS))


def replay_violations(initial: DataFrame, feed: DataFrame,
                      inspection_outcome: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every violations pull applied in pull order; returns (table, outcomes).

    Each loaded pull's count replaces the stored count of its keys (never
    adds); keys absent from a pull keep their count.
    """
    records = violation_records(feed)
    outcomes = violation_outcomes(records, inspection_outcome)
    changes = violation_changes(records, outcomes)
    table = M.merge_changes(initial, changes, S.VIOLATION_KEY, ["num_item_violations"],
                            S.VIOLATION_COLUMNS)
    return table, outcomes


def load_metrics(inspection_outcome: DataFrame, violation_outcome: DataFrame) -> DataFrame:
    """One row per pull id of either feed: records extracted and load status."""
    i = inspection_outcome.select("pull_id", F.col("records").alias("inspections_extracted"),
                                  F.col("status").alias("inspections_status"))
    v = violation_outcome.select("pull_id", F.col("records").alias("violations_extracted"),
                                 F.col("status").alias("violations_status"))
    return (i.join(v, "pull_id", "full_outer")
            .select("pull_id",
                    F.coalesce("inspections_extracted", F.lit(0)).cast("long")
                    .alias("inspections_extracted"),
                    F.coalesce("violations_extracted", F.lit(0)).cast("long")
                    .alias("violations_extracted"),
                    F.coalesce("inspections_status", F.lit(SUCCESS)).alias("inspections_status"),
                    F.coalesce("violations_status",
                               F.when(F.col("inspections_status") == FAILURE, F.lit(SKIPPED))
                               .otherwise(F.lit(SUCCESS))).alias("violations_status")))


def latest_pull(feed: DataFrame, by: str = "pulled_at") -> DataFrame:
    """Records of the pull with the greatest ``by`` . The
    greatest value is read first, so the filter on it reaches the scan."""
    top = feed.agg(F.max(by)).first()[0]
    return feed.where(F.lit(False) if top is None else F.col(by) == F.lit(top))


def stage_of_pull(inspection_feed: DataFrame, violation_feed: DataFrame, pull_id: int | None) -> DataFrame:
    """Both raw stage tables as the run ``pull_id`` filled them, with ``stage_table``.

    A run whose inspections fail to load ends there and stages no violations.
    """
    pull = inspection_feed.where(F.col("pull_id") == pull_id)
    outcome = inspection_outcomes(inspection_records(pull)).first()
    cited = violation_feed.where(F.col("pull_id") == pull_id)
    if outcome is not None and outcome.status == FAILURE:
        cited = cited.limit(0)
    # Staging as violations adds the fields that inspections lack as NULL.
    return (ST.stage_violations(pull).select(F.lit("inspections").alias("stage_table"), "*")
            .unionByName(ST.stage_violations(cited).select(F.lit("violations").alias("stage_table"), "*")))
