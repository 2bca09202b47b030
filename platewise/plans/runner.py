"""The refresh job run pull by pull, with a durable commit per pull and table.

This is the scheduled job's shape: each run replaces the raw stage tables
with its extract, loads inspections, then violations, and commits each table
separately. What a pull changes is kept apart from the table it started from:

    <root>/changes/<table>/pull_id=<id>/     typed rows of one loaded pull
    <root>/log/<table>/pull-<id>.json        the commit record: status and reason
    <root>/stage/<table>/                    the raw stage of the last pull

The current table is the starting table merged with the changes of all loaded
pulls. A pull counts as committed only once its log record exists; the record is
written under a hidden name and renamed into place. A stop before that
leaves at most an uncommitted change folder, which is ignored and rewritten
when the job resumes at the first uncommitted pull. Failed pulls are committed too (with
their reason), so they are never retried.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from platewise.operators import merge as M
from platewise.operators import staging as ST
from platewise.plans import refresh as RF
from platewise.sources import files
from platewise.sources import schemas as S
from platewise.sources import tables as TB
from platewise.sources.feed import page_records

INSPECTIONS, VIOLATIONS = "inspections", "violations"
# A pull is typed by at most so many tasks.
PARTS_OF_PULL = 32
SKIP_REASON = "inspections pull of the same run failed"
LOG_SCHEMA = ("pull_id long, pulled_at timestamp_ntz, status string, reason string, "
              "records long")
_TABLE = {
    INSPECTIONS: (S.INSPECTION_KEY, S.INSPECTION_LOADED_COLUMNS, S.INSPECTION_COLUMNS),
    VIOLATIONS: (S.VIOLATION_KEY, ["num_item_violations"], S.VIOLATION_COLUMNS),
}


class RefreshRunner:
    """Applies landed pulls in order to the given starting tables; what it did lies under ``root``.

    A job that refreshes only one table needs only that one.
    """

    def __init__(self, spark: SparkSession, root: str, inspections: DataFrame | None = None,
                 violations: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.initial = {INSPECTIONS: inspections, VIOLATIONS: violations}
        self._committed: dict[str, dict[int, str]] = {}

    def _changes(self, table: str, pull_id: int | None = None) -> str:
        path = f"{self.root}/changes/{table}"
        return path if pull_id is None else f"{path}/pull_id={pull_id}"

    def _log(self, table: str) -> str:
        return f"{self.root}/log/{table}"

    def stage_path(self, table: str) -> str:
        return f"{self.root}/stage/{table}"

    # -- commit log ---------------------------------------------------------------

    def _log_file(self, table: str, pull_id: int) -> str:
        return f"{self._log(table)}/pull-{pull_id}.json"

    def log(self, table: str) -> DataFrame | None:
        """Committed pulls of ``table``: pull_id, pulled_at, status, reason, records."""
        if not files.list_files(self.spark, self._log(table)):
            return None
        return self.spark.read.schema(LOG_SCHEMA).json(self._log(table))

    def committed(self, table: str) -> dict[int, str]:
        """Status of each committed pull (one small record per pull of the schedule)."""
        if table not in self._committed:
            log = self.log(table)
            rows = [] if log is None else log.select("pull_id", "status").collect()
            self._committed[table] = {r.pull_id: r.status for r in rows}
        return self._committed[table]

    def _commit(self, table: str, pull_id: int, outcome, empty_status: str = RF.SUCCESS,
                empty_reason: str = "") -> None:
        """Write the pull's commit record: a small file renamed into place atomically.

        ``outcome`` is None for a pull without records in this feed.
        """
        record = {"pull_id": pull_id, "status": empty_status, "reason": empty_reason,
                  "records": 0, "pulled_at": None}
        if outcome is not None:
            record.update(status=outcome.status, reason=outcome.reason,
                          records=int(outcome.records), pulled_at=str(outcome.pulled_at))
        files.write_text(self.spark, self._log_file(table, pull_id), json.dumps(record) + "\n")
        self.committed(table)[pull_id] = record["status"]

    # -- one pull (streaming) ----------------------------------------------------------

    def apply_inspections(self, pull: DataFrame, pull_id: int, stage: bool = True) -> str:
        """Check, load and commit one inspections pull; returns its status.

        One job: the typed kept rows are written to the pull's change folder
        while ``observe`` counts the checks over all of the pull's records
        (a window over the pull's ids counts repeats). The commit record then
        says whether the written rows count; a failed pull's rows are never
        read.
        """
        records = RF.inspection_records(_dealt(pull)).withColumn(
            "_same_id", F.sum(F.col("_kept").cast("int")).over(Window.partitionBy("inspection_id")))
        kept, has_id = F.col("_kept"), F.col("inspection_id").isNotNull()
        checks = [F.count(F.lit(1)).alias("records"),
                  F.max("pulled_at").alias("pulled_at"),
                  F.sum(F.col("_date_bad").cast("long")).alias("date_failures"),
                  F.sum((kept & F.col("_row_bad")).cast("long")).alias("value_failures"),
                  F.sum((kept & ~has_id).cast("long")).alias("null_ids"),
                  F.sum(F.when(kept & has_id & (F.col("_same_id") > 1),
                               1.0 / F.col("_same_id"))).alias("repeated_ids")]
        obs = Observation()
        observed = records.observe(obs, *checks)
        if stage:
            TB.write_table(ST.stage_inspections(pull), self.stage_path(INSPECTIONS))
        TB.write_table(RF.inspection_changes(observed, None), self._changes(INSPECTIONS, pull_id))
        m = _observed(obs, records, checks)
        outcome = None
        if m["records"]:
            parts = {"records with a date failing typing": m["date_failures"] or 0,
                     "kept records with a value failing typing": m["value_failures"] or 0,
                     "kept records with a NULL inspection_id": m["null_ids"] or 0,
                     "inspection_ids kept more than once": round(m["repeated_ids"] or 0)}
            outcome = _Outcome(pull_id, m["pulled_at"], m["records"], parts)
        self._commit(INSPECTIONS, pull_id, outcome)
        return outcome.status if outcome else RF.SUCCESS

    def apply_violations(self, pull: DataFrame, pull_id: int,
                         inspections_status: str | None, stage: bool = True) -> str:
        """Check, load and commit one violations pull after its inspections pull.

        Like :meth:`apply_inspections`, one job writes the counted changes and
        observes the checks. After a failed inspections pull the violations
        pull is recorded as skipped.
        """
        records = RF.violation_records(_dealt(pull))
        kept = F.col("_kept")
        checks = [F.count(F.lit(1)).alias("records"),
                  F.max("pulled_at").alias("pulled_at"),
                  F.sum(F.col("_date_bad").cast("long")).alias("date_failures"),
                  F.sum((kept & F.col("_key_gap")).cast("long")).alias("key_gaps")]
        obs = Observation()
        observed = records.observe(obs, *checks)
        if stage:
            TB.write_table(ST.stage_violations(pull), self.stage_path(VIOLATIONS))
        skipped = inspections_status == RF.FAILURE
        TB.write_table(RF.violation_changes(observed, None), self._changes(VIOLATIONS, pull_id))
        m = _observed(obs, records, checks)
        outcome = None
        if m["records"]:
            parts = {"records with a date failing typing": m["date_failures"] or 0,
                     "kept citations with an unusable key": m["key_gaps"] or 0}
            outcome = _Outcome(pull_id, m["pulled_at"], m["records"], parts,
                               SKIP_REASON if skipped else None)
        self._commit(VIOLATIONS, pull_id, outcome, RF.SKIPPED if skipped else RF.SUCCESS,
                     SKIP_REASON if skipped else "")
        return outcome.status if outcome else (RF.SKIPPED if skipped else RF.SUCCESS)

    # -- whole runs -----------------------------------------------------------------

    def run(self, inspection_feed: DataFrame, violation_feed: DataFrame | None = None,
            stop_after: int | None = None, outcomes: dict[str, DataFrame] | None = None) -> int:
        """Apply every uncommitted pull in run order; returns the pulls committed.

        The checks and the typed changes of all uncommitted pulls are computed
        and written in one job per table (one partition folder per pull); the
        pulls are then committed one by one in run order, inspections before
        violations. ``stop_after`` stops after that many pulls, as a lost
        driver would: changes written for later pulls stay uncommitted and are
        rewritten when the job resumes. ``outcomes`` spares the checks of a table whose
        pulls have been checked before.
        """
        order = run_order(inspection_feed, violation_feed)
        done_i = dict(self.committed(INSPECTIONS))
        done_v = dict(self.committed(VIOLATIONS)) if violation_feed is not None else {}
        todo = [p for p in order
                if p not in done_i or (violation_feed is not None and p not in done_v)]
        if not todo:
            return 0
        todo_i = [p for p in todo if p not in done_i]
        outcomes = outcomes or {}
        out_i = self._prepare(INSPECTIONS, inspection_feed, todo_i, None, outcomes.get(INSPECTIONS))
        statuses = {**done_i, **{p: (out_i[p].status if p in out_i else RF.SUCCESS)
                                 for p in todo_i}}
        out_v = {}
        if violation_feed is not None:
            todo_v = [p for p in todo if p not in done_v]
            out_v = self._prepare(VIOLATIONS, violation_feed, todo_v, statuses, outcomes.get(VIOLATIONS))
        committed = []
        for pull_id in todo:
            if stop_after is not None and len(committed) >= stop_after:
                break
            if pull_id not in done_i:
                self._commit(INSPECTIONS, pull_id, out_i.get(pull_id))
            if violation_feed is not None and pull_id not in done_v:
                skipped = statuses.get(pull_id) == RF.FAILURE
                self._commit(VIOLATIONS, pull_id, out_v.get(pull_id),
                             RF.SKIPPED if skipped else RF.SUCCESS,
                             SKIP_REASON if skipped else "")
            committed.append(pull_id)
        if committed:
            # Each commit replaces the raw stage; only the last one is left to see.
            last = F.col("pull_id") == committed[-1]
            TB.write_table(ST.stage_inspections(inspection_feed.where(last)),
                           self.stage_path(INSPECTIONS))
            if violation_feed is not None:
                TB.write_table(ST.stage_violations(violation_feed.where(last)),
                               self.stage_path(VIOLATIONS))
        return len(committed)

    def _prepare(self, table: str, feed: DataFrame, pulls: list[int],
                 inspection_statuses: dict[int, str] | None, outcomes: DataFrame | None) -> dict:
        """Outcomes of ``pulls`` (collected: one row per pull) and their typed
        changes, written in one job that replaces only those pulls' folders."""
        if not pulls:
            return {}
        # Typing is the work here, so a feed that comes as one file is dealt out first.
        part = feed.where(F.col("pull_id").isin(pulls)).repartition("pull_id", F.pmod(F.xxhash64("inspection_id"), F.lit(PARTS_OF_PULL)))
        if table == INSPECTIONS:
            records = RF.inspection_records(part)
            checked = outcomes or RF.inspection_outcomes(records)
        else:
            records = RF.violation_records(part)
            checked = outcomes or RF.violation_outcomes(records, _statuses(self.spark, inspection_statuses))
        rows = {r.pull_id: r for r in checked.where(F.col("pull_id").isin(pulls)).collect()}
        loaded = {p: r.status for p, r in rows.items() if r.status == RF.SUCCESS}
        if loaded:
            make = RF.inspection_changes if table == INSPECTIONS else RF.violation_changes
            changes = make(records, _statuses(self.spark, loaded))
            (changes.withColumn("pull_id", F.col(f"{M.SEQ}.pull_id"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("pull_id").parquet(self._changes(table)))
        return rows

    # -- reading the tables ------------------------------------------------------------

    def changes(self, table: str) -> DataFrame | None:
        """Typed rows of all loaded pulls with their ``pull_id``, or None without any."""
        loaded_pulls = [p for p, s in self.committed(table).items() if s == RF.SUCCESS]
        # A loaded pull whose records were all outside the window has no data.
        paths = [path for path in (self._changes(table, p) for p in loaded_pulls)
                 if files.list_files(self.spark, path)]
        return self.spark.read.option("basePath", self._changes(table)).parquet(*paths) if paths else None

    def table(self, table: str) -> DataFrame:
        """The keyed table as of the last committed pull."""
        key, loaded, columns = _TABLE[table]
        changes = self.changes(table)
        if changes is None:
            return self.initial[table].select(*columns)
        return M.merge_changes(self.initial[table], changes.drop("pull_id"), key, loaded, columns)

    def outcomes(self, table: str) -> DataFrame | None:
        """The commit log: every handled pull with its status and failure reason."""
        return self.log(table)


def _dealt(pull: DataFrame) -> DataFrame:
    """``pull`` dealt out by inspection: typing is the work here, and a landed pull may be one file, which one task reads."""
    return pull.repartition("inspection_id")


def _observed(obs: Observation, records: DataFrame, checks: list) -> dict:
    """The checks observed while the pull was written.

    When the pull had no rows no task ran and nothing was observed; the same
    checks are then computed by a plain aggregate.
    """
    try:
        return obs.get
    except Exception:
        return records.agg(*checks).first().asDict()


class _Outcome:
    """Check result of one pull, shaped like a row of the pull outcome tables."""

    def __init__(self, pull_id: int, pulled_at, records: int, failures: dict[str, int],
                 skip_reason: str | None = None):
        self.pull_id, self.pulled_at, self.records = pull_id, pulled_at, records
        if skip_reason:
            self.status, self.reason = RF.SKIPPED, skip_reason
        else:
            found = {label: n for label, n in failures.items() if n}
            self.status = RF.FAILURE if found else RF.SUCCESS
            self.reason = "; ".join(f"{label}: {n}" for label, n in found.items())


def _statuses(spark: SparkSession, statuses: dict[int, str]) -> DataFrame:
    """Pull statuses as a small DataFrame (one row per pull of the run schedule)."""
    return spark.createDataFrame(sorted(statuses.items()) or [(-1, RF.SUCCESS)],
                                 "pull_id long, status string")


def run_order(inspection_feed: DataFrame, violation_feed: DataFrame | None) -> list[int]:
    """Pull ids of both feeds in run order (earliest ``pulled_at``, then pull id).

    One row per pull of the run schedule (a few per week), so it is collected.
    """
    pulls = inspection_feed.select("pull_id", "pulled_at")
    if violation_feed is not None:
        pulls = pulls.unionByName(violation_feed.select("pull_id", "pulled_at"))
    rows = (pulls.groupBy("pull_id").agg(F.min("pulled_at").alias("t"))
            .orderBy("t", "pull_id").collect())
    return [r.pull_id for r in rows]


def refresh_from_pages(spark: SparkSession, root: str, inspections: DataFrame, violations: DataFrame,
                       inspection_pages: DataFrame, violation_pages: DataFrame) -> RefreshRunner:
    """The whole refresh of two starting tables from stored feed replies.

    Each run loads its inspections first. The refreshed tables are written to
    ``tables/`` under ``root``; the runner that is returned has the commit logs.
    """
    feeds = []
    for kind, pages in ((INSPECTIONS, inspection_pages), (VIOLATIONS, violation_pages)):
        TB.write_table(page_records(pages, kind), f"{root}/records/{kind}")
        feeds.append(spark.read.parquet(f"{root}/records/{kind}"))
    runner = RefreshRunner(spark, root, inspections, violations)
    runner.run(*feeds)
    for table in (INSPECTIONS, VIOLATIONS):
        TB.write_table(runner.table(table), f"{root}/tables/{table}")
    return runner


def refresh_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inspections table of a pull-by-pull refresh that resumes where it stopped.

    The runner's folder belongs to the data folder and outlives new data and new
    releases of this package; calling this again after a stop, or after a pull
    has landed, continues at the first uncommitted pull and never reapplies one.
    """
    from platewise.plans.state import warehouse
    w = warehouse(spark, data_dir)
    runner = RefreshRunner(spark, f"{w.progress}/refresh_runner", w.table("initial_inspections"))
    runner.run(w.landed("inspection_feed"))
    return runner.table(INSPECTIONS)
