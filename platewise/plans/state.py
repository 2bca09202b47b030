"""The current tables, built once from the landed tables and stored.

Every quality check and every closest-restaurants lookup reads the same
handful of derived tables: the initial load, the refreshed tables, the table
after the geocode backfill and its latest row per restaurant. Building them
is the expensive part, so :class:`Warehouse` writes each one as Parquet under
the session's checkpoint folder, keyed by a digest of the input files it
depends on, and later queries read the stored copy: new score requests leave the
inspections alone. Writing and reading back also cuts the
lineage between stages.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from platewise.operators import geocoding as G
from platewise.operators import nearest as N
from platewise.operators import trends as TR
from platewise.plans import initial_load as IL
from platewise.plans import refresh as RF
from platewise.plans import repair as RP
from platewise.plans import runner as RN
from platewise.plans import timeline as TL
from platewise.session import apply_settings, work_dir
from platewise.sources import files
from platewise.sources import schemas as S
from platewise.sources import tables as TB

# Time stamp of the initial load.
INITIAL_RUN_TS = dt.datetime(2024, 1, 1, 0, 0, 0)
# Bump when the layout of the stored tables changes.
LAYOUT_VERSION = "3"

# Stored tables bucketed on their key: (key, schema).
BUCKETED = {
    "initial_inspections": (S.INSPECTION_KEY, S.INSPECTIONS_SCHEMA),
    "initial_violations": (S.VIOLATION_KEY, S.VIOLATIONS_SCHEMA),
}

# What each stored table is built from.
READS = {
    "initial_inspections": ["inspection_history", "saved_geocodes"],
    "initial_violations": ["violation_history"],
    "inspection_outcomes": ["inspection_feed"],
    "violation_outcomes": ["violation_feed", "inspection_outcomes"],
    "refreshed_inspections": ["initial_inspections", "inspection_feed"],
    "refreshed_violations": ["initial_violations", "violation_feed", "inspection_feed"],
    "current_inspections": ["refreshed_inspections", "geocoder_replies"],
    "retagged_inspections": ["current_inspections", "saved_geocodes"],
    "latest_inspections": ["current_inspections"],
    "request_answers": ["latest_inspections", "score_requests"],
    "address_spans": ["refreshed_inspections", "violation_feed", "geocoder_replies"],
    "run_reports": ["address_spans"],
    "scheduled_inspections": ["address_spans", "refreshed_violations"],
    "inspection_versions": ["refreshed_inspections"],
    "judged_violations": ["refreshed_violations"],
    "reconciled_violations": ["judged_violations"],
    "judged_records": ["inspection_feed"],
    "recovered_inspections": ["current_inspections", "judged_records"],
}

LANDED = ["inspection_history", "violation_history", "saved_geocodes", "inspection_feed",
          "violation_feed", "geocoder_replies", "score_requests"]


class Warehouse:
    """Derived tables of one landed-data folder, materialized on first use."""

    def __init__(self, spark: SparkSession, data_dir: str,
                 initial_run_ts: dt.datetime = INITIAL_RUN_TS):
        apply_settings(spark)
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.initial_run_ts = initial_run_ts
        salt = f"{LAYOUT_VERSION}|{code_version()}|{initial_run_ts.isoformat()}"
        self._inputs = {n: files.signature(spark, [TB.landed_path(self.data_dir, n)], salt) for n in LANDED}
        self.stored = f"{work_dir(spark)}/platewise"
        self.root = f"{self.stored}/{self._digest(LANDED)}"
        # What jobs have done so far (commit logs, stream checkpoints, answers). Unlike the
        # stored tables it can't be computed again, so it doesn't move with inputs or code.
        self.progress = f"{work_dir(spark)}/platewise/progress/{files.name_digest(self.data_dir)}"
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._builders: dict[str, Callable[[], DataFrame]] = {
            "initial_inspections": self._initial_inspections,
            "initial_violations": self._initial_violations,
            "inspection_outcomes": self._inspection_outcomes,
            "violation_outcomes": self._violation_outcomes,
            "refreshed_inspections": self._refreshed_inspections,
            "refreshed_violations": self._refreshed_violations,
            "current_inspections": self._current_inspections,
            "retagged_inspections": self._retagged_inspections,
            "latest_inspections": self._latest_inspections,
            "request_answers": self._request_answers,
            "address_spans": self._address_spans,
            "run_reports": self._run_reports,
            "scheduled_inspections": self._scheduled_inspections,
            "inspection_versions": self._inspection_versions,
            "judged_violations": self._judged_violations,
            "reconciled_violations": lambda: self.table("judged_violations").where("NOT withdrawn").drop("withdrawn"),
            "judged_records": lambda: RP.judge_records(self.landed("inspection_feed")),
            "recovered_inspections": lambda: RP.recover_inspections(self.current_inspections(), self.table("judged_records")),
        }
        import threading
        self._locks = {name: threading.RLock() for name in self._builders}
        self._done: set[str] = set()

    # -- landed tables ----------------------------------------------------------

    def landed(self, name: str) -> DataFrame:
        return TB.read_landed(self.spark, self.data_dir, name)

    # -- stored tables ----------------------------------------------------------

    def _digest(self, names: list[str]) -> str:
        """Digest of the landed tables behind ``names``."""
        landed, ahead = set(), list(names)
        while ahead:
            name = ahead.pop()
            if name in READS:
                ahead += READS[name]
            else:
                landed.add(name)
        return files.name_digest("|".join(self._inputs[n] for n in sorted(landed)))

    def path(self, name: str) -> str:
        path = f"{self.stored}/{self._digest([name])}/{name}"
        return f"{path}_b{self.buckets}" if name in BUCKETED else path

    def refresh_runner(self, violations: bool = False) -> RN.RefreshRunner:
        """The replay of all landed pulls: their changes, commit logs and last stage."""
        return RN.RefreshRunner(self.spark, f"{self.stored}/{self._digest(['refreshed_violations', 'refreshed_inspections'])}/refresh",
                                self.table("initial_inspections"), self.table("initial_violations") if violations else None)

    def table(self, name: str) -> DataFrame:
        """The stored table ``name``, built (with its inputs) when missing.

        The initial keyed tables are bucketed on their key, so the refresh
        merges shuffle only the change side.
        """
        path = self.path(name)
        with self._locks[name]:
            if name not in self._done and not files.is_complete(self.spark, path):
                mark = TB.scratch_mark()
                df = self._builders[name]()
                if name in BUCKETED:
                    key, schema = BUCKETED[name]
                    TB.write_bucketed(df, path, key, self.buckets)
                else:
                    TB.write_table(df, path)
                TB.drop_scratch(self.spark, mark)
            self._done.add(name)
        if name in BUCKETED:
            key, schema = BUCKETED[name]
            return TB.read_bucketed(self.spark, path, key, self.buckets, schema)
        return self.spark.read.parquet(path)

    def build(self, threads: int = 3) -> None:
        """Build every stored table, independent ones concurrently.

        The inspections and violations chains only meet at the pull outcomes,
        so their small jobs overlap instead of queueing one after another.
        """
        from concurrent.futures import ThreadPoolExecutor
        waves = [["initial_inspections", "initial_violations", "inspection_outcomes"],
                 ["violation_outcomes", "refreshed_inspections"],
                 ["refreshed_violations", "current_inspections"],
                 ["latest_inspections"]]
        with ThreadPoolExecutor(max_workers=threads) as pool:
            for wave in waves:
                list(pool.map(self.table, wave))

    def _initial_inspections(self) -> DataFrame:
        return IL.initial_inspections(self.landed("inspection_history"),
                                      self.landed("saved_geocodes"), self.initial_run_ts)

    def _initial_violations(self) -> DataFrame:
        return IL.initial_violations(self.landed("violation_history"), self.initial_run_ts)

    def _inspection_outcomes(self) -> DataFrame:
        return RF.inspection_outcomes(RF.inspection_records(self.landed("inspection_feed")))

    def _violation_outcomes(self) -> DataFrame:
        return RF.violation_outcomes(RF.violation_records(self.landed("violation_feed")),
                                     self.table("inspection_outcomes"))

    def _refreshed_inspections(self) -> DataFrame:
        runner = self.refresh_runner()
        runner.run(self.landed("inspection_feed"), outcomes={RN.INSPECTIONS: self.table("inspection_outcomes")})
        return runner.table(RN.INSPECTIONS)

    def _refreshed_violations(self) -> DataFrame:
        self.table("refreshed_inspections")  # each run commits its inspections first
        runner = self.refresh_runner(violations=True)
        runner.run(self.landed("inspection_feed"), self.landed("violation_feed"),
                   outcomes={RN.INSPECTIONS: self.table("inspection_outcomes"), RN.VIOLATIONS: self.table("violation_outcomes")})
        return runner.table(RN.VIOLATIONS)

    def _current_inspections(self) -> DataFrame:
        return backfill_geocodes(self.table("refreshed_inspections"),
                                 self.landed("geocoder_replies"))

    def _retagged_inspections(self) -> DataFrame:
        return G.retag(self.table("current_inspections"), self.landed("saved_geocodes"),
                       self.landed("geocoder_replies"))

    def _latest_inspections(self) -> DataFrame:
        return N.latest_per_key(self.table("current_inspections"))

    def _request_answers(self) -> DataFrame:
        from platewise.operators import knn as K
        valid = N.validate_requests(self.landed("score_requests"))
        return K.closest_restaurants_batch(valid.where(N.answerable(valid)), self.latest())

    def schedule(self) -> DataFrame:
        """The runs of the periodic job, one row each."""
        return TL.run_schedule(self.table("inspection_outcomes"), self.table("violation_outcomes"))

    def _address_spans(self) -> DataFrame:
        self.table("refreshed_inspections")
        changes = self.refresh_runner().changes(RN.INSPECTIONS)
        return TL.address_spans(self.table("initial_inspections"), changes, self.schedule(), self.landed("geocoder_replies"))

    def _run_reports(self) -> DataFrame:
        return TL.run_reports(self.schedule(), self.table("address_spans"))

    def _scheduled_inspections(self) -> DataFrame:
        # Committed one after the other: inspections, violations, coordinates.
        loaded = self.table("refreshed_inspections")
        self.table("refreshed_violations")
        return TL.with_found_locations(loaded, self.table("address_spans"))

    def _inspection_versions(self) -> DataFrame:
        self.table("refreshed_inspections")
        return TR.versions(self.table("initial_inspections"), self.refresh_runner().changes(RN.INSPECTIONS))

    def _judged_violations(self) -> DataFrame:
        stored = self.table("refreshed_violations")
        return RP.judge_violations(stored, self.landed("inspection_feed"), self.landed("violation_feed"),
                                   self.table("violation_outcomes"), self.refresh_runner().changes(RN.VIOLATIONS))

    # -- shorthands -------------------------------------------------------------

    def current_inspections(self) -> DataFrame:
        return self.table("current_inspections")

    def current_violations(self) -> DataFrame:
        return self.table("refreshed_violations")

    def latest(self) -> DataFrame:
        return self.table("latest_inspections")


def backfill_geocodes(inspections: DataFrame, replies: DataFrame) -> DataFrame:
    """Fill missing coordinates from stored geocoder replies, per address key.

    Each key of the worklist (rows lacking a coordinate, no NULL key part)
    takes the location of its earliest usable reply; rows that already have
    both coordinates, keys without a usable reply and every other column stay
    as they are, so unanswered keys are retried at the next run.
    """
    return G.apply_locations(inspections, G.earliest_usable_location(replies),
                             only_missing=True)


@functools.cache
def code_version() -> str:
    """Digest of this package's source, so stored tables follow code changes."""
    import hashlib
    import pathlib
    root = pathlib.Path(__file__).resolve().parent.parent
    h = hashlib.sha256()
    for path in sorted(root.rglob("*.py")):
        h.update(path.relative_to(root).as_posix().encode())
        h.update(path.read_bytes())
    return h.hexdigest()[:12]


_WAREHOUSES: dict[tuple[int, str], Warehouse] = {}


def warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """The :class:`Warehouse` of ``data_dir`` as its files stand now."""
    current = Warehouse(spark, data_dir)
    return _WAREHOUSES.setdefault((id(spark), current.root), current)
