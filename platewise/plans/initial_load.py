"""Initial load: the historical files become the keyed tables.

Both loads check the whole file first and raise before anything is written:
a value that fails typing, or a NULL or repeated key, stops the load.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions import typing as TY
from platewise.operators import geocoding as G
from platewise.operators import merge as M
from platewise.operators import staging as ST
from platewise.sources import schemas as S
from platewise.sources import tables as TB

_LOG = logging.getLogger(__name__)


class LoadError(ValueError):
    """A batch cannot be loaded; nothing was written."""


def history_cast_failures(history: DataFrame) -> DataFrame:
    """One row per distinct (inspection_id, column_name, value) failing typing."""
    return ST.inspection_value_failures(history, keep=["inspection_id"]).distinct()


def check_inspection_history(history: DataFrame) -> None:
    """Raise on a value failing typing (:class:`LoadError`) or a NULL or repeated
    id (:class:`~platewise.operators.merge.KeyConflictError`).

    One job: rows are counted per id with their failures (partial aggregation
    before the shuffle), then the per-id counts are summed into one row.
    """
    per_id = (history.groupBy("inspection_id")
              .agg(F.count(F.lit(1)).alias("n"),
                   F.sum(ST.any_inspection_failure().cast("long")).alias("bad")))
    totals = per_id.agg(
        F.sum(F.when(F.col("inspection_id").isNull() | (F.col("n") > 1), 1).otherwise(0))
        .alias("conflicts"),
        F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")).first()
    if totals.conflicts:
        raise M.KeyConflictError(
            f"inspection history: {totals.conflicts} NULL or repeated inspection_id values; "
            "see history_key_conflicts")
    if totals.bad:
        raise LoadError(f"inspection history: {totals.bad} rows hold values that fail "
                        "typing; see history_cast_failures")


def initial_inspections(history: DataFrame, saved_geocodes: DataFrame,
                        run_ts: dt.datetime, check: bool = True) -> DataFrame:
    """Typed inspections of the history file with coordinates from saved geocodes.

    All coordinates are cleared, then every row whose five address-key parts
    equal a saved key takes that key's location (the greatest pair when a key
    has several). ``lat_long`` is dropped. ``check`` runs the whole-file
    validation first (see :func:`check_inspection_history`).
    """
    if check:
        check_inspection_history(history)
    ts = TY.timestamp_literal(run_ts)
    typed = ST.type_inspections(history)
    table = S.conform(M.insert_new(typed, S.INSPECTION_COLUMNS, ts), S.INSPECTIONS_SCHEMA)
    table = G.reset_coordinates(table)
    return G.apply_locations(table, G.one_location_per_key(saved_geocodes),
                             only_missing=False)


def history_violation_key_gaps(history: DataFrame) -> DataFrame:
    """Distinct (id, item, flag text) of citations whose key cannot be stored."""
    return (history.where(ST.violation_key_gap())
            .groupBy("inspection_id", "inspection_item", "foodborne_illness_risk")
            .agg(F.count(F.lit(1)).alias("row_count")))


def check_violation_history(history: DataFrame) -> None:
    bad = history.where(ST.violation_key_gap()).limit(5).collect()
    if bad:
        raise LoadError("violation history has citations with an unusable key: "
                        + "; ".join(str(r.asDict()) for r in bad))


def initial_violations(history: DataFrame, run_ts: dt.datetime,
                       check: bool = True) -> DataFrame:
    """Citations of the history file counted per key, both stamps ``run_ts``."""
    if check:
        check_violation_history(history)
    ts = TY.timestamp_literal(run_ts)
    counts = ST.count_violations(history)
    return S.conform(M.insert_new(counts, S.VIOLATION_COLUMNS, ts), S.VIOLATIONS_SCHEMA)


def load_deliveries(spark: SparkSession, paths: dict[str, str], out: str, run_ts: dt.datetime) -> DataFrame:
    """The whole initial load from CSV files; returns the inspections table.

    ``paths`` names the folder of each landed table. The keyed tables are written
    under ``out``, inspections first. They stay loaded when the violations are
    refused, which is logged.
    """
    history, violations, geocodes = (TB.read_delivery(spark, paths[n], n)
                                     for n in ("inspection_history", "violation_history", "saved_geocodes"))
    TB.write_table(initial_inspections(history, geocodes, run_ts), f"{out}/inspections")
    try:
        TB.write_table(initial_violations(violations, run_ts), f"{out}/violations")
    except LoadError as refused:
        _LOG.error("violations not loaded: %s", refused)
    return TB.read_table(spark, f"{out}/inspections", S.INSPECTIONS_SCHEMA)
