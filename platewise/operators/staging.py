"""Staging and typing of inspection and violation records.

These operators turn delivered text into the raw stage shape (renamed, still
text) and then into typed rows, and they expose the per-row checks the loads
use to refuse a batch: values that fail typing and unusable keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.functions import typing as TY
from platewise.sources import schemas as S

LOOKBACK_DAYS = 21
LOOKAHEAD_DAYS = 1


def stage_inspections(feed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Feed records to raw inspection columns: renamed, all text, repeats kept.

    A field the records lack is added as NULL text. ``keep`` names extra
    columns (for example ``pull_id``) to carry in front.
    """
    return _stage(feed, S.RAW_INSPECTION_COLUMNS, keep)


def stage_violations(feed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Violation feed records to raw violation columns, repeats kept."""
    return _stage(feed, S.RAW_VIOLATION_COLUMNS, keep)


def _stage(feed: DataFrame, raw_columns: list[str], keep: list[str] | None) -> DataFrame:
    present = set(feed.columns)
    renamed = {S.RAW_TO_FEED[raw]: raw for raw in raw_columns
               if S.RAW_TO_FEED.get(raw) in present and raw not in present}
    complete = complete_fields(feed.withColumnsRenamed(renamed), raw_columns)
    return complete.select(*(keep or []), *[F.col(c).cast("string").alias(c) for c in raw_columns])


def complete_fields(df: DataFrame, fields: list[str]) -> DataFrame:
    """Add each declared field a record set lacks, as NULL text; extras are kept."""
    missing = {f: F.lit(None).cast("string") for f in fields if f not in df.columns}
    return df.withColumns(missing) if missing else df


def lookback_window(day: Column, as_of: Column, back: int = LOOKBACK_DAYS,
                    ahead: int = LOOKAHEAD_DAYS) -> Column:
    """True when ``day`` lies in ``[as_of - back, as_of + ahead]``, both ends included."""
    return day.between(F.date_sub(as_of, back), F.date_add(as_of, ahead))


def sentinel_scores(raw: DataFrame) -> DataFrame:
    """Rows holding the placeholder ``'P'`` in any of the three scores (exact text)."""
    return raw.where((F.col("score") == "P") | (F.col("last_inspection_score") == "P")
                     | (F.col("prior_inspection_score") == "P"))


def type_inspections(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Raw inspection text to the typed loaded columns (key + 21 values).

    Values that fail typing come out NULL; use :func:`inspection_value_failures`
    or :func:`any_inspection_failure` to refuse such rows first.
    """
    kinds = TY.inspection_kinds()
    cols = [F.col(k) for k in (keep or [])]
    for name in S.INSPECTION_KEY + S.INSPECTION_LOADED_COLUMNS:
        c = F.col(name)
        cols.append((TY.typed(kinds[name], c) if name in kinds else c).alias(name))
    return raw.select(*cols)


def any_inspection_failure(columns: list[str] | None = None) -> Column:
    """True when any typed raw inspection column of the row fails typing."""
    kinds = TY.inspection_kinds()
    names = columns or list(kinds)
    return reduce(lambda a, b: a | b, [TY.bad(kinds[n], F.col(n)) for n in names])


def inspection_value_failures(raw: DataFrame, keep: list[str],
                              name_of=lambda raw_name: raw_name) -> DataFrame:
    """Long report: one row per (kept columns, column_name, value) failing typing.

    The typed columns are unpivoted with ``stack`` into (column_name, value,
    bad) and filtered, so the report is one narrow pass over the input.
    """
    kinds = TY.inspection_kinds()
    pairs = [F.struct(F.lit(name_of(n)).alias("column_name"),
                      F.col(n).alias("value"),
                      TY.bad(kinds[n], F.col(n)).alias("bad"))
             for n in kinds]
    return (raw.select(*keep, F.explode(F.array(*pairs)).alias("f"))
               .where(F.col("f.bad"))
               .select(*keep, "f.column_name", "f.value"))


def default_type(c: Column) -> Column:
    """A NULL violation type becomes ``'-'``; ``''`` stays ``''``."""
    return F.coalesce(c, F.lit("-"))


def violation_key_gap(id_col: str = "inspection_id", item_col: str = "inspection_item",
                      flag_col: str = "foodborne_illness_risk") -> Column:
    """True when a citation's key cannot be stored: NULL id or item, or an unreadable flag."""
    flag = F.col(flag_col)
    return (F.col(id_col).isNull() | F.col(item_col).isNull()
            | flag.isNull() | TY.parse_flag(flag).isNull())


def count_violations(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Citations counted per key (id, item, type with NULL as '-', typed flag).

    The flag is typed before grouping, so ``'true'`` and ``' TRUE '`` share a
    key. Repeated rows each count. Partial aggregation runs before the shuffle,
    so a hot item code costs one pre-aggregated row per map task.
    """
    keep = keep or []
    return (raw.groupBy(*keep, "inspection_id", "inspection_item",
                        default_type(F.col("inspection_type")).alias("inspection_type"),
                        TY.parse_flag(F.col("foodborne_illness_risk"))
                        .alias("foodborne_illness_risk"))
               .agg(F.count(F.lit(1)).cast("int").alias("num_item_violations")))
