"""Keyed upserts on Parquet tables, and the key checks that gate them.

Parquet has no MERGE, so an upsert computes the new table state with one
full outer join on the key and the caller writes it to a new folder.
:func:`merge_changes` applies any number of ordered change batches in one
pass: an ordered sequence of upserts is last-writer-wins per key, so the
fold collapses to "latest change per key" plus one join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.sources.schemas import AUDIT_COLUMNS

SEQ = "_seq"
RUN_TS = "_run_ts"


class KeyConflictError(ValueError):
    """A batch holds a NULL or repeated key and cannot be merged."""


def key_conflicts(df: DataFrame, keys: list[str], by: list[str] | None = None,
                  count_name: str = "row_count") -> DataFrame:
    """Keys that break a primary key: any part NULL, or present in several rows.

    One row per offending key (NULLs group together), with its row count.
    ``by`` adds grouping columns, for example a pull id.
    """
    by = by or []
    any_null = None
    for k in keys:
        any_null = F.col(k).isNull() if any_null is None else any_null | F.col(k).isNull()
    return (df.groupBy(*by, *keys)
              .agg(F.count(F.lit(1)).alias(count_name))
              .where(any_null | (F.col(count_name) > 1)))


def check_keys(df: DataFrame, keys: list[str], what: str) -> None:
    """Raise :class:`KeyConflictError` when ``df`` holds a NULL or repeated key."""
    bad = key_conflicts(df, keys).limit(5).collect()
    if bad:
        raise KeyConflictError(f"{what}: NULL or repeated key {keys}: "
                               + "; ".join(str(r.asDict()) for r in bad))


def merge_changes(target: DataFrame, changes: DataFrame, key: list[str],
                  loaded: list[str], columns: list[str]) -> DataFrame:
    """Apply ordered change batches to a keyed table.

    ``changes`` holds ``key + loaded`` plus ``_seq`` (batch order) and
    ``_run_ts`` (batch time), with at most one row per key and batch. For a
    key present in the target, the latest batch replaces every ``loaded``
    column (NULLs included) and sets ``updated_ymd``; the other target columns
    (coordinates, ``created_ymd``) are kept. A new key takes NULL for the
    other columns, ``created_ymd`` of its first batch and ``updated_ymd`` of
    its last. Target rows without changes pass through unchanged.

    The change side is reduced to one row per key before the join (a sort
    aggregate with partial aggregation), so the join shuffles each side once.
    """
    latest = (changes.groupBy(*key)
              .agg(F.max_by(F.struct(*loaded, F.col(RUN_TS).alias("_ts")),
                            F.col(SEQ)).alias("_new"),
                   F.min(RUN_TS).alias("_first_ts")))
    t = target.withColumn("_in_target", F.lit(True))
    joined = t.join(latest, on=key, how="full_outer")
    has_new = F.col("_new").isNotNull()
    in_target = F.col("_in_target").isNotNull()
    out: list[Column] = []
    for name in columns:
        if name in key:
            out.append(F.col(name))
        elif name in loaded:
            out.append(F.when(has_new, F.col(f"_new.{name}"))
                       .otherwise(F.col(name)).alias(name))
        elif name == "created_ymd":
            out.append(F.when(in_target, F.col(name))
                       .otherwise(F.col("_first_ts")).alias(name))
        elif name == "updated_ymd":
            out.append(F.when(has_new, F.col("_new._ts"))
                       .otherwise(F.col(name)).alias(name))
        else:
            out.append(F.col(name))
    return joined.select(*out)


def upsert(target: DataFrame, batch: DataFrame, key: list[str], loaded: list[str],
           columns: list[str], run_ts: Column) -> DataFrame:
    """One upsert of ``batch`` (unique keys) into ``target`` at ``run_ts``."""
    changes = batch.select(*key, *loaded, F.lit(0).alias(SEQ), run_ts.alias(RUN_TS))
    return merge_changes(target, changes, key, loaded, columns)


def insert_new(batch: DataFrame, columns: list[str], run_ts: Column) -> DataFrame:
    """Rows of a first load: both audit stamps ``run_ts``, other missing columns NULL."""
    present = set(batch.columns)
    cols = []
    for name in columns:
        if name in AUDIT_COLUMNS:
            cols.append(run_ts.alias(name))
        elif name in present:
            cols.append(F.col(name))
        else:
            cols.append(F.lit(None).alias(name))
    return batch.select(*cols)
