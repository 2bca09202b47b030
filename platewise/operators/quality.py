"""Data-quality checks and reports over the keyed tables.

Inspections and violations belong together through ``inspection_id``; no
foreign key is declared, so the checks compare ids with leading and trailing
spaces removed on both sides (tabs and case still matter).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewise.functions.typing import parse_date, trim_spaces
from platewise.operators import staging as ST
from platewise.sources import schemas as S

_TID = "_tid"


def _violation_ids(violations: DataFrame) -> DataFrame:
    """Distinct trimmed violation ids (partially aggregated before the shuffle)."""
    return violations.select(trim_spaces(F.col("inspection_id")).alias(_TID)).distinct()


def inspections_without_violations(inspections: DataFrame, violations: DataFrame,
                                   ordered: bool = True) -> DataFrame:
    """Inspections no violation points to, newest first (NULL dates first)."""
    out = (inspections.withColumn(_TID, trim_spaces(F.col("inspection_id")))
           .join(_violation_ids(violations), _TID, "left_anti")
           .select(*inspections.columns))
    if ordered:
        out = out.orderBy(F.col("inspection_date").desc_nulls_first(),
                          F.col("inspection_id").asc())
    return out


def orphan_violations(violations: DataFrame, inspections: DataFrame,
                      ordered: bool = True) -> DataFrame:
    """Violations whose trimmed id matches no trimmed inspection id; NULL ids included."""
    ids = inspections.select(trim_spaces(F.col("inspection_id")).alias(_TID)).distinct()
    out = (violations.withColumn(_TID, trim_spaces(F.col("inspection_id")))
           .join(ids, _TID, "left_anti")
           .select(*violations.columns))
    if ordered:
        out = out.orderBy(F.col("inspection_id").desc_nulls_first(),
                          *[F.col(k).asc_nulls_first() for k in S.VIOLATION_KEY[1:]])
    return out


def most_recent(df: DataFrame, column: str, key: list[str], n: int) -> DataFrame:
    """Top ``n`` rows by ``column`` descending (NULL counted as greatest), key ascending."""
    return df.orderBy(F.col(column).desc_nulls_first(),
                      *[F.col(k).asc_nulls_first() for k in key]).limit(n)


def repeat_violations(violations: DataFrame) -> DataFrame:
    """Violation keys cited more than once in one inspection."""
    return violations.where(F.col("num_item_violations") > 1)


def violations_for(violations: DataFrame, inspection_id: str) -> DataFrame:
    """Violation rows of one inspection id, exact text."""
    return violations.where(F.col("inspection_id") == F.lit(inspection_id))


def search_address(inspections: DataFrame, pattern: str) -> DataFrame:
    """Rows whose address matches the SQL ``LIKE`` pattern, ignoring case."""
    return inspections.where(F.col("address").ilike(pattern))


def geocode_coverage(inspections: DataFrame) -> DataFrame:
    """Rows and address keys, with and without a location, in one row."""
    missing = F.col("latitude").isNull() | F.col("longitude").isNull()
    key = F.struct(*S.ADDRESS_KEY)
    return inspections.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(missing, 1)).alias("rows_without_location"),
        F.count_distinct(key).alias("address_keys"),
        F.count_distinct(F.when(missing, key)).alias("keys_without_location"))


def renamed_facilities(inspections: DataFrame, latest: DataFrame) -> DataFrame:
    """Permits with more than one distinct facility text, and the name now shown."""
    names = (inspections.where(F.col("permit_number").isNotNull())
             .groupBy("permit_number")
             .agg(F.count_distinct("facility").alias("names"))
             .where(F.col("names") > 1))
    shown = latest.select("permit_number", F.col("facility").alias("current_facility"))
    return names.join(shown, "permit_number", "left")


def violation_totals(inspections: DataFrame, violations: DataFrame) -> DataFrame:
    """Per inspection row: total citations, risk citations and distinct items."""
    per_id = (violations.groupBy(trim_spaces(F.col("inspection_id")).alias(_TID))
              .agg(F.sum("num_item_violations").alias("citations"),
                   F.sum(F.when(F.col("foodborne_illness_risk"), F.col("num_item_violations"))
                         .otherwise(0)).alias("risk_citations"),
                   F.count_distinct("inspection_item").alias("items")))
    return (inspections.select("inspection_id",
                               trim_spaces(F.col("inspection_id")).alias(_TID))
            .join(per_id, _TID, "left")
            .select("inspection_id",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("citations", "risk_citations", "items")]))


def latest_inspection_violations(latest: DataFrame, violations: DataFrame) -> DataFrame:
    """Violations cited at each restaurant's latest inspection (trimmed id match)."""
    v = violations.select(trim_spaces(F.col("inspection_id")).alias(_TID),
                          F.col("inspection_id").alias("violation_id"),
                          "inspection_item", "inspection_type", "foodborne_illness_risk",
                          "num_item_violations")
    return (latest.select("permit_number", "inspection_id",
                          trim_spaces(F.col("inspection_id")).alias(_TID))
            .join(v, _TID)
            .select("permit_number", "inspection_id", "violation_id", "inspection_item",
                    "inspection_type", "foodborne_illness_risk", "num_item_violations"))


def feed_corrections(feed: DataFrame) -> DataFrame:
    """Inspections whose delivered fields changed between consecutive pulls.

    Only windowed records with a non-NULL id that occurs once in its pull
    count. Each (id, pull) is compared with the id's previous such pull;
    fields compare as text with NULL equal to NULL.
    """
    fields = [f for f in S.FEED_FIELDS if f != "inspection_id"]
    in_window = ST.lookback_window(parse_date(F.col("date")), F.to_date("pulled_at"))
    kept = (feed.where(F.coalesce(in_window, F.lit(False))
                       & F.col("inspection_id").isNotNull())
            .withColumn("_n", F.count(F.lit(1)).over(
                Window.partitionBy("pull_id", "inspection_id")))
            .where(F.col("_n") == 1))
    w = Window.partitionBy("inspection_id").orderBy("pulled_at", "pull_id")
    prev = kept.select("inspection_id", "pull_id",
                       F.lag("pull_id").over(w).alias("previous_pull_id"),
                       *[F.col(f) for f in fields],
                       *[F.lag(f).over(w).alias(f"_prev_{f}") for f in fields])
    changed = F.filter(F.array(*[F.when(~F.col(f).eqNullSafe(F.col(f"_prev_{f}")), F.lit(f))
                                 for f in sorted(fields)]),
                       lambda x: x.isNotNull())
    return (prev.where(F.col("previous_pull_id").isNotNull())
            .select("inspection_id", "pull_id", "previous_pull_id",
                    changed.alias("changed_columns"))
            .where(F.size("changed_columns") > 0))


def count_checks(spark: SparkSession, checks: dict[str, DataFrame]) -> DataFrame:
    """One row per named check with its row count (a union of global counts)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("check_name"), "row_count")
             for name, df in checks.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

