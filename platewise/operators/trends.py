"""Trends over the current inspections and violations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from platewise.operators.merge import RUN_TS, SEQ
from platewise.sources import schemas as S


def _by_date() -> WindowSpec:
    return Window.partitionBy("permit_number").orderBy(F.col("inspection_date").asc_nulls_last(), F.col("inspection_id").cast("string"))


def score_history(inspections: DataFrame) -> DataFrame:
    """Each restaurant's inspections in date order, with the change of its score.

    A restaurant is a ``permit_number``; rows without one are left out. NULL
    dates come last, equal dates follow ``inspection_id`` as text. A missing
    score gives no change, and earlier scores do not stand in for it.
    """
    order = _by_date()
    previous = F.lag("score").over(order)
    return inspections.where(F.col("permit_number").isNotNull()).select(
        "permit_number", F.row_number().over(order).alias("inspection_number"), "inspection_id", "facility",
        "inspection_date", "score", "grade", previous.alias("previous_score"),
        (F.col("score") - previous).alias("score_change"))


def item_frequency(violations: DataFrame, inspections: DataFrame) -> DataFrame:
    """Citations of each violation item per month, and the inspections citing it.

    The month is that of the inspection's earliest date, ids compared without
    surrounding spaces; NULL when no inspection with a date matches.
    """
    dates = (inspections.groupBy(F.trim("inspection_id").alias("_id"))
             .agg(F.trunc(F.min("inspection_date"), "month").alias("month")))
    # One row per inspection and item first, so the count of distinct inspections is a plain count.
    cited = (violations.groupBy(F.trim("inspection_id").alias("_id"), "inspection_item")
             .agg(F.sum("num_item_violations").alias("n")))
    return (cited.join(dates, "_id", "left").groupBy("inspection_item", "month")
            .agg(F.sum("n").cast("bigint").alias("citations"), F.count("_id").alias("inspections")))


def follow_ups(inspections: DataFrame) -> DataFrame:
    """Every inspection that called for a follow-up, with the restaurant's next one.

    The next inspection is the following row of :func:`score_history`, whatever
    its purpose. Its columns are NULL when there is none, or no permit number.
    """
    shown = ["inspection_id", "permit_number", "facility", "inspection_date", "score", "follow_up_date"]
    following = {"next_inspection_id": "inspection_id", "next_inspection_date": "inspection_date", "next_score": "score"}
    with_permit = inspections.where(F.col("permit_number").isNotNull()).select(
        *shown, "follow_up_needed", *[F.lead(c).over(_by_date()).alias(name) for name, c in following.items()])
    # Rows without a permit number need no window, which would hold them all in one group.
    without = inspections.where(F.col("permit_number").isNull()).select(*shown, "follow_up_needed")
    return (with_permit.unionByName(without, allowMissingColumns=True).where("follow_up_needed")
            .select(*shown, *following, F.date_diff("next_inspection_date", "follow_up_date").alias("days_late")))


def versions(initial: DataFrame, changes: DataFrame | None) -> DataFrame:
    """Every version of each inspection that the loads stored, with the time it was valid.

    ``changes`` holds the typed rows of all loaded pulls. A load that repeats the
    stored values starts no version; one that brings back earlier values does.
    """
    rows = initial.select("inspection_id", *S.INSPECTION_LOADED_COLUMNS, F.col("created_ymd").alias("valid_from"),
                          F.lit(None).cast("struct<pulled_at: timestamp_ntz, pull_id: bigint>").alias(SEQ))
    if changes is not None:
        rows = rows.unionByName(changes.select("inspection_id", *S.INSPECTION_LOADED_COLUMNS, F.col(RUN_TS).alias("valid_from"), SEQ))
    order = Window.partitionBy("inspection_id").orderBy(F.col(SEQ).asc_nulls_first())
    values = F.struct(*S.INSPECTION_LOADED_COLUMNS)  # NULL equals NULL inside a struct
    started = rows.withColumn("_starts", ~values.eqNullSafe(F.lag(values).over(order))).where("_starts")
    return started.select("inspection_id", F.row_number().over(order).alias("version"), "valid_from",
                          F.lead("valid_from").over(order).alias("valid_to"), *S.INSPECTION_LOADED_COLUMNS)


def missing(inspections: DataFrame) -> DataFrame:
    """Dates that inspections name as their restaurant's earlier ones, but that have no inspection."""
    last, prior = ((F.col(f"{w}_inspection_date"), F.col(f"{w}_inspection_score")) for w in ("last", "prior"))

    def named(date: Column, *scores: Column) -> Column:
        return F.struct(date.alias("date"), *[s.alias(n) for s, n in zip((*scores, F.lit(None).cast("int")), ("a", "b"))])

    # A row that names a date twice mentions it once.
    dates = F.when(last[0] == prior[0], F.array(named(last[0], last[1], prior[1]))).otherwise(F.array(named(*last), named(*prior)))
    mentions = (inspections.where("permit_number IS NOT NULL").select("permit_number", F.explode(dates).alias("d"))
                .where("d.date IS NOT NULL").groupBy("permit_number", F.col("d.date").alias("missing_date"))
                .agg(F.count("*").alias("mentions"), F.array_sort(F.array_union(F.collect_set("d.a"), F.collect_set("d.b"))).alias("reported_scores")))
    known = inspections.select("permit_number", F.col("inspection_date").alias("missing_date"))
    return mentions.join(known, ["permit_number", "missing_date"], "left_anti")


def persistent(inspections: DataFrame, violations: DataFrame) -> DataFrame:
    """Items cited at each restaurant's last inspection, with how many inspections in a row cite them.

    Inspections follow the order of :func:`score_history`; ids are compared without surrounding spaces.
    """
    whole = Window.partitionBy("permit_number")
    numbered = inspections.where("permit_number IS NOT NULL").select(
        "permit_number", "inspection_id", "inspection_date", F.trim("inspection_id").alias("_id"),
        (F.count("*").over(whole) - F.row_number().over(_by_date())).alias("_back"))
    cited = violations.select(F.trim("inspection_id").alias("_id"), "inspection_item").distinct()
    # Counting back from the last inspection, an unbroken row of citations is numbered without a gap.
    place = F.row_number().over(Window.partitionBy("permit_number", "inspection_item").orderBy("_back")) - 1
    return (numbered.join(cited, "_id").withColumn("_place", place).where("_place = _back").groupBy("permit_number", "inspection_item")
            .agg(F.min_by("inspection_id", "_back").alias("inspection_id"), F.count("*").cast("int").alias("inspections_in_a_row"),
                 F.max_by("inspection_date", "_back").alias("since")))
