"""Mixes sources of documents to target weights.

A source that must grow gets whole copies of each of its documents. What is
left over is drawn from the source by Pareto order sampling: a document of
importance ``v`` has the inclusion probability ``min(1, rate * v)``, where the
source's rate makes the expected words add up to those wanted. Each document gets
a random number ``u`` and ranks by its odds ``u / (1 - u)`` over the odds of its
inclusion, and the lowest ranks are taken until the sample has its size. The
size is counted in words, so a source meets its target to within half a
document. ``u`` derives from the row, so a rerun draws the same documents.

Neither step sorts a source. Importance comes in a few hundred steps, so the rate
follows from one sum for each. For the cut, words are summed in rank cells, then
again within the one cell that holds it. A source that holds a third of all rows
is spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.llm.stores import Stores

CELLS = 4096


def word_count(text: str = "text") -> Column:
    """Words (runs without ASCII white space); NULL has none."""
    return F.coalesce(F.size(F.array_remove(F.split(text, r"\s+"), "")), F.lit(0)).cast("bigint")


def _common_rate(total: Column, weight: str, cap: str, *group: str) -> Column:
    """The rate ``x`` at which ``least(weight * x, cap)`` adds up to ``total`` over
    the rows of each ``group``; NULL where the caps are too small for it."""
    # The rate at which all is shared lies between two caps in the order of cap / weight. Up to it the
    # capped rows get their caps and the others share the rest.
    by_rate = Window.partitionBy(*group).orderBy(F.try_divide(cap, weight), weight)
    capped = F.coalesce(F.sum(cap).over(by_rate.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    return F.try_divide(total - capped, F.sum(weight).over(by_rate.rowsBetween(0, Window.unboundedFollowing)))


def capped_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """``sizes(source, source_size)`` with ``target`` added.

    Sources in code-point order, NULL last, weigh ``weights``, repeating, and
    share the sum of all sizes. No target exceeds ``most`` times its source's
    size; the excess goes to the others by weight until none is above.
    """
    order, whole = Window.orderBy(F.col("source").asc_nulls_last()), Window.partitionBy()
    w = F.get(F.array(*[F.lit(float(x)) for x in weights]), F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))))
    ranked = (sizes.withColumns({"_weight": w, "_cap": most * F.col("source_size"), "_all": F.sum("source_size").over(whole)})
              .withColumn("_rate", _common_rate(F.col("_all"), "_weight", "_cap")))
    level = F.max(F.when(F.col("_rate") * F.col("_weight") <= F.col("_cap"), F.col("_rate"))).over(whole)
    return ranked.withColumn("target", F.least(F.col("_cap"), F.coalesce(level * F.col("_weight"), F.col("_cap")))).select(
        "source", "source_size", "target")


def inclusion(levels: DataFrame) -> DataFrame:
    """``levels(source, wanted, step, words)`` with ``share`` added, the inclusion
    probability of a document whose importance is ``2 ** (step / 4)``."""
    value = F.pow(F.lit(2.0), F.col("step") / 4)
    rated = (levels.withColumns({"_weight": value * F.col("words"), "_cap": F.col("words").cast("double")})
             .withColumn("_rate", _common_rate(F.col("wanted"), "_weight", "_cap", "source")))
    level = F.max(F.when(F.col("_rate") * value <= 1, F.col("_rate"))).over(Window.partitionBy("source"))
    return rated.withColumn("share", F.least(F.lit(1.0), F.coalesce(level * value, F.lit(1.0)))).drop("_weight", "_cap", "_rate")


def _told_apart(rows: DataFrame, stores: Stores) -> DataFrame:
    """``row`` and ``nth`` (1, 2, ...) of the rows that repeat an earlier one's ``key``."""
    # Numbered inside what one task wrote, then moved by the counts of the tasks before it.
    tasks = rows.groupBy("key", "task").agg(F.count("*").alias("n"))
    of_key = Window.partitionBy("key")
    before = F.sum("n").over(of_key.orderBy("task").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    repeated = stores.keep(tasks.withColumns({"before": before, "total": F.sum("n").over(of_key)}).where("total > 1")
                           .select("key", "task", "before"))
    nth = F.col("before") + F.row_number().over(Window.partitionBy("key", "task").orderBy("row")) - 1
    return rows.join(repeated, ["key", "task"]).select("row", nth.alias("nth")).where("nth > 0")


def with_copies(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0, importance: Column | None = None,
                carry: list[str] | None = None, seed: int = 42) -> DataFrame:
    """``docs`` (or its columns named in ``carry``) packed in ``doc``, with ``size``,
    ``source_size``, ``target``, ``share`` (the probability of a copy beyond the
    certain ones) and ``copies``, the number of times the mix takes the document.

    ``importance`` defaults to the square root of the size: a long text teaches
    more than the same words in pieces. It counts in steps of a quarter of an
    octave; NULL, zero and negative values count as 1. Empty texts have no words
    and are never taken. Repeated rows are drawn one by one. No document is taken
    more than ``most`` times, rounded up. A task holds one text at a time.
    """
    stores = Stores(docs.sparkSession, "mixing")
    value = F.sqrt(word_count()) if importance is None else importance
    step = F.when(value > 0, F.greatest(F.lit(-160), F.least(F.lit(160), F.round(4 * F.log2(value))))).otherwise(0)
    sized = stores.keep(docs.select(
        F.struct(*[docs[c] for c in docs.columns if c in (carry or docs.columns)]).alias("doc"), F.col("source").alias("_source"),
        word_count().alias("size"), step.cast("int").alias("step"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("key"),
        F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("row")))
    sums = stores.keep(sized.groupBy(F.col("_source").alias("source"), "step").agg(F.sum("size").alias("words")))
    targets = capped_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most)
    factor = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # A factor within rounding of a whole number has no part to draw.
    part = F.when(factor - F.floor(factor + 1e-9) > 1e-9, factor - F.floor(factor + 1e-9)).otherwise(0.0)
    plan = targets.select("source", "source_size", "target", F.floor(factor + 1e-9).alias("whole"),
                          (part * F.col("source_size")).alias("wanted"))
    # One row for each source and step of importance.
    plan = stores.keep(inclusion(plan.join(sums.withColumnRenamed("source", "_in"), F.col("source").eqNullSafe(F.col("_in")))
                                 .drop("_in")).withColumnRenamed("step", "_step"))

    repeats = stores.keep(_told_apart(sized.select("key", "task", "row"), stores))

    def ranked(rows: DataFrame, sources: DataFrame) -> DataFrame:
        draw = F.when(F.col("nth").isNull(), F.col("key")).otherwise(F.xxhash64("key", "nth"))
        u = (F.shiftrightunsigned(draw, 12) + 0.5) / F.lit(2.0**52)
        odds = F.when(F.col("share") > 0, u / (1 - u) * (1 - F.col("share")) / F.col("share"))
        return (rows.join(repeats, "row", "left")
                .join(sources, F.col("_source").eqNullSafe(F.col("source")) & (F.col("step") == F.col("_step")))
                .withColumn("_rank", odds / (1 + odds) * CELLS).withColumn("_cell", F.floor("_rank"))
                .withColumn("_part", F.floor((F.col("_rank") - F.col("_cell")) * CELLS)))

    def cut(rows: DataFrame, cell: str) -> DataFrame:
        """For each source the cell in which its words reach ``wanted``, and what is wanted of that cell."""
        sums = rows.groupBy("source", "wanted", cell).agg(F.sum("size").alias("_words"))
        before = F.sum("_words").over(Window.partitionBy("source").orderBy(cell)) - F.col("_words")
        return stores.keep(sums.withColumn("_before", before)
                           .where((F.col("_before") < F.col("wanted")) & (F.col("_before") + F.col("_words") >= F.col("wanted")))
                           .select(F.col("source").alias("_in"), F.col(cell).alias("_at"),
                                   (F.col("wanted") - F.col("_before")).alias("_left")))

    def inside(rows: DataFrame, cuts: DataFrame, cell: str) -> DataFrame:
        return (rows.join(cuts, F.col("source").eqNullSafe(F.col("_in")) & (F.col(cell) == F.col("_at")))
                .withColumn("wanted", F.col("_left")).drop("_in", "_at", "_left"))

    drawn = ranked(sized.drop("doc"), plan).where((F.col("share") > 0) & (F.col("size") > 0))
    cell = stores.keep(inside(drawn, cut(drawn, "_cell"), "_cell"))
    last = inside(cell, cut(cell, "_part"), "_part")
    # A document whose larger half lies beyond the cut stays out, and all that rank after it.
    before = F.sum("size").over(Window.partitionBy("source").orderBy("_rank", "key", "row")) - F.col("size") / 2
    limits = (last.withColumn("_out", before > F.col("wanted")).groupBy("source")
              .agg(F.coalesce(F.min(F.when(F.col("_out"), F.col("_rank"))),
                              F.max(F.col("_cell") + (F.col("_part") + 1) / CELLS)).alias("limit")))
    limits = limits.select(F.col("source").alias("_in"), "limit")
    full = stores.keep(plan.join(limits, F.col("source").eqNullSafe(F.col("_in")), "left").drop("_in"))
    extra = (F.col("share") > 0) & (F.col("_rank") < F.coalesce("limit", F.lit(CELLS + 1.0)))
    copies = F.when(F.col("size") > 0, F.col("whole") + F.coalesce(extra, F.lit(False)).cast("bigint")).otherwise(0)
    stores.keep_only(sized, repeats, full)
    return ranked(sized, full).select("doc", "size", "source_size", "target", "share", copies.cast("bigint").alias("copies"))


def mixed(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """The mix itself: each row of ``docs`` as many times as it is taken."""
    return (with_copies(docs, weights, most).where("copies > 0")
            .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*"))


def mix_report(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """Per document its ``size``, its source's size and target, and the words ``taken``."""
    return with_copies(docs, weights, most, carry=["doc_id"]).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
