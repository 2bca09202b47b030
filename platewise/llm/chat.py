"""Renders a dialogue from the side of each participant, for training.

Every speaker in turn becomes the assistant; all others are users under their
own name, and instructions (the ``system`` role) stay what they are. The model
learns from the assistant's turns only, so each record lists where those lie.

Built-in column expressions only. Every dialogue is rendered in runs of
consecutive turns, so even one that holds a third of all rows is rendered by many
tasks; most dialogues are over within the first run. A run repeats what it needs to
be understood, and is rendered for those who speak in it: for the others it holds
nothing to learn. What comes later in a dialogue never changes its earlier runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.llm.stores import Stores

INSTRUCTIONS = "system"
UNNAMED = "unnamed"


def _segment(turn: Column, speaker: Column) -> Column:
    """A turn's heading, and its body with the mark that ends it."""
    heading = (F.when(turn.role == INSTRUCTIONS, F.lit("<|system|>\n")).when(turn.role == speaker, F.lit("<|assistant|>\n"))
               .otherwise(F.concat(F.lit("<|user "), turn.role, F.lit("|>\n"))))
    return F.struct(heading.alias("heading"), F.concat(turn.text, F.lit("<|end|>\n")).alias("body"),
                    ((turn.role == speaker) & (turn.role != INSTRUCTIONS) & ~turn.repeated).alias("own"))


def rotated(turns: DataFrame, run_turns: int = 512, context_turns: int = 16) -> DataFrame:
    """Records of ``turns(conv_id, turn, role, text)``, one for each part and speaker.

    Columns: ``conv_id``, ``part``, ``speaker``, ``text`` (the rendered part),
    ``targets`` (character offsets ``start`` and ``end`` of the speaker's own
    words, end mark included) and ``n_turns``.

    Parts hold ``run_turns`` rows each and are numbered from 0; a record repeats
    its part for each speaker, and no value may exceed 2 GB. Each later part begins
    with all instructions given so far, equal ones once, and the ``context_turns``
    rows before it, which are no targets there.

    Turns follow their number; ties (repeated rows too, which all stay) follow
    role and text. Turns without a number come in parts of their own, numbered
    from -1 down, a NULL role speaks as ``unnamed``, a NULL text is empty, and
    rows without ``conv_id`` form one dialogue. ``<|`` inside a text or a name
    gets a space, so no turn can forge a heading. Parts with instructions only,
    and empty tables, give no record.
    """
    def plain(c: str, default: str) -> Column:
        return F.replace(F.coalesce(c, F.lit(default)), F.lit("<|"), F.lit("< |"))

    rows = turns.select("conv_id", F.col("turn").isNull().alias("loose"), "turn", plain("role", UNNAMED).alias("role"),
                        plain("text", "").alias("text"), F.monotonically_increasing_id().alias("tie"))
    # Sorted over all tasks, so that no task has to number a huge dialogue alone.
    rows = Stores(turns.sparkSession, "dialogues").keep(
        rows.repartitionByRange(*rows.columns).sortWithinPartitions(*rows.columns)
        .select("conv_id", "loose", "role", "text", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("row")))
    # Only the rows of dialogues with several parts need their place.
    whole = Window.partitionBy("_conv", "_loose")
    long = (rows.groupBy(F.col("conv_id").alias("_conv"), F.col("loose").alias("_loose"), F.col("task").alias("_task"))
            .agg(F.min("row").alias("_first"), F.count("*").alias("_n"))
            .withColumns({"_all": F.sum("_n").over(whole),
                          "_before": F.sum("_n").over(whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")})
            .where(F.col("_all") > run_turns))
    rows = rows.join(long, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("loose") == F.col("_loose"))
                     & (F.col("task") == F.col("_task")), "left")
    at = F.col("row") - F.col("_first") + F.col("_before")
    rows = rows.withColumns({"run": F.coalesce(F.floor(at / run_turns), F.lit(0)),
                             "last": F.coalesce(F.floor((F.col("_all") - 1) / run_turns), F.lit(0))})
    told = F.col("role") == INSTRUCTIONS
    until = F.when(~told & (at % run_turns >= run_turns - context_turns), F.least(F.col("run") + 1, "last")).otherwise(F.col("run"))
    earlier = (rows.where(told & (F.col("last") > 0)).groupBy("conv_id", "loose", "role", "text")
               .agg(F.min("row").alias("row"), F.min("run").alias("run"), F.max("last").alias("last")).where("run < last"))
    columns = ["conv_id", "loose", "row", "role", "text", "run"]
    rows = (rows.select(*columns, F.explode(F.sequence("run", until)).alias("shown"))
            .unionByName(earlier.select(*columns, F.explode(F.sequence(F.col("run") + 1, "last")).alias("shown"))))
    parts = (rows.groupBy("conv_id", F.when(F.col("loose"), -1 - F.col("shown")).otherwise(F.col("shown")).alias("part"))
             .agg(F.sort_array(F.collect_list(F.struct(
                 "row", "role", "text", (F.col("shown") > F.col("run")).alias("repeated")))).alias("turns")))
    speakers = F.array_remove(F.array_distinct(F.transform(F.filter("turns", lambda t: ~t.repeated), lambda t: t.role)), INSTRUCTIONS)
    each = parts.select("*", F.explode(speakers).alias("speaker"))
    each = each.withColumn("segments", F.transform("turns", lambda t: _segment(t, F.col("speaker"))))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def extend(done: Column, s: Column) -> Column:
        start = done.at + F.length(s.heading)
        end = start + F.length(s.body)
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(s.own, F.concat(done.spans, span)).otherwise(done.spans).alias("spans"))

    return each.select(
        "conv_id", "part", "speaker",
        F.array_join(F.transform("segments", lambda s: F.concat(s.heading, s.body)), "").alias("text"),
        F.aggregate("segments", begin, extend, lambda done: done.spans).alias("targets"),
        F.size("turns").alias("n_turns"))
