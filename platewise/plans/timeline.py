"""The periodic job's runs followed as intervals, instead of one run after the other.

A run loads its inspections pull, then its violations pull, and then geocodes the
addresses of all inspections that lack a coordinate. A failed load ends it. What
geocoding does in a run depends on the state that earlier runs left: who still
lacks coordinates, under which address, and which replies had arrived. That
state changes only at a few runs per inspection, so it is kept as spans: an
inspection's address from one run to another. An address has one answer,
its earliest usable reply, from the run on in whose time the reply falls. A row
is located at the first geocoding run, from there on, that finds it under
that address. Joins and windows over the spans then give what a loop over
the runs would, at the cost of one pass.

Only the schedule, one row per run, is brought to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.operators import geocoding as G
from platewise.plans import refresh as RF
from platewise.sources.schemas import ADDRESS_KEY


def run_schedule(inspection_outcomes: DataFrame, violation_outcomes: DataFrame) -> DataFrame:
    """Every run in order: its number from 1, start, records, load statuses, and whether it geocodes.

    Each pull id of either feed is one run, starting at its earliest ``pulled_at``.
    """
    starts = (inspection_outcomes.select("pull_id", "pulled_at").unionByName(violation_outcomes.select("pull_id", "pulled_at"))
              .groupBy("pull_id").agg(F.min("pulled_at").alias("started_at")))
    loaded = (F.col("inspections_status") == RF.SUCCESS) & (F.col("violations_status") == RF.SUCCESS)
    return (RF.load_metrics(inspection_outcomes, violation_outcomes).join(starts, "pull_id")
            .withColumns({"run": F.row_number().over(Window.orderBy("started_at", "pull_id")), "geocodes": loaded}))


def address_spans(initial: DataFrame, changes: DataFrame | None, schedule: DataFrame, replies: DataFrame) -> DataFrame:
    """Each inspection's addresses, with the runs ``since`` .. ``until`` at which it had them.

    ``lacking`` tells whether the inspection came without coordinates,
    ``located_at`` at which run it then got them (NULL: never), and ``_lat``, ``_lng`` are the
    answer for the address, if there is one. Run 0 stands for the initial load.
    """
    runs = schedule.orderBy("run").collect()
    spark, last = initial.sparkSession, len(runs)
    rows = initial.select("inspection_id", F.lit(0).alias("since"), *ADDRESS_KEY, G.missing_location().alias("lacking"))
    if changes is not None and runs:
        numbers = spark.createDataFrame([(r.pull_id, r.run) for r in runs], "pull_id long, since int")
        rows = rows.unionByName(changes.select("inspection_id", "pull_id", *ADDRESS_KEY).join(F.broadcast(numbers), "pull_id")
                                .drop("pull_id").withColumn("lacking", F.lit(True)))
    order = Window.partitionBy("inspection_id").orderBy("since")
    whole = Window.partitionBy("inspection_id")
    spans = rows.withColumns({"until": F.coalesce(F.lead("since").over(order) - 1, F.lit(last)),
                              "lacking": F.first("lacking").over(order)})

    # The run in whose time the reply was asked for: the last one that had started by then.
    starts = F.array(*[F.lit(r.started_at) for r in runs]).cast("array<timestamp_ntz>")
    answers = G.earliest_usable_reply(replies).select(*ADDRESS_KEY, "_lat", "_lng", F.greatest(
        F.size(F.filter(starts, lambda s: s <= F.col("requested_at"))), F.lit(1)).alias("_answered"))
    # For each run, the first one from there on that geocodes.
    following: list[int | None] = [None] * (last + 1)
    for r in reversed(runs):
        following[r.run - 1] = r.run if r.geocodes else following[r.run]
    geocoding = F.array(*[F.lit(r).cast("int") for r in following])
    found = F.get(geocoding, F.greatest("since", "_answered") - 1)
    found = F.when(F.col("lacking") & F.col("_answered").isNotNull() & (found <= F.col("until")), found)
    return (spans.join(answers, ADDRESS_KEY, "left").withColumn("located_at", F.min(found).over(whole)).drop("_answered"))


def _located(spans: DataFrame) -> DataFrame:
    """Each address with the runs that found it for at least one inspection."""
    return (spans.where(F.col("located_at").between(F.col("since"), F.col("until")))
            .select(*ADDRESS_KEY, F.col("located_at").alias("run")).distinct())


def with_found_locations(inspections: DataFrame, spans: DataFrame) -> DataFrame:
    """``inspections`` after all runs, with the coordinates that their geocoding left.

    A run that finds an address gives its location to every inspection that has the
    address then, located before or not. The latest such run counts.
    """
    runs = _located(spans).groupBy(*ADDRESS_KEY).agg(F.collect_list("run").alias("runs"))  # one entry per run at most
    latest = F.array_max(F.filter("runs", lambda r: r.between(F.col("since"), F.col("until"))))
    found = (spans.join(runs, ADDRESS_KEY).withColumn("run", latest).where("run IS NOT NULL").groupBy("inspection_id")
             .agg(F.max_by(F.struct("_lat", "_lng"), "run").alias("_found")))

    def value(name: str) -> Column:
        part = {"latitude": "_lat", "longitude": "_lng"}.get(name)
        return F.coalesce(F.col(f"_found.{part}"), F.col(name)).alias(name) if part else F.col(name)

    return inspections.join(found, "inspection_id", "left").select(*map(value, inspections.columns))


def run_reports(schedule: DataFrame, spans: DataFrame) -> DataFrame:
    """What each run did: records and status of both loads, addresses to geocode and those geocoded.

    An address counts in all runs in which an inspection without coordinates has it.
    It adds one where such a stretch of runs begins and takes one off after its end,
    so a running sum over the runs gives the numbers.
    """
    last = F.lit(schedule.count())
    stretches = (spans.where("lacking").select(*ADDRESS_KEY, F.greatest("since", F.lit(1)).alias("first"),
                                               F.least("until", F.coalesce("located_at", last)).alias("end"))
                 .where(F.col("first") <= F.col("end")).groupBy(*ADDRESS_KEY, "first").agg(F.max("end").alias("end")))
    earlier = F.max("end").over(Window.partitionBy(*ADDRESS_KEY).orderBy("first").rowsBetween(Window.unboundedPreceding, -1))
    # What an earlier stretch of the same address covers counts once.
    steps = (stretches.withColumn("first", F.greatest("first", F.coalesce(earlier + 1, F.lit(1)))).where(F.col("first") <= F.col("end"))
             .select(F.explode(F.array(F.struct(F.col("first").alias("run"), F.lit(1).alias("step")),
                                       F.struct((F.col("end") + 1).alias("run"), F.lit(-1).alias("step")))).alias("s"))
             .groupBy("s.run").agg(F.sum("s.step").alias("step")))
    found = _located(spans).groupBy("run").agg(F.count("*").alias("found"))
    waiting = F.sum(F.coalesce("step", F.lit(0))).over(Window.orderBy("run"))
    return (schedule.join(steps, "run", "left").join(found, "run", "left").select(
        "run", "pull_id", "started_at", "inspections_extracted", "violations_extracted", "inspections_status", "violations_status",
        F.when(F.col("geocodes"), waiting).alias("addresses_to_geocode"),
        F.when(F.col("geocodes"), F.coalesce("found", F.lit(0))).alias("addresses_geocoded")))
