"""The refresh run as Structured Streaming jobs over landed pulls.

:func:`land_pulls` copies each new pull of a feed into a folder of its own and
then writes one small manifest naming it. The streams read the manifests with
``maxFilesPerTrigger = 1``, so every micro-batch names exactly one whole pull;
``foreachBatch`` reads that pull's folder alone and hands it to the pull-by-pull
:class:`~platewise.plans.runner.RefreshRunner`. Records never travel through
the stream state, and a pull is never split across batches or merged with
another one -- a split violations pull would undercount and two merged pulls
would double-count, since counts replace stored counts.

Exactly once: the stream checkpoint records which manifests were handled,
and the runner's commit log makes a re-delivered batch a no-op, so a restart
neither repeats nor skips a pull. Both lie in a folder that belongs to the data
folder, so they outlive newly landed data and new releases of this package.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from platewise.plans import runner as RN
from platewise.sources import files
from platewise.sources import schemas as S

MANIFEST_SCHEMA = "pull_id long, pulled_at string"


def land_pulls(spark: SparkSession, feed: DataFrame, landing: str, inspections: DataFrame | None = None) -> int:
    """Copy every pull of ``feed`` not yet announced under ``landing`` and announce it.

    Records go to ``records/pull_id=<id>``, large pulls in several files. The
    manifests follow once all records are written, one after another in run
    order, the order in which the file stream source reads them. A stop in
    between leaves pulls unannounced; they are written anew. Returns the number
    of new pulls.

    For violations, ``inspections`` names the inspections pulls whose outcome is
    known (``pull_id, pulled_at``). A pull waits, and all later ones with it, until its run's
    inspections are among them, or later ones, which shows that the run had none.
    """
    known = {p.rsplit("/", 1)[-1] for p in files.list_files(spark, f"{landing}/manifests")}
    pulls = (feed.where("pull_id IS NOT NULL").groupBy("pull_id").agg(F.min("pulled_at").alias("pulled_at"))
             .orderBy("pulled_at", "pull_id").collect())
    new = [r for r in pulls if f"pull-{r.pull_id}.json" not in known]
    if inspections is not None and new:
        known_runs = {r.pull_id: r.pulled_at for r in inspections.select("pull_id", "pulled_at").collect()}
        newest = max(known_runs.values(), default=None)
        waiting = [r.pull_id not in known_runs and (newest is None or r.pulled_at > newest) for r in new]
        new = new[:waiting.index(True)] if True in waiting else new
    if new:
        (feed.where(F.col("pull_id").isin([r.pull_id for r in new])).hint("rebalance", "pull_id")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("pull_id").parquet(f"{landing}/records"))
    for r in new:
        files.write_text(spark, f"{landing}/manifests/pull-{r.pull_id}.json",
                         json.dumps({"pull_id": r.pull_id, "pulled_at": str(r.pulled_at)}) + "\n")
    return len(new)


def read_pull(spark: SparkSession, landing: str, pull_id: int, schema: StructType) -> DataFrame:
    """The records of one landed pull."""
    return (spark.read.schema(schema).parquet(f"{landing}/records/pull_id={pull_id}")
            .withColumn("pull_id", F.lit(pull_id).cast("bigint")))


def _announced(batch: DataFrame) -> list[int]:
    """Pull ids named by the manifests of one micro-batch (one small row each), in order."""
    return sorted(r.pull_id for r in batch.select("pull_id").collect())


def run_manifest_stream(spark: SparkSession, manifests: str, checkpoint: str, handle, schema: str = MANIFEST_SCHEMA) -> None:
    """Give ``handle`` every manifest not handled yet, one per micro-batch."""
    stream = (spark.readStream.schema(schema)
              .option("maxFilesPerTrigger", 1).json(manifests))
    query = (stream.writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_inspection_pulls(spark: SparkSession, runner: RN.RefreshRunner, landing: str,
                            checkpoint: str) -> None:
    """Apply every landed inspections pull, one micro-batch per pull."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        for pull_id in _announced(batch):
            if pull_id not in runner.committed(RN.INSPECTIONS):
                runner.apply_inspections(read_pull(spark, landing, pull_id, S.INSPECTION_FEED_SCHEMA),
                                         pull_id, stage=False)
    run_manifest_stream(spark, f"{landing}/manifests", checkpoint, handle)


def stream_violation_pulls(spark: SparkSession, runner: RN.RefreshRunner, landing: str,
                           checkpoint: str, inspection_outcomes: DataFrame) -> None:
    """Apply every landed violations pull, one micro-batch per pull.

    ``inspection_outcomes(pull_id, status)`` has one row per inspections pull; a
    violations pull is skipped when the inspections of its run failed.
    """
    statuses = {r.pull_id: r.status for r in inspection_outcomes.select("pull_id", "status").collect()}

    def handle(batch: DataFrame, batch_id: int) -> None:
        for pull_id in _announced(batch):
            if pull_id not in runner.committed(RN.VIOLATIONS):
                runner.apply_violations(read_pull(spark, landing, pull_id, S.VIOLATION_FEED_SCHEMA),
                                        pull_id, statuses.get(pull_id), stage=False)
    run_manifest_stream(spark, f"{landing}/manifests", checkpoint, handle)


def refresh_inspections_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inspections table after streaming every landed pull, one per batch."""
    from platewise.plans.state import warehouse
    w = warehouse(spark, data_dir)
    root = f"{w.progress}/inspections_stream"
    runner = RN.RefreshRunner(spark, f"{root}/runner", w.table("initial_inspections"))
    land_pulls(spark, w.landed("inspection_feed"), f"{root}/landing")
    stream_inspection_pulls(spark, runner, f"{root}/landing", f"{root}/checkpoint")
    return runner.table(RN.INSPECTIONS)


def refresh_violations_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The violations table after streaming every landed pull, one per batch.

    A pull whose run's inspections may still come is left for a later call.
    """
    from platewise.plans.state import warehouse
    w = warehouse(spark, data_dir)
    root = f"{w.progress}/violations_stream"
    runner = RN.RefreshRunner(spark, f"{root}/runner", violations=w.table("initial_violations"))
    outcomes = w.table("inspection_outcomes")
    land_pulls(spark, w.landed("violation_feed"), f"{root}/landing", outcomes)
    stream_violation_pulls(spark, runner, f"{root}/landing", f"{root}/checkpoint", outcomes)
    return runner.table(RN.VIOLATIONS)
