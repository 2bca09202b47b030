"""The scoring service as a Structured Streaming job over arriving requests.

New requests of the landed table are first copied, in the order they were
received, into folders of a bounded number of requests; a small manifest then names each
folder. The stream reads the manifests, one per micro-batch, and answers
that folder's requests against the stored latest-inspection table with the
k-nearest join.

Every request is answered exactly once, also when the table's file is rewritten with
more requests: what is new is told by request id, not by file. Answers are written
under the folder's name, so a batch that is delivered again replaces its own.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.operators import knn as K
from platewise.operators import nearest as N
from platewise.sources import files
from platewise.sources import schemas as S
from platewise.sources import tables as TB
from platewise.streaming.refresh_stream import run_manifest_stream

MANIFEST_SCHEMA = "folder string"


def _announce(spark: SparkSession, landing: str, load: str) -> None:
    """Write the missing manifests of one copied load, in order."""
    known = {p.rsplit("/", 1)[-1] for p in files.list_files(spark, f"{landing}/manifests")}
    parts = sorted(int(p.rsplit("part=", 1)[-1]) for p in files.list_dirs(spark, f"{landing}/{load}") if "part=" in p)
    for part in parts:
        name = f"{load}-{part:06}.json"
        if name not in known:
            files.write_text(spark, f"{landing}/manifests/{name}", json.dumps({"folder": f"{load}/part={part}"}) + "\n")


def land_requests(spark: SparkSession, requests: DataFrame, landing: str, per_batch: int = 100_000) -> int:
    """Copy the requests not copied before, by ``received_at``, about ``per_batch`` to a folder; returns their number.

    A stop while copying leaves a load without its success marker, which the next
    call writes anew; one while announcing leaves manifests out, which it adds.
    """
    loads = [p.rsplit("/", 1)[-1] for p in files.list_dirs(spark, landing)
             if p.rsplit("/", 1)[-1].startswith("load-") and files.is_complete(spark, p)]
    for load in loads:
        _announce(spark, landing, load)
    if loads:
        copied = spark.read.schema("request_id long").parquet(*[f"{landing}/{load}" for load in loads])
        requests = requests.join(copied, "request_id", "left_anti")
    n = requests.count()
    if n:
        load = f"load-{len(loads):06}"
        (requests.select(*S.SCORE_REQUESTS_SCHEMA.fieldNames())
         .repartitionByRange(math.ceil(n / per_batch), "received_at", "request_id").withColumn("part", F.spark_partition_id())
         .write.mode("overwrite").partitionBy("part").parquet(f"{landing}/{load}"))
        _announce(spark, landing, load)
    return n


def answer_batch(batch: DataFrame, latest: DataFrame | K.Restaurants, out: str, name: str) -> None:
    """Validate and answer one batch; write answers and rejected ids under ``name``."""
    mark = TB.scratch_mark()
    valid = N.validate_requests(batch).cache()
    usable = valid.where(N.answerable(valid))
    answers = N.score_answer(K.closest_restaurants_batch(usable, latest),
                             keep=["request_id", "rank"])
    TB.write_table(answers, f"{out}/answers/{name}")
    TB.drop_scratch(batch.sparkSession, mark)
    rejected = valid.where(~N.answerable(valid)).select(
        "request_id", "received_at", N.rejection_reason().alias("reason"))
    TB.write_table(rejected, f"{out}/rejected/{name}")
    valid.unpersist()


def serve_stream(spark: SparkSession, landing: str, latest: DataFrame, out: str, checkpoint: str) -> None:
    """Answer every announced folder of requests under ``landing``.

    The restaurants are dealt to cells once, for all batches.
    """
    mark = TB.scratch_mark()
    restaurants = K.place(latest)

    def handle(batch: DataFrame, batch_id: int) -> None:
        for row in batch.collect():  # one manifest
            requests = spark.read.schema(S.SCORE_REQUESTS_SCHEMA).parquet(f"{landing}/{row.folder}")
            answer_batch(requests, restaurants, out, row.folder.replace("/part=", "-"))
    run_manifest_stream(spark, f"{landing}/manifests", checkpoint, handle, MANIFEST_SCHEMA)
    TB.drop_scratch(spark, mark)


def _read_results(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    paths = [p for p in files.list_dirs(spark, folder) if files.is_complete(spark, p)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_answers(spark: SparkSession, out: str) -> DataFrame:
    """Answers of every committed batch."""
    return _read_results(spark, f"{out}/answers", "request_id long, rank int, restaurant string, inspection_date string, score int")


def read_rejected(spark: SparkSession, out: str) -> DataFrame:
    """Requests the stream did not answer (invalid, no point or no usable count), with reasons."""
    return _read_results(spark, f"{out}/rejected", "request_id long, received_at timestamp_ntz, reason string")


def score_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed request answered once by the streaming scoring service."""
    from platewise.plans.state import warehouse
    w = warehouse(spark, data_dir)
    out = f"{w.progress}/scoring"
    land_requests(spark, w.landed("score_requests"), f"{out}/landing")
    if files.list_files(spark, f"{out}/landing/manifests"):
        serve_stream(spark, f"{out}/landing", w.latest(), out, f"{out}/_checkpoint")
    return read_answers(spark, out)
