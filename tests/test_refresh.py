"""Refresh of the keyed tables from landed pulls: one pass, pull by pull, streamed."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from platewise.plans import refresh as RF
from platewise.plans import runner as RN
from platewise.plans.initial_load import initial_inspections, initial_violations
from platewise.plans.state import LANDED, warehouse
from platewise.sources import files
from platewise.sources import schemas as S
from platewise.streaming import refresh_stream as RS
from platewise.streaming import scoring_stream as SS
from tests.conftest import data_dir

RUN0 = dt.datetime(2024, 1, 1)


def _record(pull_id, pulled_at, **values):
    row = {f: None for f in S.FEED_FIELDS}
    row.update(inspection_id="1", permit_number="P-1", facility="Cafe", address="1 Main St",
               city="Town", state="GA", zipcode="30303", score="90",
               date=(pulled_at.date() - dt.timedelta(days=3)).isoformat() + "T00:00:00.000")
    row.update(values)
    return (pull_id, pulled_at, *[row[f] for f in S.FEED_FIELDS])


def _vrecord(pull_id, pulled_at, inspection_id, item, flag, date=None):
    row = {f: None for f in S.VIOLATION_FEED_FIELDS}
    row.update(inspection_id=inspection_id, item=item, type="Core", foodborne_illness_risk=flag,
               date=date or (pulled_at.date() - dt.timedelta(days=3)).isoformat())
    return (pull_id, pulled_at, *[row[f] for f in S.VIOLATION_FEED_FIELDS])


P1 = (20240110, dt.datetime(2024, 1, 10, 6, 0))
P2 = (20240115, dt.datetime(2024, 1, 15, 6, 0))
P3 = (20240120, dt.datetime(2024, 1, 20, 6, 0))
P4 = (20240125, dt.datetime(2024, 1, 25, 6, 0))


def _feeds(spark):
    ins = [
        _record(*P1, inspection_id="1", score="91"),
        _record(*P1, inspection_id="2", score="80"),
        _record(*P1, inspection_id="9", date="2023-01-01T00:00:00.000"),   # outside the window
        _record(*P2, inspection_id="1", score="92", address="1 Main Street"),
        _record(*P2, inspection_id="3", score="P"),                         # fails the pull
        _record(*P3, inspection_id="1", score="93", grade=None),
        _record(*P3, inspection_id="4", score="70"),
        _record(*P4, inspection_id="4", score="71"),
        _record(*P4, inspection_id="4", score="71"),                        # repeated id fails
    ]
    vio = [
        _vrecord(*P1, "1", "A", "true"), _vrecord(*P1, "1", "A", "t"), _vrecord(*P1, "2", "B", "f"),
        _vrecord(*P2, "1", "A", "true"),                                    # skipped: P2 failed
        _vrecord(*P3, "1", "A", "yes"), _vrecord(*P3, "4", "C", None),      # NULL flag fails
        _vrecord(20240130, dt.datetime(2024, 1, 30, 6, 5), "4", "D", "no"),  # no inspections pull
    ]
    return (spark.createDataFrame(ins, S.INSPECTION_FEED_SCHEMA),
            spark.createDataFrame(vio, S.VIOLATION_FEED_SCHEMA))


def _initial(spark):
    hist = [tuple({**{c: None for c in S.HISTORY_INSPECTION_COLUMNS},
                   "inspection_id": i, "permit_number": "P-1", "score": "85",
                   "inspection_date": "2023-12-01"}[c] for c in S.HISTORY_INSPECTION_COLUMNS)
            for i in ("1", "5")]
    geos = spark.createDataFrame([], S.SAVED_GEOCODES_SCHEMA)
    vh = [tuple({**{c: None for c in S.RAW_VIOLATION_COLUMNS}, "inspection_id": "1",
                 "inspection_item": "A", "inspection_type": "Core",
                 "foodborne_illness_risk": "true"}[c] for c in S.RAW_VIOLATION_COLUMNS)] * 3
    return (initial_inspections(spark.createDataFrame(hist, S.INSPECTION_HISTORY_SCHEMA), geos, RUN0),
            initial_violations(spark.createDataFrame(vh, S.VIOLATION_HISTORY_SCHEMA), RUN0))


def test_one_pass_replay_semantics(spark):
    ifeed, vfeed = _feeds(spark)
    init_i, init_v = _initial(spark)
    table, outcomes = RF.replay_inspections(init_i, ifeed)
    status = {r.pull_id: r.status for r in outcomes.collect()}
    assert status == {P1[0]: "success", P2[0]: "failure", P3[0]: "success", P4[0]: "failure"}
    rows = {r.inspection_id: r for r in table.collect()}
    assert set(rows) == {"1", "2", "4", "5"}
    assert (rows["1"].score, rows["1"].grade, rows["1"].address) == (93, None, "1 Main St")
    assert (rows["1"].created_ymd, rows["1"].updated_ymd) == (RUN0, P3[1])
    assert (rows["2"].created_ymd, rows["2"].updated_ymd) == (P1[1], P1[1])
    assert rows["4"].score == 70 and rows["5"].updated_ymd == RUN0

    vtable, voutcomes = RF.replay_violations(init_v, vfeed, outcomes)
    vstatus = {r.pull_id: r.status for r in voutcomes.collect()}
    assert vstatus == {P1[0]: "success", P2[0]: "skipped", P3[0]: "failure",
                       20240130: "success"}
    counts = {(r.inspection_id, r.inspection_item): (r.num_item_violations, r.updated_ymd)
              for r in vtable.collect()}
    assert counts == {("1", "A"): (2, P1[1]), ("2", "B"): (1, P1[1]),
                      ("4", "D"): (1, dt.datetime(2024, 1, 30, 6, 5))}
    metrics = {r.pull_id: tuple(r)[1:] for r in RF.load_metrics(outcomes, voutcomes).collect()}
    assert metrics[P2[0]] == (2, 1, "failure", "skipped")
    assert metrics[20240130] == (0, 1, "success", "success")


def test_pull_by_pull_equals_one_pass_and_resumes(spark, scratch):
    ifeed, vfeed = _feeds(spark)
    init_i, init_v = _initial(spark)
    expected_i, outcomes = RF.replay_inspections(init_i, ifeed)
    expected_v, _ = RF.replay_violations(init_v, vfeed, outcomes)

    runner = RN.RefreshRunner(spark, f"{scratch}/runner", init_i, init_v)
    assert runner.run(ifeed, vfeed, stop_after=2) == 2           # stopped after two pulls
    assert set(runner.committed(RN.INSPECTIONS)) == {P1[0], P2[0]}
    resumed = RN.RefreshRunner(spark, f"{scratch}/runner", init_i, init_v)     # a new job picks it up
    assert resumed.run(ifeed, vfeed) == 3
    assert resumed.run(ifeed, vfeed) == 0                        # nothing is applied twice
    assert sorted(resumed.table(RN.INSPECTIONS).collect()) == sorted(expected_i.collect())
    assert sorted(resumed.table(RN.VIOLATIONS).collect()) == sorted(expected_v.collect())
    log = {r.pull_id: r.reason for r in resumed.outcomes(RN.INSPECTIONS).collect()}
    assert "typing" in log[P2[0]] and "more than once" in log[P4[0]]
    stage = spark.read.parquet(resumed.stage_path(RN.INSPECTIONS))
    assert stage.columns == S.RAW_INSPECTION_COLUMNS and stage.count() == 0


def test_streams_apply_one_pull_per_batch(spark, scratch):
    ifeed, vfeed = _feeds(spark)
    init_i, init_v = _initial(spark)
    expected_i, outcomes = RF.replay_inspections(init_i, ifeed)
    expected_v, _ = RF.replay_violations(init_v, vfeed, outcomes)
    runner = RN.RefreshRunner(spark, f"{scratch}/runner", init_i, init_v)
    assert RS.land_pulls(spark, ifeed, f"{scratch}/i") == 4
    assert RS.land_pulls(spark, ifeed, f"{scratch}/i") == 0
    RS.stream_inspection_pulls(spark, runner, f"{scratch}/i", f"{scratch}/ick")
    RS.land_pulls(spark, vfeed, f"{scratch}/v")
    RS.stream_violation_pulls(spark, runner, f"{scratch}/v", f"{scratch}/vck", outcomes)
    assert sorted(runner.table(RN.INSPECTIONS).collect()) == sorted(expected_i.collect())
    assert sorted(runner.table(RN.VIOLATIONS).collect()) == sorted(expected_v.collect())
    # A restart with the same checkpoint finds nothing new and changes nothing.
    RS.stream_inspection_pulls(spark, runner, f"{scratch}/i", f"{scratch}/ick")
    assert sorted(runner.table(RN.INSPECTIONS).collect()) == sorted(expected_i.collect())
    assert len(files.list_files(spark, f"{scratch}/ick/commits")) == 4   # one batch per pull


def test_a_new_pull_and_a_new_request_are_all_that_a_later_run_handles(spark, scratch):
    source, data = data_dir("sf0.001"), f"{scratch}/data"
    for name in LANDED:
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{data}/{name}.parquet")
    feed = spark.read.parquet(f"{source}/inspection_feed.parquet")
    requests = spark.read.parquet(f"{source}/score_requests.parquet")
    *first, last = sorted(r.pull_id for r in feed.select("pull_id").distinct().collect())[:4]
    newest = requests.agg(F.max("request_id")).first()[0]
    feed.where(F.col("pull_id").isin(first)).write.mode("overwrite").parquet(f"{data}/inspection_feed.parquet")
    requests.where(F.col("request_id") < newest).write.mode("overwrite").parquet(f"{data}/score_requests.parquet")
    RN.refresh_resume_after_stop(spark, data)
    before = SS.score_requests_stream(spark, data).count()
    progress = warehouse(spark, data).progress
    logs = set(files.list_files(spark, f"{progress}/refresh_runner/log/inspections"))
    feed.where(F.col("pull_id") == last).write.mode("append").parquet(f"{data}/inspection_feed.parquet")
    requests.write.mode("overwrite").parquet(f"{data}/score_requests.parquet")
    RN.refresh_resume_after_stop(spark, data)
    added = set(files.list_files(spark, f"{progress}/refresh_runner/log/inspections")) - logs
    assert [p.rsplit("/", 1)[-1] for p in added] == [f"pull-{last}.json"]
    answers = SS.score_requests_stream(spark, data)
    assert answers.groupBy("request_id", "rank").count().where("count > 1").isEmpty()
    assert answers.where(F.col("request_id") < newest).count() == before


def test_latest_pull_stage(spark):
    ifeed, _ = _feeds(spark)
    staged = RF.latest_pull(ifeed).where(F.col("pull_id") == P4[0])
    assert staged.count() == 2


def test_applying_a_pull_twice_changes_nothing(spark):
    ifeed, _ = _feeds(spark)
    init_i, _ = _initial(spark)
    pull = ifeed.where(F.col("pull_id") == P3[0])
    once, _ = RF.replay_inspections(init_i, pull)
    twice, _ = RF.replay_inspections(once, pull)
    assert sorted(twice.collect()) == sorted(once.collect())


def test_violations_wait_for_their_inspections(spark, scratch):
    ifeed, vfeed = _feeds(spark)
    _, init_v = _initial(spark)
    _, outcomes = RF.replay_inspections(_initial(spark)[0], ifeed)
    runner = RN.RefreshRunner(spark, f"{scratch}/runner", violations=init_v)

    def stream(known):
        landed = RS.land_pulls(spark, vfeed, f"{scratch}/v", known)
        if landed:
            RS.stream_violation_pulls(spark, runner, f"{scratch}/v", f"{scratch}/vck", known)
        return landed

    assert stream(outcomes.limit(0)) == 0
    assert stream(outcomes.where(F.col("pull_id") == P1[0])) == 1      # the second run's inspections are still to come
    assert runner.committed(RN.VIOLATIONS) == {P1[0]: "success"}
    assert stream(outcomes) == 2                                      # the last pull's inspections may still land
    assert runner.committed(RN.VIOLATIONS) == {P1[0]: "success", P2[0]: "skipped", P3[0]: "failure"}
    later = spark.createDataFrame([(20240205, dt.datetime(2024, 2, 5), "success")], "pull_id long, pulled_at timestamp_ntz, status string")
    assert stream(outcomes.select("pull_id", "pulled_at", "status").unionByName(later)) == 1
    assert runner.committed(RN.VIOLATIONS)[20240130] == "success"


def test_a_replay_leaves_the_last_stage_and_a_commit_per_pull(spark):
    w = warehouse(spark, data_dir("sf0.001"))
    w.table("refreshed_violations")
    runner = w.refresh_runner()
    for table, feed, columns in ((RN.INSPECTIONS, w.landed("inspection_feed"), S.RAW_INSPECTION_COLUMNS),
                                 (RN.VIOLATIONS, w.landed("violation_feed"), S.RAW_VIOLATION_COLUMNS)):
        pulls = {r.pull_id for r in feed.select("pull_id").distinct().collect()}
        assert pulls <= set(runner.committed(table))
        stage = spark.read.parquet(runner.stage_path(table))
        assert stage.columns == columns and stage.count() == RF.latest_pull(feed).count() > 0


def test_each_request_is_answered_once_when_its_file_is_rewritten(spark, scratch):
    source, data = data_dir("sf0.001"), f"{scratch}/data"
    for name in LANDED:
        if name != "score_requests":
            spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{data}/{name}.parquet")
    # Made-up requests; the last one arrives later.
    ask = '{"latitude": 33.7, "longitude": -84.4, "num_scores": 2, "token": "t", "token_type": "b"}'
    rows = [(i, dt.datetime(2024, 5, 1, i), ask if i != 2 else "{") for i in range(1, 5)]

    def write(rows):  # one file, as the feed delivers it
        pq.write_table(pa.Table.from_pylist([dict(zip(("request_id", "received_at", "payload"), r)) for r in rows]),
                       f"{data}/score_requests.parquet")

    write(rows[:3])
    first = SS.score_requests_stream(spark, data).collect()
    assert sorted({r.request_id for r in first}) == [1, 3]
    write(rows)
    out = f"{warehouse(spark, data).progress}/scoring"
    second = SS.score_requests_stream(spark, data).collect()
    assert sorted({r.request_id for r in second}) == [1, 3, 4] and len(second) == 6
    assert sorted(r for r in second if r.request_id != 4) == sorted(first)
    assert len(files.list_dirs(spark, f"{out}/answers")) == 2
    assert [r.request_id for r in SS.read_rejected(spark, out).collect()] == [2]


def test_requests_stream_in_the_order_received(spark, scratch):
    rows = spark.createDataFrame([(i, dt.datetime(2024, 5, 1) - dt.timedelta(hours=i), None) for i in range(40)], S.SCORE_REQUESTS_SCHEMA)
    assert SS.land_requests(spark, rows, scratch, per_batch=10) == 40
    names = [p.rsplit("/", 1)[-1] for p in files.list_files(spark, f"{scratch}/manifests")]
    parts = [spark.read.parquet(f"{scratch}/{n[:11]}/part={int(n[12:18])}").toPandas().received_at for n in names]
    assert len(parts) > 1 and all(a.max() < b.min() for a, b in zip(parts, parts[1:]))
    assert SS.land_requests(spark, rows, scratch, per_batch=10) == 0


def test_a_pull_in_one_file_is_typed_by_several_tasks(spark, tmp_path, monkeypatch):
    typed = []
    for name in ("inspection_records", "violation_records"):
        make = getattr(RF, name)
        monkeypatch.setattr(RF, name, lambda pull, make=make: typed.append(pull) or make(pull))
    inspections = spark.createDataFrame([_record(*P1, inspection_id=str(i)) for i in range(40)], S.INSPECTION_FEED_SCHEMA)
    violations = spark.createDataFrame([_vrecord(*P1, str(i), "1A", "true") for i in range(40)], S.VIOLATION_FEED_SCHEMA)
    runner = RN.RefreshRunner(spark, str(tmp_path / "runner"))
    assert runner.apply_inspections(inspections.coalesce(1), P1[0], stage=False) == RF.SUCCESS
    assert runner.apply_violations(violations.coalesce(1), P1[0], RF.SUCCESS, stage=False) == RF.SUCCESS
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert all(pull.select(F.spark_partition_id()).distinct().count() > 1 for pull in typed)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
