"""The jobs on the small copy of the tables with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from platewise.plans import initial_load as IL
from platewise.plans import queries as Qy
from platewise.sources import tables as TB


@pytest.fixture(scope="module")
def odd_dir():
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale folders")
    return folder


def test_violation_history_with_null_keys_is_refused(spark, odd_dir):
    history = TB.read_landed(spark, odd_dir, "violation_history")
    gaps = Qy.history_violation_key_gaps(spark, odd_dir)
    assert gaps.count() > 0
    with pytest.raises(IL.LoadError):
        IL.initial_violations(history, dt.datetime(2024, 1, 1))


def test_inspection_jobs_run_and_repeated_records_fail_their_pulls(spark, odd_dir):
    conflicts = {r.pull_id for r in Qy.feed_key_conflicts(spark, odd_dir).collect()}
    failed = {r.pull_id for r in Qy.refresh_pull_outcomes(spark, odd_dir)
              .where("feed = 'inspections' AND status = 'failure'").collect()}
    assert conflicts and conflicts <= failed
    current = Qy.backfill_geocodes(spark, odd_dir)
    permits = current.select("permit_number").distinct().count()   # NULL counted once
    assert Qy.latest_inspections(spark, odd_dir).count() == permits
    closest = Qy.closest_restaurants(spark, odd_dir).collect()
    assert len(closest) == 10
    assert [r.distance for r in closest] == sorted(r.distance for r in closest)
