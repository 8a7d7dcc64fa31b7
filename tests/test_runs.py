"""Scenario-run operators on small hand-built runs with missing readings."""

from datetime import datetime, timedelta

import pytest

from corelens.operators import runs

T0 = datetime(2026, 3, 2, 10, 0, 0)
SCHEMA = ("snapshot_id long, run_id long, site string, scenario string, ts timestamp, phase string, "
          "ue_count int, cpu_upf_pct double, upf_replicas double, pod_restarts double, "
          "lat_p50_ms double, lat_p95_ms double, lat_p99_ms double")


def _snap(i, run, minute, cpu, reps, ue=50, restarts=0.0, p99=5.0):
    return (i, run, "s1", "flash_crowd", T0 + timedelta(minutes=minute), "peak", ue, cpu, reps,
            restarts, 1.0, 2.0, p99)


@pytest.fixture(scope="module")
def snaps(spark):
    rows = [_snap(1, 7, 0, 20.0, 1.0), _snap(2, 7, 1, 75.0, None), _snap(3, 7, 2, None, 3.0),
            _snap(4, 7, 3, 50.0, 5.0, ue=150), _snap(5, 7, 4, 10.0, 5.0, ue=20),
            _snap(6, 7, 5, 10.0, 2.0), _snap(7, 8, 0, 90.0, 2.0)]
    return spark.createDataFrame(rows, SCHEMA)


def test_classify_by_rule_imputes_missing_readings(snaps):
    got = {r.snapshot_id: (r.state, r.imputed) for r in runs.classify_by_rule(snaps).collect()}
    assert got == {1: ("IDLE", False), 2: ("HIGH-LOAD", True), 3: ("IDLE", True),
                   4: ("HIGH-LOAD", False), 5: ("IDLE", False), 6: ("IDLE", False),
                   7: ("HIGH-LOAD", False)}


def test_change_events_start_from_one_and_skip_missing(snaps):
    got = [(r.run_id, r.from_replicas, r.to_replicas, r.event)
           for r in runs.change_events(snaps).orderBy("run_id", "ts").collect()]
    assert got == [(7, 1.0, 3.0, "scale-up"), (7, 3.0, 5.0, "scale-up"),
                   (7, 5.0, 2.0, "scale-down"), (8, 1.0, 2.0, "scale-up")]


def test_state_runs_end_where_the_next_starts(snaps):
    got = [(r.run_id, r.state, r.n_snapshots, r.start_ts.minute, r.end_ts.minute)
           for r in runs.state_runs(runs.classify_by_rule(snaps)).orderBy("run_id", "start_ts").collect()]
    assert got == [(7, "IDLE", 1, 0, 1), (7, "HIGH-LOAD", 1, 1, 2), (7, "IDLE", 1, 2, 3),
                   (7, "HIGH-LOAD", 1, 3, 4), (7, "IDLE", 2, 4, 5), (8, "HIGH-LOAD", 1, 0, 0)]
