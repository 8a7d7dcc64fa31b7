"""Fault overlay on hand-built feature rows, one fault of each kind."""

from datetime import datetime, timedelta

import pytest

from corelens.operators import augment as aug
from corelens.plans import augment as plans

T0 = datetime(2026, 3, 2, 10, 0)
COLS = ["cpu_upf", "cpu_smf", "mem_smf", "mem_amf", "ran_ue_count", "gtp_in_pps", "gtp_out_pps", "upf_replicas"]


@pytest.fixture(scope="module")
def overlaid(spark):
    rows = [("s1", T0 + timedelta(minutes=i), 20.0 + i, 2.0, 100.0, 50.0 + i, 60.0, 250.0, 240.0, 2.0 + 2 * (i > 20))
            for i in range(30)]
    rows.append(("s2", T0, 30.0, 2.0, 100.0, 50.0, 10.0, 40.0, 40.0, 1.0))  # a site without faults
    feats = spark.createDataFrame(rows, "site string, bucket timestamp, " + ", ".join(f"{c} double" for c in COLS))
    faults = spark.createDataFrame([
        (1, "s1", "upf-1-a", "cpu_spike", T0 + timedelta(minutes=2), T0 + timedelta(minutes=4)),
        (2, "s1", "amf-1-b", "memory_leak", T0 + timedelta(minutes=5), T0 + timedelta(minutes=10)),
        (3, "s1", "smf-1-c", "pod_crash", T0 + timedelta(minutes=12), T0 + timedelta(minutes=14)),
        (4, "s1", None, "traffic_surge", T0 + timedelta(minutes=20), T0 + timedelta(minutes=22)),
        (5, "s1", "upf-1-a", "cpu_spike", T0 + timedelta(minutes=20, seconds=30), T0 + timedelta(minutes=21)),
    ], "fault_id long, site string, target_pod string, kind string, start_ts timestamp, end_ts timestamp")
    out = aug.overlay_faults(feats, faults, COLS, seed=3).collect()
    return {(r.site, int((r.bucket - T0).total_seconds() // 60), r.feature): r for r in out}


def test_spike_sets_cpu_in_range_and_labels(overlaid):
    for m in (2, 3):
        r = overlaid[("s1", m, "cpu_upf")]
        assert 85.0 <= r.value < 98.0 and r.injected and r.anomaly_label == 1
    assert overlaid[("s1", 4, "cpu_upf")].value == 24.0  # end is exclusive


def test_leak_ramps_to_three_times_then_resets(overlaid):
    vals = [overlaid[("s1", m, "mem_amf")].value for m in range(5, 11)]
    assert vals[:5] == pytest.approx([55.0 * (1 + 2 * i / 4) for i in range(5)])
    assert vals[5] == pytest.approx(55.0 * 0.95)
    assert overlaid[("s1", 10, "mem_amf")].anomaly_label == 0


def test_crash_zeroes_then_recovers_to_idle(overlaid):
    assert [overlaid[("s1", m, "cpu_smf")].value for m in (12, 13)] == [0.0, 0.0]
    assert [overlaid[("s1", m, "mem_smf")].value for m in (12, 13)] == [0.0, 0.0]
    assert [overlaid[("s1", m, "cpu_smf")].value for m in (14, 15, 16)] == pytest.approx([0.0, 1.0, 2.0])
    assert overlaid[("s1", 14, "mem_smf")].value == 100.0


def test_surge_scales_with_caps_after_spike(overlaid):
    assert overlaid[("s1", 20, "ran_ue_count")].value == 200.0
    assert overlaid[("s1", 20, "gtp_in_pps")].value == 1250.0
    assert overlaid[("s1", 20, "cpu_upf")].value == 99.0  # 40 x 4.5 capped
    assert overlaid[("s1", 20, "gtp_out_pps")].value == 1200.0
    assert [overlaid[("s1", m, "upf_replicas")].value for m in (19, 20, 21, 22)] == [2.0, 4.0, 5.0, 4.0]
    # fault 5 lies inside one bucket without covering its start, so only the surge applies
    assert overlaid[("s1", 21, "cpu_upf")].value == 99.0
    assert overlaid[("s1", 22, "cpu_upf")].value == 42.0


def test_rows_without_faults_are_unchanged(overlaid):
    assert all(not r.injected and r.value == r.original and r.anomaly_label == 0
               for k, r in overlaid.items() if k[0] == "s2")
    assert len(overlaid) == 31 * len(COLS)


def test_real_rows_under_a_fault_keep_its_label(spark, monkeypatch):
    rows = [("s1", T0 + timedelta(minutes=i), *[10.0] * len(COLS)) for i in range(4)]
    feats = spark.createDataFrame(rows, "site string, bucket timestamp, " + ", ".join(f"{c} double" for c in COLS))
    spike = spark.createDataFrame([(1, "s1", "upf-1-a", "cpu_spike", T0 + timedelta(minutes=2), T0 + timedelta(minutes=3))],
                                  "fault_id long, site string, target_pod string, kind string, start_ts timestamp, end_ts timestamp")
    monkeypatch.setattr(plans, "feature_rows", lambda *a: feats)
    monkeypatch.setattr(plans, "faults", lambda *a: spike)
    monkeypatch.setattr(plans.feat, "FEATURE_COLUMNS", COLS)
    got = [(r.bucket.minute, r.value, r.anomaly_label, r.origin)
           for r in plans.augmented_features(spark, "").where("feature = 'cpu_upf'").collect()]
    assert sorted(g for g in got if g[3] == "real") == [(m, 10.0, int(m == 2), "real") for m in range(4)]
    assert [(g[0], g[2]) for g in got if g[3] == "augmented"] == [(2, 1)]
