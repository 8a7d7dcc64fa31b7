"""Queries added beside the core set: consistency with existing jobs and hand-built cases."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from corelens.operators import runs
from corelens.plans import economics

T0 = datetime(2026, 3, 2, 10, 0)


def test_tco_breakdown_adds_up_to_five_year_cumulative_cost(spark, odd_dir):
    parts = (economics.tco_breakdown(spark, odd_dir).groupBy("site", "option")
             .agg(F.sum("total_usd").alias("total"), F.sum("share").alias("shares")))
    cum = economics.cumulative_tco(spark, odd_dir).filter(F.col("year") == 5)
    rows = parts.join(cum, ["site", "option"]).collect()
    assert rows
    for r in rows:
        assert r.total == pytest.approx(r.cumulative_usd, rel=1e-9)
        assert r.shares == pytest.approx(1.0)


SNAP = ("snapshot_id long, run_id long, site string, scenario string, ts timestamp, phase string, "
        "ue_count int, cpu_upf_pct double, upf_replicas double, pod_restarts double, "
        "lat_p50_ms double, lat_p95_ms double, lat_p99_ms double")


def test_severity_bands_and_timeline(spark):
    rows = [(1, 7, "s", "diurnal", T0, "ramp", 3, None, None, 0.0, 1.0, 2.0, 3.0),
            (2, 7, "s", "diurnal", T0 + timedelta(minutes=2), "ramp", 5, 50.0, 2.0, None, 1.0, 2.0, 3.0),
            (3, 7, "s", "diurnal", T0 + timedelta(minutes=5), "peak", 25, 80.0, None, 1.0, 1.0, 2.0, 3.0)]
    df = spark.createDataFrame(rows, SNAP)
    bands = {r.snapshot_id: (r.cpu_upf_pct_band, r.ue_count_band, r.upf_replicas_band)
             for r in runs.severity_bands(df).collect()}
    assert bands == {1: (None, "green", None), 2: ("yellow", "yellow", "yellow"),
                     3: ("red", "red", None)}
    tl = {r.snapshot_id: r for r in runs.scenario_timeline(df).collect()}
    assert [tl[i].elapsed_min for i in (1, 2, 3)] == [0.0, 2.0, 5.0]
    assert [tl[i].cpu_upf_pct for i in (1, 2, 3)] == [50.0, 50.0, 80.0]  # leading gap back-filled
    assert [tl[i].upf_replicas for i in (1, 2, 3)] == [2.0, 2.0, 2.0]
    assert [tl[i].pod_restarts for i in (1, 2, 3)] == [0.0, 0.0, 1.0]
    assert [tl[i].n_filled for i in (1, 2, 3)] == [2, 1, 1]
