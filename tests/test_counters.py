"""Range evaluation over counters and gauges against brute-force Python."""

import math
from datetime import datetime, timedelta

import pytest

from corelens.operators import counters

T0 = datetime(2026, 3, 2, 0, 0, 0)
STEP = 15


def _series():
    """Two series of one site: a counter with a reset and a gap, and a short one."""
    rows, v = [], 0.0
    for i in range(60):
        if i in (20, 21, 22, 23):  # four missed scrapes
            continue
        v = 0.5 if i == 35 else v + 1.0 + (i % 3)  # counter reset at i = 35
        jitter = timedelta(microseconds=(i * 377_000) % 1_400_000)
        rows.append((T0 + timedelta(seconds=30 * i) + jitter, "site-a", "ctr", "upf-1-x", "core", v))
    rows.append((T0 + timedelta(seconds=100), "site-a", "ctr", "smf-1-y", "core", 3.0))
    rows.append((T0 + timedelta(seconds=130), "site-a", "ctr", "smf-1-y", "core", 1.0))
    return rows


def _us(ts):
    return int((ts - datetime(1970, 1, 1)).total_seconds() * 1_000_000)


def _ticks(rows):
    lo = min(_us(r[0]) for r in rows)
    hi = max(_us(r[0]) for r in rows)
    step = STEP * 1_000_000
    return range(-(-lo // step) * step, hi // step * step + 1, step)


def _brute_increase(rows, range_s):
    out = {}
    r_us = range_s * 1_000_000
    for tick in _ticks(rows):
        for ent in {r[3] for r in rows}:
            s = sorted((_us(r[0]), r[5]) for r in rows if r[3] == ent and tick - r_us < _us(r[0]) <= tick)
            if len(s) < 2:
                continue
            delta = s[-1][1] - s[0][1] + sum(p[1] for p, c in zip(s, s[1:]) if c[1] < p[1])
            span = (s[-1][0] - s[0][0]) / 1e6
            gap = span / (len(s) - 1)
            to_start = (s[0][0] - (tick - r_us)) / 1e6
            to_end = (tick - s[-1][0]) / 1e6
            if delta > 0:
                to_start = min(to_start, span * s[0][1] / delta)
            to_start = to_start if to_start < 1.1 * gap else gap / 2
            to_end = to_end if to_end < 1.1 * gap else gap / 2
            out[(ent, tick)] = delta * (span + to_start + to_end) / span
    return out


@pytest.fixture(scope="module")
def samples(spark):
    schema = "ts timestamp, site string, metric_name string, entity string, namespace string, value double"
    return spark.createDataFrame(_series(), schema)


@pytest.mark.parametrize("range_s", [60, 300])
def test_counter_increase_matches_brute_force(spark, samples, range_s):
    bounds = counters.site_tick_bounds(samples, STEP)
    got = {(r.entity, _us(r.tick)): r.increase
           for r in counters.counter_increase(samples, bounds, range_s, STEP).collect()}
    want = _brute_increase(_series(), range_s)
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert math.isclose(got[k], v, rel_tol=1e-7, abs_tol=1e-9), k


def test_counter_rate_is_increase_over_range(spark, samples):
    bounds = counters.site_tick_bounds(samples, STEP)
    inc = {(r.entity, r.tick): r.increase
           for r in counters.counter_increase(samples, bounds, 60, STEP).collect()}
    for r in counters.counter_rate(samples, bounds, 60, STEP).collect():
        assert math.isclose(r.rate, inc[(r.entity, r.tick)] / 60.0)


def test_count_changes_matches_brute_force(spark, samples):
    bounds = counters.site_tick_bounds(samples, STEP)
    got = {(r.entity, _us(r.tick)): r.changes
           for r in counters.count_changes(samples, bounds, 60, STEP).collect()}
    rows = _series()
    for tick in _ticks(rows):
        for ent in {r[3] for r in rows}:
            s = sorted((_us(r[0]), r[5]) for r in rows if r[3] == ent and tick - 60_000_000 < _us(r[0]) <= tick)
            if not s:
                assert (ent, tick) not in got
                continue
            assert got[(ent, tick)] == sum(1 for p, c in zip(s, s[1:]) if c[1] != p[1])


def test_sample_on_grid_takes_latest_within_lookback(spark, samples):
    bounds = counters.site_tick_bounds(samples, STEP)
    got = {(r.entity, _us(r.tick)): r.value
           for r in counters.sample_on_grid(samples, bounds, 300, STEP).collect()}
    rows = _series()
    for tick in _ticks(rows):
        for ent in {r[3] for r in rows}:
            s = sorted((_us(r[0]), r[5]) for r in rows if r[3] == ent and tick - 300_000_000 < _us(r[0]) <= tick)
            if s:
                assert got[(ent, tick)] == s[-1][1]
            else:
                assert (ent, tick) not in got
