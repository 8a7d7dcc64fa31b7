"""Tail probabilities against published tables; test statistics against NumPy."""

import math
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from corelens.operators import stats
from corelens.operators.detection import bootstrap_rates


def _groups():
    rng = np.random.default_rng(7)
    return {"diurnal": rng.normal(10, 2, 25), "flash_crowd": rng.normal(12, 3, 34),
            "sustained": rng.normal(10.5, 2.5, 16)}


@pytest.fixture(scope="module")
def values(spark):
    rows = []
    for g, vs in _groups().items():
        for i, v in enumerate(vs):
            rows.append((len(rows), g, float(v + 1e6), float([1, 2, 5, 5, 3][i % 5])))  # large offset
    return spark.createDataFrame(rows, "snapshot_id long, scenario string, v double, upf_replicas double")


def test_welch_t_matches_numpy(values):
    rows = {r.scenario: r for r in stats.welch_t(values).collect()}
    for g, vs in _groups().items():
        reps = np.array([[1, 2, 5, 5, 3][i % 5] for i in range(len(vs))])
        a, b = vs[reps <= 2] + 1e6, vs[reps == 5] + 1e6
        va, vb = a.var(ddof=1) / len(a), b.var(ddof=1) / len(b)
        t = (a.mean() - b.mean()) / math.sqrt(va + vb)
        df = (va + vb) ** 2 / (va ** 2 / (len(a) - 1) + vb ** 2 / (len(b) - 1))
        assert math.isclose(rows[g].t, t, rel_tol=1e-6)
        assert math.isclose(rows[g].df_welch, df, rel_tol=1e-6)
        assert rows[g].df_pooled == len(a) + len(b) - 2


def test_kruskal_wallis_with_ties_matches_direct_formula(spark):
    data = [("a", 1.0), ("a", 2.0), ("a", 2.0), ("b", 2.0), ("b", 3.0), ("b", 4.0),
            ("c", 4.0), ("c", 5.0), ("c", 6.0), ("c", 6.0)]
    df = spark.createDataFrame(data, "scenario string, v double")
    got = stats.kruskal_wallis(df).first()
    vals = np.array([v for _, v in data])
    order = np.argsort(vals, kind="stable")
    ranks = np.empty(len(vals))
    ranks[order] = np.arange(1, len(vals) + 1)
    for v in np.unique(vals):
        ranks[vals == v] = ranks[vals == v].mean()
    n = len(vals)
    h = 12 / (n * (n + 1)) * sum(ranks[[g == k for g, _ in data]].sum() ** 2 / sum(g == k for g, _ in data)
                                 for k in "abc") - 3 * (n + 1)
    _, counts = np.unique(vals, return_counts=True)
    h /= 1 - (counts ** 3 - counts).sum() / (n ** 3 - n)
    assert math.isclose(got.h, h, rel_tol=1e-9)
    assert got.df == 2


def test_bootstrap_mean_interval_covers_the_mean(values):
    rows = stats.bootstrap_mean(values, replicates=200).collect()
    for r in rows:
        g = _groups()[r.scenario] + 1e6
        assert r.lo <= g.mean() <= r.hi


@pytest.mark.parametrize("n", [4, 99, 100, 5000])
def test_bootstrap_mean_matches_resampling_at_every_size(spark, n):
    rng = np.random.default_rng(n)
    x = np.round(rng.gamma(2.0, 10.0, n), 1)  # skewed, with repeated values
    df = spark.createDataFrame([("a", float(v)) for v in x] + [("b", 3.0)] * n, "scenario string, v double")
    got = {r.scenario: r for r in stats.bootstrap_mean(df, replicates=4000).collect()}
    means = np.concatenate([x[rng.integers(0, n, (1000, n))].mean(1) for _ in range(20)])
    lo, hi = np.percentile(means, [2.5, 97.5])
    assert abs(got["a"].lo - lo) <= 0.1 * (hi - lo) / 2 and abs(got["a"].hi - hi) <= 0.1 * (hi - lo) / 2
    assert (got["b"].lo, got["b"].hi) == (3.0, 3.0)


def test_bootstrap_draws_as_many_rows_as_there_are_whatever_the_partitions(spark):
    df = spark.createDataFrame([("a", float(i % 37)) for i in range(500)] + [("b", None), ("b", 2.0)], "g string, v double")
    runs = [stats.bootstrap_sums(part, ["g"], {"s": F.col("v")}, 150, 5).orderBy("g", "replicate").collect()
            for part in (df, df.repartition(7))]
    assert runs[0] == runs[1]
    assert [(r.g, r.replicate) for r in runs[0]] == [(g, i) for g in "ab" for i in range(1, 151)]
    assert {(r.g, r.draws) for r in runs[0]} == {("a", 500.0), ("b", 2.0)}
    assert {r.s for r in runs[0] if r.g == "b"} == {0.0, 2.0, 4.0}


@pytest.mark.parametrize("descending", [False, True])
def test_running_sums_match_numpy_with_one_large_key(spark, descending):
    rng = np.random.default_rng(3)
    data = [("big", float(v), int(rng.integers(1, 9))) for v in np.unique(rng.lognormal(0, 3, 3000))] + [("one", 5.0, 2)]
    df = spark.createDataFrame(data, "k string, v double, n long")
    got = {(r.k, r.v): r.run_n for r in stats.running_sums(df, ["k"], "v", ["n"], descending).collect()}
    assert len(got) == len(data) and got["one", 5.0] == 2
    big = sorted((d for d in data if d[0] == "big"), key=lambda d: d[1], reverse=descending)
    assert [got[k, v] for k, v, _ in big] == list(np.cumsum([n for *_, n in big]))


def test_bootstrap_rates_match_a_resampling_bootstrap(spark):
    rng = np.random.default_rng(8)
    y = (rng.random(45) < 0.4).astype(int)
    f = np.where(y == 1, rng.random(45) < 0.3, rng.random(45) < 0.05).astype(int)
    t0 = datetime(2026, 3, 2)
    df = spark.createDataFrame([("s", t0 + timedelta(minutes=i), int(a), int(b)) for i, (a, b) in enumerate(zip(y, f))],
                               "site string, bucket timestamp, anomaly_label int, label int")
    got = {r.metric: r for r in bootstrap_rates(df, replicates=1000).collect()}
    idx = rng.integers(0, len(y), size=(20000, len(y)))
    yy, ff = y[idx], f[idx]
    for metric, num, den in [("recall", ((yy == 1) & (ff == 1)).sum(1), (yy == 1).sum(1)),
                             ("fpr", ((yy == 0) & (ff == 1)).sum(1), (yy == 0).sum(1))]:
        vals = np.where(den > 0, num / np.maximum(den, 1), 0.0)
        lo, hi = np.percentile(vals, [2.5, 97.5])
        assert abs(got[metric].lo - lo) <= 0.03 and abs(got[metric].hi - hi) <= 0.03, metric


def test_bootstrap_sums_reject_working_column_names(values):
    with pytest.raises(ValueError):
        stats.bootstrap_sums(values, ["scenario"], {"_block": F.col("v")}, 10, 1)


def test_instant_bodies_without_an_answer_give_the_default(spark):
    from corelens.operators.parsing import flatten_instant_results

    # Made-up response bodies: an answer, an empty result, a missing pair, an empty pair, broken JSON.
    good = '{"status":"success","data":{"result":[{"metric":{},"value":[1,"4.5"]}]}}'
    bodies = [good, '{"status":"success","data":{"result":[]}}', '{"status":"success","data":{"result":[{"metric":{}}]}}',
              '{"status":"success","data":{"result":[{"metric":{},"value":[]}]}}', '{"status":"succ']
    rows = spark.createDataFrame([(i, "s", "q", "instant", b) for i, b in enumerate(bodies)],
                                 "response_id long, site string, query string, query_kind string, body string")
    found = flatten_instant_results(rows.selectExpr("*", "timestamp'2026-03-02' AS fetched_at")).orderBy("response_id").collect()
    assert [(r["value"], r["ok"]) for r in found] == [(4.5, True)] + [(0.0, False)] * 4
