import numpy as np

from corelens.llm import hardnegatives

SCHEMA = "id long, label int, vector array<long>"


def brute(rows, anchors):
    """All pairs, sorted."""
    rows = {i: (label, np.array(v)) for i, label, v in rows}
    out = []
    for a in anchors:
        scores = sorted((-int(rows[a][1] @ v), i, label) for i, (label, v) in rows.items() if i != a)
        for positive, p, _ in [s for s in scores if s[2] == rows[a][0]][:5]:
            hard = [(i, -s) for s, i, label in scores if label != rows[a][0] and 80 * -positive <= 100 * -s <= 100 * -positive]
            out += [(a, p, rank + 1, i, -positive, s) for rank, (i, s) in enumerate(hard[:5])]
    return sorted(out)


def test_results_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hardnegatives, "BLOCK_ROWS", 150)
    monkeypatch.setattr(hardnegatives, "BLOCK_ANCHORS", 20)
    monkeypatch.setattr(hardnegatives, "SCORED", 7)
    r = np.random.default_rng(8)
    rows = [(i, int(r.integers(0, 4)), r.integers(-9, 20, 6).tolist()) for i in range(500)]
    rows += [(i, i % 3, [5, 5, 5, 5, 5, 5]) for i in range(500, 800)]
    rows += [(800, 9, [1] * 6), (801, 1, [-40] * 6), (802, 1, [0] * 6)]
    anchors = [i for i, *_ in rows if i % 13 == 0 or i >= 799]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' as score", "1 as block")
    found = hardnegatives.mine(table, spark.createDataFrame([(a,) for a in anchors], "id long"))
    assert sorted(map(tuple, found.collect())) == brute(rows, anchors)


def test_scores_stay_exact_beyond_floating_point():
    a, b = np.array([[2**30 + 1, 1]]), np.array([[2**30 + 1, 0], [3, 2**30]])
    assert hardnegatives._scores(a, b).tolist() == [[(2**30 + 1) ** 2, 3 * (2**30 + 1) + 2**30]]


def test_odd_rows(spark):
    rows = [(0, 1, [10]), (1, 1, [10]), (1, 1, [10]), (2, 2, [9, 7]), (3, 2, [7]), (4, None, [9]), (5, 2, None), (None, 2, [9]), (6, 2, [])]
    table = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(0,), (0,), (5,), (99,), (None,)], "id long")
    assert list(map(tuple, hardnegatives.mine(table, ids).collect())) == [(0, 1, 1, 2, 100, 90)]
    assert hardnegatives.mine(table.limit(0), ids).count() == 0
    assert hardnegatives.mine(table, ids.limit(0)).count() == 0
