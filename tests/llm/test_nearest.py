import numpy as np
from pyspark.sql import functions as F

from corelens.llm import nearest

SCHEMA = "id long, vector array<long>"


def brute(vectors, queries, k):
    """All pairs, sorted."""
    found = []
    for q, a in queries.items():
        scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in vectors.items() if i != q)
        found += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])]
    return sorted(found)


def test_results_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_VECTORS", 100)
    monkeypatch.setattr(nearest, "BLOCK_QUERIES", 20)
    r = np.random.default_rng(4)
    vectors = {i: r.integers(-200, 200, 12).tolist() for i in range(400)}
    common = r.integers(-200, 200, 12).tolist()
    vectors |= {i: common for i in range(400, 700)}
    vectors[700] = [10**7] * 12
    queries = {i: v for i, v in vectors.items() if i % 17 == 0}
    found = nearest.search(spark.createDataFrame(list(vectors.items()), SCHEMA),
                           spark.createDataFrame(list(queries.items()), SCHEMA), 5)
    assert sorted(map(tuple, found.collect())) == brute(vectors, queries, 5)


def test_odd_rows(spark):
    rows = [(0, [1, 2]), (1, [3]), (1, [3]), (2, None), (None, [1, 1]), (3, [])]
    table = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, nearest.search(table, table.where("id < 2"), 5).collect())) == [
        (0, 1, 1, 3), (0, 2, 3, 0), (1, 1, 0, 3), (1, 2, 3, 0)]
    assert nearest.search(table.limit(0), table, 5).count() == 0
    assert nearest.search(table, table.limit(0), 5).count() == 0
    alone = table.where("id = 0")
    assert nearest.search(alone, alone, 5).count() == 0


def test_only_whole_finite_vectors_count(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0]), (2, [nan]), (3, [inf, 1.0]), (4, None), (5, [None]), (6, [])]
    table = spark.createDataFrame(rows, "id long, v array<float>")
    assert [r["id"] for r in table.where(nearest.finite(F.col("v"))).collect()] == [1, 6]
