from collections import Counter, defaultdict

from pyspark.sql import functions as F

from corelens.llm import sharding


def test_every_shard_matches_the_mixture(spark):
    rows = [(k, "hot" if k % 3 == 0 else f"s{k % 7}", f"t{k}") for k in range(9001)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("shard", F.lit("old"))
    found = sharding.interleave(docs, 8).collect()
    slots, mixture = defaultdict(list), defaultdict(Counter)
    for r in found:
        assert r["text"] == f"t{r['doc_id']}"
        slots[r["shard"]].append(r["slot"])
        mixture[r["shard"]][r["source"]] += 1
    assert sorted(r["doc_id"] for r in found) == list(range(9001)) and sorted(slots) == list(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} == {1125, 1126}
    for source, n in Counter(s for _, s, _ in rows).items():
        assert all(abs(m[source] - n / 8) <= 1.5 for m in mixture.values()), source
    again = sharding.interleave(docs.repartition(5), 8).collect()
    assert {(r["doc_id"], r["shard"], r["slot"]) for r in again} == {(r["doc_id"], r["shard"], r["slot"]) for r in found}


def test_odd_rows(odd_docs, no_docs):
    found = sharding.interleave(odd_docs, 3).collect()
    assert sorted(r["doc_id"] for r in found) == [1, 2, 3, 4, 5, 6, 7, 8, 9, 9]
    assert sorted(Counter(r["shard"] for r in found).values()) == [3, 3, 4]
    assert len({(r["shard"], r["slot"]) for r in found}) == 10
    assert sharding.interleave(no_docs, 3).count() == 0


def test_sources_with_one_row_spread_over_all_shards(spark):
    rows = [(k, "large" if k < 700 else f"s{k}") for k in range(1000)]
    found = sharding.interleave(spark.createDataFrame(rows, "doc_id long, source string"), 10).collect()
    single = Counter(r["shard"] for r in found if r["source"] != "large")
    assert len(single) == 10 and max(single.values()) < 60
