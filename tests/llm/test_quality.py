from pyspark.sql import functions as F

from corelens.llm import quality
from tests.llm.conftest import invented


def documents(spark, n=240):
    """Made-up prose; every third document is junk, and most junk comes from host h2."""
    rows = []
    for k in range(n):
        bad = k % 3 == 0
        text = " ".join(w + "###" for w in invented(k, 60).split()) if bad else invented(k, 60)
        rows.append((k, text, "h2" if bad and k % 4 else f"h{k // 2 % 2}", f"p{k % 5}", int(not bad)))
    return spark.createDataFrame(rows, "doc_id long, text string, host string, path string, quality int")


def test_unseen_documents_are_told_apart(spark):
    docs = documents(spark)
    judged = quality.judge(docs.drop("quality"), docs.where("doc_id % 2 = 0"), F.col("host"), F.col("path"))
    held_out = judged.join(docs.select("doc_id", "quality"), "doc_id").where("doc_id % 2 = 1")
    assert held_out.where("accepted != (quality = 1)").count() == 0
    prior = {r["host"]: r["p"] for r in judged.groupBy("host").agg(F.avg("site_prior").alias("p")).collect()}
    assert prior["h2"] < 0.4 < 0.7 < prior["h1"]


def test_sparse_sites_lean_on_the_level_above(spark):
    groups = spark.createDataFrame([(100, 95), (100, 10), (100, 50)], "n long, good long")
    alike = spark.createDataFrame([(100, 50), (100, 52), (100, 48)], "n long, good long")
    assert quality.shrinkage(groups, 0.5) < 10 < 100 < quality.shrinkage(alike, 0.5)


def test_odd_rows(spark, odd_docs, no_docs):
    no_labels = spark.createDataFrame([], "doc_id long, quality int")
    docs = odd_docs.withColumn("accepted", F.lit("old"))
    rows = quality.judge(docs, no_labels, F.col("source"), F.col("lang")).collect()
    assert len(rows) == 10 and all(r["accepted"] is True and r["quality_score"] == 0.5 for r in rows)
    labels = spark.createDataFrame([(4, 1), (7, 0), (9, None), (None, 1)], "doc_id long, quality int")
    assert quality.judge(docs, labels, F.col("source"), F.col("lang")).where("quality_score between 0 and 1").count() == 10
    assert quality.judge(no_docs, labels, F.col("source"), F.col("lang")).count() == 0
