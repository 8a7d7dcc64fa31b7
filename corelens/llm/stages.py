"""Stages of the corpus pipeline: documents in, the documents worth keeping out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corelens.llm import neardup, packing, quality, toxicity
from corelens.llm.queries import read, vocabulary
from corelens.llm.texts import BATCH_ROWS


def keep_batches_small(spark: SparkSession) -> None:
    """From now on the session passes fewer rows to Python at a time, as every row carries a whole text.

    Spark reads this setting when a result is written, which happens after a stage has returned it.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that a network trained on the labelled ones doesn't find toxic.

    Texts without words stay, and so do rows with a null key and repeated rows.  Without
    labels of both kinds nothing can be told apart: all stay, or all go if every labelled
    document is toxic.  An empty table stays empty.
    """
    keep_batches_small(spark)
    model = toxicity.learn(docs, read(spark, base_dir, "labels"))
    scored = docs.select(F.struct("*").alias("doc"), toxicity.toxicity(spark, F.col("text"), model).alias("score"))
    return scored.where(F.col("score") < toxicity.TOXIC).select("doc.*")


def drop_poor(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose text and site speak for good quality.

    Rows with a null key are judged like all others, null sources and languages count as
    sites of their own, and repeated rows stay or go together.  Without labels all stay.
    """
    keep_batches_small(spark)
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", "text", F.col("source").alias("site"), F.col("lang").alias("section"))
    judged = quality.judge(rows, read(spark, base_dir, "labels"), F.col("site"), F.col("section"))
    return judged.where("accepted").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The document with the smallest id of each class of near duplicates, once.

    Rows with a null key can't be told from each other and stay.  A key is one document:
    of rows that repeat it, the one with the smallest text stays.
    """
    kept = neardup.near_duplicates(docs.select("doc_id", "text")).where("class_id = doc_id").select(F.col("doc_id").alias("key"))
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("key"), F.col("text").alias("content"))
    once = F.row_number().over(Window.partitionBy("key").orderBy("content"))
    found = rows.join(kept, "key").withColumn("place", once).where("place = 1")
    return found.select("doc.*").unionByName(docs.where("doc_id is null"))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Every document as token ids in training sequences of 2048 tokens."""
    return packing.pack(docs.select("doc_id", "text"), vocabulary("word_bpe_49k.json"))
