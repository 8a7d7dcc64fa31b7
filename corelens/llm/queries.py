"""Jobs over the document, label and embedding tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corelens.llm import (fertility, filteraudit, hardnegatives, licenses, nearest, neardup, packing, quality, sharding,
                           simhash, suffixtree, toxicity, unigrams, viterbi)


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def vocabulary(name: str) -> str:
    """Path of a public vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document in training sequences of 2048 tokens: where each piece lies, with a digest of its ids."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    packed = packing.pack(docs, vocabulary("word_bpe_49k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"),
                         "sequence_id", "offset")


def score_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document by a network that learns from three quarters of the labelled ones."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.learn(docs.where(~held_out), read(spark, base_dir, "labels"))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(spark, F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= toxicity.TOXIC).cast("int")))


def judge_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document: text evidence with the record of its source and of the source's language section."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text", "source", "lang")
    return quality.judge(docs, read(spark, base_dir, "labels"), F.col("source"), F.col("lang")).drop("text")


def find_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The class of near-duplicate documents that each document belongs to."""
    return neardup.near_duplicates(read(spark, base_dir, "documents").select("doc_id", "text"))


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document in one of 40 shards with equal row counts and the same mixture of sources."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text", "source")
    text = F.coalesce("text", F.lit(""))
    return sharding.interleave(docs, 40).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def whole_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """All finite embeddings in steps of 1/256: ``id``, ``label`` and ``vector``."""
    rows = read(spark, base_dir, "embeddings").where(nearest.finite(F.col("embedding")))
    return rows.select(F.col("vec_id").alias("id"), "label", F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))


def search_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five embeddings most like every fiftieth one, by inner product of components in steps of 1/256."""
    vectors = whole_vectors(spark, base_dir).select("id", "vector")
    found = nearest.search(vectors, vectors.where("id % 50 = 0"), 5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def check_fertility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents pass rules on repetition and on how a public vocabulary takes them apart."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text", "lang")
    return fertility.judge(docs, vocabulary("piece_bpe_32k.model"))


def round_trip_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Piece ids of every document under a public vocabulary, and whether they decode to the very same text."""
    path = vocabulary("piece_bpe_32k.model")
    coded = read(spark, base_dir, "documents").select("doc_id", viterbi.round_trip(F.col("text"), path).alias("coded"))
    return coded.select("doc_id", F.size("coded.ids").alias("n_pieces"), "coded.ids", "coded.same_text")


def score_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely every document is under a suffix tree and under word frequencies, learned from six sevenths of them."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 7 == 2).withColumn("train", ~F.col("held_out"))
    model = suffixtree.learn(docs.where("train"))
    scored = docs.select("doc_id", "held_out", suffixtree.log_probability(spark, F.col("text"), model).alias("score"))
    base = unigrams.word_scores(docs, "train")
    return scored.join(base, "doc_id").select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def scan_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    found = licenses.find_licenses(read(spark, base_dir, "documents"))
    return found.select("doc_id", "n_words", F.col("phrases").alias("n_base"), "first_word", "last_word",
                        F.col("phrase_labels").alias("base_labels"), "labels", "score")


def audit_filters(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five document filters remove in every order of applying them, for each language."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text", "lang")
    return filteraudit.audit_documents(docs, read(spark, base_dir, "labels"))


def mine_hard_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; every seventh has its label moved on by one to test against noise."""
    moved = F.when(F.col("id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = whole_vectors(spark, base_dir).withColumn("label", moved)
    return hardnegatives.mine(rows, rows.where("id % 100 = 0").select("id"))


def link_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint of every document, and the component of documents that such fingerprints link."""
    found = simhash.similar_documents(read(spark, base_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
