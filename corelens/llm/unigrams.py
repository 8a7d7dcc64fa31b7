"""Word frequencies of a training part, and how likely they make every document."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corelens.llm.texts import Texts, find_runs, hash_runs, lower_ascii, read_texts, slices, word_classes
from corelens.session import scratch_path

#: Text that is indexed together; words are listed once per stretch.
STRETCH = 8 << 20


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every word."""
    hashes, owners, start = [], [], 0
    for part in slices(column):
        texts = read_texts(part)
        texts = Texts(lower_ascii()[texts.data], texts.offsets)
        runs = find_runs(texts, word_classes())
        hashes.append(hash_runs(texts.data, runs))
        owners.append(runs.text + start)
        start += len(part)
    return np.concatenate(hashes), np.concatenate(owners)


def _postings(batches):
    """For each word of a stretch: its hash, its uses in training texts, and each text with its uses there."""
    names = ["word", "trained", "keys", "uses"]
    for batch in batches:
        start = 0
        for part in slices(batch.column(1), STRETCH):
            keys = batch.column(0).slice(start, len(part))
            train = batch.column(2).slice(start, len(part)).to_numpy(zero_copy_only=False).astype(bool)
            start += len(part)
            hashes, text = _words(part)
            words, word = np.unique(hashes, return_inverse=True)
            pairs, uses = np.unique(word * len(part) + text, return_counts=True)
            word, text = pairs // len(part), pairs % len(part)
            cuts = pa.array(np.append(np.searchsorted(word, np.arange(len(words))), len(word)), pa.int32())
            trained = np.bincount(word, uses * train[text], len(words)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([
                pa.array(words.view(np.int64)), pa.array(trained), pa.ListArray.from_arrays(cuts, keys.take(pa.array(text))),
                pa.ListArray.from_arrays(cuts, pa.array(uses.astype(np.int32)))], names)


def word_scores(docs: DataFrame, train: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per key with ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``.

    Tokens are the lower-cased words of a text and one end.  With c uses of a token among
    the N tokens of the rows where ``train`` holds, V of them different, its score is
    log10((c + 1) / (N + V + 1)).  Null is an empty text, which has its end alone.  Rows
    that repeat a key give one row with their mean; keys are whole numbers and not null.
    Words are told apart by a 64-bit hash.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "postings")
    docs = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"),
                                                     F.coalesce(F.col(train), F.lit(False)).alias("train"))
    docs.mapInArrow(_postings, "word long, trained long, keys array<long>, uses array<int>").write.parquet(path)
    postings = spark.read.parquet(path)
    words = postings.groupBy("word").agg(F.sum("trained").alias("c"))
    known = words.agg(F.sum("c"), F.count_if(F.col("c") > 0)).first()
    ends = docs.where("train").count()
    total, different = (known[0] or 0) + ends, (known[1] or 0) + (ends > 0)
    score = lambda c: F.log10((c + 1) / F.lit(float(total + different + 1)))
    uses = (postings.join(words, "word").select("c", F.explode(F.arrays_zip("keys", "uses")).alias("x"))
            .groupBy(F.col("x.keys").alias("key")).agg(
                F.sum("x.uses").alias("words"), F.sum(F.when(F.col("c") > 0, F.col("x.uses")).otherwise(0)).alias("known"),
                F.sum(F.col("x.uses") * score(F.col("c"))).alias("score")))
    zero = F.lit(0)
    return (docs.groupBy("key").agg(F.count("*").alias("rows")).join(uses, "key", "left").select(
        F.col("key").alias(key), (F.coalesce("words", zero) / F.col("rows") + 1).cast("long").alias("n_tokens"),
        (F.coalesce("known", zero) / F.col("rows") + int(ends > 0)).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.coalesce("score", F.lit(0.0)) / F.col("rows") + score(F.lit(ends))).alias("base_score")))
