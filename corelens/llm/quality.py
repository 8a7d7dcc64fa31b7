"""Document quality from a classifier's evidence and the record of the site it comes from.

Evidence is the log-likelihood ratio of a logistic classifier over the words of the whole
text and some of its measures.  The prior of a document is the share of good documents on
its path, shrunk towards its host's, which is shrunk towards the share of all labelled
documents.  How strongly each level shrinks is estimated from the spread between groups
(empirical Bayes), so a site with few labels leans on the level above.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corelens.llm import labelled
from corelens.llm.texts import Texts, cut_runs, hash_runs, lower_ascii, mix, read_texts, slices

#: Labelled texts of each kind that the classifier learns from at most.
SAMPLE = 5000
#: Bytes of text that are weighed at a time.
SLICE = 1 << 18
#: Buckets of hashed words, and bins of each measure.
WORDS, BINS, MEASURES = 1 << 14, 16, 4
#: Letters, digits and bytes of other scripts make words; so do stretches of symbols.  Spaces and controls part them.
KINDS = np.array([0 if b <= 32 or b == 127 else 1 if b >= 128 or chr(b).isalnum() else 2 for b in range(256)], np.uint8)


def _byte_table(chars: str) -> np.ndarray:
    return np.isin(np.arange(256), list(chars.encode()))


CAPITALS = _byte_table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
SYMBOLS = _byte_table("#*$%&|<>{}[]=_~^\\@+")


def read_features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The features of each text: their numbers, their values and where each text's begin.

    A text has one feature for the bin of each measure (shares of capitals, symbols and
    exclamation marks, and repeated words) and one for each different word.  The words of
    a text together weigh as much whatever their number.
    """
    n, size = len(texts), np.maximum(np.diff(texts.offsets), 1)
    share = lambda table: np.diff(np.append(0, np.cumsum(table[texts.data]))[texts.offsets]) / size
    lower = lower_ascii()[texts.data]
    runs = cut_runs(texts, KINDS[texts.data])
    bucket = (hash_runs(lower, runs) % np.uint64(WORDS)).astype(np.int64)
    words, distinct = np.bincount(runs.text, minlength=n), np.unique(runs.text * WORDS + bucket)
    text, bucket = distinct // WORDS, distinct % WORDS
    count = np.bincount(text, minlength=n)
    measures = np.stack([share(CAPITALS), share(SYMBOLS), share(_byte_table("!")),
                         1 - np.log1p(count) / np.log1p(np.maximum(words, 1))], axis=1)
    bins = np.minimum(np.sqrt(np.clip(measures, 0, 1)) * BINS, BINS - 1).astype(np.int64)
    text = np.concatenate([text, np.repeat(np.arange(n), MEASURES)])
    number = np.concatenate([bucket, (WORDS + BINS * np.arange(MEASURES) + bins).ravel()])
    value = np.concatenate([1 / np.sqrt(count[distinct // WORDS]), np.ones(n * MEASURES)])
    order = np.argsort(text, kind="stable")
    return number[order], value[order], np.append(0, np.cumsum(count + MEASURES))


def _sums(number: np.ndarray, value: np.ndarray, start: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The weighted sum of each text's features; every text has some."""
    return np.add.reduceat(weights[number] * value, start[:-1]) if len(number) else np.zeros(0)


def train(texts: pa.Array, labels: np.ndarray, updates: int = 200, rate: float = 0.05, decay: float = 1e-4) -> np.ndarray:
    """Weights whose sum over a text's features is its log-likelihood ratio of good against bad.

    With only one label present all weights are 0: such labels say nothing about texts.
    """
    weights, first, second = (np.zeros(WORDS + BINS * MEASURES) for _ in range(3))
    if not 0 < labels.sum() < len(labels):
        return weights
    parts, at = [], 0
    for part in slices(texts, SLICE):
        number, value, start = read_features(read_texts(part))
        parts.append((number.astype(np.int32), value.astype(np.float32), start, labels[at:at + len(part)]))
        at += len(part)
    odds = math.log(labels.sum() / (len(labels) - labels.sum()))
    for count in range(1, updates + 1):
        slope = decay * weights
        for number, value, start, label in parts:
            error = 1 / (1 + np.exp(-np.clip(odds + _sums(number, value, start, weights), -30, 30))) - label
            slope += np.bincount(number, np.repeat(error, np.diff(start)) * value, len(weights)) / len(labels)
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope * slope
        weights = weights - rate * (first / (1 - 0.9 ** count)) / (np.sqrt(second / (1 - 0.99 ** count)) + 1e-8)
    return weights


def weigh(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    """The evidence of each text."""
    found = [_sums(*read_features(read_texts(part)), weights) for part in slices(column, SLICE)]
    return np.concatenate(found) if found else np.zeros(0)


def text_evidence(spark, text: Column, weights: np.ndarray) -> Column:
    """Log-likelihood ratio of good against bad for a text; null is an empty text."""
    sent = spark.sparkContext.broadcast(weights)

    def run(column: pa.Array) -> pa.Array:
        return pa.array(weigh(column, sent.value), pa.float64())

    return F.arrow_udf(run, "double").asNondeterministic()(text)


def shrinkage(groups: DataFrame, mean: float) -> float:
    """Labels that the level above counts for, by the method of moments.

    ``groups`` has ``n`` labels and ``good`` ones per group.  The more the groups'
    shares differ beyond chance, the smaller the result.
    """
    r = groups.agg(F.count("*"), F.sum("n"), F.sum(F.col("n") * F.col("n")),
                   F.sum(F.col("n") * (F.col("good") / F.col("n") - mean) ** 2)).first()
    if (r[0] or 0) < 2 or not 0 < mean < 1:
        return 100.0
    spread = (r[3] - (r[0] - 1) * mean * (1 - mean)) / max(r[1] - r[2] / r[1], 1e-9)
    return min(max(mean * (1 - mean) / max(spread, 1e-9) - 1, 1.0), 1000.0)


def judge(docs: DataFrame, labels: DataFrame, host: Column, path: Column, key: str = "doc_id", text: str = "text",
          good: str = "quality", accept: float = 0.5) -> DataFrame:
    """Add ``evidence``, ``site_prior``, ``quality_score`` (0 to 1) and ``accepted`` to every document.

    ``labels`` has ``key`` and ``good`` (0 or 1; null rows don't count).  Columns of the
    input with the added names are replaced.  Null hosts or paths form a group of their
    own.  Null and empty texts are judged by their measures alone, all 0.  Without labels
    every document scores 0.5 and is accepted.  Repeated rows each get the same result.
    """
    made = {"evidence", "site_prior", "quality_score", "accepted", "host_key", "path_key"}
    others = [c for c in docs.columns if c not in made]
    keyed = docs.withColumns({"host_key": F.coalesce(host.cast("string"), F.lit("")),
                              "path_key": F.coalesce(path.cast("string"), F.lit(""))}).select(*others, "host_key", "path_key")
    weights = labelled.fit(docs, labels, good, SAMPLE, train, key, text)

    known = labels.where(F.col(good).isin(0, 1)).groupBy(key).agg(F.max(good).cast("int").alias("is_good"))
    paths = (keyed.select(key, "host_key", "path_key").join(known, key)
             .groupBy("host_key", "path_key").agg(F.count("*").alias("n"), F.sum("is_good").alias("good")))
    hosts = paths.groupBy("host_key").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    total = hosts.agg(F.sum("good"), F.sum("n")).first()
    mean = (total[0] + 1) / (total[1] + 2) if total[1] else 0.5
    by_host, by_path = shrinkage(hosts, mean), shrinkage(paths, mean)
    hosts = hosts.select("host_key", ((F.col("good") + by_host * mean) / (F.col("n") + by_host)).alias("host_share"))
    paths = paths.join(hosts, "host_key").select("host_key", "path_key", (
        (F.col("good") + by_path * F.col("host_share")) / (F.col("n") + by_path)).alias("path_share"))

    odds = F.col("evidence") + F.log(F.col("site_prior") / (1 - F.col("site_prior")))
    return (keyed.withColumn("evidence", text_evidence(docs.sparkSession, F.col(text), weights))
            .join(hosts, "host_key", "left").join(paths, ["host_key", "path_key"], "left")
            .withColumn("site_prior", F.coalesce("path_share", "host_share", F.lit(mean)))
            .withColumn("quality_score", 1 / (1 + F.exp(-odds)))
            .withColumn("accepted", F.col("quality_score") >= accept - math.ulp(1.0))
            .select(*others, "evidence", "site_prior", "quality_score", "accepted"))
