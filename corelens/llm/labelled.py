"""Classifiers that learn from a bounded sample of labelled documents, in one task.

The sample is drawn from keys and labels alone.  Its texts are then picked out of the
documents by a broadcast of the few drawn keys, so no other text is moved, and neither
texts nor training weigh on the Spark driver.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def draw(docs: DataFrame, labels: DataFrame, label: str, most: int, key: str) -> DataFrame:
    """``key`` and ``label`` (0 or 1) of at most ``most`` documents of each label, drawn by a hash of the key.

    Null labels don't count, and a key with several labels has the largest.
    """
    known = (labels.where(F.col(label).isin(0, 1)).groupBy(key).agg(F.max(label).cast("int").alias("label"))
             .join(docs.select(key), key, "left_semi"))
    parts = [known.where(F.col("label") == value).orderBy(F.xxhash64(key), key).limit(most) for value in (0, 1)]
    return parts[0].union(parts[1])


def fit(docs: DataFrame, labels: DataFrame, label: str, most: int, train: Callable[[pa.Array, np.ndarray], Any],
        key: str = "doc_id", text: str = "text") -> Any:
    """What ``train(texts, labels)`` makes of a sample with at most ``most`` texts of each label.

    The sample and its order depend only on the rows.  A repeated key brings each of its
    texts.  Without labelled documents ``train`` gets empty arrays.
    """
    schema = pa.schema([("order", pa.int64()), ("text", pa.string()), ("label", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches([b.cast(schema) for b in batches], schema)
        rows = rows.take(pc.sort_indices(rows, [("order", "ascending")]))
        texts = rows["text"].combine_chunks()
        texts = texts if isinstance(texts, pa.Array) else pa.concat_arrays(texts.chunks)
        yield pa.record_batch([pa.array([pickle.dumps(train(texts, rows["label"].to_numpy()))])], ["model"])

    chosen = F.broadcast(draw(docs, labels, label, most, key))
    rows = docs.select(key, F.col(text).cast("string").alias("text")).join(chosen, key).select(
        F.xxhash64(key, "text").alias("order"), "text", "label")
    found = rows.repartition(1).mapInArrow(run, "model binary").first()
    return pickle.loads(found[0]) if found else train(pa.array([], pa.string()), np.zeros(0, np.int32))
