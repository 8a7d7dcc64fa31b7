"""Text probabilities from a probabilistic suffix tree over bytes.

A text is read as its words, lower-cased and one space apart, and an end mark.  The next
byte depends on the longest context in the tree that ends the text so far.  A context is
in the tree if it makes up at least a given share of the corpus and its next bytes differ
enough from those of the context without its first byte (Ron, Singer and Tishby, "The
power of amnesia").  That share bounds the tree whatever the size of the corpus, so the
model can be sent to every task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corelens.llm.texts import lower_ascii, read_texts, slices
from corelens.session import scratch_path

#: Longest context in bytes; a gram of one byte more fits into 64 bits.
DEPTH = 5
#: Least share of all positions at which a context stands: there are at most DEPTH / LEAST_SHARE contexts.
LEAST_SHARE = 5e-6
#: Least divergence of a context's next bytes from the shorter context's, in bits.
LEAST_BITS = 0.005
#: Observations that the shorter context's distribution counts for.
PRIOR = 10.0
END = 10


@dataclass
class Stream:
    """Texts as they are modelled, each behind ``DEPTH`` end marks; ``counted`` marks the bytes that are predicted."""

    data: np.ndarray
    counted: np.ndarray
    offsets: np.ndarray


def read_stream(column: pa.Array) -> Stream:
    texts = read_texts(column)
    raw = lower_ascii()[texts.data].tobytes()
    parts = [b" ".join(raw[a:b].split()) for a, b in zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist())]
    data = np.frombuffer(b"".join(x for p in parts for x in (b"\n" * DEPTH, p, b"\n")), np.uint8)
    offsets = np.append(0, np.cumsum([len(p) + DEPTH + 1 for p in parts])).astype(np.int64)
    counted = np.ones(len(data), bool)
    counted[(offsets[:-1, None] + np.arange(DEPTH)).ravel()] = False
    return Stream(data, counted, offsets)


def _grams(part: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The predicted bytes of some texts with their ``DEPTH`` bytes before, as integers, and their counts."""
    stream = read_stream(part)
    code = np.zeros(len(stream.data), np.uint64)
    for k in range(DEPTH + 1):
        code[k:] |= stream.data[:len(code) - k].astype(np.uint64) << np.uint64(8 * k)
    return np.unique(code[stream.counted], return_counts=True)


def _add_up(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    grams, back = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    return grams, np.bincount(back, np.concatenate([n for _, n in parts]), len(grams)).astype(np.int64)


def count_grams(batches):
    """Contexts of every length with their next byte, over all texts of a task, with their counts."""
    parts = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for batch in batches:
        for part in slices(batch.column(0)):
            parts.append(_grams(part))
            if len(parts) > 8:
                parts = [_add_up(parts)]
    grams, counts = _add_up(parts)
    for length in reversed(range(DEPTH + 1)):
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(grams), length, np.int32)), pa.array(grams.view(np.int64)),
                                          pa.array(counts)], ["length", "gram", "n"])
        if length:
            grams, counts = _add_up([(grams & np.uint64((1 << 8 * length) - 1), counts)])


def frequent_contexts(texts: DataFrame, text: str = "text") -> DataFrame:
    """``length`` and ``gram`` (context and next byte) with counts ``n``, for every context frequent enough."""
    path = scratch_path(texts.sparkSession, "grams")
    (texts.select(text).mapInArrow(count_grams, "length int, gram long, n long").groupBy("length", "gram")
     .agg(F.sum("n").alias("n")).withColumn("context", F.shiftrightunsigned("gram", 8)).write.parquet(path))
    grams = texts.sparkSession.read.parquet(path)
    total = grams.where("length = 0").agg(F.sum("n")).first()[0] or 0
    contexts = grams.groupBy("length", "context").agg(F.sum("n").alias("total")).where(F.col("total") >= LEAST_SHARE * total)
    return grams.join(contexts, ["length", "context"]).select("length", "gram", "n")


@dataclass
class SuffixTree:
    """An automaton: its state is the longest context of the tree that ends the text so far."""

    symbol: np.ndarray
    after: np.ndarray
    log10: np.ndarray

    @classmethod
    def grow(cls, length: np.ndarray, gram: np.ndarray, n: np.ndarray) -> SuffixTree:
        used = np.unique(gram & 0xFF).astype(int)
        symbol = np.full(256, len(used))
        symbol[used] = np.arange(len(used))
        width, counts = len(used) + 1, {}
        order = np.lexsort((gram, length))
        length, gram, n = length[order], gram[order], n[order]
        context = gram >> 8
        cuts = np.flatnonzero(np.diff(length, prepend=-1) | np.diff(context, prepend=-1))
        for a, b in zip(cuts, np.append(cuts[1:], len(gram))):
            key = int(context[a]).to_bytes(int(length[a]), "big")
            row = counts[key] = np.zeros(width)
            row[symbol[gram[a:b] & 0xFF]] = n[a:b]
        root = counts.get(b"", np.zeros(width)) + 1
        chance = {b"": root / (root.sum() + 255 - len(used))}
        kept = {b""}
        for key in sorted(counts, key=len):
            if not key:
                continue
            shorter, row = chance[key[1:]], counts[key]
            chance[key] = (row + PRIOR * shorter) / (row.sum() + PRIOR)
            if (chance[key] * np.log2(chance[key] / shorter)).sum() >= LEAST_BITS:
                kept.add(key)
        # With all parts of a context in the tree, the state before a byte decides the state after it.
        for key in list(kept):
            kept.update(key[a:b] for a in range(len(key)) for b in range(a + 1, len(key) + 1))
        keys = sorted(kept, key=lambda k: (len(k), k))
        number = {k: i for i, k in enumerate(keys)}
        after, log10 = np.zeros((len(keys), width), np.int32), np.zeros((len(keys), width), np.float32)
        longer: dict[bytes, list[int]] = {}
        for i, key in enumerate(keys[1:], 1):
            longer.setdefault(key[:-1], []).append(i)
        for i, key in enumerate(keys):
            if key:
                after[i] = after[number[key[1:]]]
            log10[i] = np.log10(chance[key]) if key in chance else log10[number[key[1:]]]
            for j in longer.get(key, ()):
                after[i, symbol[keys[j][-1]]] = j
        return cls(symbol, after, log10)

    def score(self, stream: Stream, lane: int = 512) -> np.ndarray:
        """Log10 probability of each text; stretches of the stream advance side by side."""
        data = self.symbol[stream.data]
        lanes = -(-len(data) // lane)
        padded = np.concatenate([np.full(DEPTH, self.symbol[END]), data, np.zeros(lanes * lane - len(data), data.dtype)])
        steps = np.lib.stride_tricks.as_strided(padded, (lanes, lane + DEPTH), (lane * padded.itemsize, padded.itemsize)).T.copy()
        width, after, log10 = self.after.shape[1], self.after.ravel(), self.log10.ravel()
        state, out = np.zeros(lanes, np.int64), np.zeros((lane, lanes), np.float32)
        for t, now in enumerate(steps):
            at = state * width + now
            if t >= DEPTH:
                out[t - DEPTH] = log10[at]
            state = after[at]
        values = np.where(stream.counted, out.T.ravel()[:len(data)], 0).astype(float)
        return np.add.reduceat(values, stream.offsets[:-1]) if len(stream.offsets) > 1 else np.zeros(0)


def learn(texts: DataFrame, text: str = "text") -> SuffixTree:
    """Fit the tree to all texts; without any, every byte is equally likely."""
    table = frequent_contexts(texts, text).toArrow()
    return SuffixTree.grow(*(table[c].to_numpy() for c in ("length", "gram", "n")))


def log_probability(spark, text: Column, model: SuffixTree) -> Column:
    """Log10 probability of a text under the model; null is an empty text, which only ends."""
    sent = spark.sparkContext.broadcast(model)

    def score(column: pa.Array) -> pa.Array:
        parts = [sent.value.score(read_stream(part)) for part in slices(column)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())

    return F.arrow_udf(score, "double").asNondeterministic()(text)
