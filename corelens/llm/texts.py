"""Text columns as byte arrays: words, their hashes and bounded slices of a batch.

The Python side of an operator sees an Arrow text column.  These helpers read its
buffers in place, so that splitting and hashing cost a few array passes for a whole
slice of documents instead of a call per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

#: Bytes that separate words: space and the controls tab to carriage return.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Arrays of eight bytes per text byte are alive while a slice is worked on.
SLICE_BYTES = 1 << 19

#: Rows that pass to Python at a time where whole texts do; the default for narrow rows is ten times that.
BATCH_ROWS = 1000

_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs that run within hold fewer texts in memory between Spark and Python."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, BATCH_ROWS)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def lower_ascii() -> np.ndarray:
    """Byte table that turns A-Z into a-z and keeps everything else."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A"):ord("Z") + 1] += 32
    return table


def word_classes(separators: bytes = WHITE_SPACE) -> np.ndarray:
    """Byte table with 0 for separators and 1 for all other bytes."""
    table = np.ones(256, dtype=np.uint8)
    table[list(separators)] = 0
    return table


@dataclass
class Texts:
    """Texts end to end: ``data[offsets[i]:offsets[i + 1]]`` is text ``i``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def read_texts(column: pa.Array) -> Texts:
    """The buffers of a text column; null is an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return Texts(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return Texts(data, offsets - offsets[0])


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut a text column into runs of rows of about ``limit`` bytes; a longer text is a run of its own."""
    if not len(column):
        return
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = np.cumsum(sizes) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(column)]
    for a, b in zip(cuts, cuts[1:]):
        yield column.slice(a, b - a)
    # A worker lives on for other steps, so it hands back what this batch has freed.
    pa.default_memory_pool().release_unused()


@dataclass
class Runs:
    """Maximal stretches of bytes of one class inside one text, in text order."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray

    def __len__(self) -> int:
        return len(self.start)


def find_runs(texts: Texts, classes: np.ndarray) -> Runs:
    """Stretches whose bytes share a class other than 0 in the byte table ``classes``."""
    return cut_runs(texts, classes[texts.data])


def cut_runs(texts: Texts, kind: np.ndarray) -> Runs:
    """Stretches of one ``kind`` other than 0, which is given for each byte; they never cross texts."""
    if not len(kind):
        none = np.zeros(0, np.int64)
        return Runs(none, none, none)
    cut = np.ones(len(kind) + 1, bool)
    np.not_equal(kind[1:], kind[:-1], out=cut[1:-1])
    cut[texts.offsets] = True
    edges = np.flatnonzero(cut)
    start, end = edges[:-1], edges[1:]
    kept = kind[start] > 0
    start, end = start[kept], end[kept]
    counts = np.searchsorted(start, texts.offsets)
    return Runs(start, end, np.repeat(np.arange(len(texts)), np.diff(counts)))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    out = []
    for factor in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(n, factor, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of splitmix64)."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _usual_powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers for any slice but that of a very long text; Python workers keep only these."""
    return _powers(2 * SLICE_BYTES)


class PrefixHashes:
    """Hashes of any stretch of some bytes, the same in every process and at every place."""

    def __init__(self, data: np.ndarray):
        up, self.down = _usual_powers() if len(data) < 2 * SLICE_BYTES else _powers(len(data) + 1)
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * up[:len(data)], out=self.total[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.total[end] - self.total[start]) * self.down[start] + (end - start).astype(np.uint64))


def hash_runs(data: np.ndarray, runs: Runs) -> np.ndarray:
    """A 64-bit hash of the bytes of each run."""
    return PrefixHashes(data)(runs.start, runs.end) if len(runs) else np.zeros(0, np.uint64)


def spans(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The positions ``start[i], start[i] + 1, ...`` of every span, one after the other."""
    if not len(length):
        return np.zeros(0, np.int64)
    before = np.cumsum(length) - length
    return np.arange(int(length.sum())) + np.repeat(start - before, length)


class Lexicon:
    """Token ids of distinct words, kept from slice to slice of a Python worker.

    ``encode`` takes a list of distinct words (bytes) and returns their ids in one
    array with the number of ids of each.  Words are told apart by a 64-bit hash.  At
    ``most`` words the table starts afresh, which bounds its memory.
    """

    def __init__(self, encode, most: int = 1_000_000):
        self.encode, self.most = encode, most
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.start = self.length = np.zeros(0, np.int64)
        self.ids = np.zeros(1 << 16, np.int32)
        self.used = 0

    def find(self, data: np.ndarray, runs: Runs) -> tuple[np.ndarray, np.ndarray]:
        """For each run, where its ids begin in ``ids`` and how many there are."""
        hashes = hash_runs(data, runs)
        distinct, first, back = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.keys) > self.most:
            self.clear()
        at = np.searchsorted(self.keys, distinct)
        known = np.zeros(len(distinct), bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == distinct[inside]
        if not known.all():
            fresh = first[~known]
            raw = data.tobytes()
            ids, counts = self.encode([raw[a:b] for a, b in zip(runs.start[fresh].tolist(),
                                                                 runs.end[fresh].tolist())])
            if self.used + len(ids) > len(self.ids):
                self.ids = np.concatenate([self.ids[:self.used], np.zeros(len(self.ids) + len(ids), np.int32)])
            self.ids[self.used:self.used + len(ids)] = ids
            counts = np.asarray(counts, np.int64)
            start = self.used + np.cumsum(counts) - counts
            self.used += len(ids)
            at = np.searchsorted(self.keys, distinct[~known])
            self.keys = np.insert(self.keys, at, distinct[~known])
            self.start = np.insert(self.start, at, start)
            self.length = np.insert(self.length, at, counts)
            at = np.searchsorted(self.keys, distinct)
        return self.start[at][back], self.length[at][back]
