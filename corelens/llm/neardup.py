"""Near-duplicate documents by ProbMinHash signatures, banding and verification.

A document is the set of its five-word shingles.  Every shingle sends arrivals of an
exponential process to the registers of the signature; a register keeps the first
shingle that reaches it, and a shingle stops once its next arrival comes after all
registers are taken (Ertl, "ProbMinHash - a class of locality-sensitive hash algorithms
for the (probability) Jaccard similarity").  All shingles weigh the same however often
they occur, so two documents agree in a register with a probability that is the Jaccard
similarity of their sets.  Documents that agree in a whole band of registers are
compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corelens.llm.components import components
from corelens.llm.texts import (Runs, Texts, find_runs, hash_runs, lower_ascii, mix, read_texts, slices, small_batches,
                                 word_classes)
from corelens.session import scratch_path, short_lived_shuffles

SHINGLE, SIMILAR = 5, 0.8
#: Bytes of text that are shingled at a time; about twenty arrays of eight bytes per text byte are alive.
SLICE = 1 << 17
#: A pair of similarity 0.8 misses all bands once in 3,000 times.
BANDS, ROWS = 20, 5
#: Up to so many documents with a common band are paired by a join; larger crowds are compared block by block.
CROWD = 8
#: Documents on each side of a block of comparisons, and shingles that are counted at a time there.
BLOCK, COUNTED = 128, 4096
#: Two documents of similarity 0.8 agree in fewer registers than this share once in a million times.
PROMISING = 0.6
#: A prime, so that steps of any length visit every register once; the last one is in no band.
REGISTERS = 101
#: Bytes between words: controls, space and ASCII punctuation.
BREAKS = bytes(b for b in range(128) if not chr(b).isalnum())


def shingles(texts: Texts, width: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the word shingles with their text's number, and a hash of each whole text.

    Words are lower-cased runs of letters and digits.  A text of fewer words is one
    shingle; texts without words have none and are told apart by their bytes.
    """
    texts = Texts(lower_ascii()[texts.data], texts.offsets)
    runs = find_runs(texts, word_classes(BREAKS))
    words, n = hash_runs(texts.data, runs), np.bincount(runs.text, minlength=len(texts))
    last = np.cumsum(n)[runs.text] - 1
    code, at = np.zeros(len(words), np.uint64), np.arange(len(words))
    for k in range(width):
        code = mix(code + np.where(at + k <= last, words[np.minimum(at + k, last)], np.uint64(k)))
    whole = hash_runs(texts.data, Runs(texts.offsets[:-1], texts.offsets[1:], np.arange(len(texts))))
    position = (at - (last + 1 - n[runs.text])).astype(np.uint64)
    spread = np.append(np.uint64(0), np.cumsum(mix(words + mix(position)), dtype=np.uint64))
    sequence = spread[np.cumsum(n)] - spread[np.cumsum(n) - n]
    kept = (at + width - 1 <= last) | (at == last + 1 - n[runs.text])
    return code[kept], runs.text[kept], np.where(n > 0, sequence, whole)


def signatures(code: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """The shingle that reaches each register first, for ``n`` texts; repeats of a shingle count once."""
    _, first = np.unique(mix(code + mix(owner.astype(np.uint64))), return_index=True)
    code, owner = code[first], owner[first]
    arrival, winner = np.full(n * REGISTERS, np.inf), np.zeros(n * REGISTERS, np.uint64)
    begin, stride = code % np.uint64(REGISTERS), mix(code) % np.uint64(REGISTERS - 1) + np.uint64(1)
    time = np.zeros(len(code))
    for i in range(REGISTERS):
        chance = (mix(code + np.uint64((i + 1) * 0x9E3779B97F4A7C15 % 2**64)) >> np.uint64(11)).astype(float) + 0.5
        time = time - np.log(chance / 2.0**53) / (REGISTERS - i)
        at = owner * REGISTERS + ((begin + np.uint64(i) * stride) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(arrival, at, time)
        won = arrival[at] == time
        winner[at[won]] = code[won]
        alive = time < arrival.reshape(n, REGISTERS).max(1)[owner]
        if not alive.any():
            break
        code, owner, begin, stride, time = (x[alive] for x in (code, owner, begin, stride, time))
    return winner.reshape(n, REGISTERS)


def _sign(column: pa.Array) -> pa.Array:
    """Hash of the whole text, its bands (a text without words has none) and its registers."""
    whole, bands, sizes, registers = [], [np.zeros(0, np.int64)], [np.zeros(1, np.int64)], [np.zeros(0, np.uint8)]
    for part in slices(column, SLICE):
        code, owner, sequence = shingles(read_texts(part))
        signed = signatures(code, owner, len(part))
        value = np.zeros((len(part), BANDS), np.uint64)
        for k in range(ROWS):
            value = mix(value + signed[:, k:BANDS * ROWS:ROWS])
        worded = np.bincount(owner, minlength=len(part)) > 0
        whole.append(sequence)
        registers.append(signed.astype(np.uint8).ravel())
        bands.append(mix(value + np.arange(BANDS, dtype=np.uint64))[worded].view(np.int64).ravel())
        sizes.append(BANDS * worded)
    return pa.StructArray.from_arrays([
        pa.array(np.concatenate(whole).view(np.int64) if whole else np.zeros(0, np.int64)),
        pa.ListArray.from_arrays(np.cumsum(np.concatenate(sizes)).astype(np.int32), np.concatenate(bands)),
        pa.FixedSizeBinaryArray.from_buffers(pa.binary(REGISTERS), len(column), [None, pa.py_buffer(
            np.concatenate(registers).tobytes())]).cast(pa.binary())], ["whole", "bands", "registers"])


def _similarity(left: pa.Array, right: pa.Array) -> pa.Array:
    """Jaccard similarity of the shingle sets of two texts."""
    out = []
    start = 0
    for part in slices(left, SLICE):
        other = right.slice(start, len(part))
        start += len(part)
        keys = []
        for column in (part, other):
            code, owner, _ = shingles(read_texts(column))
            key, first = np.unique(mix(code + mix(owner.astype(np.uint64))), return_index=True)
            keys.append((key, owner[first]))
        (a, a_text), (b, b_text) = keys
        common = np.bincount(a_text[np.isin(a, b, assume_unique=True)], minlength=len(part))
        union = np.bincount(a_text, minlength=len(part)) + np.bincount(b_text, minlength=len(part)) - common
        out.append(common / np.maximum(union, 1))
    return pa.array(np.concatenate(out) if out else np.zeros(0), pa.float64())


def similarity(left: Column, right: Column) -> Column:
    return F.arrow_udf(_similarity, "double").asNondeterministic()(left, right)


def _agreement(left: pa.Array, right: pa.Array) -> pa.Array:
    """Share of the registers, of one byte each, in which two signatures agree."""
    a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(-1, REGISTERS) for x in (left, right))
    return pa.array((a == b).mean(1), pa.float64())


def agreement(left: Column, right: Column) -> Column:
    """As ``similarity``, computed once: a filter on it would else start a second Python worker for every task."""
    return F.arrow_udf(_agreement, "double").asNondeterministic()(left, right)


def _alike(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs ``a``, ``b`` whose texts are similar; only texts that a pair needs are moved."""
    left = texts.join(pairs.select(F.col("a").alias("id")).distinct(), "id", "left_semi").toDF("a", "left_text")
    right = texts.join(pairs.select(F.col("b").alias("id")).distinct(), "id", "left_semi").toDF("b", "right_text")
    return (pairs.select("a", "b").join(left, "a").join(right, "b")
            .select("a", "b", similarity(F.col("left_text"), F.col("right_text")).alias("similarity"))
            .where(F.col("similarity") >= least).select("a", "b"))


def _placed(rows: DataFrame, groups: DataFrame, key: str = "id", name: str = "component") -> DataFrame:
    """Add the component of a document, which is its own id as long as it has no link."""
    found = groups.select(F.col("id").alias(key), F.col("component").alias("found"))
    return rows.join(found, key, "left").withColumn(name, F.coalesce("found", key)).drop("found")


def _crowds(rows: DataFrame) -> DataFrame:
    """Keys that ``n`` documents of several components have in common, with the largest component and the rest's size."""
    return (rows.groupBy("key", "component").agg(F.count("*").alias("size")).groupBy("key")
            .agg(F.sum("size").alias("n"), F.max(F.struct("size", "component")).alias("most"))
            .where("n > most.size")
            .select("key", "n", F.col("most.component").alias("main"), (F.col("n") - F.col("most.size")).alias("others")))


def _meetings(rows: DataFrame) -> DataFrame:
    """All pairs of documents of different components that have a key in common."""
    others = rows.select("key", F.col("id").alias("other"), F.col("component").alias("other_component"))
    return (rows.join(others, "key").where("component < other_component")
            .select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")))


def _promising(rows: pa.Table) -> pa.Table:
    """The documents of a block whose signature agrees well enough with one of the other side and another component."""
    side = rows["side"].to_numpy()
    signed = np.frombuffer(b"".join(rows["registers"].to_pylist()), np.uint8).reshape(-1, REGISTERS)
    component = rows["component"].combine_chunks().dictionary_encode().indices.to_numpy()
    left, right = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
    equal = np.zeros((len(left), len(right)), np.uint8)
    for a, b in zip(signed[left].T, signed[right].T):
        equal += a[:, None] == b
    good = (equal >= PROMISING * REGISTERS) & (component[left][:, None] != component[right])
    return rows.drop_columns(["registers"]).take(pa.array(np.concatenate([left[good.any(1)], right[good.any(0)]])))


def _common(code: np.ndarray, owner: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many shingles each text of ``left`` has in common with each of ``right``."""
    place = np.zeros((2, max(left.max(initial=0), right.max(initial=0), owner.max(initial=0)) + 1), np.int64) - 1
    place[0, left], place[1, right] = np.arange(len(left)), np.arange(len(right))
    shared = np.intersect1d(code[place[0, owner] >= 0], code[place[1, owner] >= 0])
    kept = np.isin(code, shared)
    at, owner = np.searchsorted(shared, code[kept]), owner[kept]
    order = np.argsort(at, kind="stable")
    at, owner, out = at[order], owner[order], np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(shared), COUNTED):
        now = slice(*np.searchsorted(at, [start, start + COUNTED]))
        has = [np.zeros((n, COUNTED), np.float32) for n in out.shape]
        for k in (0, 1):
            mine = place[k, owner[now]]
            has[k][mine[mine >= 0], at[now][mine >= 0] - start] = 1
        out += has[0] @ has[1].T
    return out


def _links(rows: pa.Table, least: float) -> pa.Table:
    """Similar pairs across the sides of a block, as few as join all components that such pairs join."""
    codes, owners, start = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    for part in slices(rows["text"].combine_chunks(), SLICE):
        code, owner, _ = shingles(read_texts(part))
        _, first = np.unique(mix(code + mix(owner.astype(np.uint64))), return_index=True)
        codes.append(code[first])
        owners.append(owner[first] + start)
        start += len(part)
    code, owner, side = np.concatenate(codes), np.concatenate(owners), rows["side"].to_numpy()
    left, right, size = np.flatnonzero(side == 0), np.flatnonzero(side == 1), np.bincount(owner, minlength=len(side))
    common = _common(code, owner, left, right)
    i, j = np.nonzero(common / np.maximum(size[left][:, None] + size[right] - common, 1) >= least)
    component = rows["component"].combine_chunks().dictionary_encode().indices.to_numpy().copy()
    kept = []
    for a, b in zip(left[i], right[j]):
        if component[a] != component[b]:
            component[component == component[b]] = component[a]
            kept.append((a, b))
    a, b = np.array(kept, np.int64).reshape(-1, 2).T
    return pa.table({"left": rows["id"].take(pa.array(a)), "right": rows["id"].take(pa.array(b))})


def _crowd_links(rows: DataFrame, crowds: DataFrame, registers: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Links that join all components with similar documents among those that have a key in common.

    One document of such a pair is outside the largest component of the crowd.  So these
    documents are on one side and all on the other, each side dealt into blocks, and every
    block of one side meets every block of the other.  Signatures tell which documents of
    a block need their texts compared.
    """
    blocks = lambda n: F.ceil(F.col(n) / BLOCK).cast("int")
    every = lambda n: F.sequence(F.lit(0), blocks(n) - 1)
    own = lambda n: F.pmod(F.xxhash64("id"), blocks(n)).cast("int")
    crowded = rows.join(crowds, "key").join(registers, "id")
    columns = ["key", "id", "component", "registers"]
    few = crowded.where("component != main").select(*columns, F.lit(0).alias("side"), own("others").alias("i"), F.explode(every("n")).alias("j"))
    full = crowded.select(*columns, F.lit(1).alias("side"), F.explode(every("others")).alias("i"), own("n").alias("j"))
    both, kind = few.union(full), rows.schema["id"].dataType
    good = both.groupBy("key", "i", "j").applyInArrow(_promising, both.drop("registers").schema)
    found = good.join(texts, "id").groupBy("key", "i", "j").applyInArrow(
        lambda block: _links(block, least), T.StructType([T.StructField("left", kind), T.StructField("right", kind)]))
    return found.select(F.least("left", "right").alias("a"), F.greatest("left", "right").alias("b"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = SIMILAR) -> DataFrame:
    """One row per key: ``key``, ``class_id`` (the smallest key of its class) and ``copies`` (rows with equal words).

    Two documents belong to a class if their shingle sets have a Jaccard similarity of
    ``least`` or more, or if a chain of such documents joins them.  Documents with equal
    words are one class before any comparison.  Null is an empty text, and texts without
    words match only equal texts.  Rows with a null key are left out; repeated keys give
    one row, in the class of their smallest text.  An empty table gives an empty result.

    Large groups of near copies are joined first: each document is compared with one
    other, the leader with which it shares most bands.  A band is led by the document
    whose bands are the most common ones, which in a group of copies is their original.
    All pairs that then still have a band in common across classes are compared, first
    by their signatures, which sort out unlike pairs before any text is moved.
    """
    spark = docs.sparkSession
    root = scratch_path(spark, "near-duplicates")

    def stored(table: DataFrame, name: str) -> DataFrame:
        with small_batches(spark), short_lived_shuffles(spark):
            table.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    signed = F.arrow_udf(_sign, T.StructType([
        T.StructField("whole", T.LongType()), T.StructField("bands", T.ArrayType(T.LongType())),
        T.StructField("registers", T.BinaryType())])).asNondeterministic()
    texts = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), F.col(text).alias("text"))
    signed_rows = stored(texts.select("id", signed(F.col("text")).alias("s")).select("id", "s.*"), "signed")
    copies = signed_rows.groupBy("whole").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    firsts = copies.groupBy(F.col("first").alias("id")).agg(F.min("whole").alias("whole"))
    chosen = signed_rows.join(firsts, ["id", "whole"]).dropDuplicates(["id"])
    rows = chosen.select("id", F.explode("bands").alias("key"))
    rows = stored(rows.join(rows.groupBy("key").count().where("count > 1"), "key").select("key", "id", "count"), "bands")

    common = rows.groupBy("id").agg(F.sum("count").alias("common"))
    leaders = rows.join(common, "id").groupBy("key").agg(F.max_by("id", F.struct("common", F.xxhash64("id"), "id")).alias("leader"))
    shared = rows.join(leaders, "key").where("id != leader").groupBy("id", "leader").count()
    nearest = shared.groupBy(F.col("id").alias("a")).agg(
        F.max_by("leader", F.struct("count", F.xxhash64("leader"), "leader")).alias("b"))
    links = stored(_alike(stored(nearest, "nearest"), texts, least), "links/step=0")
    groups = components(links)

    placed = stored(_placed(rows, groups), "placed").select("key", "id", "component")
    crowds = stored(_crowds(placed), "crowds")
    registers = chosen.select("id", "registers")
    links = stored(_crowd_links(placed, crowds.where(F.col("n") > CROWD), registers, texts, least), "links/step=1")
    if not links.isEmpty():
        groups = components(spark.read.parquet(f"{root}/links").select("a", "b"))
    pairs = _meetings(placed.join(crowds.where(F.col("n") <= CROWD).select("key"), "key")).distinct()
    pairs = stored(pairs.join(registers.toDF("a", "left"), "a").join(registers.toDF("b", "right"), "b")
                   .select("a", "b", agreement(F.col("left"), F.col("right")).alias("agreement"))
                   .where(F.col("agreement") >= PROMISING), "pairs")
    for step in (2, 3):
        apart = _placed(_placed(pairs, groups, "a", "left"), groups, "b", "right").where("left != right")
        if step == 2:
            apart = apart.groupBy(F.least("left", "right"), F.greatest("left", "right")).agg(
                F.max(F.struct("agreement", "a", "b")).alias("best")).select("best.*")
        links = stored(_alike(stored(apart.select("a", "b"), f"apart-{step}"), texts, least), f"links/step={step}")
        if not links.isEmpty():
            groups = components(spark.read.parquet(f"{root}/links").select("a", "b"))
    return (signed_rows.join(copies, "whole").select("id", "first", "copies")
            .join(groups.withColumnRenamed("id", "first"), "first", "left")
            .groupBy("id").agg(F.min(F.coalesce("component", "first")).alias("class_id"), F.max("copies").alias("copies"))
            .withColumnRenamed("id", key))
