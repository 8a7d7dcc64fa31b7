"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A bit of a fingerprint is set if more than half of the hashes of the document's word
shingles have it.  Fingerprints that differ in two bits or fewer are linked.  Cut into two
halves, such a pair either differs in at most one bit of the first half, or agrees in the
second.  So each fingerprint looks up all values within one bit of its first half, and its
own second half, in tables of halves, and what it finds there is compared as a whole
(Norouzi, Punjani and Fleet, "Fast exact search in Hamming space with multi-index
hashing").
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corelens.llm.components import components
from corelens.llm.hotkeys import look_up
from corelens.llm.texts import Texts, cut_runs, lower_ascii, read_texts, slices, spans, word_classes
from corelens.session import scratch_path

SHINGLE, SEED = 3, 42
#: Bits in which linked fingerprints may differ; the tables of halves serve no other distance.
DISTANCE = 2
#: Up to so many fingerprints with a common half are compared one by one.
CROWD = 64


def _joined(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of all texts with one space after each: the bytes, start and end of each word, and its text."""
    runs = cut_runs(texts, word_classes()[texts.data])
    length = runs.end - runs.start
    data = np.full(int(length.sum()) + len(length), ord(" "), np.uint8)
    start = np.cumsum(length + 1) - length - 1
    data[spans(start, length)] = texts.data[spans(runs.start, length)]
    return data, start, start + length, runs.text


def fingerprint_texts(column: pa.Array) -> pa.Array:
    """The fingerprint of each text as a signed integer."""
    out = [np.zeros(0, np.int64)]
    for part in slices(column):
        texts = read_texts(part)
        data, start, end, text = _joined(Texts(lower_ascii()[texts.data], texts.offsets))
        words = np.bincount(text, minlength=len(texts))
        last = np.cumsum(words)[text] - 1
        at = np.arange(len(text))
        first = np.flatnonzero((at + SHINGLE - 1 <= last) | (at == last + 1 - words[text]))
        raw = data.tobytes()
        hashes = np.array([xxhash.xxh64_intdigest(raw[a:b], SEED) for a, b in zip(
            start[first].tolist(), end[np.minimum(first + SHINGLE - 1, last[first])].tolist())], np.uint64)
        found = np.zeros(len(texts), np.uint64)
        if len(hashes):
            worded, begin = np.unique(text[first], return_index=True)
            n = np.diff(np.append(begin, len(first)))
            for bit in range(64):
                ones = np.add.reduceat((hashes >> np.uint64(bit) & np.uint64(1)).astype(np.int64), begin)
                found[worded] |= (2 * ones > n).astype(np.uint64) << np.uint64(bit)
        out.append(found.view(np.int64))
    return pa.array(np.concatenate(out))


def fingerprint(text: Column) -> Column:
    """The 64-bit SimHash of a text's lower-cased three-word shingles, repeats included.

    A text of one or two words is one shingle.  Null, empty and blank texts have fingerprint 0.
    """
    return F.arrow_udf(fingerprint_texts, "long").asNondeterministic()(text)


def _half(print_: Column, first: bool) -> Column:
    return F.shiftrightunsigned(print_, 32) if first else print_.bitwiseAND(F.lit(0xFFFFFFFF))


def close_prints(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints of ``prints`` which differ in two bits or fewer.

    ``prints`` holds distinct values in a column ``print``.  Halves that more than
    ``CROWD`` fingerprints have in common would give too many pairs.  Whoever looks up
    such a half lists instead the 65 values within one bit of its whole fingerprint: two
    fingerprints are within two bits of each other just if their lists meet, and all that
    meet in one value are linked to the smallest of them.
    """
    spark, root = prints.sparkSession, scratch_path(prints.sparkSession, "crowded-halves")
    first, second = _half(F.col("print"), True), _half(F.col("print"), False)
    place = lambda part, half: F.struct(F.lit(part).alias("part"), half.alias("half"))
    near = F.transform(F.array(*(F.lit(x).cast("long") for x in [0, *(1 << bit for bit in range(32))])),
                       lambda flip: place(1, first.bitwiseXOR(flip)))
    stored = prints.select("print", F.explode(F.array(place(1, first), place(2, second))).alias("at")).select("print", "at.*")
    asked = (prints.select(F.col("print").alias("other"), F.explode(F.concat(near, F.array(place(2, second)))).alias("at"))
             .select("other", "at.*"))

    stored.groupBy("part", "half").count().where(F.col("count") > CROWD).select("part", "half").write.parquet(root)
    crowded = spark.read.parquet(root)
    found = (asked.join(stored.join(crowded, ["part", "half"], "left_anti"), ["part", "half"])
             .where("print < other").where(F.bit_count(F.col("print").bitwiseXOR(F.col("other"))) <= DISTANCE)
             .select(F.col("print").alias("a"), F.col("other").alias("b")))

    flips = F.array(*(F.lit(x).cast("long") for x in [0, *(1 << bit for bit in range(63)), -(1 << 63)]))
    listed = (asked.join(crowded, ["part", "half"], "left_semi").select(F.col("other").alias("print")).distinct()
              .select("print", F.explode(F.transform(flips, lambda flip: F.col("print").bitwiseXOR(flip))).alias("value")))
    least = listed.groupBy("value").agg(F.min("print").alias("a"), F.max("print").alias("most")).where("a < most").select("value", "a")
    met = listed.join(least, "value").where("a < print").select("a", F.col("print").alias("b"))
    return found.union(met).distinct()


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``fingerprint`` (as a signed integer) and ``component_id`` of every document.

    The component is the smallest key that can be reached over links between fingerprints.
    Rows with a null key are left out.  Repeated rows each get the same result, and a key
    that comes with several texts has a row for each.  Texts without words share
    fingerprint 0 and are linked like any others.  Other columns take no part.  An empty
    table gives an empty result.
    """
    spark, root = docs.sparkSession, scratch_path(docs.sparkSession, "fingerprints")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    rows = stored(docs.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), fingerprint(F.col(text)).alias("print")), "rows")
    prints = stored(rows.groupBy("print").agg(F.min("id").alias("least"), F.count("*").alias("copies")), "prints")
    groups = components(stored(close_prints(prints.select("print")), "links")).withColumnRenamed("id", "print")
    placed = stored(prints.join(groups, "print", "left").withColumn("component", F.coalesce("component", "print")), "placed")
    named = stored(placed.groupBy("component").agg(F.min("least").alias("component_id"), F.count("*").alias("prints")), "components")
    known = stored(look_up(placed, named, "component", "prints").select("print", "copies", "component_id"), "known")
    return look_up(rows, known, "print", "copies").select(
        F.col("id").alias(key), F.col("print").alias("fingerprint"), "component_id")
