"""How document filters interact: what each removes in every order of applying them.

A set of filters applied together removes a document if any of them rejects it, so the
documents are counted once for every set of filters.  All else follows from these counts:
what a filter removes at a step is the difference between two sets, and its fair share of
all removals is the Shapley value.  The shares are the least-squares fit of one number per
filter to the counts of all sets, weighted by set size and held to the full removal
(Lundberg and Lee, "A unified approach to interpreting model predictions"), solved in
exact fractions.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corelens.session import scratch_path

WORD_BREAKS = r"[\x20\x09-\x0D]+"


def text_failures(text: Column) -> dict[str, Column]:
    """Four common filters by letter, each true where a text fails it.

    A: under 200 words; B: under half of the words are distinct; C: over 3% of the
    characters are capitals A-Z; D: any of ``#$%&*|``.  Null is an empty text.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, WORD_BREAKS), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {"A": F.size(words) < 200, "B": 100 * F.size(F.array_distinct(words)).cast("long") < 50 * F.size(words).cast("long"),
            "C": 100 * capitals.cast("long") > 3 * F.length(text).cast("long"), "D": text.rlike(r"[#$%&*|]")}


def shapley_weights(n: int) -> list[list[int]]:
    """For each of ``n`` filters, by how much the count of every set enters n! times its Shapley value.

    Set ``s`` holds filter ``i`` if bit ``i`` of ``s`` is 1.  The weights come from the
    normal equations of the fit, with one more unknown for the condition that the shares
    add up to the count of the full set.
    """
    full = (1 << n) - 1
    rows = [[Fraction(0)] * (n + 1 + full + 1) for _ in range(n + 1)]
    for s in range(1, full):
        size = s.bit_count()
        weight = Fraction(n - 1, comb(n, size) * size * (n - size))
        members = [i for i in range(n) if s >> i & 1]
        for i in members:
            rows[i][n + 1 + s] += weight
            for j in members:
                rows[i][j] += weight
    for i in range(n):
        rows[i][n] = rows[n][i] = Fraction(1)
    rows[n][n + 1 + full] = Fraction(1)
    for i in range(n + 1):
        pivot = next(r for r in range(i, n + 1) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(n + 1):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [[int(x * factorial(n)) for x in rows[i][n + 1:]] for i in range(n)]


def audit(rows: DataFrame, filters: dict[str, Column], part: str, marks: dict[str, Column]) -> DataFrame:
    """Every step of every order of some filters, for each value of ``part``.

    ``filters`` has a column under each one-letter name, true for a row that fails the
    filter.  Returns ``part``, ``filter_order``, ``step`` (from 1) and these counts of rows
    of the part: ``kept`` after the step, ``removed`` by it, ``redundant`` (they fail the
    step's filter but were gone before), ``unique_fails`` (they fail no other filter), for
    each of ``marks`` the removed rows for which it is true, and ``shapley``, what the
    filter removes at its step summed over all orders.  Null conditions count as false.
    Only counts per set of failed filters are shuffled.  The result has n! x n rows per
    part, so this is for a handful of filters.
    """
    names, full = "".join(filters), (1 << len(filters)) - 1
    fails = sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(filters.values())), F.lit(0))
    cells = (rows.select(F.col(part).alias("part"), fails.alias("fails"), *(
        F.when(c, 1).otherwise(0).alias(f"mark {m}") for m, c in marks.items()))
        .groupBy("part", "fails").agg(F.count("*").alias("n"), *(F.sum(f"mark {m}").alias(m) for m in marks)))
    hit = F.col("fails").bitwiseAND(F.col("union")) != 0
    unions = (cells.withColumn("union", F.explode(F.sequence(F.lit(0), F.lit(full)))).groupBy("part", "union")
              .agg(F.sum("n").alias("rows"), *(F.sum(F.when(hit, F.col(c)).otherwise(0)).alias(c) for c in ("n", *marks))))
    weights = [F.array(*(F.lit(w).cast("long") for w in row)) for row in shapley_weights(len(filters))]
    shares = F.array(*(F.aggregate(F.zip_with("unions", row, lambda u, w: u["n"] * w), F.lit(0).cast("long"),
                                   lambda a, b: a + b) for row in weights))
    parts = (unions.groupBy("part").agg(F.max("rows").alias("rows"), F.array_sort(F.collect_list(
        F.struct("union", "n", *marks))).alias("unions")).withColumn("shares", shares))

    number = F.instr(F.lit(names), F.substring("filter_order", F.col("step"), F.lit(1))) - 1
    earlier = sum((F.when(F.instr("filter_order", name) < F.col("step"), 1 << i).otherwise(0)
                   for i, name in enumerate(names)), F.lit(0))
    steps = (parts.withColumn("filter_order", F.explode(F.array(*(F.lit("".join(o)) for o in permutations(names)))))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(names)))))
             .withColumns({"number": number, "before": earlier}).withColumn("own", F.expr("shiftleft(1, number)")))
    union = lambda which: F.get("unions", which)
    before, after = union(F.col("before")), union(F.col("before") + F.col("own"))
    removed = after["n"] - before["n"]
    return steps.select(
        "part", "filter_order", "step", (F.col("rows") - after["n"]).alias("kept"), removed.alias("removed"),
        (union(F.col("own"))["n"] - removed).alias("redundant"),
        (union(F.lit(full))["n"] - union(full - F.col("own"))["n"]).alias("unique_fails"),
        *((after[m] - before[m]).alias(m) for m in marks), F.get("shares", "number").alias("shapley"))


def audit_documents(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """``audit`` of the filters of ``text_failures`` and E, copies: a smaller key has the very same text.

    ``good_lost`` and ``toxic_lost`` count removed documents with a label ``quality`` or
    ``toxic`` of 1; if a key has several labels, one such is enough.  Null parts count as
    the empty one.  Repeated rows all count, but don't make each other copies, and rows
    with a null key are never copies.  An empty table gives an empty result.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "filter-failures")
    (docs.select(F.col(key).alias("key"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                 F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)).alias("content"),
                 *(c.alias(name) for name, c in text_failures(F.col(text)).items())).write.parquet(path))
    rows = spark.read.parquet(path)
    firsts = rows.groupBy("content").agg(F.min("key").alias("key")).withColumn("first", F.lit(True))
    known = labels.groupBy(F.col(key).alias("key")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("bad"))
    rows = rows.join(firsts, ["content", "key"], "left").join(known, "key", "left")
    copy = F.col("first").isNull() & F.col("key").isNotNull()
    return audit(rows, {name: F.col(name) for name in "ABCD"} | {"E": copy}, "part",
                 {"good_lost": F.col("good"), "toxic_lost": F.col("bad")})
