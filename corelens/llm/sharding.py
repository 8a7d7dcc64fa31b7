"""Shards that each hold the same mixture of sources.

Rows are shuffled by a seeded hash and ranked within their source.  Sorted by rank as a
fraction of the source's rows, all sources run evenly through the table, and cutting it
into equal runs gives every shard its share of each source, to within a row.  Where
between two ranks the rows of a source lie is a hash of its name, so that small sources
don't all fall into the middle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corelens.session import scratch_path

#: Rows that are ranked together in one task.
CELL_ROWS = 2000


def _rank(rows: DataFrame, group: str, place: str, ties: list[str], cells: int) -> DataFrame:
    """Add ``rank`` (from 0) and ``total`` of each group, in order of ``place``, which lies evenly in [0, 1).

    Every group is cut into cells by ``place``, so that a large group is ranked by many
    tasks.  Only rows per cell meet by group.
    """
    cut = rows.withColumn("cell", F.floor(F.col(place) * cells))
    counted = cut.groupBy(group, "cell").agg(F.count("*").alias("rows"))
    upto = Window.partitionBy(group).orderBy("cell").rowsBetween(Window.unboundedPreceding, 0)
    before = counted.select(group, "cell", (F.sum("rows").over(upto) - F.col("rows")).alias("before"),
                            F.sum("rows").over(Window.partitionBy(group)).alias("total"))
    within = F.row_number().over(Window.partitionBy(group, "cell").orderBy(place, *ties))
    return (cut.withColumn("within", within).join(before, [group, "cell"])
            .withColumn("rank", F.col("before") + F.col("within") - 1).drop("cell", "within", "before"))


def interleave(docs: DataFrame, shards: int, source: str = "source", key: str = "doc_id", seed: int = 17) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0, without gaps) to every row.

    Shards differ by at most one row, and a source's rows per shard by hardly more.  The
    same keys, sources and seed give the same shards however the table is partitioned.
    Null and empty sources are one source.  Rows that repeat a key each get a place of
    their own; keys are expected to repeat rarely.  Columns of the input with the added
    names are replaced.  An empty table gives an empty result.
    """
    others = [c for c in docs.columns if c not in ("shard", "slot")]
    slim = docs.select(F.col(key).alias("key"), F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"))
    unit = lambda column: F.shiftrightunsigned(F.xxhash64(F.lit(seed), column), 11) / F.lit(2.0**53)
    cells = slim.count() // CELL_ROWS + 1
    ranked = _rank(slim.withColumn("place", unit("key")), "source", "place", ["key"], cells)
    path = scratch_path(docs.sparkSession, "interleaved")
    ranked.select("key", "source", ((F.col("rank") + unit("source")) / F.col("total")).alias("place"), F.lit(0).alias("all")).write.parquet(path)
    placed = _rank(docs.sparkSession.read.parquet(path), "all", "place", ["source", "key"], cells)
    shard = F.expr(f"rank * {shards} div total")
    places = (placed.withColumn("shard", shard)
              .withColumn("slot", F.expr(f"rank - (shard * total + {shards - 1}) div {shards}"))
              .groupBy("key").agg(F.sort_array(F.collect_list(F.struct("shard", "slot"))).alias("places")))
    repeat = F.row_number().over(Window.partitionBy(key).orderBy(F.lit(0)))
    rows = docs.select(*others).withColumn("repeat", repeat)
    place = F.get("places", F.col("repeat") - 1)
    return (rows.join(places, rows[key].eqNullSafe(places["key"]))
            .select(*(rows[c] for c in others), place["shard"].cast("int").alias("shard"), place["slot"].alias("slot")))
