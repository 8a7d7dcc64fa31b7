"""Connected components of a link table, by repeated joins and groupings.

Links are rewired until every one leads straight to the smallest id of its component:
the alternating large-star and small-star steps of Kiveris, Lattanzi, Mirrokni, Rastogi
and Vassilvitskii, "Connected components in MapReduce and beyond".  No step brings the
links of a vertex together in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corelens.session import shared_root, short_lived_shuffles


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link the neighbours of each vertex (the larger ones, or the others and itself) to the smallest of them."""
    both = links.union(links.select("b", "a").toDF("a", "b"))
    if large:
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        kept = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        both = both.where("b < a")
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        kept = both.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.toDF("a", "b"))
    return kept.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) of every vertex of the links ``a``, ``b``.

    Loops and repeated links are allowed; an empty table gives an empty result.
    """
    shared_root(links.sparkSession)
    with short_lived_shuffles(links.sparkSession):
        links = links.where("a != b").distinct().checkpoint()
        state = None
        while True:
            links = _star(_star(links, large=True), large=False).checkpoint()
            row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
            if (now := tuple(row)) == state:
                break
            state = now
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
